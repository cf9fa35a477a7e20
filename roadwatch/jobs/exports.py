"""Small export jobs that produce a result and write the rows that need manual review."""

from pyspark.sql import DataFrame

from roadwatch.analytics.offences import build_fine_notices
from roadwatch.analytics.quality import compute_fault_rates, faulty_reports
from roadwatch.rules import Rules
from roadwatch.sources import files
from roadwatch.sources.tables import write_table


def issue_notices(
    reports: DataFrame,
    registrations: DataFrame,
    output_dir: str,
    rules: Rules = Rules(),
) -> DataFrame:
    """Write and return the `notices` table. Notices with no registered keeper also go to `unaddressed`."""
    notices_path = files.join_path(output_dir, "notices")
    unaddressed_path = files.join_path(output_dir, "unaddressed")
    files.raise_if_exists(reports.sparkSession, notices_path, unaddressed_path)
    notices = write_table(
        build_fine_notices(reports, registrations, rules), notices_path
    )
    write_table(notices.filter("keeper_id IS NULL"), unaddressed_path)
    return notices


def audit_ranges(raw_reports: DataFrame, output_dir: str) -> DataFrame:
    """Write the `faulty_reports` table and return the rate of each fault per highway."""
    faulty = write_table(
        faulty_reports(raw_reports), files.join_path(output_dir, "faulty_reports")
    )
    return compute_fault_rates(raw_reports, faulty)
