"""Report archive keyed by vehicle and second, with upserts from the text feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions.timeline import hour_no
from roadwatch.jobs.ingest import QUARANTINED_LINE_SCHEMA, add_unseen_lines
from roadwatch.operators.joins import with_may_match
from roadwatch.operators.sequences import READING_COLUMNS, deduplicate_reports
from roadwatch.schema import INT, RECEIVED_REPORT_SCHEMA, TEXT, build_schema
from roadwatch.sources import files
from roadwatch.sources.scratch import checkpoint_to_parquet
from roadwatch.sources.text_feed import is_valid, validate_lines, clear_valid_raw_lines
from roadwatch.sources.versioned import UpdatableTable, VersionedTable

KEY_COLUMNS = ("vid", "time_s")
VALUE_COLUMNS = (*READING_COLUMNS, "received_s")

# Each task writes one file per hour partition. Shuffling to reduce the file count only pays off above this.
MAX_FILES_PER_TASK = 24


class ReportArchive:
    """A report table partitioned by hour. A merge rewrites only the affected partitions."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = build_schema(RECEIVED_REPORT_SCHEMA, action=TEXT, hour_no=INT)
        self._reports = UpdatableTable(
            spark, files.join_path(path, "reports"), schema, gather_hours=False
        )
        self._quarantine = VersionedTable(
            spark, files.join_path(path, "quarantine"), QUARANTINED_LINE_SCHEMA
        )

    def create(self, reports: DataFrame) -> None:
        """Initialise the archive with the first report received per vehicle and second; no-op if it exists."""
        if not self._reports.has(0):
            deduplicated = deduplicate_reports(reports).withColumn(
                "action", F.lit("inserted")
            )
            self._store(0, deduplicated, reports.select(hour_no()).distinct().count())

    def merge(self, lines: DataFrame) -> None:
        """Upsert the valid lines and quarantine the invalid ones.

        The merge is atomic for readers and is safe to rerun after an interruption.
        """
        validated = checkpoint_to_parquet(clear_valid_raw_lines(validate_lines(lines)))
        add_unseen_lines(self._quarantine, validated.filter(~is_valid()))
        changes = validated.filter(is_valid())
        hours = {hour for (hour,) in changes.select(hour_no()).distinct().collect()}
        merged = upsert(self._reports.current(hours), changes)
        self._store(self._reports.next_version(), merged, len(hours))

    def reports(self) -> DataFrame:
        """Return the archived reports, with the `action` that the latest merge took on each row."""
        is_latest_version = F.col("version") == self._reports.next_version() - 1
        action = F.when(is_latest_version, F.col("action")).otherwise("kept")
        return self._reports.current().select(
            *RECEIVED_REPORT_SCHEMA.names, action.alias("action")
        )

    def quarantine(self) -> DataFrame:
        """Return the invalid lines from all merges, without duplicates."""
        return self._quarantine.appended()

    def _store(self, version: int, df: DataFrame, n_hours: int) -> None:
        with_hour = df.withColumn("hour_no", hour_no())
        if n_hours > MAX_FILES_PER_TASK:
            with_hour = with_hour.hint("rebalance", "hour_no")
        self._reports.commit(version, with_hour)


def upsert(existing: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert parsed lines into reports that are unique by vehicle and second.

    The last line received per key is used. It replaces an existing report only if it was received
    later and its values differ. `action` is 'inserted', 'updated' or 'kept'.

    Reports with no changes for their vehicle and hour pass through without a shuffle.
    """
    inputs_with_hour = (
        df.withColumn("hour_no", hour_no()) for df in (existing, changes)
    )
    flagged = with_may_match(*inputs_with_hour, ["vid", "hour_no"])
    unchanged = flagged.filter("NOT may_match").select(
        *KEY_COLUMNS, *VALUE_COLUMNS, F.lit("kept").alias("action")
    )
    old = flagged.filter("may_match").select(
        *KEY_COLUMNS, F.struct(*VALUE_COLUMNS).alias("old")
    )
    new = changes.groupBy(*KEY_COLUMNS).agg(
        F.max_by(F.struct(*VALUE_COLUMNS), F.struct("received_s", "line_id")).alias(
            "new"
        )
    )
    is_later = F.col("new.received_s") > F.col("old.received_s")
    has_changed = F.col("new").dropFields("received_s") != F.col("old").dropFields(
        "received_s"
    )
    action = F.when(F.isnull("old"), "inserted").when(is_later & has_changed, "updated")
    return (
        old.join(new, list(KEY_COLUMNS), "full")
        .withColumn("action", action.otherwise("kept"))
        .withColumn(
            "row",
            F.when(F.col("action") == "kept", F.col("old")).otherwise(F.col("new")),
        )
        .select(*KEY_COLUMNS, "row.*", "action")
        .unionByName(unchanged)
    )
