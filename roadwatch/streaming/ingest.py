"""Streaming ingestion of the text feed into a typed table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.timeline import elapsed_seconds, hour_no
from roadwatch.schema import INT, REPORT_SCHEMA, build_schema
from roadwatch.sources.text_feed import is_valid, validate_lines, clear_valid_raw_lines
from roadwatch.sources.versioned import VersionedTable
from roadwatch.streaming.event_time import STREAM_TS, to_stream_ts
from roadwatch.streaming.job import LiveJob, drain_batch


def start_ingest(
    job: LiveJob, lines: DataFrame, max_delay_s: int = 600
) -> VersionedTable:
    """Deduplicate incoming reports, append them to the `reports` table and return the table.

    Lines must arrive in `received_s` order. They are parsed once into the `lines` table. Lines
    that are invalid, future-dated or more than `max_delay_s` late go to `quarantine`. That limit
    bounds the deduplication state: a report can be evicted once any duplicate of it would be
    rejected as too late.
    """
    delay_s = elapsed_seconds("time_s", "received_s")
    delay_out_of_range = ~delay_s.between(0, max_delay_s)
    error_message = F.format_string(
        "Received %d s after it was sent: %s", delay_s, "raw_line"
    )
    validated = validate_lines(lines).withColumns(
        {
            "verdict": F.when(delay_out_of_range, "untimely").otherwise(
                F.col("verdict")
            ),
            "error": F.when(delay_out_of_range, error_message).otherwise(
                F.col("error")
            ),
        }
    )
    job.append_table("lines", clear_valid_raw_lines(validated))
    parsed = job.follow("lines")
    job.append_table(
        "quarantine", parsed.filter(~is_valid()).drop(*REPORT_SCHEMA.names)
    )

    # Unlike `dropDuplicates`, an aggregation combines duplicates before the shuffle. Each batch has
    # one timestamp, even on retry, so a report is new if its min and max batch timestamps match.
    is_new = F.min("batch_ts") == F.max("batch_ts")
    deduplicated = (
        parsed.filter(is_valid())
        .withColumns(
            {STREAM_TS: to_stream_ts("time_s"), "batch_ts": F.current_timestamp()}
        )
        # Add one second, because Spark also drops rows exactly at the watermark.
        .withWatermark(STREAM_TS, f"{max_delay_s + 1} seconds")
        .groupBy(STREAM_TS, *REPORT_SCHEMA.names)
        .agg(is_new.alias("is_new"))
    )
    table = VersionedTable(
        job.spark, job.path("reports"), build_schema(REPORT_SCHEMA, hour_no=INT)
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            drain_batch(batch_df)
        table.commit(
            batch_id, batch_df.filter("is_new").withColumn("hour_no", hour_no())
        )

    job.each_batch("reports", deduplicated, write_batch, output_mode="update")
    return table
