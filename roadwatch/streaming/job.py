"""Manage the lifecycle of a group of streaming queries that share an output directory."""

import warnings
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import NumericType, StructType

from roadwatch.sources import files
from roadwatch.sources.csv_files import result_path
from roadwatch.streaming.event_time import END_MARKER_S, STREAM_TS, to_stream_ts

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
SETTINGS_LOCK = Lock()

Settings = Mapping[str, str | int]


class LiveJob:
    """A group of streaming queries that write their results and checkpoints under `output`.

    Exiting the `with` block stops the queries. Restarting the same job on the same directory
    resumes from the checkpoints without losing or duplicating output.

    `trigger_s` is the trigger interval; by default micro-batches run back to back.
    `state_partitions` overrides the session's shuffle partitions and is fixed at the first start.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        trigger_s: int = 0,
        state_partitions: int | None = None,
    ) -> None:
        self.spark = spark
        self.output = output
        self._trigger_s = trigger_s
        self._state_partitions = state_partitions
        self._queries: list[StreamingQuery] = []
        self._end_markers: list[str] = []
        self._schemas: dict[str, StructType] = {}

    def __enter__(self) -> "LiveJob":
        return self

    def __exit__(self, *_) -> None:
        self.stop()

    @property
    def queries(self) -> tuple[StreamingQuery, ...]:
        """The running queries, upstream ones first, for monitoring."""
        return tuple(self._queries)

    def path(self, *parts: str) -> str:
        return files.join_path(self.output, *parts)

    def timed(self, df: DataFrame, time_col: str = "time_s") -> DataFrame:
        """Add the event-time column and an end marker that lets `finish` advance the watermark.

        Spark closes a window only when later data arrives, so the input is unioned with a second
        stream that emits one marker row at the end. Its numeric columns are 0 rather than null;
        otherwise the null filters Spark infers from joins would drop it before the watermark.
        """
        marker_dir = self.path("checkpoints", f"end-{len(self._end_markers)}")
        files.make_dir(self.spark, marker_dir)
        self._end_markers.append(files.join_path(marker_dir, "marker"))
        if files.exists(self.spark, self._end_markers[-1]):
            warnings.warn(
                f"the feed of {self.output} has ended; new reports are dropped as late"
            )
        zero_cols = [
            F.lit(0).cast(field.dataType).alias(field.name)
            for field in df.schema
            if isinstance(field.dataType, NumericType)
        ]
        marker_ts = to_stream_ts(END_MARKER_S).alias(STREAM_TS)
        marker_df = self.spark.readStream.text(marker_dir).select(*zero_cols, marker_ts)
        timestamped_df = df.withColumn(STREAM_TS, to_stream_ts(time_col))
        return timestamped_df.unionByName(marker_df, allowMissingColumns=True)

    def append_csv(
        self, name: str, df: DataFrame, settings: Settings | None = None
    ) -> None:
        """Append the stream to the headerless `<name>.csv`, applying `settings` to this query."""
        self._start(
            name, df.writeStream.format("csv"), result_path(self.output, name), settings
        )

    def append_table(
        self,
        name: str,
        df: DataFrame,
        *partition_by: str,
        settings: Settings | None = None,
    ) -> None:
        """Append the stream to the Parquet table `name`, applying `settings` to this query."""
        self._schemas[name] = df.schema
        writer = df.writeStream.format("parquet").partitionBy(*partition_by)
        self._start(name, writer, self.path(name), settings)

    def each_batch(
        self,
        name: str,
        df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
        settings: Settings | None = None,
    ) -> None:
        """Call `process_batch` on every micro-batch. A failed batch is replayed on restart."""
        writer = df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        self._start(name, writer, settings=settings)

    def table(self, name: str) -> DataFrame:
        """Read the rows that `append_table` has written to the table `name` so far."""
        return self.spark.read.schema(self._schemas[name]).parquet(self.path(name))

    def follow(self, name: str) -> DataFrame:
        """Read the table `name` as a stream. Each upstream micro-batch appears atomically."""
        return self.spark.readStream.schema(self._schemas[name]).parquet(
            self.path(name)
        )

    def drain(self) -> None:
        """Block until all available input has been processed."""
        for query in self._queries:
            query.processAllAvailable()

    def finish(self) -> None:
        """Mark the feed as complete: drain it, close all open windows and sessions, and stop.

        This is irreversible. If the job is restarted, it treats every new report as too late.
        """
        self.drain()
        for marker_path in self._end_markers:
            if not files.exists(self.spark, marker_path):
                files.write_text_file(self.spark, marker_path, "end of feed\n")
            self.drain()
        self.stop()

    def wait(self) -> None:
        """Block until any query terminates, and raise its exception if it failed."""
        while not any(query.awaitTermination(1) for query in self._queries):
            pass

    def stop(self) -> None:
        """Stop the queries, preserving open windows and sessions in their checkpoints."""
        for query in self._queries:
            query.stop()

    def _start(
        self,
        name: str,
        writer: DataStreamWriter,
        path: str | None = None,
        settings: Settings | None = None,
    ) -> None:
        writer = writer.trigger(processingTime=f"{self._trigger_s} seconds")
        partition_conf = (
            {SHUFFLE_PARTITIONS_KEY: self._state_partitions}
            if self._state_partitions
            else {}
        )
        with _override_settings(self.spark, {**partition_conf, **(settings or {})}):
            query = writer.start(
                path, checkpointLocation=self.path("checkpoints", name)
            )
        self._queries.append(query)


def drain_batch(batch_df: DataFrame) -> None:
    """Write an already committed batch to the noop sink so that Spark still persists its state."""
    batch_df.write.format("noop").mode("append").save()


@contextmanager
def _override_settings(spark: SparkSession, settings: Settings) -> Iterator[None]:
    """Temporarily override the session config while a starting query copies it."""
    with SETTINGS_LOCK:
        original_conf = {key: spark.conf.get(key) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_conf.items():
                spark.conf.set(key, value)
