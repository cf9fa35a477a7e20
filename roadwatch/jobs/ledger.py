"""A persisted result table that supports row retractions, together with its change log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadwatch.functions.timeline import hour_no
from roadwatch.operators.multisets import repeat_rows
from roadwatch.schema import INT, LONG, build_schema
from roadwatch.sources import files
from roadwatch.sources.versioned import UpdatableTable, VersionedTable


class Ledger:
    """A multiset of rows, partitioned by the hour of `time1`.

    `changes` holds each version's rows with a signed `delta`. `balances` holds each row's count
    in `copies`; a version rewrites only the hour partitions that its changes affect.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self._columns = schema.names
        self.changes = VersionedTable(
            spark,
            files.join_path(path, "changes"),
            build_schema(schema, delta=LONG, hour_no=INT),
        )
        self.balances = UpdatableTable(
            spark,
            files.join_path(path, "balances"),
            build_schema(schema, copies=LONG, hour_no=INT),
        )

    def log(self, version: int, changes: DataFrame) -> None:
        """Commit a version's changes to the change log; no-op if already committed."""
        with_hour = changes.withColumn("hour_no", hour_no("time1"))
        self.changes.commit(version, with_hour.hint("rebalance", "hour_no"))

    def apply(self, version: int) -> None:
        """Apply a logged version's changes to the balances; no-op if already applied."""
        existing = self.balances.current(self.changes.hours_of(version), before=version)
        # A retracted row remains for one version as a tombstone (0 copies), so emptied partitions are written too.
        balances = (
            existing.filter(F.col("copies") > 0)
            .drop("version")
            .unionByName(
                self.changes.read(version).withColumnRenamed("delta", "copies")
            )
            .groupBy(*self._columns, "hour_no")
            .agg(F.sum("copies").alias("copies"))
        )
        self.balances.commit(version, balances)

    def rows(self) -> DataFrame:
        """Return the current rows, each repeated `copies` times."""
        return repeat_rows(self.balances.current(), "copies").select(*self._columns)
