"""DataFrame steps that the corpus operators share."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadwatch.llm.arrays import lengths_to_offsets
from roadwatch.sources.scratch import checkpoint_to_parquet

# Text that a task works on at once. Arrays with an element per character then stay in the cache.
SLICE_BYTES = 256 * 1024

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Arrays or lists of equal length, by column name.
Columns = Mapping[str, Sequence]


def text_bytes(column: str = "text") -> Column:
    """A text's UTF-8 bytes; none for a null."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def in_fold(fold: int, folds: int) -> Column:
    """Whether the CRC-32 of `doc_id` puts a row in the given fold. A null id is in none."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(
        fold
    )


def evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)`, without computing the value anew in each step of a loop in the body."""
    return F.transform(F.array(value), body)[0]


def unique_column_name(rows: DataFrame, name: str) -> str:
    """A name like the given one that none of the columns has."""
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name += "_"
    return name


def stored(rows: DataFrame) -> DataFrame:
    """The rows as a table in shared scratch space. The shuffles that made them are freed."""
    settings = rows.sparkSession.conf
    before = settings.get(SHUFFLE_CLEANUP_CONF)
    settings.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return checkpoint_to_parquet(rows)
    finally:
        settings.set(SHUFFLE_CLEANUP_CONF, before)


def bounded_sample(rows: DataFrame, size: int, key: str = "doc_id") -> DataFrame:
    """At most `size` rows, picked by a hash of `key`, so that the partitioning has no say."""
    share = size / max(rows.count(), 1)
    draw = F.pmod(F.xxhash64(key), F.lit(2**53)) / 2**53
    return rows.where(draw < share).orderBy(draw, *rows.columns).limit(size)


def left_join_columns(
    rows: DataFrame, extra: DataFrame, keys: Mapping[str, Column]
) -> DataFrame:
    """Left join that adds the other columns of `extra`, replacing those of the same name.

    `keys` maps key columns of `extra` to expressions over `rows`. Nulls match each other.
    """
    added = [name for name in extra.columns if name not in keys]
    aliases = {
        name: unique_column_name(rows, f"extra_{name}") for name in extra.columns
    }
    matches = [value.eqNullSafe(F.col(aliases[name])) for name, value in keys.items()]
    return (
        rows.join(extra.toDF(*aliases.values()), matches, "left")
        .withColumns({name: F.col(aliases[name]) for name in added})
        .drop(*aliases.values())
    )


def with_text_columns(
    rows: DataFrame,
    compute: Callable[[pa.Array], Columns],
    schema: str,
    text: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns that `compute` derives from slices of whole texts, given as bytes.

    Only the text goes to Python and only the new columns come back. There is no shuffle.
    """
    record = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(record)

    def analyse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from (
            _to_record_batch(compute(texts), arrow_schema).to_struct_array()
            for batch in batches
            for texts in iter_text_slices(batch, slice_bytes)
        )
        _release_memory()

    # The mark keeps the optimiser from running the function again for a filter on its result.
    analysed = F.arrow_udf(analyse, record).asNondeterministic()(text_bytes(text))
    name = unique_column_name(rows, "analysed")
    fields = {field: F.col(name)[field] for field in record.names}
    return rows.withColumn(name, analysed).withColumns(fields).drop(name)


def map_batches(
    rows: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """`mapInArrow` for a function that yields plain arrays, which are cast to the schema."""
    record = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(record)

    def typed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (
            _to_record_batch(columns, arrow_schema) for columns in compute(batches)
        )
        _release_memory()

    typed.__name__ = getattr(compute, "func", compute).__name__
    return rows.mapInArrow(typed, record)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    compute: Callable[[pa.Table], Columns],
    schema: str,
    batch_rows: int,
) -> DataFrame:
    """Apply `compute` to tables of whole groups with about `batch_rows` rows, sorted by the keys.

    Unlike `applyInArrow`, this costs nothing per group. The keys must be numbers without nulls,
    and the caller must have bounded the size of a group.
    """

    def by_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return map(compute, _rebatch_by_group(batches, keys, batch_rows))

    return map_batches(
        rows.repartition(*keys).sortWithinPartitions(*keys), by_groups, schema
    )


def find_group_starts(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """The first row of each run of equal keys."""
    changes = np.zeros(len(table), bool)
    changes[:1] = True
    for key in keys:
        values = table[key].to_numpy()
        changes[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(changes)


def iter_text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of whole texts, each with under `size` bytes before its last text."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    cuts = [*np.flatnonzero(np.diff(starts // size, prepend=-1)), len(texts)]
    return (texts[start:end] for start, end in zip(cuts, cuts[1:]))


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], rows: int
) -> Iterator[pa.Table]:
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        starts, done = find_group_starts(table, keys), 0
        while (place := np.searchsorted(starts, done + rows)) < len(starts):
            yield table[done : starts[place]]
            done = starts[place]
        pending = table[done:].to_batches()
    if sum(map(len, pending)):
        yield pa.Table.from_batches(pending)


def _release_memory() -> None:
    """Return freed memory to the system. Workers outlive their tasks and would keep their peak."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values := columns[field.name], pa.Array)
            else pa.array(values, field.type)
        )
        for field in schema
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
