"""Parse the text feed: one report per line, as eight comma-separated 32-bit integers.

Lines are read as plain text and validated with native expressions. Spark's CSV reader would accept
quotes and empty fields, skip blank lines and miss malformed values in pruned columns.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions.numbers import explode_literals
from roadwatch.operators.joins import broadcast_if_small
from roadwatch.schema import REPORT_SCHEMA
from roadwatch.sources.scratch import checkpoint
from roadwatch.sources.tables import file_stream_reader

# Eight optionally signed integers in ASCII digits, with any number of trailing commas.
LINE_PATTERN = r"\A[+-]?[0-9]++(?:,[+-]?[0-9]++){7},*+\z"

# Message prefix for each error type. The invalid line is appended to it.
ARITY_ERROR = "Invalid record "
FIELD_ERROR = "Invalid field: "

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
COMPRESSED_FILE_PATTERN = r"\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)$"


class InvalidLineError(ValueError):
    """Raised when a job in strict mode reads an invalid line. The message includes the line."""


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, or a directory recursively, into rows of `file_name` and `raw_line`."""
    return as_lines(
        _with_file_metadata(
            spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
        )
    )


def read_text_stream(
    spark: SparkSession, input_dir: str, max_files: int | None = None
) -> DataFrame:
    """Stream text files from `input_dir`. Pass each micro-batch to `as_lines`."""
    return _with_file_metadata(
        file_stream_reader(spark, max_files).text(input_dir, lineSep="\n")
    )


def as_lines(df: DataFrame) -> DataFrame:
    """Return `file_name` and `raw_line` exactly as written. `df` must contain whole files.

    Lines end in LF or CRLF; a carriage return anywhere else is part of the line. So is a leading
    byte order mark (BOM), which Spark's reader strips. It is detected as a three-byte difference
    between file size and bytes read, and restored. It cannot be detected in compressed files.
    """
    df = df.withColumn("row", F.monotonically_increasing_id())
    bom_files = checkpoint(
        df.groupBy("file_name", "file_size", "split")
        .agg(
            F.min("row").alias("row"), F.sum(F.octet_length("value") + 1).alias("read")
        )
        .groupBy("file_name", "file_size")
        .agg(F.min_by("row", "split").alias("row"), F.sum("read").alias("read"))
        # The difference is two bytes if the file has no trailing newline.
        .filter((F.col("file_size") - F.col("read")).isin(2, 3))
    ).filter(~F.col("file_name").rlike(COMPRESSED_FILE_PATTERN))
    if not bom_files.isEmpty():
        bom_rows = broadcast_if_small(
            bom_files.select("row", F.lit(BYTE_ORDER_MARK).alias("mark"))
        )
        df = df.join(bom_rows, "row", "left").withColumn(
            "value", F.concat_ws("", "mark", "value")
        )
    value = F.col("value")
    line = F.when(value.endswith("\r"), F.left(value, F.length(value) - 1)).otherwise(
        value
    )
    return df.select("file_name", line.alias("raw_line"))


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate `raw_line`, adding `verdict`, `error` and the eight report fields.

    `verdict` is 'ok', 'arity' for a wrong field count, or 'field' for a field that is not a 32-bit
    integer. A null line is treated as empty. The report fields are null for invalid lines.
    """
    line = F.coalesce("raw_line", F.lit(""))
    tokens = F.split(F.rtrim(line, F.lit(",")), ",")
    numbers = F.when(line.rlike(LINE_PATTERN), tokens.try_cast("array<int>"))
    # Values that overflow 32 bits are cast to null, and nulls sort first.
    valid = F.get(F.sort_array("numbers"), 0).isNotNull()
    arity_matches = F.size(tokens) == len(REPORT_SCHEMA)
    error_message = F.concat(
        F.when(arity_matches, FIELD_ERROR).otherwise(ARITY_ERROR), line
    )
    report_cols = [
        F.when(F.col("valid"), F.get("numbers", index))
        .cast(field.dataType)
        .alias(field.name)
        for index, field in enumerate(REPORT_SCHEMA)
    ]
    return (
        # Filters are not pushed down through a generator, so each line is parsed only once.
        lines.withColumn("numbers", explode_literals(numbers))
        .withColumn("valid", valid)
        .select(
            *lines.columns,
            F.when(valid, "ok")
            .when(arity_matches, "field")
            .otherwise("arity")
            .alias("verdict"),
            F.when(~valid, error_message).alias("error"),
            *report_cols,
        )
    )


def is_valid() -> Column:
    """Return a predicate matching lines that passed validation."""
    return F.col("verdict") == "ok"


def require_valid(validated: DataFrame) -> DataFrame:
    """Make any query over `validated` fail on an invalid line, whichever columns it selects."""
    return validated.filter(
        F.when(is_valid(), True).otherwise(F.raise_error(F.col("error")))
    )


def clear_valid_raw_lines(validated: DataFrame) -> DataFrame:
    """Null out `raw_line` on valid rows before writing, as the parsed fields make it redundant."""
    return validated.withColumn("raw_line", F.when(~is_valid(), F.col("raw_line")))


def escape_raw_line(line_col: str = "raw_line") -> Column:
    """Escape line breaks so that a line's validation result survives a text file round trip.

    An embedded line break would split the record. It is replaced with an escape sequence, which
    still fails validation.
    """
    line = F.coalesce(line_col, F.lit(""))
    for character in "\n\r":
        line = F.replace(
            line, F.lit(character), F.lit(character.encode("unicode_escape").decode())
        )
    return line


def _with_file_metadata(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "value",
        "_metadata.file_path AS file_name",
        "_metadata.file_size",
        "_metadata.file_block_start AS split",
    )
