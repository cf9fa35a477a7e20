"""Reading and validating text lines. The malformed lines are synthetic test data."""

import gzip

import pytest
from pyspark.errors import SparkRuntimeException

from roadwatch.schema import REPORT_SCHEMA
from roadwatch.sources.text_feed import (
    escape_raw_line,
    validate_lines,
    read_lines,
    require_valid,
)
from tests import golden
from tests.helpers import to_multiset, make_df


def create_raw_lines_df(spark, lines):
    return make_df(spark, [(line,) for line in lines], "raw_line string")


@pytest.fixture(scope="module")
def judged(spark):
    return {
        row.raw_line: row
        for row in validate_lines(
            create_raw_lines_df(spark, golden.LINE_VERDICTS)
        ).collect()
    }


def test_validation_verdicts_match_golden_data(judged):
    assert {line: row.verdict for line, row in judged.items()} == golden.LINE_VERDICTS


def test_error_messages_include_raw_line(judged):
    assert judged["4,2,3,4,1,0,7,"].error == "Invalid record 4,2,3,4,1,0,7,"
    assert judged["6,2, 3,4,1,0,7,8"].error == "Invalid field: 6,2, 3,4,1,0,7,8"
    assert judged[None].error == "Invalid record "
    assert judged["1,2,3,4,1,0,7,8"].error is None


def test_fields_are_parsed_only_for_valid_lines(judged):
    assert [
        judged["+3,002,-3,4,1,0,7,8"][name] for name in REPORT_SCHEMA.names[:3]
    ] == [3, 2, -3]
    invalid = [row for row in judged.values() if row.verdict != "ok"]
    assert {row[name] for row in invalid for name in REPORT_SCHEMA.names} == {None}


def test_strict_mode_fails_on_invalid_unselected_column(spark):
    strict_df = require_valid(
        validate_lines(
            create_raw_lines_df(spark, ["1,2,3,4,1,0,7,8", "8,2,3,4,x,0,7,8"])
        )
    )
    with pytest.raises(SparkRuntimeException, match="Invalid field: 8,2,3,4,x,0,7,8"):
        strict_df.select("vid").collect()


def test_read_lines_handles_line_endings_and_compressed_files(spark, tmp_path):
    (tmp_path / "plain.csv").write_bytes(b"unix\nwindows\r\n\nbare\rreturn\nunfinished")
    (tmp_path / "day").mkdir()
    (tmp_path / "day" / "packed.csv.gz").write_bytes(gzip.compress(b"packed\n"))
    lines = read_lines(spark, str(tmp_path)).collect()
    assert sorted(
        (row.file_name.rpartition("/")[2], row.raw_line) for row in lines
    ) == [
        ("packed.csv.gz", "packed"),
        *[
            ("plain.csv", line)
            for line in ("", "bare\rreturn", "unfinished", "unix", "windows")
        ],
    ]


def test_round_trip_through_single_line_files_preserves_verdicts(spark, tmp_path):
    feed_dir = str(tmp_path / "feed")
    escaped_df = create_raw_lines_df(spark, golden.LINE_VERDICTS).select(
        escape_raw_line()
    )
    escaped_df.write.option("maxRecordsPerFile", 1).text(feed_dir)
    verdicts = validate_lines(read_lines(spark, feed_dir)).select("verdict")
    assert to_multiset(verdicts) == to_multiset(
        (verdict,) for verdict in golden.LINE_VERDICTS.values()
    )
