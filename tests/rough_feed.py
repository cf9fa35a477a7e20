"""Synthetic edge-case rows that rarely or never occur in normal traffic data."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from roadwatch.schema import INT_MAX, INT_MIN, TABLE_SCHEMAS
from tests import golden
from tests.helpers import Report, make_arrow_table, make_crossing, make_report, stop

LAST_S = 21599


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    """Copy the tables in `source_dir` to `target_dir`, prepending the edge-case rows."""
    reports = make_edge_case_reports(random.Random(7))
    edge_case_rows = {
        "position_reports": reports,
        "report_lines": make_edge_case_lines(reports),
        "registrations": [
            (9_000_001, 2, INT_MIN, 1, "old", "car"),
            (9_000_003, 2, 30, None, None, None),
            (9_000_002, 2, 30, 2, "lost the tie", "van"),
            *2 * [(9_000_004, 31, 871, 3, "one second late", "car")],
            (9_000_005, 900, INT_MAX, 4, " Last  Minute ", "car"),
        ],
        "incident_log": [
            *2 * [(9_000_001, 7500, 21, None, 10, None, "crash", None)],
            (9_000_002, 7500, None, 0, 10, None, "crash", ""),
            (9_000_003, 7500, 21, 0, 11, None, "Crash", "not a known kind"),
            (9_000_004, INT_MAX, INT_MAX, INT_MIN, INT_MAX, 901, "breakdown", None),
        ],
        "limit_changes": [
            (9_000_001, 1, 0, 53, INT_MIN, 50, None),
            (9_000_003, 1, 0, 53, 240, None, "cleared"),
            (9_000_002, 1, 0, 53, 240, 10, "lost the tie"),
            *2 * [(9_000_004, 1, 0, 10, 60, 120, "raised")],
            (9_000_005, 21, 0, 10, 7300, -5, None),
        ],
        "control_zones": [
            (901, "reversed", 56, 52, 10),
            (902, "whole highway", 0, 99, 60),
            (903, "off the map", -2, 0, 0),
            (904, "endless", 50, INT_MAX, 60),
        ],
    }
    for name, schema in TABLE_SCHEMAS.items():
        edge_case_table = make_arrow_table(edge_case_rows[name], schema)
        source_table = pq.read_table(source_dir / f"{name}.parquet").cast(
            edge_case_table.schema
        )
        pq.write_table(
            pa.concat_tables([edge_case_table, source_table]),
            target_dir / f"{name}.parquet",
        )


def make_edge_case_reports(rng: random.Random) -> list[Report]:
    rows = [
        *golden.FEED,
        *make_boundary_reports(),
        *make_speeding_packs(rng),
        *make_pile_ups(rng),
        *make_erratic_reports(rng),
    ]
    rows += 3000 * [make_report(3599, 905, 280000, spd=99)]
    rows += [
        make_report(100, 906)._replace(**{name: None}) for name in Report._fields[:8]
    ]
    # Traverse the whole highway at one segment per report, beginning two segments before its start.
    rows += [
        make_report(9000 + 30 * n, 907, 5280 * (n - 2), xway=23) for n in range(102)
    ]
    # Add a stop whose reports are hours apart, and a wrong-way trip that crosses an hour boundary.
    rows += stop(908, [100, 3000, 11000, 18100])
    rows += [make_report(3500 + 30 * n, 909, 90000 - 400 * n) for n in range(8)]
    return [
        row._replace(received_s=min(max(row.received_s, 0), LAST_S)) for row in rows
    ]


def make_boundary_reports() -> list[Report]:
    """Build reports with 32-bit boundary values to expose integer overflow."""
    extreme_location = {"xway": INT_MAX, "dir": INT_MIN, "seg": INT_MAX}
    boundary_positions = [INT_MIN, -1, 0, 1, INT_MAX]
    return [
        *make_crossing(900, 900, start_s=INT_MAX - 960, spd=INT_MAX),
        *stop(
            901, range(INT_MAX - 150, INT_MAX + 1, 30), pos=INT_MIN, **extreme_location
        ),
        *stop(2**40, range(INT_MIN, INT_MIN + 151, 30), pos=INT_MAX, spd=INT_MIN),
        *[
            make_report(500 + n // 4, 903, pos, seg=52 + n)
            for n, pos in enumerate(boundary_positions)
        ],
        *[make_report(600, vid, spd=5, **extreme_location) for vid in (-1, -2, -3)],
    ]


def make_speeding_packs(rng: random.Random) -> list[Report]:
    """Generate closely spaced high-speed crossings that form a variety of vehicle packs."""
    return [
        row
        for vid in range(1000, 1070)
        for row in make_crossing(
            vid, rng.randint(900, 1100), rng.randint(-400, 400), xway=20
        )
    ]


def make_pile_ups(rng: random.Random) -> list[Report]:
    """Generate repeated stops at a few positions, often just within pile-up range of each other."""
    rows = []
    for vid in range(1100, 1112):
        time_s = 7000 + 30 * rng.randrange(20)
        for _ in range(10):
            times = range(time_s, time_s + 30 * rng.randint(4, 9), 30)
            pos = 53000 + rng.choice([0, 0, 1, 2000, 5280, 5281, 10560])
            rows += stop(vid, times, pos=pos, xway=21, dir=rng.choice([0, 0, 1]))
            time_s = times[-1] + 30 * rng.randint(1, 12)
    return rows


def make_erratic_reports(rng: random.Random) -> list[Report]:
    """Generate position jumps in the corridor, with timestamp ties, late arrivals and gaps near each threshold."""
    rows = []
    for vid in range(1200, 1206):
        time_s = 3000
        for _ in range(500):
            time_s += rng.choice(
                [0, 0, 0, 1, 1, 2, 5, 10, 29, 30, 31, 60, 61, 90, 120, 121]
            )
            overrides = {
                "spd": rng.choice([0, 30, 90, 91, 101]),
                "xway": rng.choice([22, 22, 22, -1]),
                "lane": rng.randint(0, 4),
                "dir": rng.choice([vid % 2] * 9 + [2]),
                "received_s": time_s
                + rng.choice([0, 0, 0, -1, 1, 30, 59, 60, 61, 600, 4000]),
            }
            for _ in range(rng.choice([1, 1, 3])):
                rows.append(
                    make_report(
                        time_s, vid, 274560 + 1320 * rng.randrange(20), **overrides
                    )
                )
    return rows


def make_edge_case_lines(reports: list[Report]) -> list[tuple]:
    """Return the malformed lines, the serialized reports, then corrections for some of the reports."""
    lines = [
        (0, text)
        for text in sorted(
            golden.LINE_VERDICTS, key=lambda text: text or "", reverse=True
        )
    ]
    lines += [(row.received_s, row.line()) for row in reports]
    corrections = [row._replace(lane=9) for row in reports[::7]]
    lines += [(row.received_s + n % 3, row.line()) for n, row in enumerate(corrections)]
    return [
        (9_000_000 + n, f"odd_{n // 1000}.csv", received_s, text)
        for n, (received_s, text) in enumerate(lines)
    ]
