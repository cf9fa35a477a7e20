"""Small inputs with hand-calculated expected results, covering both sides of each boundary."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest

from roadwatch.plans.catalog import QUERIES
from roadwatch.schema import TABLE_SCHEMAS
from tests.helpers import (
    make_arrow_table,
    to_multiset,
    make_crossing,
    make_report,
    stop,
)

EXAMPLES = {}


def example(query, reports, expected, **other_tables):
    EXAMPLES[query] = ({"position_reports": reports, **other_tables}, expected)


def make_accident_reports(vid, start_s=0, **overrides):
    """Return four stationary reports that produce one alert and one 90 s episode from `start_s`."""
    return stop(vid, range(start_s, start_s + 120, 30), **overrides)


def make_moving_reports(vid, positions, every_s=30, **overrides):
    return [
        make_report(every_s * n, vid, pos, **overrides)
        for n, pos in enumerate(positions)
    ]


def drop_rows_at(rows, *indices):
    return [row for index, row in enumerate(rows) if index not in indices]


# A crossing in steps of 900 m has 30 reports in the corridor, takes 870 s and averages 67 mph.
# Steps of 1200 m give 22 reports, 630 s and 89 mph; steps of 830 m give 32, 930 s and 60 mph.

example(
    "corridor_reports",
    [make_report(-1, 1, seg=seg) for seg in (51, 52, 52, 57)]
    + [make_report(0, 2, seg=52, dir=7), make_report(0, 3, seg=56, lane=None)],
    2 * [(-1, 1, 65, 1, 1, 0, 52, 53000, 0, datetime.fromtimestamp(-1, timezone.utc))]
    + [(0, 2, 65, 1, 1, 7, 52, 53000, 4, datetime.fromtimestamp(0, timezone.utc))],
)
example(
    "deduped_reports",
    [make_report(0, 1, spd=spd) for spd in (70, 60, 60)]
    + [make_report(0, 1, spd=10, received_s=5)],
    [(*make_report(0, 1, spd=60), 4, 3)],
)
example(
    "speeding_episodes",
    [
        make_report(0, 1, spd=91),
        make_report(10, 1, spd=90),
        *2 * [make_report(30, 1, spd=99, seg=11)],
    ]
    + [make_report(61, 1, spd=92), make_report(61, 1, spd=93, dir=1)],
    [
        (1, 1, 0, 0, 30, 10, 11, 3, 99),
        (1, 1, 0, 61, 61, 10, 10, 1, 92),
        (1, 1, 1, 61, 61, 10, 10, 1, 93),
    ],
)
example(
    "vehicle_offence_summary",
    [
        *make_crossing(1, 900),
        make_report(2000, 1, spd=95),
        *2 * [make_report(5, 2, spd=91)],
        *make_accident_reports(3),
    ],
    [
        (1, 1, 0, 1, 95, 67, 0, 2000, 1),
        (2, 2, 0, 0, 91, None, 5, 5, 1),
        (3, 0, 1, 0, None, None, 0, 90, 3),
    ],
)
example(
    "highway_report_rollup",
    [
        *make_crossing(1, 900, start_s=3000),
        make_report(0, 1, spd=91),
        *make_accident_reports(2, 3540, dir=1),
    ],
    [
        (1, 0, 0, 21, 1, 0, 0, 1),
        (1, 0, 1, 13, 0, 0, 1, 1),
        (1, 1, 0, 2, 0, 1, 0, 0),
        (1, 1, 1, 2, 0, 0, 0, 0),
        (1, 0, None, 34, 1, 0, 1, 1),
        (1, 1, None, 4, 0, 1, 0, 0),
        (1, None, None, 38, 1, 1, 1, 1),
        (None, None, None, 38, 1, 1, 1, 1),
    ],
)
example(
    "speed_limit_sweep",
    [
        *make_crossing(1, 900),
        *make_crossing(2, 830),
        *2 * [make_report(0, 3, spd=80)],
        make_report(0, 4, spd=71),
    ],
    [
        ("speed", 70, 3, 2),
        ("speed", 75, 2, 1),
        *(("speed", n, 0, 0) for n in range(80, 101, 5)),
    ]
    + [
        ("average_speed", 50 + 5 * n, k, k) for n, k in enumerate([2, 2, 1, 1, 0, 0, 0])
    ],
)
example(
    "posted_limit_fines",
    [
        make_report(time_s, 1, spd=spd)
        for time_s in (99, 100, 200)
        for spd in (60, 61, 91)
    ],
    [
        (99, 1, 1, 10, 0, 91, 90, None),
        (100, 1, 1, 10, 0, 61, 60, 3),
        (100, 1, 1, 10, 0, 91, 60, 3),
        (200, 1, 1, 10, 0, 91, 90, 1),
    ],
    limit_changes=[
        (1, 1, 0, 10, 200, None),
        (2, 1, 0, 10, 100, 40),
        *2 * [(3, 1, 0, 10, 100, 60)],
    ],
)
example(
    "zone_avg_speed_fines",
    [*make_crossing(1, 900), *make_moving_reports(2, [0, 1200])],
    [
        (1, 0, 870, 1, 1, 0, 67, 66),
        (2, 0, 150, 1, 1, 0, 67, 50),
        (6, 0, 30, 2, 1, 0, 89, 80),
    ],
    control_zones=[
        (1, "whole", 52, 56, 66),
        (2, "short", 52, 52, 50),
        (3, "at the limit", 52, 56, 67),
        (4, "not enforced", 52, 56, None),
        (5, "reversed", 56, 52, 10),
        (6, "first", 0, 0, 80),
    ],
)
example(
    "corridor_site_survey",
    [
        *make_crossing(1, 900),
        *make_crossing(2, 830)[:32],
        *drop_rows_at(make_crossing(3, 1200)[:22], 10),
    ],
    [(1, 0, 52, 2, 1, 67), (1, 0, 53, 1, 1, 67)],
)
example(
    "escaped_avg_speed_fines",
    [*make_crossing(1, 900), *make_crossing(2, 830), *make_crossing(3, 800)]
    + [
        *drop_rows_at(make_crossing(4, 900), 9, 10),
        *drop_rows_at(make_crossing(5, 900), 9, 10, 11),
    ],
    [(0, 930, 2, 1, 0, 60, 61.889, "truncation"), (0, 870, 4, 1, 0, 67, 67.108, "gap")],
)
example(
    "corridor_u_turns",
    [
        make_report(30 * n, 1, seg=seg, dir=int(n > 2))
        for n, seg in enumerate([52, 53, 54, 53, 52])
    ]
    + [make_report(30 * n, 2, seg=min(52 + n, 56), dir=9 * (n == 5)) for n in range(6)]
    + [make_report(0, 3, seg=52), make_report(31, 3, seg=52, dir=1)],
    [(1, 0, 120, 3, 2, True), (2, 0, 150, 5, 1, False)],
)
example(
    "overlapping_fines",
    [
        *make_crossing(1, 900),
        *make_crossing(2, 900),
        *2 * [make_report(870, 1, seg=54, spd=95, xway=3)],
    ]
    + [
        make_report(0, 1, seg=54, spd=91),
        make_report(871, 1, seg=54, spd=99),
        make_report(5, 1, spd=99),
    ]
    + [make_report(5, 1, seg=54, spd=99, dir=1)],
    [(0, 870, 1, 1, 0, 67, 3, 95), (0, 870, 2, 1, 0, 67, 0, None)],
)
example(
    "stopped_vehicle_runs",
    [
        *make_accident_reports(1),
        *stop(2, [0, 60, 120, 9000]),
        *make_accident_reports(3),
        *stop(3, [30]),
    ]
    + [*stop(4, [0, 30, 90, 120]), make_report(60, 4, 53001)],
    [
        (0, 90, 1, 1, 10, 0, 53000, 4, True),
        (0, 9000, 2, 1, 10, 0, 53000, 4, False),
        (0, 90, 3, 1, 10, 0, 53000, 4, True),
    ],
)
example(
    "multi_vehicle_accidents",
    [
        *make_accident_reports(10),
        *make_accident_reports(9, 90, lane=2),
        *make_accident_reports(2, 180),
        *make_accident_reports(3, 271),
    ]
    + make_accident_reports(4, pos=53001),
    [(1, 0, 53000, 0, 270, 10, 3, "2,9,10")],
)
example(
    "accident_speed_impact",
    [
        *make_accident_reports(1, 600),
        *make_accident_reports(2, 600, pos=53001),
        *make_accident_reports(3, 600, dir=1),
    ]
    + [
        make_report(-1, 4, 50000),
        make_report(0, 4, 47720, spd=60),
        make_report(599, 4, 47721, spd=30),
    ]
    + [
        make_report(600, 5, 47720, spd=10),
        make_report(690, 5, 52999, spd=20),
        make_report(691, 6, 50000),
    ]
    + [make_report(300, 1, 50000, spd=90), make_report(650, 7, 50000, spd=101)],
    [
        (1, 1, 0, 53000, 600, 690, 2, 45.0, 2, 15.0, 1),
        (2, 1, 0, 53001, 600, 690, 2, 60.0, 5, 4.0, 2),
        (3, 1, 1, 53000, 600, 690, 0, None, 0, None, 0),
    ],
)
example(
    "speed_before_accident",
    [
        *make_crossing(1, 900),
        *make_accident_reports(1, 2670),
        *make_crossing(2, 900),
        *make_accident_reports(2, 2671),
    ]
    + [make_report(2369, 1, 1, spd=99), make_report(2370, 1, 2, spd=95)]
    + [make_report(2500, 1, 3, spd=20), make_report(2500, 1, 3, spd=30)],
    [
        (1, 1, 0, 53000, 2670, 3, 1, 95, 30, True),
        (2, 1, 0, 53000, 2671, 0, 0, None, None, False),
    ],
)
example(
    "incident_detection_check",
    [*make_accident_reports(1), *make_accident_reports(2, 30, dir=1)],
    [
        (1, "crash", 1, 90, 600),
        (2, "breakdown", 2, 90, -60),
        *((entry_id, "crash", 0, None, None) for entry_id in (3, 4, 5)),
    ],
    incident_log=[
        *2 * [(1, 690, 1, 0, 11, None, "crash")],
        (2, 30, 1, None, 9, None, "breakdown"),
        (3, 691, 1, 0, 10, None, "crash"),
        (4, 50, 1, 0, 12, None, "crash"),
        (5, 50, 1, 0, None, None, "crash"),
        (6, 50, 1, 0, 10, None, "debris"),
    ],
)
example(
    "accident_black_spots",
    [
        *make_accident_reports(1),
        *make_accident_reports(1, 900),
        *make_accident_reports(2, seg=3),
        make_report(0, 3, seg=3),
    ]
    + [*make_accident_reports(4, seg=7), *make_accident_reports(5, seg=6, dir=1)],
    [
        (1, 0, 10, 2, 180, 1, 2000.0, 1),
        (1, 0, 7, 1, 90, 1, 1000.0, 2),
        (1, 1, 6, 1, 90, 1, 1000.0, 3),
        (1, 0, 3, 1, 90, 2, 500.0, 4),
    ],
)
example(
    "wrong_way_runs",
    [
        *make_moving_reports(1, [9049, 9000, 8950, 7450, 7000, 5499]),
        *make_moving_reports(2, [0, 99, 198, 297], dir=2),
    ]
    + [
        *make_moving_reports(3, [900, 800, 700]),
        *make_moving_reports(4, [900, 800, 700, 600], every_s=31),
    ],
    [(1, 30, 120, 1, 0, 9000, 7000, 3), (2, 0, 90, 1, 2, 0, 297, 3)],
)
example(
    "unit_cadence",
    [*stop(1, [0, 0, 29, 58, 88, 119, 150, 450, 751]), *stop(2, [0, 301])],
    [(1, 6, 2, 3, 29)],
)
example(
    "coverage_gaps",
    [
        *stop(1, [0, 30, 61, 361, 662]),
        make_report(0, 2, lane=4),
        make_report(40, 2),
        make_report(70, 2, seg=11),
    ]
    + [make_report(100, 2, dir=1)],
    [(1, 0, 10, 4, 2, 0.5, 300)],
)
example(
    "feed_outages",
    [*stop(1, [0, 300]), *stop(None, [300, 301, 601, None], received_s=601)]
    + [
        make_report(600, 2, received_s=700),
        *stop(3, [0, 1000], xway=0),
        *stop(4, [0, 1000], xway=-1),
    ],
    [(1, 300, 601, 2), (0, 0, 1000, 0)],
)
example(
    "cloned_vehicle_ids",
    [*make_moving_reports(1, [101, 2002, 3902, 2001]), *2 * [make_report(0, 1, 0)]]
    + [
        *make_moving_reports(2, [0, 9000, 0]),
        *make_moving_reports(3, [0, 9000, 0, 9000], every_s=61),
    ],
    [(1, 5, 3, 0, 90)],
)
example(
    "speedometer_bias",
    [
        *make_crossing(1, 900, spd=67)[:11],
        *make_crossing(2, -900, spd=60)[:12],
        *make_crossing(3, 900)[:10],
    ]
    + [*make_crossing(4, 900, spd=100), *make_crossing(5, 900, every_s=29)]
    + make_moving_reports(
        6, [1500 * (n // 2) + 600 * (n % 2) for n in range(11)], spd=60
    ),
    [(1, 10, 0.998, False), (2, 11, 0.894, True), (6, 10, 1.118, True)],
)
example(
    "late_drop_effects",
    [*stop(1, [0, 30, 60]), *stop(1, [90], received_s=121), *stop(2, [0, 30, 60])]
    + [
        *stop(2, [90], received_s=120),
        *make_accident_reports(3),
        make_report(45, 3, 1, received_s=500),
    ]
    + [
        *drop_rows_at(make_crossing(4, 900), 10),
        make_crossing(4, 900, received_s=361)[10],
    ]
    + [
        *drop_rows_at(make_crossing(5, 900), 10),
        make_crossing(5, 900, received_s=360)[10],
    ],
    [
        ("accidents", 1, 0, 0, 90, 1, 0),
        ("accidents", 3, 0, 0, 90, 0, 1),
        ("avgspeedfines", 4, 0, 0, 870, 1, 0),
    ],
)
example(
    "lateness_allowance_curve",
    [
        make_report(100, 1),
        make_report(0, 2, received_s=100),
        *stop(3, [40, 41], received_s=101),
    ],
    [(1, 1, 4, 2, 0.5), (1, 30, 4, 2, 0.5), (1, 60, 4, 1, 0.25)]
    + [(1, allowance_s, 4, 0, 0.0) for allowance_s in (120, 300, 600, 1800, 3600)],
)
example(
    "trips",
    [
        make_report(0, 1, 9000, lane=0, dir=1),
        make_report(120, 1, 5000, lane=4, dir=1, spd=80),
    ]
    + [make_report(120, 1, 4999, dir=1), make_report(241, 1, 100, dir=1)],
    [
        (1, 1, 1, 0, 120, 1, 0, 4000, 3, 80, True),
        (1, 1, 1, 241, 241, 0, 0, 0, 1, 65, False),
    ],
)
example(
    "origin_destination_flows",
    [
        *stop(1, [0, 1000], lane=0),
        *stop(1, [30, 1090], lane=4),
        *stop(2, [0, 30], lane=0),
    ]
    + [make_report(0, 3, lane=0), make_report(50, 3, lane=4, seg=11)],
    [(1, 0, 10, 10, 2, 1, 60.0, 30), (1, 0, 10, 11, 1, 1, 50.0, 50)],
)
example(
    "corridor_travel_times",
    [
        *make_crossing(1, 900),
        *make_crossing(2, 1200, start_s=899),
        *make_crossing(3, 830, start_s=-1),
    ],
    [(1, 0, 0, 2, 750.0, 630, 870), (1, 0, -900, 1, 930.0, 930, 930)],
)
example(
    "congestion_clusters",
    [
        make_report(time_s, vid, seg=seg, spd=spd)
        for time_s, seg, spd in [
            (0, 5, 30),
            (599, 4, 10),
            (600, 3, 39),
            (900, 2, 40),
            (0, 7, 20),
        ]
        for vid in (1, 2)
    ]
    + [*stop(3, [0, 30], seg=6), make_report(0, 4, seg=6, spd=-1)],
    [(1, 0, 0, 5, 900, 3, 5, 3, 10.0), (1, 0, 0, 7, 300, 7, 7, 1, 20.0)],
)
example(
    "approx_speed_percentiles",
    [make_report(0, 1, spd=spd) for spd in (0, 101, *range(10, 91, 10))]
    + [make_report(0, 2, lane=0), make_report(0, 2, lane=4)],
    [(1, 0, 10, 9, 50, 80, 90)],
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected queries concurrently, each on its own directory of example tables."""

    def run_query(query, input_dir):
        for name, rows in EXAMPLES[query][0].items():
            pq.write_table(
                make_arrow_table(rows, TABLE_SCHEMAS[name]),
                input_dir / f"{name}.parquet",
            )
        return QUERIES[query](spark, str(input_dir)).toArrow().to_pylist()

    tests = [test for test in request.session.items if test.module is request.module]
    queries = [test.callspec.params["query"] for test in tests]
    pool = ThreadPoolExecutor(5)
    yield {
        query: pool.submit(run_query, query, tmp_path_factory.mktemp(query))
        for query in queries
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", EXAMPLES)
def test_query_matches_worked_example(results, query):
    rows = [
        [
            round(value, 3) if isinstance(value, float) else value
            for value in row.values()
        ]
        for row in results[query].result()
    ]
    assert to_multiset(rows) == to_multiset(EXAMPLES[query][1])
