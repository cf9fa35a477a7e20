"""Aggregate the traffic upstream of each location over that location's own time interval.

In a traffic queue every stop has its own location and interval, and nearly all of them match the
same reports. A direct join, even per distinct interval, would be quadratic in the queue length.

Intervals are therefore grouped by their pivot: the second in the interval that is divisible by the
highest power of two. A report is near at most one pivot per power. Within a group, a report falls
in an interval if its `back` or `forth` offset from the pivot does not exceed the interval's, which
makes each total a prefix sum. The two offsets are indexed by a 2D Fenwick tree, and each cell is
aggregated with a running sum along the road. Row replication is thus only logarithmic in the
interval length, or log-squared for vehicles that report on both sides of a pivot. A group whose
intervals are all equal has a single cell.

This replication is only worthwhile in a queue. When few locations share a stretch and a pivot, each
forms its own group, identified by `part`, and its traffic is aggregated directly.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions.numbers import explode_buckets, explode_literals, wide
from roadwatch.functions.road import directional_position, stretch_index
from roadwatch.operators.ahead import STRETCH
from roadwatch.operators.joins import range_join
from roadwatch.operators.multisets import union_by_name
from roadwatch.sources.scratch import checkpoint_to_parquet

METRIC_COLUMNS = ("n_reports", "sum_spd", "n_vehicles")

SIDES = ("back", "forth")
CELL_KEYS = (*STRETCH, "pivot_s", "part", *SIDES)
GROUP_KEYS = (*STRETCH, "pivot_s", "part", "max_back", "max_forth")

# Roughly the number of Fenwick cells a report is replicated to for intervals of a few minutes.
FEW_PLACES = 8


def with_upstream_traffic(
    locations: DataFrame, reports: DataFrame, max_distance_m: int
) -> DataFrame:
    """Add `n_reports`, `sum_spd` and distinct `n_vehicles` to each of the distinct locations.

    A location has `xway`, `dir`, `pos` and an interval from `from_s` to `until_s`, inclusive. The
    metrics cover the reports in that interval that are 1 to `max_distance_m` metres upstream.
    Locations with an empty interval are dropped.
    """
    exponent_sql = "length(bin((bigint(from_s) - 1) ^ until_s)) - 1"
    pivot_window = Window.partitionBy(*STRETCH, "pivot_s")
    location_rank = F.dense_rank().over(pivot_window.orderBy("at", *SIDES))
    keyed_locations = locations.filter("from_s <= until_s").withColumns(
        {
            "at": directional_position("pos"),
            "stretch": stretch_index("pos", max_distance_m),
            "pivot_s": F.expr(
                f"shiftleft(shiftright(bigint(until_s), {exponent_sql}), {exponent_sql})"
            ),
            "back": F.col("pivot_s") - F.col("from_s"),
            "forth": F.col("until_s") - F.col("pivot_s"),
        }
    )
    keyed_locations = keyed_locations.withColumn(
        "part",
        F.when(F.count("*").over(pivot_window) <= FEW_PLACES, location_rank).otherwise(
            0
        ),
    )
    events = checkpoint_to_parquet(
        _boundary_events(reports, keyed_locations, max_distance_m)
    )
    is_single_location = F.col("part") > 0
    shared_events = events.filter(~is_single_location)
    report_deltas = shared_events.fillna(0, SIDES).withColumns(
        {"n_reports": F.col("sign"), "sum_spd": F.col("sign") * wide("spd")}
    )
    deltas = _sum_deltas(
        union_by_name(report_deltas, _vehicle_count_deltas(shared_events)),
        *GROUP_KEYS,
        *SIDES,
    )
    queries = keyed_locations.select(
        *CELL_KEYS, "at", F.struct(*locations.columns).alias("place")
    )
    for side in SIDES:
        deltas = deltas.withColumn(side, _cells_above(side))
        queries = queries.withColumn(
            side, F.when(is_single_location, 0).otherwise(F.col(side))
        )
        queries = queries.withColumn(side, _cells_below(side))
    running_sum_window = Window.partitionBy(*CELL_KEYS).orderBy("at")
    return (
        union_by_name(
            queries,
            _sum_deltas(deltas, *CELL_KEYS),
            _single_place_totals(events.filter(is_single_location)),
        )
        .withColumns(
            {name: F.sum(name).over(running_sum_window) for name in METRIC_COLUMNS}
        )
        .filter("place IS NOT NULL")
        .groupBy("place")
        .agg(*[F.zeroifnull(F.sum(name)).alias(name) for name in METRIC_COLUMNS])
        .select("place.*", *METRIC_COLUMNS)
    )


def _boundary_events(
    reports: DataFrame, keyed_locations: DataFrame, max_distance_m: int
) -> DataFrame:
    """Return, per group, the positions `at` which a report enters (`sign` 1) and exits (-1) range.

    A stretch is no longer than `max_distance_m`, so a report is in range either from the group's
    first location or through to its last (`onward`). Its offset is null for the opposite side of
    the pivot, and 0 if all of the group's intervals contain the report.
    """
    group_bounds = keyed_locations.groupBy(*STRETCH, "pivot_s", "part").agg(
        *[F.min(name).alias(f"min_{name}") for name in ("at", *SIDES)],
        *[F.max(name).alias(f"max_{name}") for name in ("at", *SIDES)],
    )
    start_pos = directional_position("pos") + 1
    end_pos = directional_position("pos") + max_distance_m
    bucketed_reports = reports.withColumn(
        "stretch", explode_buckets(start_pos, end_pos, max_distance_m)
    )
    time_bounds = (F.expr("pivot_s - max_back"), F.expr("pivot_s + max_forth"))
    offset_s = F.col("time_s") - F.col("pivot_s")
    return (
        range_join(
            bucketed_reports, group_bounds, STRETCH, "time_s", time_bounds, bucket=300
        )
        .filter((start_pos <= F.col("max_at")) & (end_pos >= F.col("min_at")))
        .withColumn("sign", explode_literals(1, -1))
        .withColumn(
            "at",
            F.when(F.col("sign") > 0, F.greatest(start_pos, "min_at")).otherwise(
                end_pos + 1
            ),
        )
        .filter("at <= max_at")
        .select(
            *GROUP_KEYS,
            "vid",
            "spd",
            "at",
            "sign",
            (end_pos >= F.col("max_at")).alias("onward"),
            F.when(offset_s < 0, -offset_s * wide(-offset_s > F.col("min_back"))).alias(
                "back"
            ),
            F.when(offset_s >= 0, offset_s * wide(offset_s > F.col("min_forth"))).alias(
                "forth"
            ),
        )
    )


def _single_place_totals(events: DataFrame) -> DataFrame:
    """Aggregate the metrics for single-location groups, whose reports all map to the first cell."""
    return (
        events.fillna(0, SIDES)
        .groupBy(*CELL_KEYS, "at", "vid")
        .agg(F.count("*").alias("n_reports"), F.sum(wide("spd")).alias("sum_spd"))
        .withColumn("n_vehicles", F.lit(1))
        .transform(_sum_deltas, *CELL_KEYS)
    )


def _vehicle_count_deltas(events: DataFrame) -> DataFrame:
    """Compute the deltas of the distinct count `n_vehicles` along the road.

    Between two of a vehicle's boundary events, only its nearest report on each side of the pivot
    matters. By inclusion-exclusion, the vehicle counts once for each of these that an interval
    contains, minus one if the interval contains both.
    """
    upstream_window = Window.partitionBy(*GROUP_KEYS, "vid").orderBy("at")
    downstream_window = upstream_window.orderBy(F.desc("at")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    vehicle_offsets = events.groupBy(*GROUP_KEYS, "vid", "at").agg(
        *[
            F.min(F.when(F.col("onward"), F.col(side))).alias(f"new_{side}")
            for side in SIDES
        ],
        *[
            F.min(F.when(F.col("sign") < 0, F.col(side))).alias(f"old_{side}")
            for side in SIDES
        ],
    )
    nearest_offsets = {
        side: F.least(
            F.min(f"new_{side}").over(upstream_window),
            F.min(f"old_{side}").over(downstream_window),
        )
        for side in SIDES
    }
    inclusion_exclusion_sql = (
        "stack(3, back, 0L, 1, 0L, forth, 1, back, forth, -1) AS (back, forth, weight)"
    )
    endpoint_deltas_sql = "stack(2, at, weight, next_at, -weight) AS (at, n_vehicles)"
    return (
        vehicle_offsets.withColumns(
            {**nearest_offsets, "next_at": F.lead("at").over(upstream_window)}
        )
        .selectExpr(*GROUP_KEYS, "at", "next_at", inclusion_exclusion_sql)
        .selectExpr(*GROUP_KEYS, *SIDES, endpoint_deltas_sql)
        .dropna()
    )


def _sum_deltas(changes: DataFrame, *keys: str) -> DataFrame:
    sums = changes.groupBy(*keys, "at").agg(
        *[F.sum(name).alias(name) for name in METRIC_COLUMNS]
    )
    return sums.filter(" OR ".join(f"{name} != 0" for name in METRIC_COLUMNS))


def _cells_above(side: str) -> Column:
    """Explode an offset into its Fenwick update cells.

    These are the offset rounded up to a multiple of each power of two, up to the group's maximum.
    """
    exponents_sql = f"sequence(0, IF({side} = 0, 0, length(bin(max_{side}))))"
    cells = F.array_distinct(
        F.expr(f"transform({exponents_sql}, n -> -(-{side} >> n << n))")
    )
    return F.explode(F.filter(cells, lambda cell: cell <= F.col(f"max_{side}")))


def _cells_below(side: str) -> Column:
    """Explode an offset into its Fenwick query cells.

    These are the offset rounded down to a multiple of each power of two. Every offset up to this
    one has exactly one of them among its update cells.
    """
    cells_sql = f"transform(sequence(0, length(bin({side}))), n -> {side} >> n << n)"
    return F.explode(F.array_distinct(F.expr(cells_sql)))
