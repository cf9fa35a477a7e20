"""Tests for model holdout accuracy, temporal leakage and empty or minimal training sets."""

import random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from roadwatch.analytics.traffic import aggregate_segment_traffic
from roadwatch.detection.corridor import find_corridor_crossings
from roadwatch.detection.stops import build_accident_episodes, accidents
from roadwatch.models import (
    anomalies,
    crashes,
    speed_forecast,
    travel_time,
    vehicle_class,
)
from roadwatch.models.profiles import PROFILE_FEATURES, build_driving_profiles
from roadwatch.models.styles import cluster_driving_styles
from roadwatch.plans import learning
from roadwatch.plans.detection import CORRIDOR_CROSSINGS_SQL
from roadwatch.plans.safety import ACCIDENT_EPISODES_SQL
from roadwatch.plans.traffic import SEGMENT_TRAFFIC_SQL
from tests.helpers import (
    to_multiset,
    make_crossing,
    connect_duckdb,
    make_df,
    make_report,
    stop,
)


def test_crashes_score_above_other_stops(spark, rough_tables):
    scored = learning.crash_alert_model(spark, rough_tables).collect()
    labels_sql = f"""
        SELECT vid, xway, dir, pos, time1, EXISTS (
            FROM incident_log i WHERE i.vid = e.vid AND kind = 'crash'
                AND logged_s BETWEEN time1 - 600 AND time1 + 1200)
        FROM ({ACCIDENT_EPISODES_SQL}) e WHERE time1 >= 14400"""
    assert to_multiset(row[:-1] for row in scored) == to_multiset(
        connect_duckdb(rough_tables).sql(labels_sql).fetchall()
    )
    assert all(0 <= row.p_crash <= 1 for row in scored)
    positive_scores = np.array([[row.p_crash] for row in scored if row.is_crash])
    negative_scores = np.array([row.p_crash for row in scored if not row.is_crash])
    assert (
        np.mean(
            (positive_scores > negative_scores)
            + (positive_scores == negative_scores) / 2
        )
        >= 0.8
    )


def test_travel_time_model_beats_median_baseline(spark, rough_tables):
    scored = learning.corridor_time_model(spark, rough_tables).collect()
    conn = connect_duckdb(rough_tables)
    crossings_sql = f"FROM ({CORRIDOR_CROSSINGS_SQL}) WHERE time2 > time1"
    holdout_sql = f"SELECT vid, dir, time1, xway, time2 - time1 {crossings_sql} AND time1 >= 14400"
    assert to_multiset(row[:-1] for row in scored) == to_multiset(
        conn.sql(holdout_sql).fetchall()
    )
    train_median_sql = f"SELECT median(time2 - time1) {crossings_sql} AND time2 < 14400"
    [(median_s,)] = conn.sql(train_median_sql).fetchall()
    error_s = sum(abs(row.travel_s - row.predicted_s) for row in scored)
    assert error_s <= 0.9 * sum(abs(row.travel_s - median_s) for row in scored)


def test_speed_forecast_beats_persistence_baseline(spark, rough_tables):
    scored = learning.segment_speed_forecast(spark, rough_tables).collect()
    mph_by_cell = {
        row[:4]: row[6]
        for row in connect_duckdb(rough_tables).sql(SEGMENT_TRAFFIC_SQL).fetchall()
    }
    assert to_multiset(row[:5] for row in scored) == to_multiset(
        (*c, mph_by_cell[c]) for c in mph_by_cell if c[3] >= 14400
    )
    train_mean = np.mean([mph for cell, mph in mph_by_cell.items() if cell[3] < 14400])
    baseline_errors = [
        mph_by_cell.get((*row[:3], row.slot_s - 300), train_mean) - row.mean_spd
        for row in scored
    ]
    errors = [row.forecast_spd - row.mean_spd for row in scored]
    assert np.linalg.norm(errors) <= 0.9 * np.linalg.norm(baseline_errors)
    assert all(0 <= row.forecast_spd <= 100 for row in scored)


def test_vehicle_classifier_beats_majority_class_baseline(spark, data):
    scored = learning.vehicle_class_model(spark, str(data / "sf0.1")).collect()
    held_out = [row for row in scored if row.held_out and row.known_class]
    accuracy = np.mean([row.predicted_class == row.known_class for row in held_out])
    assert accuracy >= np.mean([row.known_class == "car" for row in held_out]) + 0.1
    assert all(row.predicted_class for row in scored)


def test_style_clustering_cost_is_close_to_reference_kmeans(spark, rough_tables):
    def compute_squared_distances(labels):
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return ((points[:, np.newaxis] - centroids) ** 2).sum(axis=2)

    def compute_kmeans_cost(seed):
        labels = np.random.default_rng(seed).integers(5, size=len(points))
        for _ in range(50):
            labels = compute_squared_distances(labels).argmin(axis=1)
        return compute_squared_distances(labels).min(axis=1).sum()

    vehicles = learning.driving_style_clusters(spark, rough_tables).toPandas()
    points, styles = (
        vehicles[list(PROFILE_FEATURES)].to_numpy(),
        vehicles["style_no"].to_numpy(),
    )
    points = points / points.std(axis=0)
    distances = compute_squared_distances(styles)
    assert np.mean(distances.argmin(axis=1) == styles) >= 0.98
    cost = distances[np.arange(len(points)), styles].sum()
    assert cost <= 1.1 * min(map(compute_kmeans_cost, range(20)))
    assert vehicles.groupby("style_no")["mean_spd"].mean().is_monotonic_increasing


@pytest.mark.parametrize("n_vehicles", [0, 1, 3])
def test_style_clustering_handles_too_few_or_identical_vehicles(spark, n_vehicles):
    feed = [
        make_report(n, vid, spd=88 + 4 * (n % 2))
        for vid in range(n_vehicles)
        for n in range(20)
    ]
    ignored = [
        make_report(0, 0, lane=4),
        make_report(0, 0, spd=0),
        *[make_report(n, 9) for n in range(19)],
    ]
    styles = cluster_driving_styles(
        build_driving_profiles(make_df(spark, feed + ignored))
    )
    assert to_multiset(styles) == to_multiset(
        (vid, 90.0, 2.0, 0.5, 1.0, 0) for vid in range(n_vehicles)
    )


def test_features_do_not_leak_future_data(spark):
    other_traffic = make_crossing(2, 500, start_s=-600, spd=35) + stop(
        3, range(100, 400, 30), pos=280000
    )
    feed = make_df(
        spark,
        make_crossing(1, 900)
        + stop(4, range(-90, 300, 30), pos=280000)
        + other_traffic,
    )
    history = feed.where("time_s <= 0")

    crossings = find_corridor_crossings(feed).where("vid = 1")
    assert to_multiset(travel_time.examples(feed, crossings)) == to_multiset(
        travel_time.examples(history, crossings)
    )
    episodes = build_accident_episodes(accidents(feed)).where("vid = 4")
    assert to_multiset(crashes.examples(feed, episodes)) == to_multiset(
        crashes.examples(history, episodes)
    )
    history_features, full_feed_features = (
        to_multiset(speed_forecast.examples(df).where("slot_s = 0").drop("mean_spd"))
        for df in (feed.where("time_s < 0"), feed)
    )
    assert history_features and history_features <= full_feed_features


@pytest.mark.parametrize("n_examples", [0, 1])
@pytest.mark.parametrize(
    "model, label, known, unlearned",
    [
        (crashes, "is_crash", True, 0.5),
        (travel_time, "travel_s", 700, 984.25184),
        (speed_forecast, "mean_spd", 33.0, 60.0),
        (vehicle_class, "known_class", "van", None),
    ],
)
def test_saved_model_scores_after_training_on_zero_or_one_example(
    spark, tmp_path, model, label, known, unlearned, n_examples
):
    features = [F.lit(1.0).alias(name) for name in model.FEATURES]
    examples = spark.range(n_examples).select(*features, F.lit(known).alias(label))
    model.train(examples).save(str(tmp_path / "model"))
    loaded = PipelineModel.load(str(tmp_path / "model"))
    (scored,) = model.score(loaded, spark.range(1).select(*features)).collect()
    assert scored[-1] == pytest.approx(1 * known if n_examples else unlearned)


def test_anomaly_scores_flag_slowdown_and_closure_but_not_rush_hour(spark):
    rng, feed = random.Random(2), []
    for slot in range(24):
        for seg in range(10):
            n_vehicles = 0 if (slot, seg) == (9, 7) else 40 if slot in (15, 16) else 12
            for vid in range(n_vehicles):
                spd = {(5, 3): 25, (20, 1): 0}.get((slot, seg), rng.randint(55, 75))
                feed.append(make_report(300 * slot, vid, seg=seg, spd=spd))
    cells = aggregate_segment_traffic(make_df(spark, feed))
    scores = anomalies.score_traffic(cells, anomalies.fit_traffic_baseline(cells))
    flagged = scores.where("score >= 3").select("slot_s", "seg", "quiet_disruption")
    assert to_multiset(flagged) == to_multiset(
        [(1500, 3, True), (2700, 7, True), (6000, 1, False)]
    )


def test_anomalies_are_rare_except_where_a_crash_was_logged(spark, rough_tables):
    scores = learning.traffic_anomaly_scores(spark, rough_tables).toArrow()
    assert np.isfinite(scores["score"]).all()
    assert 0 < np.mean(scores["quiet_disruption"]) < 0.01
    conn = connect_duckdb(rough_tables)
    conn.register("scores", scores)

    def compute_flag_rate(offset_s):
        flagged_sql = f"""
            SELECT max(score) >= 3 FROM incident_log i JOIN scores s USING (xway, dir)
            WHERE kind = 'crash' AND abs(s.seg - i.seg) <= 1
                AND logged_s - {offset_s} - slot_s BETWEEN 0 AND 600
            GROUP BY entry_id"""
        return np.mean(conn.sql(flagged_sql).fetchall())

    assert compute_flag_rate(offset_s=0) > 0.5 > 3 * compute_flag_rate(offset_s=3600)
