"""Test held-out model accuracy on the largest dataset and check for data leakage."""

import collections
import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, when

from roadbeat import schemas
from roadbeat.models.centres import cluster_accidents
from roadbeat.models.forecast import forecast_daily_counts
from roadbeat.models.lasting import predict_lasting_alerts
from roadbeat.models.risk import accident_risk_cells
from roadbeat.models.subtypes import infer_missing_subtypes
from roadbeat.operators.counts import count_by_type
from roadbeat.plans import predictions, sql
from roadbeat.plans.defaults import PREDICT_FROM
from roadbeat.sources.dataset import read_table
from tests.comparing import assert_frames_equal, assert_tables_equal, run_sql
from tests.frames import make_df
from tests.odd_data import CITIES, make_stored_alert

CUTOFF = 1710115200
TRAIN_WINDOW_FILTER = f"time_stamp >= {CUTOFF - 28 * 86400} AND time_stamp < {CUTOFF}"
TEST_WINDOW_FILTER = f"time_stamp >= {CUTOFF} AND time_stamp < {CUTOFF + 7 * 86400}"


@pytest.fixture
def large_dir(data_root):
    return data_root / "sf0.1"


def test_forecast_beats_mean_baseline(spark, large_dir):
    rows = predictions.forecast_daily_counts(spark, str(large_dir)).toPandas()
    assert rows.actual.sum() >= 20000 and (rows.forecast >= 0).all()
    assert (rows.forecast - rows.actual).abs().sum() <= 0.9 * (
        rows.baseline - rows.actual
    ).abs().sum()


def test_forecast_covers_every_series_and_uses_only_training_window(spark, odd_dir):
    alerts = read_table(spark, str(odd_dir), "stored_alerts")
    forecast = forecast_daily_counts(count_by_type(alerts), PREDICT_FROM)
    expected = run_sql(
        odd_dir,
        "SELECT city, type, DATE '2024-03-11' + day::INTEGER AS date, "
        f"count(*) FILTER (time_stamp // 86400 = {CUTOFF // 86400} + day) AS actual, "
        f"count(*) FILTER ({TRAIN_WINDOW_FILTER}) / 28 AS baseline "
        "FROM stored_alerts, range(7) days(day) WHERE type IS NOT NULL GROUP BY ALL HAVING baseline > 0",
    )
    assert_tables_equal(forecast.drop("forecast").toArrow(), expected)
    train_only_forecast = forecast_daily_counts(
        count_by_type(alerts.where(TRAIN_WINDOW_FILTER)), PREDICT_FROM
    )
    assert_frames_equal(forecast.drop("actual"), train_only_forecast.drop("actual"))


def test_inferred_subtypes_beat_majority_class_baseline(spark, large_dir):
    rows = (
        predictions.infer_missing_subtypes(spark, str(large_dir))
        .where("role = 'held_out'")
        .toPandas()
    )
    baseline = run_sql(
        large_dir,
        "SELECT type, mode(subtype) AS guess FROM stored_alerts "
        f"WHERE subtype <> '' AND time_stamp < {CUTOFF} GROUP BY type",
    )
    rows = rows.merge(baseline.to_pandas(), on="type", how="left")
    assert len(rows) >= 10000
    assert (rows.predicted == rows.subtype).mean() >= (
        rows.guess == rows.subtype
    ).mean() + 0.1


def test_subtype_inference_uses_only_training_labels(spark, odd_dir):
    unseen_type = [
        make_stored_alert("a", "NEW", 1.0, 1.0, CUTOFF, "NEW_KIND"),
        make_stored_alert("a", "NEW", 2.0, 1.0, 0, None),
    ]
    alerts = read_table(spark, str(odd_dir), "stored_alerts").union(
        make_df(spark, schemas.STORED_ALERTS, unseen_type)
    )
    is_labelled = col("subtype") != ""
    in_holdout = col("time_stamp") >= CUTOFF
    training_rows = alerts.where(
        is_labelled & ~in_holdout & col("type").isNotNull()
    ).collect()
    subtypes_by_type = collections.defaultdict(set)
    for row in training_rows:
        subtypes_by_type[row.type].add(row.subtype)

    inferred = infer_missing_subtypes(alerts, PREDICT_FROM)
    rows = inferred.collect()
    assert len(rows) == alerts.where(col("type").isNotNull()).count() - len(
        training_rows
    )
    assert all(
        row.predicted in (subtypes_by_type[row.type] or {row.type}) for row in rows
    )
    assert all((row.role == "missing") == (not row.subtype) for row in rows)
    relabelled = alerts.withColumn(
        "subtype", when(is_labelled & in_holdout, "OTHER").otherwise(col("subtype"))
    )
    assert_frames_equal(
        inferred.drop("subtype"),
        infer_missing_subtypes(relabelled, PREDICT_FROM).drop("subtype"),
    )


def test_predicts_rare_but_locally_dominant_subtype_and_ignores_label_noise(spark):
    row_id = col("id")
    subtype = (
        when(row_id % 1000 == 0, "")
        .when(row_id == 7777, "TYPO")
        .when(row_id < 2000, "ICE")
        .otherwise("POT_HOLE")
    )
    alerts = spark.range(500_000).select(
        when(row_id < 2000, "icy").otherwise("mild").alias("city"),
        lit("HAZARD").alias("type"),
        subtype.alias("subtype"),
        (row_id / 10**6).alias("lat"),
        lit(0.0).alias("lng"),
        (row_id * 3607 % (30 * 86400)).alias("time_stamp"),
        (row_id % 7).cast("int").alias("numofthumbsup"),
    )
    predicted = (
        infer_missing_subtypes(alerts).select("city", "predicted").distinct().collect()
    )
    assert sorted(predicted) == [("icy", "ICE"), ("mild", "POT_HOLE")]


def test_lasting_alert_predictions_meet_auc_threshold(spark, large_dir):
    rows = predictions.predict_lasting_alerts(spark, str(large_dir)).toPandas()
    positives = rows.lasted.sum()
    negatives = (~rows.lasted).sum()
    roc_auc = (
        rows.probability.rank()[rows.lasted].sum() - positives * (positives + 1) / 2
    ) / (positives * negatives)
    assert rows.probability.between(0, 1).all() and roc_auc >= 0.8


def test_lasting_alert_predictions_use_no_data_after_first_seen(spark, odd_dir):
    cutoff = 1709251200
    observations = read_table(spark, str(odd_dir), "observations")
    predicted = predict_lasting_alerts(observations, cutoff)
    expected = run_sql(
        odd_dir,
        "SELECT city, type, lat, lng, first_seen, last_seen - first_seen >= 600 AS lasted "
        f"FROM ({sql.load_statement('alert_episodes')}) WHERE first_seen >= {cutoff}",
    )
    assert_tables_equal(predicted.drop("probability").toArrow(), expected)
    predicted_at_cutoff = predict_lasting_alerts(
        observations.where(col("seen_at") <= cutoff), cutoff
    ).drop("lasted")
    assert predicted_at_cutoff.count() > 0
    assert_frames_equal(
        predicted.where(col("first_seen") == cutoff).drop("lasted"), predicted_at_cutoff
    )


def test_accident_risk_beats_base_rate(spark, large_dir):
    rows = predictions.accident_risk_cells(spark, str(large_dir)).toPandas()
    base_rate = rows.had_accident.mean()
    assert rows.had_accident.sum() >= 1000 and rows.risk.between(0, 1).all()
    assert ((rows.risk - rows.had_accident) ** 2).mean() <= 0.92 * base_rate * (
        1 - base_rate
    )


def test_accident_risk_covers_every_known_cell_and_uses_only_training_window(
    spark, odd_dir
):
    alerts = read_table(spark, str(odd_dir), "stored_alerts")
    risks = accident_risk_cells(alerts, PREDICT_FROM)
    expected = run_sql(
        odd_dir,
        "SELECT city, floor(256 * lat)::INTEGER AS cell_y, floor(256 * lng)::INTEGER AS cell_x, "
        f"count(*) FILTER (type = 'ACCIDENT' AND {TRAIN_WINDOW_FILTER}) AS past_accidents, "
        f"bool_or(type = 'ACCIDENT' AND {TEST_WINDOW_FILTER}) AS had_accident "
        "FROM stored_alerts WHERE type IS NOT NULL AND abs(lat) <= 90 AND abs(lng) <= 180 "
        f"GROUP BY ALL HAVING bool_or({TRAIN_WINDOW_FILTER})",
    )
    assert_tables_equal(risks.drop("risk").toArrow(), expected)
    train_only_risks = accident_risk_cells(
        alerts.where(TRAIN_WINDOW_FILTER), PREDICT_FROM
    )
    assert_frames_equal(
        risks.drop("had_accident"), train_only_risks.drop("had_accident")
    )


def assert_valid_sites(sites, alerts, cities):
    """Check each city's cluster centres against a brute-force nearest-centre assignment of its accidents."""
    for city, *_, centre_lat, centre_lng in cities:
        lng_scale = math.cos(math.radians(centre_lat))
        points = [
            (lat, lng)
            for name, _, lat, lng, *_, type_, _ in alerts
            if (name, type_) == (city, "ACCIDENT")
        ]
        points = np.reshape(points, (-1, 2))
        points = points[(np.abs(points - (centre_lat, centre_lng)) <= 1).all(axis=1)]
        rows = sorted(row for row in sites if row.city == city)
        assert [row.site for row in rows] == list(range(1, min(len(points), 8) + 1))
        if not rows:
            continue

        def squared_distance(offsets):
            return offsets[..., 0] ** 2 + (offsets[..., 1] * lng_scale) ** 2

        centres = [(row.site_lat, row.site_lng) for row in rows]
        assert centres == sorted(centres)
        assignments = squared_distance(points[:, None] - centres).argmin(axis=1)
        cost_at_means = 0
        for cluster_id, row in enumerate(rows):
            members = points[assignments == cluster_id]
            assert row.accidents == len(members) > 0
            assert row.cost == pytest.approx(
                squared_distance(members - centres[cluster_id]).sum(),
                rel=1e-9,
                abs=1e-24,
            )
            cost_at_means += squared_distance(members - members.mean(axis=0)).sum()
        cost = sum(row.cost for row in rows)
        assert (
            cost <= 0.35 * squared_distance(points - points.mean(axis=0)).sum() + 1e-12
        )
        assert cost_at_means >= 0.99 * cost - 1e-12


def test_accident_centres(spark, data_dir):
    alerts, cities = (
        [
            tuple(row.values())
            for row in pq.read_table(data_dir / f"{name}.parquet").to_pylist()
        ]
        for name in ("stored_alerts", "cities")
    )
    assert_valid_sites(
        predictions.accident_centres(spark, str(data_dir)).collect(), alerts, cities
    )


def test_cluster_accidents_when_preaggregation_collapses_dense_points(spark):
    dense_points = (
        np.random.default_rng(2)
        .normal((41.2003, -74.9003), 1e-5, size=(60, 2))
        .tolist()
    )
    alerts = [
        make_stored_alert("port_averlin", "ACCIDENT", *point, 0)
        for point in [*dense_points, (42.1, -74.0), (40.5, -75.5)]
    ]
    alerts += [
        make_stored_alert("dry_wells", "ACCIDENT", 34.3 + offset, -111.2, 0)
        for offset in (0, 1e-9, 0.9)
    ]
    sites = cluster_accidents(
        make_df(spark, schemas.STORED_ALERTS, alerts),
        make_df(spark, schemas.CITIES, CITIES),
    )
    assert_valid_sites(sites.collect(), alerts, CITIES)
