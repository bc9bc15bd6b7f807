"""Tests for model quality on holdout data and for the absence of target leakage."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import functions as F

from spokehouse.functions.trips import has_valid_duration
from spokehouse.models.aliases import header_alias_suggestions, suggest_aliases
from spokehouse.models.clusters import cluster_stations
from spokehouse.models.forecast import forecast_departures, compute_forecast_errors
from spokehouse.models.trip_models import (
    fit_duration_model,
    fit_rider_model,
    member_probability,
    with_model_inputs,
)
from spokehouse.operators.history import read_current_trips
from spokehouse.sources.tables import read_table
from spokehouse.statements import load_statement
from tests.support.compare import assert_same_rows
from tests.support.tables import run_sql

CURRENT_TRIPS = f"({load_statement('current_trips')})"
NOVEMBER = date(2024, 11, 1)


@pytest.fixture(scope="module")
def trips(spark, sample_dir):
    return read_current_trips(spark, sample_dir)


def test_rider_model_meets_auc_threshold_without_label_leakage(trips, warehouse):
    fitted = fit_rider_model(trips, warehouse)
    labelled = fitted.predictions.where("rider_class <> 'unknown'").toPandas()
    member_scores, casual_scores = (
        labelled.p_member[labelled.rider_class == label].to_numpy()
        for label in ("member", "casual")
    )
    auc = (np.sign(member_scores[:, None] - casual_scores).mean() + 1) / 2
    assert auc >= 0.75
    assert fitted.quality["area_under_roc"] == pytest.approx(auc, abs=0.005)

    masked_trips = trips.withColumn(
        "member_type", F.expr("IF(yyyymm < '202409', member_type, NULL)")
    )
    masked_model = LogisticRegressionModel.load(
        fit_rider_model(masked_trips, warehouse).model_folder
    )
    rescored = with_model_inputs(masked_trips.where(has_valid_duration())).withColumn(
        "p_member", member_probability(masked_model)
    )
    holdout_scores = (
        df.where("yyyymm >= '202409'").select("p_member")
        for df in (rescored, fitted.predictions)
    )
    assert np.allclose(*(sorted(df.collect()) for df in holdout_scores), atol=1e-4)


def test_rider_model_scores_all_edge_case_trips_outside_training_set(
    spark, odd_dir, warehouse
):
    predictions = fit_rider_model(
        read_current_trips(spark, odd_dir), warehouse
    ).predictions
    expected_sql = f"""SELECT source_id, yyyymm, ride_id, start_time, rider_class FROM {CURRENT_TRIPS}
                   WHERE is_timed AND (yyyymm >= '202409' OR rider_class = 'unknown')"""
    assert_same_rows(
        predictions.where("p_member BETWEEN 0 AND 1").drop("p_member"),
        run_sql(odd_dir, expected_sql),
    )


def test_rider_model_handles_single_class(trips, warehouse):
    fitted = fit_rider_model(
        trips.withColumn("member_type", F.lit("member")), warehouse
    )
    assert fitted.predictions.agg(F.min("p_member")).first()[0] > 0.99
    assert fitted.quality == {"area_under_roc": None}


def test_duration_model_beats_median_baseline_without_target_leakage(
    trips, sample_dir, warehouse
):
    fitted = fit_duration_model(trips, warehouse)
    labelled = fitted.predictions.where("actual_s IS NOT NULL").toPandas()
    training = run_sql(
        sample_dir,
        f"SELECT duration_s FROM {CURRENT_TRIPS} WHERE is_timed AND yyyymm < '202409'",
    )
    median_error = np.median(abs(labelled.predicted_s - labelled.actual_s))
    assert median_error <= 0.6 * np.median(
        abs(np.median(training["duration_s"]) - labelled.actual_s)
    )
    assert fitted.quality["median_error_s"] == pytest.approx(median_error, rel=0.02)
    assert LinearRegressionModel.load(fitted.model_folder).numFeatures > 0

    eligible_trips = trips.where(has_valid_duration() | F.isnull("end_time"))
    masked_trips = eligible_trips.withColumn(
        "end_time", F.expr("IF(yyyymm < '202409', end_time, NULL)")
    )
    masked_fit = fit_duration_model(masked_trips, warehouse)
    assert np.allclose(
        *(
            sorted(model.predictions.select("predicted_s").collect())
            for model in (masked_fit, fitted)
        )
    )


@pytest.mark.parametrize("holdout_from", ["202409", "0"])
def test_duration_model_scores_all_edge_case_trips_even_without_training_data(
    spark, odd_dir, warehouse, holdout_from
):
    predictions = fit_duration_model(
        read_current_trips(spark, odd_dir), warehouse, holdout_from
    ).predictions
    expected_sql = f"""SELECT source_id, yyyymm, ride_id, start_time, duration_s AS actual_s FROM {CURRENT_TRIPS}
                   WHERE yyyymm >= '{holdout_from}' AND start_time IS NOT NULL AND start_usable AND end_usable
                     AND (is_timed OR end_time IS NULL)"""
    in_range = predictions.where("predicted_s BETWEEN 1 AND 86400").drop("predicted_s")
    assert_same_rows(in_range, run_sql(odd_dir, expected_sql))


def test_forecast_beats_last_week_baseline_without_target_leakage(trips):
    forecasts = forecast_departures(trips, NOVEMBER)
    errors = compute_forecast_errors(forecasts)
    assert errors["forecast"] <= 0.8 * errors["baseline"]
    assert forecasts.selectExpr("sum(forecast) / sum(actual)").first()[
        0
    ] == pytest.approx(1, abs=0.4)
    history_only_forecasts = forecast_departures(
        trips.where("start_time < '2024-11-01'"), NOVEMBER
    )
    assert_same_rows(history_only_forecasts.drop("actual"), forecasts.drop("actual"))


def test_forecast_covers_every_day_for_stations_active_in_previous_month(
    spark, odd_dir
):
    expected_sql = f"""
        WITH departures AS (SELECT start_station_id AS id, start_time::date AS left_on FROM {CURRENT_TRIPS})
        SELECT station_id, DATE '2024-11-01' + ahead AS day,
               (SELECT count(*) FROM departures WHERE id = station_id AND left_on = day) AS actual,
               (SELECT count(*) FROM departures WHERE id = station_id AND left_on = DATE '2024-10-25' + ahead % 7)
                   AS baseline
        FROM (SELECT DISTINCT id AS station_id, unnest(range(30))::int AS ahead FROM departures
              WHERE id IS NOT NULL AND left_on BETWEEN '2024-10-01' AND '2024-10-31')"""
    forecasts = forecast_departures(read_current_trips(spark, odd_dir), NOVEMBER)
    assert_same_rows(
        forecasts.where("forecast BETWEEN 0 AND 1e6").drop("forecast"),
        run_sql(odd_dir, expected_sql),
    )


def test_clusters_are_compact_and_assign_stations_to_nearest_centroid(
    spark, trips, warehouse
):
    stations = cluster_stations(trips, warehouse).toPandas().set_index("station_id")
    departures = (
        trips.selectExpr("start_station_id", "hour(start_time) AS hour")
        .dropna()
        .toPandas()
    )
    counts = (
        departures.value_counts()
        .unstack(fill_value=0)
        .reindex(columns=range(24), fill_value=0)
    )
    assert set(stations.index) == set(counts.index[counts.sum(axis=1) >= 50])

    profiles = (
        counts.loc[stations.index].to_numpy() / stations.departures.to_numpy()[:, None]
    )
    centroids = np.array(
        [profiles[stations.cluster == cluster].mean(axis=0) for cluster in range(3)]
    )
    squared_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert (profiles.argmax(axis=1) == stations.peak_hour).all()
    assert (squared_distances.argmin(axis=1) == stations.cluster).all()
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.45 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )
    stored_centroids = (
        spark.table(f"{warehouse.dataset}.station_cluster_centres")
        .orderBy("cluster")
        .collect()
    )
    assert np.allclose([row.hour_shares for row in stored_centroids], centroids)


@pytest.mark.parametrize("profiles", [1, 2, 3])
def test_cluster_count_matches_distinct_profile_count(spark, warehouse, profiles):
    departures = spark.range(5000).selectExpr(
        "string(id % 100) AS start_station_id",
        f"make_timestamp_ntz(2024, 1, 1, IF(id % 100 < {profiles}, id % 100, 0), 0, 0) AS start_time",
    )
    assert (
        cluster_stations(departures, warehouse).select("cluster").distinct().count()
        == profiles
    )


def test_alias_suggestions_map_unknown_columns_to_matching_fields(spark, sample_dir):
    suggestions = dict(
        header_alias_suggestions(spark, sample_dir)
        .select("normal_name", "suggested_field")
        .collect()
    )
    matched = {name: field for name, field in suggestions.items() if field}
    assert matched == {
        "rental": "ride_id",
        "start_date": "start_time",
        "end_date": "end_time",
    }
    assert {"tripduration", "bikeid", "billed_on"} < set(suggestions)


def test_alias_suggestions_recognise_renamed_columns(spark, sample_dir):
    renames = {
        "rideable_type": ("vehicle", "rideable_type"),
        "started_at": ("departed", "start_time"),
        "end_lng": ("x_destination", "end_lng"),
        "start_station_name": ("origin", "start_station_name"),
        "member_casual": ("plan", "member_type"),
    }
    header = F.col("header_line")
    for original_name, (alias, _) in renames.items():
        header = F.replace(header, F.lit(original_name), F.lit(alias))
    files = read_table(spark, sample_dir, "trip_files")
    files = files.withColumn(
        "header_line",
        F.when(F.col("file_id") % 2 == 0, header).otherwise(F.col("header_line")),
    )
    suggestions = suggest_aliases(files, read_table(spark, sample_dir, "trip_records"))
    assert set(renames.values()) <= set(
        suggestions.select("normal_name", "suggested_field").collect()
    )
