"""Test model accuracy on held-out data and model behaviour on edge-case and empty tables."""

from __future__ import annotations

from datetime import datetime
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from blotter.models.addresses import (
    match_addresses,
    generate_candidate_pairs,
    learned_address_matching,
)
from blotter.models.anomalies import build_review_queue, unusual_report_scores
from blotter.models.areas import impute_area, predict_areas
from blotter.models.arrests import predict_arrest_probabilities, predict_arrest
from blotter.models.forecast import forecast_area_volume, forecast_volume
from blotter.models.zones import patrol_zones
from blotter.plans.normalize import stable_location_keys
from blotter.schema import EXTRACT, LINK, LOCATION, REPORT
from blotter.sources.parquet import read_table, read_tables
from tests.support import to_multiset, connect_duckdb, frame, sample_dir

VALID_COORDINATES_FILTER = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND (latitude != 0 OR longitude != 0)"


def query_duckdb(data_dir, query):
    return connect_duckdb(data_dir).sql(query).to_arrow_table()


def local(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def test_every_holdout_report_gets_arrest_probability(spark, any_dir):
    predictions = predict_arrest(spark, any_dir).toArrow()
    holdout_sql = """SELECT report_id_pk, status_code IN ('AR', 'YA') FROM stored_report
               WHERE status_code IS NOT NULL AND date_reported >= '2023-01-01'"""
    assert to_multiset(predictions.drop(["arrest_chance"])) == to_multiset(
        query_duckdb(any_dir, holdout_sql)
    )
    assert predictions.to_pandas().arrest_chance.between(0, 1).all()


@pytest.mark.parametrize("sample", ["sf0.01", "sf0.1"])
def test_arrest_model_meets_auc_and_calibration_thresholds(spark, sample):
    predictions = local(predict_arrest(spark, sample_dir(sample)))
    n_arrests = predictions.arrested.sum()
    arrest_ranks = predictions.arrest_chance.rank()[predictions.arrested]
    assert (arrest_ranks.mean() - (n_arrests + 1) / 2) / (
        len(predictions) - n_arrests
    ) >= 0.73
    assert predictions.arrest_chance.mean() == pytest.approx(
        predictions.arrested.mean(), abs=0.05
    )


def test_holdout_labels_do_not_leak_into_arrest_probabilities(spark, odd_dir):
    reports_df, links_df = read_tables(spark, odd_dir, REPORT, LINK)
    relabelled_status = F.expr(
        "if(year(date_reported) >= 2023 AND status_code IS NOT NULL, 'AR', status_code)"
    )
    baseline_scores, relabelled_scores = (
        dict(
            predict_arrest_probabilities(df, links_df)
            .select(REPORT.id, "arrest_chance")
            .collect()
        )
        for df in (reports_df, reports_df.withColumn("status_code", relabelled_status))
    )
    assert relabelled_scores == pytest.approx(baseline_scores)


def test_every_geocoded_non_training_report_gets_area_seen_in_training(spark, any_dir):
    is_training = (
        "coalesce(area_id_fk IS NOT NULL AND date_reported < '2023-01-01', false)"
    )
    non_training_sql = f"SELECT report_id_pk, area_id_fk FROM stored_report WHERE {VALID_COORDINATES_FILTER} AND NOT {is_training}"
    training_areas = query_duckdb(
        any_dir,
        f"SELECT area_id_fk FROM stored_report WHERE {VALID_COORDINATES_FILTER} AND {is_training}",
    )
    predictions = impute_area(spark, any_dir).toArrow()
    assert to_multiset(predictions.drop(["predicted_area"])) == to_multiset(
        query_duckdb(any_dir, non_training_sql)
    )
    assert set(to_multiset(predictions.select(["predicted_area"]))) <= set(
        to_multiset(training_areas)
    )


def test_area_predictions_are_accurate_without_label_leakage(spark):
    reports_df = read_table(spark, sample_dir("sf0.01"), REPORT)
    predictions_df = predict_areas(reports_df)
    assert (
        predictions_df.selectExpr("avg(int(recorded_area = predicted_area))").first()[0]
        >= 0.9
    )
    masked_df = reports_df.withColumn(
        "area_id_fk", F.expr("if(year(date_reported) < 2023, area_id_fk, 999)")
    )
    assert to_multiset(predict_areas(masked_df).drop("recorded_area")) == to_multiset(
        predictions_df.drop("recorded_area")
    )


def _zones_with_points(spark, data_dir):
    city_points_sql = f"""SELECT report_id_pk, latitude, longitude FROM stored_report WHERE {VALID_COORDINATES_FILTER}
        QUALIFY abs(latitude - median(latitude) OVER ()) <= 1 AND abs(longitude - median(longitude) OVER ()) <= 1"""
    points = query_duckdb(data_dir, city_points_sql).to_pandas()
    zones = local(patrol_zones(spark, data_dir))
    assert sorted(zones.report_id_pk) == sorted(points.report_id_pk)
    return zones.merge(points)


def _sum_squared_distances(points, centroids):
    return float(((np.asarray(points) - np.asarray(centroids)) ** 2).sum())


def test_zones_converge_and_assign_reports_to_nearest_centroid(spark, any_dir):
    assignments = _zones_with_points(spark, any_dir)
    points = assignments[["latitude", "longitude"]]
    centroids = assignments[["centre_latitude", "centre_longitude"]]
    assert assignments.zone_no.between(1, 20).all()
    assert (
        len(assignments[["zone_no", *centroids]].drop_duplicates())
        == assignments.zone_no.nunique()
    )
    squared_distances = (
        (points.to_numpy()[:, None] - centroids.drop_duplicates().to_numpy()) ** 2
    ).sum(axis=2)
    assert _sum_squared_distances(points, centroids) == pytest.approx(
        squared_distances.min(axis=1, initial=np.inf).sum()
    )
    assert (
        _sum_squared_distances(
            points, points.groupby(assignments.zone_no).transform("mean")
        )
        >= 0.98 * _sum_squared_distances(points, centroids) - 1e-18
    )


def test_zones_are_compact(spark):
    assignments = _zones_with_points(spark, sample_dir("sf0.01"))
    points = assignments[["latitude", "longitude"]]
    assert _sum_squared_distances(
        points, assignments[["centre_latitude", "centre_longitude"]]
    ) <= 0.08 * _sum_squared_distances(points, points.mean())


DAILY_COUNTS_SQL = """WITH daily AS (SELECT area_id_fk AS area_id, date_occured::DATE AS day, count(*) AS n FROM stored_report
                          WHERE area_id IS NOT NULL AND day IS NOT NULL GROUP BY ALL),
                training AS (FROM daily WHERE day < '2023-09-01')"""


def test_every_trained_area_gets_four_weeks_of_forecasts(spark, any_dir):
    actuals_sql = f"""{DAILY_COUNTS_SQL} SELECT area_id, day, coalesce(n, 0)
        FROM (SELECT DISTINCT area_id, DATE '2023-09-01' + unnest(range(28))::INT AS day FROM training)
        LEFT JOIN daily USING (area_id, day)"""
    forecast = forecast_area_volume(spark, any_dir).toArrow()
    assert to_multiset(forecast.drop(["n_forecast"])) == to_multiset(
        query_duckdb(any_dir, actuals_sql)
    )
    assert forecast.to_pandas().n_forecast.between(0, np.inf, inclusive="left").all()


@pytest.mark.parametrize(("sample", "bound"), [("sf0.01", 1.05), ("sf0.1", 0.98)])
def test_forecast_rmse_is_within_bound_of_area_mean_baseline(spark, sample, bound):
    area_means_sql = f"""{DAILY_COUNTS_SQL} SELECT area_id, sum(n) / (DATE '2023-09-01' - (SELECT min(day) FROM training)) AS mean_n
        FROM training GROUP BY area_id"""
    forecast = local(forecast_area_volume(spark, sample_dir(sample))).merge(
        query_duckdb(sample_dir(sample), area_means_sql).to_pandas()
    )
    assert (
        np.sqrt(
            _sum_squared_distances(forecast.n_forecast, forecast.n_actual)
            / _sum_squared_distances(forecast.mean_n, forecast.n_actual)
        )
        <= bound
    )


def test_future_data_does_not_leak_into_forecasts(spark):
    reports_df = read_table(spark, sample_dir("sf0.001"), REPORT)
    full_data_forecast, training_only_forecast = (
        {row[:2]: row.n_forecast for row in forecast_volume(df).collect()}
        for df in (reports_df, reports_df.where("date(date_occured) < '2023-09-01'"))
    )
    assert training_only_forecast == pytest.approx(full_data_forecast)


def test_every_new_address_gets_one_match_result(spark, any_dir):
    matches = learned_address_matching(spark, any_dir).toArrow()
    new_names_df = (
        stable_location_keys(spark, any_dir).where("is_new").select("location_name")
    )
    assert to_multiset(matches.select(["location_name"])) == to_multiset(new_names_df)
    assert matches.to_pandas().match_chance.between(0, 1).all()


def test_blocking_keeps_matches_at_dense_point_without_cross_join(spark):
    streets = [
        "".join(Random(seed).choices("ABDEGKLMNORTU", k=9)) for seed in range(300)
    ]
    new_df, old_df = (
        frame(
            spark, "spelling string", [(f"1 {street} {suffix}",) for street in streets]
        ).selectExpr("spelling", "'1' AS digits", "struct(36.0, -41.0) AS point")
        for suffix in ("ST OVER THE BRIDGE", "ST")
    )
    pairs_df = generate_candidate_pairs(new_df, old_df).select(
        "new_spelling", "old_spelling"
    )
    assert to_multiset(pairs_df) == to_multiset(
        (f"1 {street} ST OVER THE BRIDGE", f"1 {street} ST") for street in streets
    )


def test_misspelt_addresses_are_matched_and_neighbours_are_not(spark):
    # Street names and their misspellings are synthetic.
    rng = Random(7)
    locations = []
    reports = []
    extract = []
    expected = {}
    for key in range(240):
        house_number = 100 * rng.randrange(1, 9)
        street = "".join(rng.choices("ABDEGKLMNORTU", k=9))
        name = f"{house_number} {street} PL"
        lat = 36 + rng.random()
        lon = -41 - rng.random()
        variant, is_match, point = [
            (f"{house_number} {street[:4]}{street[5:]} PL", True, (lat, lon)),
            (f"{house_number} {street[:4]}X{street[5:]} PL", True, (0.0, 0.0)),
            (f" {house_number} {street.title()} Place", True, (lat + 0.0001, lon)),
            (f"{name} REAR", True, (lat, lon)),
            (f"{house_number + 100} {street} PL", False, (lat + 0.0012, lon)),
            (f"{house_number} {street[::-1]} RD", False, (lat, lon + 0.3)),
        ][key % 6]
        locations.append((key, name))
        reports.append(
            {
                "report_id_pk": key,
                "location_id_fk": key,
                "latitude": lat,
                "longitude": lon,
            }
        )
        extract.append({"location": variant, "lat": point[0], "lon": point[1]})
        expected[variant] = key if is_match else None
    # A misspelt duplicate at the same coordinates must not outrank the correct spelling.
    for key, name in ((500, "100 MAIN ST"), (501, "100 MAIM ST")):
        locations.append((key, name))
        reports.append(
            {
                "report_id_pk": key,
                "location_id_fk": key,
                "latitude": 38.0,
                "longitude": -40.0,
            }
        )
    extract.append({"location": "100 MAIN STREET", "lat": 38.0, "lon": -40.0})
    expected["100 MAIN STREET"] = 500
    tables = (
        frame(spark, EXTRACT, extract),
        frame(spark, LOCATION, locations),
        frame(spark, REPORT, reports),
    )
    result_df = match_addresses(*tables).selectExpr(
        "location_name", "if(is_match, location_id_pk, NULL)"
    )
    assert dict(result_df.collect()) == expected


def test_every_report_is_ranked_by_anomaly_score(spark, any_dir):
    ranked = local(unusual_report_scores(spark, any_dir)).sort_values("review_rank")
    assert to_multiset(zip(ranked.report_id_pk)) == to_multiset(
        query_duckdb(any_dir, "SELECT report_id_pk FROM stored_report")
    )
    assert list(ranked.review_rank) == list(range(1, len(ranked) + 1))
    assert ranked.score.is_monotonic_decreasing


def test_anomalous_combination_of_common_values_outranks_rare_value(spark):
    def make_report(report_id, weapon_id, hour):
        return {
            "report_id_pk": report_id,
            "weapon_id_fk": weapon_id,
            "date_occured": datetime(2022, 5, 1, hour),
        }

    shoplifting = [make_report(report_id, None, 14) for report_id in range(300)]
    armed_robbery = [make_report(report_id, 7, 23) for report_id in range(300, 500)]
    armed_shoplifting = make_report(500, 7, 14)
    rare_crime = make_report(501, None, 14)
    links = [
        (report_id, 2 if 300 <= report_id < 500 else 1) for report_id in range(501)
    ] + [(501, 3)]
    reports_df = frame(
        spark, REPORT, [*shoplifting, *armed_robbery, armed_shoplifting, rare_crime]
    )
    top_report = (
        build_review_queue(reports_df, frame(spark, LINK, links))
        .where("review_rank = 1")
        .first()
    )
    assert top_report.report_id_pk == 500
    assert "weapon" in top_report.oddest_pair
