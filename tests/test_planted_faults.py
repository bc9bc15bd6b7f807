"""Test reports against hand-computed results on small synthetic tables with injected anomalies."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest

from spokehouse.audits.feeds import validate_timetables
from spokehouse.audits.quality import check_volumes
from spokehouse.marts.flows import daily_required_capacity
from spokehouse.models.forecast import forecast_departures
from tests.support.deliveries import to_sorted_lines
from tests.support.tables import make_input_df


@pytest.mark.parametrize("sources", [1, 2, 20])
def test_volume_check_flags_low_high_and_missing_months_but_not_seasonality(
    spark, sources
):
    anomaly_factors = {"202304": 0.5, "202309": 2, "202402": 0}
    counts = []
    for source_id in range(sources):
        for index in range(24):
            month = f"{2023 + index // 12}{index % 12 + 1:02d}"
            seasonal_factor = 1 - 0.4 * math.cos(index * math.pi / 6)
            counts.append(
                (
                    source_id,
                    month,
                    int(
                        (100 + 30 * source_id)
                        * seasonal_factor
                        * (1 if source_id else anomaly_factors.get(month, 1))
                    ),
                )
            )
    monthly_counts = spark.createDataFrame(
        counts, "source_id bigint, yyyymm string, trips int"
    )
    history = monthly_counts.selectExpr(
        "source_id",
        "yyyymm",
        "explode(array_repeat(localtimestamp(), trips)) AS loaded_at",
    )
    findings = to_sorted_lines(
        check_volumes(history).filter("finding <> 'usual'"),
        "source_id",
        "yyyymm",
        "finding",
    )
    assert findings == ["0 202304 low", "0 202309 high", "0 202402 missing"]


def make_stop_times(spark, timetable: dict[str, dict[str, str | None]]):
    stop_times = [
        {
            "feed_id": 1,
            "trip_id": trip_id,
            "stop_id": "s",
            "stop_sequence": sequence,
            "departure_time": time,
        }
        for trip_id, times in timetable.items()
        for sequence, time in times.items()
    ]
    return make_input_df(spark, "schedule_stop_times", stop_times)


def test_timetable_validation_counts_out_of_order_stop_times(spark):
    timetable = {
        "reversed": {"1": "09:00:00", "2": "08:00:00", "3": None, "4": "07:00:00"},
        "in numeric order": {"9": "9:00:00", "10": "10:00:00", "11": "10:00:00"},
    }
    trips = make_input_df(
        spark,
        "schedule_trips",
        [{"feed_id": 1, "trip_id": trip_id, "route_id": "r"} for trip_id in timetable],
    )
    stops = make_input_df(spark, "stop_history", [{"feed_id": 1, "stop_id": "s"}])
    assert to_sorted_lines(
        validate_timetables(trips, make_stop_times(spark, timetable), stops, trips), "*"
    ) == ["1 goes_back_in_time 2"]


def test_required_capacity_counts_departure_before_arrival_in_same_minute(spark):
    departure_time = datetime(2024, 6, 1, 8, 0, 5)
    arrival_time = datetime(2024, 6, 1, 8, 0, 50)
    trips = [
        {"start_station_id": "A", "start_time": departure_time},
        {"end_station_id": "A", "end_time": arrival_time},
    ]
    assert daily_required_capacity(
        make_input_df(spark, "trip_history", trips)
    ).collect() == [("A", departure_time.date(), 1, 0, departure_time, None)]


def test_forecast_uses_seasonality_from_several_years_earlier(spark):
    def make_departures(
        year: int, month: int, num_days: int, trips_per_day: int
    ) -> list[dict]:
        start_times = (datetime(year, month, day) for day in range(1, num_days + 1))
        return [
            {"source_id": 1, "start_station_id": "A", "start_time": start}
            for start in start_times
        ] * trips_per_day

    trips = (
        make_departures(2020, 10, 31, 1)
        + make_departures(2020, 11, 30, 2)
        + make_departures(2024, 10, 31, 3)
    )
    forecasts = forecast_departures(
        make_input_df(spark, "trip_history", trips), date(2024, 11, 1)
    )
    assert [row.forecast for row in forecasts.collect()] == pytest.approx([6] * 30)
