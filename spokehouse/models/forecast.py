"""Forecast next month's daily departures per station.

Individual stations are too noisy to fit a trend, so the forecast is top-down. Daily network totals are estimated
from last month's weekday and weekend averages, scaled by the ratio between the same two months in all prior years.
Totals are allocated to stations by their historical share, exponentially weighted with a four-week half-life.
"""

from __future__ import annotations

import calendar
import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokehouse.operators.checkpoints import checkpoint_rows, materialize_as_parquet
from spokehouse.operators.history import read_current_trips
from spokehouse.operators.joins import lookup_join

FORECAST_MONTH = date(2024, 11, 1)

_MIN_OPEN_DAYS = 28
# Lower bound on station age: newer stations are treated as having been open for this many days.
_LEAST_OPEN_DAYS = 14
# Number of weighted departures at which a station's day-type share and its overall share get equal weight.
_DAY_TYPE_PRIOR_WEIGHT = 20
# A source whose consecutive months differ by more than this factor is assumed to have missing deliveries.
_MAX_SEASONAL_FACTOR = 3

logger = logging.getLogger(__name__)


def forecast_departures(trips: DataFrame, month: date) -> DataFrame:
    """Return daily ``forecast``, ``baseline`` and ``actual`` departures per station for ``month``.

    Only stations active in the previous month are included. The forecast uses only trips that started before
    ``month``. The baseline is seasonal naive: it repeats the last week of the previous month.
    """
    month_start = month.replace(day=1)
    days_in_month = calendar.monthrange(month_start.year, month_start.month)[1]
    days_in_prev_month = (month_start - timedelta(days=1)).day
    # ``age`` is the number of days before the start of the month, so forecast days have age <= 0.
    daily_departures = materialize_as_parquet(
        trips.filter(
            f"start_station_id IS NOT NULL AND start_time < TIMESTAMP_NTZ '{month_start}' + INTERVAL 1 MONTH"
        )
        .groupBy(
            "source_id",
            F.col("start_station_id").alias("station_id"),
            F.to_date("start_time").alias("day"),
        )
        .agg(F.count("*").alias("departures"))
        .selectExpr("*", f"datediff(DATE '{month_start}', day) AS age")
    )
    history = daily_departures.filter("age > 0")
    seasonal_factor = (
        _estimate_seasonal_factor(history, month_start)
        * days_in_prev_month
        / days_in_month
    )
    levels = _estimate_station_levels(
        history,
        _aggregate_network_departures(history, month_start, days_in_prev_month),
        days_in_prev_month,
    )

    actuals = (
        daily_departures.filter("age <= 7")
        .groupBy("station_id", "age")
        .agg(F.sum("departures").alias("departures"))
        .groupBy("station_id")
        .agg(
            F.expr("map_from_entries(collect_list(struct(age, departures))) AS by_age")
        )
    )
    stations = levels.join(actuals, "station_id", "left")
    return stations.selectExpr(
        "*", f"explode(sequence(0, {days_in_month - 1})) AS ahead"
    ).selectExpr(
        "station_id",
        f"date_add(DATE '{month_start}', ahead) AS day",
        "coalesce(by_age[-ahead], 0) AS actual",
        "coalesce(by_age[7 - ahead % 7], 0) AS baseline",
        f"{seasonal_factor!r}d * IF(weekday(day) >= 5, weekend_level, weekday_level) AS forecast",
    )


def _aggregate_network_departures(
    history: DataFrame, month_start: date, days_in_prev_month: int
) -> DataFrame:
    """Aggregate network departures by day type (``is_weekend``) and ``age``. ``usual`` is the previous month's daily
    average for the day type, and ``exposure`` is the day type's cumulative weighted departures up to that age.
    """
    date_spine = history.sparkSession.range(
        1, days_in_prev_month + 1, numPartitions=1
    ).selectExpr("int(id)", "0L")
    daily_totals = (
        history.select("age", "departures")
        .union(date_spine)
        .groupBy("age")
        .agg(F.sum("departures").alias("departures"))
        .selectExpr("*", "explode(array(false, true)) AS is_weekend")
        .withColumn(
            "departures",
            F.expr(
                f"IF((weekday(DATE '{month_start}' - age) >= 5) = is_weekend, departures, NULL)"
            ),
        )
    )
    day_type_window = Window.partitionBy("is_weekend")
    return daily_totals.select(
        "is_weekend",
        "age",
        F.expr(f"avg(IF(age <= {days_in_prev_month}, departures, NULL))")
        .over(day_type_window)
        .alias("usual"),
        F.expr(f"sum(departures * pow(0.5, age / {_MIN_OPEN_DAYS}))")
        .over(day_type_window.orderBy("age"))
        .alias("exposure"),
    )


def _estimate_station_levels(
    history: DataFrame, network_departures: DataFrame, days_in_prev_month: int
) -> DataFrame:
    """Estimate each station's weekday and weekend demand from its share of the network since it was first seen.

    The day-type share is shrunk towards the overall share, more strongly for stations with fewer departures.
    """
    stations = (
        history.selectExpr(
            "*", f"departures * pow(0.5, age / {_MIN_OPEN_DAYS}) AS weighted"
        )
        .groupBy("station_id")
        .agg(
            F.expr("sum(IF(weekday(day) >= 5, weighted, 0)) AS on_weekends"),
            F.expr("sum(IF(weekday(day) >= 5, 0, weighted)) AS on_weekdays"),
            F.min("age").alias("last_seen"),
            F.expr(f"greatest(max(age), {_LEAST_OPEN_DAYS}) AS age"),
        )
        .filter(f"last_seen <= {days_in_prev_month}")
    )
    network = network_departures.withColumn(
        "week_exposure", F.sum("exposure").over(Window.partitionBy("age"))
    )
    levels = lookup_join(stations, network, ["age"]).selectExpr(
        "*",
        "on_weekends + on_weekdays AS evidence",
        "coalesce(try_divide(IF(is_weekend, on_weekends, on_weekdays), exposure), 0) AS habit",
        f"evidence / (evidence + {_DAY_TYPE_PRIOR_WEIGHT}) AS trust",
        "usual * (trust * habit + (1 - trust) * evidence / week_exposure) AS level",
    )
    return levels.groupBy("station_id").agg(
        F.max_by("level", "is_weekend").alias("weekend_level"),
        F.min_by("level", "is_weekend").alias("weekday_level"),
    )


def _estimate_seasonal_factor(history: DataFrame, month_start: date) -> float:
    """Return the ratio of target-month to preceding-month departures across all prior years, or 1 without data."""
    with_month_offset = history.withColumn(
        "months_back",
        F.expr(f"int(months_between(DATE '{month_start}', trunc(day, 'month')))"),
    )
    month_pairs = with_month_offset.groupBy(
        "source_id", F.expr("months_back div 12")
    ).agg(
        F.expr("sum(departures) FILTER (WHERE months_back % 12 = 0) AS same"),
        F.expr("sum(departures) FILTER (WHERE months_back % 12 = 1) AS before"),
    )
    complete_pairs = month_pairs.filter(
        f"same < {_MAX_SEASONAL_FACTOR} * before AND before < {_MAX_SEASONAL_FACTOR} * same"
    )
    return complete_pairs.selectExpr("coalesce(sum(same) / sum(before), 1d)").first()[0]


def compute_forecast_errors(forecasts: DataFrame) -> dict[str, float | None]:
    """Return the mean per-station RMSE of the ``forecast`` and of the ``baseline``."""
    station_rmse = forecasts.groupBy("station_id").agg(
        F.expr("sqrt(avg(pow(forecast - actual, 2))) AS forecast"),
        F.expr("sqrt(avg(pow(baseline - actual, 2))) AS baseline"),
    )
    return (
        station_rmse.selectExpr(
            "avg(forecast) AS forecast", "avg(baseline) AS baseline"
        )
        .first()
        .asDict()
    )


def station_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast, baseline and actual daily departures per bike station for November 2024."""
    forecasts = checkpoint_rows(
        forecast_departures(read_current_trips(spark, data_dir), FORECAST_MONTH)
    )
    logger.info("mean station error: %s", compute_forecast_errors(forecasts))
    return forecasts
