"""Forecasts of daily revenue and of weekly demand per product."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    ceil,
    col,
    count,
    covar_pop,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    isnotnull,
    lit,
    sequence,
    struct,
    transform,
    unix_date,
    var_pop,
    weekday,
)

from tillhouse.analytics.revenue import build_daily_revenue_series

ALPHAS = tuple(tenths / 10 for tenths in range(1, 10))

_MIN_SERIES_DAYS = 14
_ERROR_TIE_TOLERANCE = 1e-9


def forecast_revenue(sales: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Forecast ``horizon_days`` past the last sale using a linear trend and weekday intercepts.

    Returns no rows if there are fewer than two weeks of history.
    """
    return _extrapolate(build_daily_revenue_series(sales), horizon_days)


def backtest_revenue(sales: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Hold out the last ``horizon_days`` and return their forecast and actual revenue."""
    series = build_daily_revenue_series(sales)
    cutoff = series.select(date_sub(F.max("sale_date"), horizon_days)).scalar()
    forecasts = _extrapolate(series.filter(col("sale_date") <= cutoff), horizon_days)
    actuals = series.selectExpr("sale_date AS forecast_date", "revenue")
    return forecasts.join(actuals, "forecast_date")


def _extrapolate(series: DataFrame, horizon_days: int) -> DataFrame:
    """Forecast by least squares in two aggregations, using the pooled within-weekday slope."""
    weekday_stats = (
        series.withColumn("day", unix_date("sale_date"))
        .groupBy(weekday("sale_date").alias("weekday"))
        .agg(
            count("*").alias("n"),
            F.max("sale_date").alias("last_date"),
            expr("struct(avg(day) AS day, avg(revenue) AS revenue) AS mean"),
            covar_pop("day", "revenue").alias("covariance"),
            var_pop("day").alias("variance"),
        )
    )
    model = weekday_stats.selectExpr(
        "sum(n) AS series_days",
        "max(last_date) AS last_date",
        "try_divide(sum(n * covariance), sum(n * variance)) AS slope",
        "map_from_entries(collect_list(struct(weekday, mean))) AS means",
    )
    forecast_dates = sequence(
        date_add("last_date", 1), date_add("last_date", horizon_days)
    )
    return (
        model.filter(col("series_days") >= _MIN_SERIES_DAYS)
        .withColumn("forecast_date", explode(forecast_dates))
        .withColumn("mean", expr("means[weekday(forecast_date)]"))
        .selectExpr(
            "forecast_date",
            "mean.revenue + slope * (unix_date(forecast_date) - mean.day) AS forecast_revenue",
        )
    )


def forecast_demand(
    sales: DataFrame, week_start: date, alphas: Sequence[float] = ALPHAS
) -> DataFrame:
    """Forecast each product's units for the seven days from ``week_start``.

    Applies exponential smoothing with each of ``alphas`` to each product's weekly series, starting
    at its first sale. Selects the alpha with the lowest squared error, preferring the smallest on
    ties. Sales are pre-aggregated, so only one total per week is collected for each product.
    """
    weeks_back = ceil(datediff(lit(week_start), "sale_date") / 7).cast("int")
    series = (
        sales.filter(isnotnull("stock_code") & (col("sale_date") < week_start))
        .groupBy("stock_code", weeks_back.alias("weeks_back"))
        .agg(F.sum("quantity").cast("double").alias("units"))
        .groupBy("stock_code")
        .agg(
            F.max("weeks_back").alias("week_count"),
            expr("map_from_entries(collect_list(struct(weeks_back, units))) AS sold"),
        )
        .selectExpr(
            "*",
            "transform(sequence(week_count, 1), w -> coalesce(sold[w], 0)) AS series",
        )
    )
    fits = transform(
        lit(sorted(alphas)), lambda alpha: _smooth_exponentially(col("series"), alpha)
    )
    error_threshold = array_min("fits.squared_error") * (1 + _ERROR_TIE_TOLERANCE)
    return (
        series.withColumn("fits", fits)
        .withColumn(
            "best",
            F.filter("fits", lambda fit: fit.squared_error <= error_threshold)[0],
        )
        .selectExpr(
            "stock_code", "week_count", "best.alpha", "best.level AS forecast_units"
        )
    )


def _smooth_exponentially(series: Column, alpha: Column) -> Column:
    def build_state(level: Column, squared_error: Column) -> Column:
        return struct(
            alpha.alias("alpha"),
            level.alias("level"),
            squared_error.alias("squared_error"),
        )

    def update_state(acc: Column, units: Column) -> Column:
        error = units - acc.level
        return build_state(acc.level + alpha * error, acc.squared_error + error * error)

    return aggregate(series, build_state(series[0], lit(0.0)), update_state)
