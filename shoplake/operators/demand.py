"""Expected sales per product and day, from three weeks of daily units."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta
from statistics import median, pvariance

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEEK = 7
HISTORY_WEEKS = 3
# Noise of a weekday's median of three days, in squares of the median distance of its other two days.
MEDIAN_NOISE = 0.8


def day_weights(totals: list[int]) -> tuple[float, list[float]]:
    """Ordinary days' worth of sales in ``totals``, and how busy each of the next seven days should be.

    ``totals`` are the whole shop's units on consecutive days, in whole weeks; an ordinary day weighs 1. A
    weekday weighs the median of its days, so one day of a sale does not set it. The less weekdays differ
    beyond what chance would have them, the closer their weights are drawn to their mean.
    """
    ordinary = median(totals)
    if not ordinary:
        return float(len(totals)), [1.0] * WEEK
    busy = [total / ordinary for total in totals]
    weekdays = [busy[start::WEEK] for start in range(WEEK)]
    middle = [median(days) for days in weekdays]
    apart = median(sorted(abs(day - at) for days, at in zip(weekdays, middle) for day in days)[WEEK:])
    spread, mean = pvariance(middle), sum(middle) / WEEK
    trust = max(0.0, 1 - MEDIAN_NOISE * apart ** 2 / spread) if spread else 0.0
    return sum(busy), [mean + trust * (at - mean) for at in middle]


def demand_forecast(units: DataFrame) -> DataFrame:
    """``units`` and ``forecast`` of each product for the last seven known days and the seven after them.

    ``units`` has one row per ``product_id`` and ``day`` with sales. The forecast uses the three weeks
    before the last known one, so that week shows how good it is; ``units`` are NULL after it. A product
    sells its part of the shop's ordinary day, times the weekday's weight. Products without sales in the
    three weeks have no rows. Only the shop's 21 daily totals reach the driver.
    """
    latest = units.agg(F.max("day")).first()[0] or date.today()  # without sales any day gives no rows
    first = latest - timedelta(days=WEEK * (HISTORY_WEEKS + 1) - 1)
    known_week = latest - timedelta(days=WEEK - 1)
    history = units.where(F.col("day").between(F.lit(first), F.lit(known_week - timedelta(days=1))))
    totals = {row.day: row.units for row in history.groupBy("day").agg(F.sum("units").alias("units")).collect()}
    days, weights = day_weights([totals.get(first + timedelta(days=n), 0) for n in range(WEEK * HISTORY_WEEKS)])
    coming = F.posexplode(F.sequence(F.lit(known_week), F.lit(latest + timedelta(days=WEEK)))).alias("n", "day")
    weight = F.lit(weights)[F.col("n") % WEEK]
    expected = history.groupBy("product_id").agg((F.sum("units") / F.lit(days)).alias("daily")).select("product_id", "daily", coming)
    known = units.where(F.col("day") >= F.lit(known_week))
    return expected.join(known, ["product_id", "day"], "left").select(
        "product_id", "day", F.when(F.col("day") <= F.lit(latest), F.coalesce("units", F.lit(0))).alias("units"),
        (F.col("daily") * weight).alias("forecast"))


@dataclass
class ForecastError:
    """Over the last seven known days, per product and day: the mean error and the mean units sold."""

    mean_absolute_error: float | None
    mean_units: float | None


def forecast_error(forecast: DataFrame) -> ForecastError:
    """How far the forecast was off on the days whose sales are known."""
    return ForecastError(*forecast.where("units is not null").agg(
        F.avg(F.abs(F.col("forecast") - F.col("units"))), F.avg("units")).first())
