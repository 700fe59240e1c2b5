from __future__ import annotations

from datetime import date, timedelta

import pytest

from shoplake.operators import demand
from shoplake.plans import demand as plans
from tests.helpers import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["odd", "sf0.001", "sf0.01"])
def test_known_units_and_error_against_the_mean(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    units = duck(root, plans.DAILY_UNITS_SQL)
    assert_same_rows(plans.daily_units(spark, root).toPandas(), units)
    found = plans.demand_forecast(spark, root).toPandas()
    latest = max(units["day"])
    history = units[units["day"].between(latest - timedelta(27), latest - timedelta(7))].groupby("product_id")["units"].sum()
    assert len(found) == 14 * len(history) and set(found["product_id"]) == set(history.index)
    assert (found["forecast"] >= 0).all() and (found["units"].isna() == (found["day"] > latest)).all()
    known = found[found["day"] <= latest]
    sold = units.set_index(["product_id", "day"])["units"]
    assert [sold.get(key, 0) for key in zip(known["product_id"], known["day"])] == list(known["units"])
    by_mean = ((known["product_id"].map(history) / 21 - known["units"]) ** 2).sum()
    assert ((known["forecast"] - known["units"]) ** 2).sum() <= 1.05 * by_mean


def test_weekdays_count_and_one_busy_day_does_not(spark):
    # Made-up sales: twice as many on every seventh day, and ten times as many on one other day.
    start = date(2026, 3, 2)
    usual = [100 * (2 if n % 7 == 5 else 1) for n in range(28)]
    rows = [("p", start + timedelta(n), units * (10 if n == 9 else 1)) for n, units in enumerate(usual)]
    forecast = demand.demand_forecast(spark.createDataFrame(rows, "product_id string, day date, units long"))
    found = [r.forecast for r in forecast.orderBy("day").collect()]
    assert found == pytest.approx(usual[:14])
    assert demand.forecast_error(forecast).mean_absolute_error == pytest.approx(0)
    assert demand.day_weights([0] * 21) == (21.0, [1.0] * 7)


def test_without_sales_there_is_no_forecast(spark):
    assert demand.demand_forecast(spark.createDataFrame([], "product_id string, day date, units long")).count() == 0
