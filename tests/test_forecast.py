"""Forecasts of made-up monthly sales, and their errors on real-looking ones."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ordercraft import entrypoints as E
from ordercraft.plans.forecast import customer_value_forecast, sales_forecast

SCHEMA = "region string, sub_category string, order_date date, sales decimal(18,4)"


def _forecast(spark, rows):
    return {(r.region, r.sub_category, r.year_month): r for r in sales_forecast(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_yearly_pattern_repeats_and_gaps_count_as_zero(spark):
    rows = [("West", None, dt.date(y, m, 3), Decimal(10 * m)) for y in (2016, 2017, 2018) for m in range(1, 13)]
    rows += [("East", "Pens", dt.date(2018, 12, 1), Decimal(90)), ("East", "Pens", None, Decimal(5)), ("North", "Ink", dt.date(2018, 1, 1), None)]
    found = _forecast(spark, rows)
    assert len(found) == 24
    for m in range(1, 13):
        r = found["West", None, f"2019-{m:02}"]
        assert (r.forecast_sales, r.naive_error, r.model_error) == (10 * m, 0, 0)
    assert found["East", "Pens", "2019-12"].forecast_sales == 0  # two of three Decembers had none
    assert found["East", "Pens", "2019-12"].naive_error == 90 / 12


def test_short_history_has_no_errors(spark):
    found = _forecast(spark, [("West", "Pens", dt.date(2018, m, 1), Decimal(m)) for m in (1, 3)])
    assert len(found) == 12 and {r.model_error for r in found.values()} == {None}
    assert found["West", "Pens", "2019-03"].forecast_sales == 3
    assert found["West", "Pens", "2018-07"].forecast_sales == 4 / 3
    assert _forecast(spark, []) == {}


def test_beats_repeating_the_year_before(spark, small_folder):
    errors = E.sales_forecast(spark, small_folder).agg(F.sum("model_error").alias("model"), F.sum("naive_error").alias("naive")).first()
    assert errors.model < errors.naive


def test_steady_growth_is_carried_on_and_fixed_patterns_are_not_raised(spark):
    rows = [("West", "Pens", dt.date(y, m, 3), Decimal(round(1000 * 1.25 ** (y - 2015) * (1 + m / 12)))) for y in range(2015, 2019) for m in range(1, 13)]
    rows += [("East", "Ink", dt.date(y, m, 3), Decimal(5 + m)) for y in range(2015, 2019) for m in range(1, 13)]
    found = _forecast(spark, rows)
    for m in range(1, 13):
        grown, fixed = found["West", "Pens", f"2019-{m:02}"], found["East", "Ink", f"2019-{m:02}"]
        assert abs(grown.forecast_sales / (1000 * 1.25**4 * (1 + m / 12)) - 1) < 0.01 and grown.model_error < grown.naive_error / 20
        assert abs(fixed.forecast_sales / (5 + m) - 1) < 0.001


def test_loyal_and_lost_customers_are_told_apart(spark):
    sales = "customer_id string, order_date date, sales decimal(18,4)"
    months = [dt.date(y, m, 1) for y in range(2015, 2019) for m in range(1, 13)]
    rows = [(f"loyal{k}", day, Decimal(10 + k)) for k in range(60) for day in months]
    rows += [(f"lost{k}", months[k % 12], Decimal(70)) for k in range(60)] + [(None, months[3], Decimal(1)), ("nameless day", None, Decimal(1)), ("new", months[-1], None)]
    found = {r.customer_id: r for r in customer_value_forecast(spark.createDataFrame(rows, sales)).collect()}
    assert len(found) == 121 and found["new"].backtest_probability is None and found["new"].expected_sales == 0
    for k in range(60):
        loyal, lost = found[f"loyal{k}"], found[f"lost{k}"]
        assert loyal.buy_probability > 0.9 and abs(loyal.expected_sales / (12 * (10 + k)) - 1) < 0.1 and loyal.bought_last_year
        assert lost.buy_probability < 0.1 and lost.backtest_probability < 0.1 and not lost.bought_last_year
    assert customer_value_forecast(spark.createDataFrame([], sales)).count() == 0


def test_chances_are_about_as_good_as_knowing_the_share_that_buys(spark, small_folder):
    rows = E.customer_value_forecast(spark, small_folder).where("backtest_probability IS NOT NULL").collect()
    share = sum(r.bought_last_year for r in rows) / len(rows)
    error = sum((r.backtest_probability - r.bought_last_year) ** 2 for r in rows) / len(rows)
    assert error <= 1.2 * share * (1 - share)
