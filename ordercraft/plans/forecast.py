"""Forecasts: sales per region and sub-category, and what each customer will buy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordercraft.session import stage_table

SERIES = ("region", "sub_category")


def sales_forecast(fact: DataFrame) -> DataFrame:
    """Forecast of the twelve months after the last one, per region and sub-category.

    A month is forecast as the median of the same calendar month in all years before it,
    each raised by the series' yearly growth since then, so single large orders don't carry
    over; where no year has that month yet, as the mean of the series.  A series' growth
    counts up to that of all sales together, as small series swing by chance.  ``model_error`` is the mean absolute error of that method over the
    last twelve months, forecast from the months before, and ``naive_error`` that of
    repeating the year before; both are null for less than two years of sales.

    Lines are added up per series and month first; all later steps see one row for each."""
    month = F.year("order_date") * 12 + F.month("order_date") - 1
    sales = fact.where("sales IS NOT NULL AND order_date IS NOT NULL").groupBy(*SERIES, month.alias("month")).agg(F.sum("sales").cast("double").alias("sales"))
    span = sales.agg(F.min("month").alias("first"), F.max("month").alias("last"))
    # back: months before the last one.  Months without sales count as 0, those before the first as null.
    back = F.explode(F.sequence(F.lit(0), F.greatest(F.col("last") - F.col("first"), F.lit(11)))).alias("back")
    grid = sales.select(*SERIES).distinct().crossJoin(F.broadcast(span)).select(*SERIES, "first", "last", back)
    known = sales.select(*[F.col(c).alias(f"_{c}") for c in SERIES], "month", "sales")
    same = F.col("month") == F.col("last") - F.col("back")
    for c in SERIES:
        same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    began = F.col("last") - F.col("back") >= F.col("first")
    months = grid.join(known, same, "left").withColumn("sales", F.when(began, F.coalesce("sales", F.lit(0.0))))

    year = F.floor(F.col("back") / 12)
    series = Window.partitionBy(*SERIES)
    oldest = F.floor((F.col("last") - F.col("first") + 1) / 12) - 1  # of the years that are complete
    totals = {name: F.sum(F.when(year == at, F.col("sales"))) for name, at in (("latest_year", 0), ("next_latest", 1), ("oldest_year", oldest))}
    every = months.groupBy("first", "last").agg(*[t.alias(f"all_{name}") for name, t in totals.items()]).drop("first", "last")
    months = months.select("*", *[t.over(series).alias(name) for name, t in totals.items()]).crossJoin(F.broadcast(every))

    def growth(newest: str, years: Column) -> Column:
        """Yearly growth of the series up to that of all sales, over that many years."""
        own, overall = (
            F.when((years > 0) & (F.col(p + newest) > 0) & (F.col(p + "oldest_year") > 0), F.pow(F.col(p + newest) / F.col(p + "oldest_year"), 1 / years)).otherwise(1.0)
            for p in ("", "all_")
        )
        return F.greatest(F.least(own, F.greatest(overall, F.lit(1.0))), F.least(overall, F.lit(1.0)))

    months = months.withColumns({
        "raised": F.col("sales") * F.pow(growth("latest_year", oldest), year + 1),
        "raised_before": F.when(year >= 1, F.col("sales") * F.pow(growth("next_latest", oldest - 1), year)),
    })
    seasons = months.groupBy(*SERIES, "first", "last", (F.col("back") % 12).alias("season")).agg(
        F.median("raised").alias("usual"),
        F.median("raised_before").alias("usual_before"),
        F.max(F.when(year == 0, F.col("sales"))).alias("latest"),
        F.max(F.when(year == 1, F.col("sales"))).alias("year_before"),
        F.sum("sales").alias("total"), F.count("sales").alias("n"),
    )
    two_years = F.col("last") - F.col("first") >= 23

    def error(forecast: str):
        return F.when(two_years, F.avg(F.abs(F.col("latest") - F.col(forecast))).over(series))

    ahead = F.col("last") + 12 - F.col("season")
    name = F.date_format(F.make_date(F.floor(ahead / 12).cast("int"), ahead % 12 + 1, F.lit(1)), "yyyy-MM")
    mean = F.sum("total").over(series) / F.sum("n").over(series)
    return seasons.select(
        *SERIES, name.alias("year_month"), F.coalesce("usual", mean).alias("forecast_sales"),
        error("year_before").alias("naive_error"), error("usual_before").alias("model_error"),
    )


#: Customers that a group must have before its own share counts as much as everybody's.
STEADY_GROUP = 5


def _habit(year: int) -> list[Column]:
    """How many months with a purchase a customer had in the year ``year`` years back and in
    the one before, in steps."""
    steps = []
    for back in (year, year + 1):
        n = F.coalesce(F.sum(F.when(F.col("year") == back, F.col("months"))), F.lit(0))
        steps.append(F.when(n <= 2, n).when(n <= 4, 3).when(n <= 8, 5).otherwise(9).cast("int"))
    return [F.struct(steps[0].alias("late"), steps[1].alias("early")).alias(f"habit_{year}")]


def customer_value_forecast(fact: DataFrame) -> DataFrame:
    """Per customer: the chance of a purchase in the twelve months after the last one, the
    sales to expect then, whether it bought in the last twelve months, and the chance that the
    same method gave that from earlier lines alone.

    Customers are grouped by how often they bought in the last two years.  A group's chance
    is the share of those with that habit a year earlier who bought in the year since.  Small
    groups are drawn towards all who bought as often in the last year, and those towards
    everybody; without any history the chance is one half.  Expected
    sales are that chance times the customer's usual sales in a year with purchases.

    Lines are added up per customer and month first; the groups are at most 36."""
    bought = fact.where("customer_id IS NOT NULL AND order_date IS NOT NULL")
    month = F.year("order_date") * 12 + F.month("order_date") - 1
    months = bought.groupBy("customer_id", month.alias("month")).agg(F.sum("sales").cast("double").alias("sales"))
    last = months.agg(F.max("month").alias("last"))
    years = months.crossJoin(F.broadcast(last)).groupBy("customer_id", F.floor((F.col("last") - F.col("month")) / 12).alias("year")).agg(
        F.count(F.lit(1)).alias("months"), F.sum("sales").alias("sales")
    )
    customers = years.groupBy("customer_id").agg(
        *[c for year in range(3) for c in _habit(year)], F.max("year").alias("since"),
        F.greatest(F.avg(F.coalesce("sales", F.lit(0.0))), F.lit(0.0)).alias("usual_sales"),
        *[F.max((F.col("year") == year)).alias(f"bought_{year}") for year in range(2)],
    )
    customers = stage_table(customers, "customer-habits")

    def with_chance(customers: DataFrame, year: int, name: str) -> DataFrame:
        """The chance of a purchase after the year ``year`` years back, learned a year earlier."""
        known = customers.where(F.col("since") > year).select(F.col(f"habit_{year + 1}").alias("habit"), F.col(f"bought_{year}").cast("double").alias("again"))
        share = known.agg(F.coalesce(F.avg("again"), F.lit(0.5)).alias("share"))
        found, chance = customers.crossJoin(F.broadcast(share)), F.col("share")
        for level in (".late", ""):
            groups = known.groupBy(F.col(f"habit{level}").alias("group")).agg(F.sum("again").alias("again"), F.count(F.lit(1)).alias("n"))
            found = found.join(F.broadcast(groups), F.col(f"habit_{year}{level}") == F.col("group"), "left")
            again, n = (F.coalesce(c, F.lit(0)) for c in ("again", "n"))
            found = found.select(*customers.columns, ((again + STEADY_GROUP * chance) / (n + STEADY_GROUP)).alias(name))
            chance = F.col(name)
        return found

    found = with_chance(with_chance(customers, 0, "chance"), 1, "earlier_chance")
    return found.select(
        "customer_id", F.col("chance").alias("buy_probability"), (F.col("chance") * F.col("usual_sales")).alias("expected_sales"),
        F.col("bought_0").alias("bought_last_year"), F.when(F.col("since") >= 1, F.col("earlier_chance")).alias("backtest_probability"),
    )
