"""Ranks and positions are right and no window sorts a large share of the rows."""

from pyspark.sql import functions as F

from ordercraft.operators.positions import block_band, log_band, prefix_positions
from ordercraft.operators.quantiles import FINE_BANDS, exact_quantiles


def test_quantiles_of_dense_ids_rank_a_few_values_at_a_time(spark):
    n = 1 << 21
    ids = spark.range(n)
    largest = ids.groupBy(log_band("id", FINE_BANDS)).count().agg(F.max("count")).first()[0]
    assert largest <= 4  # rows of one window: a millionth of the ids or so
    row = exact_quantiles(ids, "id", {"low": 0.25, "high": 0.9}).first()
    assert (row.n, row.low, row.high) == (n, 0.25 * (n - 1), 0.9 * (n - 1))


def test_positions_of_a_hot_customer_are_summed_in_two_levels(spark):
    """One customer with many days and blocks, beside a small and a nameless one."""
    rows = spark.range(6000).select(
        F.col("id").alias("row_id"), F.when(F.col("id") % 100 == 1, "small").when(F.col("id") % 100 != 2, "hot").alias("customer"),
        F.when(F.col("id") % 7 > 0, (F.col("id") * 37 % 40).cast("int")).alias("day"),
    )
    day = F.coalesce("day", F.lit(-1))
    got = prefix_positions(rows, ["customer"], [F.col("day"), F.col("row_id")], block_band(day, "row_id", 64), coarse=day).collect()
    ordered = sorted(got, key=lambda r: (str(r.customer), -1 if r.day is None else r.day, r.row_id))
    want, last = [], object()
    for row in ordered:
        want.append(0 if row.customer != last else want[-1] + 1)
        last = row.customer
    assert [r.position for r in ordered] == want and len(got) == 6000
