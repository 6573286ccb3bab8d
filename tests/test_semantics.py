"""Edge cases of the cleaning and query semantics on small rows built here."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ordercraft.functions.money import exact_mean_2dp
from ordercraft.functions.parse import parse_day_first_date, parse_decimal_text, parse_whole_number
from ordercraft.functions.text import title_case
from ordercraft.operators import cleaning as C
from ordercraft.operators import distributions as D
from ordercraft.operators.positions import block_band, dense_and_competition_ranks, log_band, prefix_positions
from ordercraft.operators.quantiles import exact_quantiles
from ordercraft.plans import business, explore
from ordercraft.schema import FACT_SCHEMA, RAW_SCHEMA


def raw_rows(spark, rows):
    """Raw lines from dicts; unspecified text columns are null."""
    full = []
    for r in rows:
        full.append(tuple(r.get(f.name) for f in RAW_SCHEMA.fields))
    return spark.createDataFrame(full, RAW_SCHEMA)


def fact_rows(spark, rows):
    full = [tuple(r.get(f.name) for f in FACT_SCHEMA.fields) for r in rows]
    return spark.createDataFrame(full, FACT_SCHEMA)


def test_title_case(spark):
    df = spark.createDataFrame(
        [("o'fallon",), ("winston-salem",), ("\tnew YORK",), ("3rd st",), (None,), ("home office  ",), ("  ",)], "s string"
    )
    got = [r[0] for r in df.select(title_case("s")).collect()]
    assert got == ["O'Fallon", "Winston-Salem", "New York", "3Rd St", None, "Home Office", ""]


def test_title_case_is_the_same_for_case_and_space_variants(spark):
    variants = ["second class", "SECOND CLASS", "  Second Class ", "\tsecond class", "Second Class "]
    df = spark.createDataFrame([(v,) for v in variants], "s string")
    assert {r[0] for r in df.select(title_case("s")).collect()} == {"Second Class"}


def test_parsing(spark):
    df = spark.createDataFrame(
        [("08/11/2017", "12345", "12.50"), ("8/11/2017", "12345.0", " -3.1234 "), ("31/02/2017", "12a", "unknown"),
         ("2017-05-09", None, "$12.50"), ("pending", "1.5", "N/A"), (None, "", "1.23456")],
        "d string, p string, s string",
    )
    got = df.select(parse_day_first_date("d"), parse_whole_number("p"), parse_decimal_text("s")).collect()
    assert [tuple(r) for r in got] == [
        (dt.date(2017, 11, 8), 12345, Decimal("12.5000")),
        (dt.date(2017, 11, 8), 12345, Decimal("-3.1234")),
        (None, None, None),
        (None, None, None),
        (None, None, None),
        (None, None, None),
    ]


def test_imputation_takes_the_smallest_of_tied_modes(spark):
    raw = raw_rows(spark, [
        {"row_id": 1, "city": "A", "state": "S", "postal_code": "30"},
        {"row_id": 2, "city": "A", "state": "S", "postal_code": "30.0"},
        {"row_id": 3, "city": "A", "state": "S", "postal_code": "4"},
        {"row_id": 4, "city": "A", "state": "S", "postal_code": "4"},
        {"row_id": 5, "city": "A", "state": "S", "postal_code": None},
        {"row_id": 6, "city": "B", "state": "S", "postal_code": None},
        {"row_id": 7, "city": None, "state": "S", "postal_code": None},
    ])
    got = dict(C.impute_postal_codes(raw).select("row_id", "postal_code").collect())
    assert got == {1: 30, 2: 30, 3: 4, 4: 4, 5: 4, 6: None, 7: None}


def test_dedup_keeps_lowest_row_id_and_duplicates_lists_all_members(spark):
    base = {"order_id": "O1", "city": "X", "segment": "Consumer", "sales": "1.5", "postal_code": None}
    df = raw_rows(spark, [
        {**base, "row_id": 2}, {**base, "row_id": 1}, {**base, "row_id": 3, "segment": "consumer"},
    ]).withColumn("postal_code", F.col("postal_code").cast("bigint"))
    kept = sorted(r.row_id for r in C.dedup_keep_first(df).collect())
    assert kept == [1, 3]
    dups = sorted(r.row_id for r in C.duplicate_rows(df).collect())
    assert dups == [1, 2]
    again = sorted(r.row_id for r in C.dedup_keep_first(C.dedup_keep_first(df)).collect())
    assert again == kept
    assert sorted(r.row_id for r in C.dedup_keep_first(df.repartition(3)).collect()) == kept


def test_date_features(spark):
    df = spark.createDataFrame([(dt.date(2018, 1, 1), dt.date(2018, 1, 5)), (None, dt.date(2018, 1, 5))], "order_date date, ship_date date")
    got = [tuple(r) for r in C.add_date_features(df).drop("order_date", "ship_date").collect()]
    assert got == [(2018, 1, "2018-01", "Monday", 4), (None, None, None, None, None)]


def _values(spark, values, name="sales"):
    return spark.createDataFrame([(float(v) if v is not None else None,) for v in values], f"{name} double")


def test_iqr_fences_flags_and_caps(spark):
    values = [-1, 2, 3, 4, 5, 6, 7, 14, 100, None]
    df = _values(spark, values).withColumn("shipping_days", F.lit(None).cast("int"))
    fences = C.iqr_fences(df, ["sales"]).collect()[0]
    assert (fences.q1, fences.q3, fences.lower, fences.upper) == (3.0, 7.0, -3.0, 13.0)
    assert fences.outlier_count == 2 and fences.outlier_rate == pytest.approx(0.2)
    out = C.flag_and_cap(df, C.iqr_fences(df, ["sales"]), ["sales"]).collect()
    got = {r.sales: (r.sales_outlier_flag, r.sales_capped) for r in out}
    assert got[-1.0] == (False, 0.0)
    assert got[14.0] == (True, 13.0) and got[100.0] == (True, 13.0)
    assert got[None] == (False, None)


def test_cap_bounds_swap_when_upper_is_below_zero(spark):
    cols = C.flag_and_cap_columns(F.lit(-5.0), F.lit(-10.0), F.lit(-2.0), "x")
    row = spark.range(1).select(*cols).collect()[0]
    assert row.x_outlier_flag is False and row.x_capped == -2.0


def test_exact_quantiles_match_numpy_with_a_hot_value_and_groups(spark):
    rng = np.random.default_rng(7)
    vals = np.concatenate([rng.lognormal(3, 2, 3000) * rng.choice([-1, 1], 3000), np.full(2000, 42.0), [0.0] * 10])
    groups = rng.choice(["a", "b", "c"], len(vals))
    df = spark.createDataFrame([(str(g), float(v)) for g, v in zip(groups, vals)], "g string, v double")
    probs = {"p0": 0.0, "p10": 0.1, "p25": 0.25, "p50": 0.5, "p99": 0.99, "p100": 1.0}
    got = {r.g: r for r in exact_quantiles(df, "v", probs, by=["g"]).collect()}
    for g in "abc":
        x = vals[groups == g]
        for name, p in probs.items():
            assert getattr(got[g], name) == pytest.approx(np.quantile(x, p), rel=1e-12, abs=1e-9)
        assert got[g].n == len(x)
    whole = exact_quantiles(df, "v", probs).collect()[0]
    assert whole.p50 == pytest.approx(np.quantile(vals, 0.5))


def test_prefix_positions_equal_row_numbers_under_a_hot_key(spark):
    rng = np.random.default_rng(3)
    keys = np.where(rng.random(4000) < 0.4, "hot", rng.choice(["k1", "k2", "k3"], 4000))
    rows = [(str(k), int(i), int(rng.integers(0, 50))) for i, k in enumerate(keys)]
    df = spark.createDataFrame(rows, "k string, id long, d long")
    got = prefix_positions(df, ["k"], [F.col("d").asc(), F.col("id").asc()], block_band("d", "id", block=64), out_col="pos")
    expected = df.withColumn("rn", F.row_number().over(Window.partitionBy("k").orderBy("d", "id")) - 1)
    diff = got.join(expected, ["k", "id", "d"]).where(F.col("pos") != F.col("rn")).count()
    assert diff == 0 and got.count() == df.count()


def test_log_band_is_monotone(spark):
    vals = [-1e9, -3.5, -1.0, -1e-9, 0.0, 1e-9, 0.5, 1.0, 1.0001, 7.0, 1e12]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    bands = [r[0] for r in df.orderBy("v").select(log_band("v")).collect()]
    assert bands == sorted(bands)
    desc = [r[0] for r in df.orderBy(F.col("v").desc()).select(log_band("v", descending=True)).collect()]
    assert desc == sorted(desc)


def test_ranks_with_ties(spark):
    df = spark.createDataFrame([("s", "a", 50.0), ("s", "b", 20.0), ("s", "c", 20.0), ("s", "d", 10.0), ("t", "e", None)],
                               "seg string, name string, total double")
    got = {r.name: (r.rank, r.dense_rank) for r in dense_and_competition_ranks(df, ["seg"], "total").collect()}
    assert got == {"a": (1, 1), "b": (2, 2), "c": (2, 2), "d": (4, 3), "e": (1, 1)}


def _fact(spark, lines):
    """Fact rows from (order_id, customer, segment, date, sales, extra) dicts."""
    return fact_rows(spark, [{"row_id": i + 1, **line} for i, line in enumerate(lines)])


def test_spend_tiers_boundaries(spark):
    spends = [Decimal("999.99"), Decimal("1000"), Decimal("4999.99"), Decimal("5000"), None]
    f = _fact(spark, [{"customer_id": f"C{i}", "segment": "S", "sales": s} for i, s in enumerate(spends)])
    tiers = {(r.spend_tier, r.customer_count) for r in business.spend_tiers(f).collect()}
    assert tiers == {("Low Value", 2), ("Medium Value", 2), ("High Value", 1)}


def test_order_value_averages_order_totals(spark):
    f = _fact(spark, [
        {"order_id": "A", "order_year": 2018, "segment": "S", "sales": Decimal("10")},
        {"order_id": "A", "order_year": 2018, "segment": "S", "sales": Decimal("30")},
        {"order_id": "B", "order_year": 2018, "segment": "S", "sales": Decimal("20")},
    ])
    assert business.order_value(f).collect()[0].avg_order_value == Decimal("30.00")
    assert explore.category_totals(f).collect()[0].avg_sale == Decimal("20.00")


def test_exact_mean_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("0.0250"), 2), (Decimal("-0.0250"), 2), (Decimal("1.0049"), 1), (Decimal("2.0000"), 3)],
                               "s decimal(28,4), n long")
    got = [r[0] for r in df.select(exact_mean_2dp("s", "n")).collect()]
    assert got == [Decimal("0.01"), Decimal("-0.01"), Decimal("1.00"), Decimal("0.67")]


def test_top_decile_share(spark):
    f = _fact(spark, [{"customer_name": n, "sales": Decimal(s)} for n, s in (("a", 60), ("b", 30), ("c", 10))])
    row = explore.top_decile_share(f).collect()[0]
    assert row.k == 1 and row.top_share == pytest.approx(0.6)


def test_monthly_growth_uses_the_previous_month_present(spark):
    f = _fact(spark, [{"order_year_month": m, "sales": Decimal(s)} for m, s in (("2018-01", 100), ("2018-03", 150), ("2018-04", 0), ("2018-05", 50))])
    got = [r.mom_growth_pct for r in explore.monthly_growth(f).collect()]
    assert got == [None, 50.0, -100.0, None]


def test_state_pareto_cumulative_share_with_ties(spark):
    f = _fact(spark, [{"state": s, "sales": Decimal(v)} for s, v in (("a", 50), ("b", 20), ("c", 20), ("d", 10))])
    got = {r.state: r.cumulative_share_pct for r in business.state_pareto(f).collect()}
    assert got == {"a": 50.0, "b": 90.0, "c": 90.0, "d": 100.0}
    f3 = _fact(spark, [{"state": s, "sales": Decimal(10)} for s in "xyz"])
    assert {(r.share_pct, r.cumulative_share_pct) for r in business.state_pareto(f3).collect()} == {(33.33, 99.99)}


def test_histogram_bins(spark):
    df = _values(spark, [0, 1, 2, 9, 10])
    assert [r.line_count for r in D.histogram(df, "sales", 5).collect()] == [2, 1, 0, 0, 2]
    single = [tuple(r) for r in D.histogram(_values(spark, [3, 3]), "sales", 2).collect()]
    assert single == [(0, 2.5, 3.0, 0), (1, 3.0, 3.5, 2)]
    assert D.histogram(_values(spark, [None]), "sales", 5).count() == 0


def test_box_stats_example(spark):
    row = D.box_stats(_values(spark, [-1, 2, 3, 4, 5, 6, 7, 14, 100]), "sales").collect()[0]
    assert (row.median, row.whisker_low, row.whisker_high, row.outlier_count) == (5.0, -1.0, 7.0, 2)


def test_correlation_of_a_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0, 2.0), (2.0, 5.0, 4.0), (3.0, 5.0, None)], "a double, b double, c double")
    got = {(r.column_x, r.column_y): r.correlation for r in D.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert got[("a", "b")] is None and got[("b", "b")] is None
    assert got[("a", "a")] == 1.0 and got[("a", "c")] == pytest.approx(1.0)
    assert len(got) == 9


def test_weekday_sales_marks_one_busiest_and_one_weakest_day(spark):
    f = _fact(spark, [
        {"order_date": dt.date(2018, 1, 1), "sales": Decimal(5)},
        {"order_date": dt.date(2018, 1, 2), "sales": Decimal(5)},
        {"order_date": dt.date(2018, 1, 3), "sales": None},
    ])
    rows = explore.weekday_sales(f).collect()
    assert [r.day_name for r in rows][:2] == ["Monday", "Tuesday"] and len(rows) == 7
    assert [r.day_number for r in rows if r.is_busiest] == [1]
    assert [r.day_number for r in rows if r.is_weakest] == [3]
    assert rows[2].total_sales == Decimal(0) and rows[3].total_sales is None


def test_seeded_sample_is_repeatable_and_exact(spark):
    f = _fact(spark, [{"sales": Decimal(i)} for i in range(200)])
    a = sorted(r.row_id for r in explore.seeded_sample(f, 20, seed=1).collect())
    b = sorted(r.row_id for r in explore.seeded_sample(f.repartition(7), 20, seed=1).collect())
    c = sorted(r.row_id for r in explore.seeded_sample(f, 20, seed=2).collect())
    assert a == b and len(a) == 20 and a != c
    assert explore.seeded_sample(f, 500).count() == 200


def test_all_null_sales_give_null_means_and_no_errors(spark):
    f = _fact(spark, [
        {"category": "A", "order_id": "1", "sales": None, "ship_mode": "X"},
        {"category": "A", "order_id": "2", "sales": None, "ship_mode": "X"},
        {"category": "B", "order_id": "3", "sales": Decimal("2.5"), "ship_mode": None},
    ])
    got = {r.category: (r.total_sales, r.avg_sale) for r in explore.category_totals(f).collect()}
    assert got == {"A": (None, None), "B": (Decimal("2.50"), Decimal("2.50"))}
    shares = {r.region: r.revenue_share_pct for r in business.region_share(f).collect()}
    assert shares == {None: 100.0}
    zero = _fact(spark, [{"region": "R", "sales": Decimal("0")}])
    assert business.region_share(zero).collect()[0].revenue_share_pct is None
    growth = business.yearly_growth(_fact(spark, [{"order_year": y, "sales": Decimal(v)} for y, v in ((2015, 0), (2016, 5))]))
    assert [r.yoy_growth_pct for r in growth.collect()] == [None, None]


def test_limit_lines_are_rows_of_the_fact(spark):
    f = _fact(spark, [{"order_id": str(i), "sales": Decimal(i)} for i in range(30)])
    got = explore.limit_lines(f, 7).collect()
    assert len(got) == 7 and len({r.row_id for r in got}) == 7
    by_id = {r.row_id: r for r in f.collect()}
    assert all(by_id[r.row_id].order_id == r.order_id and by_id[r.row_id].sales == r.sales for r in got)
    assert explore.limit_lines(f, 100).count() == 30


def _title_reference(text):
    """Character-by-character version of the title-case rule, for comparison."""
    import unicodedata

    spaces = " \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0     　" + "".join(
        chr(c) for c in range(0x2000, 0x200B)
    )
    text = text.strip(spaces)
    out, prev_letter = [], False
    for ch in text:
        letter = unicodedata.category(ch).startswith("L")
        out.append((ch.lower() if prev_letter else ch.upper()) if letter else ch)
        prev_letter = letter
    return "".join(out)


def test_title_case_matches_a_character_rule_on_random_text(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    alphabet = st.sampled_from(list("aAbZzéÉñÑçÇøØ '-3.,/\t\xa0") + [" "])
    samples = []

    @settings(max_examples=300, suppress_health_check=list(HealthCheck), database=None)
    @given(st.text(alphabet=alphabet, max_size=12))
    def collect(text):
        samples.append(text)

    collect()
    df = spark.createDataFrame([(i, t) for i, t in enumerate(samples)], "i int, s string")
    got = {r.i: r.t for r in df.select("i", title_case("s").alias("t")).collect()}
    for i, text in enumerate(samples):
        assert got[i] == _title_reference(text), repr(text)


def test_samples_of_any_size_are_the_first_lines_in_hash_order(spark):
    f = _fact(spark, [{"sales": Decimal(i)} for i in range(3000)]).repartition(5)
    order = [r.row_id for r in f.orderBy(F.xxhash64(F.lit(3), "row_id"), "row_id").collect()]
    for n in (1, 700, 2999, 5000):
        assert {r.row_id for r in explore.seeded_sample(f, n, seed=3).collect()} == set(order[:n])
