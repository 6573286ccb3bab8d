"""Plan checks: queries stay inside the JVM (no Python UDF) and prune their scans."""

import pytest

from ordercraft import entrypoints as E

PLAN_QUERIES = [
    E.cleaned_fact, E.region_share, E.customer_segment_rank, E.top_customer_sequence, E.top_decile_share,
    E.describe_numeric, E.describe_text, E.duplicate_rows, E.sales_density, E.correlation_matrix, E.star_join,
]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", PLAN_QUERIES, ids=[q.__name__ for q in PLAN_QUERIES])
def test_no_python_evaluation(spark, small_folder, query):
    text = plan_text(query(spark, small_folder))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_scan_reads_only_needed_columns(spark, small_folder):
    from ordercraft.sources.tables import read_order_lines_raw

    df = read_order_lines_raw(spark, small_folder).where("region = 'West'").select("row_id", "sales")
    text = plan_text(df)
    assert "ReadSchema: struct<row_id:bigint,region:string,sales:string>" in text
    assert "PushedFilters: [IsNotNull(region), EqualTo(region,West)]" in text
