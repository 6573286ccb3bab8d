"""Saved results follow their input files, however the folder is named."""

from ordercraft import entrypoints as E
from ordercraft.sources.tables import folder_id


def test_replaced_lines_behind_a_uri_give_new_results(spark, odd_folder, tmp_path):
    folder = f"file://{tmp_path}"
    lines = spark.read.parquet(f"{odd_folder}/order_lines_raw.parquet")
    seen = []
    for n in (lines.count(), 40):
        lines.orderBy("row_id").limit(n).write.mode("overwrite").parquet(f"{folder}/order_lines_raw.parquet")
        tables = {r.name: r.row_count for r in E.warehouse_summary(spark, folder).collect()}
        orders = sum(r.orders for r in E.parameterized_sql(spark, folder).collect())
        views = {r.view_name: r.row_count for r in E.register_views(spark, folder).collect()}
        assert E.cleaned_fact(spark, folder).count() == tables["order_lines"]
        seen.append((tables["order_lines"], orders, views["vw_order_summary"]))
    assert all(old > new for old, new in zip(*seen)) and seen[1][0] <= 40
    assert folder_id(spark, folder) == folder_id(spark, str(tmp_path))
