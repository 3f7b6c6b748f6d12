"""Physical plans: no pair explosion, single scans, pushed filters, pruned columns, no Python."""

from __future__ import annotations

import re

from triptych.plans import graphs, proximity, stocks


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


def _no_python(plan: str) -> bool:
    return not re.search(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas", plan)


def test_distance_join_is_an_equi_join(spark, data_dir):
    plan = _plan(proximity.distance_join(spark, f"{data_dir}/sf0.001"))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert _no_python(plan)


def test_stock_report_scans_each_input_once(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    from triptych.operators import stocks as ops
    from triptych.sources import fundamentals as fund
    from triptych.sources import prices as feed

    prices = spark.read.parquet(f"{tables}/prices.parquet")
    lines = spark.read.parquet(f"{tables}/fundamental_lines.parquet")
    report = ops.stock_report(feed.current_closes(prices), fund.fundamentals_from_lines(lines))
    text = _formatted(report)
    assert text.count("prices.parquet]") == 1
    assert text.count("fundamental_lines.parquet]") == 1
    # Only the columns the report needs are read from the price feed.
    price_schema = re.search(r"prices\.parquet\]\s*\nPushedFilters: \[(.*?)\]\s*\nReadSchema: (struct<[^\n]*>)", text)
    assert price_schema is not None
    assert "IsNotNull(close)" in price_schema.group(1)
    assert "open" not in price_schema.group(2) and "volume" not in price_schema.group(2)
    assert _no_python(_plan(report))


def test_quarantine_filter_reaches_the_scan(spark, data_dir):
    text = _formatted(stocks.quarantine_prices(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNull(close)]" in text


def test_graph_plans_stay_in_the_jvm(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    for df in (graphs.vertex_degrees(spark, tables), graphs.graph_triplets(spark, tables), graphs.clean_edges(spark, tables)):
        plan = _plan(df)
        assert _no_python(plan) and "CartesianProduct" not in plan
