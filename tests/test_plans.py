"""Physical-plan checks: pushdown, no row-at-a-time Python, no unbounded single-partition steps."""

import pytest

from shoplake.plans import commerce, telemetry


def plan_text(df, capsys):
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_decode_is_the_only_python_and_filters_reach_the_scan(spark, data_dir, capsys):
    text = plan_text(commerce.revenue_by_quarter_method(spark, f"{data_dir}/sf0.001"), capsys)
    assert "MapInArrow" in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,payments_topic)]" in text
    assert "ReadSchema: struct<value:binary,topic:string>" in text


def test_bridge_gathers_only_bounded_rows(spark, data_dir, capsys):
    text = plan_text(commerce.order_product_bridge(spark, f"{data_dir}/sf0.001"), capsys)
    lines = text.splitlines()
    gathered = [lines[i - 1] for i, line in enumerate(lines) if "Arguments: SinglePartition" in line]
    assert gathered
    # Only bucket sizes (one row per bucket) and partial counts (one row per task) meet in one partition.
    for inputs in gathered:
        assert inputs.startswith("Input [2]: [_bucket") or inputs.startswith("Input [1]: [count"), inputs


def test_top_processes_shuffles_once(spark, data_dir, capsys):
    text = plan_text(telemetry.top_processes(spark, f"{data_dir}/sf0.001"), capsys)
    # One clustering by (host, ts) serves the deduplication and both rankings.
    assert text.count("Arguments: hashpartitioning") == 1


def test_spread_only_touches_small_inputs(spark, capsys):
    from shoplake.context import spread

    cores = spark.sparkContext.defaultParallelism
    small = spark.range(100).coalesce(1)
    large = spark.range(0, 1000, 1, cores * 4)
    assert "RoundRobinPartitioning" in plan_text(spread(small), capsys)
    assert "RoundRobinPartitioning" not in plan_text(spread(large), capsys)
    assert spread(large) is large


@pytest.mark.parametrize("query", [telemetry.late_telemetry_report, telemetry.host_cpu_percentiles_approx, telemetry.drop_foreign_events])
def test_documents_are_not_parsed_again_for_each_filter(spark, data_dir, query):
    plan = query(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") <= 12
