"""Physical plans: hash joins instead of nested loops, no Python evaluation in the hot
path, and filters and column pruning reaching the Parquet scan."""

from __future__ import annotations

from pyspark.sql import functions as F

from skyroll.plans import dimension, feeds, flights


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_either_endpoint_plans_as_hash_joins(spark, sf01):
    for df in (flights.daily_state_rollup(spark, sf01), flights.surge_alerts(spark, sf01),
               flights.enrich_either_endpoint(spark, sf01)):
        plan = _plan(df)
        assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
        assert "BroadcastHashJoin" in plan or "SortMergeJoin" in plan
        assert "EvalPython" not in plan


def test_scans_read_only_needed_columns(spark, sf01):
    plan = _plan(flights.daily_state_rollup(spark, sf01))
    scan = [line for line in plan.splitlines() if "flight_events" in line and "ReadSchema" in line][0]
    assert "tailNumber" not in scan and "cancellationReason" not in scan and "orderColumn" in scan


def test_kind_filter_is_pushed_to_the_scan(spark, sf01):
    plan = _plan(flights.time_to_arrive(spark, sf01))
    assert "PushedFilters: [IsNotNull(infoType), EqualTo(infoType,A)]" in plan


def test_decoders_stay_in_the_jvm(spark, sf01):
    for df in (feeds.decode_flight_lines(spark, sf01), feeds.decode_flight_json(spark, sf01),
               feeds.line_hash_key(spark, sf01), dimension.latest_airport_records(spark, sf01)):
        assert "EvalPython" not in _plan(df)


def test_dimension_broadcast_once_for_both_endpoints(spark, sf01):
    df = flights.daily_state_rollup(spark, sf01)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in final


def test_resent_lines_are_sent_once(spark, tmp_path):
    from skyroll.plans.feeds import resend_lost_lines

    lines = spark.createDataFrame([("f", 1, "a"), ("f", 2, "b"), ("g", 1, "b"), ("g", 2, ""), ("g", 3, "A ")], "file_path string, line_no int, value string")
    topic = spark.createDataFrame([("a",), ("a",), (None,)], "value string").select(F.col("value").cast("binary"))
    sent = resend_lost_lines(lines, topic, path=str(tmp_path / "topic"))
    assert sorted(r.value for r in sent.collect()) == ["", "A ", "b", "b"]
    grown = topic.union(spark.read.parquet(str(tmp_path / "topic")).select(F.col("value").cast("binary")))
    assert resend_lost_lines(lines, grown, path=str(tmp_path / "topic")).count() == 0
