"""Paths taken at scale give the same rows as the small-data paths: joins without a
broadcast, and thin-input spreading."""

from __future__ import annotations

import pytest

from skyroll.operators import dimension
from skyroll.plans import feeds, flights
from skyroll.sources.tables import spread


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_shuffle_joins_match_broadcast_joins(spark, sf001, monkeypatch):
    rollup, alerts = _rows(flights.daily_state_rollup(spark, sf001)), _rows(flights.surge_alerts(spark, sf001))
    monkeypatch.setattr(dimension, "MAX_BROADCAST_ROWS", 0)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = flights.daily_state_rollup(spark, sf001)
        assert "BroadcastHashJoin" not in shuffled._jdf.queryExecution().executedPlan().toString()
        assert _rows(shuffled) == rollup
        assert _rows(flights.surge_alerts(spark, sf001)) == alerts
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_spread_keeps_rows_and_skips_wide_inputs(spark, sf001):
    m = spark.read.parquet(f"{sf001}/flight_messages.parquet")
    assert _same(spread(m), m)
    wide = m.repartition(64)
    assert spread(wide) is wide
    from skyroll.operators.decode import decode_flight_lines

    assert _same(feeds.decode_flight_lines(spark, sf001), decode_flight_lines(m))


def test_app_arguments_are_validated():
    from skyroll.app import parse_args

    with pytest.raises(ValueError) as err:
        parse_args(["--band-minutes", "0", "--min-count", "0", "--sink-mode", "X", "--airports", "a",
                    "--checkpoint-root", "c"])
    msg = str(err.value)
    assert "band minutes" in msg and "minimum count" in msg and "sink mode" in msg
    cfg = parse_args(["--band-minutes", "60", "--min-count", "2", "--sink-mode", "C", "--airports", "a.csv",
                      "--checkpoint-root", "c", "--input-path", "in", "--alert-path", "out", "--delays-path", "d"])
    assert cfg.sink_mode == "replace"
