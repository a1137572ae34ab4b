"""Approximate statistics against exact answers computed by brute force."""

from __future__ import annotations

import math

import pandas as pd

from skyroll.operators.enrich import enrich_either_endpoint
from skyroll.operators.rollup import with_delays
from skyroll.plans import dimension


def test_quantiles_within_rank_error(spark, sf01):
    got = {(r.day, r.state): r for r in dimension.approx_delay_quantiles_by_state(spark, sf01).collect()}
    ev = spark.read.parquet(f"{sf01}/flight_events.parquet").where("infoType = 'A' AND orderColumn IS NOT NULL")
    pairs = enrich_either_endpoint(with_delays(ev), spark.read.parquet(f"{sf01}/airports.parquet"), columns=("state",))
    pdf = pairs.where("arrivalDelay IS NOT NULL").selectExpr("window(orderColumn, '1 day').start AS day", "state",
                                                            "arrivalDelay").toPandas()
    groups = pdf.groupby(["day", "state"], dropna=False)
    assert len(groups) == len(got)
    for (day, state), g in groups:
        key = (day.to_pydatetime(), None if isinstance(state, float) and math.isnan(state) else state)
        row = got[key]
        values = sorted(g.arrivalDelay.tolist())
        n = len(values)
        assert row.arrivals == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_distinct_tails_within_five_percent(spark, sf01):
    got = dimension.approx_distinct_tails_per_day(spark, sf01).toPandas()
    ev = spark.read.parquet(f"{sf01}/flight_events.parquet").where("orderColumn IS NOT NULL AND tailNumber IS NOT NULL")
    exact = ev.selectExpr("to_date(orderColumn) AS day", "tailNumber").toPandas()
    want = exact.groupby("day").agg(tails=("tailNumber", "nunique"), events=("tailNumber", "size")).reset_index()
    merged = pd.merge(got, want, on="day", suffixes=("", "_x"))
    assert len(merged) == len(want) == len(got)
    assert (merged.events == merged.events_x).all()
    assert ((merged.tails - merged.tails_x).abs() <= 0.05 * merged.tails_x).all()
