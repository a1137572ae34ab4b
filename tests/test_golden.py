"""The hand-worked case through the batch operators."""

from __future__ import annotations
from skyroll.operators.enrich import enrich_either_endpoint
from skyroll.operators.rollup import daily_rollup, with_delays
from skyroll.operators.windows import arrivals
from tests import golden


def _rollup(spark):
    pairs = enrich_either_endpoint(with_delays(golden.events(spark)), golden.airports(spark), columns=("state",))
    return daily_rollup(pairs)


def test_rollup(spark):
    assert {tuple(r) for r in _rollup(spark).collect()} == golden.ROLLUP


def test_either_endpoint_pairs(spark):
    pairs = enrich_either_endpoint(golden.events(spark), golden.airports(spark))
    per_flight = {}
    for r in pairs.collect():
        per_flight.setdefault(r.flightNumber, []).append(r.IATA)
    assert sorted(per_flight[101]) == ["AAA", "CCC"]
    assert per_flight[105] == ["CCC"]          # unknown origin: one row
    assert per_flight[107] == [None]           # both unknown: one null row
    assert per_flight[108] == ["CCC"]          # equal endpoints: one row
