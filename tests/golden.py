"""A small hand-worked case: three airports and eleven events covering both-state
counting, early events, the band edges, missing flight numbers, unknown endpoints,
equal endpoints at midnight, other kinds, null sums and a missing event time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from skyroll.schemas import AIRPORT_SCHEMA, EVENT_SCHEMA

AIRPORTS = [("AAA", "Alpha Intl", "Alpha", "CA"), ("BBB", "Bravo Field", "Bravo", "CA"), ("CCC", "Charlie Muni", "Charlie", "NY")]

# flightNumber, startAirport, destAirport, infoType, scheduled, actual, orderColumn
EVENTS = [
    (101, "AAA", "CCC", "D", "2015-01-01 08:00:00", "2015-01-01 08:10:00", "2015-01-01 08:10:00"),
    (102, "AAA", "BBB", "D", "2015-01-01 09:00:00", "2015-01-01 08:55:00", "2015-01-01 08:55:00"),
    (103, "AAA", "CCC", "A", "2015-01-01 11:20:00", "2015-01-01 12:00:00", "2015-01-01 12:00:00"),
    (104, "BBB", "CCC", "A", "2015-01-01 11:32:00", "2015-01-01 12:02:00", "2015-01-01 12:02:00"),
    (105, "ZZZ", "CCC", "A", "2015-01-01 13:34:00", "2015-01-01 12:04:00", "2015-01-01 12:04:00"),
    (None, "AAA", "CCC", "A", "2015-01-01 11:20:00", "2015-01-01 12:05:00", "2015-01-01 12:05:00"),
    (107, "ZZZ", "YYY", "A", "2015-01-01 14:00:00", "2015-01-01 14:50:00", "2015-01-01 14:50:00"),
    (108, "CCC", "CCC", "D", "2015-01-01 23:50:00", "2015-01-02 00:00:00", "2015-01-02 00:00:00"),
    (109, "AAA", "CCC", "C", None, None, "2015-01-03 06:00:00"),
    (110, "AAA", "ZZZ", "D", "2015-01-04 07:00:00", None, "2015-01-04 07:00:00"),
    (111, "AAA", "CCC", "D", "2015-01-04 08:00:00", "2015-01-04 08:30:00", None),
]

# day, state, departure_count, total_departure_delay, arrival_count, total_arrival_delay
ROLLUP = {
    (dt.datetime(2015, 1, 1), "CA", 3, 1200, 3, 6900),
    (dt.datetime(2015, 1, 1), "NY", 1, 600, 4, 12300),
    (dt.datetime(2015, 1, 1), None, 0, 0, 1, 3000),
    (dt.datetime(2015, 1, 2), "NY", 1, 600, 0, 0),
    (dt.datetime(2015, 1, 3), "CA", 0, 0, 0, 0),
    (dt.datetime(2015, 1, 3), "NY", 0, 0, 0, 0),
    (dt.datetime(2015, 1, 4), "CA", 1, None, 0, 0),
}

# window_start, destAirport, filtered, total, key (N = 1)
ALERTS_N1 = {
    (dt.datetime(2015, 1, 1, 11, 55), "CCC", 3, 5, "CCC"),
    (dt.datetime(2015, 1, 1, 12, 0), "CCC", 3, 5, "CCC"),
    (dt.datetime(2015, 1, 1, 14, 45), "YYY", 1, 1, None),
    (dt.datetime(2015, 1, 1, 14, 50), "YYY", 1, 1, None),
}

FIRST_ALERT_JSON = (
    '{"window":{"start":"2015-01-01T11:55:00.000Z","end":"2015-01-01T12:05:00.000Z"},"destAirport":"CCC",'
    '"filteredIncomingFlightsCount":3,"totalIncomingFlightsCount":5,"name":"Charlie Muni","IATA":"CCC",'
    '"city":"Charlie","state":"NY"}'
)


def _ts(text):
    return None if text is None else dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


def airports(spark: SparkSession) -> DataFrame:
    rows = []
    for code, name, city, state in AIRPORTS:
        rec = {f.name: None for f in AIRPORT_SCHEMA.fields}
        rec.update(IATA=code, name=name, city=city, state=state)
        rows.append(tuple(rec[f.name] for f in AIRPORT_SCHEMA.fields))
    return spark.createDataFrame(rows, AIRPORT_SCHEMA)


def events(spark: SparkSession) -> DataFrame:
    rows = []
    for fn, start, dest, kind, sched, actual, order in EVENTS:
        rec = {f.name: None for f in EVENT_SCHEMA.fields}
        rec.update(flightNumber=fn, startAirport=start, destAirport=dest, infoType=kind, orderColumn=_ts(order))
        if kind == "D":
            rec.update(scheduledDepartureTime=_ts(sched), departureTime=_ts(actual))
        elif kind == "A":
            rec.update(scheduledArrivalTime=_ts(sched), arrivalTime=_ts(actual))
        rows.append(tuple(rec[f.name] for f in EVENT_SCHEMA.fields))
    return spark.createDataFrame(rows, EVENT_SCHEMA)
