"""Decoders on malformed input: nothing is rejected and bad fields become null one by one."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from skyroll.operators.decode import decode_airport_json, decode_flight_json, decode_flight_lines
from skyroll.schemas import AIRPORT_SCHEMA, EVENT_COLUMNS, EVENT_HEADER
from skyroll.sources.airports import parse_airport_lines, read_airports_csv

AIRPORT_FIELDS = AIRPORT_SCHEMA.fields
GOOD = "XF,5166,N86327EL,MVG,GDI,2025-06-01 00:00:00,7,85,2025-06-01 01:25:00,2025-05-31 23:56:00,35,454,,,false,false,,,,,,,,2025-05-31 23:56:00,D"


def _lines(spark, values):
    return spark.createDataFrame(
        [(0, i, None if v is None else bytearray(v.encode("utf-8"))) for i, v in enumerate(values)],
        "partition int, offset long, value binary",
    )


def test_line_decoding_rules(spark):
    quoted = GOOD.replace("XF,", '"X,F",', 1)                  # made-up quoted comma in the carrier
    short = ",".join(GOOD.split(",")[:10])
    values = [GOOD, quoted, short, GOOD.replace(",5166,", ",12.7,"), GOOD.replace(",5166,", ",abc,"),
              GOOD[:-1] + "A ", EVENT_HEADER, "", None, GOOD + ",extra,junk"]
    rows = decode_flight_lines(_lines(spark, values)).orderBy("offset").collect()
    assert len(rows) == len(values)
    good = rows[0]
    assert good.flightNumber == 5166 and good.orderColumn == dt.datetime(2025, 5, 31, 23, 56)
    assert good.diverted is False and good.cancellationReason == "" and good.taxiIn is None
    assert rows[1].airline == '"X' and rows[1].flightNumber is None      # later fields shift right
    assert rows[2].departureTime == dt.datetime(2025, 5, 31, 23, 56) and rows[2].orderColumn is None
    assert rows[3].flightNumber == 12 and rows[4].flightNumber is None
    assert rows[5].infoType == "A "
    assert rows[6].infoType == "infoType" and rows[6].flightNumber is None
    assert rows[7].airline == "" and rows[7].flightNumber is None
    assert all(rows[8][c] is None for c in EVENT_COLUMNS)
    assert rows[9].infoType == "D"


def test_json_decoding_rules(spark):
    # Made-up JSON events with wrong types, a truncated value and non-objects.
    values = [
        '{"airline":"XF","flightNumber":"12.0","taxiOut":7,"diverted":true,"orderColumn":"2025-06-01 10:00:00","infoType":"A"}',
        '{"airline":12,"flightNumber":13,"taxiOut":"7","diverted":"true","orderColumn":5,"infoType":"D"}',
        '{"airline":"XF","taxiOut":7.5,"distance":99999999999}',
        '{"airline":"XF"', "[]", "null", "not json", None, "{}",
    ]
    rows = decode_flight_json(_lines(spark, values)).orderBy("offset").collect()
    assert rows[0].flightNumber == 12 and rows[0].taxiOut == 7 and rows[0].diverted is True
    assert rows[0].orderColumn == dt.datetime(2025, 6, 1, 10)
    r = rows[1]
    assert r.airline is None and r.flightNumber == 13 and r.taxiOut is None and r.diverted is None
    assert r.orderColumn is None and r.infoType == "D"
    assert rows[2].taxiOut is None and rows[2].distance is None and rows[2].airline == "XF"
    for r in rows[3:]:
        assert all(r[c] is None for c in EVENT_COLUMNS)


def test_airport_json(spark):
    values = ['{"airportID":1,"IATA":"AAA","latitude":5,"timezone":5.5,"name":3}', "oops"]
    df = _lines(spark, values).withColumn("timestamp", F.current_timestamp())
    rows = decode_airport_json(df).orderBy("offset").collect()
    assert rows[0].airportID == 1 and rows[0].latitude == 5.0 and rows[0].timezone is None and rows[0].name is None
    assert rows[1].IATA is None


def test_airport_lines(spark):
    # Made-up airport file lines: header, quoted commas, \N, a half-hour zone, short and long lines.
    lines = [
        "airportID,name,city,country,IATA,ICAO,latitude,longitude,altitude,timezone,DST,tz,type,state",
        '1,"Alpha, Intl","Alpha","Ostland","AAA","KAAA",1.5,-2.5,100,\\N,"A","Ostland/Alpha","airport",CA',
        '2,"Bravo","Bravo","Ostland","BBB","KBBB",1.5,-2.5,100,5.5,"A","Ostland/Bravo","airport",CA',
        "3,Charlie",
        "",
        '4,"D","D","O","DDD","KDDD",1,2,3,4,"N","O/D","airport",NY,extra,fields',
    ]
    df = spark.createDataFrame([("f", i, v) for i, v in enumerate(lines)], "file_path string, line_no int, line string")
    rows = {r.line_no: r for r in parse_airport_lines(df).collect()}
    assert set(rows) == {0, 1, 2, 3, 5}
    assert rows[0].IATA == "IATA" and rows[0].airportID is None and rows[0].latitude is None
    assert rows[1].name == "Alpha, Intl" and rows[1].timezone is None and rows[1].state == "CA"
    assert rows[2].timezone is None and rows[2].altitude == 100
    assert rows[3].airportID == 3 and rows[3].name == "Charlie" and rows[3].IATA is None
    assert rows[5].state == "NY"


def _brute_airport_row(line: str):
    import csv
    import re

    fields = next(csv.reader([line]))
    fields += [None] * (14 - len(fields))
    out = []
    for f, value in zip(AIRPORT_FIELDS, fields[:14]):
        if value == "":
            value = None
        if value is not None and f.dataType.simpleString() == "int":
            value = int(value) if re.fullmatch(r"[+-]?[0-9]+", value) and -2**31 <= int(value) < 2**31 else None
        elif value is not None and f.dataType.simpleString() == "double":
            value = float(value) if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", value) else None
        out.append(value)
    return tuple(out)


def test_airport_lines_match_python_csv(spark, sf01):
    lines = spark.read.parquet(f"{sf01}/airport_lines.parquet")
    got = {r.line_no: tuple(r)[1:] for r in parse_airport_lines(lines).collect()}
    want = {r.line_no: _brute_airport_row(r.line) for r in lines.collect() if r.line != ""}
    assert got == want


def test_json_must_be_one_whole_object(spark):
    """Made-up values that start like an object; the quarantine and the decoders agree on each."""
    from skyroll.operators.decode import decode_alert_messages
    from skyroll.operators.quality import json_quarantine

    body = '{"infoType":"A","orderColumn":"2025-06-01 10:00:00","IATA":"AAA","latitude":"NaN","longitude":1.5}'
    good = [body, f" {body}\n", body.replace('"A"', '"D","infoType":"A"', 1)]
    bad = [body + " junk", body + "}", body + "] [", body + ",0] [", body + body, body.replace('"', "'"),
           body.replace("1.5", "NaN"), body[:-1], f"[{body}]", f'"{{}}"']
    df = _lines(spark, good + bad).withColumn("timestamp", F.current_timestamp()).withColumn("key", F.lit(None).cast("binary"))
    objects = set(range(len(good)))
    assert {r.offset for r in decode_flight_json(df).where("infoType = 'A'").collect()} == objects
    assert {r.offset for r in decode_alert_messages(df).where("IATA = 'AAA'").collect()} == objects
    airports = decode_airport_json(df).where("longitude = 1.5 or IATA = 'AAA'").collect()
    assert {r.offset for r in airports} == objects and all(r.latitude is None for r in airports)
    assert {r.offset for r in json_quarantine(df).where("reason = 'not_object'").collect()} == set(range(len(good), len(df.collect())))


def test_airport_numbers_and_quotes(spark, tmp_path):
    """Made-up lines with numbers that only programs would write, and quotes inside a quoted field."""
    values = ["1.5f", "1d", "0x1p3", "NaN", "Infinity", "1e3", "-1.5"]
    lines = [f'{i},"Big ""Al"" Field",C,O,AAA,KAAA,{v},1,2,3,A,T,airport,CA' for i, v in enumerate(values)]
    (tmp_path / "airports.csv").write_text("\n".join(lines))
    df = spark.createDataFrame([("f", i, v) for i, v in enumerate(lines)], "file_path string, line_no int, line string")
    for rows in (parse_airport_lines(df).collect(), read_airports_csv(spark, str(tmp_path / "airports.csv")).collect()):
        assert {r.airportID: r.latitude for r in rows} == {**dict.fromkeys(range(6)), 6: -1.5}
        assert {r.name for r in rows} == {'Big "Al" Field'}
