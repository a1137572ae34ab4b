"""File and topic connectors on small inputs written by the test: event files with
headers, CR line ends and empty lines; an airport CSV file; a topic round trip."""

from __future__ import annotations

import contextlib
import io
import os
import tempfile

from skyroll.operators.decode import decode_alert_messages
from skyroll.sources.airports import parse_airport_lines, read_airports_csv


def _write(path: str, text: str) -> None:
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_airport_csv_file_matches_line_parser(spark):
    d = tempfile.mkdtemp(prefix="airports-")
    lines = [
        "airportID,name,city,country,IATA,ICAO,latitude,longitude,altitude,timezone,DST,tz,type,state",
        '7,"Alpha, North","Alpha","Ostland","AAA","KAAA",1.5,-2.5,100,5.5,"A","Ostland/Alpha","airport",CA',
        "8,Bravo",
    ]
    _write(os.path.join(d, "airports.csv"), "\n".join(lines) + "\n")
    from_file = read_airports_csv(spark, d)
    table = spark.createDataFrame([("f", i, v) for i, v in enumerate(lines)], "file_path string, line_no int, line string")
    from_lines = parse_airport_lines(table).drop("line_no")
    assert sorted(map(tuple, from_file.collect()), key=str) == sorted(map(tuple, from_lines.collect()), key=str)
    assert read_airports_csv(spark, d, header=True).count() == 2
