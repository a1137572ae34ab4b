"""Where data comes from: topics (Kafka or captured), landed files, airport files, tables."""

from skyroll.sources.tables import load_table
from skyroll.sources.topics import payload_text, read_topic
from skyroll.sources.airports import parse_airport_lines, read_airports_csv

__all__ = [
    "load_table",
    "parse_airport_lines",
    "payload_text",
    "read_airports_csv",
    "read_topic",
]
