"""Record layouts shared by every job.

Flight events carry 25 fields in a fixed order; comma-separated feeds bind them by
position and JSON feeds by name. Airports carry 14 fields. All fields are nullable.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 25 flight-event fields in feed order, with how each one is decoded:
# "str" text kept as is, "int" lenient 32-bit integer, "time" UTC date-time, "flag" boolean.
EVENT_FIELDS: list[tuple[str, str]] = [
    ("airline", "str"),
    ("flightNumber", "int"),
    ("tailNumber", "str"),
    ("startAirport", "str"),
    ("destAirport", "str"),
    ("scheduledDepartureTime", "time"),
    ("scheduledDepartureDayOfWeek", "int"),
    ("scheduledFlightTime", "int"),
    ("scheduledArrivalTime", "time"),
    ("departureTime", "time"),
    ("taxiOut", "int"),
    ("distance", "int"),
    ("taxiIn", "int"),
    ("arrivalTime", "time"),
    ("diverted", "flag"),
    ("cancelled", "flag"),
    ("cancellationReason", "str"),
    ("airSystemDelay", "int"),
    ("securityDelay", "int"),
    ("airlineDelay", "int"),
    ("lateAircraftDelay", "int"),
    ("weatherDelay", "int"),
    ("cancelationTime", "time"),
    ("orderColumn", "time"),
    ("infoType", "str"),
]

EVENT_COLUMNS: list[str] = [name for name, _ in EVENT_FIELDS]

_SPARK_TYPE = {
    "str": T.StringType(),
    "int": T.IntegerType(),
    "time": T.TimestampType(),
    "flag": T.BooleanType(),
}

EVENT_SCHEMA = T.StructType([T.StructField(n, _SPARK_TYPE[k], True) for n, k in EVENT_FIELDS])

# The event-time column and the kind column.
EVENT_TIME = "orderColumn"
KIND = "infoType"
DEPARTURE = "D"
ARRIVAL = "A"

# The header line an event file starts with: the field names joined by commas.
EVENT_HEADER = ",".join(EVENT_COLUMNS)

# The 14 airport fields in file order.
AIRPORT_SCHEMA = T.StructType(
    [
        T.StructField("airportID", T.IntegerType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("city", T.StringType(), True),
        T.StructField("country", T.StringType(), True),
        T.StructField("IATA", T.StringType(), True),
        T.StructField("ICAO", T.StringType(), True),
        T.StructField("latitude", T.DoubleType(), True),
        T.StructField("longitude", T.DoubleType(), True),
        T.StructField("altitude", T.IntegerType(), True),
        T.StructField("timezone", T.IntegerType(), True),
        T.StructField("DST", T.StringType(), True),
        T.StructField("timezoneName", T.StringType(), True),
        T.StructField("type", T.StringType(), True),
        T.StructField("state", T.StringType(), True),
    ]
)

AIRPORT_COLUMNS: list[str] = AIRPORT_SCHEMA.fieldNames()
AIRPORT_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in AIRPORT_SCHEMA.fields)

# The current airport record per code, kept from the airport topic with the position of
# the message it came from.
AIRPORT_RECORD_SCHEMA = T.StructType(
    AIRPORT_SCHEMA.fields
    + [
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
    ]
)

# A topic message as a Kafka source returns it (without headers).
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

# Lines of landed files: which file, the 0-based line number, the text.
FILE_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

# The daily rollup as computed, and the stored table's measure columns.
ROLLUP_KEY = ["day", "state"]
ROLLUP_MEASURES = ["departure_count", "total_departure_delay", "arrival_count", "total_arrival_delay"]
ROLLUP_COLUMNS = ROLLUP_KEY + ROLLUP_MEASURES

ROLLUP_SCHEMA = T.StructType(
    [
        T.StructField("day", T.TimestampType(), True),
        T.StructField("state", T.StringType(), True),
        T.StructField("departure_count", T.LongType(), True),
        T.StructField("total_departure_delay", T.LongType(), True),
        T.StructField("arrival_count", T.LongType(), True),
        T.StructField("total_arrival_delay", T.LongType(), True),
    ]
)

STORED_ROLLUP_SCHEMA = T.StructType(
    [
        T.StructField("day", T.TimestampType(), True),
        T.StructField("state", T.StringType(), True),
        T.StructField("departure_count", T.IntegerType(), True),
        T.StructField("total_departure_delay", T.IntegerType(), True),
        T.StructField("arrival_count", T.IntegerType(), True),
        T.StructField("total_arrival_delay", T.IntegerType(), True),
    ]
)

# Columns of one surge alert, in message order.
ALERT_COLUMNS = [
    "window_start",
    "window_end",
    "destAirport",
    "filteredIncomingFlightsCount",
    "totalIncomingFlightsCount",
    "name",
    "IATA",
    "city",
    "state",
]

# Alert rows as computed, and as published messages.
ALERT_ROW_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType(), True),
        T.StructField("window_end", T.TimestampType(), True),
        T.StructField("destAirport", T.StringType(), True),
        T.StructField("filteredIncomingFlightsCount", T.LongType(), True),
        T.StructField("totalIncomingFlightsCount", T.LongType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("IATA", T.StringType(), True),
        T.StructField("city", T.StringType(), True),
        T.StructField("state", T.StringType(), True),
    ]
)
ALERT_MESSAGE_SCHEMA = T.StructType(
    [T.StructField("key", T.StringType(), True), T.StructField("value", T.StringType(), True)]
)

# The JSON body of an alert message.
ALERT_VALUE_SCHEMA = T.StructType(
    [
        T.StructField(
            "window",
            T.StructType(
                [T.StructField("start", T.StringType(), True), T.StructField("end", T.StringType(), True)]
            ),
            True,
        ),
        T.StructField("destAirport", T.StringType(), True),
        T.StructField("filteredIncomingFlightsCount", T.LongType(), True),
        T.StructField("totalIncomingFlightsCount", T.LongType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("IATA", T.StringType(), True),
        T.StructField("city", T.StringType(), True),
        T.StructField("state", T.StringType(), True),
    ]
)
