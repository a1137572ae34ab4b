"""The airport dimension: current records from the airport topic, and audits of the
static dimension against the events and the topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyroll.operators.dimension import bounded_broadcast
from skyroll.schemas import AIRPORT_COLUMNS, AIRPORT_SCHEMA


POSITION_COLUMNS = ["timestamp", "partition", "offset"]


def latest_by_position(decoded: DataFrame) -> DataFrame:
    """One row per non-null IATA: the record with the greatest (timestamp, partition, offset).

    Keeps the 14 airport fields and the three position columns, so the result can be
    merged again with newer records by the same rule. Fields missing in the winning
    record stay null (no filling from older records). Partial aggregation keeps the
    reduction map-side.
    """
    latest = F.max(F.struct(*POSITION_COLUMNS, *AIRPORT_COLUMNS)).alias("r")
    return (
        decoded.where(F.col("IATA").isNotNull())
        .groupBy("IATA")
        .agg(latest)
        .select(*[F.col(f"r.{c}").alias(c) for c in AIRPORT_COLUMNS + POSITION_COLUMNS])
    )


def latest_airport_records(decoded: DataFrame) -> DataFrame:
    """One row per IATA code from decoded airport-topic messages: the latest record wins.

    Latest means greatest message timestamp, then partition, then offset. updated_at is
    the winning message's timestamp.
    """
    return latest_by_position(decoded).select(*AIRPORT_COLUMNS, F.col("timestamp").alias("updated_at"))


def airport_history(decoded: DataFrame) -> DataFrame:
    """Versions of each code's record in the airport topic, numbered from 1, with validity times.

    A record equal to the one before it (null equal to null) adds nothing. valid_to is the
    next version's valid_from, null for the last. Repeats within a day are dropped first, so
    that a code with very many messages is not ordered in one task.
    """
    fields = [c for c in AIRPORT_COLUMNS if c != "IATA"]

    def changes(records: DataFrame, *by: str) -> DataFrame:
        before = F.lag(F.struct(*fields)).over(Window.partitionBy("IATA", *by).orderBy(*POSITION_COLUMNS))
        return records.withColumn("_before", before).where(~F.struct(*fields).eqNullSafe(F.col("_before"))).drop("_before")

    records = decoded.where(F.col("IATA").isNotNull()).withColumn("_day", F.to_date("timestamp"))
    in_order = Window.partitionBy("IATA").orderBy(*POSITION_COLUMNS)
    return changes(changes(records, "_day")).select(
        "IATA", F.row_number().over(in_order).alias("version"), *fields,
        F.col("timestamp").alias("valid_from"), F.lead("timestamp").over(in_order).alias("valid_to"),
    )


def airport_records(current: DataFrame, airports: DataFrame, file_rows: DataFrame) -> DataFrame:
    """The airport records of all three sources with `source`, `code` and the order in which they win.

    current: latest_airport_records; file_rows: sources.airports.parse_airport_lines. `code` is the
    IATA code in upper case without spaces around it, or null where that is not three letters.
    The text '\\N' stands for a missing value and becomes null.
    """
    def tagged(rows: DataFrame, source: str, rank: int, order: Column) -> DataFrame:
        return rows.select(*AIRPORT_COLUMNS, F.lit(source).alias("source"), F.lit(rank).alias("_rank"), order.cast("long").alias("_order"))

    rows = (
        tagged(current, "topic", 0, -F.unix_micros("updated_at"))
        .unionByName(tagged(airports, "dimension", 1, F.col("airportID")))
        .unionByName(tagged(file_rows, "file", 2, F.col("line_no")))
    )
    code = F.trim("IATA")
    texts = {f.name for f in AIRPORT_SCHEMA if f.dataType.simpleString() == "string"} - {"IATA"}
    return rows.select(
        F.when(code.rlike(r"\A[A-Za-z]{3}\z"), F.upper(code)).alias("code"), "source", "_rank", "_order",
        *[F.nullif(c, F.lit("\\N")).alias(c) if c in texts else c for c in AIRPORT_COLUMNS],
    )


def airport_master(records: DataFrame) -> DataFrame:
    """One whole record per code from `airport_records`.

    The topic's latest record wins, then the dimension's with the smallest id, then the file's
    first line; records equal in that go by their first smaller field. A null comes last.
    """
    fields = [c for c in AIRPORT_COLUMNS if c != "IATA"]
    order = F.struct("_rank", *[x for c in ("_order", *fields) for x in (F.col(c).isNull().alias(f"_no_{c}"), F.col(c))])
    best = records.where(F.col("code").isNotNull()).groupBy("code").agg(F.min(F.struct(order.alias("o"), "source")).alias("r"))
    return best.select(F.col("code").alias("IATA"), "r.source", *[F.col(f"r.o.{c}").alias(c) for c in fields])


def unknown_airport_codes(events: DataFrame, airports: DataFrame) -> DataFrame:
    """Endpoint codes no airport row carries, with how often each is an origin and a destination.

    Codes are counted per event first (partial aggregation), so only distinct codes reach
    the shuffle and the anti-join.
    """
    ends = events.select(
        F.explode(
            F.array(
                F.struct(F.col("startAirport").alias("code"), F.lit(1).alias("o"), F.lit(0).alias("d")),
                F.struct(F.col("destAirport").alias("code"), F.lit(0).alias("o"), F.lit(1).alias("d")),
            )
        ).alias("e")
    ).select("e.*").where(F.col("code").isNotNull())
    per_code = ends.groupBy("code").agg(
        F.sum("o").cast("long").alias("as_origin"), F.sum("d").cast("long").alias("as_destination")
    )
    known = bounded_broadcast(
        airports.where(F.col("IATA").isNotNull()).select(F.col("IATA").alias("code")).distinct(), bound=airports
    )
    return per_code.join(known, "code", "left_anti")


def airport_dimension_issues(airports: DataFrame) -> DataFrame:
    """One row per (airport row, issue) for rows that make lookups by code ambiguous or silent.

    Issues: null_code, bad_code (not three letters A-Z), shared_code (another, different
    row has the same IATA), repeated_row (another row equal in all 14 columns),
    padded_name (leading or trailing white space), no_state.
    """
    row = F.struct(*AIRPORT_COLUMNS)
    by_code = Window.partitionBy("IATA")
    by_row = Window.partitionBy(*AIRPORT_COLUMNS)
    flagged = airports.select(
        "airportID",
        "IATA",
        "name",
        "state",
        F.min(row).over(by_code).alias("_lo"),
        F.max(row).over(by_code).alias("_hi"),
        F.count(F.lit(1)).over(by_row).alias("_copies"),
    ).withColumn("_shared", F.col("IATA").isNotNull() & ~F.col("_lo").eqNullSafe(F.col("_hi"))).withColumn(
        "_repeated", F.col("_copies") > 1
    )
    issues = F.array(
        F.when(F.col("IATA").isNull(), F.lit("null_code")),
        F.when(F.col("IATA").isNotNull() & ~F.col("IATA").rlike(r"\A[A-Z]{3}\z"), F.lit("bad_code")),
        F.when(F.col("_shared"), F.lit("shared_code")),
        F.when(F.col("_repeated"), F.lit("repeated_row")),
        F.when(F.col("name").rlike(r"\A\s|\s\z"), F.lit("padded_name")),
        F.when(F.col("state").isNull(), F.lit("no_state")),
    )
    return flagged.select("airportID", "IATA", "name", F.explode(issues).alias("issue")).where(
        F.col("issue").isNotNull()
    )


def airport_source_conflicts(airports: DataFrame, current: DataFrame) -> DataFrame:
    """Codes whose static name or state differs from the airport topic's current record.

    Exact text, null equal to null; codes on only one side are ignored.
    """
    topic = bounded_broadcast(
        current.select(F.col("IATA").alias("_code"), F.col("name").alias("topic_name"), F.col("state").alias("topic_state"))
    )
    pairs = airports.where(F.col("IATA").isNotNull()).join(topic, F.col("IATA") == F.col("_code"), "inner")
    same = F.col("name").eqNullSafe(F.col("topic_name")) & F.col("state").eqNullSafe(F.col("topic_state"))
    return pairs.where(~same).select(
        "IATA", F.col("name").alias("dim_name"), "topic_name", F.col("state").alias("dim_state"), "topic_state"
    )


def airport_preview(airports: DataFrame, n: int = 10) -> DataFrame:
    """The n rows with the smallest airportID (nulls last), ties by IATA then name."""
    return airports.orderBy(
        F.asc_nulls_last("airportID"), F.asc_nulls_last("IATA"), F.asc_nulls_last("name")
    ).limit(n)
