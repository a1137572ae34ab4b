"""Attaching airport rows to events.

The either-endpoint enrichment pairs an event with every airport row whose code equals
its origin or its destination. Written as one OR join it can only run as a nested-loop
join; here it is two hash joins against the dimension grouped by code:

1. group airport rows by non-null IATA into an array per code;
2. left-join on the origin code;
3. left-join on the destination code, only when it differs from the origin;
4. concatenate the two arrays and explode, keeping one null row when both are empty.

This gives exactly the OR join's rows, including unknown, null, equal and repeated codes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyroll.operators.dimension import bounded_broadcast

# Airport columns attached by default.
ENRICH_AIRPORT_COLUMNS = ("airportID", "IATA", "name", "city", "state")


def airports_by_code(airports: DataFrame, columns: tuple[str, ...] = ENRICH_AIRPORT_COLUMNS) -> DataFrame:
    """One row per non-null IATA code: (code, rows), rows an array of the selected airport columns."""
    return (
        airports.where(F.col("IATA").isNotNull())
        .groupBy(F.col("IATA").alias("code"))
        .agg(F.collect_list(F.struct(*columns)).alias("rows"))
    )


def enrich_either_endpoint(
    events: DataFrame,
    airports: DataFrame,
    columns: tuple[str, ...] = ENRICH_AIRPORT_COLUMNS,
    max_broadcast_rows: int | None = None,
) -> DataFrame:
    """Each event once per airport row matching its startAirport or destAirport.

    Matching is exact text; a null code never matches. An event whose endpoints match
    nothing gives one row with null airport columns. Event columns are kept unchanged,
    followed by `columns` of the airport row.
    """
    by_code = bounded_broadcast(airports_by_code(airports, columns), max_broadcast_rows, bound=airports)
    event_cols = events.columns
    joined = _join_both_endpoints(events, by_code, "rows")
    matches = F.flatten(F.filter(F.array("_o_rows", "_d_rows"), lambda a: a.isNotNull()))
    return (
        joined.select(*event_cols, F.explode_outer(matches).alias("_a"))
        .select(*event_cols, *[F.col(f"_a.{c}").alias(c) for c in columns])
    )


def _join_both_endpoints(events: DataFrame, by_code: DataFrame, value: str) -> DataFrame:
    """Left-join `by_code` (code, value) on the origin, then on the destination when it differs.

    Both joins use the very same build side, so Spark broadcasts it once and reuses the
    exchange. The destination key is null when it equals the origin, so that side adds
    nothing for flights that start and end at one airport. Adds _o_<value> and _d_<value>.
    """
    dest_key = F.when(~F.col("destAirport").eqNullSafe(F.col("startAirport")), F.col("destAirport"))
    first = (
        events.withColumn("code", F.col("startAirport"))
        .join(by_code, "code", "left")
        .withColumnRenamed(value, f"_o_{value}")
        .drop("code")
    )
    return (
        first.withColumn("code", dest_key)
        .join(by_code, "code", "left")
        .withColumnRenamed(value, f"_d_{value}")
        .drop("code")
    )


def airport_row_counts(airports: DataFrame) -> DataFrame:
    """Number of airport rows per non-null IATA code: (code, n)."""
    return airports.where(F.col("IATA").isNotNull()).groupBy(F.col("IATA").alias("code")).agg(
        F.count(F.lit(1)).cast("int").alias("n")
    )


def either_endpoint_multiplicity(events: DataFrame, airports: DataFrame) -> DataFrame:
    """Events with `pairs`: how many rows the either-endpoint enrichment gives each event.

    pairs = (rows for the origin code) + (rows for the destination code when it differs
    from the origin), and 1 when that is 0. Counting with this weight gives the same
    numbers as counting enriched rows, without materialising them; used where the
    airport columns themselves are not needed.
    """
    counts = bounded_broadcast(airport_row_counts(airports), bound=airports)
    cols = events.columns
    joined = _join_both_endpoints(events, counts, "n")
    n = F.coalesce(F.col("_o_n"), F.lit(0)) + F.coalesce(F.col("_d_n"), F.lit(0))
    return joined.select(*cols, F.greatest(n, F.lit(1)).alias("pairs"))


def enrich_origin(events: DataFrame, current_airports: DataFrame,
                  columns: tuple[str, ...] = ("airportID", "name", "city", "state")) -> DataFrame:
    """Each event with the airport record of its origin from a one-row-per-code table.

    Left join on startAirport = IATA exactly; events without a match keep null airport
    columns. Since `current_airports` has one row per code, no event is repeated.
    """
    dim = bounded_broadcast(
        current_airports.where(F.col("IATA").isNotNull()).select(F.col("IATA").alias("_code"), *columns)
    )
    return events.join(dim, F.col("startAirport") == F.col("_code"), "left").drop("_code")


def enrich_origin_rows(events: DataFrame, airports: DataFrame,
                       columns: tuple[str, ...] = ENRICH_AIRPORT_COLUMNS) -> DataFrame:
    """Each event once per airport row whose IATA equals its startAirport; one null row when none does."""
    dim = bounded_broadcast(
        airports.where(F.col("IATA").isNotNull()).select(F.col("IATA").alias("_code"), *columns)
    )
    return events.join(dim, F.col("startAirport") == F.col("_code"), "left").drop("_code")
