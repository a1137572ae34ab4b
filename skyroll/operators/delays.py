"""The stored daily rollup ("delays" table): its rules, its readers, and how a fresh
rollup is merged into it or replaces it.

The table's declared rules: no column null, (day, state) unique, state at most 200
characters, every measure a signed 32-bit integer. Rows that break them cannot be
written and go to a reject output instead. The table holds one row per day and state,
so it stays small however many events feed it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyroll.functions.text import report_line
from skyroll.schemas import ROLLUP_COLUMNS, ROLLUP_KEY, ROLLUP_MEASURES

MAX_STATE_LENGTH = 200
INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def _any_null():
    return F.greatest(*[F.col(c).isNull() for c in ROLLUP_COLUMNS])


def _out_of_range():
    return F.greatest(*[~F.col(c).between(INT32_MIN, INT32_MAX) for c in ROLLUP_MEASURES])


def row_rule_violations(rows: DataFrame) -> DataFrame:
    """Rows that break a per-row rule, one row per (row, rule): null_field, state_too_long, out_of_range."""
    rules = F.array(
        F.when(_any_null(), F.lit("null_field")),
        F.when(F.length("state") > MAX_STATE_LENGTH, F.lit("state_too_long")),
        F.when(F.coalesce(_out_of_range(), F.lit(False)), F.lit("out_of_range")),
    )
    return rows.select(*ROLLUP_COLUMNS, F.explode(rules).alias("violation")).where(F.col("violation").isNotNull())


def keeps_row_rules(rows: DataFrame) -> DataFrame:
    """Rows that break no per-row rule, narrowed to the table's 32-bit columns."""
    ok = ~_any_null() & (F.length("state") <= MAX_STATE_LENGTH) & ~_out_of_range()
    return rows.where(ok).select(
        "day", "state", *[F.col(c).cast("int").alias(c) for c in ROLLUP_MEASURES]
    )


def table_violations(stored: DataFrame) -> DataFrame:
    """Every stored row that breaks a rule, once per broken rule, with the rule's name.

    duplicate_key lists every row of a (day, state), both non-null, held more than once.
    """
    per_key = Window.partitionBy("day", "state")
    counted = stored.withColumn("_copies", F.count(F.lit(1)).over(per_key))
    dup = F.col("day").isNotNull() & F.col("state").isNotNull() & (F.col("_copies") > 1)
    rules = F.array(
        F.when(_any_null(), F.lit("null_field")),
        F.when(dup, F.lit("duplicate_key")),
        F.when(F.length("state") > MAX_STATE_LENGTH, F.lit("state_too_long")),
        F.when(F.coalesce(_out_of_range(), F.lit(False)), F.lit("out_of_range")),
    )
    return counted.select(*ROLLUP_COLUMNS, F.explode(rules).alias("violation")).where(F.col("violation").isNotNull())


def merge_rollup(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """The table after upserting `incoming` (already rule-checked) on (day, state).

    Every stored row whose (day, state) has an incoming row is replaced by that row;
    all other stored rows, repeats and null keys included, stay as they are.
    """
    keys = incoming.select(*ROLLUP_KEY).distinct()
    kept = stored.join(keys, [stored[k] == keys[k] for k in ROLLUP_KEY], "left_anti")
    return kept.select(*ROLLUP_COLUMNS).unionByName(incoming.select(*ROLLUP_COLUMNS))


def dedup_snapshots(stored: DataFrame) -> DataFrame:
    """One row per (day, state) of the stored table, with `copies`.

    Running totals only grow, so the kept row has the greatest (departure_count,
    arrival_count, total_departure_delay, total_arrival_delay), null lowest.
    """
    ranked = ["departure_count", "arrival_count", "total_departure_delay", "total_arrival_delay"]
    keys = []
    for i, c in enumerate(ranked):
        keys += [F.col(c).isNotNull().alias(f"_k{i}"), F.col(c).alias(f"_v{i}")]
    order = F.struct(*keys, *[F.col(c) for c in ROLLUP_MEASURES])
    return (
        stored.where(F.col("day").isNotNull())
        .groupBy("day", "state")
        .agg(F.max(order).alias("m"), F.count(F.lit(1)).alias("copies"))
        .select("day", "state", *[F.col(f"m.{c}").alias(c) for c in ROLLUP_MEASURES], "copies")
    )


def latest_rows(stored: DataFrame, k: int = 50) -> DataFrame:
    """The k rows with the latest day, newest first, ranked 1..k.

    Ties go by state (binary order, nulls last), then the measures ascending, nulls last.
    Only the top k rows reach the single-partition ranking step.
    """
    order = [F.desc_nulls_last("day"), F.asc_nulls_last("state")] + [F.asc_nulls_last(c) for c in ROLLUP_MEASURES]
    top = stored.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *ROLLUP_COLUMNS)


def report_lines(rows: DataFrame, keep: tuple[str, ...] = ("day", "state")) -> DataFrame:
    """The report's line for each row: date, state, departure delay, departure count, arrival count, arrival delay."""
    return rows.select(
        *keep,
        report_line(
            F.col("day"), F.col("state"), F.col("total_departure_delay"), F.col("departure_count"),
            F.col("arrival_count"), F.col("total_arrival_delay"),
        ).alias("line"),
    )


def reconcile(computed: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare computed and stored rollups key by key (null state matching null state).

    status: only_computed, only_stored, match (all four measures equal, null equal to
    null) or differs. Both sides hold one row per (day, state).
    """
    c = computed.select(*[F.col(x).alias(f"c_{x}") for x in ROLLUP_COLUMNS])
    s = stored.select(*[F.col(x).alias(f"s_{x}") for x in ROLLUP_COLUMNS])
    joined = c.join(
        s, F.col("c_day").eqNullSafe(F.col("s_day")) & F.col("c_state").eqNullSafe(F.col("s_state")), "full"
    )
    in_c = F.col("c_day").isNotNull()
    in_s = F.col("s_day").isNotNull()
    same = F.lit(True)
    for m in ROLLUP_MEASURES:
        same = same & F.col(f"c_{m}").cast("long").eqNullSafe(F.col(f"s_{m}").cast("long"))
    status = (
        F.when(in_c & ~in_s, F.lit("only_computed"))
        .when(~in_c & in_s, F.lit("only_stored"))
        .when(same, F.lit("match"))
        .otherwise(F.lit("differs"))
    )
    return joined.select(
        F.when(in_c, F.col("c_day")).otherwise(F.col("s_day")).alias("day"),
        F.when(in_c, F.col("c_state")).otherwise(F.col("s_state")).alias("state"),
        status.alias("status"),
        F.col("c_departure_count").cast("long").alias("computed_departure_count"),
        F.col("s_departure_count").cast("long").alias("stored_departure_count"),
        F.col("c_arrival_count").cast("long").alias("computed_arrival_count"),
        F.col("s_arrival_count").cast("long").alias("stored_arrival_count"),
    )
