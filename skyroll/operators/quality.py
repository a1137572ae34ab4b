"""Feed quality checks: what could not be decoded, what cannot feed event-time jobs,
and which messages arrived behind what their partition had already delivered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyroll.functions.parse import event_item, json_object_text, split_items
from skyroll.operators.decode import (
    event_columns_from_items,
    event_columns_from_json,
    event_columns_from_text,
    is_event_header,
)
from skyroll.operators.dimension import bounded_broadcast
from skyroll.schemas import EVENT_FIELDS
from skyroll.session import shared_dir

EXPECTED_ITEMS = len(EVENT_FIELDS)

# Lateness allowances of the rollup (1 day) and alert (5 minutes) streams, in seconds.
ROLLUP_ALLOWANCE_SECONDS = 86_400
ALERT_ALLOWANCE_SECONDS = 300

# Offsets per slice when computing running maxima along a partition; bounds the rows
# any one task sorts, however long the partition.
OFFSET_SLICE = 1_000_000


def decode_problems(messages: DataFrame) -> DataFrame:
    """Per message with a non-null value: which fields had text that decoded to null.

    problems lists 'field_count' when the line has other than 25 items, then, in field
    order, each int, time or flag field whose item is present and not blank yet decodes
    to null. Only messages with at least one problem are returned.
    """
    items = F.col("_items")
    decoded = event_columns_from_items(items)
    n = F.size(items)
    checks: list[Column] = [F.when(n != EXPECTED_ITEMS, F.lit("field_count"))]
    for i, ((name, kind), col) in enumerate(zip(EVENT_FIELDS, decoded)):
        if kind == "str":
            continue
        item = event_item(items, i)
        bad = col.isNull() & item.rlike(r"\S")
        checks.append(F.when(bad, F.lit(name)))
    problems = F.array_compact(F.array(*checks))
    # The row is wrapped in a one-element generator before filtering: a filter on
    # generated columns stays above the generator, so each line is split once instead
    # of once per field inside a pushed-down filter.
    report = F.struct(
        F.col("partition"), F.col("offset"), n.cast("int").alias("field_count"), problems.alias("problems")
    )
    return (
        messages.where(F.col("value").isNotNull())
        .select("partition", "offset", split_items(F.col("value").cast("string")).alias("_items"))
        .select(F.inline(F.array(report)))
        .where(F.size("problems") > 0)
    )


def json_quarantine_reason(text: Column) -> Column:
    """Why a JSON event cannot feed event-time jobs: 'not_object', 'no_event_time', 'no_kind', or null."""
    decoded = event_columns_from_json(text)
    by_name = dict(zip([name for name, _ in EVENT_FIELDS], decoded))
    return (
        F.when(json_object_text(text).isNull(), F.lit("not_object"))
        .when(by_name["orderColumn"].isNull(), F.lit("no_event_time"))
        .when(by_name["infoType"].isNull(), F.lit("no_kind"))
    )


def json_quarantine(messages: DataFrame) -> DataFrame:
    """JSON event messages that cannot feed the event-time jobs, with reason and raw value."""
    text = F.col("value").cast("string")
    return (
        messages.select("partition", "offset", json_quarantine_reason(text).alias("reason"), text.alias("value"))
        .where(F.col("reason").isNotNull())
    )


def line_quarantine_reason(text: Column) -> Column:
    """Why a comma-separated message is not landed: 'empty', 'header', 'short', or null."""
    return (
        F.when(text.isNull() | (text == ""), F.lit("empty"))
        .when(is_event_header(text), F.lit("header"))
        .when(F.size(split_items(text)) < EXPECTED_ITEMS, F.lit("short"))
    )


def late_arrivals(messages: DataFrame, slice_size: int = OFFSET_SLICE) -> DataFrame:
    """Messages whose event time is behind the greatest one earlier in their partition.

    prior_max is the greatest non-null orderColumn among messages of the same topic
    partition with a smaller offset. It is computed in two levels so that no task sorts a
    whole partition: maxima per slice of `slice_size` offsets, a running maximum over
    those slice maxima (a small table), then a running maximum inside each slice.

    Both passes need only (topic, partition, offset, orderColumn), so that narrow
    projection is decoded once and checkpointed to the session's shared folder; the
    message text is read a single time.
    """
    t = event_columns_from_text(F.col("value").cast("string"))[23]
    shared_dir(messages.sparkSession)
    msgs = messages.select(
        "topic", "partition", "offset", t.alias("orderColumn"),
        F.floor(F.col("offset") / F.lit(slice_size)).alias("_slice"),
    ).checkpoint(eager=True)
    slice_max = msgs.groupBy("topic", "partition", "_slice").agg(F.max("orderColumn").alias("_smax"))
    before = Window.partitionBy("topic", "partition").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slice_prior = slice_max.select(
        "topic", "partition", "_slice", F.max("_smax").over(before).alias("_before")
    ).checkpoint()
    within = Window.partitionBy("topic", "partition", "_slice").orderBy("offset").rangeBetween(
        Window.unboundedPreceding, -1
    )
    running = msgs.withColumn("_within", F.max("orderColumn").over(within))
    joined = running.join(bounded_broadcast(slice_prior), ["topic", "partition", "_slice"], "left")
    prior = F.greatest(F.col("_before"), F.col("_within"))
    return (
        joined.select("partition", "offset", "orderColumn", prior.alias("prior_max"))
        .where(F.col("orderColumn").isNotNull() & F.col("prior_max").isNotNull()
               & (F.col("orderColumn") < F.col("prior_max")))
        .withColumn("late_seconds", F.floor((F.unix_micros("prior_max") - F.unix_micros("orderColumn")) / F.lit(1_000_000)).cast("long"))
        .withColumn("beyond_rollup_allowance", F.col("late_seconds") > F.lit(ROLLUP_ALLOWANCE_SECONDS))
        .withColumn("beyond_alert_allowance", F.col("late_seconds") > F.lit(ALERT_ALLOWANCE_SECONDS))
    )
