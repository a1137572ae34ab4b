"""Chat transcripts as training text with a loss mask, for any template.

The template is a black box. Each conversation is rendered turn by turn; comparing
successive outputs shows where a turn landed and whether the template changed what it had
written before, and two probes of one letter show where the turn's own text begins and ends.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

#: Control strings of this template and of other common ones; texts must not contain them.
CONTROL = r"([<\[])(\\*){}(?=\||/?s>|<SYS>>|</SYS>>|/?INST\])"
_ESCAPE = re.compile(CONTROL.format(""))
_UNESCAPE = re.compile(CONTROL.format(r"\\"))
_TURN = re.compile(r"<\|role\|>(.*?)<\|text\|>(.*?)<\|end\|>\n", re.DOTALL)

FORMATTED = "formatted string, n_turns long, loss_spans array<struct<start:long,stop:long>>, rewrites_history boolean"


def escape(text: str) -> str:
    """Put one backslash into every control string, and one more where some are already."""
    return _ESCAPE.sub(r"\1\2\\", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1\2", text)


def marked_turns(turns: list[Turn]) -> str:
    """The default template: marks around each role and text."""
    return "".join(f"<|role|>{escape(role)}<|text|>{escape(text)}<|end|>\n" for role, text in turns)


def read_turns(formatted: str) -> list[Turn]:
    """The turns that the default template has written."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def _common(a: str, b: str) -> int:
    """Length of the common prefix."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def turn_spans(turns: list[Turn], template: Template) -> tuple[str, list[tuple[int, int]], bool]:
    """The rendering, where each turn's text is in it, and whether history was rewritten.

    What follows the last turn (such as an end mark) may change from one prefix to the next;
    a change before the end of an earlier turn's text counts as rewriting.
    """
    spans: list[tuple[int, int]] = []
    before, rewritten = template([]) if turns else "", False
    for n, (role, text) in enumerate(turns):
        now = template([*turns[:n], (role, text)])
        if not now.startswith(before) and _common(before, now) < (spans[-1][1] if spans else 0):
            rewritten = True
        probes = [template([*turns[:n], (role, letter)]) for letter in "xy"]
        start = _common(*probes)
        spans.append((start, len(now) - (len(probes[0]) - start - 1)))
        before = now
    return before, spans, rewritten


def format_conversations(rows: DataFrame, template: Template = marked_turns, learned: str = "assistant") -> DataFrame:
    """One row per conversation: the rendering, and the spans of it that count for the loss.

    rows: conv_id, turn, role, text; other columns are ignored. Rows are taken by turn, equal
    turns by role and text; null roles and texts are empty, and rows without a conv_id form
    one conversation. `loss_spans` are half-open character intervals, one for the text of each
    turn of the role `learned`; they are null where `rewrites_history` tells that the template
    changes earlier turns, as no prefix then shows the final places.
    """
    text = F.coalesce("text", F.lit(""))
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))
    talks = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for turns in batch.column("turns").to_pylist():
                turns = [(x["role"], x["text"]) for x in turns]
                formatted, spans, rewritten = turn_spans(turns, template)
                loss = [{"start": a, "stop": b} for (a, b), (role, _) in zip(spans, turns, strict=True) if role == learned]
                out.append((formatted, len(turns), None if rewritten else loss, rewritten))
            kinds = [pa.string(), pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])), pa.bool_()]
            columns = [pa.array(x, kind) for x, kind in zip(zip(*out, strict=True), kinds, strict=True)] if out else [pa.array([], k) for k in kinds]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *columns], names=["conv_id", "formatted", "n_turns", "loss_spans", "rewrites_history"])

    return talks.mapInArrow(render, f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, {FORMATTED}")


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of what default renderings hold, read back from them.

    `turns_sha256` covers role, line feed, text, line feed of each turn; `loss_chars` and
    `loss_sha256` the texts under the loss spans, joined without anything between.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column("formatted").to_pylist(), batch.column("loss_spans").to_pylist(), strict=True):
                turns = "".join(f"{role}\n{said}\n" for role, said in read_turns(text))
                loss = "".join(unescape(text[x["start"] : x["stop"]]) for x in spans or [])
                out.append({
                    "turns_sha256": sha256(turns.encode()).hexdigest(), "loss_chars": len(loss),
                    "loss_sha256": sha256(loss.encode()).hexdigest(), "formatted_chars": len(text),
                })
            schema = pa.schema([("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
            made = pa.RecordBatch.from_pylist(out, schema)
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("n_turns"), *made.columns], names=["conv_id", "n_turns", *schema.names])

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(digest, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
