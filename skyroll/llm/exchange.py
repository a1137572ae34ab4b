"""Asking the whole corpus about hashed features of documents.

Documents are dealt into parts of a bounded number of text bytes. Each part asks once
about every distinct feature it holds, however many of its documents have it; questions
meet by feature in ranges of a bounded number of entries, and answers go back to the parts.
A feature that fills the corpus thus sends one entry per part, never one per document.
Entries travel as sorted columns of bytes, one row per (part, range), which Spark shuffles
and compresses far better than a row per feature.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text bytes in a part, and entries that meet in one task's range, on average.
PART_BYTES = 8 << 20
RANGE_ENTRIES = 500_000

Asked = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]

ENTRIES = "range int, part int, keys binary, vals binary"
ANSWERS = "part int, keys binary, vals binary"


def release_memory() -> None:
    """Give freed memory back to the system.

    Spark's Python workers live on between stages; what their allocators keep for later would
    count against the executor while other work needs it.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # in the GNU C library only
    if trim:
        trim(0)


def to_planes(values: np.ndarray) -> bytes:
    """64-bit values as eight runs of bytes, highest last: sorted values then compress well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes()


def from_planes(data: bytes, kind: type = np.uint64) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(8, -1).T).view(kind).reshape(-1)


def text_bytes(docs: DataFrame, text: str = "text") -> int:
    return docs.agg(F.sum(F.octet_length(text))).first()[0] or 0


def in_parts(docs: DataFrame, size: int, key: str = "doc_id", text: str = "text", carry: Sequence[str] = ()) -> DataFrame:
    """(part, id, text, carry...): documents dealt into parts of about PART_BYTES of the `size` bytes."""
    parts = size // PART_BYTES + 1
    return docs.select(
        F.pmod(F.xxhash64(key, text), F.lit(parts)).cast("int").alias("part"),
        F.col(key).cast("long").alias("id"),
        F.col(text).alias("text"),
        *[F.col(f"`{c}`").alias(f"carried_{i}") for i, c in enumerate(carry)],
    )


def by_range(keys: np.ndarray, ranges: int) -> Iterator[tuple[int, slice]]:
    """Slices of sorted keys that fall into each of `ranges` equal ranges of hashes."""
    bounds = (np.arange(1, ranges, dtype=np.uint64) * np.uint64((1 << 64) // ranges)) if ranges > 1 else np.empty(0, np.uint64)
    cuts = np.concatenate(([0], np.searchsorted(keys, bounds), [len(keys)]))
    for i in np.flatnonzero(np.diff(cuts)):
        yield int(i), slice(cuts[i], cuts[i + 1])


def ask(parts: DataFrame, features: Asked, combine: np.ufunc, entries: int) -> DataFrame:
    """Answers per part to the questions that `features` draws from each part.

    features: a part's table to its distinct keys and their own values.
    combine: np.add or np.minimum, applied to the values that all parts have for a key. A
    part gets an answer where the combined value differs from its own.
    entries: how many questions to expect, which sets the number of ranges.
    """
    ranges = entries // RANGE_ENTRIES + 1

    def questions(table: pa.Table) -> pa.Table:
        keys, values = features(table)
        order = np.argsort(keys)
        keys, values = keys[order], values[order]
        part = table.column("part")[0].as_py()
        return _packed("range", [(i, at) for i, at in by_range(keys, ranges)], keys, values, part=part)

    def meet(table: pa.Table) -> pa.Table:
        blocks = [from_planes(x) for x in table.column("keys").to_pylist()]
        owner = np.repeat(table.column("part").to_numpy(), [len(x) for x in blocks])
        keys = np.concatenate(blocks)
        order = np.argsort(keys)
        keys = keys[order]
        same = keys[1:] == keys[:-1]
        met = np.concatenate((same, [False])) | np.concatenate(([False], same))
        keys, order = keys[met], order[met]
        values = np.concatenate([from_planes(x, np.int64) for x in table.column("vals").to_pylist()])[order]
        owner = owner[order]
        if len(keys):
            first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
            total = np.repeat(combine.reduceat(values, first), np.diff(np.append(first, len(keys))))
            told = np.flatnonzero(total != values)
            told = told[np.argsort(owner[told], kind="stable")]
            keys, owner, values = keys[told], owner[told], total[told]
        cuts = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1]))) if len(owner) else []
        spans = [(int(owner[a]), slice(a, b)) for a, b in zip(cuts, [*cuts[1:], len(owner)], strict=False)]
        return _packed("part", spans, keys, values)

    return parts.groupBy("part").applyInArrow(questions, ENTRIES).groupBy("range").applyInArrow(meet, ANSWERS)


def _packed(name: str, spans: list[tuple[int, slice]], keys: np.ndarray, values: np.ndarray, **constant: int) -> pa.Table:
    columns = {name: pa.array([i for i, _ in spans], pa.int32())}
    columns |= {k: pa.array([v] * len(spans), pa.int32()) for k, v in constant.items()}
    columns["keys"] = pa.array([to_planes(keys[at]) for _, at in spans], pa.binary())
    columns["vals"] = pa.array([to_planes(values[at]) for _, at in spans], pa.binary())
    return pa.table(columns)


def answers_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """A part's answers as sorted keys and their values."""
    if table.num_rows == 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    keys = np.concatenate([from_planes(x) for x in table.column("keys").to_pylist()])
    values = np.concatenate([from_planes(x, np.int64) for x in table.column("vals").to_pylist()])
    order = np.argsort(keys)
    return keys[order], values[order]


def look_up(wanted: np.ndarray, keys: np.ndarray, values: np.ndarray, default: np.ndarray) -> np.ndarray:
    """The value of each wanted key, or its default where the sorted keys lack it."""
    if len(keys) == 0:
        return default
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], default)


def grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that sorts the keys, the starts of equal runs in it, and the runs' lengths."""
    order = np.argsort(keys)
    ordered = keys[order]
    first = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1]))) if len(keys) else np.empty(0, np.int64)
    return order, first, np.diff(np.append(first, len(keys)))
