"""Removal of word passages that an earlier document already has.

Every window of `width` consecutive words gets a Rabin-Karp hash. Spark counts the hashes
over the whole corpus and finds the first document of each; windows that start in a
document with a smaller id are repeats, and repeats that overlap or touch merge into
maximal removal intervals.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skyroll.llm.exchange import answers_of, ask, grouped, in_parts, look_up, text_bytes
from skyroll.llm.wordhash import NO_ID, Words, as_bytes, ids_of, slices

RESULT = "doc_id long, n_words long, n_removed long, spans array<struct<start:long,stop:long>>, kept binary, kept_sha256 string"


def repeated_passages(docs: DataFrame, width: int = 50, with_text: bool = True) -> DataFrame:
    """Per document: its words, the maximal intervals of repeated ones, and what is kept.

    docs: doc_id (whole number), text; other columns are ignored. Words are runs of bytes
    other than ASCII white space, unchanged. `spans` are half-open word intervals; `kept`
    is the UTF-8 text of the kept words joined by one space (null unless `with_text`), and
    `kept_sha256` its lower-case hex digest. A document of fewer than `width` words loses
    nothing; a null text has no words; rows that share an id count as one document and
    never remove each other's words; rows without an id come after all others. An empty
    table gives an empty result.

    Hashes have 64 bits: among N windows, a window is mistaken for another with a chance
    of about N / 2**64.
    """
    size = text_bytes(docs)
    parts = in_parts(docs, size)

    def windows(ids: np.ndarray, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        hashes, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for some in slices(texts):
            words = Words(texts[some])
            at, found = words.windows(width)
            hashes.append(found)
            owners.append(ids[some][words.text_of_word()[at]])
        return np.concatenate(hashes), np.concatenate(owners)

    def first_documents(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        keys, owners = windows(ids_of(table.column("id")), as_bytes(table.column("text")))
        order, first, _ = grouped(keys)
        return keys[order[first]], np.minimum.reduceat(owners[order], first) if len(first) else owners

    def remove(docs: pa.Table, answers: pa.Table) -> pa.Table:
        ids, texts = ids_of(docs.column("id")), as_bytes(docs.column("text"))
        keys, owners = windows(ids, texts)
        order, first, counts = grouped(keys)
        earliest = np.empty(len(keys), np.int64)
        if len(keys):
            here = np.minimum.reduceat(owners[order], first)
            earliest[order] = np.repeat(look_up(keys[order[first]], *answers_of(answers), here), counts)
        repeats = earliest < owners
        del keys, order, first, counts, owners, earliest
        rows, begin = [], 0
        for i, text in enumerate(texts):
            words = text.split()
            end = begin + max(0, len(words) - width + 1)
            spans = merged(np.flatnonzero(repeats[begin:end]), width)
            begin = end
            kept = []
            for a, b in zip([0, *(b for _, b in spans)], [*(a for a, _ in spans), len(words)], strict=True):
                kept += words[a:b]
            text = b" ".join(kept)
            rows.append((len(words), len(words) - len(kept), [{"start": a, "stop": b} for a, b in spans], text if with_text else None, hashlib.sha256(text).hexdigest()))
        columns = list(zip(*rows, strict=True))
        kinds = [pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])), pa.binary(), pa.string()]
        arrays = [pa.array(ids, mask=ids == NO_ID), *(pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True))]
        return pa.table(arrays, names=["doc_id", "n_words", "n_removed", "spans", "kept", "kept_sha256"])

    answers = ask(parts, first_documents, np.minimum, size // 6)
    return parts.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(remove, RESULT)


def merged(starts: np.ndarray, width: int) -> list[tuple[int, int]]:
    """Maximal intervals covered by runs of `width` that begin at the sorted `starts`."""
    if len(starts) == 0:
        return []
    cut = np.flatnonzero(np.diff(starts) > width)
    return list(zip(starts[np.concatenate(([0], cut + 1))].tolist(), (starts[np.append(cut, len(starts) - 1)] + width).tolist(), strict=True))
