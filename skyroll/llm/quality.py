"""Quality rules: plain text statistics, and how much a text resembles trusted ones.

The second rule compares how often trusted texts and the raw corpus use the n-grams that are
common in the corpus. Which n-grams are common is a matter of their share, and each is counted
by its full hash, so a document's verdict stays the same when the corpus grows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyroll.llm.exchange import by_range, from_planes, grouped, look_up, to_planes
from skyroll.llm.wordhash import Words, as_bytes, separator_table, slices

#: N-grams with at least this share of the corpus are common; there are at most 1 / COMMON.
COMMON = 2.0**-18
#: Hashed n-grams are first counted in this many cells: one in a cell with less than a common
#: n-gram's share is not common, so few others are counted one by one.
CELLS = 1 << 20
#: N-grams of the corpus for each range of hashes, and counts that a task holds before it sends them.
RANGE_GRAMS = 8 << 20
HELD_COUNTS = 2 << 20
#: Added to counted and expected occurrences alike; it does not grow with the corpus.
PRIOR = 0.5
#: Only n-grams with a log ratio below this tell against a text: trusted texts all but lack them.
TELLING = -2.0

SYMBOLS = separator_table(b"#*$%&|<>")
LINE_END = separator_table(b"\n")

STATISTICS = {
    "n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long",
    "base_failed": "boolean", "likelihood_ratio": "double", "kept": "boolean",
}


def grams_of(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all one- and two-word n-grams, and the texts they are in."""
    owner = words.text_of_word()
    at, pairs = words.windows(2)
    return np.concatenate((words.hashes, pairs)), np.concatenate((owner, owner[at]))


def cells_of(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - CELLS.bit_length() + 1)).astype(np.int64)


def cell_counts(docs: DataFrame) -> np.ndarray:
    """How often each cell occurs in all texts; every task sends what it counted once."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS, np.int64)
        for batch in batches:
            texts = as_bytes(batch.column("text"))
            for some in slices(texts):
                total += np.bincount(cells_of(grams_of(Words(texts[some], lower=True))[0]), minlength=CELLS)
        for block in np.flatnonzero(total.reshape(-1, 1024).any(axis=1)).tolist():
            yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "counts": pa.array([total[block * 1024 : block * 1024 + 1024]], pa.list_(pa.int64()))})

    def add(table: pa.Table) -> pa.Table:
        sums = table.column("counts").combine_chunks().flatten().to_numpy().reshape(-1, 1024).sum(axis=0)
        return pa.table({"block": table.column("block")[:1], "counts": pa.array([sums], pa.list_(pa.int64()))})

    schema = "block int, counts array<long>"
    out = np.zeros((CELLS // 1024, 1024), np.int64)
    for row in docs.select("text").mapInArrow(count, schema).groupBy("block").applyInArrow(add, schema).toLocalIterator():
        out[row.block] = row.counts
    return out.reshape(-1)


def gram_counts(docs: DataFrame, cells: np.ndarray, ranges: int, least: float = 0, among: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Sorted n-grams of the marked cells and how often each occurs in all texts.

    Only those that occur `least` times, and that `among` has if given, leave the tasks.
    """
    marked = docs.sparkSession.sparkContext.broadcast((cells, among))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            texts = as_bytes(batch.column("text"))
            for some in slices(texts):
                grams = grams_of(Words(texts[some], lower=True))[0]
                held.append(np.unique(grams[marked.value[0][cells_of(grams)]], return_counts=True))
                size += len(held[-1][0])
                if size > HELD_COUNTS:
                    yield _counts(*_summed(held), ranges)
                    held, size = [], 0
        if size:
            yield _counts(*_summed(held), ranges)

    def add(table: pa.Table) -> pa.Table:
        blocks = zip(table.column("grams").to_pylist(), table.column("counts").to_pylist(), strict=True)
        grams, counts = _summed([(from_planes(g), from_planes(c, np.int64)) for g, c in blocks])
        kept = counts >= least
        if marked.value[1] is not None:
            kept &= np.isin(grams, marked.value[1])
        return pa.Table.from_batches([_counts(grams[kept], counts[kept], 1)])

    schema = "range int, grams binary, counts binary"
    found = docs.select("text").mapInArrow(count, schema).groupBy("range").applyInArrow(add, schema).collect()
    return _summed([(from_planes(r.grams), from_planes(r.counts, np.int64)) for r in found])


def _summed(blocks: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-grams with the sums of their counts."""
    grams = np.concatenate([np.empty(0, np.uint64), *(g for g, _ in blocks)])
    counts = np.concatenate([np.empty(0, np.int64), *(c for _, c in blocks)])
    order, first, _ = grouped(grams)
    return grams[order[first]], np.add.reduceat(counts[order], first) if len(first) else counts


def _counts(grams: np.ndarray, counts: np.ndarray, ranges: int) -> pa.RecordBatch:
    """Sorted n-grams and their counts, one row for each range."""
    spans = list(by_range(grams, ranges))
    return pa.RecordBatch.from_pydict({
        "range": pa.array([i for i, _ in spans], pa.int32()),
        "grams": pa.array([to_planes(grams[at]) for _, at in spans], pa.binary()),
        "counts": pa.array([to_planes(counts[at]) for _, at in spans], pa.binary()),
    })


def likelihood_ratios(trusted: DataFrame, raw: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted common n-grams that trusted texts avoid, and the log of their share there over that in the raw ones."""
    cells = cell_counts(raw)
    total = int(cells.sum())
    ranges, least = total // RANGE_GRAMS + 1, COMMON * total
    marked = cells >= max(least, 1)
    common, corpus = gram_counts(raw, marked, ranges, least)
    found, counts = gram_counts(trusted, marked, ranges, among=common)
    target = look_up(common, found, counts, np.zeros(len(common), np.int64))
    expected = target.sum() * (corpus / max(corpus.sum(), 1))
    ratios = np.log((target + PRIOR) / (expected + PRIOR))
    return common[ratios < TELLING], ratios[ratios < TELLING]


def quality_rules(docs: DataFrame, trusted: DataFrame, threshold: float = -0.25) -> DataFrame:
    """Documents with text statistics and a verdict, none dropped.

    docs: text and any other columns, all kept; also the raw corpus. trusted: text of
    documents known to be good; without any, the second rule rejects nothing. Added columns
    (input columns with these names are replaced): `n_words` (runs other than ASCII white
    space), `word_chars` (their code points), `n_symbols` (characters of #*$%&|<>),
    `n_dup_lines` (lines with a word that equal an earlier line), `n_repeat_words` (words in
    five-word windows that the text has twice or more), `base_failed` (fewer than 10 words,
    or over a fifth of them repeated), `likelihood_ratio` (sum over the one-
    and two-word n-grams that trusted texts avoid, by the square root of the number of all
    n-grams, as chance alone grows with it; 0 for wordless texts) and `kept`: neither failed nor below the threshold.
    Null and empty texts have no words and fail. Every document is judged by itself, so
    equal texts get equal verdicts.
    """
    ratios = docs.sparkSession.sparkContext.broadcast(likelihood_ratios(trusted, docs))
    kept = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in STATISTICS])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = as_bytes(batch.column("text"))
            found = [judged(texts[some], ratios.value, threshold) for some in slices(texts)]
            made = [pa.array(np.concatenate([x[name] for x in found])) if found else pa.array([]) for name in STATISTICS]
            yield pa.RecordBatch.from_arrays([*batch.columns, *made], names=[*batch.schema.names, *STATISTICS])

    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema]
    return kept.mapInArrow(judge, ", ".join(schema + [f"{k} {v}" for k, v in STATISTICS.items()]))


def judged(texts: list[bytes], ratios: tuple[np.ndarray, np.ndarray], threshold: float) -> dict[str, np.ndarray]:
    """The statistics and verdicts of some texts."""
    words, n = Words(texts), len(texts)
    owner = words.text_of_word()
    # code points start at every byte that continues none; white space takes one byte each
    points = np.concatenate(([0], np.cumsum(((words.data & 0xC0) != 0x80), dtype=np.int64)))
    chars = np.bincount(owner, points[words.ends] - points[words.starts], minlength=n).astype(np.int64)
    symbol = np.searchsorted(words.offsets, np.flatnonzero(SYMBOLS[words.data]), "right") - 1
    at, windows = words.windows(5)
    again = _repeated(windows, owner[at])[0]
    edges = np.zeros(len(words.hashes) + 6, np.int32)
    edges[at[again]] += 1
    edges[at[again] + 5] -= 1
    inside = np.cumsum(edges)[: len(owner)] > 0
    found, text = grams_of(Words(texts, lower=True))
    grams = np.bincount(text, minlength=n)
    marked = np.zeros(CELLS, bool)
    marked[cells_of(ratios[0])] = True
    some = np.flatnonzero(marked[cells_of(found)])
    logs = look_up(found[some], *ratios, np.zeros(len(some)))
    repeats = np.bincount(owner[inside], minlength=n)
    out = {
        "n_words": words.counts.astype(np.int64),
        "word_chars": chars,
        "n_symbols": np.bincount(symbol, minlength=n)[:n],
        "n_dup_lines": _repeated_lines(texts, words),
        "n_repeat_words": repeats,
        "base_failed": (words.counts < 10) | (100 * repeats > 20 * words.counts),
        "likelihood_ratio": np.bincount(text[some], logs, minlength=n) / np.sqrt(np.maximum(grams, 1)),
    }
    return out | {"kept": ~out["base_failed"] & (out["likelihood_ratio"] >= threshold)}


def _repeated_lines(texts: list[bytes], words: Words) -> np.ndarray:
    lines = Words(texts, separators=LINE_END)
    worded = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    owner = lines.text_of_word()[worded]
    return np.bincount(owner[_repeated(lines.hashes[worded], owner)[1]], minlength=len(texts))


def _repeated(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values their text has more than once, and which of them an earlier place has too."""
    order = np.lexsort((hashes, owner))
    same = (hashes[order][1:] == hashes[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    later, any_of = np.zeros(len(hashes), bool), np.zeros(len(hashes), bool)
    later[order[1:]] = same
    any_of[order[1:]] = same
    any_of[order[:-1]] |= same
    return any_of, later
