"""Scores of whole texts under a word-pair model with interpolated modified Kneser-Ney.

Spark counts words and word pairs over all training texts, in ranges of their hashes. Each
range is stored as sorted hash arrays in the shared folder, which the scoring workers map
into memory: they load only the pages that their texts' words are on.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyroll.llm.exchange import by_range, from_planes, grouped, text_bytes, to_planes
from skyroll.llm.shared_files import map_array, write_file
from skyroll.llm.wordhash import Words, as_bytes, slices
from skyroll.session import run_dir

#: Text bytes for each range of the model, and texts counted before their counts are sent.
RANGE_BYTES = 8 << 20
COUNT_BYTES = 6 << 20

#: Stand for a text's end, which counts as a token, and for what precedes its first word.
END, START = np.uint64(0x9FB21C651E98DF25), np.uint64(0xD1342543DE82EF95)

#: Odd, so multiplication is a bijection that can be undone; it spreads pairs over ranges.
SPREAD = 0x9E3779B97F4A7C15
UNSPREAD = np.uint64(pow(SPREAD, -1, 1 << 64))
SPREAD = np.uint64(SPREAD)
HALF = np.uint64(32)

COUNTS = "kind int, range int, keys binary, c0 binary, c1 binary, c2 binary, c3 binary, c4 binary"
TOTALS = "tokens long, types long, n1 long, n2 long, n3 long, n4 long"


def tokens_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all tokens, of the token before each, and the texts' token counts."""
    words = Words(texts, lower=True)
    counts = words.counts + 1
    ends = np.cumsum(counts)
    tokens = np.empty(ends[-1], np.uint64)
    is_end = np.zeros(len(tokens), bool)
    is_end[ends - 1] = True
    tokens[is_end], tokens[~is_end] = END, words.hashes
    before = np.concatenate(([START], tokens[:-1]))
    before[ends[:-1]] = START
    return tokens, before, counts


def pairs_of(tokens: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Both words' upper 32 bits, spread over all ranges."""
    return ((before >> HALF << HALF) | (tokens >> HALF)) * SPREAD


def word_range(words: np.ndarray) -> np.ndarray:
    """32-bit words as 64-bit keys that spread over all ranges."""
    return words * SPREAD


def _rows(kind: int, keys: np.ndarray, counts: list[np.ndarray], ranges: int) -> Iterator[tuple]:
    """Keys with their summed counts, one row for each range."""
    order, first, _ = grouped(keys)
    keys = keys[order[first]]
    sums = [np.add.reduceat(c[order], first) if len(first) else c for c in counts]
    for i, at in by_range(keys, ranges):
        yield (kind, i, to_planes(keys[at]), *(to_planes(c[at]) for c in sums), *[None] * (5 - len(sums)))


def _table(rows: list[tuple]) -> pa.Table:
    names = [x.split(" ")[0] for x in COUNTS.split(", ")]
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.table({name: pa.array(column, pa.int32() if name in ("kind", "range") else pa.binary()) for name, column in zip(names, columns, strict=True)})


def _summed(table: pa.Table, columns: int) -> tuple[np.ndarray, list[np.ndarray]]:
    keys = np.concatenate([from_planes(x) for x in table.column("keys").to_pylist()])
    order, first, _ = grouped(keys)
    sums = []
    for i in range(columns):
        counts = np.concatenate([from_planes(x, np.int64) for x in table.column(f"c{i}").to_pylist()])
        sums.append(np.add.reduceat(counts[order], first))
    return keys[order[first]], sums


def train(docs: DataFrame) -> dict:
    """Count the texts of `docs` into a new folder; returns what scoring needs to know of it.

    The folder stays in the shared folder for as long as the scores are in use.
    """
    ranges = text_bytes(docs) // RANGE_BYTES + 1
    folder = run_dir(docs.sparkSession, "word-pairs")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = as_bytes(batch.column("text"))
            for some in slices(texts, COUNT_BYTES):
                tokens, before, _ = tokens_of(texts[some])
                ones = np.ones(len(tokens), np.int64)
                rows = [*_rows(0, tokens, [ones], ranges), *_rows(1, pairs_of(tokens, before), [ones], ranges)]
                yield from _table(rows).to_batches()

    def store_counts(table: pa.Table) -> pa.Table:
        """Words are stored; pairs too, and they add to what is known of both their words."""
        kind, i = table.column("kind")[0].as_py(), table.column("range")[0].as_py()
        keys, (total,) = _summed(table, 1)
        name = "pairs" if kind else "words"
        write_file(f"{folder}/{name}-{i}.keys", keys)
        write_file(f"{folder}/{name}-{i}.counts", total)
        if not kind:
            sums = np.array([total.sum(), len(total)])
            return _table([(2, 0, None, *(to_planes(sums[j : j + 1]) for j in range(2)), None, None, None)])
        pairs = keys * UNSPREAD
        first, second = pairs >> HALF, pairs & np.uint64(0xFFFFFFFF)
        none, one = np.zeros(len(keys), np.int64), np.ones(len(keys), np.int64)
        counts = [np.concatenate(x) for x in ((total, none), (total == 1, none), (total == 2, none), (total > 2, none), (none, one))]
        rows = list(_rows(3, word_range(np.concatenate((first, second))), [c.astype(np.int64) for c in counts], ranges))
        often = np.bincount(np.minimum(total, 5), minlength=6)
        rows.append((4, 0, None, *(to_planes(often[j : j + 1]) for j in range(1, 5)), None))
        return _table(rows)

    def store_contexts(table: pa.Table) -> pa.Table:
        kind, i = table.column("kind")[0].as_py(), table.column("range")[0].as_py()
        sums = np.zeros((2, 6), np.int64)
        if kind == 3:
            keys, counts = _summed(table, 5)
            write_file(f"{folder}/contexts-{i}.keys", keys)
            for j, c in enumerate(counts):
                write_file(f"{folder}/contexts-{i}.c{j}", c)
            sums[1, :2] = counts[4].sum(), (counts[4] > 0).sum()
            sums[1, 2:] = np.bincount(np.minimum(counts[4], 5), minlength=6)[1:5]
        else:
            for j in range(2 if kind == 2 else 4):
                value = sum(int(from_planes(x, np.int64)[0]) for x in table.column(f"c{j}").to_pylist())
                sums[0, j if kind == 2 else j + 2] = value
        names = [x.split(" ")[0] for x in TOTALS.split(", ")]
        return pa.table({"level": pa.array([0, 1], pa.int32()), **{n: pa.array(sums[:, j]) for j, n in enumerate(names)}})

    counted = docs.select("text").mapInArrow(count, COUNTS).groupBy("kind", "range").applyInArrow(store_counts, COUNTS)
    totals = counted.groupBy("kind", "range").applyInArrow(store_contexts, "level int, " + TOTALS)
    names = [x.split(" ")[0] for x in TOTALS.split(", ")]
    rows = {r.level: r for r in totals.groupBy("level").agg(*[F.sum(n).alias(n) for n in names]).collect()}
    levels = [{n: rows[k][n] if k in rows else 0 for n in names} for k in (0, 1)]
    return {"folder": folder, "ranges": ranges, "pairs": levels[0], "words": levels[1]}


def discounts(n1: int, n2: int, n3: int, n4: int, **_: int) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and more, from how many there are of 1 to 4."""
    if not (n1 and n2 and n3):
        return np.array([0, 0.5, 0.5, 0.5])
    y = n1 / (n1 + 2 * n2)
    d = [0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return np.clip(d, [0, 0.05, 0.05, 0.05], [0, 0.95, 1.9, 2.85])


@lru_cache(maxsize=4096)
def _mapped(path: str, kind: str) -> np.ndarray:
    return map_array(path, np.dtype(kind))


def _stored(model: dict, name: str, wanted: np.ndarray, columns: list[str]) -> list[np.ndarray]:
    """Stored counts of the wanted keys, 0 where there are none."""
    order, first, repeats = grouped(wanted)
    keys = wanted[order[first]]
    found = [np.zeros(len(keys), np.int64) for _ in columns]
    for i, at in by_range(keys, model["ranges"]):
        try:
            own = _mapped(f"{model['folder']}/{name}-{i}.keys", "u8")
        except FileNotFoundError:  # no training text has a word in this range
            continue
        if len(own) == 0:
            continue
        place = np.minimum(np.searchsorted(own, keys[at]), len(own) - 1)
        there = own[place] == keys[at]
        for column, out in zip(columns, found, strict=True):
            out[at] = np.where(there, _mapped(f"{model['folder']}/{name}-{i}.{column}", "i8")[place], 0)
    out = []
    for values in found:
        spread = np.empty(len(wanted), np.int64)
        spread[order] = np.repeat(values, repeats)
        out.append(spread)
    return out


def token_scores(model: dict, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Training counts and log10 probabilities of all tokens, and the texts' token counts."""
    tokens, before, counts = tokens_of(texts)
    (seen,) = _stored(model, "words", tokens, ["counts"])
    (pair,) = _stored(model, "pairs", pairs_of(tokens, before), ["counts"])
    (follows,) = _stored(model, "contexts", word_range(tokens >> HALF), ["c4"])
    total, n1, n2, n3 = _stored(model, "contexts", word_range(before >> HALF), ["c0", "c1", "c2", "c3"])
    words, vocabulary = model["words"], model["pairs"]["types"]
    off = discounts(**words)
    many = words["types"] - words["n1"] - words["n2"]
    left = off[1] * words["n1"] + off[2] * words["n2"] + off[3] * many
    everywhere = max(words["tokens"], 1)
    share = left / everywhere if words["tokens"] else 1.0
    single = (follows - off[np.minimum(follows, 3)]) / everywhere + share / (vocabulary + 1)
    off = discounts(**model["pairs"])
    known = np.maximum(total, 1)
    rest = np.where(total > 0, (off[1] * n1 + off[2] * n2 + off[3] * n3) / known, 1.0)
    return seen, np.log10((pair - off[np.minimum(pair, 3)]) / known + rest * single), counts


def language_scores(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Documents with their scores under a model of the training texts.

    docs: text and any other columns, all kept; training: text. Tokens are the runs of bytes
    other than ASCII white space, A-Z lower-cased, then one end. Added columns (input columns
    with these names are replaced): `n_tokens`, `n_known` (tokens that the training texts
    have), `train_tokens` (theirs, in all), `base_score` (log10 probability by single words
    with one added to each count), `score` (log10 probability by word pairs) and
    `perplexity`. A null or empty text is its end alone. Without training texts all tokens
    are equally likely. Pairs are kept by 32-bit hashes of their words.
    """
    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity"]
    model = train(training)
    known, types = model["pairs"]["tokens"], model["pairs"]["types"]
    kept = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in added])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = as_bytes(batch.column("text"))
            columns: list[list[np.ndarray]] = [[] for _ in added]
            for some in slices(texts):
                seen, logs, counts = token_scores(model, texts[some])
                first = np.cumsum(counts) - counts
                base = np.log10((seen + 1) / (known + types + 1))
                total = np.add.reduceat(logs, first)
                values = [counts, np.add.reduceat((seen > 0).astype(np.int64), first), np.full(len(counts), known), np.add.reduceat(base, first), total, 10 ** (-total / counts)]
                for column, value in zip(columns, values, strict=True):
                    column.append(value)
            arrays = [pa.array(np.concatenate(x)) if x else pa.array([], pa.int64()) for x in columns]
            yield pa.RecordBatch.from_arrays([*batch.columns, *arrays], names=[*batch.schema.names, *added])

    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema]
    return kept.mapInArrow(score, ", ".join(schema + [f"{c} {'long' if i < 3 else 'double'}" for i, c in enumerate(added)]))
