"""Removal of byte strings that an earlier document already has, by suffix order.

The suffixes of the corpus are ordered in independent ranges. Each string of `width` bytes
is filed under the smallest hash among its short grams, so equal strings always meet in the
same range, and neighbouring strings that share this gram travel as one fragment. A range
sorts the suffixes of its distinct fragments that have `width` bytes or more by that many
bytes; those that share them are then neighbours, and the smallest document id among them
owns the string. Where very many fragments share a gram, as around a licence line between
different texts, each string is filed under the hash of all its bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from skyroll.llm.exchange import (
    answers_of, ask, from_planes, grouped, in_parts, look_up, release_memory, text_bytes, to_planes,
)
from skyroll.llm.suffix_order import sorted_suffixes, word_columns
from skyroll.llm.wordhash import NO_ID, as_bytes, byte_values, ids_of, mix, slices, span_hashes

#: Bytes of the grams under which strings are filed: 16 and a smaller power of two.
GRAM = 20
#: Text bytes for each range of fragments.
RANGE_BYTES = 2 << 20
#: Fragments under one gram that may meet in one range; those of a gram with more are split.
MOST_FRAGMENTS = 1 << 16
#: From so many fragments of a gram in a part, equal ones count once.
MANY = 8

VALUES = byte_values()
RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept string, kept_sha256 string"
FRAGMENTS = "range int, part int, texts binary, lengths binary, marks binary, firsts binary"
OWNERS = "part int, marks binary, begins binary, ends binary, firsts binary"


def repeated_substrings(docs: DataFrame, width: int = 50, with_text: bool = True, carry: Sequence[str] = ()) -> DataFrame:
    """Per document: what remains without the bytes of repeated strings of `width` bytes.

    docs: doc_id (whole number), text; of other columns, those named in `carry` are kept and
    must not be named as a result column. Texts count as UTF-8 bytes
    and a null text is empty; strings never cross documents. A byte goes if a string of
    `width` bytes that covers it also starts in a document with a smaller id, as judged on the
    input. `n_spans` counts maximal removed runs; `kept` holds the remaining text (null
    unless `with_text`; without characters that a removed string cuts) and `kept_sha256` the
    lower-case hex digest of all remaining bytes. Rows that share an id count as one document; rows without an id come after all
    others. An empty table gives an empty result. width: from 32 to 150.
    """
    if not 32 <= width <= 150:
        raise ValueError("width must be from 32 to 150")
    size = text_bytes(docs)
    parts = in_parts(docs, size, carry=carry)
    ranges = size // RANGE_BYTES + 1

    def grams_in(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Distinct grams of a part's strings, and how many fragments each has."""
        release_memory()
        texts = as_bytes(table.column("text"))
        found = [fragments(texts[some], width) for some in slices(texts)]
        grams = np.concatenate([np.empty(0, np.uint64), *(x[3] for x in found)])
        order, first, counts = grouped(grams)
        keys = grams[order[first]]
        many = counts >= MANY
        if many.any():
            marks, owners = [], []
            for data, starts, ends, grams, _ in found:
                some = np.flatnonzero(_among(grams, keys[many]))
                marks.append(span_hashes(data, starts[some], ends[some], VALUES))
                owners.append(grams[some])
            distinct = np.unique(np.concatenate(marks), return_index=True)[1]
            counts[many] = np.unique(np.concatenate(owners)[distinct], return_counts=True)[1]
        return keys, counts

    def shared_fragments(docs: pa.Table, answers: pa.Table) -> pa.Table:
        """Distinct fragments filed under grams of several documents, with their first documents."""
        release_memory()
        ids, texts = ids_of(docs.column("id")), as_bytes(docs.column("text"))
        own, total = answers_of(answers)
        hot = own[total > MOST_FRAGMENTS]
        found = []
        for some in slices(texts):
            data, starts, ends, grams, text = fragments(texts[some], width)
            found.append((data, starts, ends, grams, ids[some][text]))
        here, several = _distinct(np.concatenate([x[3] for x in found]), np.concatenate([x[4] for x in found]))
        shared = np.union1d(own, here[several])
        columns = []
        for data, starts, ends, grams, owners in found:
            some = np.flatnonzero(_among(grams, shared))
            starts, ends, grams, owners = split(starts[some], ends[some], grams[some], owners[some], hot, width)
            marks = span_hashes(data, starts, ends, VALUES)
            order, first, _ = grouped(marks)
            if len(first):
                pick = order[first]
                columns.append((data, starts[pick], ends[pick], grams[pick], marks[pick], np.minimum.reduceat(owners[order], first)))
        part = docs.column("part")[0].as_py()
        # the part is told again which grams are split when it hears of the owners
        rows = [(part % ranges, part, None, None, to_planes(hot), None)] if len(hot) else []
        for data, starts, ends, grams, marks, firsts in columns:
            place = (mix(np.where(_among(grams, hot), marks, grams)) % np.uint64(ranges)).astype(np.int64)
            order = np.argsort(place, kind="stable")
            cuts = np.flatnonzero(np.concatenate(([True], np.diff(place[order]) > 0)))
            for a, b in zip(cuts, [*cuts[1:], len(order)], strict=True):
                at = order[a:b]
                lengths = ends[at] - starts[at]
                rows.append((int(place[at[0]]), part, pa.compress(data[_spread(starts[at], lengths)].tobytes(), "zstd", asbytes=True), lengths.astype(np.uint8).tobytes(), to_planes(marks[at]), to_planes(firsts[at])))
        return _table(rows, FRAGMENTS)

    def order_range(table: pa.Table) -> pa.Table:
        """First documents of the strings in a range, for the parts that hold later copies."""
        release_memory()
        told_again = table.filter(pc.is_null(table.column("texts")))
        again = [(part, hot, None, None, None) for part, hot in zip(told_again.column("part").to_pylist(), told_again.column("marks").to_pylist(), strict=True)]
        table = table.filter(pc.is_valid(table.column("texts")))
        if table.num_rows == 0:
            return _table(again, OWNERS)
        marks = np.concatenate([from_planes(x) for x in table.column("marks").to_pylist()])
        firsts = np.concatenate([from_planes(x, np.int64) for x in table.column("firsts").to_pylist()])
        lengths = np.frombuffer(b"".join(table.column("lengths").to_pylist()), np.uint8).astype(np.int64)
        asking = np.repeat(table.column("part").to_numpy(), [len(x) for x in table.column("lengths").to_pylist()])
        sizes = [sum(x) for x in table.column("lengths").to_pylist()]
        texts = [pa.decompress(x, n, "zstd", asbytes=True) for x, n in zip(table.column("texts").to_pylist(), sizes, strict=True)]
        data = np.frombuffer(b"".join(texts), np.uint8)
        starts = np.cumsum(lengths) - lengths
        order, first, counts = grouped(marks)
        pick = order[first]
        earliest = np.minimum.reduceat(firsts[order], first)
        data, lengths = data[_spread(starts[pick], lengths[pick])], lengths[pick]
        strings = lengths - width + 1
        suffix, differs = sorted_suffixes(word_columns(data, width), np.cumsum(lengths) - lengths, strings)
        string, offset = np.repeat(np.arange(len(pick)), strings), _spread(np.zeros(len(pick), np.int64), strings)
        begin = np.flatnonzero(differs)
        owner = np.empty(len(suffix), np.int64)
        owner[suffix] = np.repeat(np.minimum.reduceat(earliest[string[suffix]], begin), np.diff(np.append(begin, len(suffix))))
        run = np.flatnonzero(np.concatenate(([True], (string[1:] != string[:-1]) | (owner[1:] != owner[:-1]))))
        run_end = offset[np.append(run[1:], len(owner)) - 1] + 1
        # each asking part hears of the runs that are owned by an earlier document than its own
        runs_of = np.searchsorted(string[run], np.arange(len(pick) + 1))
        text_of = np.empty(len(marks), np.int64)
        text_of[order] = np.repeat(np.arange(len(pick)), counts)
        many = np.diff(runs_of)[text_of]
        asker = np.repeat(np.arange(len(marks)), many)
        told = _spread(runs_of[text_of], many)
        later = owner[run][told] < firsts[asker]
        asker, told = asker[later], told[later]
        by_part = np.argsort(asking[asker], kind="stable")
        asker, told = asker[by_part], told[by_part]
        cuts = np.flatnonzero(np.concatenate(([True], np.diff(asking[asker]) != 0))) if len(asker) else []
        rows = again
        for a, b in zip(cuts, [*cuts[1:], len(asker)], strict=False):
            at = told[a:b]
            rows.append((int(asking[asker[a]]), to_planes(marks[asker[a:b]]), offset[run][at].astype(np.uint8).tobytes(), run_end[at].astype(np.uint8).tobytes(), to_planes(owner[run][at])))
        return _table(rows, OWNERS)

    def remove(docs: pa.Table, answers: pa.Table) -> pa.Table:
        kept = without_owned(docs, answers)
        release_memory()
        return kept

    def without_owned(docs: pa.Table, answers: pa.Table) -> pa.Table:
        ids, texts = ids_of(docs.column("id")), as_bytes(docs.column("text"))
        told_again = pc.is_null(answers.column("begins"))
        hot = np.concatenate([np.empty(0, np.uint64), *map(from_planes, answers.filter(told_again).column("marks").to_pylist())])
        marks, begins, ends, firsts = _owners(answers.filter(pc.invert(told_again)))
        found = []
        for some in slices(texts):
            data, starts, stops, grams, text = fragments(texts[some], width)
            starts, stops, _, text = split(starts, stops, grams, text, hot, width)
            found.append((some, starts, stops, ids[some][text], span_hashes(data, starts, stops, VALUES)))
        all_marks = np.concatenate([x[4] for x in found])
        order, first, _ = grouped(all_marks)
        known = all_marks[order[first]]
        earliest = np.minimum.reduceat(np.concatenate([x[3] for x in found])[order], first) if len(first) else firsts
        rows = []
        for some, starts, stops, owners, own in found:
            later = look_up(own, known, earliest, owners) < owners
            low, high = np.searchsorted(marks, own, "left"), np.searchsorted(marks, own, "right")
            who, what = np.repeat(np.arange(len(own)), high - low), _spread(low, high - low)
            hit = firsts[what] < owners[who]
            who, what = who[hit], what[hit]
            data = b"\n".join(texts[some])
            edges = np.zeros(len(data) + 2, np.int32)
            np.add.at(edges, np.concatenate((starts[later], starts[who] + begins[what])), 1)
            np.add.at(edges, np.concatenate((stops[later], starts[who] + ends[what] + width - 1)), -1)
            gone = np.cumsum(edges[:-1]) > 0
            flips = np.flatnonzero(gone[1:] != gone[:-1]) + 1 if gone.any() else np.empty(0, np.int64)
            if gone[0]:
                flips = np.concatenate(([0], flips))
            cuts, at = list(zip(flips[::2].tolist(), flips[1::2].tolist(), strict=True)), 0
            begin = 0
            for i, text in zip(ids[some].tolist(), texts[some], strict=True):
                pieces, last, end, spans = [], begin, begin + len(text), 0
                while at < len(cuts) and cuts[at][0] < end:
                    pieces.append(data[last : cuts[at][0]])
                    last, at, spans = cuts[at][1], at + 1, spans + 1
                kept = b"".join([*pieces, data[last:end]]) if spans else text
                rows.append((None if i == NO_ID else i, len(text), len(text) - len(kept), spans, kept.decode(errors="ignore") if with_text else None, hashlib.sha256(kept).hexdigest()))
                begin = end + 1
        made = _table(rows, RESULT)
        for i, name in enumerate(carry):
            made = made.append_column(name, docs.column(f"carried_{i}"))
        return made

    shared = ask(parts, grams_in, np.add, size // 12)
    asked = parts.groupBy("part").cogroup(shared.groupBy("part")).applyInArrow(shared_fragments, FRAGMENTS)
    owners = asked.groupBy("range").applyInArrow(order_range, OWNERS)
    result = ", ".join([RESULT, *(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in carry)])
    return parts.groupBy("part").cogroup(owners.groupBy("part")).applyInArrow(remove, result)


def fragments(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The joined texts, and the fragments in them: starts, ends, grams and texts' numbers.

    A fragment covers neighbouring strings of `width` bytes with the same smallest gram, and
    no more of them than can share one gram, so all fragments stay short.
    """
    most = width - GRAM + 1
    data = np.frombuffer(b"\n".join(texts), np.uint8)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    offsets = np.cumsum(lengths + 1) - lengths - 1
    starts, grams = [], []
    step = 1 << 17
    for begin in range(0, max(0, len(data) - width + 1), step):
        least = _least_grams(data[begin : begin + step + width - 1], width)
        fresh = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
        starts.append(fresh + begin)
        grams.append(least[fresh])
    if not starts:
        none = np.empty(0, np.int64)
        return data, none, none, np.empty(0, np.uint64), none
    starts, grams = np.concatenate(starts), np.concatenate(grams)
    # runs restart at each text, and go on across the steps above
    kept = np.concatenate(([True], grams[1:] != grams[:-1]))
    starts, grams = starts[kept], grams[kept]
    texts_at = np.flatnonzero(lengths >= width)
    opening = offsets[texts_at]
    inside = np.searchsorted(starts, opening, "right") - 1
    starts, grams = np.concatenate((opening, starts)), np.concatenate((grams[inside], grams))
    order = np.argsort(starts, kind="stable")
    starts, grams = starts[order], grams[order]
    kept = np.concatenate(([True], starts[1:] != starts[:-1]))
    starts, grams = starts[kept], grams[kept]
    text = np.searchsorted(offsets, starts, "right") - 1
    last = offsets[text] + lengths[text] - width
    stop = np.minimum(np.append(starts[1:], len(data)), last + 1)
    valid = starts < stop
    starts, stop, grams, text = starts[valid], stop[valid], grams[valid], text[valid]
    pieces = (stop - starts + most - 1) // most
    if len(pieces) and pieces.max() > 1:
        nth = _spread(np.zeros(len(pieces), np.int64), pieces)
        starts, stop, grams, text = (np.repeat(x, pieces) for x in (starts, stop, grams, text))
        starts = starts + nth * most
        stop = np.minimum(stop, starts + most)
    return data, starts, stop + width - 1, grams, text


def split(starts: np.ndarray, ends: np.ndarray, grams: np.ndarray, owners: np.ndarray, hot: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The fragments, with those under the sorted `hot` grams cut into single strings."""
    if len(hot) == 0:
        return starts, ends, grams, owners
    cut = _among(grams, hot)
    pieces = np.where(cut, ends - starts - width + 1, 1)
    starts, stops = _spread(starts, pieces), np.repeat(ends, pieces)
    return starts, np.where(np.repeat(cut, pieces), starts + width, stops), np.repeat(grams, pieces), np.repeat(owners, pieces)


def _least_grams(data: np.ndarray, width: int) -> np.ndarray:
    """The smallest hash among the grams of each string of `width` bytes."""
    hashes, span, tail = VALUES[data], 1, GRAM % 16
    base = 0x9E3779B97F4A7C15
    while span < 16:
        if span == tail:
            rest = hashes
        hashes = hashes[:-span] * np.uint64(pow(base, span, 1 << 64)) + hashes[span:]
        span *= 2
    n = len(data) - GRAM + 1
    hashes = hashes[:n] * np.uint64(pow(base, tail, 1 << 64)) + rest[16 : n + 16]
    least, span, wanted = mix(hashes), 1, width - GRAM + 1
    while span * 2 <= wanted:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    return np.minimum(least[: len(least) - (wanted - span)], least[wanted - span :]) if wanted > span else least


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each of `counts` entries."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


def _distinct(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order, first, _ = grouped(keys)
    if len(first) == 0:
        return keys, np.empty(0, bool)
    owners = owners[order]
    return keys[order[first]], np.minimum.reduceat(owners, first) != np.maximum.reduceat(owners, first)


def _among(wanted: np.ndarray, keys: np.ndarray) -> np.ndarray:
    if len(keys) == 0:
        return np.zeros(len(wanted), bool)
    return keys[np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)] == wanted


def _owners(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    columns = {x: table.column(x).to_pylist() for x in ("marks", "begins", "ends", "firsts")}
    marks = np.concatenate([np.empty(0, np.uint64), *map(from_planes, columns["marks"])])
    firsts = np.concatenate([np.empty(0, np.int64), *(from_planes(x, np.int64) for x in columns["firsts"])])
    begins, ends = (np.frombuffer(b"".join(columns[x]), np.uint8).astype(np.int64) for x in ("begins", "ends"))
    order = np.argsort(marks)
    return marks[order], begins[order], ends[order], firsts[order]


def _table(rows: list[tuple], schema: str) -> pa.Table:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    fields = [x.split(" ") for x in schema.split(", ")]
    columns = zip(*rows, strict=True) if rows else [[]] * len(fields)
    return pa.table({name: pa.array(column, kinds[kind]) for (name, kind), column in zip(fields, columns, strict=True)})
