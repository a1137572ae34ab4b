"""Removal of benchmark passages from training texts.

The normalised test items form a generalised suffix automaton. Each document streams its
words through it once, which keeps the length of the longest item passage that ends at the
current word; spans in which this length reaches the limit are contaminated.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyroll.llm.wordhash import as_bytes
from skyroll.session import shared_dir

#: Item words in one automaton. Larger benchmarks take several passes over the documents,
#: so what is broadcast at a time stays bounded (one item is never split).
BLOCK_WORDS = 200_000

#: Words are runs of ASCII digits, letters and all non-ASCII bytes; A-Z become a-z.
NORMALISE = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)

SPANS = "array<struct<start:long,stop:long>>"


class PassageAutomaton:
    """A suffix automaton over the words of several items, with the items of each state."""

    def __init__(self, items: dict[str, list[bytes]], width: int):
        self.width = width
        self.step: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        visits: list[tuple[str, list[bytes]]] = []
        for item, words in items.items():
            last = 0
            for word in words:
                last = self._extend(last, word)
            visits.append((item, words))
        self._mark(visits)

    def _extend(self, last: int, word: bytes) -> int:
        known = self.step[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._state(self.length[last] + 1, {})
        while last >= 0 and word not in self.step[last]:
            self.step[last][word] = new
            last = self.link[last]
        if last < 0:
            self.link[new] = 0
            return new
        known = self.step[last][word]
        self.link[new] = known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        return new

    def _split(self, last: int, word: bytes, known: int) -> int:
        """A state of its own for the shorter passages of a known state."""
        short = self._state(self.length[last] + 1, dict(self.step[known]))
        self.link[short], self.link[known] = self.link[known], short
        while last >= 0 and self.step[last].get(word) == known:
            self.step[last][word] = short
            last = self.link[last]
        return short

    def _state(self, length: int, step: dict[bytes, int]) -> int:
        self.step.append(step)
        self.link.append(0)
        self.length.append(length)
        return len(self.link) - 1

    def _mark(self, visits: list[tuple[str, list[bytes]]]) -> None:
        """Which windows end in a state: `width` words of an item, or a whole shorter item."""
        self.window: dict[int, set[str]] = {}
        self.short: dict[int, tuple[int, set[str]]] = {}
        for item, words in visits:
            state = 0
            for n, word in enumerate(words, 1):
                state = self.step[state][word]
                if n >= self.width:
                    self.window.setdefault(self.holder(state, self.width), set()).add(item)
            if 0 < len(words) < self.width:
                self.short.setdefault(self.holder(state, len(words)), (len(words), set()))[1].add(item)
        # the nearest short item that ends each state's passages
        self.near = [-1] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            self.near[state] = state if state in self.short else self.near[self.link[state]]

    def holder(self, state: int, length: int) -> int:
        """The state of the last `length` words of a passage that leads to `state`."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def hits(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Maximal word spans covered by windows, and the items that have these windows."""
        step, link, length, near, width = self.step, self.link, self.length, self.near, self.width
        first = step[0]
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        state = matched = 0
        for end, word in enumerate(words, 1):
            following = step[state].get(word)
            if following is None:
                if word not in first:
                    state = matched = 0
                    continue
                while following is None:
                    state = link[state]
                    following = step[state].get(word)
                matched = length[state]
            state = following
            matched += 1
            covered = 0
            if matched >= width:
                items |= self.window[self.holder(state, width)]
                covered = width
            short = near[state]
            while short > 0:
                size, names = self.short[short]
                if size <= matched:
                    items |= names
                    covered = max(covered, size)
                short = near[link[short]]
            if covered:
                begin = end - covered
                while spans and spans[-1][1] >= begin:
                    begin = min(begin, spans.pop()[0])
                spans.append((begin, end))
        return spans, items


def contaminated_spans(docs: DataFrame, items: DataFrame, width: int = 10, most_coverage: float = 1.0) -> DataFrame:
    """Documents with the spans of words that repeat benchmark passages.

    docs: text and any other columns, all kept. items: item_id, text. A window is `width`
    consecutive words of an item, or all words of a shorter one. Added columns: `n_words`,
    `n_hit` (words inside any occurrence of a window), `hit_spans` (maximal half-open word
    intervals), `hit_items` (ids, as strings, of items whose windows occur, sorted) and
    `clean_text` (the text without these words, its other characters unchanged; null if the
    text is null, or if more than `most_coverage` of the words are hit). Input columns with
    these names are replaced. Null or wordless texts have no hits; null or wordless items
    and an empty benchmark match nothing; an item id on several rows names all of them.
    """
    added = {"n_words": "long", "n_hit": "long", "hit_spans": SPANS, "hit_items": "array<string>", "clean_text": "string"}
    kept = [c for c in docs.columns if c.lower() not in added]
    marked = docs.select(
        *[F.col(f"`{c}`") for c in kept],
        F.array().cast(SPANS).alias("hit_spans"),
        F.array().cast("array<string>").alias("hit_items"),
    )
    blocks = _blocks(items)
    for i, block in enumerate(blocks):
        last = i + 1 == len(blocks)
        marked = _mark(marked, block, width, most_coverage if last else None, added)
        if not last:
            shared_dir(docs.sparkSession)
            marked = marked.checkpoint()
    return marked


def _blocks(items: DataFrame) -> list[DataFrame]:
    """The items in blocks of about BLOCK_WORDS words; one block if there are few."""
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = size // (4 * BLOCK_WORDS) + 1
    numbered = items.select(F.col("item_id").cast("string").alias("item_id"), F.col("text"))
    return [numbered.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == i) for i in range(n)]


def _mark(docs: DataFrame, block: DataFrame, width: int, most_coverage: float | None, added: dict[str, str]) -> DataFrame:
    words: dict[str, list[bytes]] = {}
    names: dict[str, str] = {}
    for n, row in enumerate(block.collect()):
        words[str(n)] = (row.text or "").encode().translate(NORMALISE).split()
        names[str(n)] = row.item_id
    shared = docs.sparkSession.sparkContext.broadcast({k: v for k, v in words.items() if v and names[k] is not None})
    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name not in added]
    columns = added if most_coverage is not None else {c: added[c] for c in ("hit_spans", "hit_items")}
    schema += [f"{name} {kind}" for name, kind in columns.items()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = PassageAutomaton(shared.value, width)
        for batch in batches:
            rows = []
            earlier = zip(batch.column("hit_spans").to_pylist(), batch.column("hit_items").to_pylist(), strict=True)
            for text, (spans, found) in zip(as_bytes(batch.column("text")), earlier, strict=True):
                plain = text.translate(NORMALISE)
                tokens = plain.split()
                new, items = automaton.hits(tokens)
                spans = _union([(x["start"], x["stop"]) for x in spans] + new)
                rows.append((tokens, text, plain, spans, sorted({*found, *(names[x] for x in items)})))
            out = {f: batch.column(f) for f in batch.schema.names if f not in added}
            hit = [sum(b - a for a, b in row[3]) for row in rows]
            made = {
                "hit_spans": [[{"start": a, "stop": b} for a, b in row[3]] for row in rows],
                "hit_items": [row[4] for row in rows],
            }
            if most_coverage is not None:
                valid = batch.column("text").is_valid().to_pylist()
                made["n_words"] = [len(row[0]) for row in rows]
                made["n_hit"] = hit
                made["clean_text"] = [
                    _without(row[1], row[2], row[3]) if there and n <= most_coverage * len(row[0]) else None
                    for row, n, there in zip(rows, hit, valid, strict=True)
                ]
            kinds = {
                "n_words": pa.int64(), "n_hit": pa.int64(), "clean_text": pa.string(), "hit_items": pa.list_(pa.string()),
                "hit_spans": pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])),
            }
            out |= {c: pa.array(made[c], kinds[c]) for c in columns}
            yield pa.RecordBatch.from_arrays(list(out.values()), names=list(out))

    return docs.mapInArrow(scan, ", ".join(schema))


def _union(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for begin, end in sorted(spans):
        if out and begin <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((begin, end))
    return out


def _without(text: bytes, plain: bytes, spans: list[tuple[int, int]]) -> str:
    """The text without the words of the spans, and what stands between them."""
    if not spans:
        return text.decode()
    places, at = [], 0
    for word in plain.split():
        at = plain.index(word, at)
        places.append((at, at + len(word)))
        at += len(word)
    pieces, last = [], 0
    for begin, end in spans:
        pieces.append(text[last : places[begin][0]])
        last = places[end - 1][1]
    return b"".join([*pieces, text[last:]]).decode()
