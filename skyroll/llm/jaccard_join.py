"""Groups of near-duplicate documents by the Jaccard similarity of their word shingles.

Shingles are ordered from rare to frequent over the whole corpus. Two similar documents must
share some of their rarest shingles, so only these prefixes are compared: a document whose
prefix is costly (many others have the same shingles) takes a longer prefix and in return
asks for more shared shingles before a pair is verified exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyroll.llm.components import connected_components
from skyroll.llm.exchange import answers_of, ask, grouped, in_parts, look_up, release_memory, text_bytes
from skyroll.llm.wordhash import NO_ID, Words, as_bytes, ids_of, mix, slices
from skyroll.session import shared_dir

#: Documents that one task compares; larger groups are dealt into blocks.
BLOCK_DOCS = 8_000
#: How often a large group is dealt anew before what is left of it is compared block with block.
DEALS = 3
#: The longest extension of a prefix, and what verifying a pair costs in list entries.
MOST_MATCHES = 12
VERIFY_COST = 30

#: Shingles keep their upper 48 bits; the lower 16 hold how many documents have them.
KEY_BITS = np.uint64(0xFFFFFFFFFFFF0000)
MOST_FREQUENT = 0xFFFF

SETS = "id long, n_shingles long, sum1 long, sum2 long, shared binary"


def near_duplicates(docs: DataFrame, words: int = 4, percent: int = 85) -> DataFrame:
    """(doc_id, n_shingles, component_id): the class of similar documents that each is in.

    docs: doc_id (whole number), text; other columns are ignored. A document's set holds its
    distinct shingles of `words` words (bytes other than ASCII white space, A-Z lower-cased);
    with fewer words, the whole sequence is its one shingle. Two documents link when their
    intersection is at least `percent` hundredths of their union, and `component_id` is the
    smallest doc_id that links reach. Null and wordless texts have no shingles and link with
    nothing; rows that share an id are one node of the graph; rows without an id link with
    nothing and have no component. An empty table gives an empty result.
    """
    shared_dir(docs.sparkSession)
    size = text_bytes(docs)
    parts = in_parts(docs, size)

    def shingles(table: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
        """(id, distinct shingles) of each document."""
        ids, texts = ids_of(table.column("id")), as_bytes(table.column("text"))
        for some in slices(texts):
            found = Words(texts[some], lower=True)
            at, hashes = found.windows(words)
            begin = np.searchsorted(at, found.first)
            whole = {}
            for few in range(1, words):
                at, own = found.windows(few)
                alone = found.counts[found.text_of_word()[at]] == few
                whole |= dict(zip(found.text_of_word()[at[alone]].tolist(), own[alone], strict=True))
            for i, doc in enumerate(ids[some].tolist()):
                yield doc, np.array([whole[i]], np.uint64) if i in whole else np.unique(hashes[begin[i] : begin[i + 1]])

    def sets_of(table: pa.Table) -> tuple[list[tuple[int, int, int, int]], list[np.ndarray | None]]:
        """Each document's id, set size and checksums, and its shingles if no smaller id has the same set."""
        rows, kept, first = [], [], {}
        for i, (doc, found) in enumerate(shingles(table)):
            sums = found.sum(dtype=np.uint64), mix(found ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)
            row = (doc, len(found), *(int(x.astype(np.int64)) for x in sums))
            rows.append(row)
            kept.append(None)
            if len(found) == 0 or doc == NO_ID:
                continue
            known = first.get(row[1:])
            if known is None or doc < rows[known][0]:
                if known is not None:
                    kept[known] = None
                first[row[1:]], kept[i] = i, found & KEY_BITS
        return rows, kept

    def counted(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        keys = np.concatenate([np.empty(0, np.uint64), *(x for x in sets_of(table)[1] if x is not None)])
        order, first, counts = grouped(keys)
        return keys[order[first]], counts.astype(np.int64)

    def shared_sets(docs: pa.Table, answers: pa.Table) -> pa.Table:
        """Sets that can have a similar one: those with enough shingles that others have too."""
        release_memory()
        rows, kept = sets_of(docs)
        keys = np.concatenate([np.empty(0, np.uint64), *(x for x in kept if x is not None)])
        order, first, counts = grouped(keys)
        known, totals = answers_of(answers)
        frequency = np.empty(len(keys), np.int64)
        frequency[order] = np.repeat(look_up(keys[order[first]], known, totals, counts), counts)
        blobs, begin = [], 0
        for row, found in zip(rows, kept, strict=True):
            blob = None
            if found is not None:
                often = frequency[begin : begin + len(found)]
                begin += len(found)
                some = often > 1
                if some.sum() >= _needed(row[1], percent):
                    often = np.minimum(often[some], MOST_FREQUENT)
                    found = found[some]
                    by_rarity = np.lexsort((found, often))
                    blob = (found | often.astype(np.uint64))[by_rarity].tobytes()
            blobs.append(blob)
        columns = [pa.array(x, pa.int64()) for x in zip(*rows, strict=True)]
        return pa.table([*columns, pa.array(blobs, pa.binary())], names=["id", "n_shingles", "sum1", "sum2", "shared"])

    answers = ask(parts, counted, np.add, size // 6)
    sets = parts.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(shared_sets, SETS).checkpoint()
    links = _links(sets, percent)
    alike = sets.where((F.col("n_shingles") > 0) & (F.col("id") < NO_ID))
    same = ["n_shingles", "sum1", "sum2"]
    first = alike.groupBy(*same).agg(F.min("id").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    copies = alike.select(F.col("id").alias("a"), *same).join(first, same).select("a", "b")
    classes = connected_components(links.union(copies))
    known = F.when(F.col("id") < NO_ID, F.col("id"))
    return sets.join(classes, sets.id == classes.node, "left").select(
        known.alias("doc_id"), "n_shingles", F.coalesce("component", known).alias("component_id")
    )


def _needed(n: int, percent: int) -> int:
    """Shingles that a set of n must share with any similar set."""
    return -(-percent * n // 100)


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """(a, b): links that connect all similar sets, though not every pair of them."""
    able = sets.where("shared is not null").select("id", "n_shingles", "shared")

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, owners = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for doc, n, blob in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                found = np.frombuffer(blob, np.uint64)
                keys.append((found[: len(found) - _needed(n, percent) + 1] & KEY_BITS).view(np.int64))
                owners.append(np.full(len(keys[-1]), doc))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (keys, owners)], names=["key", "id"])

    def dealt(groups: DataFrame, deal: int, whole: bool) -> DataFrame:
        """The blocks that each document is compared in: its own, or with `whole` every pair with its own."""
        own = F.pmod(F.xxhash64("node", F.lit(deal)), F.col("blocks")).cast("int")
        others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)) if whole else own
        placed = groups.select(F.col("node").alias("id"), "component", own.alias("own"), others.alias("other"))
        return placed.select("id", "component", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def compare(table: pa.Table) -> pa.Table:
        release_memory()
        low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
        side = table.column("own").to_numpy() == low
        found = similar_sets(
            table.column("id").to_numpy(), table.column("n_shingles").to_numpy(),
            [np.frombuffer(x, np.uint64) for x in table.column("shared").to_pylist()], percent, None if low == high else side,
        )
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    prefix = able.mapInArrow(prefixes, "key long, id long")
    found = sets.sparkSession.createDataFrame([], "a long, b long")
    for deal in range(DEALS + 1):
        groups = connected_components(_meetings(prefix))
        groups = groups.join(groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_DOCS).cast("int").alias("blocks")), "component")
        large = groups.where("blocks > 1")
        whole = deal == DEALS or large.isEmpty()
        links = able.join(dealt(groups, deal, whole), "id").groupBy("component", "low", "high").applyInArrow(compare, "a long, b long")
        if whole:
            break
        found = found.union(links).checkpoint()
        prefix = _unsettled(prefix.join(large.select(F.col("node").alias("id")), "id"), found).checkpoint()
    return found.union(links)


def _meetings(prefix: DataFrame) -> DataFrame:
    """(a, b): each document with the smallest one that has a prefix shingle of it."""
    least = prefix.groupBy("key").agg(F.min("id").alias("b"), F.max("id").alias("most")).where("b < most").select("key", "b")
    return prefix.join(least, "key").select(F.col("id").alias("a"), "b").where("a <> b").distinct()


def _unsettled(prefix: DataFrame, links: DataFrame) -> DataFrame:
    """The prefix shingles of documents that links do not connect yet: only these can still show a new link.

    Most near copies in a large group meet others in any block, so dealing the group anew a few
    times connects them, and its cost grows with the group and not with its pairs.
    """
    known = prefix.join(connected_components(links), F.col("id") == F.col("node"), "left")
    known = known.select("key", "id", F.coalesce("component", "id").alias("cluster"))
    apart = known.groupBy("key").agg(F.min("cluster").alias("low"), F.max("cluster").alias("high")).where("low < high").select("key")
    return known.join(apart, "key").select("key", "id")


def similar_sets(ids: np.ndarray, sizes: np.ndarray, shared: list[np.ndarray], percent: int, side: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect all similar sets of a group.

    shared: each set's shingles that other sets have too, from rare to frequent, with their
    frequency in the lower bits. side: if given, only sets of different sides are compared.
    A pair that earlier links connect already is not verified again.
    """
    keys, tokens = np.unique(np.concatenate(shared) & KEY_BITS, return_inverse=True)
    begin = np.concatenate(([0], np.cumsum([len(x) for x in shared])))
    lists = np.bincount(tokens, minlength=len(keys))
    prefixes, matches = [], np.empty(len(ids), np.int64)
    for i, n in enumerate(sizes.tolist()):
        own = tokens[begin[i] : begin[i + 1]]
        needed = _needed(n, percent)
        shortest = len(own) - needed
        most = min(MOST_MATCHES, needed)
        entries = np.cumsum(lists[own[: shortest + most]])[shortest:]
        asked = np.arange(1, most + 1)
        matches[i] = asked[np.argmin(entries + VERIFY_COST * entries / asked)]
        prefixes.append(own[: shortest + matches[i]])
    holder = np.repeat(np.arange(len(ids)), [len(x) for x in prefixes])
    order = np.argsort(np.concatenate(prefixes), kind="stable")
    holder = holder[order]
    start = np.searchsorted(np.concatenate(prefixes)[order], np.arange(len(keys) + 1))
    among = np.zeros(len(keys), bool)  # the shingles of the set that is compared
    group = np.arange(len(ids))
    members = {i: [i] for i in range(len(ids))}
    links = []
    for i, prefix in enumerate(prefixes):
        meets = np.bincount(np.concatenate([holder[start[t] : start[t + 1]] for t in prefix.tolist()]), minlength=len(ids))[:i]
        fits = (meets >= np.minimum(matches[i], matches[:i])) & (group[:i] != group[i])
        fits &= 100 * np.minimum(sizes[:i], sizes[i]) >= percent * np.maximum(sizes[:i], sizes[i])
        if side is not None:
            fits &= side[:i] != side[i]
        candidates = np.flatnonzero(fits)
        among[tokens[begin[i] : begin[i + 1]]] = True
        for j in candidates[np.argsort(-meets[candidates], kind="stable")].tolist():
            if group[i] == group[j]:
                continue
            both = np.count_nonzero(among[tokens[begin[j] : begin[j + 1]]])
            if 100 * both >= percent * (sizes[i] + sizes[j] - both):
                links.append((int(ids[i]), int(ids[j])))
                few, many = sorted((int(group[i]), int(group[j])), key=lambda g: len(members[g]))
                group[members[few]] = many
                members[many] += members.pop(few)
        among[tokens[begin[i] : begin[i + 1]]] = False
    return links
