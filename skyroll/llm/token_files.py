"""Tokenised documents in ORC files, for training jobs that read parts of them.

The files follow each other in order of document id, and so do the rows in them. ORC stores the
ids' integers run-length encoded in stripes, which tasks read side by side, and keeps ranges per
row group and Bloom filters of the document ids, so that a look-up reads only the row groups it needs.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyroll.llm.exchange import release_memory
from skyroll.llm.wordhash import as_bytes, byte_values, slices, span_hashes

STORED = "doc_id long, file_start long, n_tokens long, ids array<int>"

#: Bytes of a stripe, and rows of a row group that has its own ranges and Bloom filter.
STRIPE_BYTES = 32 << 20
GROUP_ROWS = 1000

#: Text bytes encoded at a time, and pieces that a worker remembers.
BATCH_BYTES = 2 << 20
KNOWN_PIECES = 1_000_000


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int, path: str, key: str = "doc_id", text: str = "text") -> None:
    """Write the token ids of each whole text, and one `end_id` after them, as ORC files in a new folder.

    tokenizer_path: a byte-level BPE vocabulary of the tokenizers library. Its special tokens are
    ordinary text where a document contains them. Documents without id come first, those that
    share an id in order of a hash of their text. A null or empty text has only the end id. Other columns
    are ignored.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_path)
    name = os.path.basename(tokenizer_path)
    rows = docs.select(F.col(f"`{key}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load(name)
        start = 0
        for batch in batches:
            texts = as_bytes(batch.column("text"))
            for some in slices(texts, BATCH_BYTES):
                ids, lengths = encoder.encode(texts[some], end_id)
                ends = np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id")[some], pa.array(start + ends - lengths), pa.array(lengths),
                    pa.ListArray.from_arrays(np.concatenate(([0], ends)).astype(np.int32), ids),
                ], names=["doc_id", "file_start", "n_tokens", "ids"])
                start += int(lengths.sum())
        release_memory()

    # the hash spreads rows that share an id, and unlike the text is small enough for Spark's samples of the order
    order = ["doc_id", F.xxhash64("text")]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    (
        ordered.mapInArrow(encode, STORED).write
        .option("maxRecordsPerFile", 0)  # one file per task, so that file_start counts from the file's first row
        .option("orc.stripe.size", STRIPE_BYTES).option("orc.row.index.stride", GROUP_ROWS)
        .option("orc.bloom.filter.columns", "doc_id").option("orc.bloom.filter.fpp", 0.01)
        .option("compression", "zstd").orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids): start counts the ids of all documents before this one.

    Filters on doc_id reach the files. The starts come from two columns of counts, not from the ids.
    """
    files = spark.read.schema(STORED).orc(path).withColumn("file", F.col("_metadata.file_name"))
    sizes = files.groupBy("file").agg(F.max(F.col("file_start") + F.col("n_tokens")).alias("size"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    starts = sizes.select("file", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    return files.join(F.broadcast(starts), "file").select(
        "doc_id", (F.col("before") + F.col("file_start")).alias("start"), "n_tokens", "ids"
    )


class PieceEncoder:
    """Encodes texts piece by piece, each distinct piece once.

    Pieces are cut where the byte-level split pattern always splits: before white space that
    follows a letter or an ASCII sign, and between a Latin letter and an ASCII sign or digit. So
    a text's ids are those of its pieces. Pieces are known by a 64-bit hash of their bytes.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.tokenizer.encode_special_tokens = True
        self.forget()

    def forget(self) -> None:
        self.hashes = np.empty(0, np.uint64)
        self.first = np.empty(0, np.int64)  # where a piece's ids start
        self.count = np.empty(0, np.int64)
        self.ids = np.empty(0, np.int32)

    def encode(self, texts: list[bytes], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The joined ids of all texts, each followed by the end id, and how many each text has."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        offsets = np.cumsum([0, *map(len, texts)])
        cut = piece_starts(data)
        cut[offsets[:-1][offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))[: len(starts)]
        hashes, example, piece = np.unique(span_hashes(data, starts, ends, byte_values()), return_index=True, return_inverse=True)
        self.learn(hashes, data, starts[example], ends[example])
        at = np.searchsorted(self.hashes, hashes)[piece]
        count = self.count[at]
        before = np.concatenate(([0], np.cumsum(count)))
        ids = self.ids[np.repeat(self.first[at] - before[:-1], count) + np.arange(before[-1])]
        text_ends = before[np.searchsorted(starts, offsets)]
        return np.insert(ids, text_ends[1:], np.int32(end_id)), np.diff(text_ends) + 1

    def learn(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Encode the pieces whose sorted hashes are not known yet."""
        if len(self.hashes) > KNOWN_PIECES:
            self.forget()
        new = np.flatnonzero(~np.isin(hashes, self.hashes, assume_unique=True))
        pieces = [str(data[a:b], "utf-8") for a, b in zip(starts[new].tolist(), ends[new].tolist(), strict=True)]
        found = self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        ids = [x.ids for x in found]
        count = np.array([len(x) for x in ids], np.int64)
        first = len(self.ids) + np.cumsum(count) - count
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(ids), np.int32, count.sum())])
        joined = np.concatenate([self.hashes, hashes[new]])
        order = np.argsort(joined, kind="stable")
        self.hashes = joined[order]
        self.first = np.concatenate([self.first, first])[order]
        self.count = np.concatenate([self.count, count])[order]


def piece_starts(data: np.ndarray) -> np.ndarray:
    """Where pieces start in UTF-8 text, apart from its first byte."""
    cut = np.zeros(len(data), bool)
    kind = KIND_OF_BYTE[data]
    before, after = kind[:-1], kind[1:]
    # two-byte characters from U+00C0 on are no white space, and Latin letters up to U+023F but for two signs
    lead = np.concatenate(([0], data[:-2])) if len(data) > 1 else data[:0]
    last = data[:-1]
    two_bytes = (before == OTHER) & (lead >= 0xC3) & (lead < 0xE0)
    latin = two_bytes & (lead <= 0xC8) & ~((lead == 0xC3) & ((last == 0x97) | (last == 0xB7)))
    cut[1:] = (after == SPACE) & ((before == LETTER) | (before == SIGN) | two_bytes)
    cut[1:] |= (after == SIGN) & ((before == LETTER) | latin)
    return cut


OTHER, SPACE, LETTER, SIGN = range(4)
KIND_OF_BYTE = np.zeros(256, np.uint8)
KIND_OF_BYTE[33:127] = SIGN
KIND_OF_BYTE[[9, 10, 11, 12, 13, 32]] = SPACE
KIND_OF_BYTE[[*range(65, 91), *range(97, 123)]] = LETTER


@lru_cache(maxsize=2)
def load(name: str) -> PieceEncoder:
    """A worker's encoder for a vocabulary that Spark has sent to all executors."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return PieceEncoder(Tokenizer.from_file(SparkFiles.get(name)))
