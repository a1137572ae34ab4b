"""Byte-level BPE encoding and decoding of whole texts.

Byte-level vocabularies spell bytes as printable characters. Encoding maps a text's bytes to
these characters, splits them by the vocabulary's pattern and merges pairs by rank, in the
tokenizers library over Arrow batches; decoding looks the tokens up and reverses the byte
table, so characters that are split over tokens come out whole.
"""

from __future__ import annotations

import os
from base64 import b64decode
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

#: How the 50k vocabulary splits a text before merging.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: What a worker remembers of encoded matches, in characters (each match counts 50 more).
KNOWN_CHARACTERS = 8_000_000

#: Text bytes that are encoded at a time; bounds what the library's results take.
BATCH_BYTES = 2 << 20


def byte_characters() -> list[str]:
    """The printable character that stands for each byte.

    Printable Latin-1 characters stand for themselves, the others for those from U+0100 on.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merges_of(ranks: dict[bytes, int]) -> list[tuple[bytes, bytes]]:
    """The pair that makes each longer token, by rank: what merging by lower ranks leaves."""
    merges = []
    for token, rank in sorted(ranks.items(), key=lambda x: x[1]):
        pieces = [token[i : i + 1] for i in range(len(token))]
        while len(pieces) > 2:
            made = [ranks.get(a + b, rank) for a, b in zip(pieces, pieces[1:], strict=False)]
            least = min(made)
            if least >= rank:
                break
            at = made.index(least)
            pieces[at : at + 2] = [pieces[at] + pieces[at + 1]]
        if len(pieces) == 2:
            merges.append((pieces[0], pieces[1]))
    return merges


class ByteBpe:
    """A rank file's encoder and decoder."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        spelled = byte_characters()
        spell = {token: "".join(spelled[b] for b in token) for token in ranks}
        model = models.BPE(
            vocab={spell[t]: rank for t, rank in ranks.items()},
            merges=[(spell[a], spell[b]) for a, b in merges_of(ranks)],
        )
        self.matches = Tokenizer(model)  # for texts that are split already
        self.matches.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.tokenizer = Tokenizer(model)
        self.tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.Split(Regex(pattern), behavior="isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ])
        self.pattern = regex.compile(pattern)
        self.known: dict[str, bytes] = {}
        self.known_size = 0
        byte_of = {c: b for b, c in enumerate(spelled)}
        vocab = self.tokenizer.get_vocab()
        self.tokens = [b""] * (max(vocab.values()) + 1)
        for text, rank in vocab.items():
            self.tokens[rank] = bytes(byte_of[c] for c in text)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers.

        Merging never crosses the pattern's matches, so each distinct match is encoded once.
        """
        matches = [self.pattern.findall(text) for text in texts]
        if self.known_size > KNOWN_CHARACTERS:
            self.known, self.known_size = {}, 0
        new = [match for match in set().union(*matches) if match not in self.known]
        self.known_size += sum(map(len, new)) + 50 * len(new)
        found = self.matches.encode(new, is_pretokenized=True, add_special_tokens=False)
        ids = np.array(found.ids, "<u4").tobytes()
        ends = np.cumsum(np.bincount(np.array(found.word_ids, np.int64), minlength=len(new))).tolist()
        self.known.update((match, ids[4 * a : 4 * b]) for match, a, b in zip(new, [0, *ends], ends, strict=False))
        return [b"".join(map(self.known.__getitem__, own)) for own in matches]

    def encode_with_offsets(self, texts: list[str]) -> list[tuple[bytes, list[tuple[int, int]]]]:
        """Ids, and the half-open character interval of the text that each token touches."""
        found = self.tokenizer.encode_batch(texts, add_special_tokens=False)
        return [(np.array(x.ids, "<u4").tobytes(), x.offsets) for x in found]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def load(name: str) -> ByteBpe:
    """A worker's encoder for a rank file that Spark has sent to all executors."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return ByteBpe(read_ranks(SparkFiles.get(name)))


def encode_texts(docs: DataFrame, ranks_path: str, offsets: bool = False) -> DataFrame:
    """Documents with the token ids of their whole texts.

    docs: text and any other columns, all kept. Added columns: `token_ids` (little-endian
    unsigned 32-bit integers) and `n_tokens`, and with `offsets` also `token_offsets`, the
    half-open character interval that each token touches (tokens that share a split character
    have overlapping intervals). Input columns with these names are replaced. No special
    tokens are used; their strings are ordinary text. A null or empty text has no tokens.
    """
    added = {"n_tokens": "long", "token_ids": "binary"}
    if offsets:
        added["token_offsets"] = "array<struct<start:int,stop:int>>"
    kept = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in added])
    docs.sparkSession.sparkContext.addFile(ranks_path)
    name = os.path.basename(ranks_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = load(name)
        for batch in batches:
            ids, places = [], []
            for texts in _bounded([x or "" for x in batch.column("text").to_pylist()]):
                if offsets:
                    for own, spans in coder.encode_with_offsets(texts):
                        ids.append(own)
                        places.append([{"start": a, "stop": b} for a, b in spans])
                else:
                    ids += coder.encode(texts)
            columns = [*batch.columns, pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())]
            if offsets:
                columns.append(pa.array(places, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))))
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, *added])

    return kept.mapInArrow(encode, _schema(kept, added))


def decode_tokens(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Documents with `decoded`, the bytes that their `token_ids` stand for.

    All other columns are kept. Null ids give null; ids outside the vocabulary raise an error.
    """
    kept = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() != "decoded"])
    docs.sparkSession.sparkContext.addFile(ranks_path)
    name = os.path.basename(ranks_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = load(name)
        for batch in batches:
            texts = [None if x is None else coder.decode(x) for x in batch.column("token_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], names=[*batch.schema.names, "decoded"])

    return kept.mapInArrow(decode, _schema(kept, {"decoded": "binary"}))


def _schema(docs: DataFrame, added: dict[str, str]) -> str:
    return ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema] + [f"{k} {v}" for k, v in added.items()])


def _bounded(texts: list[str]) -> Iterator[list[str]]:
    """Runs of texts of about BATCH_BYTES, or of one longer text."""
    some: list[str] = []
    size = 0
    for text in texts:
        if some and size + len(text) > BATCH_BYTES:
            yield some
            some, size = [], 0
        some.append(text)
        size += len(text)
    if some:
        yield some
