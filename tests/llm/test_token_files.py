"""Token files against the tokenizers library, over made-up texts."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyroll.llm import token_files
from skyroll.llm.token_files import PieceEncoder, read_token_files, write_token_files
from skyroll.session import run_dir

PARTS = [*"ab'stZé×÷àɏə1²九一Жß  \t\n\r\x1c\x1f\x85\xa0 　.,!<|>«»“”’😀́", " ", " ", "'s", "'ll", "<|endoftext|>"]


@pytest.fixture(scope="module")
def vocabulary() -> str:
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer(vocabulary) -> Tokenizer:
    found = Tokenizer.from_file(vocabulary)
    found.encode_special_tokens = True
    return found


def some_texts(count: int) -> list[str]:
    rng = random.Random(count)
    return ["".join(rng.choices(PARTS, k=rng.randrange(30))) for _ in range(count)]


def test_pieces_give_the_ids_of_whole_texts(vocabulary, tokenizer, monkeypatch):
    monkeypatch.setattr(token_files, "KNOWN_PIECES", 2000)
    encoder = PieceEncoder(Tokenizer.from_file(vocabulary))
    for count in (0, 1, 900, 4000, 901):
        texts = some_texts(count)
        ids, lengths = encoder.encode([x.encode() for x in texts], 7)
        assert ids.tolist() == [i for x in tokenizer.encode_batch(texts, add_special_tokens=False) for i in [*x.ids, 7]]
        assert lengths.sum() == len(ids) and len(lengths) == count


def test_files_hold_all_documents_in_order(spark, vocabulary, tokenizer):
    texts = some_texts(300)
    rows = [(i * 3, text, "en") for i, text in enumerate(texts)]
    rows += [(None, "no id", None), (9000, None, None), (9001, "", None), (9002, "x", None), (9002, "x", None), (9002, "a " * 50_000, None)]
    folder = f"{run_dir(spark, 'tokens')}/ids"
    docs = spark.createDataFrame(random.Random(1).sample(rows, len(rows)), "doc_id long, text string, ids string")
    write_token_files(docs.repartition(5), vocabulary, 2, folder)
    found = read_token_files(spark, folder)

    start, want = 0, []
    for key, text in docs.orderBy("doc_id", F.xxhash64("text")).select("doc_id", "text").collect():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((key, start, len(ids), ids))
        start += len(ids)
    assert [tuple(r) for r in found.orderBy("start").collect()] == want

    one = found.where(F.col("doc_id") == 300)
    assert one.count() == 1
    assert "EqualTo(doc_id,300)" in one._jdf.queryExecution().toString()


def test_empty_table(spark, vocabulary):
    folder = f"{run_dir(spark, 'tokens')}/ids"
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), vocabulary, 2, folder)
    assert read_token_files(spark, folder).count() == 0
