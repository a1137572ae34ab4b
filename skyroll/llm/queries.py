"""Corpus operators applied to whole tables: (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

import os
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from skyroll.llm.byte_bpe import decode_tokens, encode_texts
from skyroll.llm.centroids import centroid_clusters
from skyroll.llm.decontamination import contaminated_spans
from skyroll.llm.jaccard_join import near_duplicates
from skyroll.llm.language_model import language_scores
from skyroll.llm.page_text import page_texts
from skyroll.llm.quality import quality_rules
from skyroll.llm.substring_dedup import repeated_passages
from skyroll.llm.suffix_dedup import repeated_substrings
from skyroll.llm.token_files import read_token_files, write_token_files
from skyroll.llm.warc import mark_revisits, read_archives, write_archives
from skyroll.session import run_dir
from skyroll.sources.tables import load_table

#: Labelled documents that the quality rules learn from, at most; their ids are broadcast.
TRUSTED_DOCUMENTS = 20_000


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages written to web archives and read back, equal ones stored once."""
    marked = mark_revisits(load_table(spark, tables_dir, "pages"), least_bytes=1000)
    archives = write_archives(marked, run_dir(spark, "archives")).checkpoint()
    return read_archives(archives, with_payload=False).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"), "verified",
    )


def extracted_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each web page."""
    return page_texts(load_table(spark, tables_dir, "pages")).select("page_id", "url", "text", "n_chars")


def held_out_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents under a model of six sevenths of them, by a hash of the id."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text", held_out.alias("held_out"))
    return language_scores(docs, docs.where(~F.col("held_out"))).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def trusted_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts of up to TRUSTED_DOCUMENTS documents that are labelled good and not toxic, by a hash."""
    good = load_table(spark, tables_dir, "labels").where("quality = 1 and toxic = 0").select("doc_id").distinct()
    some = good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_DOCUMENTS)
    return load_table(spark, tables_dir, "documents").join(F.broadcast(some), "doc_id").select("text")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of each document, and whether the quality rules keep it."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    return quality_rules(docs, trusted_texts(spark, tables_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def ranks_path() -> str:
    """The 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's token ids and of what they decode to."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = encode_texts(docs, ranks_path()).select("doc_id", "n_tokens", "token_ids")
    return decode_tokens(encoded, ranks_path()).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def suffix_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the 50-byte strings that an earlier document already has."""
    found = repeated_substrings(load_table(spark, tables_dir, "documents"), width=50, with_text=False)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def jaccard_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicates of each document: 4-word shingles, similarity 0.85."""
    return near_duplicates(load_table(spark, tables_dir, "documents"), words=4, percent=85)


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the words and items of 10-word benchmark windows that occur in it."""
    found = contaminated_spans(
        load_table(spark, tables_dir, "documents").select("doc_id", "text"),
        load_table(spark, tables_dir, "benchmark"),
        width=10,
    )
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def substring_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the 50-word passages that an earlier document already has."""
    found = repeated_passages(load_table(spark, tables_dir, "documents"), width=50, with_text=False)
    return found.select("doc_id", "n_words", "n_removed", "kept_sha256")


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of each 64-component vector after five rounds with 40 centroids."""
    found = centroid_clusters(load_table(spark, tables_dir, "embeddings"), clusters=40, rounds=5, length=64, seed=2)
    return found.withColumnRenamed("id", "vec_id").drop("centroid")


@F.arrow_udf(LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """The unsigned crc32 of each list of ids as little-endian 32-bit integers."""
    values = ids.flatten().to_numpy(zero_copy_only=False).astype("<i4", copy=False)
    ends = ids.value_lengths().to_numpy(zero_copy_only=False).cumsum()
    return pa.array([zlib.crc32(values[a:b]) for a, b in zip([0, *ends], ends, strict=False)], pa.int64())


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's place, length and checksum in the token files written for all documents."""
    folder = f"{run_dir(spark, 'tokens')}/ids"
    write_token_files(
        load_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2, path=folder
    )
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", ids_crc32("ids").alias("ids_crc32"))
