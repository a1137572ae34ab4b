"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps, with the
columns of `documents`; the last returns token ids. Between stages the documents are written
as Parquet and read again, so a stage never repeats the work before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyroll.llm.byte_bpe import encode_texts
from skyroll.llm.decontamination import contaminated_spans
from skyroll.llm.jaccard_join import near_duplicates
from skyroll.llm.quality import quality_rules
from skyroll.llm.queries import ranks_path, trusted_texts
from skyroll.llm.suffix_dedup import repeated_substrings
from skyroll.session import run_dir
from skyroll.sources.tables import load_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality_rules(docs.select(*COLUMNS), trusted_texts(spark, tables_dir)).where("kept").select(*COLUMNS)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group that shares four fifths of its 5-word shingles."""
    others = near_duplicates(docs, words=5, percent=80).where("doc_id <> component_id").select("doc_id")
    return docs.select(*COLUMNS).join(others, "doc_id", "left_anti")


def without_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the 50-byte strings that an earlier one has; those left empty go.

    Where a removed string cuts a character, the rest of the character goes too.
    """
    kept = repeated_substrings(docs, width=50, carry=["lang", "source"])
    return _documents(kept.withColumn("text", F.col("kept")).where("text <> ''"))


def uncontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without benchmark passages; those that consist of little else go."""
    clean = contaminated_spans(docs.select(*COLUMNS), load_table(spark, tables_dir, "benchmark"), width=10, most_coverage=0.8)
    return _documents(clean.withColumn("text", F.col("clean_text")).where("text is not null"))


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document's token ids, as little-endian unsigned 32-bit integers."""
    return encode_texts(docs.select("doc_id", "lang", "source", "text"), ranks_path()).drop("text")


def _documents(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", distinct_documents),
    ("repeated strings", without_repeats),
    ("benchmark passages", uncontaminated),
    ("token ids", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table `documents`; each stage's result is a table in the shared folder."""
    folder = run_dir(spark, "corpus")
    docs = load_table(spark, tables_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}.parquet"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
