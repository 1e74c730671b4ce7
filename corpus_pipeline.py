"""From raw documents to training tokens: filter, deduplicate, decontaminate, encode.

Each stage takes (spark, docs, sf_dir) and returns what goes on.  run() writes
every stage's result to the shared folder and reads it for the next one.  The
first stage gives each row a key, as ids can be null or repeated.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytoframe.llm import byte_bpe, decontamination, jaccard, quality, substrings
from cytoframe.session import run_folder

# JSON keeps microseconds only if told to.
WHOLE_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, each with a row_key; it holds once the result is stored."""
    return quality.judge(docs).where("kept").select(*docs.columns, F.monotonically_increasing_id().alias("row_key"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group."""
    groups = jaccard.group_similar(docs, id_col="row_key").select("row_key", "component_id")
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")  # null ids come last
    first = groups.join(docs.select("row_key", "doc_id"), "row_key").groupBy("component_id").agg(F.min(rank)["row_key"].alias("row_key"))
    return docs.join(first, "row_key", "left_semi").select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that rows before them hold; those left without a word go."""
    others = [c for c in docs.columns if c not in ("text", "n_chars")]
    kept = substrings.remove_repeated_windows(docs, id_col="row_key", more=F.to_json(F.struct(*others), WHOLE_TIMES))
    kinds = docs.select(*others).schema
    return (kept.where("n_removed = 0 OR n_removed < n_words")
            .select(F.col("kept_text").alias("text"), F.from_json("more", kinds, WHOLE_TIMES).alias("o"))
            .select("text", "o.*", F.char_length("text").cast("long").alias("n_chars")).select(docs.columns))


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = decontamination.find_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_col="row_key")
    return docs.join(leaks.select("row_key").distinct(), "row_key", "left_anti").select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the digest of the bytes they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)
    return byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).select("doc_id", "token_ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeated_passages),
    ("benchmark decontamination", without_benchmark_items),
    ("token ids", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
