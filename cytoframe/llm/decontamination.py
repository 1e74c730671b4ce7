"""Find benchmark items inside documents, with built-in functions only.

An item is in a document if at least a share of its word shingles is.  Items
are partitioned by size, and an item of n shingles keeps its m smallest
hashes, where m is one more than the shingles it may miss: a document that
holds the item holds at least one of them.  Documents send each partition only
hashes up to the largest one kept there, so long texts send a part of their
shingles.  Exact containment then decides about each candidate.  Items shorter
than a shingle are looked up among the documents' runs of as many words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
CONTAINMENT = 0.75
SPACES = " \t\n\x0b\f\r"


def split_words(text: Column) -> Column:
    """Words of a text, ASCII case ignored."""
    bare = F.btrim(F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(SPACES))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, "[\\x20\\x09-\\x0D]+"))


def shingle_hashes(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """Hashes of all word shingles of a text; one for a shorter text, none without words."""
    runs = F.transform(F.array(split_words(text)), lambda w: F.when(F.size(w) == 0, F.array().cast("array<bigint>")).otherwise(F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(w) - size, F.lit(0))),
        lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(size))))))
    return F.element_at(runs, 1)


def find_items(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT, id_col: str = "doc_id",
               text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(id, item id, containment) of every item that a document holds to at least the given share.

    Null and empty texts hold nothing and are held by nothing.  Repeated rows
    of a document or item count once.  Items shorter than a shingle are held whole
    or not at all.
    """
    every = (items.select(F.col(item_col).alias("item"), F.array_distinct(shingle_hashes(F.col(item_text_col))).alias("own"),
                          F.least(F.size(split_words(F.col(item_text_col))), F.lit(SHINGLE_WORDS)).alias("words"))
             .where(F.size("own") > 0).distinct())
    item = every.where(F.col("words") == SHINGLE_WORDS).drop("words")
    short = every.where(F.col("words") < SHINGLE_WORDS).select("item", "words", F.element_at("own", 1).alias("hash"))
    kept = F.size("own") - F.ceil(F.size("own") * F.lit(containment)).cast("int") + 1
    index = item.select("item", F.floor(F.log2(F.size("own"))).cast("int").alias("band"),
                        F.explode(F.slice(F.sort_array("own"), F.lit(1), kept)).alias("hash"))
    # One bound for each power of two of item sizes, so at most 31 numbers.
    bounds = {row["band"]: row["top"] for row in index.groupBy("band").agg(F.max("hash").alias("top")).collect()}
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    top = max(bounds.values(), default=-(1 << 63))
    sent = rows.select("id", F.explode(F.filter(shingle_hashes(F.col("text")), lambda h: h <= F.lit(top))).alias("hash"))
    bands = F.array_compact(F.array(*(F.when(F.col("hash") <= F.lit(most), F.lit(band)) for band, most in bounds.items())).cast("array<int>"))
    candidates = sent.select("id", "hash", F.explode(bands).alias("band")).join(index, ["band", "hash"]).select("id", "item").distinct()
    found = (candidates.join(item, "item").join(rows.withColumnRenamed("id", "doc"), F.col("id").eqNullSafe(F.col("doc")))
             .select("id", "item", (F.size(F.array_intersect("own", shingle_hashes(F.col("text")))) / F.size("own")).alias("containment")))
    lengths = sorted(row["words"] for row in short.select("words").distinct().collect())
    if lengths:
        def runs_of(n: int) -> Column:
            return F.transform(F.array_distinct(shingle_hashes(F.col("text"), n)), lambda h: F.struct(F.lit(n).alias("words"), h.alias("hash")))

        runs = F.flatten(F.array(*map(runs_of, lengths)))
        found = found.unionByName(rows.select("id", F.inline(runs)).join(short, ["words", "hash"]).select("id", "item", F.lit(1.0).alias("containment")))
    return (found.where(F.col("containment") >= containment).groupBy("id", "item").agg(F.max("containment").alias("containment"))
            .select(F.col("id").alias(id_col), F.col("item").alias(item_col), "containment"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold benchmark items, one row for each pair."""
    return find_items(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
