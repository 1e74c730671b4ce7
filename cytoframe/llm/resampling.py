"""Documents drawn by how much they resemble a target collection.

A document's features are its runs of one to three words, hashed into buckets.  The
gain of a bucket tells how much more common it is in the target than in the corpus.
A document's weight is the sum of the gains of its features.  Its bucket counts are
written in binary, one plane of bits for each power of two, and so are the gains:
the bits that a count plane and a gain plane share, times both powers, add up to the
exact weight.  Drawing the highest weights after adding random noise from a Gumbel
distribution is drawing without replacement in proportion to exp(weight).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cytoframe.operators.ranking import rank_within
from cytoframe.session import run_folder

BUCKETS = 10000
MILLI = 1000  # gains and noise are whole thousandths
AT_ONCE = 256  # documents whose planes are held together
WEIGHED = "struct<n_words:bigint,n_features:bigint,weight:bigint>"

# A-Z become a-z; ASCII characters other than letters and digits become spaces.
FOLDED = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def bucket_counts(text: bytes | None, buckets: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of words, and the buckets of a text's features with their counts."""
    words = (text or b"").translate(FOLDED).split()
    spaced = [b" " + w for w in words[1:]]
    ones = list(map(crc32, words))
    twos = list(map(crc32, spaced, ones))  # a checksum goes on where that of the words before ended
    threes = list(map(crc32, spaced[1:], twos))
    bucket = np.array(ones + twos + threes, np.int64) % buckets
    return len(words), *np.unique(bucket, return_counts=True)


def count_buckets(docs: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket: `buckets` numbers, whatever the size of the input."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                _, bucket, count = bucket_counts(text.as_py(), buckets)
                total[bucket] += count
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    texts = docs.select(F.col(text_col).cast("string").cast("binary"))
    out = np.zeros(buckets, np.int64)
    for bucket, n in texts.mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much more common each bucket is in the target, smoothed by one, rounded down."""
    of_corpus, of_target = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([math.floor(MILLI * math.log((t + 1) * of_corpus / ((s + 1) * of_target)))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def planes(row: np.ndarray, bucket: np.ndarray, value: np.ndarray, shape: tuple[int, int], bits: int) -> Iterator[np.ndarray]:
    """Bit 0, 1, ... of the values at the given places of a table that is zero elsewhere, packed into 64-bit words."""
    for i in range(bits):
        own = value >> i & 1 == 1
        plane = np.zeros((shape[0], -(-shape[1] // 64) * 64), bool)
        plane[row[own], bucket[own]] = True
        yield np.packbits(plane, axis=1).view(np.uint64)


def gain_planes(gains: np.ndarray) -> list[np.ndarray]:
    """Bit planes of the gains; the last one holds their signs and counts negative."""
    at = np.arange(len(gains))
    return list(planes(np.zeros_like(at), at, gains, (1, len(gains)), int(np.abs(gains).max(initial=1)).bit_length() + 1))


def weights(row: np.ndarray, bucket: np.ndarray, count: np.ndarray, shape: tuple[int, int], gains: list[np.ndarray]) -> np.ndarray:
    """The sum of count times gain for each row of a table of bucket counts."""
    out = np.zeros(shape[0], np.int64)
    for i, own in enumerate(planes(row, bucket, count, shape, int(count.max(initial=0)).bit_length())):
        for j, gain in enumerate(gains):
            shared = np.bitwise_count(own & gain).sum(axis=1, dtype=np.int64) << (i + j)
            out += -shared if j == len(gains) - 1 else shared
    return out


def _weigh(text: Column, gains: np.ndarray) -> Column:
    signed, names = gain_planes(gains), ["n_words", "n_features", "weight"]

    @F.arrow_udf(WEIGHED)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            done = [pa.array([], pa.struct([(name, pa.int64()) for name in names]))]
            for first in range(0, len(texts), AT_ONCE):
                n_words, buckets, counts = zip(*(bucket_counts(t.as_py(), len(gains)) for t in texts.slice(first, AT_ONCE)), strict=True)
                row = np.repeat(np.arange(len(buckets)), [len(b) for b in buckets])
                count = np.concatenate(counts)
                shape = len(buckets), len(gains)
                columns = n_words, [int(c.sum()) for c in counts], weights(row, np.concatenate(buckets), count, shape, signed)
                done.append(pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names))
            yield pa.concat_arrays(done)

    return run(text)


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42, id_col: str = "doc_id",
                     text_col: str = "text", target_text_col: str = "text", buckets: int = BUCKETS) -> DataFrame:
    """One row per document: id, n_features, weight, score and rank.

    Of the documents with at least `least_words` words, `percent` in a hundred are
    drawn, those with the highest scores; rank is 1, 2, ... among them and null for
    all others.  Equal scores go to the smaller id, null ids last.  A score is the
    weight plus noise from a hash of seed and id.  Null texts have no words, and an
    empty target or corpus is one without features.  Other columns are not returned.
    """
    spark = docs.sparkSession
    gains = bucket_gains(count_buckets(docs, text_col, buckets), count_buckets(target, target_text_col, buckets))
    code = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(code, 1, 8), 16, 10).cast("double") + 0.5) / 2.0 ** 32
    folder = run_folder(spark, "weighed-documents")
    (docs.select(F.col(id_col).alias("id"), _weigh(F.col(text_col).cast("string").cast("binary"), gains).alias("w")).select("id", "w.*")
     .withColumn("score", F.col("weight") + F.floor(-MILLI * F.log(-F.log(uniform)))).write.parquet(folder))
    weighed = spark.read.parquet(folder)
    able = weighed.where(F.col("n_words") >= least_words)
    drawn = able.count() * percent // 100
    order = able.withColumns({"falling": -F.col("score"), "no_id": F.col("id").isNull()})
    ranked = rank_within(order, [], ["falling", "no_id", "id"]).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return (ranked.select(weighed.columns + ["rank"]).unionByName(weighed.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long")))
            .select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank"))


def documents_like_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Five in a hundred documents, drawn for their likeness to the benchmark's items."""
    return draw_like_target(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
