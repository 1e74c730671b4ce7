"""Quality rules for documents, applied as a short-circuit cascade.

Measures of a text are computed once with built-in array functions.  The
rules are then ordered by how many rows each rejects for its cost, both
estimated on a sample, and a document meets only the rules up to its first
rejection.  The order changes the work and the rule named, never the verdict.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "[#*$%&|<>]"
SAMPLE_ROWS = 2000

# A document is rejected where a rule's condition holds.
RULES: dict[str, str] = {
    "symbols": "5 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > size(split(text, '\\n'))",
    "shouting": "2 * regexp_count(text, '\\\\p{Lu}') > word_chars",
    "exclamations": "5 * regexp_count(text, '!') > n_words",
    "long_words": "word_chars > 15 * n_words",
}


MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The input with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed.

    A null text has no words.  Columns of these names in the input are replaced.
    The measures come out of inline(), which the optimizer does not merge with
    later filters, so each is computed once for each row.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    bare = F.btrim(text, F.lit(SPACES))
    words = F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, "[\\x20\\x09-\\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    measures = F.transform(F.array(words), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        _once(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(w).cast("long").alias("n_repeat_words")))
    return (docs.drop(*MEASURES, "base_failed").select("*", F.inline(measures))
            .withColumn("base_failed", F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")))


def _once(value: Column, use) -> Column:
    """`use` of a value that is computed once, however often `use` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _repeated_words(words: Column) -> Column:
    """Words covered by a run of three words that the text holds at least twice.

    Runs are sorted by their hash; the places of equal neighbours, sorted
    again, each add the words up to the next place, three at most.
    """
    runs = F.when(F.size(words) < 4, F.array().cast("array<struct<h:bigint,i:int>>")).otherwise(F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i"))))
    twice = _once(F.sort_array(runs), lambda s: F.transform(
        F.filter(s, lambda x, i: (x["h"] == F.get(s, i - 1)["h"]) | (x["h"] == F.get(s, i + 1)["h"])), lambda x: x["i"]))
    return _once(F.sort_array(twice), lambda p: F.aggregate(
        F.transform(p, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - x, F.lit(3)))), F.lit(0), lambda a, b: a + b))


def order_rules(docs: DataFrame, rules: dict[str, str], text_col: str = "text", sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Rule names by rejected rows per second, highest first, estimated on at most `sample_rows` rows."""
    sample = measure(docs.limit(sample_rows), text_col).persist()
    sample.where("NOT base_failed").count()
    rate = {}
    for name, condition in rules.items():
        start = time.perf_counter()
        rejected = sample.where(f"NOT base_failed AND {condition}").count()
        rate[name] = rejected / (time.perf_counter() - start)
    sample.unpersist()
    return sorted(rules, key=lambda name: (-rate[name], name))


def judge(docs: DataFrame, rules: dict[str, str] = RULES, text_col: str = "text", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The input with its measures, `kept`, and `rejected_by`: the rule that rejected a document, or null.

    Base limits come first ("base").  An empty input gives an empty result.
    """
    measured = measure(docs, text_col)
    rules = {name: f"coalesce({condition}, false)" for name, condition in rules.items()}
    verdict = F.when(F.col("base_failed"), "base")
    for name in order_rules(docs, rules, text_col, sample_rows):
        verdict = verdict.when(F.expr(rules[name]), name)
    return measured.withColumn("rejected_by", verdict).withColumn("kept", F.col("rejected_by").isNull())


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return judge(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                              "base_failed", "kept", "rejected_by")
