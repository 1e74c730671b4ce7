"""The whole chain over documents made up for the test."""

import datetime
import hashlib
import random

import corpus_pipeline

RANDOM = random.Random(12)
VOWELS, CONSONANTS = "aeiou", "bdfgklmnprstvz"


def prose(n):
    """Invented words that pass for a text."""
    return " ".join("".join(RANDOM.choice(CONSONANTS) + RANDOM.choice(VOWELS) for _ in range(RANDOM.randint(1, 4))) for _ in range(n)) + "."


def test_chain_keeps_clean_documents_once(spark, tmp_path):
    """Null and repeated ids, a timestamp column, copies, a repeated passage and a benchmark item."""
    at = datetime.datetime(2026, 5, 4, 3, 2, 1, 123456)
    clean, passage, item = [prose(120) for _ in range(8)], prose(60), prose(20)
    texts = [(1, clean[0]), (1, clean[1]), (None, clean[2]), (None, clean[3]), (5, clean[4]), (6, clean[4]), (None, clean[4]),
             (8, clean[5] + " " + passage), (8, clean[6] + " " + passage), (9, clean[7] + " " + item + " " + prose(30)), (10, "too short"), (11, None), (12, "")]
    spark.createDataFrame([(i, t, "en", "web", len(t or ""), at) for i, t in texts], "doc_id long, text string, lang string, source string, n_chars long, seen timestamp"
                          ).coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    want = [(1, clean[0]), (1, clean[1]), (None, clean[2]), (None, clean[3]), (5, clean[4]), (8, clean[5] + " " + passage)]
    digests = {(r.doc_id, r.decoded_sha256) for r in got}
    assert {(i, hashlib.sha256(t.encode()).hexdigest()) for i, t in want} <= digests
    assert sorted(r.doc_id or 0 for r in got) == [0, 0, 1, 1, 5, 8, 8]  # the second 8 without the passage

    docs = corpus_pipeline.good_documents(spark, spark.read.parquet(f"{tmp_path}/documents.parquet"), str(tmp_path))
    docs.write.parquet(f"{tmp_path}/good")
    passages = corpus_pipeline.without_repeated_passages(spark, spark.read.parquet(f"{tmp_path}/good"), str(tmp_path))
    assert {r.seen for r in passages.collect()} == {at} and passages.columns == docs.columns
