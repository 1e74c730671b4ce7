"""Near copies of vectors, texts for infilling and resampling against plain versions, over small rows made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from cytoframe.llm import infilling, pivots, resampling

RANDOM = random.Random(8)
NOISE = np.random.default_rng(8)
# Odd texts: null, empty, white space only, line ends, marks, characters of one to four bytes, a very long one.
TEXTS = [None, "", "  ", " \n\n a", "a", "one two\nthree \n", "holds <S> a mark", "é 世界 \U0001f600b  c\t", "x y " * 60_000, "Same text", "Same text"]
TEXTS += [" ".join(RANDOM.choices(["Red", "fox", "a1", "été", "\n", "runs-off"], k=RANDOM.randint(1, 90))) for _ in range(60)]
DOCS = list(enumerate(TEXTS)) + [(None, "no id at all"), (5, "the id of another row")]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", 0, 1.5) for i, t in DOCS]
    return spark.createDataFrame(rows, "doc_id long, text string, form string, n int, `odd.name` double").repartition(3)


def linked(rows, similarity=0.98):
    """Pairs of rows (id, label, vector) to link, by comparing all."""
    out = set()
    usable = [(k, label, np.array(v, float) / np.abs(v).max()) for k, (_, label, v) in enumerate(rows)
              if label is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    for i, (a, label, x) in enumerate(usable):
        for b, other, y in usable[:i]:
            if label == other and len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= similarity:
                out.add((b, a))
    return out


def vector_rows():
    rows = []
    for family in range(12):
        centre = NOISE.normal(size=24)
        rows += [(len(rows) + k, f"l{family % 3}", (centre + NOISE.normal(size=24) * 0.1).tolist()) for k in range((40, 9, 1)[family % 3])]
    rows += [(900 + k, "l0", rows[3][2]) for k in range(30)]  # copies
    rows += [(950, None, rows[3][2]), (951, "l0", None), (952, "l0", []), (953, "l0", [0.0] * 24), (954, "l0", [math.nan] * 24), (955, "l0", [math.inf, 1.0]),
             (956, "l0", [1.0, None]), (957, "l0", [1.0, 2.0]), (958, "l0", [2.0, 4.0]), (None, "l0", [3.0, 6.0]), (957, "l1", [1.0]), (959, "l1", [1e-200]),
             (-5, "l0", [v * 3 for v in rows[3][2]])]
    return rows


@pytest.mark.parametrize("tile", [pivots.TILE, 16])
def test_near_copies_of_vectors(spark, tile):
    rows = vector_rows()
    table = spark.createDataFrame([(*r, "clash", 1) for r in rows], "vec_id long, label string, embedding array<double>, kept string, number int").repartition(4)
    pairs = linked(rows)
    group = list(range(len(rows)))
    for a, b in pairs:
        group = [group[a] if g == group[b] else g for g in group]
    least = {g: min((i for (i, *_), own in zip(rows, group, strict=True) if own == g and i is not None), default=None) for g in set(group)}
    partners = Counter(k for pair in pairs for k in pair)
    expected = Counter((i, partners[k], least[group[k]], i == least[group[k]]) for k, (i, *_) in enumerate(rows))
    assert Counter(map(tuple, pivots.link_near_copies(table, tile=tile).collect())) == expected
    assert len(pairs) > 3000


def test_near_copies_with_few_pivots_are_mostly_found(spark):
    rows = [(i, 1, v) for i, v in enumerate(np.repeat(NOISE.normal(size=(150, 16)), 4, axis=0) + NOISE.normal(size=(600, 16)) * 0.08)]
    rows = [(i, label, v.tolist()) for i, label, v in rows]
    found = pivots.link_near_copies(spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>"), pivots=40).agg(F.sum("n_links")).first()[0]
    assert 0.95 * 2 * len(linked(rows)) <= found <= 2 * len(linked(rows))


def test_no_vectors(spark):
    assert pivots.link_near_copies(spark.createDataFrame([], "vec_id long, label int, embedding array<float>")).count() == 0


UNITS = {"word": r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", "line": r"[^\n]*\n|[^\n]+"}


@pytest.mark.parametrize("unit", ["word", "line"])
def test_infilling(docs, unit):
    expected = Counter()
    for i, text in DOCS:
        text = text or ""
        units = re.findall(UNITS[unit], text)
        code = hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()
        h = [int(code[k:k + 8], 16) for k in range(0, 32, 8)]
        a, b = sorted(x % (len(units) + 1) for x in h[:2])
        p, m, s = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 70:
            expected[i, "plain", len(units), None, None, text, text] += 1
        elif h[3] % 100 < 50:
            expected[i, "spm", len(units), len(p), len(m), f"<S>{s}<P>{p}<M>{m}", text] += 1
        else:
            expected[i, "psm", len(units), len(p), len(m), f"<P>{p}<S>{s}<M>{m}", text] += 1
    done = infilling.rearrange(docs, unit=unit, percent=70, suffix_first=50)
    assert done.columns == ["doc_id", "text", "n", "odd.name", "form", "n_units", "prefix_chars", "middle_chars", "infilling"]
    got = done.select("doc_id", "form", "n_units", "prefix_chars", "middle_chars", "infilling", infilling.restore(F.col("infilling"), F.col("form")))
    assert Counter(map(tuple, got.collect())) == expected
    assert len({key[1] for key in expected}) == 3


def test_wavelet_matrix_ranks():
    values = NOISE.integers(0, 8, 1000).astype(np.uint8)
    ranks = infilling.WaveletMatrix(values)
    places = np.arange(1001)
    for some in [(3,), (0, 5, 7)]:
        assert (ranks.rank(some, places) == [np.isin(values[:p], some).sum() for p in places]).all()


def features(text, buckets):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    return len(words), Counter(crc32(" ".join(words[i:i + n]).encode()) % buckets for n in (1, 2, 3) for i in range(len(words) - n + 1))


@pytest.mark.parametrize("target", [["red fox a1", None, "The fox runs"], []])
def test_documents_like_a_target(spark, docs, target):
    own, wanted = [(i, *features(t, 100)) for i, t in DOCS], sum((features(t, 100)[1] for t in target), Counter())
    corpus = sum((c for *_, c in own), Counter())
    all_own, all_wanted = corpus.total() + 100, wanted.total() + 100
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * all_own / ((corpus[b] + 1) * all_wanted))) for b in range(100)]
    rows = []
    for i, n, counts in own:
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] * k for b, k in counts.items())
        rows.append([i, counts.total(), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None, n])
    able = sorted((r for r in rows if r[5] >= 6), key=lambda r: (-r[3], r[0] is None, r[0]))
    for rank, row in enumerate(able[:len(able) * 30 // 100]):
        row[4] = rank + 1
    items = spark.createDataFrame([(t,) for t in target], "text string")
    got = resampling.draw_like_target(docs, items, percent=30, least_words=6, buckets=100)
    assert Counter(map(tuple, got.collect())) == Counter(tuple(r[:5]) for r in rows)


def test_texts_of_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert infilling.rearrange(none).count() == resampling.draw_like_target(none, none).count() == 0
