"""Text operators against plain versions over small rows made up for the tests."""

import base64
import collections
import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cytoframe.llm import blocks, byte_bpe, chat, decontamination, html_text, jaccard, maxent, quality, substrings, suffixes, warc

WORDS = r"[^\x20\x09-\x0D]+"
RANDOM = random.Random(5)
VOCABULARY = [f"w{i}" for i in range(400)]


def prose(n):
    return " ".join(RANDOM.choices(VOCABULARY, k=n))


PASSAGE = prose(30)


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, a shared passage, repeated lines, a null, empty texts, repeated ids, odd characters."""
    base = prose(80)
    near = base.split()
    near[40] = "changed"
    out = [(3, base), (1, " ".join(near)), (7, base.upper()), (4, f"{prose(60)} {PASSAGE} {prose(60)}"), (9, f"{PASSAGE}\n{prose(20)}"),
           (5, None), (6, ""), (8, " \t\n "), (10, "short text"), (11, "short text"), (12, "été 世界 \U0001f600 " * 40),
           (13, "\n".join([prose(9)] * 12)), (14, f"{base} {base}"), (15, "a" * 300), (16, " x y  z ")]
    return out + [(20 + i, prose(RANDOM.randint(1, 120))) for i in range(30)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "clash", 0) for i, t in rows], "doc_id long, text string, more string, n_words int").repartition(3)


def shingles(text):
    w = re.findall(WORDS, re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def covered(units, n, first, own):
    gone = [False] * len(units)
    for i in range(len(units) - n + 1):
        if first[units[i:i + n]] < own:
            gone[i:i + n] = [True] * n
    return gone


def earliest(texts, n):
    first = {}
    for i, units in texts.items():
        for j in range(len(units) - n + 1):
            first[units[j:j + n]] = min(first.get(units[j:j + n], i), i)
    return first


def test_documents_around_a_common_passage(spark):
    """Hundreds of short texts share a passage; some are similar, most are not."""
    words = prose(60).split()
    texts = {}
    for i in range(400):
        own = words[RANDOM.randint(0, 8):60 - RANDOM.randint(0, 8)]
        for _ in range(i % 3):
            own[RANDOM.randrange(len(own))] = "edit"
        texts[i] = " ".join([prose(RANDOM.choice([2, 6, 9, 14, 20])), *own])
    sets = {i: shingles(t) for i, t in texts.items()}
    least = {i: i for i in texts}
    for i in texts:
        for j in range(i):
            if least[i] != least[j] and 4 * len(sets[i] & sets[j]) >= 3 * len(sets[i] | sets[j]):
                old, new = max(least[i], least[j]), min(least[i], least[j])
                least = {k: new if v == old else v for k, v in least.items()}
    found = jaccard.group_similar(spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4))
    assert {r.doc_id: r.component_id for r in found.collect()} == least
    assert 20 < len(set(least.values())) < 380


def test_repeated_windows(docs, rows):
    texts = {i: tuple(re.findall(WORDS, t or "")) for i, t in rows}
    first = earliest(texts, 13)
    for row in substrings.remove_repeated_windows(docs).collect():
        own = texts[row.doc_id]
        left = [w for w, gone in zip(own, covered(own, 13, first, row.doc_id), strict=True) if not gone]
        assert (row.n_words, row.n_removed) == (len(own), len(own) - len(left))
        assert row.kept_sha256 == hashlib.sha256(" ".join(left).encode()).hexdigest()
        assert re.findall(WORDS, row.kept_text) == left
        assert row.n_removed or row.kept_text == (dict(rows)[row.doc_id] or "")


def test_repeated_bytes(docs, rows):
    texts = {i: (t or "").encode() for i, t in rows}
    first = earliest(texts, 50)
    for row in suffixes.remove_repeated_bytes(docs).collect():
        own = texts[row.doc_id]
        gone = covered(own, 50, first, row.doc_id)
        assert row.kept == bytes(b for b, g in zip(own, gone, strict=True) if not g)
        assert row.n_spans == sum(g and not before for before, g in zip([False, *gone], gone, strict=False))


def test_merge_runs_keeps_order_and_shared_lengths():
    runs = [sorted(bytes(RANDOM.choices(b"ab", k=8)) * 11 for _ in range(n)) for n in (5, 0, 9, 1)]
    own = [[0] + [next((k for k in range(0, 88, 8) if a[k:k + 8] != b[k:k + 8]), 88) for a, b in zip(r, r[1:], strict=False)] for r in runs]
    order, shared = suffixes.merge_runs(list(zip(runs, own, strict=True)))
    taken = collections.Counter()
    merged = []
    for run in order:
        merged.append(runs[run][taken[run]])
        taken[run] += 1
    assert merged == sorted(sum(runs, []))
    assert shared[1:] == [next((k for k in range(0, 88, 8) if a[k:k + 8] != b[k:k + 8]), 88) for a, b in zip(merged, merged[1:], strict=False)]


def test_similar_groups(spark, rows):
    # A large family of near copies and documents that only share a passage.
    base = prose(60).split()
    more = []
    for i in range(60):
        own = list(base)
        for _ in range(RANDOM.randint(0, 5)):
            own[RANDOM.randrange(60)] = RANDOM.choice(VOCABULARY)
        more += [(100 + i, " ".join(own)), (200 + i, f"{PASSAGE} {prose(RANDOM.choice((2, 6, 40)))}")]
    sets = {i: shingles(t) for i, t in rows + more}
    label = {i: i for i in sets}

    def find(i):
        while label[i] != i:
            i = label[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) > 0:
                a, b = find(i), find(j)
                label[max(a, b)] = min(a, b)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in
           jaccard.group_similar(spark.createDataFrame(rows + more, "doc_id long, text string").repartition(5)).collect()}
    assert got == {i: (len(s), find(i)) for i, s in sets.items()}


def test_links_grow_with_the_family(spark):
    """Near copies of one text are held together by a few links each, not by links between all of them."""
    for n in (400, 1600):
        base = prose(200).split()
        texts = []
        for i in range(n):
            own = list(base)
            for _ in range(RANDOM.randint(1, 4)):
                own[RANDOM.randrange(200)] = f"edit{RANDOM.randrange(10 ** 6)}"
            texts.append((i, " ".join(own)))
        links, labels = jaccard.group_links(blocks.write_blocks(spark.createDataFrame(texts, "doc_id long, text string").repartition(4), "family"))
        assert labels.agg(F.count("*"), F.count_distinct("label")).first() == (n, 1)
        assert links.count() < 3 * n


def test_benchmark_items(spark, docs, rows):
    items = {1: PASSAGE, 2: prose(25), 3: "short text", 4: None, 5: PASSAGE + " " + prose(4)}
    sets = {i: shingles(t) for i, t in items.items()}
    got = {(r.doc_id, r.item_id) for r in decontamination.find_items(docs, spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()}
    assert got == {(i, k) for i, t in rows for k, s in sets.items() if s and len(s & shingles(t)) >= 0.75 * len(s)}


def test_short_benchmark_items_inside_longer_texts(spark):
    texts = [(1, "We saw the Red\n fox run over the hill"), (2, "red fox"), (3, "the red old fox"), (4, "fox"), (5, None), (None, "a red fox")]
    items = [(1, "red fox"), (2, "FOX"), (3, "red fox run over"), (4, ""), (5, "fox run over the hill")]
    found = decontamination.find_items(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 1), (1, 2), (1, 3), (1, 5), (2, 1), (2, 2), (3, 2), (4, 2), (None, 1), (None, 2)}


def test_benchmark_items_are_searched_by_size(spark, docs):
    items = spark.createDataFrame([(1, PASSAGE), (2, prose(5)), (3, prose(300))], "item_id long, text string")
    plan = decontamination.find_items(docs, items)._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Join Inner, \(*band#\d+ = band#\d+\) AND \(hash#\d+L = hash#\d+L\)", plan)


def test_corpus_rows_without_own_ids(spark, tmp_path):
    """Rows with null or repeated ids leave the corpus for their own text only."""
    folder = f"{tmp_path}/rows"
    copy, other, clean = prose(80), prose(80), prose(80)
    texts = [(1, copy), (None, copy), (2, other), (2, copy), (3, f"{clean} {PASSAGE}"), (3, clean[::-1]), (None, f"{PASSAGE} {other[::-1]}")]
    spark.createDataFrame([(*t, k) for k, t in enumerate(texts)], "doc_id long, text string, row_key long").write.parquet(folder)
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(folder)
    assert {r.row_key for r in corpus_pipeline.one_of_each_group(spark, docs, str(tmp_path)).collect()} == {0, 2, 4, 5, 6}
    assert {r.row_key for r in corpus_pipeline.without_benchmark_items(spark, docs, str(tmp_path)).collect()} == {0, 1, 2, 3, 5}


def test_quality_measures(docs, rows):
    for row in quality.judge(docs).collect():
        text = dict(rows)[row.doc_id] or ""
        words = re.findall(WORDS, text)
        runs = collections.Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {j for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
        lines = [line for line in text.split("\n") if re.search(WORDS, line)]
        assert (row.n_words, row.word_chars, row.n_repeat_words, row.n_dup_lines) == (
            len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines)))
        assert row.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert not (row.base_failed and row.kept)


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a", "same"), (2, None, "same"), (3, "http://c", None), (4, "http://d", ""), (5, "http://e", "été\r\n\r\n"), (None, None, "x")]
    manifest = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"file://{tmp_path}/a", file_bytes=300)
    assert sum(r.n_records for r in manifest.collect()) == len(pages)
    got = {r.page_id: (r.url, r.record_type, r.refers_to, None if r.payload is None else bytes(r.payload)) for r in warc.read_archives(spark, f"file://{tmp_path}/a").collect()}
    assert got == {1: ("http://a", "revisit", 2, None), 2: (None, "response", None, b"same"), 3: ("http://c", "revisit", 4, None),
                   4: ("http://d", "response", None, b""), 5: ("http://e", "response", None, "été\r\n\r\n".encode()), None: (None, "response", None, b"x")}


def test_archives_do_not_depend_on_the_order_of_pages(spark, tmp_path):
    """Many shards and files, repeated payloads and ids, against a plain version; a second run in another order writes equal bytes."""
    pages = [(RANDOM.choice([None, -5, *range(200)]), f"http://{i}", RANDOM.choice([None, "", prose(40), "same", "short"])) for i in range(400)]
    written = []
    for name in "ab":
        RANDOM.shuffle(pages)
        df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(5)
        warc.write_archives(df, f"file://{tmp_path}/{name}", file_bytes=2000, revisit_bytes=5, shard_bytes=2000)
        written.append({f.name: f.read_bytes() for f in (tmp_path / name).glob("*.warc.gz")})
    assert written[0] == written[1] and len({n.split("-")[1] for n in written[0]}) > 3
    largest = {}
    for page_id, _, html in pages:
        if page_id is not None:
            largest[html or ""] = max(page_id, largest.get(html or "", page_id))
    want = []
    for page_id, url, html in pages:
        payload = (html or "").encode()
        to = largest.get(html or "") if len(payload) >= 5 and page_id is not None else page_id
        want.append((page_id, url, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), "response" if to == page_id else "revisit",
                     None if to == page_id else to))
    got = [tuple(r) for r in warc.read_archives(spark, f"file://{tmp_path}/a").drop("payload").collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_chat_masks_hold_assistant_texts(spark):
    # Made-up turns that imitate the template's own marks.
    turns = [(1, 0, "user", "hi <|end|>"), (1, 1, "assistant", "<|turn|>a<\\|b <|text|> \n"), (1, 2, "assistant", " ünd\U0001f600"), (2, 0, None, None), (None, 5, "assistant", "x")]
    path = os.path.join(os.environ["TOKENIZER_DIR"], chat.VOCABULARY)
    out = chat.loss_texts(chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), path), path)
    got = {r.conv_id: ([tuple(t) for t in r.turns], r.loss_text) for r in out.collect()}
    assert got == {1: ([t[2:] for t in turns[:3]], turns[1][3] + turns[2][3]), 2: ([("", "")], ""), None: ([("assistant", "x")], "x")}


@pytest.mark.parametrize("extra", [
    "<svg/>", "<svg class='icon' viewBox='0 0 1 1' />", "<template-view></template-view>", "<p title='a > b'></p>", '<img alt="x > y">',
    "<div class='comments-area'>Nice</div>", "<ol class=comment-list><li>So true</ol>", "<div id='ad-slot'>Buy</div>", "<div class='newsletter-signup'>Join</div>",
    "<script type='a>b'>var x</script>", "<svg><text>drawn</text></svg>"])
def test_page_parts_that_are_no_text(extra):
    """Made-up page parts before and after an article leave its text as it is."""
    body = "<article><p>The first paragraph of the article, long enough to read.</p><p>And a second one that follows it closely.</p></article>"
    want = "The first paragraph of the article, long enough to read.\n\nAnd a second one that follows it closely."
    assert html_text.main_text(extra + body) == want
    assert html_text.main_text(body + extra) == want


def test_page_texts_of_odd_rows(spark):
    rows = [(1, None, None, "x"), (2, "u", "<p>One &amp; two</p>", "y"), (2, "u", "<p>One &amp; two</p>", "y"), (None, None, "<p class='a'", None)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = [tuple(r) for r in html_text.extract(df).collect()]
    assert got[:3] == [(1, None, ""), (2, "u", "One & two"), (2, "u", "One & two")]
    assert html_text.extract(df.limit(0)).count() == 0


def test_page_text():
    page = ("<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a>Menu</a></nav><div class='ad'>Buy</div>"
            "<article><h1>Head &amp; line</h1><p>One\n two<br><p>Three<b>four</b></article><div class='comments'>Nice</div><footer>&copy;</footer>")
    assert html_text.main_text(page) == "Head & line\n\nOne two\n\nThreefour"
    assert html_text.main_text("<div>Plain</div><p>page") == "Plain\n\npage"
    assert html_text.main_text("") == html_text.main_text("<nav>only</nav>") == ""


STORY = [" ".join(["The river rose at night and people carried what they could to the mill."] * n) for n in (3, 2, 5, 1, 4)]
BODY = "<h1>Flood</h1>" + "".join(f"<p>{p}</p>" for p in STORY) + "<p>The end.</p>"
STORY_TEXT = "\n\n".join(["Flood", *STORY, "The end."])


def test_page_text_without_telling_names():
    """Menus, link lists and notices in plain div elements are told from the text by their length alone."""
    menu = "".join(f"<div>Section {i}</div>" for i in range(9))
    links = "".join(f"<div><a href='/{i}'>A longer link to another story {i}</a></div>" for i in range(9))
    page = f"<body>{menu}<div>We use cookies.</div><div>{BODY}</div><div>Imprint</div>{links}<div>All rights reserved.</div></body>"
    assert html_text.main_text(page) == STORY_TEXT
    assert html_text.main_text(f"<div>{BODY}</div><div><article>A teaser</article></div>") == STORY_TEXT


@pytest.mark.parametrize("page", [
    "<body><form><nav>Menu</nav><article>{}</article></form></body>", "<div>Motto</div><form><div>{}</div><div class=ad>Buy</div></form>",
    "<body class='single no-sidebar'><article class='post has-comments'>{}</article><div class='cookie-notice'>Cookies</div></body>",
    "<body class='menu'><main class='comments'>{}</main></body>", "<aside><article>{}</article></aside>"])
def test_page_text_inside_elements_named_like_side_elements(page):
    assert html_text.main_text(page.format(BODY)) == STORY_TEXT


def test_byte_bpe_round_trip(docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)
    whole = byte_bpe.encoding(byte_bpe.read_ranks(path))
    for row in byte_bpe.decode(byte_bpe.encode(docs, path, chunk=50, overlap=20), path).collect():
        text = dict(rows)[row.doc_id] or ""
        assert row.token_ids == whole.encode_ordinary(text) and bytes(row.decoded) == text.encode()


def test_corpus_tokens_decode_to_their_texts(spark, docs, rows):
    got = corpus_pipeline.encoded(spark, docs, "").collect()
    assert {r.doc_id: r.decoded_sha256 for r in got} == {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in rows}


def test_language_model_beats_unigrams_on_held_out_texts(spark):
    order = [f"v{i}" for i in range(40)]
    texts = [(i, " ".join(order[(i + j) % 40] for j in range(60)) + f" new{i}") for i in range(300)]
    got = maxent.score(spark.createDataFrame([*texts, (999, None)], "doc_id long, text string")).where("held_out").collect()
    assert got and all(r.n_known < r.n_tokens for r in got if r.n_tokens > 1)
    assert sum(r.score for r in got) > sum(r.base_score for r in got)


def test_language_model_leaves_no_finished_steps_on_disk(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(maxent, "run_folder", lambda spark, job: str(tmp_path / job))
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    assert maxent.score(spark.createDataFrame([(i, f"a b c{i % 7} d") for i in range(50)], "doc_id long, text string")).count() == 50
    assert sorted(os.listdir(tmp_path / "language-model")) == ["merged", "scores", "stream"]
    assert spark.conf.get(setting) == before


@pytest.mark.parametrize("values", [np.array([5, 3, 5, 0, 3], np.uint64), np.array([1 << 63, 7, 1 << 63], np.uint64), np.zeros(0, np.uint64)])
def test_ranked_equals_unique(values):
    for got, want in zip(maxent.ranked(values), np.unique(values, return_inverse=True), strict=True):
        assert got.tolist() == want.tolist()


@pytest.mark.parametrize("n", [1000, 100_000])
def test_language_model_keeps_contexts_apart(n):
    """Texts of distinct words have three contexts a word, and at any size hardly two share weights."""
    words = np.sort(np.random.default_rng(3).integers(1, 1 << 63, n, dtype=np.uint64))
    row = {"ends": np.array([n]).tobytes(), "classes": bytes(n), "facts": np.ones((4, 1)).tobytes(), "words": blocks.pack_sorted(words),
           "places": np.arange(n, dtype=np.uint32).view(np.uint8).reshape(-1, 4).T.tobytes()}
    slots, found, *_ = maxent.features(row, maxent.slot_bits(n))
    assert found.shape == (3, n) and len(slots) > 0.98 * 3 * n


def test_language_model_sends_weights_to_few_large_blocks(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(maxent, "run_folder", lambda spark, job: str(tmp_path / job))
    docs = spark.range(0, 60, 1, 1).selectExpr("id as doc_id", "repeat(concat('the same words in text ', id, ' '), 4000) as text")
    assert maxent.score(docs).count() == 60
    assert spark.read.parquet(str(tmp_path / "language-model" / "stream")).count() == 1  # 5.6 MB of text


def test_language_model_steps_follow_the_gradient():
    """One batch of tokens, against sums over a full table of weights."""
    rng = np.random.default_rng(4)
    found, target = rng.integers(0, 5, (3, 60)) + np.array([[0], [5], [10]]), rng.integers(0, 4, 60)
    found[1, 7], target[7] = 15, 2  # a context with one class
    seen = np.zeros((16, 32), bool)
    for name in found:
        seen[name, target] = True
    table, prior = np.where(seen[:, :4], rng.normal(size=(16, 4)), 0), np.array([0.4, 0.3, 0.2, 0.1])
    own = maxent.Contexts(maxent.sets_of(seen), table[seen[:, :4]], prior)
    chance = np.exp(table[found].sum(axis=0) + np.log(prior))
    chance /= chance.sum(axis=1, keepdims=True)
    assert np.allclose(own.probabilities(found), chance, atol=1e-5)
    used = own.descend(found, target)
    assert used.tolist() == np.bincount(found.ravel(), minlength=16).tolist()
    for name in found:
        for i, context in enumerate(name):
            table[context] += maxent.RATE / (used[context] + 4) * (np.eye(4)[target[i]] - chance[i]) * seen[context, :4]
    assert np.allclose(own.weights(), table[seen[:, :4]], atol=1e-5)


def test_language_model_averages_changes_by_use():
    def part(slots, classes, weights):
        return np.array(slots, np.uint64), np.array(classes, np.uint32), np.array(weights, np.float16)

    changes = [(*part([3, 9], [0b11, 0b100], [1, 2, 3]), np.array([1, 2])), (*part([3], [0b110], [4, 8]), np.array([3]))]
    slots, classes, weights = maxent.merged(changes, part([3, 4], [0b1, 0b1], [10, 20]))
    assert slots.tolist() == [3, 4, 9] and classes.tolist() == [0b111, 0b1, 0b100]
    assert weights.tolist() == [10 + 1 / 4, (2 + 3 * 4) / 4, 3 * 8 / 4, 20, 3]
    assert [x.tolist() for x in maxent.merged([], part([3, 4], [1, 1], [10, 20]))] == [[3, 4], [1, 1], [10, 20]]


@pytest.mark.parametrize("operator", [substrings.remove_repeated_windows, suffixes.remove_repeated_bytes, jaccard.group_similar, quality.judge, maxent.score])
def test_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], "doc_id long, text string")).count() == 0
