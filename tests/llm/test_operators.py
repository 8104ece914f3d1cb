"""The corpus operators against brute force, round trips and held-out labels.

All texts are made up for the tests, personal data and insults included.
"""

import collections
import hashlib
import os
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from pulseboard.llm import byte_bpe, language, main_text, near_duplicates, packing, passages, personal_data, quality, sketches, toxicity

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
CARD = "4111 1111 1111 1111"
ODD = [None, "", " \n\t ", "a", "ÉÉ ß 漢字 🙂 ́x", "x" * 30_000, "one two three four five. " * 3000, "1.2.3.4.5 a@b.c_x@d.e +1 (017) 555-7713 " + CARD]


def prose(seed: int, n: int = 120) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Odd texts, prose, an exact copy, and near copies that only the original links."""
    base = prose(1)
    near = []
    for i in range(12):
        copy = list(base)
        for at in (7 * i % 110, (7 * i + 55) % 110):
            copy[at] = f"edit{i}"
        near.append(" ".join(copy))
    return [*ODD, *(" ".join(prose(i)) for i in range(20, 40)), " ".join(base), " ".join(base).upper(), *near, *ODD]


@pytest.fixture(scope="module")
def documents(spark, texts):
    """With a column named like those that the operators make."""
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, kept string").repartition(3).cache()


def shingle_set(text: str | None) -> set:
    words = WORDS.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def linked_groups(sets: list[set]) -> list[int]:
    """The smallest place that each set reaches over links, from all pairs."""
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    return group


def test_near_duplicate_groups_are_exact(documents, texts):
    sets = [shingle_set(t) for t in texts]
    group = linked_groups(sets)
    rows = {r["doc_id"]: r for r in near_duplicates.with_groups(documents).collect()}
    assert [rows[i]["component_id"] for i in range(len(texts))] == group
    assert [rows[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    left = near_duplicates.without_near_duplicates(documents)
    assert left.columns == documents.columns
    assert sorted(r["doc_id"] for r in left.collect()) == [i for i, g in enumerate(group) if i == g]


def test_groups_of_a_cluster_in_many_blocks(spark, monkeypatch):
    """Copies from near to far of one text, some linked only through others, with blocks far smaller than the cluster."""
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 6)
    monkeypatch.setattr(near_duplicates, "HUBS", 2)
    base, made = prose(11, 150), []
    for i in range(150):
        rng, copy = random.Random(i), list(base)
        for at in rng.sample(range(150), i % 9):
            copy[at] = f"edit{i}"
        made.append(" ".join(copy))
    group = linked_groups([shingle_set(t) for t in made])
    assert 3 < len(set(group)) < 100
    rows = spark.createDataFrame([*enumerate(made)], "doc_id int, text string").repartition(3)
    assert {r["doc_id"]: r["component_id"] for r in near_duplicates.with_groups(rows).collect()} == dict(enumerate(group))


def test_texts_sent_grow_with_the_cluster(spark):
    """All of a cluster that its hubs join up is sent about once, and never again."""
    for n in (5_000, 50_000):
        members = spark.range(n).selectExpr("id AS row_id", "id AS set_id", "0L AS cluster", "100L AS n")
        assert n <= near_duplicates.block_units(members).count() <= 1.2 * n
    groups, sketched = spark.range(1, n).selectExpr("id AS node", "0L AS component"), spark.range(n).selectExpr("id AS row_id", "array(id % 3, 7L) AS bands")
    assert near_duplicates.remaining_units(members, sketched, groups).isEmpty()
    # Ten sets that nothing has linked yet meet all others once.
    assert n <= near_duplicates.remaining_units(members, sketched, groups.where("node >= 10")).count() <= 1.2 * n


def test_rows_that_share_an_id_are_told_apart(spark):
    one, other = " ".join(prose(1)), " ".join(prose(2))
    rows = [(0, one, "a"), (1, one, "b"), (1, other, "c"), (1, other, "d"), (None, one, "e"), (None, " ".join(prose(3)), "f"), (None, None, "g"), (None, None, "h"), (1, "", "i")]
    left = near_duplicates.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, row_id string"))
    stay = sorted(r["row_id"] for r in left.collect())
    assert stay in (["a", "c", "f", "g", "h", "i"], ["a", "d", "f", "g", "h", "i"])


def test_shared_counts():
    rng = np.random.default_rng(0)
    sets = [np.unique(rng.integers(0, 300, n)).astype(np.uint64) for n in (0, 5, 200, 250, *[280] * 20)]
    found = near_duplicates.shared_counts(np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets]), len(sets))
    for a, b in [(0, 1), (1, 2), (2, 3), (4, 23)]:
        assert found[a, b] == found[b, a] == len(np.intersect1d(sets[a], sets[b]))


@pytest.mark.parametrize("capacity", [7, 30])
def test_plan_places_every_piece_once(capacity):
    rng = random.Random(capacity)
    for _ in range(200):
        counts = collections.Counter(rng.randint(1, capacity) for _ in range(rng.randint(0, 60)))
        ranks, sequences = collections.Counter(), collections.defaultdict(list)
        for run in packing.planned(counts, capacity):
            for i in range(run.count):
                ranks[run.length, run.first + i] += 1
                sequences[run.sequence + i // run.each].append((run.offset + i % run.each * run.length, run.length))
        assert ranks == collections.Counter((length, i) for length, n in counts.items() for i in range(n))
        for pieces in sequences.values():
            pieces.sort()
            assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
            assert sum(n for _, n in pieces) <= capacity


def test_packed_ids_are_the_tokenizers(documents, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    ids = collections.defaultdict(bytes)
    fill = collections.Counter()
    for r in sorted(packing.packed(documents, path, with_ids=True).collect(), key=lambda r: (r["doc_id"], r["piece"])):
        assert len(ids[r["doc_id"]]) == 4 * r["start"] and len(r["ids"]) == 4 * r["length"]
        ids[r["doc_id"]] += r["ids"]
        fill[r["sequence_id"]] += r["length"]
    assert max(fill.values()) <= packing.CAPACITY
    for i, text in enumerate(texts):
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        assert np.frombuffer(ids[i], "<u4").tolist() == expected


def test_byte_bpe_is_tiktokens_and_decodes_to_the_text(documents, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoding = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks={t: i for i, t in enumerate(byte_bpe.read_ranks(path))}, special_tokens={})
    for r in byte_bpe.encoded(documents, path, with_ids=True).collect():
        text = texts[r["doc_id"]] or ""
        assert r["ids"] == encoding.encode_ordinary(text)
        assert r["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_personal_data(spark):
    secret = "9b0b3c6a43eb78aa99cbd7049c572391524f37a8"
    text = f"é 🙂 a.b@c.de, 1.2.3.4 999.1.1.1, {CARD} and 4111111111111112; +1 (017) 555-7713. token = \"{secret}\""
    rows = spark.createDataFrame([(1, text), (2, None), (3, "1," * 9000), (4, "a.b@c " * 900)], "doc_id int, text string")
    more = [(i, f"order {10**15 + i} and token = \"{hashlib.sha1(bytes([i])).hexdigest()}\" here") for i in range(40)]
    found = personal_data.with_spans(rows, personal_data.trained(rows.union(spark.createDataFrame(more, rows.schema))))
    found = {r["doc_id"]: r for r in found.select("doc_id", "spans", personal_data.redacted(F.col("text"), F.col("spans")).alias("clean")).collect()}
    assert [(s["kind"], text[s["start"] : s["end"]]) for s in found[1]["spans"]] == [("email", "a.b@c.de"), ("ip", "1.2.3.4"), ("card", CARD), ("phone", "+1 (017) 555-7713"), ("id", secret)]
    assert found[1]["clean"] == 'é 🙂 <email>, <ip> 999.1.1.1, <card> and 4111111111111112; <phone>. token = "<id>"'
    assert found[2]["spans"] == found[3]["spans"] == found[4]["spans"] == [] and found[2]["clean"] is None


def test_grouped_and_short_secrets(spark):
    """All numbers and passwords are made up."""
    secrets = ["ssn: 123-45-{0}", "IBAN: DE89 3704 0044 0532 {0} 00", "password: x{0}!", "pwd = 'p$w&r-d{0}'"]
    plain = ["since 2019-10-{0}", "a 19-year-old of {0}", "see 12 {0} 3456 there", "in 1990-{0} and", "item {0}1234 is"]
    rows = [(i, (secrets + plain)[i % 9].format(1000 + i) + " and so on") for i in range(180)]
    rows += [(200, "x-" * 20_000), (201, "password: " + "a." * 20_000), (202, "12 " * 20_000)]
    found = personal_data.with_spans(spark.createDataFrame(rows, "doc_id int, text string"))
    for r in found.where("doc_id < 200").collect():
        expected = [re.search(r"[:=] '?(.*?)'? and so on", r["text"])[1]] if r["doc_id"] % 9 < 4 else []
        assert [r["text"][s["start"] : s["end"]] for s in r["spans"]] == expected
    assert found.where("doc_id >= 200 and size(spans) = 0").count() == 3


def test_quality_measures(documents, texts):
    rows = {r["doc_id"]: r for r in quality.with_quality(documents).collect()}
    for i, text in enumerate(texts):
        words = WORDS.findall(text or "")
        windows = [tuple(words[j : j + 3]) for j in range(len(words) - 2)]
        seen = collections.Counter(windows)
        repeated = {j + k for j, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        assert (rows[i]["n_words"], rows[i]["word_chars"], rows[i]["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))
        assert rows[i]["kept"] is False


def test_languages(spark):
    rows = [(i, "the house and the sea" if i % 2 else "das Haus und die See", "en" if i % 2 else "de") for i in range(20)]
    learned = language.trained(spark.createDataFrame([*rows, (99, None, "fr"), (98, "x", None)], "doc_id int, text string, lang string"))
    asked = spark.createDataFrame([(1, "und die"), (2, "and the"), (3, None), (4, "12 !")], "doc_id int, text string")
    found = {r["doc_id"]: r for r in language.with_language(asked, learned).collect()}
    assert [found[i]["lang_pred"] for i in (1, 2, 3, 4)] == ["de", "en", "und", "und"]
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_fingerprints(spark):
    a, b = prose(1, 2000), prose(2, 2000)
    rows = spark.createDataFrame([(" ".join(a), " ".join(a[:1000] + b[:1000])), (None, ""), ("x y", "x y")], "a string, b string")
    rows = sketches.with_fingerprints(rows, fa="a", fb="b").select(sketches.resemblance(F.col("fa"), F.col("fb")).alias("r"), sketches.containment(F.col("fa"), F.col("fb")).alias("c"), sketches.distinct_shingles(F.col("fa")).alias("n"))
    half, empty, same = rows.collect()
    assert half["r"] == pytest.approx(1 / 3, abs=0.2) and half["c"] == pytest.approx(0.5, abs=0.25) and half["n"] == pytest.approx(1996, rel=0.4)
    assert tuple(empty) == (1.0, 1.0, 0.0) and tuple(same) == (1.0, 1.0, 1.0)


def test_toxicity_on_texts_not_learned_from(spark):
    text = lambda i: " ".join([*prose(i, 60), *(["scum", "moron", "idiot"][: 1 + i % 3] if i % 4 == 0 else [])])
    rows = spark.createDataFrame([*((i, text(i)) for i in range(400)), (999, None)], "doc_id int, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id int, toxic int")
    model = toxicity.trained(rows, labels)
    kept = {r["doc_id"]: r["kept"] for r in toxicity.with_toxicity(rows, model).collect()}
    right = [kept[i] == (i % 4 != 0) for i in range(300, 400)]
    assert sum(right) >= 95 and kept[999]
    nothing = toxicity.trained(rows, labels.limit(0))
    assert toxicity.without_toxic(rows, nothing).count() == 401


def test_repeated_passages(spark):
    passage = " ".join(w.capitalize() if i % 9 == 0 else w for i, w in enumerate(prose(5, 63))) + "."
    made = [(3, f"later words {passage} and more"), (1, f"é first {passage} The end"), (2, None), (4, "Short line.\nShort line."), (5, "")]
    rows = spark.createDataFrame([(*r, "x") for r in made], "doc_id int, text string, units string")
    found = {r["doc_id"]: r for r in passages.without_repeats(rows).collect()}
    assert found[3]["text"] == "later words and more" and [tuple(x) for x in found[3]["removed"]] == [(12, 12 + len(passage))]
    assert all(found[i]["text"] == t and found[i]["removed"] == [] for i, t in made if i != 3)
    assert all(r["units"] == "x" for r in found.values())


def test_repeats_are_found_to_the_word(spark):
    """Against a search of all windows, for repeats that begin and end inside sentences, within one text too."""
    rng, shared = random.Random(3), prose(6, 300)
    made = []
    for i in range(60):
        parts = [prose(100 + i, 70)]
        for _ in range(3):
            at, n = rng.randint(0, 230), rng.choice([20, 39, 40, 41, 51, 70])
            parts += [shared[at : at + n], prose(rng.randint(200, 10**6), rng.choice([0, 3, 45]))]
        made.append([w for part in parts for w in part])
    made += [["same"] * 100, made[0], made[1][5:90]]
    seen, left = set(), []
    for words in made:
        gone = set()
        for at in range(len(words) - passages.MIN_WORDS + 1):
            window = tuple(words[at : at + passages.MIN_WORDS])
            gone |= set(range(at, at + passages.MIN_WORDS)) if window in seen else set()
            seen.add(window)
        left.append([w for i, w in enumerate(words) if i not in gone])
    rows = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(made)], "doc_id int, text string").repartition(4)
    found = {r["doc_id"]: r["text"].split() for r in passages.without_repeats(rows).collect()}
    assert [found[i] for i in range(len(made))] == left


def test_words_that_never_stood_together_stay(spark):
    """In title case too, where each word could pass for a phrase of its own."""
    words = [w.capitalize() for w in dict.fromkeys(prose(7, 90))]
    rows = [(1, " ".join(words)), (2, " ".join(reversed(words)))]
    found = passages.without_repeats(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted((r["doc_id"], r["text"]) for r in found) == rows


def test_main_text(spark):
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><ul><li>menu {0}</ul></nav><div class="ad">buy</div>
        <article><header><h1>Title &amp; {0}</h1></header><p><b>First<br>line <p>Second&nbsp;{0}</p><section class="comments">no</section></article><footer>f</footer>"""
    rows = [(i, f"http://a.example.com/{i}", page.format(i)) for i in range(5)] + [(9, None, None), (8, "x", "plain <p>text</p> <p cla")]
    found = {r["page_id"]: r["text"] for r in main_text.with_main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert found == {i: f"Title & {i}\n\nFirst line\n\nSecond {i}" for i in range(5)} | {9: "", 8: "plain\n\ntext"}


@pytest.mark.parametrize(
    "page",
    [
        '<body class="no-sidebar header-fixed"><div>{}</div>',
        '<html class="menu"><body id="comments"><article class="post has-share"><p>{}</article>',
        '<body><div class="has-sidebar"><div class="site-footer">f</div><div id="main-nav">n</div><div class="x comments">c</div><div>{}</div></div>',
    ],
)
def test_layout_names_of_wrappers_leave_the_text(page):
    assert [text for _, furniture, text in main_text.blocks(page.format("The text"))[1] if not furniture] == ["The text"]


def test_pages_unlike_their_hosts_template(spark):
    """Pages without an article on a host of articles, and hosts whose pages are all copies of one."""
    rows = [(i, "http://a.example/", f"<body><article>text {i}</article>") for i in range(4)] + [(4, "http://a.example/", "<body><div>other</div>")]
    rows += [(i, f"http://b.example/{i}", f"<body><nav>{i}</nav><div>copy</div>") for i in range(5, 8)]
    rows += [(i, f"http://c.example/{i}", f"<body><div>slogan</div><section>text {i}</section>") for i in range(8, 11)]
    found = {r["page_id"]: r["text"] for r in main_text.with_main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert found == {i: "other" if i == 4 else "copy" if 5 <= i < 8 else f"text {i}" for i in range(11)}


def test_pipeline_stages_keep_the_columns(spark, documents):
    """Also on an empty table, and with columns named like those that the stages make."""
    named = documents.selectExpr("*", "doc_id + 7 AS spans", "'b' AS base_spans", "doc_id AS removed", "1 AS others", "2 AS row_id")
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        left = stage(spark, named, "").select("doc_id", "spans", "base_spans", "removed", "others", "row_id").collect()
        assert left and all(tuple(r)[1:] == (r["doc_id"] + 7, "b", r["doc_id"], 1, 2) for r in left)
    for docs in (documents.limit(0), documents):
        for _, stage in corpus_pipeline.STAGES[1:-1]:
            left = stage(spark, docs, "")
            assert left.columns == docs.columns
            assert left.count() <= docs.count()
    assert corpus_pipeline.pack(spark, documents.limit(0), "").count() == 0


@pytest.mark.parametrize(
    "page",
    [
        # Made-up pages with an advert, buttons and the like in the article.
        '<body><article><h1>Title</h1><button>Share this</button><p class="advert">buy<p>One <span class="ad">buy</span>two, and so on</p><menu><li>m</menu></article>',
        '<body><article><h1>Title</h1><div class="ad-slot-2">buy</div><p>One two, and so on</p><div class="cookie-law-info">c</div><section id="user-comments">no</section></article>',
        '<body><article class="card"><p>Read on</p></article><div id="content"><h1>Title</h1><p>One two, and so on</p><ul><li><a href="/">Other page</a></ul></div>',
        '<body><article class="comment">First!</article><article><h1>Title</h1><ul><li class="ad"><p>buy</p><li>One two, and so on</ul></article>',
    ],
)
def test_furniture_in_and_around_the_main_text(page):
    assert main_text.main_blocks(page, None, set()) == ["Title", "One two, and so on"]


def test_main_text_does_not_hang_on_the_article_element(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    plain = pages.withColumn("html", F.regexp_replace("html", "(</?)article", "$1div"))
    texts = [{r["page_id"]: r["text"] for r in main_text.with_main_text(x).collect()} for x in (pages, plain)]
    assert texts[0] == texts[1] and all(texts[0].values())
