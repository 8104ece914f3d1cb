"""Shingle joins, phrases and importance resampling against plain Python.

All texts are made up for the tests.
"""

import collections
import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulseboard.llm import collocations, jaccard_join, resampling

LOWER = {i: i + 32 for i in range(65, 91)}
ODD = [None, "", " \n\t ", "a", "A B", "ÉÉ ß 漢字 🙂 ́x", "y" * 3000, "One two, THREE four. " * 400]


def prose(seed: int, n: int = 120) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6))) for _ in range(n)]


def edited(words: list[str], seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return [f"e{seed}x{i}" if i in set(rng.sample(range(len(words)), n)) else w for i, w in enumerate(words)]


def test_classes_equal_those_of_all_pairs(spark):
    """Copies from far to near, of which many link only through others; passages shared by texts that don't link."""
    base, passage = prose(1, 150), prose(2, 60)
    texts = [*ODD, *ODD, *(" ".join(edited(base, i, i % 5)) for i in range(60)), *(" ".join(prose(i, 90) + passage) for i in range(100, 130))]
    texts += [" ".join(passage * 2), " ".join(passage + edited(passage, 7, 1)), " ".join(base).upper()]
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.append({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    rows = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, set_id int").repartition(3)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.with_classes(rows).collect()}
    assert found == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))}
    assert jaccard_join.with_classes(rows.limit(0)).count() == 0


def test_longer_prefixes_where_shingles_are_common():
    assert jaccard_join.prefix_length(100, np.full(90, 2))[1] <= jaccard_join.prefix_length(100, np.full(90, 5000))[1]
    assert jaccard_join.prefix_length(1, np.array([2])) == (1, 1)


def test_joins_shuffle_little(spark, capsys):
    """Entries are sent once to find who shares them, and rows that a join doesn't need hardly at all."""
    entries = spark.createDataFrame([(1, 7), (2, 7), (2, 8), (3, 9), (3, 9)], "set_id bigint, shingle bigint")
    shared = jaccard_join.shared_entries(entries)
    shared.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    assert sorted(map(tuple, shared.collect())) == [(1, 7, 1, 2), (2, 7, 1, 2)]
    rows = spark.range(20_000).select("id", F.xxhash64("id").alias("row_id"))
    wanted = rows.where("id % 20 = 0")
    kept = {r["id"] for r in jaccard_join.among(rows, "row_id", wanted).collect()}
    assert kept >= set(range(0, 20_000, 20)) and len(kept) < 1_100


def phrase_table(texts: list[tuple], min_count: int) -> dict:
    found = collections.Counter()
    for lang, text in texts:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            found[lang or "und", ""] += len(words)
            for k in (1, 2, 3):
                found.update((lang or "und", " ".join(words[i : i + k])) for i in range(len(words) - k + 1))
    return {k: n for k, n in found.items() if n >= min_count}


@pytest.mark.parametrize("bits", [64, 5])
def test_phrases_are_counted_exactly(spark, bits):
    """Also with fingerprints so short that most phrases share one."""
    rng = random.Random(4)
    texts = [("en", t) for t in ODD] + [(rng.choice(["en", "de", None]), " ".join(rng.choice(["Aa", "b", "cé", "d,", "e\n", "f"]) for _ in range(60))) for _ in range(40)]
    rows = spark.createDataFrame([(i, *t) for i, t in enumerate([*texts, texts[-1]])], "doc_id int, lang string, text string").repartition(3)
    found = {(r["lang"], r["phrase"]): r["f"] for r in collocations.phrases(rows.union(rows.where("doc_id = 20")), bits=bits).collect()}
    assert found == phrase_table([*texts, texts[-1], texts[20]], 10)


def test_collocations_are_ranked_by_their_weakest_cut(spark):
    rng = random.Random(5)
    words = [*"abcdefgh", "new york", "new york city", "over the moon"]
    texts = [("en", " ".join(rng.choice(words) for _ in range(200))) for _ in range(20)]
    f = phrase_table(texts, 1)
    candidates = {p: n for (_, p), n in f.items() if " " in p and n >= 10}
    expected = []
    for phrase, a in candidates.items():
        w = phrase.split()
        if any(f" {phrase} " in f" {other} " and other != phrase and 2 * n >= a for other, n in candidates.items()):
            continue
        cuts = [(f["en", " ".join(w[:k])], f["en", " ".join(w[k:])]) for k in range(1, len(w))]
        score, _, l, r = min((10**6 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
        expected.append((-score, -a, phrase, l, r))
    expected = [("en", i + 1, p, -a, l, r, f["en", ""], -s) for i, (s, a, p, l, r) in enumerate(sorted(expected)[:50])]
    rows = spark.createDataFrame([(i, *t, 0) for i, t in enumerate(texts)], "doc_id int, lang string, text string, phrase int")
    assert sorted(map(tuple, collocations.collocations(rows, top=50).collect())) == expected
    assert collocations.collocations(rows.limit(0)).count() == 0


def features(text: str | None, max_words: int) -> list[int]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return [zlib.crc32(" ".join(words[i : i + k]).encode()) % 10_000 for k in range(1, max_words + 1) for i in range(len(words) - k + 1)]


@pytest.mark.parametrize("max_words", [1, 3])
def test_resampling(spark, max_words):
    """Runs of words across line feeds count too."""
    texts = [*ODD, *("\n".join(" ".join(prose(i % 40 + j, 7)) for j in range(i % 9)) for i in range(150))]
    target = ["\n".join(map(" ".join, (prose(3, 7), prose(4, 7)))), None]
    corpus, wanted = (collections.Counter(x for t in group for x in features(t, max_words)) for group in (texts, target))
    s, t = corpus.total() + 10_000, wanted.total() + 10_000
    scored = []
    for i, text in enumerate(texts):
        found = features(text, max_words)
        gains = [math.floor(1000 * math.log((wanted[x] + 1) * s / ((corpus[x] + 1) * t))) for x in found]
        weight = sum(gains) // len(gains) if gains else 0
        chance = (int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        scored.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log(chance)))))
    able = sorted((x for x in scored if len(features(texts[x[0]], 1)) >= 20), key=lambda x: (-x[3], x[0]))
    rank = {x[0]: i + 1 for i, x in enumerate(able[: len(able) // 10])}
    rows = spark.createDataFrame([(i, x, 0) for i, x in enumerate(texts)], "doc_id int, text string, rank int").repartition(4)
    target = spark.createDataFrame([(x,) for x in target], "text string")
    found = resampling.resampled(rows, target, max_words)
    assert sorted(map(tuple, found.collect())) == [(*x, rank.get(x[0])) for x in scored]
    assert resampling.resampled(rows.limit(0), target.where(F.lit(False)), max_words).count() == 0
