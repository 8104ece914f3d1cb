"""Quality measures, fingerprints, languages and toxicity grades against plain Python and held-out labels, and the whole pipeline.

All texts are made up for the tests, insults included.
"""

import random
import re

from pyspark.sql import functions as F

import corpus_pipeline
from pulseboard.llm import jobs, sketches, toxicity


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6))) for _ in range(n)]


def test_quality_of_good_and_bad_texts(spark, scratch):
    good = "\n".join(f"the {w} is {v} and {x}" for w, v, x in zip(prose(1, 20), prose(2, 20), prose(8, 20), strict=True)) + " & more"
    texts = {
        1: good,
        2: "the sea and the sky",
        3: "the sea is near\n" * 30 + good[:60],
        4: " ".join(f"the {w} #$%&|<>*" for w in prose(3, 60)),
        5: f"{good}\n\n \n{good.splitlines()[0]}\n{good.splitlines()[0]} ",
        6: None,
    }
    spark.createDataFrame([*texts.items()], "doc_id int, text string").write.parquet(f"{scratch}/documents.parquet")
    found = {r["doc_id"]: r for r in jobs.judge_quality(spark, scratch).collect()}
    for i, text in texts.items():
        lines = [x for x in (text or "").split("\n") if re.search(r"[^ \t-\r]", x)]
        assert found[i]["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert found[i]["n_dup_lines"] == len(lines) - len(set(lines))
        assert found[i]["base_failed"] == (found[i]["n_words"] < 50 or 100 * found[i]["n_repeat_words"] > 50 * found[i]["n_words"])
    assert {i for i, r in found.items() if r["base_failed"]} == {2, 3, 6}
    assert {i for i, r in found.items() if r["kept"]} == {1, 5}


def test_fingerprints_of_parts_merge_into_that_of_the_whole(spark):
    words = prose(4, 3000)
    rows = spark.createDataFrame([(" ".join(words[:1204]), " ".join(words[1200:]), " ".join(words)), ("", "a b", "a b"), ("a b", None, "a b")], "a string, b string, whole string")
    made = sketches.with_fingerprints(rows, fa="a", fb="b", fw="whole").select(sketches.merged(F.col("fa"), F.col("fb")).alias("merged"), "fw")
    assert all(r["merged"] == r["fw"] and r["fw"] for r in made.collect())


def test_likeness_of_short_texts_is_exact(spark):
    base, pairs = prose(5, 40), []
    for i in range(12):
        pairs.append((" ".join(base), " ".join(base[: 3 * i] + prose(100 + i, 2) + base[3 * i :])))
    shingles = lambda t: {tuple(t.split()[j : j + sketches.WIDTH]) for j in range(len(t.split()) - sketches.WIDTH + 1)}
    rows = sketches.with_fingerprints(spark.createDataFrame(pairs, "a string, b string"), fa="a", fb="b")
    for r in rows.select("a", "b", sketches.resemblance(F.col("fa"), F.col("fb")).alias("r")).collect():
        a, b = shingles(r["a"]), shingles(r["b"])
        assert len(a | b) <= sketches.SIZE and r["r"] == len(a & b) / len(a | b)


def test_languages_of_held_out_texts(spark, sf001):
    known = spark.read.parquet(f"{sf001}/documents.parquet").where("lang is not null").select("doc_id", "lang")
    right = jobs.identify_languages(spark, sf001).where("held_out and lang_pred <> 'und'").join(known, "doc_id").groupBy("lang").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")).alias("share"))
    shares = {r["lang"]: r["share"] for r in right.collect()}
    assert len(shares) > 1 and min(shares.values()) >= 0.95


def test_more_insults_are_graded_as_more_severe(spark):
    insults = lambda i, n: (["scum", "moron", "idiot"] * n)[: n if i % 4 == 0 else 0]
    rows = spark.createDataFrame([(i, " ".join([*prose(i, 60), *insults(i, 1 + i % 12)])) for i in range(400)], "doc_id int, text string")
    model = toxicity.trained(rows, spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id int, toxic int"))
    asked = spark.createDataFrame([(n, " ".join(prose(999, 60) + insults(0, n))) for n in (0, 1, 4, 16)], "doc_id int, text string")
    severity = [r["severity"] for r in toxicity.with_toxicity(asked, model).orderBy("doc_id").collect()]
    assert severity == sorted(severity) and severity[0] < 0.5 < severity[2] and severity[3] <= 2


def test_pipeline_packs_what_the_stages_leave(spark, sf0001):
    packed = corpus_pipeline.run(spark, sf0001)
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    left = packed.select("doc_id").distinct()
    assert 0 < left.count() < documents.count() and left.join(documents, "doc_id", "left_anti").isEmpty()
    sequences = packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert sequences.where("length > 4096 or length <> end").isEmpty()
