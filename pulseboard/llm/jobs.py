"""Jobs over the `documents`, `pages`, `labels` and `benchmark` tables of a data folder.

Each takes a session and the folder and covers the whole table. The tokenizer files
come from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.llm import byte_bpe, collocations, jaccard_join, language, main_text, near_duplicates, packing, passages, personal_data, quality, resampling, toxicity
from pulseboard.sources.tables import table_path


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: counts by kind, a digest of the pattern matches, and all spans."""
    found = personal_data.with_spans(corpus_table(spark, data_dir, "documents").select("doc_id", "text"))

    def count(kind: str) -> F.Column:
        return F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    digest = F.sha2(personal_data.spelled(F.col("base_spans")), 256).alias("base_sha256")
    return found.select("doc_id", *map(count, personal_data.PATTERNS), digest, personal_data.spelled(F.col("spans")).alias("spans"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's token pieces with their sequence and their place in it."""
    return packing.packed(corpus_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each page."""
    return main_text.with_main_text(corpus_table(spark, data_dir, "pages"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of each document, and whether the document stands for it."""
    return near_duplicates.with_groups(corpus_table(spark, data_dir, "documents"))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality measures of each document and the verdict on it.

    base_failed: fewer than 50 words, or over half of the words in repeated three-word windows."""
    measured = quality.with_quality(corpus_table(spark, data_dir, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", F.col("kept") & ~failed)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from four fifths of them; held_out marks the rest."""
    documents = corpus_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    languages = language.trained(documents.where(~held_out))
    return language.with_language(documents, languages).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of each document, with digests of its ids and of what they decode to."""
    return byte_bpe.encoded(corpus_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def grade_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity grade of each document, learned from the labelled ones."""
    documents = corpus_table(spark, data_dir, "documents")
    return toxicity.with_toxicity(documents, toxicity.trained(documents, corpus_table(spark, data_dir, "labels")))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text without repeated passages, and where these were."""
    return passages.without_repeats(corpus_table(spark, data_dir, "documents").select("doc_id", "text"))


def join_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of documents that each one belongs to by links between texts with mostly the same shingles."""
    return jaccard_join.with_classes(corpus_table(spark, data_dir, "documents"))


def mine_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(corpus_table(spark, data_dir, "documents"))


def draw_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents drawn in proportion to how much they look like the benchmark texts."""
    return resampling.resampled(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "benchmark"))
