"""From raw documents to packed training sequences, one stage after another.

Each stage takes (spark, docs, data_dir) and returns what the next one gets as docs.
All but the last return the columns of `documents`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.llm import near_duplicates, packing, passages, personal_data, toxicity
from pulseboard.llm.jobs import corpus_table, tokenizer_file
from pulseboard.sources.shared import shared_folder


def apart(docs: DataFrame) -> DataFrame:
    """doc_id and text, with all other columns in one, so that their names can't clash with those that a stage makes."""
    return docs.select("doc_id", "text", F.struct(*[docs[c] for c in docs.columns if c != "text"]).alias("others"))


def together(rows: DataFrame, columns: list[str], text: F.Column) -> DataFrame:
    """The columns that `apart` put away, with another text; n_chars, if there, follows it."""
    kinds = {f.name: f.dataType for f in rows.schema["others"].dataType}

    def column(name: str) -> F.Column:
        if name in ("text", "n_chars"):
            return text.alias(name) if name == "text" else F.length(text).cast(kinds[name]).alias(name)
        return F.col("others").getField(name).alias(name)

    return rows.select(*map(column, columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents more likely toxic than clean go."""
    return toxicity.without_toxic(docs, toxicity.trained(docs, corpus_table(spark, data_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return near_duplicates.without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Long passages stay in the first document that has them."""
    return together(passages.without_repeats(apart(docs)), docs.columns, F.col("text"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each piece of personal data becomes the name of its kind."""
    found = personal_data.with_spans(apart(docs)).withColumn("text", personal_data.redacted(F.col("text"), F.col("spans")))
    return together(found, docs.columns, F.col("text"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces and their places in sequences of 4096 tokens."""
    return packing.packed(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the `documents` table, each written to the shared folder and read again."""
    docs = corpus_table(spark, data_dir, "documents")
    folder = f"{shared_folder(spark)}/corpus/{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
