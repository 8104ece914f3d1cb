"""Quality rules for documents: a table of thresholds, compiled into one projection.

Each rule bounds a measure of the text. All measures and verdicts are column
expressions over the text, so a table of any size is judged row by row, without a
shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Frequent short words of English, German, French and Spanish; running text can't do without them.
STOP_WORDS = """
    the of and to in is that for it with as was on be by this are from or have an not at
    der die das und ist ein eine nicht von mit zu den im auf für sich dem des auch als
    le la les de des et un une est que qui dans pour sur pas au par en du avec
    el los las una y es por con para se del al su lo no
""".split()


class Rule(NamedTuple):
    measure: str
    least: float | None = None
    most: float | None = None


#: A document needs every measure within its bounds.
RULES = (
    Rule("n_words", least=50),
    Rule("word_length", least=2, most=12),
    Rule("symbol_ratio", most=0.05),
    Rule("repeat_ratio", most=0.5),
    Rule("dup_line_ratio", most=0.5),
    Rule("stop_word_ratio", least=0.05),
)


def repeated_words(words: Column) -> Column:
    """How many words lie in three-word windows that the text holds twice or more."""
    starts = F.sequence(F.lit(0), F.size(words) - 3)
    hashes = F.transform(starts, lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))

    def covered(windows: Column) -> Column:
        """`windows`: sorted (words, place). Each repeated window adds the words that the one before it hasn't."""
        same = lambda i, j: F.get(windows, i)["words"].eqNullSafe(F.get(windows, j)["words"])
        twice = F.filter(windows, lambda w, i: same(i, i + 1) | ((i > 0) & same(i, F.greatest(i - 1, F.lit(0)))))
        places = F.array_sort(F.transform(twice, lambda w: w["place"]))
        return F.aggregate(places, F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")), lambda s, p: F.struct((s["n"] + F.least(F.lit(3), p - s["last"])).alias("n"), p.alias("last")))["n"]

    windows = F.array_sort(F.transform(starts, lambda i: F.struct(F.array(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("words"), i.alias("place"))))
    exact = F.get(F.transform(F.array(windows), covered), 0)
    return F.when(F.size(words) < 4, 0).when(F.size(F.array_distinct(hashes)) == F.size(words) - 2, 0).otherwise(exact).cast("bigint")


def measured(documents: DataFrame) -> DataFrame:
    """The table with counts of each text and ratios of these. A null text has no words, and zeros throughout."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \t-\r]"))
    split = documents.withColumns({"_words": F.filter(F.split(text, r"[ \t-\r]+"), lambda w: w != ""), "_lines": lines})
    whole = F.array_join("_words", "")
    stop = F.size(F.filter("_words", lambda w: F.lower(w).isin(STOP_WORDS)))
    counts = {
        "n_words": F.size("_words").cast("bigint"),
        "word_chars": F.length(whole).cast("bigint"),
        "n_symbols": F.length(F.regexp_replace(whole, r"[^#*$%&|<>]+", "")).cast("bigint"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
        "n_repeat_words": repeated_words(F.col("_words")),
        "_stop": stop,
        "_n_lines": F.size("_lines"),
    }
    counted = split.withColumns(counts)
    ratio = lambda a, b: F.coalesce(F.try_divide(F.col(a).cast("double"), F.col(b)), F.lit(0.0))
    ratios = {
        "word_length": ratio("word_chars", "n_words"),
        "symbol_ratio": ratio("n_symbols", "word_chars"),
        "repeat_ratio": ratio("n_repeat_words", "n_words"),
        "dup_line_ratio": ratio("n_dup_lines", "_n_lines"),
        "stop_word_ratio": ratio("_stop", "n_words"),
    }
    return counted.withColumns(ratios).drop("_words", "_lines", "_stop", "_n_lines")


def verdict(rules: tuple[Rule, ...] = RULES) -> Column:
    """True where every measure is within its bounds."""
    kept = F.lit(True)
    for rule in rules:
        if rule.least is not None:
            kept &= F.col(rule.measure) >= rule.least
        if rule.most is not None:
            kept &= F.col(rule.measure) <= rule.most
    return kept


def with_quality(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """doc_id, the measures, and kept: whether the text passes all rules."""
    return measured(documents.select("doc_id", "text")).withColumn("kept", verdict(rules)).drop("text")
