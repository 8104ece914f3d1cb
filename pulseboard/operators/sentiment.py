"""Lexicon sentiment scoring as one native column expression.

Tokens are the maximal runs of Unicode letters and the straight apostrophe in the
lower-cased text. Each token with a polarity contributes its weight; an intensifier
right before it multiplies the weight (clamped to [-1, 1]); a negator right before
that phrase multiplies it again by the negator's weight. The score is the mean
contribution rounded to 6 places, 0.0 when nothing contributes or the text is null.

The lexicon is a lookup table that doesn't grow with the texts. It goes into the plan as
one literal, so scoring is a per-row projection: no explode, no join, no shuffle, and
it works unchanged inside a streaming query.
"""

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseboard.functions.lookup import literal_lookup
from pulseboard.functions.text import sentiment_label

# Token pattern: runs of Unicode letters and the straight apostrophe.
TOKEN_PATTERN = r"[\p{L}']+"


@dataclass(frozen=True)
class Lexicon:
    """Word weights by kind: polarity, intensifier and negator."""

    polarity: dict = field(default_factory=dict)
    intensifier: dict = field(default_factory=dict)
    negator: dict = field(default_factory=dict)

    @classmethod
    def from_table(cls, polarity_words: DataFrame) -> "Lexicon":
        rows = polarity_words.select("word", "kind", "weight").where(F.col("word").isNotNull()).collect()
        kinds: dict[str, dict] = {"polarity": {}, "intensifier": {}, "negator": {}}
        for r in rows:
            if r["kind"] in kinds and r["weight"] is not None:
                kinds[r["kind"]][r["word"]] = float(r["weight"])
        return cls(kinds["polarity"], kinds["intensifier"], kinds["negator"])


def _roles(lexicon: Lexicon) -> dict:
    """word -> p(olarity), intensifier f(actor) and n(egator) weight, nulls where absent."""
    words = set(lexicon.polarity) | set(lexicon.intensifier) | set(lexicon.negator)
    return {w: {"p": lexicon.polarity.get(w), "f": lexicon.intensifier.get(w), "n": lexicon.negator.get(w)} for w in sorted(words)}


def sentiment_score(text: Column, lexicon: Lexicon) -> Column:
    """Polarity score of a text column, in [-1, 1].

    One left-to-right fold over the tokens: the state carries the running sum and
    count and the roles of the previous two tokens, so each token is looked up once
    and the tokenizer runs once per row.
    """
    tokens = F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)
    none = F.lit(None).cast("double")
    role_of = literal_lookup(_roles(lexicon), "struct<p:double,f:double,n:double>")
    start = F.struct(
        F.lit(0.0).alias("total"),
        F.lit(0).alias("n"),
        none.alias("factor1"),
        none.alias("negation1"),
        none.alias("negation2"),
    )

    def step(acc: Column, tok: Column) -> Column:
        role = role_of(tok)
        base = role["p"]
        factor = acc["factor1"]
        boosted = F.when(factor.isNull(), base).otherwise(
            F.greatest(F.lit(-1.0), F.least(F.lit(1.0), base * factor))
        )
        negation = F.when(factor.isNull(), acc["negation1"]).otherwise(acc["negation2"])
        value = F.when(negation.isNull(), boosted).otherwise(boosted * negation)
        hit = base.isNotNull()
        return F.struct(
            F.when(hit, acc["total"] + value).otherwise(acc["total"]).alias("total"),
            F.when(hit, acc["n"] + 1).otherwise(acc["n"]).alias("n"),
            role["f"].alias("factor1"),
            role["n"].alias("negation1"),
            acc["negation1"].alias("negation2"),
        )

    def finish(acc: Column) -> Column:
        return F.when(acc["n"] > 0, F.round(acc["total"] / acc["n"], 6)).otherwise(F.lit(0.0))

    return F.coalesce(F.aggregate(tokens, start, step, finish), F.lit(0.0))


def with_sentiment(df: DataFrame, lexicon: Lexicon, text_col: str = "text") -> DataFrame:
    """Add sentiment_score and sentiment_label."""
    scored = df.withColumn("sentiment_score", sentiment_score(F.col(text_col), lexicon))
    return scored.withColumn("sentiment_label", sentiment_label(F.col("sentiment_score")))
