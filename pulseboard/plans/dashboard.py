"""Dashboard cards given as data: which fact, which aggregate, over what, for which rows.

All cards of a fact share one aggregate, which has one row for each combination of day
and of the columns that any card groups or filters by. The cards are then read off it, so
a fact table is read once however many cards there are, and a new card needs no code.
"""

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from pulseboard.functions.dates import month_start, utc_day
from pulseboard.plans.facts import fact_sales_batch, fact_tweets_batch
from pulseboard.sources.tables import read_table

#: The fact tables that cards can name, and what gives a row's day there.
FACTS = {
    "fact_sales": (fact_sales_batch, lambda: F.col("parsed_date")),
    "fact_tweets": (fact_tweets_batch, lambda: utc_day(F.col("parsed_at"))),
}
AGGREGATES = {"count", "sum", "mean"}
GRAINS = {"day", "month", "none"}


def card_problem(card: Row, columns: set[str]) -> str | None:
    """Why a card can't be drawn from a fact with these columns."""
    if card["aggregate"] not in AGGREGATES or card["grain"] not in GRAINS:
        return f"unknown aggregate or grain: {card['aggregate']}, {card['grain']}"
    if card["measure"] == "*" and card["aggregate"] != "count":
        return f"{card['aggregate']} needs a column"
    named = {card["measure"], card["breakout"], card["filter_column"]} - {None, "*"}
    return f"unknown columns: {sorted(named - columns)}" if named - columns else None


def draw_cards(facts: DataFrame, day: Column, cards: list[Row]) -> DataFrame:
    """The points of all `cards` over one fact: card_id, title, period, breakout and value.

    period is the day or the first day of the month, and null for cards without a grain;
    rows without a date are on those alone. A sum or mean over nothing is null."""
    for card in cards:
        if problem := card_problem(card, set(facts.columns)):
            raise ValueError(f"card {card['card_id']} ({card['title']}): {problem}")
    keys = sorted({c for card in cards for c in (card["breakout"], card["filter_column"]) if c})
    measures = sorted({card["measure"] for card in cards} - {"*"})
    sums = [F.count(F.lit(1)).alias("rows")]
    for i, name in enumerate(measures):
        value = F.col(name)
        numeric = facts.schema[name].dataType.typeName() not in ("string", "date", "timestamp", "boolean")
        sums += [F.count(value).alias(f"n{i}"), (F.sum(value.cast("double")) if numeric else F.lit(None).cast("double")).alias(f"sum{i}")]
    shared = facts.groupBy(day.alias("day"), *[F.col(c).cast("string").alias(f"key{i}") for i, c in enumerate(keys)]).agg(*sums)

    def point(card: Row) -> Column:
        key = lambda name: F.col(f"key{keys.index(name)}") if name else F.lit(None).cast("string")
        period = {"day": F.col("day"), "month": month_start(F.col("day")), "none": F.lit(None).cast("date")}[card["grain"]]
        i = None if card["measure"] == "*" else measures.index(card["measure"])
        shown = F.lit(True) if card["grain"] == "none" else F.col("day").isNotNull()
        if card["filter_column"]:
            shown &= key(card["filter_column"]).eqNullSafe(F.lit(card["filter_value"]))
        return F.when(
            shown,
            F.struct(
                F.lit(card["card_id"]).cast("bigint").alias("card_id"),
                F.lit(card["title"]).alias("title"),
                F.lit(card["aggregate"]).alias("aggregate"),
                period.alias("period"),
                key(card["breakout"]).alias("breakout"),
                F.col("rows" if i is None else f"n{i}").alias("n"),
                (F.lit(None).cast("double") if i is None else F.col(f"sum{i}")).alias("total"),
            ),
        )

    points = shared.select(F.inline(F.array_compact(F.array(*map(point, cards)))))
    points = points.groupBy("card_id", "title", "aggregate", "period", "breakout").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    mean = F.when(F.col("n") > 0, F.col("total") / F.col("n"))
    value = F.when(F.col("aggregate") == "count", F.col("n").cast("double")).when(F.col("aggregate") == "sum", F.col("total")).otherwise(mean)
    return points.select("card_id", "title", "period", "breakout", value.alias("value"))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current points of every saved dashboard card."""
    cards = read_table(spark, data_dir, "dashboard_cards").collect()  # one row per card on screen
    if unknown := {c["fact"] for c in cards} - set(FACTS):
        raise ValueError(f"unknown facts: {sorted(unknown)}")
    drawn = []
    for name, (fact, day) in FACTS.items():
        if own := [c for c in cards if c["fact"] == name]:
            drawn.append(draw_cards(fact(spark, data_dir), day(), own))
    points = drawn[0] if drawn else spark.createDataFrame([], "card_id bigint, title string, period date, breakout string, value double")
    return points if len(drawn) < 2 else points.unionByName(drawn[1])
