"""Text rules of the enrichment: first-name token, gender and sentiment labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dictionary classes folded into the three published gender labels.
FEMALE_CLASSES = ["female", "mostly_female"]
MALE_CLASSES = ["male", "mostly_male"]


def first_name_token(name: Column) -> Column:
    """Text before the first space (all of it when there is none), keeping only
    ASCII letters. No trimming: a leading space gives an empty token."""
    return F.regexp_replace(F.substring_index(name, " ", 1), "[^A-Za-z]", "")


def gender_from_class(gender_class: Column) -> Column:
    """Dictionary class -> Female, Male or Unknown (null and other classes)."""
    return (
        F.when(gender_class.isin(*FEMALE_CLASSES), F.lit("Female"))
        .when(gender_class.isin(*MALE_CLASSES), F.lit("Male"))
        .otherwise(F.lit("Unknown"))
    )


def sentiment_label(score: Column) -> Column:
    """Positive above zero, Negative below, Neutral otherwise (null and NaN too)."""
    return (
        F.when(F.isnan(score), F.lit("Neutral"))
        .when(score > 0, F.lit("Positive"))
        .when(score < 0, F.lit("Negative"))
        .otherwise(F.lit("Neutral"))
    )
