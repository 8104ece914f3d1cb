"""Customer gender guessed from the first name through a first-name dictionary.

The label is a guess from a name and fit for aggregates only. Spark broadcasts the
dictionary while it is small; otherwise the join shuffles and splits skewed names.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.functions.text import first_name_token, gender_from_class


def name_dictionary(first_names: DataFrame) -> DataFrame:
    """The dictionary as (first_name, gender_class), one row per name."""
    return first_names.where(F.col("first_name").isNotNull()).groupBy("first_name").agg(
        F.min("gender_class").alias("gender_class")
    )


def with_gender(df: DataFrame, first_names: DataFrame, name_col: str = "customer_name") -> DataFrame:
    """Add first_name_token, gender_class and gender_predicted; one row out per row in."""
    names = name_dictionary(first_names).select(F.col("first_name").alias("_dict_name"), F.col("gender_class"))
    tokens = df.withColumn("first_name_token", first_name_token(F.col(name_col)))
    joined = tokens.join(
        names,
        (F.col("first_name_token") == F.col("_dict_name")) & (F.col("first_name_token") != ""),
        "left",
    ).drop("_dict_name")
    return joined.withColumn("gender_predicted", gender_from_class(F.col("gender_class")))
