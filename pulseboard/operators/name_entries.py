"""A first-name dictionary made from the full entries of a name detector.

A name can have several entries that disagree. The class used in most countries wins,
then the one with the higher frequencies, then the one that comes first in the file.
A name that no country uses has no class. Double names are written joined, spaced and
hyphenated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Gender codes of the entries and the classes they stand for.
CLASSES = {"F": "female", "1F": "mostly_female", "?F": "mostly_female", "M": "male", "1M": "mostly_male", "?M": "mostly_male", "?": "andy"}
JOINTS = ["", " ", "-"]


def names_by_class(entries: DataFrame) -> DataFrame:
    """first_name and gender_class, one row per name that is in use."""
    codes = F.create_map(*[F.lit(x) for pair in CLASSES.items() for x in pair])
    spellings = F.array_distinct(F.array(*[F.replace("name", F.lit("+"), F.lit(joint)) for joint in JOINTS]))
    spelled = entries.select("entry_id", F.explode(spellings).alias("first_name"), F.try_element_at(codes, F.col("gender_code")).alias("gender_class"), "frequencies")
    # Of several entries with one class, the last counts.
    last = F.max_by("frequencies", "entry_id").alias("frequencies")
    known = spelled.where("gender_class is not null").groupBy("first_name", "gender_class").agg(last, F.min("entry_id").alias("place"))
    weighed = known.withColumn("countries", F.size(F.filter("frequencies", lambda x: x > 0))).where("countries > 0")
    total = F.aggregate("frequencies", F.lit(0), lambda a, x: a + F.coalesce(x, F.lit(0)))
    return weighed.groupBy("first_name").agg(F.max_by("gender_class", F.struct("countries", total, -F.col("place"))).alias("gender_class"))
