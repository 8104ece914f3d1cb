"""How many units of each product sub-category the next weeks will take."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.plans.facts import with_order_date
from pulseboard.sources.shared import saved
from pulseboard.sources.tables import read_table

#: Days to forecast, and as many before them to judge the method by.
HORIZON = 28
#: Weeks of sales that a forecast learns from.
WEEKS = 52
#: A day's season is that of so many days before and after the same weekday a year earlier.
SEASON_SPAN = 14


def learned(daily: DataFrame, first: datetime.date, start: datetime.date) -> DataFrame:
    """(sub_category, day, forecast) for HORIZON days from `start`, learned from the sales before it.

    The mean of the last year, times the whole shop's pattern over the week, times how the shop
    did at that time of the last year. Without a whole week of sales the forecast is 0, and
    without a year of them all seasons are alike."""
    day = datetime.timedelta(days=1)
    weeks = min(WEEKS, (start - first).days // 7)
    recent = daily.where((F.col("day") < F.lit(start)) & (F.col("day") >= F.lit(start - 7 * weeks * day)))
    levels = recent.groupBy("sub_category").agg((F.sum("units") / F.lit(max(1, 7 * weeks))).alias("level"))
    # The shop has one row per calendar day at most.
    shop = {r["day"]: r["units"] for r in daily.where(F.col("day") < F.lit(start)).groupBy("day").agg(F.sum("units").alias("units")).collect()}

    def mean(days: list[datetime.date]) -> float:
        return sum(shop.get(d, 0) for d in days) / max(1, len(days))

    usual = mean([start - i * day for i in range(1, 7 * weeks + 1)])
    factors = []
    for d in (start + i * day for i in range(HORIZON)):
        weekday = mean([d - 7 * i * day for i in range(1, weeks + HORIZON // 7 + 1) if start - 7 * weeks * day <= d - 7 * i * day < start])
        around = [d + (i - 7 * WEEKS) * day for i in range(-SEASON_SPAN, SEASON_SPAN + 1)]
        season = mean(around) if around[0] >= first else usual
        factors.append((d, weekday * season / usual**2 if usual > 0 else 0.0))
    days = daily.sparkSession.createDataFrame(factors, "day date, factor double")
    each = daily.select("sub_category").distinct().withColumn("day", F.explode(F.lit([d for d, _ in factors])))
    forecast = F.greatest(F.lit(0.0), F.coalesce(F.col("level") * F.col("factor"), F.lit(0.0)))
    return each.join(levels, "sub_category", "left").join(F.broadcast(days), "day").select("sub_category", "day", forecast.alias("forecast"))


def forecast_demand(orders: DataFrame) -> DataFrame:
    """Units and forecast of each sub_category on the last HORIZON days of sales and on the HORIZON days after them.

    The forecast of past days knows only what was sold before the first of them; units are null on days to come."""
    lines = with_order_date(orders).where("sub_category is not null and quantity is not null and parsed_date is not null")
    daily = saved(lines.groupBy("sub_category", F.col("parsed_date").alias("day")).agg(F.sum(F.col("quantity").cast("bigint")).alias("units")))
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    if last is None:
        return daily.withColumn("forecast", F.lit(0.0))
    starts = [last - datetime.timedelta(days=HORIZON - 1), last + datetime.timedelta(days=1)]
    past, coming = (learned(daily, first, start) for start in starts)
    units = F.when(F.col("day") <= F.lit(last), F.coalesce("units", F.lit(0)))
    return past.unionByName(coming).join(daily, ["sub_category", "day"], "left").select("sub_category", "day", units.alias("units"), "forecast")


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units that each product sub-category will sell on each of the next four weeks' days."""
    return forecast_demand(read_table(spark, data_dir, "order_rows"))
