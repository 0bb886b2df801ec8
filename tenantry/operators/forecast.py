"""Weekly demand per product category, forecast from its recent level and last year's season."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantry import model
from tenantry.functions.columns import orders_and_lines, utc_day

#: Weeks that a forecast covers, and whole weeks before it that set a category's level.
HORIZON, LEVEL_WEEKS = 4, 12
_YEAR = 52


def weekly_units(lines: DataFrame, orders: DataFrame, articles: DataFrame, products: DataFrame) -> DataFrame:
    """(category, week, units) of all lines with an order time and a known category; week is its Monday.

    Units are summed per article and week before they meet the articles, so an
    article with a large share of all lines is no hot key.
    """
    dated, sold = orders_and_lines(orders.where("ordertimestamp IS NOT NULL"), lines, ["ordertimestamp"], ["articleid", "amount"])
    dated = dated.select(F.col("id").alias("orderid"), F.trunc(utc_day("ordertimestamp"), "week").alias("week"))
    sold = sold.join(dated, "orderid").groupBy("articleid", "week").agg(F.sum("amount").alias("units"))
    listed = products.where(F.col("category").isin(model.CATEGORIES)).select(F.col("id").alias("productid"), "category")
    kinds = articles.select(F.col("id").alias("_aid"), "productid").join(listed, "productid")
    named = sold.join(kinds, F.col("articleid") == F.col("_aid"))
    return named.groupBy("category", "week").agg(F.coalesce(F.sum("units"), F.lit(0)).alias("units"))


def last_whole_week(orders: DataFrame) -> dt.date | None:
    """Monday of the last week that had ended by the latest order."""
    return orders.agg(F.date_sub(F.trunc(utc_day(F.max("ordertimestamp")), "week"), 7)).first()[0]


def forecast(weekly: DataFrame, last: dt.date, horizon: int = HORIZON, level_weeks: int = LEVEL_WEEKS) -> DataFrame:
    """(category, week, units) for each category and the ``horizon`` weeks after ``last``.

    A category's level is its mean over the last ``level_weeks`` weeks. The season
    is how the sales of all categories in a week compared, a year before, with those
    of the weeks that set the level; without sales back then it is 1.
    """
    spark = weekly.sparkSession
    start = last - dt.timedelta(weeks=level_weeks - 1)
    year = dt.timedelta(weeks=_YEAR)
    level = weekly.where(F.col("week").between(start, last)).groupBy("category").agg((F.sum("units") / level_weeks).alias("level"))
    total = weekly.groupBy("week").agg(F.sum("units").alias("then"))
    base = total.where(F.col("week").between(start - year, last - year)).agg((F.sum("then") / level_weeks).alias("base"))
    weeks = [last + dt.timedelta(weeks=i + 1) for i in range(horizon)]
    wanted = spark.createDataFrame([(c, w) for c in model.CATEGORIES for w in weeks], "category string, week date")
    season = total.select(F.date_add("week", 7 * _YEAR).alias("week"), "then").join(F.broadcast(base)).select("week", (F.col("then") / F.col("base")).alias("season"))
    found = wanted.join(F.broadcast(level), "category", "left").join(F.broadcast(season), "week", "left")
    units = F.coalesce("level", F.lit(0.0)) * F.coalesce("season", F.lit(1.0))
    return found.select("category", "week", F.greatest(units, F.lit(0.0)).alias("units"))


def held_out_error(weekly: DataFrame, last: dt.date, horizon: int = HORIZON, level_weeks: int = LEVEL_WEEKS) -> DataFrame:
    """(units, absolute_error, share) of forecasting the last ``horizon`` weeks from the weeks before them."""
    before = last - dt.timedelta(weeks=horizon)
    told = forecast(weekly.where(F.col("week") <= F.lit(before)), before, horizon, level_weeks)
    sold = weekly.select("category", "week", F.col("units").alias("sold"))
    both = told.join(F.broadcast(sold), ["category", "week"], "left").na.fill(0, ["sold"])
    out = both.agg(F.sum("sold").alias("units"), F.sum(F.abs(F.col("units") - F.col("sold"))).alias("absolute_error"))
    return out.withColumn("share", F.when(F.col("units") > 0, F.col("absolute_error") / F.col("units")))
