"""How many devices a place usually has, and how many of its visitors come back.

Both go by UTC day.  What is gathered per place, device or hour of the day is at most one value for each
day, so a very busy place stays small once its captures are counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countwise.operators.occupancy import ENTITY, PLACE, TIME, complete_rows, occupancy


def against_usual(df: DataFrame, entity: str = ENTITY, time: str = TIME, place: str = PLACE) -> DataFrame:
    """Per hour and place with a device: ``hour_start, place, devices, usual, excess``.

    ``usual`` is the median at this place and hour of the day over all other days with a capture anywhere,
    where an hour without a device counts as 0.  With no other day, it and ``excess`` are null.
    """
    hours = occupancy(df, entity, time, place, duration="1 hour").select(
        F.col("window_start").alias("hour_start"), place, "devices")
    days = complete_rows(df, entity, time, place).agg(F.count_distinct(F.to_date(time))).scalar()
    by_hour = (hours.groupBy(place, F.hour("hour_start").alias("hour"))
               .agg(F.sort_array(F.collect_list(F.struct("devices", "hour_start"))).alias("seen"))
               .withColumn("others", days - 1).select(place, "seen", "others", F.posexplode("seen").alias("at", "own")))
    empty = F.col("others") + 1 - F.size("seen")

    def other(number: Column) -> Column:
        """The other days' number in ascending order, counted from 0: first those without a device."""
        among = number - empty
        return F.when(among < 0, 0).otherwise(F.get("seen", (among + F.when(among >= F.col("at"), 1).otherwise(0)).cast("int"))["devices"])
    usual = F.when(F.col("others") > 0, (other(F.floor((F.col("others") - 1) / 2)) + other(F.floor(F.col("others") / 2))) / 2)
    return by_hour.select("own.hour_start", place, "own.devices", usual.alias("usual"), (F.col("own.devices") - usual).alias("excess"))


def visitor_retention(df: DataFrame, entity: str = ENTITY, time: str = TIME, place: str = PLACE) -> DataFrame:
    """Per place, first day and number of days later: ``devices`` first seen there on that day and back so many
    days later, and ``share``, their part of all devices first seen there on that day."""
    visitors = (complete_rows(df, entity, time, place).groupBy(place, entity)
                .agg(F.collect_set(F.to_date(time)).alias("days")).withColumn("first_day", F.array_min("days")))
    visits = visitors.select(place, "first_day", F.explode("days").alias("day"))
    counts = visits.groupBy(place, "first_day", F.date_diff("day", "first_day").alias("days_later")).agg(F.count("*").alias("devices"))
    everyone = F.max("devices").over(Window.partitionBy(place, "first_day"))
    return counts.withColumn("share", F.col("devices") / everyone)
