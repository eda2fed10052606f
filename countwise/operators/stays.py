"""Traces of moving entities: where each one stayed, from when to when, and how it moved on.

An entity's captures are walked in order of time, which would put a very busy entity into one task.
So its time is cut into buckets and each bucket is walked on its own.  Only what touches a
bucket's border can go on in the next one: at most two rows per entity and bucket are walked
again, whatever the number of captures, and the pieces are joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countwise.functions.times import time_micros
from countwise.operators.occupancy import ENTITY, PLACE, TIME, complete_rows
from countwise.sources import fs

BUCKET_SECONDS = 3600
#: Bytes of the input's files for each task.  Every task sorts its captures more than once, and they take many
#: times the room in memory that they do in a file.
BYTES_PER_TASK = 4 * 1024 * 1024


def _tasks(df: DataFrame) -> int:
    """Tasks for the steps over all captures: their number grows with the input, not their size."""
    spark = df.sparkSession
    held = sum(fs.total_bytes(spark, path) for path in df.inputFiles())
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-held // BYTES_PER_TASK))


def _steps(df: DataFrame, entity: str, time: str, place: str, bucket_seconds: int,
           tasks: int | None = None) -> DataFrame:
    """Distinct captures with the place before and after each in its bucket (null at the bucket's ends).

    All of it follows one exchange on entity and bucket."""
    bucket = F.floor(time_micros(time) / F.lit(bucket_seconds * 1_000_000))
    captures = (complete_rows(df, entity, time, place).select(entity, time, place, bucket.alias("bucket"))
                .repartition(tasks or _tasks(df), entity, "bucket").distinct())
    order = Window.partitionBy(entity, "bucket").orderBy(time, place)
    return captures.withColumn("before", F.lag(place).over(order)).withColumn("after", F.lead(place).over(order))


def _whole(pieces: DataFrame, keys: list[str]) -> DataFrame:
    return pieces.groupBy(*keys).agg(F.min("arrived").alias("arrived"), F.max("departed").alias("departed"),
                                     F.sum("captures").alias("captures"))


def device_stays(df: DataFrame, entity: str = ENTITY, time: str = TIME, place: str = PLACE,
                 bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """One row per stay: ``entity, place, arrived, departed, staytime, captures``.

    A stay is a longest unbroken run of an entity's captures at one place, in order of time and then
    place, however long the gaps in it.  Repeated captures count once; rows without an entity, a time or
    a place are left out.  ``staytime`` is in whole seconds, rounded down.
    """
    tasks = _tasks(df)
    in_order = Window.partitionBy(entity, "bucket").orderBy(time, place)
    begins = F.col("before").isNull() | (F.col("before") != F.col(place))
    runs = (_steps(df, entity, time, place, bucket_seconds, tasks)
            .withColumn("run", F.sum(begins.cast("int")).over(in_order))
            .groupBy(entity, "bucket", "run", place)
            .agg(F.min(time).alias("arrived"), F.max(time).alias("departed"), F.count("*").alias("captures"),
                 F.max(F.col("after").isNull()).alias("last")))
    at_border = (F.col("run") == 1) | F.col("last")
    # The last run of a bucket goes on if the next one begins at the same place.
    over_borders = Window.partitionBy(entity).orderBy("bucket", "run")
    goes_on = (F.lag("bucket").over(over_borders) != F.col("bucket")) & (F.lag(place).over(over_borders) == F.col(place))
    pieces = runs.where(at_border).repartition(tasks, entity).withColumn("new", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
    joined = _whole(pieces.withColumn("stay", F.sum("new").over(over_borders)), [entity, "stay", place])
    columns = [entity, place, "arrived", "departed", "captures"]
    stays = runs.where(~at_border).select(*columns).unionByName(joined.select(*columns))
    seconds = F.floor((time_micros("departed") - time_micros("arrived")) / 1_000_000).cast("bigint")
    return stays.select(entity, place, "arrived", "departed", seconds.alias("staytime"), "captures")


def place_moves(df: DataFrame, entity: str = ENTITY, time: str = TIME, place: str = PLACE,
                bucket_seconds: int = BUCKET_SECONDS, out: str = "devices") -> DataFrame:
    """Moves from one stay to the entity's next: ``from_place, to_place, moves, devices``, where the last is the
    number of entities that made such a move.  Stays are those of ``device_stays``."""
    tasks = _tasks(df)
    steps = _steps(df, entity, time, place, bucket_seconds, tasks)

    def moved(origin: Column, rows: DataFrame) -> DataFrame:
        return (rows.withColumn("from_place", origin).where(F.col("from_place") != F.col(place))
                .select(entity, "from_place", F.col(place).alias("to_place")))

    ends = steps.where(F.col("before").isNull() | F.col("after").isNull()).repartition(tasks, entity)
    order = Window.partitionBy(entity).orderBy("bucket", time, place)
    earlier = F.when(F.lag("bucket").over(order) != F.col("bucket"), F.lag(place).over(order))
    moves = moved(F.col("before"), steps).unionByName(moved(earlier, ends))
    return (moves.groupBy("from_place", "to_place", entity).agg(F.count("*").alias("moves"))
            .groupBy("from_place", "to_place").agg(F.sum("moves").alias("moves"), F.count("*").alias(out)))
