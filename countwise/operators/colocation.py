"""Co-location: records of different entities at the same place and time.

A place is an opaque key (one or more columns) compared exactly.  Times are
numbers in any unit (seconds or microseconds); ``gap`` is in the same unit
and is inclusive: with a gap of 60, 60 apart is in and 61 is out.

Scale notes.  Joining or windowing on the place alone would put a busy place
(a tenth or a third of all rows) into one task, and a plain self-join on the
place is quadratic in its rows.  Every operator here first cuts time into
buckets as wide as the gap, so all neighbours of a record lie in its own or
an adjacent bucket:

* counts within a gap never build pairs: each record is copied into its own
  and both neighbouring buckets, and the weights within the gap are the
  difference of two running totals over (place, bucket).  Work is three
  copies of the input plus one sort per (place, bucket); one bucket of a
  place is handled by one task;
* the explicit pair list is a band join on (place, bucket) against the
  three neighbour buckets, after collapsing repeated records into weights;
  each pair is found exactly once and then expanded to its multiplicity;
* distinct partners are counted from each entity's stays, and a busy place is
  split into parts, so that no pair is shuffled or stored;
* counts at any time use the closed form n * (N - n) per entity and place,
  with the place totals joined back (no window over a whole place).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countwise.operators.partners import count_partners

#: Records of a place whose entities are held together while their partners are counted.
PART_RECORDS = 500_000


def _cols(names) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def collapse(df: DataFrame, place, entity: str, time: str, weight: str = "weight") -> DataFrame:
    """Collapse repeated (place, entity, time) records into one row with a weight."""
    keys = _cols(place) + [entity, time]
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(weight))


def _bucket(time: str, gap: int) -> Column:
    """``time`` divided by the gap and rounded down, in integers throughout."""
    width = max(int(gap), 1)
    t = F.col(time).cast("bigint")
    return F.call_function("div", t, F.lit(width).cast("bigint")) - F.when(t % width < 0, 1).otherwise(0)


def _offset(time: str, gap: int) -> Column:
    """``time`` counted from the start of its bucket."""
    return F.pmod(F.col(time).cast("bigint"), F.lit(max(int(gap), 1)))


def _beside(home: str) -> Column:
    """A bucket and its two neighbours (NULL where the 64-bit range ends), each with its place (-1, 0, 1)."""
    return F.array(*[F.struct(F.try_add(F.col(home), F.lit(k).cast("bigint")).alias("b"), F.lit(k).alias("k"))
                     for k in (-1, 0, 1)])


def neighbour_weights(df: DataFrame, place, entity: str, time: str, gap: int,
                      weight: str | None = None) -> DataFrame:
    """Add ``n_all`` and ``n_same`` to each record.

    ``n_all`` is the total weight of records at the same place with time at
    most ``gap`` away (the record itself included) and ``n_same`` the part of
    it that belongs to the same entity.  ``n_all - n_same`` is therefore the
    weight of other entities' records within the gap.
    """
    places = _cols(place)
    w = F.col(weight) if weight else F.lit(1)
    width = max(int(gap), 1)
    copies = (df.withColumn("__w", w).withColumn("__home", _bucket(time, gap))
              .withColumn("__near", F.explode(_beside("__home"))).withColumn("__b", F.col("__near.b"))
              .withColumn("__t", _offset(time, gap) - F.col("__near.k") * width))

    def within(*keys: str) -> Column:
        # what came up to ``gap`` later, less what came more than ``gap`` earlier
        window = Window.partitionBy(*places, "__b", *keys).orderBy("__t")
        upto = F.sum("__w").over(window.rangeBetween(Window.unboundedPreceding, gap))
        return upto - F.coalesce(F.sum("__w").over(window.rangeBetween(Window.unboundedPreceding, -gap - 1)), F.lit(0))

    counted = copies.select("*", within().alias("n_all"), within(entity).alias("n_same"))
    return counted.where("__near.k = 0").drop("__w", "__home", "__b", "__near", "__t")


def pair_counts_within_gap(df: DataFrame, place, entity: str, time: str, gap: int,
                           weight: str | None = None, out: str = "pairs") -> DataFrame:
    """Per (place, entity): how many records of other entities at the place
    lie within ``gap`` of each of the entity's records, summed; positive only."""
    places = _cols(place)
    nb = neighbour_weights(df, place, entity, time, gap, weight)
    w = F.col(weight) if weight else F.lit(1)
    return (nb.groupBy(*places, entity)
            .agg(F.sum(w * (F.col("n_all") - F.col("n_same"))).cast("bigint").alias(out))
            .where(F.col(out) > 0))


def headcount_within_gap(df: DataFrame, place, entity: str, time: str, gap: int,
                         weight: str | None = None, out: str = "people") -> DataFrame:
    """Per place: distinct entities with a record within ``gap`` of another entity's record."""
    places = _cols(place)
    nb = neighbour_weights(df, place, entity, time, gap, weight)
    return (nb.where(F.col("n_all") > F.col("n_same")).select(*places, entity).distinct()
            .groupBy(*places).agg(F.count(F.lit(1)).alias(out)))


def pairs_within_gap(df: DataFrame, place, entity: str, time: str, gap: int,
                     weight: str | None = None, suffixes: tuple[str, str] = ("_1", "_2")) -> DataFrame:
    """Ordered pairs (a, b) of records at one place, different entities, times
    at most ``gap`` apart; both directions appear.  A record of weight k
    stands for k repeated records, and the pair is repeated k_a * k_b times."""
    places = _cols(place)
    s1, s2 = suffixes
    w = F.col(weight) if weight else F.lit(1)
    base = df.select(*places, entity, time, w.alias("__w"), _bucket(time, gap).alias("__home"))
    left = base.select(*places, F.col(entity).alias(entity + s1), F.col(time).alias(time + s1),
                       F.col("__w").alias("__w1"), F.col("__home").alias("__b"))
    right = base.select(*places, F.col(entity).alias(entity + s2), F.col(time).alias(time + s2),
                        F.col("__w").alias("__w2"),
                        F.explode(F.transform(_beside("__home"), lambda near: near["b"])).alias("__b"))
    joined = (left.join(right, places + ["__b"])
              .where((F.col(entity + s1) != F.col(entity + s2))
                     & (F.abs(F.col(time + s1) - F.col(time + s2)) <= gap)))
    expanded = joined.withColumn(
        "__rep", F.explode(F.array_repeat(F.lit(1), (F.col("__w1") * F.col("__w2")).cast("int"))))
    return expanded.select(*places, entity + s1, time + s1, entity + s2, time + s2)


def partner_counts_within_gap(df: DataFrame, place, entity: str, time: str, gap: int,
                              out: str = "partners", part_records: int = PART_RECORDS) -> DataFrame:
    """Per (place, entity): how many distinct other entities had a record at
    the place within ``gap`` of one of the entity's records; positive only.

    Records are first reduced to an entity's earliest and latest time in each
    bucket.  Entities in one bucket always meet; those in neighbouring ones
    do if the later's earliest time is within the gap of the other's latest.
    A place with more than ``part_records`` records is counted in parts.
    """
    places = _cols(place)
    records = df.select(*places, entity, F.col(time).cast("bigint").alias("__t")).dropna()
    stays = (records.withColumn("__b", _bucket("__t", gap)).repartition(*places, entity).groupBy(*places, entity, "__b")
             .agg(F.min("__t").alias("first"), F.max("__t").alias("last")))
    visitors = stays.groupBy(*places, entity).agg(F.collect_list(F.struct("first", "last")).alias("__stays"))
    busy = (records.groupBy(*places).agg(F.ceil(F.count(F.lit(1)) / part_records).cast("int").alias("__parts"))
            .where("__parts > 1"))
    parts = F.coalesce("__parts", F.lit(1))
    rows = (visitors.join(F.broadcast(busy), places, "left").withColumn("__home", F.pmod(F.hash(entity), parts))
            .withColumn("__part", F.explode(F.sequence(F.lit(0), parts - 1)))
            .select(*places, "__part", (F.col("__home") == F.col("__part")).alias("__own"), entity, "__stays"))
    keys = [*places, "__part"]
    found = T.StructType([*[rows.schema[name] for name in [*keys, entity]], T.StructField("__met", T.LongType())])
    met = (rows.repartition(*keys).sortWithinPartitions(*keys, F.desc("__own"))
           .mapInArrow(count_partners(keys, entity, int(gap)), found))
    return met.groupBy(*places, entity).agg(F.sum("__met").alias(out))


def pair_counts_any_time(df: DataFrame, place, entity: str, out: str = "pairs") -> DataFrame:
    """Per (place, entity): n * (N - n) with n the entity's records at the
    place and N all records there, that is, ordered pairs with records of
    other entities at any time; positive only."""
    places = _cols(place)
    per_entity = df.groupBy(*places, entity).agg(F.count(F.lit(1)).alias("__n"))
    # totals per place joined back on the place: adaptive execution splits a
    # busy place's rows over several tasks (skew join) or broadcasts the totals
    totals = per_entity.groupBy(*places).agg(F.sum("__n").alias("__total"))
    return (per_entity.join(totals, places)
            .select(*places, entity, (F.col("__n") * (F.col("__total") - F.col("__n"))).alias(out))
            .where(F.col(out) > 0))


def headcount_any_time(df: DataFrame, place, entity: str, out: str = "people", minimum: int = 2) -> DataFrame:
    """Per place: distinct entities, for places with at least ``minimum`` of them."""
    places = _cols(place)
    return (df.groupBy(*places).agg(F.count_distinct(entity).alias(out))
            .where(F.col(out) >= minimum))


def coincident_records(df: DataFrame, place, time: str, minimum: int = 2, out: str = "records",
                       distinct_of: str | None = None) -> DataFrame:
    """(time, place) groups holding at least ``minimum`` records (or distinct
    values of ``distinct_of``)."""
    places = _cols(place)
    agg = F.count_distinct(distinct_of) if distinct_of else F.count(F.lit(1))
    return df.groupBy(*places, time).agg(agg.alias(out)).where(F.col(out) >= minimum)
