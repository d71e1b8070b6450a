"""Overlapping intervals within a key, as a day-bucketed band join.

Each interval is copied to every calendar day it covers (open intervals up to the latest
start in the data); each interval's start day is its probe key.  Joining on (key, day) finds,
for every interval, the earlier intervals that are still running on its start day, so the
work grows with the overlaps and the intervals' lengths in days, not with the square of a
key's interval count.  A key with a very large share of the intervals is spread over its
days; adaptive execution splits any remaining hot (key, day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.dates import ntz_literal


def overlapping_pairs(intervals: DataFrame, key: str, ident: str, start: str, end: str) -> DataFrame:
    """Pairs ``(key, a, b)`` with ``a < b`` whose intervals ``[start, end)`` overlap.

    ``end`` NULL means open-ended.  Intervals whose end is before their start are empty and
    never overlap.  Intervals that only touch do not overlap.
    """
    iv = intervals.select(F.col(key).alias("k"), F.col(ident).alias("id"),
                          F.col(start).alias("s"), F.col(end).alias("e"))
    iv = iv.where(F.col("e").isNull() | (F.col("e") >= F.col("s")))
    latest = iv.agg(F.max("s")).first()[0]
    if latest is None:
        return iv.select(F.col("k").alias(key), F.col("id").alias("a"), F.col("id").alias("b"))
    # Closed intervals meet others on the days that they cover; open ones meet every later start of
    # their key, so they are not copied to all days since.
    reach = F.least(F.col("e"), ntz_literal(latest))
    covering = iv.where("e is not null").select(
        "k", F.col("id").alias("p_id"), F.col("s").alias("p_s"), F.col("e").alias("p_e"),
        F.explode(F.sequence(F.to_date("s"), F.to_date(reach))).alias("day"))
    probes = iv.select("k", F.col("id").alias("r_id"), F.col("s").alias("r_s"), F.col("e").alias("r_e"),
                       F.to_date("s").alias("day"))
    earlier = (F.col("p_s") < F.col("r_s")) | ((F.col("p_s") == F.col("r_s")) & (F.col("p_id") < F.col("r_id")))
    overlap = ((F.col("r_e").isNull() | (F.col("p_s") < F.col("r_e")))
               & (F.col("p_e").isNull() | (F.col("r_s") < F.col("p_e"))))
    endless = iv.where("e is null").select("k", F.col("id").alias("p_id"), F.col("s").alias("p_s"), F.col("e").alias("p_e"))
    columns = ["k", "p_id", "r_id"]
    pairs = (covering.join(probes, ["k", "day"]).where(earlier & overlap).select(columns)
             .unionByName(endless.join(probes, "k").where(earlier & overlap).select(columns)))
    return pairs.select(F.col("k").alias(key), F.least("p_id", "r_id").alias("a"), F.greatest("p_id", "r_id").alias("b"))
