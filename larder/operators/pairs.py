"""Co-occurrence pairs: items that share at least ``min_shared`` groups, exactly.

A plain self-join on the group key costs the square of each group's size, which is fatal when
one group holds a large share of all memberships.  Groups are therefore split by size:

* *light* groups (at most ``heavy_threshold`` members) generate their pairs by self-join --
  bounded work per group -- and the pair counts are combined map-side;
* each item's *heavy* groups form a small sorted array; a light pair adds the size of the
  intersection of its two arrays;
* pairs that share no light group but two or more heavy groups are found by grouping items
  on each pair of their heavy groups: every pair generated there is part of the answer.

So no group's members are ever paired unless the pairs are output (or the group is light).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_HEAVY_THRESHOLD = 1000


def shared_group_pairs(memberships: DataFrame, item: str, group: str, min_shared: int = 2,
                       heavy_threshold: int = DEFAULT_HEAVY_THRESHOLD) -> DataFrame:
    """(a, b, shared) for item pairs with ``a < b`` sharing at least ``min_shared`` groups."""
    m = memberships.select(F.col(item).alias("i"), F.col(group).alias("g")).distinct()
    heavy_groups = (m.groupBy("g").agg(F.count(F.lit(1)).alias("n"))
                    .where(F.col("n") > heavy_threshold).select("g"))
    light = m.join(heavy_groups, "g", "left_anti")
    heavy = m.join(heavy_groups, "g", "left_semi")

    a = light.select(F.col("i").alias("a"), "g")
    b = light.select(F.col("i").alias("b"), "g")
    light_pairs = (a.join(b, "g").where(F.col("a") < F.col("b"))
                   .groupBy("a", "b").agg(F.count(F.lit(1)).alias("light")))

    heavy_sets = heavy.groupBy("i").agg(F.array_sort(F.collect_list("g")).alias("hs"))
    ha = heavy_sets.select(F.col("i").alias("a"), F.col("hs").alias("ha"))
    hb = heavy_sets.select(F.col("i").alias("b"), F.col("hs").alias("hb"))
    # Items without heavy groups have no array; the size of a null depends on the session's settings.
    none = F.array().cast(heavy_sets.schema["hs"].dataType)
    common = F.size(F.array_intersect(F.coalesce("ha", none), F.coalesce("hb", none)))
    from_light = (light_pairs.join(ha, "a", "left").join(hb, "b", "left")
                  .select("a", "b", (F.col("light") + common).alias("shared")))

    multi = heavy_sets.where(F.size("hs") >= 2)
    group_pairs = (multi.select("i", F.posexplode("hs").alias("p1", "h1"), "hs")
                   .select("i", "p1", "h1", F.posexplode("hs").alias("p2", "h2"))
                   .where(F.col("p1") < F.col("p2")).select("i", "h1", "h2"))
    x = group_pairs.select(F.col("i").alias("a"), "h1", "h2")
    y = group_pairs.select(F.col("i").alias("b"), "h1", "h2")
    heavy_only = (x.join(y, ["h1", "h2"]).where(F.col("a") < F.col("b")).select("a", "b").distinct()
                  .join(ha, "a").join(hb, "b")
                  .select("a", "b", F.size(F.array_intersect("ha", "hb")).alias("shared")))

    return (from_light.unionByName(heavy_only).groupBy("a", "b").agg(F.max("shared").alias("shared"))
            .where(F.col("shared") >= min_shared))
