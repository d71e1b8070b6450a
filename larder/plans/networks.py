"""Link analysis: actors connected through shared films, co-star pairs, and customer
identities linked through shared email addresses.

Identity links go through an email node (customer -- email -- profile), never through the
pairs of nodes that share an email, so an address used by very many records costs one edge
per record, not a quadratic number of pairs.  Actors and films likewise form a bipartite
graph for the components.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder import tables
from larder.functions.text import email_key
from larder.operators.components import connected_components
from larder.operators.pairs import shared_group_pairs


def actor_costar_components(actor: DataFrame, film_actor: DataFrame) -> DataFrame:
    """Per actor: the smallest actor id of its co-star component and the component's size."""
    links = film_actor.select("actor_id", "film_id").distinct().join(actor.select("actor_id"), "actor_id", "left_semi")
    # Actor a is node 2a, film f is node 2f+1, so both fit one bigint id space.
    edges = links.select((F.col("actor_id") * 2).alias("src"), (F.col("film_id") * 2 + 1).alias("dst"))
    comps = connected_components(edges)
    actors = actor.select("actor_id", (F.col("actor_id") * 2).alias("node"))
    labelled = actors.join(comps, "node", "left").select(
        "actor_id", F.coalesce("component", "node").alias("label"))
    sizes = labelled.groupBy("label").agg(F.min("actor_id").alias("component"),
                                          F.count(F.lit(1)).alias("component_size"))
    return labelled.join(sizes, "label").select("actor_id", "component", "component_size")


def actor_costar_pairs(film_actor: DataFrame, min_shared: int = 2) -> DataFrame:
    pairs = shared_group_pairs(film_actor, "actor_id", "film_id", min_shared)
    return pairs.select(F.col("a").alias("actor_a"), F.col("b").alias("actor_b"),
                        F.col("shared").alias("shared_films"))


def customer_identity_clusters(raw_customers: DataFrame, raw_profiles: DataFrame) -> DataFrame:
    """Clusters of customer ids and profile ids linked by equal email keys (trimmed, lower-cased)."""
    records = raw_customers.select(F.lit("customer").alias("node_type"), F.col("Id").alias("node_id"),
                                   email_key("Email").alias("key")).unionByName(
        raw_profiles.select(F.lit("profile").alias("node_type"), F.col("user_id").alias("node_id"),
                            email_key("email").alias("key")))
    records = records.withColumn("node", F.concat_ws(":", "node_type", "node_id"))
    nodes = records.select("node_type", "node_id", "node").distinct()
    links = records.where(F.col("key").isNotNull()).select("node", "key").distinct()
    shared = links.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2).select("key")
    edges = links.join(shared, "key", "left_semi").select(
        F.col("node").alias("src"), F.concat(F.lit("email:"), F.col("key")).alias("dst"))
    comps = connected_components(edges)
    labelled = nodes.join(comps, "node", "left").select(
        "node_type", "node_id", "node", F.coalesce("component", "node").alias("label"))
    clusters = labelled.groupBy("label").agg(F.min("node").alias("cluster"), F.count(F.lit(1)).alias("cluster_size"))
    return labelled.join(clusters, "label").select("node_type", "node_id", "cluster", "cluster_size")


# ---------------------------------------------------------------- entry points

def run_actor_costar_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return actor_costar_components(*tables.load_many(spark, tables_dir, "actor", "film_actor"))


def run_actor_costar_pairs(spark, tables_dir):
    return actor_costar_pairs(tables.load(spark, tables_dir, "film_actor"))


def run_customer_identity_clusters(spark, tables_dir):
    return customer_identity_clusters(*tables.load_many(spark, tables_dir, "raw_customers", "raw_user_profiles"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

ACTOR_COSTAR_PAIRS_SQL = """
WITH fa AS (SELECT DISTINCT actor_id, film_id FROM film_actor)
SELECT a.actor_id AS actor_a, b.actor_id AS actor_b, count(*) AS shared_films
FROM fa a JOIN fa b ON a.film_id = b.film_id AND a.actor_id < b.actor_id
GROUP BY 1, 2 HAVING count(*) >= 2
"""

ACTOR_COSTAR_COMPONENTS_SQL = """
WITH RECURSIVE fa AS (SELECT DISTINCT actor_id, film_id FROM film_actor WHERE actor_id IN (SELECT actor_id FROM actor)),
e AS (SELECT DISTINCT a.actor_id AS x, b.actor_id AS y FROM fa a JOIN fa b ON a.film_id = b.film_id),
reach(x, y) AS (SELECT actor_id, actor_id FROM actor UNION SELECT reach.x, e.y FROM reach JOIN e ON e.x = reach.y),
comp AS (SELECT x AS actor_id, min(y) AS component FROM reach GROUP BY x)
SELECT actor_id, component, count(*) OVER (PARTITION BY component) AS component_size FROM comp
"""

CUSTOMER_IDENTITY_CLUSTERS_SQL = """
WITH RECURSIVE r AS (
  SELECT 'customer' AS node_type, Id AS node_id, lower(trim(Email, ' \t\n\r\f' || chr(11))) AS k FROM raw_customers
  UNION ALL
  SELECT 'profile', user_id, lower(trim(email, ' \t\n\r\f' || chr(11))) FROM raw_user_profiles),
n AS (SELECT DISTINCT node_type || ':' || node_id AS node, node_type, node_id FROM r),
l AS (SELECT DISTINCT node_type || ':' || node_id AS node, k FROM r WHERE k IS NOT NULL AND k <> ''),
e AS (SELECT DISTINCT a.node AS x, b.node AS y FROM l a JOIN l b ON a.k = b.k),
reach(x, y) AS (SELECT node, node FROM n UNION SELECT reach.x, e.y FROM reach JOIN e ON e.x = reach.y),
c AS (SELECT x AS node, min(y) AS cluster FROM reach GROUP BY x)
SELECT n.node_type, n.node_id, c.cluster, count(*) OVER (PARTITION BY c.cluster) AS cluster_size
FROM n JOIN c ON c.node = n.node
"""
