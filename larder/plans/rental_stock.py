"""Film-rental stock and service jobs: when films were out of stock, which films go together, what
late returns cost, and whether the tables of a dump refer to each other correctly."""

from __future__ import annotations

import datetime as dt
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder import tables
from larder.functions.dates import ntz_literal
from larder.operators.topk import top_k_per_group
from larder.plans.rental_reports import OVERDUE_RENTALS_SQL, late_rentals

#: Child table, its column, and the parent table with a column of the same name.
REFERENCES = [
    ("film_category", "film_id", "film"),
    ("film_category", "category_id", "category"),
    ("film_actor", "actor_id", "actor"),
    ("film_actor", "film_id", "film"),
    ("inventory", "film_id", "film"),
    ("rental", "inventory_id", "inventory"),
    ("payment", "rental_id", "rental"),
]


def film_stockouts(inventory: DataFrame, rental: DataFrame, as_of: dt.datetime = dt.datetime(2023, 1, 1)) -> DataFrame:
    """How often and how long each store had every copy of a film rented out, up to ``as_of``.

    Each rental is cut to the time that no earlier rental of its copy covers, so a copy is never out
    twice.  Copies leaving and coming back then give the number out after every change.
    """
    now = ntz_literal(as_of)
    rows = rental.where((F.col("rental_date") < now) & (F.col("return_date").isNull() | (F.col("return_date") > F.col("rental_date"))))
    rows = rows.select("inventory_id", F.col("rental_date").alias("start"), F.least(F.coalesce("return_date", now), now).alias("end"))
    earlier = Window.partitionBy("inventory_id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    spans = rows.withColumn("start", F.greatest("start", F.max("end").over(earlier))).where("start < end")

    shelf = ["store_id", "film_id"]
    moves = (spans.join(inventory.select("inventory_id", *shelf), "inventory_id")
             .select(*shelf, F.inline(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change")),
                                              F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))))
             .groupBy(*shelf, "at").agg(F.sum("change").alias("change")).where("change != 0"))
    by_time = Window.partitionBy(*shelf).orderBy("at")
    levels = moves.select(*shelf, F.sum("change").over(by_time).alias("out"),
                          F.timestamp_diff("MICROSECOND", F.col("at"), F.lead("at").over(by_time)).alias("micros"))
    copies = inventory.groupBy(*shelf).agg(F.count(F.lit(1)).alias("copies"))
    empty = (levels.join(copies, shelf).where("out = copies").groupBy(*shelf)
             .agg(F.count(F.lit(1)).alias("stockouts"), F.sum("micros").alias("micros")))
    return copies.join(empty, shelf, "left").select(
        *shelf, "copies", F.coalesce("stockouts", F.lit(0)).cast("bigint").alias("stockouts"),
        (F.coalesce("micros", F.lit(0)) / F.lit(3_600_000_000.0)).alias("stockout_hours"))


def films_rented_together(rental: DataFrame, inventory: DataFrame, k: int = 10, block_size: int = 2_000_000) -> DataFrame:
    """For every film, the ``k`` other films that most of its customers have rented too.

    A customer counts once per film.  Films are dealt into blocks of about ``block_size`` rentals, and every
    block meets every other in a task of its own, which counts all shared customers of one film at a time
    and passes on its ``k`` best.  So pairs of films, most of which share a single busy customer, are
    counted where they arise and never become rows.
    """
    blocks = rental.count() // block_size + 1
    seen = (rental.select("inventory_id", "customer_id").distinct()
            .join(inventory.select("inventory_id", "film_id"), "inventory_id").select("customer_id", "film_id")
            .where("customer_id is not null and film_id is not null").distinct()
            .withColumn("block", F.pmod(F.xxhash64("film_id"), F.lit(blocks))))
    every_block = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint")))
    films = (seen.groupBy("film_id", F.col("block").alias("low")).agg(F.collect_list("customer_id").alias("customers"))
             .select("low", every_block.alias("high"), "film_id", "customers"))
    others = (seen.groupBy("customer_id", F.col("block").alias("high")).agg(F.collect_list("film_id").alias("films"))
              .select(every_block.alias("low"), "high", "customer_id", "films"))
    film_type = inventory.schema["film_id"].dataType.simpleString()
    best = films.groupBy("low", "high").cogroup(others.groupBy("low", "high")).applyInPandas(
        lambda left, right: most_shared(left, right, k), f"film_id {film_type}, other_film_id {film_type}, customers bigint")
    return top_k_per_group(best, ["film_id"], [F.desc("customers"), F.asc("other_film_id")], k).select(
        "film_id", "rank", "other_film_id", "customers")


def most_shared(films: pd.DataFrame, others: pd.DataFrame, k: int) -> pd.DataFrame:
    """Per film of ``films`` (film_id, customers), the ``k`` films of ``others`` (customer_id, films) with most
    customers in common; of equal ones, those with the lowest ids."""
    found = []
    if len(films) and len(others):
        others = others.sort_values("customer_id")
        known = others["customer_id"].to_numpy()
        ids, places = np.unique(np.concatenate(others["films"].to_list()), return_inverse=True)
        rented = np.split(places, np.cumsum(others["films"].map(len))[:-1])
        for film, customers in zip(films["film_id"], films["customers"]):
            at = np.minimum(np.searchsorted(known, customers), len(known) - 1)
            at = at[known[at] == customers]
            if not len(at):
                continue
            shared = np.bincount(np.concatenate([rented[i] for i in at]), minlength=len(ids))
            own = np.searchsorted(ids, film)
            if own < len(ids) and ids[own] == film:
                shared[own] = 0
            for least in (8, 4, 2, 1):  # Most films share a customer or two; look at them only if needed.
                some = np.flatnonzero(shared >= least)
                if len(some) >= k:
                    counts = shared[some]
                    last = np.partition(counts, -k)[-k]
                    more = some[counts > last]
                    some = np.concatenate([more, some[counts == last][:k - len(more)]])
                    break
            found.append((np.full(len(some), film), ids[some], shared[some]))
    columns = [np.concatenate(c) for c in zip(*found)] or [np.array([], "int64")] * 3
    return pd.DataFrame(dict(zip(["film_id", "other_film_id", "customers"], columns)))


def late_fees(rental: DataFrame, inventory: DataFrame, film: DataFrame, late_fee_rate: DataFrame,
              as_of: dt.datetime = dt.datetime(2023, 1, 1)) -> DataFrame:
    """Fee of every overdue rental: full days late, at the rate its store had when the rental began.

    Of rates valid from the same day, the one entered last (highest ``rate_id``) holds.  Without a
    rate there is no fee (null).  A store's rates travel as one short list.
    """
    rates = late_fee_rate.groupBy("store_id").agg(F.collect_list(F.struct("valid_from", "rate_id", "daily_rate")).alias("rates"))
    began = F.col("rental_date").cast("date")
    rate = F.array_max(F.filter("rates", lambda r: r["valid_from"] <= began))["daily_rate"]
    return (late_rentals(rental, inventory, film, as_of).join(rates, "store_id", "left")
            .select("rental_id", "customer_id", "store_id", "days_late", rate.alias("daily_rate"))
            .withColumn("late_fee", (F.col("days_late") * F.col("daily_rate")).cast("decimal(15,2)")))


def reference_faults(child: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    """One row: rows of ``child``, and how many have no value or an unknown value in ``column``."""
    keys = child.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    known = parent.select(F.col(column).alias("known")).distinct()
    orphan = F.col(column).isNotNull() & F.col("known").isNull()

    def rows(condition=None):
        return F.coalesce(F.sum("n" if condition is None else F.when(condition, F.col("n"))), F.lit(0)).cast("bigint")

    return keys.join(known, F.col(column) == F.col("known"), "left").agg(
        rows().alias("child_rows"), rows(F.col(column).isNull()).alias("null_rows"),
        rows(orphan).alias("orphan_rows"), F.count_if(orphan).alias("orphan_keys"))


# ---------------------------------------------------------------- entry points

def run_film_stockouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return film_stockouts(*tables.load_many(spark, tables_dir, "inventory", "rental"))


def run_films_rented_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return films_rented_together(*tables.load_many(spark, tables_dir, "rental", "inventory"))


def run_rental_late_fee_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_fees(*tables.load_many(spark, tables_dir, "rental", "inventory", "film", "late_fee_rate"))


def run_rental_integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Faults of every reference between the film-rental tables, zeros included."""
    reports = []
    for child, column, parent in REFERENCES:
        faults = reference_faults(*tables.load_many(spark, tables_dir, child), column, tables.load(spark, tables_dir, parent))
        reports.append(faults.select(F.lit(child).alias("child_table"), F.lit(column).alias("child_column"),
                                     F.lit(parent).alias("parent_table"), "*"))
    return reduce(DataFrame.unionByName, reports)


# ---------------------------------------------------------------- reference SQL (DuckDB)

FILM_STOCKOUTS_SQL = """
WITH used AS (SELECT i.store_id, i.film_id, r.inventory_id, r.rental_date AS a,
                     least(coalesce(r.return_date, TIMESTAMP '2023-01-01'), TIMESTAMP '2023-01-01') AS b
              FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id
              WHERE r.rental_date < TIMESTAMP '2023-01-01' AND (r.return_date IS NULL OR r.return_date > r.rental_date)),
moments AS (SELECT store_id, film_id, a AS t FROM used UNION SELECT store_id, film_id, b FROM used),
copies AS (SELECT store_id, film_id, count(*) AS copies FROM inventory GROUP BY ALL),
state AS (SELECT m.store_id, m.film_id, m.t, lead(m.t) OVER w AS next_t, m.out = c.copies AS empty,
                 lag(m.out) OVER w IS NOT DISTINCT FROM c.copies AS was_empty
          FROM (SELECT m.store_id, m.film_id, m.t, count(DISTINCT u.inventory_id) AS out
                FROM moments m LEFT JOIN used u ON u.store_id = m.store_id AND u.film_id = m.film_id AND u.a <= m.t AND u.b > m.t
                GROUP BY ALL) m JOIN copies c ON c.store_id = m.store_id AND c.film_id = m.film_id
          WINDOW w AS (PARTITION BY m.store_id, m.film_id ORDER BY m.t))
SELECT c.store_id, c.film_id, c.copies, count(*) FILTER (WHERE s.empty AND NOT s.was_empty) AS stockouts,
       coalesce(sum(epoch_us(s.next_t) - epoch_us(s.t)) FILTER (WHERE s.empty), 0) / 3.6e9 AS stockout_hours
FROM copies c LEFT JOIN state s ON s.store_id = c.store_id AND s.film_id = c.film_id GROUP BY c.store_id, c.film_id, c.copies
"""

FILMS_RENTED_TOGETHER_SQL = """
WITH seen AS (SELECT r.customer_id, i.film_id FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id),
pairs AS (SELECT a.film_id, b.film_id AS other_film_id, count(DISTINCT a.customer_id) AS customers
          FROM seen a JOIN seen b ON b.customer_id = a.customer_id AND b.film_id <> a.film_id GROUP BY ALL)
SELECT film_id, row_number() OVER (PARTITION BY film_id ORDER BY customers DESC, other_film_id) AS rank, other_film_id, customers
FROM pairs QUALIFY rank <= 10
"""

RENTAL_LATE_FEE_ESTIMATE_SQL = f"""
WITH late AS (SELECT o.rental_id, o.customer_id, i.store_id, o.days_late, (
        SELECT f.daily_rate FROM late_fee_rate f WHERE f.store_id = i.store_id AND f.valid_from <= CAST(r.rental_date AS DATE)
        ORDER BY f.valid_from DESC, f.rate_id DESC LIMIT 1) AS daily_rate
      FROM ({OVERDUE_RENTALS_SQL}) o JOIN rental r ON r.rental_id = o.rental_id JOIN inventory i ON i.inventory_id = r.inventory_id)
SELECT *, CAST(days_late * daily_rate AS DECIMAL(15,2)) AS late_fee FROM late
"""

RENTAL_INTEGRITY_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{child}' AS child_table, '{column}' AS child_column, '{parent}' AS parent_table, count(*) AS child_rows,
       count(*) FILTER (WHERE {column} IS NULL) AS null_rows, count(*) FILTER (WHERE lost) AS orphan_rows,
       count(DISTINCT {column}) FILTER (WHERE lost) AS orphan_keys
FROM (SELECT c.{column}, c.{column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{column} = c.{column}) AS lost
      FROM {child} c)""" for child, column, parent in REFERENCES)
