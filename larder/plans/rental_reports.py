"""Film-rental store reports: revenue by category, film and month, copy turnover, overdue and
unpaid rentals, orphan payments, customer summaries and cohorts, per-category rankings and the
gold film catalog.

Conventions: a payment is *placed* when its rental names an existing copy whose film has at
least one category link; repeated category links count once and a film in two categories
credits both in full.  Payments are summed per rental before the copy/film/category joins,
so the wide joins run on one row per rental, not per payment.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder import tables
from larder.functions.dates import ntz_literal
from larder.operators.intervals import overlapping_pairs
from larder.operators.topk import top_k_per_group
from larder.session import new_run_dir
from larder.sources import tables as io

MONEY = "decimal(15,2)"
def _zero():
    return F.lit(0).cast(MONEY)


def _t(spark, tables_dir, *names):
    return tables.load_many(spark, tables_dir, *names)


def _film_categories(film_category: DataFrame) -> DataFrame:
    return film_category.select("film_id", "category_id").distinct()


def _payments_per_rental(payment: DataFrame, *extra_keys) -> DataFrame:
    return (payment.where(F.col("rental_id").isNotNull())
            .groupBy("rental_id", *extra_keys)
            .agg(F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("payments")))


def _rental_films(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """(rental_id, film_id) for rentals naming an existing copy."""
    return rental.select("rental_id", "inventory_id").join(
        inventory.select("inventory_id", "film_id"), "inventory_id").select("rental_id", "film_id")


def film_counts(film: DataFrame, inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Per film: copies, rentals of those copies and distinct renting customers (0 when none)."""
    copies = inventory.groupBy("film_id").agg(F.count(F.lit(1)).alias("copies"))
    per_copy_customer = rental.groupBy("inventory_id", "customer_id").agg(F.count(F.lit(1)).alias("n"))
    per_film_customer = (per_copy_customer.join(inventory.select("inventory_id", "film_id"), "inventory_id")
                         .groupBy("film_id", "customer_id").agg(F.sum("n").alias("n")))
    rentals = per_film_customer.groupBy("film_id").agg(
        F.sum("n").alias("rentals"), F.count(F.lit(1)).alias("customers"))
    return (film.select("film_id", "title")
            .join(copies, "film_id", "left").join(rentals, "film_id", "left")
            .select("film_id", "title",
                    F.coalesce("copies", F.lit(0)).cast("bigint").alias("copies"),
                    F.coalesce("rentals", F.lit(0)).cast("bigint").alias("rentals"),
                    F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers")))


def film_revenue(film: DataFrame, inventory: DataFrame, rental: DataFrame, payment: DataFrame) -> DataFrame:
    per_film = (_payments_per_rental(payment).join(_rental_films(rental, inventory), "rental_id")
                .groupBy("film_id").agg(F.sum("revenue").alias("revenue"), F.sum("payments").alias("payments")))
    out = film.select("film_id", "title").join(per_film, "film_id", "left")
    return out.select(
        "film_id", "title",
        F.coalesce(F.col("revenue").cast(MONEY), _zero()).alias("revenue"),
        F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
        F.when(F.col("payments") > 0, F.col("revenue").cast("double") / F.col("payments")).alias("avg_payment"),
    )


def category_revenue(payment, rental, inventory, film_category, category) -> DataFrame:
    """Placed revenue, payments and rentals per category row (zero when none), plus one row
    with NULL category for all payments that cannot be placed.

    Payments are summed per rental once and tagged with their film when placed (a rental has
    one copy, so the left join never multiplies rows); both outputs come from that one result.
    """
    per_rental = payment.groupBy("rental_id").agg(
        F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("payments"))
    links = _film_categories(film_category)
    placed_rentals = _rental_films(rental, inventory).join(links.select("film_id").distinct(), "film_id", "left_semi")
    tagged = per_rental.join(placed_rentals, "rental_id", "left")
    per_film = tagged.where(F.col("film_id").isNotNull()).groupBy("film_id").agg(
        F.sum("revenue").alias("revenue"), F.sum("payments").alias("payments"), F.count(F.lit(1)).alias("rentals"))
    per_cat = (per_film.join(links, "film_id").groupBy("category_id")
               .agg(F.sum("revenue").alias("revenue"), F.sum("payments").alias("payments"),
                    F.sum("rentals").alias("rentals")))
    rows = F.broadcast(category.select("category_id", "name")).join(per_cat, "category_id", "left")
    rows = rows.select(
        "category_id", "name",
        F.coalesce(F.col("revenue").cast(MONEY), _zero()).alias("revenue"),
        F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
        F.coalesce("rentals", F.lit(0)).cast("bigint").alias("rentals"),
    )
    unplaced = tagged.where(F.col("film_id").isNull()).agg(
        F.coalesce(F.sum("revenue").cast(MONEY), _zero()).alias("revenue"),
        F.coalesce(F.sum("payments"), F.lit(0)).cast("bigint").alias("payments"),
        F.count("rental_id").cast("bigint").alias("rentals"),
    ).select(F.lit(None).cast("bigint").alias("category_id"), F.lit(None).cast("string").alias("name"),
             "revenue", "payments", "rentals")
    return rows.unionByName(unplaced)


def monthly_category_revenue(payment, rental, inventory, film_category, category) -> DataFrame:
    month = F.trunc(F.col("payment_date").cast("date"), "month").alias("month")
    per_rental = (payment.where(F.col("rental_id").isNotNull()).groupBy("rental_id", month)
                  .agg(F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("payments")))
    per_film = (per_rental.join(_rental_films(rental, inventory), "rental_id")
                .groupBy("film_id", "month").agg(F.sum("revenue").alias("revenue"), F.sum("payments").alias("payments")))
    per_cat = (per_film.join(_film_categories(film_category), "film_id")
               .groupBy("month", "category_id")
               .agg(F.sum("revenue").alias("revenue"), F.sum("payments").alias("payments")))
    return (per_cat.join(F.broadcast(category.select("category_id", "name")), "category_id", "left")
            .select("month", "category_id", "name", F.col("revenue").cast(MONEY).alias("revenue"),
                    F.col("payments").cast("bigint").alias("payments")))


def late_rentals(rental, inventory, film, as_of: dt.datetime) -> DataFrame:
    """Rentals that came back after their due time or are still out past it, with their store."""
    rows = (rental.join(inventory.select("inventory_id", "film_id", "store_id"), "inventory_id")
            .join(film.select("film_id", "rental_duration"), "film_id"))
    due = F.timestamp_add("DAY", F.col("rental_duration"), F.col("rental_date"))
    end = F.coalesce(F.col("return_date"), ntz_literal(as_of))
    rows = rows.select("rental_id", "customer_id", "film_id", "store_id", "rental_date", "return_date",
                       due.alias("due"), end.alias("_end"))
    valid = F.col("return_date").isNull() | (F.col("return_date") >= F.col("rental_date"))
    late_micros = F.timestamp_diff("MICROSECOND", F.col("due"), F.col("_end"))
    return (rows.where(valid & (F.col("_end") > F.col("due")))
            .withColumn("days_late", F.floor(late_micros / F.lit(86_400_000_000)).cast("int")).drop("_end"))


def overdue_rentals(rental, inventory, film, as_of: dt.datetime = dt.datetime(2023, 1, 1)) -> DataFrame:
    return late_rentals(rental, inventory, film, as_of).select(
        "rental_id", "customer_id", "film_id", "due", "return_date", "days_late")


def unpaid_rentals(rental, payment, inventory) -> DataFrame:
    paid = payment.select("rental_id").where(F.col("rental_id").isNotNull())
    return (rental.join(paid, "rental_id", "left_anti")
            .join(inventory.select("inventory_id", "film_id"), "inventory_id", "left")
            .select("rental_id", "customer_id", "rental_date",
                    F.col("return_date").isNotNull().alias("returned"), "film_id"))


def orphan_payments(payment, rental) -> DataFrame:
    no_id = payment.where(F.col("rental_id").isNull()).withColumn("reason", F.lit("no_rental_id"))
    unknown = (payment.where(F.col("rental_id").isNotNull())
               .join(rental.select("rental_id"), "rental_id", "left_anti")
               .withColumn("reason", F.lit("unknown_rental")))
    cols = ["payment_id", "customer_id", "rental_id", "amount", "payment_date", "reason"]
    return no_id.select(*cols).unionByName(unknown.select(*cols))


def inventory_turnover(inventory, rental) -> DataFrame:
    per_copy = rental.groupBy("inventory_id").agg(
        F.count(F.lit(1)).alias("rentals"), F.min("rental_date").alias("first_rental"),
        F.max("rental_date").alias("last_rental"), F.count_if(F.col("return_date").isNull()).alias("open_rentals"))
    return (inventory.select("inventory_id", "film_id", "store_id").join(per_copy, "inventory_id", "left")
            .select("inventory_id", "film_id", "store_id",
                    F.coalesce("rentals", F.lit(0)).cast("bigint").alias("rentals"),
                    "first_rental", "last_rental",
                    F.coalesce("open_rentals", F.lit(0)).cast("bigint").alias("open_rentals")))


def customer_rental_summary(rental, payment) -> DataFrame:
    paid_ids = payment.where(F.col("rental_id").isNotNull()).select("rental_id").distinct() \
        .withColumn("_paid", F.lit(True))
    rentals = (rental.select("rental_id", "customer_id", "rental_date").join(paid_ids, "rental_id", "left")
               .groupBy("customer_id").agg(
                   F.count(F.lit(1)).alias("rentals"), F.count_if(F.col("_paid").isNull()).alias("unpaid"),
                   F.min("rental_date").alias("first_rental"), F.max("rental_date").alias("last_rental")))
    pays = payment.groupBy("customer_id").agg(F.sum("amount").alias("paid"), F.count(F.lit(1)).alias("payments"))
    return rentals.join(pays, "customer_id", "full").select(
        "customer_id",
        F.coalesce("rentals", F.lit(0)).cast("bigint").alias("rentals"),
        F.coalesce("unpaid", F.lit(0)).cast("bigint").alias("unpaid"),
        F.coalesce(F.col("paid").cast(MONEY), _zero()).alias("paid"),
        F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
        "first_rental", "last_rental")


def copies_out_at(inventory, rental, as_of: dt.datetime = dt.datetime(2022, 10, 15, 12)) -> DataFrame:
    t = ntz_literal(as_of)
    open_at = rental.where((F.col("rental_date") <= t) & (F.col("return_date").isNull() | (F.col("return_date") > t)))
    per_copy = open_at.groupBy("inventory_id").agg(F.count(F.lit(1)).alias("n"))
    out = (per_copy.join(inventory.select("inventory_id", "store_id"), "inventory_id")
           .groupBy("store_id").agg(F.count(F.lit(1)).alias("out"), F.sum("n").alias("open_rentals")))
    copies = inventory.groupBy("store_id").agg(F.count(F.lit(1)).alias("copies"))
    return copies.join(out, "store_id", "left").select(
        "store_id", "copies", F.coalesce("out", F.lit(0)).cast("bigint").alias("out"),
        F.coalesce("open_rentals", F.lit(0)).cast("bigint").alias("open_rentals"))


def store_daily_rental_activity(rental, inventory) -> DataFrame:
    rows = rental.join(inventory.select("inventory_id", "store_id"), "inventory_id")
    starts = rows.groupBy("store_id", F.col("rental_date").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("rentals"), F.count_distinct("customer_id").alias("customers"))
    returns = (rows.where(F.col("return_date").isNotNull())
               .groupBy("store_id", F.col("return_date").cast("date").alias("day"))
               .agg(F.count(F.lit(1)).alias("returns")))
    return starts.join(returns, ["store_id", "day"], "full").select(
        "store_id", "day",
        F.coalesce("rentals", F.lit(0)).cast("bigint").alias("rentals"),
        F.coalesce("returns", F.lit(0)).cast("bigint").alias("returns"),
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"))


def rental_customer_cohorts(rental) -> DataFrame:
    months = rental.select("customer_id", F.trunc(F.col("rental_date").cast("date"), "month").alias("month")).distinct()
    cohorts = months.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (months.join(cohorts, "customer_id")
              .withColumn("month_offset", F.months_between("month", "cohort").cast("int"))
              .groupBy("cohort", "month_offset").agg(F.count(F.lit(1)).alias("active")))
    return active.join(sizes, "cohort").select("cohort", "month_offset", "cohort_size", "active")


def underpaid_rentals(rental, inventory, film, payment) -> DataFrame:
    rows = (_payments_per_rental(payment).join(_rental_films(rental, inventory), "rental_id")
            .join(film.select("film_id", "rental_rate"), "film_id"))
    return (rows.where(F.col("revenue") < F.col("rental_rate"))
            .select("rental_id", "film_id", "rental_rate", F.col("revenue").cast(MONEY).alias("paid"),
                    (F.col("rental_rate") - F.col("revenue")).cast("decimal(16,2)").alias("shortfall")))


def top_films_per_category(category, film_category, film, inventory, rental, k: int = 3) -> DataFrame:
    counts = film_counts(film, inventory, rental).select("film_id", "title", "rentals")
    rows = (_film_categories(film_category).join(counts, "film_id")
            .join(F.broadcast(category.select("category_id", "name")), "category_id"))
    ranked = top_k_per_group(rows, ["category_id"], [F.desc("rentals"), F.asc("film_id")], k)
    return ranked.select("category_id", "name", "rank", "film_id", "title", "rentals")


def top_actors_per_category(category, film_category, film_actor, actor, k: int = 3) -> DataFrame:
    links = _film_categories(film_category)
    cast = film_actor.select("actor_id", "film_id").distinct()
    films = (links.join(cast, "film_id").groupBy("category_id", "actor_id")
             .agg(F.count(F.lit(1)).alias("films")))
    ranked = top_k_per_group(films, ["category_id"], [F.desc("films"), F.asc("actor_id")], k)
    return (ranked.join(F.broadcast(category.select("category_id", "name")), "category_id")
            .join(actor.select("actor_id", "first_name", "last_name"), "actor_id")
            .select("category_id", "name", "rank", "actor_id", "first_name", "last_name", "films"))


def film_catalog(film, film_category, category, film_actor, inventory, rental, payment) -> DataFrame:
    names = (_film_categories(film_category).join(F.broadcast(category.select("category_id", "name")), "category_id")
             .groupBy("film_id").agg(F.array_sort(F.collect_set("name")).alias("categories")))
    cast = film_actor.groupBy("film_id").agg(F.array_sort(F.collect_set("actor_id")).alias("actor_ids"))
    counts = film_counts(film, inventory, rental).select("film_id", "copies", "rentals")
    revenue = film_revenue(film, inventory, rental, payment).select("film_id", "revenue")
    return (film.select("film_id", "title", "rating", "rental_rate")
            .join(names, "film_id", "left").join(cast, "film_id", "left")
            .join(counts, "film_id").join(revenue, "film_id")
            .select("film_id", "title", "rating", "rental_rate",
                    F.coalesce("categories", F.array().cast("array<string>")).alias("categories"),
                    F.coalesce("actor_ids", F.array().cast("array<bigint>")).alias("actor_ids"),
                    "copies", "rentals", "revenue"))


def film_rental_gaps(inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Per rented copy: how long it sat on the shelf between a return and its next rental.

    Rentals of a copy are ordered by rental time; a gap is the time from a return to the next
    rental start when that start is not before the return (overlapping records give none).
    A return dated before its own rental is impossible and is ignored.
    A window per copy is bounded: a physical copy has at most a few rentals per day.
    """
    by_copy = Window.partitionBy("inventory_id").orderBy("rental_date", "rental_id")
    returned = F.when(F.col("return_date") >= F.col("rental_date"), F.col("return_date"))
    seq = rental.select("inventory_id", "rental_date", returned.alias("return_date"),
                        F.lead("rental_date").over(by_copy).alias("next_start"))
    gap = F.timestamp_diff("MICROSECOND", F.col("return_date"), F.col("next_start")) / F.lit(3_600_000_000.0)
    seq = seq.withColumn("gap_hours", F.when(F.col("next_start") >= F.col("return_date"), gap))
    per_copy = seq.groupBy("inventory_id").agg(
        F.count(F.lit(1)).alias("rentals"), F.count("gap_hours").alias("gaps"),
        F.avg("gap_hours").alias("avg_gap_hours"), F.max("gap_hours").alias("max_gap_hours"),
        F.max("return_date").alias("last_return"))
    return inventory.select("inventory_id", "film_id", "store_id").join(per_copy, "inventory_id")


def repeat_film_renters(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Customers who rented the same film (any copy) more than once."""
    per_copy = rental.groupBy("customer_id", "inventory_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("rental_date").alias("first"), F.max("rental_date").alias("last"))
    per_film = (per_copy.join(inventory.select("inventory_id", "film_id"), "inventory_id")
                .groupBy("customer_id", "film_id").agg(
                    F.sum("n").alias("rentals"), F.min("first").alias("first_rental"),
                    F.max("last").alias("last_rental")))
    return per_film.where(F.col("rentals") >= 2)


def overlapping_copy_rentals(rental: DataFrame) -> DataFrame:
    """Pairs of rentals of one copy whose periods overlap (open when not returned)."""
    pairs = overlapping_pairs(rental, "inventory_id", "rental_id", "rental_date", "return_date")
    return pairs.select("inventory_id", F.col("a").alias("rental_a"), F.col("b").alias("rental_b"))


# ---------------------------------------------------------------- entry points

def run_category_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_revenue(*_t(spark, tables_dir, "payment", "rental", "inventory", "film_category", "category"))


def run_film_rental_counts(spark, tables_dir):
    return film_counts(*_t(spark, tables_dir, "film", "inventory", "rental"))


def run_film_revenue(spark, tables_dir):
    return film_revenue(*_t(spark, tables_dir, "film", "inventory", "rental", "payment"))


def run_monthly_category_revenue(spark, tables_dir):
    return monthly_category_revenue(*_t(spark, tables_dir, "payment", "rental", "inventory", "film_category", "category"))


def run_overdue_rentals(spark, tables_dir):
    return overdue_rentals(*_t(spark, tables_dir, "rental", "inventory", "film"))


def run_unpaid_rentals(spark, tables_dir):
    return unpaid_rentals(*_t(spark, tables_dir, "rental", "payment", "inventory"))


def run_orphan_payments(spark, tables_dir):
    return orphan_payments(*_t(spark, tables_dir, "payment", "rental"))


def run_inventory_turnover(spark, tables_dir):
    return inventory_turnover(*_t(spark, tables_dir, "inventory", "rental"))


def run_customer_rental_summary(spark, tables_dir):
    return customer_rental_summary(*_t(spark, tables_dir, "rental", "payment"))


def run_copies_out_at(spark, tables_dir):
    return copies_out_at(*_t(spark, tables_dir, "inventory", "rental"))


def run_store_daily_rental_activity(spark, tables_dir):
    return store_daily_rental_activity(*_t(spark, tables_dir, "rental", "inventory"))


def run_rental_customer_cohorts(spark, tables_dir):
    return rental_customer_cohorts(*_t(spark, tables_dir, "rental"))


def run_underpaid_rentals(spark, tables_dir):
    return underpaid_rentals(*_t(spark, tables_dir, "rental", "inventory", "film", "payment"))


def run_top_films_per_category(spark, tables_dir):
    return top_films_per_category(*_t(spark, tables_dir, "category", "film_category", "film", "inventory", "rental"))


def run_top_actors_per_category(spark, tables_dir):
    return top_actors_per_category(*_t(spark, tables_dir, "category", "film_category", "film_actor", "actor"))


def run_overlapping_copy_rentals(spark, tables_dir):
    from larder.session import checkpoint_root
    checkpoint_root(spark)
    return overlapping_copy_rentals(tables.load(spark, tables_dir, "rental"))


def run_film_rental_gaps(spark, tables_dir):
    return film_rental_gaps(*_t(spark, tables_dir, "inventory", "rental"))


def run_repeat_film_renters(spark, tables_dir):
    return repeat_film_renters(*_t(spark, tables_dir, "rental", "inventory"))


def run_film_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the gold film catalog table (replacing it) and return it."""
    path = new_run_dir(spark, "gold-film-catalog") + "/film_catalog"
    io.replace(film_catalog(*_t(spark, tables_dir, "film", "film_category", "category", "film_actor",
                                "inventory", "rental", "payment")), path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_FC = "(SELECT DISTINCT film_id, category_id FROM film_category)"

CATEGORY_REVENUE_SQL = f"""
WITH placed AS (
  SELECT p.payment_id, p.rental_id, p.amount, fc.category_id
  FROM payment p JOIN rental r ON r.rental_id = p.rental_id JOIN inventory i ON i.inventory_id = r.inventory_id
  JOIN {_FC} fc ON fc.film_id = i.film_id),
per_cat AS (SELECT category_id, sum(amount) AS revenue, count(*) AS payments, count(DISTINCT rental_id) AS rentals
            FROM placed GROUP BY category_id),
unplaced AS (SELECT * FROM payment WHERE payment_id NOT IN (SELECT payment_id FROM placed))
SELECT c.category_id, c.name, CAST(coalesce(pc.revenue, 0) AS DECIMAL(15,2)) AS revenue,
       coalesce(pc.payments, 0) AS payments, coalesce(pc.rentals, 0) AS rentals
FROM category c LEFT JOIN per_cat pc ON pc.category_id = c.category_id
UNION ALL
SELECT NULL, NULL, CAST(coalesce(sum(amount), 0) AS DECIMAL(15,2)), count(*), count(DISTINCT rental_id) FROM unplaced
"""

FILM_RENTAL_COUNTS_SQL = """
SELECT f.film_id, f.title,
       (SELECT count(*) FROM inventory i WHERE i.film_id = f.film_id) AS copies,
       (SELECT count(*) FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id WHERE i.film_id = f.film_id) AS rentals,
       (SELECT count(DISTINCT r.customer_id) FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id WHERE i.film_id = f.film_id) AS customers
FROM film f
"""

FILM_REVENUE_SQL = """
WITH pf AS (SELECT i.film_id, sum(p.amount) AS revenue, count(*) AS payments
            FROM payment p JOIN rental r ON r.rental_id = p.rental_id JOIN inventory i ON i.inventory_id = r.inventory_id
            GROUP BY i.film_id)
SELECT f.film_id, f.title, CAST(coalesce(pf.revenue, 0) AS DECIMAL(15,2)) AS revenue, coalesce(pf.payments, 0) AS payments,
       CAST(pf.revenue AS DOUBLE) / pf.payments AS avg_payment
FROM film f LEFT JOIN pf ON pf.film_id = f.film_id
"""

MONTHLY_CATEGORY_REVENUE_SQL = f"""
SELECT CAST(date_trunc('month', p.payment_date) AS DATE) AS month, fc.category_id, c.name,
       CAST(sum(p.amount) AS DECIMAL(15,2)) AS revenue, count(*) AS payments
FROM payment p JOIN rental r ON r.rental_id = p.rental_id JOIN inventory i ON i.inventory_id = r.inventory_id
JOIN {_FC} fc ON fc.film_id = i.film_id LEFT JOIN category c ON c.category_id = fc.category_id
GROUP BY 1, 2, 3
"""

OVERDUE_RENTALS_SQL = """
WITH x AS (
  SELECT r.rental_id, r.customer_id, i.film_id, r.rental_date + to_days(f.rental_duration) AS due, r.return_date,
         coalesce(r.return_date, TIMESTAMP '2023-01-01 00:00:00') AS e
  FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id JOIN film f ON f.film_id = i.film_id
  WHERE r.return_date IS NULL OR r.return_date >= r.rental_date)
SELECT rental_id, customer_id, film_id, due, return_date,
       CAST(floor(date_diff('microsecond', due, e) / 86400000000.0) AS INT) AS days_late
FROM x WHERE e > due
"""

UNPAID_RENTALS_SQL = """
SELECT r.rental_id, r.customer_id, r.rental_date, r.return_date IS NOT NULL AS returned, i.film_id
FROM rental r LEFT JOIN inventory i ON i.inventory_id = r.inventory_id
WHERE NOT EXISTS (SELECT 1 FROM payment p WHERE p.rental_id = r.rental_id)
"""

ORPHAN_PAYMENTS_SQL = """
SELECT payment_id, customer_id, rental_id, amount, payment_date,
       CASE WHEN rental_id IS NULL THEN 'no_rental_id' ELSE 'unknown_rental' END AS reason
FROM payment p WHERE rental_id IS NULL OR NOT EXISTS (SELECT 1 FROM rental r WHERE r.rental_id = p.rental_id)
"""

INVENTORY_TURNOVER_SQL = """
SELECT i.inventory_id, i.film_id, i.store_id, count(r.rental_id) AS rentals, min(r.rental_date) AS first_rental,
       max(r.rental_date) AS last_rental, count(r.rental_id) FILTER (WHERE r.return_date IS NULL) AS open_rentals
FROM inventory i LEFT JOIN rental r ON r.inventory_id = i.inventory_id
GROUP BY i.inventory_id, i.film_id, i.store_id
"""

CUSTOMER_RENTAL_SUMMARY_SQL = """
WITH ids AS (SELECT customer_id FROM rental UNION SELECT customer_id FROM payment),
r AS (SELECT customer_id, count(*) AS rentals,
             count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM payment p WHERE p.rental_id = rental.rental_id)) AS unpaid,
             min(rental_date) AS first_rental, max(rental_date) AS last_rental FROM rental GROUP BY customer_id),
p AS (SELECT customer_id, sum(amount) AS paid, count(*) AS payments FROM payment GROUP BY customer_id)
SELECT ids.customer_id, coalesce(r.rentals, 0) AS rentals, coalesce(r.unpaid, 0) AS unpaid,
       CAST(coalesce(p.paid, 0) AS DECIMAL(15,2)) AS paid, coalesce(p.payments, 0) AS payments, r.first_rental, r.last_rental
FROM ids LEFT JOIN r ON r.customer_id = ids.customer_id LEFT JOIN p ON p.customer_id = ids.customer_id
"""

COPIES_OUT_AT_SQL = """
WITH o AS (SELECT * FROM rental WHERE rental_date <= TIMESTAMP '2022-10-15 12:00:00'
           AND (return_date IS NULL OR return_date > TIMESTAMP '2022-10-15 12:00:00'))
SELECT i.store_id, count(DISTINCT i.inventory_id) AS copies, count(DISTINCT o.inventory_id) AS out, count(o.rental_id) AS open_rentals
FROM inventory i LEFT JOIN o ON o.inventory_id = i.inventory_id GROUP BY i.store_id
"""

STORE_DAILY_RENTAL_ACTIVITY_SQL = """
WITH x AS (SELECT r.*, i.store_id FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id),
s AS (SELECT store_id, CAST(rental_date AS DATE) AS day, count(*) AS rentals, count(DISTINCT customer_id) AS customers FROM x GROUP BY 1, 2),
t AS (SELECT store_id, CAST(return_date AS DATE) AS day, count(*) AS returns FROM x WHERE return_date IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(s.store_id, t.store_id) AS store_id, coalesce(s.day, t.day) AS day, coalesce(s.rentals, 0) AS rentals,
       coalesce(t.returns, 0) AS returns, coalesce(s.customers, 0) AS customers
FROM s FULL JOIN t ON s.store_id = t.store_id AND s.day = t.day
"""

RENTAL_CUSTOMER_COHORTS_SQL = """
WITH m AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', rental_date) AS DATE) AS month FROM rental),
c AS (SELECT customer_id, min(month) AS cohort FROM m GROUP BY customer_id),
s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort)
SELECT c.cohort, CAST(date_diff('month', c.cohort, m.month) AS INT) AS month_offset, s.cohort_size, count(*) AS active
FROM m JOIN c ON c.customer_id = m.customer_id JOIN s ON s.cohort = c.cohort GROUP BY 1, 2, 3
"""

UNDERPAID_RENTALS_SQL = """
WITH p AS (SELECT rental_id, sum(amount) AS paid FROM payment WHERE rental_id IS NOT NULL GROUP BY rental_id)
SELECT r.rental_id, f.film_id, f.rental_rate, CAST(p.paid AS DECIMAL(15,2)) AS paid,
       CAST(f.rental_rate - p.paid AS DECIMAL(16,2)) AS shortfall
FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id JOIN film f ON f.film_id = i.film_id
JOIN p ON p.rental_id = r.rental_id WHERE p.paid < f.rental_rate
"""

TOP_FILMS_PER_CATEGORY_SQL = f"""
WITH fr AS (SELECT f.film_id, f.title, count(r.rental_id) AS rentals
            FROM film f LEFT JOIN inventory i ON i.film_id = f.film_id LEFT JOIN rental r ON r.inventory_id = i.inventory_id
            GROUP BY f.film_id, f.title),
x AS (SELECT c.category_id, c.name, fr.film_id, fr.title, fr.rentals,
             row_number() OVER (PARTITION BY c.category_id ORDER BY fr.rentals DESC, fr.film_id) AS rank
      FROM category c JOIN {_FC} fc ON fc.category_id = c.category_id JOIN fr ON fr.film_id = fc.film_id)
SELECT category_id, name, CAST(rank AS INT) AS rank, film_id, title, rentals FROM x WHERE rank <= 3
"""

TOP_ACTORS_PER_CATEGORY_SQL = f"""
WITH x AS (SELECT fc.category_id, fa.actor_id, count(*) AS films
           FROM {_FC} fc JOIN (SELECT DISTINCT actor_id, film_id FROM film_actor) fa ON fa.film_id = fc.film_id
           JOIN category c ON c.category_id = fc.category_id JOIN actor a ON a.actor_id = fa.actor_id
           GROUP BY 1, 2),
y AS (SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY films DESC, actor_id) AS rank FROM x)
SELECT y.category_id, c.name, CAST(y.rank AS INT) AS rank, y.actor_id, a.first_name, a.last_name, y.films
FROM y JOIN category c ON c.category_id = y.category_id JOIN actor a ON a.actor_id = y.actor_id WHERE y.rank <= 3
"""

FILM_CATALOG_SQL = f"""
WITH cats AS (SELECT fc.film_id, list_sort(list(DISTINCT c.name)) AS categories
              FROM {_FC} fc JOIN category c ON c.category_id = fc.category_id GROUP BY fc.film_id),
cast_ AS (SELECT film_id, list_sort(list(DISTINCT actor_id)) AS actor_ids FROM film_actor GROUP BY film_id),
cp AS (SELECT film_id, count(*) AS copies FROM inventory GROUP BY film_id),
rn AS (SELECT i.film_id, count(*) AS rentals FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id GROUP BY i.film_id),
rv AS (SELECT i.film_id, sum(p.amount) AS revenue FROM payment p JOIN rental r ON r.rental_id = p.rental_id
       JOIN inventory i ON i.inventory_id = r.inventory_id GROUP BY i.film_id)
SELECT f.film_id, f.title, f.rating, f.rental_rate, coalesce(cats.categories, []) AS categories,
       coalesce(cast_.actor_ids, []) AS actor_ids, coalesce(cp.copies, 0) AS copies, coalesce(rn.rentals, 0) AS rentals,
       CAST(coalesce(rv.revenue, 0) AS DECIMAL(15,2)) AS revenue
FROM film f LEFT JOIN cats ON cats.film_id = f.film_id LEFT JOIN cast_ ON cast_.film_id = f.film_id
LEFT JOIN cp ON cp.film_id = f.film_id LEFT JOIN rn ON rn.film_id = f.film_id LEFT JOIN rv ON rv.film_id = f.film_id
"""

OVERLAPPING_COPY_RENTALS_SQL = """
WITH r AS (SELECT * FROM rental WHERE return_date IS NULL OR return_date >= rental_date)
SELECT a.inventory_id, a.rental_id AS rental_a, b.rental_id AS rental_b
FROM r a JOIN r b ON a.inventory_id = b.inventory_id AND a.rental_id < b.rental_id
WHERE (b.return_date IS NULL OR a.rental_date < b.return_date) AND (a.return_date IS NULL OR b.rental_date < a.return_date)
"""

FILM_RENTAL_GAPS_SQL = """
WITH s AS (SELECT inventory_id, rental_date,
                  CASE WHEN return_date >= rental_date THEN return_date END AS return_date,
                  lead(rental_date) OVER (PARTITION BY inventory_id ORDER BY rental_date, rental_id) AS next_start
           FROM rental),
g AS (SELECT *, CASE WHEN next_start >= return_date
                     THEN date_diff('microsecond', return_date, next_start) / 3600000000.0 END AS gap_hours FROM s),
c AS (SELECT inventory_id, count(*) AS rentals, count(gap_hours) AS gaps, avg(gap_hours) AS avg_gap_hours,
             max(gap_hours) AS max_gap_hours, max(return_date) AS last_return FROM g GROUP BY inventory_id)
SELECT i.inventory_id, i.film_id, i.store_id, c.rentals, c.gaps, c.avg_gap_hours, c.max_gap_hours, c.last_return
FROM inventory i JOIN c ON c.inventory_id = i.inventory_id
"""

REPEAT_FILM_RENTERS_SQL = """
SELECT r.customer_id, i.film_id, count(*) AS rentals, min(r.rental_date) AS first_rental, max(r.rental_date) AS last_rental
FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id
GROUP BY 1, 2 HAVING count(*) >= 2
"""
