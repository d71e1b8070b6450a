"""Approximate reports that stay cheap over the whole history.

* Distinct customers per day: HyperLogLog++ (``approx_count_distinct``) at 1% relative
  standard error -- well inside a 5% error budget -- with a few KB of state per day, merged
  map-side, so no per-day set of ids is ever built.
* Price and rental-duration quantiles: Greenwald-Khanna summaries (``percentile_approx``) with
  a rank error of 1/10000 of the group size, merged map-side as well.
* Heavy hitters among rented films: the per-film counts are a map-side-combined aggregate of
  one pass over rentals (exact, hence inside any error bound), filtered at the share threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder import tables
from larder.functions.prices import finite_or_null
from larder.plans.sales import BRONZE_SALES_COLUMNS, clean_sales

QUANTILE_ACCURACY = 10_000


def approx_daily_distinct_customers(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    return (silver.where(F.col("purchase_day").isNotNull()).groupBy("purchase_day")
            .agg(F.approx_count_distinct("client_id", rsd).alias("customers"),
                 F.count(F.lit(1)).alias("lines")))


def approx_price_quantiles(silver: DataFrame) -> DataFrame:
    rows = silver.where(F.col("product_name").isNotNull()).select(
        "product_name", finite_or_null("price").alias("p")).where(F.col("p").isNotNull())
    q = F.percentile_approx("p", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (rows.groupBy("product_name").agg(F.count(F.lit(1)).alias("lines"), q.alias("q"))
            .select("product_name", "lines", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_rental_duration_quantiles(rental: DataFrame, inventory: DataFrame, film_category: DataFrame) -> DataFrame:
    hours = F.timestamp_diff("MICROSECOND", F.col("rental_date"), F.col("return_date")) / F.lit(3_600_000_000.0)
    done = (rental.where(F.col("return_date").isNotNull() & (F.col("return_date") >= F.col("rental_date")))
            .select("inventory_id", hours.alias("hours")))
    links = film_category.select("film_id", "category_id").distinct()
    rows = done.join(inventory.select("inventory_id", "film_id"), "inventory_id").join(links, "film_id")
    q = F.percentile_approx("hours", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (rows.groupBy("category_id").agg(F.count(F.lit(1)).alias("rentals"), q.alias("q"))
            .select("category_id", "rentals", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                    F.col("q")[2].alias("q75")))


def top_rented_films(rental: DataFrame, inventory: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Films with at least ``min_share`` of all rentals that name an existing copy."""
    per_copy = rental.groupBy("inventory_id").agg(F.count(F.lit(1)).alias("n"))
    per_film = (per_copy.join(inventory.select("inventory_id", "film_id"), "inventory_id")
                .groupBy("film_id").agg(F.sum("n").alias("rentals")))
    per_film = per_film.checkpoint(eager=True)
    total = per_film.agg(F.sum("rentals")).first()[0] or 0
    return per_film.where(F.col("rentals") >= F.lit(min_share * total)).select("film_id", "rentals")


# ---------------------------------------------------------------- entry points

def _silver(spark, tables_dir):
    return clean_sales(tables.load(spark, tables_dir, "raw_sales").select(*BRONZE_SALES_COLUMNS))


def run_approx_daily_distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_daily_distinct_customers(_silver(spark, tables_dir))


def run_approx_price_quantiles_by_product(spark, tables_dir):
    return approx_price_quantiles(_silver(spark, tables_dir))


def run_approx_rental_duration_quantiles(spark, tables_dir):
    return approx_rental_duration_quantiles(*tables.load_many(spark, tables_dir, "rental", "inventory", "film_category"))


def run_approx_top_rented_films(spark, tables_dir):
    from larder.session import checkpoint_root
    checkpoint_root(spark)
    return top_rented_films(*tables.load_many(spark, tables_dir, "rental", "inventory"))
