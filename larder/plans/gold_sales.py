"""Gold sales tables: every silver sales line with its customer's details, and the lifetime value
of each customer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder import tables
from larder.functions.prices import finite_or_null
from larder.plans.customers import clean_profiles, latest_customers
from larder.plans.sales import clean_sales
from larder.plans.sql_snippets import finite_sql, silver_sales_cte, ymd_timestamp_sql
from larder.session import new_run_dir
from larder.sources import tables as io

SALES_COLUMNS = ["client_id", "purchase_date", "product_name", "price", "purchase_day"]


def customer_details(customers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Names, state and birth date per client id: the profile's when it has them, else the customer's.

    An email that several users share belongs to the smallest ``user_id``.
    """
    per_email = (profiles.where(F.col("email").isNotNull()).groupBy("email")
                 .agg(F.min(F.struct("user_id", "first_name", "last_name", "state", "birth_date")).alias("p")))
    return customers.join(per_email, "email", "left").select(
        "client_id",
        *[F.coalesce(F.col(f"p.{c}"), F.col(c)).alias(c) for c in ("first_name", "last_name", "state")],
        F.col("p.birth_date").alias("birth_date"))


def age_on(day: str, birth: str):
    """Full years between two dates; a birthday counts from its own day on."""
    before_birthday = F.date_format(day, "MMdd") < F.date_format(birth, "MMdd")
    return (F.year(day) - F.year(birth) - before_birthday.cast("int")).cast("int")


def gold_sales(silver: DataFrame, customers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Silver sales lines, none lost or repeated, with what is known of their customers."""
    details = customer_details(customers, profiles)
    return silver.join(details, "client_id", "left").select(
        *SALES_COLUMNS, "first_name", "last_name", "state", "birth_date", age_on("purchase_date", "birth_date").alias("age"))


def customer_lifetime_value(silver: DataFrame, customer_ids: DataFrame, as_of: dt.date = dt.date(2023, 1, 1)) -> DataFrame:
    """Revenue, frequency and recency up to ``as_of`` of every client id, buyers or not.

    Sales are summed per client and day first, so a client with very many lines is no hot key.
    """
    per_day = (silver.where(F.col("purchase_day").isNull() | (F.col("purchase_day") <= F.lit(as_of)))
               .groupBy("client_id", "purchase_day")
               .agg(F.count(F.lit(1)).alias("lines"), F.sum(finite_or_null("price")).alias("revenue")))
    per_client = per_day.groupBy("client_id").agg(
        F.sum("revenue").alias("revenue"), F.sum("lines").alias("purchases"),
        F.count("purchase_day").alias("purchase_days"), F.max("purchase_day").alias("last_day"))
    return customer_ids.select("client_id").distinct().join(per_client, "client_id", "left").select(
        "client_id", F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        F.coalesce("purchases", F.lit(0)).cast("bigint").alias("purchases"),
        F.coalesce("purchase_days", F.lit(0)).cast("bigint").alias("purchase_days"),
        F.datediff(F.lit(as_of), "last_day").alias("recency_days"))


# ---------------------------------------------------------------- entry points

def run_sales_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the gold sales table (replacing it) and return it."""
    sales, customers, profiles = tables.load_many(spark, tables_dir, "raw_sales", "raw_customers", "raw_user_profiles")
    path = new_run_dir(spark, "gold-sales") + "/sales"
    io.replace(gold_sales(clean_sales(sales), latest_customers(customers), clean_profiles(profiles)), path)
    return spark.read.parquet(path)


def run_customer_lifetime_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the gold customer values (replacing them) and return them."""
    sales, customers = tables.load_many(spark, tables_dir, "raw_sales", "raw_customers")
    path = new_run_dir(spark, "gold-customer-values") + "/customers"
    io.replace(customer_lifetime_value(clean_sales(sales), customers.select(F.col("Id").alias("client_id"))), path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- reference SQL (DuckDB)

SALES_GOLD_SQL = f"""
WITH {silver_sales_cte()},
c AS (SELECT Id, FirstName, LastName, Email, State FROM (
        SELECT *, row_number() OVER (PARTITION BY Id ORDER BY regexp_extract(file_name, '(?:^|/)(\\d{{4}}-\\d{{2}}-\\d{{2}})/', 1) DESC,
          FirstName DESC NULLS LAST, LastName DESC NULLS LAST, Email DESC NULLS LAST, State DESC NULLS LAST) AS rn FROM raw_customers)
      WHERE rn = 1),
p AS (SELECT email, string_split(full_name, ' ')[1] AS first_name, string_split(full_name, ' ')[2] AS last_name, state,
             {ymd_timestamp_sql('birth_date')} AS birth_date FROM (
        SELECT *, row_number() OVER (PARTITION BY email ORDER BY user_id) AS rn FROM raw_user_profiles WHERE email IS NOT NULL)
      WHERE rn = 1)
SELECT s.client_id, s.purchase_date, s.product_name, s.price, s.purchase_day, coalesce(p.first_name, c.FirstName) AS first_name,
       coalesce(p.last_name, c.LastName) AS last_name, coalesce(p.state, c.State) AS state, p.birth_date,
       year(s.purchase_date) - year(p.birth_date)
         - CAST((month(s.purchase_date), day(s.purchase_date)) < (month(p.birth_date), day(p.birth_date)) AS INT) AS age
FROM silver s LEFT JOIN c ON c.Id = s.client_id LEFT JOIN p ON p.email = c.Email
"""

CUSTOMER_LIFETIME_VALUE_SQL = f"""
WITH {silver_sales_cte()}
SELECT c.Id AS client_id, coalesce(sum(s.price) FILTER (WHERE {finite_sql('s.price')}), 0) AS revenue, count(s.price) AS purchases,
       count(DISTINCT s.purchase_day) AS purchase_days, date_diff('day', max(s.purchase_day), DATE '2023-01-01') AS recency_days
FROM (SELECT DISTINCT Id FROM raw_customers) c
LEFT JOIN silver s ON s.client_id = c.Id AND (s.purchase_day IS NULL OR s.purchase_day <= DATE '2023-01-01')
GROUP BY c.Id
"""
