"""Sales warehouse jobs: bronze CSV load, silver cleaning (append or per-day replace),
rejected-line quarantine, dated snapshot publishing, and reports over the silver rows.

Silver rules: a line is kept when its ``Price`` is a valid number (see
:mod:`larder.functions.prices`); ``purchase_date`` is the parsed ``PurchaseDate`` at midnight or
NULL; ``purchase_day`` is its date and the table's partition column.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder import tables
from larder.functions.dates import date_partition_columns, file_day, parse_ymd_date, parse_ymd_timestamp
from larder.functions.prices import finite_or_null, is_valid_price, parse_price, price_problem
from larder.plans.sql_snippets import finite_sql, price_sql, silver_sales_cte, valid_price_sql, ymd_date_sql
from larder.session import new_run_dir
from larder.sources import tables as io
from larder.sources.files import read_headed_csv, string_schema

BRONZE_SALES_COLUMNS = ["CustomerId", "PurchaseDate", "Product", "Price"]
BRONZE_SALES_SCHEMA = string_schema(*BRONZE_SALES_COLUMNS)

SILVER_SALES_SCHEMA = T.StructType([
    T.StructField("client_id", T.StringType()),
    T.StructField("purchase_date", T.TimestampNTZType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("purchase_day", T.DateType()),
])


# ---------------------------------------------------------------- bronze

def load_sales_bronze(spark: SparkSession, sales_folder: str, bronze_path: str) -> DataFrame:
    """Load every ``*.csv`` under ``sales_folder`` into the bronze sales table, replacing it."""
    bronze = read_headed_csv(spark, sales_folder, BRONZE_SALES_SCHEMA)
    io.replace(bronze, bronze_path)
    return io.read_table(spark, bronze_path, BRONZE_SALES_SCHEMA)


# ---------------------------------------------------------------- silver

def clean_sales(bronze: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Silver rows of bronze sales lines: valid prices only, parsed dates, renamed columns."""
    purchase = parse_ymd_timestamp("PurchaseDate")
    # The date shares the parsed timestamp: Spark evaluates the common subexpression once.
    return bronze.where(is_valid_price("Price")).select(
        F.col("CustomerId").alias("client_id"),
        purchase.alias("purchase_date"),
        F.col("Product").alias("product_name"),
        parse_price("Price", validated=True).alias("price"),
        purchase.cast("date").alias("purchase_day"),
        *(keep or []),
    )


def rejected_sales(bronze: DataFrame) -> DataFrame:
    """Bronze lines the silver load drops, all columns unchanged, with ``reason``."""
    return bronze.where(~is_valid_price("Price")).withColumn("reason", price_problem("Price"))


def append_sales_silver(spark: SparkSession, bronze: DataFrame, silver_path: str) -> DataFrame:
    """Create the silver table if absent, then append the cleaned lines by ``purchase_day``."""
    io.create_if_absent(spark, silver_path, SILVER_SALES_SCHEMA, ["purchase_day"])
    io.append(clean_sales(bronze), silver_path, ["purchase_day"])
    return io.read_table(spark, silver_path, SILVER_SALES_SCHEMA)


def replace_sales_days(spark: SparkSession, bronze: DataFrame, silver_path: str) -> DataFrame:
    """Rerunnable silver load: replace each ``purchase_day`` partition present in the result.

    Days absent from this load keep their rows; the NULL day is a partition like any other.
    The overwrite is committed per job, so a run stopped part-way and started again ends with
    every line exactly once.
    """
    io.create_if_absent(spark, silver_path, SILVER_SALES_SCHEMA, ["purchase_day"])
    io.overwrite_partitions(clean_sales(bronze), silver_path, ["purchase_day"])
    return io.read_table(spark, silver_path, SILVER_SALES_SCHEMA)


def quarantine_rejected_sales(spark: SparkSession, bronze_with_files: DataFrame, path: str) -> DataFrame:
    io.replace(rejected_sales(bronze_with_files), path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- snapshot publishing

def run_dates(start: dt.date, end: dt.date) -> list[dt.date]:
    """Days of the half-open range ``[start, end)``; empty when ``start >= end``."""
    return [start + dt.timedelta(days=i) for i in range(max((end - start).days, 0))]


def publish_dated_snapshots(dataset: DataFrame, path: str, start: dt.date, end: dt.date,
                            fmt: str = "parquet") -> None:
    """Write the whole ``dataset`` once under ``year=/month=/day=`` of each run date in range.

    Only the run dates' partitions are replaced; other published dates stay as they are.
    ``fmt="csv"`` writes headed CSV for text consumers (outer spaces kept; an empty string and
    NULL both become an empty field); Parquet keeps every value exactly.
    """
    days = run_dates(start, end)
    if not days:
        return
    published = dataset.withColumn("_run", F.explode(F.array(*[F.lit(d) for d in days])))
    published = published.select(*date_partition_columns("_run"), *dataset.columns)
    if fmt == "parquet":
        io.overwrite_partitions(published, path, ["year", "month", "day"])
    elif fmt == "csv":
        (published.hint("rebalance", "year", "month", "day").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").option("header", True)
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .partitionBy("year", "month", "day").csv(path))
    else:
        raise ValueError(f"unsupported snapshot format {fmt!r}")


# ---------------------------------------------------------------- reports over silver rows

def daily_product_revenue(silver: DataFrame) -> DataFrame:
    return silver.groupBy("purchase_day", "product_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(finite_or_null("price")), F.lit(0.0)).alias("revenue"),
    )


def customer_sales_summary(silver: DataFrame) -> DataFrame:
    return silver.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.coalesce(F.sum(finite_or_null("price")), F.lit(0.0)).alias("total"),
        F.min("purchase_date").alias("first_purchase"),
        F.max("purchase_date").alias("last_purchase"),
        F.count_if(F.col("purchase_date").isNull()).alias("undated"),
    )


def top_customers_by_revenue(silver: DataFrame, k: int = 10) -> DataFrame:
    totals = silver.where(F.col("client_id").isNotNull()).groupBy("client_id").agg(
        F.coalesce(F.sum(finite_or_null("price")), F.lit(0.0)).alias("total"),
        F.count(F.lit(1)).alias("purchases"),
    )
    # Global top-k: each task keeps its own k best rows, the final merge sees k per task.
    top = totals.orderBy(F.desc("total"), F.asc("client_id")).limit(k)
    # Ranks over the k rows that remain: a window without partitioning is fine at this size.
    rank = F.row_number().over(Window.orderBy(F.desc("total"), F.asc("client_id")))
    return top.select(rank.cast("int").alias("rank"), "client_id", "total", "purchases")


def _per_client(silver: DataFrame) -> DataFrame:
    """Lines and finite revenue per client id, combined map-side: one row per id, so a client
    with a large share of the lines (the house account) is no hot key in the joins after."""
    return silver.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(finite_or_null("price")).alias("revenue"))


def unknown_sales_customers(silver: DataFrame, customers: DataFrame) -> DataFrame:
    known = customers.select(F.col("Id").alias("client_id")).where(F.col("client_id").isNotNull())
    return (
        _per_client(silver.where(F.col("client_id").isNotNull()))
        .join(known, "client_id", "left_anti")
        .select("client_id", "lines", F.coalesce("revenue", F.lit(0.0)).alias("revenue"))
    )


def late_sales_lines(raw_sales: DataFrame) -> DataFrame:
    fday = file_day("file_name")
    pday = parse_ymd_date("PurchaseDate")
    lines = raw_sales.select("file_name", fday.alias("file_day"), pday.alias("pday"))
    late = F.col("pday") < F.col("file_day")
    return lines.groupBy("file_name", "file_day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(late).alias("late_lines"),
        F.max(F.when(late, F.datediff("file_day", "pday"))).cast("int").alias("max_lag_days"),
        F.count_if(F.col("pday").isNull()).alias("undated_lines"),
    )


def duplicate_sales_lines(raw_sales: DataFrame) -> DataFrame:
    return (
        raw_sales.groupBy(*BRONZE_SALES_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("file_name").alias("files"))
        .where(F.col("copies") >= 2)
    )


def sales_by_state(silver: DataFrame, customer_dimension: DataFrame) -> DataFrame:
    """Lines, finite revenue and distinct customers per latest home state; lines with an
    unknown or NULL client id fall in the NULL state."""
    per_client = _per_client(silver)
    states = customer_dimension.select("client_id", "state")
    placed = per_client.join(states, "client_id", "left")
    return placed.groupBy("state").agg(
        F.sum("lines").alias("lines"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
        F.count("client_id").alias("customers"),
    )


def store_of_file(file_name) -> Column:
    """Store name of a landed sales file ``sales/<day>/<store>__sales.csv``; NULL otherwise."""
    store = F.regexp_extract(F.col(file_name) if isinstance(file_name, str) else file_name,
                             r"([^/]+)__sales\.csv$", 1)
    return F.nullif(store, F.lit(""))


def store_daily_sales(raw_sales: DataFrame) -> DataFrame:
    """Per till store and purchase day: silver lines, finite revenue and distinct customers."""
    silver = clean_sales(raw_sales, keep=[store_of_file("file_name").alias("store")])
    return silver.groupBy("store", "purchase_day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(finite_or_null("price")), F.lit(0.0)).alias("revenue"),
        F.count_distinct("client_id").alias("customers"),
    )


# ---------------------------------------------------------------- entry points

def _raw_sales(spark, tables_dir):
    return tables.load(spark, tables_dir, "raw_sales")


def _bronze(spark, tables_dir):
    return _raw_sales(spark, tables_dir).select(*BRONZE_SALES_COLUMNS)


def run_sales_silver_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One silver load of the bronze sales table into a new, empty silver table."""
    path = new_run_dir(spark, "silver-sales") + "/sales"
    return append_sales_silver(spark, _bronze(spark, tables_dir), path)


def run_sales_silver_day_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver table after an append load followed by two per-day replace loads of the same lines."""
    path = new_run_dir(spark, "silver-sales-rerun") + "/sales"
    bronze = _bronze(spark, tables_dir)
    append_sales_silver(spark, bronze, path)
    replace_sales_days(spark, bronze, path)
    return replace_sales_days(spark, bronze, path)


def run_sales_rejected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = new_run_dir(spark, "sales-quarantine") + "/rejected"
    return quarantine_rejected_sales(spark, _raw_sales(spark, tables_dir), path)


def run_dated_snapshot_publish(spark: SparkSession, tables_dir: str,
                               start: dt.date = dt.date(2022, 8, 1), end: dt.date = dt.date(2022, 8, 3)) -> DataFrame:
    path = new_run_dir(spark, "snapshots") + "/sales"
    publish_dated_snapshots(_raw_sales(spark, tables_dir), path, start, end)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in
                           ["CustomerId", "PurchaseDate", "Product", "Price", "file_name", "year", "month", "day"]])
    out = spark.read.schema(schema).parquet(path)
    return out.select("year", "month", "day", "CustomerId", "PurchaseDate", "Product", "Price", "file_name")


def run_daily_product_revenue(spark, tables_dir):
    return daily_product_revenue(clean_sales(_bronze(spark, tables_dir)))


def run_customer_sales_summary(spark, tables_dir):
    return customer_sales_summary(clean_sales(_bronze(spark, tables_dir)))


def run_top_customers_by_revenue(spark, tables_dir):
    return top_customers_by_revenue(clean_sales(_bronze(spark, tables_dir)))


def run_unknown_sales_customers(spark, tables_dir):
    return unknown_sales_customers(clean_sales(_bronze(spark, tables_dir)),
                                   tables.load(spark, tables_dir, "raw_customers"))


def run_late_sales_lines(spark, tables_dir):
    return late_sales_lines(_raw_sales(spark, tables_dir))


def run_duplicate_sales_lines(spark, tables_dir):
    return duplicate_sales_lines(_raw_sales(spark, tables_dir))


def run_store_daily_sales(spark, tables_dir):
    return store_daily_sales(_raw_sales(spark, tables_dir))


def run_sales_by_state(spark, tables_dir):
    from larder.plans.customers import latest_customers
    dimension = latest_customers(tables.load(spark, tables_dir, "raw_customers"))
    return sales_by_state(clean_sales(_bronze(spark, tables_dir)), dimension)


# ---------------------------------------------------------------- reference SQL (DuckDB)

SILVER_SALES_SQL = f"""
WITH {silver_sales_cte()}
SELECT client_id, purchase_date, product_name, price, purchase_day FROM silver
"""

REJECTED_SALES_SQL = f"""
SELECT CustomerId, PurchaseDate, Product, Price, file_name,
       CASE WHEN Price IS NULL OR regexp_replace(Price, '\\s', '', 'g') = '' THEN 'missing' ELSE 'unreadable' END AS reason
FROM raw_sales WHERE NOT {valid_price_sql('Price')}
"""

DATED_SNAPSHOT_SQL = """
SELECT strftime(d, '%Y') AS year, strftime(d, '%m') AS month, strftime(d, '%d') AS day,
       CustomerId, PurchaseDate, Product, Price, file_name
FROM raw_sales, (SELECT unnest([DATE '2022-08-01', DATE '2022-08-02']) AS d) runs
"""

DAILY_PRODUCT_REVENUE_SQL = f"""
WITH {silver_sales_cte()}
SELECT purchase_day, product_name, count(*) AS lines, coalesce(sum({finite_sql('price')}), 0.0) AS revenue
FROM silver GROUP BY purchase_day, product_name
"""

CUSTOMER_SALES_SUMMARY_SQL = f"""
WITH {silver_sales_cte()}
SELECT client_id, count(*) AS purchases, coalesce(sum({finite_sql('price')}), 0.0) AS total,
       min(purchase_date) AS first_purchase, max(purchase_date) AS last_purchase,
       count(*) FILTER (WHERE purchase_date IS NULL) AS undated
FROM silver GROUP BY client_id
"""

TOP_CUSTOMERS_BY_REVENUE_SQL = f"""
WITH {silver_sales_cte()},
t AS (SELECT client_id, coalesce(sum({finite_sql('price')}), 0.0) AS total, count(*) AS purchases
      FROM silver WHERE client_id IS NOT NULL GROUP BY client_id)
SELECT CAST(row_number() OVER (ORDER BY total DESC, client_id) AS INT) AS rank, client_id, total, purchases
FROM t ORDER BY total DESC, client_id LIMIT 10
"""

UNKNOWN_SALES_CUSTOMERS_SQL = f"""
WITH {silver_sales_cte()}
SELECT client_id, count(*) AS lines, coalesce(sum({finite_sql('price')}), 0.0) AS revenue
FROM silver WHERE client_id IS NOT NULL AND client_id NOT IN (SELECT Id FROM raw_customers WHERE Id IS NOT NULL)
GROUP BY client_id
"""

LATE_SALES_LINES_SQL = f"""
WITH l AS (SELECT file_name, CAST(regexp_extract(file_name, '(?:^|/)(\\d{{4}}-\\d{{2}}-\\d{{2}})/', 1) AS DATE) AS file_day,
                  {ymd_date_sql('PurchaseDate')} AS pday FROM raw_sales)
SELECT file_name, file_day, count(*) AS lines, count(*) FILTER (WHERE pday < file_day) AS late_lines,
       CAST(max(CASE WHEN pday < file_day THEN file_day - pday END) AS INT) AS max_lag_days,
       count(*) FILTER (WHERE pday IS NULL) AS undated_lines
FROM l GROUP BY file_name, file_day
"""

DUPLICATE_SALES_LINES_SQL = """
SELECT CustomerId, PurchaseDate, Product, Price, count(*) AS copies, count(DISTINCT file_name) AS files
FROM raw_sales GROUP BY CustomerId, PurchaseDate, Product, Price HAVING count(*) >= 2
"""

SALES_BY_STATE_SQL = f"""
WITH {silver_sales_cte()},
d AS (SELECT Id, State, row_number() OVER (PARTITION BY Id ORDER BY
        CAST(regexp_extract(file_name, '(?:^|/)(\\d{{4}}-\\d{{2}}-\\d{{2}})/', 1) AS DATE) DESC NULLS LAST,
        FirstName DESC NULLS LAST, LastName DESC NULLS LAST, Email DESC NULLS LAST, State DESC NULLS LAST,
        RegistrationDate DESC NULLS LAST) AS rn FROM raw_customers)
SELECT d.State AS state, count(*) AS lines, coalesce(sum({finite_sql('s.price')}), 0.0) AS revenue,
       count(DISTINCT s.client_id) AS customers
FROM silver s LEFT JOIN (SELECT * FROM d WHERE rn = 1) d ON d.Id = s.client_id
GROUP BY d.State
"""

STORE_DAILY_SALES_SQL = f"""
WITH {silver_sales_cte()}
SELECT CASE WHEN regexp_extract(file_name, '([^/]+)__sales\\.csv$', 1) <> ''
            THEN regexp_extract(file_name, '([^/]+)__sales\\.csv$', 1) END AS store,
       purchase_day, count(*) AS lines, coalesce(sum({finite_sql('price')}), 0.0) AS revenue,
       count(DISTINCT client_id) AS customers
FROM silver GROUP BY 1, 2
"""
