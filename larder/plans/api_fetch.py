"""From the shops' paged API to staging in one job that can be run again and again.

Each run asks only for the shop-days that no earlier run finished.  A shop-day is finished once its
last page was reached and its records are staged, or rejected whole for a record that breaks the
schema; only then is it remembered, so a run that stops part-way repeats its work and loses none.

Folders under ``store``: ``responses`` (the log of every request), ``raw`` (pages of finished extracts
as JSON), ``staging`` (Avro records, quarantined records and rejected extracts) and ``finished``.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.plans.api_ingest import REJECTED_SCHEMA, extract_outcomes, land_raw_pages, read_staging, stage_pages
from larder.sources import tables as io
from larder.sources.paged_api import fetch_to_log, read_log

PAIR = ["source", "ds"]
FINISHED_SCHEMA = "source string, ds string, pages long"


def finished_pairs(spark: SparkSession, store: str) -> DataFrame:
    """Shop-days that need no further request, with the number of their pages."""
    if not io.path_exists(spark, f"{store}/finished"):
        return spark.createDataFrame([], FINISHED_SCHEMA)
    return spark.read.schema(FINISHED_SCHEMA).parquet(f"{store}/finished").groupBy(*PAIR).agg(F.max("pages").alias("pages"))


def fetch_to_staging(spark: SparkSession, pairs: DataFrame, store: str, **api_options: str) -> DataFrame:
    """Fetch the (source, ds) of ``pairs`` that are not finished, stage their records, and report on all of ``pairs``.

    ``api_options`` go to the ``paged_sales_api`` source, which fetches shop-days in parallel.
    """
    pairs = pairs.select(*PAIR).distinct()
    wanted = [list(r) for r in pairs.join(finished_pairs(spark, store), PAIR, "left_anti").orderBy("ds", "source").collect()]
    if wanted:
        responses = fetch_to_log(spark, f"{store}/responses", pairs=json.dumps(wanted), **api_options)
        complete = extract_outcomes(responses).where("ok").select(*PAIR)
        pages = land_raw_pages(spark, responses, f"{store}/raw", strict=False)
        stage_pages(spark, pages, f"{store}/staging", complete)
        counts = responses.where("status = 200").groupBy(*PAIR).agg(F.count(F.lit(1)).alias("pages"))
        (complete.join(counts, PAIR, "left").select(*PAIR, F.coalesce("pages", F.lit(0)).cast("long").alias("pages"))
         .coalesce(1).write.mode("append").parquet(f"{store}/finished"))
    return fetch_report(spark, pairs, store)


def fetch_report(spark: SparkSession, pairs: DataFrame, store: str) -> DataFrame:
    """Per pair: ``outcome`` (staged, rejected or failed), requests of all runs, pages, staged records and their price."""
    if not io.path_exists(spark, f"{store}/responses"):
        requests = spark.createDataFrame([], "source string, ds string, requests long")
        rejected = requests.select(*PAIR)
    else:
        requests = read_log(spark, f"{store}/responses").groupBy(*PAIR).agg(F.count(F.lit(1)).alias("requests"))
        rejected = spark.read.schema(REJECTED_SCHEMA).parquet(f"{store}/staging/rejected").select(*PAIR)
    staged = read_staging(spark, f"{store}/staging").groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("records"), F.sum(F.col("price").cast("long")).alias("price_total"))
    outcome = F.when(F.col("pages").isNull(), "failed").when(F.col("rejected"), "rejected").otherwise("staged")
    number = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("requests", "pages", "records", "price_total")]
    return (pairs.join(requests, PAIR, "left").join(finished_pairs(spark, store), PAIR, "left").join(staged, PAIR, "left")
            .join(rejected.withColumn("rejected", F.lit(True)), PAIR, "left").select(*PAIR, outcome.alias("outcome"), *number))


#: Every page answers its latest recorded response; failed shop-days are asked twice.
API_FETCH_SQL = """
WITH answer AS (SELECT DISTINCT ON (source, ds, page) source, ds, page, status, body FROM api_sales_pages
                ORDER BY source, ds, page, fetched_at DESC, fetch_id DESC),
good AS (SELECT *, row_number() OVER (PARTITION BY source, ds ORDER BY page) AS place FROM answer WHERE status = 200),
run AS (SELECT p.source, p.ds, count(g.page) AS pages
        FROM (SELECT DISTINCT source, ds FROM api_sales_pages) p
        LEFT JOIN good g ON g.source = p.source AND g.ds = p.ds AND g.page = g.place GROUP BY 1, 2),
ended AS (SELECT r.*, coalesce(a.status, 500) = 404 AS ok
          FROM run r LEFT JOIN answer a ON a.source = r.source AND a.ds = r.ds AND a.page = r.pages + 1),
record AS (SELECT g.source, g.ds, unnest(CAST(g.body AS JSON[])) AS r
           FROM good g JOIN ended e ON e.source = g.source AND e.ds = g.ds WHERE e.ok AND g.page <= e.pages),
total AS (SELECT source, ds, count(*) AS records, sum(TRY_CAST(r->>'price' AS BIGINT)) AS price,
                 bool_and(coalesce(json_type(r, '$.client') = 'VARCHAR' AND json_type(r, '$.purchase_date') = 'VARCHAR'
                          AND json_type(r, '$.product') = 'VARCHAR' AND json_type(r, '$.price') IN ('BIGINT', 'UBIGINT')
                          AND TRY_CAST(r->>'price' AS HUGEINT) BETWEEN -2147483648 AND 2147483647, false)) AS valid
          FROM record GROUP BY 1, 2)
SELECT e.source, e.ds, CASE WHEN NOT e.ok THEN 'failed' WHEN coalesce(t.valid, true) THEN 'staged' ELSE 'rejected' END AS outcome,
       (e.pages + 1) * CASE WHEN e.ok THEN 1 ELSE 2 END AS requests, CASE WHEN e.ok THEN e.pages ELSE 0 END AS pages,
       CASE WHEN t.valid THEN t.records ELSE 0 END AS records, CAST(CASE WHEN t.valid THEN t.price ELSE 0 END AS BIGINT) AS price_total
FROM ended e LEFT JOIN total t ON t.source = e.source AND t.ds = e.ds
"""
