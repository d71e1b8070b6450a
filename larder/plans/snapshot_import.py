"""Import of the latest published sales snapshot into a typed table, all of it or nothing.

Snapshots lie under ``year=/month=/day=`` of their run date.  The exporting system wraps every line of
its CSV files whole in quotes, so a file is a CSV of one column whose values are CSV lines themselves.
A price that is no number, or a line without exactly four fields, fails the load, and the table stays
as it was.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.dates import parse_ymd_timestamp
from larder.functions.prices import is_valid_price, parse_price
from larder.plans.api_ingest import API_PAGES_TO_AVRO_SQL
from larder.plans.sql_snippets import ymd_timestamp_sql
from larder.sources.files import read_headed_csv, string_schema
from larder.sources.tables import replace_in_place

SNAPSHOT_FIELDS = ["client", "purchase_date", "product", "price"]
#: How the lines inside the quotes are written; outer spaces and line breaks belong to the values.
LINE_OPTIONS = {"quote": '"', "escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false",
                "ignoreTrailingWhiteSpace": "false", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "misfit"}


def latest_snapshot(spark: SparkSession, published: str) -> str:
    """The folder of the latest run date under ``published``."""
    files = spark.read.format("binaryFile").load(published).inputFiles()
    dated = {tuple(map(int, m.groups())): f[:m.end()] for f in files if (m := re.search(r"/year=(\d+)/month=(\d+)/day=(\d+)(?=/)", f))}
    if not dated:
        raise FileNotFoundError(f"no dated snapshot under {published}")
    return dated[max(dated)]


def strict_price(text: str) -> Column:
    """The value of a price text; fails the job on a missing or unreadable one."""
    problem = F.concat(F.lit("unreadable price: "), F.coalesce(F.col(text), F.lit("none")))
    return F.when(is_valid_price(text), parse_price(text, validated=True)).otherwise(F.raise_error(problem).cast("double"))


def wrapped_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The four text fields of every wrapped line under ``folder``; an empty field is an empty string."""
    schema = ", ".join(f"{c} string" for c in [*SNAPSHOT_FIELDS, "misfit"])
    lines = read_headed_csv(spark, folder, string_schema("line")).select(
        "line", F.from_csv(F.coalesce("line", F.lit("")), F.lit(schema), LINE_OPTIONS).alias("fields"))
    problem = F.concat(F.lit("not four fields: "), F.coalesce("line", F.lit("")))
    fits = F.col("fields").isNotNull() & F.col("fields.misfit").isNull() & F.col("line").isNotNull()
    return lines.select(*[F.when(fits, F.coalesce(F.col(f"fields.{c}"), F.lit(""))).otherwise(F.raise_error(problem).cast("string")).alias(c)
                          for c in SNAPSHOT_FIELDS])


def import_latest_snapshot(spark: SparkSession, published: str, table: str) -> DataFrame:
    """Replace ``table`` by the latest snapshot under ``published`` once all of it is loaded; returns the table.

    Repeated lines are kept.  ``purchase_date`` is null where the text is no real day; every ``price`` is a number.
    """
    lines = wrapped_lines(spark, latest_snapshot(spark, published))
    return replace_in_place(spark, lines.select(
        "client", parse_ymd_timestamp("purchase_date").alias("purchase_date"), "product", strict_price("price").alias("price")), table)


SALES_SNAPSHOT_SQL = f"""
SELECT client, {ymd_timestamp_sql('purchase_date')} AS purchase_date, product, CAST(price AS DOUBLE) AS price
FROM ({API_PAGES_TO_AVRO_SQL})"""
