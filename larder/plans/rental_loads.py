"""Load the film-rental database's CSV dumps into typed Parquet tables.

Every column gets the narrowest type that holds all of its values exactly, so money loads as decimals.
Each dump is read twice, once to find the types and once to load; later jobs then read typed, columnar
data with pushdown instead of text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.sources.files import exact_types, read_text_dump
from larder.sources.tables import replace

RENTAL_TABLES = ["film", "category", "film_category", "actor", "film_actor", "inventory", "rental", "payment"]


def load_dump(spark: SparkSession, dump: str, table: str) -> dict[str, tuple[str, int]]:
    """Replace ``table`` by the CSV dump at ``dump``; returns each column's type and number of values."""
    texts = read_text_dump(spark, dump)
    types = exact_types(texts)
    replace(texts.select(*[F.col(f"`{c}`").cast(t).alias(c) for c, (t, _) in types.items()]), table)
    return types


def load_rental_dumps(spark: SparkSession, dump_root: str, out_root: str,
                      names: list[str] | None = None) -> DataFrame:
    """Load the dumps into tables under ``out_root``: one row per table with its rows and schema."""
    summary = []
    for name in names or RENTAL_TABLES:
        load_dump(spark, f"{dump_root}/{name}", f"{out_root}/{name}")
        loaded = spark.read.parquet(f"{out_root}/{name}")
        summary.append((name, loaded.count(), loaded.schema.simpleString()))
    return spark.createDataFrame(summary, "table_name string, rows long, schema string")


def dump_schema(spark: SparkSession, dump_root: str, out_root: str, names: list[str] | None = None) -> DataFrame:
    """Load the dumps and report every column: table_name, column_name, column_type, filled."""
    rows = [(name, column, kind, filled) for name in names or RENTAL_TABLES
            for column, (kind, filled) in load_dump(spark, f"{dump_root}/{name}", f"{out_root}/{name}").items()]
    return spark.createDataFrame(rows, "table_name string, column_name string, column_type string, filled long")
