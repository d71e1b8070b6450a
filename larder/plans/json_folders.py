"""Folders of raw JSON-array files converted to Avro staging files, each folder as a whole.

A raw folder ``<root>/<source>/<ds>`` holds files that are one JSON array each, saved by an outside
fetcher.  All folders are read in one job.  A file that is no JSON array, or a record that breaks the
schema, fails its own folder only: the folder's earlier staging files stay, and the failure is listed.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.plans.api_ingest import TEXT_FIELDS, checked_records, clear_emptied, page_records
from larder.sources import tables as io
from larder.sources.avro import AVRO_FORMAT, avro_record_schema, write_avro

log = logging.getLogger(__name__)

KEY = ["source", "ds", "file_name", "record_no"]
FILE_AVRO_SCHEMA = avro_record_schema("sale", [
    ("file_name", "string"), ("record_no", "int"), ("client", "string"), ("purchase_date", "string"), ("product", "string"), ("price", "int")])
STORED_COLUMNS = ["file_name", "record_no", *TEXT_FIELDS, "price", "ds", "source"]
STORED_SCHEMA = T.StructType([T.StructField(c, T.IntegerType() if c in ("record_no", "price") else T.StringType()) for c in STORED_COLUMNS])
STAGED_COLUMNS = [*KEY, *TEXT_FIELDS, "price"]


def read_folder_files(spark: SparkSession, raw_root: str) -> DataFrame:
    """(source, ds, file_name, body) of the ``.json`` files that lie directly in a folder ``<source>/<ds>``.

    Without ``body``, the files are listed but not opened.
    """
    parts = F.split(F.substring_index("path", raw_root.rstrip("/").split("://")[-1].removeprefix("file:") + "/", -1), "/")
    return (spark.read.format("binaryFile").load(raw_root, recursiveFileLookup=True, pathGlobFilter="*.json")
            .select(parts.alias("parts"), "content").where(F.size("parts") == 3)
            .select(*[F.col("parts")[i].alias(c) for i, c in enumerate(KEY[:3])], F.col("content").cast("string").alias("body")))


def convert_folders(spark: SparkSession, raw_root: str, staging_root: str, folders: list[tuple[str, str]] | None = None) -> DataFrame:
    """Convert the (source, ds) folders under ``raw_root``, by default all of them; returns all staging records.

    Records go to ``<staging_root>/records``, partitioned by ds and source; a converted folder replaces its
    earlier records whole, also by none.  The failed folders of the run are listed with their faults in
    ``<staging_root>/failed``.  A folder that is asked for but missing fails the job before anything is written.
    """
    for source, ds in folders or []:
        if not io.path_exists(spark, f"{raw_root}/{source}/{ds}"):
            raise FileNotFoundError(f"raw folder {raw_root}/{source}/{ds} is missing")
    files = read_folder_files(spark, raw_root)
    if folders is not None:
        asked = spark.createDataFrame(folders, "source string, ds string").distinct()
        files = files.join(asked, ["source", "ds"], "left_semi")
    else:
        asked = files.select("source", "ds").distinct()
    checked = checked_records(page_records(files, KEY[:3]), KEY).persist(StorageLevel.MEMORY_AND_DISK)
    faults = checked.where("reason is not null").select(*KEY, "field", "reason").hint("rebalance").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        faults.count()  # Reads all files once, before two sides of a join ask for them at the same time.
        converted = asked.join(faults, ["source", "ds"], "left_anti")
        records = checked.join(faults, ["source", "ds"], "left_anti").select(*STORED_COLUMNS)
        write_avro(records, staging_root + "/records", FILE_AVRO_SCHEMA, partition_by=["ds", "source"])
        clear_emptied(spark, staging_root + "/records", converted, records, AVRO_FORMAT)
        io.replace(faults, staging_root + "/failed")
        for r in read_failed(spark, staging_root).select("source", "ds").distinct().toLocalIterator():
            log.error("folder %s/%s was not converted; its faults are listed in %s/failed", r.source, r.ds, staging_root)
    finally:
        faults.unpersist()
        checked.unpersist()
    return spark.read.format(AVRO_FORMAT).schema(STORED_SCHEMA).load(staging_root + "/records").select(*STAGED_COLUMNS)


def read_failed(spark: SparkSession, staging_root: str) -> DataFrame:
    """The faults of the last run: (source, ds, file_name, record_no, field, reason)."""
    return spark.read.parquet(staging_root + "/failed")
