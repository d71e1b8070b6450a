"""Table writes: create-if-absent, append, replace, replace-in-place and partition overwrite.

A table is a Parquet dataset in a folder.  A table that the same job reads is replaced in two steps:
the new version is written whole beside it, in ``<table>__previous``, and then the two folders change
places.  The old rows stay readable until then, and remain in ``<table>__previous`` until the next
replacement overwrites them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.sources.files import plain_path


def _hadoop_path(spark: SparkSession, path: str):
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), location


def path_exists(spark: SparkSession, path: str) -> bool:
    files, location = _hadoop_path(spark, path)
    return files.exists(location)


def _rename(spark: SparkSession, source: str, target: str) -> None:
    files, location = _hadoop_path(spark, source)
    if not files.rename(location, _hadoop_path(spark, target)[1]):
        raise OSError(f"cannot rename {source} to {target}")


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a table at ``path``; a folder that cannot be read as one is an error."""
    _finish_switch(spark, path.rstrip("/"))
    if not path_exists(spark, path):
        return False
    spark.read.parquet(path)
    return True


def create_if_absent(spark: SparkSession, path: str, schema: StructType,
                     partition_by: list[str] | None = None) -> None:
    """Create an empty table with ``schema``; an existing table is left as it is."""
    _finish_switch(spark, path.rstrip("/"))
    writer = spark.createDataFrame([], schema).write.mode("ignore")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def _write(df: DataFrame, path: str, mode: str, partition_by: list[str] | None,
           dynamic: bool = False) -> None:
    if partition_by:
        # One shuffle on the partition columns, split or merged by adaptive execution, so each
        # day is written by a few tasks instead of every task writing a small file per day.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
        if dynamic:
            writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def append(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    _write(df, path, "append", partition_by)


def replace(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the whole table with ``df`` (``df`` must not read ``path``)."""
    _write(df, path, "overwrite", partition_by)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions that receive rows from ``df``; others stay untouched."""
    _write(df, path, "overwrite", partition_by, dynamic=True)


def overwrite_small_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """The same for many partitions of a few rows each, where making the folders takes the time.

    They are dealt over all tasks; by their size alone, one task would get them all.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (df.repartition(tasks, *partition_by).write.mode("overwrite").partitionBy(*partition_by)
     .option("partitionOverwriteMode", "dynamic").parquet(path))


def clear_partitions(spark: SparkSession, path: str, groups: DataFrame, keys: list[str], file_format: str) -> None:
    """Replace the stored rows of each partition of ``path`` named in ``groups`` by none.

    A dynamic partition overwrite leaves partitions without new rows as they are; this does the rest.
    Partitions are found by the names of their files, which are not opened.  A cleared partition keeps
    no data file, so it costs nothing the next time.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    folders = files.select(F.regexp_replace("path", "/[^/]*$", "").alias("_folder")).distinct()
    named = folders.select("_folder", *[plain_path(F.regexp_extract("_folder", f".*/{k}=([^/]*)", 1)).alias(k) for k in keys])
    # Written by partition, no rows make no file.
    nothing = spark.createDataFrame([], "part string, value string").write.mode("overwrite").partitionBy("part").format(file_format)
    for row in named.join(groups, keys, "left_semi").select("_folder").toLocalIterator():
        nothing.option("partitionOverwriteMode", "static").save(row._folder)


def replace_in_place(spark: SparkSession, df: DataFrame, path: str,
                     partition_by: list[str] | None = None) -> DataFrame:
    """Replace table ``path`` with ``df`` even when ``df`` reads ``path`` itself; returns the new table.

    A failure at any point leaves the old table at ``path``, or, if the process ends between two
    renames, where the next call finds it and puts it back.
    """
    path = path.rstrip("/")
    _finish_switch(spark, path)
    _write(df, _previous(path), "overwrite", partition_by)
    _switch(spark, path)
    spark.catalog.refreshByPath(path)
    return spark.read.parquet(path)


def _previous(path: str) -> str:
    return path + "__previous"


def _aside(path: str) -> str:
    return path + "__switching"


def _switch(spark: SparkSession, path: str) -> None:
    """Let the table and the finished version beside it change places."""
    replaces = path_exists(spark, path)
    if replaces:
        _rename(spark, path, _aside(path))
    try:
        _rename(spark, _previous(path), path)
    except Exception:
        if replaces:
            _rename(spark, _aside(path), path)
        raise
    if replaces:
        _rename(spark, _aside(path), _previous(path))


def _finish_switch(spark: SparkSession, path: str) -> None:
    """Put right a switch that ended between two renames."""
    if path_exists(spark, _aside(path)):
        _rename(spark, _aside(path), _previous(path) if path_exists(spark, path) else path)
