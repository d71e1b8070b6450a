"""Rentals per clock hour of rental time from a stream that arrives out of order.

Counts are a streaming aggregation in update mode with no watermark: a record that arrives
long after its hour was first emitted still updates that hour, and nothing is dropped as late.
The state holds running counts per (hour, customer), spread over the state partitions by key,
so no hour's customers are ever gathered in one place; each micro-batch's updated
(hour, customer) rows are appended to the result table, and reading it sums the latest per hour
(the number of rows per hour is the exact number of distinct customers).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larder.streaming.sinks import append_batch, read_latest

#: Files per micro-batch unless the caller says otherwise: large batches amortise commit cost.
MAX_FILES_PER_TRIGGER = 1000

RENTAL_STREAM_SCHEMA = ("rental_id bigint, rental_date timestamp_ntz, inventory_id bigint, customer_id bigint, "
                        "return_date timestamp_ntz, last_update timestamp_ntz")


def hour_start(ts):
    """Start of the clock hour of a ``timestamp_ntz`` (time-zone independent)."""
    return F.timestamp_add("HOUR", F.hour(ts), F.to_date(ts).cast("timestamp_ntz"))


def hourly_customer_counts(rentals: DataFrame) -> DataFrame:
    """Running rentals and open rentals per (hour, customer)."""
    return rentals.groupBy(hour_start(F.col("rental_date")).alias("hour_start"), "customer_id").agg(
        F.count(F.lit(1)).alias("rentals"),
        F.count_if(F.col("return_date").isNull()).alias("open"),
    )


def hourly_counts(per_customer: DataFrame) -> DataFrame:
    """Per hour: rentals, distinct customers and open rentals, from the (hour, customer) rows."""
    return per_customer.groupBy("hour_start").agg(
        F.sum("rentals").cast("bigint").alias("rentals"),
        F.count("customer_id").cast("bigint").alias("customers"),
        F.sum("open").cast("bigint").alias("open"),
    )


def start_hourly_counts(spark: SparkSession, source_folder: str, table_path: str, checkpoint: str,
                        files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Stream the Parquet files arriving in ``source_folder`` into the hourly table."""
    stream = (spark.readStream.schema(RENTAL_STREAM_SCHEMA).option("maxFilesPerTrigger", files_per_batch or MAX_FILES_PER_TRIGGER)
              .parquet(source_folder))
    writer = (hourly_customer_counts(stream).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: append_batch(df, batch_id, table_path)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_hourly_counts(spark: SparkSession, table_path: str) -> DataFrame:
    return hourly_counts(read_latest(spark, table_path, ["hour_start", "customer_id"])).select("hour_start", "rentals", "customers", "open")
