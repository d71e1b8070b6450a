"""Running daily payment revenue from a payment stream.

Payments are de-duplicated by ``payment_id`` in the streaming state (a repeated id counts
once however late it comes), then summed per calendar day of ``payment_date`` in update mode.
Each batch's updated days are appended to the result table, where the latest row of a day counts.  The id state grows with the
number of payments: on a large cluster configure the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larder.streaming.sinks import append_batch, read_latest

#: Files per micro-batch unless the caller says otherwise: large batches amortise commit cost.
MAX_FILES_PER_TRIGGER = 1000

PAYMENT_STREAM_SCHEMA = ("payment_id bigint, customer_id bigint, rental_id bigint, amount decimal(5,2), "
                         "payment_date timestamp_ntz")


def daily_revenue(payments: DataFrame) -> DataFrame:
    unique = payments.dropDuplicates(["payment_id"])
    return unique.groupBy(F.to_date("payment_date").alias("day")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("amount").cast("decimal(15,2)").alias("revenue"),
        F.count_if(F.col("amount") < 0).alias("refunds"),
        F.count_if(F.col("rental_id").isNull()).alias("unlinked"),
    )


def start_daily_revenue(spark: SparkSession, source_folder: str, table_path: str, checkpoint: str,
                        files_per_batch: int | None = None) -> StreamingQuery:
    stream = (spark.readStream.schema(PAYMENT_STREAM_SCHEMA).option("maxFilesPerTrigger", files_per_batch or MAX_FILES_PER_TRIGGER)
              .parquet(source_folder))
    return (daily_revenue(stream).writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(lambda df, batch_id: append_batch(df, batch_id, table_path))
            .trigger(availableNow=True).start())


def read_daily_revenue(spark: SparkSession, table_path: str) -> DataFrame:
    return read_latest(spark, table_path, ["day"]).select("day", "payments", "revenue", "refunds", "unlinked")
