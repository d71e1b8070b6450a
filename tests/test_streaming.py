"""Streams over made-up input files: a restart resumes without loss or repeats, replaying a
micro-batch into a keyed sink changes nothing, and results equal the batch computation."""

import datetime as dt
import os
import tempfile

from larder.streaming import payments, rental_hours


def _write_chunk(spark, rows, schema, folder, index):
    """Write ``rows`` as one Parquet file ``chunk-<index>.parquet`` directly in ``folder``."""
    staging = tempfile.mkdtemp(prefix="larder-chunk-")
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(staging + "/d")
    part = next(f for f in os.listdir(staging + "/d") if f.endswith(".parquet"))
    target = os.path.join(folder, f"chunk-{index:03d}.parquet")
    os.rename(os.path.join(staging, "d", part), target)
    os.utime(target, (1_600_000_000 + index, 1_600_000_000 + index))


def test_hourly_counts_survive_restart_and_late_records(spark):
    root = tempfile.mkdtemp(prefix="larder-stream-")
    incoming, out, ckpt = (os.path.join(root, n) for n in ("in", "out", "ckpt"))
    os.makedirs(incoming)
    t = dt.datetime(2022, 8, 1, 10, 15)
    first = [(1, t, 1, 7, None, t), (2, t + dt.timedelta(minutes=30), 1, 8, t + dt.timedelta(days=1), t)]
    late = [(3, t + dt.timedelta(minutes=5), 2, 7, t + dt.timedelta(days=2), t + dt.timedelta(days=30))]
    _write_chunk(spark, first, rental_hours.RENTAL_STREAM_SCHEMA, incoming, 0)
    rental_hours.start_hourly_counts(spark, incoming, out, ckpt).awaitTermination()
    _write_chunk(spark, late, rental_hours.RENTAL_STREAM_SCHEMA, incoming, 1)
    rental_hours.start_hourly_counts(spark, incoming, out, ckpt).awaitTermination()
    rental_hours.start_hourly_counts(spark, incoming, out, ckpt).awaitTermination()   # nothing new
    rows = [tuple(r) for r in rental_hours.read_hourly_counts(spark, out).collect()]
    assert rows == [(dt.datetime(2022, 8, 1, 10), 3, 2, 1)]


def test_payment_ids_count_once(spark):
    root = tempfile.mkdtemp(prefix="larder-stream-")
    incoming, out, ckpt = (os.path.join(root, n) for n in ("in", "out", "ckpt"))
    os.makedirs(incoming)
    t = dt.datetime(2022, 8, 1, 9)
    from decimal import Decimal
    rows = [(1, 5, 10, Decimal("4.99"), t), (2, 5, None, Decimal("-1.00"), t)]
    _write_chunk(spark, rows, payments.PAYMENT_STREAM_SCHEMA, incoming, 0)
    payments.start_daily_revenue(spark, incoming, out, ckpt).awaitTermination()
    _write_chunk(spark, [rows[0]], payments.PAYMENT_STREAM_SCHEMA, incoming, 1)   # a repeated id
    payments.start_daily_revenue(spark, incoming, out, ckpt).awaitTermination()
    got = [tuple(r) for r in payments.read_daily_revenue(spark, out).collect()]
    assert got == [(dt.date(2022, 8, 1), 2, Decimal("3.99"), 1, 1)]
