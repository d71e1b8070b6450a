"""Table writes: appends, per-day replacement, replace-in-place, snapshots, raw landing and
Avro staging, on small hand-made inputs."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from larder.plans import  sales
from larder.session import new_run_dir
from larder.sources import tables as io

BRONZE = "CustomerId string, PurchaseDate string, Product string, Price string"


def _bronze(spark):
    rows = [("1", "2022-09-01", "TV", "10"), ("2", "2022/09/01", "TV", "20"), ("3", "2022-09-02", "PC", "n/a"),
            ("4", "2022-Sep-02", "PC", "5.5"), (None, None, None, None)]
    return spark.createDataFrame(rows, BRONZE)


def test_append_twice_doubles_and_day_rerun_does_not(spark):
    path = new_run_dir(spark, "t-silver") + "/sales"
    bronze = _bronze(spark)
    assert sales.append_sales_silver(spark, bronze, path).count() == 3
    assert sales.append_sales_silver(spark, bronze, path).count() == 6
    path2 = new_run_dir(spark, "t-silver") + "/sales"
    sales.append_sales_silver(spark, bronze, path2)
    sales.replace_sales_days(spark, bronze, path2)
    out = sales.replace_sales_days(spark, bronze, path2)
    assert out.count() == 3
    assert out.where(F.col("purchase_day").isNull()).count() == 1


def test_day_rerun_keeps_other_days(spark):
    path = new_run_dir(spark, "t-silver") + "/sales"
    sales.append_sales_silver(spark, _bronze(spark), path)
    later = spark.createDataFrame([("9", "2022-09-02", "PC", "1")], BRONZE)
    out = sales.replace_sales_days(spark, later, path)
    days = {r.purchase_day: r.n for r in out.groupBy("purchase_day").agg(F.count("*").alias("n")).collect()}
    assert days == {dt.date(2022, 9, 1): 1, dt.date(2022, 9, 2): 1, None: 1}


def test_replace_in_place_keeps_old_table_on_failure(spark):
    path = new_run_dir(spark, "t-replace") + "/t"
    io.replace(spark.createDataFrame([(1,), (2,)], "x int"), path)
    current = spark.read.parquet(path)
    failing = current.select((F.col("x") / F.lit(0)).cast("int").alias("x"))
    spark.conf.set("spark.sql.ansi.enabled", "true")
    with pytest.raises(Exception):
        io.replace_in_place(spark, failing, path)
    assert sorted(r.x for r in spark.read.parquet(path).collect()) == [1, 2]
    out = io.replace_in_place(spark, spark.read.parquet(path).select((F.col("x") * 10).alias("x")), path)
    assert sorted(r.x for r in out.collect()) == [10, 20]


def test_failed_switch_keeps_the_old_table(spark, monkeypatch):
    path = new_run_dir(spark, "t-switch") + "/t"
    old, new = spark.range(2), spark.range(5, 8)
    io.replace_in_place(spark, old, path)
    rename = io._rename

    def failing(session, source, target):
        if target == path and source.endswith("__previous"):
            raise OSError("storage is away")
        rename(session, source, target)

    monkeypatch.setattr(io, "_rename", failing)
    with pytest.raises(OSError):
        io.replace_in_place(spark, new, path)
    monkeypatch.undo()
    assert spark.read.parquet(path).count() == 2
    rename(spark, path, path + "__switching")            # as if the process had ended here
    assert io.table_exists(spark, path) and spark.read.parquet(path).count() == 2
    assert io.replace_in_place(spark, new, path).count() == 3
    assert spark.read.parquet(path + "__previous").count() == 2


def test_unreadable_table_is_not_an_absent_one(spark):
    import os
    folder = new_run_dir(spark, "t-broken").replace("file:", "")
    assert not io.table_exists(spark, folder + "/absent")
    os.makedirs(folder + "/broken")
    with pytest.raises(Exception):
        io.table_exists(spark, folder + "/broken")


def _dump(spark, *rows):
    return spark.createDataFrame([(i, "Ann", "Lee", "a@x", "2022-01-05", state, f"customers/{day}/dump.csv")
                                  for i, day, state in rows],
                                 "Id string, FirstName string, LastName string, Email string, RegistrationDate string, "
                                 "State string, file_name string")


def test_snapshot_publish_replaces_only_run_dates(spark):
    path = new_run_dir(spark, "t-snap") + "/sales"
    data = spark.createDataFrame([("1", "x", ' "q" ', "")], "CustomerId string, PurchaseDate string, Product string, Price string")
    sales.publish_dated_snapshots(data, path, dt.date(2022, 8, 1), dt.date(2022, 8, 3))
    sales.publish_dated_snapshots(data, path, dt.date(2022, 8, 2), dt.date(2022, 8, 3))
    sales.publish_dated_snapshots(data, path, dt.date(2022, 8, 5), dt.date(2022, 8, 5))
    schema = "CustomerId string, PurchaseDate string, Product string, Price string, year string, month string, day string"
    out = spark.read.schema(schema).parquet(path).collect()
    assert sorted((r.year, r.month, r.day) for r in out) == [("2022", "08", "01"), ("2022", "08", "02")]
    assert {r.Product for r in out} == {' "q" '} and {r.Price for r in out} == {""}


# Made-up API responses for the tests below: two shops, pages with 2 records each.
def _body(n, start=0, price=10):
    return json.dumps([{"client": f"C{start + i}", "purchase_date": "2022-08-09", "product": "TV", "price": price}
                       for i in range(n)])


RESPONSES = "fetch_id bigint, source string, ds string, page int, status int, fetched_at timestamp_ntz, body string"


def _responses(spark, rows):
    t0 = dt.datetime(2022, 8, 10, 1, 0, 0)
    return spark.createDataFrame(
        [(i + 1, s, d, p, st, t0 + dt.timedelta(seconds=i), b) for i, (s, d, p, st, b) in enumerate(rows)], RESPONSES)


def test_snapshot_csv(spark):
    path = new_run_dir(spark, "t-snap-csv") + "/sales"
    data = spark.createDataFrame([("1", " x ", "a,b", None)], "CustomerId string, PurchaseDate string, Product string, Price string")
    sales.publish_dated_snapshots(data, path, dt.date(2022, 8, 1), dt.date(2022, 8, 2), fmt="csv")
    back = spark.read.option("header", True).option("ignoreLeadingWhiteSpace", False) \
        .option("ignoreTrailingWhiteSpace", False).schema(
            "CustomerId string, PurchaseDate string, Product string, Price string, year string, month string, day string").csv(path)
    assert [tuple(r) for r in back.collect()] == [("1", " x ", "a,b", None, "2022", "08", "01")]


def test_inferred_dump_types(spark):
    import os
    import tempfile
    from larder.plans.rental_loads import load_rental_dumps
    root = tempfile.mkdtemp(prefix="larder-dump-")
    os.makedirs(os.path.join(root, "payment"))
    with open(os.path.join(root, "payment", "part.csv"), "w") as f:
        f.write("payment_id,amount,payment_date\n1,4.99,2022-08-01 16:32:10.24456\n2,-1.00,2022-08-02 00:00:00\n")
    summary = load_rental_dumps(spark, root, os.path.join(root, "out"), names=["payment"]).collect()
    assert summary[0].rows == 2
    assert summary[0].schema == "struct<payment_id:bigint,amount:decimal(3,2),payment_date:timestamp_ntz>"
    loaded = spark.read.parquet(os.path.join(root, "out", "payment")).orderBy("payment_id").collect()
    assert loaded[0].payment_date == dt.datetime(2022, 8, 1, 16, 32, 10, 244560)


def test_small_partitions_are_written_by_several_tasks(spark):
    path = new_run_dir(spark, "t-small") + "/t"
    rows = spark.range(60).select((F.col("id") % 30).alias("day"), "id")
    io.overwrite_small_partitions(rows, path, ["day"])
    files = spark.read.parquet(path).select("day", F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).alias("task")).distinct().collect()
    assert len(files) == 30 and len({r.task for r in files}) > 1
    io.overwrite_small_partitions(rows.where("day = 3 and id > 3"), path, ["day"])
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [i for i in range(60) if i != 3]
