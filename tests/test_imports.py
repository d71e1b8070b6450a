"""Imports from files: wrapped snapshots and folders of JSON arrays.  All records are made up for the tests."""

import datetime as dt
import glob
import json
import os

import pytest

from larder.plans import json_folders
from larder.plans.snapshot_import import import_latest_snapshot, latest_snapshot
from larder.session import new_run_dir

HEADER = '"client,purchase_date,product,price"\n'


def publish(root, day, lines, name="part.csv"):
    folder = f"{root}/year=2022/month={day.month:02d}/day={day.day:02d}"
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", newline="") as f:
        f.write(HEADER + "".join(f'"{line.replace(chr(34), chr(34) * 2)}"\n' for line in lines))


def test_snapshot_keeps_values_and_takes_the_latest_date(spark):
    root = new_run_dir(spark, "t-snapshots")
    publish(root + "/in", dt.date(2022, 9, 10), ["old,2022-09-09,TV,1"])
    publish(root + "/in", dt.date(2022, 10, 2), [' Ann ,2022-Sep-01,"TV, 40"" wide",10', ",2022-02-30,,1e2", '"two\r\nlines",x,\\,-5', "Ann,,TV,7", "Ann,,TV,7"])
    publish(root + "/in", dt.date(2022, 10, 2), [], "empty.csv")
    assert latest_snapshot(spark, root + "/in").endswith("month=10/day=02")
    rows = {tuple(r) for r in import_latest_snapshot(spark, root + "/in", root + "/table").collect()}
    assert rows == {(" Ann ", dt.datetime(2022, 9, 1), 'TV, 40" wide', 10.0), ("", None, "", 100.0), ("two\r\nlines", None, "\\", -5.0), ("Ann", None, "TV", 7.0)}
    assert spark.read.parquet(root + "/table").count() == 5


@pytest.mark.parametrize("bad", ["Ann,2022-09-01,TV,n/a", "Ann,2022-09-01,TV,", "Ann,2022-09-01,TV", "Ann,2022-09-01,TV,5,6", ""])
def test_one_bad_line_leaves_the_table_as_it_was(spark, bad):
    root = new_run_dir(spark, "t-snapshots")
    publish(root + "/in", dt.date(2022, 9, 1), ["Ann,2022-09-01,TV,5"])
    import_latest_snapshot(spark, root + "/in", root + "/table")
    publish(root + "/in", dt.date(2022, 9, 2), ["Bob,2022-09-01,TV,6", bad, "Cid,2022-09-01,TV,7"])
    with pytest.raises(Exception, match="unreadable price|not four fields"):
        import_latest_snapshot(spark, root + "/in", root + "/table").collect()
    assert [r.client for r in spark.read.parquet(root + "/table").collect()] == ["Ann"]


SALE = {"client": "Ann", "purchase_date": "2022-08-09", "product": "TV", "price": 5, "till": 3}


def save(root, path, text):
    os.makedirs(os.path.dirname(f"{root}/{path}"), exist_ok=True)
    with open(f"{root}/{path}", "w") as f:
        f.write(text if isinstance(text, str) else json.dumps(text, indent=1))


def test_bad_folder_fails_alone_and_keeps_its_earlier_records(spark):
    root = new_run_dir(spark, "t-folders")
    raw, staging = root + "/raw", root + "/staging"
    for shop in ("a b", "b", "c", "d"):
        save(raw, f"{shop}/2022-08-09/sales_1.json", [SALE, SALE])
    save(raw, "b/2022-08-09/notes.txt", "no records")
    save(raw, "b/2022-08-09/old/sales_1.json", "no array")
    assert json_folders.convert_folders(spark, raw, staging).count() == 8
    save(raw, "a b/2022-08-09/sales_2.json", [SALE | {"price": 6}])
    save(raw, "b/2022-08-09/sales_2.json", [SALE | {"price": "6"}])
    save(raw, "b/2022-08-09/sales_3.json", SALE)
    save(raw, "c/2022-08-09/sales_1.json", [])
    save(raw, "d/2022-08-09/sales_1.json", '[{"client": "Ann"')
    for _ in range(2):
        rows = json_folders.convert_folders(spark, raw, staging).collect()
        assert sorted((r.source, r.file_name, r.record_no, r.price) for r in rows) == [
            ("a b", "sales_1.json", 1, 5), ("a b", "sales_1.json", 2, 5), ("a b", "sales_2.json", 1, 6),
            ("b", "sales_1.json", 1, 5), ("b", "sales_1.json", 2, 5), ("d", "sales_1.json", 1, 5), ("d", "sales_1.json", 2, 5)]
        failed = {(r.source, r.file_name) for r in json_folders.read_failed(spark, staging).collect()}
        assert failed == {("b", "sales_2.json"), ("b", "sales_3.json"), ("d", "sales_1.json")}


def test_a_folder_of_many_files_gets_one_staging_file(spark):
    root = new_run_dir(spark, "t-folders")
    raw, staging = root + "/raw", root + "/staging"
    for shop in ("a", "b"):
        for page in range(40):
            save(raw, f"{shop}/2022-08-09/sales_{page}.json", [SALE])
    assert json_folders.convert_folders(spark, raw, staging).count() == 80
    staged = {shop: glob.glob(f"{staging}/records/ds=2022-08-09/source={shop}/*.avro".removeprefix("file:")) for shop in ("a", "b")}
    assert {shop: len(files) for shop, files in staged.items()} == {"a": 1, "b": 1}
    for page in range(40):
        save(raw, f"a/2022-08-09/sales_{page}.json", [])
    assert {r.source for r in json_folders.convert_folders(spark, raw, staging).collect()} == {"b"}
    assert glob.glob(f"{staging}/records/ds=2022-08-09/source=a/*.avro".removeprefix("file:")) == []


def test_only_the_folders_asked_for(spark):
    root = new_run_dir(spark, "t-folders")
    save(root, "raw/a/2022-08-09/sales_1.json", [SALE])
    save(root, "raw/a/2022-08-10/sales_1.json", [SALE])
    with pytest.raises(FileNotFoundError):
        json_folders.convert_folders(spark, root + "/raw", root + "/staging", [("a", "2022-08-09"), ("a", "2022-08-11")])
    rows = json_folders.convert_folders(spark, root + "/raw", root + "/staging", [("a", "2022-08-09")]).collect()
    assert [r.ds for r in rows] == ["2022-08-09"]
