"""The paged API source over recorded responses (file transport; no network or server)."""

import json
import os
import tempfile
from larder.plans.api_fetch import fetch_to_staging
from larder.sources.paged_api import register


def _record(root, source, ds, page, records, status=None):
    folder = os.path.join(root, source, ds)
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, f"{page}.json"), "w") as f:
        json.dump(records, f)
    if status is not None:
        with open(os.path.join(folder, f"{page}.status"), "w") as f:
            f.write(str(status))


def test_many_shop_days_share_tasks(spark):
    root = tempfile.mkdtemp(prefix="larder-api-")
    shops = [f"shop-{i:02d}" for i in range(25)]
    for shop in shops:
        _record(root, shop, "2022-08-09", 1, [])
    register(spark)
    responses = (spark.read.format("paged_sales_api").option("transport", "file").option("root", root).option("max_tasks", 4)
                 .option("pairs", json.dumps([[shop, "2022-08-09"] for shop in shops])).load())
    assert responses.rdd.getNumPartitions() == 4
    assert sorted((r.source, r.page, r.status) for r in responses.collect()) == [(s, p, 200 if p == 1 else 404) for s in shops for p in (1, 2)]


def test_fetch_to_staging_asks_no_finished_pair_again(spark):
    root = tempfile.mkdtemp(prefix="larder-api-")
    # Made-up shop responses for the test.
    rec = [{"client": "Ann", "purchase_date": "2022-08-09", "product": "TV", "price": 5}]
    day = "2022-08-09"
    _record(root, "good", day, 1, rec * 3)
    _record(root, "good", day, 2, rec)
    _record(root, "empty", day, 1, [])
    _record(root, "bad", day, 1, rec + [{"client": "Ann"}])
    _record(root, "object", day, 1, rec[0])
    _record(root, "broken", day, 1, rec)
    _record(root, "broken", day, 2, {"message": "boom"}, status=500)
    pairs = spark.createDataFrame([(s, day) for s in ("good", "good", "empty", "bad", "object", "broken", "none")], "source string, ds string")

    def run():
        report = fetch_to_staging(spark, pairs, root + "/sales", transport="file", root=root).collect()
        return {r.source: tuple(r)[2:] for r in report}

    first = run()
    assert first == {"good": ("staged", 3, 2, 4, 20), "empty": ("staged", 2, 1, 0, 0), "none": ("staged", 1, 0, 0, 0),
                     "bad": ("rejected", 2, 1, 0, 0), "object": ("rejected", 2, 1, 0, 0), "broken": ("failed", 2, 0, 0, 0)}
    _record(root, "good", day, 1, rec)
    _record(root, "broken", day, 2, rec, status=200)
    second = run()
    assert second == first | {"broken": ("staged", 5, 2, 2, 10)}
    assert run() == second
