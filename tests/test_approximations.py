"""Approximate reports stay inside their error bounds against exact answers."""

import math
import os

import pandas as pd
import pytest

from larder.plans import approximations, sales
from larder import tables
from tests.conftest import data_root


@pytest.fixture(scope="module")
def sf01():
    return os.path.join(data_root(), "sf0.01")


def _silver(spark, folder):
    return sales.clean_sales(tables.load(spark, folder, "raw_sales").select(*sales.BRONZE_SALES_COLUMNS))


def _rank_bounds(values, q):
    values = sorted(values)
    n = len(values)
    lo = min(max(math.floor((q - 0.01) * n), 1), n)
    hi = min(max(math.ceil((q + 0.01) * n), 1), n)
    return values[lo - 1], values[hi - 1]


def test_daily_distinct_customers(spark, sf01):
    silver = _silver(spark, sf01)
    got = approximations.approx_daily_distinct_customers(silver).toPandas()
    exact = silver.where("purchase_day is not null").toPandas()
    for day, g in exact.groupby("purchase_day"):
        row = got[got.purchase_day == day].iloc[0]
        assert row.lines == len(g)
        truth = g.client_id.dropna().nunique()
        assert abs(row.customers - truth) <= 0.05 * truth


def test_price_quantiles(spark, sf01):
    silver = _silver(spark, sf01)
    got = approximations.approx_price_quantiles(silver).toPandas().set_index("product_name")
    rows = silver.where("product_name is not null").toPandas()
    rows = rows[rows.price.notna() & ~rows.price.isin([float("inf"), float("-inf")])]
    rows = rows[~rows.price.apply(math.isnan)]
    for product, g in rows.groupby("product_name"):
        r = got.loc[product]
        assert r.lines == len(g)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            lo, hi = _rank_bounds(g.price.tolist(), q)
            assert lo <= r[col] <= hi


def test_duration_quantiles(spark, sf01):
    rental, inventory, fc = tables.load_many(spark, sf01, "rental", "inventory", "film_category")
    got = approximations.approx_rental_duration_quantiles(rental, inventory, fc).toPandas().set_index("category_id")
    r = rental.toPandas()
    r = r[r.return_date.notna() & (r.return_date >= r.rental_date)]
    r["hours"] = (r.return_date - r.rental_date).dt.total_seconds() / 3600
    j = r.merge(inventory.toPandas()[["inventory_id", "film_id"]]).merge(
        fc.toPandas()[["film_id", "category_id"]].drop_duplicates())
    for cat, g in j.groupby("category_id"):
        row = got.loc[cat]
        assert row.rentals == len(g)
        for q, col in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
            lo, hi = _rank_bounds(g.hours.tolist(), q)
            assert lo - 1e-9 <= row[col] <= hi + 1e-9


def test_top_rented_films(spark, sf01):
    rental, inventory = tables.load_many(spark, sf01, "rental", "inventory")
    got = {r.film_id: r.rentals for r in approximations.run_approx_top_rented_films(spark, sf01).collect()}
    j = rental.toPandas().merge(inventory.toPandas()[["inventory_id", "film_id"]])
    counts = j.groupby("film_id").size()
    n = counts.sum()
    for film, c in counts.items():
        if c >= 0.001 * n:
            assert film in got and abs(got[film] - c) <= 0.0005 * n
        if c < 0.0005 * n:
            assert film not in got
    assert isinstance(pd.Series(got), pd.Series)
