"""The late-return model beats the constant-rate baseline by the required margin, and the
demand forecast equals its definition computed directly."""

import math
import os

from pyspark.sql import functions as F

from larder import tables
from larder.functions.dates import ntz_literal
from larder.plans import models
from tests.conftest import data_root


def test_late_return_model_quality(spark):
    folder = os.path.join(data_root(), "sf0.01")
    features = models.late_return_features(*tables.load_many(spark, folder, "rental", "inventory", "film"))
    scored = models.run_late_return_model(spark, folder)
    cut = ntz_literal(models.TRAIN_BEFORE)
    share = features.where(F.col("rental_date") < cut).agg(F.avg("late")).first()[0]
    j = scored.join(features.select("rental_id", "late", "rental_date"), "rental_id").toPandas()
    assert (j.rental_date >= models.TRAIN_BEFORE).all() and j.p_late.between(0, 1).all()
    assert len(j) == features.where(F.col("rental_date") >= cut).count()
    eps = 1e-15

    def loss(p, y):
        p = min(max(p, eps), 1 - eps)
        return -(y * math.log(p) + (1 - y) * math.log(1 - p))

    model = sum(loss(p, y) for p, y in zip(j.p_late, j.late)) / len(j)
    base = sum(loss(share, y) for y in j.late) / len(j)
    assert model <= base + 0.01


def test_history_features_use_only_the_past(spark):
    rental = spark.createDataFrame(
        [(1, "2022-08-01 00:00:00", 1, 5, "2022-08-20 00:00:00"),   # late, returned after rental 2 starts
         (2, "2022-08-10 00:00:00", 1, 5, "2022-08-11 00:00:00"),
         (3, "2022-08-25 00:00:00", 1, 5, "2022-08-26 00:00:00")],
        "rental_id bigint, rental_date string, inventory_id bigint, customer_id bigint, return_date string"
    ).select("rental_id", F.col("rental_date").cast("timestamp_ntz").alias("rental_date"), "inventory_id",
             "customer_id", F.col("return_date").cast("timestamp_ntz").alias("return_date"))
    inventory = spark.createDataFrame([(1, 1)], "inventory_id bigint, film_id bigint")
    film = spark.createDataFrame([(1, 3, None, None, None, "G", 2000)],
                                 "film_id bigint, rental_duration int, rental_rate decimal(4,2), length int, "
                                 "replacement_cost decimal(5,2), rating string, release_year int")
    h = {r.rental_id: r for r in models.customer_history(rental, inventory, film).collect()}
    assert (h[2].prior_rentals, h[2].prior_returns, h[2].prior_late) == (1, 0, 0)
    assert (h[3].prior_rentals, h[3].prior_returns, h[3].prior_late) == (2, 2, 1)


def test_demand_forecast_definition(spark):
    folder = os.path.join(data_root(), "sf0.001")
    rental, inventory, film = tables.load_many(spark, folder, "rental", "inventory", "film")
    got = {r.film_id: r.forecast for r in models.weekly_demand_forecast(rental, inventory, film, alpha=0.5).collect()}
    j = rental.toPandas().merge(inventory.toPandas()[["inventory_id", "film_id"]])
    j = j[j.film_id.isin(film.toPandas().film_id)]
    day = j.rental_date.dt.normalize()
    j["week"] = day - pd_timedelta_days(day.dt.weekday)
    last = j.week.max()
    for fid, g in j.groupby("film_id"):
        weekly = g.groupby("week").size()
        ages = ((last - weekly.index).days // 7)
        num = sum(0.5 * 0.5 ** a * n for a, n in zip(ages, weekly.values))
        den = 1 - 0.5 ** (ages.max() + 1)
        assert abs(got[fid] - num / den) < 1e-9


def test_models_without_rentals(spark, tmp_path):
    rental, inventory, film = tables.load_many(spark, os.path.join(data_root(), "sf0.001"), "rental", "inventory", "film")
    none = rental.where("false")
    features = models.late_return_features(none, inventory, film)
    assert models.train_and_score(features, str(tmp_path / "model")).collect() == []
    found = models.weekly_demand_forecast(none, inventory, film)
    assert found.columns == models.weekly_demand_forecast(rental, inventory, film).columns
    assert found.count() == film.count()
    assert {tuple(r)[1:] for r in found.collect()} == {(None, 0.0, 0, 0)}


def pd_timedelta_days(days):
    import pandas as pd
    return pd.to_timedelta(days, unit="D")
