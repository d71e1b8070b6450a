"""The rental questions and repaired reports on small rows with answers worked out by hand."""

import datetime as dt

from larder.operators.intervals import overlapping_pairs
from larder.operators.pairs import shared_group_pairs
from larder.plans import models, rental_reports


def at(day, hour=0):
    return dt.datetime(2022, 8, day, hour)


def test_gaps_ignore_returns_before_the_rental(spark):
    inventory = spark.createDataFrame([(1, 7, 1)], "inventory_id long, film_id long, store_id long")
    rows = [(1, 1, at(10), at(1)), (2, 1, at(11), at(12)), (3, 1, at(12, 6), None)]
    rental = spark.createDataFrame(rows, "rental_id long, inventory_id long, rental_date timestamp_ntz, return_date timestamp_ntz")
    found = rental_reports.film_rental_gaps(inventory, rental).first()
    assert (found.rentals, found.gaps, found.max_gap_hours) == (3, 1, 6.0)


def test_forecast_has_films_never_rented(spark):
    film = spark.createDataFrame([(7,), (8,)], "film_id long")
    inventory = spark.createDataFrame([(1, 7)], "inventory_id long, film_id long")
    rental = spark.createDataFrame([(1, at(10))], "inventory_id long, rental_date timestamp_ntz")
    found = {r.film_id: r.forecast for r in models.weekly_demand_forecast(rental, inventory, film).collect()}
    assert found == {7: 1.0, 8: 0.0}


def test_overlaps_of_open_and_of_no_intervals(spark):
    rows = [(1, 1, dt.datetime(2001, 1, 1), None), (1, 2, at(1), at(2)), (1, 3, at(3), at(5)), (1, 4, at(4), None), (2, 5, at(4), None)]
    table = spark.createDataFrame(rows, "copy long, id long, s timestamp_ntz, e timestamp_ntz")
    found = overlapping_pairs(table, "copy", "id", "s", "e")
    assert sorted(map(tuple, found.collect())) == [(1, 1, 2), (1, 1, 3), (1, 1, 4), (1, 3, 4)]
    nothing = overlapping_pairs(table.where("false"), "copy", "id", "s", "e")
    assert nothing.columns == found.columns and not nothing.count()


def test_pairs_do_not_depend_on_ansi_mode(spark):
    rows = [(i, g) for g in range(3) for i in range(4)] + [(1, 9), (2, 9)]
    members = spark.createDataFrame(rows, "item long, grp long")
    want = None
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        try:
            for threshold in (1000, 3, 1):
                found = sorted(map(tuple, shared_group_pairs(members, "item", "grp", 2, threshold).collect()))
                want = want or found
                assert found == want and (1, 2, 4) in found
        finally:
            spark.conf.unset("spark.sql.ansi.enabled")
