"""Stock-outs, late fees, customer ages and backfill ranges on small rows worked out by hand."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from larder.plans import gold_sales, rental_stock

RENTAL = "rental_id long, customer_id long, inventory_id long, rental_date timestamp_ntz, return_date timestamp_ntz"


def at(day, hour=0):
    return dt.datetime(2022, 12, day, hour)


def test_stockouts_join_up_and_count_overlaps_once(spark):
    inventory = spark.createDataFrame([(1, 7, 1), (2, 7, 1), (3, 8, 1)], "inventory_id long, film_id long, store_id long")
    rows = [
        (1, 1, 1, at(1), at(10)), (2, 2, 1, at(2), at(4)),  # one copy, recorded twice for a while
        (3, 1, 2, at(3), at(5)), (4, 1, 2, at(5), at(6)),  # both copies out from the 3rd to the 6th
        (5, 1, 2, at(31), None), (6, 1, 1, at(31, 12), None),  # and from noon of the last day
        (7, 1, 3, at(5), at(4)), (8, 1, 9, at(1), at(2)),  # returned before it began; unknown copy
    ]
    found = rental_stock.film_stockouts(inventory, spark.createDataFrame(rows, RENTAL))
    assert sorted(map(tuple, found.collect())) == [(1, 7, 2, 2, 84.0), (1, 8, 1, 0, 0.0)]


def test_late_fee_uses_the_rate_of_the_rental_day(spark):
    inventory = spark.createDataFrame([(1, 7, 1), (2, 7, 2)], "inventory_id long, film_id long, store_id long")
    film = spark.createDataFrame([(7, 3)], "film_id long, rental_duration int")
    rates = spark.createDataFrame(
        [(1, 1, dt.date(2022, 12, 1), Decimal("1.00")), (2, 1, dt.date(2022, 12, 5), Decimal("2.00")),
         (3, 1, dt.date(2022, 12, 5), Decimal("3.00"))], "rate_id long, store_id long, valid_from date, daily_rate decimal(4,2)")
    rows = [(1, 1, 1, at(4, 23), at(10)), (2, 1, 1, at(5), at(10)), (3, 1, 1, at(5), at(8, 1)), (4, 1, 2, at(5), at(10)), (5, 1, 1, at(5), at(8))]
    found = rental_stock.late_fees(spark.createDataFrame(rows, RENTAL), inventory, film, rates)
    assert {r.rental_id: r.late_fee for r in found.collect()} == {1: Decimal("2.00"), 2: Decimal("6.00"), 3: Decimal("0.00"), 4: None}


def test_reference_report_of_empty_tables_has_zeros(spark):
    child = spark.createDataFrame([(1,), (None,), (2,), (2,)], "film_id long")
    parent = spark.createDataFrame([(1,)], "film_id long")
    assert tuple(rental_stock.reference_faults(child, "film_id", parent).first()) == (4, 1, 2, 1)
    assert tuple(rental_stock.reference_faults(child.where("false"), "film_id", parent).first()) == (0, 0, 0, 0)


def test_age_changes_on_the_birthday(spark):
    days = spark.createDataFrame([(dt.date(2022, 3, 1),), (dt.date(2022, 2, 28),), (None,)], "day date").withColumn("birth", F.lit(dt.date(2000, 2, 29)))
    assert [r[0] for r in days.select(gold_sales.age_on("day", "birth")).collect()] == [22, 21, None]


def test_films_rented_together_with_a_busy_customer(spark):
    films = {customer: [f for f in range(40) if f % step == 0] for customer, step in [(1, 1), (2, 2), (3, 3), (4, 20)]} | {5: [7], None: [1, 2]}
    inventory = spark.createDataFrame([(f, f, 1) for f in range(40)], "inventory_id long, film_id long, store_id long")
    rows = [(0, customer, f, at(1), None) for customer, own in films.items() for f in own for _ in range(2)]
    counts = {f: sorted((-n, o) for o in range(40) if o != f and (n := sum(
        f in own and o in own for customer, own in films.items() if customer)))[:5] for f in range(40)}
    expected = {(f, rank, o, -n) for f, best in counts.items() for rank, (n, o) in enumerate(best, 1)}
    for block_size in (3, 1000):
        found = rental_stock.films_rented_together(spark.createDataFrame(rows, RENTAL), inventory, k=5, block_size=block_size)
        assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_films_rented_together_makes_no_rows_of_pairs(spark):
    # One customer has rented 3000 films: nine million pairs, of which ten a film are wanted.
    films = spark.range(3000).select(F.col("id").alias("inventory_id"), F.col("id").alias("film_id"), F.lit(1).alias("store_id"))
    rental = films.select("inventory_id", F.lit(1).cast("long").alias("customer_id"))
    found = rental_stock.films_rented_together(rental, films)
    joins = [line for line in str(found._jdf.queryExecution().optimizedPlan()).splitlines() if "Join " in line]
    assert joins and all("inventory_id" in line for line in joins)  # rentals meet their films, not films each other
    rows = {(r.film_id, r.rank): (r.other_film_id, r.customers) for r in found.collect()}
    assert rows == {(f, rank): (o, 1) for f in range(3000) for rank, o in enumerate([o for o in range(11) if o != f][:10], 1)}
