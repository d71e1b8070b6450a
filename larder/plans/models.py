"""Models over the rental history: the chance a rental comes back late, and next week's
rentals per film.

Late returns: a logistic regression (Spark MLlib) on the film's columns, the rental's hour and
weekday, and the customer's history *as known at rental time* -- earlier rentals, and how many
of the customer's earlier rentals had already come back, late or not, before this one started.
The history is a running sum over a per-customer event sequence of rentals and returns, so no
information from the future leaks in.  The fitted pipeline is saved for later scoring.

Demand: an exponentially weighted average of each film's weekly rentals, zero weeks included,
over the film's history up to the latest week in the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder import tables
from larder.functions.dates import ntz_literal
from larder.session import new_run_dir

TRAIN_BEFORE = dt.datetime(2022, 12, 1)
NUMERIC_FEATURES = ["rental_duration", "rental_rate_d", "length_d", "replacement_cost_d", "release_year_d",
                    "rental_hour", "rental_weekday", "prior_rentals", "prior_returns", "prior_late",
                    "prior_late_share"]


def returned_rentals(rental: DataFrame, inventory: DataFrame, film: DataFrame) -> DataFrame:
    """Returned rentals of existing films with the ``late`` label and film columns."""
    rows = (rental.where(F.col("return_date").isNotNull())
            .join(inventory.select("inventory_id", "film_id"), "inventory_id")
            .join(film.select("film_id", "rental_duration", "rental_rate", "length", "replacement_cost",
                              "rating", "release_year"), "film_id"))
    due = F.timestamp_add("DAY", F.col("rental_duration"), F.col("rental_date"))
    return rows.withColumn("late", (F.col("return_date") > due).cast("double"))


def customer_history(rental: DataFrame, inventory: DataFrame, film: DataFrame) -> DataFrame:
    """Per rental: the customer's earlier rentals and returns (late or not) known at its start.

    A running sum over each customer's sequence of rental and return events, computed in two
    levels so a very active customer is spread over many tasks: totals per (customer, day) and
    their running sum over days (few rows per customer), then running sums within each
    (customer, day) offset by the days before.
    """
    done = returned_rentals(rental, inventory, film)
    returns = done.select("customer_id", F.col("return_date").alias("t"), F.lit(0).alias("kind"),
                          F.lit(None).cast("bigint").alias("rental_id"), F.lit(1).alias("ret"),
                          F.col("late").cast("int").alias("lt"), F.lit(0).alias("rent"))
    starts = rental.select("customer_id", F.col("rental_date").alias("t"), F.lit(1).alias("kind"), "rental_id",
                           F.lit(0).alias("ret"), F.lit(0).alias("lt"), F.lit(1).alias("rent"))
    events = returns.unionByName(starts).withColumn("day", F.to_date("t"))
    counters = ["rent", "ret", "lt"]
    per_day = events.groupBy("customer_id", "day").agg(*[F.sum(c).alias(c) for c in counters])
    before_day = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.select("customer_id", "day", *[
        F.coalesce(F.sum(c).over(before_day), F.lit(0)).alias(f"{c}_before") for c in counters])
    # Returns at the same instant as a rental start count as known; the start itself does not.
    within = (Window.partitionBy("customer_id", "day").orderBy("t", "kind", "rental_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    local = events.select("customer_id", "day", "rental_id", "kind", *[
        F.coalesce(F.sum(c).over(within), F.lit(0)).alias(f"{c}_today") for c in counters])
    history = local.where(F.col("kind") == 1).join(offsets, ["customer_id", "day"])
    return history.select(
        "rental_id",
        (F.col("rent_before") + F.col("rent_today")).alias("prior_rentals"),
        (F.col("ret_before") + F.col("ret_today")).alias("prior_returns"),
        (F.col("lt_before") + F.col("lt_today")).alias("prior_late"))


def late_return_features(rental: DataFrame, inventory: DataFrame, film: DataFrame) -> DataFrame:
    rows = returned_rentals(rental, inventory, film).join(customer_history(rental, inventory, film), "rental_id")
    return rows.select(
        "rental_id", "rental_date", "late", "rental_duration", "rating",
        F.col("rental_rate").cast("double").alias("rental_rate_d"),
        F.coalesce(F.col("length").cast("double"), F.lit(0.0)).alias("length_d"),
        F.col("replacement_cost").cast("double").alias("replacement_cost_d"),
        F.col("release_year").cast("double").alias("release_year_d"),
        F.hour("rental_date").cast("double").alias("rental_hour"),
        F.dayofweek("rental_date").cast("double").alias("rental_weekday"),
        F.col("prior_rentals").cast("double").alias("prior_rentals"),
        F.col("prior_returns").cast("double").alias("prior_returns"),
        F.col("prior_late").cast("double").alias("prior_late"),
        F.when(F.col("prior_returns") > 0, F.col("prior_late") / F.col("prior_returns"))
        .otherwise(F.lit(-1.0)).alias("prior_late_share"),
    )


def late_return_pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="rating", outputCol="rating_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["rating_idx"], outputCols=["rating_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=NUMERIC_FEATURES + ["rating_vec"], outputCol="features", handleInvalid="keep"),
        LogisticRegression(featuresCol="features", labelCol="late", maxIter=25, regParam=0.01,
                           standardization=True),
    ])


def train_and_score(features: DataFrame, model_path: str, train_before: dt.datetime = TRAIN_BEFORE) -> DataFrame:
    """Fit on rentals started before ``train_before``, save the model, score the rest.

    With nothing to train on, no model is saved and no rental gets a score.
    """
    cut = ntz_literal(train_before)
    # The optimiser passes over the training rows many times: keep them cached meanwhile.
    training = features.where(F.col("rental_date") < cut).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if training.isEmpty():
            return features.where("false").select("rental_id", F.lit(None).cast("double").alias("p_late"))
        model = late_return_pipeline().fit(training)
    finally:
        training.unpersist()
    model.write().overwrite().save(model_path)
    return score(PipelineModel.load(model_path), features.where(F.col("rental_date") >= cut))


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    scored = model.transform(features)
    return scored.select("rental_id", vector_to_array("probability")[1].alias("p_late"))


def weekly_demand_forecast(rental: DataFrame, inventory: DataFrame, film: DataFrame, alpha: float = 0.5) -> DataFrame:
    """Next week's expected rentals of every film; films never rented are expected to stay so.

    Without any rental there is no latest week, so ``week_start`` is null.
    """
    day = F.to_date("rental_date")
    monday = F.date_sub(day, (F.dayofweek(day) + 5) % 7)
    weekly = (rental.join(inventory.select("inventory_id", "film_id"), "inventory_id")
              .join(film.select("film_id"), "film_id", "left_semi")
              .groupBy("film_id", monday.alias("week")).agg(F.count(F.lit(1)).alias("n")))
    last_week = F.lit(weekly.agg(F.max("week")).first()[0]).cast("date")
    age = (F.datediff(last_week, F.col("week")) / 7).cast("int")
    per_film = weekly.withColumn("age", age).groupBy("film_id").agg(
        F.sum(F.col("n") * F.pow(F.lit(1 - alpha), F.col("age")) * F.lit(alpha)).alias("weighted"),
        F.max("age").alias("history_weeks"),
        F.sum(F.when(F.col("age") == 0, F.col("n")).otherwise(0)).alias("last_week_rentals"))
    norm = F.lit(1.0) - F.pow(F.lit(1 - alpha), F.col("history_weeks") + 1)
    return film.select("film_id").join(per_film, "film_id", "left").select(
        "film_id", F.date_add(last_week, 7).alias("week_start"),
        F.coalesce(F.col("weighted") / norm, F.lit(0.0)).alias("forecast"),
        F.coalesce("last_week_rentals", F.lit(0)).cast("bigint").alias("last_week_rentals"),
        F.coalesce(F.col("history_weeks") + 1, F.lit(0)).cast("int").alias("history_weeks"))


# ---------------------------------------------------------------- entry points

def run_late_return_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    features = late_return_features(*tables.load_many(spark, tables_dir, "rental", "inventory", "film"))
    return train_and_score(features, new_run_dir(spark, "late-return-model") + "/model")


def run_rental_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly_demand_forecast(*tables.load_many(spark, tables_dir, "rental", "inventory", "film"))
