"""Estimating the revenue of films for which no source states it.

A linear model of the logarithm of revenue learns from the films of known
revenue, using only what is known before a release: budget, runtime, date,
genres, language, collection and the size of cast and crew.  A missing value
counts as average and is marked as missing, so it can have a weight of its own.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.literals import dictionary_entries
from marquee.plans import movies as MV
from marquee.sources import tables as TS

#: Numbers known before a release, in SQL; each also gives a mark where it is missing.
NUMBERS = {"budget": "ln(CASE WHEN budget > 0 THEN budget END)", "runtime": "CASE WHEN runtime > 0 THEN runtime END",
           "year": "year(release_date)", "month": "month(release_date)", "cast": "size(starring)", "makers": "size(makers)"}
#: Numbers of the model for genres and language.
KINDS = 64
REGULARISATION, FOLDS = 1.0, 5

log = logging.getLogger(__name__)


def film_facts(movies: DataFrame) -> DataFrame:
    """One row per film: ``kaggle_id``, ``known`` (log revenue or null) and what is known before its release."""
    read = movies.where("kaggle_id is not null").withColumn(
        "makers", dictionary_entries(F.col("production_companies"), ["name"]))
    genres = F.coalesce(F.transform(dictionary_entries(F.col("genres"), ["name"]), lambda e: e["name"]), F.array().cast("array<string>"))
    kinds = F.filter(F.concat(genres, F.array(F.concat(F.lit("in "), "original_language"))), lambda kind: kind.isNotNull())
    facts = F.struct(*[F.expr(value).cast("double").alias(name) for name, value in NUMBERS.items()],
                     F.col("belongs_to_collection").isNotNull().cast("double").alias("series"), kinds.alias("kinds"))
    films = read.groupBy("kaggle_id").agg(F.max("revenue").alias("revenue"), F.max(facts).alias("facts"))
    return films.select("kaggle_id", F.log(F.when(F.col("revenue") > 0, F.col("revenue"))).alias("known"), "facts.*")


def learn_revenue(known: DataFrame) -> tuple[dict[str, float], PipelineModel]:
    """Average facts, and the model, of films whose log revenue is ``known``."""
    averages = known.agg(*[F.coalesce(F.avg(name), F.lit(0.0)).alias(name) for name in NUMBERS]).first().asDict()
    inputs = [*NUMBERS, *[f"no_{name}" for name in NUMBERS], "series", "kind_marks"]
    model = Pipeline(stages=[HashingTF(numFeatures=KINDS, binary=True, inputCol="kinds", outputCol="kind_marks"),
                             VectorAssembler(inputCols=inputs, outputCol="inputs"),
                             LinearRegression(featuresCol="inputs", labelCol="known", regParam=REGULARISATION, solver="normal")])
    return averages, model.fit(_complete(known, averages))


def _complete(films: DataFrame, averages: dict[str, float]) -> DataFrame:
    return films.withColumns({f"no_{name}": F.col(name).isNull().cast("double") for name in NUMBERS}).fillna(averages)


def estimate(films: DataFrame, learned: tuple[dict[str, float], PipelineModel]) -> DataFrame:
    """Add ``prediction``, the log revenue that the model expects."""
    averages, model = learned
    return model.transform(_complete(films, averages))


def held_out_error(known: DataFrame) -> DataFrame:
    """One row: errors of log revenue where each film is predicted once by a model that has not seen it.

    ``rmse_of_mean`` is the error of always predicting the mean of the films learned from.
    """
    fold, judged = F.pmod(F.xxhash64("kaggle_id"), F.lit(FOLDS)), None
    for n in range(FOLDS):
        seen, held = known.where(fold != n), known.where(fold == n)
        if not seen.limit(1).count():
            continue
        mean = seen.agg(F.avg("known")).first()[0]
        part = estimate(held, learn_revenue(seen)).select("known", "prediction", F.lit(mean).alias("mean"))
        judged = part if judged is None else judged.unionByName(part)
    if judged is None:
        judged = known.select("known", F.col("known").alias("prediction"), F.col("known").alias("mean")).limit(0)
    return judged.agg(F.count(F.lit(1)).alias("films"), *[F.sqrt(F.avg(F.pow(F.col("known") - F.col(guess), 2))).alias(name)
                                                          for name, guess in (("rmse", "prediction"), ("rmse_of_mean", "mean"))])


def estimate_unknown(films: DataFrame) -> DataFrame:
    """``(kaggle_id, predicted_revenue)`` for the films of ``film_facts`` without a known revenue.

    Estimates stay between the lowest and the highest known revenue.
    """
    known = films.where("known is not null")
    low, high = known.agg(F.min("known"), F.max("known")).first()
    unknown = films.where("known is null")
    if low is None:
        return unknown.select("kaggle_id", F.lit(0.0).alias("predicted_revenue")).limit(0)
    expected = F.greatest(F.lit(low), F.least(F.lit(high), F.col("prediction")))
    return estimate(unknown, learn_revenue(known)).select("kaggle_id", F.exp(expected).alias("predicted_revenue"))


def predict_movie_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated revenue of films for which no source states it; the held-out error goes to table ``revenue_quality``."""
    store = TS.run_store(spark, "revenue")
    TS.replace(film_facts(MV.reconcile_movies(spark, tables_dir)), store, "film_facts")
    films = TS.read(spark, store, "film_facts")
    TS.replace(held_out_error(films.where("known is not null")), store, "revenue_quality")
    log.warning("held-out films: %s, error %s, error of always predicting the mean %s", *TS.read(spark, store, "revenue_quality").first())
    return estimate_unknown(films)
