"""What is learned from the tables: recommendations and revenue estimates, judged on rows held out."""

import pytest
from pyspark.sql import functions as F

from marquee.operators.tables import number_keys
from marquee.plans import films as FM
from marquee.plans import movies as MV
from marquee.plans import ratings as RT
from marquee.plans import revenue as RV


@pytest.fixture(scope="module")
def ratings(spark, sf001):
    return RT.latest_ratings(FM.read_ratings(spark, sf001)).select("userId", "movieId", "rating", "timestamp").cache()


def test_keys_are_numbered_without_gaps(spark):
    rows = number_keys(spark.range(1000).repartition(7).where("id % 3 != 0"), "n").collect()
    assert sorted(r.n for r in rows) == list(range(len(rows)))
    assert number_keys(spark.range(0), "n").count() == 0


def test_revenue_estimates(spark, data_root):
    movies = MV.reconcile_movies(spark, f"{data_root}/sf0.1").cache()
    films = RV.film_facts(movies).cache()
    quality = RV.held_out_error(films.where("known is not null")).first()
    assert quality.films >= 150 and quality.rmse < 0.97 * quality.rmse_of_mean
    found = {r.kaggle_id: r.predicted_revenue for r in RV.estimate_unknown(films).collect()}
    unknown = {r[0] for r in movies.where("kaggle_id is not null").groupBy("kaggle_id").agg(F.max("revenue").alias("r"))
               .where("coalesce(r, 0) <= 0").select("kaggle_id").collect()}
    assert found.keys() == unknown and all(0 < v < float("inf") for v in found.values())
    changed = movies.withColumns({c: F.lit(None).cast(movies.schema[c].dataType) for c in ("popularity", "vote_average", "vote_count")})
    assert {r.kaggle_id: r.predicted_revenue for r in RV.estimate_unknown(RV.film_facts(changed)).collect()} == pytest.approx(found)
    assert RV.estimate_unknown(films.where("known is null")).count() == 0
    assert RV.estimate_unknown(films.where("known is null").limit(3).union(films.where("known is not null").limit(1))).count() == 3
