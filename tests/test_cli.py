"""The command line runs jobs and the load."""

import tempfile

from marquee.__main__ import jobs, main


def test_every_job_listed_has_a_summary():
    found = jobs()
    assert "movies_with_rating_counts" in found and "clean_infobox_records" in found
    assert all((fn.__doc__ or "").strip() for fn in found.values())


def test_run_writes_the_result(spark, sf001):
    out = tempfile.mkdtemp(prefix="marquee-cli-") + "/out"
    main(["run", "rating_counts_by_value", sf001, "--output", out])
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{sf001}/film_ratings.parquet").where(
        "movieId is not null and rating is not null").select("movieId", "rating").distinct().count()
