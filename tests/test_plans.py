"""Physical plan shapes of the main jobs."""

import re

import pytest

from marquee.plans import infobox as IB
from marquee.plans import movies as MV
from marquee.plans import ratings as RT


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def scans(plan, table):
    return re.findall(r"FileScan parquet [^\n]*" + table, plan)


def formatted_scans(df, table):
    """The formatted-explain blocks of the scans of ``table``."""
    text = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    blocks = re.split(r"\n(?=\(\d+\) )", text)
    return [b for b in blocks if "Scan parquet" in b.split("\n")[0]
            and table in b]


@pytest.mark.parametrize("job", [MV.movies_with_rating_counts, MV.reconcile_movies, IB.clean_infobox_records,
                                 RT.rating_count_pivot, MV.stage_row_counts])
def test_no_python_or_cartesian_nodes(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_flagship_reads_each_table_once_and_prunes(spark, sf001):
    df = MV.movies_with_rating_counts(spark, sf001)
    ratings = formatted_scans(df, "film_ratings")
    assert len(ratings) == 1
    assert "ReadSchema: struct<userId:bigint,movieId:bigint,rating:double>" in ratings[0]
    assert "IsNotNull(movieId)" in ratings[0]
    assert len(formatted_scans(df, "film_infobox")) == 1
    metadata = formatted_scans(df, "film_metadata")
    assert len(metadata) == 1 and "EqualTo(adult,False)" in metadata[0]


def test_records_are_parsed_once(spark, sf001):
    for job in (IB.clean_infobox_records, IB.filter_film_records, IB.unparsed_money_values,
                IB.drop_sparse_infobox_columns):
        plan = plan_of(job(spark, sf001))
        body = "\n".join(line for line in plan.split("\n") if "FileScan" not in line)
        assert body.count("from_json(") == 1, job.__name__


def test_keep_first_trims_before_the_shuffle(spark, sf001):
    plan = plan_of(IB.dedupe_infobox_by_imdb_id(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_rating_counts_combine_map_side(spark, sf001):
    plan = plan_of(RT.rating_count_pivot(spark, sf001))
    assert "partial_count" in plan and plan.count("Exchange hashpartitioning") == 1
