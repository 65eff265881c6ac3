"""Every query with reference SQL returns what DuckDB says it should."""

import pytest

from parley import reference_sql
from parley.plans import jobs
from tests.compare import diff, duckdb_with_tables


@pytest.fixture(scope="module")
def duck(sf001):
    return duckdb_with_tables(sf001)


@pytest.mark.parametrize("name", sorted(reference_sql.ALL))
def test_matches_reference_sql(spark, duck, sf001, name):
    got = getattr(jobs, name)(spark, sf001).collect()
    want = duck.sql(reference_sql.ALL[name]).fetchall()
    assert diff(got, want) == ""


def test_participants_are_ordered(spark, sf001):
    rows = [(r.chat_id, r.author) for r in jobs.participants(spark, sf001).collect()]
    assert rows == sorted(rows, key=lambda r: (r[0].encode(), r[1].encode()))


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return f"{data_root}/odd"


@pytest.mark.parametrize("name", sorted(reference_sql.ALL))
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    """The small tables with nulls, repeated rows and repeated keys."""
    duck = duckdb_with_tables(odd_dir)
    got = getattr(jobs, name)(spark, odd_dir).collect()
    assert diff(got, duck.sql(reference_sql.ALL[name]).fetchall()) == ""


def test_row_preserving_jobs_keep_every_row_on_odd_rows(spark, odd_dir):
    n = spark.read.parquet(f"{odd_dir}/chat_messages.parquet").count()
    for job in (jobs.score_messages, jobs.sentiment_detail, jobs.message_features,
                jobs.lexicon_sentiment, jobs.polarity_sentiment, jobs.score_from_model_outputs,
                jobs.incremental_scoring, jobs.prepare_sentiment_text, jobs.flag_media):
        assert job(spark, odd_dir).count() == n, job.__name__
