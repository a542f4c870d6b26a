"""Test corpus jobs against reference SQL with and without broadcast joins, and on empty tables."""

import pytest

from duesbook.cli import main
from duesbook.llm import jobs
from duesbook.llm.__main__ import CORPUS_JOBS
from tests.llm.corpus import create_df
from tests.tables import assert_matches_sql, get_reference_sql

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, source string",
    "labels": "doc_id long, quality int",
    "embeddings": "vec_id long, embedding array<float>",
    "pages": "page_id long, url string, html string",
}


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for table, schema in TABLE_SCHEMAS.items():
        create_df(spark, [], schema).write.parquet(f"{corpus_dir}/{table}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize("session", ["spark", "spark_without_broadcasts"])
@pytest.mark.parametrize(
    "job", [jobs.top_inner_products, jobs.url_verdicts, jobs.near_duplicates]
)
def test_job_matches_reference_sql(request, medium_dir, job, session):
    assert_matches_sql(
        job(request.getfixturevalue(session), medium_dir),
        medium_dir,
        get_reference_sql(job),
    )


@pytest.mark.parametrize("name", CORPUS_JOBS)
def test_job_returns_no_rows_for_empty_tables(spark, empty_corpus, name):
    assert CORPUS_JOBS[name](spark, empty_corpus).collect() == []


def test_job_runs_from_cli(spark, small_dir, tmp_path):
    main(
        ["token_counts", small_dir, "--output", f"{tmp_path}/out"],
        {"Corpus": CORPUS_JOBS},
    )
    assert spark.read.parquet(f"{tmp_path}/out").filter("n_tokens > 0").count() == 200
