"""Jobs whose result plain SQL can state are compared with DuckDB over the same tables."""

import pytest

from postsieve.plans import ingest_jobs, stored_jobs, text_jobs
from postsieve.plans.statements import sql_statements
from tests.compare import duck, same_rows

JOBS = {
    "select_tweets": ingest_jobs.select_tweets,
    "recent_posts": ingest_jobs.recent_posts,
    "normalize_tweets": ingest_jobs.normalize_tweets,
    "normalize_submissions": ingest_jobs.normalize_submissions,
    "normalize_comments": ingest_jobs.normalize_comments,
    "select_reddit": ingest_jobs.select_reddit,
    "next_page": ingest_jobs.next_page,
    "advance_cursor": ingest_jobs.advance_cursor,
    "reddit_backlog": ingest_jobs.reddit_backlog,
    "merge_sources": ingest_jobs.merge_sources,
    "merge_landed_tweets": ingest_jobs.merge_landed_tweets,
    "strip_urls": text_jobs.strip_urls,
    "strip_hashtags": text_jobs.strip_hashtags,
    "strip_mentions": text_jobs.strip_mentions,
    "strip_retweet_marker": text_jobs.strip_retweet_marker,
    "strip_non_alphanumeric": text_jobs.strip_non_alphanumeric,
    "tokenize": text_jobs.tokenize,
    "content_key": text_jobs.content_key,
    "load_slang": text_jobs.load_slang,
    "load_stopwords": text_jobs.load_stopwords,
    "load_model": text_jobs.load_model,
    "repeated_texts": text_jobs.repeated_texts,
    "distinct_posts": stored_jobs.distinct_posts,
    "stage_backlog": stored_jobs.stage_backlog,
}


def test_every_statement_has_a_job():
    assert set(sql_statements()) == set(JOBS)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, data_root, scale, name):
    folder = f"{data_root}/{scale}"
    expected = duck(folder).execute(sql_statements()[name]).df()
    ok, why = same_rows(JOBS[name](spark, folder), expected)
    assert ok, why
