"""SQL statements of the jobs whose result plain SQL can state, by job name.

The statements live beside each job; they run on DuckDB over the landed
tables registered as views under their names.
"""

from postsieve.plans import ingest_jobs as I
from postsieve.plans import stored_jobs as S
from postsieve.plans import text_jobs as T


def sql_statements() -> dict[str, str]:
    return {
        "select_tweets": I.SELECT_TWEETS_SQL,
        "recent_posts": I.RECENT_POSTS_SQL,
        "normalize_tweets": I.NORMALIZE_TWEETS_SQL,
        "normalize_submissions": I.NORMALIZE_SUBMISSIONS_SQL,
        "normalize_comments": I.NORMALIZE_COMMENTS_SQL,
        "select_reddit": I.SELECT_REDDIT_SQL,
        "next_page": I.NEXT_PAGE_SQL,
        "advance_cursor": I.ADVANCE_CURSOR_SQL,
        "reddit_backlog": I.REDDIT_BACKLOG_SQL,
        "merge_sources": I.MERGE_SOURCES_SQL,
        "merge_landed_tweets": I.MERGE_LANDED_TWEETS_SQL,
        "strip_urls": T.STRIP_URLS_SQL,
        "strip_hashtags": T.STRIP_HASHTAGS_SQL,
        "strip_mentions": T.STRIP_MENTIONS_SQL,
        "strip_retweet_marker": T.STRIP_RETWEET_MARKER_SQL,
        "strip_non_alphanumeric": T.STRIP_NON_ALPHANUMERIC_SQL,
        "tokenize": T.TOKENIZE_SQL,
        "content_key": T.CONTENT_KEY_SQL,
        "load_slang": T.LOAD_SLANG_SQL,
        "load_stopwords": T.LOAD_STOPWORDS_SQL,
        "load_model": T.LOAD_MODEL_SQL,
        "repeated_texts": T.REPEATED_TEXTS_SQL,
        "distinct_posts": S.DISTINCT_POSTS_SQL,
        "stage_backlog": S.STAGE_BACKLOG_SQL,
    }
