"""Bursts of one text against a search over every span in plain Python."""

import datetime as dt
import random
from collections import defaultdict

from postsieve.operators.bursts import find_bursts
from postsieve.plans import text_jobs

START = dt.datetime(2024, 3, 1, 8, 0, tzinfo=dt.timezone.utc)
SPAN = 600


def seconds(time):
    return time.replace(tzinfo=time.tzinfo or dt.timezone.utc).timestamp()


def expected(tweets):
    by_text, best = defaultdict(set), {}
    for id_, text, name, date in tweets:
        if text and name:
            by_text[text].add((seconds(date), id_, name))
    for text, posts in by_text.items():
        for end, _, _ in posts:
            inside = [p for p in posts if end - SPAN < p[0] <= end]
            found = (len({p[2] for p in inside}), len({p[1] for p in inside}), -end)
            if found[0] >= 3:
                best[text, end // SPAN] = max(found, best.get((text, end // SPAN), found))
    return sorted((text, -end - SPAN, n_tweets, n_authors) for (text, _), (n_authors, n_tweets, end) in best.items())


def found(bursts):
    return sorted((r.text, seconds(r.window_start), r.n_tweets, r.n_authors) for r in bursts.collect())


def test_bursts_on_built_rows(spark):
    # Made-up tweets at random times, some of them landed twice, and texts that must not count.
    pick = random.Random(5)
    tweets = [(i, pick.choice(["macet", "Macet", "hujan"]), f"u{pick.randrange(9)}",
               START + dt.timedelta(seconds=pick.choice([30, 60, 97]) * pick.randrange(400))) for i in range(400)]
    tweets += tweets[:50] + [(900 + i, text, f"v{i}", START) for i in range(4) for text in (None, "")]
    tweets += [(950 + i, "edge", f"w{i}", START + dt.timedelta(minutes=m)) for i, m in enumerate((8, 9, 11))]
    tweets += [(960 + i, "apart", f"w{i}", START + dt.timedelta(minutes=m)) for i, m in enumerate((0, 5, 10))]
    want = expected(tweets)
    got = found(find_bursts(spark.createDataFrame(tweets, "id long, renderedContent string, username string, date timestamp")))
    assert got == want and {"edge", "macet"} <= {row[0] for row in got} and "apart" not in {row[0] for row in got}


def test_bursts_on_landed_tweets(spark, sf001):
    tweets = spark.read.parquet(f"{sf001}/tweets.parquet").select("id", "renderedContent", "username", "date").collect()
    assert found(text_jobs.coordinated_bursts(spark, sf001)) == expected(tweets)
