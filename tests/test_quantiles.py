"""Distributed exact percentiles equal Spark's percentile, with a hot group, nulls and ties."""

import random

import pytest
from pyspark.sql import functions as F

from postsieve.operators.quantiles import exact_percentiles


def test_matches_percentile(spark):
    rng = random.Random(7)
    rows = [("hot", float(rng.randint(0, 50))) for _ in range(3000)]
    rows += [(None, rng.random()) for _ in range(200)] + [("one", 4.0), ("empty", None), ("hot", None)]
    rows += [("two", 1.0), ("two", 3.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    ps = [0.0, 0.5, 0.95, 0.99, 1.0]
    got = {r.g: [r[f"x_p{int(round(p * 100))}"] for p in ps] for r in exact_percentiles(df, ["g"], "v", ps, "x").collect()}
    want = {r.g: (list(r.q) if r.q else [None] * len(ps))
            for r in df.groupBy("g").agg(F.percentile("v", ps).alias("q")).collect()}
    assert set(got) == set(want)
    for g in want:
        for a, b in zip(got[g], want[g]):
            assert (a is None and b is None) or a == pytest.approx(b, abs=1e-9)
