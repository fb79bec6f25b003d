"""Keep an expensive computed column from being recomputed by a later filter.

Spark pushes a filter below the projection that computes the filtered column
by inlining the column's expression; for a parse or a score that means
computing it twice. Passing the columns through a generator stops that: the
filter stays above, and the expression is evaluated once per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fence(df: DataFrame, *names: str) -> DataFrame:
    """``df`` with ``names`` re-emitted through a one-row generator (same rows, same columns)."""
    rest = [c for c in df.columns if c not in names]
    out = df.select(*rest, F.inline(F.array(F.struct(*[F.col(n) for n in names]))))
    return out.select(*df.columns)
