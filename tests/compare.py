"""Row-set comparison of Spark results with DuckDB results."""

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["tweets", "submissions", "comments", "raw_messages", "labelled_posts", "fetch_cursors",
          "slang_lines", "stop_words", "model_terms", "stored_posts"]


def duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (pd.Timestamp,)) or type(v).__name__ == "datetime":
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, (float, np.floating)):
        return None if math.isnan(v) else round(float(v), 9)
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    return v


def rows(pdf: pd.DataFrame):
    return sorted((tuple(norm(x) for x in r) for r in pdf.itertuples(index=False)), key=repr)


def same_rows(spark_df, duck_pdf) -> tuple[bool, str]:
    a = rows(spark_df.toPandas())
    b = rows(duck_pdf)
    if list(spark_df.columns) != list(duck_pdf.columns):
        return False, f"columns {spark_df.columns} != {list(duck_pdf.columns)}"
    if a != b:
        sa, sb = set(a), set(b)
        return False, f"{len(a)} vs {len(b)} rows; only spark {list(sa - sb)[:2]}; only duckdb {list(sb - sa)[:2]}"
    return True, ""
