"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

import duckdb
import pandas as pd

TABLES = ["log_feed", "auth_events", "conn_events", "events", "detection_rules", "alert_triage"]


def duckdb_over(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _cell(v):
    if v is None or (isinstance(v, float) and pd.isna(v)):
        return "None"
    if hasattr(v, "__len__") and not isinstance(v, (str, bytes)):
        return "[" + "|".join(_cell(x) for x in v) + "]"
    if isinstance(v, pd.Timestamp):
        return str(v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v)
    return str(v)


def normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame({c: [_cell(v) for v in df[c]] for c in df.columns})
    return out.sort_values(list(out.columns)).reset_index(drop=True)


def assert_same(spark_df, con, sql):
    got = normalise(spark_df.toPandas())
    want = con.execute(sql).df()
    want = normalise(want[list(got.columns)])
    if not got.equals(want):
        both = got.merge(want, how="outer", indicator=True)
        raise AssertionError(f"{len(got)} vs {len(want)} rows; differing:\n"
                             f"{both[both._merge != 'both'].head(10).to_string()[:3000]}")
