"""Login scores on a few made-up logins, and against analysts' verdicts."""

import os
from datetime import datetime

from vigil.plans.anomaly import account_login_scores, login_scores


def test_a_login_without_a_time_is_scored(spark):
    rows = [(1, "u", datetime(2026, 1, 1, 8), "a", "password", "success"), (2, "u", datetime(2026, 1, 2, 8), "a", "password", "success"),
            (3, "u", None, None, "password", "success")]
    auth = spark.createDataFrame(rows, "auth_id long, user_name string, event_time timestamp, src_ip string, method string, outcome string")
    got = {r["auth_id"]: r for r in login_scores(auth).collect()}
    assert {k: r["hour_utc"] for k, r in got.items()} == {1: 8, 2: 8, 3: None}
    assert got[3]["anomaly_score"] > got[1]["anomaly_score"] == got[2]["anomaly_score"]


def test_compromised_logins_score_high(spark, sf01):
    scores = account_login_scores(spark, sf01).toPandas().set_index("login_id").anomaly_score
    assert scores.index.is_unique
    reviews = spark.read.parquet(os.path.join(sf01, "login_reviews.parquet")).dropna(subset=["verdict"]).toPandas()
    verdicts = reviews.sort_values("reviewed_at").groupby("login_id").verdict.last()
    both = verdicts.to_frame().join(scores, how="inner")
    ranks, bad = both.anomaly_score.rank(), both.verdict == "compromised"
    auc = (ranks[bad].sum() - bad.sum() * (bad.sum() + 1) / 2) / (bad.sum() * (~bad).sum())
    assert auc > 0.75, auc
