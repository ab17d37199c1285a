"""Per-account login anomaly scores.

Each account's own history is its model: how often it logs in from each
source address, at each hour of the day and with each method. A login is
scored by how rare its source, hour and method are for that account, with
the login itself left out of the counts (so a first-ever source scores as
never seen) and add-one smoothing over the values the account has used.

The model is a handful of grouped counts joined back to the logins; a busy
service account that makes a third of all logins adds rows to the counts
tables in proportion to its distinct values, not to its logins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.sources.tables import read_account_logins, read_auth_events


# Stands for the hour of a login without a time, which counts as a value of its own.
NO_HOUR = -1


def _surprise(count_same: Column, total: Column, distinct: Column) -> Column:
    """-log of the smoothed share of this value among the account's other logins.

    Leaving the login out gives ``count_same - 1`` of ``total - 1``; add-one
    smoothing over the ``distinct`` values used plus one unseen value gives
    ``count_same / (total + distinct)``.
    """
    return -F.log(count_same / (total + distinct))


def login_scores(auth: DataFrame, id_col: str = "auth_id") -> DataFrame:
    """Rarity of source, hour and method for every login with an account; ``anomaly_score`` is their mean."""
    logins = auth.where(F.col("user_name").isNotNull()).select(
        id_col, "user_name", "event_time", "src_ip", "method", "outcome",
        F.coalesce(F.hour(F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("event_time").cast("timestamp_ntz"))),
                   F.lit(NO_HOUR)).alias("hour"),
        F.coalesce(F.col("src_ip"), F.lit("")).alias("src"),
        F.coalesce(F.col("method"), F.lit("")).alias("meth"),
    )
    totals = logins.groupBy("user_name").agg(F.count(F.lit(1)).alias("logins"))
    scored = logins.join(totals, "user_name")
    for aspect in ("src", "hour", "meth"):
        per_value = logins.groupBy("user_name", aspect).agg(F.count(F.lit(1)).alias(f"{aspect}_n"))
        distinct = per_value.groupBy("user_name").agg(F.count(F.lit(1)).alias(f"{aspect}_values"))
        scored = (scored.join(per_value, ["user_name", aspect]).join(distinct, "user_name")
                  .withColumn(f"{aspect}_score",
                              _surprise(F.col(f"{aspect}_n"), F.col("logins"), F.col(f"{aspect}_values"))))
    return scored.select(
        id_col, "user_name", "event_time", "src_ip", F.nullif("hour", F.lit(NO_HOUR)).alias("hour_utc"),
        "method", "outcome", "logins",
        F.col("src_score"), F.col("hour_score"), F.col("meth_score").alias("method_score"),
        ((F.col("src_score") + F.col("hour_score") + F.col("meth_score")) / 3).alias("anomaly_score"),
    )


def login_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every authentication attempt with its per-account rarity scores (higher is more unusual)."""
    return login_scores(read_auth_events(spark, tables_dir))


def account_login_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every login of the account history once, with its rarity scores: where to look for stolen passwords."""
    return login_scores(read_account_logins(spark, tables_dir).dropDuplicates(["login_id"]), "login_id")
