"""What makes a card transaction unusual for its account, from what was known before it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import micros
from eventide.operators.ranks import larger_before
from eventide.operators.scan import Agg, running, time_chunk
from eventide.plans.cards import HOURLY, transactions


def _usable() -> Column:
    """The amount, or null for refunds and amounts that are missing or not a number."""
    return F.when((F.col("amount") >= 0) & ~F.isnan("amount"), F.col("amount"))


def history_before(txns: DataFrame) -> DataFrame:
    """Per account and instant, what the account's transactions before that instant add up to.

    Totals over the last hour and day are differences of running totals. These are read at the instant
    and at marks set one hour and one day before it, all in one scan.
    """
    instants = txns.groupBy("account_id", "ts").agg(
        F.count(F.lit(1)).alias("n"), F.count("paid").alias("n_paid"), F.sum(F.col("paid").cast("decimal(18,2)")).alias("paid"))
    here = F.struct(F.lit(1).alias("seen"), F.col("ts").alias("t"), "n", "n_paid", "paid", F.col("ts").alias("last"))
    mark = lambda seen, ago: F.struct(
        F.lit(seen).alias("seen"), (F.col("ts") - F.expr(f"INTERVAL {ago}")).alias("t"), F.lit(0).cast("long").alias("n"),
        F.lit(0).cast("long").alias("n_paid"), F.lit(None).cast("decimal(28,2)").alias("paid"),
        F.lit(None).cast("timestamp").alias("last"))
    points = instants.select("account_id", "ts", F.explode(F.array(here, mark(0, "1 HOUR"), mark(-1, "24 HOURS"))).alias("p"))
    scanned = running(points.select("account_id", "ts", "p.*"), ["account_id"], [F.col("t"), F.col("seen")],
                      time_chunk("t", HOURLY),
                      [Agg("n", "sum", "n", False), Agg("n_paid", "sum", "n_paid", False), Agg("paid", "sum", "paid", False),
                       Agg("last", "last_nonnull", "last", False)])
    at = lambda seen, c: F.coalesce(F.max(F.when(F.col("seen") == seen, F.col(c))), F.lit(0))
    return scanned.groupBy("account_id", "ts").agg(
        (at(1, "n") - at(0, "n")).alias("txns_1h"), (at(1, "paid") - at(-1, "paid")).cast("double").alias("amount_24h"),
        ((micros("ts") - micros(F.max(F.when(F.col("seen") == 1, F.col("last"))))) / F.lit(1e6)).alias("seconds_since_last"),
        (at(1, "paid").cast("double") / F.nullif(at(1, "n_paid"), F.lit(0))).alias("avg_before"))


def card_risk_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per transaction: recent activity, time since the last one, and how its amount compares with earlier ones.

    Transactions of one instant do not see each other. Refunds and missing amounts count as activity only.
    """
    txns = transactions(spark, data_dir).select("txn_id", "account_id", "ts", _usable().alias("paid"))
    paid = txns.where(F.col("paid").isNotNull()).withColumn("cents", F.round(F.col("paid") * 100).cast("long"))
    larger = larger_before(paid, "txn_id", ["account_id"], "ts", "cents", HOURLY, "larger_before")
    return (txns.join(history_before(txns), ["account_id", "ts"]).join(larger, "txn_id", "left")
            .select("txn_id", "account_id", "txns_1h", "amount_24h", "seconds_since_last", "avg_before", "larger_before"))


CARD_RISK_FEATURES_SQL = """
WITH t AS (SELECT DISTINCT txn_id, account_id, ts,
                  CASE WHEN amount >= 0 AND NOT isnan(amount) THEN CAST(amount AS DECIMAL(18, 2)) END AS paid
           FROM card_transactions)
SELECT a.txn_id, a.account_id, count(b.txn_id) FILTER (b.ts >= a.ts - INTERVAL 1 HOUR) AS txns_1h,
       CAST(coalesce(sum(b.paid) FILTER (b.ts >= a.ts - INTERVAL 24 HOUR), 0) AS DOUBLE) AS amount_24h,
       (epoch_us(a.ts) - max(epoch_us(b.ts))) / 1e6 AS seconds_since_last,
       CAST(sum(b.paid) AS DOUBLE) / nullif(count(b.paid), 0) AS avg_before,
       CASE WHEN a.paid IS NOT NULL THEN count(*) FILTER (b.paid > a.paid) END AS larger_before
FROM t a LEFT JOIN t b ON a.account_id = b.account_id AND b.ts < a.ts
GROUP BY a.txn_id, a.account_id, a.ts, a.paid
"""
