"""Jobs over the card transaction feed: windows, sessions, rolling folds and fraud alerts.

Account activity is heavily skewed, so every per-account ordered computation goes through
:mod:`eventide.operators.scan`, which splits an account's history into hourly chunks.
Amounts have two decimals and are summed as decimals, so totals do not depend on the
order in which partial sums meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import micros, plus, with_window
from eventide.functions.values import money_sum
from eventide.operators.groups import Accumulator, accumulate, running_fold
from eventide.operators.scan import Agg, running, sessionize, time_chunk
from eventide.sources.tables import drop_copies, read_table


def _order():
    return [F.col("ts"), F.col("txn_id")]


HOURLY = 3600


def transactions(spark: SparkSession, data_dir: str, with_amount: bool = False) -> DataFrame:
    """Distinct transactions; optionally only those with an amount."""
    df = drop_copies(read_table(spark, data_dir, "card_transactions"), "card_transactions")
    return df.where(F.col("amount").isNotNull()) if with_amount else df


def window_sum_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and hour: sum, min and max amount, and the window's first transaction."""
    t = with_window(transactions(spark, data_dir, True), "ts", "1 hour")
    first = F.min(F.struct("ts", "txn_id")).getField("txn_id")
    return (t.groupBy("account_id", "window_start", "window_end")
            .agg(first.alias("first_txn_id"), money_sum().alias("amount_sum"),
                 F.min("amount").alias("amount_min"), F.max("amount").alias("amount_max")))


def window_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and UTC day, the mean amount from a (count, sum) accumulator."""
    t = with_window(transactions(spark, data_dir, True), "ts", "1 day")
    acc = t.groupBy("account_id", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("n"), money_sum().alias("total"))
    return acc.select("account_id", "window_start", "window_end", "n",
                      (F.col("total") / F.col("n").cast("double")).alias("avg_amount"))


#: Counts amounts and sums them in cents; the result is their number and mean.
MEAN = Accumulator(create=lambda: (0, 0), add=lambda state, row: (state[0] + 1, state[1] + round(100 * row[0])),
                   merge=lambda a, b: (a[0] + b[0], a[1] + b[1]), result=lambda state: (state[0], state[1] / 100 / state[0]))


def window_user_aggregate(spark: SparkSession, data_dir: str, by: Accumulator = MEAN,
                          result: str = "n long, avg_amount double") -> DataFrame:
    """Per account and UTC day, the amounts put through an accumulator that the caller supplies."""
    t = with_window(transactions(spark, data_dir, True), "ts", "1 day")
    return accumulate(t, ["account_id", "window_start", "window_end"], ["amount"], by, result)


def added(total: tuple, new: tuple) -> tuple:
    """Two running records of one account as one: counts and amounts added, the rest from the later."""
    return total[0] + new[0], total[1] + new[1], *new[2:]


def rolling_user_reduce(spark: SparkSession, data_dir: str, fold=added) -> DataFrame:
    """Per transaction, the account's records so far folded by a function that the caller supplies.

    A record is ``n, amount_total, ts, txn_id``.
    """
    t = transactions(spark, data_dir, True).select("account_id", F.lit(1).cast("long").alias("n"),
                                                   F.col("amount").cast("decimal(18,2)").alias("amount_total"), "ts", "txn_id")
    r = running_fold(t, ["account_id"], ["ts", "txn_id"], time_chunk("ts", HOURLY), ["n", "amount_total", "ts", "txn_id"], fold)
    return r.select("txn_id", "account_id", "n", F.col("amount_total").cast("double").alias("amount_total"), "ts")


def rolling_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running fold per account: amounts added, time and id taken from the latest row."""
    t = transactions(spark, data_dir, True).withColumn("dec", F.col("amount").cast("decimal(18,2)"))
    r = running(t, ["account_id"], _order(), time_chunk("ts", HOURLY),
                [Agg("n", "count"), Agg("total", "sum", "dec")])
    return r.select("txn_id", "account_id", "n", F.col("total").cast("double").alias("amount_total"), "ts")


def fraud_alerts(txns: DataFrame, small: float = 1.00, large: float = 500.00,
                 within_seconds: int = 60) -> DataFrame:
    """Transactions above ``large`` directly after one below ``small`` on the same account.

    Both thresholds and the time bound are strict; any transaction in between breaks the
    pattern. Input: distinct transactions with an amount.
    """
    prev = F.struct("amount", "ts", "txn_id")
    r = running(txns, ["account_id"], _order(), time_chunk("ts", HOURLY), [Agg("prev", "prev", prev)])
    hit = ((F.col("prev.amount") < small) & (F.col("amount") > large)
           & ((micros("ts") - micros("prev.ts")) < F.lit(within_seconds * 1_000_000)))
    return r.where(hit).select("account_id", "txn_id", "ts", "amount",
                               F.col("prev.txn_id").alias("small_txn_id"))


def fraud_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on a transaction above 500.00 directly after one below 1.00 within a minute."""
    return fraud_alerts(transactions(spark, data_dir, True))


def inactivity_count(spark: SparkSession, data_dir: str, timeout_seconds: int = 60) -> DataFrame:
    """Running count per account, emitted when the account then stays quiet past the timeout."""
    t = transactions(spark, data_dir)
    fwd = running(t, ["account_id"], _order(), time_chunk("ts", HOURLY), [Agg("count", "count")])
    both = running(fwd, ["account_id"], _order(), time_chunk("ts", HOURLY),
                   [Agg("next_ts", "prev", F.col("ts"))], reverse=True)
    quiet = (F.col("next_ts").isNull()
             | ((micros("next_ts") - micros("ts")) > F.lit(timeout_seconds * 1_000_000)))
    return both.where(quiet).select("account_id", "count", F.col("ts").alias("last_modified"),
                                    plus("ts", f"{timeout_seconds} SECONDS").alias("emit_time"))


def time_evictor(spark: SparkSession, data_dir: str, span_minutes: int = 10) -> DataFrame:
    """Per account and hour, total only transactions later than ``max(ts) - span``."""
    t = with_window(transactions(spark, data_dir), "ts", "1 hour")
    keys = ["account_id", "window_start", "window_end"]
    latest = t.groupBy(*keys).agg(F.max("ts").alias("m"))
    kept = t.join(latest, on=keys).where(F.col("ts") > F.col("m") - F.expr(f"INTERVAL {span_minutes} MINUTES"))
    return kept.groupBy(*keys).agg(F.count(F.lit(1)).cast("int").alias("kept"),
                                   money_sum(zero_when_empty=True).alias("amount_sum"))


def offset_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals for a UTC+8 business day: one-day windows shifted by minus eight hours."""
    t = with_window(transactions(spark, data_dir), "ts", "1 day", offset="16 hours")
    return t.groupBy("window_start", "window_end").agg(F.count(F.lit(1)).alias("n"),
                                                       money_sum().alias("amount_sum"))


def session_window(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Per account, bursts of activity separated by more than ``gap_minutes``."""
    s = sessionize(transactions(spark, data_dir), ["account_id"], "ts", gap_minutes * 60,
                   time_chunk("ts", HOURLY))
    return (s.groupBy("account_id", "session_start")
            .agg(plus(F.max("ts"), f"{gap_minutes} MINUTES").alias("session_end"),
                 F.count(F.lit(1)).alias("n"), money_sum(zero_when_empty=True).alias("amount_sum")))


def dynamic_session_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, sessions whose gap is 30 minutes after amounts of 100 or more, else 10.

    A session ends at the largest ``ts + gap`` of its rows so far; a later row opens a new
    one. Two ordered scans: the running maximum of ``ts + gap`` over earlier rows, then the
    latest session opening at or before each row.
    """
    t = transactions(spark, data_dir).withColumn(
        "reach", F.when(F.col("amount") >= 100, plus("ts", "30 MINUTES")).otherwise(plus("ts", "10 MINUTES")))
    chunk = time_chunk("ts", HOURLY)
    r = running(t, ["account_id"], _order(), chunk, [Agg("open_until", "max", "reach", inclusive=False)])
    r = r.withColumn("opens", F.col("open_until").isNull() | (F.col("ts") > F.col("open_until")))
    r = running(r, ["account_id"], _order(), chunk,
                [Agg("session_start", "last_nonnull", F.when(F.col("opens"), F.col("ts")))])
    return (r.groupBy("account_id", "session_start")
            .agg(F.max("reach").alias("session_end"), F.count(F.lit(1)).alias("n")))


def shuffle_rows(spark: SparkSession, data_dir: str, partitions: int = 8, seed: int = 42) -> DataFrame:
    """Spread rows at random over ``partitions`` by a seeded hash of the whole row.

    The placement is a function of the row, so a retried task sends its rows where the
    first attempt did.
    """
    t = read_table(spark, data_dir, "card_transactions")
    salt = F.xxhash64(F.lit(seed), *[F.col(c) for c in t.columns])
    return (t.repartition(partitions, salt)
            .withColumn("partition_id", F.spark_partition_id()))


def rebalance_rows(spark: SparkSession, data_dir: str, partitions: int = 8) -> DataFrame:
    """Deal rows round-robin over ``partitions`` to even out skew."""
    t = read_table(spark, data_dir, "card_transactions")
    return t.repartition(partitions).withColumn("partition_id", F.spark_partition_id())


def partition_custom(spark: SparkSession, data_dir: str, partitions: int = 10) -> DataFrame:
    """Place each row in exactly the partition ``account_id mod 2`` picks, among ten."""
    t = read_table(spark, data_dir, "card_transactions")
    return (t.repartitionById(partitions, F.pmod(F.col("account_id"), F.lit(2)).cast("int"))
            .withColumn("partition_id", F.spark_partition_id()))


_TXNS = "(SELECT DISTINCT * FROM card_transactions)"
_TXNS_AMOUNT = "(SELECT DISTINCT * FROM card_transactions WHERE amount IS NOT NULL)"
_HOUR = "to_timestamp((epoch_us(ts) // 3600000000) * 3600)"
_DEC_SUM = "CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE)"

WINDOW_SUM_MIN_MAX_SQL = f"""
SELECT account_id, window_start, window_start + INTERVAL 1 HOUR AS window_end,
       arg_min(txn_id, (epoch_us(ts), txn_id)) AS first_txn_id, {_DEC_SUM} AS amount_sum,
       min(amount) AS amount_min, max(amount) AS amount_max
FROM (SELECT *, {_HOUR} AS window_start FROM {_TXNS_AMOUNT})
GROUP BY account_id, window_start
"""

WINDOW_AGGREGATE_SQL = WINDOW_USER_AGGREGATE_SQL = f"""
SELECT account_id, window_start, window_start + INTERVAL 1 DAY AS window_end, count(*) AS n,
       {_DEC_SUM} / CAST(count(*) AS DOUBLE) AS avg_amount
FROM (SELECT *, to_timestamp((epoch_us(ts) // 86400000000) * 86400) AS window_start FROM {_TXNS_AMOUNT})
GROUP BY account_id, window_start
"""

ROLLING_REDUCE_SQL = ROLLING_USER_REDUCE_SQL = f"""
SELECT txn_id, account_id, row_number() OVER w AS n,
       CAST(sum(CAST(amount AS DECIMAL(18,2))) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
         AS amount_total, ts
FROM {_TXNS_AMOUNT}
WINDOW w AS (PARTITION BY account_id ORDER BY ts, txn_id)
"""

FRAUD_DETECTION_SQL = f"""
SELECT account_id, txn_id, ts, amount, p_id AS small_txn_id FROM (
  SELECT *, lag(amount) OVER w AS p_amount, lag(ts) OVER w AS p_ts, lag(txn_id) OVER w AS p_id
  FROM {_TXNS_AMOUNT} WINDOW w AS (PARTITION BY account_id ORDER BY ts, txn_id))
WHERE p_amount < 1.00 AND amount > 500.00 AND epoch_us(ts) - epoch_us(p_ts) < 60000000
"""

INACTIVITY_COUNT_SQL = f"""
SELECT account_id, n AS count, ts AS last_modified, ts + INTERVAL 60 SECOND AS emit_time FROM (
  SELECT *, row_number() OVER w AS n, lead(ts) OVER w AS next_ts
  FROM {_TXNS} WINDOW w AS (PARTITION BY account_id ORDER BY ts, txn_id))
WHERE next_ts IS NULL OR epoch_us(next_ts) - epoch_us(ts) > 60000000
"""

TIME_EVICTOR_SQL = f"""
SELECT account_id, window_start, window_start + INTERVAL 1 HOUR AS window_end,
       CAST(count(*) AS INTEGER) AS kept, coalesce({_DEC_SUM}, 0) AS amount_sum
FROM (SELECT *, max(ts) OVER (PARTITION BY account_id, window_start) AS m
      FROM (SELECT *, {_HOUR} AS window_start FROM {_TXNS}))
WHERE ts > m - INTERVAL 10 MINUTE
GROUP BY account_id, window_start
"""

OFFSET_WINDOW_SQL = f"""
SELECT window_start, window_start + INTERVAL 1 DAY AS window_end, count(*) AS n, {_DEC_SUM} AS amount_sum
FROM (SELECT *, to_timestamp(((epoch_us(ts) - 57600000000) // 86400000000) * 86400 + 57600) AS window_start
      FROM {_TXNS})
GROUP BY window_start
"""

SESSION_WINDOW_SQL = f"""
WITH f AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 1800000000
                 THEN 1 ELSE 0 END AS opens
  FROM {_TXNS} WINDOW w AS (PARTITION BY account_id ORDER BY ts)),
s AS (SELECT *, sum(opens) OVER (PARTITION BY account_id ORDER BY ts, opens DESC
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM f)
SELECT account_id, min(ts) AS session_start, max(ts) + INTERVAL 30 MINUTE AS session_end, count(*) AS n,
       coalesce({_DEC_SUM}, 0) AS amount_sum
FROM s GROUP BY account_id, sid
"""

DYNAMIC_SESSION_WINDOW_SQL = f"""
WITH g AS (
  SELECT *, CASE WHEN amount >= 100 THEN ts + INTERVAL 30 MINUTE ELSE ts + INTERVAL 10 MINUTE END AS reach
  FROM {_TXNS}),
f AS (
  SELECT *, max(reach) OVER (PARTITION BY account_id ORDER BY ts, txn_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS open_until FROM g),
s AS (
  SELECT *, sum(CASE WHEN open_until IS NULL OR ts > open_until THEN 1 ELSE 0 END)
              OVER (PARTITION BY account_id ORDER BY ts, txn_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS sid FROM f)
SELECT account_id, min(ts) AS session_start, max(reach) AS session_end, count(*) AS n
FROM s GROUP BY account_id, sid
"""

PARTITION_CUSTOM_SQL = """
SELECT txn_id, account_id, amount, ts, ingest_time, CAST(((account_id % 2) + 2) % 2 AS INTEGER) AS partition_id
FROM card_transactions
"""
