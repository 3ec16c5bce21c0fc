"""Jobs over the landed text lines: tokens, word counts, the control filter, feed sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import tokens
from eventide.functions.time import plus, with_window
from eventide.operators.joins import broadcast_if_small
from eventide.operators.scan import sessionize, time_chunk
from eventide.sources.tables import read_table


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def tokenize_lines(df: DataFrame) -> DataFrame:
    """``(line_id, pos, word, one)`` per token, ``pos`` 1-based counting empty tokens."""
    return (df.select("line_id", "ingest_time", F.posexplode(tokens("line")).alias("p", "word"))
            .select("line_id", (F.col("p") + 1).cast("int").alias("pos"), "word",
                    F.lit(1).alias("one"), "ingest_time"))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line split on single spaces into ``(word, 1)`` tokens."""
    return tokenize_lines(lines(spark, data_dir)).drop("ingest_time")


def count_words(tok: DataFrame) -> DataFrame:
    """Occurrences per distinct word; partial counts are combined before the shuffle."""
    return tok.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final state of the running count per word over all lines."""
    return count_words(tokenize_lines(lines(spark, data_dir)))


def window_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts per five-second window of the time each line was read."""
    t = with_window(tokenize_lines(lines(spark, data_dir)), "ingest_time", "5 seconds")
    return t.groupBy("window_start", "window_end", "word").agg(F.count(F.lit(1)).alias("count"))


def blocked_since(controls: DataFrame) -> DataFrame:
    """Earliest control time per blocked word; blocks never lift, so only the first counts."""
    return controls.groupBy("word").agg(F.min("ts").alias("blocked_at"))


def drop_blocked(tok: DataFrame, controls: DataFrame) -> DataFrame:
    """Tokens whose exact word was not blocked at or before the token's arrival.

    The control side is one row per blocked word; it is replicated when small, which also
    keeps a very frequent word from landing in one task.
    """
    b = broadcast_if_small(blocked_since(controls))
    j = tok.join(b, on="word", how="left")
    return j.where(F.col("blocked_at").isNull() | (F.col("ingest_time") < F.col("blocked_at")))


def control_stream_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word tokens kept after dropping words already on the control stream."""
    kept = drop_blocked(tokenize_lines(lines(spark, data_dir)), read_table(spark, data_dir, "word_controls"))
    return kept.select("line_id", "pos", "word")


def window_all(spark: SparkSession, data_dir: str, gap_minutes: int = 10) -> DataFrame:
    """Unkeyed sessions over the whole text feed: bursts separated by more than ten minutes.

    With no key, the chunked session scan still spreads rows by minute of arrival and only
    one summary row per minute meets in a single task.
    """
    s = sessionize(lines(spark, data_dir).select("ingest_time", "line"), [], "ingest_time",
                   gap_minutes * 60, time_chunk("ingest_time", 60))
    return s.groupBy("session_start").agg(
        plus(F.max("ingest_time"), f"{gap_minutes} MINUTES").alias("session_end"),
        F.count(F.lit(1)).alias("lines"), F.sum(F.length("line")).cast("long").alias("chars"))


_TOKENS = """(
  SELECT line_id, ingest_time, CAST(p AS INTEGER) AS pos, toks[p] AS word FROM (
    SELECT *, CASE WHEN length(line) > 0 AND length(rtrim(line, ' ')) = 0 THEN []
                   ELSE string_split(rtrim(line, ' '), ' ') END AS toks FROM text_lines),
  LATERAL (SELECT unnest(range(1, len(toks) + 1)) AS p))"""

TOKENIZE_SQL = f"SELECT line_id, pos, word, 1 AS one FROM {_TOKENS}"

RUNNING_WORD_COUNT_SQL = f"SELECT word, count(*) AS count FROM {_TOKENS} GROUP BY word"

WINDOW_WORD_COUNT_SQL = f"""
SELECT window_start, window_start + INTERVAL 5 SECOND AS window_end, word, count(*) AS count
FROM (SELECT *, to_timestamp((epoch_us(ingest_time) // 5000000) * 5) AS window_start FROM {_TOKENS})
GROUP BY window_start, word
"""

CONTROL_STREAM_FILTER_SQL = f"""
SELECT line_id, pos, word FROM {_TOKENS} t
WHERE NOT EXISTS (SELECT 1 FROM word_controls c WHERE c.word = t.word AND c.ts <= t.ingest_time)
"""

WINDOW_ALL_SQL = """
WITH o AS (SELECT *, CASE WHEN lag(ingest_time) OVER w IS NULL
                            OR epoch_us(ingest_time) - epoch_us(lag(ingest_time) OVER w) > 600000000
                          THEN 1 ELSE 0 END AS opens
           FROM text_lines WINDOW w AS (ORDER BY ingest_time)),
s AS (SELECT *, sum(opens) OVER (ORDER BY ingest_time, opens DESC
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM o)
SELECT min(ingest_time) AS session_start, max(ingest_time) + INTERVAL 10 MINUTE AS session_end,
       count(*) AS lines, sum(length(line)) AS chars
FROM s GROUP BY sid
"""
