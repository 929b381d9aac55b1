"""Word and text jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import export, joins, words
from ..sources import read_control, read_lines, read_persons, read_words


def split_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every text line with their positions."""
    return words.split_words(read_lines(spark, data_dir))


def word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each token over all lines."""
    return words.word_totals(read_lines(spark, data_dir))


def window_word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts per five-second window of arrival time."""
    return words.window_word_count(read_lines(spark, data_dir))


def word_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words making up at least one percent of the word feed."""
    return words.word_heavy_hitters(read_words(spark, data_dir))


def control_stream_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words passing until a control entry for them arrives."""
    return joins.control_stream_filter(read_words(spark, data_dir), read_control(spark, data_dir))


def word_blocklist_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words on no blocklist entry, the blocklist known up front."""
    return joins.blocklist_filter(read_words(spark, data_dir), read_control(spark, data_dir))


def blocked_word_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly word counts after the control-stream filter."""
    return joins.blocked_word_hourly_counts(read_words(spark, data_dir),
                                            read_control(spark, data_dir))


def adult_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """People aged 18 or older with their printed line."""
    return export.adults(read_persons(spark, data_dir))


# Reference SQL (DuckDB, over views named after the feeds), used as test oracles.
_TOKENS = """
SELECT arrived_at, toks FROM (
  SELECT arrived_at, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                          ELSE string_split(rtrim(line, ' '), ' ') END AS toks
  FROM text_lines)
"""

SPLIT_WORDS_SQL = f"""
SELECT arrived_at, CAST(pos AS INTEGER) AS position, toks[pos] AS token
FROM (SELECT arrived_at, toks, unnest(range(1, len(toks) + 1)) AS pos FROM ({_TOKENS}))
"""

WORD_TOTALS_SQL = f"SELECT token AS word, count(*) AS count FROM ({SPLIT_WORDS_SQL}) GROUP BY token"

WINDOW_WORD_COUNT_SQL = f"""
SELECT make_timestamp(w) AS window_start, make_timestamp(w + 5000000) AS window_end, token AS word,
       count(*) AS count
FROM (SELECT epoch_us(arrived_at) - (epoch_us(arrived_at) % 5000000 + 5000000) % 5000000 AS w, token
      FROM ({SPLIT_WORDS_SQL}))
GROUP BY w, token
"""

WORD_HEAVY_HITTERS_SQL = """
SELECT word, count(*) AS approx_count FROM word_events WHERE word IS NOT NULL GROUP BY word
HAVING count(*) >= 0.01 * (SELECT count(*) FROM word_events WHERE word IS NOT NULL)
"""

CONTROL_STREAM_FILTER_SQL = """
SELECT w.seq, w.ts, w.word FROM word_events w
WHERE NOT EXISTS (SELECT 1 FROM control_words c WHERE c.word = w.word AND c.seq < w.seq)
"""

WORD_BLOCKLIST_SQL = """
SELECT w.seq, w.ts, w.word FROM word_events w
WHERE NOT EXISTS (SELECT 1 FROM control_words c WHERE c.word = w.word)
"""

BLOCKED_WORD_HOURLY_COUNTS_SQL = f"""
SELECT make_timestamp(epoch_us(ts) // 3600000000 * 3600000000) AS hour_start, word, count(*) AS count
FROM ({CONTROL_STREAM_FILTER_SQL}) WHERE word IS NOT NULL GROUP BY 1, 2
"""

ADULT_FILTER_SQL = """
SELECT name, age, coalesce(name, 'null') || ': age ' || CAST(age AS VARCHAR) AS line
FROM persons WHERE age >= 18
"""
