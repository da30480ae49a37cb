"""Word counts over the free-text line feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.functions.text import split_space, words
from streamkit.operators.windows import prior_max, sliding_counts
from streamkit.sources.tables import read_feed

SECOND = 1000
# Group id of the record that starts the feed, before any line holding a space.
FEED_START = -(2**63)


def arrival_word_counts_by_line(spark: SparkSession, base_dir: str, size_ms: int = 2 * SECOND,
                                slide_ms: int = SECOND) -> DataFrame:
    """Each line is a record; count its space-separated words in arrival-time windows."""
    lines = read_feed(spark, base_dir, "text_lines")
    tokens = lines.select(F.unix_millis("arrived_at").alias("t"), F.explode(split_space(F.col("line"))).alias("word"))
    return sliding_counts(tokens, F.col("t"), ["word"], size_ms, slide_ms)\
        .select("window_start_ms", "window_end_ms", "word", "n")


def space_records(lines: DataFrame) -> DataFrame:
    """Cut the feed, read as one text with a newline after each line, at single spaces.

    Returns ``(word, t)``: each record and the arrival time (epoch ms) of the
    line holding its last character - or, for an empty record, of the line
    holding the space that ends it.

    A line with ``k`` spaces yields ``k - 1`` records of its own.  Its text
    before the first space ends the record that began after the previous
    line holding a space, and its text after the last space starts the next
    one; lines without a space lie wholly inside such a record.  The previous
    line holding a space is a prefix maximum over ``line_no``; records that
    cross lines are then assembled per start line, in line order.
    """
    text = F.concat(F.col("line"), F.lit("\n"))
    pieces = lines.select(
        "line_no", F.unix_millis("arrived_at").alias("t"), F.split(text, " ", -1).alias("p")
    ).withColumn("k", F.size("p") - 1)

    inner = pieces.where(F.col("k") >= 2).select(
        F.explode(F.slice("p", 2, F.col("k") - 1)).alias("word"), "t"
    )

    marked = pieces.withColumn("_space_line", F.when(F.col("k") > 0, F.col("line_no")))
    with_prev = prior_max(marked, ["line_no"], "_space_line", out="_prev_space")
    group_of_head = F.coalesce(F.col("_prev_space"), F.lit(FEED_START))
    head = with_prev.select(
        group_of_head.alias("g"), "line_no", F.lit(0).alias("pos"), F.col("p")[0].alias("text"), "t"
    )
    tail = with_prev.where(F.col("k") > 0).select(
        F.col("line_no").alias("g"), "line_no", F.lit(1).alias("pos"), F.element_at("p", -1).alias("text"), "t"
    )
    parts = head.unionByName(tail)
    grouped = parts.groupBy("g").agg(
        F.sort_array(F.collect_list(F.struct("line_no", "pos", "text", "t"))).alias("ps")
    )
    filled = F.filter("ps", lambda x: x["text"] != "")
    crossing = grouped.select(
        F.array_join(F.transform("ps", lambda x: x["text"]), "").alias("word"),
        F.coalesce(F.try_element_at(filled, F.lit(-1))["t"], F.try_element_at("ps", F.lit(-1))["t"]).alias("t"),
    )
    return inner.unionByName(crossing)


def arrival_word_counts_by_space(spark: SparkSession, base_dir: str, size_ms: int = 2 * SECOND,
                                 slide_ms: int = SECOND) -> DataFrame:
    """Count space-delimited records of the whole feed in arrival-time windows."""
    recs = space_records(read_feed(spark, base_dir, "text_lines"))
    return sliding_counts(recs, F.col("t"), ["word"], size_ms, slide_ms)\
        .select("window_start_ms", "window_end_ms", "word", "n")


def wall_clock_word_counts(spark: SparkSession, base_dir: str, size_ms: int = 2 * SECOND,
                           slide_ms: int = SECOND) -> DataFrame:
    """Count words in windows of the wall-clock time at which the engine processes them.

    A batch run processes every line at one instant, so all words fall in the
    windows covering that instant; the streaming job gives each micro-batch
    its own processing time.
    """
    lines = read_feed(spark, base_dir, "text_lines")
    now = F.unix_millis(F.current_timestamp())
    tokens = lines.select(now.alias("t"), F.explode(split_space(F.col("line"))).alias("word"))
    return sliding_counts(tokens, F.col("t"), ["word"], size_ms, slide_ms)\
        .select("window_start_ms", "window_end_ms", "word", "n")


def tokenize_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower-cased words of each line with their 1-based position."""
    lines = read_feed(spark, base_dir, "text_lines")
    return lines.select("line_no", F.posexplode(words(F.col("line"))).alias("pos", "word")).select(
        "line_no", (F.col("pos") + 1).cast("int").alias("pos"), "word"
    )


def word_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every lower-cased word over the whole feed."""
    lines = read_feed(spark, base_dir, "text_lines")
    return lines.select(F.explode(words(F.col("line"))).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("n")
    )


# ---- reference SQL (DuckDB, tables registered as views under their names) ----

# Tokens of a line split on single spaces, trailing empty tokens dropped.
SPACE_TOKENS_SQL = """
CASE WHEN line = '' THEN ['']
     WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
     ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END"""

ARRIVAL_WORD_COUNTS_BY_LINE_SQL = """
WITH tokens AS (
  SELECT epoch_us(arrived_at) // 1000 AS t, unnest(""" + SPACE_TOKENS_SQL + """) AS word FROM text_lines
),
pairs AS (SELECT t - (((t % 1000) + 1000) % 1000) - k * 1000 AS s, word
          FROM tokens, (SELECT unnest([0, 1]) AS k))
SELECT s AS window_start_ms, s + 2000 AS window_end_ms, word, count(*) AS n FROM pairs GROUP BY s, word
"""

WORD_TOTALS_SQL = """
SELECT word, count(*) AS n FROM (
  SELECT unnest(regexp_split_to_array(lower(line), '[^A-Za-z0-9_]+')) AS word FROM text_lines
) WHERE word <> '' GROUP BY word
"""

TOKENIZE_WORDS_SQL = """
WITH kept AS (
  SELECT line_no, list_filter(regexp_split_to_array(lower(line), '[^A-Za-z0-9_]+'), lambda w: w <> '') AS ws
  FROM text_lines
)
SELECT line_no, CAST(unnest(generate_series(1, len(ws))) AS INTEGER) AS pos, unnest(ws) AS word
FROM kept WHERE len(ws) > 0
"""
