"""Queries against their reference SQL run in DuckDB over the same tables."""

import os

import duckdb
import pytest

from streamkit.plans import cells, event_windows, monitoring, students, text_feeds, topics
from tests.compare import assert_same

TABLES = ["student_topic", "boxoffice_topic", "text_lines", "timed_lines", "offset_commits", "student_table",
          "student_docs", "channel_hash", "box_cells", "cell_deletes", "cell_gets"]

CASES = {
    "partition_offset_summary": (topics.partition_offset_summary, topics.PARTITION_OFFSET_SUMMARY_SQL),
    "redelivered_records": (topics.redelivered_records, topics.REDELIVERED_RECORDS_SQL),
    "producer_retry_duplicates": (topics.producer_retry_duplicates, topics.PRODUCER_RETRY_DUPLICATES_SQL),
    "consumer_group_lag": (topics.consumer_group_lag, topics.CONSUMER_GROUP_LAG_SQL),
    "topic_from_group_offsets": (topics.topic_from_group_offsets, topics.TOPIC_FROM_GROUP_OFFSETS_SQL),
    "topic_from_offsets": (topics.topic_from_offsets, topics.TOPIC_FROM_OFFSETS_SQL),
    "topic_from_timestamp": (topics.topic_from_timestamp, topics.TOPIC_FROM_TIMESTAMP_SQL),
    "family_delete": (cells.family_delete, cells.FAMILY_DELETE_SQL),
    "cells_current_state": (cells.cells_current_state, cells.CELLS_CURRENT_STATE_SQL),
    "jdbc_student_query": (students.jdbc_student_query, students.JDBC_STUDENT_QUERY_SQL),
    "arrival_word_counts_by_line": (text_feeds.arrival_word_counts_by_line, text_feeds.ARRIVAL_WORD_COUNTS_BY_LINE_SQL),
    "word_totals": (text_feeds.word_totals, text_feeds.WORD_TOTALS_SQL),
    "tokenize_words": (text_feeds.tokenize_words, text_feeds.TOKENIZE_WORDS_SQL),
    "event_time_sliding_counts": (event_windows.event_time_sliding_counts, event_windows.EVENT_TIME_SLIDING_COUNTS_SQL),
    "late_window_pairs": (event_windows.late_window_pairs, event_windows.LATE_WINDOW_PAIRS_SQL),
    "late_record_summary": (event_windows.late_record_summary, event_windows.LATE_RECORD_SUMMARY_SQL),
    "sliding_subject_counts": (event_windows.sliding_subject_counts, event_windows.SLIDING_SUBJECT_COUNTS_SQL),
    "hourly_subject_counts": (event_windows.hourly_subject_counts, event_windows.HOURLY_SUBJECT_COUNTS_SQL),
    "timed_line_quarantine": (event_windows.timed_line_quarantine, event_windows.TIMED_LINE_QUARANTINE_SQL),
    "timed_word_sliding_counts": (event_windows.timed_word_sliding_counts, event_windows.TIMED_WORD_SLIDING_COUNTS_SQL),
    "timed_word_late_pairs": (event_windows.timed_word_late_pairs, event_windows.TIMED_WORD_LATE_PAIRS_SQL),
    "dropped_late_records": (event_windows.dropped_late_records, event_windows.DROPPED_LATE_RECORDS_SQL),
    "topic_ingest_rate": (monitoring.topic_ingest_rate, monitoring.TOPIC_INGEST_RATE_SQL),
    "bad_record_quarantine": (students.bad_record_quarantine, students.BAD_RECORD_QUARANTINE_SQL),
    "quarantine_reason_counts": (monitoring.quarantine_reason_counts, monitoring.QUARANTINE_REASON_COUNTS_SQL),
}


def run_sql(base, sql, tables=TABLES):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in tables:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con.sql(sql).fetchall()


@pytest.mark.parametrize("data", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, data):
    base = os.path.join(os.environ["TEST_DATA_DIR"], data)
    plan, sql = CASES[name]
    assert_same(plan(spark, base).collect(), run_sql(base, sql))
