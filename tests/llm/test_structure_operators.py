"""Periodic runs, line rules and conversation prefixes, against brute-force statements of their rules."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from streamkit.llm import line_rules, periodic_runs, prefix_trie
from tests.compare import assert_same
from tests.llm import structure
from tests.llm.rows import corpus, documents


def looped_corpus():
    rng, texts = random.Random(5), corpus()
    words = "ka lo mi ru te so na".split()
    for period, length in ((1, 6), (1, 5), (2, 9), (3, 12), (3, 11), (7, 90), (40, 171), (64, 256), (65, 700)):
        unit = rng.choices(words, k=period)
        texts.append(" ".join([*rng.choices(words, k=5), *(unit[i % period] for i in range(length)), *rng.choices(words, k=9)]))
    return texts


def test_runs_and_collapsed_texts(spark):
    texts = looped_corpus()
    got = {r["doc_id"]: r for r in periodic_runs.collapse_runs(documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = structure.WORD.findall(text or "")
        runs = structure.runs_of(words)
        assert [tuple(r) for r in got[i]["runs"]] == runs and got[i]["n_words"] == len(words)
        assert got[i]["text"] == structure.without_repeats(words, runs)
    assert sum(len(r["runs"]) for r in got.values()) >= 9


@given(st.lists(st.lists(st.integers(0, 2), max_size=60), max_size=4), st.integers(1, 9), st.integers(0, 60))
@settings(max_examples=150, deadline=None)
def test_runs_of_several_texts_at_once(texts, period, repeated):
    texts = [*texts, [i % period % 3 for i in range(repeated)]]
    bounds = np.cumsum([0, *map(len, texts)])
    found = periodic_runs.periodic_runs(np.array([w for t in texts for w in t], np.uint64), bounds)
    expected = [(s + first, n, p) for t, first in zip(texts, bounds, strict=False) for s, n, p in structure.runs_of(t)]
    assert list(zip(*(x.tolist() for x in found), strict=True)) == expected


def test_run_digests_pick_the_longest_run(spark):
    # Made-up words with two runs of the same length.
    texts = ["a a a a a a b c c c c c c", "x", None]
    got = {r["doc_id"]: r for r in periodic_runs.run_digests(periodic_runs.collapse_runs(documents(spark, texts))).collect()}
    assert tuple(got[0])[1:6] == (2, 0, 6, 1, 6000)
    assert tuple(got[1])[1:6] == tuple(got[2])[1:6] == (0, None, None, None, None)
    assert got[2]["runs_sha256"] == got[2]["collapsed_sha256"] != got[1]["collapsed_sha256"]


def test_line_counts(spark):
    texts = [*looped_corpus(), "a|b\n\na|b\n \n a|b\na|b\n", "a b c a b c\n" * 2, "x\r\nx\r\n#é", "\n" * 9]
    got = {r["doc_id"]: r for r in line_rules.clean_lines(documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        counts = structure.line_counts(text or "")
        assert tuple(got[i][name] for name in line_rules.COUNTS) == counts
        assert got[i]["base_failed"] == (counts[0] < 50 or 2 * counts[4] > counts[0]) and not (got[i]["base_failed"] and got[i]["kept"])


def test_failing_lines_are_removed_and_decide(spark):
    # Made-up page text: prose, a menu, a shouted line, a footer and noise.
    prose = "\n".join(" ".join(f"{w}{i}" for w in "the old river runs past this mill and nobody counts its boats".split()) + "."
                      for i in range(8))
    menu, shout, footer = "Home | News | Sports | Contact", "BUY NOW!! TODAY!! ONLY!!", "Copyright 2020. All Rights Reserved."
    noise = " ".join(f"word{i}### and{i}***" for i in range(40))
    texts = [prose, f"{menu}\n{prose}\n{shout}\n{footer}", f"{prose[:90]}\n{noise}\n", f"{prose}\n{prose}", f"{noise}\n{prose}\n{prose[5:60]}"]
    got = [(r["kept"], r["text"], r["n_lines_removed"]) for r in
           line_rules.clean_lines(documents(spark, texts)).orderBy("doc_id").collect()]
    assert got[0] == (True, prose, 0) and got[1] == (True, prose + "\n", 3)
    assert got[2][0] is False and got[2][2] == 1 and got[3][:2] == (False, prose + "\n")
    assert got[4][1] == f"{prose}\n{prose[5:60]}"


TURNS = "conv_id long, turn long, role string, text string, part int, size long, node string"


def trie(spark, rows, **options):
    table = spark.createDataFrame([(*row, 1, 2, "x") for row in rows], TURNS)
    return prefix_trie.prefix_trie(table, **options).collect()


@pytest.mark.parametrize("whole_parts", ["true", "false"])
def test_trie_of_conversations(spark, whole_parts):
    rng, rows = random.Random(3), []
    for conv in range(60):
        talk = [("user" if d % 2 == 0 else "assistant", f"é{'x' * rng.choice((1, 1, 1, 2)) * (d + 1)}") for d in range(rng.randint(1, 11))]
        rows += [(conv * 7 - 50, turn, *said) for turn, said in enumerate(talk)]
    # One conversation holds most rows and one has null and empty values.
    rows += [(1000, turn, "user", str(turn % 3)) for turn in range(600)] + [(1001, None, None, None), (1001, 0, "user", "")]
    expected = {}
    for conv, _, role, text in rows:
        expected[conv] = (*expected.get(conv, ()), (role or "", text or ""))
    expected[5000] = ()
    rng.shuffle(rows)
    # Without coalescing, the long conversation lies in several parts.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", whole_parts)
    try:
        got = trie(spark, rows, conv_ids=spark.createDataFrame([(5000,), (1000,), (None,)], "conv_id long"), block_turns=3)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert_same(got, structure.trie_of(expected))


def test_trie_of_copies_and_repeated_turns(spark):
    # Made-up turns; the ids of many equal conversations are hashed in order.
    rows = [(conv, turn, "user", text) for conv in range(300) for turn, text in enumerate(("hi", "bye"))]
    rows += [(7, 1, "user", "bye"), (None, 0, "user", "lost")]
    expected = {conv: (("user", "hi"), ("user", "bye")) for conv in range(300)} | {7: (("user", "hi"), ("user", "bye"), ("user", "bye"))}
    chunk, prefix_trie.CHUNK_CHARS = prefix_trie.CHUNK_CHARS, 100
    try:
        assert_same(trie(spark, rows), structure.trie_of(expected))
    finally:
        prefix_trie.CHUNK_CHARS = chunk


def test_empty_tables(spark):
    docs = documents(spark, [])
    assert periodic_runs.collapse_runs(docs).count() == line_rules.clean_lines(docs).count() == len(trie(spark, [])) == 0


def test_rows_without_or_with_repeated_ids(spark):
    docs = documents(spark, ["a b", None, "a b", "c"], [None, None, 4, 4])
    for result in (periodic_runs.collapse_runs(docs), line_rules.clean_lines(docs)):
        assert sorted((r["doc_id"] or 0, r["n_words"]) for r in result.collect()) == [(0, 0), (0, 2), (4, 1), (4, 2)]
