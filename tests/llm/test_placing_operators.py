"""Sharding, packing, archives, chat formatting and the classifiers."""

import os
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
import pyarrow as pa
from pyspark.sql import functions as F

from streamkit.llm import chat_format, gam, packing, quality, sharding, toxicity, warc, word_ids
from streamkit.llm.word_ids import WordIds
from tests.llm.rows import corpus, documents


def test_shards_are_balanced_and_gapless(spark):
    rows = spark.range(1003).select(F.when(F.col("id") > 4, F.col("id")).alias("doc_id"), F.lit(1).alias("size"))
    got = sharding.bounded_shards(rows, "doc_id", ["size"], 8).collect()
    slots = {}
    for r in got:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert len(got) == 1003 and {len(s) for s in slots.values()} == {125, 126}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.bounded_shards(rows.limit(0), "doc_id", ["size"], 8).count() == 0


def test_only_overflow_leaves_its_home_shard():
    owner = [0, 0, 1, 1, 2, 2]
    moved = sharding.place({0: 5, 2: 1, 4: 3}, owner, 3)
    assert moved == [(0, 0, 0, 0), (2, 0, 1, 0), (4, 0, 2, 0), (0, 3, 1, 1)]


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    texts = [*corpus(), "it's, a b|c d. <|endoftext|> <|ENDOFTEXT|> 12,5 ,.;"]
    tokenizer = Tokenizer.from_file(path)
    expected = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    pieces = packing.pack(packing.token_pieces(documents(spark, texts), path, 256), 256).collect()
    found, sequences = {}, {}
    for r in sorted(pieces, key=lambda r: r["start"]):
        assert r["ids_crc32"] == zlib.crc32(r["ids"]) and r["start"] == len(found.get(r["doc_id"], []))
        found.setdefault(r["doc_id"], []).extend(np.frombuffer(r["ids"], "<u4").tolist())
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert found == expected
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 256
    total = sum(map(len, expected.values()))
    assert len(sequences) <= -(-total // 256) + 1


def test_tokenising_holds_few_texts_at_a_time():
    known = WordIds(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    text = " ".join(f"word{chr(97 + i % 26)}" for i in range(1000))
    batch = pa.record_batch({"doc_id": pa.array(range(2000)), "text": pa.array([text] * 2000)})
    tracemalloc.start()
    try:
        rows = sum(b.num_rows for b in packing.cut_texts(iter([batch]), known, packing.CAPACITY, False))
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert rows >= 2000
    # The words of the whole batch take some 100 MB.
    assert peak < 24e6


def test_word_cache_is_bounded_and_keeps_ids_right(monkeypatch):
    monkeypatch.setattr(word_ids, "MOST_WORDS", 100)
    known = WordIds(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    for i in range(60):
        text = " ".join(["common,", *(f"{chr(97 + i % 26)}{chr(97 + j)}x{i}" for j in range(20)), "a|b", "common."])
        expected = known.tokenizer.encode(text, add_special_tokens=False).ids
        assert [np.frombuffer(ids, "<u4").tolist() for ids in known.encode([text.encode(), b""])] == [expected, []]
        assert len(known) + len(known.older) <= 2 * (100 + 30)


def test_words_are_tokenised_once_whatever_stop_follows():
    known = WordIds(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    texts = ["Harbour, harbour. HARBOUR... harbour", "", " harbour,x $, é, <|endoftext|>, a.<|endoftext|>\n"]
    expected = [known.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in known.encode([text.encode() for text in texts])] == expected
    assert [word for word in known if b"harbour" in word] == [b"harbour"]


def test_fillings_use_every_length_once():
    histogram = {7: 100, 5: 3, 3: 41, 1: 2, 10: 6}
    used = Counter()
    for times, filling in packing.fillings(histogram, 10):
        assert sum(n * c for n, c in filling.items()) <= 10
        used.update({n: c * times for n, c in filling.items()})
    assert used == histogram


def test_archives_round_trip(spark, scratch_dir):
    long = "<html>\r\n\r\nWARC/1.1\r\n\r\n" + "é" * 600 + "\r\n"
    pages = [(1, "http://a/ b", long), (9, None, long), (None, "u", long), (3, "u", "short"), (4, "u", "short"),
             (5, "u", None), (-6, "u", ""), (2**62, "u", "\r\n\r\n")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    path = os.path.join(scratch_dir, "warc")
    warc.write_archives(warc.resolve_revisits(table), path)
    got = {r["page_id"]: r for r in warc.read_archives(spark, path).collect()}
    assert len(got) == len(pages)
    for page, _, html in pages:
        revisit = html == long and page != 9
        r = got[page]
        assert (r["record_type"], r["refers_to"]) == (("revisit", 9) if revisit else ("response", None))
        assert r["payload_bytes"] == len((html or "").encode()) and r["payload"] == (None if revisit else html or "")


def test_archives_whose_last_page_ends_in_line_breaks(spark, scratch_dir):
    for i, html in enumerate(("<p>a</p>\r\n", "<p>a</p>" + "\r\n" * 3, "<p>a</p>\r\n\r\n", "<p>a</p>\r", "<p>a</p>\r\n\r", "\r\n", "a\n")):
        table = spark.createDataFrame([(1, "u", html)], "page_id long, url string, html string").coalesce(1)
        path = os.path.join(scratch_dir, f"warc-{i}")
        warc.write_archives(warc.resolve_revisits(table), path)
        assert [r["payload"] for r in warc.read_archives(spark, path).collect()] == [html]


def test_preference_examples(spark):
    schema = "conv_id long, turn long, role string, text string"
    chosen = [(1, 0, "user", "hi"), (1, 1, "assistant", "good"), (1, 0, "user", "hi"), (2, 0, "user", "x"), (3, 0, None, None),
              (None, 0, "user", "lost")]
    rejected = [(1, 0, "user", "hi"), (1, 1, "assistant", "bad"), (1, 2, "user", "why"), (3, 0, None, None)]
    got = {r["conv_id"]: r for r in chat_format.preference_examples(
        spark.createDataFrame(chosen, schema), spark.createDataFrame(rejected, schema)).collect()}
    assert set(got) == {1, 3} and got[3]["chosen"] == [] and got[3]["n_prompt_turns"] == 1
    assert got[1]["prompt"] == "<|user|>\nhi<|end|>\n"
    assert [tuple(p) for p in got[1]["chosen"]] == [("<|assistant|>\n", False), ("good<|end|>\n", True)]
    assert [p["loss"] for p in got[1]["rejected"]] == [False, True, False, False]


def test_additive_model_learns_an_interaction():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(4000, 3))
    y = ((x[:, 0] > 0) ^ (x[:, 1] > 0)).astype(float)
    model = gam.fit(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) >= 0.5) == y[3000:]).mean() > 0.85
    assert gam.fit(x[:0], y[:0]).score(x[:2]).tolist() == [0.5, 0.5]


@pytest.mark.parametrize("scores,label,size,recall,precision", [
    (quality.quality_scores, "quality", "sf0.01", 0.95, 0.95),
    (toxicity.toxicity_scores, "toxic", "sf0.1", 0.8, 0.9),
])
def test_classifiers_on_held_out_labels(spark, scores, label, size, recall, precision):
    base = os.path.join(os.environ["TEST_DATA_DIR"], size)
    labels = spark.read.parquet(f"{base}/labels.parquet").where(f"{label} is not null")
    rows = scores(spark, base).join(labels, "doc_id").where("held_out").select("predicted", label).collect()
    found = sum(p == y == 1 for p, y in rows)
    assert len(rows) > 100
    assert found >= recall * sum(y for _, y in rows) and found >= precision * sum(p for p, _ in rows)


def test_coded_words_match_by_their_beginnings_only():
    one, two, three = (toxicity.coded(text).split() for text in ("Undoing  it", "undone", "redoing"))
    assert one[0][:4] == two[0][:4] and one[0][2:] != three[0][2:]
    assert toxicity.coded(None) == toxicity.coded(" \n") == b"  "


def test_classifiers_without_labels_or_documents(spark):
    docs, labels = documents(spark, ["a b", None]), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for scored in (quality.score_quality(docs, quality.train_quality(docs, labels)),
                   toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels))):
        assert {r["doc_id"]: r["score"] for r in scored.collect()} == {0: 0.5, 1: 0.5}
        assert scored.where("false").count() == 0
    assert quality.good_documents(docs, labels).count() == 2 and quality.good_documents(docs.limit(0), labels).count() == 0


def test_features_of_odd_texts():
    found = quality.features(pa.array([None, "", " ", "a", "word " * 50_000], pa.string()))
    assert np.isfinite(found).all() and (found[0] == found[1]).all()
