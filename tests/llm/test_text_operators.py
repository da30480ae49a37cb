"""Corpus operators on texts, against brute-force statements of their rules."""

import hashlib
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from streamkit.llm import decontamination, exact_dedup, ngram_join, passages
from tests.llm.rows import corpus, documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_exact_duplicates(spark):
    texts = corpus()
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"])
           for r in exact_dedup.exact_duplicates(documents(spark, texts), prefix_chars=8).collect()}
    assert got == {i: (plain.index(t), plain.count(t), plain.index(t) == i) for i, t in enumerate(plain)}
    kept = exact_dedup.without_copies(documents(spark, texts))
    assert {r["doc_id"] for r in kept.collect()} == {i for i, g in got.items() if g[2]} and "_length" in kept.columns


def test_near_duplicates(spark):
    texts = corpus()
    upper = {c: c + 32 for c in range(65, 91)}
    words = [WORD.findall((t or "").translate(upper)) for t in texts]
    sets = [{tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set() for w in words]
    root = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.near_duplicates(documents(spark, texts)).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_sets_too_large_for_their_profiles_are_still_compared(spark):
    tokens = np.arange(2_500_000, dtype=np.uint64)
    large, small = (ngram_join._profiles(t, np.array([0, len(t)])).to_pylist()[0] for t in (tokens, tokens[:640]))
    rows = spark.createDataFrame([(1, large, large), (2, large, small)], "id int, x array<short>, y array<short>")
    most = {r["id"]: r["most"] for r in rows.select("id", ngram_join._most_shared("x", "y").alias("most")).collect()}
    assert most[1] >= len(tokens) and most[2] == 640


def test_repeated_passages(spark):
    texts = corpus()
    words, first, expected = [WORD.findall(t or "") for t in texts], {}, {}
    for i, own in enumerate(words):
        gone = set()
        for at in range(len(own) - 49):
            if first.setdefault(tuple(own[at:at + 50]), i) < i:
                gone.update(range(at, at + 50))
        expected[i] = (len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone))
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in passages.without_repeats(documents(spark, texts)).collect()}
    assert got == expected and sum(g[1] for g in got.values()) > 300


def test_benchmark_copies_are_found_also_when_edited(spark):
    texts = corpus()
    item = "Vora kemi, sul tado! Peng ruk, ister molan efta grin solte wan: hurik dosa plem tarek unda filo. Geshi ponta rel."
    edited = item.replace("efta", "the").replace("unda filo", "unda new filo").upper()
    found = decontamination.contaminated(
        documents(spark, [*texts, f"{texts[1]} {item} {texts[2]}", f"{texts[3]}\n{edited}"]),
        spark.createDataFrame([(5, item), (6, None), (7, ""), (8, "two words")], "item_id long, text string")).collect()
    by_doc = {(r["doc_id"], r["item_id"]): r["similarity"] for r in found}
    assert set(by_doc) == {(len(texts), 5), (len(texts) + 1, 5)}
    assert by_doc[len(texts), 5] == 1.0 and 0.5 < by_doc[len(texts) + 1, 5] < 1


def test_benchmark_copies_with_every_few_words_replaced_are_found(spark):
    # The items are made up for the test.
    items = [" ".join(f"w{i}x{k}" for k in range(40)) for i in range(8)]
    texts = []
    for i, item in enumerate(items):
        texts.append("before it " + " ".join("new" if k % (5 + i % 4) == 4 else w for k, w in enumerate(item.split())) + " after it")
    texts += items[4:]
    found = decontamination.contaminated(
        documents(spark, [*texts, *corpus()]), spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    by_doc = {(r["doc_id"], r["item_id"]): r["similarity"] for r in found}
    assert set(by_doc) == {(i, i) for i in range(8)} | {(i + 4, i) for i in range(4, 8)}
    for (doc, item), similarity in by_doc.items():
        replaced = [k for k in range(40) if doc < 8 and k % (5 + item % 4) == 4]
        # A replaced last word is left out of the alignment and costs no mismatch.
        assert similarity == (2 * (40 - len(replaced)) - len(replaced) + (39 in replaced)) / 80


def test_short_and_unspaced_benchmark_items_are_found(spark):
    # Items and texts are made up for the test.
    items = ["Zorv!", "zorv quil", "Zorv quil mept", "春天的河水慢慢流过石桥。", "石桥", "ฝนตกบนหลังคาบ้าน", "𠀀𠀁か", "?!", "zorv mept"]
    texts = ["a zorv, b", "the ZORV quil", "zorv quil\nmept", "他说：春天的河水慢慢流过石桥，然后走了", "昨天春天的湖水慢慢流过石桥了",
             "เมื่อวานฝนตกบนหลังคาบ้านเก่า", "x𠀀𠀁か", "zorvquil 石 桥頭 石x桥", "𠀀か𠀁"]
    found = decontamination.contaminated(
        documents(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    by_doc = {(r["doc_id"], r["item_id"]): r["similarity"] for r in found}
    edited = by_doc.pop((4, 3))
    assert 0.5 < edited < 1 and set(by_doc.values()) == {1.0}
    assert set(by_doc) == {(0, 0), (1, 0), (1, 1), (2, 0), (2, 1), (2, 2), (3, 3), (3, 4), (4, 4), (5, 5), (6, 6), (7, 4)}


def test_repeated_and_missing_ids(spark):
    texts, ids = ["a b c d e f", "a b c d e f", "other", None, None], [None, None, 4, 4, 4]
    docs = documents(spark, texts, ids)
    assert exact_dedup.exact_duplicates(docs).count() == 5
    assert ngram_join.near_duplicates(docs).count() == 5
    assert passages.without_repeats(docs).agg(F.sum("n_removed")).first()[0] == 0


def test_rows_are_told_apart_by_id_and_text(spark):
    texts, ids = ["a b c d e f", "a b c  d e f", "other", "a b c d e f", "third", None], [1, 4, 4, None, None, None]
    docs = documents(spark, texts, ids)
    report = exact_dedup.with_digests(docs).collect()
    digests = [hashlib.sha256((t or "").replace("  ", " ").encode()).hexdigest() for t in texts]
    assert Counter((r["doc_id"], r["text_sha256"]) for r in report) == Counter(zip(ids, digests, strict=True))
    for kept in (exact_dedup.without_copies(docs), ngram_join.without_near_copies(docs)):
        assert Counter((r["doc_id"], r["text"]) for r in kept.collect()) == Counter(
            [(1, texts[0]), (4, "other"), (None, "third"), (None, None)])


def test_leaked_texts_go_whatever_their_id(spark):
    # Texts are made up for the test; a clean one shares its id with a leaked one.
    item = " ".join(f"w{k}" for k in range(30))
    docs = documents(spark, [f"a {item}", "clean text", f"{item} b", "other", None], [1, 1, None, None, None])
    kept = decontamination.without_benchmark(docs, spark.createDataFrame([(5, item)], "item_id long, text string"))
    assert Counter((r["doc_id"], r["text"]) for r in kept.collect()) == Counter([(1, "clean text"), (None, "other"), (None, None)])


def test_empty_tables(spark):
    docs = documents(spark, [])
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for result in (exact_dedup.exact_duplicates(docs), ngram_join.near_duplicates(docs), passages.without_repeats(docs),
                   decontamination.contaminated(docs, benchmark)):
        assert result.count() == 0



def test_a_short_text_in_a_block_leaves_long_ones_comparable():
    rng = np.random.default_rng(5)
    base = rng.choice(1 << 16, 3000, replace=False)
    # Nine tenths of the first set, an unrelated set of the same size, and a short one.
    near = np.concatenate([base[:2850], rng.choice(1 << 16, 150, replace=False)])
    sets = [np.unique(s) for s in (base, near, rng.choice(1 << 16, 3000, replace=False), base[:6], base[:5])]
    possible = ngram_join.similar_cells([ngram_join.cells(s) for s in sets], np.array([len(s) for s in sets]), 80)
    assert possible[0, 1] and possible[1, 0] and possible[3, 4]
    assert not possible[0, 2] and not possible[0, 3]
