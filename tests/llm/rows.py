"""Small made-up documents with the odd cases every operator has to bear."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _length string, token string, root string, _cell int"


def documents(spark, texts, ids=None):
    """A documents table whose extra columns have names that operators use themselves."""
    ids = range(len(texts)) if ids is None else ids
    rows = [(i, t, "en", None, None, "x", "y", "z", 1) for i, t in zip(ids, texts, strict=True)]
    return spark.createDataFrame(rows, SCHEMA)


def corpus(seed=7):
    """Random prose, exact and near copies, shared passages, runs of one word, short, empty and null texts."""
    rng = random.Random(seed)
    words = [a + b for a in ("ka", "lo", "mi", "ru", "te", "Sa") for b in ("n", "ra", "st", "le", "vo", "du", "ph.")]

    def prose(n):
        return rng.choices(words, k=n)

    base, passage = prose(300), prose(70)
    texts = [prose(rng.randint(1, 200)) for _ in range(40)]
    texts += [base, base, base[:140] + ["changed"] + base[141:], prose(30) + passage + prose(40), passage + prose(9)]
    texts += [prose(60) + passage[5:57], ["same"] * 130, prose(3) + ["same"] * 90, [], ["one"], ["one"], prose(4000)]
    joined = [" ".join(t) for t in texts]
    return [*joined, None, "", " \t\n", joined[3].replace(" ", "  \n"), joined[40].upper(), "é ü x ß"]
