"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from ledgerline.llm.spelling_variants import Acceptor, letter_runs, variant_groups


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def by_all_pairs(words: list[str], min_length: int, min_count: int, dominance: int) -> set:
    counts = {w: n for w, n in Counter(words).items() if len(w) >= min_length and n >= min_count}
    rows, forms = {}, {}
    for word, n in counts.items():
        near = sorted((-counts[other], other) for other in counts if one_edit(word, other))
        if near and -near[0][0] >= dominance * n:
            forms[word] = near[0][1]
        rows[word] = n, len(near)
    found = set()
    for word, (n, n_near) in rows.items():
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        found.add((word, form, root, n, n_near, counts.get(form)))
    return found


def test_acceptor_pairs_equal_all_pairs():
    rng = random.Random(3)
    for _ in range(30):
        words = sorted({"".join(rng.choice("aabé") for _ in range(rng.randint(0, 6)))
                        for _ in range(60)})
        pairs = [tuple(sorted((words[i], words[j]))) for i, j in Acceptor(words).one_edit_pairs()]
        assert len(set(pairs)) == len(pairs)
        assert set(pairs) == {(a, b) for k, a in enumerate(words) for b in words[k + 1:]
                              if one_edit(a, b)}


def test_variants_equal_all_pairs(spark):
    rng = random.Random(5)
    words = []
    for _ in range(60):
        word = "".join(rng.choice("abcßÉ") for _ in range(rng.randint(3, 8)))
        for _ in range(6):
            k = rng.randrange(len(word))
            words += [word] * rng.choice([1, 2, 3, 9, 50])
            word = rng.choice([word[:k] + word[k + 1:], word[:k] + "a" + word[k:],
                               word[:k] + "b" + word[k + 1:]]) or "a"
    words += ["x" * 30_000] * 3 + ["x" * 29_999] * 12  # very long ones
    rows = spark.createDataFrame([(w, 1) for w in [*words, None]], "word string, n int")
    found = {tuple(row) for row in variant_groups(rows, 4, 2, 2).collect()}
    assert found == by_all_pairs(words, 4, 2, 2)
    assert any(form and root != form for _, form, root, *_ in found)


def test_runs_of_whole_texts(spark, odd_docs, no_docs):
    extra = spark.createDataFrame([(1, "Straße ÉTÉ don't xły ×")],
                                  "doc_id long, text string")
    assert [r["word"] for r in letter_runs(extra).collect()] == \
        ["straße", "ÉtÉ", "don", "t", "x", "y", "×"]
    texts = [r["text"] or "" for r in odd_docs.collect()]
    expected = Counter(w.lower() for t in texts for w in re.findall("[A-Za-z]+", t))
    assert dict(letter_runs(odd_docs).groupBy("word").agg(F.count("*")).collect()) == dict(expected)
    assert variant_groups(letter_runs(no_docs)).collect() == []
