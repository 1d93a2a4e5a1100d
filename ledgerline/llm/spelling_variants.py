"""Groups the spelling variants of a corpus's words by composing finite-state acceptors.

Two words are near if one inserted, deleted or replaced character turns one into
the other. Such words share their first or their second half, so the vocabulary is
partitioned by the state that a half leads to. Each partition becomes a minimal
acceptor of the remaining halves. Its composition with a one-edit transducer and with
itself accepts exactly the near pairs.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialized

LETTERS = "A-Za-zÀ-ÿ"
# Rows of the vocabulary's partitions that are handled in one go.
BATCH_ROWS = 50_000


def letter_runs(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """``doc_id`` and ``word`` for every longest run of Latin letters, A-Z in lower case.

    Runs shorter than ``min_length`` are left out; a null text has none.
    """
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{min_length},}}"), F.lit(0))
    return (docs.select("doc_id", F.explode(runs).alias("run"))
            .select("doc_id", F.translate("run", string.ascii_uppercase, string.ascii_lowercase)
                    .alias("word")))


class Acceptor:
    """The minimal deterministic acceptor of sorted, distinct strings, which it also numbers.

    A state maps each character to the next state and to the number of strings that come
    before those using that character. ``sizes`` counts the strings accepted from a state.
    """

    def __init__(self, strings: list[str]) -> None:
        self.arcs: list[dict[str, tuple[int, int]]] = []
        self.final: list[bool] = []
        self.sizes: list[int] = []
        self._known: dict[tuple, int] = {}
        open_states: list[tuple[bool, list]] = [(False, [])]
        before = ""
        for text in strings:
            shared = 0
            while shared < min(len(before), len(text)) and before[shared] == text[shared]:
                shared += 1
            self._close(open_states, before, shared)
            open_states += [(False, []) for _ in text[shared:]]
            open_states[-1] = (True, open_states[-1][1])
            before = text
        self._close(open_states, before, 0)
        self.start = self._state(*open_states[0])

    def _close(self, open_states: list[tuple[bool, list]], text: str, depth: int) -> None:
        while len(open_states) > depth + 1:
            state = self._state(*open_states.pop())
            open_states[-1][1].append((text[len(open_states) - 1], state))

    def _state(self, final: bool, arcs: list[tuple[str, int]]) -> int:
        key = (final, *arcs)
        if key not in self._known:
            self._known[key] = len(self.arcs)
            size, numbered = int(final), {}
            for character, state in arcs:
                numbered[character] = state, size
                size += self.sizes[state]
            self.arcs.append(numbered)
            self.final.append(final)
            self.sizes.append(size)
        return self._known[key]

    def one_edit_pairs(self) -> Iterator[tuple[int, int]]:
        """Numbers of the accepted strings that are one edit apart, each pair once.

        A path through the composition first reads the same characters in both copies,
        then makes its edit, then reads the same characters again. Where both copies
        reach the same state, all that is left is shared.
        """
        equal, edited = [(self.start, 0)], []
        while equal:
            state, number = equal.pop()
            arcs = list(self.arcs[state].items())
            for k, (character, (after, skipped)) in enumerate(arcs):
                equal.append((after, number + skipped))
                edited += [(after, other, number + skipped, number + more)
                           for _, (other, more) in arcs[k + 1:]]
                # An extra character counts as the last of a run of equal ones.
                if self.final[after] and self.final[state]:
                    yield number + skipped, number
                edited += self._steps(after, state, number + skipped, number, character)
            while edited:
                left, right, i, j = edited.pop()
                if left == right:
                    yield from ((i + k, j + k) for k in range(self.sizes[left]))
                else:
                    if self.final[left] and self.final[right]:
                        yield i, j
                    edited += self._steps(left, right, i, j)

    def _steps(self, left: int, right: int, i: int, j: int,
               but: str = "") -> list[tuple[int, int, int, int]]:
        others = self.arcs[right]
        return [(after, others[character][0], i + skipped, j + others[character][1])
                for character, (after, skipped) in self.arcs[left].items()
                if character in others and character != but]


def near_in_partition(words: list[str], counts: list[int], size: int, front: bool) -> list[tuple]:
    """Near words among those of ``size`` or one character more that share a half.

    They share the first half if ``front``, else the second one; pairs that share both
    halves but for the edit's place are found by the first. Returns ``(word, number of
    near words, largest count of one, that word)``, ties to the first in code-point order.
    """
    half = size // 2
    parts = sorted((word[half:] if front else word[:len(word) - size + half], word, n)
                   for word, n in zip(words, counts))
    near: dict[int, list] = {}
    for pair in Acceptor([part for part, _, _ in parts]).one_edit_pairs():
        a, b = parts[pair[0]][1], parts[pair[1]][1]
        if len(a) > size and len(b) > size or not front and a[:half] == b[:half]:
            continue
        for one, other in (pair, pair[::-1]):
            best = (-parts[other][2], parts[other][1])
            seen = near.setdefault(one, [0, best])
            seen[0] += 1
            seen[1] = min(seen[1], best)
    return [(parts[one][1], seen[0], -seen[1][0], seen[1][1]) for one, seen in near.items()]


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, form_n, form`` for each of the distinct ``words`` (``word, n``) with near ones.

    ``form`` is the near word with the largest ``n``, the first in code-point order of several.
    """
    length = F.length("word")

    def half(size: Column, front: bool) -> Column:
        key = (F.substring("word", F.lit(1), F.floor(size / 2).cast("int")) if front
               else F.right("word", F.ceil(size / 2).cast("int")))
        return F.struct(size.alias("size"), F.lit(front).alias("front"), key.alias("half"))

    # A word meets those of its length and longer ones, and as the longer one the shorter.
    halves = F.array(*[half(size, front) for size in (length, length - 1) for front in (True, False)])
    batches = max(1, words.count() * 4 // BATCH_ROWS)
    dealt = (words.select("word", "n", F.explode(halves).alias("key")).select("word", "n", "key.*")
             .withColumn("batch", F.pmod(F.xxhash64("size", "front", "half"), F.lit(batches))))

    def search(batch: pa.Table) -> pa.Table:
        rows = zip(*(batch[name].to_pylist() for name in ("size", "front", "half", "word", "n")))
        found = []
        for (size, front, _), group in groupby(sorted(rows), lambda row: row[:3]):
            members = list(group)
            if len(members) > 1:
                found += near_in_partition([row[3] for row in members], [row[4] for row in members],
                                           size, front)
        columns = list(zip(*found)) or [[]] * 4
        return pa.table([pa.array(values, kind) for values, kind in
                         zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.string()))],
                        ["word", "near", "best_n", "best"])

    found = dealt.groupBy("batch").applyInArrow(
        search, "word string, near long, best_n long, best string")
    best = F.min(F.struct((-F.col("best_n")).alias("order"), "best"))
    return (found.groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("first"))
            .select("word", "n_near", (-F.col("first.order")).alias("form_n"),
                    F.col("first.best").alias("form")))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where following ``form`` from ``word`` ends.

    Forms must not lead in circles. Each pass doubles the steps that are followed.
    """
    roots = materialized(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = materialized(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"),
            F.col("next").isNotNull().alias("moved")), "forms")
        roots = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return roots


def variant_groups(words: DataFrame, min_length: int = 6, min_count: int = 5,
                   dominance: int = 5) -> DataFrame:
    """The likely standard form of every word that is often enough misspelt or varied.

    ``words`` has a row with ``word`` for each occurrence; other columns play no part.
    Words of at least ``min_length`` characters and ``min_count`` occurrences count. A
    word's ``form`` is the near word with most occurrences, the first in code-point
    order of several, if it has at least ``dominance`` times as many; else null.
    ``root`` is where following the forms ends, the word itself without a form. Returns
    ``word, form, root, n, n_near, form_n``, one row per word. Null words don't count;
    without any word, the result is empty.
    """
    if dominance < 2:
        raise ValueError("a form needs several times the occurrences, or forms lead in circles")
    counted = materialized(
        words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
        .where(F.col("n") >= min_count), "vocabulary")
    near = materialized(counted.join(near_words(counted), "word", "left"), "near-words")
    strong = F.col("form_n") >= dominance * F.col("n")
    roots = last_forms(near.where(strong))
    return near.join(roots, "word", "left").select(
        "word", F.when(strong, F.col("form")).alias("form"),
        F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(strong, F.col("form_n")).alias("form_n"))
