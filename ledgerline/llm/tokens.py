"""Token ids of whole texts, cut into pieces that fit a training sequence."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from .words import split_words, text_slices

# Words whose ids a Python worker remembers; beyond it, the memory starts anew.
REMEMBERED_WORDS = 600_000


def without_mark(word: str) -> str:
    """The word without a full stop or comma after a Latin letter, which is a token of its own.

    The capital I with a dot is left out, as its lower case ends in a combining mark.
    """
    if word[-1] in ".," and word[-2:-1].isalpha() and word[-2] < "\u0180" and word[-2] != "\u0130":
        return word[:-1]
    return word


class WordTokenizer:
    """Tokenizes texts word by word, each distinct word once.

    It gives the ids that the tokenizer gives for the whole text if that one
    drops white space and never joins characters across white space, or letters
    and punctuation, into one token, and if only a zero character gives the
    token of a lone zero character.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        (self.border,) = self._ids(["\0"])
        self._forget()

    def _ids(self, texts: list[str]) -> np.ndarray:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.concatenate([np.array(one.ids, "<u4") for one in found])

    def _forget(self) -> None:
        """Know nothing but the empty word: word k has the ids from ends[k - 1] to ends[k]."""
        self.known: dict[str, int] = {"": 0}
        self.ids = np.empty(0, "<u4")
        self.ends = np.zeros(1, np.int64)
        self._learn([".", ","])

    def _learn(self, words: list[str]) -> None:
        """Tokenize new words many at a time, with a zero character after each to find its end."""
        clean = [word for word in words if "\0" not in word]
        ids, ends = [self.ids], [self.ends]
        for start in range(0, len(clean), 100_000):
            part = clean[start:start + 100_000]
            found = self._ids([" \0 ".join([*part[k:k + 100], ""])
                               for k in range(0, len(part), 100)])
            borders = np.flatnonzero(found == self.border)
            ends.append(ends[-1][-1] + borders - np.arange(len(borders)))
            ids.append(np.delete(found, borders))
        for word in words if len(clean) < len(words) else []:
            if "\0" in word:
                clean.append(word)
                ids.append(self._ids([word]))
                ends.append(ends[-1][-1:] + len(ids[-1]))
        self.known.update(zip(clean, range(len(self.known), len(self.known) + len(clean))))
        self.ids, self.ends = np.concatenate(ids), np.concatenate(ends)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; none for a null text."""
        words, starts = split_words(texts)
        if not len(words):
            return [np.empty(0, "<u4")] * len(texts)
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        stems = [without_mark(word) for word in distinct]
        new = [word for word in dict.fromkeys(stems) if word not in self.known]
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self._forget()
            new = [word for word in dict.fromkeys(stems) if word not in self.known]
        self._learn(new)
        marks = [word[len(stem):] for word, stem in zip(distinct, stems)]
        parts = np.array([list(map(self.known.__getitem__, stems)),
                          list(map(self.known.__getitem__, marks))]).T
        places = parts[coded.indices.to_numpy()].ravel()
        sizes = np.diff(self.ends, prepend=0)
        counts = sizes[places]
        ends = np.cumsum(counts)
        first = self.ends - sizes
        flat = self.ids[np.repeat(first[places] - ends + counts, counts) + np.arange(ends[-1])]
        bounds = np.concatenate(([0], ends))[2 * starts]
        return [flat[a:b] for a, b in zip(bounds[:-1], bounds[1:])]


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def tokenized_pieces(batches: Iterator[pa.RecordBatch], path: str, end_id: int,
                     capacity: int) -> Iterator[tuple[object, int, int, np.ndarray]]:
    """``(doc_id, piece, start, ids)`` for each text with ``end_id`` after it.

    Only documents longer than ``capacity`` are cut, into pieces of that
    length and a last one with the rest.
    """
    tokenizer = word_tokenizer(path)
    for batch in text_slices(batches, max_bytes=4 << 20):
        doc_ids = batch["doc_id"].to_pylist()
        for doc_id, ids in zip(doc_ids, tokenizer.encode(batch["text"])):
            ids = np.append(ids, np.array([end_id], "<u4"))
            for piece, start in enumerate(range(0, len(ids), capacity)):
                yield doc_id, piece, start, ids[start:start + capacity]
