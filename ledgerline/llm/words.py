"""Words, word hashes and word n-grams of text batches, as flat numpy arrays.

A word is a longest run of characters other than ASCII white space. All
functions work on whole texts; a null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Odd multiplier of the polynomial that combines word hashes into n-gram hashes.
BASE = np.uint64(0x9E3779B97F4A7C15)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``max_bytes`` of text, one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of all texts in order, and where each text's words start (one more at the end)."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = lists.flatten()
    offsets = lists.offsets.to_numpy().astype(np.int64) - lists.offsets[0].as_py()
    full = pc.greater(pc.binary_length(words), 0)
    kept = np.concatenate(([0], np.cumsum(full.to_numpy(zero_copy_only=False), dtype=np.int64)))
    return words.filter(full), kept[offsets]


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, equal in every process."""
    if not len(words):
        return np.empty(0, np.uint64)
    coded = words.dictionary_encode()
    distinct = np.asarray(coded.dictionary.to_pylist(), dtype=object)
    hashes = pd.util.hash_array(distinct, categorize=False)
    return hashes[coded.indices.to_numpy()]


def scrambled(values: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of 64-bit values, after which every bit depends on all."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the ``n`` words from each position on; the last ``n - 1`` positions have none."""
    count = max(len(hashes) - n + 1, 0)
    total = np.zeros(count, np.uint64)
    for k in range(n):
        total = total * BASE + hashes[k:k + count]
    return scrambled(total)
