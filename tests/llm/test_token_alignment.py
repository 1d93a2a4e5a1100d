"""Token alignment against one that compares all tokens of a text one by one."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest

from ledgerline.llm.token_alignment import byte_level_alphabet, token_alignments


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def tokens_of(text: str, paths: list[str]) -> list[list[tuple[int, bytes]]]:
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    alphabet = byte_level_alphabet()
    first = [(k, bytes(alphabet[c] for c in a.id_to_token(k)))
             for k in a.encode(" " + text, add_special_tokens=False).ids]
    pieces = [(k, b.id_to_piece(k)) for k in b.encode(text)]
    return [first, [(k, bytes.fromhex(p[3:5]) if b.is_byte(k) else p.replace("▁", " ").encode())
                    for k, p in pieces]]


def aligned_slowly(docs: list[tuple[int, str]], paths: list[str]) -> set:
    links, rows = {}, set()
    for number, (doc_id, text) in enumerate(docs):
        sides = tokens_of(text, paths) if text else [[], []]
        if not text or any(b"".join(t for _, t in side) != (" " + text).encode() for side in sides):
            rows.add((doc_id, 0, 0, 0, 0, 0, 0, ""))
            continue
        spans = []
        for side in sides:
            end, found = 0, []
            for k, token in side:
                found.append((k, end, end := end + len(token)))
            spans.append(found)
        groups, start = [], 0
        for end in sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]}):
            groups.append("|".join(",".join(str(k) for k, s, e in found if start <= s and e <= end)
                                   for found in spans))
            start = end
        links[number] = doc_id, [(a, b) for a, s, e in spans[0] for b, t, f in spans[1]
                                 if s < f and t < e], len(sides[0]), len(sides[1]), groups
    counts = Counter(pair for _, pairs, *_ in links.values() for pair in pairs)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    for doc_id, pairs, n_a, n_b, groups in links.values():
        rows.add((doc_id, n_a, n_b, len(groups), len(pairs), sum(counts[p] == best[p[1]] for p in pairs),
                  sum(counts[p] for p in pairs), hashlib.sha256(";".join(groups).encode()).hexdigest()))
    return rows


def test_alignments_equal_the_slow_ones(spark, paths):
    texts = [None, "", " ", "\n", "Hello world", "Hello world", "hello, WORLD! it's 12345 o'clock",
             "naïve façade   　 fullwidth ＡＢＣ ﬁ", "日本語のテキスト 🙂🙃 ́", "tabs\tand\r\nlines  \n\n ",
             "<|endoftext|> <s> </s> <unk> <0x41> ▁x", "\0 zero", "a" * 3000, "the cat sat on the mat " * 40]
    docs = [(k, text) for k, text in enumerate(texts)] + [(4, "Hello world")]
    frame = spark.createDataFrame([(k, t, "x") for k, t in docs], "doc_id int, text string, links string")
    found = token_alignments(frame, *paths)
    assert {tuple(row) for row in found.collect()} == aligned_slowly(docs, paths)
    assert found.count() == len(docs)


def test_odd_documents(spark, odd_docs, no_docs, paths):
    found = token_alignments(odd_docs, *paths).collect()
    assert len(found) == odd_docs.count()
    expected = aligned_slowly([(r["doc_id"], r["text"]) for r in odd_docs.collect()
                               if r["doc_id"] != 9], paths)
    assert {(r[0], *r[1:5], r[7]) for r in found if r["doc_id"] != 9} == \
        {(r[0], *r[1:5], r[7]) for r in expected}
    assert token_alignments(no_docs, *paths).collect() == []
