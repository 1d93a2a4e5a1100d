"""Corpus operators against brute force, round trips and held-out accuracy on invented texts."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerline.llm import (components, license_scan, line_quality, line_runs, mixing,
                            pattern_packing, similarity_join, suffix_repeats, token_matrices)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def document_ids(text, tokenizer):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def test_mix_targets_and_rates(odd_docs, no_docs):
    rows = mixing.mixed_documents(odd_docs, (5.0, 2.0, 1.0)).collect()
    assert len(rows) == odd_docs.count()
    sizes = Counter()
    for row in odd_docs.collect():
        sizes[row.source] += len(words_of(row.text))
    names = sorted((s for s in sizes if s is not None)) + [None]
    weights = {name: (5, 2, 1)[k % 3] for k, name in enumerate(names)}
    targets, open_names, left = {}, set(names), sum(sizes.values())
    while open_names:  # share out what is left until no source is over its limit
        level = left / sum(weights[n] for n in open_names)
        over = {n for n in open_names if weights[n] * level > 3 * sizes[n]}
        for n in over or open_names:
            targets[n] = 3.0 * sizes[n] if over else weights[n] * level
            left -= targets[n]
        open_names -= over or open_names
    by_id = {row.doc_id: row.source for row in odd_docs.where("doc_id IS NOT NULL").collect()}
    for row in rows:
        assert row.taken % max(row["size"], 1) == 0 and row.taken <= 3 * row["size"]
        if row.doc_id is not None:
            assert row.target == pytest.approx(targets[by_id[row.doc_id]])
            assert row.source_size == sizes[by_id[row.doc_id]]
    again = mixing.mixed_documents(odd_docs, (5.0, 2.0, 1.0)).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))
    assert mixing.mixed_documents(no_docs, (5.0, 2.0, 1.0)).count() == 0


def test_mix_comes_near_its_targets(spark):
    docs = spark.range(6000).selectExpr(
        "id AS doc_id", "repeat('a ', cast(1 + id % 9 AS int)) AS text",
        "CASE WHEN id % 3 = 0 THEN 'b' ELSE 'a' END AS source")
    taken = {row.source: row for row in mixing.with_copies(docs, (1.0, 2.0)).selectExpr(
        "source", "mix_target", "mix_copies * (1 + doc_id % 9) AS taken")
        .groupBy("source").agg({"taken": "sum", "mix_target": "max"}).collect()}
    for row in taken.values():
        assert row["sum(taken)"] == pytest.approx(row["max(mix_target)"], rel=0.05)
    mix = mixing.repeated_documents(docs, (1.0, 2.0))
    assert mix.columns == docs.columns
    assert mix.where("source = 'b'").selectExpr("sum(1 + doc_id % 9)").first()[0] == \
        taken["b"]["sum(taken)"]


def test_pattern_packing_places_all_ids(odd_docs, no_docs, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    rows = pattern_packing.packed_pieces(odd_docs, tokenizer_path, capacity=256).collect()
    want = Counter()
    for row in odd_docs.collect():
        ids = document_ids(row.text, tokenizer)
        for piece, start in enumerate(range(0, len(ids), 256)):
            part = np.array(ids[start:start + 256], "<u4")
            want[row.doc_id, piece, start, len(part), zlib.crc32(part.tobytes())] += 1
    assert Counter(tuple(row)[:5] for row in rows) == want
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) <= 1.05 * sum(row.length for row in rows) / 256 + 1
    assert pattern_packing.packed_pieces(no_docs, tokenizer_path).count() == 0


def test_packing_plan_is_close_to_the_least_number_of_sequences():
    rng = random.Random(1)
    histogram = Counter(min(2048, int(rng.lognormvariate(6, 1)) + 1) for _ in range(20_000))
    plan = pattern_packing.packing_plan(dict(histogram), 2048)
    placed = Counter()
    for count, lengths in plan.runs:
        assert sum(lengths) <= 2048
        for length in lengths:
            placed[length] += count
    assert placed == histogram
    least = sum(k * v for k, v in histogram.items()) / 2048
    assert sum(count for count, _ in plan.runs) <= 1.01 * least


def test_nonnegative_fit_meets_the_optimality_conditions():
    rng = np.random.default_rng(3)
    matrix, wanted = rng.random((12, 30)), rng.normal(size=12)
    x = pattern_packing.nonnegative_fit(matrix, wanted)
    slope = matrix.T @ (wanted - matrix @ x)
    assert (x >= 0).all() and slope.max() < 1e-6 and abs(slope[x > 0]).max() < 1e-6


def test_token_matrices_give_documents_back(odd_docs, no_docs, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    found = defaultdict(list)
    for row in token_matrices.token_matrices(odd_docs, tokenizer_path, capacity=128).collect():
        ids = np.frombuffer(row.token_ids, f"<u{row.id_bytes}").tolist()
        assert len(ids) == 128 and row.position_resets == row.cumulative_lengths[:-1]
        for k, (doc_id, piece) in enumerate(zip(row.doc_ids, row.pieces)):
            part = ids[row.cumulative_lengths[k]:row.cumulative_lengths[k + 1]]
            found[doc_id, piece].append(part)
    for row in odd_docs.where("doc_id IS NOT NULL").collect():
        ids = document_ids(row.text, tokenizer)
        pieces = [ids[k:k + 128] for k in range(0, len(ids), 128)]
        assert all(part in found[row.doc_id, k] for k, part in enumerate(pieces))
        assert (row.doc_id, len(pieces)) not in found
    assert token_matrices.token_matrices(no_docs, tokenizer_path).count() == 0


def test_best_fit_rows_match_a_plain_search():
    rng = random.Random(5)
    sizes = [rng.randint(1, 100) for _ in range(300)]
    rooms = []
    for size in sorted(sizes, reverse=True):
        fitting = [room for room in rooms if room >= size]
        rooms.append(100 - size if not fitting else min(fitting) - size)
        if fitting:
            rooms.remove(min(fitting))
    rows = token_matrices.best_fit_rows(sizes, 100)
    assert sorted(100 - sum(sizes[k] for k in row) for row in rows) == sorted(rooms)


def grams_of(text):
    words = words_of(text.translate({k: k + 32 for k in range(65, 91)}) if text else None)
    count = max(1, len(words) - 4) if words else 0
    return frozenset(tuple(words[k:k + 5]) for k in range(count))


def test_similar_groups_match_brute_force(spark, odd_docs, no_docs):
    rng = random.Random(11)
    words = [f"v{k}" for k in range(60)]
    rows = []
    for group in range(12):
        text = [rng.choice(words) for _ in range(rng.randint(4, 90))]
        for _ in range(rng.randint(1, 9)):
            copy = list(text)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(words).upper()
            rows.append((len(rows), " ".join(copy)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").union(
        odd_docs.where("doc_id IS NOT NULL").selectExpr("doc_id + 1000", "text"))
    texts = [(row.doc_id, grams_of(row.text)) for row in docs.collect()]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            x, y = texts[a][1], texts[b][1]
            if x and y and 100 * len(x & y) >= 75 * len(x | y):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    least = {g: min(texts[k][0] for k in range(len(texts)) if group[k] == g) for g in group}
    want = Counter((doc_id, len(grams), least[group[k]]) for k, (doc_id, grams) in enumerate(texts))
    got = similarity_join.similar_groups(docs).collect()
    assert Counter(tuple(row)[:3] for row in got) == want
    kept = {row.doc_id for row in similarity_join.one_of_each_group(docs).collect()}
    assert kept == {key[2] for key in want}
    assert similarity_join.similar_groups(odd_docs).count() == odd_docs.count()
    assert similarity_join.similar_groups(no_docs).count() == 0


def test_large_buckets_are_searched_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "CHUNK", 4)
    words = [f"u{k}" for k in range(80)]
    docs = spark.createDataFrame(
        [(k, " ".join([*words[:k], f"new{k}", *words[k + 1:]])) for k in range(40)],
        "doc_id long, text string")
    assert {row.component_id for row in similarity_join.similar_groups(docs).collect()} == {0}


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 200).selectExpr("id AS a", "id - 1 AS b").where("a != 100")
    found = {row.node: row.component for row in components.connected_components(links).collect()}
    assert found == {k: 0 if k < 100 else 100 for k in range(200) if k not in (0, 100)}


def test_repeated_passages_match_brute_force(spark, odd_docs, no_docs):
    rng = random.Random(2)
    fresh = iter(range(10**6))

    def new(count):
        return [f"n{next(fresh)}" for _ in range(count)]

    shared, short = new(70), new(49)
    texts = [new(30) + shared + new(5), shared[:60] + new(80), new(40) + short, short + new(40),
             new(200), [*new(10), *shared, *new(10), *shared], [*new(5), *["same"] * 130],
             [*["same"] * 75, *new(9)]]
    rng.shuffle(texts)
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)],
                                 "doc_id long, text string")
    seen = Counter(tuple(t[k:k + 50]) for t in texts for k in range(len(t) - 49))
    want = {(doc, k + j) for doc, t in enumerate(texts) for k in range(len(t) - 49)
            if seen[tuple(t[k:k + 50])] > 1 for j in range(50)}
    rows = suffix_repeats.repeated_passages(docs).collect()
    assert {(row.doc_id, k) for row in rows for k in range(row.start, row.end)} == want
    left = Counter(w for doc, t in enumerate(texts) for k, w in enumerate(t)
                   if not any(r.later and r.doc_id == doc and r.start <= k < r.end for r in rows))
    assert set(left) == {w for t in texts for w in t}  # cutting later copies loses no word
    assert suffix_repeats.repeated_passages(odd_docs).count() > 0
    assert suffix_repeats.repeated_passages(no_docs).count() == 0


def test_one_copy_of_a_common_passage_is_not_later(spark):
    rng = random.Random(6)
    passage = [f"p{k}" for k in range(55)]
    texts = [[*(f"a{rng.random()}" for _ in range(40)), *passage, *(f"b{rng.random()}" for _ in range(40))]
             for _ in range(300)]
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)],
                                 "doc_id long, text string")
    rows = suffix_repeats.repeated_passages(docs).collect()
    assert sorted(map(tuple, rows)) == [(k, 40, 95, k > 0) for k in range(300)]


def test_passages_end_where_the_words_differ(spark):
    texts = [[*(f"{side}{k}-{j}" for j in range(9)), *(f"s{k}-{j}" for j in range(49)), f"{side}{k}"]
             for k in range(1500) for side in "ab"]
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)],
                                 "doc_id long, text string")
    assert suffix_repeats.repeated_passages(docs).count() == 0


def test_repeated_lines_are_cut_once_only(spark, odd_docs, no_docs):
    lines = [f"line {k} " + "x" * 80 for k in range(12)]
    long = "long " + "y" * 300
    docs = spark.createDataFrame([
        (1, "\n".join(lines)), (2, "\n".join(["own", *lines[2:10], "end"])), (3, long), (4, f"a\n{long}\n\nb"),
        (5, "short\nlines"), (6, "short\nlines"), (7, None), (8, "")], "doc_id long, text string")
    got = {row.doc_id: (row.text, row.removed_lines)
           for row in line_runs.without_repeated_lines(docs).collect()}
    assert got == {1: ("\n".join(lines), 0), 2: ("own\nend", 8), 3: (long, 0), 4: ("a\n\nb", 1),
                   5: ("short\nlines", 0), 6: ("short\nlines", 0), 7: (None, 0), 8: ("", 0)}
    kept = line_runs.without_repeated_lines(odd_docs)
    assert kept.count() == odd_docs.count() and set(odd_docs.columns) < set(kept.columns)
    assert line_runs.without_repeated_lines(no_docs).count() == 0


def test_every_repeated_run_of_fifty_words_is_cut(spark):
    rows, want = [], {}
    for k in range(120):
        count, words = ((2, 27), (4, 13), (3, 18), (2, 25))[k % 4]
        word = "w" if k % 4 == 3 else f"word{k}"
        block = [" ".join([f"{k}{'abcd'[j]}", *[word] * (words - 1)]) for j in range(count)]
        rows += [(2 * k, "\n".join([f"start {k}", *block, f"end {k}"])),
                 (2 * k + 1, "\n".join([f"other start {k}", *block, f"other end {k}"]))]
        want |= {2 * k: rows[-2][1], 2 * k + 1: f"other start {k}\nother end {k}"}
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.text for r in line_runs.without_repeated_lines(docs).collect()} == want


def test_blocks_repeated_within_a_text_are_cut_whole(spark):
    rows, want = [], {}
    for k in range(60):
        block = [f"{k} {j} " + "z" * (60 if k % 2 else 165) for j in range(6 if k % 2 else 4)]
        rows.append((k, "\n".join([f"top {k}", *block, f"middle {k}", *block, f"end {k}"])))
        want[k] = "\n".join([f"top {k}", *block, f"middle {k}", f"end {k}"])
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.text for r in line_runs.without_repeated_lines(docs).collect()} == want


def lines_left(texts: list[str]) -> list[list[str]]:
    """The lines with text outside of long enough runs that stood earlier, by trying every run."""
    first, gone = {}, set()
    for doc, text in enumerate(texts):
        lines = [(number, line.strip()) for number, line in enumerate(text.split("\n")) if line.strip()]
        for at in range(len(lines)):
            for size in (1, 2, 3):
                run = lines[at:at + size]
                content = tuple(line for _, line in run)
                words = sum(len(line.split()) for line in content)
                if len(run) < size or not (size == 3 or words >= 50 or sum(map(len, content)) >= 200):
                    continue
                origin, end = first.setdefault(content, ((doc, run[0][0]), run[-1][0]))
                if origin != (doc, run[0][0]):
                    gone |= {(doc, number) for number in range(run[0][0], run[-1][0] + 1)
                             if doc != origin[0] or number > end}
    return [[line for number, line in enumerate(text.split("\n"))
             if line.strip() and (doc, number) not in gone] for doc, text in enumerate(texts)]


def test_cut_lines_match_every_run_tried(spark):
    rng = random.Random(11)
    pool = ["", " ", "}", "a b", *(f"short {k}" for k in range(12)), *(f"{k} " + "m" * 110 for k in range(12)),
            *(f"{k} " + "w " * 26 for k in range(8)), *(f"{k} " + "long" * 55 for k in range(6))]
    texts = ["\n".join(rng.choice(pool) for _ in range(rng.randrange(1, 14))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = {row.doc_id: [line for line in row.text.split("\n") if line.strip()]
           for row in line_runs.without_repeated_lines(docs).collect()}
    assert [got[doc] for doc in range(len(texts))] == lines_left(texts)


def test_short_lines_with_wide_gaps_stay(spark):
    table = "Name:" + " " * 55 + "value"
    docs = spark.createDataFrame([(1, table, 1), (2, table, 2)], "doc_id long, text string, spans int")
    assert {(r.text, r.removed_lines) for r in line_runs.without_repeated_lines(docs).collect()} == \
        {(table, 0)}


def test_texts_of_many_lines(spark):
    # Every pair of 60,000 lines would take minutes; half of them are repeated further down.
    lines = [f"line {k} " + "x" * 40 for k in range(30_000)]
    docs = spark.createDataFrame([(1, "\n".join(lines + ["middle"] + lines), "x")],
                                 "doc_id long, text string, `kept.lines` string")
    row = line_runs.without_repeated_lines(docs).first()
    assert row.removed_lines == 30_000 and row.text == "\n".join(lines + ["middle"])


def test_line_quality_learns_from_labels(spark, odd_docs, no_docs):
    rng = random.Random(4)

    def text(good):
        word = (lambda: rng.choice(["tree", "river", "stone", "walks"])) if good else \
            (lambda: rng.choice(["##", "%%%", "BUY!!", "$$$"]))
        return "\n".join(" ".join(word() for _ in range(8)) for _ in range(rng.randint(1, 6)))

    docs = spark.createDataFrame([(k, text(k % 3)) for k in range(400)], "doc_id long, text string")
    labels = spark.range(400).selectExpr("id AS doc_id", "cast(id % 3 > 0 AS int) AS quality")
    rows = line_quality.scored_documents(docs, labels).where("held_out").collect()
    assert all(row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows)
    assert np.mean([row.predicted == (row.doc_id % 3 > 0) for row in rows]) > 0.95
    model = line_quality.scored_documents(odd_docs, labels.where("doc_id < 9")).collect()
    assert len(model) == odd_docs.count() and all(0 <= row.score <= 1 for row in model)
    assert line_quality.scored_documents(no_docs, labels).count() == 0


def test_line_marginals_match_enumeration():
    rng = np.random.default_rng(0)
    good, change = rng.random(7), np.exp(rng.normal(size=(2, 2)))
    starts = np.array([0, 4, 5, 7])
    got, _ = line_quality.marginals(good, change, line_quality.steps_by_length(starts))
    for a, b in zip(starts[:-1], starts[1:]):
        total, each = 0.0, np.zeros(b - a)
        for code in range(2 ** (b - a)):
            labels = [code >> k & 1 for k in range(b - a)]
            weight = np.prod([good[a + k] if y else 1 - good[a + k] for k, y in enumerate(labels)])
            weight *= np.prod([change[x, y] for x, y in zip(labels, labels[1:])])
            total += weight
            each += weight * np.array(labels)
        assert got[a:b] == pytest.approx(each / total)


def test_license_notices_with_changed_words(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([
        (1, "Some text. Released under the MIT License. More text"),
        (2, "this work is LICENSED under the\nGNU General Public License, version 3."),
        (3, "Licensed under the very same Apache License, Version 2.0"),
        (4, "licensed under nothing"), (5, None), (6, "Licensed under CC BY-NC 4.0.")],
        "doc_id long, text string")
    rows = license_scan.license_notices(docs).collect()
    assert sorted((r.doc_id, r.license, r.start, r.end, r.coverage) for r in rows) == [
        (1, "MIT", 2, 7, 1.0), (2, "GPL-3.0-only", 0, 12, 1.0), (3, "Apache-2.0", 0, 9, 1.0),
        (6, "CC-BY-NC-4.0", 0, 5, 1.0)]
    assert license_scan.license_notices(odd_docs).count() == 0
    assert license_scan.license_notices(no_docs).count() == 0


def test_common_licenses_are_told_apart(spark):
    header = ("This program is free software; you can redistribute it and/or modify it under the terms of"
              " the GNU {} License as published by the Free Software Foundation; either version {} of"
              " the License, or (at your option) any later version.")
    named = "This work is licensed under the GNU {} License, version {}"
    texts = {
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        " associated documentation files (the \"Software\"), to deal in the Software without restriction,"
        " including without limitation the rights to use, copy, modify, merge, publish, distribute,"
        " sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is"
        " furnished to do so, subject to the following conditions:": ["MIT"],
        header.format("General Public", 2): ["GPL-2.0-or-later"],
        header.format("General Public", 3): ["GPL-3.0-or-later"],
        header.format("Lesser General Public", "2.1"): ["LGPL-2.1-or-later"],
        named.format("General Public", 2): ["GPL-2.0-only"],
        named.format("General Public", 1): [],
        named.format("Lesser General Public", 3): ["LGPL-3.0-only"],
        named.format("Affero General Public", 3): ["AGPL-3.0-only"],
        "Licensed under CC BY-ND 4.0": ["CC-BY-ND-4.0"],
        "Licensed under CC BY 2.0": [],
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"
        " is hereby granted, provided that the above copyright notice and this permission notice appear in"
        " all copies.": ["ISC"],
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = defaultdict(list)
    for row in license_scan.license_notices(docs).collect():
        found[row.doc_id].append(row.license)
    assert [found[k] for k in range(len(texts))] == list(texts.values())


def test_similar_groups_in_batches_of_any_size(spark, odd_docs, monkeypatch):
    whole = {tuple(row) for row in similarity_join.similar_groups(odd_docs).collect()}
    monkeypatch.setattr(similarity_join, "BATCH_BYTES", 1)
    assert {tuple(row) for row in similarity_join.similar_groups(odd_docs).collect()} == whole


def test_pipeline_stages_keep_columns_and_drop_blank_texts(spark, odd_docs, no_docs):
    lines = "\n".join(f"line {k} of a passage that stands in two documents, once with breaks" for k in range(9))
    extra = [(50, lines), (51, lines + "\n\n"), (52, "own words\n" + lines)]
    docs = odd_docs.unionByName(
        spark.createDataFrame(extra, "doc_id long, text string"), allowMissingColumns=True).withColumns(
        {name: F.lit(1) for name in ("n_chars", "kept_lines", "removed_lines", "staying_text", "staying_row",
                                   "line_quality_score")})
    cut = corpus_pipeline.cut_repeated_lines(spark, docs, "")
    assert cut.columns == docs.columns
    texts = {row.doc_id: row.text for row in cut.where("doc_id >= 50").collect()}
    assert texts == {50: lines, 52: "own words"}
    for stage in (corpus_pipeline.cut_repeated_lines, corpus_pipeline.drop_near_copies,
                  corpus_pipeline.mix_sources):
        for rows in (docs, docs.limit(0)):
            found = stage(spark, rows, "")
            assert found.columns == docs.columns and (rows is docs) == (found.count() > 0)


def test_quality_stage_keeps_good_documents_whole(spark, tmp_path):
    # Made-up texts, of which every third is junk.
    texts = [("#### %%% BUY!! $$$" if k % 3 == 0 else "the river runs past a tree") for k in range(90)]
    rows = [*enumerate(texts), (900, None), (901, ""), (902, texts[1])]
    docs = spark.createDataFrame([(k, t, 0.5) for k, t in rows],
                                 "doc_id long, text string, line_quality_score double")
    (spark.range(90).selectExpr("id AS doc_id", "cast(id % 3 > 0 AS int) AS quality")
     .write.parquet(str(tmp_path / "labels.parquet")))
    kept = corpus_pipeline.reject_bad(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    ids = {row.doc_id for row in kept.collect()}
    assert ids - {900, 901} == {k for k in range(90) if k % 3} | {902}
    assert corpus_pipeline.reject_bad(spark, docs.limit(0), str(tmp_path)).count() == 0
