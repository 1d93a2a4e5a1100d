"""Removing runs of lines that already stood earlier in the corpus.

A run is one long line or a few short ones. Winnowing keeps the line with the
lowest hash of every run as its fingerprint, so equal runs always share one. Only
where a fingerprint stands in several places are the runs around it compared, up
and down; where one stood earlier, the later copy's lines go.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialized

RUN_WORDS = 50  # a run of so many words is long enough, however few characters it has


def line_runs(docs: DataFrame, min_chars: int) -> DataFrame:
    """The shortest runs at every line, as ``doc_id, text_hash, fingerprint, line, hash, start, end``.

    Blank lines are passed over. A run is long enough with ``min_chars``
    characters, 50 words or three lines. Going both down and up from each line
    makes the runs inside a longer repeated passage cover it to both ends.
    ``fingerprint`` is the lowest hash of a line in the run, and ``line`` where it stands.
    """
    def size(step: int) -> str:
        enough = "({0} >= {1} OR {2} >= {3})"
        one = enough.format("chars[i]", min_chars, "words[i]", RUN_WORDS)
        two = enough.format(f"chars[i] + get(chars, i + {step})", min_chars,
                            f"words[i] + get(words, i + {step})", RUN_WORDS)
        return f"CASE WHEN {one} THEN 1 WHEN {two} THEN 2 WHEN get(chars, i + 2 * {step}) > 0 THEN 3 END"

    return (
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                    F.expr(r"filter(transform(split(text, '\n'), (x, i) -> struct(i, trim(x) AS t)),"
                           " x -> x.t != '')").alias("lines"))
        .where(F.size("lines") > 0)
        .select("doc_id", "text_hash", F.col("lines.i").alias("numbers"),
                F.expr("transform(lines, x -> xxhash64(x.t))").alias("hashes"),
                F.expr("transform(lines, x -> length(x.t))").alias("chars"),
                F.expr(r"transform(lines, x -> regexp_count(x.t, '[^\\x20\\x09-\\x0D]+'))").alias("words"))
        .withColumn("places", F.expr("sequence(0, size(chars) - 1)"))
        # A run as one number, four times its first line plus its lines; null if too short.
        .withColumns({"down": F.expr(f"transform(places, i -> 4 * i + {size(1)})"),
                      "up": F.expr(f"transform(transform(places, i -> struct(i, {size(-1)} AS n)),"
                                   " r -> 4 * (r.i - r.n + 1) + r.n)")})
        .withColumn("runs", F.expr("array_distinct(filter(concat(down, up), r -> r IS NOT NULL))"))
        .withColumn("runs", F.expr("""transform(runs, r -> struct(
            r div 4 AS first, slice(hashes, (r div 4) + 1, r % 4) AS hashes))"""))
        .select("doc_id", "text_hash", F.expr("""explode(transform(runs, r -> struct(
            array_min(r.hashes) AS fingerprint,
            numbers[r.first + array_position(r.hashes, array_min(r.hashes)) - 1] AS line,
            xxhash64(r.hashes) AS hash,
            numbers[r.first] AS start, numbers[r.first + size(r.hashes) - 1] AS end)))""").alias("run"))
        .select("doc_id", "text_hash", "run.*"))


def runs_at_matches(runs: DataFrame) -> DataFrame:
    """The ``runs`` whose fingerprint stands in several places of the corpus.

    Before the shuffle, neighbouring runs with one fingerprint become one row, and
    so do a task's copies of a common line.
    """
    place = F.xxhash64("doc_id", "text_hash", "line")
    matches = (runs.groupBy("fingerprint").agg(F.min(place).alias("one"), F.max(place).alias("other"))
               .where("one != other").select("fingerprint"))
    return runs.join(matches, "fingerprint").drop("fingerprint", "line")


def repeated_spans(docs: DataFrame, min_chars: int = 200) -> DataFrame:
    """``doc_id, text_hash, start, end``: line spans that stood earlier in the corpus.

    Earlier means a smaller ``doc_id`` (null last), or a line further up in
    the same text. The first place of a run is never part of its own span.
    """
    runs = materialized(runs_at_matches(materialized(line_runs(docs, min_chars), "line-runs")),
                        "matched-runs")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash", "start", "end")
    first = (runs.groupBy("hash").agg(F.min(place).alias("origin"), F.count("*").alias("places"))
             .where("places > 1").select("hash", "origin"))
    same = (F.col("doc_id").eqNullSafe(F.col("origin.doc_id"))
            & (F.col("text_hash") == F.col("origin.text_hash")))
    return (runs.join(first, "hash")
            .where(~same | (F.col("start") != F.col("origin.start")))
            .select("doc_id", "text_hash",
                    F.when(same, F.greatest("start", F.col("origin.end") + 1)).otherwise(F.col("start"))
                    .alias("start"), "end")
            .where("start <= end"))


def without_repeated_lines(docs: DataFrame, min_chars: int = 200) -> DataFrame:
    """``docs`` with later copies of line runs cut from ``text``, and ``removed_lines``.

    All rows and columns stay; a text whose every line stood earlier becomes
    empty. Any repeated run of lines goes that has ``min_chars`` characters, 50
    words or three lines, also within one text; shorter ones stay. The first copy of a
    line always stays. Rows that agree in doc_id and text count as one document and are
    treated alike. Null and empty texts are
    unchanged. ``removed_lines`` replaces a column of that name.
    """
    spans = (repeated_spans(docs.select("doc_id", "text"), min_chars).groupBy("doc_id", "text_hash")
             .agg(F.collect_set(F.struct("start", "end")).alias("spans"))
             .withColumn("gone", F.expr(
                 "array_distinct(flatten(transform(spans, s -> sequence(s.start, s.end))))")))
    rows = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"))
    found = rows.join(spans, F.col("row.doc_id").eqNullSafe(F.col("doc_id"))
                      & (F.xxhash64("row.text") == F.col("text_hash")), "left")
    # Twice the number of each line, plus one if it goes, in the order of the lines.
    marks = F.expr(r"""array_sort(concat(
        transform(array_except(sequence(0, size(split(row.text, '\n')) - 1), gone), i -> 2 * i),
        transform(gone, i -> 2 * i + 1)))""")
    lines = F.arrays_zip(F.split("row.text", "\n").alias("line"), marks.alias("mark"))
    kept = F.transform(F.filter(lines, lambda x: x["mark"] % 2 == 0), lambda x: x["line"])
    text = F.when(F.col("gone").isNotNull(), F.array_join(kept, "\n")).otherwise(F.col("row.text"))
    columns = [(text if name == "text" else F.col("row").getField(name)).alias(name)
               for name in docs.columns if name != "removed_lines"]
    return found.select(*columns, F.when(F.col("gone").isNotNull(), F.size("gone")).otherwise(0)
                        .alias("removed_lines"))
