"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, base_dir)`` and returns a DataFrame that is
written before the next one reads it, so a lost executor costs no more than the
current stage. All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import jobs
from ledgerline.llm.line_quality import good_documents
from ledgerline.llm.line_runs import without_repeated_lines
from ledgerline.llm.mixing import repeated_documents
from ledgerline.llm.pattern_packing import packed_pieces
from ledgerline.llm.similarity_join import one_of_each_group
from ledgerline.session import materialized
from ledgerline.sources.tables import read_table


def reject_bad(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents whose text mostly lies in bad lines."""
    return good_documents(docs, read_table(spark, base_dir, "labels"))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut runs of lines that stood in earlier documents; drop documents with nothing else."""
    row = F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("document")
    cut = without_repeated_lines(docs.select("doc_id", "text", row))
    changed = F.col("removed_lines") > 0
    new = {"text": F.col("text"),
           "n_chars": F.when(changed, F.length("text").cast("long")).otherwise(F.col("document.n_chars"))}
    return (cut.where(~changed | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
            .select(*[new.get(name, F.col("document").getField(name)).alias(name)
                      for name in docs.columns]))


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat documents so that the sources reach their weights."""
    return repeated_documents(docs, jobs.SOURCE_WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Place every document in training sequences."""
    return packed_pieces(docs, jobs.tokenizer_path())


STAGES = [
    ("quality", reject_bad),
    ("repeated lines", cut_repeated_lines),
    ("near copies", drop_near_copies),
    ("mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the ``documents`` in ``base_dir``."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialized(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, base_dir)
