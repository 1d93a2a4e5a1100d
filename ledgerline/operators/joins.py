"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is ever shipped to every executor.
# A few million short rows stay well inside executor memory; anything larger
# falls back to a shuffle join, where adaptive execution splits skewed keys.
MAX_BROADCAST_ROWS = 2_000_000

# Row counts of scanned sources, each counted up to a limit, keyed by their input
# files and that limit: a source's files do not change under a running job, so
# each is counted once per process.
_SOURCE_ROWS: dict[tuple[tuple[str, ...], int], int] = {}


def _source_rows(source: DataFrame, max_rows: int) -> int:
    key = tuple(sorted(source.inputFiles())), max_rows
    if key not in _SOURCE_ROWS:
        _SOURCE_ROWS[key] = source.limit(max_rows + 1).count()
    return _SOURCE_ROWS[key]


def broadcast_if_bounded(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
                         source: DataFrame | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only when it provably has at most ``max_rows`` rows.

    ``source`` is a plain scan that ``df`` is derived from without adding
    rows (filters, projections, deduplication); counting it reads Parquet
    footers only. Without a source, ``df`` itself is counted, stopping after
    ``max_rows + 1`` rows. Larger sides are left to a shuffle join.
    """
    if source is not None:
        rows = _source_rows(source, max_rows)
    else:
        rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df
