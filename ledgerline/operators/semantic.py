"""A small semantic layer: named metrics over a fact table and its dimensions.

A :class:`SemanticModel` declares the fact table, the dimensions reachable
from it by an equi-join, and named metrics as aggregate Column expressions.
:func:`metric_query` evaluates any metrics grouped by any fact or dimension
column, joining a dimension only when a requested column lives there.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.metrics import count_status, failed_count, pct_half_up, revenue
from ..schemas import COMPLETED
from .joins import broadcast_if_bounded


@dataclass
class Dimension:
    """A table joined to the facts on ``fact_key == key``; ``source`` is the
    plain scan it derives from, whose row count bounds it."""

    table: DataFrame
    key: str
    fact_key: str
    source: DataFrame | None = None


@dataclass
class SemanticModel:
    fact: DataFrame
    dimensions: Mapping[str, Dimension] = field(default_factory=dict)
    metrics: Mapping[str, Callable[[], Column]] = field(default_factory=dict)


def payment_metrics() -> dict[str, Callable[[], Column]]:
    """The business metrics of payment transactions."""
    return {
        "total_revenue": lambda: revenue(),
        "txn_count": lambda: F.count(F.lit(1)),
        "failed_txns": lambda: failed_count(),
        "completed_txns": lambda: count_status(COMPLETED),
        "failure_rate_pct": lambda: pct_half_up(failed_count(), F.count(F.lit(1))),
        "unique_customers": lambda: F.count_distinct("customer_id"),
        "avg_amount": lambda: F.sum("amount").cast("double") / F.count("amount"),
    }


def metric_query(model: SemanticModel, metrics: Sequence[str], by: Sequence[str] = (),
                 where: Column | None = None,
                 equal: Mapping[str, object] | None = None) -> DataFrame:
    """Evaluate ``metrics`` grouped by ``by`` (fact or dimension columns).

    Dimension columns are prefixed by their dimension name, as in
    ``merchant.category``; each needed dimension is left-joined once on its
    declared key, broadcast when its size is proven small. ``equal`` keeps the
    facts whose fact or dimension columns have the given values, which needn't
    be in ``by``; ``where`` is any condition on fact columns.
    """
    unknown = [m for m in metrics if m not in model.metrics]
    if unknown:
        raise KeyError(f"unknown metrics: {unknown}")
    df = model.fact
    wanted = [*by, *(equal or {})]
    for name in dict.fromkeys(col.split(".", 1)[0] for col in wanted if "." in col):
        dim = model.dimensions[name]
        side = dim.table.select(F.col(dim.key).alias(f"_{name}_key"),
                                *[F.col(c).alias(f"{name}__{c}")
                                  for c in dim.table.columns if c != dim.key])
        df = df.join(broadcast_if_bounded(side, source=dim.source),
                     df[dim.fact_key] == side[f"_{name}_key"], "left")
    if where is not None:
        df = df.where(where)
    for col, value in (equal or {}).items():
        df = df.where(F.col(col.replace(".", "__")) == F.lit(value))
    groups = [F.col(col.replace(".", "__")).alias(col.replace(".", "_")) for col in by]
    aggs = [model.metrics[m]().alias(m) for m in metrics]
    return df.groupBy(*groups).agg(*aggs) if groups else df.agg(*aggs)
