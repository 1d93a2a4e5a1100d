"""Schema evolution: detect changes against an expected schema and conform batches.

Comparing two schemas is driver-side bookkeeping on a handful of fields; the
data itself is only touched by one ``select`` that conforms it.

Severity and action per change:

* new column (nullable): LOW; FLAG_ANOMALY for floating or decimal columns,
  else ADD_TO_SCHEMA (a non-nullable new column is HIGH);
* removed expected column: BREAKING, HALT;
* integer widened to floating: HIGH, ADD_TO_SCHEMA;
* floating narrowed to integer: BREAKING, FLAG_ANOMALY;
* any other retyping: BREAKING, HALT.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.sinks import overwrite_partitions

INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)


class SchemaHalt(RuntimeError):
    """Raised when a batch has a change whose action is HALT."""


@dataclass(frozen=True)
class SchemaChange:
    column_name: str
    change: str
    severity: str
    action: str
    old_type: str | None = None
    new_type: str | None = None


def detect_changes(actual: T.StructType, expected: T.StructType) -> list[SchemaChange]:
    """Columns added, removed or retyped in ``actual`` relative to ``expected``."""
    exp = {f.name: f for f in expected.fields}
    act = {f.name: f for f in actual.fields}
    changes: list[SchemaChange] = []
    for f in actual.fields:
        if f.name not in exp:
            severity = "LOW" if f.nullable else "HIGH"
            action = "FLAG_ANOMALY" if isinstance(f.dataType, FRACTIONAL) else "ADD_TO_SCHEMA"
            changes.append(SchemaChange(f.name, "added", severity, action, None,
                                        f.dataType.simpleString()))
    for f in expected.fields:
        if f.name not in act:
            changes.append(SchemaChange(f.name, "removed", "BREAKING", "HALT",
                                        f.dataType.simpleString(), None))
            continue
        old, new = f.dataType, act[f.name].dataType
        if old == new:
            continue
        if isinstance(old, INTEGRAL) and isinstance(new, FRACTIONAL):
            change, severity, action = "widened", "HIGH", "ADD_TO_SCHEMA"
        elif isinstance(old, FRACTIONAL) and isinstance(new, INTEGRAL):
            change, severity, action = "narrowed", "BREAKING", "FLAG_ANOMALY"
        else:
            change, severity, action = "retyped", "BREAKING", "HALT"
        changes.append(SchemaChange(f.name, change, severity, action,
                                    old.simpleString(), new.simpleString()))
    return changes


def evolve_schema(df: DataFrame, expected: T.StructType,
                  overrides: Mapping[str, str] | None = None
                  ) -> tuple[DataFrame, list[SchemaChange]]:
    """Conform a batch to the expected schema under the change policy.

    Added columns are kept; each flagged column gets ``<column>_anomaly``,
    true where it is null; a HALT raises :class:`SchemaHalt` before any data
    is touched. ``overrides`` maps a column to DROP_SILENTLY to drop it.
    """
    changes = detect_changes(df.schema, expected)
    overrides = dict(overrides or {})
    halts = [c for c in changes if c.action == "HALT" and overrides.get(c.column_name) is None]
    if halts:
        raise SchemaHalt("schema change halts the load: " + ", ".join(
            f"{c.column_name} {c.change}" for c in halts))
    out = df
    for c in changes:
        if overrides.get(c.column_name) == "DROP_SILENTLY":
            out = out.drop(c.column_name)
        elif c.action == "FLAG_ANOMALY":
            out = out.withColumn(f"{c.column_name}_anomaly", F.col(c.column_name).isNull())
    return out, changes


def append_evolved(batch: DataFrame, expected: T.StructType, path: str,
                   partition_cols: Sequence[str] = (),
                   overrides: Mapping[str, str] | None = None) -> list[SchemaChange]:
    """Conform ``batch`` and append it to the table at ``path``; a HALT writes nothing."""
    conformed, changes = evolve_schema(batch, expected, overrides)
    writer = conformed.write.mode("append")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)
    return changes


def load_evolved(batch: DataFrame, expected: T.StructType, path: str, notes_path: str,
                 load_column: str, overrides: Mapping[str, str] | None = None) -> None:
    """Conform the loads in ``batch`` and store them, replacing earlier deliveries of each.

    ``load_column`` tells the loads apart and partitions both tables, so loading
    again changes nothing. The changes of each load are noted at ``notes_path``;
    :func:`migration_notes` reads them. A HALT writes nothing.
    """
    conformed, changes = evolve_schema(batch, expected, overrides)
    columns = [f.name for f in fields(SchemaChange)]
    noted = F.array(*[F.struct(*[F.lit(getattr(change, name)).cast("string").alias(name)
                                 for name in columns]) for change in changes])
    kind = "array<struct<" + ", ".join(f"{name}: string" for name in columns) + ">>"
    overwrite_partitions(conformed, path, [load_column])
    overwrite_partitions(batch.select(load_column).distinct().withColumn("changes", noted.cast(kind)),
                         notes_path, [load_column])


def migration_notes(spark: SparkSession, notes_path: str, load_column: str) -> DataFrame:
    """One row per load and changed column: what changed, how severe it is, what was done."""
    return spark.read.parquet(notes_path).select(load_column, F.inline("changes"))


def read_evolved(spark: SparkSession, path: str) -> DataFrame:
    """The whole table under the merged schema of all its batches; absent columns are null."""
    return spark.read.option("mergeSchema", True).parquet(path)


MIGRATION_OPS = ("add", "rename", "drop")


def migrate_table(df: DataFrame, steps: Sequence[tuple[str, str, str | None]]) -> DataFrame:
    """Apply ``(operation, column, argument)`` steps: add (argument: type), rename
    (argument: new name) or drop."""
    out = df
    for op, column, arg in steps:
        if op == "add":
            out = out.withColumn(column, F.lit(None).cast(arg or "string"))
        elif op == "rename":
            out = out.withColumnRenamed(column, arg)
        elif op == "drop":
            out = out.drop(column)
        else:
            raise ValueError(f"unknown migration operation {op!r}")
    return out


def migration_impact(before: DataFrame, from_version: str, to_version: str,
                     steps: Sequence[tuple[str, str, str | None]]) -> DataFrame:
    """Per step: the non-null values of the column that the step loses.

    Adds and renames lose nothing; a drop loses the column's non-null values,
    counted in one aggregate over the table before the migration.
    """
    dropped = [c for op, c, _ in steps if op == "drop"]
    counts = before.agg(*[F.count(c).alias(c) for c in dropped]).first() if dropped else {}
    rows = []
    for op, column, arg in steps:
        lost = int(counts[column]) if op == "drop" else 0
        rows.append((from_version, to_version, op, column, lost, op in ("rename", "drop")))
    return before.sparkSession.createDataFrame(
        rows, "from_version string, to_version string, operation string, column_name string, "
              "values_lost bigint, breaking boolean")
