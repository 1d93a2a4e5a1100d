"""Profiling, distribution drift and value-set drift.

Wide profiles are one aggregate over the table followed by ``inline`` to
long form. Drift statistics are computed from per-value counts, which Spark
aggregates map-side; only a few scalars ever reach the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.stats import chi2_upper_tail, ks_critical
from ..session import materialized

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)


def _long_form(one_row: DataFrame, structs: list[Column]) -> DataFrame:
    return one_row.select(F.inline(F.array(*structs)))


def null_rates(df: DataFrame) -> DataFrame:
    """Null count and percent of nulls for every column (empty text is not null)."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    return _long_form(agg, [
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"),
                 F.try_divide(F.col(f"_n{i}") * 100.0, F.col("_rows")).alias("null_pct"))
        for i, c in enumerate(cols)])


def profile_table(df: DataFrame) -> DataFrame:
    """Per column: type, rows, non-null and exact distinct counts, min, max, mean.

    Minimum and maximum follow the column's own ordering and are written as
    text in Spark's standard cast form; the mean is given for numeric columns.
    Exact distinct counts come from one stacked (column, value) aggregate,
    whose partial aggregation removes repeats before the shuffle, instead of
    one distinct aggregate per column.
    """
    df = materialized(df, "profiled")
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f.name)
        aggs += [F.count(c).alias(f"_nn{i}"),
                 F.min(c).cast("string").alias(f"_min{i}"),
                 F.max(c).cast("string").alias(f"_max{i}")]
        mean = (F.sum(c).cast("double") / F.count(c)) if isinstance(f.dataType, NUMERIC_TYPES) \
            else F.lit(None).cast("double")
        aggs.append(mean.alias(f"_mean{i}"))
    stats = _long_form(df.agg(*aggs), [
        F.struct(F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col("_rows").alias("row_count"),
                 F.col(f"_nn{i}").alias("non_null_count"),
                 F.col(f"_min{i}").alias("min_value"),
                 F.col(f"_max{i}").alias("max_value"),
                 F.col(f"_mean{i}").alias("mean"))
        for i, f in enumerate(fields)])
    distinct = (value_counts(df, [f.name for f in fields])
                .groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count")))
    return (stats.join(F.broadcast(distinct), "column_name", "left")
                 .select("column_name", "data_type", "row_count", "non_null_count",
                         F.coalesce("distinct_count", F.lit(0)).alias("distinct_count"),
                         "min_value", "max_value", "mean"))


def approx_distinct_profile(df: DataFrame, rsd: float = 0.02,
                            exact_below: int = 1000) -> DataFrame:
    """Approximate distinct non-null counts per column, plus the exact row count.

    A HyperLogLog++ sketch per column keeps the cost flat for wide tables.
    Columns whose estimate is small get a second, exact count: their few
    distinct values collapse in the map-side partial aggregate, so this pass
    is cheap and makes small counts exact.
    """
    cols = df.columns
    est = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.approx_count_distinct(c, rsd).alias(f"_a{i}") for i, c in enumerate(cols)]
                 ).first()
    small = [c for i, c in enumerate(cols) if est[f"_a{i}"] <= exact_below]
    exact = {}
    if small:
        row = df.agg(*[F.count_distinct(c).alias(c) for c in small]).first()
        exact = {c: row[c] for c in small}
    values = [(c, int(est["_rows"]), int(exact.get(c, est[f"_a{i}"]))) for i, c in enumerate(cols)]
    return df.sparkSession.createDataFrame(
        values, "column_name string, row_count bigint, approx_distinct bigint")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows per distinct non-null value of each column, exact comparison."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns])).alias("_p")).select("_p.*")
    return (stacked.where(F.col("value").isNotNull())
                   .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("value_count")))


def column_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of each column pair (earlier column first), one pass.

    Only rows where both values are present count; fewer than two such rows
    or a constant side give null.
    """
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    aggs = []
    for k, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        x = F.when(both, F.col(a).cast("double"))
        y = F.when(both, F.col(b).cast("double"))
        aggs += [F.count_if(both).alias(f"_n{k}"), F.corr(x, y).alias(f"_r{k}"),
                 F.stddev_pop(x).alias(f"_sx{k}"), F.stddev_pop(y).alias(f"_sy{k}")]
    one = df.agg(*aggs)

    def ok(k: int) -> Column:
        return ((F.col(f"_n{k}") >= 2) & (F.col(f"_sx{k}") > 0)
                & (F.col(f"_sy{k}") > 0) & ~F.isnan(F.col(f"_r{k}")))

    return _long_form(one, [
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                 F.col(f"_n{k}").alias("pairs"),
                 F.when(ok(k), F.col(f"_r{k}")).alias("correlation"))
        for k, (a, b) in enumerate(pairs)])


# --- drift ----------------------------------------------------------------------------


def _side_counts(ref: Column, cur: Column, ref_df: DataFrame, cur_df: DataFrame) -> DataFrame:
    """One row per distinct non-null value with its count on each side."""
    both = (ref_df.select(ref.alias("v"), F.lit(0).alias("side"))
                  .unionByName(cur_df.select(cur.alias("v"), F.lit(1).alias("side")))
                  .where(F.col("v").isNotNull()))
    return both.groupBy("v").agg(F.count_if(F.col("side") == 0).alias("a"),
                                 F.count_if(F.col("side") == 1).alias("b"))


# Distinct values handled by one task when running totals are computed.
VALUES_PER_BUCKET = 200_000


def ks_from_counts(counts: DataFrame, buckets: int | None = None
                   ) -> tuple[float | None, int, int]:
    """Exact two-sample Kolmogorov-Smirnov distance from per-value counts.

    ``counts`` has one row per distinct value ``v`` (orderable as a double)
    with its counts ``a`` and ``b`` on the two sides. The largest gap between
    the empirical distribution functions needs running totals in value order.
    Values are cut into ranges at approximate quantiles, about
    ``VALUES_PER_BUCKET`` distinct values each unless ``buckets`` is given;
    each range's running totals are computed in its own task and shifted by
    the totals of all earlier ranges (one number per range), so no task ever
    holds more than one range.
    """
    totals = counts.agg(F.sum("a").alias("n"), F.sum("b").alias("m"),
                        F.count(F.lit(1)).alias("k")).first()
    n, m = int(totals["n"] or 0), int(totals["m"] or 0)
    if n == 0 or m == 0:
        return None, n, m
    if buckets is None:
        buckets = min(1024, max(1, -(-int(totals["k"]) // VALUES_PER_BUCKET)))
    key = F.col("v").cast("double")
    bounds = []
    if buckets > 1:
        probs = [i / buckets for i in range(1, buckets)]
        found = counts.agg(F.percentile_approx(key, probs, 10_000).alias("q")).first()["q"]
        bounds = sorted(set(found or []))
    bound_arr = F.array(*[F.lit(float(b)) for b in bounds]) if bounds else \
        F.array().cast("array<double>")
    bucketed = counts.withColumn("bucket", F.size(F.filter(bound_arr, lambda b: b < key)))
    per_bucket = bucketed.groupBy("bucket").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    offsets_a, offsets_b, run_a, run_b = {}, {}, 0, 0
    for row in sorted(per_bucket.collect(), key=lambda r: r["bucket"]):
        offsets_a[row["bucket"]], offsets_b[row["bucket"]] = run_a, run_b
        run_a += row["a"]
        run_b += row["b"]
    off_a = F.create_map(*[x for k, v in offsets_a.items() for x in (F.lit(k), F.lit(v))])
    off_b = F.create_map(*[x for k, v in offsets_b.items() for x in (F.lit(k), F.lit(v))])
    w = Window.partitionBy("bucket").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    gaps = bucketed.select(
        F.abs((off_a[F.col("bucket")] + F.sum("a").over(w)) / n
              - (off_b[F.col("bucket")] + F.sum("b").over(w)) / m).alias("gap"))
    stat = gaps.agg(F.max("gap")).first()[0]
    return (float(stat) if stat is not None else None), n, m


def ks_distance(ref_df: DataFrame, cur_df: DataFrame, column: str | Column,
                buckets: int | None = None) -> tuple[float | None, int, int]:
    """Exact two-sample Kolmogorov-Smirnov distance and the two sample sizes."""
    col = F.col(column) if isinstance(column, str) else column
    return ks_from_counts(materialized(_side_counts(col, col, ref_df, cur_df), "value-counts"), buckets)


def chi_square_from_counts(counts: DataFrame) -> DataFrame:
    """Per column: chi-square statistic of the two sides' value counts and the
    number of distinct values, from (column_name, value, a, b) counts."""
    sums = counts.groupBy("column_name").agg(F.sum("a").alias("n"), F.sum("b").alias("m"),
                                             F.count(F.lit(1)).alias("k"))
    joined = counts.join(F.broadcast(sums), "column_name")
    total = F.col("n") + F.col("m")
    row_total = F.col("a") + F.col("b")
    ea = row_total * F.col("n") / total
    eb = row_total * F.col("m") / total
    # A side with no rows has zero expected counts; its statistic stays null.
    term = F.try_divide(F.pow(F.col("a") - ea, 2), ea) + F.try_divide(F.pow(F.col("b") - eb, 2), eb)
    return joined.groupBy("column_name", "n", "m", "k").agg(F.sum(term).alias("statistic"))


def chi_square(ref_df: DataFrame, cur_df: DataFrame, column: str
               ) -> tuple[float | None, int, float | None]:
    """Chi-square statistic of two samples' value counts, degrees of freedom
    (values - 1) and the upper-tail p-value."""
    counts = _side_counts(F.col(column), F.col(column), ref_df, cur_df).select(
        F.lit(column).alias("column_name"), "v", "a", "b")
    row = chi_square_from_counts(counts).first()
    if row is None or not row["n"] or not row["m"]:
        return None, 0, None
    dof = int(row["k"]) - 1
    return float(row["statistic"]), dof, chi2_upper_tail(float(row["statistic"]), dof) \
        if dof > 0 else None


def stacked_value_counts(df: DataFrame, side: Column, numeric: Sequence[str],
                         categorical: Sequence[str]) -> DataFrame:
    """Per column and distinct non-null value, its count on each side, in one pass.

    ``side`` is 0 for reference rows, 1 for current rows and null for rows in
    neither. Numeric values are kept as doubles (for ordering), categorical
    ones as text.
    """
    parts = ([F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("num"),
                       F.lit(None).cast("string").alias("txt")) for c in numeric]
             + [F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("double").alias("num"),
                         F.col(c).cast("string").alias("txt")) for c in categorical])
    rows = (df.select(side.alias("_side"), F.explode(F.array(*parts)).alias("_p"))
              .where(F.col("_side").isNotNull())
              .select("_side", "_p.*")
              .where(F.col("num").isNotNull() | F.col("txt").isNotNull()))
    return rows.groupBy("column_name", "num", "txt").agg(
        F.count_if(F.col("_side") == 0).alias("a"), F.count_if(F.col("_side") == 1).alias("b"))


def distribution_drift_by(df: DataFrame, side: Column, numeric: Sequence[str],
                          categorical: Sequence[str], alpha: float = 0.05,
                          dataset_share: float = 0.5) -> DataFrame:
    """Per-column drift of current rows (``side`` 1) against reference rows (0).

    Numbers get the exact Kolmogorov-Smirnov distance and drift when it
    exceeds 1.358 x sqrt((n + m) / (n m)); categories get the chi-square test
    and drift when p < ``alpha``. The dataset drifts when at least
    ``dataset_share`` of the columns drift. The table is read once: every
    statistic comes from one per-value count table, written to the
    checkpoint folder when one is set.
    """
    spark = df.sparkSession
    counts = materialized(stacked_value_counts(df, side, numeric, categorical), "value-counts")
    rows = []
    for c in numeric:
        stat, n, m = ks_from_counts(counts.where(F.col("column_name") == c)
                                    .select(F.col("num").alias("v"), "a", "b"))
        crit = ks_critical(n, m)
        rows.append((c, "kolmogorov_smirnov", stat, None,
                     bool(stat is not None and crit is not None and stat > crit)))
    chi = {}
    if categorical:
        cat_counts = counts.where(F.col("column_name").isin(*categorical)).select(
            "column_name", F.col("txt").alias("v"), "a", "b")
        chi = {r["column_name"]: r for r in chi_square_from_counts(cat_counts).collect()}
    for c in categorical:
        r = chi.get(c)
        if r is None or not r["n"] or not r["m"]:
            rows.append((c, "chi_square", None, None, False))
            continue
        stat, dof = float(r["statistic"]), int(r["k"]) - 1
        p = chi2_upper_tail(stat, dof) if dof > 0 else None
        rows.append((c, "chi_square", stat, p, bool(p is not None and p < alpha)))
    drifted = sum(1 for r in rows if r[4])
    verdict = bool(rows) and drifted >= dataset_share * len(rows)
    return spark.createDataFrame(
        [r + (verdict,) for r in rows],
        "column_name string, test string, statistic double, p_value double, "
        "drifted boolean, dataset_drifted boolean")


def distribution_drift(ref_df: DataFrame, cur_df: DataFrame, numeric: Sequence[str],
                       categorical: Sequence[str], alpha: float = 0.05,
                       dataset_share: float = 0.5) -> DataFrame:
    """Per-column drift between two separate tables (see :func:`distribution_drift_by`)."""
    cols = list(numeric) + list(categorical)
    both = (ref_df.select(*cols, F.lit(0).alias("_side"))
                  .unionByName(cur_df.select(*cols, F.lit(1).alias("_side"))))
    return distribution_drift_by(both, F.col("_side"), numeric, categorical, alpha,
                                 dataset_share)


def value_set_drift(ref_df: DataFrame, cur_df: DataFrame, columns: Sequence[str],
                    dataset_share: float = 0.5) -> DataFrame:
    """Columns whose set of distinct non-null values differs between two periods.

    All columns are stacked into (column, value, side) and aggregated once per
    (column, value); a value seen on one side only counts for that side.
    """
    def stacked(df: DataFrame, side: int) -> DataFrame:
        return df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
            for c in columns])).alias("_p")).select("_p.*", F.lit(side).alias("side"))

    pairs = (stacked(ref_df, 0).unionByName(stacked(cur_df, 1))
             .where(F.col("value").isNotNull())
             .groupBy("column_name", "value")
             .agg(F.max(F.col("side") == 0).alias("in_ref"), F.max(F.col("side") == 1).alias("in_cur")))
    per_col = pairs.groupBy("column_name").agg(
        F.count_if(F.col("in_ref") & ~F.col("in_cur")).alias("only_in_reference"),
        F.count_if(~F.col("in_ref") & F.col("in_cur")).alias("only_in_current"))
    names = ref_df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    full = (names.join(per_col, "column_name", "left")
                 .select("column_name",
                         F.coalesce("only_in_reference", F.lit(0)).alias("only_in_reference"),
                         F.coalesce("only_in_current", F.lit(0)).alias("only_in_current"))
                 .withColumn("drifted", (F.col("only_in_reference") > 0)
                             | (F.col("only_in_current") > 0)))
    # One row per column: the share is taken over this tiny table.
    everything = Window.partitionBy(F.lit(0))
    share = F.avg(F.col("drifted").cast("double")).over(everything)
    return (full.withColumn("drift_share", share)
                .withColumn("dataset_drifted", F.col("drift_share") >= dataset_share))


def new_values(df: DataFrame, column: str, date_col: str, since: str | dt.date) -> DataFrame:
    """Values of ``column`` seen on or after ``since`` but never before it."""
    start = F.lit(since).cast("date")
    is_cur = F.col(date_col) >= start
    return (df.where(F.col(column).isNotNull())
              .groupBy(column)
              .agg(F.min(F.when(is_cur, F.col(date_col))).alias("first_seen"),
                   F.count_if(is_cur).alias("txn_count"),
                   F.count_if(~is_cur).alias("_before"))
              .where((F.col("txn_count") > 0) & (F.col("_before") == 0))
              .drop("_before"))


def _null_pct(profile_row: dict, i: int) -> float | None:
    rows = profile_row["_rows"]
    return profile_row[f"_null{i}"] * 100.0 / rows if rows else None


def compare_datasets(real: DataFrame, synthetic: DataFrame, columns: Sequence[str],
                     mean_columns: Sequence[str], ks_columns: Sequence[str]) -> DataFrame:
    """Side-by-side null rate, cardinality, mean and KS distance per column."""
    def profile(df: DataFrame) -> dict:
        row = df.agg(F.count(F.lit(1)).alias("_rows"), *[
            x for i, c in enumerate(columns) for x in (
                F.count_if(F.col(c).isNull()).alias(f"_null{i}"),
                F.count_distinct(c).alias(f"_d{i}"),
                (F.sum(F.col(c)).cast("double") / F.count(F.col(c)) if c in mean_columns
                 else F.lit(None).cast("double")).alias(f"_mean{i}"))]).first()
        return row.asDict()

    real = materialized(real.select(*columns), "real")
    synthetic = materialized(synthetic.select(*columns), "synthetic")
    r, s = profile(real), profile(synthetic)
    out = []
    for i, c in enumerate(columns):
        ks = None
        if c in ks_columns:
            key = F.unix_date(F.col(c)) if dict(real.dtypes)[c] == "date" else F.col(c)
            ks, _, _ = ks_distance(real.select(key.alias("_v")), synthetic.select(key.alias("_v")),
                                   "_v")
        out.append((c, _null_pct(r, i), _null_pct(s, i), r[f"_d{i}"], s[f"_d{i}"], r[f"_mean{i}"], s[f"_mean{i}"], ks))
    return real.sparkSession.createDataFrame(
        out, "column_name string, real_null_pct double, synthetic_null_pct double, "
             "real_distinct bigint, synthetic_distinct bigint, real_mean double, "
             "synthetic_mean double, ks_distance double")
