"""Data-quality checks: declared schema, NOT NULL counts and repeated keys.

Every check is one aggregate pass over the table; only counts leave the
executors.  ``enforce`` instead fails the job that writes a bad row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.schemas import TableSpec


def _same_type(a: T.DataType, b: T.DataType) -> bool:
    return a.simpleString() == b.simpleString()


def violations(df: DataFrame, spec: TableSpec) -> list[tuple[str, Column]]:
    """(rule, condition) pairs; a condition is true when a row breaks the rule.

    Rules cover NOT NULL, text length, vector size and castability to the
    declared type.  Declared columns absent from ``df`` are skipped here and
    reported by ``missing_columns``.
    """
    by_upper = {c.upper(): c for c in df.columns}
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    rules: list[tuple[str, Column]] = []
    for col in spec.columns:
        name = by_upper.get(col.name.upper())
        if name is None:
            continue
        value = F.col(f"`{name}`")
        if not col.nullable:
            rules.append((f"{col.name} is NULL", value.isNull()))
        if not _same_type(types[name], col.dtype):
            rules.append((f"{col.name} is not {col.dtype.simpleString()}",
                          value.isNotNull() & value.try_cast(col.dtype).isNull()))
        if col.max_length is not None:
            rules.append((f"{col.name} longer than {col.max_length}",
                          F.coalesce(F.length(value.cast("string")) > col.max_length, F.lit(False))))
        if col.vector_size is not None:
            rules.append((f"{col.name} size is not {col.vector_size}",
                          value.isNotNull() & (F.size(value) != col.vector_size)))
    return rules


def missing_columns(df: DataFrame, spec: TableSpec) -> list[str]:
    present = {c.upper() for c in df.columns}
    return [c.name for c in spec.columns if c.name.upper() not in present]


def bad_row(df: DataFrame, spec: TableSpec) -> Column:
    """True for a row breaking any rule of ``spec``."""
    rules = violations(df, spec)
    if not rules:
        return F.lit(False)
    cond = rules[0][1]
    for _, c in rules[1:]:
        cond = cond | c
    return cond


def schema_report(df: DataFrame, spec: TableSpec, table_name: str | None = None) -> DataFrame:
    """One row: table_name, rows, bad_rows, accepted."""
    missing = missing_columns(df, spec)
    agg = df.agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(bad_row(df, spec)).alias("bad_rows"))
    return agg.select(F.lit(table_name or spec.name).alias("table_name"),
                      F.col("rows"), F.col("bad_rows"),
                      ((F.col("bad_rows") == 0) & F.lit(not missing)).alias("accepted"))


def enforce(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Pass rows through unchanged; the job fails on the first bad row."""
    missing = missing_columns(df, spec)
    if missing:
        raise ValueError(f"{spec.name}: missing declared columns {missing}")
    checks = violations(df, spec)
    if not checks:
        return df
    message = F.lit(None).cast("string")
    for rule, cond in reversed(checks):
        message = F.when(cond, F.lit(f"{spec.name}: {rule}")).otherwise(message)
    guard = F.when(message.isNull(), F.lit(True)).otherwise(F.raise_error(message))
    return df.filter(guard)


def not_null_counts(df: DataFrame, model: str, columns: Sequence[str]) -> DataFrame:
    """Rows (model, column_name, null_count, passed) for each column, one pass."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = agg.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("null_count"))
        for c in columns])).alias("s"))
    return stacked.select(F.lit(model).alias("model"), "s.column_name", "s.null_count",
                          (F.col("s.null_count") == 0).alias("passed"))


def key_text(keys: Sequence[str]) -> Column:
    """Key parts as text, declared order, joined by '|', NULL as empty text."""
    return F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])


def _distinct_rows(df: DataFrame, keys: Sequence[str], bad: Column | None = None) -> DataFrame:
    """Distinct whole rows: their keys, ``_n`` copies, and ``_bad`` where ``bad`` holds.

    Only keys and 128 bits of hashes stand for a row, so a wide table costs
    little more shuffle than its keys do.  Nested columns are compared as they are.
    """
    nested = [f.name for f in df.schema if isinstance(f.dataType, (T.ArrayType, T.StructType)) and f.name not in keys]
    plain = [F.col(c) for c in df.columns if c not in keys and c not in nested]
    # Hashing passes over NULLs, so where they are is hashed too.
    marks = [F.xxhash64(F.lit(seed), *plain, *[c.isNull() for c in plain]).alias(f"_mark{seed}") for seed in (1, 2)]
    rows = df.select(*keys, *nested, *marks, (F.lit(False) if bad is None else bad).alias("_bad"))
    return rows.groupBy(*keys, *nested, "_mark1", "_mark2").agg(F.count(F.lit(1)).alias("_n"), F.max("_bad").alias("_bad"))


def duplicate_keys(df: DataFrame, keys: Sequence[str], table_name: str) -> DataFrame:
    """Key values held by more than one row, with their rows and distinct whole rows."""
    keys = list(keys)
    groups = _distinct_rows(df, keys).groupBy(*keys).agg(
        F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")).filter(F.col("row_count") > 1)
    return groups.select(F.lit(table_name).alias("table_name"), key_text(keys).alias("key_value"),
                         F.col("row_count").cast("long"), F.col("distinct_rows").cast("long"))


def repeat_summary(df: DataFrame, keys: Sequence[str], table_name: str,
                   spec: TableSpec | None = None) -> DataFrame:
    """One row: rows, distinct_rows, repeated_keys, conflicting_keys, and
    with ``spec`` also bad_rows, all from one scan.

    Whether a row breaks the schema depends only on its values, so the flag
    travels through the whole-row grouping.
    """
    keys = list(keys)
    rows = _distinct_rows(df, keys, None if spec is None else bad_row(df, spec))
    groups = rows.groupBy(*keys).agg(
        F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(F.col("_bad"), F.col("_n")).otherwise(F.lit(0))).alias("_bad_rows"))
    out = groups.agg(
        F.coalesce(F.sum("row_count"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum("distinct_rows"), F.lit(0)).cast("long").alias("distinct_rows"),
        F.count_if(F.col("row_count") > 1).alias("repeated_keys"),
        F.count_if(F.col("distinct_rows") > 1).alias("conflicting_keys"),
        F.coalesce(F.sum("_bad_rows"), F.lit(0)).cast("long").alias("bad_rows"),
    ).select(F.lit(table_name).alias("table_name"), "*")
    return out if spec is not None else out.drop("bad_rows")
