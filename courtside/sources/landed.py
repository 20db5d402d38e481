"""Landed extracts: read by format, fix column-name case, pick columns.

Extracts are matched to declared tables by column name (ignoring case):
extra columns are dropped and a missing declared column fails the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.schemas import PLAYER_LOG_ALLOWLIST, TableSpec

LANDED_TABLES = ("teams", "team_game_logs", "player_game_logs",
                 "entity_vectors", "summary_cache", "questions")


def landed_path(root: str, name: str) -> str:
    """Path of a landed table inside a landing folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed Parquet table of a landing folder."""
    return spark.read.parquet(landed_path(root, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def read_optional(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """A landed table, or None when it was never landed.

    Only a missing path counts as absent; any other read error propagates.
    """
    path = landed_path(root, name)
    if not path_exists(spark, path):
        return None
    return spark.read.parquet(path)


def read_extract(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read an extract in CSV, JSON or Parquet.

    CSV is read by header with every column as text, so extra or reordered
    columns are harmless; JSON values are read as text too.  Types are applied
    when conforming (see ``text_fields_typed``).
    """
    if fmt == "csv":
        return spark.read.csv(path, header=True, inferSchema=False, escape='"',
                              multiLine=True, nullValue="")
    if fmt == "json":
        return spark.read.json(path, primitivesAsString=True)
    return spark.read.format(fmt).load(path)


def text_fields_typed(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Columns that arrive as text, made ready for ``conform``: empty text is NULL, a count may be written '12.0'.

    A count with a fraction other than zero fails the job.
    """
    whole = {c.name.upper() for c in spec.columns if c.dtype.simpleString() == "bigint"}

    def typed(field) -> Column:
        value = F.col(f"`{field.name}`")
        if field.dataType.simpleString() != "string":
            return value
        value = F.when(value != "", value)
        if field.name.upper() in whole:
            number = value.cast("decimal(38,6)")
            value = F.when(number.isNull() | (number == F.floor(number)), number.cast("long")).otherwise(
                F.raise_error(F.concat(F.lit(f"{field.name} is not a whole number: "), value)).cast("long"))
        return value.alias(field.name)

    return df.select(*[typed(field) for field in df.schema.fields])


def normalize_columns(df: DataFrame) -> DataFrame:
    """Upper-case every column name; idempotent, values untouched."""
    return df.toDF(*[c.upper() for c in df.columns])


def keep_columns(df: DataFrame, allowlist: Sequence[str] = PLAYER_LOG_ALLOWLIST) -> DataFrame:
    """Allowlisted columns that exist, in allowlist order; absent ones skipped."""
    present = set(df.columns)
    return df.select(*[c for c in allowlist if c in present])


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Drop columns; absent names are ignored."""
    return df.drop(*names)


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Columns of ``spec`` by name (any case), in declared order, cast.

    ANSI casts make a value that is not of the declared type fail the job.
    """
    by_upper = {c.upper(): c for c in df.columns}
    missing = [c.name for c in spec.columns if c.name.upper() not in by_upper]
    if missing:
        raise ValueError(f"{spec.name}: extract lacks declared columns {missing}")
    return df.select(*[F.col(f"`{by_upper[c.name.upper()]}`").cast(c.dtype).alias(c.name)
                       for c in spec.columns])
