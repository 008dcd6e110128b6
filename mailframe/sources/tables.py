"""Parquet tables: the email table with its declared schema, and result sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailframe.schema import EMAIL_COLUMNS, EMAIL_SCHEMA


class SchemaMismatch(ValueError):
    """Stored data does not have the declared columns and types."""


def _strip_nullability(dt: T.DataType) -> T.DataType:
    if isinstance(dt, T.StructType):
        return T.StructType(
            [T.StructField(f.name, _strip_nullability(f.dataType), True) for f in dt.fields]
        )
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(_strip_nullability(dt.elementType), True)
    if isinstance(dt, T.MapType):
        return T.MapType(_strip_nullability(dt.keyType), _strip_nullability(dt.valueType), True)
    return dt


def check_schema(found: T.StructType, declared: T.StructType) -> None:
    """Raise SchemaMismatch unless both schemas have the same columns and types.

    Nullability is not compared: Parquet writers differ in what they record.
    """
    want = {f.name: _strip_nullability(f.dataType) for f in declared.fields}
    have = {f.name: _strip_nullability(f.dataType) for f in found.fields}
    missing = sorted(set(want) - set(have))
    extra = sorted(set(have) - set(want))
    wrong = sorted(n for n in set(want) & set(have) if want[n] != have[n])
    if missing or extra or wrong:
        detail = []
        if missing:
            detail.append(f"missing columns {missing}")
        if extra:
            detail.append(f"unexpected columns {extra}")
        for n in wrong:
            detail.append(f"column {n!r} is {have[n].simpleString()}, expected {want[n].simpleString()}")
        raise SchemaMismatch("; ".join(detail))


def read_email_table(spark: SparkSession, path: str) -> DataFrame:
    """Load the email table, refusing stored data whose columns or types differ.

    The stored schema comes from the Parquet footers (no data is read) and
    the files are listed once; columns come back in the declared order.
    """
    df = spark.read.parquet(path)
    check_schema(df.schema, EMAIL_SCHEMA)
    return df.select(*[F.col(f"`{c}`") for c in EMAIL_COLUMNS])


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table `name` stored as `<tables_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def table_pattern(tables_dir: str, name: str) -> str:
    """The path of table `name` for a stream, which takes a table that is one file
    only by a pattern. A table that is a folder of part files fits it too."""
    return f"{tables_dir.rstrip('/')}/{{{name}.parquet}}"


def write_table(df: DataFrame, path: str) -> None:
    """Write a table as Parquet; fail when the output path already exists."""
    df.write.mode("errorifexists").parquet(path)
