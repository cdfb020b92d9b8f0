"""Reading the input tables of a data folder.

A folder holds one Parquet table per input, named ``<table>.parquet`` (a file
or a folder of part files).  Tables are read with their declared schema:
a column that is missing or has another type fails the read before any job
work starts.  Only the footer schema is inspected, so the check costs no
data scan, and the returned DataFrame keeps column pruning and predicate
pushdown into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from campaignlens.schemas import TABLES


class SchemaMismatch(ValueError):
    """An input table lacks a declared column or stores it with another type."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(df: DataFrame, declared: T.StructType, name: str) -> None:
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read one input table, checked against its declared schema."""
    declared = schema or TABLES[name]
    df = spark.read.parquet(table_path(data_dir, name))
    check_schema(df, declared, name)
    return df.select(*[f.name for f in declared.fields])


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    """Read several input tables by name."""
    return {n: read_table(spark, data_dir, n) for n in names}
