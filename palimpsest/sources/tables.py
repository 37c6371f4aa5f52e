"""Reading the archive's Parquet tables with declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from palimpsest import schemas


class SchemaMismatch(ValueError):
    """A stored table lacks a required column or has it with another type."""


def check_schema(actual: T.StructType, required: T.StructType, table: str) -> None:
    """Fail unless every required column exists with the required type."""
    fields = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in required.fields:
        if field.name not in fields:
            problems.append(f"missing column {field.name}")
        elif fields[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {fields[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str, check: bool = True) -> DataFrame:
    """Read one named table of the archive with its declared schema.

    The stored schema (Parquet footer only, no rows) is checked first, then
    the table is read with the declared schema so later plans never depend on
    inference.
    """
    path = table_path(tables_dir, name)
    return read_dataset(spark, path, schemas.TABLES[name], name, check=check)


def read_dataset(
    spark: SparkSession, path: str, schema: T.StructType, label: str | None = None, check: bool = True
) -> DataFrame:
    """Read a Parquet dataset with ``schema`` after checking its stored schema."""
    if check:
        stored = spark.read.parquet(path).schema
        check_schema(stored, schema, label or path)
    return spark.read.schema(schema).parquet(path)


def load_pages(spark: SparkSession, path: str, view: str | None = "pages") -> DataFrame:
    """Load a page table, check its schema and expose it as ``fileName, number, page``.

    Fails with :class:`SchemaMismatch` before any row is read if ``name``,
    ``number`` or ``page`` is missing or mistyped. With ``view`` set the
    result is also registered as a temporary view for ad-hoc SQL.
    """
    pages = read_dataset(spark, path, schemas.PAGES, "page table")
    result = pages.select(pages["name"].alias("fileName"), "number", "page")
    if view:
        result.createOrReplaceTempView(view)
    return result
