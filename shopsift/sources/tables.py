"""Table readers that apply the declared schemas.

A data folder holds one ``<table>.parquet`` per table. It may also be the location of a store, such as a
catalogue, whose tables take precedence over plain files of the same name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, raise_error

from shopsift.session import JOIN_SETTINGS, set_defaults
from shopsift.sources import files
from shopsift.sources.schemas import get_required_columns, schema_of
from shopsift.sources.store import Store


class SchemaMismatch(ValueError):
    """Raised when input columns do not match the declared schema."""


def table_path(data_dir: str, table: str) -> str:
    """Return a table's path in a data folder, which may be a single file or a folder of files."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one table from a data folder."""
    return read_tables(spark, data_dir, table)[0]


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read tables from a data folder in the given order. Store tables all come from the same snapshot.

    A single shop may dominate any table, so skew join handling is enabled unless the session already configures it.
    """
    set_defaults(spark, JOIN_SETTINGS)
    store = Store(spark, data_dir)

    def read(table: str) -> DataFrame:
        if table in store:
            return store.read(table).selectExpr(*schema_of(table).names)
        if not files.exists(spark, table_path(data_dir, table)):
            raise LookupError(f"there is no table {table} at {data_dir}")
        return spark.read.schema(schema_of(table)).parquet(table_path(data_dir, table))

    return list(map(read, tables))


def create_empty_table(spark: SparkSession, table: str) -> DataFrame:
    """Create an empty DataFrame with the table's columns."""
    return spark.range(0).select(
        *[
            lit(None).cast(field.dataType).alias(field.name)
            for field in schema_of(table)
        ]
    )


def read_with_schema_check(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read external Parquet files and validate them against the table's schema.

    Missing, extra and mistyped columns raise immediately. Nulls in required columns are checked lazily and
    fail the job that reads them, which avoids an extra pass over the data.
    """
    input_df = spark.read.option("mergeSchema", True).parquet(path)
    expected_types = {
        field.name: field.dataType.simpleString() for field in schema_of(table)
    }
    actual_types = dict(input_df.dtypes)
    mismatches = [
        f"{name} is {actual_types.get(name, 'missing')}, should be {expected_types.get(name, 'absent')}"
        for name in expected_types | actual_types
        if actual_types.get(name) != expected_types.get(name)
    ]
    if mismatches:
        raise SchemaMismatch(f"{path} does not fit {table}: {'; '.join(mismatches)}")

    def require_not_null(name: str) -> Column:
        return coalesce(
            name, raise_error(f"{path} does not fit {table}: {name} is null")
        )

    return input_df.select(*expected_types).withColumns(
        {name: require_not_null(name) for name in get_required_columns(table)}
    )


def stream_table(
    spark: SparkSession, input_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving in a folder or any of its subfolders."""
    reader = spark.readStream.schema(schema_of(table)).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)
