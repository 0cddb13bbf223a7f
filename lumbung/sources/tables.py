"""Reading the source tables of the registration system under their declared schemas."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from lumbung.sources.schemas import SOURCE_SCHEMAS, SOURCE_TABLES


class SchemaMismatch(ValueError):
    """A source table lacks a declared column or stores it under another type."""


def check_schema(df: DataFrame, name: str) -> None:
    """Raise SchemaMismatch unless every declared column is present with its declared type."""
    declared = SOURCE_SCHEMAS[name]
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table from ``<source_dir>/<name>.parquet``, checked against its schema.

    Only the declared columns are selected, so later projections prune the Parquet scan.
    """
    df = spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
    check_schema(df, name)
    return df.select(*[f.name for f in SOURCE_SCHEMAS[name].fields])


def read_source_jdbc(
    spark: SparkSession,
    url: str,
    name: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read one source table over JDBC, in parallel ranges of ``partition_column`` when given.

    Filters and projections applied later are pushed into the database query by Spark.
    """
    reader = spark.read
    if partition_column is not None:
        df = reader.jdbc(
            url,
            name,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
            properties=properties,
        )
    else:
        df = reader.jdbc(url, name, properties=properties)
    check_schema(df, name)
    return df.select(*[f.name for f in SOURCE_SCHEMAS[name].fields])


class Sources(Mapping):
    """The source tables of one snapshot, read lazily and cached by name.

    ``replace`` returns a new snapshot in which some tables are other DataFrames, which is how
    an earlier state of the source system is described.
    """

    def __init__(self, spark: SparkSession, source_dir: str | None, tables: dict | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self._tables: dict[str, DataFrame] = dict(tables or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in SOURCE_SCHEMAS:
            raise KeyError(name)
        if name not in self._tables:
            if self.source_dir is None:
                raise KeyError(f"{name} is not part of this snapshot")
            self._tables[name] = read_source(self.spark, self.source_dir, name)
        return self._tables[name]

    def __iter__(self) -> Iterator[str]:
        return iter(SOURCE_TABLES)

    def __len__(self) -> int:
        return len(SOURCE_TABLES)

    def replace(self, **tables: DataFrame) -> "Sources":
        merged = dict(self._tables)
        merged.update(tables)
        return Sources(self.spark, self.source_dir, merged)


def read_sources(spark: SparkSession, source_dir: str) -> Sources:
    return Sources(spark, source_dir)
