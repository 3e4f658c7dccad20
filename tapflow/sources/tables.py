"""Reading back-office tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapflow.schemas import PART_COLUMNS, TABLES


def table_path(location: str, name: str) -> str:
    """Where table ``name`` lives under ``location`` (one Parquet file or folder)."""
    return f"{location.rstrip('/')}/{name}.parquet"


def table_source(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Load a back-office table with its declared schema.

    Column pruning and filters reach the Parquet scan, so a job that needs
    two columns of ``tap`` only reads those two.
    """
    schema = TABLES[name]
    return spark.read.schema(schema).parquet(table_path(location, name))


def jdbc_table_source(
    spark: SparkSession,
    name: str,
    url: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Load a table from the operational database over JDBC.

    With a numeric ``partition_column`` and bounds, Spark opens
    ``num_partitions`` parallel range reads instead of one cursor.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", name)
    for key, value in properties.items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 8))
        )
    df = reader.load()
    schema = TABLES.get(name)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


class Tables:
    """Lazy access to all tables of one location: ``Tables(spark, loc).tap``.

    ``versions`` names newer versions of tables by path.  A name like ``tap+...`` adds the
    rows stored there to the table instead of replacing it; one like ``pay_window@11`` replaces
    the rows of one part, here of tenant 11.
    """

    def __init__(self, spark: SparkSession, location: str, versions: dict[str, str] | None = None):
        self.spark = spark
        self.location = location
        self.versions = versions or {}
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            reader = self.spark.read.schema(TABLES[name])
            table = reader.parquet(self.versions.get(name, table_path(self.location, name)))
            newer = {key: path for key, path in sorted(self.versions.items()) if key.startswith((f"{name}@", f"{name}+"))}
            if parts := [key.partition("@")[2] for key in newer if "@" in key]:
                column = PART_COLUMNS[name]
                replaced = F.col(column).isin([F.lit(part).cast(TABLES[name][column].dataType) for part in parts])
                table = table.filter(~F.coalesce(replaced, F.lit(False)))
            self._cache[name] = table.unionByName(reader.parquet(*newer.values())) if newer else table
        return self._cache[name]

    def read(self, name: str) -> DataFrame:
        return getattr(self, name)


#: Keys that a scan is told; a longer list is left to a join.
MOST_KEYS = 10_000


def with_few_keys(table: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """``table`` with the rows whose ``column`` is among ``keys`` only, if these are few.

    The keys become a filter of the scan, which then skips row groups without any of them.  With
    more than ``MOST_KEYS`` keys all rows are returned, for a join to choose from.
    """
    found = [r[0] for r in keys.dropna().distinct().limit(MOST_KEYS + 1).collect()]
    return table.filter(F.col(column).isin(found)) if len(found) <= MOST_KEYS else table
