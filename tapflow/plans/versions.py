"""Reading tables with their corrections, and storing further ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapflow.schemas import PART_COLUMNS
from tapflow.session import new_run_dir
from tapflow.sinks import commit, current_versions, names_in, write_version
from tapflow.sources import Tables


class Change:
    """One change of stored tables: ``tables`` is what it starts from and, once stored, what it leads to.

    With a ``root`` the change starts from the current versions there and becomes current itself, unless
    another change of the same rows came first (``StaleVersionError``).  With ``on_current`` false
    it starts from ``tables_dir``, and is refused if there are newer versions.  Without a ``root`` it is a trial: written to a
    folder of its own, current nowhere.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, root: str | None = None, on_current: bool = True):
        self.spark = spark
        self.root = root or new_run_dir(spark, "trial_change")
        self.tables = Tables(spark, tables_dir, current_versions(spark, self.root) if root and on_current else {})

    def _commit(self, versions: dict[str, str]) -> None:
        current = commit(self.spark, self.root, versions, based_on=self.tables.versions)
        self.tables = Tables(self.spark, self.tables.location, current)

    def replace_tables(self, tables: dict[str, DataFrame], parts: dict[str, DataFrame] | None = None) -> None:
        """Store new versions of whole ``tables`` and of ``parts`` of others, and switch to all of them together.

        The rows given for a table in ``parts`` are all rows of the parts that they belong to; its other
        parts stay as they are.
        """
        versions = {name: write_version(df, self.root, name) for name, df in tables.items()}
        for table, rows in (parts or {}).items():
            part = rows.withColumn("part", F.col(PART_COLUMNS[table]).cast("string")).hint("rebalance", "part")
            path = write_version(part, self.root, table, partition_by=["part"])
            found = [name.partition("=")[2] for name in names_in(self.spark, path) if name.startswith("part=")]
            versions |= {f"{table}@{value}": f"{path}/part={value}" for value in found}
        self._commit(versions)

    def replace_parts(self, table: str, rows: DataFrame) -> None:
        """Store ``rows`` as all rows of the parts of ``table`` that they belong to."""
        self.replace_tables({}, {table: rows})

    def add_rows(self, table: str, rows: DataFrame) -> DataFrame:
        """Store ``rows`` as additions to ``table``; returns them as written."""
        path = write_version(rows, self.root, f"{table}_changes")
        written = self.spark.read.schema(rows.schema).parquet(path)
        if not written.isEmpty():
            self._commit({f"{table}+{path.rpartition('/')[2]}": path})
        return written
