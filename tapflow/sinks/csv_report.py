"""CSV report files with non-numeric fields quoted.

Spark's CSV writer quotes either minimally or everything, so report lines are
formatted with column expressions instead: numbers bare, every other value in
double quotes with inner quotes doubled, NULL as an empty field.  The report
is written as one file with the header on the first line.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    TimestampNTZType,
    TimestampType,
)

from tapflow.sinks.snapshots import commit, new_version_id

_NUMERIC = (ByteType, ShortType, IntegerType, LongType, FloatType, DoubleType, DecimalType)


def _quoted(c: Column) -> Column:
    return F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))


def csv_line(df: DataFrame, sep: str = ",") -> Column:
    """The CSV line of a row, quoting every non-numeric field."""
    fields = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, _NUMERIC):
            text = c.cast("string")
        elif isinstance(field.dataType, (TimestampNTZType, DateType)):
            # Zone-less values print as they are stored, with no time-zone conversion.
            text = _quoted(c.cast("string"))
        elif isinstance(field.dataType, TimestampType):
            text = _quoted(F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS"))
        else:
            text = _quoted(c.cast("string"))
        fields.append(F.coalesce(text, F.lit("")))
    return F.concat_ws(sep, *fields)


def csv_report_sink(
    df: DataFrame,
    path: str,
    order_by: list[tuple[Column, str]],
    header: list[str] | None = None,
    sep: str = ",",
    columns: list[str] | None = None,
) -> str:
    """Write ``df`` as one CSV file in the new folder ``path``; returns ``path``.

    ``order_by`` fixes the row order inside the file: pairs of an expression
    and a direction (``asc``, ``desc``, ``asc_nulls_first``, ...).  ``header`` renames
    columns in the header line only; ``columns`` picks the columns written
    (default: all), so sort keys need not appear in the file.  An empty
    ``df`` writes the header alone.
    All rows meet in one task, which is what a single report file means; the
    report itself is computed in parallel before that point.
    """
    columns = columns or df.columns
    names = header or columns
    header_line = sep.join('"' + n.replace('"', '""') + '"' for n in names)
    rows = df.select(
        F.lit(1).alias("__part"),
        *[c.alias(f"__o{i}") for i, (c, _) in enumerate(order_by)],
        csv_line(df.select(*[F.col(f"`{c}`") for c in columns]), sep).alias("line"),
    )
    head = df.sparkSession.createDataFrame([(0, header_line)], "__part int, line string")
    for i in range(len(order_by)):
        head = head.withColumn(f"__o{i}", F.lit(None).cast(rows.schema[f"__o{i}"].dataType))
    out = head.select(rows.columns).unionByName(rows)
    (
        out.repartition(1)
        .sortWithinPartitions(
            "__part", *[getattr(F, direction)(f"__o{i}") for i, (_, direction) in enumerate(order_by)]
        )
        .select("line")
        .write.text(path)
    )
    return path


def csv_report_sink_by(
    df: DataFrame,
    path: str,
    partition_col: str,
    order_by: list[tuple[Column, str]],
    header: list[str] | None = None,
    sep: str = ",",
    columns: list[str] | None = None,
) -> str:
    """Write the rows of each value of ``partition_col`` to a folder ``<col>=<value>`` of the new folder ``path``.

    Rows are in ``order_by`` order.  A value with many rows gets several files, each with the
    header, that continue each other in the order of their names; no task writes more than its share.
    """
    columns = columns or [c for c in df.columns if c != partition_col]
    names = header or columns
    header_line = sep.join('"' + n.replace('"', '""') + '"' for n in names)
    rows = df.select(
        F.col(partition_col).alias("value"),
        *[c.alias(f"__o{i}") for i, (c, _) in enumerate(order_by)],
        csv_line(df.select(*[F.col(f"`{c}`") for c in columns]), sep).alias("line"),
    )
    order = [F.col("value"), *[getattr(F, direction)(f"__o{i}") for i, (_, direction) in enumerate(order_by)]]
    kind = rows.schema["value"].dataType.simpleString()
    (
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("value", "line")
        .mapInArrow(_with_headers(header_line), f"value {kind}, line string, place long")
        .sortWithinPartitions("value", "place")  # the writer would sort by value alone
        .drop("place")
        .withColumnRenamed("value", partition_col)
        .write.partitionBy(partition_col)
        .text(path)
    )
    return path


def _with_headers(header_line: str):
    def with_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A header before the first line of each value in a partition."""
        last, place = object(), 0
        for batch in batches:
            values, text = batch.column(0), batch.column(1)
            found = [last, *values.to_pylist()]
            first = [i for i in range(len(batch)) if found[i + 1] != found[i]]
            order = sorted([*range(len(batch)), *first])  # twice where a header comes before the line
            lines = text.take(pa.array(order, pa.int64())).to_pylist()
            for n, i in enumerate(first):
                lines[i + n] = header_line
            places = pa.array(range(place, place + len(order)), pa.int64())
            yield pa.RecordBatch.from_arrays([values.take(pa.array(order, pa.int64())), pa.array(lines, text.type), places], ["value", "line", "place"])
            last, place = found[-1], place + len(order)

    return with_headers


def publish_report(spark: SparkSession, out_dir: str, name: str, write: Callable[[str], str]) -> str:
    """Let ``write`` put a report into a new folder and make it the current one of its name; returns its path.

    Each report name has a commit log of its own under ``out_dir``, so reports may be written at
    the same time.  ``current_versions(spark, f"{out_dir}/{name}")[name]`` is the current file;
    a rerun replaces it there and leaves the earlier one as it is.
    """
    root = f"{out_dir.rstrip('/')}/{name}"
    path = write(f"{root}/{new_version_id()}/{name.rpartition('/')[2]}.csv")
    commit(spark, root, {name: path})
    return path
