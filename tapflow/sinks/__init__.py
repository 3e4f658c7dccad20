"""Sinks: CSV reports, compressed log extracts, versioned snapshots."""

from pyspark.sql import DataFrame

from tapflow.sinks.csv_report import csv_line, csv_report_sink, csv_report_sink_by, publish_report
from tapflow.sinks.snapshots import StaleVersionError, all_versions, commit, current_versions, names_in, read_current, write_for_lookups, write_version


def log_archive_sink(lines: DataFrame, path: str, order_by: list[str]) -> str:
    """Write log lines as one gzip-compressed text file in the new folder ``path``, in ``order_by`` order."""
    (
        lines.repartition(1)
        .sortWithinPartitions(*order_by)
        .select("line")
        .write.option("compression", "gzip")
        .text(path)
    )
    return path


def kafka_sink(messages: DataFrame, bootstrap_servers: str, topic_prefix: str = "") -> None:
    """Publish ``(topic, key, value)`` messages with Spark's Kafka writer.

    Needs the Kafka connector on the classpath; without it, write the same
    DataFrame to files partitioned by topic instead.
    """
    (
        messages.selectExpr(f"concat('{topic_prefix}', topic) AS topic", "key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .save()
    )


__all__ = [
    "StaleVersionError",
    "kafka_sink",
    "all_versions",
    "commit",
    "csv_line",
    "csv_report_sink",
    "csv_report_sink_by",
    "current_versions",
    "log_archive_sink",
    "names_in",
    "publish_report",
    "read_current",
    "write_for_lookups",
    "write_version",
]
