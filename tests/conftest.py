"""Shared fixtures: one local Spark session and the folder of sample tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from tapflow.session import build_session


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from ``TEST_DATA_DIR``)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="tapflow-tests-")
    session = build_session(
        "local[4]",
        app_name="tapflow-tests",
        shuffle_partitions=4,
        extra={"spark.checkpoint.dir": work + "/checkpoints"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture()
def scratch(spark):
    """A fresh folder under the session's work root."""
    from tapflow.session import new_run_dir

    return new_run_dir(spark, "test")


def rows(df, order=None):
    """Collected rows as plain tuples, sorted for order-free comparison."""
    out = [tuple(r) for r in df.collect()]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r)) if order is None else out


def frame(spark, table: str, records: list[dict]):
    """A small DataFrame of ``table`` with the declared schema; missing columns are NULL."""
    from tapflow.schemas import TABLES

    schema = TABLES[table]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in records]
    return spark.createDataFrame(data, schema)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


@pytest.fixture()
def small_splits(spark):
    """Limits so low that Spark splits skewed joins of small test tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.shuffle.partitions": "12",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def executed_plan(df) -> str:
    """The plan that ran, after all re-planning."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def scanned_rows(df) -> int:
    """How many rows the scans of ``df`` have read from row groups that they could not skip."""
    df.collect()
    plans, read = [df._jdf.queryExecution().executedPlan()], 0
    while plans:
        plan = plans.pop()
        if plan.nodeName() == "AdaptiveSparkPlan":
            plans.append(plan.executedPlan())
        if "Scan" in plan.nodeName():
            read += plan.metrics().get("numOutputRows").get().value()
        plans += [plan.children().apply(i) for i in range(plan.children().size())]
    return read
