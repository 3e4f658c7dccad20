"""Denylist maintenance jobs and token list loading."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tapflow.operators import denylist as ops
from tapflow.plans import defaults as d
from tapflow.plans.versions import Change
from tapflow.sources import token_list_source

log = logging.getLogger(__name__)


def token_list_load(spark: SparkSession, path: str) -> DataFrame:
    """Distinct clean tokens of a token file: all white space removed, lower case."""
    return token_list_source(spark, path, strip="all")


def _apply_change(spark, tables_dir, tokens_path, oper_id, as_of, wanted, root, on_current) -> DataFrame:
    change = Change(spark, tables_dir, root, on_current)
    t = change.tables
    tokens = token_list_source(spark, tokens_path, strip="ends")
    added, skipped = wanted(t.stoplist_inc, t.transit_operator, tokens, oper_id, as_of)
    written = change.add_rows("stoplist_inc", added)
    log.info("denylist change for tenant %s: %d appended, %d skipped", oper_id, written.count(), skipped.count())
    return t.stoplist_inc.unionByName(written)


def denylist_add(spark: SparkSession, tables_dir: str, tokens_path: str,
                 oper_id: int = d.OPER_ID, as_of=d.AS_OF, root: str | None = None,
                 on_current: bool = True) -> DataFrame:
    """Append addition changes for a token file; returns the log with the new rows.

    Existing rows are never rewritten: the new changes are written as a new
    part of the change log and committed under ``root``, where the next run finds them, so
    adding the same file again adds nothing.  Without ``root`` nothing is committed.
    """
    return _apply_change(spark, tables_dir, tokens_path, oper_id, as_of, ops.denylist_add, root, on_current)


def denylist_remove(spark: SparkSession, tables_dir: str, tokens_path: str,
                    oper_id: int = d.OPER_ID, as_of=d.AS_OF, root: str | None = None,
                 on_current: bool = True) -> DataFrame:
    """Append removal changes for a token file; returns the log with the new rows."""
    return _apply_change(spark, tables_dir, tokens_path, oper_id, as_of, ops.denylist_remove, root, on_current)


__all__ = ["denylist_add", "denylist_remove", "token_list_load"]
