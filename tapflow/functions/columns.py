"""Reusable column expressions.

Enumerations (window stages, clearing stages, resp types) and card tokens are
stored in mixed letter case, so comparisons go through ``lower()``.  Every
helper returns a ``Column`` built from ``pyspark.sql.functions`` so whole-stage
code generation keeps the expressions in the JVM.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Window stages that mean "in debt" for the daily debt report.
DEBT_REPORT_STAGES = ("authdeclined", "debtfinal", "debt", "debtsettled", "noauthdone")
# Window stages of the debt report with authorization attempts.
DEBT_AUTH_REPORT_STAGES = ("debtfinal", "debtmanual", "debt", "authdeclined")
# Window stages of windows still owing money (not settled, not closed).
UNPAID_DEBT_STAGES = ("debt", "debtfinal", "debtmanual", "authdeclined", "noauthdone")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_token(c: str | Column = "token") -> Column:
    """Card tokens compare ignoring letter case."""
    return F.lower(col(c))


def lower_trim(c: str | Column) -> Column:
    return F.lower(F.trim(col(c)))


def ci_equals(c: str | Column, value: str | None) -> Column:
    """Case-insensitive equality with a literal; NULL never matches."""
    if value is None:
        return F.lit(False)
    return F.lower(col(c)) == F.lit(value.lower())


def stage_in(c: str | Column, stages: Iterable[str]) -> Column:
    """Stage membership ignoring case; NULL stages never match."""
    return F.lower(col(c)).isin([s.lower() for s in stages])


def as_datetime(value) -> _dt.datetime:
    """A run parameter (datetime, date or ISO text) as a Python datetime."""
    if isinstance(value, _dt.datetime):
        return value
    if isinstance(value, _dt.date):
        return _dt.datetime(value.year, value.month, value.day)
    return _dt.datetime.fromisoformat(str(value))


def to_ts(value) -> Column:
    """A timestamp literal without zone (accepts str, date or datetime)."""
    if isinstance(value, Column):
        return value
    if isinstance(value, _dt.datetime):
        value = value.isoformat(sep=" ")
    elif isinstance(value, _dt.date):
        value = value.isoformat()
    return F.to_timestamp_ntz(F.lit(str(value)))


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_micros(c: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zone-less time, from its parts.

    Built from the date and the clock fields, so no session time zone is
    consulted: a wall-clock time that a daylight-saving change skips in the
    session's zone keeps its value.
    """
    c = col(c)
    days = F.unix_date(F.to_date(c)).cast("long")
    seconds = F.date_part(F.lit("SECOND"), c)
    return (
        days * F.lit(86_400_000_000)
        + F.hour(c).cast("long") * F.lit(3_600_000_000)
        + F.minute(c).cast("long") * F.lit(60_000_000)
        + (seconds * F.lit(1_000_000)).cast("long")
    )


def micros_between(earlier: str | Column, later: str | Column) -> Column:
    """Exact zone-free difference ``later - earlier`` in microseconds."""
    return epoch_micros(later) - epoch_micros(earlier)


def ntz_as_instant(c: str | Column) -> Column:
    """A zone-less time as the instant with the same UTC wall clock (any session zone).

    Streaming watermarks need instants (``TIMESTAMP``); windows over these
    instants align with the zone-less hours.
    """
    return F.timestamp_micros(epoch_micros(c))


def instant_as_ntz(c: str | Column) -> Column:
    """The inverse of ``ntz_as_instant``: an instant back as a zone-less UTC wall clock."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(col(c)), _epoch_ntz())


def to_date_lit(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, _dt.datetime):
        value = value.date()
    return F.to_date(F.lit(str(value)[:10]))


def day_of(c: str | Column) -> Column:
    return F.to_date(col(c))


def business_day(as_of) -> Column:
    """The business day of a check run at ``as_of``: the day before."""
    return F.date_sub(F.to_date(to_ts(as_of)), 1)


def leg_by_id(cld_id: str | Column = "cld_id") -> Column:
    """Clearing-day leg: payment when the id names PAYMENT, else clearing."""
    return F.when(F.lower(col(cld_id)).contains("payment"), F.lit("payment")).otherwise(
        F.lit("clearing")
    )


def leg_by_sequence(sequence: str | Column = "sequence") -> Column:
    """Leg as the older check tells it: a NULL sequence marks the payment leg."""
    return F.when(col(sequence).isNull(), F.lit("payment")).otherwise(F.lit("clearing"))


def half_up_div(c: str | Column, divisor: int) -> Column:
    """Integer division rounded half away from zero, computed in decimal."""
    return F.round(col(c).cast("decimal(38,0)") / F.lit(divisor), 0).cast("int")


def first_row_by(df: DataFrame, keys: list[str | Column], order: list[str]) -> DataFrame:
    """One row per key: the row with the smallest ``order`` tuple.

    Implemented as ``min(struct(order..., rest...))`` so Spark aggregates
    partially before the shuffle: a hot key (one card tapping very often)
    is reduced map-side instead of landing whole in one task.
    Rows equal in the ordering columns must be interchangeable.
    """
    key_cols = [col(k) if isinstance(k, Column) else F.col(k) for k in keys]
    key_names = [f"__k{i}" for i in range(len(key_cols))]
    rest = [c for c in df.columns if c not in order]
    packed = df.select(
        *[k.alias(n) for k, n in zip(key_cols, key_names)],
        F.struct(*[F.col(c) for c in order + rest]).alias("__row"),
    )
    best = packed.groupBy(*key_names).agg(F.min("__row").alias("__row"))
    return best.select(*[F.col(f"__row.{c}").alias(c) for c in df.columns])
