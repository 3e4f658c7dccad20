"""Column expressions shared by the operators (all JVM-side, no UDFs)."""

from tapflow.functions.columns import (
    DEBT_AUTH_REPORT_STAGES,
    DEBT_REPORT_STAGES,
    UNPAID_DEBT_STAGES,
    as_datetime,
    business_day,
    ci_equals,
    day_of,
    first_row_by,
    half_up_div,
    leg_by_id,
    leg_by_sequence,
    lower_trim,
    norm_token,
    stage_in,
    to_ts,
)

__all__ = [
    "DEBT_AUTH_REPORT_STAGES",
    "DEBT_REPORT_STAGES",
    "UNPAID_DEBT_STAGES",
    "as_datetime",
    "business_day",
    "ci_equals",
    "day_of",
    "first_row_by",
    "half_up_div",
    "leg_by_id",
    "leg_by_sequence",
    "lower_trim",
    "norm_token",
    "stage_in",
    "to_ts",
]
