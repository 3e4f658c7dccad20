"""Default run parameters of the jobs.

A scheduled run passes its own values; these defaults describe one business
day inside the stored history (March and April 2024) so that every job can be
run, compared and timed as it is.  The tenant is the busiest one.
"""

from __future__ import annotations

import datetime as dt

# Clock of a check run; its business day is the day before.
AS_OF = dt.datetime(2024, 4, 15, 12, 0, 0)
# Tenant of single-tenant reports.
OPER_ID = 11
# Debt reports list windows opened after this moment.
SINCE = dt.datetime(2024, 4, 1, 0, 0, 0)
# Report date written into report file names.
REPORT_DATE = dt.date(2024, 4, 15)
# Inclusive period of reconciliation queries.
PERIOD_START = dt.datetime(2024, 4, 1, 0, 0, 0)
PERIOD_END = dt.datetime(2024, 4, 14, 23, 59, 59)
# Removals after this moment take a card off the "never removed" list.
CUTOFF = dt.datetime(2024, 4, 15, 0, 0, 0)
# Day of the daily transaction report.
REPORT_DAY = dt.date(2024, 4, 14)
# Clearing day of the zero-settlement check.
CLEARING_DAY_ID = "0011-0001-20240414"
# Clearing days whose missing payment references are backfilled.
BACKFILL_DAY_IDS = ("0239-0001-20240414", "0043-0001-20240411", "0011-0001-20240414")
# Salt of generated payment references.
BACKFILL_SALT = "backfill-2024-04-15"
# Terminal of the terminal lookups.
TERM_ID = "M011B00001"
# Clock of the temporary-failure summary: the end of a burst of failures.
TEMP_FAIL_AS_OF = dt.datetime(2024, 3, 16, 15, 0, 0)
