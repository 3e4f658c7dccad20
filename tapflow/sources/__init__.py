"""Sources: tables, token lists, logs and exported reports."""

from tapflow.sources.tables import Tables, jdbc_table_source, table_path, table_source, with_few_keys
from tapflow.sources.text import clean_token_lines, csv_report_source, log_source, token_list_source

__all__ = [
    "Tables",
    "clean_token_lines",
    "csv_report_source",
    "jdbc_table_source",
    "log_source",
    "table_path",
    "table_source",
    "token_list_source",
    "with_few_keys",
]
