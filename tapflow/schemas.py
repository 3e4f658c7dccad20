"""Declared schemas of the back-office tables.

Times are zone-less (``TimestampNTZType``), money is in minor units
(``LongType``), identifiers of tenants and flags are ``IntegerType``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, L, TS, D, B = StringType(), IntegerType(), LongType(), TimestampNTZType(), DateType(), BooleanType()

TRANSIT_OPERATOR = _schema(
    ("oper_id", I), ("code", S), ("name", S), ("type", I), ("entity_type", S),
    ("term_id", S), ("kafka_send_status", I),
)
CARD_TOKEN = _schema(
    ("id", L), ("token", S), ("oper_id", I), ("masked_pan", S), ("par_reader", S),
    ("last_ok_auth", TS), ("kafka_send_status", I),
)
TAP = _schema(
    ("tapid", S), ("oper_id", I), ("term_id", S), ("token", S), ("par", S),
    ("masked_pan", S), ("server_dttm", TS), ("term_dttm", TS), ("kafka_send_status", I),
)
TAP_TEMP = _schema(("tapid", S), ("oper_id", I), ("server_dttm", TS))
PAY_WINDOW = _schema(
    ("pwid", L), ("oper_id", I), ("token", S), ("token_id", L), ("vs", S), ("stage", S),
    ("brand_proc", S), ("currency", S), ("amount_to_settle", L), ("amount_settled", L),
    ("open_dttm", TS), ("open_tap", S), ("last_tap", S), ("kafka_send_status", I),
)
AUTH_TX = _schema(
    ("uuid", S), ("oper_id", I), ("term_id", S), ("token", S), ("pay_window_id", L),
    ("vs", S), ("operation", S), ("resp_code", S), ("resp_message", S), ("resp_type", S),
    ("resp_core", S), ("brand", S), ("rrn", S), ("amount", L), ("timestmp", TS),
    ("kafka_send_status", I),
)
CLEARING_DAY = _schema(
    ("cld_id", S), ("oper_id", I), ("business_date", D), ("clearing_stage", S), ("sequence", I),
)
CLEARING_ITEM = _schema(
    ("cldi_id", S), ("clearing_day_id", S), ("business_date", D), ("paywindow_id", L),
    ("token", S), ("vs", S), ("clearing_stage", S),
)
TICKET_RESULT = _schema(("tap_id", S), ("clearing_id", S), ("kafka_send_status", I))
STOPLIST_INC = _schema(("oper_id", I), ("token", S), ("dttm", TS), ("type", I))
MONITOR_RULE = _schema(
    ("section", S), ("operid", I), ("opertype", I), ("enabled_checkclearing", B),
    ("checkclearing_from_hour", I), ("checkclearing_to_hour", I),
    ("enabled_checktapregistry", B), ("interval_checktapregistry", I),
    ("mintaps_checktapregistry", I),
)
WORKER_LOG = _schema(("log_file", S), ("line_no", L), ("line", S))
REGISTRATION = _schema(("reg_id", L), ("merchant_code", S), ("created", TS))
TERMINAL = _schema(("id", S), ("last_contact", TS))
TX_TO_SEND = _schema(
    ("operator_id", I), ("token", S), ("terminal_id", S), ("masked_pan", S), ("tx_dttm", TS),
    ("tx_transport_data", S), ("status", S), ("status_message", S), ("sent_count", I),
    ("sent_dttm", TS), ("country_code", S),
)
# The three configuration tables below in one; ``record_key`` is the key of each.
OPERATOR_CONFIG = _schema(
    ("config_table", S), ("operator_id", I), ("record_key", S), ("value", S), ("brand", S), ("engine", S),
    ("open_amount", L), ("max_amount", L), ("max_days", I), ("limit1", L), ("limit2", L), ("debt_days", I),
)
OPERATOR_PROPERTY = _schema(("property_key", S), ("operator_id", I), ("value", S))
OPERATOR_BRAND_PARAMS = _schema(
    ("brand", S), ("operator_id", I), ("engine", S), ("open_amount", L), ("max_amount", L),
    ("max_days", I), ("limit1", L), ("limit2", L), ("debt_days", I),
)
OPERATOR_AID_BIN = _schema(("aid_bin", S), ("operator_id", I), ("brand", S))

# Debt report as exported to CSV and read back.
DEBT_REPORT = _schema(
    ("token", S), ("card_brand", S), ("amount", I), ("currency", S), ("stage", S),
    ("SERV_DAT", D), ("PRN", S), ("masked_pan", S), ("PAR", S),
    ("SUCCESFULL_CLEARING_IN_PAST", S), ("TAP_PWID", S), ("total_amount_in_debt", S),
    ("pwid", L), ("open_dttm", TS),
)

TABLES: dict[str, StructType] = {
    "transit_operator": TRANSIT_OPERATOR,
    "card_token": CARD_TOKEN,
    "tap": TAP,
    "tap_temp": TAP_TEMP,
    "pay_window": PAY_WINDOW,
    "auth_tx": AUTH_TX,
    "clearing_day": CLEARING_DAY,
    "clearing_item": CLEARING_ITEM,
    "ticket_result": TICKET_RESULT,
    "stoplist_inc": STOPLIST_INC,
    "monitor_rule": MONITOR_RULE,
    "worker_log": WORKER_LOG,
    "registration": REGISTRATION,
    "terminal": TERMINAL,
    "tx_to_send": TX_TO_SEND,
    "operator_config": OPERATOR_CONFIG,
    "operator_property": OPERATOR_PROPERTY,
    "operator_brand_params": OPERATOR_BRAND_PARAMS,
    "operator_aid_bin": OPERATOR_AID_BIN,
}

#: Columns whose values divide a table into parts that corrections replace one by one.
PART_COLUMNS = {
    "pay_window": "oper_id", "card_token": "oper_id", "tap": "oper_id", "auth_tx": "oper_id", "clearing_item": "business_date",
}
