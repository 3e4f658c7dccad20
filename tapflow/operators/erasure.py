"""Removing listed cards' identity from back-office tables.

A card's token becomes a pseudonym, the same in all tables and tenants, so that rows stay linked and amounts
can still be summed; masked numbers and account references become NULL.  The pseudonym is a keyed hash.  It is
computed in Python workers, because a key inside a Spark expression would show in plans and event logs.
"""

from __future__ import annotations

import hashlib
import hmac

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapflow.functions.columns import norm_token
from tapflow.operators.corrections import mark_listed

#: The tables that hold cards, with the key that names a row.
CARD_TABLES = {
    "card_token": "id", "tap": "tapid", "pay_window": "pwid", "auth_tx": "uuid", "clearing_item": "cldi_id",
    "stoplist_inc": None, "tx_to_send": None,
}
IDENTITY_COLUMNS = ("masked_pan", "par", "par_reader")
PSEUDONYM_CHARS = 66


def pseudonym(token: Column, secret: bytes) -> Column:
    """A keyed hash of the token as 66 hexadecimal characters."""
    @F.arrow_udf("string")
    def keyed(tokens: pa.Array) -> pa.Array:
        return pa.array([t and hmac.digest(secret, t.encode(), hashlib.sha512).hex()[:PSEUDONYM_CHARS] for t in tokens.to_pylist()])

    return keyed(token)


def rows_of_cards(table: DataFrame, tokens: DataFrame) -> DataFrame:
    """The rows whose card is in ``tokens``."""
    return mark_listed(table, norm_token("token"), tokens, "listed").filter("listed").drop("listed")


def without_identity(table: DataFrame, tokens: DataFrame, secret: bytes) -> DataFrame:
    """``table`` with pseudonyms for the cards in ``tokens``; other rows and columns stay."""
    marked = mark_listed(table, norm_token("token"), tokens, "listed")
    hidden = F.when(~F.col("listed"), F.lit("")).otherwise(norm_token("token"))
    return marked.withColumn("pseudonym", pseudonym(hidden, secret)).select(*[
        F.when(F.col("listed"), F.col("pseudonym") if c == "token" else F.lit(None)).otherwise(F.col(c)).alias(c)
        if c in ("token", *IDENTITY_COLUMNS) else F.col(c)
        for c in table.columns
    ])
