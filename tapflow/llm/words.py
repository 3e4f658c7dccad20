"""Word splitting on UTF-8 bytes, shared by the text operators."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Lower-cases A-Z and leaves every other byte as it is.
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))

#: Also turns every ASCII character that is no letter or digit into a space.
LOWER_WORDS = bytes(
    c if c >= 128 or chr(c).isalnum() else 32 for c in LOWER
)


def utf8(column: pa.Array) -> list[bytes | None]:
    """The column's texts as bytes, without decoding them."""
    return column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()).to_pylist()


def unused_name(columns: list[str], base: str) -> str:
    """``base``, with as many underscores in front as no column name has (case ignored)."""
    taken = {c.lower() for c in columns}
    while base.lower() in taken:
        base = f"_{base}"
    return base


def named(columns: list[str]) -> list[Column]:
    """Columns by their full names, also where these hold dots or backticks."""
    return [F.col("`{}`".format(c.replace("`", "``"))) for c in columns]
