"""Wire encodings of logical types in change images.

Dates travel as a count of days since 1970-01-01. Decimals travel as
base64 of a big-endian two's-complement unscaled integer; the scale comes
from the column's declaration. Both convert with built-in expressions.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def days_to_date(days: Column) -> Column:
    """DATE from a day count since the epoch; null stays null."""
    return F.date_from_unix_date(days.cast("int"))


def base64_decimal(encoded: Column, precision: int = 10, scale: int = 2) -> Column:
    """DECIMAL(precision, scale) from base64 of a big-endian two's-complement integer.

    Handles unscaled values of up to 8 bytes (precision 18); longer, undecodable
    or out-of-range input gives null.
    """
    if precision > 18:
        raise ValueError(f"decimals of more than 18 digits are not supported: DECIMAL({precision},{scale})")
    raw = F.try_to_binary(encoded, F.lit("base64"))
    n_bytes = F.octet_length(raw)
    hexed = F.hex(raw)
    unsigned = F.conv(hexed, 16, 10).cast("decimal(38,0)")
    negative = F.conv(F.substring(hexed, 1, 2), 16, 10).cast("int") >= 128
    # exact powers of two: a double would round the larger ones
    span = F.get(F.array(*[F.lit(Decimal(1 << 8 * n)).cast("decimal(38,0)") for n in range(9)]), n_bytes)
    unscaled = F.when(negative, unsigned - span).otherwise(unsigned)
    # operand precisions that leave the product its whole scale
    value = unscaled.cast("decimal(19,0)") * F.lit(Decimal(1).scaleb(-scale)).cast(f"decimal({max(scale, 1)},{scale})")
    ok = (n_bytes > 0) & (n_bytes <= 8)
    return F.when(ok, value.try_cast(f"decimal({precision},{scale})"))
