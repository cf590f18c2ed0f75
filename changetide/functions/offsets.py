"""Column expressions over commit offsets.

Offsets are fixed-width binary values whose unsigned byte order is commit
order.  Progress tables and range bounds store them as text, so these
helpers convert both ways with built-in expressions only: they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Width of a commit offset in bytes; its text form is '0x' plus 2 digits a byte.
OFFSET_BYTES = 10


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def offset_to_text(c, width: int = OFFSET_BYTES) -> Column:
    """Binary offset as '0x' and lower-case, zero-padded hex digits.

    The text has a fixed width, so sorting the strings sorts the offsets.
    """
    return F.concat(F.lit("0x"), F.lower(F.lpad(F.hex(_col(c)), 2 * width, "0")))


def text_to_offset(c, width: int = OFFSET_BYTES) -> Column:
    """Parse '0x'/'0X' plus exactly ``2*width`` hex digits (any case); else null."""
    c = _col(c)
    pattern = rf"^0[xX][0-9a-fA-F]{{{2 * width}}}\z"
    return F.when(c.rlike(pattern), F.unhex(F.substring(c, 3, 2 * width)))


def offset_literal(value, data_type: T.DataType) -> Column:
    """A literal to compare with an offset column of ``data_type``.

    A timestamp without time zone is written out as text first, because a plain
    literal of it would shift with the session's time zone.
    """
    if isinstance(data_type, T.TimestampNTZType) and isinstance(value, datetime):
        return F.lit(value.isoformat(sep=" ")).cast(data_type)
    return F.lit(offset_value(value))


def offset_bytes(text: str | bytes | None, width: int = OFFSET_BYTES) -> bytes | None:
    """Offset text or bytes as ``bytes``; None stays None."""
    if text is None:
        return None
    if isinstance(text, (bytes, bytearray)):
        return bytes(text)
    s = text.strip()
    if s[:2].lower() == "0x":
        s = s[2:]
    raw = bytes.fromhex(s)
    if len(raw) != width:
        raise ValueError(f"offset {text!r} does not have {width} bytes")
    return raw


def offset_value(value):
    """A bound for comparisons: binary offsets from text or bytes, other values as given.

    Offset columns need not be binary; a custom source may use a number or a
    timestamp, whose values are compared as they are.
    """
    if isinstance(value, (bytes, bytearray)) or (
        isinstance(value, str) and value[:2].lower() == "0x"
    ):
        return offset_bytes(value)
    return value


def bytes_to_text(raw: bytes | None) -> str | None:
    """Python twin of ``offset_to_text`` for values already on the driver."""
    return None if raw is None else "0x" + bytes(raw).hex()


def offset_increment(c, width: int = OFFSET_BYTES) -> Column:
    """The next possible offset: the bytes as one unsigned big-endian number plus one.

    ``conv`` works on 64 bits, so the number is cut into two halves of at most
    ``width/2`` bytes; the carry of the low half moves into the high half and
    an all-ones value wraps to zero.
    """
    digits = 2 * width
    low_digits = digits // 2
    high_digits = digits - low_digits
    hex_text = F.lpad(F.hex(_col(c)), digits, "0")
    high = F.conv(F.substring(hex_text, 1, high_digits), 16, 10).cast("decimal(20,0)")
    low = F.conv(F.substring(hex_text, high_digits + 1, low_digits), 16, 10).cast(
        "decimal(20,0)"
    )
    low_mod = F.lit(16**low_digits).cast("decimal(20,0)")
    high_mod = F.lit(16**high_digits).cast("decimal(20,0)")
    low_next = low + F.lit(1)
    carry = F.when(low_next >= low_mod, F.lit(1)).otherwise(F.lit(0))
    new_low = F.pmod(low_next, low_mod).cast("long")
    new_high = F.pmod(high + carry, high_mod).cast("long")
    text = F.concat(
        F.lpad(F.lower(F.hex(new_high)), high_digits, "0"),
        F.lpad(F.lower(F.hex(new_low)), low_digits, "0"),
    )
    return F.when(_col(c).isNotNull(), F.concat(F.lit("0x"), text))
