"""Column conversions from exported text to typed trip values.

Every conversion is a built-in Spark expression, so it runs inside whole-stage
code generation; text that does not fit a rule becomes null instead of failing
the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Timestamp layouts accepted in exports, all read as UTC:
# 2026-01-31T13:45:00Z, 2026-01-31 13:45:00 and 01/31/2026 13:45.
ISO_Z = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"
ISO_SPACE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
US_MINUTES = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}$"

# A decimal number written as text: optional sign, digits, optional fraction.
DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
# The shape of a JSON number as Spark re-serializes it.
JSON_NUMBER = r"^-?\d+(\.\d+)?([eE][+-]?\d+)?$"
DIGITS = r"^\d+$"


def utc_timestamp(text: Column) -> Column:
    """Parse one of the three export layouts as a UTC instant; anything else is null.

    The zone is written into the text before parsing, so the result does not
    depend on the session time zone.
    """
    utc = F.lit("+0000")
    return (
        F.when(text.rlike(ISO_Z), F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")))
        .when(text.rlike(ISO_SPACE), F.try_to_timestamp(F.concat(text, utc), F.lit("yyyy-MM-dd HH:mm:ssZ")))
        .when(text.rlike(US_MINUTES), F.try_to_timestamp(F.concat(text, utc), F.lit("MM/dd/yyyy HH:mmZ")))
    )


def decimal_text(text: Column) -> Column:
    """A double from text that reads as a plain decimal number, else null."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def amount(text: Column, number: Column | None = None, currency: bool = False) -> Column:
    """A double from a JSON number or from decimal text.

    ``number`` is the value Spark parsed when the source held a JSON number;
    it is used only when ``text`` has the shape of a JSON number, so quoted
    text such as "NaN" never slips through.  With ``currency`` one leading '$'
    is dropped from text first.
    """
    if currency:
        text_value = decimal_text(F.regexp_replace(text, r"^\$", ""))
    else:
        text_value = decimal_text(text)
    if number is None:
        return text_value
    return F.coalesce(F.when(text.rlike(JSON_NUMBER), number), text_value)


def zip_code(text: Column, number: Column | None = None) -> Column:
    """An INT ZIP from a JSON integer or digit text, leading zeros dropped; else null."""
    from_text = F.when(text.rlike(DIGITS), text.try_cast("int"))
    if number is None:
        return from_text
    return F.coalesce(number.try_cast("int"), from_text)
