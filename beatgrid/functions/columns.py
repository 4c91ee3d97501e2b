"""Column expressions shared by the cleaning steps and the marts.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them needs Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: ColumnOrName) -> Column:
    """True when the text is null or empty after trimming spaces (tabs stay)."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == "")


def blank_to(c: ColumnOrName, value: str) -> Column:
    """Replace null or blank text with ``value``; other text is kept untrimmed."""
    c = _col(c)
    return F.when(is_blank(c), F.lit(value)).otherwise(c)


def fill(c: ColumnOrName, value) -> Column:
    """Per-column null default."""
    return F.coalesce(_col(c), F.lit(value))


def parse_number(c: ColumnOrName) -> Column:
    """Coordinate text to double; empty, ``n/a`` and other junk become null."""
    return _col(c).try_cast("double")


# yyyy-MM with a month from 01 to 12; anything else has no year or month.
_YEAR_MONTH = r"^([0-9]{4})-(0[1-9]|1[0-2])\z"


def month_year(c: ColumnOrName) -> Column:
    """Year of a ``yyyy-MM`` month text, or null when the text is not one."""
    c = _col(c)
    return F.when(c.rlike(_YEAR_MONTH), F.substring(c, 1, 4).cast("int"))


def month_number(c: ColumnOrName) -> Column:
    """Month (1-12) of a ``yyyy-MM`` month text, or null when the text is not one."""
    c = _col(c)
    return F.when(c.rlike(_YEAR_MONTH), F.substring(c, 6, 2).cast("int"))


_DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"


def leading_date(c: ColumnOrName) -> Column:
    """The calendar date written at the start of an ISO date-time text.

    The time and the offset are ignored, so the date never moves with the
    session time zone. Text that does not start with a valid ``yyyy-MM-dd``
    gives null.
    """
    c = _col(c)
    return F.when(c.rlike(_DATE_PREFIX), F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))


def flag(c: ColumnOrName) -> Column:
    """1 when true, 0 when false or null."""
    return F.when(_col(c), F.lit(1)).otherwise(F.lit(0))


def utc_date(ts: ColumnOrName) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / micros_per_day).cast("int"))


def newest_first(ts: ColumnOrName) -> Column:
    """A sort value that puts later timestamps first in ascending order."""
    return -F.unix_micros(_col(ts))


def round_grid(c: ColumnOrName, digits: int = 3) -> Column:
    """Round a coordinate half away from zero on its written decimal value.

    Spark rounds a double through its shortest decimal text, so 52.6175
    gives 52.618. A result of -0.0 is normalised to 0.0 so that both land in
    one grid cell.
    """
    r = F.round(_col(c), digits)
    return F.when(r == 0.0, F.lit(0.0)).otherwise(r)


def percent_of(part: str, total: str) -> Column:
    """``part * 100 / total`` rounded to 2 decimals, halves up, on the exact fraction.

    Exact integer arithmetic, (part * 20000 + total) div (2 * total), gives
    the share in hundredths of a percent rounded half up; only the final
    scaling to percent is a double division. ``part`` and ``total`` name
    non-negative integer columns.
    """
    hundredths = F.expr(
        f"(CAST({part} AS BIGINT) * 20000 + CAST({total} AS BIGINT)) div (CAST({total} AS BIGINT) * 2)"
    )
    return (hundredths / 100.0).cast("double")


def json_array_texts(body: ColumnOrName) -> Column:
    """Elements of a JSON array body as raw JSON texts.

    Null when the body is null, is not valid JSON or its top level is not one
    array; an empty array for ``[]``. The body is parsed as the only element
    of an enclosing array, so text before or after it makes it invalid.
    """
    whole = F.from_json(F.concat(F.lit('{"a":['), _col(body), F.lit("]}")), "a array<array<string>>",
                        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})["a"]
    return F.when(F.size(whole) == 1, whole[0])


def short_id(c: ColumnOrName) -> Column:
    """An id text as bytes: lower-case hexadecimal digits take half their length, other text stays as it is.

    The first byte tells which; ``long_id`` gives back the same text.
    """
    c = _col(c)
    digits = F.unhex(c)
    return (F.when(F.lower(F.hex(digits)) == c, F.concat(F.unhex(F.lit("01")), digits))
            .otherwise(F.concat(F.unhex(F.lit("00")), c.cast("binary"))))


def long_id(c: ColumnOrName) -> Column:
    """The text of which ``short_id`` made ``c``."""
    c = _col(c)
    rest = F.substring(c, 2, 2**31 - 1)
    return F.when(F.substring(c, 1, 1) == F.unhex(F.lit("01")), F.lower(F.hex(rest))).otherwise(rest.cast("string"))
