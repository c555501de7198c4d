"""Column-level expressions shared by the jobs.

All are built-in Spark expressions (no UDFs), so they stay inside whole-stage
code generation.  Parsing is strict and explicit instead of relying on cast
leniency, which differs between engines and session settings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from campaignkit.params import LOCAL_OFFSET_SECONDS

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

_EPOCH_DAY = dt.date(1970, 1, 1)

# Catalogue item-status codes and their labels; other codes have no label.
ITEM_STATUS_LABELS = (
    (0, "delete"), (1, "normal"), (2, "reviewing"), (3, "banned"),
    (4, "invalid"), (5, "invalid"), (6, "offensive hide"), (7, "auditing"),
)

# Flash-sale kinds that count as a flash sale.
FLASH_SALE_TYPES = (0, 1, 3, 4)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c: str | Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def iso_date(c: str | Column) -> Column:
    """Date from text that is exactly yyyy-MM-dd and a real day (year 0001 or later), else NULL."""
    c = col(c)
    well_formed = F.regexp_like(c, F.lit(ISO_DATE_PATTERN)) & (F.substring(c, 1, 4) != F.lit("0000"))
    return F.when(well_formed, c.try_cast("date"))


def strict_integer(c: str | Column) -> Column:
    """Base-10 integer after trimming white space (leading zeros allowed), else NULL."""
    t = strip_blanks(c)
    return F.when(F.regexp_like(t, F.lit(INTEGER_PATTERN)), t.try_cast("bigint"))


def decimal_id(c: str | Column) -> Column:
    """Id written as any decimal number (' 123.0', '1.23E2'), rounded to an integer."""
    t = strip_blanks(c)
    number = t.try_cast("decimal(38,12)")
    return F.when(F.regexp_like(t, F.lit(DECIMAL_PATTERN)), F.round(number, 0).try_cast("bigint"))


def required_integer(c: str | Column, what: str) -> Column:
    """Like strict_integer, but a non-NULL value that does not parse fails the job."""
    raw = col(c)
    parsed = strict_integer(raw)
    return F.when(
        raw.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"unparsable {what}: '"), raw, F.lit("'"))),
    ).otherwise(parsed)


def local_date(epoch_seconds: str | Column, offset_seconds: int = LOCAL_OFFSET_SECONDS) -> Column:
    """Local calendar date of an epoch-seconds value, by integer day arithmetic.

    Independent of the session time zone.
    """
    days = F.floor((col(epoch_seconds) + F.lit(offset_seconds)) / F.lit(86400)).cast("int")
    return F.date_from_unix_date(days)


def local_hour(epoch_seconds: str | Column, offset_seconds: int = LOCAL_OFFSET_SECONDS) -> Column:
    seconds_of_day = F.pmod(col(epoch_seconds) + F.lit(offset_seconds), F.lit(86400))
    return F.floor(seconds_of_day / F.lit(3600)).cast("int")


def local_day_bounds(first: dt.date, last: dt.date,
                     offset_seconds: int = LOCAL_OFFSET_SECONDS) -> tuple[int, int]:
    """Inclusive epoch-seconds range covering local days first..last.

    A range test on the raw column is pushed into the Parquet scan, unlike a
    test on a derived date.
    """
    lo = (first - _EPOCH_DAY).days * 86400 - offset_seconds
    hi = ((last - _EPOCH_DAY).days + 1) * 86400 - offset_seconds - 1
    return lo, hi


def local_datetime_text(epoch_seconds: str | Column,
                        offset_seconds: int = LOCAL_OFFSET_SECONDS) -> Column:
    """Local time as yyyy-MM-dd HH:mm:ss text, independent of the session zone."""
    e = col(epoch_seconds) + F.lit(offset_seconds)
    secs = F.pmod(e, F.lit(86400))
    day = F.date_from_unix_date(F.floor(e / F.lit(86400)).cast("int"))
    return F.format_string(
        "%s %02d:%02d:%02d",
        F.date_format(day, "yyyy-MM-dd"),
        F.floor(secs / 3600).cast("int"),
        F.floor(F.pmod(secs, F.lit(3600)) / 60).cast("int"),
        F.pmod(secs, F.lit(60)).cast("int"),
    )


def text_date_part(text: str | Column) -> Column:
    """Date written before the first blank of a datetime text, strictly parsed."""
    return iso_date(F.substring_index(col(text), " ", 1))


def is_flash(flash_sale_type: str | Column) -> Column:
    """1 for flash-sale kinds, 0 otherwise (NULL included)."""
    return F.when(col(flash_sale_type).isin(*FLASH_SALE_TYPES), 1).otherwise(0)


def flag(condition: Column) -> Column:
    """0/1 integer from a condition; an unknown condition gives 0."""
    return F.when(condition, 1).otherwise(0)


def offer_price(unit_price: str | Column, rebate: str | Column, quantity: str | Column) -> Column:
    """Unit price plus the per-unit share of the line's rebate; NULL for quantity 0."""
    return col(unit_price) + F.try_divide(col(rebate), col(quantity))


def item_status_label(status: str | Column) -> Column:
    status = col(status)
    expr = None
    for code, label in ITEM_STATUS_LABELS:
        expr = (F.when if expr is None else expr.when)(status == code, label)
    return expr


def category_name(entry: Column) -> Column:
    """Second ':'-separated field of an 'id:name' entry; NULL without a colon."""
    return F.when(entry.contains(":"), F.split(entry, ":").getItem(1))


def category_id(entry: Column) -> Column:
    """Text before the first ':' (the whole entry when it has no colon)."""
    return F.substring_index(entry, ":", 1)


def path_level_name(paths: str | Column, level: int) -> Column:
    """Name of entry ``level`` (1-based) of the first path; NULL when absent."""
    first_path = F.try_element_at(col(paths), F.lit(1))
    return category_name(F.try_element_at(first_path, F.lit(level)))


def tier_group(tier: str | Column) -> Column:
    """Access group of a level-2 tier: 'CB', 'MT' or the tier itself."""
    tier = col(tier)
    return F.when(tier.contains("CB"), "CB").when(tier.contains("MT-"), "MT").otherwise(tier)


def digits_key(*cols: str | Column) -> Column:
    """Decimal texts of the columns joined without separator; NULL if any is NULL."""
    return F.concat(*[col(c).cast("string") for c in cols])
