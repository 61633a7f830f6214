"""Cleaning of imported export text into typed record values.

Each function maps one text column to its typed value, row by row, with no
dependence on other rows, so the cleaning runs inside one projection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that mean "missing" in an export, compared exactly (the spreadsheet
# and dataframe conventions for empty cells).
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# A plain decimal number: optional sign, digits with optional point and fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# ISO date, optional 'T' or space and HH:mm[:ss], optional fraction, optional offset or Z.
ISO_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[T ]([0-9]{2}:[0-9]{2})(:[0-9]{2})?(?:\.[0-9]+)?(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?$"
)
# Month-first date with H:mm:ss, H:mm or no time.
US_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?:[ ]+([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?)?$"
DIGITS_PATTERN = r"^[0-9]+$"



def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_c(c), r"^\s+|\s+$", "")


def is_missing(c: str | Column) -> Column:
    """True for NULL or a missing-value token (compared exactly, no trimming)."""
    x = _c(c)
    return x.isNull() | x.isin(*MISSING_TOKENS)


def null_if_missing(c: str | Column) -> Column:
    x = _c(c)
    return F.when(~is_missing(x), x)


def _finite(x: Column) -> Column:
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def clean_rsrp(c: str | Column) -> Column:
    """Decimal number spelled by the text, NULL when not a finite plain number."""
    s = strip(c)
    return _finite(F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double")))


def clean_duration(c: str | Column) -> Column:
    """Whole seconds cut toward zero; 0 when missing, not a plain number or not finite."""
    s = strip(c)
    as_double = _finite(F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double")))
    exact = F.when(s.rlike(r"^[+-]?[0-9]+$"), s.try_cast("long"))
    return F.coalesce(exact, as_double.try_cast("long"), F.lit(0).cast("long"))


def clean_call_type(c: str | Column) -> Column:
    """Stripped and upper-cased; '', NAN and NONE become NULL."""
    s = F.upper(strip(c))
    return F.when(~s.isin("", "NAN", "NONE"), s)


def clean_phone_number(c: str | Column) -> Column:
    """Stripped; NULL, 'None' and 'nan' become '' (the unknown caller)."""
    s = strip(c)
    return F.when(s.isNull() | s.isin("None", "nan"), F.lit("")).otherwise(s)


def _ntz(text: Column) -> Column:
    return text.try_cast("timestamp_ntz")


def clean_timestamp(c: str | Column, allow_epoch: str | Column | bool = False) -> Column:
    """Wall-clock time at whole seconds, or NULL.

    Tries every format on every row: ISO date with optional time, fraction and
    offset (the offset is dropped, not applied), then month-first ``M/d/yyyy``
    with ``H:mm:ss``, ``H:mm`` or no time. Where ``allow_epoch`` holds, an
    all-digit value is Unix time in s, ms, us or ns chosen by its size.
    """
    s = strip(c)
    iso_date = F.regexp_extract(s, ISO_PATTERN, 1)
    iso_hm = F.regexp_extract(s, ISO_PATTERN, 2)
    iso_ss = F.regexp_extract(s, ISO_PATTERN, 3)
    iso_text = F.concat(
        iso_date,
        F.lit(" "),
        F.when(iso_hm == "", F.lit("00:00")).otherwise(iso_hm),
        F.when(iso_ss == "", F.lit(":00")).otherwise(iso_ss),
    )
    iso = F.when(s.rlike(ISO_PATTERN), _ntz(iso_text))

    def us(i: int) -> Column:
        return F.regexp_extract(s, US_PATTERN, i)

    us_text = F.concat(
        us(3),
        F.lit("-"),
        F.lpad(us(1), 2, "0"),
        F.lit("-"),
        F.lpad(us(2), 2, "0"),
        F.lit(" "),
        F.lpad(F.when(us(4) == "", F.lit("0")).otherwise(us(4)), 2, "0"),
        F.lit(":"),
        F.when(us(5) == "", F.lit("00")).otherwise(us(5)),
        F.lit(":"),
        F.when(us(6) == "", F.lit("00")).otherwise(us(6)),
    )
    usd = F.when(s.rlike(US_PATTERN), _ntz(us_text))

    parsed = F.coalesce(iso, usd)
    if allow_epoch is False:
        return parsed
    flag = F.lit(True) if allow_epoch is True else _c(allow_epoch)
    n = F.when(flag & s.rlike(DIGITS_PATTERN), s.try_cast("long"))
    exact = n.cast("decimal(20,0)")
    secs = (
        F.when(n < F.lit(10**11), n)
        .when(n < F.lit(10**14), F.floor(exact / 1000))
        .when(n < F.lit(10**17), F.floor(exact / 1000000))
        .otherwise(F.floor(exact / 1000000000))
    ).cast("long")
    epoch = F.when(n.isNotNull(), F.timestamp_add("SECOND", secs, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")))
    return F.coalesce(epoch, parsed)
