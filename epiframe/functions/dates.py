"""Calendar expressions over the reported day.

Reported dates arrive as free text. Every analysis reads them through
``report_day``: surrounding white space is removed and the rest must be a
real ``yyyy-MM-dd`` calendar day; anything else becomes a null day instead of
failing the job. All period labels derive from that day, so they are null
exactly when the day is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# White space as Unicode defines it, plus the ASCII separator controls that
# Python's str.strip() also removes, listed for btrim, which needs no regular
# expression: tab, line feed, vertical tab, form feed, carriage return, the four ASCII
# separators, space, next line, no-break space, ogham space mark, the spaces
# U+2000 to U+200A, line and paragraph separators, narrow no-break space,
# medium mathematical space and ideographic space.
WHITE_SPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
               + "".join(chr(c) for c in range(0x2000, 0x200B))
               + "\u2028\u2029\u202f\u205f\u3000")


def strip_space(text: Column) -> Column:
    """Remove surrounding white space (the Unicode set above) without a regular expression."""
    return F.btrim(text, F.lit(WHITE_SPACE))


ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_day(text: Column) -> Column:
    """Strict ISO day from text; null for anything that is not a real day.

    Clean ``yyyy-MM-dd`` text, nearly every row, takes a plain cast; only
    the few rows it rejects are trimmed and tried again (``coalesce`` stops
    at the first non-null).
    """
    fast = F.when(text.rlike(ISO_DAY), text.try_cast("date"))
    trimmed = strip_space(text)
    slow = F.when(trimmed.rlike(ISO_DAY), trimmed.try_cast("date"))
    return F.coalesce(fast, slow)


def report_day(df: DataFrame, col: str = "date") -> Column:
    """The reported day of each row, whether ``col`` holds text or a date."""
    dtype = df.schema[col].dataType
    if isinstance(dtype, T.DateType):
        return F.col(col)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.to_date(F.col(col))
    return parse_day(F.col(col))


def month_label(day: Column) -> Column:
    """``yyyy-MM`` text; sorts in time order."""
    return F.date_format(day, "yyyy-MM")


def year_label(day: Column) -> Column:
    return F.date_format(day, "yyyy")


def month_of_year(day: Column) -> Column:
    """Two-digit month, as used for ``month=MM`` partition folders."""
    return F.date_format(day, "MM")


def quarter_label(day: Column) -> Column:
    """``2020-Q1`` style label; January to March is quarter 1."""
    return F.concat(year_label(day), F.lit("-Q"), F.quarter(day).cast("string"))


def week_label(day: Column) -> Column:
    """Seven-day blocks counted from 1 January: ``2020-W01`` to ``2020-W53``.

    Block 1 always starts on 1 January, and 31 December falls in block 53.
    The two-digit block keeps text order equal to time order.
    """
    block = F.floor((F.dayofyear(day) - 1) / 7) + 1
    return F.concat(year_label(day), F.lit("-W"), F.lpad(block.cast("string"), 2, "0"))


def weekday_name(day: Column) -> Column:
    """Full English weekday name, Monday to Sunday."""
    return F.date_format(day, "EEEE")


# The same reported-day rule in DuckDB SQL, for reference queries that check
# the Spark results: trimmed text that is a real yyyy-MM-dd day, else null.
DUCKDB_DAY = (
    r"CASE WHEN regexp_full_match(regexp_replace(date, '^\s+|\s+$', '', 'g'), "
    r"'[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    r"THEN try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d')::DATE END"
)
DAYS_CTE = f"WITH obs AS (SELECT *, {DUCKDB_DAY} AS day FROM observations) "
