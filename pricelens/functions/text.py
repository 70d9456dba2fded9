"""Text cleaning and parsing as native Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelens.presets import MONTH_ABBREVIATIONS

# Blanks that landed price files pad labels with: space, tab, no-break space.
BLANKS = " \t\u00a0"
# White space of any kind, as a spreadsheet cell may carry it: the characters
# for which Python's ``str.isspace`` holds, in code-point order.
WHITESPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
              "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
              "\u2028\u2029\u202f\u205f\u3000")

# A plain decimal number, optionally signed, with an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Decimal numbers that surely fit a double.
BARE_NUMBER = r"^-?[0-9]{1,15}(\.[0-9]{1,15})?\z"
# Texts whose only white space is the space.
PRINTED_ASCII = r"^[ -~]*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_blanks(c: Column | str) -> Column:
    """Strip leading and trailing spaces, tabs and no-break spaces."""
    return F.btrim(_col(c), F.lit(BLANKS))


def trim_whitespace(c: Column | str) -> Column:
    """Strip leading and trailing white space of any kind."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def title_words(c: Column | str) -> Column:
    """First letter of each white-space separated word upper-case, the rest lower-case."""
    # Spaces alone start a new word for initcap, so other white space gets one behind it for the while.
    other = f"([{WHITESPACE.replace(' ', '')}])"
    spaced = F.regexp_replace(_col(c), other, "$1 ")
    # Most texts hold none, and two replacements cost much more than looking.
    return F.when(_col(c).rlike(PRINTED_ASCII), F.initcap(_col(c))).otherwise(F.regexp_replace(F.initcap(spaced), f"{other} ", "$1"))


def parse_number(c: Column | str) -> Column:
    """Parse text as a finite double; anything else (``NaN``, ``abc``, empty) is NULL."""
    text, trimmed = _col(c), trim_whitespace(c)
    # Most numbers are short and bare and need no trimming.  One cast serves both kinds: the code that Spark
    # generates for a table with several numbers must stay small, or the JVM interprets it instead of compiling it.
    number = F.when(text.rlike(BARE_NUMBER), text).otherwise(F.when(trimmed.rlike(NUMBER_PATTERN), trimmed)).try_cast("double")
    return F.nullif(F.nullif(number, F.lit(float("inf"))), F.lit(float("-inf")))


def parse_iso_date(c: Column | str) -> Column:
    """Parse ``yyyy-MM-dd`` text; text that is not a valid ISO date is NULL."""
    return F.try_to_date(_col(c), "yyyy-MM-dd")


def extract_code(c: Column | str, sep: str = "-") -> Column:
    """Trimmed text before the first ``sep`` (``01.1 - FOOD`` gives ``01.1``); NULL without one."""
    col = _col(c)
    return F.when(col.contains(sep), trim_whitespace(F.split_part(col, F.lit(sep), F.lit(1))))


def month_number(c: Column | str) -> Column:
    """``Jan`` to ``Dec`` to 1 to 12, case-sensitive after trimming; anything else NULL."""
    names = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    pos = F.array_position(names, trim_whitespace(c))
    return F.when(pos > 0, pos.cast("int"))
