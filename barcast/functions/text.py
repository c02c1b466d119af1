"""Whitespace and entity handling shared by page, listing, drop and request parsing."""

import html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace as Python's str.isspace sees it: Java's Unicode \s plus the
# four information separators U+001C..U+001F.
WS_CLASS = r"[\s\x1c-\x1f]"


def strip_ws(c: Column) -> Column:
    """Remove Unicode whitespace from both ends."""
    return F.regexp_replace(c, f"(?U)^{WS_CLASS}+|{WS_CLASS}+$", "")


def clean_ws(c: Column) -> Column:
    """Strip both ends, then collapse each run of two or more whitespace characters to one space.

    A single inner whitespace character (a lone tab, say) is kept as it is.
    """
    return F.regexp_replace(strip_ws(c), f"(?U){WS_CLASS}{{2,}}", " ")


def _unescape_all(texts: pd.Series) -> pd.Series:
    return texts.map(lambda row: None if row is None else [html.unescape(t) for t in row])


def decode_entities(texts: Column) -> Column:
    """An array of page texts with all numeric and named HTML character references decoded.

    It counts as nondeterministic, so that Spark does not decode again, in Python workers of its own, for each filter on the result.
    """
    return F.pandas_udf(_unescape_all, "array<string>").asNondeterministic()(texts)


def parse_count(c: Column) -> Column:
    """Stripped text of an optional sign and decimal digits as an int; null when unusable."""
    s = strip_ws(c)
    return F.when(s.rlike(r"^[+-]?[0-9]+$"), s.try_cast("int"))


def parse_decimal(c: Column, dtype: str = "decimal(15,6)") -> Column:
    """Stripped numeric text as a decimal; text that is not a number gives null."""
    s = strip_ws(c)
    return F.when(s.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), s.try_cast(dtype))


def parse_whole(c: Column) -> Column:
    """Stripped numeric text truncated toward zero to a whole number (``123.0`` gives 123)."""
    return parse_decimal(c, "decimal(38,10)").try_cast("bigint")


def parse_iso_date(c: Column) -> Column:
    """Stripped ``yyyy-MM-dd`` text as a date; anything else, or an impossible day, gives null."""
    s = strip_ws(c)
    return F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), s.try_cast("date"))
