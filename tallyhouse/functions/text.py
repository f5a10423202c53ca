"""Whitespace trimming, name normalization and null token handling."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property. Spark's trim() removes U+0020 only.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Strings that represent null in flat files. Matching is case- and whitespace-sensitive.
NULL_TOKENS = ("", "null", "None")

UNKNOWN = "Unknown"


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def sanitize_name(name: Column | str) -> Column:
    """Lowercase a name and replace every character outside a-z and 0-9 with an underscore."""
    return F.regexp_replace(F.lower(name), "[^a-z0-9]", "_")


def snake_name(name: Column | str) -> Column:
    """Normalize a header to a snake_case column name: ``Salary ($)`` becomes ``salary``."""
    return F.btrim(sanitize_name(name), F.lit("_"))


def nullify_null_tokens(text: Column) -> Column:
    """Replace values in ``NULL_TOKENS`` with null."""
    return F.when(~text.isin(*NULL_TOKENS), text)
