"""Normalization of the free-form text sent by collectors."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of Unicode whitespace to a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, f"[{WHITESPACE}]+", " "))


def clean_category(text: Column) -> Column:
    """Lowercase a weather category and trim Unicode whitespace; return null if empty."""
    return F.nullif(F.lower(F.btrim(text, F.lit(WHITESPACE))), F.lit(""))
