"""Column expressions for cleaning free-text values."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Strings that represent a missing value in spreadsheet and DataFrame exports.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Truthy flag values. Reports accept only whole words; label masking also accepts initials.
TRUE_WORDS = ("1", "true", "yes")
TRUE_WORDS_AND_INITIALS = ("1", "true", "t", "yes", "y")


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quoted_col(name: str) -> Column:
    """Return the column with exactly this name, even if the name contains dots or spaces."""
    return F.expr(_quote_identifier(name))


def any_of_pattern(literals: Iterable[str]) -> str:
    """Build a regular expression that matches any of the literal strings."""
    return "(?:" + "|".join(re.escape(literal) for literal in literals) + ")"


def is_one_of(text: Column | str, choices: Iterable[str]) -> Column:
    """Check whether the text equals one of the choices; null for null input."""
    return F.rlike(text, F.lit(rf"\A{any_of_pattern(choices)}\z"))


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's `trim` only removes plain spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def null_if_missing(column: str) -> Column:
    """Cast the named column to string and replace exact matches of `MISSING_TOKENS` with null."""
    text = f"string({_quote_identifier(column)})"
    tokens = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
    return F.expr(f"IF({text} IN ({tokens}), NULL, {text})")


def is_true(flag: Column | str, true_values: Iterable[str] = TRUE_WORDS) -> Column:
    """Parse a string flag as a boolean, ignoring case and surrounding whitespace; null is false."""
    return is_one_of(F.lower(trim_whitespace(flag)), true_values).eqNullSafe(True)


def strip_suffix(text: Column | str, *suffixes: str) -> Column:
    """Remove the longest matching suffix, if any."""
    return F.regexp_replace(text, rf"{any_of_pattern(suffixes)}\z", "")


def extract_or_null(text: Column | str, pattern: str) -> Column:
    """Extract group 1 of the first match; null if there is no match or the group is empty."""
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))
