"""Text cleaning of sheet cells: white space, footnote marks and number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (the White_Space property): ASCII tab, line feed, vertical tab,
# form feed, carriage return and space, next line, no-break space, ogham space mark,
# the en quad to hair space block, line and paragraph separators, narrow no-break
# space, medium mathematical space and ideographic space.
WS_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
# The same set as a regex character class (Java and RE2 syntax).
WS_CLASS = (
    r"[\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# Footnote marks removed anywhere in a region name.
FOOTNOTE_MARKS = "#*"

# Cell texts (after trimming, compared lower-cased) that mean "no value".
MISSING_TOKENS = ("", "na", "nan", "none", "-")

# A plain decimal number once commas are removed: optional sign, digits, optional
# fraction. Anything else (such as "#N/A" or "n.r.") is not a number.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (tabs and no-break spaces too).

    A character-set trim, not a regex, so it stays cheap on every cell.
    """
    return F.btrim(_col(c), F.lit(WS_CHARS))


def clean_region_name(c: Column | str) -> Column:
    """Delete every footnote mark, then trim white space. Idempotent."""
    return strip_ws(F.translate(_col(c), FOOTNOTE_MARKS, ""))


def parse_number(c: Column | str) -> Column:
    """Parse a published count or rank cell into a double, or null.

    Digit grouping of any style ("4,56,959", "456,959") is accepted by deleting every
    comma; missing-value tokens and junk become null. The regex guard keeps "NaN",
    "Infinity" and suffixes like "12d", which a bare cast accepts, out of the result.
    """
    raw = _col(c)
    t = strip_ws(raw)
    digits = F.replace(t, F.lit(","), F.lit(""))
    bare = F.replace(raw, F.lit(","), F.lit(""))
    return (
        # Digits and commas, the common case, skip trimming and token checks.
        F.when(bare.rlike("^[0-9]+$"), bare.try_cast("double"))
        .when(t.isNull() | F.lower(t).isin(*MISSING_TOKENS), F.lit(None).cast("double"))
        .when(digits.rlike(NUMBER_PATTERN), digits.try_cast("double"))
        .otherwise(F.lit(None).cast("double"))
    )
