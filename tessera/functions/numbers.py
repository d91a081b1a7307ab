"""Tolerant price parsing, as the catalog sort understands numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.text import remove_unicode_space, strip_unicode

# A decimal floating-point literal: optional sign, ASCII digits with at most
# one '.', optional exponent, underscores only between digits.
_DIGITS = r"[0-9](?:_?[0-9])*"
_FLOAT = (rf"^[+-]?(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?$")
_SPECIAL = r"(?i)^[+-]?(?:nan|inf|infinity)$"


def _literal_value(s: Column) -> Column:
    """The value of ``s`` if it is a float literal, else null."""
    special = (F.when(F.lower(s).contains("nan"), F.lit(float("nan")))
               .when(s.startswith("-"), F.lit(float("-inf")))
               .otherwise(F.lit(float("inf"))))
    return (F.when(s.rlike(_FLOAT), F.replace(s, F.lit("_"), F.lit("")).try_cast("double"))
            .when(s.rlike(_SPECIAL), special))


def parse_number(c: Column, default: float = 0.0) -> Column:
    """Strip, parse; else retry with every ',' as '.'; else ``default``.

    Thousands separators are not understood: '1 299' and '1,234.5' give the
    default and '1,234' gives 1.234.  Null and blank text give the default.
    """
    s = strip_unicode(c)
    return F.coalesce(_literal_value(s), _literal_value(F.replace(s, F.lit(","), F.lit("."))),
                      F.lit(float(default)))


def parse_grouped_number(c: Column, default: float = 0.0) -> Column:
    """Like :func:`parse_number` after removing spaces, no-break and narrow no-break
    spaces, so '1 299' reads as 1299 (the site's own numeric order)."""
    return parse_number(F.regexp_replace(c, r"[ \u00a0\u202f]", ""), default)


def shown_amount(c: Column) -> Column:
    """The amount that a price text shows, whatever stands around it; null if it shows none.

    White space between digits is dropped.  Where both ',' and '.' occur, the
    one that comes first groups digits; a single kind is the decimal point.
    So '1079 руб.' is 1079, '1,234.50' is 1234.5 and '12,5' is 12.5.
    """
    digits = remove_unicode_space(F.regexp_extract(c, "(?s)[0-9](?:.*[0-9])?", 0))
    comma, point = F.instr(digits, ","), F.instr(digits, ".")
    plain = F.when((comma > 0) & (point > 0), F.when(comma < point, F.replace(digits, F.lit(","), F.lit("")))
                   .otherwise(F.replace(digits, F.lit("."), F.lit("")))).otherwise(digits)
    plain = F.replace(plain, F.lit(","), F.lit("."))
    return F.when(plain.rlike(r"^[0-9]+(\.[0-9]+)?$"), plain.cast("double"))
