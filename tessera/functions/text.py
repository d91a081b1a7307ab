"""Column helpers for text cleaning, all built from JVM-side Spark functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.strip() understands it: the (?U) flag
# makes Java's \s Unicode-aware, plus the separators Python also strips.
_WS = r"[\s\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_STRIP = rf"(?U)^{_WS}+|{_WS}+$"
# ASCII white space as HTML defines it (space, tab, LF, FF, CR).
_HTML_WS = r"[ \t\n\f\r]"


def strip_unicode(c: Column) -> Column:
    """Remove surrounding Unicode white space (``trim`` only removes spaces)."""
    return F.regexp_replace(c, _STRIP, "")


def remove_unicode_space(c: Column) -> Column:
    """Remove all Unicode white space."""
    return F.regexp_replace(c, f"(?U){_WS}", "")


def collapse_html_space(c: Column) -> Column:
    """Collapse runs of HTML white space to one space and trim: browser-like visible text."""
    return F.regexp_replace(F.regexp_replace(c, _HTML_WS + "+", " "), r"^ | $", "")


def strip_html_space(c: Column) -> Column:
    """Remove surrounding HTML (ASCII) white space, as URL parsing does."""
    return F.regexp_replace(c, rf"^{_HTML_WS}+|{_HTML_WS}+$", "")
