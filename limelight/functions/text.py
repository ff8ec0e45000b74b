"""Text cleaning and labelling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode space separators (category Zs: U+0020, U+00A0, U+3000 and the rest)
# at either end of the text. Tabs are not separators and stay.
_EDGE_SPACES = r"^\p{Zs}+|\p{Zs}+\z"


def trim_spaces(col: Column | str) -> Column:
    """Strip Unicode space separators at both ends; inner text and tabs stay; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_SPACES, "")


def display_label(name: Column | str, group: Column | str) -> Column:
    """``name (group)``; NULL when the name is NULL."""
    n = F.col(name) if isinstance(name, str) else name
    g = F.col(group) if isinstance(group, str) else group
    return F.when(n.isNotNull(), F.concat(n, F.lit(" ("), F.coalesce(g, F.lit("")), F.lit(")")))


def contains_ignore_case(col: Column | str, text: str) -> Column:
    """Literal substring match after Unicode lower-casing of both sides.

    ``%`` and ``_`` have no special meaning, an empty text matches every
    non-NULL value, and NULL never matches. The Greek final sigma counts as a
    sigma, which is what its capital turns into inside a word.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.translate(F.lower(c), "ς", "σ").contains(F.lit(text.lower().replace("ς", "σ"))), F.lit(False))


def fill_unknown(col: Column | str, default: str = "Unknown") -> Column:
    """NULL becomes ``default``; other values stay as given."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(default))


def differs_flag(a: Column | str, b: Column | str) -> Column:
    """True when the two texts differ by code points; NULL when either is NULL."""
    ca = F.col(a) if isinstance(a, str) else a
    cb = F.col(b) if isinstance(b, str) else b
    return ca != cb
