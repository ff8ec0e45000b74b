"""Scalar classification rules: tiers, seniority, flags, bands and code lists."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gender code list of the source: code -> label.
GENDER_LABELS = {0: "not_specified", 1: "female", 2: "male", 3: "non_binary"}

# Career seniority labels by lower score bound, highest first.
SENIORITY_LEVELS = ((20.0, "A-list"), (10.0, "Star"), (3.0, "Established"))
SENIORITY_DEFAULT = "Rising"

# Genders flagged as under-represented.
UNDERREPRESENTED = ("female", "non_binary")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def categorize_score(col: Column | str, high: float = 10.0, medium: float = 3.0) -> Column:
    """``high`` at or above ``high``, ``medium`` at or above ``medium``, else ``low`` (NULL is low)."""
    c = _c(col)
    return (
        F.when(c >= F.lit(high), F.lit("high"))
        .when(c >= F.lit(medium), F.lit("medium"))
        .otherwise(F.lit("low"))
    )


def popularity_tier(col: Column | str = "popularity_score", high: float = 10.0, medium: float = 3.0) -> Column:
    """The warehouse's popularity tier: :func:`categorize_score` on the score."""
    return categorize_score(col, high, medium)


def threshold_label(col: Column | str, levels: Sequence[tuple[float, str]], default: str) -> Column:
    """First label whose lower bound the value reaches, in the given order; else ``default``."""
    c = _c(col)
    out = None
    for bound, label in levels:
        out = (F.when(c >= F.lit(bound), F.lit(label)) if out is None
               else out.when(c >= F.lit(bound), F.lit(label)))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def career_seniority(col: Column | str = "popularity_score") -> Column:
    """``A-list`` from 20, ``Star`` from 10, ``Established`` from 3, else ``Rising``."""
    return threshold_label(col, SENIORITY_LEVELS, SENIORITY_DEFAULT)


def membership_flag(col: Column | str, values: Sequence[str] = UNDERREPRESENTED) -> Column:
    """1 when the value is in ``values``, else 0 (NULL gives 0)."""
    return F.when(_c(col).isin(list(values)), F.lit(1)).otherwise(F.lit(0))


def share_band(col: Column | str, cuts: tuple[float, float] = (20.0, 35.0)) -> Column:
    """Colour band of a percentage: below the first cut red, below the second orange, else green."""
    c = _c(col)
    return (F.when(c < F.lit(cuts[0]), F.lit("red"))
            .when(c < F.lit(cuts[1]), F.lit("orange"))
            .otherwise(F.lit("green")))


def decode_codes(col: Column | str, mapping: Mapping[int, str] = GENDER_LABELS) -> Column:
    """Map codes to labels; codes outside the mapping and NULL give NULL."""
    c = _c(col)
    out = None
    for code, label in mapping.items():
        out = (F.when(c == F.lit(code), F.lit(label)) if out is None
               else out.when(c == F.lit(code), F.lit(label)))
    return out
