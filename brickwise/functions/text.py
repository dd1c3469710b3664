"""Column expressions for raw text: trimming, blanks, synonyms and numbers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from brickwise import config


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utrim(c: str | Column) -> Column:
    """Strip leading and trailing Unicode white space; NULL stays NULL.

    A character-set trim, not a regular expression: it stops at the first
    character outside the set on each side, so long texts cost no more than
    their padding.
    """
    return F.btrim(_col(c), F.lit(config.WHITESPACE_CHARS))


def blank_to_unknown(c: str | Column) -> Column:
    """NULL or empty text becomes the Unknown label."""
    c = _col(c)
    return F.when(c.isNull() | (c == ""), F.lit(config.UNKNOWN_LABEL)).otherwise(c)


def replace_values(c: str | Column, mapping: Mapping[str, str]) -> Column:
    """Whole-value, case-sensitive replacement; other values pass unchanged."""
    c = _col(c)
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, c), c)


def is_plain_number(c: str | Column) -> Column:
    return _col(c).rlike(config.PLAIN_NUMBER_PATTERN)


def to_number(c: str | Column) -> Column:
    """Trimmed text that is a plain decimal number, as a double; else NULL.

    The pattern guard keeps 'NaN', 'inf', '4d' and '1,250' out, which a bare
    cast would accept or reject inconsistently.
    """
    t = utrim(c)
    return F.when(is_plain_number(t), t.try_cast("double"))


def price_text(c: str | Column) -> Column:
    """Currency text with every '$' and ',' removed, then trimmed."""
    return utrim(F.regexp_replace(_col(c), r"[$,]", ""))


def price_is_malformed(c: str | Column) -> Column:
    """True when a non-NULL price is not a plain number once '$' and ',' are gone."""
    t = price_text(c)
    return _col(c).isNotNull() & ~F.coalesce(is_plain_number(t) & t.try_cast("decimal(18,2)").isNotNull(), F.lit(False))


def parse_price(c: str | Column) -> Column:
    """Exact price in cents (decimal(18,2), rounded half up); NULL if missing or malformed."""
    t = price_text(c)
    return F.when(is_plain_number(t), t.try_cast("decimal(18,2)"))
