"""Column expressions over lead and result values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadforge.config import (
    CATEGORIES,
    CONFIDENCE_BANDS,
    PENDING_CATEGORIES,
    SIZE_KEYWORD_DEFAULT,
    SIZE_KEYWORD_RULES,
    SIZES,
    WEBSITE_LABELS,
)
from leadforge.functions.text import strip_ws

# A decimal number as text: 95, 85.7, -3.9, 1e2, +7, .5
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def coerce_confidence(c: Column) -> Column:
    """Stored confidence text as a whole number, truncated toward zero; 0 when unreadable."""
    text = strip_ws(c.cast("string"))
    number = F.when(F.regexp_like(text, F.lit(_DECIMAL)), text.try_cast("double"))
    finite = number.isNotNull() & ~F.isnan(number) & (F.abs(number) != float("inf"))
    return F.coalesce(F.when(finite, number.try_cast("bigint")), F.lit(0).cast("bigint"))


def is_pending(category: Column) -> Column:
    """A lead still needs classifying when its category is null or, stripped, one of the pending values."""
    return category.isNull() | strip_ws(category).isin(*PENDING_CATEGORIES)


def has_domain(domain: Column) -> Column:
    """The domain is usable: neither null nor the empty string (no trimming)."""
    return domain.isNotNull() & (domain != "")


def domain_key(domain: Column) -> Column:
    """Comparable form of a domain: stripped, lower-cased, one leading 'www.' removed."""
    return F.regexp_replace(F.lower(strip_ws(domain)), r"^www\.", "")


def country_key(country: Column) -> Column:
    """Country as typed, stripped and lower-cased; placeholders and bare numbers become null."""
    key = F.lower(strip_ws(country))
    junk = key.isin("", "n/a", "na", "nan", "null", "none") | F.regexp_like(key, F.lit(r"^[0-9]+$"))
    return F.when(~junk, key)


def size_from_text(snippet: Column) -> Column:
    """Keyword size rule over a snippet: first matching rule wins, else the default."""
    text = F.lower(F.coalesce(snippet, F.lit("")))
    out = None
    for size, words in SIZE_KEYWORD_RULES:
        hit = F.lit(False)
        for w in words:
            hit = hit | text.contains(w)
        out = F.when(hit, F.lit(size)) if out is None else out.when(hit, F.lit(size))
    return out.otherwise(F.lit(SIZE_KEYWORD_DEFAULT))


def category_ok(category: Column) -> Column:
    return F.coalesce(category.isin(*CATEGORIES), F.lit(False))


def size_rank(size: Column) -> Column:
    """1-based position on the bucket list; null when the value is not a bucket."""
    pos = F.array_position(F.array(*[F.lit(s) for s in SIZES]), size)
    return F.nullif(pos, F.lit(0)).cast("int")


def confidence_band(confidence: Column) -> Column:
    out = None
    for low, high, label in CONFIDENCE_BANDS:
        cond = confidence.between(low, high)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def website_label_ok(website: Column) -> Column:
    return F.coalesce(website.isin(*WEBSITE_LABELS), F.lit(False))
