"""Spans found in texts, as lists of ``(kind, start, end)`` in code points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<kind:int,start:int,end:int>"


def listed(spans: Column | str, kinds: Sequence[str], by_start: bool) -> Column:
    """The spans as ``kind:start:end``, comma-joined; in the order of their start and kind, or kind and start."""
    names = F.array(*map(F.lit, kinds))
    ordered = F.transform(
        F.col(spans) if isinstance(spans, str) else spans,
        lambda s: F.struct(s["start"], s["kind"], s["end"]) if by_start else F.struct(s["kind"], s["start"], s["end"]),
    )
    text = F.transform(F.array_sort(ordered), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"]))
    return F.array_join(text, ",")


def count_of(spans: str, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
