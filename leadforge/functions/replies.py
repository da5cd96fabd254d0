"""Column expressions over raw language-model replies."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadforge.config import ERROR_CLASSES
from leadforge.functions.text import WS, is_blank, strip_ws

FENCE = "```"
NO_JSON_PREFIX = "Could not extract JSON from response: "
RETRYABLE_CLASSES = ("quota", "disabled", "empty")
DECISIVE_CLASSES = ("success", "fatal")


def strip_fences(reply: Column) -> Column:
    """Stripped reply; when it opens with a code fence, the first fenced segment, stripped."""
    t = strip_ws(reply)
    inner = strip_ws(F.split_part(t, F.lit(FENCE), F.lit(2)))
    return F.when(t.startswith(FENCE), inner).otherwise(t)


def extract_json(stripped: Column) -> Column:
    """From the first '{' to the last '}' across lines; null when no '{' has a '}' after it."""
    span = F.regexp_extract(stripped, r"(?s)\{.*\}", 0)
    return F.nullif(span, F.lit(""))


def error_class(text: Column) -> Column:
    """Class of an error text by ``ERROR_CLASSES``; ``fatal`` when none fits."""
    found = F.lit("fatal")
    for name, exact, any_case in reversed(ERROR_CLASSES):
        tests = [text.contains(t) for t in exact] + [F.lower(text).contains(t) for t in any_case]
        found = F.when(reduce(or_, tests), name).otherwise(found)
    return found


def attempt_class(error: Column, reply: Column, stripped: Column, json_text: Column) -> Column:
    """Class of one model attempt: success, or the class of its error text."""
    no_json = F.concat(F.lit(NO_JSON_PREFIX), stripped)
    return (
        F.when(error.isNotNull(), error_class(error))
        .when(reply.isNull() | is_blank(reply), F.lit("empty"))
        .when(json_text.isNotNull(), F.lit("success"))
        .otherwise(error_class(no_json))
    )


def strict_json_object(json_text: Column) -> Column:
    """True when the text is exactly one standard JSON object (white space around allowed).

    Spark's JSON parser stops after the first complete value and ignores what follows,
    so the text is parsed inside two wrappers: as the only element of an array and as
    the value of an object. Any second value, or a stray bracket closing either wrapper
    early, makes one of the two parses fail.
    """
    in_array = F.try_parse_json(F.concat(F.lit("["), json_text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), json_text, F.lit("}")))
    first = F.try_variant_get(in_array, "$[0]", "variant")
    second = F.try_variant_get(in_array, "$[1]", "variant")
    is_object = F.schema_of_variant(first).startswith("OBJECT")
    ok = in_array.isNotNull() & in_object.isNotNull() & second.isNull() & is_object
    return F.coalesce(ok, F.lit(False))


def variant_text(value: Column) -> Column:
    """A JSON value as text: strings as themselves, JSON null as null, anything else as its JSON."""
    is_string = F.schema_of_variant(value) == "STRING"
    return (
        F.when(value.isNull() | F.is_variant_null(value), F.lit(None).cast("string"))
        .when(is_string, F.try_variant_get(value, "$", "string"))
        .otherwise(F.to_json(value))
    )


_NUMERIC_PREFIXES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT", "DECIMAL")


def variant_confidence(value: Column) -> Column:
    """Strict whole-number reading of a reply's confidence; null means the row fails.

    Numbers truncate toward zero, booleans give 1 and 0, and a string must hold an
    optionally signed whole number. Any other string, JSON null, a list or an object
    has no reading.
    """
    kind = F.schema_of_variant(value)
    numeric = F.lit(False)
    for p in _NUMERIC_PREFIXES:
        numeric = numeric | kind.startswith(p)
    as_double = F.try_variant_get(value, "$", "double")
    as_long = F.try_variant_get(value, "$", "bigint")
    number = F.when(kind.startswith("DOUBLE") | kind.startswith("FLOAT"), as_double.try_cast("bigint")).otherwise(
        F.coalesce(as_long, as_double.try_cast("bigint"))
    )
    text = F.try_variant_get(value, "$", "string")
    whole = F.regexp_like(text, F.lit(rf"(?U)^{WS}*[+-]?[0-9]+{WS}*$"))
    return (
        F.when(numeric, number)
        .when(kind == "BOOLEAN", F.try_variant_get(value, "$", "boolean").cast("bigint"))
        .when((kind == "STRING") & whole, strip_ws(text).try_cast("bigint"))
    )
