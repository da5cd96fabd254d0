"""String expressions: Unicode white space, HTML to visible text, entity decoding."""

from __future__ import annotations

import html.entities
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# One white-space character as Python's str.isspace() sees it: Java's Unicode \s
# plus the four information separators U+001C to U+001F.
WS = r"[\s\x1c-\x1f]"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` removes only spaces)."""
    return F.regexp_replace(c, rf"(?U)^{WS}+|{WS}+$", "")


def collapse_ws(c: Column) -> Column:
    """Turn every run of Unicode white space into one space."""
    return F.regexp_replace(c, rf"(?U)(?! (?!{WS})){WS}+", " ")  # a single space stays as it is


def is_blank(c: Column) -> Column:
    """True when the text is empty or white space only (null stays null)."""
    return F.regexp_like(c, F.lit(rf"(?U)^{WS}*$"))


# Attribute text of a tag. A quote opens a value only after '=', and a '>' inside such a value
# does not end the tag. Possessive quantifiers keep the scan linear.
_ATTRS = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+)[^>=]*+)*+"""

# Everything that is not visible text, in one left-to-right scan: comments, the three
# elements dropped with their content (an unclosed one runs to the end), and any other
# tag, doctype or processing instruction.
HTML_MARKUP = (
    r"(?is)<!--.*?(?:-->|\z)"
    rf"|<(script|style|noscript)(?=[\s/>]){_ATTRS}>.*?(?:</\1\s*>|\z)"
    rf"|<[/!?]?[a-z]{_ATTRS}>"
)

# One character reference, or a run of plain text, or a lone ampersand.
_ENTITY_TOKENS = r"&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[A-Za-z][A-Za-z0-9]{0,40};?)|[^&]+|&"

# Names that are also read without a semicolon, even with other letters behind them; the longest one counts.
_OPEN_NAMES = "^&(" + "|".join(sorted((k for k in html.entities.html5 if not k.endswith(";")), key=len, reverse=True)) + ")"

# The characters that pages mean by the numbers 128 to 159: those of Windows-1252, where it has one.
_WINDOWS_1252 = "".join(bytes([n]).decode("cp1252", "ignore") or chr(n) for n in range(128, 160))


def _sql_str(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


@lru_cache(maxsize=1)
def _entity_map_sql() -> str:
    # Named references of HTML5 with their trailing semicolon, from the standard library. A map is searched
    # from its start, so the names that pages mostly use, those of HTML 4, stand first.
    names = {k[:-1]: v for k, v in html.entities.html5.items() if k.endswith(";")}
    names = {k: names[k] for k in sorted(names, key=lambda k: (k not in html.entities.name2codepoint, len(k)))}
    keys = ",".join(_sql_str(k) for k in names)
    values = ",".join(_sql_str(v) for v in names.values())
    return f"map_from_arrays(array({keys}), array({values}))"


def _codepoint_char(cp: Column) -> Column:
    """The character that a numeric reference means; U+FFFD for 0, surrogates and values past U+10FFFF."""
    ok = cp.isNotNull() & (cp > 0) & (cp <= 0x10FFFF) & ~cp.between(0xD800, 0xDFFF)
    char = F.decode(F.unhex(F.lpad(F.hex(cp), 8, "0")), "UTF-32")
    windows = F.lit(_WINDOWS_1252).substr((cp - 127).cast("int"), F.lit(1))
    return F.when(cp.between(128, 159), windows).when(ok, char).otherwise(F.lit("\ufffd"))


def decode_entities(c: Column) -> Column:
    """Decode named, decimal and hex character references in one pass, so '&amp;lt;' gives '&lt;'."""
    entity_map = F.expr(_entity_map_sql())

    def decode_token(t: Column) -> Column:
        is_ref = t.startswith("&") & (F.length(t) > 1)
        number = is_ref & (F.substring(t, 2, 1) == "#")
        hexadecimal = number & F.substring(t, 3, 1).isin("x", "X")
        body = F.rtrim(t, F.lit(";"))
        hex_digits = F.ltrim(F.substring(body, 4, 1 << 30), F.lit("0"))
        hex_cp = F.when(F.length(hex_digits) <= 8, F.conv(hex_digits, 16, 10).try_cast("bigint"))
        dec_cp = F.substring(body, 3, 1 << 30).try_cast("bigint")
        closed = F.when(t.endswith(";"), F.element_at(entity_map, F.substring(body, 2, 1 << 30)))
        open_name = F.regexp_extract(t, _OPEN_NAMES, 1)
        opened = F.when(
            open_name != "", F.concat(F.element_at(entity_map, open_name), t.substr(F.length(open_name) + 2, F.length(t)))
        )
        return (
            F.when(hexadecimal, _codepoint_char(hex_cp))
            .when(number, _codepoint_char(dec_cp))
            .when(is_ref, F.coalesce(closed, opened, t))
            .otherwise(t)
        )

    # ``c`` stands here once, since Spark would work it out again for each further time.
    tokens = F.regexp_extract_all(c, F.lit(_ENTITY_TOKENS), 0)
    return F.array_join(F.transform(tokens, decode_token), "")


def html_to_text(html: Column) -> Column:
    """Visible text of an HTML page.

    Comments, the doctype and script, style and noscript elements are removed with
    their content; every other tag becomes a separator. Character references are
    decoded after the markup is gone, then white space runs collapse to one space
    and the ends are stripped, which equals joining the stripped text pieces with
    single spaces.
    """
    text = F.regexp_replace(html, HTML_MARKUP, " ")
    return F.trim(collapse_ws(decode_entities(text)))
