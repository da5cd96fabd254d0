"""DuckDB spellings of the shared string rules, for the reference SQL beside each query."""

# Python's white space in RE2 syntax: \s covers only ASCII, so the Unicode spaces are listed.
WS = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


def pending(category: str = "category") -> str:
    return f"({category} IS NULL OR {strip(category)} IN ('', 'Unknown', 'nan', 'NaN'))"


def has_domain(domain: str = "domain") -> str:
    return f"({domain} IS NOT NULL AND {domain} <> '')"


def confidence(expr: str = "confidence") -> str:
    s = strip(f"CAST({expr} AS VARCHAR)")
    number = (
        f"CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({s} AS DOUBLE) END"
    )
    return f"COALESCE(CASE WHEN isfinite({number}) THEN TRY_CAST(trunc({number}) AS BIGINT) END, 0)"


def domain_key(expr: str = "domain") -> str:
    return f"regexp_replace(lower({strip(expr)}), '^www\\.', '')"


def country_key(expr: str = "country") -> str:
    k = f"lower({strip(expr)})"
    return (
        f"CASE WHEN {k} IN ('', 'n/a', 'na', 'nan', 'null', 'none') OR regexp_full_match({k}, '[0-9]+') "
        f"THEN NULL ELSE {k} END"
    )
