"""Links of stored pages: the pages of a site that describe its company."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadforge.functions.text import HTML_MARKUP, decode_entities, strip_ws
from leadforge.operators.probes import crawl_summaries, latest_crawls

SECTIONS = ("about", "services", "products", "contact")

# The first href of an a element's start tag, after any other attributes. Possessive, so that each character is read once.
_HREF = (
    r"""(?is)^<a(?=[\s/])(?:[\s/]*+(?!href[\s=>/])[^\s>/][^\s=>/]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+)*+"""
    r"""[\s/]*+href\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]*+))"""
)
# The parts of a reference, as RFC 3986 names them: scheme, authority, path and query; the fragment is left out.
_REFERENCE = r"(?s)^(?:([A-Za-z][A-Za-z0-9+.-]*+):)?+(//[^/?#]*+)?+([^?#]*+)(\?[^#]*+)?+"


def hrefs(html: Column) -> Column:
    """The href values of a page's a elements, outside comments, scripts and styles."""
    tags = F.filter(F.regexp_extract_all(html, F.lit(HTML_MARKUP), 0), lambda tag: F.regexp_like(tag, F.lit(_HREF)))
    return F.transform(tags, lambda tag: F.concat(*(F.regexp_extract(tag, _HREF, group) for group in (1, 2, 3))))


def decode_link(value: Column) -> Column:
    """An attribute's value with its references decoded; an open name before '=' is part of a query, not a reference."""
    return strip_ws(decode_entities(F.regexp_replace(value, "&(?=[A-Za-z][A-Za-z0-9]*+=)", "&amp;")))


def _parts(reference: Column) -> Column:
    scheme, authority, path, query = (F.regexp_extract(reference, _REFERENCE, group) for group in (1, 2, 3, 4))
    return F.struct(scheme.alias("scheme"), authority.alias("authority"), path.alias("path"), query.alias("query"))


def without_dot_segments(path: Column) -> Column:
    """An absolute path with its '.' and '..' steps carried out."""
    steps = F.split(path, "/")
    up = steps[F.size(steps) - 1].isin(".", "..")
    kept = F.aggregate(
        F.slice(steps, 2, F.size(steps)), F.array().cast("array<string>"),
        lambda done, step: F.when(step == ".", done).when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0)))).otherwise(F.array_append(done, step)),
    )
    return F.when(path.startswith("/"), F.concat(F.lit("/"), F.array_join(F.when(up, F.array_append(kept, F.lit(""))).otherwise(kept), "/"))).otherwise(path)


def resolved(df: DataFrame, link: str, base: str) -> DataFrame:
    """Add ``url``, the column ``link`` as seen from the page ``base``, with its ``host`` and ``path``, by RFC 3986 without the fragment."""
    r, b = F.col("__r"), F.col("__b")
    own_scheme, own_authority = r.scheme != "", r.authority != ""
    beside = F.when((b.authority != "") & (b.path == ""), F.lit("/")).otherwise(F.regexp_extract(b.path, "(?s)^(.*/)?+", 0))
    path = (
        F.when(own_scheme | own_authority | r.path.startswith("/"), without_dot_segments(r.path))
        .when(r.path == "", b.path)
        .otherwise(without_dot_segments(F.concat(beside, r.path)))
    )
    inherits = ~own_scheme & ~own_authority
    query = F.when(inherits & (r.path == "") & (r.query == ""), b.query).otherwise(r.query)
    scheme = F.when(own_scheme, r.scheme).otherwise(b.scheme)
    authority = F.when(inherits, b.authority).otherwise(r.authority)
    return (
        df.withColumn("__r", _parts(F.col(link))).withColumn("__b", _parts(F.col(base)))
        .select(*df.columns, scheme.alias("scheme"), authority.alias("authority"), path.alias("path"), query.alias("query"))
        .select(
            *df.columns, "scheme", host(F.col("authority")).alias("host"), "path",
            F.concat("scheme", F.lit(":"), "authority", "path", "query").alias("url"),
        )
    )


def host(authority: Column) -> Column:
    """The comparable host of ``//user@host:port``: in lower case, without one leading 'www.'."""
    return F.regexp_replace(F.lower(F.regexp_replace(authority, r"^//(?:.*@)?|:[0-9]*$", "")), r"^www\.", "")


def find_section_pages(attempts: DataFrame) -> DataFrame:
    """``domain, section, url`` of the about, services, products and contact pages that each reachable site links to.

    The links are those of the page that decided the domain's latest crawl, to the same host.
    Pages are fetched by the attempts' unique ids, so a domain with many crawls burdens no task.
    """
    decided = latest_crawls(crawl_summaries(attempts)).where("website_status = 'reachable'").select("domain", F.col("decided_attempt_id").alias("attempt_id"))
    pages = attempts.where("status_code IS NOT NULL AND html IS NOT NULL").select("attempt_id", strip_ws(F.col("url")).alias("base"), "html")
    links = (
        decided.join(pages, "attempt_id")
        .select("domain", "base", F.explode(F.array_distinct(hrefs(F.col("html")))).alias("link"))
        .withColumn("link", decode_link(F.col("link")))
    )
    own = resolved(links, "link", "base").where(
        F.lower("scheme").isin("http", "https") & (F.col("host") != "") & (F.col("host") == host(F.regexp_extract("base", _REFERENCE, 2)))
    )
    sections = F.filter(F.array(*map(F.lit, SECTIONS)), lambda s: F.lower("path").contains(s))
    return own.select("domain", F.explode(sections).alias("section"), "url").distinct()
