"""Find secrets in texts: exact formats, and parts of a credential that are telling only together.

A long random string alone is no evidence. Near an account name and the address that it
opens it is, and so are they. The parts found in each text are joined by intervals within
their scope (a paragraph), and a weak part is reported only where both other kinds are near.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadforge.llm.common import map_rows, stored
from leadforge.llm.spans import SPAN, count_of, listed

KINDS = ("assign", "access", "hex", "identifier", "secret", "endpoint")
ASSIGN, ACCESS, HEX, IDENTIFIER, SECRET, ENDPOINT = range(6)
# Parts of one credential stand at most this many characters apart.
REACH = 400

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_STRING = re.compile(r"[0-9a-f]{24,}")
ACCOUNT = re.compile(
    r"""\b(?:user|username|login|account|client_?id|access_?id)["']?\x20{0,9}[:=]\x20{0,9}["']?([A-Za-z0-9._@-]{3,})""",
    re.IGNORECASE | re.ASCII,
)
ADDRESS = re.compile(r"""\b(?:[a-z][a-z0-9+]{1,15}://[^\s"'<>]{4,}|(?:host|server|endpoint)["']?\x20{0,9}[:=]\x20{0,9}["']?[A-Za-z0-9.:-]{4,})""")
# A run that may be random, after a name and '=' too; '=' within it only pads its end.
RANDOM = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+=*+(?![A-Za-z0-9+/_-])")
CAPITAL, DIGIT = re.compile(r"[A-Z]"), re.compile(r"[0-9]")


def certain(text: str) -> list[tuple[int, int, int]]:
    """Spans whose format alone shows a secret."""
    found = []
    if "=" in text or ":" in text:
        found += [(ASSIGN, *m.span()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(ACCESS, *m.span()) for m in ACCESS_KEY.finditer(text)]
    return found + [(HEX, *m.span()) for m in HEX_STRING.finditer(text)]


def looks_random(value: str) -> bool:
    return len(value) >= 20 and bool(CAPITAL.search(value) and DIGIT.search(value))


def random_strings(text: str, addresses: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """Strings that look random; of an address's path, one segment alone must."""
    k = 0
    for m in RANDOM.finditer(text):
        if looks_random(m[0]):
            while k < len(addresses) and addresses[k][2] <= m.start():
                k += 1
            in_path = k < len(addresses) and addresses[k][1] <= m.start() and text[m.start() - 1] != "="
            if not in_path or any(map(looks_random, m[0].split("/"))):
                yield SECRET, *m.span()


def weak(text: str) -> list[tuple[int, int, int]]:
    """Parts that may belong to a credential."""
    found = []
    if "=" in text or ":" in text:  # without an account or an address, no random string is reported
        found += [(IDENTIFIER, *m.span()) for m in ACCOUNT.finditer(text)]
        addresses = [(ENDPOINT, *m.span()) for m in ADDRESS.finditer(text)]
        found += addresses
        if found or "AKIA" in text:
            found += random_strings(text, addresses)
    return found


def find_secrets(documents: DataFrame) -> DataFrame:
    """``doc_id, certain, spans``: exact formats, and these with the linked parts.

    Null and empty texts have no spans; repeated rows are each reported.
    """

    def start():
        def each(doc_id: int, text: str | None) -> Iterator[tuple]:
            sure, parts = certain(text or ""), weak(text or "")
            breaks = [m.start() for m in re.finditer(r"\n\s*\n", text)] if parts else []
            scoped = [{**span, "scope": bisect_left(breaks, span["start"])} for span in as_dicts(parts + sure if parts else [])]
            yield doc_id, as_dicts(sure), scoped

        return each

    found = stored(
        map_rows(documents.select("doc_id", "text"), f"doc_id long, certain array<{SPAN}>, parts array<struct<kind:int,start:int,end:int,scope:int>>", start)
        .withColumn("row", F.monotonically_increasing_id()),
        "secret_parts",
    )
    part = F.col("part")
    parts = found.select("row", F.explode("parts").alias("part")).select(
        "row", F.struct("part.kind", "part.start", "part.end").alias("part"), "part.start", "part.scope",
        F.when(part["kind"].isin(IDENTIFIER, ACCESS), IDENTIFIER).when(part["kind"] == ENDPOINT, ENDPOINT).otherwise(SECRET).alias("role"),
    )
    near = Window.partitionBy("row", "scope").orderBy("start").rangeBetween(-REACH, REACH)
    linked = (
        parts.select("row", "part", *(F.max(F.col("role") == r).over(near).alias(f"near_{r}") for r in (IDENTIFIER, SECRET, ENDPOINT)))
        .where(f"near_{IDENTIFIER} and near_{SECRET} and near_{ENDPOINT}")
        .where(part["kind"] >= IDENTIFIER)
        .groupBy("row").agg(F.collect_list("part").alias("linked"))
    )
    return found.join(linked, "row", "left").select(
        "doc_id", "certain", F.concat("certain", F.coalesce("linked", F.array().cast(f"array<{SPAN}>"))).alias("spans")
    )


def as_dicts(spans: list[tuple[int, int, int]]) -> list[dict[str, int]]:
    return [{"kind": k, "start": s, "end": e} for k, s, e in spans]


def secrets_report(documents: DataFrame) -> DataFrame:
    """``find_secrets`` as counts, a digest of the exact formats, and the list of all spans."""
    return find_secrets(documents).select(
        "doc_id",
        count_of("certain", ASSIGN).alias("n_assign"), count_of("certain", ACCESS).alias("n_access"), count_of("certain", HEX).alias("n_hex"),
        F.sha2(listed("certain", KINDS, by_start=True), 256).alias("base_sha256"),
        listed("spans", KINDS, by_start=True).alias("spans"),
    )
