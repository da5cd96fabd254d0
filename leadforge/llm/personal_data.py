"""Find and mask personal data: exact formats first, then what stands in the same contexts.

E-mail and IP addresses, card and phone numbers are found by their format. They are the
seeds of a graph that links each identifier to the words before it. Spark scores the graph
in rounds: a context whose identifiers are mostly known is a pattern, and an unknown
identifier-like token that enough patterns precede becomes known. It ends when a round
finds nothing new.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadforge.llm.common import map_rows, stored
from leadforge.llm.spans import SPAN, count_of, listed

KINDS = ("email", "ip", "card", "phone", "context")
EMAIL, IP, CARD, PHONE, CONTEXT = range(5)

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
HOST = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
DIGIT = re.compile(r"[0-9]")
# A match can start only where a run of digits does, so no start within a run is tried.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
CARD_NUMBER = re.compile(r"(?<![0-9])[0-9]([\x20-]?[0-9]){15,}")
PHONE_NUMBER = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# What may be an identifier in no known format: a token with five digits or more, or an @.
CANDIDATE = re.compile(r"(?<!\S)(?=\S{0,64}(?:@|[0-9]))[^\s]{5,64}(?!\S)")
# Short groups with digits, joined by single blanks, as account and phone numbers are printed; four letters may name a bank.
_GROUP = r"(?=[A-Z()/-]{0,4}[0-9])[A-Z0-9()/-]{1,9}"
GROUPED = re.compile(rf"(?<!\S){_GROUP}(?:[\x20\xa0](?:[A-Z]{{4}}[\x20\xa0])?{_GROUP}){{1,9}}(?![^\s.,;:!?\"'\]}}>])")
EDGES = ".,;:!?\"'()[]{}<>#*%$&|"
# A context must have this share of known identifiers, counted as if there were so many more unknown ones.
MIN_CONFIDENCE, UNSEEN = 0.6, 5
MIN_SCORE = 0.8


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int, int]]:
    """Addresses from left to right: what may stand before an @, up to the last match, and the host after it."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = at - (len(before) - len(before.rstrip(LOCAL)))
        host = HOST.match(text, at + 1) if start < at else None
        if host:
            yield EMAIL, start, host.end()
        free = host.end() if host else at + 1
        at = text.find("@", free)


def certain(text: str) -> list[tuple[int, int, int]]:
    """Spans ``(kind, start, end)`` of the exact formats."""
    found = list(emails(text))
    if DIGIT.search(text):
        found += [(IP, *m.span()) for m in ADDRESS.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split("."))]
        for m in CARD_NUMBER.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if len(digits) <= 19 and passes_luhn(digits):
                found.append((CARD, *m.span()))
        found += [(PHONE, *m.span()) for m in PHONE_NUMBER.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def contexts(text: str, start: int) -> list[str]:
    """The word and the two words before a place, in lower case."""
    words = [w.strip(EDGES) for w in text[max(0, start - 80) : start].lower().split()[-2:]]
    return [" ".join(words[-n:]) for n in (1, 2) if len(words) >= n and all(words[-n:])]


def identifiers(text: str, sure: list[tuple[int, int, int]]) -> Iterator[tuple[str, bool, int, int, list[str]]]:
    """Known spans and candidates outside them: the token, whether it's known, its place and contexts."""
    for _, start, end in sure:
        yield text[start:end], True, start, end, contexts(text, start)
    if not sure and "@" not in text and not DIGIT.search(text):
        return
    taken = sorted((s, e) for _, s, e in sure)
    free = 0
    for start, end in [*taken, (len(text), len(text))]:
        for m in GROUPED.finditer(text, free, max(free, start)):
            token = m[0].strip(EDGES)
            if ")" in token and "(" not in token:
                token = f"({token}"
            if len(DIGIT.findall(token)) >= 5:
                at = m.start() + m[0].index(token)
                yield token, False, at, at + len(token), contexts(text, at)
        free = max(free, end)
    k = 0
    for m in CANDIDATE.finditer(text):
        while k < len(taken) and taken[k][1] <= m.start():
            k += 1
        token = m[0].strip(EDGES)
        if (k == len(taken) or taken[k][0] >= m.end()) and ("@" in token[1:-1] or len(DIGIT.findall(token)) >= 5):
            start = m.start() + m[0].index(token)
            yield token, False, start, start + len(token), contexts(text, start)


def discovered(edges: DataFrame) -> DataFrame:
    """Identifiers that patterns make known, from ``pattern, token, known``."""
    links = stored(edges.groupBy("pattern", "token").agg(F.max("known").alias("seed")), "context_links")
    sizes = links.groupBy("pattern").agg(F.count("*").alias("n"))
    known = stored(links.where("seed").select("token").distinct(), "known_identifiers")
    seeds = known
    while True:
        patterns = (
            links.join(known, "token").groupBy("pattern").agg(F.count("*").alias("k")).join(sizes, "pattern")
            .select("pattern", (F.col("k") / (F.col("n") + UNSEEN)).alias("confidence")).where(F.col("confidence") >= MIN_CONFIDENCE)
        )
        new = stored(
            links.where("not seed").join(patterns, "pattern").groupBy("token")
            .agg((1 - F.exp(F.sum(F.log1p(-F.col("confidence"))))).alias("score")).where(F.col("score") >= MIN_SCORE)
            .select("token").join(known, "token", "left_anti"),
            "new_identifiers",
        )
        if new.isEmpty():
            return known.join(seeds, "token", "left_anti")
        known = stored(known.unionByName(new), "known_identifiers")


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id, certain, learned``: spans of the exact formats, and those known from their contexts.

    Null and empty texts have no spans; repeated rows are each reported.
    """
    token = "struct<token:string,known:boolean,start:int,end:int,patterns:array<string>>"

    def start():
        def each(doc_id: int, text: str | None) -> Iterator[tuple]:
            sure = certain(text or "")
            tokens = [dict(zip(("token", "known", "start", "end", "patterns"), t, strict=True)) for t in identifiers(text or "", sure)]
            yield doc_id, [{"kind": k, "start": s, "end": e} for k, s, e in sure], tokens

        return each

    found = stored(
        map_rows(documents.select("doc_id", "text"), f"doc_id long, certain array<{SPAN}>, tokens array<{token}>", start)
        .withColumn("row", F.monotonically_increasing_id()),
        "personal_data",
    )
    tokens = found.select("row", F.explode("tokens").alias("t")).select("row", "t.*")
    learned = discovered(tokens.select(F.explode("patterns").alias("pattern"), "token", "known"))
    span = F.struct(F.lit(CONTEXT).alias("kind"), "start", "end", "token")
    by_row = tokens.where("not known").join(learned, "token").groupBy("row").agg(F.collect_list(span).alias("all"))
    # A group that is known by itself counts only where the whole number isn't known.
    by_row = by_row.select("row", F.filter("all", lambda s: ~F.exists("all", lambda o: (
        (o["start"] <= s["start"]) & (o["end"] >= s["end"]) & (o["end"] - o["start"] > s["end"] - s["start"])
    ))).alias("learned"))
    none = F.array().cast("array<struct<kind:int,start:int,end:int,token:string>>")
    return found.join(by_row, "row", "left").select("doc_id", "certain", F.coalesce("learned", none).alias("learned"))


def personal_data_report(documents: DataFrame) -> DataFrame:
    """``find_personal_data`` as counts, a digest of the exact formats, and the list of all spans."""
    learned = F.transform("learned", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return find_personal_data(documents).select(
        "doc_id",
        *(count_of("certain", k).alias(f"n_{KINDS[k]}") for k in (EMAIL, IP, CARD, PHONE)),
        F.sha2(listed("certain", KINDS, by_start=False), 256).alias("base_sha256"),
        listed(F.concat("certain", learned), KINDS, by_start=False).alias("spans"),
    )


def masked(text: str | None, learned: list[str] | None) -> str | None:
    """The text with each identifier replaced by its kind in brackets.

    A learned token is masked where it stands by itself, not within a longer one.
    """
    if text is None:
        return None
    sure, known = certain(text), set(learned if learned is not None else ())
    spans = sure + [(CONTEXT, s, e) for token, _, s, e, _ in (identifiers(text, sure) if known else ()) if token in known]
    out, at = [], 0
    for start, end, kind in sorted((s, e, KINDS[k]) for k, s, e in spans):
        if end > at:
            out += [text[at:start], f"[{kind}]"] if start >= at else []
            at = end
    return "".join([*out, text[at:]])


def without_personal_data(documents: DataFrame) -> DataFrame:
    """All documents with identifiers masked in ``text``, and ``n_chars``, if there, counted anew.

    Rows that share an id share what is masked; in rows without an id, only exact formats are.
    """
    learned = stored(
        find_personal_data(documents).where(F.size("learned") > 0).select("doc_id", F.explode("learned.token").alias("token"))
        .groupBy("doc_id").agg(F.collect_set("token").alias("learned_tokens")),
        "learned_tokens",
    )

    @F.pandas_udf("string")
    def mask(texts: pd.Series, tokens: pd.Series) -> pd.Series:
        return pd.Series([masked(t, k) for t, k in zip(texts, tokens, strict=True)], dtype=object)

    joined = documents.join(learned, "doc_id", "left").withColumn("text", mask("text", "learned_tokens"))
    if "n_chars" in documents.columns:
        joined = joined.withColumn("n_chars", F.length("text").cast("long"))
    return joined.select(documents.columns)
