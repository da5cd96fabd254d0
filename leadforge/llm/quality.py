"""Quality rules for documents, and verdicts on the hosts they come from.

Each document is measured once. Its rule failures are summed by host, and each host's
failure rate is shrunk towards the corpus by a beta prior fitted to all hosts, so that a
host with three documents isn't judged by one bad page. A host's verdict then joins back
to its documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadforge.llm.common import map_rows, stored
from leadforge.llm.shingles import distinct_runs, word_hashes

MIN_WORDS = 50
MAX_REPEAT_SHARE = 0.5
MAX_SYMBOLS_PER_WORD = 0.5
MAX_DUPLICATE_LINE_SHARE = 0.5
# A host is rejected when its shrunk failure rate is above this.
MAX_HOST_FAILURES = 0.6
SYMBOLS = b"#*$%&|<>"

MEASURES = "doc_id long, host string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_lines long, n_repeat_words long"


def measure(text: str | None) -> tuple[int, ...]:
    """Words, characters in words, symbols, repeated lines, lines with a word, and words in repeated 3-word windows."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = word_hashes(raw)
    n = len(words)
    if not n:
        return 0, 0, sum(raw.count(s) for s in SYMBOLS), 0, 0, 0
    spaces = sum(raw.count(s) for s in b" \t\n\v\f\r")
    lines = [line for line in raw.split(b"\n") if line.strip(b" \t\v\f\r")]
    repeated = np.zeros(n, bool)
    if n > 3:
        _, which, counts = np.unique(distinct_runs(words, 3), return_inverse=True, return_counts=True)
        starts = np.flatnonzero(counts[which] > 1)
        for k in range(3):
            repeated[starts + k] = True
    return (
        n, len(text) - spaces, sum(raw.count(s) for s in SYMBOLS),
        len(lines) - len(set(lines)), len(lines), int(repeated.sum()),
    )


def measured(documents: DataFrame) -> DataFrame:
    """The columns of ``MEASURES`` for each document; zeros for a null or empty text."""

    def start():
        def each(doc_id: int, host: str | None, text: str | None) -> Iterator[tuple]:
            yield doc_id, host, *measure(text)

        return each

    return map_rows(documents.select("doc_id", F.col("source").alias("host"), "text"), MEASURES, start)


def base_failed() -> Column:
    """Too few words, or over half of them in repeated windows."""
    n = F.col("n_words")
    return (n < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEAT_SHARE * n)


def rule_failed() -> Column:
    """Base rules, too many symbols for the words, or mostly repeated lines."""
    return (
        base_failed()
        | (F.col("n_symbols") > MAX_SYMBOLS_PER_WORD * F.col("n_words"))
        | (F.col("n_dup_lines") > MAX_DUPLICATE_LINE_SHARE * F.col("n_lines"))
    )


def host_verdicts(measures: DataFrame) -> DataFrame:
    """``host, documents, failures, rate, rejected``: failure rates shrunk by a beta prior.

    The prior's mean and weight are the moments of the rates of all hosts. With one host,
    or hosts that don't differ beyond chance, the weight is large and all get the mean.
    """
    hosts = measures.groupBy("host").agg(F.count("*").alias("documents"), F.sum(F.col("failed").cast("long")).alias("failures"))
    n, k = F.col("documents"), F.col("failures")
    mean = F.col("all_failures") / F.col("all_documents")
    prior = hosts.agg(
        F.sum(n).alias("all_documents"), F.sum(k).alias("all_failures"), F.count("*").alias("hosts"),
        F.sum(k * k / n).alias("squares"), F.sum(F.lit(1.0)).alias("ones"),
    ).select(
        mean.alias("mean"),
        # Pearson's excess of the hosts' spread over chance gives the weight, in documents.
        ((F.col("squares") - F.col("all_documents") * mean * mean) / F.greatest(mean * (1 - mean), F.lit(1e-9))).alias("spread"),
        "hosts", "all_documents",
    )
    between = (F.col("spread") - (F.col("hosts") - 1)) / F.greatest(F.col("all_documents") - F.col("hosts"), F.lit(1))
    weight = F.when(between > 0, F.least(1 / between, F.lit(1e6))).otherwise(F.lit(1e6))
    return (
        hosts.join(F.broadcast(prior.select("mean", weight.alias("weight"))))  # one row
        .withColumn("rate", (k + F.col("mean") * F.col("weight")) / (n + F.col("weight")))
        .select("host", "documents", "failures", "rate", (F.col("rate") > MAX_HOST_FAILURES).alias("rejected"))
    )


def judge_quality(documents: DataFrame) -> DataFrame:
    """Every document with its measures and whether it is kept.

    A document is dropped when it fails a rule itself or its host is rejected. Documents
    without a host form no host and are judged alone; repeated rows are each reported.
    """
    measures = stored(measured(documents).withColumn("failed", rule_failed()), "quality_measures")
    rejected = stored(host_verdicts(measures.where("host is not null")).where("rejected").select("host", "rejected"), "rejected_hosts")
    return measures.join(rejected, "host", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed().alias("base_failed"),
        (~F.col("failed") & F.col("rejected").isNull()).alias("kept"),
    )
