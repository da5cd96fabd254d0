"""Find and remove training documents that hold passages of benchmark texts.

Runs on DataFrame functions alone. Every run of ten words of a benchmark text is a window;
the windows' hashes are broadcast, each document streams past them once, and a hash hit is
verified word by word. Documents are never shuffled: only one narrow row per document and
one per hit leave the scan.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadforge.llm.common import stored

WINDOW_WORDS = 10
# Windows broadcast at once, about 100 MB with their words; more are joined block by block.
WINDOWS_AT_ONCE = 400_000

# Everything in ASCII but digits and lower-case letters separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text with A-Z lower-cased; none for a null text."""
    lowered = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def benchmark_windows(items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Each distinct window of the items' texts: ``hash, words, length, items``.

    An item of fewer words than ``size``, but not none, is one window. Items without words
    give no window; items without an id give windows that count as hits of no named item.
    """
    words = F.col("words")
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - size + 1, F.lit(1)))
    return (
        items.select(F.col("item_id").cast("string").alias("item"), words_of(F.col("text")).alias("words"))
        .where(F.size(words) > 0)
        .select("item", F.explode(F.transform(starts, lambda i: F.slice(words, i, size))).alias("words"))
        .groupBy("words")
        .agg(F.collect_set("item").alias("items"))
        .select(F.xxhash64("words").alias("hash"), "words", F.size("words").alias("length"), "items")
    )


def contamination(documents: DataFrame, items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Per document, how many of its words lie in benchmark windows, and of which items.

    Returns ``doc_id, n_words, n_hit, items`` (sorted item ids as text), one row per
    ``doc_id``: rows that repeat an id are reported once, with the hits of all of them.
    Null and wordless texts have no words and no hits; other columns are not read.
    """
    windows = stored(benchmark_windows(items, size), "benchmark_windows")
    lengths = sorted(r[0] for r in windows.select("length").distinct().collect())  # at most `size` values
    blocks = -(-windows.count() // WINDOWS_AT_ONCE)
    words = F.col("words")

    def windows_of(length: int) -> Column:
        return F.when(
            F.size(words) >= length,
            F.transform(  # word by word, since `slice` would copy the whole text's words for each window
                F.sequence(F.lit(1), F.size(words) - length + 1),
                lambda i: F.struct(i.alias("start"), F.array(*[F.get(words, i + k) for k in range(-1, length - 1)]).alias("words")),
            ),
        ).otherwise(F.array().cast("array<struct<start:int,words:array<string>>>"))

    # A window's row carries its own words alone, so that the work grows in proportion to a text's length.
    runs = windows_of(lengths[0]) if len(lengths) == 1 else F.flatten(F.array(*map(windows_of, lengths or [size])))
    runs_of_documents = (
        documents.select("doc_id", words_of(F.col("text")).alias("words"))
        .select("doc_id", "words", F.size(words).alias("n_words"))  # counted before the windows, whose rows then need no words
        .select("doc_id", "n_words", F.explode_outer(runs).alias("run"))
        .withColumn("hash", F.xxhash64("run.words"))
    )

    def hits(block: int) -> DataFrame:
        w = windows.where(F.pmod("hash", F.lit(max(blocks, 1))) == block).withColumnsRenamed(
            {"hash": "w_hash", "words": "w_words"}
        )
        same = (F.col("hash") == F.col("w_hash")) & (F.col("run.words") == F.col("w_words"))
        found = F.col("w_hash").isNotNull()
        return (
            runs_of_documents.join(F.broadcast(w), same, "left")
            .where(found | F.coalesce(F.col("run.start") == 1, F.lit(True)))  # one row at least for each document
            .select(
                "doc_id", "n_words", "items",
                F.when(found, F.struct(F.col("run.start").alias("start"), "length")).alias("hit"),
            )
        )

    # Words covered by the windows found, each word once: windows in order of their start.
    covered = F.aggregate(
        F.array_sort("hits"),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach")),
        lambda a, h: F.struct(
            (a["n"] + F.greatest(F.lit(0), h["start"] + h["length"] - 1 - F.greatest(a["reach"], h["start"] - 1))).alias("n"),
            F.greatest(a["reach"], h["start"] + h["length"] - 1).alias("reach"),
        ),
    )["n"]
    return (
        reduce(DataFrame.unionByName, map(hits, range(max(blocks, 1))))
        .groupBy("doc_id")
        .agg(F.max("n_words").alias("n_words"), F.collect_list("hit").alias("hits"), F.collect_set("items").alias("found"))
        .select(
            "doc_id",
            F.col("n_words").cast("long").alias("n_words"),
            covered.cast("long").alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten("found"))).alias("items"),
        )
    )


def without_contaminated(documents: DataFrame, items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """The documents that hold no benchmark window, unchanged and with all their columns.

    Rows that share an id go or stay together; rows without an id can't be named and stay.
    """
    hit = stored(contamination(documents, items, size).where("n_hit > 0").select("doc_id"), "contaminated")
    return documents.join(hit, "doc_id", "left_anti").select(documents.columns)


def contamination_report(documents: DataFrame, items: DataFrame) -> DataFrame:
    """``contamination`` with the items as a count and a digest, to compare runs."""
    return contamination(documents, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
