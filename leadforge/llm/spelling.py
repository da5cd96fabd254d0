"""Spelling variants: words that differ by one letter from a far more frequent word.

Two words that are one inserted, deleted or replaced letter apart have nearly the same letter
counts: one count may be higher by one, and one lower by one. Words are therefore arranged in a
trie by how often successive letters occur in them, and searched depth first with a budget of
one surplus and one deficit; the words in the leaves reached are then compared letter by letter.
The trie's first level, the counts of four groups of letters, is dealt over Spark's tasks.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadforge.llm.common import stored

MIN_LETTERS = 5
MIN_OCCURRENCES = 3
# A word's form is at least this many times as frequent as the word.
FORM_FACTOR = 2
# One run in so many, chosen by its hash, loses a letter, so that variants of known origin occur.
DAMAGE_EVERY = 97

# Letters by falling frequency: the trie's levels below the first one.
LETTERS = "etaoinshrdlcumwfgypbvkjxqz"
# The first level counts the letters of three groups, and all others as the fourth.
GROUPS = tuple(LETTERS[g::4] for g in range(3))

# Words that one task compares with each other at most; larger groups are cut into blocks.
BLOCK_WORDS = 50_000
# Words in a node that are compared at once instead of being divided further.
LEAF_WORDS = 8
PAIRS_AT_ONCE = 500_000
# Distinct words and characters of one text that a task holds while it counts.
WORDS_HELD = 200_000
SLICE_CHARACTERS = 1_000_000

# Texts are read as Latin-1, which has all letters looked for at one byte each.
RUN = re.compile(rb"[A-Za-z\xC0-\xFF]+")
GAP = re.compile(rb"[^A-Za-z\xC0-\xFF]")


def slices(text: bytes) -> Iterator[tuple[int, int]]:
    """Where to cut a long text so that no run of letters is divided."""
    at = 0
    while at < len(text):
        gap = GAP.search(text, at + SLICE_CHARACTERS)
        end = gap.start() if gap else len(text)
        yield at, end
        at = end


def damaged_runs(doc_id: int, text: str) -> Iterator[list[bytes]]:
    """The lower-cased runs of letters in a text, one in ``DAMAGE_EVERY`` of them without one letter."""
    letters, start = text.encode("latin-1", "replace").lower(), zlib.crc32(f"{doc_id}:".encode())
    for at, end in slices(letters):
        runs = RUN.findall(letters, at, end)
        utf8 = runs if letters.isascii() else [r if r.isascii() else r.decode("latin-1").encode() for r in runs]
        hashes = np.fromiter(map(zlib.crc32, utf8, repeat(start)), np.uint32, len(runs))
        for k in np.flatnonzero(hashes % DAMAGE_EVERY == 0).tolist():
            drop = int(hashes[k]) % len(runs[k])
            runs[k] = runs[k][:drop] + runs[k][drop + 1 :]
        yield runs


def word_counts(documents: DataFrame) -> DataFrame:
    """``word, n``: the words of at least five letters that occur three times or more in all texts.

    Each task adds up its words before the shuffle. Null and empty texts have no words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()

        def release() -> pa.RecordBatch:
            long = {w.decode("latin-1"): n for w, n in held.items() if len(w) >= MIN_LETTERS}
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(long.keys(), pa.string()), pa.array(long.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for runs in damaged_runs(doc_id, text):
                    held.update(runs)
                    if len(held) > WORDS_HELD:
                        yield release()
        yield release()

    texts = documents.where("text is not null").select("doc_id", "text")
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_OCCURRENCES)


def letters_in(word: Column) -> list[Column]:
    """How many letters of each group a word has."""
    counts = [F.length(word) - F.length(F.translate(word, letters, "")) for letters in GROUPS]
    return [*counts, F.length(word) - sum(counts[1:], counts[0])]


def steps() -> list[tuple[int, ...]]:
    """By how much the group counts of a word may differ from those of one equally long or longer.

    Of two opposite steps between equally long words only one is listed, so that no pair is met twice.
    """
    unit = np.eye(len(GROUPS) + 1, dtype=int)
    swaps = [unit[i] - unit[j] for i in range(len(unit)) for j in range(i + 1, len(unit))]
    return [tuple(s.tolist()) for s in (0 * unit[0], *unit, *swaps)]


def reachable(index: np.ndarray, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``queries`` and ``index`` whose counts differ by one surplus and one deficit at most.

    ``index`` is sorted by its columns, so a node of the trie is a range of its rows. The search
    carries all queries that can still reach a node, and what each has spent of its budget:
    1 for the surplus, 2 for the deficit.
    """
    every = np.arange(len(queries))
    stack = [(0, len(index), 0, every, np.zeros(len(queries), np.int8))]
    while stack:
        low, high, level, asking, spent = stack.pop()
        if high - low <= LEAF_WORDS or level == index.shape[1]:
            step = max(1, PAIRS_AT_ONCE // (high - low))
            for at in range(0, len(asking), step):
                part = asking[at : at + step]
                yield np.repeat(part, high - low), np.tile(np.arange(low, high), len(part))
            continue
        counts, wanted = index[low:high, level], queries[asking, level]
        for value in range(counts[0], counts[-1] + 1):
            first, last = np.searchsorted(counts, (value, value + 1))
            if first == last:
                continue
            gap = value - wanted
            cost = np.where(gap == 1, 1, np.where(gap == -1, 2, 0)).astype(np.int8)
            fits = (np.abs(gap) <= 1) & (spent & cost == 0)
            if fits.any():
                stack.append((low + first, low + last, level + 1, asking[fits], (spent | cost)[fits]))


def one_apart(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Which rows of letters become equal by replacing one letter, or by inserting one into the shorter."""
    if short.shape[1] == long.shape[1]:
        return (short != long).sum(axis=1) == 1
    width = short.shape[1]
    before = np.cumprod(short == long[:, :-1], axis=1).sum(axis=1)
    after = np.cumprod((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return before + after >= width


def letter_rows(words: list[str]) -> np.ndarray:
    """Equally long words as rows of Latin-1 codes."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    return np.stack([(letters == code).sum(axis=1) for code in LETTERS.encode()], axis=1)


def compare(index: pa.Table, queries: pa.Table) -> pa.Table:
    """All pairs of near words between the equally long words of ``index`` and ``queries``, both ways."""
    found = []
    if len(index) and len(queries):
        words = letter_rows(index["word"].to_pylist())
        counts = letter_counts(words)
        order = np.lexsort(counts.T[::-1])
        words, counts, n = words[order], counts[order], index["n"].to_numpy()[order]
        asked = np.array(queries["asked"].to_pylist(), object)
        lengths, same = np.array([len(w) for w in asked]), queries["same"].to_numpy()
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            names, asked_n = asked[rows], queries["asked_n"].to_numpy()[rows]
            letters = letter_rows(names.tolist())
            for q, i in reachable(counts, letter_counts(letters)):
                near = one_apart(letters[q], words[i])
                q, i = q[near], i[near]
                texts = [w.tobytes().decode("latin-1") for w in words[i]]
                found += [
                    pair
                    for a, b, n_a, n_b, twice in zip(names[q], texts, asked_n[q].tolist(), n[i].tolist(), same[rows][q].tolist())
                    if not twice or a < b
                    for pair in ((a, b, n_b), (b, a, n_a))
                ]
    columns = list(zip(*found, strict=True)) or [(), (), ()]
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()), strict=True)], ["word", "near", "near_n"])


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n`` for every two of the distinct ``words`` (``word, n``) that are one letter apart."""
    keys = ["g0", "g1", "g2", "g3"]
    placed = words.select("word", "n", *[c.alias(k) for c, k in zip(letters_in(F.col("word")), keys, strict=True)])
    parts = placed.groupBy(keys).agg(F.ceil(F.count("*") / BLOCK_WORDS).cast("int").alias("parts"))
    step = F.explode(F.array(*[F.struct(*[F.lit(d).alias(k) for d, k in zip(s, keys, strict=True)]) for s in steps()]))
    moved = placed.withColumn("step", step).select(
        "word", "n", *[(F.col(k) + F.col("step")[k]).alias(k) for k in keys],
        F.forall(F.array(*[F.col("step")[k] for k in keys]), lambda d: d == 0).alias("same"),
    )
    mine, all_parts = F.pmod(F.hash("word"), F.col("parts")), F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    index = placed.join(parts, keys).select(*keys, "word", "n", mine.alias("a"), all_parts.alias("b"))
    queries = moved.join(parts, keys).select(*keys, F.col("word").alias("asked"), F.col("n").alias("asked_n"), "same", mine.alias("b"), all_parts.alias("a"))
    groups = [*keys, "a", "b"]
    return index.groupBy(groups).cogroup(queries.groupBy(groups)).applyInArrow(compare, "word string, near string, near_n long")


def with_roots(forms: DataFrame) -> DataFrame:
    """Add ``root``, the last word met by following ``form`` from word to word.

    Each word on the way is at least ``FORM_FACTOR`` times as frequent as the one before, which
    bounds the way's length; each pass doubles the part of it that is known.
    """
    most = forms.agg(F.max("n")).first()[0] or 1
    passes = ceil(log2(max(1.0, log2(most) / log2(FORM_FACTOR)))) + 1
    links = stored(forms.where("form is not null").select("word", F.col("form").alias("root")), "spelling_links")
    for _ in range(passes):
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stored(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling_links")
    return forms.join(links, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(documents: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each word of ``documents`` (``doc_id``, ``text``).

    ``form`` is the most frequent near word (of several, the first in code-point order) if it is
    at least twice as frequent as the word, else null; ``root`` is where the forms lead to.
    Repeated rows count again. An empty table has no words.
    """
    words = stored(word_counts(documents), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    likely = -F.col("best.order") >= FORM_FACTOR * F.col("n")
    forms = words.join(near, "word", "left").select(
        "word", F.when(likely, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(likely, -F.col("best.order")).alias("form_n"),
    )
    return with_roots(stored(forms, "spelling_forms")).select("word", "form", "root", "n", "n_near", "form_n")
