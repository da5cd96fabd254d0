"""Pack tokenised documents into training sequences of a fixed length by minimum bin slack.

Only the number of pieces of each length matters for the packing, so it is planned on the
table of lengths, which has at most as many rows as a sequence has tokens. For each
sequence, the longest piece left is joined by the combination of lengths that fills the
rest best, found by a subset-sum over bit sets; the combination is used as often as its
pieces last. Spark then numbers the pieces of each length and looks up their places.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from string import punctuation
from struct import pack as pack_numbers
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from leadforge.llm.common import map_rows, stored

SEQUENCE_TOKENS = 4096
END_OF_TEXT = 1
# Parts in which the pieces of one length are numbered, so that a common length is no single task.
PARTS = 256
# Distinct words whose ids a process keeps.
WORDS_KEPT = 400_000


# ASCII characters that are neither letters, digits nor white space.
MARKS = punctuation.encode()


def ends_in_letter(word: bytes) -> bool:
    """Whether the last character is a letter, also once it is normalised and lower-cased."""
    return normalize("NFC", word.decode()[-1:]).lower().isalpha()


class WordIds(dict):
    """The token ids of each word seen, as little-endian bytes."""

    def __init__(self, encoder: Tokenizer):
        super().__init__()
        self.encoder, self.merges = encoder, encoder.model
        self.special = {token.content: pack_numbers("<I", i) for i, token in encoder.get_added_tokens_decoder().items()}
        self.names = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")

    def of_text(self, text: str) -> bytes:
        """The ids of a whole text. Special tokens named in it, as they are written, count as one each."""
        found, at = [], 0
        for name in self.names.finditer(text) if any(s in text for s in self.special) else ():
            found += [*self.of_words(text[at : name.start()]), self.special[name[0]]]
            at = name.end()
        return b"".join([*found, *self.of_words(text[at:] if at else text)])

    def of_words(self, text: str) -> Iterator[bytes]:
        return map(self.__getitem__, text.encode("utf-8", "replace").lower().split())  # the tokenizer lower-cases too

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(MARKS)
        if word.isalpha():  # only a-z: nothing to normalise or split, so the merges alone decide
            found = [token.id for token in self.merges.tokenize(word.decode())]
            ids = pack_numbers(f"<{len(found)}I", *found)
        elif len(stem) < len(word) and ends_in_letter(stem):  # tokens never span a letter and a mark after it
            ids = self[stem] + self[word[len(stem) :]]
        else:
            found = self.encoder.encode(word.decode(), add_special_tokens=False).ids
            ids = pack_numbers(f"<{len(found)}I", *found)
        if len(self) >= WORDS_KEPT:
            for _ in range(WORDS_KEPT // 2):  # the latest: common words came early
                self.popitem()
        self[word] = ids
        return ids


@lru_cache(maxsize=1)
def word_ids(definition: str) -> WordIds:
    """The words known to this process, which later tasks in it go on using."""
    encoder = Tokenizer.from_str(definition)
    encoder.encode_special_tokens = True
    return WordIds(encoder)


def tokenised_pieces(documents: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of each document's token ids and the end mark.

    ``tokenizer`` is the path of a tokenizer file that drops white space, so that each word
    has the same ids wherever it stands; words are tokenised once per task. A document
    longer than ``size`` is cut; a null or empty one is the end mark alone.
    """
    definition = documents.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))

    def start():
        known, end = word_ids(definition.value), pack_numbers("<I", END_OF_TEXT)

        def each(doc_id: int, text: str | None) -> Iterator[tuple]:
            ids = known.of_text(text or "") + end
            for piece, at in enumerate(range(0, len(ids), 4 * size)):
                part = ids[at : at + 4 * size]
                yield doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)

        return each

    return map_rows(
        documents.select("doc_id", "text"), "doc_id long, piece int, start long, length long, ids_crc32 long", start
    )


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length fill ``room`` best, from the pieces that there are."""
    whole, reached, steps = (1 << (room + 1)) - 1, 1, []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, times = min(counts[length], room // length), 1
        while left and not reached >> room:
            times = min(times, left)
            steps.append((length, times, reached))
            reached |= (reached << (length * times)) & whole
            left, times = left - times, times * 2
    at, used = reached.bit_length() - 1, {}
    for length, times, before in reversed(steps):
        if not before >> at & 1:
            at -= length * times
            used[length] = used.get(length, 0) + times
    return used


def plan_sequences(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Places for all pieces: rows of length, first rank, pieces a sequence, first sequence, offset.

    The pieces of a length from ``first rank`` on go, so many at a time, into consecutive
    sequences from ``first sequence`` on, starting at ``offset``.
    """
    left, ranks = dict(counts), dict.fromkeys(counts, 0)
    places, sequence = [], 0
    while left:
        longest = max(left)
        left[longest] -= 1
        used = fullest({n: c for n, c in left.items() if c}, size - longest)
        left[longest] += 1
        used[longest] = used.get(longest, 0) + 1
        times, offset = min(left[n] // k for n, k in used.items()), 0
        for length, k in used.items():
            places.append((length, ranks[length], k, sequence, offset))
            offset += length * k
            ranks[length] += k * times
            left[length] -= k * times
            if not left[length]:
                del left[length]
        sequence += times
    return np.array(sorted(places), np.int64).reshape(-1, 5)


def pack(documents: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every piece with its ``sequence_id`` and ``offset``; no sequence is longer than ``size``.

    Rows that repeat an id are packed as documents of their own.
    """
    pieces = stored(tokenised_pieces(documents, tokenizer, size).withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(PARTS))), "pieces")
    counts = stored(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "piece_counts")
    plan = plan_sequences({r[0]: r[1] for r in counts.groupBy("length").agg(F.sum("n")).collect()}, size)
    before = counts.select("length", "part", (F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32"))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    ranked = (
        pieces.withColumn("within", within)
        .join(before, ["length", "part"])
        .select(*columns, (F.col("before") + F.col("within") - 1).alias("rank"))
    )
    places = documents.sparkSession.sparkContext.broadcast(plan)
    shift = 48  # a length and a rank in one number

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first, k, sequence, offset = places.value.T
        for batch in batches:
            n, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in (3, 5))
            at = np.searchsorted((length << shift) + first, (n << shift) + rank, side="right") - 1
            nth = rank - first[at]
            out = [sequence[at] + nth // k[at], offset[at] + nth % k[at] * n]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], *map(pa.array, out)], [*columns, "sequence_id", "offset"])

    return ranked.mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )
