"""Count the tokens of texts of any length in bounded memory.

A huge text is encoded in overlapping chunks, each as a list of pieces (white space and the
text after it) with their places and token counts. A chunk's edges may divide a piece, so two
neighbours are spliced where both begin a piece at the same place within their overlap. Such a
place is stable: byte-level tokenizers split texts by patterns that never take white space into
a token after other characters, so no token crosses it, whatever comes before or after. If the
overlap has no such place, it is widened.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from leadforge.llm.common import map_rows

MOST_TOKENS = 1024
# Characters of a chunk, and by how many the next one overlaps it at first.
CHUNK = 32_768
OVERLAP = 256
# Pieces whose counts a process keeps, and the longest of them.
PIECES_KEPT = 400_000
LONGEST_KEPT = 40

# Unicode's white space, as tokenizers understand it.
WHITE = r"\t-\r \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
PIECE = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")


class PieceTokens(dict):
    """How many tokens each piece has; those seen before are looked up."""

    def __init__(self, encoder: Tokenizer):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, piece: str) -> int:
        count = len(self.encoder.encode(piece, add_special_tokens=False))
        if len(piece) <= LONGEST_KEPT:
            if len(self) >= PIECES_KEPT:
                for _ in range(PIECES_KEPT // 2):  # the latest: common pieces came early
                    self.popitem()
            self[piece] = count
        return count


@lru_cache(maxsize=1)
def piece_tokens(definition: str) -> PieceTokens:
    """The pieces known to this process, which later tasks in it go on using."""
    encoder = Tokenizer.from_str(definition)
    encoder.no_truncation()
    encoder.no_padding()
    return PieceTokens(encoder)


class Chunk:
    """Where the pieces of a part of a text begin, and how many tokens precede each of them."""

    def __init__(self, text: str, start: int, end: int, known: PieceTokens):
        pieces = PIECE.findall(text, start, end)
        self.start, self.end = start, min(end, len(text))
        self.places = list(accumulate(map(len, pieces), initial=start))
        self.before = list(accumulate(map(known.__getitem__, pieces), initial=0))

    def tokens(self, start: int, end: int) -> int:
        """Tokens between two places at which pieces begin or end."""
        return self.before[bisect_left(self.places, end)] - self.before[bisect_left(self.places, start)]

    def inner_places(self, start: int, end: int) -> list[int]:
        """Beginnings of pieces between two places, without the chunk's own edges."""
        inner = self.places[1:-1]
        return inner[bisect_left(inner, start) : bisect_right(inner, end)]


def token_count(text: str, known: PieceTokens, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Tokens of the whole text; at no time are more than two chunks of it encoded."""
    count, counted = 0, 0  # tokens before the place `counted`, from which the chunk `left` is right
    left = Chunk(text, 0, chunk, known)
    while left.end < len(text):
        width = overlap
        while True:
            right = Chunk(text, max(counted, left.end - width), left.end + chunk, known)
            shared = set(left.inner_places(right.start, left.end)).intersection(right.inner_places(right.start, left.end))
            if shared or right.start == counted:
                break
            width *= 4
        if shared:
            splice = max(shared)
            count, counted, left = count + left.tokens(counted, splice), splice, right
        else:  # one piece fills the chunk: go on with a longer one
            left = Chunk(text, counted, counted + 2 * (left.end - counted), known)
    return count + left.tokens(counted, left.end)


def count_tokens(documents: DataFrame, tokenizer: str, most: int = MOST_TOKENS) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for each row of ``documents`` (``doc_id``, ``text``).

    ``tokenizer`` is the path of a byte-level tokenizer file; special tokens named in a text
    count as one, none is added. ``over_limit`` says whether a text has more than ``most``
    tokens. A null or empty text has none; repeated rows are all returned.
    """
    definition = documents.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))

    def start():
        known = piece_tokens(definition.value)

        def each(doc_id: int, n_bytes: int, text: str | None) -> Iterator[tuple]:
            yield doc_id, n_bytes, token_count(text or "", known)

        return each

    sizes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    counted = map_rows(documents.select("doc_id", sizes, "text"), "doc_id long, n_bytes long, n_tokens long", start)
    return counted.withColumn("over_limit", F.col("n_tokens") > most)
