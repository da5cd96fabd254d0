"""Identify languages with a small bidirectional recurrent network over bytes.

The network reads each word forwards and backwards with gated recurrent units and labels
every byte position; a document's language is the one with the largest sum of the words'
mean log-probabilities. The labels of a word depend on the word alone, so each distinct
word is run once per task and counted as often as it stands in a text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadforge.llm.common import ROWS_AT_ONCE, share_of, stored

# Per language, documents to learn from and words of each, spread evenly over its text.
TRAINING_DOCUMENTS, TRAINING_WORDS = 400, 60
HIDDEN, EMBEDDING, STEPS, BATCH, RATE = 16, 8, 250, 512, 0.01
# Longer words, as in scripts without spaces, are read in parts of so many bytes.
PART_BYTES = 24
WORDS_KEPT = 400_000
UNKNOWN = "und"
LETTER = re.compile(r"[^\W\d_]")


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


class ByteTagger:
    """Labels each byte of a word with log-probabilities of the languages."""

    def __init__(self, languages: list[str], seed: int = 7):
        r, n = np.random.default_rng(seed), len(languages)
        self.languages = languages
        self.w = {"embed": r.normal(0, 0.3, (257, EMBEDDING)), "out": r.normal(0, 0.2, (2 * HIDDEN, n)), "bias": np.zeros(n)}
        for d in "fb":  # forwards and backwards: gates update, reset and the new state side by side
            self.w[f"x{d}"] = r.normal(0, 0.3, (EMBEDDING, 3 * HIDDEN))
            self.w[f"h{d}"] = r.normal(0, 0.3, (HIDDEN, 3 * HIDDEN))
            self.w[f"b{d}"] = np.zeros(3 * HIDDEN)
        self.w = {k: v.astype(np.float32) for k, v in self.w.items()}

    @staticmethod
    def encode(words: list[bytes]) -> np.ndarray:
        """A row of byte numbers for each word, 0 after its end."""
        size = max(map(len, words))
        return np.frombuffer(b"".join(w.ljust(size, b"\0") for w in words), np.uint8).reshape(-1, size).astype(np.int64)

    def read(self, codes: np.ndarray, d: str, trail: list | None = None) -> np.ndarray:
        """The states at each position in one direction; the state stays as it is beyond a word's end."""
        inputs = self.w["embed"] @ self.w[f"x{d}"] + self.w[f"b{d}"]
        h, states = np.zeros((len(codes), HIDDEN), np.float32), np.zeros((*codes.shape, HIDDEN), np.float32)
        for t in range(codes.shape[1]) if d == "f" else reversed(range(codes.shape[1])):
            x, there = inputs[codes[:, t]], (codes[:, t] > 0)[:, None]
            u = h @ self.w[f"h{d}"]
            zr = _sigmoid(x[:, : 2 * HIDDEN] + u[:, : 2 * HIDDEN])
            z, r = zr[:, :HIDDEN], zr[:, HIDDEN:]
            new = np.tanh(x[:, 2 * HIDDEN :] + r * u[:, 2 * HIDDEN :])
            if trail is not None:
                trail.append((t, h, z, r, new, u[:, 2 * HIDDEN :], there))
            h = np.where(there, (1 - z) * new + z * h, h)
            states[:, t] = h
        return states

    def label(self, states: np.ndarray) -> np.ndarray:
        scores = states @ self.w["out"] + self.w["bias"]
        scores -= scores.max(axis=-1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=-1, keepdims=True))

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        """The mean over each word's positions of their log-probabilities."""
        out = np.zeros((len(words), len(self.languages)), np.float32)
        order = sorted(range(len(words)), key=lambda k: len(words[k]))
        for at in range(0, len(order), 4 * BATCH):
            some = order[at : at + 4 * BATCH]
            codes = self.encode([words[k] for k in some])
            labels = self.label(np.concatenate([self.read(codes, "f"), self.read(codes, "b")], axis=2))
            there = (codes > 0)[:, :, None]
            out[some] = (labels * there).sum(axis=1) / np.maximum(there.sum(axis=1), 1)
        return out

    def gradients(self, codes: np.ndarray, targets: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy over all positions, by backpropagation through time."""
        trails: dict[str, list] = {"f": [], "b": []}
        states = np.concatenate([self.read(codes, d, trails[d]) for d in "fb"], axis=2)
        there = codes > 0
        off = np.exp(self.label(states))
        off[np.arange(len(codes)), :, targets] -= 1
        off *= there[:, :, None] / there.sum()
        g = {k: np.zeros_like(v) for k, v in self.w.items()}
        g["out"], g["bias"] = np.einsum("btk,btn->kn", states, off), off.sum(axis=(0, 1))
        back = off @ self.w["out"].T
        for d, side in (("f", slice(0, HIDDEN)), ("b", slice(HIDDEN, None))):
            carried = np.zeros((len(codes), HIDDEN), np.float32)
            for t, h, z, r, new, u, inside in reversed(trails[d]):
                total = carried + back[:, t, side]
                dh = total * inside
                dn = dh * (1 - z) * (1 - new**2)
                dz, dr = dh * (h - new) * z * (1 - z), dn * u * r * (1 - r)
                gates, recurrent = np.concatenate([dz, dr, dn], axis=1), np.concatenate([dz, dr, dn * r], axis=1)
                carried = np.where(inside, dh * z + recurrent @ self.w[f"h{d}"].T, total)
                x = self.w["embed"][codes[:, t]]
                g[f"x{d}"] += x.T @ gates
                g[f"b{d}"] += gates.sum(axis=0)
                g[f"h{d}"] += h.T @ recurrent
                np.add.at(g["embed"], codes[:, t], gates @ self.w[f"x{d}"].T)
        return g

    def fit(self, words: list[bytes], targets: np.ndarray, seed: int = 7) -> ByteTagger:
        """Adam over batches of words of like length, in which each language has the same weight."""
        r = np.random.default_rng(seed)
        by_language = [np.flatnonzero(targets == k) for k in range(len(self.languages))]
        first, second = ({k: np.zeros_like(v) for k, v in self.w.items()} for _ in range(2))
        for step in range(1, STEPS + 1):
            some = np.concatenate([r.choice(rows, max(1, BATCH // len(by_language))) for rows in by_language])
            rate = RATE * min(1, 2 * (1 - (step - 1) / STEPS))
            for k, g in self.gradients(self.encode([words[i] for i in some]), targets[some]).items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                self.w[k] -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
        return self


def has_letter(text: str) -> bool:
    return any(m[0].isalpha() for m in LETTER.finditer(text))  # fractions and the like match, too


def parts_of(text: str) -> list[bytes]:
    """The words of a text in lower case, long ones in parts; words without a letter tell no language."""
    words = text.lower().encode("utf-8", "replace").replace(b"\0", b" ").split()
    if max(map(len, words), default=0) <= PART_BYTES:
        return words
    return [w[at : at + PART_BYTES] for w in words for at in range(0, len(w), PART_BYTES)]


def learn_languages(documents: DataFrame) -> ByteTagger | None:
    """Train on documents that aren't held out and have a language; None when there are none."""
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id")))
    usable = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & (share_of("doc_id", 4) != 2))
    drawn = stored(usable.select("doc_id", "lang").withColumn("rank", rank).where(F.col("rank") <= TRAINING_DOCUMENTS), "language_training")
    words = F.filter(F.split("text", r"\s+"), lambda w: w.rlike(r"\p{L}"))
    n = F.size("words")
    sample = (
        usable.select("doc_id", "text").join(F.broadcast(drawn.select("doc_id", "lang")), "doc_id")
        .select("lang", words.alias("words")).where(n > 0)
        .select("lang", F.explode(F.transform(
            F.sequence(F.lit(0), F.least(n, F.lit(TRAINING_WORDS)) - 1),
            lambda i: F.get("words", F.floor(i * n / F.least(n, F.lit(TRAINING_WORDS))).cast("int")),
        )).alias("word"))
        .orderBy("lang", "word")
    ).collect()
    rows = [(part, lang) for lang, word in sample for part in parts_of(word)]
    if not rows:
        return None
    languages = sorted({lang for _, lang in rows})
    number = {lang: k for k, lang in enumerate(languages)}
    return ByteTagger(languages).fit([w for w, _ in rows], np.array([number[lang] for _, lang in rows]))


def identify_languages(documents: DataFrame) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for every document.

    ``lang_pred`` is a language of the training rows, or ``und`` with score 0 for a text
    that is null or has no letter, or when no row has a language. Rows whose id's CRC-32
    leaves 2 when divided by 4 are held out.
    """
    model = documents.sparkSession.sparkContext.broadcast(learn_languages(documents))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger = model.value
        known: dict[bytes, int] = {}
        scores = np.zeros((0, len(tagger.languages) if tagger else 0), np.float32)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                piece = batch.slice(at, ROWS_AT_ONCE)
                texts = [parts_of(t) if tagger and t and has_letter(t) else [] for t in piece.column(2).to_pylist()]
                if len(known) > WORDS_KEPT:
                    known, scores = {}, scores[:0]
                if new := [w for w in {w for words in texts for w in words} if w not in known]:
                    known.update(zip(new, range(len(known), len(known) + len(new)), strict=True))
                    scores = np.concatenate([scores, tagger.word_scores(new)])
                found = []
                for words in texts:
                    if words:
                        total = scores[np.fromiter(map(known.__getitem__, words), np.int64, len(words))].sum(axis=0, dtype=np.float64)
                        best = int(total.argmax())
                        found.append((tagger.languages[best], float(1 / np.exp(total - total[best]).sum())))
                    else:
                        found.append((UNKNOWN, 0.0))
                names, sure = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [piece.column(0), piece.column(1), pa.array(names, pa.string()), pa.array(sure, pa.float64())],
                    ["doc_id", "held_out", "lang_pred", "score"],
                )

    held_out = F.coalesce(share_of("doc_id", 4) == 2, F.lit(False)).alias("held_out")
    return documents.select("doc_id", held_out, "text").mapInArrow(run, "doc_id long, held_out boolean, lang_pred string, score double")
