"""Score documents for toxicity with boosted trees over a few dense features.

The lexicon is learned: words and word beginnings that labelled toxic texts use far more
often than others, so it covers every language that the labels do. The features are the
density of lexicon words, how many stand near a second person, capitals, exclamation and
other marks, and words that match only once their digits and signs are read as letters.
Spark's gradient-boosted trees learn from them, and isotonic regression turns their margin
into a probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log1p

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadforge.llm.common import map_rows, share_of, stored

# Labelled documents to learn from, at most; they are drawn by the hash of their id.
TRAINING_DOCUMENTS = 20_000
# Tasks of each fitting step: a row is a few numbers, and the steps are many and short.
FITTING_TASKS = 8
# A lexicon entry is in this share of toxic texts at least, and so many times more often there than in others.
MIN_SHARE, MIN_TEXTS, MIN_RATIO, LEXICON_SIZE = 0.01, 3, 15, 5_000
BEGINNINGS = range(3, 9)
NEAR_WORDS = 5
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine deiner ihr euch euer tu te toi ton ta tes vous votre vos "
    "tú ti tuyo tuya usted ustedes vosotros os".split()
)
LOOKALIKES = str.maketrans("013457@$!|", "oieastasil")
FEATURES = ("density", "hits", "aimed", "capitals", "exclamations", "marks", "disguised", "length")

WORD = re.compile(r"[^\W\d_]+")
CAPITALS = bytes(range(65, 91))
NOT_CAPITALS = bytes(b for b in range(256) if b not in CAPITALS)
MARKS = b"#$%&*+/<=>@\\^_|~"


def learn_lexicon(training: DataFrame) -> list[set[str]]:
    """Three lexicons from ``text, toxic, half``: without half 0, without half 1, and of all rows.

    The trees must learn from texts that the lexicon hasn't seen; scoring uses the last one.
    """
    words = F.filter(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+")), lambda w: F.length(w) > 2)
    entries = F.flatten(F.transform("words", lambda w: F.concat(
        F.array(F.concat(w, F.lit("$"))),
        F.transform(F.filter(F.array(*map(F.lit, BEGINNINGS)), lambda n: n <= F.length(w)), lambda n: F.substring(w, F.lit(1), n)),
    )))
    counted = (
        training.select("toxic", "half", words.alias("words"))
        .select("toxic", "half", F.explode(F.array_distinct(entries)).alias("entry"))
        .groupBy("entry")
        .agg(*(F.count(F.when((F.col("toxic") == t) & (F.col("half") == h), 1)).alias(f"n{t}{h}") for t in (0, 1) for h in (0, 1)))
    )
    # An entry in fewer texts than this is in no lexicon.
    counted = stored(counted.where(F.col("n10") + F.col("n11") >= MIN_TEXTS), "toxicity_entries")
    totals = {(r["toxic"], r["half"]): r["count"] for r in training.groupBy("toxic", "half").count().collect()}
    out = []
    for halves in ((1,), (0,), (0, 1)):
        toxic, clean = (sum(totals.get((t, h), 0) for h in halves) for t in (1, 0))
        a, b = (sum((F.col(f"n{t}{h}") for h in halves), F.lit(0)) for t in (1, 0))
        ratio = (a / max(toxic, 1)) / ((b + 0.5) / (clean + 1))
        chosen = counted.where((a >= max(MIN_TEXTS, MIN_SHARE * toxic)) & (ratio >= MIN_RATIO)).orderBy(a.desc(), "entry")
        out.append({r[0] for r in chosen.select("entry").limit(LEXICON_SIZE).collect()})
    return out


def featured(texts: DataFrame, lexicons: list[set[str]]) -> DataFrame:
    """``doc_id, held_out`` and ``FEATURES`` of each text; ``lexicon`` says which lexicon a row is read with."""
    shared = texts.sparkSession.sparkContext.broadcast(lexicons)

    def start():
        def reader(lexicon: set[str]) -> dict[str, int]:
            def listed(word: str) -> bool:
                return f"{word}$" in lexicon or any(word[:n] in lexicon for n in BEGINNINGS if n <= len(word))

            class Words(dict):
                """1 a lexicon word, 2 a disguised one, 3 a second person, else 0; kept for each distinct token."""

                def __missing__(self, token: str) -> int:
                    if len(self) > 400_000:
                        self.clear()
                    parts = WORD.findall(token)
                    code = 1 if any(map(listed, parts)) else 3 if any(p in SECOND_PERSON for p in parts) else 0
                    if not code and parts:
                        plain = token.strip(".,;:!?\"'()").translate(LOOKALIKES)
                        code = 2 * (plain != token and listed("".join(WORD.findall(plain))))
                    self[token] = code
                    return code

            return Words()

        readers = [reader(lexicon) for lexicon in shared.value]

        def each(doc_id: int, held_out: bool, which: int, text: str | None) -> Iterator[tuple]:
            raw = (text or "").encode("utf-8", "replace")
            codes = [*map(readers[which].__getitem__, (text or "").lower().split())]
            n, hits, disguised = max(len(codes), 1), codes.count(1), codes.count(2)
            aimed = sum(3 in codes[max(0, k - NEAR_WORDS) : k + NEAR_WORDS + 1] for k, c in enumerate(codes) if c in (1, 2)) if hits + disguised else 0
            size = max(len(raw), 1)
            yield (
                doc_id, held_out, (hits + disguised) / n, log1p(hits + disguised), aimed / n, len(raw.translate(None, NOT_CAPITALS)) / size,
                raw.count(b"!") / size, sum(map(raw.count, MARKS)) / size, disguised / n, log1p(len(codes)),
            )

        return each

    schema = "doc_id long, held_out boolean, " + ", ".join(f"{f} double" for f in FEATURES)
    return map_rows(texts.select("doc_id", "held_out", "lexicon", "text"), schema, start)


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document, null and empty ones too.

    Rows whose id's CRC-32 is divisible by 5 are held out: their labels are never read.
    Several labels of one id count as toxic if one is. Without labels of both kinds to fit the
    trees on, every document gets the share of toxic labels as its score.
    """
    held_out = share_of("doc_id", 5) == 0
    drawn = (
        labels.where(F.col("toxic").isNotNull() & ~held_out).groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id")).limit(TRAINING_DOCUMENTS)
    )
    training = stored(
        documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
        .withColumn("half", F.pmod(F.xxhash64("text"), F.lit(2)).cast("int")),
        "toxicity_training",
    )
    calibrating = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0
    counts = {(r[0], r[1]): r[2] for r in training.groupBy(calibrating.alias("calibrating"), "toxic").count().collect()}
    fitted, checked = ({kind: n for (part, kind), n in counts.items() if part == which} for which in (False, True))
    everything = documents.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.lit(2).alias("lexicon"), "text")
    if len(fitted) < 2:
        share = F.lit((fitted.get(1, 0) + checked.get(1, 0)) / max(sum(counts.values()), 1))
        return everything.select("doc_id", "held_out", share.alias("score"), (share >= 0.5).cast("int").alias("predicted"))

    lexicons = learn_lexicon(training)
    assemble = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform
    rows = training.select("doc_id", F.lit(False).alias("held_out"), F.col("half").alias("lexicon"), "text")
    features = stored(featured(rows, lexicons).join(F.broadcast(drawn), "doc_id"), "toxicity_features")
    learned = assemble(features.coalesce(FITTING_TASKS))
    trees = GBTClassifier(labelCol="toxic", maxIter=12, maxDepth=3, stepSize=0.3, seed=7).fit(learned.where(~calibrating))

    def raw_scores(frame: DataFrame) -> DataFrame:
        return trees.transform(frame).withColumn("raw", vector_to_array("probability")[1])

    isotonic = IsotonicRegression(featuresCol="raw", labelCol="toxic", predictionCol="score")
    # Rows that the trees haven't seen, unless these lack one kind of label.
    unseen = learned.where(calibrating) if len(checked) == 2 else learned
    calibrated = isotonic.fit(raw_scores(unseen).select("raw", F.col("toxic").cast("double").alias("toxic")))
    scored = calibrated.transform(raw_scores(assemble(featured(everything, lexicons))).select("doc_id", "held_out", "raw"))
    # A trace of the trees' own score keeps the order within the steps of the isotonic fit.
    score = F.least(F.greatest(0.999 * F.col("score") + 0.001 * F.col("raw"), F.lit(0.0)), F.lit(1.0))
    return scored.select("doc_id", "held_out", score.alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def without_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that aren't predicted to be toxic, unchanged and with all their columns.

    Rows that share an id go or stay together; rows without an id can't be named and stay.
    """
    toxic = stored(score_toxicity(documents, labels).where("predicted = 1").select("doc_id"), "toxic_documents")
    return documents.join(toxic, "doc_id", "left_anti").select(documents.columns)
