"""Group near-duplicate documents: MinHash signatures joined by multi-index Hamming search.

A document is the set of its runs of five words. Equal sets form a class and go on as one
document. Each signature holds 48 minima of 16 bits, cut into 12 chunks of 4. By the
pigeonhole principle two signatures that differ in at most 23 places have a chunk with at
most one error, so a document is filed under every chunk with each of its places left out
in turn, and all such pairs meet under some key. A pair of similarity 0.75 fails to meet
with a chance of about one in ten million.

Documents that meet are linked in two passes, and neither lists all pairs of a key:

1. Each one is compared with the key's most central document, which links most copies
   of a text to the original.
2. What is still apart from that document's component is compared with the whole key, in
   blocks of bounded size.

Every link is confirmed on the full sets of runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadforge.llm.common import map_rows, stored
from leadforge.llm.shingles import distinct_runs, mix, word_hashes
from leadforge.operators.graphs import connected_components

RUN_WORDS = 5
MIN_SIMILARITY_PERCENT = 75
CHUNKS, PLACES = 12, 4
SIZE = CHUNKS * PLACES
# In the second pass, pairs are tried up to this distance: at similarity 0.75 one in a hundred million is beyond it.
FAR = 30
# Smallest run hashes kept of each document, to foresee a pair's similarity. Sets up to this size are whole and
# tell it exactly, but for rare equal 32-bit hashes; for others 4.5 standard errors are allowed for.
SKETCH, WHOLE_SIMILARITY, SKETCH_SIMILARITY = 256, 0.74, 0.62
# Documents of a key that are compared at once.
BLOCK = 4096
# Ids that are sent to every executor to pick documents; beyond it the planner joins by shuffle.
IDS_AT_ONCE = 4_000_000

_FACTORS = mix(np.arange(1, SIZE + 1, dtype=np.uint64)) | np.uint64(1)


def run_set(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct 5-word runs of a text with A-Z lower-cased; a shorter text is one run."""
    raw = (text or "").encode("utf-8", "surrogatepass").lower()
    return np.unique(distinct_runs(word_hashes(raw), RUN_WORDS))


def signature(runs: np.ndarray) -> np.ndarray:
    """The low 16 bits of the smallest value under each of 48 hash functions."""
    least = np.full(SIZE, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(runs), 2048):
        least = np.minimum(least, (runs[at : at + 2048, None] * _FACTORS).min(axis=0))
    return mix(least).astype(np.uint16)


def describe(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles``, a 128-bit digest of the set, its signature and its smallest hashes."""

    def start():
        def each(doc_id: int, text: str | None) -> Iterator[tuple]:
            runs = run_set(text)
            if not len(runs):
                yield doc_id, 0, None, None, None, None
                return
            sums = [int(mix(runs ^ np.uint64(seed)).sum(dtype=np.uint64).view(np.int64)) for seed in (1, 2)]
            smallest = (runs[:SKETCH] >> np.uint64(32)).astype(np.uint32)
            yield doc_id, len(runs), *sums, signature(runs).tobytes(), smallest.tobytes()

        return each

    schema = "doc_id long, n_shingles long, digest_a long, digest_b long, signature binary, smallest binary"
    return map_rows(documents.select("doc_id", "text"), schema, start)


def chunk_keys(signatures: np.ndarray) -> np.ndarray:
    """For each signature, a key for each place: its chunk with that place left out."""
    values = signatures.astype(np.uint64).reshape(-1, CHUNKS, PLACES)
    keys = np.empty(values.shape, np.uint64)
    for out in range(PLACES):
        key = np.arange(CHUNKS, dtype=np.uint64)[None, :] * np.uint64(PLACES) + np.uint64(out)
        for place in range(PLACES):
            if place != out:
                key = mix((key << np.uint64(16)) ^ values[:, :, place])
        keys[:, :, out] = key
    return keys.reshape(-1, SIZE)


def file_under_keys(described: DataFrame) -> DataFrame:
    """``key, slot, id``: each document under its 48 chunk keys; ``slot`` says which one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ids = batch.column(0).to_numpy(zero_copy_only=False)
                keys = chunk_keys(np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16).reshape(-1, SIZE))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys.ravel().view(np.int64)),
                        pa.array(np.tile(np.arange(SIZE, dtype=np.int8), len(ids))),
                        pa.array(np.repeat(ids, SIZE)),
                    ],
                    ["key", "slot", "id"],
                )

    return described.select("id", "signature").mapInArrow(run, "key long, slot byte, id long")


def confirmed(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose full sets of runs are similar enough."""
    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "paired_ids")
    if ids.count() <= IDS_AT_ONCE:
        ids = F.broadcast(ids)
    texts = documents.select("doc_id", "text").join(ids, "doc_id", "left_semi")

    def start():
        last: list = [None, None]  # pairs come sorted by their first document

        def each(a: int, b: int, text_a: str, text_b: str) -> Iterator[tuple]:
            if last[0] != a:
                last[:] = a, run_set(text_a)
            x, y = last[1], run_set(text_b)
            both = len(np.intersect1d(x, y, assume_unique=True))
            if 100 * both >= MIN_SIMILARITY_PERCENT * (len(x) + len(y) - both):
                yield a, b

        return each

    with_texts = pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b").join(
        texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a"
    )
    return stored(map_rows(with_texts.select("a", "b", "text_a", "text_b"), "a long, b long", start), "similar_pairs")


def first_common_slot(same: np.ndarray) -> np.ndarray:
    """The first key that two signatures share, from which places are equal: each pair is then tried under one key."""
    chunks = same.reshape(len(same), CHUNKS, PLACES)
    equal = chunks.sum(axis=2)
    chunk = np.argmax(equal >= PLACES - 1, axis=1)
    places = chunks[np.arange(len(same)), chunk]
    return chunk * PLACES + np.where(places.all(axis=1), 0, np.argmin(places, axis=1))


def likely_similar(x: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """Whether the similarity to ``x``, seen in the range that both sets' kept hashes cover, is worth a closer look."""
    top = np.uint64(1 << 32)
    ends = np.array([y[-1] if len(y) == SKETCH else top for y in (x, *others)], np.uint64)
    limit = np.minimum(ends[0], ends[1:])
    owner = np.repeat(np.arange(len(others)), [len(y) for y in others])
    flat = np.concatenate(others)
    within = flat <= limit[owner]
    equal = within & (x[np.minimum(np.searchsorted(x, flat), len(x) - 1)] == flat)
    both = np.bincount(owner, equal, len(others))
    union = np.searchsorted(x, limit, "right") + np.bincount(owner, within, len(others)) - both
    return both >= np.where(limit == top, WHOLE_SIMILARITY, SKETCH_SIMILARITY) * union


def apart_pairs(members: DataFrame, described: DataFrame) -> DataFrame:
    """Likely similar pairs that share a key but no component.

    ``members`` has ``key, slot, id, component, apart``; rows with ``apart`` are outside the
    component of their key's central document. They meet all rows of the key in cells of
    at most two blocks, so the work of a key is its size times what is apart.
    """
    sizes = stored(
        members.groupBy("key").agg(F.count("*").alias("n"), F.sum(F.col("apart").cast("long")).alias("n_apart")).where("n_apart > 0"),
        "apart_sizes",
    )
    rows = members.join(
        sizes.select("key", F.ceil(F.col("n") / BLOCK).alias("blocks"), F.ceil(F.col("n_apart") / BLOCK).alias("apart_blocks")), "key"
    )
    own = F.xxhash64("id")

    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))

    columns = ["key", "slot", "id", "component"]
    cells = rows.select(*columns, F.lit(False).alias("asks"), every("apart_blocks").alias("i"), F.pmod(own, "blocks").alias("j")).unionByName(
        rows.where("apart").select(*columns, F.lit(True).alias("asks"), F.pmod(own, "apart_blocks").alias("i"), every("blocks").alias("j"))
    )

    def compare(ids, slots, components, asks, signatures, smallest) -> Iterator[tuple[int, int]]:
        there = np.flatnonzero(~asks)
        for row in np.flatnonzero(asks):
            other = there[components[there] != components[row]]
            same = signatures[other] == signatures[row]
            near = (SIZE - same.sum(axis=1)) <= FAR
            other, same = other[near], same[near]
            if len(other):
                other = other[first_common_slot(same) == slots[row]]
            if len(other):
                likely = likely_similar(smallest[row], [smallest[k] for k in other])
                for k in other[likely]:
                    yield min(ids[row], ids[k]), max(ids[row], ids[k])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None

        def pairs_of(table: pa.Table) -> pa.RecordBatch:
            cell = np.stack([table[c].to_numpy() for c in ("key", "i", "j")], axis=1)
            edges = np.flatnonzero((np.diff(cell, axis=0) != 0).any(axis=1)) + 1
            ids, slots, components = (table[c].to_numpy() for c in ("id", "slot", "component"))
            asks = table["asks"].to_numpy(zero_copy_only=False)
            signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint16).reshape(-1, SIZE)
            smallest = np.array([np.frombuffer(s, np.uint32) for s in table["smallest"].to_pylist()] + [None], object)[:-1]
            found = [
                p for at, to in zip([0, *edges], [*edges, len(ids)], strict=True)
                for p in compare(*(x[at:to] for x in (ids, slots, components, asks, signatures, smallest)))
            ]
            a, b = zip(*found, strict=True) if found else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

        for batch in batches:  # sorted by cell; the last cell of a batch may go on in the next
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]) if rest is not None else table
            if not table.num_rows:
                continue
            last = np.stack([table[c].to_numpy() for c in ("key", "i", "j")], axis=1)
            begins = len(last) - int(np.argmin(np.append((last[::-1] == last[-1]).all(axis=1), False)))
            if begins:
                yield pairs_of(table.slice(0, begins))
            rest = table.slice(begins)
        if rest is not None and rest.num_rows:
            yield pairs_of(rest)

    return (
        cells.join(described.select(F.col("doc_id").alias("id"), "signature", "smallest"), "id")
        .repartition("key", "i", "j")
        .sortWithinPartitions("key", "i", "j")
        .select("key", "i", "j", "id", "slot", "component", "asks", "signature", "smallest")
        .mapInArrow(run, "a long, b long")
        .distinct()
    )


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each document; equal components are near duplicates.

    ``component_id`` is the smallest id reachable over links of similarity 0.75 or more.
    Null, empty and wordless texts have no runs and stand alone. Rows that repeat an id
    are one document; other columns are not read.
    """
    described = stored(describe(documents), "document_sets")
    digest = ["digest_a", "digest_b"]
    classes = stored(described.where("n_shingles > 0").groupBy(digest).agg(F.min("doc_id").alias("id")), "equal_sets")
    first = stored(
        described.join(classes.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
        .dropDuplicates(["doc_id"])
        .select(F.col("doc_id").alias("id"), "signature"),
        "distinct_sets",
    )
    keys = file_under_keys(first)
    shared = stored(keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "shared_keys")
    members = stored(keys.join(shared, "key"), "key_members")

    # The document with most company over all its keys is the most central; its id's hash decides ties.
    centrality = members.groupBy("id").agg(F.sum(F.log2("n")).alias("weight")).select(
        "id", (F.col("weight") + F.pmod(F.xxhash64("id"), F.lit(65536)) / 1e8).alias("weight")
    )
    centres = stored(members.join(centrality, "id").groupBy("key").agg(F.max_by("id", "weight").alias("centre")), "central_documents")
    centred = members.join(centres, "key")
    pairs = centred.where("id != centre").select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")).distinct()
    links = confirmed(stored(pairs, "central_pairs"), documents)

    joined = stored(connected_components(links), "first_components")
    component = F.coalesce("component", "id")
    located = stored(
        centres.join(joined.withColumnRenamed("node", "centre"), "centre", "left")
        .select("key", F.coalesce("component", "centre").alias("centre_component")),
        "central_components",
    )
    apart = stored(
        members.join(joined.withColumnRenamed("node", "id"), "id", "left")
        .select("key", "slot", "id", component.alias("component"))
        .join(located, "key")
        .select("key", "slot", "id", "component", (F.col("component") != F.col("centre_component")).alias("apart")),
        "located_members",
    )
    more = confirmed(stored(apart_pairs(apart, described), "remaining_pairs"), documents)
    merged = connected_components(joined.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))
    found = stored(
        classes.join(merged.withColumnRenamed("node", "id"), "id", "left").select(*digest, F.coalesce("component", "id").alias("component_id")),
        "components",
    )
    return described.select("doc_id", "n_shingles", *digest).join(found, digest, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def near_duplicate_report(documents: DataFrame) -> DataFrame:
    """``near_duplicates`` with ``kept``: the document of each component that stays."""
    return near_duplicates(documents).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, unchanged and with all its columns.

    Rows that share an id are one document; rows without an id can't be named and stay.
    """
    dropped = stored(near_duplicates(documents).where("doc_id != component_id").select("doc_id"), "near_duplicates")
    return documents.join(dropped, "doc_id", "left_anti").select(documents.columns)
