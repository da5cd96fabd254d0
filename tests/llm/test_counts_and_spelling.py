"""Token counts, whitened embeddings and spelling variants against plain versions; all texts and vectors are made up for the tests."""

import os
import random
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from leadforge.llm import spelling, token_counts, whitening

DOCS = "doc_id long, text string, word string, n long, length int"


def documents(spark, texts):
    """Documents with ids from 0, and columns named like those that the operators make."""
    return spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


PARTS = ["a", "B", "é", "中", "1", "'s", "'", "!", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "　", "<|endoftext|>", "<|", "😀", "́"]


def test_spliced_chunks_count_as_the_whole_text(tokenizer):
    known, r = token_counts.piece_tokens(Path(tokenizer).read_text(encoding="utf-8")), random.Random(1)
    for _ in range(3000):
        text = "".join(r.choice(PARTS) for _ in range(r.randint(0, 80)))
        whole = len(known.encoder.encode(text, add_special_tokens=False))
        assert token_counts.token_count(text, known, chunk=r.randint(1, 20), overlap=r.randint(1, 9)) == whole, text


def test_token_counts_of_odd_and_huge_texts(spark, tokenizer):
    texts = [None, "", " \n", "word", "é😀", "word " * 1_000_000, "x" * 100_000, "<|endoftext|>", "word"]
    found = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.count_tokens(documents(spark, texts), tokenizer).collect()}
    assert [found[i][0] for i in range(9)] == [0, 0, 2, 4, 6, 5_000_000, 100_000, 13, 4]
    assert [found[i][1] for i in (0, 1, 3, 5, 7, 8)] == [0, 0, 1, 1_000_001, 1, 1]
    assert [i for i in range(9) if found[i][2]] == [5, 6]
    assert token_counts.count_tokens(documents(spark, texts).limit(0), tokenizer).count() == 0


def test_eigenpairs_of_random_and_equal_spectra():
    for seed in range(40):
        rng = np.random.default_rng(seed)
        size = int(rng.integers(1, 40))
        q = np.linalg.qr(rng.standard_normal((size, size)))[0]
        spectrum = np.sort(rng.choice([0.0, 1.0, 2.0, 2.0 + 1e-9, 50.0], size) if seed % 2 else rng.random(size))[::-1]
        matrix = (q * spectrum) @ q.T
        values, vectors = whitening.leading_eigenpairs((matrix + matrix.T) / 2, 16)
        assert len(values) == min(16, (spectrum > 1e-9).sum())
        np.testing.assert_allclose(values, spectrum[: len(values)], atol=1e-12 * spectrum[0])
        np.testing.assert_allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-12)


def test_whitening_fits_distinct_vectors(spark):
    rng = np.random.default_rng(2)
    good = [[float(c) for c in row] for row in rng.standard_normal((60, 20)) @ np.diag(np.arange(1, 21))]
    odd = [None, [], [None, *good[0][1:]], [float("nan"), *good[0][1:]], [float("inf"), *good[0][1:]], [1.0]]
    table = spark.createDataFrame([(i, v, "x") for i, v in enumerate([*good, good[0], good[0], *odd])], "vec_id long, embedding array<double>, n string")
    rows = whitening.whiten(table).collect()
    assert {(r.vec_id, r.component) for r in rows} == {(i, c) for i in range(62) for c in range(1, 17)} and {r.n for r in rows} == {60}
    x = np.floor(64 * np.array(good)).astype(int) + 1_000_000
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    wanted = ((x - x.mean(axis=0)) @ vectors / np.sqrt(values))[:, ::-1][:, :16]
    found = np.zeros((60, 16))
    for r in rows:
        if r.vec_id < 60:
            found[r.vec_id, r.component - 1] = r.whitened
            assert r.deviation == ((60 * x[r.vec_id] - x.sum(axis=0)) ** 2).sum()
    np.testing.assert_allclose(found * np.sign(found[0]), wanted * np.sign(wanted[0]), atol=1e-9)
    assert max(r.identity_error for r in rows) < 1e-9
    assert sum({r.component: r.explained for r in rows}.values()) == pytest.approx(values[::-1][:16].sum() / values.sum())


@pytest.mark.parametrize("vectors, count", [([], 0), ([[1.0, 2.0]] * 3, 0), ([[1.0, 2.0], [2.0, 2.0]], 2)])
def test_whitening_of_few_directions(spark, vectors, count):
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    assert whitening.whiten(table).count() == count


def test_deviations_beyond_a_long_are_null(spark):
    table = spark.createDataFrame([(1, [1e11, 0.0]), (2, [0.0, 0.0]), (3, [1e13, 1.0])], "vec_id long, embedding array<double>")
    rows = whitening.whiten(table).collect()
    assert sorted(r.vec_id for r in rows) == [1, 2] and {r.deviation for r in rows} == {None}


def variants(texts):
    """All pairs of words compared in plain Python."""
    counts = Counter()
    for doc_id, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            counts[run if h % 97 else run[: h % len(run)] + run[h % len(run) + 1 :]] += 1
    n = {w: c for w, c in counts.items() if len(w) >= 5 and c >= 3}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(a == b[:k] + b[k + 1 :] for k in range(len(b)))

    nears = {w: [v for v in n if near(w, v)] for w in n}
    forms = {w: min(vs, key=lambda v: (-n[v], v)) if vs else None for w, vs in nears.items()}
    forms = {w: f if f and n[f] >= 2 * n[w] else None for w, f in forms.items()}
    out = {}
    for w in n:
        root = w
        while forms[root]:
            root = forms[root]
        out[w] = (forms[w], root, n[w], len(nears[w]), n.get(forms[w]))
    return out


def test_spelling_variants_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", 20)  # several blocks, leaves and slices on few words
    monkeypatch.setattr(spelling, "LEAF_WORDS", 2)
    r, texts = random.Random(4), [None, "", "é÷×", "a" * 5000, "a" * 5000 + " " + "a" * 5000]
    words = ["".join(r.choice("etéan") for _ in range(r.randint(4, 7))) for _ in range(250)]
    words += ["Straße", "straße", "strasse", "straßen"]
    for _ in range(60):
        texts.append(", ".join(words[int(len(words) * r.random() ** 3)] for _ in range(r.randint(1, 400))))
    found = {w["word"]: (w.form, w.root, w.n, w.n_near, w.form_n) for w in spelling.spelling_variants(documents(spark, texts)).collect()}
    wanted = variants(texts)
    assert found == wanted and len(wanted) > 150 and any(f and f != root for f, root, *_ in wanted.values())


def test_spelling_variants_of_nothing(spark):
    assert spelling.spelling_variants(documents(spark, [None, "one two"])).count() == 0
    assert spelling.spelling_variants(documents(spark, ["x"]).limit(0)).count() == 0


def test_long_texts_are_cut_between_words(monkeypatch):
    monkeypatch.setattr(spelling, "SLICE_CHARACTERS", 7)
    text = "several words of different lengths, with-marks and1digits"
    assert [w for runs in spelling.damaged_runs(5, text) for w in runs] == [w for w in re.findall(rb"[a-z]+", text.encode())]
