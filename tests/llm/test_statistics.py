"""Phrases, whitened embeddings and exact copies against brute-force versions."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from adlens.llm import exact_copies, phrases, whitening


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def mined(rows, longest, least, most):
    """Phrases by counting everything in one place."""
    counts = defaultdict(Counter)
    for language, text in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower(text)):
            words = re.findall("[^\x20\x09]+", piece)
            for n in range(1, longest + 1):
                counts[language or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for language, f in counts.items():
        found = {k: a for k, a in f.items() if len(k) > 1 and a >= least}
        inside = {
            k[i : i + m]
            for k, a in found.items()
            for m in range(2, len(k))
            for i in range(len(k) - m + 1)
            if 100 * a >= 50 * f[k[i : i + m]]
        }
        ranked = []
        for k in found.keys() - inside:
            a = found[k]
            score, _, left, right = min(
                (1_000_000 * a * a // (f[k[:i]] * f[k[i:]]), i, f[k[:i]], f[k[i:]]) for i in range(1, len(k))
            )
            ranked.append((-score, -a, " ".join(k).encode(), left, right))
        n = sum(v for k, v in f.items() if len(k) == 1)
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:most], 1):
            out.append((language, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(out)


@pytest.mark.parametrize(("longest", "shards"), [(3, 4), (4, 2), (2, 1)])
def test_phrases_equal_counting_everything(spark, longest, shards):
    # Made-up texts of few words, so that many phrases repeat, with every kind of break.
    rng = np.random.default_rng(longest)
    ends = ["", "", "", "", ".", ",", "\n", " \t", "?!", "\r\n"]
    rows = [(None, None), ("en", ""), (None, "New York new york"), ("en", " . ; "), ("x", "only. one, word! each")]
    for i in range(90):
        words = ["ABCDEfgé"[j] * (1 + j % 2) + ends[k] for j, k in zip(rng.integers(0, 8, 60), rng.integers(0, 10, 60), strict=True)]
        rows.append((["en", "de", None][i % 3], " ".join(words)))
    df = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    got = phrases.mine_phrases(df, longest=longest, least=4, most=50, shards=shards)
    assert sorted(tuple(r) for r in got.collect()) == mined(rows, longest, 4, 50)


def test_rare_phrases_are_not_stored(spark, tmp_path):
    # Made-up texts without a phrase that repeats.
    rows = [("en", " ".join(f"word{i * 500 + j}" for j in range(500))) for i in range(40)]
    df = spark.createDataFrame(rows, "lang string, text string").repartition(2)
    assert phrases.phrase_counts(df, str(tmp_path), longest=3, least=10, shards=4).count() == 0
    written = sum(p.stat().st_size for p in tmp_path.rglob("*.parquet"))
    assert 0 < written < sum(len(text) for _, text in rows)


def test_phrases_of_nothing(spark, no_documents):
    assert phrases.mine_phrases(no_documents, language_column="node").count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    totals = [("en", 1, "a", 3 * 10**12, 1), ("en", 1, "b", 3 * 10**12 + 1, 1), ("en", 2, "a b", 2 * 10**12 + 1, 1)]
    counts = spark.createDataFrame(totals, "lang string, size int, phrase string, a bigint, n bigint")
    a, left, right = 2 * 10**12 + 1, 3 * 10**12, 3 * 10**12 + 1
    assert phrases.scored_phrases(counts).first().cut.score == 1_000_000 * a * a // (left * right)


def test_cross_products_are_exact():
    rng = np.random.default_rng(5)
    for x in (rng.integers(-300, 200, (1000, 7)), rng.integers(-(2**40), 2**40, (70, 3)), np.full((1, 2), 5)):
        sums, products = whitening.cross_products(x)
        exact = x.astype(object)
        assert sums == exact.sum(axis=0).tolist()
        assert products == [row[i:] for i, row in enumerate((exact.T @ exact).tolist())]


def test_whitened_vectors_equal_direct_computation(spark):
    rng = np.random.default_rng(2)
    usable = (rng.normal(size=(200, 5)) @ rng.normal(size=(5, 5))).tolist()
    usable += usable[:40] + [[-0.0, 0.0, 1.0, -1.0, 0.001]]
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0], [math.nan] * 5, [math.inf] + [0.0] * 4, [1.0, 2.0]]
    df = spark.createDataFrame([(i, v, "n") for i, v in enumerate(usable + odd)], "vec_id int, embedding array<double>, x string")
    got = {(r.vec_id, r.component): r for r in whitening.whiten(df.repartition(4), components=3).collect()}
    x = np.floor(np.array(usable) * 256).astype(np.int64)
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    spread, axes = np.linalg.eigh(np.cov(fitted.T.astype(float), bias=True))
    want = (x - sums / n) @ axes[:, ::-1] / np.sqrt(spread[::-1])
    signs = {k: np.sign(got[0, k].whitened * want[0, k - 1]) for k in (1, 2, 3)}
    assert got.keys() == {(i, k) for i in range(len(usable)) for k in (1, 2, 3)}
    for (i, k), row in got.items():
        assert (row.n, row.deviation) == (n, ((n * x[i] - sums) ** 2).sum())
        assert row.whitened == pytest.approx(signs[k] * want[i, k - 1], abs=1e-9)
        assert row.explained == pytest.approx(spread[-k] / spread.sum())
        assert row.identity_error < 1e-9


def test_whitening_of_few_or_no_vectors(spark):
    schema = "vec_id int, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([(1, None)], schema)).count() == 0
    same = whitening.whiten(spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 1.0])], schema)).collect()
    assert {(r.vec_id, r.component, r.n, r.deviation, r.whitened, r.explained) for r in same} == {
        (i, k, 1, 0, 0.0, 0.0) for i in (1, 2) for k in (1, 2)
    }


def test_fingerprints_of_blocks_add_up_to_those_of_texts():
    rng = np.random.default_rng(9)
    texts = [rng.integers(0, 256, n, np.uint8).tobytes() for n in (0, 1, 50, 0, 7, 8, 20, 3, 0)]
    offsets = np.cumsum([0, *map(len, texts)])
    want = []
    for text in texts:
        value = 0
        for base in exact_copies.BASES:
            value = value << 31 | sum((c + 1) * pow(base, i, exact_copies.PRIME) for i, c in enumerate(text)) % exact_copies.PRIME
        want.append(value)
    for block in (7, 64, 1 << 10):
        found = exact_copies.Fingerprints(block=block).of(np.frombuffer(b"".join(texts), np.uint8), offsets)
        assert found.tolist() == want


@pytest.mark.parametrize("bases", [exact_copies.BASES, (1,)])
def test_exact_copies_equal_comparing_texts(documents, texts, no_documents, spark, bases):
    # With the base 1 all texts of the same bytes in another order share a fingerprint.
    more = ["abc", "ABC", "acb", "cab", "É", "é", "x" * 200_000, "x" * 199_999 + "y", "X" * 200_000, "y" + "x" * 199_999]
    rows = list(enumerate(texts + more))
    groups = defaultdict(list)
    for i, text in rows:
        groups[lower(text)].append(i)
    df = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    want = sorted(
        (i, max(same), len(same), i == max(same), hashlib.sha256(text.encode()).hexdigest()) for text, same in groups.items() for i in same
    )
    assert sorted(tuple(r) for r in exact_copies.exact_copies(df, bases=bases).collect()) == want
    assert exact_copies.exact_copies(no_documents, bases=bases).count() == 0


def test_one_row_of_a_group_stays_though_ids_repeat_or_are_missing(spark):
    rows = [(None, "a"), (None, "A"), (3, "b"), (3, "b"), (None, "b"), (None, None)]
    got = exact_copies.exact_copies(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert Counter((r.keep_id, r.group_size) for r in got if r.kept) == {(None, 2): 1, (3, 3): 1, (None, 1): 1}
