"""Groups of similar shingle sets against brute force."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.llm.similar_sets import Bands, pairs_across, similar_documents, sketch_sets


def shingles(text, width=3):
    words = "".join(c.lower() if c < "\x80" else c for c in text or "").encode().split()
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def by_brute_force(texts, percent):
    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    for a, b in combinations(sorted(texts), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            old, new = sorted((group[a], group[b]), reverse=True)
            group = {i: new if g == old else g for i, g in group.items()}
    return {(i, len(sets[i]), group[i]) for i in texts}


@pytest.mark.parametrize("percent", [90, 80])
def test_groups_match_brute_force(spark, percent):
    draw = random.Random(percent)
    words = [f"w{i}" for i in range(3000)]
    texts = {}
    for length in (2, 8, 11, 12, 13, 30, 31, 60, 200, 700):  # made-up near copies of all sizes
        for _ in range(4):
            origin = draw.choices(words, k=length)
            for _ in range(8):
                copy = list(origin)
                for _ in range(draw.randrange(0, 2 + length // 40)):
                    at = draw.randrange(len(copy))
                    copy[at:at + draw.randrange(2)] = draw.choices(words, k=draw.randrange(2))
                texts[len(texts)] = draw.choice([" ", "\n"]).join(copy)
                if draw.random() < 0.3:  # chains
                    origin = copy or origin
    docs = spark.createDataFrame(list(texts.items()), "doc_id int, text string")
    got = similar_documents(docs, percent=percent).collect()
    want = by_brute_force(texts, percent)
    assert {tuple(r) for r in got} == want and len(got) == len(texts)
    assert len({g for *_, g in want}) < len(texts) - 60


def test_a_large_crowd_without_links_stays_apart(spark):
    """Texts that share a long passage, but not enough of it."""
    passage = " ".join(f"p{i}" for i in range(120))
    texts = {i: passage + " " + " ".join(f"own{i}x{k}" for k in range(40)) for i in range(300)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id int, text string")
    assert {tuple(r) for r in similar_documents(docs).collect()} == {(i, 158, i) for i in texts}


def test_long_texts_that_only_resemble_each_other_make_no_pairs(spark):
    """Four fifths of each made-up text are common to all, which is not enough."""
    passage = " ".join(f"p{i}" for i in range(1600))
    texts = [(i, f"{passage} {' '.join(f'own{i}x{k}' for k in range(200))}".encode()) for i in range(20)]
    sets = sketch_sets(spark.createDataFrame(texts, "doc_id long, text binary"), 3, 90).cache()
    crowd = sets.select(F.lit(1).alias("key"), F.struct("node", "size", "low", "high").alias("x"),
                        F.inline("sketches")).select("key", "band", "x")
    crowd = crowd.where(crowd.band == crowd.agg(F.min("band")).first()[0])
    no_roots = spark.createDataFrame([], "node long, root long")
    assert crowd.count() == 20 and pairs_across(crowd, no_roots, sets, 90).count() == 0


def test_similar_sizes_share_a_band_with_enough_words():
    for percent in (70, 90, 95):
        bands = Bands(percent)
        for small in range(1, 400):
            for large in range(small, small * 100 // percent + 1):
                most = (small + large) * (100 - percent) // (100 + percent)
                assert any(words > most for _, words in set(bands.of(small)) & set(bands.of(large)))


def test_sketches_tell_how_far_sets_are_apart():
    draw, bands = np.random.default_rng(1), Bands(90)
    for size in (10, 19, 50, 333, 2000):
        one = np.unique(draw.integers(0, 1 << 63, size).astype(np.uint64))
        two = np.unique(np.r_[one[2 * size // 38:], draw.integers(0, 1 << 63, size // 40).astype(np.uint64)])
        others = dict(bands.sketches(two))
        both = [(words, others[band]) for band, words in bands.sketches(one) if band in others]
        assert both
        for words, more in both:
            assert (words == more).any()
            assert np.bitwise_count(words ^ more).sum() <= np.setxor1d(one, two).size


def test_odd_rows(odd_docs, no_docs):
    got = sorted(similar_documents(odd_docs).collect(), key=str)
    assert len(got) == odd_docs.count() and similar_documents(no_docs).count() == 0
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in got}
    assert found[1] == found[2] == (4, 1)
    assert [found[i] for i in (3, 4, 5)] == [(0, 3), (0, 4), (0, 5)]
    assert found[6] == (977, 6) and found[7] == (1, 7) and found[8] == (1, 8)
    assert found[None] == (1, None)
