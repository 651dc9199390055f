"""SimHash groups and benchmark passages against brute force."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from millrace.llm.components import connected_components
from millrace.llm.decontaminate import PassageIndex, find_passages, normalise
from millrace.llm.simhash import fingerprint, index_positions, link_fingerprints, near_duplicates


def test_every_four_positions_contain_an_indexed_triple():
    triples = index_positions()
    assert len(triples) == 20
    assert all(any(set(t) <= set(four) for t in triples) for four in combinations(range(8), 4))


def slow_fingerprint(text):
    words = "".join(c.lower() if c < "\x80" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_follow_their_definition():
    for text in (None, "", " \n", "One", "a b c", "a b c d e a b c d e", "Ünï\x0bcödé ß\xa0x y z w v"):
        assert fingerprint(text and text.encode()) % (1 << 64) == slow_fingerprint(text)


def groups_by_brute_force(items, distance):
    group = {i: i for i in items}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i
    for a, b in combinations(items, 2):
        if (items[a] ^ items[b]).bit_count() <= distance:
            low, high = sorted((top(a), top(b)))
            group[high] = low
    return {i: top(i) for i in items}


def test_links_connect_all_that_is_within_reach(spark):
    draw = random.Random(7)
    prints = {}
    for centre in range(60):  # chains and dense balls of fingerprints
        at = draw.getrandbits(64)
        for _ in range(draw.choice([1, 2, 5, 40])):
            prints[len(prints)] = at
            step = at if draw.random() < 0.5 else prints[len(prints) - 1]
            for bit in draw.sample(range(64), draw.randrange(0, 6)):
                step ^= 1 << bit
            at = step
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    table = spark.createDataFrame([(signed(v),) for v in set(prints.values())], "fp long")
    roots = {r.node: r.root for r in connected_components(link_fingerprints(table)).collect()}
    want = groups_by_brute_force(prints, 4)
    found = {i: roots.get(signed(v), signed(v)) for i, v in prints.items()}
    assert len(set(want.values())) == len(set(found.values())) == len(
        {(want[i], found[i]) for i in prints})


def test_long_chains_are_one_component(spark):
    links = spark.range(500).selectExpr("id as a", "id + 1 as b")
    got = connected_components(links)
    assert got.count() == 501 and got.select("root").distinct().count() == 1


def test_groups_of_odd_rows(odd_docs, no_docs):
    got = {r.doc_id: r for r in near_duplicates(odd_docs).collect()}
    assert near_duplicates(odd_docs).count() == odd_docs.count()
    assert got[1].component_id == got[2].component_id == 1
    assert {got[i].fingerprint for i in (3, 4, 5)} == {"0" * 16}
    assert {got[i].component_id for i in (3, 4, 5)} == {3}
    assert got[None].component_id is None
    assert near_duplicates(no_docs).count() == 0


def edits_of(passage, text):
    """Fewest edits between the passage and any part of the text."""
    row = np.zeros(len(text) + 1, dtype=int)
    for i, c in enumerate(passage, 1):
        new = [i]
        for j, d in enumerate(text, 1):
            new.append(min(row[j - 1] + (c != d), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_passages_match_brute_force():
    draw = random.Random(11)
    text = lambda n: "".join(draw.choices("abcdef ", k=n)).strip()
    passages = [(i, normalise(text(draw.randrange(12, 160)))) for i in range(25)]
    texts = []
    for _ in range(120):
        body = list(passages[draw.randrange(25)][1])
        for _ in range(draw.randrange(0, 10)):
            at = draw.randrange(len(body))
            body[at:at + draw.randrange(2)] = draw.choice(["", "x", "y"])
        texts.append(normalise(text(60) + " " + "".join(body) + " " + text(40)))
    index = PassageIndex.build(passages, q=6, edit_share=0.1)
    found = {(t, index.ids[p]): e for t, p, _, _, e in index.find(texts)}
    place = {i: k for k, i in enumerate(index.ids)}
    for t, body in enumerate(texts):
        for i, passage in passages:
            best = edits_of(passage, body)
            if best <= index.budget[place[i]]:
                assert found.pop((t, i)) == best
    assert not found


def test_passages_in_odd_rows(spark, odd_docs, no_docs):
    items = spark.createDataFrame(
        [(1, "ONE  two three\nfour five"), (2, None), (3, ""), (4, "x"),
         (5, " ".join(f"word{i % 977}" for i in range(149_900, 150_000)))], "item_id int, text string")
    got = sorted((r.doc_id, r.item_id, r.passage[:7]) for r in find_passages(odd_docs, items).collect()
                 if r.doc_id != 6)
    assert got == [(1, 1, "one two"), (2, 1, "one two"), (2, 1, "one two"), (8, 4, "x")]
    repeats = [r for r in find_passages(odd_docs, items).collect() if r.doc_id == 6]
    assert len(repeats) == 154 and {r.edits for r in repeats} == {0}
    assert len({r.start for r in repeats}) == 154
    assert find_passages(no_docs, items).count() == 0
    assert find_passages(odd_docs, items.limit(0)).count() == 0


def test_short_passages_match_as_whole_words(spark):
    docs = spark.createDataFrame([(1, "Is it  BLUE whale?"), (2, "blue whales"), (3, None),
                                  (4, "blue whale " + "x" * 30)], "doc_id int, text string")
    items = spark.createDataFrame([(1, "Blue\nwhale"), (2, "blue whale"), (3, "x" * 30), (4, " "), (5, None)],
                                  "item_id int, text string")
    for size in (8_000_000, 10):  # one block, and several
        got = find_passages(docs, items, block_chars=size).collect()
        assert sorted((r.doc_id, r.item_id, r.start, r.passage) for r in got) == [
            (1, 1, 6, "blue whale"), (1, 2, 6, "blue whale"), (4, 1, 0, "blue whale"),
            (4, 2, 0, "blue whale"), (4, 3, 11, "x" * 30)]


def test_distance_over_the_index_is_refused(spark):
    with pytest.raises(ValueError):
        link_fingerprints(spark.createDataFrame([(1,)], "fp long"), distance=5)
