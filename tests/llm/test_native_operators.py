"""URL rules and model, exact deduplication, mixing and sharding."""

import hashlib
import math
import random
import zlib
from collections import Counter, defaultdict

import pytest

from millrace.llm.exact_dedup import DigestIndex
from millrace.llm.mixing import fit_temperature, mix_sources
from millrace.llm.sharding import interleave_into_shards
from millrace.llm.url_filter import Rule, UrlModel, host_of, judge_urls, path_of
from millrace.session import scratch_path

RULES = [Rule("allow", "org/"), Rule("block", "good.org/ads/"), Rule("block", "com/")]


def test_longest_fitting_rule_decides(spark):
    cases = {"http://A.Good.org/ads/1?x#y": ("a.good.org", "/ads/1", "good.org/ads/", "block"),
             "https://good.org/Ads/1": ("good.org", "/Ads/1", "org/", "allow"),
             "x://notgood.com/": ("notgood.com", "/", "com/", "block"),
             "http://good.org?q=/": ("good.org", "", None, None),
             "http://org/a": ("org", "/a", "org/", "allow"),
             "http://a.b://c/d": ("a.b:", "//c/d", None, None),
             "no scheme.org/": ("", "", None, None), None: ("", "", None, None)}
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(cases)], "page_id int, url string")
    got = {r.page_id: r for r in judge_urls(pages, RULES).collect()}
    for i, (host, path, rule, verdict) in enumerate(cases.values()):
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict == verdict if rule else got[i].verdict in ("allow", "block")
    assert judge_urls(pages.limit(0), RULES).count() == 0


def test_url_model_judges_unseen_urls(spark):
    draw = random.Random(3)  # made-up URLs of two kinds
    word = lambda: "".join(draw.choices("aeioulnrst", k=6))
    rows = []
    for i in range(1200):
        bad = i % 3 == 0
        url = (f"http://{word()}{draw.randrange(10**6)}.net/{word()}-{word()}?id={i}&ref=a&x=1"
               if bad else f"https://{word()}.net/{word()}/{word()}")
        rows.append((url, int(bad)))
    urls = spark.createDataFrame(rows, "url string, blocked int")
    urls = urls.withColumns({"host": host_of(urls.url), "path": path_of(urls.url)})
    learn, test = urls.randomSplit([0.7, 0.3], seed=5)
    scored = UrlModel.fit(learn).score(test).collect()
    assert sum((r.block_score >= 0.5) == bool(r.blocked) for r in scored) > 0.95 * len(scored)


@pytest.fixture()
def index(spark):
    path = scratch_path(spark, "index")
    return DigestIndex(spark, path.rpartition("/")[2].replace("-", "_"), path, buckets=4)


def test_exact_dedup_keeps_the_largest_id_once(spark, index, odd_docs):
    lower = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")
    docs = odd_docs.collect()
    groups = defaultdict(list)
    for d in docs:
        groups[lower(d.text)].append(d.doc_id)
    want = Counter()
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        for i in ids:
            want[i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()] += 1
    assert Counter(map(tuple, index.deduplicate(odd_docs).collect())) == want
    # The same batch again decides the same; new copies of known texts all go.
    assert Counter(map(tuple, index.deduplicate(odd_docs).collect())) == want
    later = spark.createDataFrame([(90, "X"), (91, "new")], "doc_id int, text string")
    got = {r.doc_id: (r.keep_id, r.kept) for r in index.deduplicate(later).collect()}
    assert got == {90: (8, False), 91: (91, True)}
    assert index.read().count() == len(groups) + 1


def test_exact_dedup_of_nothing(index, no_docs):
    assert index.deduplicate(no_docs).count() == 0


def test_temperature_meets_its_targets(spark):
    tokens = [1000, 300, 40, 7]
    sources = spark.createDataFrame([(t,) for t in tokens], "tokens long")
    plan = fit_temperature(sources, max_passes=5)
    uses = [t ** plan.exponent / plan.norm * plan.budget / t for t in tokens]
    assert min(uses) == pytest.approx(1) and max(uses) == pytest.approx(5, rel=1e-3)
    plan = fit_temperature(sources, min_entropy=0.8)
    shares = [t ** plan.exponent / plan.norm for t in tokens]
    assert sum(shares) == pytest.approx(1)
    assert -sum(s * math.log(s) for s in shares) == pytest.approx(0.8 * math.log(4), rel=1e-3)
    with pytest.raises(ValueError):
        fit_temperature(sources)


def test_mix_uses_every_document_and_fills_each_block_by_weight(spark):
    rows = [(i, "t" * 400, "big" if i % 10 else "small") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string")
    got = mix_sources(docs, max_passes=3, block_tokens=20_000, seed=1).collect()
    uses = Counter(r.doc_id for r in got)
    assert {uses[i] for i, _, s in rows if s == "big"} == {1}
    assert {uses[i] for i, _, s in rows if s == "small"} == {3}
    blocks = defaultdict(list)
    for r in got:
        blocks[r.block].append(r)
    weight = {r.source: r.weight for r in got}
    assert sum(weight.values()) == pytest.approx(1)
    for block in blocks.values():
        assert sorted(r.slot for r in block) == list(range(len(block)))
        share = sum(r.tokens for r in block if r.source == "small") / sum(r.tokens for r in block)
        assert share == pytest.approx(weight["small"], abs=0.02)


def test_mix_of_odd_rows(odd_docs, no_docs):
    got = mix_sources(odd_docs, max_passes=2)
    assert set(odd_docs.columns) <= set(got.columns) and len(set(got.columns)) == len(got.columns)
    once = Counter(r.doc_id for r in odd_docs.collect())
    uses = Counter(r.doc_id for r in got.collect())
    assert uses.keys() == once.keys() and all(uses[i] >= once[i] for i in once)
    assert mix_sources(no_docs, max_passes=2).count() == 0


def test_shards_match_the_mixture(spark):
    rows = [(i, f"text {i}", "abcd"[min(3, i % 7)]) for i in range(3001)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string")
    got = interleave_into_shards(docs, 7).collect()
    shards = defaultdict(list)
    for r in got:
        shards[r.shard].append(r)
        text = f"text {r.doc_id}".encode()
        assert (r.size, r.text_crc32) == (len(text) + 16, zlib.crc32(text))
    assert sorted(r.doc_id for r in got) == list(range(3001)) and len(shards) == 7
    assert {len(s) for s in shards.values()} <= {428, 429}
    whole = Counter(s for _, _, s in rows)
    for shard in shards.values():
        assert sorted(r.slot for r in shard) == list(range(len(shard)))
        for source, n in Counter(r.source for r in shard).items():
            assert abs(n - whole[source] / 7) <= 2


def test_sources_of_one_row_spread_over_all_shards(spark):
    docs = spark.range(4000).selectExpr(
        "id as doc_id", "'t' as text", "if(id % 2 = 0, 'big', string(id)) as source")
    small = interleave_into_shards(docs, 8).where("source <> 'big'").groupBy("shard").count().collect()
    assert len(small) == 8 and all(190 < r["count"] < 310 for r in small)


def test_repeats_spread_over_the_shards(spark):
    docs = spark.range(3000).selectExpr(
        "if(id < 2000, id, if(id < 2960, id div 2, -1)) as doc_id",
        "if(id < 2000, 'big', 'small') as source", "'text' as text")
    shards = defaultdict(list)
    for r in interleave_into_shards(docs, 8).where("source = 'small'").collect():
        shards[r.doc_id].append(r.shard)
    many = Counter(shards.pop(-1))
    assert len(many) == 8 and max(many.values()) <= 7
    assert sum(a == b for a, b in shards.values()) <= 0.02 * len(shards)


def test_shards_of_odd_rows(odd_docs, no_docs):
    got = interleave_into_shards(odd_docs, 4)
    assert len(set(got.columns)) == len(got.columns)
    rows = got.collect()
    assert sorted(Counter(r.shard for r in rows).values()) == [2, 2, 3, 3]
    assert {r.size for r in rows if r.doc_id == 3} == {16}
    assert interleave_into_shards(no_docs, 4).count() == 0
