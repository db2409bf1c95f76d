"""Source targets and shares, and shards of equal bytes."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tests.llm.conftest import prose
from wordtide.llm import fair_mix, histogram_shards


def naive_targets(sizes: dict, weights, budget, passes) -> dict:
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {n: weights[i % len(weights)] for i, n in enumerate(names)}
    left, open_, target = budget * sum(sizes.values()), set(names), {}
    while open_:
        total = sum(weight[n] for n in open_)
        full = {n for n in open_ if left * weight[n] / total > passes * sizes[n]}
        if not full:
            return target | {n: left * weight[n] / total for n in open_}
        target |= {n: passes * sizes[n] for n in full}
        left -= sum(passes * sizes[n] for n in full)
        open_ -= full
    return target


def test_targets_stop_at_the_limit_and_share_the_rest(spark):
    for sizes in ({"a": 100, "b": 900, "c": 50, None: 10}, {"a": 10, "b": 10}, {"x": 0, "y": 7}, {"é": 5, "z": 500, "aa": 70, "b": 70, "c": 1}):
        df = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        got = {r.source: r.target for r in fair_mix.source_targets(df).collect()}
        want = naive_targets(sizes, fair_mix.WEIGHTS, 1.5, 2)
        assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-6 for k in want)


def test_sources_come_near_their_targets_in_every_stretch(corpus, odd_rows):
    rows = [(i, prose(5 + i % 40, i), "big" if i % 3 else f"s{i % 5}") for i in range(1000, 2500)]
    docs = corpus(rows + odd_rows)
    served = fair_mix.serve(docs, fair_mix.word_count()).checkpoint()
    assert served.select("ticket").distinct().count() == len(rows) + len(odd_rows)
    taken, target, largest, times = Counter(), {}, defaultdict(int), Counter()
    for r in served.collect():
        target[r.row.source], largest[r.row.source] = r.target, max(largest[r.row.source], r.size)
    order = sorted(fair_mix.in_order(served).collect(), key=lambda r: (r.start, r.finish))
    end, last = 0, 0
    for r in order:
        assert r.start == end and r.finish >= last
        end, last = end + r.size, r.finish
        taken[r.row.source] += r.size
        times[tuple(r.ticket)] += 1
    assert max(times.values()) <= 2
    # The mix ends at its budget, half a document more or less, and every source near its own share of it.
    budget = 1.5 * sum(r.size for r in served.dropDuplicates(["ticket"]).collect())
    assert abs(end - budget) <= max(largest.values())
    assert all(abs(taken[s] - target[s]) <= largest[s] / 2 + max(largest.values()) / budget * target[s] + 1 for s in target)
    mixed = fair_mix.mix(docs.where("source in ('big', 's0', 's3')"), fair_mix.word_count())
    assert mixed.columns == docs.columns
    words = [(r.source, len(r.text.split())) for r in mixed.collect()]
    total = sum(n for s, n in words if s == "big")
    half = sum(n for s, n in words[: len(words) // 2] if s == "big")
    assert abs(half / total - 0.5) < 0.05
    assert fair_mix.mix(corpus([]), fair_mix.word_count()).count() == 0


def test_shards_hold_equal_bytes_whatever_is_common(corpus, odd_rows):
    rows = [(i, "the same text again" if i % 3 == 0 else prose(10, i), "a") for i in range(3000)]
    docs = corpus(rows)
    found = histogram_shards.shard_text(docs, 8)
    assert found.columns == ["doc_id", "text", "lang", "source", "row", "spans", "shard", "slot"]
    shards = defaultdict(list)
    for r in found.select("shard", "slot", F.octet_length("text").alias("n")).collect():
        shards[r.shard].append(r)
    sizes = [sum(r.n + 1 for r in s) for s in shards.values()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) < 0.01 * sum(sizes) / 8 + 100
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards.values())
    few = histogram_shards.shard_text(corpus(odd_rows), 3).collect()
    assert sorted(str(r.doc_id) for r in few) == sorted(str(i) for i, _, _ in odd_rows)
    assert histogram_shards.shard_text(corpus([]), 3).count() == 0
