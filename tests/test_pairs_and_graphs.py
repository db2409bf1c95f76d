"""Co-occurrence, near-duplicates, hashtag components and offset scans against brute force."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import regex

from wordtide.operators.graph import hashtag_components
from wordtide.operators.similarity import candidate_sets, cooccurring_pairs, keyed_word_sets, similar_posts
from wordtide.operators.topic_health import late_records, offset_gaps

WORD = regex.compile(r"\w+")
VOCAB = ["de", "que", "Bom", "bom", "dia", "brasil", "Brasil", "jogo", "gol", "time", "festa", "água", "São", "são"]


def random_posts(seed: int, n: int, giant: int = 0):
    rnd = random.Random(seed)
    posts = []
    for i in range(n):
        k = rnd.randint(0, 12)
        posts.append((f"p{i:03d}", " ".join(rnd.choice(VOCAB) for _ in range(k))))
    if giant:
        posts.append(("giant", " ".join(f"w{j}" for j in range(giant)) + " " + " ".join(VOCAB)))
    # Near copies: the same words with one changed, and an exact copy under a new id.
    posts.append(("copy-a", "bom dia brasil jogo gol festa"))
    posts.append(("copy-b", "bom dia brasil jogo gol time"))
    posts.append(("copy-c", "Bom DIA brasil jogo gol festa"))
    return posts


def test_cooccurrence_matches_all_pairs_count(spark):
    posts = random_posts(1, 300, giant=40)
    df = spark.createDataFrame(posts, "id string, text string")
    got = {(r["word_a"], r["word_b"]): r["posts"] for r in cooccurring_pairs(df, min_posts=5, chunk=4).collect()}
    counts = {}
    for _, text in posts:
        for a, b in itertools.combinations(sorted(set(WORD.findall(text))), 2):
            counts[(a, b)] = counts.get((a, b), 0) + 1
    assert got == {p: c for p, c in counts.items() if c >= 5}


def test_near_duplicates_match_all_pairs_jaccard(spark):
    posts = random_posts(2, 250)
    df = spark.createDataFrame(posts, "id string, text string")
    got = {(r["id_a"], r["id_b"]): round(r["jaccard"], 9) for r in similar_posts(df, 0.8).collect()}
    sets = {i: {w.lower() for w in WORD.findall(t)} for i, t in posts}
    sets = {i: s for i, s in sets.items() if len(s) >= 5}
    want = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.8:
            want[(a, b)] = round(j, 9)
    assert got == want
    assert ("copy-a", "copy-c") in got


def test_hashtag_components_match_union_find(spark):
    rnd = random.Random(3)
    tags = [f"#t{i}" for i in range(40)]
    posts = [(f"p{i}", " ".join(rnd.sample(tags, rnd.randint(0, 3))) + " #Solo" * (i == 0)) for i in range(60)]
    posts.append(("chain", "#A1 #a2"))
    posts.append(("chain2", "#A2 #a3 x#t5"))
    df = spark.createDataFrame(posts, "id string, text string")
    got = {r["hashtag"]: (r["component"], r["size"]) for r in hashtag_components(df).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for _, text in posts:
        names = sorted({m.lower() for m in regex.findall(r"(?<!\w)#(\w+)", text)})
        for n in names:
            find(n)
        for a, b in zip(names, names[1:]):
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    want = {n: (min(g), len(g)) for g in groups.values() for n in g}
    assert got == want
    assert got["a3"] == ("a1", 3)


def test_offset_gaps_and_late_records_across_blocks(spark):
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    offsets = [0, 1, 2, 5, 6, 13, 14, 15, 30]
    times = {0: 0, 1: 10, 2: 5000, 5: 100, 6: 20, 13: 9000, 14: 9001, 15: 1000, 30: 9100}
    rows = [("w", 0, o, t0 + dt.timedelta(seconds=times[o])) for o in offsets]
    rows += [("w", 0, 5, t0 + dt.timedelta(seconds=100)), ("w", 1, 7, t0), ("w", 1, 9, t0)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp")
    gaps = sorted((r["partition"], r["gap_start"], r["gap_end"], r["size"]) for r in offset_gaps(df, block=4).collect())
    assert gaps == [(0, 3, 4, 2), (0, 7, 12, 6), (0, 16, 29, 14), (1, 8, 8, 1)]
    late = sorted((r["offset"], round(r["lag_seconds"], 3)) for r in late_records(df, 1000.0, block=4).collect())
    assert late == [(5, 4900.0), (6, 4980.0), (15, 8001.0)]


def test_few_pairs_are_compared_beside_the_similar_ones(spark):
    # Every post has the same rare word and some common ones, but hardly any two are similar.
    rnd = random.Random(5)
    posts = [(f"p{i}", " ".join(["rara", *rnd.sample([f"w{j}" for j in range(60)], 9)])) for i in range(1500)]
    sets = keyed_word_sets(spark.createDataFrame(posts, "id string, text string"), 5)
    compared = {(bytes(r.ka), bytes(r.kb)) for r in candidate_sets(sets, 0.8, 5).collect()}
    held = {bytes(r.key): set(r.ws) for r in sets.collect()}
    similar = {(a, b) for a, b in itertools.combinations(sorted(held), 2) if len(held[a] & held[b]) >= 0.8 * len(held[a] | held[b])}
    assert similar <= compared
    assert len(compared) < 1500 * 20


def test_similar_posts_of_any_length_are_found(spark):
    rnd = random.Random(6)
    posts = []
    for n, size in enumerate([5, 6, 9, 20, 39, 41, 49, 51, 120, 399, 410, 495, 700]):
        words = [f"w{j}" for j in rnd.sample(range(900), size)]
        for changed in range(0, size // 4 + 1, max(1, size // 20)):
            posts.append((f"{n}-more-{changed}", " ".join(words + [f"x{j}" for j in range(changed)])))
            posts.append((f"{n}-less-{changed}", " ".join(words[changed:])))
    for threshold in (0.8, 0.5):
        found = {(r.id_a, r.id_b) for r in similar_posts(spark.createDataFrame(posts, "id string, text string"), threshold).collect()}
        sets = {i: set(t.split()) for i, t in posts if len(t.split()) >= 5}
        assert found == {(a, b) for a, b in itertools.combinations(sorted(sets), 2)
                         if len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= threshold}


def test_cooccurrence_counts_every_post_once_even_if_ids_repeat(spark):
    df = spark.createDataFrame([("same", "bom dia"), ("same", "dia bom bom"), ("other", "bom")], "id string, text string")
    assert [tuple(r) for r in cooccurring_pairs(df, min_posts=2).collect()] == [("bom", "dia", 2)]
