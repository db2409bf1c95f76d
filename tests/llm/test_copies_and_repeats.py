"""Exact copies, near-duplicates and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import duckdb
import pytest

from tests.conftest import data_root, rows_of_spark
from tests.llm.conftest import prose
from wordtide.llm import chosen_path, content_sort, repeats
from wordtide.llm.suffix_order import sort_strings


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_copies_agree_with_grouping(spark, scale):
    root = f"{data_root()}/{scale}"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{root}/documents.parquet'")
    want = Counter(con.sql(content_sort.DOCUMENT_COPIES_SQL).fetchall())
    assert Counter(map(tuple, content_sort.document_copies(spark, root).collect())) == want


def test_copies_across_range_borders_are_one_group(spark, corpus, odd_rows):
    rows = [(100 + i, "the same", "a") for i in range(500)] + odd_rows
    found = content_sort.exact_copies(corpus(rows)).collect()
    same = [r for r in found if r.group_size == 500]
    assert len(same) == 500 and {r.keep_id for r in same} == {100} and [r.doc_id for r in same if r.kept] == [100]
    assert {r.doc_id: r.keep_id for r in found}[1] == 1 and len(found) == len(rows)
    assert [(r.doc_id, r.keep_id) for r in found if r.doc_id is None] == [(None, 5)]
    assert content_sort.exact_copies(corpus([])).collect() == []


def naive_repeats(texts: list[bytes], length: int) -> list[bytes]:
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    kept = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept.append(bytes(b for b, g in zip(t, gone) if not g))
    return kept


@pytest.mark.parametrize("together", [repeats.MOST_TOGETHER, 2])
def test_repeated_passages_agree_with_brute_force(spark, corpus, odd_rows, together, monkeypatch):
    monkeypatch.setattr(repeats, "MOST_TOGETHER", together)
    draw, passages = random.Random(3), [prose(40, 50 + k) for k in range(4)]
    rows = [(i, f"{prose(draw.randint(0, 30), i)}é{draw.choice(passages)[draw.randint(0, 60):]}{prose(20, 900 + i)}", "a") for i in range(40)]
    rows += [(90, "ab" * 200, "a"), (91, passages[0] * 3, "a")] + odd_rows[:7] + odd_rows[9:]
    found = repeats.remove_repeats(corpus(rows), 64).collect()
    want = naive_repeats([(t or "").encode() for _, t, _ in rows], 64)
    assert Counter((r.doc_id, bytes(r.kept)) for r in found) == Counter((i, k) for (i, _, _), k in zip(rows, want))
    for r in found:
        assert sum(s.end - s.start for s in r.spans) + len(r.kept) == len((r.text or "").encode())


def test_a_digest_of_what_remains(spark):
    rows = repeats.unrepeated_documents(spark, f"{data_root()}/sf0.001").collect()
    docs = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{data_root()}/sf0.001/documents.parquet").collect()}
    want = dict(zip(docs, naive_repeats(list(docs.values()), 400)))
    assert {r.doc_id: r.kept_sha256 for r in rows} == {i: hashlib.sha256(k).hexdigest() for i, k in want.items()}


def test_strings_are_sorted(spark):
    draw = random.Random(4)
    strings = ["".join(draw.choice("ab") for _ in range(draw.randint(0, 60))).encode() for _ in range(500)]
    strings += [b"x" * 40 + s for s in strings] + [b"", b"", b"x" * 40]
    order = sort_strings(strings, list(range(len(strings))))
    assert sorted(order) == list(range(len(strings))) and [strings[i] for i in order] == sorted(strings)


def jaccard_classes(rows) -> set:
    def shingles(text):
        words = re.findall(r"\w+", (text or "").lower())
        n = min(5, len(words))
        return frozenset(tuple(words[i : i + n]) for i in range(len(words) - n + 1)) if words else frozenset()
    sets = [shingles(t) for _, t, _ in rows]
    parent = list(range(len(rows)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a in range(len(rows)):
        for b in range(a):
            x, y = sets[a], sets[b]
            if x == y or len(x & y) >= 0.8 * len(x | y):
                parent[root(a)] = root(b)
    classes = defaultdict(list)
    for i in range(len(rows)):
        classes[root(i)].append(str(rows[i][0]))
    return {tuple(sorted(c)) for c in classes.values()}


def test_near_duplicates_agree_with_brute_force(spark, corpus, odd_rows):
    draw, rows = random.Random(6), []
    for base in range(6):
        words = prose(150, base).split()
        for k in range(30 if base else 90):  # one group is too large to be compared at once
            changed = list(words)
            for _ in range(draw.randint(0, 4)):
                changed[draw.randrange(len(changed))] = f"new{draw.randrange(10**6)}"
            rows.append((1000 * (base + 1) + k, " ".join(changed), "a"))
    rows += [r for r in odd_rows if r[1] != "two words"]  # its identifier is another text's, too
    found = chosen_path.near_duplicates(corpus(rows)).collect()
    classes = defaultdict(list)
    for r in found:
        classes[r.class_id].append(str(r.doc_id))
    assert {tuple(sorted(c)) for c in classes.values()} == jaccard_classes(rows)
    kept = chosen_path.one_of_each(corpus(rows))
    assert kept.columns == corpus(rows).columns
    assert {r.doc_id for r in kept.collect()} == set(classes) and kept.count() == len(classes)
    assert chosen_path.near_duplicates(corpus([])).collect() == []


def test_near_copies_among_pages_of_one_template(spark, corpus):
    template, rows = prose(88, 1), []
    for k in range(750):
        # Pages are 0.78 alike, and each has one near copy.
        page = f"{template} {' '.join(f'own{k}x{i}' for i in range(8))} the end of it"
        rows += [(2 * k, page, "a"), (2 * k + 1, f"{page} again", "a")]
    found = chosen_path.near_duplicates(corpus(rows)).collect()
    assert {r.doc_id: (r.class_id, r.class_size) for r in found} == {i: (i - i % 2, 2) for i, _, _ in rows}


def test_runs_reach_the_recall_after_all_splits():
    together = chosen_path.SIMILARITY**chosen_path.DEPTH
    assert 1 - (1 - together) ** chosen_path.RUNS >= chosen_path.RECALL


def test_every_link_is_counted(spark, corpus):
    draw, rows = random.Random(7), []
    for base, copies in enumerate((3, 12, 40, 700)):
        words = prose(60, base).split()
        for k in range(copies):
            changed = list(words)
            for _ in range(draw.randint(0, 2)):
                changed[draw.randrange(len(changed))] = f"new{draw.randrange(10**6)}"
            rows.append((1000 * base + k, " ".join(changed), "a"))
    sets = {i: frozenset(zip(*[t.split()[k:] for k in range(5)])) for i, t, _ in rows}
    different = set(sets.values())
    want = {s: sum(s != x and len(s & x) >= 0.8 * len(s | x) for x in different) for s in different}
    found = chosen_path.near_duplicates(corpus(rows)).collect()
    assert {r.doc_id: r.links for r in found} == {i: want[s] for i, s in sets.items()}


def test_columns_are_kept_and_replaced(corpus):
    found = repeats.remove_repeats(corpus([(1, "a", None)]))
    assert found.columns == ["doc_id", "text", "lang", "source", "shard", "row", "spans", "kept"]
    assert rows_of_spark(found)[1] == [(1, "a", None, None, "own", 7, (), b"a")]


def test_marks_outside_ascii_do_not_count(corpus):
    text = prose(60, 77)
    words = text.split()
    same = [text, text.upper(), " “" + text + "” …", " —".join(words), text + "!"]
    near = " ".join([*words, "more"])
    japanese = "".join(chr(0x4E00 + i * 37 % 900) for i in range(80))
    rows = [(i, t) for i, t in enumerate([*same, near, text, japanese, "「" + japanese + "」と"])]
    found = {r.doc_id: r for r in chosen_path.near_duplicates(corpus([(*r, "a") for r in rows])).collect()}
    assert {found[i].class_id for i in range(7)} == {0} and {found[i].class_id for i in (7, 8)} == {7}
    # Five spellings of one text and a near copy; the exact repeat is no other text.
    assert [found[i].links for i in range(9)] == [5] * 7 + [1, 1]
