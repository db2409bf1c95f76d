"""Rule changes, misspelled hashtags, and topics kept beyond their retention."""

from __future__ import annotations

import datetime as dt
import re
import unicodedata

from wordtide.operators import rule_reviews
from wordtide.operators.post_stats import word_counts_by_tag
from wordtide.sources.topics import RECORD_SCHEMA, FileTransport, encode_records
from wordtide.sources.versioned import VersionedTable
from wordtide.streaming import retention
from wordtide.streaming.sinks import await_queries, latest_snapshot, read_batches

BOUNDED = {"availableNow": True}
# Posts made up for the test.
POSTS = ["Oi #Brasil", "#brazil e #Brasil", "#Brazil só", "#Eleicoes2022 já", "#ELEIÇÕES2022", "#Eleiçoes202", "x#Brasi", "#Brasi #Brasi",
         "#Bra", "", None, "#rasil, #Brasill!", "#a", "#é", "#Brasil #Eleições2022"]
RULES = [("br", "#Brasil"), ("el", "#Eleições2022"), ("plain", "só"), ("one", "#e")]


def test_swapping_the_rule_sets_swaps_added_and_removed(spark):
    posts = spark.createDataFrame([(t,) for t in POSTS], "text string")
    now = spark.createDataFrame([("#Brasil",), ("#Brasil",), ("só",)], "value string")
    trial = spark.createDataFrame([("#brazil",), ("#Brasil",), ("#none",)], "value string")
    found = {r.value: tuple(r)[1:] for r in rule_reviews.rule_changes(posts, now, trial).collect()}
    assert found == {"#Brasil": ("kept", 3, 0), "só": ("removed", 1, 0), "#brazil": ("added", 2, 0), "#none": ("added", 0, 0)}
    swapped = {r.value: tuple(r)[1:] for r in rule_reviews.rule_changes(posts, trial, now).collect()}
    other = {"kept": "kept", "added": "removed", "removed": "added"}
    assert swapped == {v: (other[c], n, s) for v, (c, n, s) in found.items()}
    only = {r.value: r.switched for r in rule_reviews.rule_changes(posts, now.where("value = 'só'"), trial.where("value = '#Brasil'")).collect()}
    assert only == {"só": 1, "#Brasil": 3}


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_misspelled_hashtags_equal_brute_force(spark):
    posts = spark.createDataFrame([(t,) for t in POSTS], "text string")
    rules = spark.createDataFrame(RULES, "tag string, value string")

    def bare(s: str) -> str:
        return "".join(c for c in unicodedata.normalize("NFD", s) if not unicodedata.combining(c))

    names = {t: v[1:].lower() for t, v in RULES if v.startswith("#")}
    for most in (0, 1, 2):
        expected = {}
        for text in filter(None, POSTS):
            missed = not any(re.search(rf"(?<!\w){v}(?!\w)", text, re.I) for _, v in RULES)
            for h in {h.lower() for h in re.findall(r"(?<!\w)#(\w+)", text)} - set(names.values()):
                for tag, name in names.items():
                    d = _edits(bare(h), bare(name))
                    if d <= most:
                        _, n, m = expected.get((tag, h), (d, 0, 0))
                        expected[tag, h] = (d, n + 1, m + missed)
        found = {(r.tag, r.hashtag): (r.distance, r.posts, r.missed) for r in rule_reviews.misspelled_hashtags(posts, rules, most).collect()}
        assert found == expected and found


def _records(spark, rows):
    at = dt.datetime(2024, 1, 1, 23, 59, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(None, w and w.encode(), "words", p, o, at + dt.timedelta(minutes=o), 0) for p, o, w in rows],
                                 "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int")


def test_copies_are_stored_once_however_late_they_come(spark, tmp_path):
    landing, folder = str(tmp_path / "landing"), str(tmp_path / "stored")
    # The last portion repeats the first record and brings an older one.
    for rows in ([(0, 1, "a"), (0, 2, None), (0, 2, None)], [(0, 3, "b"), (1, 1, "c")], [(0, 1, "a"), (0, 0, "z"), (1, 2, "d")]):
        _records(spark, rows).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(_records(spark, []).schema).parquet(landing)
        await_queries(spark, [retention.start_offload(stream, folder, str(tmp_path / "state"), "offload", BOUNDED)], None, bounded=True)
    days = {(str(r.day), r.partition): (r.records, r.first_offset, r.last_offset)
            for r in retention.offloaded_days(read_batches(spark, folder)).collect()}
    assert days == {("2024-01-01", 0): (1, 0, 0), ("2024-01-02", 0): (3, 1, 3), ("2024-01-02", 1): (2, 1, 2)}


def test_counting_goes_on_from_a_snapshot(spark, tmp_path):
    landing, sink = str(tmp_path / "landing"), FileTransport(str(tmp_path / "topics"))
    table = VersionedTable(spark, str(tmp_path / "counts"))
    snapshot = encode_records(spark.createDataFrame([("a", 5), ("gone", 2)], "word string, n bigint"), "n", "word")
    assert retention.restore_counts(table, snapshot) and not retention.restore_counts(table, snapshot)
    # Offsets up to 3 of partition 0 are in the snapshot; partition 1 is new.
    for rows in ([(0, 3, "a"), (0, 4, "a"), (0, 5, None)], [(1, 0, "new"), (1, 0, "new"), (0, 6, "a")], []):
        _records(spark, rows).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(RECORD_SCHEMA).parquet(landing)
        q = retention.start_counting_on(stream, {0: 3}, table, sink, str(tmp_path / "state"), trigger=BOUNDED)
        await_queries(spark, [q], None, bounded=True)
    counts = {r.word: (r.restored, r.added, r.n) for r in retention.restored_counts(table).collect()}
    assert counts == {"a": (5, 2, 7), "gone": (2, 0, 2), "new": (0, 2, 2)}
    published = latest_snapshot(spark, sink.location("counts-per-words"))
    assert {(bytes(r.key).decode(), int(bytes(r.value))) for r in published.collect()} == {("a", 7), ("gone", 2), ("new", 2)}


def test_words_per_tag_are_counted_over_all_posts_at_once(spark):
    # Nothing tells the posts apart, so words cannot be counted post by post first.
    tagged = spark.createDataFrame([("bom dia bom", ["br"]), ("bom", ["br", "el"]), ("dia", [])], "text string, tags array<string>")
    assert {(r.tag, r.word): r.n for r in word_counts_by_tag(tagged).collect()} == {("br", "bom"): 3, ("br", "dia"): 1, ("el", "bom"): 1}


def test_distinctive_words_need_no_post_ids(spark):
    # Both counts run over all posts at once, not post by post.
    posts = spark.createDataFrame([("gol " * 20,), ("bom dia " * 20,)], "text string")
    tagged = spark.createDataFrame([("gol " * 20, ["fut"])], "text string, tags array<string>")
    found = rule_reviews.distinctive_words(posts, tagged).collect()
    assert [(r.tag, r.word, r.inside, r.outside) for r in found] == [("fut", "gol", 20, 0)]
