"""Sketch bounds, incremental tables and the language model."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

from pyspark.sql import functions as F

from tests.conftest import data_root
from wordtide.operators import language, sketches, upserts
from wordtide.sources.versioned import VersionedTable


def skewed_words(spark, n=20000, seed=5):
    rnd = random.Random(seed)
    vocab = [f"w{i}" for i in range(3000)]
    rows = [("de",) if rnd.random() < 0.3 else (rnd.choice(vocab[: rnd.choice([30, 3000])]),) for _ in range(n)]
    rows += [(None,)] * 10
    return spark.createDataFrame(rows, "word string").repartition(7)


def test_heavy_hitters_are_exact_within_bounds(spark):
    df = skewed_words(spark)
    phi, eps = 0.01, 0.001
    exact = {r["word"]: r["n"] for r in df.where(F.col("word").isNotNull()).groupBy("word").count()
             .withColumnRenamed("count", "n").collect()}
    total = sum(exact.values())
    got = {r["word"]: r["n"] for r in sketches.heavy_hitters(df, "word", phi, eps).collect()}
    assert {w for w, c in exact.items() if c >= phi * total} <= set(got)
    assert all(exact[w] >= (phi - eps) * total and abs(n - exact[w]) <= eps * total for w, n in got.items())


def test_distinct_estimate_within_five_percent(spark):
    df = skewed_words(spark)
    exact = df.where(F.col("word").isNotNull()).select("word").distinct().count()
    est = sketches.approx_distinct(df.union(df), "word").first()["n"]
    assert abs(est - exact) <= 0.05 * exact
    empty = spark.createDataFrame([], "word string")
    assert sketches.approx_distinct(empty, "word").first()["n"] == 0


def test_quantiles_within_rank_error(spark):
    values = [random.Random(7).randint(0, 500) for _ in range(5000)]
    df = spark.createDataFrame([(v,) for v in values], "words bigint")
    xs = sorted(values)
    for row in sketches.approx_quantiles(df, "words").collect():
        positions = [i + 1 for i, x in enumerate(xs) if x == row["words"]]
        target = row["q"] * len(xs)
        assert any(abs(p - target) <= 0.01 * len(xs) for p in positions)


def _word_rows(spark):
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [("a", t), ("b", t), ("a", t + dt.timedelta(days=1)), ("c", t + dt.timedelta(days=1, hours=23)),
            (None, t), ("a", t + dt.timedelta(days=3))]
    return spark.createDataFrame(rows, "word string, timestamp timestamp")


def test_word_count_table_merges_each_day_once(spark):
    rows = _word_rows(spark)
    table = VersionedTable(spark, os.path.join(tempfile.mkdtemp(), "counts"))
    days = [dt.date(2024, 1, 4), dt.date(2024, 1, 1), dt.date(2024, 1, 2)]
    for day in days:
        assert upserts.merge_word_day(table, rows, day)
    assert not upserts.merge_word_day(table, rows, dt.date(2024, 1, 1))
    got = {r["word"]: (r["n"], r["last_day"]) for r in upserts.word_count_table(table).collect()}
    assert got == {"a": (3, dt.date(2024, 1, 4)), "b": (1, dt.date(2024, 1, 1)), "c": (1, dt.date(2024, 1, 2))}
    reopened = VersionedTable(spark, table.root)
    assert reopened.version() == 3 and not upserts.merge_word_day(reopened, rows, dt.date(2024, 1, 2))


def test_word_count_table_compacts_without_changing_counts(spark):
    rows = _word_rows(spark)
    table = VersionedTable(spark, os.path.join(tempfile.mkdtemp(), "counts"))
    for day in [dt.date(2024, 1, d) for d in range(1, 6)]:
        upserts.merge_word_day(table, rows, day, compact_every=2)
    assert "compact" in table.notes()
    got = {r["word"]: (r["n"], r["last_day"]) for r in upserts.word_count_table(table).collect()}
    assert got == {"a": (3, dt.date(2024, 1, 4)), "b": (1, dt.date(2024, 1, 1)), "c": (1, dt.date(2024, 1, 2))}
    assert not upserts.merge_word_day(table, rows, dt.date(2024, 1, 3), compact_every=2)


def _records(spark):
    t = dt.datetime(2024, 1, 5, tzinfo=dt.timezone.utc)
    # Archive records made up for the test: a re-archived post, a landed copy and a broken value.
    raw = [
        (0, 0, '{"data":{"id":"1","text":"um","lang":"pt","created_at":"2024-01-05T00:00:00Z"}}', 0),
        (0, 1, '{"data":{"id":"2","text":"dois"}}', 1),
        (0, 1, '{"data":{"id":"2","text":"dois"}}', 1),
        (1, 0, '{"data":{"id":"1","text":"um de novo","lang":"en"}}', 3),
        (1, 1, '{"data":{"id":"3"', 4),
    ]
    rows = [(None, v.encode(), "tweets", p, o, t + dt.timedelta(hours=h), 0) for p, o, v, h in raw]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, "
                                       "timestamp timestamp, timestampType int")


def test_archive_table_is_the_same_for_any_split_and_repeat(spark):
    recs = _records(spark)
    whole = VersionedTable(spark, os.path.join(tempfile.mkdtemp(), "a"))
    upserts.merge_archive_records(whole, recs)
    pieces = VersionedTable(spark, os.path.join(tempfile.mkdtemp(), "b"))
    upserts.merge_archive_records(pieces, recs.where(F.col("partition") == 1))
    upserts.merge_archive_records(pieces, recs.where(F.col("partition") == 0))
    assert not upserts.merge_archive_records(pieces, recs)

    def rows(t):
        return sorted(tuple(r) for r in upserts.archived_post_table(t).collect())

    assert rows(whole) == rows(pieces)
    got = {r["post_id"]: r for r in upserts.archived_post_table(whole).collect()}
    assert set(got) == {"1", "2"}
    assert (got["1"]["text"], got["1"]["lang"], got["1"]["copies"]) == ("um", "pt", 2)
    assert got["1"]["created_at"] == dt.datetime(2024, 1, 5, 0, 0)
    assert got["2"]["copies"] == 1


# Short sentences made up for the test, one word list per language.
LANGUAGE_WORDS = {
    "pt": "o a de que não uma para com os se na por mais as dos como mas foi ao ele das tem à seu sua ou ser quando muito nos já está também só pelo pela até isso".split(),
    "en": "the of and to in is you that it he was for on are as with his they at be this have from or one had by word but not what all were we when your can said there use an each which she do how".split(),
    "es": "el la de que y en un ser se no haber por con su para como estar tener le lo todo pero más hacer o poder decir este ir otro ese si me ya ver porque dar cuando muy sin vez mucho saber".split(),
}


def test_language_model_held_out_accuracy(spark):
    rnd = random.Random(11)
    rows = [(f"{lang}{i}", lang, " ".join(rnd.choice(ws) for _ in range(rnd.randint(4, 12))))
            for lang, ws in LANGUAGE_WORDS.items() for i in range(300)]
    rows += [(f"u{i}", "und", f"#tag{i} @someone https://example.org/o {'!' * i}") for i in range(60)]
    posts = spark.createDataFrame(rows, "id string, lang string, text string")
    fold = F.pmod(F.xxhash64("id"), F.lit(5))
    model = language.fit_language_model(posts.where(fold != 0))
    held = language.training_posts(posts.where(fold == 0))
    pred = language.predict_language(model, held).join(
        held.select(F.col("id").alias("post_id"), F.col("lang").alias("truth")), "post_id")
    acc = pred.agg(F.avg((F.col("lang") == F.col("truth")).cast("double"))).first()[0]
    assert acc > 0.9
    assert {r["lang"] for r in pred.where("truth = 'und'").collect()} == {"und"}


def test_language_model_labels_archived_and_later_posts(spark, sf001):
    from wordtide.plans.merges import post_language_model

    out = post_language_model(spark, sf001).cache()
    assert out.columns == ["source", "post_id", "lang", "probability"]
    reported = spark.read.parquet(f"{sf001}/lang_posts.parquet").where("lang is not null and created_at >= '2024-01-25'")
    held = out.where("source = 'held_out'").join(reported.select(F.col("id").alias("post_id"), F.col("lang").alias("truth")), "post_id")
    assert held.agg(F.avg((F.col("lang") == F.col("truth")).cast("double"))).first()[0] >= 0.9
    assert out.where("source = 'archive'").count() > 0
    assert out.where("probability <= 0 or probability > 1").count() == 0
