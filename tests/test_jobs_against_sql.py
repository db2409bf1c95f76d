"""Every job with DuckDB SQL returns exactly what the SQL returns, on clean and odd tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows
from wordtide.plans import archive, merges, producer, repairs, search, streams, word_topic

JOBS = {
    "word_counts": (word_topic.word_counts, word_topic.WORD_COUNTS_SQL),
    "total_words": (word_topic.total_words, word_topic.TOTAL_WORDS_SQL),
    "distinct_words": (word_topic.distinct_words, word_topic.DISTINCT_WORDS_SQL),
    "folded_word_counts": (word_topic.folded_word_counts, word_topic.FOLDED_WORD_COUNTS_SQL),
    "top_words": (word_topic.top_words, word_topic.TOP_WORDS_SQL),
    "top_words_per_day": (word_topic.top_words_per_day, word_topic.TOP_WORDS_PER_DAY_SQL),
    "new_words_per_day": (word_topic.new_words_per_day, word_topic.NEW_WORDS_PER_DAY_SQL),
    "word_counts_between": (word_topic.word_counts_between, word_topic.WORD_COUNTS_BETWEEN_SQL),
    "offset_gaps": (word_topic.offset_gaps, word_topic.OFFSET_GAPS_SQL),
    "encode_count_records": (word_topic.encode_count_records, word_topic.ENCODE_COUNT_RECORDS_SQL),
    "reconcile_archive_words": (word_topic.reconcile_archive_words, word_topic.RECONCILE_ARCHIVE_WORDS_SQL),
    "late_word_records": (word_topic.late_word_records, word_topic.LATE_WORD_RECORDS_SQL),
    "records_per_minute": (word_topic.records_per_minute, word_topic.RECORDS_PER_MINUTE_SQL),
    "word_first_seen": (word_topic.word_first_seen, word_topic.WORD_FIRST_SEEN_SQL),
    "dedup_word_records": (word_topic.dedup_word_records, word_topic.DEDUP_WORD_RECORDS_SQL),
    "replay_topics": (word_topic.replay_topics, word_topic.REPLAY_TOPICS_SQL),
    "monitor_word_records": (streams.monitor_word_records, word_topic.MONITOR_WORD_RECORDS_SQL),
    "dedup_word_records_stream": (streams.dedup_word_records_stream, word_topic.DEDUP_WORD_RECORDS_SQL),
    "tokenize_posts": (archive.tokenize_posts, archive.TOKENIZE_POSTS_SQL),
    "archive_word_counts": (archive.archive_word_counts, archive.ARCHIVE_WORD_COUNTS_SQL),
    "words_per_post": (archive.words_per_post, archive.WORDS_PER_POST_SQL),
    "hashtag_counts": (archive.hashtag_counts, archive.HASHTAG_COUNTS_SQL),
    "mention_counts": (archive.mention_counts, archive.MENTION_COUNTS_SQL),
    "url_host_counts": (archive.url_host_counts, archive.URL_HOST_COUNTS_SQL),
    "posts_per_tag": (archive.posts_per_tag, archive.POSTS_PER_TAG_SQL),
    "word_counts_by_tag": (archive.word_counts_by_tag, archive.WORD_COUNTS_BY_TAG_SQL),
    "rule_overlap": (archive.rule_overlap, archive.RULE_OVERLAP_SQL),
    "tf_idf_words": (archive.tf_idf_words, archive.TF_IDF_WORDS_SQL),
    "word_cooccurrence": (archive.word_cooccurrence, archive.WORD_COOCCURRENCE_SQL),
    "near_duplicate_posts": (archive.near_duplicate_posts, archive.NEAR_DUPLICATE_POSTS_SQL),
    "archive_lag_by_source": (archive.archive_lag_by_source, archive.ARCHIVE_LAG_BY_SOURCE_SQL),
    "hashtag_trends": (archive.hashtag_trends, archive.HASHTAG_TRENDS_SQL),
    "hashtag_components": (archive.hashtag_components, archive.HASHTAG_COMPONENTS_SQL),
    "copy_families": (archive.copy_families, archive.COPY_FAMILIES_SQL),
    "frequent_phrases": (archive.frequent_phrases, archive.FREQUENT_PHRASES_SQL),
    "recover_lost_posts": (repairs.recover_lost_posts, repairs.RECOVER_LOST_POSTS_SQL),
    "backfill_archive": (repairs.backfill_archive, repairs.BACKFILL_ARCHIVE_SQL),
    "rebuild_topics": (repairs.rebuild_topics, repairs.REBUILD_TOPICS_SQL),
    "suggest_rules": (search.suggest_rules, search.SUGGEST_RULES_SQL),
    "dry_run_rules": (search.dry_run_rules, search.DRY_RUN_RULES_SQL),
    "distinctive_words_by_tag": (archive.distinctive_words_by_tag, archive.DISTINCTIVE_WORDS_BY_TAG_SQL),
    "offload_topics": (streams.offload_topics, streams.OFFLOAD_TOPICS_SQL),
    "publish_feed_stream": (streams.publish_feed_stream, streams.PUBLISH_FEED_STREAM_SQL),
    "hashtag_trends_stream": (streams.hashtag_trends_stream, streams.HASHTAG_TRENDS_STREAM_SQL),
    "match_rules": (search.match_rules, search.MATCH_RULES_SQL),
    "search_recent": (search.search_recent, search.SEARCH_RECENT_SQL),
    "format_posts": (search.format_posts, search.FORMAT_POSTS_SQL),
    "lang_distribution": (search.lang_distribution, search.LANG_DISTRIBUTION_SQL),
    "post_length_by_lang": (search.post_length_by_lang, search.POST_LENGTH_BY_LANG_SQL),
    "retweet_share": (search.retweet_share, search.RETWEET_SHARE_SQL),
    "word_counts_by_lang": (search.word_counts_by_lang, search.WORD_COUNTS_BY_LANG_SQL),
    "posts_per_hour": (search.posts_per_hour, search.POSTS_PER_HOUR_SQL),
    "parse_feed": (search.parse_feed, search.PARSE_FEED_SQL),
    "quarantine_feed_lines": (search.quarantine_feed_lines, search.QUARANTINE_FEED_LINES_SQL),
    "take_first": (search.take_first, search.TAKE_FIRST_SQL),
    "feed_latency_by_day": (search.feed_latency_by_day, search.FEED_LATENCY_BY_DAY_SQL),
    "tag_volume_by_day": (search.tag_volume_by_day, search.TAG_VOLUME_BY_DAY_SQL),
    "reported_vs_matched_tags": (search.reported_vs_matched_tags, search.REPORTED_VS_MATCHED_TAGS_SQL),
    "repeated_feed_lines": (search.repeated_feed_lines, search.REPEATED_FEED_LINES_SQL),
    "ingest_feed": (producer.ingest_feed, producer.INGEST_FEED_SQL),
    "ingest_search": (producer.ingest_search, producer.INGEST_SEARCH_SQL),
    "ingest_with_fallback": (producer.ingest_with_fallback, producer.INGEST_WITH_FALLBACK_SQL),
    "republish_missing_words": (producer.republish_missing_words, producer.REPUBLISH_MISSING_WORDS_SQL),
    "count_words_stream": (streams.count_words_stream, streams.COUNT_WORDS_STREAM_SQL),
    "total_words_stream": (streams.total_words_stream, streams.TOTAL_WORDS_STREAM_SQL),
    "hashtag_counts_stream": (streams.hashtag_counts_stream, streams.HASHTAG_COUNTS_STREAM_SQL),
    "posts_per_tag_stream": (streams.posts_per_tag_stream, streams.POSTS_PER_TAG_STREAM_SQL),
    "parse_feed_stream": (streams.parse_feed_stream, streams.PARSE_FEED_STREAM_SQL),
    "ingest_feed_stream": (streams.ingest_feed_stream, streams.INGEST_FEED_STREAM_SQL),
    "hourly_word_counts_stream": (streams.hourly_word_counts_stream, streams.HOURLY_WORD_COUNTS_STREAM_SQL),
    "trending_words_stream": (streams.trending_words_stream, streams.TRENDING_WORDS_STREAM_SQL),
    "word_counts_upsert": (merges.word_counts_upsert, merges.WORD_COUNTS_UPSERT_SQL),
    "archive_upsert": (merges.archive_upsert, merges.ARCHIVE_UPSERT_SQL),
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_job_matches_its_sql(spark, request, dataset, name):
    root = request.getfixturevalue(dataset)
    job, sql = JOBS[name]
    assert_same_rows(job(spark, root), root, sql)


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_serialized_posts_parse_back_exactly(spark, request, dataset):
    import json

    from wordtide.sources.tables import SEARCH_POSTS, read_table

    root = request.getfixturevalue(dataset)
    texts = {r["id"]: r["text"] for r in read_table(spark, root, SEARCH_POSTS).collect() if r["text"] is not None}
    rows = search.serialize_posts(spark, root).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert json.loads(r["value"]) == {"data": {"id": r["id"], "text": texts[r["id"]]}}
