"""From raw documents to training shards, in five stages.

Every stage works on what the one before it kept, and its result is written before the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordtide.llm import chosen_path, fair_mix, histogram_shards, templates, toxicity
from wordtide.llm.corpus import read_corpus
from wordtide.session import stored

SHARDS = 8


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not."""
    return toxicity.without_toxic(docs, read_corpus(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return chosen_path.one_of_each(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark item."""
    return templates.without_benchmark(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take every source as often as its target weight asks, in mixed order."""
    return fair_mix.mix(docs, fair_mix.word_count())


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal the mix into shards of equal bytes; adds ``shard`` and ``slot``."""
    return histogram_shards.shard_text(docs, SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark),
    ("source mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents under ``sf_dir``; each one's result is written and read again."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
