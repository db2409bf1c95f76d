"""Preparing text corpora for language-model training: de-duplication, filtering, mixing and sharding.

Every operator takes and returns DataFrames.  Their queries over a landed corpus take
``(spark, root)`` and read ``<root>/documents.parquet`` and the tables beside it.
"""
