"""Reading corpus tables, and what their operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# White space that separates words: the space and the ASCII controls from tab to carriage return.
SPACES = r"[\x20\x09-\x0D]+"
WORDS = r"[^\x20\x09-\x0D]+"


def read_corpus(spark: SparkSession, root: str, name: str = "documents") -> DataFrame:
    """The corpus table ``name`` under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def text_of(column: str = "text") -> Column:
    """The text column, with null as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def with_columns(df: DataFrame, packed: str, **columns: Column) -> DataFrame:
    """Unpack the input row held in the struct ``packed`` and add ``columns``.

    An added column takes the place of an input column of the same name, whatever its case.
    """
    new = {name.lower() for name in columns}
    kept = [f for f in df.schema[packed].dataType.fieldNames() if f.lower() not in new]
    return df.select(*[F.col(packed).getField(f).alias(f) for f in kept],
                     *[c.alias(name) for name, c in columns.items()])
