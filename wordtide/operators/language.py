"""Language identification of posts from their words, with Spark ML.

Features are hashed counts of a post's lower-cased words and of the character
trigrams inside them (spelling carries most of the signal in short posts);
the model is multinomial Naive Bayes, which trains in one distributed pass.
Hashtags, mentions and links say little about the language around them and are left out;
a post of nothing else is told by just that.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.functions.text import words

# Hashtags, mentions and links.
ASIDE_PATTERN = r"(?U)(?<!\w)[#@]\w+|(?i)https?://\S+"
# The term of a post without any other word; no word has a space.
WORDLESS = "no words"

FEATURES = 1 << 18


def post_terms(text_col: str = "text"):
    """Lower-cased words plus their character trigrams (with word boundaries marked)."""
    lowered = F.transform(words(F.regexp_replace(text_col, ASIDE_PATTERN, " ")), lambda w: F.lower(w))
    grams = F.flatten(F.transform(lowered, lambda w: F.transform(
        F.sequence(F.lit(0), F.greatest(F.length(F.concat(F.lit("^"), w, F.lit("$"))) - 3, F.lit(0))),
        lambda i: F.substring(F.concat(F.lit("^"), w, F.lit("$")), i + 1, 3))))
    return F.when(F.size(lowered) > 0, F.concat(lowered, grams)).otherwise(F.array(F.lit(WORDLESS)))


def training_posts(posts: DataFrame) -> DataFrame:
    """Posts usable for training: text present and language reported, ``und`` included."""
    return posts.where(F.col("text").isNotNull() & F.col("lang").isNotNull())


def fit_language_model(posts: DataFrame, smoothing: float = 0.5) -> PipelineModel:
    """Train on ``posts`` (``text``, ``lang``)."""
    rows = training_posts(posts).select(post_terms("text").alias("terms"), "lang")
    indexer = StringIndexer(inputCol="lang", outputCol="label", handleInvalid="skip")
    tf = HashingTF(inputCol="terms", outputCol="features", numFeatures=FEATURES)
    nb = NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial")
    return Pipeline(stages=[indexer, tf, nb]).fit(rows)


def predict_language(model: PipelineModel, posts: DataFrame, id_col: str = "id") -> DataFrame:
    """Label ``posts`` (``id``, ``text``): ``post_id``, ``lang``, ``probability`` of that language; other columns stay."""
    indexer = model.stages[0]
    rows = posts.drop("lang").where(F.col("text").isNotNull()).withColumnRenamed(id_col, "post_id").withColumn("terms", post_terms("text"))
    scored = PipelineModel(stages=model.stages[1:]).transform(rows)
    to_lang = IndexToString(inputCol="prediction", outputCol="lang", labels=indexer.labels)
    out = to_lang.transform(scored)
    kept = [c for c in posts.columns if c not in (id_col, "text", "lang")]
    return out.select(*kept, "post_id", "lang", F.array_max(vector_to_array("probability")).alias("probability"))
