"""Jobs that use a trained model instead of a stand-in."""

from __future__ import annotations

from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import TOKEN_PATTERN
from quarry.plans.pages import _pages, questions_of, documents, recursive_chunks
from quarry.session import new_run_dir

# Part of the result: training in another number of parts gives other vectors.
TRAINING_PARTITIONS = 8
VECTOR_SIZE = 64


def _token_seq(text: str) -> F.Column:
    return F.coalesce(F.regexp_extract_all(F.lower(F.col(text)), F.lit(TOKEN_PATTERN), 0), F.array())


def model_embed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed every question and recursive page chunk with a Word2Vec model
    trained (with Spark ML, on the executors) on the chunks themselves; a
    text's vector is the mean of its words' vectors. The model is saved with
    the run."""
    chunks = recursive_chunks(documents(_pages(spark, data_dir))).select(
        F.lit("chunk").alias("kind"), F.col("page_id").alias("id"), "chunk_no", F.col("chunk").alias("text")
    )
    questions = questions_of(spark, data_dir).select(
        F.lit("question").alias("kind"), F.col("question_id").alias("id"), F.lit(None).cast("int").alias("chunk_no"),
        F.col("question").alias("text"),
    )
    corpus = chunks.withColumn("tokens", _token_seq("text")).cache()
    w2v = Word2Vec(vectorSize=VECTOR_SIZE, minCount=1, seed=42, maxIter=2, numPartitions=TRAINING_PARTITIONS, inputCol="tokens", outputCol="vec")
    model = w2v.fit(corpus)
    model.write().save(new_run_dir(spark, "model_embed_text") + "/word2vec")
    rows = corpus.drop("tokens").unionByName(questions).withColumn("tokens", _token_seq("text"))
    out = model.transform(rows).select("kind", "id", "chunk_no", vector_to_array("vec", "float32").alias("embedding"))
    corpus.unpersist()
    return out
