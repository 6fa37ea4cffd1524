"""Summarizing every news article with a text-to-text model and appending the
(input, prompt, output) rows to a prediction log table.

The documents stay distributed: each task loads the model once and summarizes
its own partitions in Arrow batches; nothing passes through the driver.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.inference import ModelFactory, lead_words_model, text_model_udf
from quarry.session import work_dir
from quarry.sources.tables import read_table

# Inference settings handed to the model.
SUMMARY_CONFIG = {"min_length": 10, "max_length": 60, "truncation": True, "do_sample": False}
RESULT_FIELD = "summary_text"


def summarize(articles: DataFrame, factory: ModelFactory = lead_words_model,
              config: dict | None = None) -> DataFrame:
    """``article_id, input, prompt, output`` for every article: the document, the empty
    prompt and the model's summary (NULL for a NULL document)."""
    summary = text_model_udf(factory, config or SUMMARY_CONFIG, RESULT_FIELD)
    return articles.select("article_id", F.col("document").alias("input"), F.lit("").alias("prompt"),
                           summary(F.col("document")).alias("output"))


def append_predictions(spark: SparkSession, rows: DataFrame, log_table: str) -> DataFrame:
    """Append ``rows`` to the prediction log at ``log_table`` as a new batch and return
    the appended rows."""
    batch = uuid.uuid4().hex[:12]
    rows.withColumn("batch", F.lit(batch)).write.mode("append").partitionBy("batch").parquet(log_table)
    return spark.read.parquet(log_table).where(F.col("batch") == batch).drop("batch")


def article_summary_inference(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summaries of every article, appended to a prediction log."""
    articles = read_table(spark, sf_dir, "news_articles")
    return append_predictions(spark, summarize(articles), f"{work_dir(spark, 'article-summaries')}/log")
