"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and returns those it keeps,
with all of their columns; the last one returns where each piece goes. Between stages
the documents are written as Parquet and read again, so a lost executor or a failed
stage costs no earlier work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm.decontamination import drop_contaminated
from quarry.llm.near_duplicates import drop_near_duplicates
from quarry.llm.packing import packed_documents
from quarry.llm.quality import drop_low_quality
from quarry.llm.toxicity import drop_toxic
from quarry.session import work_dir
from quarry.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of low quality."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents."""
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that benchmark passages cover to a notable share."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences."""
    return packed_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("toxicity", keep_civil),
    ("near-duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    path = work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
