"""From raw documents to packed training sequences, stage by stage.

Every stage takes (spark, docs, table folder) and returns a DataFrame; ``run``
writes it as Parquet to the session's shared folder and hands the next stage
what was written. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstats.llm.contamination import drop_contaminated
from tickstats.llm.lines import drop_shared_lines
from tickstats.llm.near_copies import keep_first_copies
from tickstats.llm.packing import pack_documents
from tickstats.llm.quality import select_good
from tickstats.llm.tokens import tokenizer_path
from tickstats.session import checkpoint_dir


def good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the model, fitted to the labelled ones, finds neither toxic nor poor."""
    return select_good(docs, spark.read.parquet(f"{tables}/labels.parquet")).select(docs.columns)


def own_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without the lines that an earlier one holds; those left without text go."""
    kept = drop_shared_lines(docs).filter("n_dropped = 0 or trim(text) != ''")
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_first_copies(docs)


def unseen_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pieces of tokenized documents, placed in sequences of 4,096 tokens."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", own_lines),
    ("n-gram Jaccard join", distinct_documents),
    ("benchmark decontamination", unseen_documents),
    ("packing", sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents; the tables between them stay in the shared folder."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    for k, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, tables)
        if k < len(STAGES) - 1:
            docs.write.parquet(f"{folder}/{k}")
            docs = spark.read.parquet(f"{folder}/{k}")
    return docs
