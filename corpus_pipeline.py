"""From raw documents to tokens: toxic documents, repeated lines, near
duplicates and benchmark passages go, and what is left is encoded.

Each stage takes (spark, docs, tables) and works on all that the one before
kept. All but the last return the columns of documents.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import bpe, decontaminate, line_dedup, simhash, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that a filter learnt from the stored labels rejects."""
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    return toxicity.drop_toxic(docs, toxicity.fit(docs, labels))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut lines that three or more documents share from all but one of them.
    n_chars follows the text; a null text stays null."""
    kept = line_dedup.drop_repeated_lines(docs)
    text = F.when(F.col("doc.text").isNotNull(), F.col("text"))
    new = {"text": text, "n_chars": F.length(text)}
    return kept.select([new[f.name].cast(f.dataType).alias(f.name) if f.name in new else F.col("doc")[f.name].alias(f.name) for f in docs.schema])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold passages of the stored benchmark."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Encode what is left: doc_id, n_tokens, token_ids."""
    return bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents. Each stage's result is stored under
    the session's checkpoint folder before the next one reads it."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    folder = f"{root}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
