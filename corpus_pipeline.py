"""From raw documents to training sequences: drop bad texts, keep one of each group of near duplicates, mask secrets, pack.

Each stage takes ``(spark, docs, source_dir)`` and returns what it keeps; all but the last return the
columns of ``docs``. ``run`` writes each stage's result as Parquet to the shared folder and gives it to the
next, so a lost executor never sets the work back by more than a stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import packing, quality, secrets, simhash
from touchline.llm.batches import bound_batches
from touchline.llm.queries import GOOD_FROM, quality_model, vocabulary
from touchline.sources.store import shared_root


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents whose quality score is not below the bound; the score is learned from the labelled ones among them."""
    bound_batches(spark)
    model = quality_model(docs.select("doc_id", quality.statistics_of("text").alias("statistics")),
                          spark.read.parquet(f"{source_dir}/labels.parquet"))
    return docs.where(quality.score_texts(model, "text") >= GOOD_FROM)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id, of several with that id the one whose text has the smallest hash.

    Documents are told apart by id and text, so different texts under one id are different documents. Those without an id
    can't be grouped and stay.
    """
    bound_batches(spark)
    hashed = docs.withColumn("_text_hash", F.xxhash64("text"))
    grouped = simhash.near_duplicates(hashed, shingle=3, distance=2, keep=("_text_hash",)).where("doc_id is not null")
    first = grouped.groupBy("component_id").agg(F.min(F.struct("doc_id", "_text_hash")).alias("first")).select("first.*")
    kept = hashed.join(first, ["doc_id", "_text_hash"], "left_semi").dropDuplicates(["doc_id", "_text_hash"])
    return kept.select(*docs.columns).union(docs.where("doc_id is null"))


def mask_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with a mask in place of every secret."""
    bound_batches(spark)
    masked = docs.withColumn("text", secrets.mask_secrets("text", vocabulary("byte_bpe_50k.tiktoken")))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents' token ids in sequences of at most 1024 without padding."""
    bound_batches(spark)
    return packing.pack(docs, vocabulary("byte_bpe_50k.json"), longest=1024)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed sequences."""
    folder = f"{shared_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
