"""Runnable text jobs: each takes a session and the folder of source tables.

The tables are ``documents`` (doc_id, text, ...), ``labels`` (doc_id, quality), ``pages`` (page_id, url,
html) and ``embeddings`` (vec_id, embedding), as Parquet. Vocabulary files come from the folder that
the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import html_text, licences, neighbours, packing, pieces, quality, secrets, simhash, sketches, token_files, url_filter
from touchline.llm.batches import bound_batches
from touchline.sources.store import shared_root

#: Documents that score lower count as bad.
GOOD_FROM = 0.3

URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def vocabulary(name: str) -> str:
    """Path of a public vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    bound_batches(spark)
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def quality_model(documents: DataFrame, labels: DataFrame) -> quality.QuadraticDiscriminant:
    """The discriminant learned from all labelled documents but those held out for measuring it.

    ``documents`` has ``doc_id`` and ``statistics``.
    """
    known = quality.agreed_labels(labels, "doc_id", "quality").where(~quality.held_out("doc_id"))
    return quality.fit(documents.join(known, "doc_id"), "statistics", "label")


def score_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's quality score (0 to 1), whether it is predicted good, and whether it was held out from training."""
    documents = _table(spark, source_dir, "documents").select("doc_id", quality.statistics_of("text").alias("statistics")).checkpoint()
    model = quality_model(documents, _table(spark, source_dir, "labels"))
    scored = documents.select("doc_id", quality.held_out("doc_id").alias("held_out"), quality.score_of(model, "statistics").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def list_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every document: how many of each known kind, a digest of their places, and the places of all."""
    found = _table(spark, source_dir, "documents").select(
        "doc_id", secrets.secrets_in("text", vocabulary("byte_bpe_50k.tiktoken")).alias("found"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda span: span.startswith(f"{kind}:"))).cast("long").alias(f"n_{kind}")

    known = F.filter("found", lambda span: ~span.startswith("random:"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(F.array_join(known, ","), 256).alias("base_sha256"), F.array_join("found", ",").alias("spans"))


def judge_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether to allow or block every page's URL, by rule or else by the language models of ruled URLs."""
    judged = url_filter.judge_urls(_table(spark, source_dir, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "score")


def fingerprint_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's sketch, and how like it is to an edited copy and to the next document."""
    compared = sketches.compare_with_edited(_table(spark, source_dir, "documents").select("doc_id", "text"))
    return compared.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        sketches.as_text(F.col("sketch")).alias("fingerprint"), sketches.as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        "near_edited", "near_next")


def group_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's SimHash and the smallest id of the near duplicates it belongs to."""
    grouped = simhash.near_duplicates(_table(spark, source_dir, "documents"), shingle=3, distance=2)
    return grouped.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def extract_main_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page's article text."""
    pages = _table(spark, source_dir, "pages").select("page_id", "url", html_text.extract_text("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every piece of every document, packed into sequences of at most 1024 tokens without padding."""
    packed = packing.pack(_table(spark, source_dir, "documents"), vocabulary("byte_bpe_50k.json"), longest=1024)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def encode_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document encoded to SentencePiece ids and decoded again: number and checksum of the ids, and whether the text came back."""
    model = vocabulary("piece_bpe_32k.model")
    coded = _table(spark, source_dir, "documents").select("doc_id", "text", pieces.encode("text", model).alias("ids"))
    return coded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"),
                        (pieces.decode("ids", model) == F.coalesce("text", F.lit(""))).alias("decodes_back"))


def search_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 5 nearest other vectors of every fiftieth one."""
    return neighbours.nearest_neighbours(_table(spark, source_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def store_token_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents' token ids written to compressed files in id order and read back: place, number and checksum per document."""
    folder = f"{shared_root(spark)}/token-ids-{uuid.uuid4().hex}"
    token_files.write_token_files(_table(spark, source_dir, "documents"), vocabulary("byte_bpe_50k.json"), folder)
    stored = token_files.read_token_files(spark, folder)
    return stored.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def scan_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence notices in every document: places of the licences' names, and the labels of all notices found."""
    scanned = licences.find_licences(_table(spark, source_dir, "documents").select("doc_id", "text"))
    scanned = scanned.select("doc_id", "n_words", "licences", F.filter("licences", lambda place: place.named).alias("names"))

    def labels(places: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.col(f"{places}.label"))), ",")

    return scanned.select(
        "doc_id", "n_words", F.size("names").cast("long").alias("n_base"), F.array_min("names.start").cast("long").alias("first_word"),
        F.array_max("names.start").cast("long").alias("last_word"), labels("names").alias("base_labels"), labels("licences").alias("labels"),
        F.coalesce(F.array_max("licences.score"), F.lit(0.0)).alias("score"))
