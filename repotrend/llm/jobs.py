"""Corpus jobs over a folder of tables: one function ``(spark, folder)`` per published result.

``documents`` has ``doc_id, text, lang, source``; ``labels`` marks some of them
as toxic or of good quality; ``conversations`` has one row per turn. Tokenizer
files come from a folder that defaults to the environment variable
``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repotrend.llm import html_text, language, line_dedup, packing, pieces, quality, sharding, simhash, toxicity
from repotrend.sources.tables import read_table


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts and checksums of every document's SentencePiece ids and of the text decoded from them."""
    return pieces.piece_digests(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model", tokenizers))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near-duplicates it belongs to."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), shingle=4, max_bits=4)


def pack_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The place of every document's tokens in sequences of 4,096."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json", tokenizers))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in one of 16 shards of near equal bytes; equal texts share a shard."""
    placed = sharding.shard_by_bytes(read_table(spark, folder, "documents"), shards=16)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def _fold(folds: int) -> Column:
    """A document's fold, from the checksum of its id; a null id is in none."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def language_model(docs: DataFrame) -> language.LanguageFilter:
    """Learned from four fifths of the labelled documents; the rest stay unseen, to measure it on."""
    return language.fit_languages(docs.where(_fold(5) != 0))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Learned from two thirds of the labelled documents; the rest stay unseen, to measure it on."""
    return toxicity.fit_toxicity(docs, labels.where(_fold(3) != 1))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language; those the model has not seen are ``held_out``."""
    docs = read_table(spark, folder, "documents")
    found = language.predict_languages(docs, language_model(docs))
    return found.select("doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"), "lang_pred", "score")


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity and the examples it was judged by; those the model has not seen are ``held_out``."""
    docs = read_table(spark, folder, "documents")
    found = toxicity.score_toxicity(docs, toxicity_model(docs, read_table(spark, folder, "labels")))
    held_out = F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out")
    return found.select("doc_id", held_out, "score", "predicted", "evidence")


def apply_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text statistics, and whether the quality rules keep it."""
    docs = read_table(spark, folder, "documents")
    return quality.apply_rules(docs, quality.fit_quality(docs, read_table(spark, folder, "labels")))


def extract_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page, with its block, list and table layout."""
    return html_text.extract_text(read_table(spark, folder, "pages"))


def deduplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and a checksum of every document's text once lines that an earlier document holds are gone."""
    return line_dedup.dedup_digests(read_table(spark, folder, "documents"))
