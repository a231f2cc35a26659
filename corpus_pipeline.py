"""From raw documents to packed training sequences.

Documents in no known language and toxic ones go, one of each group of
near-duplicates stays, and the rest are packed into token sequences. Each stage
reads what the stage before it has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repotrend.llm import jobs, language, packing, simhash, toxicity
from repotrend.llm.scratch import written
from repotrend.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return language.with_known_language(docs, jobs.language_model(docs))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return toxicity.without_toxic(docs, jobs.toxicity_model(docs, read_table(spark, sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.without_near_duplicates(docs, shingle=4, max_bits=4)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack_documents(docs, jobs.tokenizer_file("word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; returns every kept document's token ids and their place in the sequences.

    ``packing.sequences`` puts the result together to whole sequences.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
