"""Turns raw documents into packed training sequences, one written table a stage.

Every stage works on all rows that the one before kept.  ``STAGES`` lists them in order; each
function takes ``(spark, docs, root)`` and returns the next table.  All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ranklab.llm import exact_dedup, minhash_dedup, packing, personal_data, toxicity
from ranklab.llm.frames import stored, table, without


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that score below one half; a fifth of the labels stays unseen, to measure with."""
    labels = table(spark, root, "labels").where(~toxicity.held_out())
    return toxicity.fit(docs, labels).accepted(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group that is equal apart from white space."""
    return exact_dedup.distinct_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without(docs, minhash_dedup.near_duplicates(docs).where("not kept"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return personal_data.mask(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token sequences of full length, each with the documents in it."""
    return packing.packed_sequences(docs, packing.tokenizer_definition())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply every stage to the documents under ``root`` and return the packed sequences."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name)
    return docs
