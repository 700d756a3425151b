"""Prepare a text corpus for training: five stages from raw documents to sequences.

Each stage takes the session, the documents kept so far and the folder of the
input tables. Between stages the documents are written to the shared folder.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mandicast.llm import decontaminate, language, line_dedup, near_dup, packing
from mandicast.llm.storage import saved

log = logging.getLogger("mandicast")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str, wanted: Collection[str] | None = None
) -> DataFrame:
    """Keep documents in a wanted language, by default any that the labels name.

    Documents without a label get the language found. Null, empty and other texts
    without a letter have none and go; repeated rows are judged alike, and an empty
    table stays empty. Without labels to learn from, every document with a letter stays.
    """
    model = language.train(docs.filter(~language.held_out()))
    if not model.languages:
        log.warning("no document is labelled with its language, so none could be judged; all with a letter are kept")
        return docs.filter(language.has_letter())
    guessed = language.identify(docs, model)
    kept = guessed.filter(F.col("lang_pred").isin(list(model.languages if wanted is None else wanted)))
    return kept.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take lines that many documents share out of all but one of them.

    Documents that have nothing but white space then go, null and empty ones too.
    """
    kept = line_dedup.drop_shared_lines(docs)
    kept = kept.filter(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.char_length("text").cast("long"))
    return kept.select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies; texts without words have none."""
    return near_dup.drop_near_duplicates(docs).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark; an empty one drops nothing."""
    items = decontaminate.question_and_answer(spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return decontaminate.drop_contaminated(docs, items).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into sequences, one row for each piece."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack_documents(docs, packing.read_ranks(vocabulary))


STAGES = [
    ("language", keep_known_languages),
    ("line dedup", drop_shared_lines),
    ("near-duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, one after the other, on ``documents`` in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
