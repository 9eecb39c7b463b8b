"""From raw documents to packed training sequences, one stage after another.

Each stage reads what the one before has written: documents in a known language,
those of good quality, one of each group of near duplicates, the sources in the wanted proportions, and at last
sequences of token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from circlens.llm import grade_regression, language_spans
from circlens.llm.mixing import mixed_documents
from circlens.llm.near_duplicates import without_near_duplicates
from circlens.llm.sequence_packing import pack_documents
from circlens.llm.storage import documents, written

#: Share of its letters that a document's main language must have, and scripts of known languages too.
LEAST_SHARE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents mostly in one language and in scripts that the labelled ones are written in.

    Those without letters go, and a missing ``lang`` is filled in.
    """
    model = language_spans.train(docs)
    found = docs.select(F.struct(*docs.columns).alias("document"), language_spans.language_of(F.col("text"), model).alias("found"))
    kept = found.filter((F.col("found.score") >= LEAST_SHARE) & (F.col("found.familiar") >= LEAST_SHARE)
                        & (F.col("found.lang_pred") != language_spans.UNKNOWN))
    filled = F.coalesce("document.lang", "found.lang_pred")
    return kept.select(*[(filled if column == "lang" else F.col("document")[column]).alias(column) for column in docs.columns])


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that probably have the best grade, as learnt from the labels."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = grade_regression.train(docs, grade_regression.graded_labels(labels), n_grades=3)
    return docs.filter(grade_regression.grade_of(F.col("text"), model, keep_from=2)["kept"])


def no_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources have their weights."""
    return mixed_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in full sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near_duplicates", no_near_duplicates),
    ("mixing", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; what each keeps is written before the next begins."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
