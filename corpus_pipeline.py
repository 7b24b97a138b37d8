"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, data_dir) over all that the stage
before it kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.llm import credentials, jobs, packing, quality, simhash, substrings
from vitalframe.llm.common import stored
from vitalframe.sources.tables import read_table


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` brought in line with the changed text."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = jobs.quality_model(docs, read_table(spark, data_dir, "labels"))
    scored = quality.with_score(docs, model, name="_score")
    return scored.where(F.col("_score") >= jobs.GOOD_FROM).drop("_score")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return simhash.keep_one_per_group(docs, shingle_words=jobs.SHINGLE_WORDS, max_bits=jobs.SIMHASH_BITS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document, or the same one, already has."""
    return _measured(substrings.remove_repeats(docs, window=jobs.REPEAT_WORDS).select(*docs.columns))


def mask_credentials(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace live credentials by a mask."""
    return _measured(credentials.mask_live_credentials(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the documents and pack them into training sequences."""
    return packing.pack(docs, jobs.tokenizer_file(jobs.PACKING_VOCABULARY))


STAGES = [
    ("quality classifier", keep_good_text),
    ("near-duplicates", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("credentials", mask_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each written before the next reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
