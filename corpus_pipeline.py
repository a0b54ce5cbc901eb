"""From raw documents to token ids: the corpus pipeline.

Each stage takes the documents that the one before it left and returns those it keeps, with the
columns of the documents table; the last returns token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.bpe import RANK_FILE, encode_column
from quarry.llm.contamination import find_contamination
from quarry.llm.exchange import stored
from quarry.llm.language import UNKNOWN, learn, predict
from quarry.llm.neardup import drop_near_duplicates
from quarry.llm.repeats import remove_repeats
from quarry.session import table_path


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in no language: those without text or any letter."""
    return predict(docs, learn(docs)).where(~F.col("lang_pred").eqNullSafe(UNKNOWN)).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur more than once; every document stays, with what is left of it."""
    return remove_repeats(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    return find_contamination(docs, benchmark).where("not contaminated").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text by its token ids."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    return encode_column(docs, ranks).drop("text")


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_copies),
    ("repeated passage removal", cut_repeats),
    ("benchmark decontamination", drop_contaminated),
    ("byte-level BPE encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written before the next reads it."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
