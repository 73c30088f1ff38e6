"""From raw documents to a training mix: one stage after another, each on all that the last kept.

``run`` applies the stages to ``documents``. Every stage's result is written to the shared work
folder and read again, so a lost executor costs part of a stage, never the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm.decontamination import find_leaks, remove_leaks
from tidewell.llm.language import UNDETERMINED, fit_languages, identify_languages
from tidewell.llm.line_dedup import dedup_lines
from tidewell.llm.mixing import mix_sources
from tidewell.llm.near_duplicates import near_duplicates
from tidewell.sinks.staging import stage
from tidewell.sources.tables import read_table

LEAST_LANGUAGE_SCORE = 0.3


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is clearly in a learned language."""
    found = identify_languages(docs, fit_languages(docs))
    return found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)).select(docs.columns)


def unrepeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that an earlier one has; those that have no other line go."""
    cut = dedup_lines(docs).where("n_lines_removed = 0 OR text RLIKE '[^\\\\s]'")
    return cut.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near-duplicates, and all documents that have none."""
    dropped = near_duplicates(docs).where("NOT kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return remove_leaks(docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark")))


def training_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents in training order, drawn to the weights of their sources."""
    return mix_sources(docs)


STAGES = [
    ("known_language", known_language),
    ("unrepeated_lines", unrepeated_lines),
    ("one_of_each_group", one_of_each_group),
    ("without_benchmark", without_benchmark),
    ("training_mix", training_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name)
    return docs
