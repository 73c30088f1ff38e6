"""Named jobs over the stored tables, each with the parameters used in production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewell.llm.clusters import cluster_vectors
from tidewell.llm.decontamination import find_leaks
from tidewell.llm.html_text import extract_main_text
from tidewell.llm.language import fit_languages, identify_languages
from tidewell.llm.licenses import scan_licenses
from tidewell.llm.line_dedup import dedup_lines
from tidewell.llm.mixing import mix_sources
from tidewell.llm.near_duplicates import near_duplicates
from tidewell.llm.quality_rules import BASE_RULES, apply_policy, quality_ledger, rule_mask
from tidewell.llm.resampling import resample
from tidewell.sources.tables import read_table

POLICY_VERSION = 2
TARGET_DOCUMENTS = 20_000


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the longest overlap of each pair."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order in which documents are read in training, sources mixed to flatter weights."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs).select("doc_id", "source", "copy", "block", "place")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements and failed rules of every document, and whether the current policy keeps it."""
    ledger = quality_ledger(read_table(spark, data_dir, "documents"))
    base = F.lit(rule_mask(BASE_RULES)).cast("long")
    return apply_policy(ledger, POLICY_VERSION).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (F.col("failed").bitwiseAND(base) != 0).alias("base_failed"), "kept", "failed",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates of every document, on pairs of words."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=2)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    filters = fit_languages(docs.where("NOT held_out"))
    return identify_languages(docs, filters).select("doc_id", "held_out", "lang_pred", "score")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and texts in every document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select("page_id", "url", "text", "n_chars")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that an earlier one has."""
    return dedup_lines(read_table(spark, data_dir, "documents")).select("doc_id", "text", "n_lines_removed")


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents sampled to be like the good ones: of high quality and not toxic, by their labels.

    The sample's share of all documents is that of good ones among the labelled. The target model
    is fitted on at most ``TARGET_DOCUMENTS`` good documents.
    """
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    is_good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    good = labels.where(is_good).select("doc_id").orderBy(F.xxhash64("doc_id")).limit(TARGET_DOCUMENTS)
    share = labels.agg(F.avg(is_good.cast("int"))).first()[0]
    return resample(docs, docs.join(F.broadcast(good), "doc_id"), keep_share=1.0 if share is None else share)


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding, with the spread of its cluster and of all, and its centroid's digest."""
    assigned, centroids = cluster_vectors(read_table(spark, data_dir, "embeddings"))
    spread = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    spread = spread.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy(F.lit(0))))
    digest = F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256)
    # one row for each centroid
    found = F.broadcast(spread.join(centroids.select("cluster", digest.alias("centroid_sha256")), "cluster"))
    return assigned.join(found, "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def run_digests(found: DataFrame) -> DataFrame:
    """Per document its number of runs, the one with most periods, and digests of all runs and of the collapsed text."""
    # a quotient of numbers below 2^26 tells any two of them apart
    periods = F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("n"), (-r["start"]).alias("at"), (-r["period"]).alias("of"), r.alias("run")))
    best = F.array_max(periods)["run"]
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select("doc_id", "runs", "collapsed", best.alias("best")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
