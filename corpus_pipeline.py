"""From raw documents to packed training sequences.

Each stage reads what the stage before it kept and returns it without what it rejects; the last
one returns the pieces of the packed sequences.  A stage's result is stored before the next
one starts, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapflow.llm.decontamination import benchmark_matches, is_contaminated
from tapflow.llm.jobs import tokenizer_path
from tapflow.llm.line_dedup import without_repeated_lines
from tapflow.llm.packing import pack_documents
from tapflow.llm.quality_rules import judge_quality
from tapflow.llm.simhash import one_per_group
from tapflow.llm.words import unused_name
from tapflow.session import stored_df
from tapflow.sources import table_path


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that keep the quality rules."""
    into = unused_name(docs.columns, "quality")
    return judge_quality(docs, into).filter(F.col(into)["kept"]).drop(into)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages that earlier ones have."""
    return without_repeated_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return one_per_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that benchmark passages are no notable part of."""
    into = unused_name(docs.columns, "matches")
    found = benchmark_matches(docs, spark.read.parquet(table_path(sf_dir, "benchmark")), into)
    return found.filter(~is_contaminated(F.col(into))).drop(into)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens as pieces of training sequences."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored_df(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
