"""The operators of this package over stored tables.

Each job takes ``(spark, tables_dir)`` and reads ``documents``, ``pages`` or ``benchmark``
there, one Parquet dataset each.  Tokenizer files are taken from the folder named by the
environment variable ``TOKENIZER_DIR`` unless given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapflow.llm.block_labeller import extract_article
from tapflow.llm.collocations import collocations
from tapflow.llm.decontamination import benchmark_matches, is_contaminated
from tapflow.llm.language_id import identify_language
from tapflow.llm.line_dedup import without_repeated_lines
from tapflow.llm.mixing import mix_sources
from tapflow.llm.packing import pack_documents
from tapflow.llm.quality_rules import MEASURES, judge_quality
from tapflow.llm.simhash import near_duplicates
from tapflow.llm.token_counts import token_counts
from tapflow.llm.url_rules import judge_urls
from tapflow.llm.warc import read_warc, write_warc
from tapflow.session import new_run_dir
from tapflow.sources import table_path

TOKEN_LIMIT = 2048

#: Host, path and verdict of the rules for addresses.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to a web archive and list its records as read back."""
    folder = new_run_dir(spark, "warc")
    write_warc(_table(spark, tables_dir, "pages"), folder)
    return read_warc(spark, folder).select(
        F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = benchmark_matches(documents, _table(spark, tables_dir, "benchmark")).select("doc_id", "matches")
    m = F.col("matches")
    return found.select(
        "doc_id",
        m["n_words"].alias("n_words"),
        m["n_hit"].alias("n_hit"),
        F.size(m["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(m["items"], ","), 256).alias("items_sha256"),
        is_contaminated(m).alias("contaminated"),
    )


def extract_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_article(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def filter_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict of ``URL_RULES`` on every page's address."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(_table(spark, tables_dir, "pages").select("page_id", "url"), rules).select("page_id", "judged.*")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by SimHash."""
    found = near_duplicates(_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def count_tokens(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """The number of tokens of every document, and whether it exceeds ``TOKEN_LIMIT``."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    counted = token_counts(documents, tokenizer or tokenizer_path("word_bpe_49k.json"))
    n_tokens = F.coalesce(F.try_element_at("tokens.tokens_after", F.lit(-1)), F.lit(0)).cast("long")
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        n_tokens.alias("n_tokens"),
        (n_tokens > TOKEN_LIMIT).alias("over_limit"),
    )


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every page."""
    labelled = _table(spark, tables_dir, "documents")
    pages = _table(spark, tables_dir, "pages")
    return identify_language(pages, labelled, keep=["page_id"]).select("page_id", "language.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    judged = judge_quality(_table(spark, tables_dir, "documents"), keep=["doc_id"])
    return judged.select("doc_id", *[f"quality.{m}" for m in (*MEASURES, "base_failed", "kept")])


def pack_sequences(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents as pieces of training sequences."""
    return pack_documents(_table(spark, tables_dir, "documents"), tokenizer or tokenizer_path("byte_bpe_50k.json"))


def deduplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without passages that an earlier document or place has."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return without_repeated_lines(documents, removed="lines_removed").select("doc_id", "text", "lines_removed")


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often a mix of all sources takes every document."""
    mixed = mix_sources(_table(spark, tables_dir, "documents"), keep=["doc_id"])
    m = F.col("mix")
    return mixed.select("doc_id", m["size"].alias("size"), m["source_size"].alias("source_size"), m["target"].alias("target"),
                        (m["size"] * m["repeats"]).alias("taken"))


def find_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest collocations of every language."""
    return collocations(_table(spark, tables_dir, "documents"))
