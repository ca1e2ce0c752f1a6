"""Jobs that run each corpus operator on a full table in a data directory, with production settings."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.llm.decontamination import find_contamination
from hearthline.llm.jaccard_join import jaccard_components
from hearthline.llm.language_id import fit_language_model, identify_languages
from hearthline.llm.licenses import scan_licenses
from hearthline.llm.line_dedup import dedup_lines
from hearthline.llm.main_text import extract_main_text
from hearthline.llm.mixing import mix_decisions
from hearthline.llm.neighbours import nearest_neighbours
from hearthline.llm.quality import fit_text_model, score_quality
from hearthline.llm.token_counts import count_tokens
from hearthline.sources.tables import spread_if_small, table_path

# Training mix: weights cycled over the sources in order, and the budget as a multiple of the corpus size.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5

TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1_024


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spread_if_small(spark.read.parquet(table_path(data_dir, name)))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 75% of the documents and flagging the rest as ``held_out``."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)
    )
    docs = read_corpus(spark, data_dir).select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = fit_language_model(docs.where(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of words each document contributes to the training mix."""
    return mix_decisions(
        read_corpus(spark, data_dir), SOURCE_WEIGHTS, [MIX_BUDGET]
    ).drop("budget")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document contains a benchmark item."""
    return find_contamination(
        read_corpus(spark, data_dir),
        spark.read.parquet(table_path(data_dir, "benchmark")),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. Documents have no URL, so ``source`` is used as host and ``lang`` as path."""
    docs = read_corpus(spark, data_dir)
    model = fit_text_model(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return score_quality(docs, model, host=F.col("source"), path=F.col("lang"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses mentioned in each document."""
    return scan_licenses(spark.read.parquet(table_path(data_dir, "documents")))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(
        read_corpus(spark, data_dir, "pages").select("page_id", "url", "html")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines from each document."""
    cleaned = dedup_lines(read_corpus(spark, data_dir).select("doc_id", "text"))
    return cleaned.withColumn("n_dropped", F.size("dropped_lines").cast("long"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and link count in the near-duplicate graph."""
    return jaccard_components(read_corpus(spark, data_dir))


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document and flag those over the context limit. ``tokenizer_dir`` defaults to $TOKENIZER_DIR."""
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE
    counts = count_tokens(read_corpus(spark, data_dir), tokenizer_path)
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )
