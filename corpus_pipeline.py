"""Build a training mix from raw documents in five stages, each reading the full output of the previous one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.llm.decontamination import drop_contaminated
from hearthline.llm.jaccard_join import drop_near_duplicates
from hearthline.llm.language_id import fit_language_model, filter_identified_languages
from hearthline.llm.line_dedup import TemplateRules, strip_boilerplate
from hearthline.llm.mixing import mix_documents
from hearthline.llm.queries import MIX_BUDGET, SOURCE_WEIGHTS, read_corpus
from hearthline.sources.folders import (
    children,
    exists,
    resolve_job_folder,
    make_folder,
    write_once,
)
from hearthline.sources.tables import table_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the languages labelled in ``lang``."""
    return filter_identified_languages(docs, fit_language_model(docs))


def _strip_template_lines(docs: DataFrame, rules: TemplateRules) -> DataFrame:
    """Remove recurring template lines, drop documents left empty, and recompute ``n_chars``."""
    return strip_boilerplate(docs, rules).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def remove_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines shared by many documents.

    Long lines shared by only a few are left for ``remove_leaks_and_repeats``, as near-duplicate detection needs them.
    """
    rules = TemplateRules()
    return _strip_template_lines(
        docs, rules._replace(long_documents=rules.min_documents)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs)


def remove_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with an exact or fuzzy match of an item in the ``benchmark`` table. No-op if it is empty."""
    return drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def remove_leaks_and_repeats(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop benchmark-contaminated documents, then deduplicate the remaining lines.

    Line deduplication runs last so that it cannot trim a near-duplicate or contaminated document enough to evade
    detection, and so that the only document retaining a line is not later dropped by either filter.
    """
    return _strip_template_lines(
        remove_contaminated_documents(spark, docs, sf_dir), TemplateRules()
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights; ``epoch`` indexes a document's copies."""
    return mix_documents(docs, SOURCE_WEIGHTS, MIX_BUDGET)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_boilerplate_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_leaks_and_repeats),
    ("source_mixing", mix_sources),
]


def _table_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes whenever a file in the table is added, removed or replaced."""
    metadata_cols = (
        f"_metadata.file_{field}" for field in ("path", "size", "modification_time")
    )
    file_hashes = (
        spark.read.schema("text string")
        .parquet(path)
        .select(F.xxhash64(*metadata_cols).alias("file"))
        .distinct()
    )
    return str(file_hashes.agg(F.bit_xor("file")).first()[0] or 0)


def _register_stage_input(spark: SparkSession, folder: str, sf_dir: str) -> None:
    """Record the input fingerprint in the output folder, and raise if it holds results from different input."""
    version = "of_" + "_".join(
        _table_fingerprint(spark, table_path(sf_dir, name))
        for name in ("documents", "benchmark")
    )
    if children(spark, folder) and children(spark, f"{folder}/input") != [version]:
        raise ValueError(
            f"{folder} holds results that were not made from the present tables; choose a new folder."
        )
    make_folder(spark, f"{folder}/input/{version}")


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the training mix.

    Each stage writes Parquet under ``out_dir``, or a new subfolder of the shared folder, and the next stage reads it
    back. Writes are atomic, so an interrupted run resumes after its last completed stage when given the same
    ``out_dir``; resuming raises ``ValueError`` if the input has changed. Extra columns pass through all stages,
    and an empty table produces an empty mix.
    """
    folder = resolve_job_folder(spark, "corpus", out_dir)
    if out_dir:
        _register_stage_input(spark, folder, sf_dir)
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        if not exists(spark, f"{folder}/{name}"):
            write_once(stage(spark, docs, sf_dir), f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
