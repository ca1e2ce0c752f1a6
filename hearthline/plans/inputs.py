"""Input readers shared by multiple jobs."""

from pyspark.sql import DataFrame, SparkSession

from hearthline.operators.crawl import AttributeReader, Crawl
from hearthline.operators.enrich import with_facts
from hearthline.operators.users import validate_responses
from hearthline.sources.tables import read_for_parsing, read_table


def read_search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "search_pages")


def read_detail_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "detail_pages")


def read_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_replies")


def read_crawl(
    spark: SparkSession, data_dir: str, reader: AttributeReader | None = None
) -> Crawl:
    """Read the stored crawl. Attributes come from the recorded model replies unless a ``reader`` is given."""
    return Crawl(
        runs=read_table(spark, data_dir, "crawl_runs"),
        search_pages=read_search_pages(spark, data_dir),
        detail_pages=read_detail_pages(spark, data_dir),
        replies=None if reader else read_replies(spark, data_dir),
        reader=reader,
    )


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "listing_messages")


def read_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_listings")


def read_listing_facts(spark: SparkSession, data_dir: str, *facts: str) -> DataFrame:
    """Return ``link`` and the derived columns named in ``facts`` for every stored listing."""
    return with_facts(
        read_for_parsing(spark, data_dir, "stored_listings"), facts
    ).select("link", *facts)


def read_validated_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_responses(read_for_parsing(spark, data_dir, "user_responses"))
