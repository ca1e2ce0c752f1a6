"""Parse stored HTML pages into listing cards, images, floor plans and details blocks.

Each page is parsed once, in the task that reads it, and its HTML is dropped before any shuffle.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from hearthline.functions import urls
from hearthline.functions.text import squeeze_spaces
from hearthline.operators import markup
from hearthline.session import limit_arrow_batch_size
from hearthline.website import DEFAULT_SITE, SiteConfig

# Serialize the parser module with the tasks so executors do not need this package installed.
cloudpickle.register_pickle_by_value(markup)

PART_TYPES = {
    "has_container": "boolean",
    "cards": "array<struct<title: string, address: string, href: string>>",
    "has_root": "boolean",
    "has_gallery": "boolean",
    "has_block": "boolean",
    "has_thumbnail": "boolean",
    "sources": "array<struct<type: string, srcset: string>>",
    "plan_srcset": "string",
    "details_html": "string",
    "block_texts": "array<struct<text: string, tag: string>>",
    "address_texts": "array<struct<text: string, tag: string>>",
}
# Parsed Python objects are several times larger than their HTML, so flush results after this many input characters.
_CHARS_PER_SLICE = 1 << 18


def _scan_pages(
    pages: DataFrame, parse_page: Callable, parts: Sequence[str], site: SiteConfig
) -> DataFrame:
    limit_arrow_batch_size(pages)
    base_schema = pages.drop("html").schema
    base_names = base_schema.names
    selectors = asdict(site)
    parts_schema = StructType.fromDDL(
        ", ".join(f"{part} {PART_TYPES[part]}" for part in parts)
    )
    arrow_type = to_arrow_type(parts_schema)
    schema = StructType(base_schema.fields + parts_schema.fields)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffer, buffered_chars = [], 0
            for end, page in enumerate(batch.column("html"), 1):
                html = page.as_py()
                buffer.append(
                    {} if html is None else parse_page(html, selectors, parts)
                )
                buffered_chars += len(html or "")
                if buffered_chars >= _CHARS_PER_SLICE or end == len(batch):
                    base_cols = (
                        batch.slice(end - len(buffer), len(buffer))
                        .select(base_names)
                        .columns
                    )
                    yield pa.record_batch(
                        [*base_cols, *pa.array(buffer, arrow_type).flatten()],
                        names=[*base_names, *parts],
                    )
                    buffer, buffered_chars = [], 0

    return pages.withColumn("html", F.make_valid_utf8("html")).mapInArrow(
        parse_batches, schema
    )


def scan_search_pages(
    pages: DataFrame, parts: Sequence[str], site: SiteConfig = DEFAULT_SITE
) -> DataFrame:
    """Replace ``html`` with the requested search page fields. All are null if the page failed to load."""
    return _scan_pages(pages, markup.search_page_parts, parts, site)


def scan_detail_pages(
    pages: DataFrame, parts: Sequence[str], site: SiteConfig = DEFAULT_SITE
) -> DataFrame:
    """Replace ``html`` with the requested detail page fields. All are null if the page failed to load."""
    return _scan_pages(pages, markup.detail_page_parts, parts, site)


def explode_cards(parsed_df: DataFrame, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Explode ``cards`` with a 1-based ``card_pos``. A page without cards keeps one row with a null ``card_pos``."""
    card = F.col("card")
    link = urls.absolute_link(card["href"], site)
    return parsed_df.select(
        "*", F.posexplode_outer("cards").alias("index", "card")
    ).select(
        *parsed_df.drop("cards").columns,
        (F.col("index") + 1).alias("card_pos"),
        "card.title",
        "card.address",
        link.alias("link"),
        (
            card["title"].isNotNull() & card["address"].isNotNull() & link.isNotNull()
        ).alias("complete"),
    )


def extract_listing_cards(
    search_pages: DataFrame, site: SiteConfig = DEFAULT_SITE
) -> DataFrame:
    """Return one row per listing card for each search page fetch."""
    fetches_df = search_pages.select("search_id", "run_id", "page_num", "html")
    return explode_cards(scan_search_pages(fetches_df, ["cards"], site), site).dropna(
        subset="card_pos"
    )


def extract_image_sources(
    detail_pages: DataFrame, site: SiteConfig = DEFAULT_SITE
) -> DataFrame:
    """Return one row per ``source`` element in each page's gallery, with its raw ``type`` and ``srcset``."""
    parsed_df = scan_detail_pages(
        detail_pages.select("detail_id", "html"), ["sources"], site
    )
    sources_df = parsed_df.select(
        "detail_id", F.posexplode("sources").alias("index", "source")
    )
    return sources_df.select(
        "detail_id", (F.col("index") + 1).alias("source_pos"), "source.*"
    )


def extract_page_media(
    detail_pages: DataFrame,
    site: SiteConfig = DEFAULT_SITE,
    with_pictures: bool = True,
    extra_parts: Sequence[str] = (),
) -> DataFrame:
    """Extract the pictures and floor plan from each detail page fetch, or an ``error`` if it is unusable.

    Gallery parsing dominates the cost, so callers that only need the error can disable ``with_pictures``.
    Any ``extra_parts`` are extracted in the same pass.
    """
    parts = [
        "has_root",
        "has_gallery",
        "has_thumbnail",
        "plan_srcset",
        *(["sources"] if with_pictures else []),
    ]
    parsed_df = scan_detail_pages(
        detail_pages.select("detail_id", "run_id", "url", "html"),
        [*parts, *extra_parts],
        site,
    )
    error = (
        F.when(F.col("has_root").isNull(), "load_failed")
        .when(~F.col("has_root"), "no_root")
        .when(~F.col("has_gallery"), "no_gallery")
        .when(F.col("has_thumbnail") & F.col("plan_srcset").isNull(), "bad_floor_plan")
    )
    pictures = F.when(
        error.isNull(), urls.supported_picture_urls(F.col("sources"), site)
    ).alias("pictures")
    return parsed_df.select(
        "detail_id",
        "run_id",
        "url",
        *([pictures] if with_pictures else []),
        F.when(error.isNull(), urls.floor_plan_url(F.col("plan_srcset"))).alias(
            "floor_plan"
        ),
        error.alias("error"),
        *extra_parts,
    )


def clean_text_fragments(fragments: Column) -> Column:
    """Normalize whitespace in parsed text fragments and drop blank ones."""
    return F.array_remove(F.transform(fragments["text"], squeeze_spaces), "")


def extract_details_blocks(
    detail_pages: DataFrame, site: SiteConfig = DEFAULT_SITE
) -> DataFrame:
    """Extract the details block as HTML and text fragments from pages with a root element; both are null if absent."""
    parts = ["has_root", "details_html", "block_texts"]
    parsed_df = scan_detail_pages(
        detail_pages.select("detail_id", "html"), parts, site
    ).where("has_root")
    return parsed_df.select(
        "detail_id",
        "details_html",
        clean_text_fragments(F.col("block_texts")).alias("pieces"),
    )
