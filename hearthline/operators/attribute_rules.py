"""Rule-based attribute extraction from details blocks, used when no model is available."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.functions.text import null_to_empty
from hearthline.operators.pages import clean_text_fragments, scan_detail_pages
from hearthline.operators.rows import with_computed_columns
from hearthline.schemas import ATTRIBUTES
from hearthline.website import DEFAULT_SITE, SiteConfig

# Patterns run on the block's text, joined with one fragment per line. Group 1 of the first match is the value.
_MULTILINE_FLAGS = "(?imd)"
_LABELLED_ATTRIBUTES = (
    "epc_rating",
    "tenure",
    "time_remaining_on_lease",
    "service_charge",
    "council_tax_band",
    "ground_rent",
)
RULES = {
    "price": r"^(poa|(?<!:\n)(?=.*£\d)[^:\n]++)$",
    "bedrooms": r"^(\d++(?= beds?$)|studio$)",
    "bathrooms": r"^(\d++) baths?$",
    "receptions": r"^(\d++) receptions?$",
    **{name: rf"^{name.replace('_', ' ')}:[ \n]?(.*)" for name in _LABELLED_ATTRIBUTES},
}


def _extract_attribute(name: str) -> Column:
    if name == "address":
        return F.array_join(clean_text_fragments(F.col("address_texts")), " ")
    return F.regexp_extract("lines", _MULTILINE_FLAGS + RULES[name], 1)


def _with_lines(parsed_pages: DataFrame) -> DataFrame:
    return with_computed_columns(
        parsed_pages,
        lines=F.array_join(clean_text_fragments(F.col("block_texts")), "\n"),
    )


class RuleReader:
    """Extracts attributes with regex rules, in the model answer format. Pages without a details block get null."""

    parts = ("block_texts", "address_texts")

    def with_extract(self, parsed_pages: DataFrame) -> DataFrame:
        answer = F.to_json(
            F.struct(
                *[
                    null_to_empty(_extract_attribute(name)).alias(name)
                    for name in ATTRIBUTES
                ]
            )
        )
        return (
            _with_lines(parsed_pages)
            .withColumn("extract", F.when(F.col("lines").isNotNull(), answer))
            .drop("lines")
        )

    def with_answers(self, cards: DataFrame, needs_answer: Column) -> DataFrame:
        return cards.withColumns(
            {
                "outcome": F.when(F.col("extract").isNotNull(), "ok"),
                "answer": F.col("extract"),
            }
        )


def rule_attributes(
    detail_pages: DataFrame, site: SiteConfig = DEFAULT_SITE
) -> DataFrame:
    """Extract attributes from every page that has a details block. Missing attributes are empty strings."""
    parsed_pages = scan_detail_pages(
        detail_pages.select("detail_id", "html"), RuleReader.parts, site
    )
    blocks = _with_lines(parsed_pages.where(F.col("block_texts").isNotNull()))
    return blocks.select(
        "detail_id",
        *[null_to_empty(_extract_attribute(name)).alias(name) for name in ATTRIBUTES],
    )
