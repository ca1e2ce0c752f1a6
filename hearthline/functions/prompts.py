"""Build language model prompts and requests, and parse the responses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthline.functions.json_text import (
    LENIENT_JSON_OPTIONS,
    CORRUPT_RECORD_COLUMN,
    json_at,
    json_entries,
    json_member,
    json_skeleton,
    let,
)
from hearthline.schemas import ATTRIBUTES, LISTING_COLUMNS

PROMPT_PREFIX = (
    "The HTML between the two lines of dashes describes one home for sale.\n-----\n"
)
PROMPT_SUFFIX = (
    "\n-----\nAnswer with one JSON object and nothing else. Give it exactly these keys: "
    f"{', '.join(ATTRIBUTES)}. Every value must be text, worded as on the page. "
    'Use empty text ("") for anything that is not found.'
)
# Used in the prompt when a page has no details block.
MISSING_BLOCK_PLACEHOLDER = "None"

_RESPONSE_DDL = (
    "candidates array<struct<content: struct<parts: array<struct<text: string>>>>>"
)
_TEXT_PATH = ("candidates", 0, "content", "parts", 0, "text")


def build_extraction_prompt(markup: Column) -> Column:
    return F.concat(F.lit(PROMPT_PREFIX), markup, F.lit(PROMPT_SUFFIX))


def build_model_request(prompt: Column) -> Column:
    """Build the JSON request body for a prompt."""
    parts = F.array(F.struct(prompt.alias("text")))
    return F.to_json(
        F.struct(F.array(F.struct(parts.alias("parts"))).alias("contents"))
    )


def extract_response_text(body: Column) -> Column:
    """Return the string at ``candidates[0].content.parts[0].text`` in a compact JSON response, or null.

    Responses matching the expected schema are parsed once. Others fall back to parsing one level at a time.
    """
    fallback_text = F.when(
        json_at(json_skeleton(body), *_TEXT_PATH) == "", json_at(body, *_TEXT_PATH)
    )

    def extract_text(response: Column) -> Column:
        text = F.get(F.get(response["candidates"], 0)["content"]["parts"], 0)["text"]
        is_known_string = ~body.contains(F.concat(F.lit('"text":'), text))
        return F.when(
            response[CORRUPT_RECORD_COLUMN].isNull() & is_known_string, text
        ).otherwise(fallback_text)

    return let(
        F.from_json(
            body,
            f"{_RESPONSE_DDL}, {CORRUPT_RECORD_COLUMN} string",
            LENIENT_JSON_OPTIONS,
        ),
        extract_text,
    )


def strip_code_fence(text: Column) -> Column:
    """Remove the Markdown code fence that models put around JSON. Only the lowercase ``json`` fence is supported."""
    return F.replace(F.replace(text, F.lit("```json\n")), F.lit("\n```"))


def answer_keys(answer: Column) -> Column:
    """Return the distinct top-level keys of a JSON answer, sorted by code point."""
    return F.sort_array(F.array_distinct(F.json_object_keys(answer)))


def extra_answer_members(answer: Column, keys: Column) -> Column:
    """Return the answer's members that are not listing columns as an array of JSON fragments, or null if none."""

    def serialise_if_extra(entry: Column, skeleton_entry: Column) -> Column:
        member = json_member(entry["key"], entry["value"], skeleton_entry["value"])
        return F.when(~entry["key"].isin(*LISTING_COLUMNS), member)

    members = F.array_compact(
        F.zip_with(
            json_entries(answer),
            json_entries(json_skeleton(answer)),
            serialise_if_extra,
        )
    )
    return F.when(
        F.size(F.array_except(keys, F.lit(list(LISTING_COLUMNS)))) > 0, members
    )
