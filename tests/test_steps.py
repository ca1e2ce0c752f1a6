"""Check each single-step view against the brute-force reference implementation of its job."""

import json

import pytest

from hearthline.functions.prompts import PROMPT_PREFIX, PROMPT_SUFFIX
from hearthline.plans import pages_sql, steps
from hearthline.schemas import LISTING_COLUMNS
from tests.brute_force import crawl, pages, topic, users
from tests.brute_force.common import as_listing, deduplicate, select_fields, refusal
from tests.support import assert_same_rows, load_tables, collect_rows, run_sql

CARD_COLUMNS = ("run_id", "page_num", "card_pos", "link")


def found_if_loaded(page, element):
    return None if page["html"] is None else bool(element)


def results_containers(tables):
    for page in tables["search_pages"]:
        yield {
            "search_id": page["search_id"],
            "has_container": found_if_loaded(page, pages.container(page)),
        }


def cards_before_last_page(tables):
    return [
        select_fields(card, *CARD_COLUMNS, "title", "address")
        for card in crawl.trace_cards(tables)
    ]


def detail_page_parts(tables):
    extractors = (pages.root, pages.gallery, pages.block, pages.thumbnail)
    for page in tables["detail_pages"]:
        yield select_fields(page, "detail_id") | {
            f"has_{extract.__name__}": found_if_loaded(page, extract(page))
            for extract in extractors
        }


def floor_plans(tables):
    for page in filter(pages.thumbnail, tables["detail_pages"]):
        source = (picture := pages.thumbnail(page).first("picture")) and picture.first(
            "source"
        )
        srcset = source and source.attributes.get("srcset")
        yield {
            "detail_id": page["detail_id"],
            "floor_plan": srcset and srcset.partition(" ")[0],
        }


def card_details(tables):
    return [
        select_fields(card, *CARD_COLUMNS, "detail_id")
        | {"pictures": card.get("pictures")}
        for card in crawl.trace_cards(tables)
    ]


def sent_cards(tables):
    return [
        select_fields(card, *CARD_COLUMNS, "detail_id")
        for card in crawl.trace_cards(tables)
        if card["fate"] == "sent"
    ]


def extraction_prompts(tables):
    for page in filter(pages.gallery, tables["detail_pages"]):
        yield {
            "detail_id": page["detail_id"],
            "prompt": f"{PROMPT_PREFIX}{pages.block_markup(page)}{PROMPT_SUFFIX}",
        }


def message_texts(tables):
    for row in tables["listing_messages"]:
        text = (
            None
            if row["msg_value"] is None
            else row["msg_value"].decode(errors="replace")
        )
        yield {"msg_offset": row["msg_offset"], "text": text}


def decoded_deliveries(tables):
    return [
        select_fields(row, "msg_offset", *LISTING_COLUMNS) | {"reason": refusal(row)}
        for row in topic.deliveries(tables)
    ]


def parsed_responses(tables):
    reject_reasons = {
        row["request_id"]: row["reason"] for row in users.user_response_rejects(tables)
    }
    return [
        select_fields(row, "request_id")
        | {"reason": reject_reasons.get(row["request_id"])}
        for row in tables["user_responses"]
    ]


def requests_within_run(tables):
    responses = deduplicate(parsed_responses(tables), "request_id")
    return [
        select_fields(row, "request_id")
        for row in responses
        if row["reason"] != "outside_run"
    ]


REFERENCE_STEPS = {
    steps.results_containers: results_containers,
    steps.cards_before_last_page: cards_before_last_page,
    steps.detail_page_parts: detail_page_parts,
    steps.floor_plans: floor_plans,
    steps.card_details: card_details,
    steps.sent_cards: sent_cards,
    steps.merged_records: crawl.listing_extraction,
    steps.extraction_prompts: extraction_prompts,
    steps.message_texts: message_texts,
    steps.decoded_deliveries: decoded_deliveries,
    steps.current_listings: topic.listing_consumer,
    steps.seeded_store: lambda tables: tables["stored_listings"],
    steps.parsed_responses: parsed_responses,
    steps.requests_within_run: requests_within_run,
    steps.flattened_users: users.user_feed,
}


@pytest.mark.parametrize("step", REFERENCE_STEPS)
def test_step_matches_brute_force(spark, odd_dir, step):
    expected = list(REFERENCE_STEPS[step](load_tables(odd_dir)))
    assert_same_rows(collect_rows(step(spark, odd_dir).select(*expected[0])), expected)


def test_fetched_pages_lists_all_planned_and_followed_urls_with_fetches(
    spark, sample_dir
):
    fetches_query = "SELECT * FROM search_pages JOIN crawl_runs USING (run_id)"
    search_query = f"""
        SELECT 'search' AS kind, run_id, url, search_id AS fetch_id, html
        FROM ({pages_sql.SEARCH_FRONTIER}) AS planned LEFT JOIN ({fetches_query}) USING (location_id, url)
    """
    detail_rows = [
        {"kind": "detail"}
        | select_fields(row, "run_id", "url")
        | {"fetch_id": row["detail_id"], "html": row["html"]}
        for row in crawl.detail_page_scan(load_tables(sample_dir))
    ]
    actual = collect_rows(steps.fetched_pages(spark, sample_dir))
    assert {row["kind"] for row in actual if row["html"]} == {"search", "detail"}
    assert_same_rows(
        actual, run_sql(sample_dir, search_query).to_pylist() + detail_rows
    )


def test_valid_response_includes_first_result(spark, odd_dir):
    bodies = {
        row["request_id"]: row["body"] for row in load_tables(odd_dir)["user_responses"]
    }
    valid_responses = collect_rows(
        steps.parsed_responses(spark, odd_dir).where("reason IS NULL")
    )
    results = [
        json.loads(bodies[row["request_id"]])["results"] for row in valid_responses
    ]
    assert [json.loads(row["result"]) for row in valid_responses] == [
        first for first, *_ in results
    ]
    assert max(map(len, results)) > 1


def test_reply_texts_returns_raw_model_output_and_json_without_code_fences(
    spark, odd_dir
):
    replies = {
        row["detail_id"]: row for row in collect_rows(steps.reply_texts(spark, odd_dir))
    }
    bodies = {
        call["detail_id"]: call["body"]
        for call in crawl.model_call_outcomes(load_tables(odd_dir))
    }
    valid_answers = crawl.get_valid_answers(load_tables(odd_dir))
    assert {
        detail_id: json.loads(replies[detail_id]["unfenced"])
        for detail_id in valid_answers
    } == valid_answers
    for detail_id in valid_answers:
        assert (
            replies[detail_id]["text"]
            == json.loads(bodies[detail_id])["candidates"][0]["content"]["parts"][0][
                "text"
            ]
        )


def test_encoded_listings_decode_to_stored_listings(spark, odd_dir):
    decoded = [
        as_listing(json.loads(row["msg_value"]))
        for row in collect_rows(steps.encoded_listings(spark, odd_dir))
    ]
    assert_same_rows(
        decoded,
        [
            select_fields(row, *LISTING_COLUMNS)
            for row in load_tables(odd_dir)["stored_listings"]
        ],
    )
