"""Tests for model requests, retries and cached replies. The service replies and the API key are fake."""

import http.client
import io
import json
import urllib.error
import urllib.request
import urllib.response

import pytest

from hearthline.functions.prompts import PROMPT_PREFIX, PROMPT_SUFFIX
from hearthline.operators.crawl import listing_records, trace_runs
from hearthline.operators.live_model import LiveModelReader
from hearthline.operators.model_calls import ReplyLog
from hearthline.plans import attributes
from hearthline.plans.inputs import read_crawl
from hearthline.schemas import ATTRIBUTES
from hearthline.sources.model_service import (
    PLAYBACK_RETRY_POLICY,
    HttpModelClient,
    RetryPolicy,
)
from tests.brute_force import crawl
from tests.brute_force import pages as plain
from tests.odd_rows import response
from tests.support import assert_same_rows, load_tables, collect_rows


def test_request_embeds_full_markup_between_prompt_prefix_and_suffix(spark, data_dir):
    requested_pages = [
        page for page in load_tables(data_dir)["detail_pages"] if plain.gallery(page)
    ]
    requests = collect_rows(attributes.model_requests(spark, data_dir))
    markup_by_id = {
        page["detail_id"]: plain.block_markup(page) or "None"
        for page in requested_pages
    }
    assert {row["detail_id"]: row["markup"] for row in requests} == markup_by_id
    for row in requests:
        prompt = PROMPT_PREFIX + row["markup"] + PROMPT_SUFFIX
        assert json.loads(row["request"]) == {
            "contents": [{"parts": [{"text": prompt}]}]
        }
    assert all(name in PROMPT_SUFFIX for name in ATTRIBUTES)


@pytest.mark.parametrize(
    ("script", "endings", "waits"),
    [
        ([200], [200], []),
        ([429, 200], [429], []),
        ([503, TimeoutError(), 200], [503, "timeout", 200], [1, 2]),
        ([503, 503, 503, 200], [503, 503, 503], [1, 2]),
        (
            [http.client.RemoteDisconnected(), ConnectionRefusedError(), 500],
            ["disconnect", "connection", 500],
            [1, 2],
        ),
        ([urllib.error.URLError(TimeoutError()), 200], ["timeout", 200], [1]),
    ],
)
def test_retries_only_when_service_is_unavailable_or_unreachable(
    script, endings, waits
):
    def fake_client(request, attempt, timeout_s):
        assert timeout_s == 10
        if isinstance(script[attempt - 1], Exception):
            raise script[attempt - 1]
        return script[attempt - 1], "body"

    backoff_delays = []
    attempts = list(RetryPolicy(sleep=backoff_delays.append).call(fake_client, "{}"))
    assert [
        attempt.get("http_status", attempt.get("failure")) for attempt in attempts
    ] == endings
    assert backoff_delays == waits


def test_http_client_posts_json_with_api_key_and_returns_error_statuses(monkeypatch):
    def fake_urlopen(request, timeout):
        assert (request.method, request.get_header("X-api-key"), timeout) == (
            "POST",
            "not-a-real-key",
            10,
        )
        if request.data == b"busy":
            raise urllib.error.HTTPError(
                request.full_url, 503, "busy", {}, io.BytesIO(b"later")
            )
        return urllib.response.addinfourl(
            io.BytesIO(request.data), {}, request.full_url, 200
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    monkeypatch.setenv("MODEL_KEY", "not-a-real-key")
    client = HttpModelClient("https://model.example/generate", "MODEL_KEY")
    assert client("£", 1, 10) == (200, "£")
    assert client("busy", 1, 10) == (503, "later")


def test_playback_rerun_makes_no_new_calls(spark, odd_dir, tmp_path):
    def run_playback():
        outcomes = collect_rows(
            attributes.model_call_outcomes(spark, odd_dir, str(tmp_path))
        )
        return (
            outcomes,
            spark.read.parquet(f"{tmp_path}/replies", recursiveFileLookup=True).count(),
        )

    (first_outcomes, first_attempts), (second_outcomes, second_attempts) = (
        run_playback(),
        run_playback(),
    )
    assert_same_rows(second_outcomes, first_outcomes)
    assert second_attempts == first_attempts


def test_recorded_attributes_are_read_without_model_calls(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(
        ReplyLog, "call", lambda *_: pytest.fail("A client was called.")
    )
    actual = collect_rows(attributes.attributes_by_recorded_model(spark, odd_dir))
    assert_same_rows(
        actual, list(crawl.attributes_by_recorded_model(load_tables(odd_dir)))
    )


def test_identical_blocks_share_one_model_call(spark, odd_dir):
    call_count = spark.sparkContext.accumulator(0)
    body = response({"price": "£1"})

    def fake_client(request, attempt, timeout_s):
        call_count.add(1)
        return 200, body

    pages = [page for page in load_tables(odd_dir)["detail_pages"] if plain.block(page)]
    actual = collect_rows(
        attributes.attributes_by_live_model(spark, odd_dir, client=fake_client)
    )
    expected_fields = {"outcome": "ok"} | dict.fromkeys(ATTRIBUTES) | {"price": "£1"}
    assert_same_rows(
        actual, [{"detail_id": page["detail_id"]} | expected_fields for page in pages]
    )
    assert call_count.value == len(set(map(plain.block_markup, pages))) < len(pages)


def test_rerun_retries_only_unanswered_requests(spark, tmp_path):
    requests_df = spark.range(12).selectExpr(
        "id AS detail_id", "concat(IF(id < 4, 'hard', 'easy'), id) AS markup"
    )
    body = response({"price": "£1"})

    def run_model(hard_request_status):
        call_count = spark.sparkContext.accumulator(0)

        def fake_client(request, attempt, timeout_s):
            call_count.add(1)
            return hard_request_status if "hard" in request else 200, body

        reader = LiveModelReader(
            fake_client,
            str(tmp_path),
            concurrency=2,
            policy=PLAYBACK_RETRY_POLICY,
            calls_per_save=5,
        )
        outcomes = [
            row["outcome"]
            for row in collect_rows(reader.answers(requests_df).orderBy("detail_id"))
        ]
        return call_count.value, outcomes

    assert run_model(503) == (4 * 3 + 8, ["no_answer"] * 4 + ["ok"] * 8)
    assert all(
        len(list(batch_dir.glob("*.parquet"))) <= 2 for batch_dir in tmp_path.iterdir()
    )
    assert run_model(200) == (4, ["ok"] * 12)
    assert run_model(500) == (0, ["ok"] * 12)


def test_rerun_retries_request_after_invalid_reply(spark, tmp_path):
    requests_df = spark.range(1).selectExpr("id AS detail_id", "'block' AS markup")

    def run_and_get_outcome(body):
        return (
            LiveModelReader(lambda *_: (200, body), str(tmp_path), concurrency=1)
            .answers(requests_df)
            .first()["outcome"]
        )

    assert run_and_get_outcome(response("Sorry, here is some prose.")) == "bad_reply"
    assert run_and_get_outcome(response({"price": "£1"})) == "ok"


def test_extraction_calls_model_only_for_pages_that_produce_records(
    spark, sample_dir, tmp_path
):
    call_count = spark.sparkContext.accumulator(0)
    answer = {"price": "£1"}
    body = response(answer)
    tables = load_tables(sample_dir)

    def fake_client(request, attempt, timeout_s):
        call_count.add(1)
        return 200, body

    markup_by_id = {
        page["detail_id"]: plain.block_markup(page) for page in tables["detail_pages"]
    }
    cards = crawl.trace_cards(
        tables, lambda _: dict.fromkeys(markup_by_id, ("ok", answer))
    )
    sent_markups = [
        markup_by_id[card["detail_id"]] for card in cards if card["fate"] == "sent"
    ]
    records = collect_rows(
        listing_records(
            trace_runs(
                read_crawl(
                    spark, sample_dir, LiveModelReader(fake_client, str(tmp_path))
                )
            )
        )
    )
    assert [record["price"] for record in records] == ["£1"] * len(sent_markups)
    assert call_count.value == len(set(sent_markups)) < len(set(markup_by_id.values()))


def test_call_outcomes_accept_custom_client_and_retry_policy(spark, odd_dir):
    policy = RetryPolicy(attempts=2, sleep=lambda seconds: None)
    outcomes_df = attributes.model_call_outcomes(
        spark, odd_dir, client=lambda *_: (503, None), policy=policy
    )
    assert outcomes_df.select("outcome", "attempts").distinct().collect() == [
        ("exhausted", 2)
    ]
