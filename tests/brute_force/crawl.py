"""Sequential reference implementations of the model call and crawl run jobs."""

import hashlib
from collections import Counter

from hearthline.schemas import ATTRIBUTES, LISTING_COLUMNS
from tests.brute_force import pages
from tests.brute_force.common import (
    INVALID,
    as_listing,
    to_stored_listing,
    as_text,
    group_by,
    lower,
    select_fields,
    refusal,
    parse_json_strict,
    trim,
)


def model_call_outcomes(tables):
    for detail_id, rows in group_by(tables["model_replies"], "detail_id").items():
        replies = {row["attempt"]: row for row in rows}
        statuses = {
            attempt: replies.get(attempt, {}).get("http_status")
            for attempt in (1, 2, 3)
        }
        last_attempt = next(
            (
                attempt
                for attempt, status in statuses.items()
                if status not in (None, 503)
            ),
            3,
        )
        yield {
            "detail_id": detail_id,
            "outcome": {200: "answered", 503: "exhausted", None: "exhausted"}.get(
                statuses[last_attempt], "refused"
            ),
            "attempts": last_attempt,
            "last_status": statuses[last_attempt],
            "waited_s": {1: 0, 2: 1, 3: 3}[last_attempt],
            "body": (
                replies[last_attempt]["body"] if statuses[last_attempt] == 200 else None
            ),
        }


def _parse_answer(call):
    if call["outcome"] != "answered":
        return "no_answer", None
    node = parse_json_strict(call["body"])
    for key in ("candidates", 0, "content", "parts", 0, "text"):
        children = (
            dict(enumerate(node))
            if isinstance(node, list)
            else node if isinstance(node, dict) else {}
        )
        node = children.get(key)
    parsed = (
        parse_json_strict("".join("".join(node.split("```json\n")).split("\n```")))
        if isinstance(node, str)
        else INVALID
    )
    if parsed is INVALID:
        return "bad_reply", None
    return ("ok", parsed) if isinstance(parsed, dict) else ("no_answer", None)


def answers(tables):
    return {
        call["detail_id"]: _parse_answer(call) for call in model_call_outcomes(tables)
    }


def get_valid_answers(tables):
    return {
        detail_id: answer
        for detail_id, (outcome, answer) in answers(tables).items()
        if outcome == "ok"
    }


def _extract_attributes(answer):
    return {name: as_text((answer or {}).get(name)) for name in ATTRIBUTES}


def model_attributes(tables):
    for detail_id, (outcome, answer) in answers(tables).items():
        keys = None if answer is None else sorted(answer)
        yield {
            "detail_id": detail_id,
            "outcome": outcome,
            "reply_keys": keys,
        } | _extract_attributes(answer)


def model_rule_agreement(tables):
    valid_answers = get_valid_answers(tables)
    rule_rows = [
        row
        for row in pages.attributes_by_rules(tables)
        if row["detail_id"] in valid_answers
    ]
    for name in ATTRIBUTES:
        counts = dict.fromkeys(
            ("agree", "differ", "model_only", "rules_only", "both_blank"), 0
        )
        for row in rule_rows:
            model_value = lower(
                trim(as_text(valid_answers[row["detail_id"]].get(name)))
            )
            rule_value = lower(trim(row[name]))
            if model_value and rule_value:
                counts["agree" if model_value == rule_value else "differ"] += 1
            else:
                counts[
                    (
                        "model_only"
                        if model_value
                        else "rules_only" if rule_value else "both_blank"
                    )
                ] += 1
        non_blank_count = len(rule_rows) - counts["both_blank"]
        yield {
            "attribute": name,
            "pages": len(rule_rows),
            **counts,
            "agreement": counts["agree"] / non_blank_count if non_blank_count else None,
        }


def model_answer_cache(tables):
    valid_answers = get_valid_answers(tables)
    for markup, fetches in group_by(
        filter(pages.block, tables["detail_pages"]), pages.block_markup
    ).items():
        ids = [
            page["detail_id"]
            for page in sorted(
                fetches, key=lambda page: (page["fetched_at"], page["detail_id"])
            )
        ]
        first_answered_id = next(
            (detail_id for detail_id in ids if detail_id in valid_answers), None
        )
        yield {
            "block_hash": hashlib.sha256(markup.encode()).hexdigest(),
            "fetches": len(ids),
            "first_fetched_at": min(page["fetched_at"] for page in fetches),
            "answer_detail_id": first_answered_id,
            "calls_saved": (
                0
                if first_answered_id is None
                else len(ids) - ids.index(first_answered_id) - 1
            ),
        } | _extract_attributes(valid_answers.get(first_answered_id))


def search_page_status(tables):
    sorted_pages = sorted(tables["search_pages"], key=lambda page: page["search_id"])
    latest_fetches = {(page["run_id"], page["page_num"]): page for page in sorted_pages}
    for run in tables["crawl_runs"]:
        pagination_ended = False
        for page_num in range(1, 6):
            page = latest_fetches.get((run["run_id"], page_num))
            if page is None or page["html"] is None:
                status = "failed" if page else "missing"
            else:
                status = "results" if pages.container(page) else "no_results"
            pagination_ended |= status == "no_results"
            yield {
                "run_id": run["run_id"],
                "page_num": page_num,
                "search_id": page and page["search_id"],
                "status": status,
                "used": status == "results" and not pagination_ended,
            }


def trace_cards(tables, read_answers=answers):
    search_pages_by_id = {page["search_id"]: page for page in tables["search_pages"]}
    sorted_pages = sorted(tables["detail_pages"], key=lambda page: page["detail_id"])
    latest_details = {(page["run_id"], page["url"]): page for page in sorted_pages}
    answers_by_id = read_answers(tables)
    for page in (page for page in search_page_status(tables) if page["used"]):
        page_aborted = False
        for card in pages.cards(search_pages_by_id[page["search_id"]]):
            detail = latest_details.get((page["run_id"], card["link"]))
            media = pages.extract_media(detail) if detail else {"error": "no_detail"}
            outcome, answer = answers_by_id.get(
                detail and detail["detail_id"], (None, None)
            )
            error = media["error"] or ("bad_reply" if outcome == "bad_reply" else None)
            error = error if card["complete"] else "bad_card"
            status = "failed" if error else "skipped" if page_aborted else "sent"
            page_aborted |= status == "failed"
            result = {
                "detail_id": detail and detail["detail_id"],
                "answer": answer,
                "error": error,
                "fate": status,
            }
            yield page | card | media | result


def card_outcomes(tables):
    columns = ("run_id", "page_num", "card_pos", "link", "detail_id", "error", "fate")
    return [select_fields(card, *columns) for card in trace_cards(tables)]


def _build_records(tables, lenient, read_answers=answers):
    seq_by_run = Counter()
    for card in trace_cards(tables, read_answers):
        if card["fate"] == "sent" or (lenient and card["fate"] == "skipped"):
            fields = select_fields(card, "address", "title", "link", "pictures") | (
                card["answer"] or {}
            )
            if card["floor_plan"] is not None and (
                lenient or card["answer"] is not None
            ):
                fields["floor_plan"] = card["floor_plan"]
            seq_by_run[card["run_id"]] += 1
            position = {
                "run_id": card["run_id"],
                "seq": seq_by_run[card["run_id"]],
            } | select_fields(card, "page_num", "card_pos")
            yield position | as_listing(fields) | (
                {"recovered": card["fate"] == "skipped"} if lenient else {}
            )


def listing_extraction(tables):
    return list(_build_records(tables, lenient=False))


def listing_extraction_by_rules(tables):
    rule_answers = {
        row["detail_id"]: ("ok", row) for row in pages.attributes_by_rules(tables)
    }
    return list(
        _build_records(tables, lenient=False, read_answers=lambda _: rule_answers)
    )


def listing_extraction_lenient(tables):
    return list(_build_records(tables, lenient=True))


def listing_extraction_resume(tables):
    records_by_run = group_by(listing_extraction(tables), "run_id")
    for run in tables["crawl_runs"]:
        records = records_by_run[run["run_id"]]
        yield {
            "run_id": run["run_id"],
            "messages": len(records),
            "links": len({record["link"] for record in records} - {None}),
            "priced": sum(bool(record["price"]) for record in records),
        }


def run_snapshot_export(tables):
    records_by_run = group_by(listing_extraction(tables), "run_id")
    for run in (run for run in tables["crawl_runs"] if run["finished_at"]):
        links = [record["link"] for record in records_by_run[run["run_id"]]]
        yield {
            "run_id": run["run_id"],
            "snapshot_name": f"listings_data_{run['finished_at']:%d-%m-%Y_%H-%M-%S}",
            "records": len(links),
            "links": len(set(links) - {None}),
            "pictures": sum(
                len(record["pictures"] or [])
                for record in records_by_run[run["run_id"]]
            ),
            "first_link": links[0] if links else None,
            "last_link": links[-1] if links else None,
        }


def crawl_to_store(tables):
    start_times = {run["run_id"]: run["started_at"] for run in tables["crawl_runs"]}
    store = {
        row["link"]: select_fields(row, *LISTING_COLUMNS) | {"run_id": None}
        for row in tables["stored_listings"]
    }
    for record in sorted(
        listing_extraction(tables),
        key=lambda row: (start_times[row["run_id"]], row["run_id"], row["seq"]),
    ):
        if not refusal(record):
            store[record["link"]] = to_stored_listing(record) | select_fields(
                record, "run_id"
            )
    return store.values()


def recrawl_queue(tables):
    start_times = {run["run_id"]: run["started_at"] for run in tables["crawl_runs"]}
    for link, cards in group_by(trace_cards(tables), "link").items():
        cards_by_run = group_by(cards, "run_id")
        successful_run_ids = {
            card["run_id"]
            for card in cards
            if card["fate"] == "sent" and card["answer"] is not None
        }
        latest_run_id = max(
            cards_by_run, key=lambda run_id: (start_times[run_id], run_id)
        )
        if link is not None and latest_run_id not in successful_run_ids:
            first_card = cards_by_run[latest_run_id][0]
            yield {
                "link": link,
                "run_id": latest_run_id,
                "reason": first_card["error"]
                or ("skipped" if first_card["fate"] == "skipped" else "no_answer"),
                "failed_runs": len(cards_by_run) - len(successful_run_ids),
                "last_success_at": max(
                    (start_times[run_id] for run_id in successful_run_ids), default=None
                ),
            }


def crawl_run_report(tables):
    place_names = {
        row["location_id"]: row["place_name"] for row in tables["search_locations"]
    }
    pages_by_run = group_by(search_page_status(tables), "run_id")
    cards_by_run = group_by(trace_cards(tables), "run_id")
    for run in tables["crawl_runs"]:
        cards = cards_by_run[run["run_id"]]
        yield {
            "run_id": run["run_id"],
            "place_name": place_names.get(run["location_id"]),
            "duration_s": run["finished_at"]
            and (run["finished_at"] - run["started_at"]).total_seconds(),
            "pages_used": sum(page["used"] for page in pages_by_run[run["run_id"]]),
            "pages_failed": sum(
                page["status"] == "failed" for page in pages_by_run[run["run_id"]]
            ),
            "cards": len(cards),
            **{
                status: sum(card["fate"] == status for card in cards)
                for status in ("sent", "failed", "skipped")
            },
            "without_attributes": sum(
                card["fate"] == "sent" and card["answer"] is None for card in cards
            ),
        }


def detail_page_scan(tables):
    fetches = group_by(
        tables["detail_pages"], lambda page: (page["run_id"], page["url"])
    )
    card_counts = Counter(
        (card["run_id"], card["link"])
        for card in trace_cards(tables)
        if card["complete"]
    )
    for (run_id, url), card_count in card_counts.items():
        latest_fetch = max(
            fetches[run_id, url], key=lambda page: page["detail_id"], default={}
        )
        status = (
            "missing"
            if not latest_fetch
            else "failed" if latest_fetch["html"] is None else "loaded"
        )
        counts = {
            "run_id": run_id,
            "url": url,
            "cards": card_count,
            "fetches": len(fetches[run_id, url]),
        }
        fetch_metadata = {
            "detail_id": latest_fetch.get("detail_id"),
            "fetched_at": latest_fetch.get("fetched_at"),
        }
        yield counts | fetch_metadata | {
            "status": status,
            "html": latest_fetch.get("html"),
        }


def attributes_by_recorded_model(tables):
    recorded_answers = answers(tables)
    for page in filter(pages.block, tables["detail_pages"]):
        outcome, answer = recorded_answers.get(page["detail_id"], ("no_answer", None))
        yield {
            "detail_id": page["detail_id"],
            "outcome": outcome,
        } | _extract_attributes(answer)


def late_crawl_corrections(tables):
    finish_times = {run["run_id"]: run["finished_at"] for run in tables["crawl_runs"]}
    run_by_detail_id = {
        page["detail_id"]: page["run_id"] for page in tables["detail_pages"]
    }

    def is_on_time(row):
        finished_at = finish_times.get(
            row["run_id"] if "run_id" in row else run_by_detail_id.get(row["detail_id"])
        )
        return finished_at and row.get("fetched_at", row.get("sent_at")) <= finished_at

    def index_by_card(records):
        key_columns = ("run_id", "page_num", "card_pos")
        return {
            tuple(select_fields(record, *key_columns).items()): select_fields(
                record, *LISTING_COLUMNS
            )
            for record in records
        }

    on_time_tables = {
        name: list(filter(is_on_time, tables[name]))
        for name in ("search_pages", "detail_pages", "model_replies")
    }
    old = index_by_card(listing_extraction(tables | on_time_tables))
    new = index_by_card(listing_extraction(tables))
    for card_key, listing in (old | new).items():
        change = "unchanged" if old.get(card_key) == listing else "changed"
        yield dict(card_key) | {
            "change": (
                "withdrawn"
                if card_key not in new
                else change if card_key in old else "added"
            )
        } | listing
