"""Row-by-row reference implementations of the user profile jobs."""

import re
from collections import Counter
from datetime import date

from hearthline.schemas import USER_COLUMNS
from tests.brute_force.common import (
    INVALID,
    as_text,
    group_by,
    deduplicate,
    select_fields,
    parse_json_strict,
)

USER_FIELD_PATHS = {
    "first_name": "name.first",
    "last_name": "name.last",
    "gender": "gender",
    "number": "location.street.number",
    "street": "location.street.name",
    "city": "location.city",
    "state": "location.state",
    "country": "location.country",
    "postcode": "location.postcode",
    "email": "email",
    "username": "login.username",
    "dob": "dob.date",
    "phone": "phone",
    "registered_date": "registered.date",
    "picture": "picture.medium",
}


def _validate_response(response):
    if (
        not 0
        <= (response["requested_at"] - response["run_started_at"]).total_seconds()
        <= 180
    ):
        return {"reason": "outside_run"}
    body = parse_json_strict(response["body"])
    if body is INVALID:
        return {"reason": "no_body" if response["body"] is None else "malformed"}
    results = body.get("results") if isinstance(body, dict) else None
    if not (isinstance(results, list) and results and isinstance(results[0], dict)):
        return {"reason": "no_result"}
    user = {}
    for name, path in USER_FIELD_PATHS.items():
        node = results[0]
        for key in path.split("."):
            if not isinstance(node, dict) or key not in node:
                return {"reason": "missing_field", "missing_path": path}
            node = node[key]
        user[name] = as_text(node)
    return user | {
        "address": "{number} {street}, {city}, {state}, {country}".format(**user)
    }


def _validate_responses(tables):
    responses = deduplicate(tables["user_responses"], "request_id")
    return [
        row | {"reason": None, "missing_path": None} | _validate_response(row)
        for row in responses
    ]


def _group_by_username(tables):
    users = [row for row in _validate_responses(tables) if row.get("username")]
    return group_by(
        sorted(users, key=lambda row: (row["requested_at"], row["request_id"])),
        "username",
    ).values()


def user_feed(tables):
    return [
        select_fields(row, "request_id", *USER_COLUMNS)
        for row in _validate_responses(tables)
        if not row["reason"]
    ]


def user_response_rejects(tables):
    columns = ("request_id", "feed_run_id", "reason", "missing_path", "body")
    return [
        select_fields(row, *columns)
        for row in _validate_responses(tables)
        if row["reason"]
    ]


def user_directory(tables):
    for rows in _group_by_username(tables):
        stats = {
            "requests": len(rows),
            "first_seen": rows[0]["requested_at"],
            "last_seen": rows[-1]["requested_at"],
        }
        yield select_fields(rows[-1], *USER_COLUMNS) | stats


def _day(text):
    try:
        return (
            date.fromisoformat(text[:10])
            if re.match(r"\d{4}-\d\d-\d\d", text or "", re.ASCII)
            else None
        )
    except ValueError:
        return None


def user_cohorts(tables):
    cohort_counts = Counter()
    country_counts = Counter()
    for *_, user in _group_by_username(tables):
        dob = _day(user["dob"])
        registered = _day(user["registered_date"])
        if dob and registered and dob <= registered:
            age = (
                registered.year
                - dob.year
                - ((registered.month, registered.day) < (dob.month, dob.day))
            )
            country = "unknown" if user["country"] is None else user["country"]
            cohort_counts[country, registered.year, age // 10 * 10] += 1
            country_counts[country] += 1
    for (country, year, age), n_users in cohort_counts.items():
        share = n_users / country_counts[country]
        yield {
            "country": country,
            "registered_year": year,
            "age_from": age,
            "users": n_users,
            "country_share": share,
        }
