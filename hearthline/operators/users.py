"""Validate and flatten nested profile responses. Neither step shuffles, so both work in batch and streaming jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.functions.json_text import (
    LENIENT_JSON_OPTIONS,
    CORRUPT_RECORD_COLUMN,
    append_members,
    json_at,
    json_entries,
    json_member,
    json_skeleton,
    strict_json,
)
from hearthline.functions.text import is_non_empty
from hearthline.functions.times import SECOND_US, micros_between
from hearthline.operators.rows import with_computed_columns
from hearthline.schemas import PROFILE_DDL, USER_COLUMNS

RUN_DURATION_SECONDS = 180

# Required profile fields. Order matters: the first missing path is the one reported.
PROFILE_PATHS = (
    "name.first",
    "name.last",
    "gender",
    "location.street.number",
    "location.street.name",
    "location.city",
    "location.state",
    "location.country",
    "location.postcode",
    "email",
    "login.username",
    "dob.date",
    "phone",
    "registered.date",
    "picture.medium",
)


def extract_first_result(body: Column) -> Column:
    """Return the first element of a response's ``results`` as a string."""
    return json_at(body, "results", 0)


def _find_first_missing_path(paths: Column, skeleton: Column) -> Column:
    """Return the first path that is missing from a profile's JSON skeleton."""

    def get_member(parent: Column, key: Column) -> Column:
        last_match = F.try_element_at(
            F.filter(json_entries(parent), lambda entry: entry["key"] == key), F.lit(-1)
        )
        return last_match["value"]

    without_nulls = F.replace(skeleton, F.lit("null"), F.lit("true"))
    return F.get(
        F.filter(
            paths,
            lambda path: F.aggregate(
                F.split(path, r"\."), without_nulls, get_member
            ).isNull(),
        ),
        0,
    )


def is_within_run(run_seconds: int = RUN_DURATION_SECONDS) -> Column:
    """Check whether a request was made during its polling run, with inclusive bounds."""
    return micros_between(F.col("run_started_at"), F.col("requested_at")).between(
        0, run_seconds * SECOND_US
    )


def format_user_address(location: Column) -> Column:
    """Format a location as 'NUMBER STREET, CITY, STATE, COUNTRY', rendering null parts as 'None'."""
    parts = [location["street"]["number"], location["street"]["name"]]
    parts += [location["city"], location["state"], location["country"]]
    return F.format_string(
        "%s %s, %s, %s, %s", *[F.coalesce(part, F.lit("None")) for part in parts]
    )


def _with_profile(responses_df: DataFrame) -> DataFrame:
    """Add the body as ``compact`` JSON (null if malformed), its first ``result``, and the parsed ``profile``."""
    validated_df = with_computed_columns(
        responses_df, compact=strict_json(F.col("body"))
    )
    results_df = with_computed_columns(
        validated_df, result=extract_first_result(F.col("compact"))
    )
    return with_computed_columns(
        results_df,
        profile=F.from_json(
            "result",
            f"{PROFILE_DDL}, {CORRUPT_RECORD_COLUMN} string",
            LENIENT_JSON_OPTIONS,
        ),
    )


def _find_ambiguous_paths() -> Column:
    """Return the paths that may be missing, since a parsed profile cannot distinguish missing fields from nulls."""
    # A double-encoded JSON result also parses, but appears in the body with its quotes escaped.
    matches_schema = F.col("profile")[CORRUPT_RECORD_COLUMN].isNull() & F.col(
        "compact"
    ).contains(F.col("result"))
    null_paths = F.array_compact(
        F.array(*[F.when(F.isnull(f"profile.{path}"), path) for path in PROFILE_PATHS])
    )
    return F.when(matches_schema, null_paths).otherwise(F.lit(list(PROFILE_PATHS)))


def validate_responses(
    responses_df: DataFrame, run_seconds: int = RUN_DURATION_SECONDS
) -> DataFrame:
    """Add each response's ``result`` string and parsed ``profile``, or the ``reason`` to skip it.

    Required fields may be null but must be present. The few ambiguous responses are reparsed as JSON
    skeletons to identify their ``missing_path``.
    """
    in_run = is_within_run(run_seconds)
    is_ambiguous = F.size("doubts") > 0
    skeleton = F.col("skeleton")
    is_object = skeleton.startswith("{").eqNullSafe(True)
    df = with_computed_columns(
        _with_profile(responses_df), doubts=_find_ambiguous_paths()
    )
    df = with_computed_columns(
        df,
        skeleton=F.when(
            in_run & is_ambiguous, extract_first_result(json_skeleton(F.col("compact")))
        ),
    )
    df = with_computed_columns(
        df,
        missing_path=F.when(
            is_object, _find_first_missing_path(F.col("doubts"), skeleton)
        ),
    )
    reason = (
        F.when(~in_run, "outside_run")
        .when(F.col("body").isNull(), "no_body")
        .when(F.col("compact").isNull(), "malformed")
        .when(is_ambiguous & ~is_object, "no_result")
        .when(F.col("missing_path").isNotNull(), "missing_field")
    )
    return df.select(
        *responses_df.columns,
        "result",
        "profile",
        reason.alias("reason"),
        "missing_path",
    )


def get_skipped_responses(validated_df: DataFrame) -> DataFrame:
    return validated_df.dropna(subset="reason").select(
        "request_id", "feed_run_id", "reason", "missing_path", "body"
    )


def flatten_users(validated_df: DataFrame) -> DataFrame:
    """Flatten valid responses into the user columns plus ``country``."""
    profile = F.col("profile")
    return validated_df.where(F.col("reason").isNull()).select(
        "request_id",
        "feed_run_id",
        "requested_at",
        "result",
        profile["name"]["first"].alias("first_name"),
        profile["name"]["last"].alias("last_name"),
        profile["gender"].alias("gender"),
        format_user_address(profile["location"]).alias("address"),
        profile["location"]["postcode"].alias("postcode"),
        profile["email"].alias("email"),
        profile["login"]["username"].alias("username"),
        profile["dob"]["date"].alias("dob"),
        profile["phone"].alias("phone"),
        profile["registered"]["date"].alias("registered_date"),
        profile["picture"]["medium"].alias("picture"),
        profile["location"]["country"].alias("country"),
    )


def to_user_json() -> Column:
    """Serialize a ``flatten_users`` row's user fields to JSON, preserving nulls and the postcode's JSON type."""
    other_fields = F.struct(*[name for name in USER_COLUMNS if name != "postcode"])
    location = json_skeleton(json_at(F.col("result"), "location"))
    postcode = json_member(
        F.lit("postcode"), F.col("postcode"), json_at(location, "postcode")
    )
    return append_members(
        F.to_json(other_fields, {"ignoreNullFields": "false"}), F.array(postcode)
    )


def merge_profiles(profiles: DataFrame) -> DataFrame:
    """Merge ``get_latest_profiles`` results from different requests into one row per username."""
    agg_funcs = {"requests": F.sum, "first_seen": F.min, "last_seen": F.max}
    value_cols = [
        name for name in profiles.columns if name not in ("username", *agg_funcs)
    ]
    latest = F.max_by(F.struct(*value_cols), F.struct("last_seen", "request_id")).alias(
        "last"
    )
    merged_df = profiles.groupBy("username").agg(
        latest, *[func(name).alias(name) for name, func in agg_funcs.items()]
    )
    return merged_df.select(
        *[f"last.{name}" if name in value_cols else name for name in profiles.columns]
    )


def get_latest_profiles(
    users_df: DataFrame, columns: Sequence[str] = USER_COLUMNS
) -> DataFrame:
    """Return each non-empty username's latest profile and request ID, request count, and first and last seen times."""
    timestamp_cols = [
        F.col("requested_at").alias(name) for name in ("first_seen", "last_seen")
    ]
    valid_df = users_df.where(is_non_empty(F.col("username")))
    return merge_profiles(
        valid_df.select(
            *columns, F.lit(1).alias("requests"), *timestamp_cols, "request_id"
        )
    )
