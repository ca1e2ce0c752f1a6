import io
import random
import re
from collections import Counter, defaultdict
from contextlib import redirect_stdout

import pytest

from hearthline.llm import line_dedup
from hearthline.llm.line_dedup import (
    WILDCARD,
    TemplateRules,
    dedup_lines,
    recurring_templates,
    strip_boilerplate,
)
from hearthline.session import BROADCAST_ROWS, SLICE_ROWS
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows, settings

RULES = TemplateRules(min_documents=3)


def get_line_pattern(line):
    tokens = tuple(re.findall(r"\S+", line, re.ASCII))
    masked = tuple(
        WILDCARD if re.search("[0-9@]|://", token) else token for token in tokens
    )
    return tokens if set(masked) == {WILDCARD} else masked


def reference_dropped_lines(rows, rules):
    """Compute the indices of each document's dropped lines by brute force."""

    def get_vote_keys(pattern):
        return [
            (len(pattern), pattern[: rules.leading_tokens], *indexed_token)
            for indexed_token in enumerate(pattern)
        ]

    def get_template(line):
        pattern = get_line_pattern(line)
        sorted_votes = sorted(
            (votes[key] for key in get_vote_keys(pattern)), reverse=True
        )
        min_votes = (
            sorted_votes[-(-len(pattern) * rules.similarity_percent // 100) - 1]
            if pattern
            else 0
        )
        return tuple(
            key[-1] if votes[key] >= min_votes else WILDCARD
            for key in get_vote_keys(pattern)
        )

    patterns = {get_line_pattern(line) for _, text in rows for line in text.split("\n")}
    votes = Counter(key for pattern in patterns for key in get_vote_keys(pattern))
    texts_by_template = defaultdict(dict)
    for _, text in sorted(rows):
        for template in filter(None, map(get_template, text.split("\n"))):
            texts_by_template[template].setdefault(text)
    long_templates = {
        get_template(" ".join(pattern))
        for pattern in patterns
        if len(pattern) - pattern.count(WILDCARD) >= rules.long_words
    }
    first_text_by_template = {
        template: next(iter(texts))
        for template, texts in texts_by_template.items()
        if len(texts) >= rules.min_documents
        or (template in long_templates and len(texts) >= rules.long_documents)
    }
    return {
        doc_id: [
            line_index
            for line_index, template in enumerate(map(get_template, text.split("\n")))
            if template in first_text_by_template
            and not (rules.keep_first and first_text_by_template[template] == text)
        ]
        for doc_id, text in rows
    }


@pytest.mark.parametrize(
    ("rules", "thresholds"),
    [
        (RULES, {}),
        (
            TemplateRules(1, 50, 4, keep_first=False),
            {BROADCAST_ROWS.key: 0, SLICE_ROWS.key: 3},
        ),
    ],
)
def test_dropped_lines_match_brute_force_on_random_input(spark, rules, thresholds):
    rng = random.Random(0)
    tokens = ["a", "a", "a", "b", "b", "c", "d", "é", "7", "x@y", "\t", ""]

    def generate_line():
        return " ".join(rng.choices(tokens, k=rng.randint(0, 9)))

    rows = [
        (doc_id, "\n".join(generate_line() for _ in range(rng.randint(1, 8))))
        for doc_id in range(250)
    ]
    with settings(spark, thresholds):
        actual = {
            row["doc_id"]: row
            for row in collect_rows(
                dedup_lines(create_documents_df(spark, rows), rules)
            )
        }
    expected = reference_dropped_lines(rows, rules)
    assert {doc_id: row["dropped_lines"] for doc_id, row in actual.items()} == expected
    for doc_id, text in rows:
        retained_lines = [
            line
            for line_index, line in enumerate(text.split("\n"))
            if line_index not in expected[doc_id]
        ]
        assert actual[doc_id]["text"] == "\n".join(retained_lines)


def test_dedup_threshold_is_two_documents_for_long_lines_and_ten_for_short(spark):
    cases = [(60, 2, True), (11, 7, True), (5, 2, True), (4, 9, False), (4, 10, True)]
    lines = [
        (generate_text(str(case), case[0]), case[2] and copy_index > 0)
        for case in cases
        for copy_index in range(case[1])
    ]
    lines += [
        (f"{generate_text('template', 12)} {suffix}", suffix == "two")
        for suffix in ("one", "two")
    ]
    lines += [("Total 1 2 3 4 5", False), ("Total 6 7 8 9 0", False)]
    rows = [
        (doc_id, f"{generate_text(doc_id, 20)}\n{line}")
        for doc_id, (line, _) in enumerate(lines)
    ]
    actual = dict(
        dedup_lines(create_documents_df(spark, rows))
        .select("doc_id", "dropped_lines")
        .collect()
    )
    assert actual == {
        doc_id: [1] if is_dropped else []
        for doc_id, (_, is_dropped) in enumerate(lines)
    }


@pytest.mark.parametrize("rules", [RULES, TemplateRules(0, 60, 3)])
def test_mixed_small_and_large_leaves_match_brute_force(spark, rules):
    rng = random.Random(1)

    def generate_line():
        tokens = ["a", "a", "a", "b", "c", "7", generate_text(rng.random(), 1)]
        return " ".join(rng.choices(tokens, k=rng.randint(1, 8)))

    rows = [
        (doc_id, "\n".join(generate_line() for _ in range(4))) for doc_id in range(200)
    ]
    with settings(spark, {SLICE_ROWS.key: 100 if rules.leading_tokens else 500}):
        actual = (
            dedup_lines(create_documents_df(spark, rows), rules)
            .select("doc_id", "dropped_lines")
            .collect()
        )
    assert dict(actual) == reference_dropped_lines(rows, rules)


def test_small_leaves_shuffle_whole_lines_instead_of_tokens(spark, monkeypatch):
    shuffle_inputs = []
    original_materialize = line_dedup.materialize

    def materialize_spy(df):
        plan = io.StringIO()
        with redirect_stdout(plan):
            df.explain("formatted")
        shuffle_inputs.extend(re.findall(r"\) Exchange\nInput.*", plan.getvalue()))
        return original_materialize(df)

    monkeypatch.setattr(line_dedup, "materialize", materialize_spy)
    with settings(
        spark, {BROADCAST_ROWS.key: 0, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        actual = (
            dedup_lines(create_documents_df(spark, posts()), RULES)
            .select("doc_id", "dropped_lines")
            .collect()
        )
    assert dict(actual) == reference_dropped_lines(posts(), RULES)
    assert any("pattern#" in columns for columns in shuffle_inputs)
    assert not any("position#" in columns for columns in shuffle_inputs)


def posts():
    names = "alice bob carol dave erin".split()
    template = (
        "Posted by {} in the forum\n{}\n\nPage {} of 9, see https://example.org/{}\r"
    )
    return [
        (doc_id, template.format(name, generate_text(name, 20), doc_id, name))
        for doc_id, name in enumerate(names)
    ]


def test_variable_fields_become_wildcards(spark):
    actual = recurring_templates(create_documents_df(spark, posts()), RULES).collect()
    assert sorted(actual) == [
        ("Page <*> of <*> see <*>", 5, 5),
        ("Posted by <*> in the forum", 5, 5),
    ]


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(generate_text(seed, 5) for seed in range(20_000))
    unchanged = [
        (10, None),
        (11, ""),
        (12, "again\nagain\nagain\nagain"),
        *[(13, "a copied text")] * 2,
    ]
    unchanged += [
        (14, "a copied text"),
        (15, "a copied text"),
        (16, "1 2"),
        (17, "3 4"),
        (18, "5 6"),
        posts()[0],
    ]
    footer = "Posted by zed in the forum"
    rows = [
        *unchanged,
        *posts()[1:],
        (None, f"no id\n{footer}"),
        (20, footer),
        (21, f"{long_text}\n{footer}"),
    ]
    actual = collect_rows(
        strip_boilerplate(
            with_conflicting_columns(create_documents_df(spark, rows)), RULES
        )
    )
    stripped = [(doc_id, text.split("\n")[1] + "\n") for doc_id, text in posts()[1:]]
    expected = [*unchanged, *stripped, (None, "no id"), (21, long_text)]
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(expected)
    assert_conflicting_columns_preserved(actual)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(dedup_lines(create_documents_df(spark, []))) == []
