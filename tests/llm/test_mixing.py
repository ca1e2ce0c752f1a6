import random
from collections import Counter
from itertools import cycle

import pyarrow.parquet as pq
import pytest

from hearthline.llm.mixing import mix_decisions, mix_documents
from hearthline.llm.queries import source_mix
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import collect_rows


def count_words(text):
    return len((text or "").encode().split())


def reference_targets(sizes, weights, budget):
    """Allocate the budget by weight, cap each source at twice its size, and redistribute the excess."""
    targets = {}
    while unallocated := [source for source in sizes if source not in targets]:
        remaining = budget * sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining
            * weights[source]
            / sum(weights[other] for other in unallocated)
            for source in unallocated
        }
        targets |= {
            source: 2 * sizes[source]
            for source in unallocated
            if shares[source] > 2 * sizes[source]
        } or shares
    return targets


def assert_valid_mix(actual, rows, budget):
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += count_words(text)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_targets(
        sizes, dict(zip(sorted_sources, cycle([3, 1, 2]))), budget
    )
    assert Counter((row["doc_id"], row["size"]) for row in actual) == Counter(
        (row[0], count_words(row[1])) for row in rows
    )
    for source, target in targets.items():
        source_rows = [row for row in actual if row["source"] == source]
        assert all(
            row["source_size"] == sizes[source]
            and row["target"] == pytest.approx(target)
            for row in source_rows
        )
        assert all(
            row["taken"] == row["copies"] * row["size"] and 0 <= row["copies"] <= 2
            for row in source_rows
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )


@pytest.fixture(scope="module")
def rows():
    """Build a skewed corpus in which one source is large enough to need boundary bucket refinement."""
    rng = random.Random(0)
    sources = (
        ["hot"] * 12_000 + ["Z", "é", "", None, "\U0001f600", "Ａ"] * 300 + ["tiny"]
    )
    regular_rows = [
        (doc_id, "w " * rng.randint(1, 9), None, source)
        for doc_id, source in enumerate(sources)
    ]
    edge_case_rows = [
        (-1, None, None, "blank"),
        (-2, " \t\x0b", None, "Z"),
        (-3, "a\xa0b c " * 20_000, None, "long"),
    ]
    return regular_rows + edge_case_rows + [(None, "no id", None, "hot")] * 2


@pytest.fixture(scope="module")
def decisions(spark, rows):
    decision_rows = collect_rows(
        mix_decisions(
            with_conflicting_columns(create_documents_df(spark, rows)),
            (3, 1, 2),
            [0.3, 1.5, 2.5],
        )
    )
    return {
        budget: [row for row in decision_rows if row["budget"] == budget]
        for budget in (0.3, 1.5, 2.5)
    }


@pytest.mark.parametrize("budget", [0.3, 1.5, 2.5])
def test_each_source_is_within_half_a_document_of_target(decisions, rows, budget):
    assert_valid_mix(decisions[budget], rows, budget)


def test_smaller_mix_is_subset_of_larger_mix(decisions):
    larger_mix_copies = {row["doc_id"]: row["copies"] for row in decisions[1.5]}
    assert all(
        row["copies"] <= larger_mix_copies[row["doc_id"]] for row in decisions[0.3]
    )


def test_mix_matches_decisions_regardless_of_partitioning(spark, rows, decisions):
    mixed_rows = collect_rows(
        mix_documents(
            with_conflicting_columns(create_documents_df(spark, rows[::-1], 7)),
            (3, 1, 2),
            1.5,
        )
    )
    expected = Counter(
        (row["doc_id"], copy + 1)
        for row in decisions[1.5]
        for copy in range(row["copies"])
    )
    assert Counter((row["doc_id"], row["epoch"]) for row in mixed_rows) == expected
    assert_conflicting_columns_preserved(mixed_rows)


def test_named_weights_exclude_unlisted_sources(spark):
    docs_df = create_documents_df(
        spark,
        [(doc_id, "w", None, ["a", "b", None][doc_id % 3]) for doc_id in range(300)],
    )
    totals_df = (
        mix_decisions(docs_df, {"a": 3, None: 1}, [0.4]).groupBy("source").sum("taken")
    )
    assert dict(totals_df.collect()) == {"a": 90, "b": 0, None: 30}


def test_sample_corpus_mix_meets_targets(spark, sample_dir):
    documents = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=["doc_id", "text", "lang", "source"]
    )
    assert_valid_mix(
        collect_rows(source_mix(spark, sample_dir)),
        [tuple(row.values()) for row in documents.to_pylist()],
        1.5,
    )


def test_empty_input_returns_empty_mix(spark):
    assert collect_rows(mix_decisions(create_documents_df(spark, []), (1,))) == []
