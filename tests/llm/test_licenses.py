import random

import pytest

from hearthline.llm.licenses import find_matching_blocks, scan_licenses
from tests.llm.support import (
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_rows


@pytest.mark.parametrize("percent", [50, 85, 100])
def test_candidate_filters_keep_all_blocks_meeting_threshold(spark, percent):
    rng = random.Random(percent)
    vocabulary = [f"w{i}" for i in range(25)]

    def sample_words(count):
        return rng.choices(vocabulary, [1 / (rank + 1) for rank in range(25)], k=count)

    templates = [sample_words(rng.randint(1, 12)) for _ in range(12)]
    texts = [sample_words(rng.randint(0, 90)) for _ in range(150)]
    stride = max(map(len, templates))
    expected = {
        (doc_id, start, template_id): overlap / len(set(template))
        for doc_id, text in enumerate(texts)
        for start in range(0, len(text), stride)
        for template_id, template in enumerate(templates)
        if 100 * (overlap := len(set(template) & set(text[start : start + 2 * stride])))
        >= percent * len(set(template))
    }
    docs = create_documents_df(spark, list(enumerate(map(" ".join, texts))))
    actual = collect_rows(
        find_matching_blocks(
            docs, [("label", " ".join(template)) for template in templates], percent
        )
    )
    assert {
        (row["doc_id"], row["start_word"], row["template"]): row["containment"]
        for row in actual
    } == expected
    assert len(actual) == len(expected) > 100


def test_scan_handles_phrases_templates_and_edge_cases(spark):
    edited_mit_notice = (
        "# PERMISSION is hereby given, free of charge,\n# to anyone obtaining a copy of this software\n"
        "# and any associated documentation files"
    )
    cases = [
        (0, None, (0, 0, None, None, "", "", 0.0)),
        (1, "", (0, 0, None, None, "", "", 0.0)),
        (
            2,
            "All Rights\nReserved. CC-BY, cc_by!",
            (7, 3, 0, 5, "cc-by,reserved", "cc-by,reserved", 1.0),
        ),
        (
            3,
            "acc by, cc\xa0by, general publİc license",
            (6, 0, None, None, "", "", 0.0),
        ),
        (
            4,
            "the GNU Lesser General Public License",
            (6, 1, 3, 3, "gpl", "gpl,lgpl", 1.0),
        ),
        (
            5,
            f"{generate_text(5, 55)} {edited_mit_notice}",
            (75, 0, None, None, "", "mit", 17 / 19),
        ),
        (6, "under the BSD license", (4, 0, None, None, "", "", 0.0)),
        (
            7,
            f"{generate_text(7, 100_000, 'cc')} cc by",
            (100_002, 1, 100_000, 100_000, "cc-by", "cc-by", 1.0),
        ),
        (8, "Mozilla Public License", (3, 0, None, None, "", "mpl", 1.0)),
        (8, "no notice under this id", (5, 0, None, None, "", "", 0.0)),
        *[(None, "Apache License, Version 2.0", (5, 0, None, None, "", "apache", 1.0))]
        * 2,
    ]
    result_df = scan_licenses(
        with_conflicting_columns(
            create_documents_df(spark, [case[:2] for case in cases])
        )
    )
    assert not any(
        name in get_physical_plan(result_df)
        for name in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )
    expected = [(doc_id, *result) for doc_id, _, result in cases]
    assert sorted(map(tuple, result_df.collect()), key=str) == sorted(expected, key=str)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(scan_licenses(create_documents_df(spark, []))) == []
