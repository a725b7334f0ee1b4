"""Test license template automata against regexes, and license name detection against SQL."""

from __future__ import annotations

import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from storyhour.llm import queries
from storyhour.llm.licenses import Automaton, scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    write_data_folder,
    collect_in_id_order,
    make_documents,
    generate_text,
    run_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
# software and associated documentation files (the "Software"), to deal in the Software without
# restriction, including without limitation the rights to use, copy, modify, merge, publish,
# distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
# Software is furnished to do so, subject to the following conditions: The above copyright notice
# and this permission notice shall be included in all copies or substantial portions of the
# Software."""

# Generates (template markup, equivalent regex) pairs over single-letter words.
_PARTS = st.recursive(
    st.sampled_from(
        [
            ("a ", "a"),
            ("b ", "b"),
            ('<<var;name="x";match="a|b c">>', "(?:a|bc)"),
            ('<<var;name="y";original="z";match=".+">>', ".{0,2}"),
        ]
    ),
    lambda parts: st.lists(parts, min_size=1, max_size=3).map(
        lambda inner: (
            f"<<beginOptional>>{''.join(markup for markup, _ in inner)}<<endOptional>>",
            f"(?:{''.join(pattern for _, pattern in inner)})?",
        )
    ),
    max_leaves=5,
)


@given(st.lists(_PARTS, max_size=4), st.text("abc", max_size=8))
def test_automaton_matches_equivalent_regex(parts, suffix):
    automaton = Automaton("c " + "".join(markup for markup, _ in parts), free_words=2)
    pattern = "c" + "".join(pattern for _, pattern in parts)
    text = f"c{suffix}"
    match_ends = [
        end for end in range(len(text)) if re.fullmatch(pattern, text[: end + 1])
    ]
    match = automaton.longest_match([letter.encode() for letter in text], 0)
    assert (match and match[0]) == max(match_ends, default=None)


@pytest.mark.parametrize(
    "markup",
    [
        "",
        "<<beginOptional>>a",
        "a<<endOptional>>",
        "<<beginOptional>>a<<endOptional>>",
        "<<x>>",
    ],
)
def test_rejects_malformed_templates(markup):
    with pytest.raises(ValueError):
        Automaton(markup, 3)


def test_scan_allows_variable_regions_but_requires_mandatory_text(spark):
    cases = {
        f"{generate_text(1, 40_000)} {MIT}": ["mit"],
        MIT.replace("Software is", "Materials are").upper(): ["mit"],
        MIT.replace("notice shall", "notice (including the next paragraph) shall"): [
            "mit"
        ],
        MIT.replace("notice shall", "notice (including the) shall"): [],
        MIT.replace("sublicense, ", ""): [],
        MIT.replace("is hereby", "is not hereby"): [],
        MIT.replace("documentation", generate_text(2, 30)): [],
        "Licensed under CC BY-NC 4.0.": ["cc-by", "cc-by-nc"],
        "the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
        "Apache Software License v2. All rights reserved": [
            "all-rights-reserved",
            "apache-2.0",
        ],
        generate_text(3, 500): [],
    }
    scanned_df = scan_licenses(with_conflicting_columns(make_documents(spark, cases)))
    assert collect_in_id_order(scanned_df, "labels") == list(cases.values())
    scores = collect_in_id_order(scanned_df, "score")
    assert 0 == scores[-1] < scores[-2] < 0.9 < scores[0] < 1
    assert collect_in_id_order(scanned_df, "matches")[0][0].first_word == 40_000
    assert set(collect_in_id_order(scanned_df, "scan")) == {"mine"}


def test_license_names_match_sql(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "cc cc by by CC_BY cc\x00by ccby",
        "MIT\nLICENSE; apache license. the gnu general public licenses",
        "émit license, mit\u00a0license, mit licenseé, permit license, mit 2 license",
        "gnu general gnu general public license apache",
    ]
    data_dir = write_data_folder(
        tmp_path, "documents", [*enumerate(texts), *[(None, "cc by")] * 2]
    )
    findings_df = queries.license_findings(spark, data_dir)
    assert_same_rows(
        findings_df.drop("labels", "score"),
        run_sql(data_dir, "documents", queries.LICENSE_NAMES_SQL),
    )
    for row in findings_df.filter("n_base > 0").collect():
        assert set(row.base_labels.split(",")) <= set(row.labels.split(","))
