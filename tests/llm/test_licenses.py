import re
from collections import Counter

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from hearthplan.llm.license_rules import RULES, parse_rules
from hearthplan.llm.licenses import scan_licenses
from hearthplan.llm.queries import license_scan
from hearthplan.llm.queries_sql import LICENSE_BASE_PHRASES_SQL
from tests.llm.corpora import create_df, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, run_sql

# Synthetic license notices used as test data; none of them applies to this file.
NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2"],
    "Apache-licensed": ["apache"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
    "https://creativecommons.org/licenses/by-nc-nd/3.0/": ["cc-by-nc-nd"],
    "Creative Commons Attribution-ShareAlike": ["cc-by-sa"],
    "under the GNU General Public License, version 3.": ["gpl-3"],
    "GNU Lesser General Public License v2.1 or later": ["lgpl-2.1+"],
    "GNU General Public License as published by the Free Software Foundation;\n * either version 2 of the License,"
    " or (at your option) any later version": ["gpl-2+"],
    "Dual: AGPLv3 / BSD 3-Clause": ["agpl-3", "bsd-3-clause"],
    "Tous droits réservés.": ["all-rights-reserved"],
    "This is not licensed under the MIT license. All rights reserved.": [
        "all-rights-reserved"
    ],
    "Please submit license papers; cc by Monday. It took artistic license.": [],
    "thunder the mit licenseé": [],
}


def test_assigns_most_specific_labels_regardless_of_notice_position(either_spark):
    filler = generate_text(1, 30_000)
    rows = [
        (n, f"{padding}{notice}{padding}")
        for n, notice in enumerate(NOTICES)
        for padding in ("", "\nka lo\n")
    ]
    for row in scan_licenses(
        create_df(either_spark, [*rows, (0, f"{filler} {rows[0][1]}")])
    ).collect():
        assert row.licenses == list(NOTICES.values())[row.doc_id], row.text[-200:]
        assert (row.confidence > 0) == bool(row.licenses)


def test_suppresses_overlapping_matches_by_containment_then_priority(spark):
    rules = parse_rules(
        "first <b> c\nsecond a <b>\nthird c <d>\nlong <x> b c y\nlast <d> e", 1.0
    )
    scanned = scan_licenses(
        create_df(spark, [(1, "a b c d e"), (2, "x b c y"), (3, "a b z c d")]), rules
    ).collect()
    assert [row.licenses for row in scanned] == [
        ["first", "last"],
        ["long"],
        ["second", "third"],
    ]
    assert [
        (detection.first_word, detection.suppressed)
        for detection in scanned[0].detections
    ] == list(enumerate([True, False, True, False]))


def test_keyword_prefilter_preserves_all_rule_matches(spark):
    texts = set()
    for rule in RULES:

        @given(st.from_regex(rule.pattern, fullmatch=True))
        @settings(
            max_examples=5,
            database=None,
            phases=[Phase.generate],
            suppress_health_check=list(HealthCheck),
        )
        def collect_examples(text):
            texts.add(text)

        collect_examples()
    patterns = [re.compile(f" (?:{rule.pattern})(?= )") for rule in RULES]
    matched_rules = set()
    for row in scan_licenses(create_df(spark, enumerate(texts))).collect():
        expected = Counter(
            index
            for index, pattern in enumerate(patterns)
            for _ in pattern.finditer(f" {row.text} ")
        )
        assert (
            Counter(detection.rule for detection in row.detections) == expected
        ), row.text
        matched_rules.update(expected)
    assert (
        len(matched_rules) == len({rule.pattern for rule in RULES}) == len(RULES) > 200
    )


@pytest.mark.parametrize("tables", ["supplied", "odd"])
def test_query_base_phrase_counts_match_reference_sql(spark, folders, tmp_path, tables):
    mixed_notices = "cc by nc CC_BY_NC-SA; not released under the MIT license, apache license version 2.0 cc by"
    rows = [
        *make_edge_case_rows(),
        *enumerate(NOTICES),
        (50, mixed_notices),
        (51, "nc"),
    ]
    create_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    data_dir = folders["supplied"] if tables == "supplied" else str(tmp_path)
    scanned_df = license_scan(spark, data_dir)
    assert_same_rows(
        scanned_df.drop("labels", "score"), run_sql(LICENSE_BASE_PHRASES_SQL, data_dir)
    )
    for row in scanned_df.filter("n_base > 0").collect():
        assert (
            set(row.base_labels.split(",")) <= set(row.labels.split(","))
            and 0 < row.score <= 1
        )
