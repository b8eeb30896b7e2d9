"""Tests for license detection. The notices and copyright lines here are synthetic test data."""

import random
from collections import Counter
from itertools import accumulate, combinations, pairwise

import pytest

from tests.llm import corpora
from tests.llm.corpora import make_documents_df, generate_text
from tripmart.llm import plans
from tripmart.llm.license_templates import TEMPLATES
from tripmart.llm.licenses import UNIDENTIFIED, find_licenses

FULL_TEXTS = dict(reversed(TEMPLATES))
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def as_comment(text):
    return (
        "/*\n"
        + "".join(f" * {line}\r\n" for line in text.splitlines())
        + " */\nint main() {}"
    )


def brute_force_matches(lines, templates, min_dice):
    """Match every word span against every template without pruning, preferring whole lines."""
    words = " ".join(lines).split()
    word_offsets = [0, *accumulate(len(word) + 1 for word in words)]
    line_bounds = {0, *accumulate(len(line.split()) for line in lines)}
    candidates, selected = [], []
    for first, last in combinations(range(len(word_offsets)), 2):
        bigrams = Counter(pairwise(words[first:last]))
        splits_line = not {first, last} <= line_bounds
        for name, template in templates:
            template_bigrams = Counter(pairwise(template.split()))
            dice = (
                2
                * (bigrams & template_bigrams).total()
                / (bigrams.total() + template_bigrams.total())
            )
            if dice >= min_dice:
                start = word_offsets[first]
                end = word_offsets[last] - 1
                candidates.append(
                    (splits_line, -dice, start - end, (start, end, name, dice))
                )
    for *_, match in sorted(candidates):
        if all(match[1] <= other[0] or other[1] <= match[0] for other in selected):
            selected.append(match)
    return sorted(selected)


def test_detects_license_texts_and_notices_regardless_of_formatting(spark):
    reworded = FULL_TEXTS["BSD-3-Clause"].replace("the copyright holder", "Example Ltd")
    cases = {
        as_comment(f"Copyright (c) 2026 Nobody\n\n{FULL_TEXTS['MIT']}"): ["MIT"],
        as_comment(FULL_TEXTS["BSD-2-Clause"]): ["BSD-2-Clause"],
        f"Copyright Example Ltd. All rights reserved.\n{reworded}": [
            ALL_RIGHTS_RESERVED,
            "BSD-3-Clause",
        ],
        as_comment(FULL_TEXTS["Apache-2.0"]): ["Apache-2.0"],
        FULL_TEXTS["GPL-2.0"].replace("program", "library"): ["GPL-2.0"],
        FULL_TEXTS["LGPL-3.0"].upper(): ["LGPL-3.0"],
        f"{generate_text(1)}. Released under the MIT licence! {generate_text(2)}": [
            "MIT"
        ],
        "// SPDX-License-Identifier: MPL-2.0": ["MPL-2.0"],
        "She studied at MIT and has a license to drive.": [],
        "All seats are reserved, and rights are under the law.": [],
    }
    actual = find_licenses(make_documents_df(spark, enumerate(cases))).collect()
    assert {
        row.text: [match.license for match in row.licenses] for row in actual
    } == cases


def test_identifies_license_only_when_its_key_phrases_match(spark):
    prefix = "This work is licensed under"
    cases = {
        f"{prefix} WTFPL.": [UNIDENTIFIED],
        f"{prefix} a Creative Commons Attribution 3.0 International License.": [
            UNIDENTIFIED
        ],
        FULL_TEXTS["GPL-2.0"].replace("General", "Library General"): [UNIDENTIFIED],
        f"{prefix} a Creative Commons Attribution 4.0 License.": ["CC-BY-4.0"],
        f"{prefix} the GNU General Public License v3.0.": ["GPL-3.0"],
        "Released under LGPLv3": ["LGPL-3.0"],
    }
    actual = find_licenses(make_documents_df(spark, enumerate(cases))).collect()
    assert {
        row.text: [match.license for match in row.licenses] for row in actual
    } == cases


def test_detects_notice_as_clause_of_long_line(spark):
    clause = "released under the MIT License,"
    cases = {
        f"{generate_text(1)}, {clause} {generate_text(2)}": clause,
        "© 2026 Nobody | All rights reserved | Privacy | Contact": "All rights reserved |",
    }
    actual = find_licenses(make_documents_df(spark, enumerate(cases))).collect()
    assert {
        row.text: row.text[m.start : m.end] for row in actual for m in row.licenses
    } == cases


def test_detects_notice_inside_longer_clause(spark):
    cases = {
        "It is released under the MIT License.": (
            "MIT",
            "released under the MIT License.",
        ),
        "This project is licensed under the MIT License": (
            "MIT",
            "licensed under the MIT License",
        ),
        f"😀 {generate_text(1)} available under GPLv3 {generate_text(2)}": (
            "GPL-3.0",
            "available under GPLv3",
        ),
        "© 2026 Nobody Ltd all rights reserved worldwide": (
            ALL_RIGHTS_RESERVED,
            "all rights reserved",
        ),
    }
    for row in find_licenses(make_documents_df(spark, enumerate(cases))).collect():
        actual = [(m.license, row.text[m.start : m.end], m.dice) for m in row.licenses]
        assert actual == [(*cases[row.text], 1.0)]


def test_every_template_matches_itself(spark):
    docs = make_documents_df(spark, enumerate(text for _, text in TEMPLATES))
    actual = find_licenses(docs).orderBy("doc_id").collect()
    matches = [
        [(match.license, match.dice) for match in row.licenses] for row in actual
    ]
    assert matches == [[(name, 1.0)] for name, _ in TEMPLATES]


@pytest.mark.parametrize("min_dice", [0.5, 0.8])
def test_pruning_preserves_all_matches(spark, min_dice):
    rng = random.Random(10)

    def generate_phrase(min_words, max_words):
        return " ".join(
            rng.choices(["x", "yy", "zzz"], k=rng.randint(min_words, max_words))
        )

    templates = [(f"t{n}", generate_phrase(2, 25)) for n in range(12)]
    texts = [
        [generate_phrase(1, 8) for _ in range(rng.randint(1, 7))] for _ in range(150)
    ]
    docs = make_documents_df(spark, enumerate("\n".join(lines) for lines in texts))
    actual = find_licenses(docs, templates, min_dice).orderBy("doc_id").collect()
    expected = [brute_force_matches(lines, templates, min_dice) for lines in texts]
    assert [list(map(tuple, row.licenses)) for row in actual] == expected


def test_handles_edge_case_rows_and_document_with_many_notices(spark):
    rows = [*corpora.edge_case_rows(), (1, "😀é\n" + "All rights reserved.\n" * 10_000)]
    actual = find_licenses(
        corpora.with_conflicting_columns(make_documents_df(spark, rows))
    ).collect()
    assert len(actual) == len(rows) and corpora.preserves_other_columns(
        actual, "licenses"
    )
    (matches,) = (row.licenses for row in actual if row.licenses != [])
    assert len(matches) == 10_000 and tuple(matches[0]) == (
        3,
        23,
        ALL_RIGHTS_RESERVED,
        1.0,
    )


def test_handles_empty_input_and_templates(spark):
    assert (
        find_licenses(make_documents_df(spark, [])).select("licenses").collect() == []
    )
    docs = make_documents_df(spark, [(1, "word")])
    assert find_licenses(docs, [("none", ""), ("one", "word")]).first().licenses == []


def test_sample_report_detects_all_notices_without_false_positives(spark, medium_dir):
    license_by_phrase = {
        "MIT License": "MIT",
        "Apache License": "Apache-2.0",
        "General Public License": "GPL-3.0",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "All rights reserved": ALL_RIGHTS_RESERVED,
    }
    texts = dict(corpora.sample_documents(medium_dir))
    actual = plans.license_findings(spark, medium_dir).collect()
    assert {row.doc_id: row.license for row in actual} == {
        doc_id: next(
            (name for phrase, name in license_by_phrase.items() if phrase in text), None
        )
        for doc_id, text in texts.items()
    }
