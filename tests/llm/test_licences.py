"""Test licence scanning against a brute-force comparison of every passage with every template."""

import random
import re
import textwrap
from itertools import pairwise

import pytest

from staywatch.llm.licence_templates import COMMON_LICENCES, LicenceTemplate
from staywatch.llm.licences import scan_licences
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted_by_id,
    generate_text,
    add_conflicting_columns,
)


def tokenize_words(text):
    return re.findall(r"[^\W\d_]+|\d+", text.lower().replace("licenc", "licens"))


def bigrams(text):
    return set(pairwise(tokenize_words(text)))


def window_matches(text, threshold):
    """Return (licence, Dice coefficient) for the best sliding-window match starting at each word.

    Matches below the threshold or overlapped by a better match are dropped.
    """
    words, best_by_start = tokenize_words(text), {}
    for rank, template in enumerate(COMMON_LICENCES):
        size = len(tokenize_words(template.text))
        template_bigrams = bigrams(template.text)
        for start in range(len(words) - size + 1):
            window_bigrams = set(pairwise(words[start : start + size]))
            if (
                dice := 2
                * len(window_bigrams & template_bigrams)
                / (len(window_bigrams) + len(template_bigrams))
            ) >= threshold:
                best_by_start[start] = max(
                    best_by_start.get(start, ()),
                    (dice, -rank, template.licence, start + size - 1),
                )
    return [
        (match[2], match[0])
        for start, match in best_by_start.items()
        if not any(
            other > match and max(start, other_start) < min(match[3], other[3])
            for other_start, other in best_by_start.items()
        )
    ]


def best_dice_by_licence(text, threshold):
    templates = [
        (template.licence, bigrams(template.text)) for template in COMMON_LICENCES
    ]
    best_dice = {}
    for passage in [
        text,
        *re.split(r"\n[ \t\r#*/]*\n", text),
        *text.split("\n"),
        *re.split(r"[.!?]\s", text),
    ]:
        passage_bigrams = bigrams(passage)
        scores = [
            (
                licence,
                2
                * len(passage_bigrams & template_bigrams)
                / (len(passage_bigrams) + len(template_bigrams)),
            )
            for licence, template_bigrams in templates
        ]
        licence, dice = max(scores, key=lambda pair: pair[1])
        if dice >= threshold:
            best_dice[licence] = max(dice, best_dice.get(licence, 0))
    for licence, dice in window_matches(text, threshold):
        best_dice[licence] = max(dice, best_dice.get(licence, 0))
    return best_dice


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_pruned_scan_matches_brute_force(spark, threshold):
    rng, texts = random.Random(1), []
    # Deliberately corrupt the notices so that many score close to the threshold.
    for i, template in enumerate(COMMON_LICENCES):
        noisy_words = [
            rng.choices([word, "", f"{word} zzz"], [12, 1, 1])[0]
            for word in template.text.split()
        ]
        texts.append(
            f"{generate_text(i, 30)}\n\n{textwrap.fill(' '.join(noisy_words), 60)}\n\n{generate_text(-i, 9)}"
        )
    rows = collect_sorted_by_id(
        scan_licences(make_documents_df(spark, texts), threshold=threshold)
    )
    expected = [best_dice_by_licence(text, threshold) for text in texts]
    assert [
        {match.licence: match.dice for match in row.licences} for row in rows
    ] == expected
    assert 0 < sum(map(bool, expected)) < len(texts)


def test_detects_notices_and_handles_edge_cases(spark):
    cases = {
        f"{generate_text(1, 50_000)}\nRELEASED under the MIT Licence!\n{generate_text(2, 20)}": [
            "MIT"
        ],
        "Copyright 2020 Made Up Ltd. All rights reserved. More text follows.": [
            "All-Rights-Reserved"
        ],
        "Licensed under CC BY-NC 4.0.\nlicensed under the GPL v3 too": [
            "CC-BY-NC-4.0",
            "GPL-3.0",
        ],
        "The ferry was licensed under the old rules, and released under the bridge.": [],
        **dict.fromkeys(EDGE_CASE_TEXTS, []),
    }
    docs_df = add_conflicting_columns(
        make_documents_df(spark, [*cases, *cases]), "dice", "licences", "_licence"
    )
    result_df = scan_licences(docs_df)
    assert not re.findall(
        "Exchange|Python|Arrow",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
    rows = collect_sorted_by_id(result_df)
    assert [[match.licence for match in row.licences] for row in rows] == [
        *cases.values()
    ] * 2
    assert [(row.licence, row.licence_kind, row.dice) for row in rows[2:4]] == [
        ("CC-BY-NC-4.0", "restricted", 1.0),
        (None, None, None),
    ]
    assert scan_licences(docs_df.limit(0)).collect() == []


def test_detects_notices_inside_longer_sentences(spark):
    # The notices and the company name are fictional test data.
    cases = {
        "This project is licensed under the MIT License.": ["MIT"],
        "This software is released under the MIT License.": ["MIT"],
        "Copyright 2020 Made Up Ltd, all rights reserved.": ["All-Rights-Reserved"],
        f"{generate_text(1, 20)} licensed under the GNU General Public License, version 3 {generate_text(2, 20)}": [
            "GPL-3.0"
        ],
        f"{generate_text(1, 20)} released under the ISC License or licensed under the MIT License here": [
            "MIT",
            "ISC",
        ],
        "This ferry is licensed under the harbour rules, and all rights of way are reserved.": [],
    }
    rows = collect_sorted_by_id(scan_licences(make_documents_df(spark, list(cases))))
    assert [[match.licence for match in row.licences] for row in rows] == list(
        cases.values()
    )


def test_detects_licences_in_source_file_headers(spark):
    text_by_licence = {
        template.licence: template.text for template in reversed(COMMON_LICENCES)
    }
    bsd_two_clauses = text_by_licence["BSD-2-Clause"]
    bsd_third_clause = text_by_licence["BSD-3-Clause"].replace(
        "copyright holder", "Made Up Ltd"
    )
    cases = {
        "// SPDX-License-Identifier: GPL-2.0-only\nint main;": ["GPL-2.0"],
        "# SPDX-License-Identifier: MIT": ["MIT"],
        "# SPDX-License-Identifier: Made-Up-2.0": [],
        f"Copyright Made Up Ltd. All rights reserved.\n\n{bsd_two_clauses}": [
            "BSD-2-Clause"
        ],
        f"{bsd_two_clauses}\n\n3. {bsd_third_clause}": ["BSD-3-Clause"],
        f"{bsd_two_clauses}\n\nReleased under the BSD 3-Clause License": [
            "BSD-2-Clause",
            "BSD-3-Clause",
        ],
    }
    rows = collect_sorted_by_id(scan_licences(make_documents_df(spark, list(cases))))
    assert [[match.licence for match in row.licences] for row in rows] == list(
        cases.values()
    )
    assert [row.licence for row in rows] == [
        next(iter(licences), None) for licences in cases.values()
    ]


def test_ties_prefer_first_template_and_empty_template_list_matches_nothing(spark):
    docs_df = make_documents_df(spark, ["share it freely"])
    templates = [
        LicenceTemplate("Z", "open", "Share it freely."),
        LicenceTemplate("A", "open", "share, it freely"),
        LicenceTemplate("", "", ""),
    ]
    assert scan_licences(docs_df, templates).first().licence == "Z"
    assert scan_licences(docs_df, []).first().licences == []
