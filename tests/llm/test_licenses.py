"""Test exact matching of license phrases and fuzzy matching of license notices."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from stayscout.llm.license_templates import TEMPLATES
from stayscout.llm.licenses import scan_licenses
from stayscout.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    content,
    edited,
    generate_text,
    collect_checked_results,
)

PHRASES = [
    (label, text.encode().split()) for label, text, is_phrase in TEMPLATES if is_phrase
]
NOTICES = {
    label: " ".join(text.split())
    for label, text, is_phrase in TEMPLATES
    if not is_phrase
}


def scan(spark, texts: list[str]) -> list[dict]:
    rows = list(enumerate(texts))
    return collect_checked_results(
        scan_licenses(create_documents_df(spark, rows)), rows
    )


def notices(row: dict) -> list[dict]:
    return [span for span in row["license_spans"] if span["phrase"] is None]


@settings(deadline=None, database=None)
@given(st.lists(st.text("abc", max_size=12), max_size=4), st.text("abcd", max_size=30))
def test_matching_statistics_and_end_positions_match_brute_force(sequences, text):
    automaton = SuffixAutomaton(sequences)
    matches_by_stop = {
        stop: (length, state)
        for stop, length, state in automaton.matching_statistics(text)
    }
    for stop in range(1, len(text) + 1):
        suffixes = (text[start:stop] for start in range(stop))
        match = next(
            (
                suffix
                for suffix in suffixes
                if any(suffix in sequence for sequence in sequences)
            ),
            "",
        )
        length, state = matches_by_stop.get(stop, (0, None))
        assert length == len(match)
        if match:
            assert sorted(automaton.ends[state]) == [
                (index, end)
                for index, sequence in enumerate(sequences)
                for end in range(len(sequence) + 1)
                if sequence[:end].endswith(match)
            ]


def test_finds_all_contiguous_phrase_matches(spark):
    texts = [
        "Released UNDER the\nMIT-License. cc by cc_by_nc CC BY-NC-SA 4.0",
        "under the mit licenses; éunder the mit license; apache license version 20",
        NOTICES["apache-2"],
        f"{generate_text('long', 20_000)} GNU General Public License, version 3",
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    results = collect_checked_results(
        scan_licenses(create_documents_df(spark, rows)), rows
    )
    for row in results:
        words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", content(row).lower())
        expected = [
            (start, label)
            for start in range(len(words))
            for label, phrase in PHRASES
            if words[start : start + len(phrase)] == phrase
        ]
        spans = [
            (span["start"], span["label"])
            for span in row["license_spans"]
            if span["phrase"]
        ]
        assert (row["n_words"], spans) == (len(words), expected)
        assert row["license_score"] == bool(expected)
    detected_licenses = [row["licenses"] for row in results if row["licenses"]]
    assert detected_licenses == [["cc-by-nc", "mit"], ["apache-2"], ["gpl-3"]]


def test_distinguishes_similar_license_notices(spark):
    results = scan(
        spark,
        [
            f"{generate_text(1, 50)} {text} {generate_text(2, 50)}"
            for text in NOTICES.values()
        ],
    )
    actual = [
        [(s["label"], s["start"], s["coverage"]) for s in notices(row)]
        for row in results
    ]
    assert actual == [[(label, 50, 1.0)] for label in NOTICES]


def test_chains_matches_across_edits_but_not_large_gaps_or_reordering(spark):
    words = NOTICES["mit"].split()
    parts = [" ".join(words[start : start + 12]) for start in range(0, len(words), 12)]
    texts = [
        edited(NOTICES["mit"], "edits", 6),
        f"{NOTICES['mit']} {NOTICES['mit']}",
        f" {generate_text('gap', 30)} ".join(parts),
        " ".join(reversed(parts)),
    ]
    modified, duplicated, scattered, reordered = map(notices, scan(spark, texts))
    assert [span["label"] for span in modified] == ["mit"] and 0.7 < modified[0][
        "coverage"
    ] < 1
    assert [span["coverage"] for span in duplicated] == [1.0, 1.0]
    assert scattered == reordered == []
