"""Tests for the sentiment scoring rules, using texts whose scores can be computed by hand."""

import math
import string

import numpy as np
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from stayscout.functions.labels import tourism_status
from stayscout.functions.text import clean_text
from stayscout.operators import sentiment
from stayscout.plans.sentiment import review_sentiment_full_rules
from stayscout.sources.tables import SCHEMAS, create_small_df
from stayscout.sources.word_lists import read_word_list
from tests import awkward
from tests.support import to_records, read_table_rows, to_tuples

LEXICON = {token: (kind, weight) for token, kind, weight in awkward.LEXICON}
FRAGMENTS = [
    *LEXICON,
    "GOOD",
    "so",
    " ",
    " ",
    " ",
    " ",
    "\n",
    "<",
    ">",
    "!",
    "http",
    "www.",
    "é",
]


def normalise_score(total: float) -> float:
    return round(total / math.sqrt(total * total + 15), 4)


def score_texts(spark, scorer, texts) -> list[float]:
    df = create_small_df(spark, [(text,) for text in texts], "text string")
    return [row["sentiment"] for row in to_records(scorer(df, LEXICON))]


def assert_totals(spark, scorer, expected_totals: dict) -> None:
    actual = dict(
        zip(expected_totals, score_texts(spark, scorer, expected_totals), strict=True)
    )
    assert actual == {
        text: normalise_score(total) for text, total in expected_totals.items()
    }


def clean_text_reference(text: str) -> str:
    for pattern in (r"<[^>]+>", r"(http|www\.)\P{White_Space}+", r"\p{White_Space}+"):
        text = regex.sub(pattern, " ", text)
    return text.strip(" ")


def score_text_reference(text: str) -> float:
    tokens = (
        token.strip(string.punctuation).lower()
        for token in clean_text_reference(text).split(" ")
    )
    entries = [LEXICON.get(token, ("", 0)) for token in tokens if token]
    total = 0.0
    for index, (kind, weight) in enumerate(entries):
        preceding = list(zip(reversed(entries[:index]), (1, 0.95, 0.9), strict=False))
        boost = sum(w * decay for (k, w), decay in preceding if k in ("boost", "damp"))
        negation_factor = math.prod(w for (k, w), _ in preceding if k == "negate")
        total += (
            (weight + np.sign(weight) * boost) * negation_factor
            if kind == "word"
            else 0
        )
    return normalise_score(total)


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), min_size=15).map("".join), min_size=40
    )
)
def test_cleaning_and_scoring_match_reference_implementation(spark, texts):
    df = create_small_df(spark, [(text,) for text in texts], "text string")
    actual_df = sentiment.score(df, LEXICON).select(
        clean_text(col("text")), "sentiment"
    )
    assert to_tuples(actual_df) == [
        (clean_text_reference(text), score_text_reference(text)) for text in texts
    ]


def test_boosts_and_negations(spark):
    expected_totals = {
        None: 0,
        "Good.": 1.9,
        "very much so bad": -2.5 - 0.293 * 0.9,
        "not very good": (1.9 + 0.293) * -0.74,
        "not not bad": -2.5 * 0.74**2,
        "not at all that good": 1.9,
        "good<br>bad http://great.example": 1.9 - 2.5,
    }
    assert_totals(spark, sentiment.score, expected_totals)


def test_capitals_contrast_and_exclamation(spark):
    expected_totals = {
        "so GOOD": 1.9 + 0.733,
        "SO GOOD": 1.9,
        "good but bad": 1.9 * 0.5 - 2.5 * 1.5,
        "bad!!!!!!": -2.5 - 4 * 0.292,
        "nothing to say!!": 0,
    }
    assert_totals(spark, sentiment.score_with_emphasis, expected_totals)
    assert_totals(spark, sentiment.score_with_all_rules, expected_totals)


def test_informal_writing(spark):
    expected_totals = {
        None: 0,
        "The pie is To  die for.": 3.0,
        "not to die for": 3.0 * -0.74,
        "potato die fortune": 0,
        "one bad ass diner": 1.5,
        "kind of good": 1.9 - 0.293,
        "never so good": 1.9 * 1.25,
        "never good": 1.9 * -0.74,
        "without a doubt good": 1.9,
        "the least good": 1.9 * -0.74,
        "at least good": 1.9,
        "wouldn’t be good…": 1.9 * -0.74,
        "isn’t good": 1.9 * -0.6,
        "VERY good": 1.9 + 0.293 + 0.733,
        "well :-) and :(": 1.4 - 2.1,
        "at 5:( or x<3": 0,
        "good👍🏽😍": 1.9 + 2.2 + 3.0,
        "good?": 1.9,
        "good???": 1.9 + 3 * 0.18,
        "bad?????": -2.5 - 0.96,
    }
    assert_totals(spark, sentiment.score_with_all_rules, expected_totals)


def test_lexicon_phrase_is_one_token_and_never_spans_rows(spark):
    lexicon = {**LEXICON, "very very": ("boost", 1.0), "very very bad": ("word", -4.0)}
    texts = ["very very good", "Very, very BAD", "ends very", "very good", "very", None]
    df = create_small_df(spark, [(text,) for text in texts], "text string").coalesce(1)
    actual = to_tuples(sentiment.score_with_all_rules(df, lexicon).select("sentiment"))
    assert actual == [
        (normalise_score(total),) for total in (1.9 + 1.0, -4.0, 0, 1.9 + 0.293, 0, 0)
    ]


def test_basic_scoring_ignores_phrases_and_uses_unicode_lowercasing(spark):
    words = dict.fromkeys(["kind", "καλός", "İyi".lower()], ("word", 1.0))
    lexicon = {**LEXICON, **words, "kind of": ("damp", -1.0)}
    df = create_small_df(
        spark, [("kind of good",), ("ΚΑΛΌΣ! İYI",)], "text string"
    ).coalesce(1)
    actual = to_tuples(sentiment.score(df, lexicon).drop("text"))
    assert actual == [(3, 2, normalise_score(1.0 + 1.9)), (2, 2, normalise_score(2.0))]


def test_reads_word_list_from_plain_text(spark, tmp_path):
    lines = [
        '\ufeff"fine|1.5',
        "",
        "#1|2e-1|0.6|[1, 2]",
        "don't|-0.74|negate\r",
        "a\\|-3\r",
        " ",
    ]
    (tmp_path / "words.txt").write_text("\n".join(lines), encoding="utf-8")
    assert sentiment.load_lexicon(
        read_word_list(spark, f"{tmp_path}/words.txt", "|")
    ) == {
        '"fine': ("word", 1.5),
        "#1": ("word", 0.2),
        "don't": ("negate", -0.74),
        "a\\": ("word", -3.0),
    }
    with pytest.raises(PySparkException, match="has no weight"):
        read_word_list(spark, f"{tmp_path}/words.txt").collect()


def test_full_rules_sentiment_correlates_with_star_ratings(spark, sample_dir):
    reviews = read_table_rows(sample_dir, "reviews")
    stars_by_review_id = {review["review_id"]: review["stars"] for review in reviews}
    scored_reviews = to_records(review_sentiment_full_rules(spark, sample_dir))
    assert sorted(row["review_id"] for row in scored_reviews) == sorted(
        r["review_id"] for r in reviews
    )
    pairs = [
        (stars_by_review_id[row["review_id"]], row["sentiment"])
        for row in scored_reviews
    ]
    rated_pairs = [pair for pair in pairs if pair[0]]
    assert np.corrcoef(np.transpose(rated_pairs))[0, 1] > 0.5
    for row in scored_reviews:
        share_sum = row["positive_share"] + row["neutral_share"] + row["negative_share"]
        assert abs(row["sentiment"]) <= 1 and (
            share_sum == 0 or share_sum == pytest.approx(1, abs=0.002)
        )


def test_rejects_oversized_lexicon(spark, monkeypatch):
    monkeypatch.setattr(sentiment, "MAX_LEXICON_ENTRIES", 3)
    with pytest.raises(ValueError, match="at most 3"):
        sentiment.load_lexicon(
            create_small_df(spark, awkward.LEXICON, SCHEMAS["lexicon"])
        )


def test_tourism_status_at_threshold_boundaries(spark):
    cases = {
        (0.6, 0.6 - 1e-12): "Tourism Booming",
        (0.6, 0.4999): "Great Food, Poor Stay",
        (0.4999, 0.6): "Great Stay, Bad Food",
        (0.6, 0.5): "Mixed / Neutral",
        (0.59, 0.9): "Mixed / Neutral",
        (0.9, None): "Mixed / Neutral",
    }
    means_df = create_small_df(spark, list(cases), "venue double, lodging double")
    actual = to_tuples(means_df.select(tourism_status(col("venue"), col("lodging"))))
    assert actual == [(status,) for status in cases.values()]
