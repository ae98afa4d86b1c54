"""Tokenize text and match the tokens against a lexicon.

An explode-and-join needs a shuffle to regroup matches by review and can't precede a streaming
aggregation, and Spark's higher-order array functions are interpreted. This step therefore uses
Arrow's vectorized string kernels. The scoring rules are in :mod:`stayscout.operators.sentiment`.

Tokens are split on whitespace, lowercased and stripped of leading and trailing ASCII punctuation.
"""

import string
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# A lexicon maps a token, or a phrase of tokens separated by single spaces, to its kind
# (word, boost, damp or negate) and its weight.
type Lexicon = Mapping[str, tuple[str, float]]

# Decay applied to a booster or dampener one, two and three tokens before a sentiment word.
DISTANCE_WEIGHTS = (1.0, 0.95, 0.9)
CONTRAST_TOKEN = "but"

_DEFAULT_ENTRY = ("", 0.0)
_WORD_SCHEMA = "token_no int, token string, weight double, step double, factor double, negations int"
_PLAIN_MATCH_SCHEMA = f"token_count int, words array<struct<{_WORD_SCHEMA}>>"
_EMPHASIS_MATCH_SCHEMA = (
    f"token_count int, words array<struct<{_WORD_SCHEMA}, in_capitals boolean, capital_steps double>>, "
    "capitals_count int, contrast_no int"
)


def token_counts(text: Column) -> Column:
    """Return an array with each distinct ``token`` in the text and its number of ``occurrences``."""

    @arrow_udf("array<struct<token string, occurrences bigint>>")
    def count_tokens(texts: pa.Array) -> pa.Array:
        vocab, token_ids, row_ids = _tokenize_batch(texts)
        lowered = _unicode_lower(vocab).dictionary_encode()
        vocab_size = max(len(lowered.dictionary), 1)
        row_token_keys = row_ids * vocab_size + lowered.indices.to_numpy()[token_ids]
        unique_keys, occurrences = np.unique(row_token_keys, return_counts=True)
        counts = {
            "token": lowered.dictionary.take(unique_keys % vocab_size),
            "occurrences": occurrences,
        }
        return pa.ListArray.from_arrays(
            _compute_offsets(unique_keys // vocab_size, len(texts)),
            _to_struct_array(counts),
        )

    return count_tokens(text)


def lexicon_matches(
    text: Column,
    lexicon: Lexicon,
    emphasis: bool = False,
    symbols: Mapping[str, str] | None = None,
    join_phrases: bool = False,
) -> Column:
    """Return a struct with the text's ``token_count`` and its sentiment ``words`` in order.

    Each word has a 1-based ``token_no``, a ``token``, a ``weight`` and modifiers from the three
    preceding tokens: the summed ``step`` of boosters and dampeners, the negation ``factor`` and the
    number of ``negations``. With ``emphasis``, the result also includes all-caps features and
    ``contrast_no``, the position of the first "but" (0 if absent).

    With ``join_phrases``, a lexicon phrase counts as one token. ``symbols`` maps regexes for
    punctuation-heavy tokens, such as emoticons, to their replacement tokens.
    """
    lexicon_tokens = [
        CONTRAST_TOKEN,
        *(part for term in lexicon for part in term.split(" ")),
    ]
    entries = {**dict.fromkeys(lexicon_tokens, _DEFAULT_ENTRY), **lexicon}
    term_to_id = {term: index for index, term in enumerate(entries)}
    phrases = {
        term_to_id[term]: [term_to_id[part] for part in term.split(" ")]
        for term in lexicon
        if join_phrases and " " in term
    }
    terms = pa.array(list(entries), pa.string())
    contrast_id = term_to_id[CONTRAST_TOKEN]
    # The last entry (index -1) is the default for tokens that are not in the lexicon.
    kinds, weights = map(np.array, zip(*entries.values(), _DEFAULT_ENTRY, strict=True))
    is_word = kinds == "word"
    is_negation = kinds == "negate"
    steps = np.where(np.isin(kinds, ("boost", "damp")), weights, 0.0)
    factors = np.where(is_negation, weights, 1.0)

    @arrow_udf(_EMPHASIS_MATCH_SCHEMA if emphasis else _PLAIN_MATCH_SCHEMA)
    def match_lexicon(texts: pa.Array) -> pa.Array:
        vocab, token_ids, row_ids = _tokenize_batch(texts, symbols)
        term_ids = (
            pc.index_in(_unicode_lower(vocab), terms)
            .fill_null(-1)
            .to_numpy()[token_ids]
        )
        if phrases:
            keep_mask = _join_phrases(term_ids, row_ids, phrases)
            term_ids = term_ids[keep_mask]
            token_ids = token_ids[keep_mask]
            row_ids = row_ids[keep_mask]
        offsets = _compute_offsets(row_ids, len(texts))
        word_idx = np.flatnonzero(is_word[term_ids])
        row_starts = offsets[row_ids[word_idx]]
        lookback_idx = word_idx[:, None] - np.arange(1, len(DISTANCE_WEIGHTS) + 1)
        modifier_ids = np.where(
            lookback_idx >= row_starts[:, None],
            term_ids.take(lookback_idx, mode="clip"),
            -1,
        )
        word_fields = {
            "token_no": (word_idx - row_starts + 1).astype(np.int32),
            "token": terms.take(term_ids[word_idx]),
            "weight": weights[term_ids[word_idx]],
            "step": (steps[modifier_ids] * DISTANCE_WEIGHTS).sum(axis=1),
            "factor": factors[modifier_ids].prod(axis=1),
            "negations": is_negation[modifier_ids].sum(axis=1, dtype=np.int32),
        }
        emphasis_fields = {}
        if emphasis:
            is_upper = pc.utf8_is_upper(vocab).to_numpy(zero_copy_only=False)[token_ids]
            upper_steps = (
                np.sign(steps[modifier_ids])
                * is_upper.take(lookback_idx, mode="clip")
                * DISTANCE_WEIGHTS
            )
            word_fields |= {
                "in_capitals": is_upper[word_idx],
                "capital_steps": upper_steps.sum(axis=1),
            }
            emphasis_fields = {
                "capitals_count": np.diff(
                    _compute_offsets(row_ids[is_upper], len(texts))
                ),
                "contrast_no": _first_match_positions(term_ids == contrast_id, offsets),
            }
        words = pa.ListArray.from_arrays(
            _compute_offsets(row_ids[word_idx], len(texts)),
            _to_struct_array(word_fields),
        )
        return _to_struct_array(
            {"token_count": np.diff(offsets), "words": words, **emphasis_fields}
        )

    return match_lexicon(text)


def _tokenize_batch(
    texts: pa.Array, symbols: Mapping[str, str] | None = None
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the batch's vocabulary, plus each token's vocabulary index and row index.

    Tokens are dictionary-encoded after the split, so string operations run once per distinct value.
    """
    if pc.any(pc.match_substring_regex(texts, r"[\x1c-\x1f]")).as_py():
        # Arrow's fast splitter treats these control characters as whitespace; Unicode doesn't.
        raw_tokens = pc.split_pattern_regex(texts, r"[\t-\r\x{85}\pZ]+")
    else:
        raw_tokens = pc.utf8_split_whitespace(texts)
    encoded = raw_tokens.flatten().dictionary_encode()
    vocab = encoded.dictionary
    token_ids = encoded.indices.to_numpy()
    for pattern, token in (symbols or {}).items():
        vocab = pc.replace_substring_regex(vocab, f"^(?:{pattern})[.,!?]*$", token)
    vocab = pc.ascii_trim(vocab, string.punctuation)
    is_token = pc.not_equal(vocab, "").to_numpy(zero_copy_only=False)[token_ids]
    return (
        vocab,
        token_ids[is_token],
        pc.list_parent_indices(raw_tokens).to_numpy()[is_token],
    )


def _unicode_lower(tokens: pa.Array) -> pa.Array:
    """Lowercase tokens, using Python for the two letters Arrow's per-character mapping gets wrong."""
    needs_fallback = pc.match_substring_regex(tokens, "[Σİ]")
    fallback = [token.lower() for token in tokens.filter(needs_fallback).to_pylist()]
    lowered = pc.utf8_lower(tokens)
    return pc.replace_with_mask(
        lowered, needs_fallback, pa.array(fallback, lowered.type)
    )


def _join_phrases(
    term_ids: np.ndarray, row_ids: np.ndarray, phrases: dict[int, list[int]]
) -> np.ndarray:
    """Assign each phrase's ID to its first token in place; return a mask dropping its other tokens."""
    keep_mask = np.ones(len(term_ids), bool)
    for phrase_id, part_ids in sorted(phrases.items(), key=lambda item: -len(item[1])):
        spans = np.flatnonzero(term_ids[: 1 - len(part_ids)] == part_ids[0])[
            :, None
        ] + np.arange(len(part_ids))
        is_match = (
            (term_ids[spans] == part_ids)
            & (row_ids[spans] == row_ids[spans[:, :1]])
            & keep_mask[spans]
        )
        matched_spans = spans[is_match.all(axis=1)]
        term_ids[matched_spans[:, 0]], keep_mask[matched_spans[:, 1:]] = (
            phrase_id,
            False,
        )
    return keep_mask


def _compute_offsets(row_ids: np.ndarray, num_rows: int) -> np.ndarray:
    """Return each row's start offset in a flattened array, followed by the array's length."""
    return np.searchsorted(row_ids, np.arange(num_rows + 1)).astype(np.int32)


def _first_match_positions(is_match: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the 1-based position of each row's first matching token, or 0 if there is none."""
    match_idx = np.append(np.flatnonzero(is_match), offsets[-1])
    next_match_idx = match_idx[np.searchsorted(match_idx, offsets[:-1])]
    return np.where(
        next_match_idx < offsets[1:], next_match_idx - offsets[:-1] + 1, 0
    ).astype(np.int32)


def _to_struct_array(fields: dict) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
