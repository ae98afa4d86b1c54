"""Small synthetic test corpora, including deliberately low-quality and malformed texts."""

import random
from collections import Counter
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct

from stayscout.llm.documents import key_columns
from stayscout.sources.tables import create_small_df
from tests.support import to_records

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' internal columns, plus some that require quoting.
CONFLICTING_COLUMNS = (
    *"id version content _id _VERSION _finding row anchor digest start spans count".split(),
    *"node parent hash chunk index group features own length cluster size lot".split(),
    "a.b",
    "a b",
)
_SYLLABLES = "ba ko mi ru ten sol var ni pe du lé ña".split()


def generate_text(seed: object, n_words: int, words_per_line: int = 0) -> str:
    """Generate random words. Texts from different seeds share no long substrings."""
    rng = random.Random(str(seed))
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    step = words_per_line or max(n_words, 1)
    return "\n".join(
        " ".join(words[start : start + step]) for start in range(0, n_words, step)
    )


def edited(text: str, seed: object, n_edits: int) -> str:
    """Return the text with ``n_edits`` random word substitutions."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = generate_text(rng.random(), 1)
    return " ".join(words)


_SHARED_PASSAGE = generate_text("shared", 120, words_per_line=8)

EDGE_CASE_ROWS = [
    (9000, None),
    (9001, ""),
    (9002, " \t\r\n\x0b\x0c\n\n"),
    (9003, "one"),
    (9004, "Two words \x00 and\x1cmore \U0001f600 ÄÖ"),
    (9005, _SHARED_PASSAGE),
    (9005, _SHARED_PASSAGE),
    (9005, f"{generate_text('same id', 30)}\n{_SHARED_PASSAGE}"),
    (None, _SHARED_PASSAGE),
    (None, generate_text("no id", 90)),
    (None, None),
    (-7, generate_text("negative id", 70)),
    (2**63 - 1, _SHARED_PASSAGE),
    (9006, "x" * 3000),
    (9007, "tick tock\n" * 300),
    (
        9008,
        f"{generate_text('very long', 30_000, words_per_line=12)}\n{_SHARED_PASSAGE}",
    ),
]


def create_documents_df(spark, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text[, lang, source]) rows, adding ``CONFLICTING_COLUMNS``."""
    padded_rows = [
        (*row, None, None)[:4] + (len(row[1]) if row[1] is not None else None,)
        for row in rows
    ]
    extra_cols = [lit(name).alias(name) for name in CONFLICTING_COLUMNS]
    return create_small_df(spark, padded_rows, SCHEMA).select("*", *extra_cols)


def collect_checked_results(
    result_df: DataFrame, input_rows: list[tuple]
) -> list[dict]:
    """Assert that an operator preserved its input, and return its rows sorted by document key."""
    records = to_records(result_df.select("*", struct(*key_columns()).alias("place")))
    assert Counter((row["doc_id"], row["text"]) for row in records) == Counter(
        r[:2] for r in input_rows
    )
    assert all(row[name] == name for row in records for name in CONFLICTING_COLUMNS)
    keyed_records = [row | {"place": tuple(row["place"].values())} for row in records]
    return sorted(keyed_records, key=lambda row: row["place"])


def content(row: dict) -> bytes:
    return (row["text"] or "").encode()


def find_true_runs(mask: list[bool]) -> list[dict]:
    """Return the half-open span of each maximal run of true values."""
    boundaries = [
        index for index, pair in enumerate(pairwise([0, *mask, 0])) if sum(pair) == 1
    ]
    return [
        {"start": a, "stop": b}
        for a, b in zip(boundaries[::2], boundaries[1::2], strict=True)
    ]


def find_connected_components(nodes: list, edges: list[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using naive set unions."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
