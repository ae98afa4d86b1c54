"""Detect licence names and notices in text, including modified notices.

All tokenised templates are indexed in one suffix automaton. A single pass over a text gives the
longest match ending at each word, and phrases are detected from the visited states. Long maximal
matches are chained in template order, and chains that cover enough of a notice are reported. The
cost doesn't depend on the number of templates, and there is no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, array_max, coalesce, lit, sort_array

from stayscout.llm.batches import apply_to_rows
from stayscout.llm.documents import text_bytes, with_results
from stayscout.llm.license_templates import TEMPLATES, LicenseTemplate
from stayscout.llm.suffix_automaton import SuffixAutomaton

_SCAN_SCHEMA = (
    "n_words long, "
    "spans array<struct<start long, stop long, label string, coverage double, phrase string>>"
)

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()


class _Span(NamedTuple):
    start: int
    stop: int
    label: str
    coverage: float
    phrase: str | None


class _MatchChain(NamedTuple):
    """An alignment of text words ``start:stop`` to ``covered`` template words up to ``template_stop``."""

    start: int
    stop: int
    template_stop: int
    covered: int


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_match: int = 4,
    max_gap: int = 20,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Add ``n_words``, ``license_spans``, ``licenses`` and ``license_score``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A span
    has the word range ``start:stop``, a ``label``, the ``coverage`` of its template and, for phrase
    templates, the ``phrase``. Every occurrence of a phrase is a span, even inside a notice. A notice
    requires matches of at least ``min_match`` words, at most ``max_gap`` words apart, that cover at
    least ``min_coverage`` of it. Overlapping notices are resolved by most matched words, then
    highest coverage, then template order.

    ``licenses`` holds the sorted distinct labels, and the score is the maximum coverage. Null or
    empty text has no words, no spans and a score of 0. Each row is scanned in full and
    independently, so ids, duplicate rows and other columns don't affect the result. Result columns
    overwrite existing columns of the same name.
    """
    scanner = _LicenseScanner(templates, min_match, max_gap, min_coverage)

    def build_result_columns(result: Column) -> dict[str, Column]:
        spans = result["spans"]
        return {
            "n_words": result["n_words"],
            "license_spans": spans,
            "licenses": sort_array(array_distinct(spans["label"])),
            "license_score": coalesce(array_max(spans["coverage"]), lit(0.0)),
        }

    return with_results(
        documents,
        apply_to_rows(scanner, _SCAN_SCHEMA, text_bytes()),
        build_result_columns,
    )


class _LicenseScanner:
    """A callable that returns the word count and licence spans of a single text."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        min_match: int,
        max_gap: int,
        min_coverage: float,
    ):
        template_words = [
            template.text.encode().translate(_NORMALIZATION_TABLE).split()
            for template in templates
        ]
        self._templates = templates
        self._lengths = [len(words) for words in template_words]
        self._automaton = SuffixAutomaton(template_words)
        self._shortest = min([min_match, *self._lengths])
        self._min_match = min_match
        self._max_gap = max_gap
        self._min_coverage = min_coverage

    def __call__(self, content: bytes) -> tuple[int, list[_Span]]:
        words = content.translate(_NORMALIZATION_TABLE).split()
        spans, maximal_matches = [], {}
        for stop, length, state in self._automaton.matching_statistics(
            words, self._shortest
        ):
            for index in self._automaton.completed[state]:
                label, phrase, is_phrase = self._templates[index]
                if is_phrase and length >= self._lengths[index]:
                    spans.append(
                        _Span(stop - self._lengths[index], stop, label, 1.0, phrase)
                    )
            if length >= self._min_match:
                maximal_matches[stop - length] = stop, state
        if maximal_matches:
            spans += self._notices(maximal_matches, len(words))
        return len(words), sorted(spans, key=lambda span: span[:3])

    def _notices(
        self, maximal_matches: dict[int, tuple[int, int]], n_words: int
    ) -> Iterator[_Span]:
        """Chain the matches for each notice and greedily select the best non-overlapping chains."""
        chains = defaultdict(list)
        for start, (stop, state) in maximal_matches.items():
            for index, template_stop in self._automaton.ends[state]:
                if not self._templates[index].is_phrase:
                    match = _MatchChain(start, stop, template_stop, stop - start)
                    chains[index].append(self._best_chain(chains[index], match))
        candidates = sorted(
            (-chain.covered, self._lengths[index], index, chain)
            for index, template_chains in chains.items()
            for chain in template_chains
            if chain.covered >= self._min_coverage * self._lengths[index]
        )
        matched_mask = bytearray(n_words)
        for _, length, index, (start, stop, _, covered) in candidates:
            if matched_mask.find(1, start, stop) < 0:
                matched_mask[start:stop] = b"\1" * (stop - start)
                yield _Span(
                    start, stop, self._templates[index].label, covered / length, None
                )

    def _best_chain(
        self, prev_chains: list[_MatchChain], match: _MatchChain
    ) -> _MatchChain:
        """Return the highest-coverage chain ending with ``match``, counting overlapping words once."""
        best = match
        for chain in reversed(prev_chains):
            if match.start - chain.stop > self._max_gap:
                break
            extension = min(
                match.stop - chain.stop, match.template_stop - chain.template_stop
            )
            covered = chain.covered + min(extension, match.covered)
            if extension > 0 and covered > best.covered:
                best = match._replace(start=chain.start, covered=covered)
        return best
