"""Build suffix and LCP arrays for many short strings by induced sorting in external memory.

Follows Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory" (2013).
A suffix is S-type if it is smaller than the next suffix, and L-type otherwise. An *LMS* (leftmost
S-type) suffix is an S-type suffix preceded by an L-type one. The *samples* are the LMS positions,
plus a *split point* every few symbols in long *segments* between consecutive LMS positions.

1. The substrings between samples are sorted and named by rank. The names form a reduced text,
   whose suffixes are sorted recursively to get the order and LCP values of the samples.
2. A priority queue scans the LMS suffixes in ascending order. Each popped suffix pushes its
   L-type predecessor, which induces all L-type suffixes in sorted order.
3. The same pass with the alphabet order reversed induces the S-type suffixes from the L-type ones.

Each record stores the symbols preceding its suffix and the LCP with its neighbour, so the text is
only read sequentially. Memory usage is a fixed number of blocks plus four bytes per distinct symbol.
"""

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from stayscout.llm.external_memory import (
    BlockStore,
    Cursor,
    PriorityQueue,
    RecordSpool,
    concat_records,
    make_records,
)

END = 1
TEXT_DTYPE = np.dtype([("symbol", "i4"), ("wanted", "?")])
MAX_SYMBOLS = 1 << 30

_CONTEXT_LENGTH = 4
_CONTEXT_OFFSETS = np.arange(_CONTEXT_LENGTH + 1)
_INT32_MAX = np.iinfo(np.int32).max

# A typed symbol is 2 * symbol, plus 1 if S-type. A suffix's key packs its first typed symbol in the
# high 32 bits and its insertion time in the low 32 bits; `run` is the run length of that symbol.
# `before` is the left context: the typed symbols back to the previous sample, followed by END if
# the segment starts there and 0 otherwise.
_SUFFIX_DTYPE = np.dtype(
    [
        ("key", "i8"),
        ("position", "i4"),
        ("lcp", "i4"),
        ("run", "i4"),
        ("before", "i4", len(_CONTEXT_OFFSETS)),
    ]
)
_REQUEST_DTYPE = np.dtype([("key", "i8"), ("ticket", "i8")])
_SAMPLE_DTYPE = np.dtype([("key", "i8"), ("role", "i8"), ("suffix", _SUFFIX_DTYPE)])
_MISMATCH_DTYPE = np.dtype(
    [
        ("key", "i8"),
        ("run", "i8"),
        ("position", "i4"),
        ("ahead", "i4", len(_CONTEXT_OFFSETS)),
    ]
)
_NAME_DTYPE = np.dtype([("key", "i4"), ("symbol", "i4"), ("wanted", "?")], align=True)
_L_CUT, _S_CUT, _TURN, _UNWANTED = range(4)


def sort_suffixes(
    text: RecordSpool, alphabet_size: int, store: BlockStore
) -> Iterator[np.ndarray]:
    """Yield blocks of suffixes in descending order, each suffix with its ``position`` and ``lcp``.

    Every block of ``text`` must contain complete, ``END``-terminated strings of symbols in
    ``[2, alphabet_size)``. Leading symbols of each string are flagged ``wanted``. The output has
    every suffix starting at a flagged symbol, and possibly a few that start later. ``lcp`` is the
    length of the longest common prefix with the previous output suffix, excluding ``END``.
    """
    if text.length > MAX_SYMBOLS:
        raise ValueError(f"A text to sort may have at most {MAX_SYMBOLS} symbols")
    if not text.length:
        return
    substrings = PriorityQueue(store, _substring_dtype(alphabet_size))
    sentinels = RecordSpool(store, _SUFFIX_DTYPE)
    text_copy = RecordSpool(store, TEXT_DTYPE)
    for block in _scan_blocks(text):
        substrings.push(block.stretches(alphabet_size))
        sentinels.append(block.wanted_ends())
        text_copy.append(block.rows)

    reduced_text, n_names = _name_substrings(substrings, store)
    reduced_sa = sort_suffixes(reduced_text, n_names + 1, store)
    l_splits, s_splits, lms_suffixes = _partition_by_role(
        _resolve_samples(text_copy, reduced_sa, store), store
    )

    l_suffixes = RecordSpool(store, _SUFFIX_DTYPE)
    seeds = chain(sentinels.read(), _reverse_suffixes(lms_suffixes))
    for rows in _induce(seeds, l_splits.read(backwards=True), alphabet_size, store):
        l_suffixes.append(rows.compress(rows["key"] >> 32 & 1 == 0))
    seeds = map(_negate_symbols, _reverse_suffixes(l_suffixes))
    yield from _induce(
        seeds, map(_negate_symbols, s_splits.read()), alphabet_size, store
    )


class _Block:
    """A block of complete strings with their suffix types and globally numbered samples."""

    def __init__(self, rows: np.ndarray, first_position: int, first_sample: int):
        self.rows = rows
        self.first_position = first_position
        self.first_sample = first_sample
        symbols = np.ascontiguousarray(rows["symbol"])
        next_symbols = np.append(symbols[1:], np.int32(_INT32_MAX))
        index = np.arange(len(rows), dtype=np.int32)
        run_ends = np.minimum.accumulate(
            np.where(symbols != next_symbols, index, _INT32_MAX)[::-1]
        )[::-1]
        is_s_type = (symbols < next_symbols)[run_ends]
        is_lms = is_s_type & ~_lag(is_s_type, True)
        is_segment_start = is_lms | _lag(symbols == END, True)
        segment_starts = np.maximum.accumulate(index * is_segment_start)
        is_split = ~is_segment_start & ((index - segment_starts) % _CONTEXT_LENGTH == 0)

        self.samples = np.flatnonzero(is_lms | is_split)
        self._is_turn = is_lms[self.samples]
        self._is_end = symbols[self.samples] == END
        self._origins = segment_starts[self.samples - 1]
        self._is_wanted = rows["wanted"][self._origins]
        self._run_ends = run_ends
        padded = np.pad(2 * symbols + is_s_type, len(_CONTEXT_OFFSETS))
        self._behind = sliding_window_view(padded, len(_CONTEXT_OFFSETS))[:, ::-1]
        self._ahead = sliding_window_view(
            padded[len(_CONTEXT_OFFSETS) :], len(_CONTEXT_OFFSETS)
        )

    def stretches(self, alphabet_size: int) -> np.ndarray:
        """Encode the typed substring from each sample to the next as an order-preserving key."""
        lengths = np.diff(self.samples, append=0) * ~self._is_end
        typed_symbols = self._ahead[self.samples] * (
            _CONTEXT_OFFSETS <= lengths[:, None]
        )
        dtype = _substring_dtype(alphabet_size)
        if dtype["key"].kind == "S":
            keys = typed_symbols.astype(">u4", order="C").view(dtype["key"]).ravel()
        else:
            keys = typed_symbols @ (2 * alphabet_size) ** _CONTEXT_OFFSETS[::-1]
        sample_ids = self.first_sample + np.arange(len(keys))
        return make_records(dtype, key=keys, sample=sample_ids, wanted=self._is_wanted)

    def wanted_ends(self) -> np.ndarray:
        """Return the ``END`` sentinel suffixes from which ``wanted`` suffixes are induced."""
        return self.suffixes(np.flatnonzero(self._is_end & self._is_wanted))

    def suffixes(self, sample_idx: np.ndarray) -> np.ndarray:
        """Build suffix records for the given block-local sample indices."""
        positions = self.samples[sample_idx]
        segment_offsets = positions - self._origins[sample_idx]
        n_context = (segment_offsets - 1) % _CONTEXT_LENGTH + 1
        padding = np.where(n_context == segment_offsets, 2 * END + 1, 0)
        return make_records(
            _SUFFIX_DTYPE,
            key=self._ahead[positions, 0].astype(np.int64) << 32,
            position=self.first_position + positions,
            run=self._run_ends[positions] - positions + 1,
            before=np.where(
                _CONTEXT_OFFSETS < n_context[:, None],
                self._behind[positions],
                padding[:, None],
            ),
        )

    def roles(self, sample_idx: np.ndarray) -> np.ndarray:
        """Classify each given sample as an L-type split, S-type split, LMS suffix or unwanted."""
        roles = np.where(
            self._is_turn[sample_idx],
            _TURN,
            self._ahead[self.samples[sample_idx], 0] & 1,
        )
        return np.where(self._is_wanted[sample_idx], roles, _UNWANTED)

    def forks(self, sample_idx: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Build mismatch records: each sample's leading symbols and the last one's run length."""
        positions = self.samples[sample_idx]
        context_ends = np.minimum(positions + _CONTEXT_LENGTH, len(self.rows) - 1)
        return make_records(
            _MISMATCH_DTYPE,
            key=keys,
            position=self.first_position + positions,
            run=self._run_ends[context_ends] - context_ends + 1,
            ahead=self._ahead[positions] >> 1,
        )


def _scan_blocks(text: RecordSpool) -> Iterator[_Block]:
    first_position = first_sample = 0
    for rows in text.read():
        yield (block := _Block(rows, first_position, first_sample))
        first_position += len(rows)
        first_sample += len(block.samples)


def _substring_dtype(alphabet_size: int) -> np.dtype:
    key_dtype = (
        "i8"
        if (2 * alphabet_size) ** len(_CONTEXT_OFFSETS) < 1 << 63
        else f"S{4 * len(_CONTEXT_OFFSETS)}"
    )
    return np.dtype([("key", key_dtype), ("sample", "i4"), ("wanted", "?")], align=True)


def _name_substrings(
    substrings: PriorityQueue, store: BlockStore
) -> tuple[RecordSpool, int]:
    """Return the reduced text of substring ranks and the rank count; strings still end in ``END``."""
    by_position = PriorityQueue(store, _NAME_DTYPE)
    n_names, last_key = 0, None
    for rows in substrings.drain():
        keys = rows["key"]
        is_new = np.append(
            last_key is None or keys[0] != last_key, keys[1:] != keys[:-1]
        )
        names = n_names + np.cumsum(is_new)
        by_position.push(
            make_records(
                _NAME_DTYPE, key=rows["sample"], symbol=names, wanted=rows["wanted"]
            )
        )
        n_names, last_key = int(names[-1]), keys[-1]

    reduced_text = RecordSpool(store, TEXT_DTYPE)
    remainder = np.empty(0, TEXT_DTYPE)
    for name_rows in by_position.drain():
        rows = make_records(
            TEXT_DTYPE, symbol=name_rows["symbol"], wanted=name_rows["wanted"]
        )
        rows = concat_records([remainder, rows])
        boundary = np.flatnonzero(rows["symbol"] == END).max(initial=-1) + 1
        reduced_text.append(rows[:boundary])
        remainder = rows[boundary:]
    return reduced_text, n_names


def _resolve_samples(
    text: RecordSpool, reduced_sa: Iterable[np.ndarray], store: BlockStore
) -> Iterator[np.ndarray]:
    """Map the suffix array of the reduced text back to samples of the original text.

    Adjacent suffixes with a common prefix of names match up to the samples where their names first
    differ. These mismatch samples are fetched in the same scan and compared to complete the LCP.
    """
    requests = PriorityQueue(store, _REQUEST_DTYPE)
    n_requests = prev_sample_id = 0
    for rows in reduced_sa:
        current, lcps = rows["position"], rows["lcp"]
        lookups = np.column_stack(
            [current, current + lcps, _lag(current, prev_sample_id) + lcps]
        ).ravel()
        requests.push(
            make_records(
                _REQUEST_DTYPE, key=lookups, ticket=n_requests + np.arange(len(lookups))
            )
        )
        n_requests = n_requests + len(lookups)
        prev_sample_id = current[-1]

    samples = PriorityQueue(store, _SAMPLE_DTYPE)
    mismatches = PriorityQueue(store, _MISMATCH_DTYPE)
    for block in _scan_blocks(text):
        for lookups in requests.pop_below(block.first_sample + len(block.samples)):
            sample_idx = lookups["key"] - block.first_sample
            request_ids = lookups["ticket"]
            is_mismatch = request_ids % 3 > 0
            mismatches.push(
                block.forks(sample_idx[is_mismatch], request_ids[is_mismatch])
            )
            current = sample_idx[~is_mismatch]
            keys = request_ids[~is_mismatch]
            roles = block.roles(current)
            samples.push(
                make_records(
                    _SAMPLE_DTYPE, key=keys, role=roles, suffix=block.suffixes(current)
                )
            )

    mismatch_pairs = Cursor(mismatches.drain(), _MISMATCH_DTYPE)
    for rows in samples.drain():
        current, previous = mismatch_pairs.take(2 * len(rows)).reshape(-1, 2).T
        differs = (current["ahead"] != previous["ahead"]) | (current["ahead"] == END)
        run_lcps = _CONTEXT_LENGTH + np.minimum(current["run"], previous["run"])
        extra_lcps = np.where(differs.any(axis=1), differs.argmax(axis=1), run_lcps)
        rows["suffix"]["lcp"] = (
            current["position"] - rows["suffix"]["position"] + extra_lcps
        )
        yield rows


def _partition_by_role(
    samples: Iterable[np.ndarray], store: BlockStore
) -> list[RecordSpool]:
    """Partition the ``wanted`` samples into L-type splits, S-type splits and LMS suffixes.

    Each LMS suffix's ``lcp`` is relative to the previous LMS suffix in the output.
    """
    spools = [RecordSpool(store, _SUFFIX_DTYPE) for _ in (_L_CUT, _S_CUT, _TURN)]
    min_lcp = _INT32_MAX
    for rows in samples:
        suffixes = concat_records([rows["suffix"]])
        lms_idx = np.flatnonzero(rows["role"] == _TURN)
        suffixes["lcp"][lms_idx], min_lcp = _segment_minima(
            suffixes["lcp"], lms_idx, min_lcp
        )
        for role, spool in enumerate(spools):
            spool.append(suffixes.compress(rows["role"] == role))
    return spools


def _induce(
    seeds: Iterable[np.ndarray],
    splits: Iterable[np.ndarray],
    alphabet_size: int,
    store: BlockStore,
) -> Iterator[np.ndarray]:
    """Merge sorted S-type suffixes with all the L-type suffixes they induce, in ascending order.

    A record whose left context is exhausted is at a split point. Split points are popped in sorted
    order, so the next record of ``splits`` refills its context. Records are popped in batches, each
    as long as possible without inducing a suffix that would sort before a later record in it.
    """
    queue = PriorityQueue(
        store, _SUFFIX_DTYPE, seeds, front_rows=max(1, store.block_rows // 8)
    )
    split_cursor = Cursor(splits, _SUFFIX_DTYPE)
    lcp_stack = _LcpStack(alphabet_size)
    while len(rows := queue.peek()):
        typed_symbols = rows["key"] >> 32
        if (
            lcp_stack.last_typed == typed_symbols[0] != typed_symbols[-1]
            and typed_symbols[0] % 2 == 0
        ):
            rows = queue.pop(np.searchsorted(typed_symbols, typed_symbols[0], "right"))
            rows = _induce_runs(
                rows, split_cursor, lcp_stack.least_since_push(typed_symbols[0] >> 1)
            )
            prev_symbols = rows["before"][:, 0]
            can_induce = _is_l_symbol(prev_symbols) & (prev_symbols != typed_symbols[0])
        else:
            prev_symbols = rows["before"][:, 0].copy()
            exhausted_idx = np.flatnonzero(prev_symbols >> 1 == 0)
            prev_symbols[exhausted_idx] = split_cursor.peek(len(exhausted_idx))[
                "before"
            ][:, 0]
            can_induce = _is_l_symbol(prev_symbols)
            min_induced = np.minimum.accumulate(
                np.where(can_induce, prev_symbols, _INT32_MAX)
            )
            rows = _refill_context(
                queue.pop(np.count_nonzero(typed_symbols <= min_induced)), split_cursor
            )

        source_idx = np.flatnonzero(can_induce[: len(rows)])
        source_idx = source_idx[np.argsort(prev_symbols[source_idx], kind="stable")]
        target_symbols = prev_symbols[source_idx].astype(np.int64)
        times, lcps = lcp_stack.advance(rows, source_idx, target_symbols >> 1)

        induced = _extend_suffixes_left(rows.take(source_idx), lcps)
        induced["run"][induced["key"] >> 33 != target_symbols >> 1] = 1
        induced["key"] = target_symbols << 32 | times
        queue.push(induced)
        yield rows


def _induce_runs(rows: np.ndarray, split_cursor: Cursor, min_lcp: int) -> np.ndarray:
    """Return a symbol bucket's last queued suffixes, followed by all they induce in that bucket.

    The queue would return these next and in the same order, but in one tiny batch per repetition
    of the symbol.
    """
    typed_symbol, batches = rows["key"][0] >> 32, []
    while len(rows):
        batches.append(_refill_context(rows, split_cursor))
        [repeat_idx] = (rows["before"][:, 0] == typed_symbol).nonzero()
        lcps, min_lcp = _segment_minima(rows["lcp"], repeat_idx, min_lcp)
        rows = _extend_suffixes_left(rows.take(repeat_idx), lcps)
    return concat_records(batches)


def _is_l_symbol(typed_symbols: np.ndarray) -> np.ndarray:
    return (typed_symbols & 1 == 0) & (np.abs(typed_symbols >> 1) > END)


def _refill_context(rows: np.ndarray, split_cursor: Cursor) -> np.ndarray:
    [exhausted_idx] = (rows["before"][:, 0] >> 1 == 0).nonzero()
    if len(exhausted_idx):
        rows["before"][exhausted_idx] = split_cursor.take(len(exhausted_idx))["before"]
    return rows


def _extend_suffixes_left(suffixes: np.ndarray, lcps: np.ndarray) -> np.ndarray:
    """Extend each suffix left by one symbol in place, assuming that symbol continues its run."""
    suffixes["position"] -= 1
    suffixes["run"] += 1
    suffixes["lcp"] = lcps + 1
    suffixes["before"][:, :-1] = suffixes["before"][:, 1:]
    return suffixes


def _segment_minima(
    values: np.ndarray, segment_ends: np.ndarray, initial: int
) -> tuple[np.ndarray, int]:
    """Return the minimum of each segment, and the minimum of the values after the last segment.

    ``segment_ends`` are inclusive indices, and ``initial`` is treated as preceding ``values``.
    """
    padded = np.empty(len(values) + 2, values.dtype)
    padded[0], padded[1:-1], padded[-1] = initial, values, _INT32_MAX
    minima = np.minimum.reduceat(padded, np.concatenate([[0], segment_ends + 2]))
    return minima[:-1], minima[-1]


class _LcpStack:
    """A monotonic stack for querying the LCP of a popped suffix with any earlier popped suffix.

    That LCP is the minimum ``lcp`` between them, so only values below all later ones are stored.
    """

    def __init__(self, alphabet_size: int):
        self._last_push = np.full(alphabet_size, -1, np.int32)
        self._times = np.empty(0, np.int64)
        self._minima = np.empty(0, np.int32)
        self._clock = self.last_typed = self._last_run = 0

    def advance(
        self, popped: np.ndarray, source_idx: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Finalise the ``lcp`` of ``popped``, whose rows at ``source_idx`` push ascending ``symbols``.

        Returns each source's logical time and its LCP with the previous source of the same symbol.
        """
        self._settle(popped)
        times = np.concatenate([self._times, self._clock + np.arange(len(popped))])
        values = np.concatenate(
            [self._minima, popped["lcp"], np.array([_INT32_MAX], np.int32)]
        )
        push_times = self._clock + source_idx
        prev_push_times = self._last_push[symbols]
        np.copyto(
            prev_push_times[1:], push_times[:-1], where=symbols[1:] == symbols[:-1]
        )
        self._last_push[symbols] = push_times
        ranges = np.empty(2 * len(source_idx), np.intp)
        ranges[::2] = np.searchsorted(times, prev_push_times, "right")
        ranges[1::2] = len(self._times) + source_idx + 1
        lcps = np.minimum.reduceat(values, ranges)[::2]

        is_minimum = values[:-1] < np.minimum.accumulate(values[::-1])[-2::-1]
        self._times, self._minima = times[is_minimum], values[:-1][is_minimum]
        self._clock += len(popped)
        return push_times, lcps

    def least_since_push(self, symbol: int) -> int:
        """Return the minimum ``lcp`` popped since the last suffix that pushed ``symbol``."""
        return self._minima[self._times > self._last_push[symbol]].min(
            initial=_INT32_MAX
        )

    def _settle(self, popped: np.ndarray) -> None:
        """Correct ``lcp`` at bucket and type boundaries.

        A stored ``lcp`` is valid only within one type; an L-type and an S-type suffix can share
        only their leading run.
        """
        typed_symbols = popped["key"] >> 32
        run_lengths = popped["run"]
        changed_bits = typed_symbols ^ _lag(typed_symbols, self.last_typed)
        common_run = np.minimum(run_lengths, _lag(run_lengths, self._last_run))
        popped["lcp"] = np.where(
            changed_bits == 0, popped["lcp"], common_run * (changed_bits == 1)
        )
        self.last_typed, self._last_run = typed_symbols[-1], run_lengths[-1]


def _reverse_suffixes(suffixes: RecordSpool) -> Iterator[np.ndarray]:
    """Read suffixes in reverse, shifting each ``lcp`` so it still refers to the previous record."""
    prev_lcp = 0
    for rows in suffixes.read(backwards=True):
        rows["lcp"], prev_lcp = _lag(rows["lcp"], prev_lcp), rows["lcp"][-1]
        yield rows


def _negate_symbols(suffixes: np.ndarray) -> np.ndarray:
    """Negate the symbols, which reverses the order of suffixes and swaps their types."""
    suffixes["key"] = (1 - (suffixes["key"] >> 32)) << 32
    suffixes["before"] = 1 - suffixes["before"]
    return suffixes


def _lag(values: np.ndarray, fill_value: int) -> np.ndarray:
    """Return ``values`` shifted right by one, with ``fill_value`` in the first position."""
    shifted = np.empty(len(values), values.dtype)
    shifted[0], shifted[1:] = fill_value, values[:-1]
    return shifted
