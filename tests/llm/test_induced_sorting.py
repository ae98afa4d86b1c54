"""Test the external suffix sorter and priority queue against built-in sorting, in memory and on disk."""

import heapq
import random
import tracemalloc
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stayscout.llm.external_memory import (
    BlockStore,
    PriorityQueue,
    RecordSpool,
    make_records,
)
from stayscout.llm.induced_sorting import END, TEXT_DTYPE, sort_suffixes

ENTRY = np.dtype([("key", "i8")])


def sort_suffix_blocks(strings, offset_limit, store):
    text = RecordSpool(store, TEXT_DTYPE)
    for string in strings:
        symbols = np.append(np.frombuffer(string, np.uint8).astype(int) + 2, END)
        text.append(
            make_records(
                TEXT_DTYPE,
                symbol=symbols,
                wanted=np.arange(len(symbols)) < offset_limit,
            )
        )
    return sort_suffixes(text, 258, store)


def assert_suffix_order_and_lcp(strings, offset_limit, store):
    suffixes = [
        string[start:] for string in strings for start in range(len(string) + 1)
    ]
    offsets = [start for string in strings for start in range(len(string) + 1)]
    blocks = sort_suffix_blocks(strings, offset_limit, store)
    actual = [pair for block in blocks for pair in block[["position", "lcp"]].tolist()]
    positions = [position for position, _ in actual]
    assert positions == sorted(
        set(positions), key=lambda i: (suffixes[i], i), reverse=True
    )
    required = {
        i for i, suffix in enumerate(suffixes) if suffix and offsets[i] < offset_limit
    }
    assert required <= set(positions)
    for previous, (position, lcp) in zip(positions, actual[1:], strict=False):
        assert lcp == len(commonprefix([suffixes[previous], suffixes[position]]))


RUNS = st.lists(
    st.tuples(st.sampled_from(b"\0abc\xff"), st.integers(1, 7)), max_size=25
)
STRINGS = RUNS.map(lambda runs: b"".join(bytes([byte]) * count for byte, count in runs))


@settings(max_examples=120, deadline=None, database=None)
@given(
    st.lists(STRINGS, max_size=4),
    st.integers(1, 3),
    st.integers(0, 200),
    st.integers(8, 500),
)
def test_suffix_order_and_lcp_match_brute_force(
    strings, repeats, offset_limit, block_rows
):
    strings = [string * repeats for string in strings] + [
        string[1:] for string in strings
    ]
    assert_suffix_order_and_lcp(
        strings, offset_limit, BlockStore("unused", 1 << 30, block_rows)
    )


def fibonacci_word(steps):
    previous, current = b"a", b"ab"
    for _ in range(steps):
        previous, current = current, current + previous
    return current


@pytest.mark.parametrize(
    "strings",
    [
        [],
        [b"", b""],
        [b"a" * 700, b"a" * 350 + b"b"],
        [bytes(range(256)), bytes(range(255, -1, -1))] * 2,
        [fibonacci_word(13), fibonacci_word(12)],
    ],
    ids=["none", "empty", "runs", "monotone", "deep recursion"],
)
def test_sorts_edge_cases_when_fully_spilled_to_disk(strings, tmp_path):
    assert_suffix_order_and_lcp(
        strings, 1000, BlockStore(str(tmp_path), 0, block_rows=64)
    )
    assert not list(tmp_path.iterdir())


def test_peak_memory_is_less_than_half_of_output_size(tmp_path):
    rng = random.Random(1)
    strings = (bytes(rng.choices(b"abcdefgh", k=400)) for _ in range(600))
    store = BlockStore(tmp_path.as_uri(), memory_bytes=1 << 16, block_rows=1024)
    tracemalloc.start()
    try:
        output_bytes = sum(
            block.nbytes for block in sort_suffix_blocks(strings, 400, store)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert store.spilled_bytes > output_bytes > 2 * peak_bytes


def test_priority_queue_matches_heapq_across_spilled_runs(tmp_path):
    rng, heap = random.Random(2), []
    queue = PriorityQueue(BlockStore(str(tmp_path), 0, block_rows=4), ENTRY)
    for _ in range(150):
        keys = [rng.randrange(5000) for _ in range(rng.randrange(90))]
        queue.push(make_records(ENTRY, key=keys))
        heap = sorted(heap + keys)
        popped = queue.pop(min(len(queue.peek()), rng.randrange(6)))["key"].tolist()
        assert popped == [heapq.heappop(heap) for _ in popped]
    assert [key for rows in queue.drain() for key in rows["key"].tolist()] == sorted(
        heap
    )
