"""Test the NumPy helpers against pure Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import split_ascii_words
from viewlake.llm import tasks
from viewlake.llm.arrays import KeyIndex, records
from viewlake.llm.blocks import Exchange
from viewlake.llm.elias_fano import EliasFano
from viewlake.llm.groups import find_local_roots
from viewlake.llm.words import tokenize_normalized, tokenize_on_whitespace

examples = settings(deadline=None, database=None, derandomize=True)


@examples
@given(st.lists(st.none() | st.text("aaaaaaAbé\x00 \t\n\u00a0", max_size=40)))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = tokenize_on_whitespace(
        pa.array(["skipped", *texts], pa.string())[1:], lower_ascii=True
    )
    expected = [word for text in texts for word in split_ascii_words(text, lower=True)]
    assert words.counts.tolist() == [len(split_ascii_words(text)) for text in texts]
    assert [
        word.encode() for word in words.strings(np.arange(len(expected))).to_pylist()
    ] == expected
    hashes = words.hashes().tolist()
    assert len(set(zip(hashes, expected))) == len(set(hashes)) == len(set(expected))


def test_tokenize_normalized_ignores_case_and_punctuation():
    words = tokenize_normalized(pa.array(["«Été», she said—“OK”!\u00a0x2"]))
    assert words.strings(np.arange(5)).to_pylist() == ["été", "she", "said", "ok", "x2"]


@examples
@given(st.lists(st.integers(0, 300), unique=True))
def test_key_index_handles_collisions(keys):
    index = KeyIndex.of(np.array(keys, np.uint64) << 3)
    positions = index.find(np.arange(301, dtype=np.uint64) << 3)
    assert positions.tolist() == [
        keys.index(key) if key in keys else -1 for key in range(301)
    ]


@examples
@given(st.lists(st.integers(-(2**63), 2**63 - 1)))
def test_exchange_preserves_record_order_within_buckets(values):
    exchange = Exchange(
        np.dtype([("value", "i8"), ("is_odd", "?")]), buckets=3, spans=(1,)
    )
    numbers = np.array(values, np.int64)
    blocks = exchange.scatter(
        records(exchange.dtype, value=numbers, is_odd=numbers % 2), numbers % 3
    )
    assert exchange.gather(blocks).tolist() == [
        (value, value % 2) for value in sorted(values, key=lambda v: v % 3)
    ]


@examples
@given(
    st.lists(
        st.integers(0, 40) | st.integers(0, 2**40), min_size=1, max_size=400
    ).map(sorted)
)
def test_elias_fano_returns_values_and_successors(values):
    values = np.array(values)
    sequence = EliasFano(EliasFano.encode(values))
    assert sequence[np.arange(len(values))].tolist() == values.tolist()
    targets = np.concatenate([values, values + 1, values // 2, [0, 2**50]])
    positions, is_equal = sequence.successor(targets)
    assert positions.tolist() == np.searchsorted(values, targets).tolist()
    assert is_equal.tolist() == np.isin(targets, values).tolist()


def test_elias_fano_is_compact():
    values = np.sort(np.random.default_rng(0).integers(0, 2**24, 2**16))
    assert 8 * EliasFano.encode(values).nbytes / len(values) < 14


@examples
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30))))
def test_local_root_is_min_node_of_connected_component(edges):
    expected = list(range(31))
    for edge in edges:
        low, high = sorted(expected[node] for node in edge)
        expected = [low if root == high else root for root in expected]
    assert (
        find_local_roots(31, *np.array(edges, int).reshape(-1, 2).T).tolist()
        == expected
    )


def test_slice_batches_limits_size_without_splitting_texts():
    texts = [
        "a" * tasks.MAX_SLICE_BYTES,
        None,
        "b",
        "c" * 3 * tasks.MAX_SLICE_BYTES,
        "d",
    ]
    slices = [
        batch["text"].to_pylist()
        for batch in tasks.slice_batches([pa.record_batch({"text": texts})])
    ]
    assert slices == [texts[:2], ["b"], [texts[3]], ["d"]]
