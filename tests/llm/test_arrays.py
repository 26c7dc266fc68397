import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from bandledger.llm import arrays
from bandledger.llm.routing import Route
from bandledger.llm.words import Words
from tests.llm.corpora import lowercase_ascii, words

TEXTS = st.lists(st.text("abAB é\t\n\x00\x1c", max_size=40), max_size=6)
FAST_SETTINGS = settings(deadline=None, database=None, max_examples=150)


@FAST_SETTINGS
@given(TEXTS)
def test_word_hashes_match_iff_words_are_equal(texts):
    tokenized = Words.split(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in words(lowercase_ascii(text))]
    hashes = tokenized.hashed(fold_case=True)
    assert hashes.lengths.tolist() == [len(words(text)) for text in texts]
    assert (
        len(set(zip(expected, hashes.hashes)))
        == len(set(expected))
        == len(set(hashes.hashes))
    )
    normalized = "".join(f"{word} " for text in texts for word in words(text))
    assert tokenized.single_spaced()[0].tobytes() == normalized.encode()


@FAST_SETTINGS
@given(st.lists(st.integers(-(2**63), 2**63 - 1)), st.booleans())
def test_column_compression_round_trips(values, ascending):
    columns = np.array([values, values[::-1]], np.int64)
    assert np.array_equal(
        arrays.decompress_columns(arrays.compress_columns(*columns, rising=ascending)),
        columns,
    )


def test_split_batches_keeps_all_rows_intact():
    texts = ["a" * size for size in (0, 5, 500, 5, 5, 0, 90)]
    batches = list(arrays.split_batches([pa.record_batch({"text": texts})], 50))
    assert len(batches) > 1
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts


def test_multi_hop_route_bounds_fan_out_and_partition_skew():
    route = Route(fan_out=10, hops=3)
    num_entries = 500_000
    targets = route.part_of(arrays.mix64(np.arange(num_entries)))
    current = np.arange(num_entries) % route.parts
    for hop in (1, 2, 3):
        sources = current
        current = route.stops(targets, current, hop)
        assert len(np.unique(sources << 32 | current)) <= route.parts * route.fan_out
        assert np.bincount(current).max() < 1.3 * num_entries / route.parts
    assert np.array_equal(current, targets)
