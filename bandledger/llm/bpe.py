"""Byte-level BPE encoding and decoding, with merges vectorized over a table of distinct words.

Instead of merging word by word, a task concatenates the distinct words of many documents and
indexes the positions of each mergeable token pair. Each merge is then applied once, in rank order,
at all of its positions, and only the adjacent pairs are re-evaluated.
"""

import base64
import heapq
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import filterfalse, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bandledger.llm import arrays, unicode_classes
from bandledger.llm.corpus import repartition_if_small, text_or_empty

# Pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes of text that share one word table and one merge pass.
REPLAY_BYTES = 12 << 20
# Maximum number of text pieces converted to Python strings at a time.
SPLIT_PIECES = 20_000


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: tokens indexed by rank, and the merge rank of each mergeable token pair.

    ``enabling`` holds the tokens that appear in a pair whose merge rank is lower than their own.
    """

    tokens: pa.BinaryArray
    byte_ranks: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray
    enabling: frozenset[int]
    pattern: str
    stand_ins: Mapping[str, str]

    @classmethod
    def read(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Read a local rank file with one Base64-encoded token and its rank per line."""
        with open(path, "rb") as lines:
            fields = (line.split() for line in lines if line.strip())
            return cls.of(
                {base64.b64decode(token): int(rank) for token, rank in fields}, pattern
            )

    @classmethod
    def of(cls, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Build a vocabulary from token ranks, which must include all 256 single bytes."""
        tokens = [None] * (max(ranks.values()) + 1)
        merges = {}
        for token, rank in ranks.items():
            tokens[rank] = token
            for split in range(1, len(token)):
                if token[:split] in ranks and token[split:] in ranks:
                    merges[ranks[token[:split]] << 32 | ranks[token[split:]]] = rank
        pairs = sorted(merges)
        return cls(
            pa.array(tokens, pa.binary()),
            np.array([ranks[bytes([byte])] for byte in range(256)], np.int32),
            np.array(pairs, np.int64),
            np.array([*(merges[pair] for pair in pairs), -1], np.int32),
            frozenset(
                t for pair in pairs for t in divmod(pair, 1 << 32) if t > merges[pair]
            ),
            pattern,
            unicode_classes.stand_ins(),
        )

    def merge_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or -1 if the pair cannot be merged."""
        return self.pair_ranks[
            arrays.find(self.pairs, left.astype(np.int64) << 32 | right)
        ]

    def spell(self, ids: pa.Array) -> pa.BinaryArray:
        """Decode each row of packed or unpacked token ids to bytes."""
        if pa.types.is_list(ids.type):
            flat_ids = ids.flatten()
            bounds = arrays.lengths_to_offsets(
                ids.value_lengths().fill_null(0).to_numpy()
            )
        else:
            data, offsets = arrays.get_bytes_and_offsets(ids.fill_null(b""))
            flat_ids, bounds = data.view("<u4"), offsets // 4
        token_bytes = self.tokens.take(flat_ids)
        if token_bytes.null_count:
            raise ValueError("An id is not in the vocabulary")
        data, offsets = arrays.get_bytes_and_offsets(token_bytes)
        return arrays.binaries(data, offsets[bounds])


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize (doc_id, text) rows into (doc_id, n_tokens, ids). Large inputs are not shuffled.

    ``ids`` is an array or, with ``packed``, little-endian 32-bit integers as stored in training
    shards. ``round_trip`` adds a ``decoded`` column without needing a second Python worker per
    task. Special tokens are not recognized. Null text yields no tokens; document ids may be null
    or duplicated.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, REPLAY_BYTES):
            arrays.release_memory()
            pieces, indices = _split_distinct_pieces(
                batch["text"], broadcast_vocab.value.pattern
            )
            piece_tokens = _encode_pieces(pieces, broadcast_vocab.value)
            for chunk in arrays.split_batches(
                [batch.append_column("uses", indices)], 1 << 20
            ):
                tokens, bounds = _gather_tokens(chunk["uses"], piece_tokens)
                ids = (arrays.binaries if packed else arrays.lists)(tokens, bounds)
                columns = {
                    "doc_id": chunk["doc_id"],
                    "n_tokens": np.diff(bounds),
                    "ids": ids,
                }
                if round_trip:
                    columns["decoded"] = broadcast_vocab.value.spell(ids)
                yield pa.record_batch(columns)

    texts = repartition_if_small(
        docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    )
    schema = f"doc_id long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return texts.mapInArrow(encode_batches, schema + ", decoded binary" * round_trip)


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode a column of packed or unpacked token ids to bytes. Null rows decode to empty bytes.

    An id that is not in the vocabulary raises an error.
    """

    @F.arrow_udf("binary")
    def decoded(column: pa.Array) -> pa.Array:
        chunks = (column[i : i + 256] for i in range(0, len(column), 256))
        return pa.concat_arrays(list(map(vocabulary.spell, chunks)))

    return decoded(ids)


def _split_distinct_pieces(
    texts: pa.Array, pattern: str
) -> tuple[pa.Array, pa.ListArray]:
    """Split texts at guaranteed word boundaries, so the regex runs once per distinct piece.

    The default pattern starts a word at every space adjacent to a visible ASCII character. Returns
    the distinct pieces, and each text as a list of indices into them.
    """
    data, bounds = arrays.get_bytes_and_offsets(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    if pattern == SPLIT_PATTERN:
        is_visible = (data > 0x20) & (data < 0x7F)
        is_boundary[1:-2] = (data[1:-1] == 0x20) & (is_visible[:-2] | is_visible[2:])
    is_boundary[bounds] = True
    piece_offsets = np.flatnonzero(is_boundary)
    pieces = arrays.binaries(data, piece_offsets).view(pa.string()).dictionary_encode()
    return pieces.dictionary, arrays.lists(
        pieces.indices, np.searchsorted(piece_offsets, bounds)
    )


def _encode_pieces(pieces: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Return the token ids of each piece, using one merge pass over all distinct words."""
    chunks = (
        pieces[i : i + SPLIT_PIECES] for i in range(0, len(pieces) + 1, SPLIT_PIECES)
    )
    word_chunks = (_split_words(chunk.to_numpy(False), vocabulary) for chunk in chunks)
    words = pa.concat_arrays(
        [pa.array(chunk, pa.list_(pa.string())) for chunk in word_chunks]
    )
    word_table = words.values.view(pa.binary()).dictionary_encode()
    indices = arrays.lists(word_table.indices, words.offsets.to_numpy())
    arrays.release_memory()
    return arrays.lists(
        *_gather_tokens(indices, _apply_merges(word_table.dictionary, vocabulary))
    )


def _split_words(pieces: np.ndarray, vocabulary: Vocabulary) -> Iterator[list[str]]:
    """Pre-tokenize each piece. Characters of ambiguous Unicode class match via placeholders."""
    pattern = regex.compile(vocabulary.pattern)
    if vocabulary.stand_ins.keys().isdisjoint(
        "".join(filterfalse(str.isascii, pieces))
    ):
        return map(pattern.findall, pieces)
    table = str.maketrans(vocabulary.stand_ins)
    return (
        [
            piece[match.start() : match.end()]
            for match in pattern.finditer(piece.translate(table))
        ]
        for piece in pieces
    )


def _gather_tokens(
    indices: pa.ListArray, lookup: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Gather the token lists at ``indices`` in ``lookup``. Return flat tokens and row offsets."""
    tokens = lookup.take(indices.flatten())
    bounds = tokens.offsets.to_numpy()[
        arrays.lengths_to_offsets(indices.value_lengths().to_numpy())
    ]
    return tokens.flatten().to_numpy().astype("<i4", copy=False), bounds.astype(
        np.int64
    )


def _apply_merges(words: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Return the token ids of each word. Words already in the vocabulary skip merging."""
    word_ranks = pc.index_in(words, vocabulary.tokens)
    data, bounds = arrays.get_bytes_and_offsets(
        pc.if_else(word_ranks.is_valid(), b"\0", words)
    )
    symbols = vocabulary.byte_ranks[data]
    symbols[bounds[:-1][np.asarray(word_ranks.is_valid())]] = (
        word_ranks.drop_null().to_numpy()
    )

    table = _SymbolTable(symbols, bounds, vocabulary)
    while table.due:
        table.merge(heapq.heappop(table.due))
    is_active = symbols >= 0
    return arrays.lists(
        symbols[is_active], arrays.lengths_to_offsets(is_active)[bounds]
    )


class _SymbolTable:
    """Words as doubly linked lists of tokens, with an inverted index of their mergeable pairs.

    ``index`` maps a merge rank to the positions of its left tokens. Stale entries are not removed
    when a neighbour changes; ``rank_at`` identifies the ones that are still valid.
    """

    def __init__(self, symbols: np.ndarray, bounds: np.ndarray, vocabulary: Vocabulary):
        self.symbols = symbols
        self.bounds = bounds
        self.vocabulary = vocabulary
        self.after = np.arange(1, len(symbols) + 1, dtype=np.int32)
        self.before = self.after - 2
        non_empty = np.diff(bounds) > 0
        self.before[bounds[:-1][non_empty]] = self.after[bounds[1:][non_empty] - 1] = -1
        self.rank_at = np.full(len(symbols), -1, np.int32)
        self.index: dict[int, list[np.ndarray]] = {}
        self.due: list[int] = []
        left_pos = np.flatnonzero(self.after >= 0)
        for chunk in np.array_split(left_pos, len(left_pos) // 500_000 + 1):
            self._enter(chunk)

    def merge(self, rank: int) -> None:
        """Apply one merge at all its positions. Overlaps, as in ``aaa``, resolve left to right."""
        left_pos = np.sort(np.concatenate(self.index.pop(rank)))
        left_pos = left_pos[
            (self.rank_at[left_pos] == rank) & arrays.run_starts(left_pos)
        ]
        overlaps = self.after[left_pos[:-1]] == left_pos[1:]
        if overlaps.any():
            run_lengths = np.diff(
                np.flatnonzero(np.concatenate([[True], ~overlaps, [True]]))
            )
            left_pos = left_pos[
                arrays.ranges(np.zeros_like(run_lengths), run_lengths) % 2 == 0
            ]
        if len(left_pos) > 1 and rank in self.vocabulary.enabling:
            left_pos = self._up_to_lower_rank(left_pos, rank)

        right_pos = self.after[left_pos]
        next_pos = self.after[right_pos]
        self.symbols[left_pos], self.after[left_pos] = rank, next_pos
        self.symbols[right_pos] = self.rank_at[right_pos] = self.rank_at[left_pos] = -1
        has_next = next_pos >= 0
        self.before[next_pos[has_next]] = left_pos[has_next]
        prev_pos = self.before[left_pos]
        self._enter(np.concatenate([prev_pos[prev_pos >= 0], left_pos[has_next]]))

    def _up_to_lower_rank(self, left_pos: np.ndarray, rank: int) -> np.ndarray:
        """Return each word's positions through the first that enables a lower-rank merge.

        The remaining positions are requeued.
        """
        merged = np.full_like(left_pos, rank)
        prev_pos = self.before[left_pos]
        next_pos = self.after[self.after[left_pos]]
        prev_tokens = np.where(
            np.append(False, next_pos[:-1] == left_pos[1:]),
            rank,
            self.symbols[prev_pos],
        )
        enables = np.zeros(len(left_pos), bool)
        for neighbour, *pair in (
            (prev_pos, prev_tokens, merged),
            (next_pos, merged, self.symbols[next_pos]),
        ):
            new_ranks = self.vocabulary.merge_ranks(*pair)
            enables |= (neighbour >= 0) & (new_ranks >= 0) & (new_ranks < rank)
        if not enables.any():
            return left_pos
        word_ids = np.searchsorted(self.bounds, left_pos, "right")
        deferred = np.append(
            False, np.maximum.accumulate(word_ids * enables)[:-1] == word_ids[1:]
        )
        self._enter(
            np.concatenate(
                [left_pos[deferred], self.after[left_pos[deferred & (next_pos >= 0)]]]
            )
        )
        return left_pos[~deferred]

    def _enter(self, left_pos: np.ndarray) -> None:
        """Index the pairs that start at these positions."""
        ranks = self.vocabulary.merge_ranks(
            self.symbols[left_pos], self.symbols[self.after[left_pos]]
        )
        self.rank_at[left_pos] = ranks
        entries = np.sort((ranks.astype(np.int64) << 32 | left_pos)[ranks >= 0])
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        bounds = arrays.run_bounds(ranks)
        for rank, (start, end) in zip(
            ranks[bounds[:-1]].tolist(), pairwise(bounds.tolist())
        ):
            if rank not in self.index:
                self.index[rank] = []
                heapq.heappush(self.due, rank)
            self.index[rank].append(positions[start:end])
