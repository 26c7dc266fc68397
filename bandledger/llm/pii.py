"""PII detection and masking: regexes for structured kinds, a skip-chain CRF for the rest.

The CRF's nodes are the candidate tokens, those containing an uppercase letter or a digit; all other
tokens serve as context. Chain edges connect adjacent nodes, and a skip edge connects each node to
the next similar one in its document, unless their context windows already overlap. Tokens are
similar if they share a case-insensitive prefix, which also links inflected forms of a name.
"""

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from bandledger.llm import arrays, pii_words, skip_chain
from bandledger.llm.corpus import repartition_if_small, text_or_empty
from bandledger.llm.pii_examples import Span, inject_synthetic_examples
from bandledger.llm.pii_patterns import KINDS, find_pattern_spans
from bandledger.llm.words import Words, to_space_delimited_bytes

LEARNED_KINDS = ("name", "address", "id_number", "secret")
# Bytes of text tagged per batch.
SLAB_BYTES = 1 << 20
# Tokens that share a prefix of this many bytes are connected by skip edges.
STEM_BYTES = 7
# Fraction of tokens whose lexical features are dropped in training, to generalise to unseen words.
DROPOUT = 0.5

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_LOWER, _UPPER, _DIGIT = 1, 2, 4
_LENGTH_BINS = np.array([2, 3, 4, 5, 8, 13, 20, 32])


@dataclass(frozen=True)
class Tagger:
    """A trained CRF tagger. Label 0 is non-PII and label ``n`` is ``kinds[n - 1]``."""

    kinds: Sequence[str]
    model: skip_chain.SkipChainModel
    lexicon: "_Lexicon"

    @classmethod
    def trained_on(
        cls,
        examples: Sequence[tuple[str, Sequence[Span]]],
        kinds: Sequence[str] = LEARNED_KINDS,
        dictionary: Sequence[str] = (),
    ) -> "Tagger":
        """Fit to texts and their (kind, start, end) spans. Kinds not in ``kinds`` get label 0."""
        lexicon = _Lexicon(dictionary)
        tokens = _Tokens(pa.array([text for text, _ in examples], pa.string()))
        starts, _ = tokens.code_points(np.arange(len(tokens.owners)))
        labels = np.zeros(len(starts), np.int64)
        bounds = np.searchsorted(tokens.owners, np.arange(len(examples) + 1))
        for (_, spans), (first, last) in zip(examples, pairwise(bounds)):
            for kind, start, end in spans:
                node_start, node_end = first + np.searchsorted(
                    starts[first:last], [start, end]
                )
                labels[node_start:node_end] = (
                    kinds.index(kind) + 1 if kind in kinds else 0
                )
        model = skip_chain.fit(tokens.graph(lexicon, DROPOUT), labels, len(kinds) + 1)
        return cls(kinds, model, lexicon)

    def spans(
        self, texts: pa.Array, min_confidence: float
    ) -> Iterator[tuple[int, Span]]:
        """Yield (text index, span) for each mention, a run of tokens with the same predicted kind.

        Every token must have a marginal probability of at least ``min(min_confidence, 0.5)``, and
        at least one must reach ``min_confidence``.
        """
        tokens = _Tokens(texts)
        marginals = self.model.marginals(tokens.graph(self.lexicon))[1:]
        candidates = np.flatnonzero(marginals.max(axis=0) >= min(min_confidence, 0.5))
        if not len(candidates):
            return
        labels = marginals[:, candidates].argmax(axis=0)
        is_continuation = (np.diff(candidates, prepend=-2) == 1) & tokens.continues[
            candidates
        ]
        run_starts = np.flatnonzero(~is_continuation | arrays.run_starts(labels))
        starts, ends = tokens.code_points(candidates)
        for first, last in pairwise([*run_starts, len(candidates)]):
            if marginals[:, candidates[first:last]].max() >= min_confidence:
                span = (
                    self.kinds[labels[first]],
                    int(starts[first]),
                    int(ends[last - 1]),
                )
                yield tokens.owners[candidates[first]], span


def train_tagger(
    docs_df: DataFrame,
    sample_rows: int = 1500,
    excerpt_chars: int = 500,
    dictionary: Sequence[str] = (),
) -> Tagger:
    """Train a tagger on at most ``sample_rows`` distinct rows, sampled by text hash.

    If ``docs_df`` is annotated with ``spans`` of (kind, start, end), training uses every span in
    the sampled rows, each with ``excerpt_chars`` of context, plus one extra excerpt per row.
    Otherwise synthetic mentions are injected into that excerpt. Null text is treated as empty, null
    spans and spans with a null field are ignored, and an empty table gives a tagger trained on
    synthetic examples only.

    A ``dictionary`` of the language's common words helps tell names from other capitalised words.
    """
    is_annotated = (
        dict(docs_df.dtypes)
        .get("spans", "")
        .startswith("array<struct<kind:string,start:")
    )
    sample = _sample_excerpts(docs_df, is_annotated, sample_rows, excerpt_chars)
    if kinds := {kind for _, spans in sample for kind, _, _ in spans} - set(KINDS):
        return Tagger.trained_on(sample, sorted(kinds), dictionary)
    # Skip excerpts with digits: they may contain real PII, which would be learned as non-PII.
    base_texts = [text for text, _ in sample if not any(map(str.isdigit, text))] or [""]
    texts = [base_texts[i % len(base_texts)] for i in range(sample_rows)] + [
        ""
    ] * sample_rows
    synthetic_examples = [
        inject_synthetic_examples(text, seed, dictionary)
        for seed, text in enumerate(texts)
    ]
    return Tagger.trained_on(synthetic_examples, LEARNED_KINDS, dictionary)


def _sample_excerpts(
    docs_df: DataFrame, is_annotated: bool, max_rows: int, excerpt_chars: int
) -> list[tuple]:
    """Collect the sampled rows' excerpts and spans. Only these are shuffled or sent to the driver."""
    schema = pa.schema({"text": pa.string(), "spans": _SPANS_TYPE})

    def to_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            rows = zip(*(column.to_pylist() for column in batch.columns))
            yield arrays.rows_to_batch(
                [_extract_excerpt(text, spans, excerpt_chars) for text, spans in rows],
                schema,
            )

    is_sampled = (
        F.pmod(
            F.xxhash64(text_or_empty()), F.lit(docs_df.count() // (3 * max_rows) + 1)
        )
        == 0
    )
    spans = (F.col("spans") if is_annotated else F.lit(None)).cast(
        from_arrow_type(_SPANS_TYPE)
    )
    return (
        docs_df.where(is_sampled)
        .select(text_or_empty().alias("text"), spans.alias("spans"))
        .mapInArrow(to_excerpts, from_arrow_schema(schema))
        .distinct()
        .orderBy(F.xxhash64("text", "spans"))
        .take(max_rows)
    )


def _extract_excerpt(
    text: str, spans: list[dict] | None, excerpt_chars: int
) -> tuple[str, list[Span]]:
    """Return an excerpt of ``text`` and the spans with their offsets remapped to it.

    The excerpt consists of one window chosen by text hash and a context window around each span.
    Overlapping windows are merged, and the results are joined with newlines.
    """
    valid_spans = (
        tuple(span.values())
        for span in spans or ()
        if span and None not in span.values()
    )
    pending_spans = sorted(valid_spans, key=lambda span: -span[1])
    sample_start = zlib.crc32(text.encode()) % max(len(text) - excerpt_chars, 1)
    context_windows = (
        (max(start - excerpt_chars // 2, 0), end + excerpt_chars // 2)
        for _, start, end in pending_spans
    )
    windows = []
    for start, end in sorted(
        [(sample_start, sample_start + excerpt_chars), *context_windows]
    ):
        if windows and start <= windows[-1][1]:
            windows[-1][1] = max(windows[-1][1], end)
        else:
            windows.append([start, end])
    remapped_spans, offset = [], 0
    for start, end in windows:
        while pending_spans and pending_spans[-1][1] < end:
            kind, span_start, span_end = pending_spans.pop()
            remapped_spans.append(
                (kind, span_start - start + offset, span_end - start + offset)
            )
        offset += end - start + 1
    return "\n".join(text[start:end] for start, end in windows), remapped_spans


def detect_pii(
    docs_df: DataFrame, tagger: Tagger, min_confidence: float = 0.7, mask: bool = False
) -> DataFrame:
    """Return the PII ``spans`` of each (doc_id, text) row as (kind, start, end) in code points.

    Spans are ordered by kind, regex kinds first, then by start. Every regex match is kept; the
    tagger adds only mentions that overlap no match. With ``mask``, the output also includes
    ``text``, with each span replaced by its kind in brackets. Null text is treated as empty, and
    ids may be null or duplicated.
    """
    broadcast_tagger = docs_df.sparkSession.sparkContext.broadcast(tagger)
    kind_order = {kind: rank for rank, kind in enumerate((*KINDS, *tagger.kinds))}
    schema = pa.schema(
        [("doc_id", pa.int64()), ("spans", _SPANS_TYPE)]
        + [("text", pa.string())] * mask
    )

    def tag_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, SLAB_BYTES):
            texts = batch["text"]
            spans = _find_pattern_matches(texts)
            predicted_spans = [[] for _ in spans]
            for row, span in broadcast_tagger.value.spans(texts, min_confidence):
                predicted_spans[row].append(span)
            for matches, mentions in zip(spans, predicted_spans):
                matches += sorted(
                    _drop_overlapping_mentions(matches, mentions),
                    key=lambda span: kind_order[span[0]],
                )
            masked_columns = (
                [list(map(_mask_spans, texts.to_pylist(), spans))] if mask else []
            )
            yield pa.record_batch(
                [batch["doc_id"], spans, *masked_columns], schema=schema
            )

    texts_df = repartition_if_small(
        docs_df.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    )
    return texts_df.mapInArrow(tag_batches, from_arrow_schema(schema))


def _find_pattern_matches(texts: pa.Array) -> list[list[Span]]:
    """Find each text's regex matches. Texts with no digit or "@" cannot match and are skipped."""
    data, bounds = arrays.get_bytes_and_offsets(texts)
    trigger_offsets = np.flatnonzero(
        (data == ord("@")) | ((data >= ord("0")) & (data <= ord("9")))
    )
    candidate_mask = np.diff(np.searchsorted(trigger_offsets, bounds)) > 0
    return [
        find_pattern_spans(text.as_py()) if is_candidate else []
        for text, is_candidate in zip(texts, candidate_mask)
    ]


def _drop_overlapping_mentions(matches: list[Span], mentions: list[Span]) -> list[Span]:
    if not matches or not mentions:
        return mentions
    covered = bytearray(max(end for *_, end in matches))
    for _, start, end in matches:
        covered[start:end] = b"\1" * (end - start)
    return [span for span in mentions if 1 not in covered[span[1] : span[2]]]


def _mask_spans(text: str, spans: list[Span]) -> str:
    """Replace each span with ``[KIND]``. Overlapping spans are merged and take the first's kind."""
    pieces, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            pieces += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(pieces) + text[cursor:]


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Classify each UTF-8 byte as lowercase, uppercase or digit, or 0 for anything else.

    Uppercase is recognised in ASCII and Latin-1, and punctuation in those and U+2000 to U+2FFF.
    """
    lookup_table = np.zeros(256, np.uint8)
    lookup_table[ord("a") : ord("z") + 1] = lookup_table[0x80:] = _LOWER
    lookup_table[ord("A") : ord("Z") + 1], lookup_table[ord("0") : ord("9") + 1] = (
        _UPPER,
        _DIGIT,
    )
    classes = np.frombuffer(bytearray(data).translate(lookup_table.tobytes()), np.uint8)
    lead_offsets = np.flatnonzero(data >= 0xC2)
    for lead_byte, width in ((0xC2, 2), (0xE2, 3)):
        classes[
            lead_offsets[data[lead_offsets] == lead_byte, None] + np.arange(width)
        ] = 0
    upper_offsets = lead_offsets[
        (data[lead_offsets] == 0xC3) & (data[lead_offsets + 1] < 0x9F)
    ]
    classes[upper_offsets] = classes[upper_offsets + 1] = _UPPER
    return classes


class _Lexicon:
    """Maps word hashes to the word lists containing them. The last list is the common-word dictionary."""

    def __init__(self, dictionary: Sequence[str]):
        list_texts = (
            " ".join(word_list) for word_list in (*pii_words.WORD_CLASSES, dictionary)
        )
        words = Words.split(
            pa.array([re.sub(r"\W", " ", text) for text in list_texts])
        ).hashed(True)
        self._hashes, inverse = np.unique(words.hashes, return_inverse=True)
        self._bits = np.zeros(len(self._hashes) + 1, np.int64)
        np.bitwise_or.at(self._bits, inverse, 1 << words.owners())

    def lists_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return a membership bitmask for each hash, with one bit per word list."""
        return self._bits[arrays.find(self._hashes, hashes)]


class _Tokens:
    """The alphanumeric tokens in a batch of texts, and the subset that are CRF nodes."""

    def __init__(self, texts: pa.Array):
        data, self.offsets = to_space_delimited_bytes(texts)
        classes = _classify_bytes(data)
        self.words = words = Words.runs(data, self.offsets, classes > 0)
        class_masks = np.bitwise_or.reduceat(classes, words.starts)
        self.shapes = class_masks | classes[words.starts] << 3
        self.nodes = np.flatnonzero(class_masks != _LOWER)
        self.owners = np.searchsorted(words.bounds, self.nodes, "right") - 1
        self.adjacent = (np.diff(self.nodes, prepend=-2) == 1) & ~arrays.run_starts(
            self.owners
        )
        gap_start = words.ends[self.nodes - 1]
        has_single_separator = (words.starts[self.nodes] - gap_start == 1) & (
            data[gap_start] != ord("\n")
        )
        self.continues = self.adjacent & has_single_separator

    def graph(self, lexicon: _Lexicon, dropout: float = 0) -> skip_chain.Graph:
        """Build the CRF graph: node features, chain edges and skip edges."""
        words, nodes = self.words, self.nodes
        hashes = words.hashed(fold_case=True).hashes
        word = {offset: self._near(hashes, offset) for offset in (-2, -1, 0, 1, 2)}
        shape = {offset: self._near(self.shapes, offset) for offset in word}
        length_bin = np.searchsorted(
            _LENGTH_BINS, words.ends[nodes] - words.starts[nodes], "right"
        )
        # Encode the gap between each token and the next as its first and last byte.
        gap_ends = np.roll(words.starts, -1) - 1
        gaps = words.data[words.ends].astype(np.int64) << 8 | words.data[gap_ends]
        gaps[words.bounds[1:][np.diff(words.bounds) > 0] - 1] = 0
        gap_before = self._near(gaps, -1)
        gap_after = gaps[nodes]
        # A token's category combines its shape with its word list membership.
        category = {
            offset: lexicon.lists_of(word[offset]) << 6 | shape[offset]
            for offset in word
        }

        phrase_position, phrase_categories = self._phrases(category[0])
        lexical_features = [word[0], self._affixes(-3), self._affixes(-2)]
        raw_features = [
            *lexical_features,
            *(word[offset] for offset in word if offset),
            shape[0],
            shape[0] << 8 | length_bin,
            shape[0] << 16 | gap_before,
            shape[0] << 16 | gap_after,
            (shape[0] << 8 | length_bin) << 32 | gap_before << 16 | gap_after,
            shape[-1] << 16 | shape[0] << 8 | shape[1],
            word[-1] + shape[0],
            (word[-1] == word[0]) | (word[1] == word[0]),
            (category[-1] << 20 | category[0]) << 20 | category[1],
            ((shape[-1] << 16 | gap_before) << 16 | gap_after) << 12
            | shape[0] << 6
            | shape[1],
            (category[0] << 16 | gap_before) << 2
            | self.continues << 1
            | np.roll(self.continues, -1),
            *category.values(),
            phrase_position << 20 | phrase_categories,
            (phrase_position << 16 | gap_before) << 6 | shape[0],
            category[-1] << 20 | category[0],
            category[0] << 20 | category[1],
            (category[-1] << 16 | gap_before) << 6 | shape[0],
            (category[1] << 16 | gap_after) << 6 | shape[0],
            category[-2] << 6 | shape[-1],
            category[2] << 6 | shape[1],
        ]
        features = np.array(
            [
                arrays.combine_hashes(arrays.mix64(values), i)
                for i, values in enumerate(raw_features)
            ]
        )
        if dropout:
            dropout_nodes = np.flatnonzero(
                np.random.default_rng(0).random(len(nodes)) < dropout
            )
            # Drop features by making them unique: a feature that occurs only once gets no weight.
            features[: len(lexical_features), dropout_nodes] += dropout_nodes + 1

        chain_targets = np.flatnonzero(self.adjacent)
        stem_keys = arrays.combine_hashes(self._affixes(STEM_BYTES), self.owners)
        order = np.argsort(stem_keys, kind="stable")
        is_distant = np.diff(nodes[order], prepend=0) > len(word)
        repeats = np.flatnonzero(
            ~arrays.run_starts(stem_keys[order]) & is_distant & (length_bin[order] > 1)
        )
        edges = [
            (chain_targets - 1, chain_targets),
            (order[repeats - 1], order[repeats]),
        ]
        return skip_chain.Graph(features, edges)

    def code_points(self, node_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the given nodes' start and end offsets within their texts, in code points."""
        continuation_offsets = np.flatnonzero(self.words.data & 0xC0 == 0x80)
        token_indices = self.nodes[node_indices]
        text_starts, starts, ends = (
            byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
            for byte_offsets in (
                self.offsets[self.owners[node_indices]],
                self.words.starts[token_indices],
                self.words.ends[token_indices],
            )
        )
        return starts - text_starts, ends - text_starts

    def _phrases(self, categories: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return two features of the phrase (contiguous run of nodes) containing each node.

        The first encodes the phrase length and the node's position in it. The second is the bitwise
        OR of the phrase's categories.
        """
        run_starts = np.flatnonzero(~self.continues)
        lengths = np.diff(run_starts, append=len(categories))
        positions = arrays.ranges(np.zeros_like(run_starts), lengths)
        position_codes = np.minimum(np.repeat(lengths, lengths), 4) << 2 | np.minimum(
            positions, 3
        )
        return position_codes, np.repeat(
            np.bitwise_or.reduceat(categories, run_starts), lengths
        )

    def _affixes(self, length: int) -> np.ndarray:
        """Hash each node's prefix of ``length`` bytes, or its suffix if ``length`` is negative."""
        starts = self.words.starts[self.nodes]
        ends = self.words.ends[self.nodes]
        if length < 0:
            starts = np.maximum(starts, ends + length)
        affixes = replace(
            self.words, starts=starts, ends=np.minimum(ends, starts + abs(length))
        )
        return affixes.hashed(fold_case=True).hashes

    def _near(self, values: np.ndarray, offset: int) -> np.ndarray:
        """Return the value of the token at ``offset`` from each node, or 0 if outside its text."""
        indices = self.nodes + offset
        bounds = self.words.bounds
        in_bounds = (indices >= bounds[self.owners]) & (
            indices < bounds[self.owners + 1]
        )
        return values.take(indices, mode="clip").astype(np.int64) * in_bounds
