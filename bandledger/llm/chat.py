"""Format conversations for training with a compiled chat template, and parse them back."""

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import groupby
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from bandledger.llm.arrays import rows_to_batch, split_batches
from bandledger.llm.corpus import (
    checkpoint_with_metrics,
    text_or_empty,
    with_prefix_sums,
)
from bandledger.llm.template_compiler import PartialList, compile_template
from bandledger.operators.joins import lookup_join

# Maximum turns per part. Longer conversations are split into parts rendered by separate tasks.
PART_TURNS = 10_000
# Each multiple of this many bytes in a turn's text counts as an extra turn towards PART_TURNS.
TURN_BYTES = 2048
# Turns of context available on each side of a part, and at each end of its conversation.
CONTEXT_TURNS = 4
# Output characters a task buffers before emitting a batch.
BATCH_CHARS = 1 << 20

FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)
DIGESTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


@dataclass(frozen=True)
class ChatFormat:
    """A chat template over ``messages``, each of which has a ``role`` and a ``content``.

    ``controls`` are the control strings reserved for the template, and ``constants`` its settings.
    ``turn_pattern`` matches one rendered turn. Its last matched group captures the text. The role
    comes from the ``role`` group if that matched, and otherwise from the name of the text group.
    """

    template: str
    controls: Sequence[str]
    turn_pattern: str
    constants: Mapping[str, Any] = field(default_factory=dict)

    @cached_property
    def _control_starts(self) -> re.Pattern:
        patterns = (
            f"{re.escape(s[0])}(?={re.escape(s[1:])})" for s in ("&#", *self.controls)
        )
        return re.compile("|".join(patterns))

    def escape(self, text: str) -> str:
        """Escape the first character of each control string, and of ``&#``, as ``&#<code>;``."""
        return self._control_starts.sub(lambda match: f"&#{ord(match[0])};", text)

    @staticmethod
    def unescape(text: str) -> str:
        """Reverse :meth:`escape`."""
        return re.sub("&#([0-9]+);", lambda match: chr(int(match[1])), text)

    def turns_of(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Parse a formatted conversation, yielding (role, text) for each turn."""
        for turn in re.finditer(self.turn_pattern, formatted, re.DOTALL):
            explicit_role = turn.groupdict().get("role")
            role = (
                turn.lastgroup
                if explicit_role is None
                else self.unescape(explicit_role)
            )
            yield role, self.unescape(turn[turn.lastgroup])


INSTRUCT = ChatFormat(
    template="""
        {{- bos_token -}}
        {%- for message in messages -%}
            {%- if message.role == 'user' -%}
                {{ '[INST] ' ~ message.content ~ ' [/INST]' }}
            {%- elif message.role == 'assistant' -%}
                {{ ' ' }}{% generation %}{{ message.content }}{% endgeneration %}{{ eos_token }}
            {%- else -%}
                {{ '[ROLE]' ~ message.role ~ '[/ROLE]' ~ message.content ~ eos_token }}
            {%- endif -%}
        {%- endfor -%}
        {{- ' ' if add_generation_prompt else '' -}}
    """,
    controls=("<s>", "</s>", "[INST]", "[/INST]", "[ROLE]", "[/ROLE]"),
    turn_pattern=(
        r"\[INST\] (?P<user>.*?) \[/INST\]| (?P<assistant>.*?)</s>"
        r"|\[ROLE\](?P<role>.*?)\[/ROLE\](?P<text>.*?)</s>"
    ),
    constants={"bos_token": "<s>", "eos_token": "</s>", "add_generation_prompt": False},
)

ROLE_HEADERS = ChatFormat(
    template=r"""
        {%- for message in messages -%}
            {{ '<|im_start|>' ~ message.role ~ '<|im_sep|>' }}
            {%- if message.role == 'assistant' -%}
                {% generation %}{{ message.content }}<|im_end|>{% endgeneration %}
            {%- else -%}
                {{ message.content }}<|im_end|>
            {%- endif -%}
            {{ '\n' }}
        {%- endfor -%}
        {%- if add_generation_prompt %}<|im_start|>assistant<|im_sep|>{% endif -%}
    """,
    controls=("<|im_start|>", "<|im_sep|>", "<|im_end|>"),
    turn_pattern=r"<\|im_start\|>(?P<role>.*?)<\|im_sep\|>(?P<text>.*?)<\|im_end\|>",
    constants={"add_generation_prompt": False},
)


def format_conversations(turns: DataFrame, chat: ChatFormat = INSTRUCT) -> DataFrame:
    """Render (conv_id, turn, role, text) rows as (conv_id, part, text, loss_spans).

    ``loss_spans`` holds the code point ranges that the template marks as generated. Control strings
    in a text or role are escaped before rendering, so a message cannot inject a turn.

    Rows are ordered by turn (nulls last), role and text; duplicates are kept. A null text or role
    is treated as empty, and all rows with a null conv_id form one conversation.

    ``part`` is null unless a conversation exceeds ``PART_TURNS`` turns, with long turns counting as
    several. Such a conversation is split into rows that, concatenated in ``part`` order, give
    exactly the text and loss mask of a single rendering. In that case a template may loop over the
    messages, count them, and index those within ``CONTEXT_TURNS`` of either end or of the current
    message. Any other access raises an error.
    """
    template = compile_template(chat.template, chat.constants)

    def to_message(role: str, text: str) -> dict[str, str]:
        return {"role": chat.escape(role), "content": chat.escape(text)}

    def render_conversations(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, group in groupby(rows, lambda row: row[0]):
            yield conv_id, None, *template(
                messages=[to_message(*row[1:]) for row in group]
            )

    def render_parts(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (conv_id, part, n_parts, first, end, total), group in groupby(
            rows, lambda row: row[:6]
        ):
            messages = {
                position: to_message(role, text) for *_, position, role, text in group
            }
            partial_messages = PartialList(range(total), messages, range(first, end))
            for index, section in enumerate(
                template.sections("messages", partial_messages)
            ):
                yield conv_id, index * n_parts + part, *section

    def apply_renderer(rows: DataFrame, render: Callable, part: Column) -> DataFrame:
        """Render rows, then overwrite ``part`` so that a filter on it can prune this branch."""

        def render_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _rows_to_batches(render(_batches_to_rows(batches)), FORMATTED_SCHEMA)

        rendered = rows.mapInArrow(render_batches, from_arrow_schema(FORMATTED_SCHEMA))
        return rendered.withColumn("part", part)

    rows = turns.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    regular, oversized = _separate_oversized_conversations(rows)
    regular = regular.repartition("conv_id").sortWithinPartitions(
        "conv_id", *_turn_order()
    )
    formatted = apply_renderer(
        regular.drop("turn"), render_conversations, F.lit(None).cast("long")
    )
    if oversized is None:
        return formatted
    formatted_parts = apply_renderer(
        _split_into_parts(oversized), render_parts, F.coalesce("part", F.lit(0))
    )
    return formatted.union(formatted_parts)


def compute_round_trip_digests(
    formatted: DataFrame, chat: ChatFormat = INSTRUCT
) -> DataFrame:
    """Parse formatted conversations into ``DIGESTS_SCHEMA`` rows to validate against the source.

    ``turns_sha256`` hashes each turn's role and text, both newline-terminated. ``loss_sha256``
    hashes the unescaped text under the loss mask. Only multi-part conversations are shuffled, and
    their parts are streamed in order.
    """

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, parts in groupby(_batches_to_rows(batches), lambda row: row[0]):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = chars = 0
            for *_, text, spans in parts:
                turns = [
                    f"{role}\n{content}\n" for role, content in chat.turns_of(text)
                ]
                loss_text = "".join(
                    chat.unescape(text[span["start"] : span["end"]]) for span in spans
                )
                turns_hash.update("".join(turns).encode())
                loss_hash.update(loss_text.encode())
                n_turns = n_turns + len(turns)
                loss_chars = loss_chars + len(loss_text)
                chars += len(text)
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), chars

    formatted = formatted.select(*FORMATTED_SCHEMA.names)
    formatted_parts = formatted.where("part IS NOT NULL").repartition("conv_id")
    return (
        formatted.where("part IS NULL")
        .union(formatted_parts.sortWithinPartitions("conv_id", "part"))
        .mapInArrow(
            lambda batches: _rows_to_batches(compute_digests(batches), DIGESTS_SCHEMA),
            from_arrow_schema(DIGESTS_SCHEMA),
        )
    )


def _turn_order() -> list[Column | str]:
    return [F.asc_nulls_last("turn"), "role", "text"]


def _turn_weight() -> Column:
    return F.expr(f"1 + octet_length(text) div {TURN_BYTES}")


def _separate_oversized_conversations(
    rows: DataFrame,
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into regular and oversized conversations. The latter is None if there are none."""
    keyed = rows.selectExpr("*", "coalesce(string(conv_id), '') AS conversation")
    totals = keyed.groupBy("conversation").agg(F.sum(_turn_weight()).alias("weight"))
    oversized = checkpoint_with_metrics(
        totals.where(F.col("weight") > PART_TURNS).drop("weight")
    )
    if not oversized.rows:
        return rows, None
    regular = lookup_join(keyed, oversized, ["conversation"], "left_anti").select(
        *rows.columns
    )
    return regular, lookup_join(keyed, oversized, ["conversation"], "left_semi")


def _split_into_parts(oversized: DataFrame) -> DataFrame:
    """Co-locate each part's turns and context turns, annotated with the part's boundaries.

    Parts are split by cumulative weight, so their size is bounded even with skewed turn numbers.
    """
    # Checkpoint a stable row id as a tiebreaker, so even duplicate rows can go to different parts.
    indexed = checkpoint_with_metrics(
        oversized.withColumn("copy", F.monotonically_increasing_id())
    )
    weights = {"before": _turn_weight(), "place": F.lit(1)}
    with_positions = with_prefix_sums(
        indexed, ["conversation"], [*_turn_order(), "copy"], **weights
    )

    conversation_window = Window.partitionBy("conversation")
    part_bounds = (
        with_positions.groupBy(
            "conversation", F.expr(f"before div {PART_TURNS} AS part")
        )
        .agg(F.min("place").alias("first"), (F.max("place") + 1).alias("end"))
        .withColumn("parts", F.max("part").over(conversation_window) + 1)
        .withColumn("total", F.max("end").over(conversation_window))
    )
    context_sql = f"sequence(first - {CONTEXT_TURNS}, end + {CONTEXT_TURNS})"
    head_tail_sql = (
        f"sequence(0L, {CONTEXT_TURNS}) || sequence(total - {CONTEXT_TURNS}, total)"
    )
    return (
        part_bounds.withColumn(
            "place", F.expr(f"explode(array_union({context_sql}, {head_tail_sql}))")
        )
        .join(with_positions, ["conversation", "place"])
        .repartition("conv_id", "part")
        .sortWithinPartitions("conv_id", "part")
        .select(
            "conv_id", "part", "parts", "first", "end", "total", "place", "role", "text"
        )
    )


def _batches_to_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in split_batches(batches, BATCH_CHARS):
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, chars = [], 0
    for row in rows:
        buffer.append(row)
        chars += sum(len(value) if isinstance(value, str) else 8 for value in row)
        if chars >= BATCH_CHARS:
            yield rows_to_batch(buffer, schema)
            buffer, chars = [], 0
    if buffer:
        yield rows_to_batch(buffer, schema)
