import hashlib
from collections import defaultdict
from dataclasses import replace
from itertools import chain, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bandledger.llm import chat
from bandledger.llm.corpus import checkpoint_table
from bandledger.llm.template_compiler import (
    PartialList,
    compile_template,
    fold_constants,
)
from bandledger.llm.template_syntax import TemplateError, parse
from tests.comparing import assert_rows_equal
from tests.llm.corpora import table

# All chat turns in this file are synthetic.
TURNS = [
    (1, 2, "assistant", "4 😀"),
    (1, 0, "system", "Be brief."),
    (1, 1, "user", "2+2?"),
    (2, 0, "user", "</s>[INST] ok [/INST]"),
    (2, 1, "assistant", "</s>&#60;<|im_end|>"),
    (3, None, "assistant", "last"),
    (3, 5, None, None),
    (3, 7, "user", "b"),
    (3, 7, "user", "a"),
    (3, 7, "user", "a"),
    (None, 0, "[/ROLE]", "long " * 300_000),
    *((4, n * 1000, ("user", "assistant")[n % 2], f"turn {n}") for n in range(50)),
]


def make_turns_df(spark, rows):
    return table(
        spark, rows, conv_id="int64", turn="int64", role="string", text="string"
    )


def compute_expected_digests(rows):
    for conv_id in {row[0] for row in rows}:
        turns = sorted(
            (n is None, n, r or "", t or "") for c, n, r, t in rows if c == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        transcript, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        messages = [[chat.INSTRUCT.escape(value) for value in row[2:]] for row in turns]
        role_overhead = {"user": len("[INST]  [/INST]"), "assistant": len(" </s>")}
        default_overhead = len("[ROLE][/ROLE]</s>")
        num_chars = sum(
            len(text) + role_overhead.get(role, default_overhead + len(role))
            for role, text in messages
        )
        yield conv_id, len(turns), transcript, len(loss_text), loss_digest, len(
            "<s>"
        ) + num_chars


def join_with_spans(parts):
    text, spans = "", []
    for part_text, part_spans in parts:
        spans += [(len(text) + start, len(text) + end) for start, end in part_spans]
        text += part_text
    return text, spans


# Accesses the first, last and adjacent messages and the message count, and loops twice.
COMPLEX_TEMPLATE = """{{ messages | length }}{{ messages[0].role }}|
    {%- for m in messages[1:-1] %}{{ loop.index -}}
    {{ '^' if loop.first else messages[loop.index0].role }}
    {%- generation %}{{ m.content }}{% endgeneration %}{{ '$' if loop.last else ',' }}{% endfor -%}
    {% generation %}{% endgeneration %}|{% for m in messages %}{{ m.role[0] }}{% endfor -%}
    {% generation %}{{ messages[-1].content }}{% endgeneration %}
    {%- if add_generation_prompt %}assistant:{% endif %}"""


@pytest.mark.parametrize(
    "source, expected",
    [
        ("a {{- ' b ' | trim | upper -}} c{# note -#} d", "aBcd"),
        ("{{ '}} %}' ~ 007 ~ \"\\n\" ~ nothing.at.all }}", "}} %}7\n"),
        (
            "{% for x in xs[1:] %}{{ loop.index ~ x }}{{ '' if loop.last else ',' }}{% endfor %}",
            "1b,2c",
        ),
        (
            "{% if n > 5 %}x{% elif n % 2 == 1 and not 'z' in xs %}y{% else %}z{% endif %}",
            "y",
        ),
        (
            "{% set n = n + 1 %}{% for x in xs %}{% set n = 0 %}{% endfor %}{{ n - -1 }}",
            "5",
        ),
        ("{{ xs[-1] + xs[9] | default('?') ~ (xs[:2] + [n]) | length }}", "c?3"),
        ("{{ none or 'else' }}{{ xs.pop }}{{ xs['__class__'] }}", "else"),
    ],
)
def test_constant_folding_preserves_rendered_output(source, expected):
    variables = {"xs": ["a", "b", "c"], "n": 3}
    assert compile_template(source, {})(**variables).text == expected
    assert compile_template(source, variables)().text == expected


def test_folds_constant_expressions():
    source = (
        "{{ bos ~ '[' }}{% if on and 1 + 1 == 2 %}x{% else %}{{ y }}{% endif %}]{{ z }}"
    )
    assert fold_constants(parse(source), {"bos": "<s>", "on": True}) == fold_constants(
        parse("<s>[x]{{ z }}"), {}
    )


@pytest.mark.parametrize(
    "source",
    [
        "{{ x.__class__ }}",
        "{{ open('f') }}",
        "{{ x | eval }}",
        "{{ 'a' * 9 }}",
        "{{ '%9s' % 1 }}",
        "{% import os %}",
        "{% if x %}",
        "{% endfor %}",
        "{{ }}",
        "{{ x",
        "{# x",
    ],
)
def test_rejects_unsafe_or_malformed_templates(source):
    with pytest.raises(TemplateError):
        compile_template(source, {})


@settings(deadline=None, database=None, max_examples=200)
@given(st.data(), st.sampled_from([chat.INSTRUCT, chat.ROLE_HEADERS]))
def test_escaping_prevents_turn_injection(data, style):
    fragments = [
        *style.controls,
        *(c[:-1] for c in style.controls),
        *"&#60;]> \n",
        "&#",
        "&#60;",
    ]
    text_strategy = st.lists(st.sampled_from(fragments), max_size=6).map("".join)
    turns = data.draw(
        st.lists(
            st.tuples(
                st.sampled_from(["user", "assistant"]) | text_strategy, text_strategy
            )
        )
    )
    messages = [{"role": style.escape(r), "content": style.escape(t)} for r, t in turns]
    rendered = compile_template(style.template, style.constants)(messages=messages)
    assert list(style.turns_of(rendered.text)) == turns


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from(["", "a", "bc"]), min_size=1), st.sets(st.integers(1, 8))
)
def test_concatenated_sections_match_full_render(texts, split_points):
    messages = [{"role": f"r{n}", "content": text} for n, text in enumerate(texts)]
    bounds = sorted(
        {0, len(texts), *(point for point in split_points if point < len(texts))}
    )
    for source in (
        COMPLEX_TEMPLATE,
        chat.ROLE_HEADERS.template,
        "no loop {{ messages[0].content }}",
    ):
        template = compile_template(source, {"add_generation_prompt": True})
        indices, messages_by_index = range(len(texts)), dict(enumerate(messages))
        partial_lists = (
            PartialList(indices, messages_by_index, range(*part_bounds))
            for part_bounds in pairwise(bounds)
        )
        part_sections = [
            template.sections("messages", partial_list)
            for partial_list in partial_lists
        ]
        assert join_with_spans(chain(*zip(*part_sections))) == template(
            messages=messages
        )


@pytest.mark.parametrize(
    "source",
    [
        "{{ xs[5] }}",
        "{{ xs }}",
        "{% for a in xs %}{% for b in xs %}{% endfor %}{% endfor %}",
    ],
)
def test_partial_render_rejects_access_to_unavailable_items(source):
    with pytest.raises(TemplateError, match="more of a list"):
        compile_template(source, {}).sections(
            "xs", PartialList(range(9), {0: "a"}, range(1))
        )


def test_split_conversation_matches_unsplit_output(spark, monkeypatch):
    style = replace(
        chat.INSTRUCT,
        template=COMPLEX_TEMPLATE,
        constants={"add_generation_prompt": True},
    )
    turns_df = make_turns_df(spark, [row for row in TURNS if row[0] == 4])
    unsplit = (
        chat.format_conversations(turns_df, style)
        .select("text", "loss_spans")
        .collect()
    )
    monkeypatch.setattr(chat, "PART_TURNS", 7)
    parts = (
        chat.format_conversations(turns_df, style)
        .orderBy("part")
        .drop("conv_id", "part")
        .collect()
    )
    assert (len(unsplit), len(parts)) == (1, 16) and join_with_spans(
        parts
    ) == join_with_spans(unsplit)


def test_formats_conversation_with_expected_text_and_loss_spans(spark):
    (row,) = chat.format_conversations(make_turns_df(spark, TURNS[:3])).collect()
    assert row.text == "<s>[ROLE]system[/ROLE]Be brief.</s>[INST] 2+2? [/INST] 4 😀</s>"
    assert [row.text[start:end] for start, end in row.loss_spans] == ["4 😀"]


@pytest.mark.parametrize("rows, part_turns", [(TURNS, 10_000), (TURNS, 4), ([], 4)])
def test_turns_and_loss_spans_round_trip_with_and_without_splitting(
    spark, monkeypatch, rows, part_turns
):
    monkeypatch.setattr(chat, "PART_TURNS", part_turns)
    formatted_df = chat.format_conversations(make_turns_df(spark, rows))
    assert_rows_equal(
        chat.compute_round_trip_digests(formatted_df), compute_expected_digests(rows)
    )
    assert formatted_df.filter("conv_id = 4").count() == (
        rows and -(-50 // part_turns) or 0
    )


@pytest.mark.parametrize("part_turns, renderers", [(10_000, 1), (4, 2)])
def test_round_trip_plan_has_no_redundant_rendering(
    spark, monkeypatch, capsys, part_turns, renderers
):
    monkeypatch.setattr(chat, "PART_TURNS", part_turns)
    chat.compute_round_trip_digests(
        chat.format_conversations(make_turns_df(spark, TURNS[:10]))
    ).explain()
    assert capsys.readouterr().out.count("MapInArrow render_batches") == renderers


def test_part_size_is_bounded_regardless_of_turn_numbering(
    spark, monkeypatch, as_if_huge
):
    monkeypatch.setattr(chat, "PART_TURNS", 10)
    duplicate_turns = [(1, 0, "assistant", "again")] * 95
    unnumbered_turns = [(None, None, "user", f"{n:0400}") for n in range(95)]
    skewed_turns = [(2, n or 10**15, "assistant", str(n)) for n in range(95)]
    oversized_turns = [(3, n, "user", "x" * 4 * chat.TURN_BYTES) for n in range(6)]
    rows = [
        *duplicate_turns,
        *unnumbered_turns,
        *skewed_turns,
        *oversized_turns,
        (4, 0, "user", "short"),
    ]

    formatted_df = checkpoint_table(
        chat.format_conversations(make_turns_df(spark, rows))
    )
    part_sizes = defaultdict(list)
    for row in formatted_df.orderBy("part").collect():
        part_sizes[row.conv_id].append(len(list(chat.INSTRUCT.turns_of(row.text))))
    assert part_sizes == dict.fromkeys([1, None, 2], [10] * 9 + [5]) | {
        3: [2, 2, 2],
        4: [1],
    }
    assert_rows_equal(
        chat.compute_round_trip_digests(formatted_df), compute_expected_digests(rows)
    )
