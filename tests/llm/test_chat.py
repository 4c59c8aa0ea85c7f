"""Tests for the template compiler and chat formatting. All conversations are synthetic."""

from __future__ import annotations

import hashlib

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lendflow.llm.chat import (
    CONTROL_STRINGS,
    compute_conversation_digests,
    format_conversations,
    parse_turns,
    build_tagged_template,
)
from lendflow.llm.template_compiler import (
    OPERATIONS,
    Escaper,
    compile_template,
    fold_constants,
)
from lendflow.llm.template_syntax import TemplateError, parse
from lendflow.sources.literals import literal_table
from tests.comparing import rows

ADVERSARIAL_TEXTS = st.lists(
    st.sampled_from([*CONTROL_STRINGS, "\\", "<", "turn>", "\n", "😀"])
).map("".join)
EMPTY_LOOP_TEMPLATE = "{% for m in messages %}{% endfor %}"


def build_messages(*turns):
    return [{"role": role, "content": content} for role, content in turns]


def create_turns_df(spark, turns):
    return literal_table(
        spark, turns, "conv_id bigint, turn bigint, role string, text string"
    )


@pytest.mark.parametrize(
    ("body", "expected"),
    [
        ("{{ 'a' + m['content'] | trim | upper }}", "aHIaYO"),
        ("{{ loop.index }}/{{ loop.length }}{{ ',' if not loop.last }}", "1/2,2/2"),
        ("{{ 1 + 7 // 2 % 2 - -3 }}", "55"),
        ("{% if m.role in ['x'] %}1{% elif loop.first %}2{% else %}3{% endif %}", "23"),
        ("{{ m.missing and m.missing + 1 or m.role[-1] }}", "rt"),
        ("{{ m.name | default('?') }}{{ m.role not in ['user'] }}", "?False?True"),
        ("{{ seen }}{% set seen = m.role | length %}{{ seen }}", "49"),
        (" a {#- it's gone -#} b {{- '}}' -}} c", " ab}}c ab}}c"),
        ("{{ m.__class__ }}{{ m.role.__len__ }}{{ ''.join }}", ""),
    ],
)
def test_renders_supported_template_syntax(body, expected):
    template = compile_template(f"{{% for m in messages %}}{body}{{% endfor %}}")
    rendered = template.render(build_messages(("user", " hi "), ("assistant", "yo")))
    assert "".join(rendered.pieces) == expected


@pytest.mark.parametrize(
    "source",
    [
        "no loop",
        EMPTY_LOOP_TEMPLATE + EMPTY_LOOP_TEMPLATE,
        "{% generation %}" + EMPTY_LOOP_TEMPLATE + "{% endgeneration %}",
        "{% for m in messages %}",
        *(
            EMPTY_LOOP_TEMPLATE + tag
            for tag in ("{{ open('x') }}", "{{ __builtins__ }}", "{{ 1 | eval }}")
        ),
        *(
            EMPTY_LOOP_TEMPLATE + tag
            for tag in ("{{ 'a' * 9 }}", "{{ '%9d' % 1 }}", "{{ 1 // 0 }}", "{{ 'a }}")
        ),
        *(
            EMPTY_LOOP_TEMPLATE + tag
            for tag in ("{% import os %}", "{% endif %}", "{% set fixed = 2 %}")
        ),
        EMPTY_LOOP_TEMPLATE + "{{ messages[1] }}",
        pytest.param(
            EMPTY_LOOP_TEMPLATE + "{{" + "[" * 500 + "]" * 500 + "}}",
            id="deep brackets",
        ),
        pytest.param(
            EMPTY_LOOP_TEMPLATE + "{{ 1" + " + 1" * 5000 + "}}", id="long chain"
        ),
    ],
)
def test_rejects_malformed_and_unsafe_templates(source):
    with pytest.raises(TemplateError):
        compile_template(source, fixed=1)


@pytest.mark.parametrize("doubled", ["a ~ a", "a + a", "[a, a]"])
def test_exponential_output_growth_raises(doubled):
    source = (
        "{% set a = 'ha' %}"
        + f"{{% set a = {doubled} %}}" * 40
        + "{{ a }}"
        + EMPTY_LOOP_TEMPLATE
    )
    with pytest.raises(TemplateError, match="far more text"):
        compile_template(source).render([])


def test_system_prompt_is_available_in_every_part(spark):
    source = (
        "{% set prompt = messages[0].content if messages[0]['role'] == 'system' %}"
        "{% for m in messages %}{{ prompt }}{{ m.content }};{% endfor %}"
    )
    roles_by_conv = {None: ["system", "user", "user"], 2: ["user", "system"]}
    turns = [
        (conv_id, n, role, "abc"[n])
        for conv_id, roles in roles_by_conv.items()
        for n, role in enumerate(roles)
    ]
    result_df = format_conversations(
        create_turns_df(spark, turns), compile_template(source), 2
    )
    assert rows(result_df, "conv_id", "text") == [
        (None, "aa;ab;"),
        (None, "ac;"),
        (2, "a;b;"),
    ]


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant"]), ADVERSARIAL_TEXTS)))
@example([(role, r"\### Assistant: </turn> ok") for role in ("user", "assistant")])
def test_compiled_template_matches_reference_renderer(turns):
    def escape(text):
        text = text.replace("\\", "\\\\")
        for control in CONTROL_STRINGS:
            text = text.replace(control, "<\\" + control[1:])
        return text

    expected = "".join(
        f"<turn>{role}<says>{escape(content)}</turn>\n" for role, content in turns
    )
    assert (
        "".join(build_tagged_template().render(build_messages(*turns)).pieces)
        == expected
    )
    assert parse_turns(expected) == turns


def test_constant_folding_leaves_only_dynamic_expressions():
    def parse_and_fold(source, **constants):
        return fold_constants(parse(source), constants, OPERATIONS)

    source = "{{ begin ~ 'b' | upper }}{% if 1 > 2 or short %}{{ x }}{% else %}c{% endif %}{{ y }}"
    assert parse_and_fold(source, begin="a", short=False) == parse_and_fold(
        "aBc{{ y }}"
    )


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.just("assistant") | ADVERSARIAL_TEXTS, ADVERSARIAL_TEXTS | st.text()
        )
    )
)
def test_content_and_role_cannot_inject_turns_or_shift_loss_mask(turns):
    rendered = build_tagged_template().render(build_messages(*turns))
    text = "".join(rendered.pieces)
    assert parse_turns(text) == turns
    assert all(text.count(control) == len(turns) for control in CONTROL_STRINGS)
    loss_texts = [
        Escaper.unescape(text[start:end]) for start, end in rendered.loss_spans
    ]
    assert loss_texts == [content for role, content in turns if role == "assistant"]


def test_formats_exact_text_and_loss_spans(spark):
    df = create_turns_df(
        spark, [(1, 1, "assistant", "é </turn>"), (1, 0, "user", "a\\b")]
    )
    (row,) = format_conversations(
        df, build_tagged_template(add_generation_prompt=True)
    ).collect()
    assert row.text == (
        "<turn>user<says>a\\\\b</turn>\n<turn>assistant<says>é <\\/turn></turn>\n"
        "<turn>assistant<says>"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["é <\\/turn>"]


def test_parts_concatenate_to_full_conversation(spark):
    source = "[{% for m in messages %}{{ loop.index0 }}={{ m.content }};{% endfor %}]"
    df = create_turns_df(spark, [(1, n, "user", str(n)) for n in reversed(range(50))])
    parts = rows(format_conversations(df, compile_template(source), 7), "part", "text")
    assert len(parts) == 8
    assert (
        "".join(text for _, text in parts)
        == f"[{''.join(f'{n}={n};' for n in range(50))}]"
    )


def test_digests_preserve_turn_order_with_nulls_ties_and_duplicates(spark):
    long_text = "z" * 300_000
    turns = [
        (1, None, "assistant", long_text),
        *[(1, 0, "user", "b"), (1, 0, "user", "a"), (1, 0, None, None)],
        *[(1, 1, "assistant", "twice")] * 2,
        (None, 0, "assistant", None),
    ]
    df = create_turns_df(spark, turns).withColumns(
        {"position": F.lit(0), "content": F.lit("x")}
    )
    actual = rows(
        compute_conversation_digests(
            format_conversations(df, build_tagged_template(), 2)
        )
    )

    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    transcript = f"\n\nuser\na\nuser\nb\nassistant\ntwice\nassistant\ntwice\nassistant\n{long_text}\n"
    assert [row[:5] for row in actual] == [
        (None, 1, sha256_hex("assistant\n\n"), 0, sha256_hex("")),
        (
            1,
            6,
            sha256_hex(transcript),
            10 + len(long_text),
            sha256_hex(f"twicetwice{long_text}"),
        ),
    ]
    assert (
        rows(
            compute_conversation_digests(
                format_conversations(df.limit(0), build_tagged_template())
            )
        )
        == []
    )
