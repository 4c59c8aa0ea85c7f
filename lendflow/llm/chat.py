"""Formatting conversation turns as training text with a loss mask, and parsing the result."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendflow.llm.batches import arrow_schema, to_record_batch
from lendflow.llm.corpus import sanitize_text
from lendflow.llm.template_compiler import ChatTemplate, Escaper, compile_template
from lendflow.operators.joins import skew_safe_join
from lendflow.operators.ranking import with_group_position

CONTROL_STRINGS = ("<turn>", "<says>", "</turn>")
TAGGED_TEMPLATE_SOURCE = r"""
{%- for message in messages -%}
    {{ '<turn>' ~ message.role | escape ~ '<says>' }}
    {%- if message.role == trained_role -%}
        {% generation %}{{ message.content | escape }}{% endgeneration %}
    {%- else -%}
        {{ message.content | escape }}
    {%- endif -%}
    {{ '</turn>' ~ '\n' }}
{%- endfor -%}
{%- if add_generation_prompt -%}
    {{ '<turn>' ~ trained_role | escape ~ '<says>' }}
{%- endif -%}
"""
TAGGED_TURN_PATTERN = re.compile(r"<turn>(.*?)<says>(.*?)</turn>\n", re.DOTALL)

FORMATTED_SCHEMA = "conv_id bigint, part bigint, text string, loss_spans array<struct<start: bigint, end: bigint>>"
DIGESTS_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint"
)
ROWS_PER_BATCH = 256


def build_tagged_template(
    trained_role: str = "assistant", add_generation_prompt: bool = False
) -> ChatTemplate:
    """Build a template with one ``<turn>role<says>text</turn>`` line per turn.

    The loss mask covers only the text of ``trained_role`` messages.
    """
    constants = {
        "trained_role": trained_role,
        "add_generation_prompt": add_generation_prompt,
    }
    return compile_template(TAGGED_TEMPLATE_SOURCE, CONTROL_STRINGS, **constants)


def format_conversations(
    turns: DataFrame, template: ChatTemplate, turns_per_part: int = 256
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as ``text`` and ``loss_spans``.

    Each row is passed to the template as a message with ``role`` and ``content``; nulls become
    empty strings. Messages are ordered by ``turn`` (nulls last), then role and text. Duplicate rows
    are separate messages, rows with a null ``conv_id`` form one conversation, and other columns are
    ignored. Long texts are not truncated, and empty input produces empty output.

    A conversation of up to ``turns_per_part`` messages produces one row, with ``part`` 0. Longer
    ones are numbered and rendered across tasks; concatenate the parts in order for the full text.
    Spans are end-exclusive code point offsets from the start of their part.
    """
    messages = turns.select(
        "conv_id",
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("content"),
    )
    order = [F.col("turn").asc_nulls_last(), "role", "content"]
    part = F.floor((F.col("position") - 1) / turns_per_part).alias("part")
    numbered = with_group_position(messages, ["conv_id"], order)
    message = F.struct("position", "role", "content")
    sorted_messages = F.sort_array(F.collect_list(message))
    parts = numbered.groupBy("conv_id", part, "group_size").agg(sorted_messages)
    if template.reads_opener:
        first_messages = numbered.filter("position = 1").select(
            F.struct("conv_id").alias("key"), message
        )
        parts = skew_safe_join(
            parts.withColumn("key", F.struct("conv_id")), first_messages, "key"
        ).drop("key")
    schema = arrow_schema(FORMATTED_SCHEMA)

    def render_part(
        conv_id: int | None,
        part: int,
        n_turns: int,
        messages: list[dict],
        *first_message,
    ) -> tuple:
        rendered = template.render(
            messages, part * turns_per_part, n_turns, *first_message
        )
        return conv_id, part, "".join(rendered.pieces), rendered.loss_spans

    def render_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _rows_to_batches(
            (render_part(*row) for row in _iter_rows(batches)), schema
        )

    return parts.mapInArrow(render_partition, FORMATTED_SCHEMA)


def parse_turns(text: str) -> list[tuple[str, str]]:
    """Parse text rendered with ``build_tagged_template`` into ``(role, text)`` pairs."""
    return [
        tuple(map(Escaper.unescape, turn)) for turn in TAGGED_TURN_PATTERN.findall(text)
    ]


def compute_conversation_digests(formatted: DataFrame) -> DataFrame:
    """Parse and hash ``build_tagged_template`` output to verify that no text was lost or leaked.

    ``turns_sha256`` covers the role and text of every turn, each followed by a newline.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text under the loss mask. Hashing is
    sequential, so one task streams all parts of a conversation, with only a few in memory at once.
    """
    schema = arrow_schema(DIGESTS_SCHEMA)

    def hash_conversation(conv_id: int | None, parts: Iterable[tuple]) -> tuple:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = n_chars = 0
        for _, text, spans in parts:
            turns = parse_turns(text)
            loss_text = "".join(
                Escaper.unescape(text[s["start"] : s["end"]]) for s in spans
            )
            turns_hash.update(
                "".join(f"{role}\n{content}\n" for role, content in turns).encode()
            )
            loss_hash.update(loss_text.encode())
            n_turns += len(turns)
            loss_chars += len(loss_text)
            n_chars += len(text)
        return (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            n_chars,
        )

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(_iter_rows(batches), lambda row: row[0])
        return _rows_to_batches(
            (hash_conversation(*conversation) for conversation in conversations), schema
        )

    sorted_df = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_df.select("conv_id", "text", "loss_spans").mapInArrow(
        hash_partition, DIGESTS_SCHEMA
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in batches:
        for row in zip(*batch.columns, strict=True):
            yield [value.as_py() for value in row]


def _rows_to_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, ROWS_PER_BATCH)):
        yield to_record_batch(list(zip(*chunk, strict=True)), schema)
