"""Format conversations as training text with a loss mask.

Each conversation is split at turn boundaries into one or more chunks, which concatenate in order
to the full text. This lets multiple tasks render a conversation of any length in bounded memory.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from itertools import chain, groupby, islice
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from barledger.llm.rows import column, split_batches_by_size, text_of
from barledger.llm.templates import CompiledTemplate, RenderBuffer, compile_template
from barledger.operators.offsets import SortOrder, with_offsets
from barledger.operators.partitioning import repartition_for_parallelism
from barledger.scratch import materialize

_TURNS_PER_CHUNK = 256
_TURN_RANGE_KEYS = ["conversation", "stretch"]
# A turn range can only exceed this size if turn numbers are duplicated or null.
_SKEW_THRESHOLD_TURNS = 4 * _TURNS_PER_CHUNK
_ROWS_PER_BATCH = 64
_CHUNK_SCHEMA = (
    "first_turn long, n_turns long, whole boolean, text string, "
    "loss_spans array<struct<start long, end long>>"
)
_SUMMARY_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


@dataclass(frozen=True)
class ChatFormat:
    """A chat template, the control strings it emits, and a regex to parse the rendered turns.

    Roles and texts are escaped before rendering, so message content cannot inject a turn.
    Backslashes are doubled, and one is inserted after the first character of each control string.
    """

    template: str
    control_strings: tuple[str, ...]
    turn_pattern: str
    constants: Mapping[str, Any] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise ValueError(
                "control strings need two characters or more, and no backslash"
            )

    @cached_property
    def _needs_backslash(self) -> re.Pattern:
        alternatives = "|".join(map(re.escape, ("\\", *self.control_strings)))
        return re.compile(f"(?={alternatives})(.)", re.DOTALL)

    def escape(self, text: str) -> str:
        if "\\" not in text and not any(
            control in text for control in self.control_strings
        ):
            return text
        return self._needs_backslash.sub(r"\1\\", text)

    def unescape(self, text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def read_turns(self, text: str) -> list[tuple[str, str]]:
        """Parse formatted text into one (role, text) pair per turn."""
        turns = re.finditer(self.turn_pattern, text, re.DOTALL)
        return [
            (self.unescape(turn["role"]), self.unescape(turn["text"])) for turn in turns
        ]


INSTRUCT = ChatFormat(
    template="""
        {%- for message in messages -%}
            {{ bos + '[ROLE]' }}{{ message.role }}
            {%- if message.role == 'assistant' -%}
                [REPLY]{% generation %}{{ message.text }}{% endgeneration %}{{ eos }}
            {%- else -%}
                [INST]{{ message.text }}[/INST]
            {%- endif -%}
        {%- endfor -%}
        {%- if add_generation_prompt %}{{ bos }}[ROLE]assistant[REPLY]{% endif -%}
    """,
    control_strings=("<s>", "</s>", "[ROLE]", "[REPLY]", "[INST]", "[/INST]"),
    turn_pattern=r"<s>\[ROLE\](?P<role>.*?)\[(?:INST|REPLY)\](?P<text>.*?)(?:\[/INST\]|</s>)",
    constants={"bos": "<s>", "eos": "</s>", "add_generation_prompt": False},
)


def format_conversations(
    turns: DataFrame,
    chat_format: ChatFormat = INSTRUCT,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Render turns into chunks with `conv_id`, `first_turn`, `n_turns`, `text` and `loss_spans`.

    `first_turn` is zero-based, spans are end-exclusive code point offsets into the chunk's text,
    and `whole` marks a chunk that contains its entire conversation. Every row is a turn, including
    duplicates. Turns are ordered by turn number (nulls last), then by role and text. A null role or
    text is treated as empty, and rows with a null ID form one conversation. Any number of rows may
    share an ID and turn number; they are still distributed across tasks.
    """
    template = compile_template(chat_format.template, chat_format.constants)
    numbered = _number_turns(
        turns.select(
            F.struct(column(id_col).alias("conv_id")).alias("conversation"),
            column(turn_col).cast("long").alias("turn"),
            text_of(role_col).alias("role"),
            text_of(text_col).alias("text"),
        )
    )
    schema = _schema_with_conv_id(numbered, _CHUNK_SCHEMA)

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = groupby(
            _rows(batches), lambda turn: (turn["conv_id"], turn["first_turn"])
        )
        rendered = (
            _render_chunk(template, chat_format, list(chunk)) for _, chunk in chunks
        )
        return _batches(rendered, schema)

    return numbered.mapInArrow(render_batches, schema)


def summarise_conversations(
    chunks: DataFrame, chat_format: ChatFormat = INSTRUCT
) -> DataFrame:
    """Re-parse formatted conversations and summarise the resulting training input.

    Returns one row per conversation with `n_turns`, `turns_sha256` (over each turn's role and text,
    each followed by a newline), `loss_chars` and `loss_sha256` (over the unescaped text in the loss
    spans) and `formatted_chars`.

    Single-chunk conversations are summarised before the shuffle, so only the text of multi-chunk
    ones is shuffled. Digests are order-dependent, so those chunks are hashed sequentially.
    """
    schema = _schema_with_conv_id(chunks, _SUMMARY_SCHEMA)
    partial_schema = _schema_with_conv_id(
        chunks, f"{_CHUNK_SCHEMA}, summary struct<{_SUMMARY_SCHEMA}>"
    )

    def summarise_if_single_chunk(chunk: dict) -> dict:
        if not chunk["whole"]:
            return chunk
        return {
            "conv_id": chunk["conv_id"],
            "summary": _summarise_chunks([chunk], chat_format),
        }

    def get_summary(group: Iterator[dict]) -> dict:
        first = next(group)
        return first["summary"] or _summarise_chunks(chain([first], group), chat_format)

    def summarise_map_side(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _batches(map(summarise_if_single_chunk, _rows(batches)), partial_schema)

    def summarise_reduce_side(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        conversations = groupby(_rows(batches), lambda chunk: chunk["conv_id"])
        return _batches(
            ({"conv_id": key} | get_summary(group) for key, group in conversations),
            schema,
        )

    return (
        chunks.select(_schema_with_conv_id(chunks, _CHUNK_SCHEMA).names)
        .mapInArrow(summarise_map_side, partial_schema)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "first_turn")
        .mapInArrow(summarise_reduce_side, schema)
    )


def _number_turns(turns: DataFrame) -> DataFrame:
    """Assign each turn its index, partitioning by turn range rather than by whole conversation."""
    null_range_id = F.lit(2**63 - 1)
    turns = turns.withColumn(
        "stretch", F.coalesce(F.expr(f"turn div {_TURNS_PER_CHUNK}"), null_range_id)
    )
    conv_window = Window.partitionBy("conversation")
    range_offsets = materialize(
        turns.groupBy(_TURN_RANGE_KEYS)
        .count()
        .withColumn("length", F.sum("count").over(conv_window))
        .withColumn(
            "earlier",
            F.sum("count").over(conv_window.orderBy("stretch")) - F.col("count"),
        ),
        "stretches",
    )
    skewed_ranges = materialize(
        range_offsets.where(F.col("count") > _SKEW_THRESHOLD_TURNS), "crowded-stretches"
    )
    # Match the materialized keys' nullable fields, or the join would add a cast and extra shuffle.
    turns = turns.to(turns.schema.toNullable())
    # Filter out skewed ranges before the shuffle, or a single task would still have to read them.
    unskewed_turns = turns.join(skewed_ranges, _TURN_RANGE_KEYS, "left_anti").join(
        range_offsets, _TURN_RANGE_KEYS
    )
    range_window = Window.partitionBy(_TURN_RANGE_KEYS).orderBy(_turn_order())
    numbered = unskewed_turns.withColumn(
        "inside", F.row_number().over(range_window) - 1
    )
    return _assign_chunks(numbered, _turn_order()).unionByName(
        _assign_chunks(
            _number_skewed_turns(turns.join(skewed_ranges, _TURN_RANGE_KEYS)),
            ["inside"],
        )
    )


def _number_skewed_turns(turns: DataFrame) -> DataFrame:
    """Count duplicates, give each distinct turn an index range, and explode it chunk by chunk."""
    turn_counts = turns.groupBy(turns.columns).agg(F.count("*").alias("copies"))
    first = F.col("offset")
    last = F.col("offset") + F.col("copies") - 1
    chunk_starts = F.sequence(
        first - first % _TURNS_PER_CHUNK, last, F.lit(_TURNS_PER_CHUNK)
    )
    indices = F.sequence(
        F.greatest(first, "start"), F.least(last, F.col("start") + _TURNS_PER_CHUNK - 1)
    )
    numbered = with_offsets(turn_counts, "copies", _TURN_RANGE_KEYS, _turn_order())
    chunks = repartition_for_parallelism(
        numbered.withColumn("start", F.explode(chunk_starts)),
        [*_TURN_RANGE_KEYS, "start"],
    )
    return chunks.withColumn("inside", F.explode(indices))


def _turn_order() -> SortOrder:
    return [F.col("turn").asc_nulls_last(), "role", "text"]


def _assign_chunks(numbered: DataFrame, order: SortOrder) -> DataFrame:
    """Convert range indices (`inside`) to conversation indices and make each chunk contiguous."""
    index = F.col("earlier") + F.col("inside")
    return numbered.sortWithinPartitions(*_TURN_RANGE_KEYS, *order).select(
        "conversation.conv_id",
        "role",
        "text",
        "length",
        index.alias("index0"),
        (index - F.col("inside") % _TURNS_PER_CHUNK).alias("first_turn"),
    )


def _render_chunk(
    template: CompiledTemplate, chat_format: ChatFormat, turns: list[dict]
) -> dict:
    buffer = RenderBuffer()
    for turn in turns:
        is_first = turn["index0"] == 0
        is_last = turn["index0"] == turn["length"] - 1
        escaped = {name: chat_format.escape(turn[name]) for name in ("role", "text")}
        if is_first:
            template.opening({}, buffer)
        template.turn(turn | escaped | {"first": is_first, "last": is_last}, buffer)
        if is_last:
            template.closing({}, buffer)
    rendered = {
        "n_turns": len(turns),
        "text": "".join(buffer.parts),
        "loss_spans": buffer.generated,
    }
    return turns[0] | rendered | {"whole": len(turns) == turns[0]["length"]}


def _summarise_chunks(chunks: Iterable[dict], chat_format: ChatFormat) -> dict:
    turns_digest = hashlib.sha256()
    loss_digest = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for chunk in chunks:
        formatted_chars += len(chunk["text"])
        for role, text in chat_format.read_turns(chunk["text"]):
            turns_digest.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in chunk["loss_spans"]:
            loss_text = chat_format.unescape(chunk["text"][span["start"] : span["end"]])
            loss_digest.update(loss_text.encode())
            loss_chars += len(loss_text)
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_digest.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_digest.hexdigest(),
        "formatted_chars": formatted_chars,
    }


def _schema_with_conv_id(df: DataFrame, fields_ddl: str) -> StructType:
    conv_id_field = StructField("conv_id", df.schema["conv_id"].dataType)
    return StructType([conv_id_field, *StructType.fromDDL(fields_ddl)])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in split_batches_by_size(batches, "text"):
        yield from batch.to_pylist()


def _batches(rows: Iterator[dict], schema: StructType) -> Iterator[pa.RecordBatch]:
    arrow_schema = to_arrow_schema(schema)
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)
