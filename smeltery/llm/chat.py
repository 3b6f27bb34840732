"""Format conversations as training text with a chat template, and validate role order with a state machine.

Texts are shuffled once, by *chunk*. A chunk is normally a whole conversation. To avoid loading a very long
conversation into one task, it is split into ranges of turn numbers, and state is propagated between them through
one summary row per chunk.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import batched, groupby, product
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    flatten,
    floor,
    lag,
    lit,
    max_by,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from smeltery.operators.skew import lookup_join
from smeltery.session import materialize, distribute_package

START_STATE = "start"

# The state after a turn whose role is not in the template. It has no valid outgoing transitions.
ERROR_STATE = "lost"

TURNS_PER_CHUNK = 1024

_AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "violations": pa.int64(),
    }
)


@dataclass(frozen=True)
class Role:
    """A role's allowed previous states (``after``), next state (``enters``) and loss mask flag (``loss``)."""

    after: tuple[str, ...]
    enters: str
    loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``opening``, role, ``separator``, text, ``closing``.

    These markers and the ``reserved`` strings are the *control strings*. So that they cannot be mistaken for markup
    inside a role or text, a backslash is inserted after their first character, and existing backslashes are
    doubled. ``loss_on_closing`` extends a turn's loss flag to its closing marker.
    """

    roles: Mapping[str, Role]
    final_states: tuple[str, ...]
    opening: str = "<|start|>"
    separator: str = "<|message|>"
    closing: str = "<|end|>"
    reserved: tuple[str, ...] = (
        "<|endoftext|>",
        "<|im_start|>",
        "<|im_end|>",
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
    )
    loss_on_closing: bool = False

    def __post_init__(self) -> None:
        if len(set(self.controls)) < len(self.controls) or any(
            len(s) < 2 or "\\" in s for s in self.controls
        ):
            raise ValueError(
                "control strings must differ, and have two characters or more and no backslash"
            )
        for left, right in product(self.controls, repeat=2):
            if (left != right and left in right) or any(
                right.startswith(left[i:]) for i in range(1, len(left))
            ):
                raise ValueError(
                    f"the control strings {left!r} and {right!r} can overlap"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        """The control strings, which only the template may emit."""
        return (self.opening, self.separator, self.closing, *self.reserved)

    def escape(self, text: Column) -> Column:
        """Escape control strings and backslashes in ``text``."""
        patterns = [
            rf"(?<=\Q{control[0]}\E)(?=\Q{control[1:]}\E)" for control in self.controls
        ]
        first_chars = "".join(
            rf"\x{{{ord(control[0]):x}}}" for control in (*self.controls, "\\")
        )
        escaped = regexp_replace(text, "|".join([r"(?=\\)", *patterns]), r"\\")
        return when(text.rlike(f"[{first_chars}]"), escaped).otherwise(text)

    @staticmethod
    def unescape(text: str) -> str:
        """Reverse ``escape`` and return the original text."""
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Parse formatted text, yielding ``(role, text)`` for each turn."""
        for turn in formatted.split(self.closing)[:-1]:
            role, text = turn.removeprefix(self.opening).split(self.separator)
            yield self.unescape(role), self.unescape(text)


ASSISTANT_TEMPLATE = ChatTemplate(
    roles={
        "system": Role(after=(START_STATE,), enters="instructed"),
        "user": Role(after=(START_STATE, "instructed", "answered"), enters="asked"),
        "assistant": Role(
            after=("asked", "tool_returned"), enters="answered", loss=True
        ),
        "tool": Role(after=("answered", "tool_returned"), enters="tool_returned"),
    },
    final_states=("answered",),
)


def format_turns(
    turns: DataFrame,
    template: ChatTemplate = ASSISTANT_TEMPLATE,
    turns_per_chunk: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Apply the template to each row of ``conv_id``, ``turn``, ``role`` and ``text``. Other columns are ignored.

    Each output row has the ``conv_id``, zero-based ``position``, ``role``, resulting ``state``, whether the transition
    is ``allowed``, and ``segments``: structs of ``text`` and a ``loss`` flag. Turns with invalid transitions are
    still formatted; ``check_conversations`` summarizes them. ``chunk`` is the partition key, and its ``is_split``
    field marks conversations with more than ``turns_per_chunk`` turns.

    Turns are ordered by ``turn`` with nulls last, then by role and text. Duplicate rows are kept as separate turns.
    A null text or role is treated as empty. Unknown roles are never allowed and are excluded from the loss. Rows
    with a null ``conv_id`` form one conversation. Texts are never truncated.
    """
    filled = turns.select("conv_id", "turn", "role", "text").fillna(
        "", ["role", "text"]
    )
    chunked = _assign_chunks(filled, turns_per_chunk).withColumn(
        "state", _lookup_role_attribute(template, "enters", lit(ERROR_STATE))
    )
    window = Window.partitionBy("chunk").orderBy(asc_nulls_last("turn"), "role", "text")
    numbered = chunked.withColumns(
        {"step": row_number().over(window) - 1, "before": lag("state").over(window)}
    )
    joined = numbered.join(
        _compute_chunk_start_states(chunked.where("chunk.is_split")), "chunk", "left"
    )
    prev_state = coalesce("before", "entry_state", lit(START_STATE))

    loss = _lookup_role_attribute(template, "loss", lit(False))
    header = concat(
        lit(template.opening), template.escape(col("role")), lit(template.separator)
    )
    segments = [
        (header, lit(False)),
        (template.escape(col("text")), loss),
        (lit(template.closing), loss & lit(template.loss_on_closing)),
    ]
    return joined.select(
        "conv_id",
        "chunk",
        (zeroifnull("turns_before") + col("step")).alias("position"),
        "role",
        "state",
        array_contains(
            _lookup_role_attribute(template, "after", array()), prev_state
        ).alias("allowed"),
        array(
            *(struct(text.alias("text"), flag.alias("loss")) for text, flag in segments)
        ).alias("segments"),
    )


def check_conversations(
    formatted_df: DataFrame, template: ChatTemplate = ASSISTANT_TEMPLATE
) -> DataFrame:
    """Return ``n_turns``, the ``first_violation`` position, ``final_state`` and a ``valid`` flag per conversation.

    A conversation is valid if every transition is allowed and it ends in one of the template's final states.
    """
    summary_df = formatted_df.groupBy("conv_id").agg(
        count("*").alias("n_turns"),
        F.min(when(~col("allowed"), col("position"))).alias("first_violation"),
        max_by("state", "position").alias("final_state"),
    )
    has_valid_final_state = col("final_state").isin(*template.final_states)
    return summary_df.withColumn(
        "valid", col("first_violation").isNull() & has_valid_final_state
    )


def training_examples(
    formatted_df: DataFrame, turns_per_part: int = TURNS_PER_CHUNK
) -> DataFrame:
    """Collect each conversation's ``segments`` in turn order and count its ``violations``, without a shuffle.

    To bound row size, conversations marked ``is_split`` are emitted in parts of at most ``turns_per_part`` turns.
    ``first_position`` is the position of the first turn in each row.
    """
    turns = sort_array(collect_list(struct("position", "segments")))
    is_split = col("chunk.is_split")
    parts = formatted_df.groupBy(
        "chunk", when(is_split, floor(col("position") / turns_per_part))
    ).agg(
        F.min("position").alias("first_position"),
        flatten(turns["segments"]).alias("segments"),
        count_if(~col("allowed")).alias("violations"),
    )
    return parts.select(
        "chunk.conv_id", is_split, "first_position", "segments", "violations"
    )


def audit_examples(
    examples: DataFrame, template: ChatTemplate = ASSISTANT_TEMPLATE
) -> DataFrame:
    """Parse the output of ``training_examples`` and compute checksums and counts per conversation.

    ``n_turns`` and ``turns_sha256`` (role, newline, text, newline per turn) come from parsing the formatted text.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text of segments with ``loss`` set. The output also has
    ``formatted_chars`` and ``violations``. Hashing is sequential, so a split conversation streams through one task.
    """

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in batch.to_pylist())
        digests = (
            (conv_id, *_compute_digests(group, template))
            for conv_id, group in groupby(parts, itemgetter("conv_id"))
        )
        for rows in batched(digests, TURNS_PER_CHUNK):
            yield pa.record_batch(list(zip(*rows)), schema=_AUDIT_SCHEMA)

    distribute_package(examples.sparkSession)
    split_df = (
        examples.where("is_split")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "first_position")
    )
    return (
        examples.where("NOT is_split")
        .union(split_df)
        .mapInArrow(audit_partition, from_arrow_schema(_AUDIT_SCHEMA))
    )


def _assign_chunks(turns: DataFrame, turns_per_chunk: int) -> DataFrame:
    oversized = materialize(
        turns.groupBy("conv_id").count().where(col("count") > turns_per_chunk),
        "long-conversations",
    )
    is_split = col("count").isNotNull()
    chunk_number = when(
        is_split, call_function("div", col("turn"), lit(turns_per_chunk))
    )
    chunk = struct("conv_id", is_split.alias("is_split"), chunk_number.alias("number"))
    return lookup_join(
        turns, oversized.rows, ["conv_id"], "turn", oversized.count, "left"
    ).withColumn("chunk", chunk)


def _compute_chunk_start_states(chunked: DataFrame) -> DataFrame:
    """Return each chunk's entry state (null for the first chunk) and the number of preceding turns."""
    summaries = chunked.groupBy("chunk").agg(
        count("*").alias("turns"),
        max_by("state", struct("turn", "role")).alias("exit_state"),
    )
    window = Window.partitionBy("chunk.conv_id").orderBy(asc_nulls_last("chunk.number"))
    return summaries.select(
        "chunk",
        lag("exit_state").over(window).alias("entry_state"),
        (F.sum("turns").over(window) - col("turns")).alias("turns_before"),
    )


def _lookup_role_attribute(
    template: ChatTemplate, attribute: str, default: Column
) -> Column:
    """Look up ``attribute`` for each row's role, falling back to ``default`` for unknown roles."""
    case_expr = default
    for name, role in template.roles.items():
        value = getattr(role, attribute)
        literal = lit(list(value) if isinstance(value, tuple) else value)
        case_expr = when(col("role") == name, literal).otherwise(case_expr)
    return case_expr


def _compute_digests(
    parts: Iterable[dict[str, Any]], template: ChatTemplate
) -> tuple[int, str, int, str, int, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = violations = 0
    for part in parts:
        formatted = "".join(segment["text"] for segment in part["segments"])
        for role, text in template.parse(formatted):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        loss_text = template.unescape(
            "".join(segment["text"] for segment in part["segments"] if segment["loss"])
        )
        loss_hash.update(loss_text.encode())
        loss_chars += len(loss_text)
        formatted_chars += len(formatted)
        violations += part["violations"]
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        violations,
    )
