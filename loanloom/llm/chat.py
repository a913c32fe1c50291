"""Format conversations as token IDs with a loss mask, assembled from separately encoded segments.

Markers are reserved token IDs inserted between the segments, so input text cannot inject a marker and no token
crosses a loss mask boundary.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass
from functools import cached_property, partial
from hashlib import sha256
from itertools import batched, chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    floor,
    length,
    lit,
    octet_length,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from loanloom.llm.arrays import to_list_array, counts_to_offsets, ranges
from loanloom.llm.staging import map_batches
from loanloom.llm.tokenizing import broadcast_tokenizer, load_encoder
from loanloom.operators.skew import find_hot_keys, running_totals

BEGIN, ROLE_OPEN, ROLE_CLOSE, TURN_END = range(4)
CUT_CHARACTERS = 64
_FORMATTED_SCHEMA = "conv_id long, part long, whole boolean, input_ids array<int>, loss_mask array<boolean>, text string"
_COUNT_FIELDS = dict.fromkeys(
    ["n_turns", "loss_chars", "formatted_chars", "n_tokens"], pa.int64()
)
# `turns` and `loss` (the text selected by the loss mask) hold digests if `whole` is true, and UTF-8 bytes otherwise.
_DECODED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "whole": pa.bool_(),
        "turns": pa.binary(),
        "loss": pa.binary(),
    }
    | _COUNT_FIELDS
)
_DIGEST_SCHEMA = pa.schema(
    (name, pa.string() if name.endswith("_sha256") else pa.int64())
    for name in (
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
        "n_tokens",
    )
)


@dataclass(frozen=True)
class ChatTemplate:
    """Chat format: ``begin``, followed by ``role_open`` role ``role_close`` text ``turn_end`` for each turn.

    The four markers take the first four IDs after the tokenizer's vocabulary, in this order.
    """

    begin: str = "<s>"
    role_open: str = "[INST]"
    role_close: str = "[/INST]"
    turn_end: str = "</s>"

    def __post_init__(self) -> None:
        if any(len(marker) < 2 or "\\" in marker for marker in astuple(self)):
            raise ValueError("A marker needs two characters and may hold no backslash.")

    @cached_property
    def _needs_backslash(self) -> re.Pattern:
        marker_patterns = (
            f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
            for marker in astuple(self)
        )
        return re.compile("|".join([r"\\", *marker_patterns]))

    def escape(self, text: str) -> str:
        """Insert a backslash after each backslash and after the first character of each marker."""
        return self._needs_backslash.sub(r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        """Remove the backslashes inserted by :meth:`escape`."""
        return re.sub(r"\\(\\?)", r"\1", text)


def format_chats(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    train_on_turn_end: bool = True,
    part_bytes: int = 1 << 20,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Convert ``conv_id``, ``turn``, ``role`` and ``text`` rows to ``input_ids``, ``loss_mask`` and formatted ``text``.

    The loss mask covers the text of ``trained_role`` turns, plus their end marker if ``train_on_turn_end`` is set.
    A conversation smaller than ``part_bytes`` produces one row with ``part`` 0 and ``whole`` set to true. A longer one
    is split at turn boundaries into rows with increasing ``part``, so no task has to hold all of it in memory.

    Turns are ordered by ``turn`` (nulls last), then by role and text. Duplicate rows are kept. A null role or text is
    treated as empty, and rows with a null ``conv_id`` form one conversation. Other columns are ignored, and empty
    input produces no rows.
    """
    turns = conversations.select(
        col("conv_id").cast("long"),
        "turn",
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    tokenizer = broadcast_tokenizer(conversations.sparkSession, tokenizer_path)
    assemble = partial(
        _assemble_batches, tokenizer, template, trained_role, train_on_turn_end
    )
    return map_batches(
        _group_turns_into_parts(turns, part_bytes), assemble, _FORMATTED_SCHEMA
    )


def decode_chat_digests(
    formatted_df: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Decode formatted conversations from their token IDs alone, to verify that nothing was lost or wrongly masked.

    Returns one row per ``conv_id`` with ``n_turns``; ``turns_sha256`` (over each turn's role, newline, text, newline);
    ``loss_chars`` and ``loss_sha256`` (length and digest of the text selected by the loss mask); ``formatted_chars``
    and ``n_tokens``. A ``whole`` row is hashed before the shuffle. Hashing is sequential, so the parts of a longer
    conversation are streamed through a single task, one part at a time.
    """
    parts = formatted_df.selectExpr(
        "conv_id",
        "part",
        "whole",
        "input_ids",
        "loss_mask",
        "length(text) formatted_chars",
    )
    decode = partial(
        _decode_batches, broadcast_tokenizer(formatted_df.sparkSession, tokenizer_path)
    )
    decoded_df = map_batches(parts, decode, from_arrow_schema(_DECODED_SCHEMA))
    sorted_df = decoded_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return map_batches(sorted_df, _digest_batches, from_arrow_schema(_DIGEST_SCHEMA))


def _group_turns_into_parts(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Collect the ordered ``turns`` of each part, in one shuffle unless a conversation is too large for one task."""
    turns = turns.withColumn("unnumbered", col("turn").isNull())
    sort_cols = ["unnumbered", "turn", "role", "text"]
    turn_bytes = (octet_length("role") + octet_length("text") + 32).cast("long")

    def collect_parts(cumulative_df: DataFrame) -> DataFrame:
        return cumulative_df.groupBy(
            "conv_id", floor((col("so_far") - turn_bytes) / part_bytes).alias("part")
        ).agg(
            (F.max("so_far") < part_bytes).alias("whole"),
            sort_array(collect_list(struct("so_far", "role", "text"))).alias("turns"),
        )

    # Hash the ID so that a null conv_id can also be matched as a hot key.
    hot_keys = find_hot_keys(turns, xxhash64("conv_id"))
    is_hot = xxhash64("conv_id").isin(hot_keys)
    window = (
        Window.partitionBy("conv_id")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    parts = collect_parts(
        turns.where(~is_hot)
        .repartition("conv_id")
        .withColumn("so_far", F.sum(turn_bytes).over(window))
    )
    if not hot_keys:
        return parts
    # Use only prefixes as range boundaries, to avoid embedding entire turns in the query plan.
    text_prefix = when(
        length("role") < CUT_CHARACTERS, substring("text", 1, CUT_CHARACTERS)
    ).otherwise("")
    range_cols = [
        "unnumbered",
        "turn",
        substring("role", 1, CUT_CHARACTERS).alias("role"),
        text_prefix.alias("text"),
    ]
    hot_turns = running_totals(
        turns.where(is_hot),
        ["conv_id"],
        sort_cols,
        cut_by=range_cols,
        so_far=turn_bytes,
    )
    return parts.union(collect_parts(hot_turns))


def _assemble_batches(
    tokenizer: Broadcast,
    template: ChatTemplate,
    trained_role: str,
    train_on_turn_end: bool,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = load_encoder(tokenizer.value, specials_as_text=True)
    marker_base_id = encoder.vocabulary_size
    for batch in batches:
        turns, part_offsets = batch["turns"].flatten(), counts_to_offsets(
            batch["turns"].value_lengths().to_numpy()
        )
        roles, texts = (
            [template.escape(value) for value in turns.field(name).to_pylist()]
            for name in ("role", "text")
        )
        role_ids, role_offsets = encoder.encode(pa.array(roles, pa.string()))
        text_ids, text_offsets = encoder.encode(pa.array(texts, pa.string()))
        role_lengths = np.diff(role_offsets)
        text_lengths = np.diff(text_offsets)
        is_first_turn = np.zeros(len(turns), bool)
        is_first_turn[part_offsets[:-1]] = batch["part"].to_numpy() == 0

        turn_offsets = counts_to_offsets(
            is_first_turn + role_lengths + text_lengths + 3
        )
        role_starts = turn_offsets[:-1] + is_first_turn + 1
        text_ends = turn_offsets[1:] - 1
        text_starts = text_ends - text_lengths
        ids = np.full(turn_offsets[-1], marker_base_id + BEGIN, np.int32)
        ids[role_starts - 1] = marker_base_id + ROLE_OPEN
        ids[ranges(role_starts, role_lengths)] = role_ids
        ids[text_starts - 1] = marker_base_id + ROLE_CLOSE
        ids[ranges(text_starts, text_lengths)] = text_ids
        ids[text_ends] = marker_base_id + TURN_END

        is_trained_role = (
            turns.field("role").to_numpy(zero_copy_only=False) == trained_role
        )
        mask_deltas = np.zeros(len(ids) + 1, np.int8)
        mask_deltas[text_starts[is_trained_role]] += 1
        mask_deltas[text_ends[is_trained_role] + train_on_turn_end] -= 1

        rendered = [
            f"{template.begin * is_first}{template.role_open}{role}{template.role_close}{text}{template.turn_end}"
            for is_first, role, text in zip(is_first_turn.tolist(), roles, texts)
        ]
        yield pa.record_batch(
            {
                "conv_id": batch["conv_id"],
                "part": batch["part"],
                "whole": batch["whole"],
                "input_ids": to_list_array(ids, turn_offsets[part_offsets]),
                "loss_mask": to_list_array(
                    np.cumsum(mask_deltas[:-1], dtype=np.int8) > 0,
                    turn_offsets[part_offsets],
                ),
                "text": [
                    "".join(rendered[start:stop])
                    for start, stop in zip(part_offsets, part_offsets[1:])
                ],
            }
        )


def _decode_batches(
    tokenizer: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = load_encoder(tokenizer.value, specials_as_text=True)
    marker_base_id = encoder.vocabulary_size

    def decode_text(ids: np.ndarray) -> str:
        return ChatTemplate.unescape(encoder.decode(ids))

    def decode_part(ids: np.ndarray, mask: np.ndarray, is_whole: bool) -> dict:
        marker_positions = (
            np.flatnonzero(ids == marker_base_id + marker)
            for marker in (ROLE_OPEN, ROLE_CLOSE, TURN_END)
        )
        turns = [
            f"{decode_text(ids[role_open + 1 : role_close])}\n{decode_text(ids[role_close + 1 : turn_end])}\n"
            for role_open, role_close, turn_end in zip(*marker_positions, strict=True)
        ]
        loss_text = decode_text(ids[mask & (ids < marker_base_id)])
        contents = {"turns": "".join(turns).encode(), "loss": loss_text.encode()}
        if is_whole:
            contents = {
                name: sha256(content).digest() for name, content in contents.items()
            }
        return {
            **contents,
            "n_turns": len(turns),
            "loss_chars": len(loss_text),
            "n_tokens": len(ids),
        }

    for batch in batches:
        rows = batch.select(["conv_id", "part", "whole", "formatted_chars"]).to_pylist()
        for row, ids, mask in zip(rows, batch["input_ids"], batch["loss_mask"]):
            row |= decode_part(
                ids.values.to_numpy(),
                mask.values.to_numpy(zero_copy_only=False),
                row["whole"],
            )
        yield pa.RecordBatch.from_pylist(rows, _DECODED_SCHEMA)


def _digest_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def compute_digest(conv_id: int | None, parts: Iterable[dict]) -> dict:
        row, hashers = {"conv_id": conv_id, **dict.fromkeys(_COUNT_FIELDS, 0)}, {
            "turns": sha256(),
            "loss": sha256(),
        }
        for part in parts:
            row |= {name: row[name] + part[name] for name in _COUNT_FIELDS}
            for name, hasher in hashers.items():
                hasher.update(part[name])
                row[f"{name}_sha256"] = (
                    part[name].hex() if part["whole"] else hasher.hexdigest()
                )
        return row

    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    for digests in batched(
        (compute_digest(*group) for group in groupby(rows, itemgetter("conv_id"))), 1000
    ):
        yield pa.RecordBatch.from_pylist(list(digests), _DIGEST_SCHEMA)
