"""Build training examples from chat transcripts: apply a chat template, tokenize once and compute a loss mask.

The renderer records the character span of each target message, and the tokenizer records the span of each token.
Both are sorted, so a binary search finds each message's tokens. Template markers are special tokens that no other
token can cross, so the mask covers exactly the target messages. Markers inside messages are escaped reversibly so
that a message cannot inject another turn.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import batched, groupby, starmap
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyworks.llm.bpe import Vocabulary
from tallyworks.llm.text import sanitize_text, slice_by_size
from tallyworks.operators.skew import with_lookup_columns
from tallyworks.tasks import register_module_by_value
from tallyworks.workspace import snapshot

register_module_by_value(__name__)

# Conversations larger than this are split at turn boundaries into parts of roughly this size.
PART_BYTES = 2**21

# Estimated overhead per turn, and the amount of text a task encodes at a time.
TURN_BYTES = 32
PORTION_BYTES = 2**20

# Length of the text prefix used to range-partition turns. Using a prefix keeps the partition bounds small.
RANGE_CHARS = 256

ESCAPE = "\\"

EXAMPLE_COLUMNS = """
    text string, token_ids array<int>, token_starts array<int>, token_ends array<int>, loss_mask array<boolean>"""
DIGEST_COLUMNS = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as `turn_start`, role, `text_start`, text, `turn_end` and a newline.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character of each marker
    and `reserved` string. To prevent overlapping matches, those first characters must not occur at any later
    position in a marker or reserved string.
    """

    turn_start: str = "<turn>"
    text_start: str = "<text>"
    turn_end: str = "</turn>"
    learned_roles: tuple[str, ...] = ("assistant",)
    reserved: tuple[str, ...] = ()

    def __post_init__(self):
        control_tokens = self.markers + self.reserved
        first_chars = {token[:1] for token in control_tokens}
        suffixes = [token[1:] for token in control_tokens]
        if (
            not all(suffixes)
            or ESCAPE in "".join(control_tokens)
            or first_chars & set("".join(suffixes))
        ):
            raise ValueError(
                "a marker needs two characters or more, no backslash, and a first character of its own"
            )

    @property
    def markers(self) -> tuple[str, ...]:
        return self.turn_start, self.text_start, self.turn_end

    def escape(self, text: str) -> str:
        text = text.replace(ESCAPE, 2 * ESCAPE)
        for token in self.markers + self.reserved:
            text = text.replace(token, token[0] + ESCAPE + token[1:])
        return text

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def render(
        self, turns: Iterable[Sequence[str]]
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render (role, text) pairs. Return the transcript and the spans of non-empty texts from `learned_roles`."""
        rendered_turns, spans, offset = [], [], 0
        for role, text in turns:
            header = self.turn_start + self.escape(role) + self.text_start
            body = self.escape(text)
            if body and role in self.learned_roles:
                spans.append((offset + len(header), offset + len(header) + len(body)))
            rendered_turns.append(f"{header}{body}{self.turn_end}\n")
            offset += len(rendered_turns[-1])
        return "".join(rendered_turns), spans

    def parse(self, transcript: str) -> list[tuple[str, str]]:
        """Parse a rendered transcript back into (role, text) pairs."""
        matches = re.findall(
            "(.*?)".join(map(re.escape, self.markers)), transcript, flags=re.DOTALL
        )
        return [(self.unescape(role), self.unescape(text)) for role, text in matches]


DEFAULT_TEMPLATE = ChatTemplate()


def group_conversations(turns: DataFrame) -> DataFrame:
    """Group (`conv_id`, `turn`, `role`, `text`) rows into (`conv_id`, `part`, `is_whole`, `turns`, `bytes`) rows.

    Each conversation becomes one row unless it exceeds `PART_BYTES`. Larger ones are split at turn boundaries into
    parts of at most that size plus one turn, so they need not fit in a single task. Markers are token boundaries,
    so tokenizing the parts gives the same tokens as tokenizing the whole conversation.

    Null roles and texts become empty strings. Null turn numbers sort last, ties are broken by role and text, and
    duplicates are preserved. Rows with a null `conv_id` form one conversation. Other columns are ignored.
    """
    rows = turns.select(
        "conv_id",
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    turn_size = F.octet_length("text") + F.octet_length("role") + TURN_BYTES
    rows = rows.withColumns({"is_last": F.isnull("turn"), "bytes": turn_size})
    sort_cols = ["is_last", "turn", "role", "text"]
    total_bytes = F.sum("bytes").alias("bytes")
    oversized = snapshot(
        rows.groupBy("conv_id").agg(total_bytes).where(F.col("bytes") > PART_BYTES)
    )

    unsplit_cols = {"part": F.lit(0).cast("bigint"), "is_whole": F.lit(True)}
    if oversized.isEmpty():
        with_parts = rows.withColumns(unsplit_cols)
    else:
        rows = with_lookup_columns(
            rows,
            {"conv_id": F.col("conv_id")},
            oversized,
            lambda match: {"is_whole": match.isNull()},
        )
        parts = _assign_parts(rows.where(~F.col("is_whole")), sort_cols).withColumn(
            "is_whole", F.lit(False)
        )
        with_parts = rows.where("is_whole").withColumns(unsplit_cols).unionByName(parts)
    sorted_turns = F.sort_array(F.collect_list(F.struct(*sort_cols)))
    return with_parts.groupBy("conv_id", "part", "is_whole").agg(
        sorted_turns.alias("turns"), total_bytes
    )


def _assign_parts(rows: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Assign each turn a `part` from its byte offset in the conversation. `sort_cols` must end with the text column.

    To avoid summing a whole conversation in one task, turns are range-partitioned, and each partition adds its
    running sum of `bytes` to the total of the preceding partitions.
    """
    text_prefix = F.substring("text", 1, RANGE_CHARS)
    # Duplicate turns with the same short text are interchangeable, so they can be spread across partitions.
    partitioned = rows.withColumn(
        "copy", F.when(F.length(text_prefix) < RANGE_CHARS, F.spark_partition_id())
    )
    partitioned = partitioned.repartitionByRange(
        "conv_id", *sort_cols[:-1], text_prefix, "copy"
    )
    with_range = snapshot(partitioned.withColumn("range", F.spark_partition_id()))

    keys = {name: F.col(name) for name in ("conv_id", "range")}
    preceding_bytes = F.sum("bytes").over(
        Window.partitionBy("conv_id").orderBy("range")
    ) - F.col("bytes")
    range_offsets = (
        with_range.groupBy(*keys)
        .agg(F.sum("bytes").alias("bytes"))
        .select(*keys, preceding_bytes.alias("first"))
    )
    with_offsets = with_lookup_columns(
        with_range,
        keys,
        snapshot(range_offsets),
        lambda match: {"first": match["first"]},
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offset = F.col("first") + F.sum("bytes").over(running_window) - F.col("bytes")
    return with_offsets.select(
        *rows.columns, F.floor(offset / PART_BYTES).alias("part")
    )


def format_conversations(
    grouped: DataFrame,
    vocabulary: Vocabulary,
    template: ChatTemplate = DEFAULT_TEMPLATE,
) -> DataFrame:
    """Render and tokenize each row from `group_conversations` into `text`, `token_ids` and `loss_mask`.

    `token_starts` and `token_ends` are token offsets in the text, in code points. Markers missing from the
    vocabulary are appended after its existing ids, and its special tokens are escaped like markers. Nothing is
    truncated, and empty input yields empty output.
    """
    template = replace(template, reserved=(*template.reserved, *vocabulary.special_ids))
    vocabulary = vocabulary.with_special_tokens(template.markers)
    keys = ["conv_id", "part", "is_whole"]
    schema = StructType(
        [*grouped.select(keys).schema, *StructType.fromDDL(EXAMPLE_COLUMNS)]
    )

    def build_example_columns(conversations: pa.Array) -> list[pa.Array]:
        rendered = [
            template.render(map(itemgetter("role", "text"), turns))
            for turns in conversations.to_pylist()
        ]
        texts = pa.array([text for text, _ in rendered])
        encoded = vocabulary.encode(texts)
        starts, ends = vocabulary.spans(encoded)
        text_offsets = np.cumsum([0, *(len(text) for text, _ in rendered[:-1])])
        spans = [
            offset + span
            for offset, (_, text_spans) in zip(text_offsets, rendered, strict=True)
            for span in text_spans
        ]
        offset = text_offsets[encoded.value_parent_indices()]
        token_columns = (
            np.int32(starts - offset),
            np.int32(ends - offset),
            loss_mask(starts, ends, spans),
        )
        return [
            texts,
            encoded,
            *(
                pa.ListArray.from_arrays(encoded.offsets, values)
                for values in token_columns
            ),
        ]

    def format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(batch["bytes"], PORTION_BYTES):
                columns = batch[row_slice].select(keys).columns + build_example_columns(
                    batch["turns"][row_slice]
                )
                yield pa.record_batch(columns, schema.names)

    return grouped.mapInArrow(format_batches, schema)


def loss_mask(
    token_starts: np.ndarray, token_ends: np.ndarray, spans: Sequence[tuple[int, int]]
) -> np.ndarray:
    """Return a boolean mask of the tokens that overlap any span. Token offsets must be sorted."""
    mask = np.zeros(len(token_starts), dtype=bool)
    for start, end in spans:
        mask[
            token_ends.searchsorted(start, side="right") : token_starts.searchsorted(
                end
            )
        ] = True
    return mask


def digest_formatted_conversations(
    formatted: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Compute one row of checksums per formatted conversation, for validation against the source.

    `turns_sha256` hashes the role and text of each parsed turn, each followed by a newline. `loss_chars` and
    `loss_sha256` cover the unescaped text selected by the loss mask. A conversation's parts must be contiguous
    and in order.
    """
    schema = StructType(
        [formatted.schema["conv_id"], *StructType.fromDDL(DIGEST_COLUMNS)]
    )
    arrow_schema = to_arrow_schema(schema)

    def iter_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for conv_id, text, *token_columns in zip(*batch.columns, strict=True):
                text, (starts, ends, mask) = text.as_py(), (
                    np.asarray(column.values) for column in token_columns
                )
                runs = np.flatnonzero(
                    np.diff(mask, prepend=False, append=False)
                ).reshape(-1, 2)
                loss_text = "".join(
                    template.unescape(text[starts[first] : ends[end - 1]])
                    for first, end in runs
                )
                yield conv_id.as_py(), text, loss_text

    def digest_conversation(conv_id: object, parts: Iterable[tuple]) -> dict:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = 0
        loss_chars = 0
        formatted_chars = 0
        for _, text, loss_text in parts:
            turns = template.parse(text)
            turns_hash.update(
                "".join(f"{role}\n{message}\n" for role, message in turns).encode()
            )
            loss_hash.update(loss_text.encode())
            n_turns = n_turns + len(turns)
            loss_chars = loss_chars + len(loss_text)
            formatted_chars = formatted_chars + len(text)
        values = (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )
        return dict(zip(arrow_schema.names, values, strict=True))

    def digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(
            starmap(digest_conversation, groupby(iter_parts(batches), itemgetter(0))),
            1000,
        ):
            yield pa.RecordBatch.from_pylist(list(rows), arrow_schema)

    return formatted.select(
        "conv_id", "text", "token_starts", "token_ends", "loss_mask"
    ).mapInArrow(digest_batches, schema)


def compute_round_trip_digests(
    turns: DataFrame, vocabulary: Vocabulary, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Group, format and checksum all conversations. Only parts of oversized conversations are shuffled again."""
    grouped = group_conversations(turns)
    unsplit = format_conversations(grouped.where("is_whole"), vocabulary, template)
    parts = format_conversations(
        grouped.where(~F.col("is_whole")), vocabulary, template
    )
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return digest_formatted_conversations(unsplit, template).union(
        digest_formatted_conversations(sorted_parts, template)
    )
