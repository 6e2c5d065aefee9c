"""Byte-level BPE encoding and decoding that matches the `tokenizers` library for GPT-2 style vocabularies.

Texts are pre-tokenized into words, and BPE runs once per distinct word in each chunk of texts. A word is stored as
two contiguous arrays: its symbols and the merge rank of each adjacent pair. Each step scans for the lowest rank,
merges that pair and updates the two neighbouring ranks. Words with the same symbol count are vectorized as rows of
one matrix. The scan is quadratic, so long words, which are rare, use a heap instead.

No shuffle is needed, and task memory is bounded by the chunk size and the longest text.
"""

import heapq
import json
import os
import re
import sys
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, IntegerType, StringType
from tokenizers import Regex, pre_tokenizers

from tallyworks.llm.text import (
    to_binary_array,
    bytes_and_offsets,
    limit_arrow_batches,
    sanitize_text,
    slice_by_size,
)
from tallyworks.tasks import to_list_array, register_module_by_value

register_module_by_value(__name__)

PORTION_BYTES = 2**20
SHORT_WORD_BYTES = 64

PACKED_ID = np.dtype("<u4")
NO_MERGE = np.iinfo(np.int32).max

# Pre-tokenization: character classes that define word boundaries, and contractions split off as separate words.
OTHER, LETTER, NUMBER, SPACE = range(4)
KIND_PATTERNS = {LETTER: r"\p{L}+", NUMBER: r"\p{N}+", SPACE: r"\s+"}
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

# Unicode has no letters, numbers or whitespace at or above this code point.
LETTERS_END = 0x40000


def default_tokenizer_path() -> str:
    """Return the path of the byte-level vocabulary in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_texts(
    docs: DataFrame,
    vocabulary: "Vocabulary",
    *,
    text: str = "text",
    ids: str = "token_ids",
    packed: bool = False,
) -> DataFrame:
    """Replace the `text` column with token `ids`, as an array or, if `packed`, as little-endian uint32 binary.

    No truncation, padding or extra tokens are applied; special token strings are encoded as their ids. Null text
    yields no ids. All rows are preserved, and an existing `ids` column is overwritten.
    """

    def encode_batch(texts: pa.Array) -> pa.Array:
        id_lists = vocabulary.encode(texts)
        return (
            to_binary_array(
                id_lists.values.to_numpy().astype(PACKED_ID),
                id_lists.offsets.to_numpy(),
            )
            if packed
            else id_lists
        )

    output_type = BinaryType() if packed else ArrayType(IntegerType())
    return _replace_column(
        docs.withColumn(text, sanitize_text(text)), text, ids, output_type, encode_batch
    )


def decode_ids(
    encoded: DataFrame,
    vocabulary: "Vocabulary",
    *,
    ids: str = "token_ids",
    text: str = "text",
) -> DataFrame:
    """Replace the `ids` column (array or packed binary) with the decoded `text`, including special tokens.

    Null input decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 becomes replacement
    characters. All rows are preserved, and an existing `text` column is overwritten.
    """

    def decode_batch(values: pa.Array) -> pa.Array:
        if not pa.types.is_nested(values.type):
            content, offsets = bytes_and_offsets(values.fill_null(b""))
            values = pa.LargeListArray.from_arrays(
                offsets // PACKED_ID.itemsize, content.view(PACKED_ID)
            )
        return vocabulary.decode(values)

    return _replace_column(encoded, ids, text, StringType(), decode_batch)


def encode_and_verify(
    docs: DataFrame,
    vocabulary: "Vocabulary",
    *,
    text: str = "text",
    name: str = "tokens",
) -> DataFrame:
    """Like `encode_texts`, but decode in the same pass and return a struct of `ids` and a `round_trip` flag."""

    def encode_and_verify_batch(texts: pa.Array) -> pa.Array:
        id_lists = vocabulary.encode(texts)
        return pa.StructArray.from_arrays(
            [id_lists, pc.equal(vocabulary.decode(id_lists), texts)],
            ["ids", "round_trip"],
        )

    output_type = DataType.fromDDL("struct<ids: array<int>, round_trip: boolean>")
    return _replace_column(
        docs.withColumn(text, sanitize_text(text)),
        text,
        name,
        output_type,
        encode_and_verify_batch,
    )


def _replace_column(
    df: DataFrame,
    old: str,
    new: str,
    kind: DataType,
    convert: Callable[[pa.Array], pa.Array],
) -> DataFrame:
    limit_arrow_batches(df.sparkSession)
    df = df if new == old else df.drop(new)
    position = df.columns.index(old)

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(position)
            sizes = (
                pc.list_value_length(values)
                if pa.types.is_nested(values.type)
                else pc.binary_length(values)
            )
            for row_slice in slice_by_size(sizes, PORTION_BYTES):
                yield batch[row_slice].set_column(
                    position, f"column{position}", convert(values[row_slice])
                )

    # `mapInArrow` does not support all column names, so use positional names temporarily.
    renamed = df.toDF(*[f"column{i}" for i in range(len(df.columns))])
    schema = renamed.withColumn(f"column{position}", F.lit(None).cast(kind)).schema
    return renamed.mapInArrow(convert_batches, schema).toDF(
        *[new if name == old else name for name in df.columns]
    )


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE model stored as flat arrays. A merge's rank is its index in the model's merge list."""

    token_bytes: pa.Array
    byte_ids: np.ndarray
    sorted_pairs: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    special_ids: dict[str, int]
    kinds: np.ndarray

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        special_pattern = (
            "|".join(map(re.escape, sorted(self.special_ids, key=len, reverse=True)))
            or "(?!)"
        )
        split_texts = [
            re.split(f"({special_pattern})", text) for text in texts.to_pylist()
        ]
        segments = [
            segment for text_segments in split_texts for segment in text_segments
        ]
        plain_ids = self._encode_plain(
            ["" if segment in self.special_ids else segment for segment in segments]
        )

        special_matches = [
            (i, self.special_ids[segment])
            for i, segment in enumerate(segments)
            if segment in self.special_ids
        ]
        special_indices, special_ids = (
            np.array(special_matches, dtype=np.int64).reshape(-1, 2).T
        )
        offsets = plain_ids.offsets.to_numpy()
        first_segments = np.cumsum([0, *map(len, split_texts)])
        ids = np.insert(
            plain_ids.values.to_numpy(), offsets[special_indices], special_ids
        )
        return pa.ListArray.from_arrays(
            offsets[first_segments] + np.searchsorted(special_indices, first_segments),
            ids,
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().cast(pa.int64()).fill_null(-1).to_numpy()
        token_bytes = self.token_bytes.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.token_bytes)))
        )
        content, offsets = bytes_and_offsets(token_bytes.fill_null(b""))
        text_ends = offsets[np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())]
        return pa.array(
            [
                text_bytes.tobytes().decode(errors="replace")
                for text_bytes in np.split(content, text_ends)[:-1]
            ],
            pa.string(),
        )

    def spans(self, encoded: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start and end offsets in the concatenated texts, measured in code points.

        A token containing only part of a multi-byte character spans the whole character.
        """
        content, offsets = bytes_and_offsets(self.token_bytes.take(encoded.flatten()))
        cumulative_chars = np.cumsum(content & 0xC0 != 0x80)
        return cumulative_chars[offsets[:-1]] - 1, cumulative_chars[offsets[1:] - 1]

    def with_special_tokens(self, tokens: Iterable[str]) -> "Vocabulary":
        """Return a copy of the vocabulary with any missing special tokens appended after the existing ids."""
        new_tokens = [
            token for token in dict.fromkeys(tokens) if token not in self.special_ids
        ]
        return replace(
            self,
            token_bytes=pa.concat_arrays(
                [
                    self.token_bytes,
                    pa.array(map(str.encode, new_tokens), pa.large_binary()),
                ]
            ),
            special_ids=self.special_ids
            | {token: len(self.token_bytes) + i for i, token in enumerate(new_tokens)},
        )

    def _encode_plain(self, texts: list[str]) -> pa.ListArray:
        joined = "".join(texts)
        text_starts = np.cumsum([0, *map(len, texts)])
        word_starts = self._word_starts(
            np.frombuffer(joined.encode("utf-32-le"), "<u4"), text_starts
        )
        content = np.frombuffer(joined.encode(), np.uint8)
        character_starts = np.append(
            np.flatnonzero(content & 0xC0 != 0x80), len(content)
        )
        words = to_binary_array(
            content, character_starts[word_starts]
        ).dictionary_encode()
        ids_by_word = self._merge_words(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(np.searchsorted(word_starts, text_starts)),
            ids_by_word.values,
        )

    def _word_starts(
        self, characters: np.ndarray, text_starts: np.ndarray
    ) -> np.ndarray:
        """Return each word's start offset in the concatenated texts, followed by the last word's end offset.

        A word is a contraction, a whitespace run, or a run of one other character class with an optional leading
        space. A whitespace run followed by non-whitespace excludes its last character.
        """
        char_classes = self.kinds[characters]
        is_space = char_classes == SPACE
        is_text_boundary = np.zeros(len(characters) + 1, dtype=bool)
        is_text_boundary[text_starts] = True
        is_last_space = is_space[:-1] & ~is_space[1:] & ~is_text_boundary[1:-1]
        is_word_start = is_text_boundary.copy()
        is_word_start[1:-1] |= (char_classes[1:] != char_classes[:-1]) & ~(
            is_last_space & (characters[:-1] == ord(" "))
        )
        is_word_start[:-2] |= is_last_space

        apostrophes = np.flatnonzero(is_word_start[:-1] & (characters == ord("'")))
        for contraction in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(contraction[1:], start=1):
                matches = matches[~is_text_boundary[matches + offset]]
                matches = matches[characters[matches + offset] == ord(letter)]
            is_word_start[matches + 1], is_word_start[matches + len(contraction)] = (
                False,
                True,
            )
        return np.flatnonzero(is_word_start)

    def _merge_words(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids. Short words are batched by symbol count and move down one batch per merge."""
        content, offsets = bytes_and_offsets(words)
        byte_ids = self.byte_ids[content]
        lengths = np.diff(offsets)
        long_indices = np.flatnonzero(lengths > SHORT_WORD_BYTES)
        merged = [
            self._merge_long(byte_ids[offsets[i] : offsets[i + 1]])
            for i in long_indices
        ]
        result_indices = [long_indices]
        results = [pa.array(merged, pa.list_(pa.int32()))]

        pending: list[tuple[np.ndarray, ...]] = []
        for width in range(lengths[lengths <= SHORT_WORD_BYTES].max(initial=0), 0, -1):
            new_indices = np.flatnonzero(lengths == width)
            symbols = byte_ids[offsets[new_indices, None] + np.arange(width)]
            ranks = np.pad(
                self._rank(symbols[:, :-1], symbols[:, 1:]),
                ((0, 0), (0, 1)),
                constant_values=NO_MERGE,
            )
            word_indices, symbols, ranks = map(
                np.concatenate,
                zip((new_indices, symbols, ranks), *pending, strict=True),
            )
            is_done = ranks.min(axis=1) == NO_MERGE
            result_indices.append(word_indices[is_done])
            results.append(to_list_array(symbols[is_done].ravel(), width))
            pending = [
                (
                    word_indices[~is_done],
                    *self._merge_lowest(symbols[~is_done], ranks[~is_done]),
                )
            ]
        return pa.concat_arrays(results).take(
            np.argsort(np.concatenate(result_indices))
        )

    def _merge_lowest(
        self, symbols: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the leftmost lowest-rank pair in each row. `ranks[:, i]` is the merge rank of symbols i and i + 1."""
        num_words, width = symbols.shape
        rows = np.arange(num_words)
        merge_pos = ranks.argmin(axis=1)
        symbols[rows, merge_pos] = self.merged_ids[ranks[rows, merge_pos]]
        keep_mask = np.arange(width) != merge_pos[:, None] + 1
        symbols = symbols[keep_mask].reshape(num_words, width - 1)
        ranks = ranks[keep_mask].reshape(num_words, width - 1)
        ranks[rows, merge_pos] = NO_MERGE
        for left in (merge_pos - 1, merge_pos):
            row = np.flatnonzero((left >= 0) & (left < width - 2))
            ranks[row, left[row]] = self._rank(
                symbols[row, left[row]], symbols[row, left[row] + 1]
            )
        return symbols, ranks

    def _merge_long(self, byte_ids: np.ndarray) -> list[int]:
        """Apply BPE merges to a long word in O(n log n), using a doubly linked list of symbols and a min-heap of ranks."""
        symbols, end = byte_ids.tolist(), len(byte_ids)
        ranks = [*self._rank(byte_ids[:-1], byte_ids[1:]).tolist(), NO_MERGE]
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        heap = sorted((rank, pos) for pos, rank in enumerate(ranks) if rank != NO_MERGE)
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank == NO_MERGE or rank != ranks[pos]:
                continue
            removed_pos = next_pos[pos]
            symbols[pos], symbols[removed_pos] = int(self.merged_ids[rank]), None
            ranks[pos] = ranks[removed_pos] = NO_MERGE
            next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < end:
                    ranks[left] = int(
                        self._rank(symbols[left], symbols[next_pos[left]])
                    )
                    heapq.heappush(heap, (ranks[left], left))
        return [symbol for symbol in symbols if symbol is not None]

    def _rank(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        pair_keys = np.int64(left) << 32 | right
        indices = self.sorted_pairs.searchsorted(pair_keys)
        return np.where(
            self.sorted_pairs[indices] == pair_keys, self.pair_ranks[indices], NO_MERGE
        )


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a `tokenizers` JSON file. Raises `ValueError` unless it defines a plain byte-level BPE tokenizer."""
    spec = json.loads(
        Path(path or default_tokenizer_path()).read_text(encoding="utf-8")
    )
    _validate_byte_level_bpe(spec)
    ids = spec["model"]["vocab"]
    special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in spec["model"]["merges"]
    ]
    byte_decoder = _build_byte_decoder()

    tokens = {
        token_id: bytes(map(byte_decoder.get, token))
        for token, token_id in ids.items()
        if token not in special_ids
    }
    tokens |= {token_id: token.encode() for token, token_id in special_ids.items()}
    pair_keys = np.array(
        [ids[left] << 32 | ids[right] for left, right in merges], dtype=np.int64
    )
    return Vocabulary(
        token_bytes=pa.array(
            [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)],
            pa.large_binary(),
        ),
        byte_ids=np.array(
            [ids[symbol] for symbol in sorted(byte_decoder, key=byte_decoder.get)],
            dtype=np.int32,
        ),
        sorted_pairs=np.append(np.sort(pair_keys), np.iinfo(np.int64).max),
        pair_ranks=np.append(np.argsort(pair_keys), NO_MERGE).astype(np.int32),
        merged_ids=np.array(
            [ids[left + right] for left, right in merges], dtype=np.int32
        ),
        special_ids=special_ids,
        kinds=_build_character_classes(),
    )


def _validate_byte_level_bpe(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = [
        spec.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[flag]
            for token in spec["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type", "BPE") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "only plain byte-level BPE is supported, without normalizer, prefix space or affixes"
        )


def _build_byte_decoder() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible Latin-1 bytes represent themselves; the rest start at U+0100."""
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return {
        chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte): byte
        for byte in range(256)
    }


@cache
def _build_character_classes() -> np.ndarray:
    """Classify every code point using the `tokenizers` regex engine, since engines differ in Unicode version."""
    code_points = np.r_[0:0xD800, 0xE000:LETTERS_END].astype("<u4")
    all_chars = code_points.tobytes().decode("utf-32-le")
    char_classes = np.full(sys.maxunicode + 1, OTHER, dtype=np.uint8)
    for char_class, pattern in KIND_PATTERNS.items():
        for _, (start, end) in pre_tokenizers.Split(
            Regex(pattern), "removed", True
        ).pre_tokenize_str(all_chars):
            char_classes[code_points[start:end]] = char_class
    return char_classes
