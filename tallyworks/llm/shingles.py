"""Build word shingle sets and count each document's singleton shingles, which occur in no other document.

Most shingles occur once. To keep the shuffle small, each one is packed into a binary block as four bytes instead
of being sent as its own row. Shingles that repeat within a chunk of documents are known to be shared and are sent
once, so even a very frequent shingle contributes at most one entry per chunk to its task.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from tallyworks.llm.text import (
    to_binary_array,
    bytes_and_offsets,
    limit_arrow_batches,
    slice_by_size,
)
from tallyworks.session import get_shuffle_partitions
from tallyworks.tasks import register_module_by_value

register_module_by_value(__name__)

# Target bytes of input text per shingling chunk and per counting task, respectively.
PORTION_BYTES = 2**21
BUCKET_BYTES = 2**24

# Fibonacci hashing multiplier: the odd integer closest to 2**64 divided by the golden ratio.
MIXER = np.uint64(0x9E3779B97F4A7C15)

# Counts per document and bucket: all shingles (`size`) and those not known to be shared (`lone`).
TALLY = np.dtype([("id", "<i8"), ("size", "<i4"), ("lone", "<i4")])


def build_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Return each `id` with `tokens`, the distinct 64-bit shingle hashes of its `text`.

    A shingle is `width` consecutive ASCII-lowercased words, or all the words if there are fewer.
    """

    def to_token_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, tokens, offsets in _iter_shingle_batches(batches, width):
            yield pa.record_batch(
                {
                    "id": ids,
                    "tokens": pa.ListArray.from_arrays(offsets, tokens.view(np.int64)),
                }
            )

    limit_arrow_batches(texts.sparkSession)
    return texts.select("id", "text").mapInArrow(
        to_token_batches, "id bigint, tokens array<bigint>"
    )


def count_singleton_shingles(
    texts: DataFrame, width: int, total_bytes: int
) -> DataFrame:
    """Return the shingle set `size` and singleton count (`lone`) for each `id` with at least one word.

    Shingles are compared by bucket plus 32 hash bits, so collisions can make `lone` undercount but never overcount.
    """
    limit_arrow_batches(texts.sparkSession)
    buckets = max(
        get_shuffle_partitions(texts.sparkSession), ceil(total_bytes / BUCKET_BYTES)
    )
    bucketed = texts.select("id", "text").mapInArrow(
        partial(_bucket_shingles, width=width, buckets=buckets),
        "bucket int, tallies binary, unsure binary, shared binary",
    )
    partial_counts = bucketed.repartitionById(buckets, "bucket").mapInArrow(
        partial(_count_singletons, buckets=buckets), "bucket int, tallies binary"
    )
    return partial_counts.repartitionById(buckets, "bucket").mapInArrow(
        _merge_counts, "id bigint, size bigint, lone bigint"
    )


def _iter_shingle_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the ids, flattened shingle sets and set offsets for each chunk of documents."""
    for batch in batches:
        for chunk in slice_by_size(pc.binary_length(batch["text"]), PORTION_BYTES):
            yield batch["id"][chunk].to_numpy(), *_hash_shingles(
                batch["text"][chunk], width
            )


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    split_texts = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(split_texts.flatten(), "")
    words = split_texts.flatten().filter(is_word).dictionary_encode()
    doc_idx = split_texts.value_parent_indices().filter(is_word).to_numpy()
    vocabulary = words.dictionary.cast(pa.large_binary()).to_pylist()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        words.indices.to_numpy()
    ]

    # Zero padding stops shingles from crossing document boundaries and completes a short document's only shingle.
    word_counts = np.bincount(doc_idx, minlength=len(texts))
    positions = np.arange(len(doc_idx)) + doc_idx * (width - 1)
    padded = np.zeros(len(doc_idx) + len(texts) * (width - 1), dtype=np.uint64)
    padded[positions] = hashes
    is_start = (
        np.arange(len(doc_idx))
        < (np.cumsum(word_counts) - np.minimum(word_counts, width) + 1)[doc_idx]
    )
    positions = positions[is_start]
    doc_idx = doc_idx[is_start]
    tokens = np.zeros(len(positions), dtype=np.uint64)
    for shift in range(width):
        tokens = (tokens ^ padded[positions + shift]) * MIXER
        tokens ^= tokens >> 32

    for doc_tokens in np.split(tokens, _run_offsets(doc_idx)):
        doc_tokens.sort()
    distinct_idx = _run_offsets(doc_idx, tokens)[:-1]
    return tokens[distinct_idx], np.searchsorted(
        doc_idx[distinct_idx], np.arange(len(texts) + 1)
    )


def _bucket_shingles(
    batches: Iterator[pa.RecordBatch], width: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Emit a block per chunk and bucket with per-document counts, candidate singletons (`unsure`) and shared shingles."""
    for ids, tokens, offsets in _iter_shingle_batches(batches, width):
        bucket = _bucket_of(tokens, buckets)
        order = np.argsort(bucket, kind="stable")
        tokens = tokens[order]
        bucket = bucket[order]
        doc_ids = np.repeat(ids, np.diff(offsets))[order]
        is_candidate, is_representative = _find_singletons_and_representatives(tokens)
        is_shared = is_representative & ~is_candidate

        doc_offsets = _run_offsets(bucket, doc_ids)
        block_offsets = _run_offsets(bucket)
        candidate_cumsum = np.r_[0, np.cumsum(is_candidate)]
        shared_cumsum = np.r_[0, np.cumsum(is_shared)]
        counts = np.rec.fromarrays(
            [
                doc_ids[doc_offsets[:-1]],
                np.diff(doc_offsets),
                np.diff(candidate_cumsum[doc_offsets]),
            ],
            dtype=TALLY,
        )
        yield pa.record_batch(
            {
                "bucket": bucket[block_offsets[:-1]].astype(np.int32),
                "tallies": to_binary_array(
                    counts, np.searchsorted(doc_offsets, block_offsets)
                ),
                "unsure": to_binary_array(
                    tokens[is_candidate].astype("<u4"), candidate_cumsum[block_offsets]
                ),
                "shared": to_binary_array(
                    tokens[is_shared].astype("<u4"), shared_cumsum[block_offsets]
                ),
            }
        )


def _count_singletons(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    """Finalize one bucket's singleton counts and emit them in blocks, re-bucketed by document id hash."""
    if not (blocks := list(batches)):
        return
    counts = _unpack_column(blocks, "tallies", TALLY)
    candidates = _unpack_column(blocks, "unsure", "<u4")
    is_singleton, _ = _find_singletons_and_representatives(
        np.concatenate([candidates, _unpack_column(blocks, "shared", "<u4")])
    )
    counts["lone"] = np.diff(
        np.r_[0, np.cumsum(is_singleton)][np.r_[0, np.cumsum(counts["lone"])]]
    )

    bucket = _bucket_of(counts["id"].astype(np.uint64) * MIXER, buckets)
    order = np.argsort(bucket, kind="stable")
    offsets = _run_offsets(bucket[order])
    bucket_ids = bucket[order][offsets[:-1]].astype(np.int32)
    yield pa.record_batch(
        {"bucket": bucket_ids, "tallies": to_binary_array(counts[order], offsets)}
    )


def _merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if blocks := list(batches):
        counts = _unpack_column(blocks, "tallies", TALLY)
        ids, doc_idx = np.unique(counts["id"], return_inverse=True)
        sums = {
            name: np.bincount(doc_idx, counts[name]).astype(np.int64)
            for name in ("size", "lone")
        }
        yield pa.record_batch({"id": ids, **sums})


def _find_singletons_and_representatives(
    values: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: values that occur exactly once, and one representative of each distinct value."""
    order = np.argsort(values)
    offsets = _run_offsets(values[order])
    is_singleton, is_representative = np.zeros((2, len(values)), dtype=bool)
    is_representative[order[offsets[:-1]]] = True
    is_singleton[order[offsets[:-1]]] = np.diff(offsets) == 1
    return is_singleton, is_representative


def _run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the end offset of the last run."""
    is_boundary = np.ones(len(columns[0]) + 1, dtype=bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def _bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> 32) * np.uint64(buckets) >> 32).astype(
        np.min_scalar_type(buckets)
    )


def _unpack_column(
    blocks: list[pa.RecordBatch], column: str, dtype: np.dtype | str
) -> np.ndarray:
    return np.concatenate(
        [bytes_and_offsets(block[column])[0] for block in blocks]
    ).view(dtype)
