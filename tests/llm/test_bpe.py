"""Test BPE encoding and decoding against the `tokenizers` library. All texts are synthetic."""

import hashlib
import os
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyworks.llm import bpe, jobs
from tallyworks.llm.bpe import (
    decode_ids,
    default_tokenizer_path,
    encode_texts,
    load_vocabulary,
)
from tallyworks.sources.tables import create_inline_table
from tests.llm.support import generate_text, read_sample_rows, add_conflicting_columns
from tests.support import collect_sorted_rows, sample_dir

TEXT_FRAGMENTS = [
    *"'''   \n\t\r\x1c\x85\xa0　stmdaZé5²٣.!😀中՘",
    "re",
    "ve",
    "ll",
    "the",
    "<|endoftext|>",
    "<|end",
]
TEXT_STRATEGY = st.one_of(
    st.text(max_size=40),
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join),
)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_tokenizer_path())


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=500, deadline=None)
@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=8))
def test_encode_matches_reference_and_round_trips(vocabulary, library, texts):
    encoded = vocabulary.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [reference_token_ids(library, text) for text in texts]
    assert vocabulary.decode(encoded).to_pylist() == texts


@settings(max_examples=200, deadline=None)
@given(
    ids=st.lists(
        st.one_of(st.integers(90, 260), st.integers(0, 50_300), st.just(50_256)),
        max_size=12,
    )
)
def test_decode_matches_reference(vocabulary, library, ids):
    decoded = vocabulary.decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids, skip_special_tokens=False)]


def test_encode_handles_tied_ranks_and_short_and_long_words(vocabulary, library):
    texts = [
        fragment * repeats
        for fragment in ("a", "=", " ", "ab", "é")
        for repeats in (*range(1, 70), 5000)
    ]
    texts.append(generate_text(1, 5000).replace(" ", ""))
    assert vocabulary.encode(pa.array(texts)).to_pylist() == [
        reference_token_ids(library, text) for text in texts
    ]


@pytest.mark.parametrize("packed", [False, True])
def test_handles_edge_case_rows_conflicting_columns_and_empty_input(
    spark, vocabulary, library, monkeypatch, packed
):
    monkeypatch.setattr(bpe, "PORTION_BYTES", 10)
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        *[(3, "twice<|endoftext|>")] * 2,
        (4, generate_text(4, 50_000)),
    ]
    docs = add_conflicting_columns(
        create_inline_table(spark, rows, "id int, text string").coalesce(2), "token_ids"
    )
    encoded = encode_texts(docs, vocabulary, packed=packed)
    serialize_ids = (lambda ids: struct.pack(f"<{len(ids)}I", *ids)) if packed else list
    assert collect_sorted_rows(encoded, "id", "token_ids") == [
        (doc_id, serialize_ids(reference_token_ids(library, text)))
        for doc_id, text in rows
    ]
    expected = [(doc_id, text or "", "theirs") for doc_id, text in rows]
    assert (
        collect_sorted_rows(decode_ids(encoded, vocabulary), "id", "text", "count")
        == expected
    )
    null_tokens_df = encoded.withColumn(
        "token_ids", F.when(F.col("id") < 0, F.col("token_ids"))
    )
    assert collect_sorted_rows(decode_ids(null_tokens_df, vocabulary), "text") == [
        ("",)
    ] * len(rows)
    assert (
        decode_ids(
            encode_texts(docs.limit(0), vocabulary, packed=packed), vocabulary
        ).count()
        == 0
    )


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError):
        load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_round_trip_job_digests_match_reference(spark, library):
    def compute_digests(text: str | None) -> tuple:
        ids = reference_token_ids(library, text)
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        return len(ids), *(hashlib.sha256(payload).hexdigest() for payload in payloads)

    expected = sorted(
        (doc_id, *compute_digests(text))
        for doc_id, text in read_sample_rows("odd", "documents", "doc_id", "text")
    )
    assert (
        collect_sorted_rows(jobs.token_round_trip(spark, sample_dir("odd"))) == expected
    )
