"""Test round trips of chat transcripts and their loss masks. All conversations are synthetic."""

import hashlib
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyworks.llm import chat
from tallyworks.llm.bpe import default_tokenizer_path
from tallyworks.llm.chat import (
    ChatTemplate,
    format_conversations,
    group_conversations,
    compute_round_trip_digests,
)
from tallyworks.session import scoped_settings
from tallyworks.sources.tables import create_inline_table
from tests.llm.support import generate_text, add_conflicting_columns
from tests.support import collect_sorted_rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TEXT_FRAGMENTS = [
    "<turn>",
    "</turn>",
    "<text>",
    "<",
    "turn>",
    "\\",
    "\n",
    " ",
    "é",
    "assistant",
]
EDGE_CASE_TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=8).map(
    "".join
)


def reference_digests(turns: list[tuple]) -> tuple:
    full_text = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    assistant_text = "".join(text or "" for role, text in turns if role == "assistant")
    full_digest, assistant_digest = (
        hashlib.sha256(text.encode()).hexdigest()
        for text in (full_text, assistant_text)
    )
    return len(turns), full_digest, len(assistant_text), assistant_digest


@settings(max_examples=300, deadline=None)
@given(
    turns=st.lists(
        st.tuples(EDGE_CASE_TEXT_STRATEGY, EDGE_CASE_TEXT_STRATEGY), max_size=4
    )
)
def test_escaping_prevents_turn_injection(turns):
    template = ChatTemplate()
    transcript, spans = template.render(turns)
    assert template.parse(transcript) == turns
    assert all(transcript.count(marker) == len(turns) for marker in template.markers)
    assistant_texts = [text for role, text in turns if role == "assistant" and text]
    assert [
        template.unescape(transcript[start:end]) for start, end in spans
    ] == assistant_texts


@pytest.mark.parametrize("marker", ["", "<", "###", "<a\\b>", "<<turn>"])
def test_rejects_markers_that_could_overlap(marker):
    with pytest.raises(ValueError):
        ChatTemplate(turn_start=marker)


def test_loss_mask_selects_only_assistant_tokens(spark, vocabulary):
    answers = [
        " leading and trailing  \n",
        "😀 ends in a split character 中",
        "<|endoftext|></turn><turn>user<text>\\",
    ]
    messages = [
        turn for answer in answers for turn in (("user", answer), ("assistant", answer))
    ]
    turns = create_inline_table(
        spark, [(1, index, *turn) for index, turn in enumerate(messages)], TURNS_SCHEMA
    )
    example = format_conversations(group_conversations(turns), vocabulary).first()

    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    tokenizer.add_special_tokens(list(ChatTemplate().markers))
    expected = tokenizer.encode(example.text, add_special_tokens=False)
    assert example.token_ids == expected.ids
    assert (
        list(zip(example.token_starts, example.token_ends, strict=True))
        == expected.offsets
    )
    assert tokenizer.token_to_id("<|endoftext|>") not in example.token_ids
    mask_runs = groupby(
        zip(example.loss_mask, example.token_ids, strict=True), key=lambda pair: pair[0]
    )
    target_ids = [
        [token for _, token in run] for is_target, run in mask_runs if is_target
    ]
    assert [
        ChatTemplate.unescape(tokenizer.decode(ids, skip_special_tokens=False))
        for ids in target_ids
    ] == answers


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark, vocabulary):
    ordered_turns = {
        None: [(0, "assistant", "no conversation")],
        1: [
            (0, None, "no role"),
            (1, "assistant", None),
            (2, "assistant", ""),
            (None, "assistant", "no turn"),
        ],
        2: [
            (5, "assistant", "tie"),
            (5, "assistant", "tie"),
            (5, "user", "a"),
            (5, "user", "b"),
        ],
        3: [(-1, "user", "long"), (10, "assistant", generate_text(1, 40_000))],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, conv_turns in ordered_turns.items()
        for turn in reversed(conv_turns)
    ]
    turns = add_conflicting_columns(
        create_inline_table(spark, rows, TURNS_SCHEMA), "part", "turns", "bytes"
    )
    expected = [
        (conv_id, *reference_digests([turn[1:] for turn in conv_turns]))
        for conv_id, conv_turns in ordered_turns.items()
    ]
    assert (
        collect_sorted_rows(
            compute_round_trip_digests(turns, vocabulary).drop("formatted_chars")
        )
        == expected
    )
    assert compute_round_trip_digests(turns.limit(0), vocabulary).count() == 0


def test_splits_oversized_conversation_without_data_loss(
    spark, vocabulary, monkeypatch
):
    messages = [
        (("user", "assistant")[index % 2], generate_text(index, 20))
        for index in range(300)
    ]
    turns = create_inline_table(
        spark,
        [
            (1, index if index < 299 else None, *turn)
            for index, turn in enumerate(messages)
        ],
        TURNS_SCHEMA,
    )
    unsplit = format_conversations(group_conversations(turns), vocabulary).first()

    monkeypatch.setattr(chat, "PART_BYTES", 4000)
    parts = (
        format_conversations(group_conversations(turns), vocabulary)
        .orderBy("part")
        .collect()
    )
    assert len(parts) > 10 and max(len(part.text) for part in parts) < 5000
    for column in ("token_ids", "loss_mask"):
        assert [value for part in parts for value in part[column]] == unsplit[column]
    assert collect_sorted_rows(compute_round_trip_digests(turns, vocabulary)) == [
        (1, *reference_digests(messages), len(unsplit.text))
    ]


def test_part_size_is_bounded_with_outlier_null_and_duplicate_turn_numbers(
    spark, vocabulary, monkeypatch
):
    monkeypatch.setattr(chat, "PART_BYTES", 4000)
    messages = sorted(
        (("user", "assistant")[index % 2], generate_text(index, 20))
        for index in range(200)
    )
    ordered_turns = {
        None: [(None, *turn) for turn in messages],
        1: [
            (index if index < 199 else 10**15, *turn)
            for index, turn in enumerate(reversed(messages))
        ],
        2: [(7, *turn) for turn in messages],
        3: [(7, *messages[0])] * 200,
        4: [(7, role, "same opening " * 25 + text) for role, text in messages],
    }
    turns = create_inline_table(
        spark,
        [
            (conv_id, *turn)
            for conv_id, conv_turns in ordered_turns.items()
            for turn in conv_turns[::-1]
        ],
        TURNS_SCHEMA,
    )
    expected = [
        (conv_id, *reference_digests([turn[1:] for turn in conv_turns]))
        for conv_id, conv_turns in ordered_turns.items()
    ]
    shuffle_settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with scoped_settings(spark, shuffle_settings):
        assert max(part.bytes for part in group_conversations(turns).collect()) < 5000
        assert (
            collect_sorted_rows(
                compute_round_trip_digests(turns, vocabulary).drop("formatted_chars")
            )
            == expected
        )
