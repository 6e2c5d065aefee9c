"""A stub token classifier for tests: a valid ONNX graph that tags each token using a lookup table.

The graph has a single node, so its protobuf message is encoded by hand and the `onnx` package is not required.
"""

import json

import numpy as np
from tokenizers import Tokenizer, models, pre_tokenizers, processors

SPECIAL_TOKENS = ("[UNK]", "[CLS]", "[SEP]")
FLOAT, INT64 = 1, 7


def build_lookup_tagger(tags_by_token: dict[str, str]) -> dict[str, bytes]:
    """Build the files for a model that tags tokens according to `tags_by_token`, defaulting to the O tag."""
    vocab_tags = dict.fromkeys(SPECIAL_TOKENS, "O") | tags_by_token
    tags = sorted(set(vocab_tags.values()))
    tokenizer = Tokenizer(
        models.WordPiece(
            {token: token_id for token_id, token in enumerate(vocab_tags)},
            unk_token="[UNK]",
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    tokenizer.post_processor = processors.BertProcessing(("[SEP]", 2), ("[CLS]", 1))
    logits = np.eye(len(tags), dtype="<f4")[
        [tags.index(tag) for tag in vocab_tags.values()]
    ]
    return {
        "model.onnx": _build_gather_model(logits),
        "tokenizer.json": tokenizer.to_str().encode(),
        "config.json": json.dumps({"id2label": dict(enumerate(tags))}).encode(),
    }


def _build_gather_model(table: np.ndarray) -> bytes:
    """Serialize an ONNX model that computes `logits = table[input_ids]`. Field numbers come from onnx.proto."""

    def encode_value_info(name: str, element_type: int) -> bytes:
        return _encode_message(
            (1, name), (2, _encode_message((1, _encode_message((1, element_type)))))
        )

    node = _encode_message((1, "table"), (1, "input_ids"), (2, "logits"), (4, "Gather"))
    weights = _encode_message(
        (1, table.shape[0]),
        (1, table.shape[1]),
        (2, FLOAT),
        (8, "table"),
        (9, table.tobytes()),
    )
    inputs = encode_value_info("input_ids", INT64)
    outputs = encode_value_info("logits", FLOAT)
    graph = _encode_message(
        (1, node), (2, "lookup"), (5, weights), (11, inputs), (12, outputs)
    )
    return _encode_message((1, 8), (7, graph), (8, _encode_message((2, 13))))


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(payload))
                + payload
            )
    return encoded


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
