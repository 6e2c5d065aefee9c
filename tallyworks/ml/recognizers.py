"""Named entity recognizers backed by a user-supplied Python function or pretrained model.

Each can replace the built-in rule-based recognizer in the news jobs. Text is passed in Arrow batches, and the
model is loaded once per task. The model libraries are optional and are imported only on the executors.
"""

import json
from collections.abc import Callable, Collection, Iterable, Iterator

import numpy as np
from pyspark.sql import SparkSession

from tallyworks.functions.entities import Recognizer
from tallyworks.operators.user_code import FlatMapFunction, list_function
from tallyworks.sources.storage import Storage
from tallyworks.tasks import register_module_by_value

register_module_by_value(__name__)

# spaCy's small English pipeline.
DEFAULT_MODEL = "en_core_web_sm"

# Files of a token classifier exported to ONNX: the graph, the tokenizer, and the config with the `id2label` mapping.
ONNX_FILES = ("model.onnx", "tokenizer.json", "config.json")

# A word's start and end character offsets and its BIO tag: O, B-<type> or I-<type>.
TaggedWord = tuple[int, int, str]


def python_recognizer(extract_mentions: Callable[[str], Iterable[str]]) -> Recognizer:
    """Build a recognizer from a function that yields zero or more mentions per text."""
    return list_function(lambda: lambda texts: map(extract_mentions, texts), "string")


def model_recognizer(
    spark: SparkSession, model: str, labels: Collection[str] | None = None
) -> Recognizer:
    """Build an ONNX recognizer if `model` is an ONNX model directory; otherwise treat it as a spaCy pipeline name."""
    if Storage(spark).exists(f"{model}/{ONNX_FILES[0]}"):
        return onnx_recognizer(spark, model, labels)
    return spacy_recognizer(model, labels)


def spacy_recognizer(
    model: str = DEFAULT_MODEL, labels: Collection[str] | None = None
) -> Recognizer:
    """Build a recognizer from a spaCy pipeline installed on the executors. `labels` optionally filters entity types."""

    def load_model() -> FlatMapFunction:
        import spacy

        pipeline = spacy.load(model)

        def recognize(texts: list[str]) -> Iterator[list[str]]:
            pipeline.max_length = max([pipeline.max_length, *map(len, texts)])
            for document in pipeline.pipe(texts):
                yield [
                    span.text
                    for span in document.ents
                    if labels is None or span.label_ in labels
                ]

        return recognize

    return list_function(load_model, "string")


def onnx_recognizer(
    spark: SparkSession,
    folder: str,
    labels: Collection[str] | None = None,
    window: int = 256,
) -> Recognizer:
    """Build a recognizer from an ONNX token classifier. `labels` optionally filters entity types.

    Text longer than `window` tokens is split into overlapping windows rather than truncated. The model is
    broadcast; its size does not depend on the data, and the format caps it at 2 GB.
    """
    storage = Storage(spark)
    broadcast_files = spark.sparkContext.broadcast(
        [storage.read_bytes(f"{folder}/{name}") for name in ONNX_FILES]
    )

    def load_model() -> FlatMapFunction:
        import onnxruntime
        import tokenizers

        graph, tokenizer_json, config = broadcast_files.value
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(
            graph, options, providers=["CPUExecutionProvider"]
        )
        input_names = [model_input.name for model_input in session.get_inputs()]
        id2label = {
            int(label_id): tag
            for label_id, tag in json.loads(config)["id2label"].items()
        }
        tokenizer = tokenizers.Tokenizer.from_buffer(tokenizer_json)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        max_tokens = window - tokenizer.num_special_tokens_to_add(is_pair=False)

        def predict_tags(encoding: tokenizers.Encoding) -> list[str]:
            inputs = {
                "input_ids": encoding.ids,
                "attention_mask": encoding.attention_mask,
                "token_type_ids": encoding.type_ids,
            }
            logits = session.run(
                None,
                {
                    name: np.array([inputs[name]], dtype=np.int64)
                    for name in input_names
                },
            )[0]
            return [
                id2label[label_id] for label_id in logits[0].argmax(axis=1).tolist()
            ]

        def recognize(text: str) -> list[str]:
            encoding = tokenizer.encode(text, add_special_tokens=False)
            if not len(encoding):
                return []
            encoding.truncate(max_tokens, stride=max_tokens // 4)
            first_window = tokenizer.post_process(encoding)
            spans = _merge_entity_spans(
                _tag_words([first_window, *first_window.overflowing], predict_tags)
            )
            return [
                text[start:end]
                for start, end, entity_type in spans
                if labels is None or entity_type in labels
            ]

        return lambda texts: map(recognize, texts)

    return list_function(load_model, "string")


def _tag_words(windows: list, predict_tags: Callable) -> list[TaggedWord]:
    """Assign each word the tag of its first token, using the window that gives that token the most context."""
    first_tokens: dict[int, tuple[int, int, str]] = {}
    end_offsets: dict[int, int] = {}
    for window in windows:
        last_position = len(window) - 1
        tokens = zip(window.word_ids, window.offsets, predict_tags(window), strict=True)
        for position, (word_id, (start, end), tag) in enumerate(tokens):
            if word_id is not None:
                candidate = (start, -min(position, last_position - position), tag)
                first_tokens[word_id] = min(
                    first_tokens.get(word_id, candidate), candidate
                )
                end_offsets[word_id] = max(end_offsets.get(word_id, end), end)
    return [
        (start, end_offsets[word_id], tag)
        for word_id, (start, _, tag) in first_tokens.items()
    ]


def _merge_entity_spans(words: Iterable[TaggedWord]) -> list[tuple[int, int, str]]:
    """Merge BIO-tagged words into entity spans. An I- tag extends the previous word's span if the types match."""
    spans: list[tuple[int, int, str]] = []
    previous_type = ""
    for start, end, tag in words:
        prefix, _, entity_type = tag.partition("-")
        if entity_type and prefix == "I" and entity_type == previous_type:
            spans[-1] = (spans[-1][0], end, entity_type)
        elif entity_type:
            spans.append((start, end, entity_type))
        previous_type = entity_type
    return spans
