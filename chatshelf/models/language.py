"""Language model loaders for distributed inference with ``operators.inference``.

Each function returns a loader that runs on the executors and imports its library lazily. An ONNX model
directory is either an absolute path on the executors or a name returned by ``scratch.ship_folder``.
"""

import json
from collections.abc import Sequence
from pathlib import Path

import numpy as np
from pyspark import SparkFiles

from chatshelf.operators.inference import (
    BatchModel,
    ModelLoader,
    batch_indices_by_length,
)
from chatshelf.operators.sentiment import MAX_SEQUENCE_LENGTH

# Maximum tokens per inference call, including padding.
BATCH_TOKENS = 8192


def _resolve_model_dir(model_dir: str) -> Path:
    """Resolve the model directory on this executor, where shipped files may be in a per-session subdirectory."""
    expected = Path(SparkFiles.get(model_dir))
    if expected.exists() or Path(model_dir).is_absolute():
        return expected
    candidates = [
        *expected.parent.glob(f"*/{expected.name}"),
        expected.parent.parent / expected.name,
    ]
    return next(filter(Path.exists, candidates), expected)


class _OnnxModel:
    """A folder with ``model.onnx``, whose first output is the logits, and its ``tokenizer.json``."""

    _INPUTS = {
        "input_ids": "ids",
        "attention_mask": "attention_mask",
        "token_type_ids": "type_ids",
    }

    def __init__(self, model_dir: str, max_tokens: int, overlap: int = 0):
        import onnxruntime
        from tokenizers import Tokenizer

        self.folder = _resolve_model_dir(model_dir)
        self.tokenizer = Tokenizer.from_file(str(self.folder / "tokenizer.json"))
        self.tokenizer.enable_truncation(max_tokens, stride=overlap)
        self.tokenizer.no_padding()
        options = onnxruntime.SessionOptions()
        # Spark already runs one task per core.
        options.intra_op_num_threads = 1
        self._session = onnxruntime.InferenceSession(
            self.folder / "model.onnx", options
        )

    def logits(self, encodings: Sequence) -> list[np.ndarray]:
        """Return the logits for each encoding, using as few inference calls as ``BATCH_TOKENS`` allows."""
        results = {}
        for indices in batch_indices_by_length(encodings, BATCH_TOKENS):
            results.update(
                zip(
                    indices,
                    self._run([encodings[index] for index in indices]),
                    strict=True,
                )
            )
        return [results[index] for index in range(len(encodings))]

    def _run(self, encodings: Sequence) -> np.ndarray:
        padded_length = max(1, *map(len, encodings))
        feed = {
            model_input.name: np.zeros((len(encodings), padded_length), np.int64)
            for model_input in self._session.get_inputs()
        }
        for name, padded in feed.items():
            for row, encoding in zip(padded, encodings, strict=True):
                row[: len(encoding)] = getattr(encoding, self._INPUTS[name])
        return self._session.run(None, feed)[0]


def onnx_classifier(
    model_dir: str, max_tokens: int = MAX_SEQUENCE_LENGTH
) -> ModelLoader:
    """Return a loader for an ONNX sequence classifier. Each text is truncated to ``max_tokens``."""

    def load() -> BatchModel:
        model = _OnnxModel(model_dir, max_tokens)
        return lambda texts: [
            scores.tolist()
            for scores in model.logits(model.tokenizer.encode_batch(texts))
        ]

    return load


def onnx_tagger(model_dir: str, max_tokens: int = MAX_SEQUENCE_LENGTH) -> ModelLoader:
    """Return a loader for an ONNX token classifier with BIO labels under ``id2label`` in its ``config.json``.

    Long texts are processed in full using overlapping windows. Each word takes the label of its first token,
    from the window where that token has the most context.
    """

    def load() -> BatchModel:
        model = _OnnxModel(model_dir, max_tokens, overlap=max_tokens // 4)
        labels = json.loads((model.folder / "config.json").read_bytes())["id2label"]

        def tag(texts: list[str]) -> list[list[str]]:
            predictions = [{} for _ in texts]
            encodings = model.tokenizer.encode_batch(texts)
            windows = [
                (text_index, window)
                for text_index, encoding in enumerate(encodings)
                for window in (encoding, *encoding.overflowing)
            ]
            for (text_index, window), logits in zip(
                windows, model.logits([window for _, window in windows]), strict=True
            ):
                tokens, class_ids = predictions[text_index], logits.argmax(axis=1)
                for index, (word_id, span) in enumerate(
                    zip(window.word_ids, window.offsets, strict=True)
                ):
                    if word_id is not None:
                        candidate = (
                            min(index, len(window) - index),
                            labels[str(class_ids[index])],
                        )
                        tokens[word_id, span] = max(
                            candidate, tokens.get((word_id, span), candidate)
                        )
            spans_by_text = (
                _entity_spans(sorted(tokens.items())) for tokens in predictions
            )
            return [
                [text[start:end] for start, end in spans]
                for text, spans in zip(texts, spans_by_text, strict=True)
            ]

        return tag

    return load


def _entity_spans(tokens: Sequence) -> list[list[int]]:
    """Return entity character spans from ``((word_id, span), (context, label))`` tuples in text order."""
    spans, in_entity, prev_word_id = [], False, None
    for (word_id, (start, end)), (_, label) in tokens:
        if word_id != prev_word_id:
            if label.startswith("B") or (label != "O" and not in_entity):
                spans.append([start, end])
            in_entity, prev_word_id = label != "O", word_id
        if in_entity:
            spans[-1][1] = end
    return spans


def transformers_classifier(
    model_path: str, max_tokens: int = MAX_SEQUENCE_LENGTH
) -> ModelLoader:
    """Return a loader for a Hugging Face sequence classifier, which runs on a GPU if the executor has one."""

    def load() -> BatchModel:
        from transformers import pipeline

        classifier = pipeline(
            "text-classification", model_path, top_k=None, function_to_apply="none"
        )
        label_to_id = {
            label: class_id
            for class_id, label in classifier.model.config.id2label.items()
        }

        def score(texts: list[str]) -> list[list[float]]:
            results = classifier(
                texts, batch_size=len(texts), truncation=True, max_length=max_tokens
            )
            sorted_results = (
                sorted(result, key=lambda item: label_to_id[item["label"]])
                for result in results
            )
            return [[item["score"] for item in result] for result in sorted_results]

        return score

    return load


def spacy_tagger(model_path: str) -> ModelLoader:
    """Return a loader for a spaCy named entity recognizer."""

    def load() -> BatchModel:
        import spacy

        nlp = spacy.load(model_path)

        def tag(texts: list[str]) -> list[list[str]]:
            nlp.max_length = max(nlp.max_length, *map(len, texts))
            return [
                [span.text for span in document.ents] for document in nlp.pipe(texts)
            ]

        return tag

    return load


def pymorphy_analyzer(language: str = "ru") -> ModelLoader:
    """Return a loader for the pymorphy3 morphological analyzer."""

    def load() -> BatchModel:
        from pymorphy3 import MorphAnalyzer

        analyzer = MorphAnalyzer(lang=language)
        return lambda words: [analyzer.normal_forms(word) for word in words]

    return load
