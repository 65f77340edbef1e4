"""Tests for the model loaders, using stubs for the underlying libraries."""

import json
import sys
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark import SparkFiles
from tokenizers import Tokenizer, models, pre_tokenizers, processors

from chatshelf.models import language
from chatshelf.operators.inference import apply_model
from chatshelf.runtime.scratch import ship_folder
from tests.helpers import evaluate_column_function, run_on_local_cluster

VOCABULARY = ["[UNK]", "[CLS]", "new", "york", "##er", "ann"]


@pytest.fixture
def onnx_dir(spark, tmp_path, monkeypatch):
    """Return a factory that stubs ONNX inference with a given function and returns the model directory."""
    tokenizer = Tokenizer(
        models.WordPiece({token: token_id for token_id, token in enumerate(VOCABULARY)})
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.post_processor = processors.TemplateProcessing(
        "[CLS] $A", special_tokens=[("[CLS]", 1)]
    )
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    (tmp_path / "config.json").write_text(
        json.dumps({"id2label": {0: "O", 1: "B-LOC", 2: "I-LOC"}})
    )

    def stub_onnx_runtime(forward):
        session = SimpleNamespace(
            get_inputs=lambda: [
                SimpleNamespace(name="input_ids"),
                SimpleNamespace(name="attention_mask"),
            ],
            run=lambda _, input_feed: [forward(**input_feed)],
        )
        runtime = SimpleNamespace(
            SessionOptions=SimpleNamespace, InferenceSession=lambda *_: session
        )
        monkeypatch.setitem(sys.modules, "onnxruntime", runtime)
        return str(tmp_path)

    return stub_onnx_runtime


def test_onnx_classifier_truncates_and_masks_padding(onnx_dir):
    model_dir = onnx_dir(
        lambda input_ids, attention_mask: attention_mask.sum(axis=1, keepdims=True)
    )
    assert language.onnx_classifier(model_dir, max_tokens=5)()(
        ["", "new yorker", "ann " * 50]
    ) == [[1], [4], [5]]


def test_onnx_tagger_does_not_truncate_long_text(onnx_dir):
    label_by_token_id = np.array([0, 1, 1, 2, 0, 1])
    model_dir = onnx_dir(
        lambda input_ids, attention_mask: np.eye(3)[label_by_token_id[input_ids]]
    )
    tagger = language.onnx_tagger(model_dir, max_tokens=8)()
    assert tagger(["", "to york ann ann", "a new yorker " * 20]) == [
        [],
        ["york", "ann", "ann"],
        ["new yorker"] * 20,
    ]


def test_transformers_scores_are_ordered_by_class_id(monkeypatch):
    def classifier(texts, **_):
        ranked_scores = [
            {"label": "NEG", "score": 3},
            {"label": "NEU", "score": 2},
            {"label": "POS", "score": 1},
        ]
        return [ranked_scores] * len(texts)

    classifier.model = SimpleNamespace(
        config=SimpleNamespace(id2label={0: "NEU", 1: "POS", 2: "NEG"})
    )
    monkeypatch.setitem(
        sys.modules,
        "transformers",
        SimpleNamespace(pipeline=lambda *_, **__: classifier),
    )
    assert language.transformers_classifier("any")()(["text"]) == [[2, 1, 3]]


def test_spacy_tagger_increases_max_length_to_fit_text(monkeypatch):
    def pipe(texts):
        return [
            SimpleNamespace(ents=[SimpleNamespace(text=text.upper())]) for text in texts
        ]

    model = SimpleNamespace(max_length=2, pipe=pipe)
    monkeypatch.setitem(sys.modules, "spacy", SimpleNamespace(load=lambda _: model))
    assert language.spacy_tagger("any")()(["york"]) == [["YORK"]]
    assert model.max_length == 4


def test_pymorphy_returns_all_normal_forms(monkeypatch):
    analyzer = SimpleNamespace(normal_forms=lambda word: [word[:-1], word])
    monkeypatch.setitem(
        sys.modules, "pymorphy3", SimpleNamespace(MorphAnalyzer=lambda lang: analyzer)
    )
    assert language.pymorphy_analyzer()()(["коты"]) == [["кот", "коты"]]


def test_onnx_tagger_batches_windows_across_texts_within_token_limit(onnx_dir):
    batch_shapes = []

    def forward(input_ids, attention_mask):
        batch_shapes.append(input_ids.shape)
        return np.zeros((*input_ids.shape, 3))

    language.onnx_tagger(onnx_dir(forward), max_tokens=128)()(["to york " * 200] * 30)
    assert (
        sum(batch_size for batch_size, _ in batch_shapes) > 100
        and len(batch_shapes) <= 3
    )
    assert all(
        batch_size * seq_len <= language.BATCH_TOKENS
        for batch_size, seq_len in batch_shapes
    )


def test_shipped_folders_with_same_name_do_not_collide(spark, tmp_path):
    shipped_names = []
    for parent in "ab":
        (tmp_path / parent / "model").mkdir(parents=True)
        (tmp_path / parent / "model" / "weights").write_text(parent)
        shipped_names.append(ship_folder(spark, str(tmp_path / parent / "model")))

    def load_model():
        return lambda names: [
            Path(SparkFiles.get(name), "weights").read_text() for name in names
        ]

    assert evaluate_column_function(
        spark, lambda name: apply_model(name, load_model, "string"), shipped_names
    ) == ["a", "b"]


def test_local_folder_is_distributed_to_cluster_executors(tmp_path):
    (tmp_path / "my model" / "layer 1").mkdir(parents=True)
    (tmp_path / "my model" / "layer 1" / "weights").write_text("arrived")
    script = """
from pathlib import Path
from pyspark import SparkFiles
from chatshelf.runtime.scratch import ship_folder
names = spark.sparkContext.parallelize([ship_folder(spark, "my model")], 1)
print(names.map(lambda name: Path(SparkFiles.get(name), "layer 1", "weights").read_text()).first())
"""
    assert run_on_local_cluster(script, tmp_path) == "arrived"
