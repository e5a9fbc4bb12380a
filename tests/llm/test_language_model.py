"""The attention model learns from whole texts, made up here."""

import base64
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from landbook.llm import language_model as lm


@pytest.fixture
def vocabulary(tmp_path):
    path = tmp_path / "ranks"
    pieces = [b" ", b" p", b" q", b" z"]
    path.write_text("".join(f"{base64.b64encode(p).decode()} {i}\n" for i, p in enumerate(pieces)))
    return str(path)


@pytest.mark.parametrize("piece", [1 << 20, 100])
def test_windows_hold_every_word_and_true_ends_only(vocabulary, monkeypatch, piece):
    monkeypatch.setattr(lm, "PIECE", piece)
    subwords = lm.read_subwords(vocabulary)
    scorer = lm.Scorer(subwords, np.arange(4), [], np.zeros(0), np.zeros(1, int), np.zeros(lm.Attention.SIZE, np.float32))
    texts = ["p q z " * 700, None, "q", " " * 300 + "z p " * 90]
    inputs, starts, classes = (np.concatenate(part) for part in zip(*scorer.windows(texts)))
    want, begun = [], []
    for text in texts:
        begun += [len(want)] * (len(lm.words_of(text)) + 1)
        want += [subwords[w] for w in lm.words_of(text)] + [lm.END]
    assert classes[classes >= 0].tolist() == lm.classes_of_inputs()[want].tolist()
    assert inputs.ravel()[: len(want)].tolist() == [lm.END] + want[:-1]
    places = starts + 2 * lm.STRIDE * np.arange(len(starts))[:, None]
    assert places.ravel()[: len(want)].tolist() == begun


def test_beginnings_of_long_texts_are_learned(spark, vocabulary):
    texts = spark.createDataFrame([("p q " * 500 + "z " * (2000 + i),) for i in range(40)], "text string")
    asked = spark.createDataFrame([("p q " * 100,)], "text string")
    row = lm.score_texts(asked, texts, vocabulary).first()
    # knowing that p and q take turns beats guessing between the two
    assert row["score"] / row["n_tokens"] > np.log10(1 / 2) > row["base_score"] / row["n_tokens"]


def test_words_are_split_together_as_one_by_one():
    texts = [" p\tQ \x0b\r\n", None, "", "\x0c ", "é\x85É\xa0x\x1cy z", "z"]
    words, sizes = lm.split_words([lm.lowered(text) for text in texts])
    want = [lm.words_of(text) for text in texts]
    assert words.to_pylist() == [word for text in want for word in text]
    assert sizes.tolist() == [lm.number_of_words(lm.lowered(text)) for text in texts] == [len(text) for text in want]


@pytest.mark.parametrize("looked_up", [2, 100])
def test_scores_do_not_depend_on_how_many_words_are_looked_up_at_once(spark, vocabulary, monkeypatch, looked_up):
    weights = np.random.default_rng(1).normal(0, 1, lm.Attention.SIZE).astype(np.float32)
    subwords, inputs = lm.read_subwords(vocabulary), np.array([1, 2, 0])
    values = dict(subwords=subwords, input_of=np.arange(4), words=[b"p", b"q"], counts=np.array([5, 3]), inputs=inputs, weights=weights)
    score = lm._scoring(SimpleNamespace(value=values), np.ones((lm.CLASSES, 2)))
    texts = pa.array(["p q rare z " * (i % 9) for i in range(50)] + [None])
    monkeypatch.setattr(lm, "SCORED", 40)
    monkeypatch.setattr(lm, "LOOKED_UP", 1)
    (alone,) = score.func(iter([texts]))
    monkeypatch.setattr(lm, "LOOKED_UP", looked_up)
    (together,) = score.func(iter([texts]))
    for row, other in zip(together.to_pylist(), alone.to_pylist(), strict=True):
        assert row.pop("logs") == pytest.approx(other.pop("logs"))  # differences of running sums
        assert row == other
    assert alone[3].as_py()["rare"] == [b"rare", b"z"] * 3
