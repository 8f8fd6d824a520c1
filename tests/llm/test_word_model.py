"""The word model against the same formulas over plain dictionaries."""

import math
import random
from collections import Counter

import pytest

from cuewise.llm import word_model
from cuewise.llm.word_model import local_folder, score_texts, train_word_model


def discounts(counts):
    seen = Counter(counts)
    if not all(seen[n] for n in (1, 2, 3, 4)):
        return [0, 0.5, 1, 1.5]
    rate = seen[1] / (seen[1] + 2 * seen[2])
    return [0, *[min(max(n - (n + 1) * rate * seen[n + 1] / seen[n], 0.1), n) for n in (1, 2, 3)]]


def plain_model(texts):
    """A function for the chance of a word after another, and the word counts; None is a text's start and end."""
    sequences = [[None, *(text or "").lower().split(), None] for text in texts]
    words = Counter(word for sequence in sequences for word in sequence[1:])
    pairs = Counter(pair for sequence in sequences for pair in zip(sequence, sequence[1:], strict=False))
    ends = Counter(second for _, second in pairs)
    own, lower = discounts(pairs.values()), discounts(ends.values())
    spare = sum(lower[min(n, 3)] for n in ends.values()) / max(len(pairs), 1) if pairs else 1

    def chance(first, second):
        share = (ends[second] - lower[min(ends[second], 3)]) / max(len(pairs), 1) + spare / (len(words) + 1)
        if not words[first]:
            return share
        n = pairs[first, second]
        left = sum(own[min(count, 3)] for (one, _), count in pairs.items() if one == first)
        return (n - own[min(n, 3)] + left * share) / words[first]

    return chance, words


@pytest.mark.parametrize("slice_bytes", [1 << 20, 300])
def test_scores_equal_those_of_a_plain_model(documents, tmp_path, monkeypatch, slice_bytes):
    monkeypatch.setattr(word_model, "SLICE_BYTES", slice_bytes)  # small slices spread frequent words
    draw = random.Random(3)
    # Made-up texts with frequent and rare words, and odd ones.
    texts = {i: " ".join(draw.choices("The the a cat dog sat on mat é x1 x2 x3 x4 x5 x6".split(), range(15, 0, -1), k=draw.randrange(30)))
             for i in range(60)} | {60: None, 61: "", 62: " \\t\\n", 63: "one\\ttwo  one", 64: "one\\ttwo  one"}
    others = texts | {70: "new words", 71: "the new cat", 72: None}
    model = train_word_model(documents(texts), str(tmp_path / "model"))
    chance, words = plain_model(texts.values())
    assert math.isclose(sum(chance("the", word) for word in [*words, "unknown"]), 1)
    total = sum(words.values())
    found = {row["doc_id"]: row for row in score_texts(documents(others), model).collect()}
    assert found.keys() == others.keys()
    for i, text in others.items():
        tokens = [*(text or "").lower().split(), None]
        row = found[i]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(tokens), sum(words[one] > 0 for one in tokens), total)
        assert math.isclose(row["score"], sum(math.log10(chance(*pair)) for pair in zip([None, *tokens], tokens, strict=False)), abs_tol=1e-9)
        assert math.isclose(row["base_score"], sum(math.log10((words[one] + 0.1) / (total + 0.1 * (len(words) + 1))) for one in tokens), abs_tol=1e-9)


def test_model_of_nothing(documents, tmp_path):
    model = train_word_model(documents({}), str(tmp_path / "model"))
    assert [(row["n_known"], row["score"]) for row in score_texts(documents({1: "a b"}), model).collect()] == [(0, 0.0)]
    assert score_texts(documents({}), model).count() == 0


def test_folders_that_cannot_be_mapped_are_refused():
    assert local_folder("file:///shared/model") == local_folder("/shared/model") == "/shared/model"
    with pytest.raises(ValueError):
        local_folder("hdfs://store/model")
