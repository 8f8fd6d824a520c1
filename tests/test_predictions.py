"""Predictions and replays on pairs that are split over several spans, and replies against a plain loop."""

import os
import random

import pytest
from pyspark.sql import functions as F

from cuewise.operators.replies import declaration_replies
from cuewise.operators.sequences import trailing_sums
from cuewise.plans import dataset, queries
from cuewise.plans.learning import TriggerModel
from cuewise.plans.predictions import predict_next_trigger, replay_predictions
from cuewise.sources.tables import Corpus


@pytest.fixture(scope="module")
def model(spark):
    weights = {"the": (-2.0, -3.0), "you": (-1.0, -1.5), "of": (-3.0, -2.2)}
    parameters = [(kind, term, 0.0, pair[i]) for term, pair in weights.items() for i, kind in enumerate(("pre_love", "neutral"))]
    return TriggerModel(
        spark.createDataFrame([(term,) for term in weights], "term string"),
        spark.createDataFrame(parameters, "class string, term string, log_prior double, log_likelihood double"),
        spark.createDataFrame([("pre_love", -1.0), ("neutral", -0.7)], "class string, log_prior double"))


@pytest.mark.parametrize("span", [1, 2, 5, 100])
def test_trailing_sums_equal_a_plain_loop(spark, span):
    draw = random.Random(span)
    values = {key: [draw.randrange(100) for _ in range(size)] for key, size in (("a", 1), ("b", 6), ("c", 40))}
    rows = spark.createDataFrame([(key, pos, n) for key, own in values.items() for pos, n in enumerate(own, 1)], "key string, pos long, n long")
    found = {(row["key"], row["pos"]): row["n"] for row in trailing_sums(rows, "key", "n", 6, span).collect()}
    assert found == {(key, pos): sum(own[max(0, pos - 6) : pos]) for key, own in values.items() for pos in range(1, len(own) + 1)}


@pytest.mark.parametrize("job", [predict_next_trigger, replay_predictions])
def test_results_do_not_depend_on_the_span(spark, data_dir, model, job):
    corpus = Corpus.from_folder(spark, os.path.join(data_dir, "sf0.001"))
    rounded = lambda df: sorted(tuple(round(value, 9) if isinstance(value, float) else value for value in row) for row in df.collect())
    whole = rounded(job(corpus, model))
    assert whole and rounded(job(corpus, model, span=7)) == whole


@pytest.mark.parametrize("query", [queries.predict_next_trigger, queries.replay_predictions])
def test_training_and_use_of_a_model_share_the_lines(spark, data_dir, monkeypatch, query):
    stored = []
    monkeypatch.setattr(dataset, "kept", lambda df, name, keep=dataset.kept: stored.append(name) or keep(df, name))
    query(spark, f"{data_dir}/sf0.001")
    assert stored == ["pair-lines"]


def test_a_saved_model_is_read_back(spark, model, tmp_path):
    rows = spark.createDataFrame([("The you, THE",), (None,)], "text string")
    scores = [[row["score"] for row in one.with_prediction(rows, "text").collect()] for one in (model, model.save(str(tmp_path / "model")))]
    assert scores[0] == scores[1] == pytest.approx([-0.3 + 2.5, -0.3])


def test_replies_equal_a_plain_loop(spark):
    """Made-up pairs whose speakers say the phrase at random, with ties and repeated rows."""
    draw = random.Random(11)
    utterances, dialogues, expected = [], [], {}
    for pair in range(60):
        one, other, movie = f"u{2 * pair}", f"u{2 * pair + 1}", f"m{pair}"
        ids, said = [], []
        for _ in range(draw.randrange(1, 12)):
            ordinal = 100 * pair + draw.randrange(8)
            line_id = draw.choice([f"L{ordinal}", f"L0{ordinal}"])  # both have the same ordinal
            who, phrase = draw.choice([one, other, "u999"]), draw.random() < 0.4
            utterances += [(line_id, who, "I LOVE you" if phrase else "no")] * draw.choice([1, 1, 2])
            ids.append((ordinal, line_id))
            if phrase and who != "u999":
                said.append((ordinal, line_id, who))
        dialogues += [(one, other, movie, str([line_id for _, line_id in ids]))] * draw.choice([1, 2])
        if said:
            first, *rest = sorted(set(said))
            reply = next((later for later in rest if later[2] != first[2] and later[0] > first[0]), None)
            gap = len({n for n, _ in ids if first[0] < n <= reply[0]}) if reply else None
            expected[f"{movie}-{min(one, other)}-{max(one, other)}"] = (
                first[1], first[2], "f" if int(first[2][1:]) % 2 else "m", reply[1] if reply else None, gap, len(set(said)))
    speakers = spark.range(120).select(F.concat(F.lit("u"), "id").alias("speaker_id"), F.when(F.col("id") % 2 == 1, "f").otherwise("m").alias("gender"))
    found = declaration_replies(
        spark.createDataFrame(utterances, "line_id string, speaker_id string, text string"),
        spark.createDataFrame(dialogues, "speaker1_id string, speaker2_id string, movie_id string, line_ids_raw string"), speakers.union(speakers))
    assert {row["pair_key"]: tuple(row)[1:] for row in found.collect()} == expected
    assert len(expected) > 30 and any(row[3] for row in expected.values())
