import math
from collections import defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from loanloom.llm import queries, toxicity
from loanloom.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    toxicity_score,
    train_toxicity_model,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    words,
)

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def examples(spark):
    """Synthetic documents and labels. Toxic texts contain a toxic word, or a toxic bigram or skip-gram of benign words."""
    rng, texts, labels = Random(1), [], []
    for doc_id in range(1800):
        [filler] = words(rng, 1)
        phrases = [
            "zork",
            "you blip",
            f"such {filler} gronk",
            "",
            "blip you",
            f"gronk {filler} such",
        ]
        texts.append(" ".join([*words(rng, 6), phrases[doc_id % 6], *words(rng, 6)]))
        labels.append((doc_id, int(doc_id % 6 < 3)))
    return documents(spark, [*texts, None]), spark.createDataFrame(
        [*labels, (0, None), (1800, 0), (None, 1)], LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(examples):
    return train_toxicity_model(*examples, TrainingConfig(shard_bytes=60_000))


def test_model_learns_unigrams_bigrams_and_skip_grams_with_sparse_weights(model):
    filler = " ".join(words(Random(2), 50_000))
    toxic = ["a ZORK!", "oh you blip", "such new gronk", f"{filler} zork"]
    benign = ["blip you", "gronk new such", filler]
    assert (model.probabilities(pa.array(toxic)) > 0.5).all() and (
        model.probabilities(pa.array(benign)) < 0.5
    ).all()
    assert len(model.weights) < 50


def test_model_is_independent_of_partitioning(examples, model, nothing_is_small):
    retrained = train_toxicity_model(
        with_conflicting_columns(examples[0].repartition(5)),
        examples[1],
        TrainingConfig(shard_bytes=60_000),
    )
    assert dict(zip(retrained.features, retrained.weights)) == pytest.approx(
        dict(zip(model.features, model.weights))
    )


def test_model_too_large_to_broadcast_raises_instead_of_truncating(examples):
    with pytest.raises(ValueError, match="too large"):
        train_toxicity_model(*examples, TrainingConfig(max_model_bytes=100))


def test_weights_match_reference_ftrl_implementation():
    rng = np.random.default_rng(3)
    config = TrainingConfig(l1=0.5, l2=0.1, epochs=3)
    examples = [np.union1d([0], rng.choice(30, 6)) for _ in range(80)]
    labels = np.array([2 in features or 5 in features for features in examples])
    scales = rng.uniform(0.5, 2, 30)
    z, n = defaultdict(float), defaultdict(float)

    def compute_weight(feature: int) -> float:
        l1 = config.l1 if feature else 0
        if abs(z[feature]) <= l1:
            return 0.0
        learning_rate = config.alpha / (config.beta + math.sqrt(n[feature]))
        return (math.copysign(l1, z[feature]) - z[feature]) / (
            1 / learning_rate + config.l2
        )

    shuffle_rng = np.random.default_rng(0)
    for row in np.concatenate(
        [shuffle_rng.permutation(80) for _ in range(config.epochs)]
    ):
        terms = [
            (i, scales[i] * (0.3 if i % 2 else 1), compute_weight(i))
            for i in examples[row]
        ]
        error = 1 / (1 + math.exp(-sum(x * w for _, x, w in terms))) - labels[row]
        for i, x, w in terms:
            z[i] += (
                error * x
                - w
                * (math.sqrt(n[i] + (error * x) ** 2) - math.sqrt(n[i]))
                / config.alpha
            )
            n[i] += (error * x) ** 2

    weights = toxicity._fit_ftrl(config, examples, labels, np.arange(30), scales)
    assert (
        weights == pytest.approx([*map(compute_weight, range(30))])
        and 0 < np.count_nonzero(weights) < 30
    )


def test_only_toxic_rows_are_dropped(spark, model):
    docs_df = with_conflicting_columns(
        documents(
            spark, [*EDGE_CASE_TEXTS, "x", "zork", "zork"], [*range(6), None, 7, 7]
        )
    )
    assert drop_toxic(docs_df, model).collect() == docs_df.collect()[:7]
    assert drop_toxic(documents(spark, []), model).collect() == []


def test_model_trained_without_labels_predicts_non_toxic(spark):
    docs_df = documents(spark, EDGE_CASE_TEXTS)
    untrained = train_toxicity_model(docs_df, spark.createDataFrame([], LABEL_SCHEMA))
    assert all(
        0 < score < 0.5
        for (score,) in docs_df.select(toxicity_score(docs_df, untrained)).collect()
    )


@pytest.mark.parametrize("toxic", [0, 1])
def test_model_trained_on_single_class_predicts_that_class(spark, toxic):
    docs_df = documents(spark, ["some words", "some other words", "other words", None])
    single_class_model = train_toxicity_model(
        docs_df,
        spark.createDataFrame([(doc_id, toxic) for doc_id in range(4)], LABEL_SCHEMA),
    )
    assert (
        single_class_model.probabilities(pa.array(["some words", "unseen"])).round()
        == toxic
    ).all()


def test_held_out_auc_recall_and_false_positive_rate_meet_thresholds(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = (
        queries.toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(queries.read(spark, data_dir, "labels"), "doc_id")
    )
    score, predicted, toxic = np.array(
        scored_df.select("score", "predicted", "toxic").collect()
    ).T
    assert (score[toxic == 1][:, None] > score[toxic == 0]).mean() > 0.97
    assert predicted[toxic == 1].mean() > 0.8 and predicted[toxic == 0].mean() < 0.01
