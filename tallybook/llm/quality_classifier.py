"""A quality classifier trained with co-training (Blum and Mitchell, 1998).

One model uses a document's content features, and another only its metadata: origin and page layout. In each round,
each model scores all unlabelled documents, and its most confident predictions become pseudo-labels for the other.
Both are calibrated on held-out labels, and a third model combines their predictions.

The texts are read once. All rounds use the materialized features.
"""

import math
import zlib
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.llm.logistic import Linear, fit_logistic, smooth_labels
from tallybook.llm.tasks import map_texts
from tallybook.scale.scratch import materialized

VIEWS = ("content", "metadata")
CONTENT_BITS = 9
LAYOUT_FEATURES = 8
# The columns that describe a document's origin. Each is hashed into this many one-hot features.
ORIGIN_COLUMNS = ("source", "lang")
ORIGIN_SLOTS = 64
PENALTIES = {"content": 30.0, "metadata": 1.0}
# Hold out every fourth labelled text per class for calibration, if that gives each class at least MIN_HELD_OUT rows.
HOLD_OUT_EVERY, MIN_HELD_OUT = 4, 5


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training settings. Models train on the driver, on up to `max_labelled + rounds * examples_per_round` rows."""

    max_labelled: int = 20_000
    """Maximum number of labelled documents to use. Larger sets are sampled by hash."""
    rounds: int = 3
    examples_per_round: int = 1000
    """Maximum pseudo-labels per view and round, split between the classes in proportion to the true labels."""
    confidence: float = 0.9
    """Minimum calibrated probability for a pseudo-label."""


@dataclass(frozen=True)
class QualityModel:
    """The calibrated per-view models, their combiner, and the number of pseudo-labels each view received."""

    views: dict[str, Linear]
    combiner: Linear
    pseudo_labels: dict[str, int]

    def score(self, features: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `score` (probability of label 1), `kept` (score >= 0.5) and per-view scores."""
        logits = features.select(
            "doc_id", *[_log_odds(view, self.views[view]).alias(view) for view in VIEWS]
        )
        weighted_sum = sum(
            F.col(view) * float(weight)
            for view, weight in zip(VIEWS, self.combiner.weights)
        )
        score = _sigmoid(weighted_sum + self.combiner.bias)
        view_scores = [_sigmoid(F.col(view)).alias(f"{view}_score") for view in VIEWS]
        return logits.select(
            "doc_id", score.alias("score"), (score >= 0.5).alias("kept"), *view_scores
        )


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    training: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Train on `labels`, which has `doc_id` and the 0/1 column `label_col`, and score every row of `docs`.

    Null text is treated as empty, long texts are not truncated, and a null source or language is its own category.
    Duplicate rows get equal scores. Label rows with a null are ignored, as are conflicting labels for a document.
    Without labels every score is 0.5. Other columns are ignored, and empty input gives empty output.
    """
    features = document_features(docs)
    return co_train(features, labels, label_col, training).score(features)


def document_features(docs: DataFrame) -> DataFrame:
    """Return a materialized table of `doc_id`, the text hash `text_key`, and the two feature views."""
    text_features = map_texts(
        F.col("text"), _extract_text_features, "content binary, layout array<float>"
    )
    origins = F.array(
        *[
            F.pmod(F.xxhash64(column), F.lit(ORIGIN_SLOTS)).cast("float")
            for column in ORIGIN_COLUMNS
        ]
    )
    views = text_features.content.alias("content"), F.concat(
        text_features.layout, origins
    ).alias("metadata")
    return materialized(
        docs.select("doc_id", F.xxhash64("text").alias("text_key"), *views), "features"
    )


def co_train(
    features: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    training: CoTrainingConfig = CoTrainingConfig(),
) -> QualityModel:
    """Fit the model on the output of `document_features`. Duplicate texts count as one example."""
    valid_labels = (
        labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .filter("label IN (0, 1)")
        .distinct()
    )
    by_text = (
        features.select("doc_id", "text_key")
        .join(valid_labels, "doc_id")
        .groupBy("text_key")
    )
    labelled = materialized(by_text.agg(F.avg("label").alias("label")), "labelled")
    sample = _collect_examples(
        features,
        labelled.filter("label IN (0, 1)")
        .sort("text_key")
        .limit(training.max_labelled),
    )
    seed_set, calibration_set = _split_train_calibration(sample)
    calibration_labels = calibration_set["label"].to_numpy()

    def fit_view(view: str, examples: pa.Table) -> Linear:
        model = fit_logistic(
            _feature_matrix(view, examples[view]),
            examples["label"].to_numpy(),
            PENALTIES[view],
        )
        return model.calibrated(
            _feature_matrix(view, calibration_set[view]), calibration_labels
        )

    train_sets = dict.fromkeys(VIEWS, seed_set)
    models = {view: fit_view(view, seed_set) for view in VIEWS}
    used_keys = labelled.select("text_key")
    positive_rate = pc.mean(sample["label"]).as_py() or 0.0
    for _ in range(training.rounds if 0 < positive_rate < 1 else 0):
        pseudo_labels = _select_pseudo_labels(
            features, used_keys, models, positive_rate, training
        )
        for teacher, student in (VIEWS, VIEWS[::-1]):
            new_examples = _collect_examples(
                features, pseudo_labels.filter(F.col("teacher") == teacher)
            )
            train_sets[student] = pa.concat_tables(
                [train_sets[student], new_examples.cast(seed_set.schema)]
            )
            models[student] = fit_view(student, train_sets[student])
        used_keys = used_keys.union(pseudo_labels.select("text_key"))

    logits = np.column_stack(
        [
            models[view].log_odds(_feature_matrix(view, calibration_set[view]))
            for view in VIEWS
        ]
    )
    combiner = fit_logistic(logits, smooth_labels(calibration_labels), penalty=0.1)
    return QualityModel(
        models,
        combiner,
        {view: train_sets[view].num_rows - seed_set.num_rows for view in VIEWS},
    )


def _select_pseudo_labels(
    features: DataFrame,
    used_keys: DataFrame,
    models: dict[str, Linear],
    positive_rate: float,
    training: CoTrainingConfig,
) -> DataFrame:
    """Return `(text_key, label, teacher)` for each view's most confident predictions per class among unused texts."""
    scored = features.select(
        "text_key", *[_log_odds(view, models[view]).alias(view) for view in VIEWS]
    )
    by_text = scored.groupBy("text_key").agg(
        *[F.min(view).alias(view) for view in VIEWS]
    )
    candidates = materialized(
        by_text.join(used_keys, "text_key", "left_anti"), "opinions"
    )
    min_logit = math.log(training.confidence / (1 - training.confidence))
    n_positives = round(training.examples_per_round * positive_rate)

    def select_most_confident(view: str, label: float, count: int) -> DataFrame:
        class_logit = F.col(view) if label else -F.col(view)
        top = (
            candidates.filter(class_logit >= min_logit)
            .sort(class_logit.desc(), "text_key")
            .limit(count)
        )
        return top.select(
            "text_key", F.lit(label).alias("label"), F.lit(view).alias("teacher")
        )

    quotas = {1.0: n_positives, 0.0: training.examples_per_round - n_positives}
    selections = [
        select_most_confident(view, label, count)
        for view in VIEWS
        for label, count in quotas.items()
    ]
    return materialized(reduce(DataFrame.union, selections), "pseudo-labels")


def _collect_examples(features: DataFrame, labels: DataFrame) -> pa.Table:
    """Collect one feature row per `(text_key, label)` to the driver. `labels` must be bounded in size."""
    joined = features.join(F.broadcast(labels.select("text_key", "label")), "text_key")
    deduplicated = joined.groupBy("text_key", "label").agg(
        F.min(F.struct(*VIEWS)).alias("views")
    )
    return (
        deduplicated.select("text_key", "label", "views.*")
        .toArrow()
        .sort_by("text_key")
    )


def _split_train_calibration(sample: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Return a stratified train/calibration split. With too few labels, the full sample is used for both."""
    labels = sample["label"].to_numpy()
    held_out_indices = [
        np.flatnonzero(labels == label)[::HOLD_OUT_EVERY] for label in (0, 1)
    ]
    if min(map(len, held_out_indices)) < MIN_HELD_OUT:
        return sample, sample
    is_held_out = np.isin(np.arange(len(labels)), np.concatenate(held_out_indices))
    return sample.filter(~is_held_out), sample.filter(is_held_out)


def _extract_text_features(text: str) -> tuple[bytes, list[float]]:
    """Return the content and layout features of a text.

    Content features are the square roots of hashed byte trigram frequencies, quantized to one byte each. Layout
    features describe size and structure, not wording.
    """
    encoded = text.encode()
    codes = np.frombuffer(encoded, np.uint8).astype(np.uint32)
    buckets = (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]) * np.uint32(
        0x9E3779B1
    ) >> (32 - CONTENT_BITS)
    frequencies = np.bincount(buckets, minlength=1 << CONTENT_BITS) / max(
        len(buckets), 1
    )
    content = np.minimum(np.sqrt(frequencies) * 512, 255).astype(np.uint8)

    size = len(encoded) + 1
    lines = encoded.split(b"\n")
    separator_gaps = np.diff(
        np.flatnonzero(codes <= 32), prepend=-1, append=len(encoded)
    )
    layout = [
        math.log(size),
        math.log(len(lines)),
        math.log1p(max(map(len, lines))),
        len(set(lines)) / len(lines),
        math.log(separator_gaps.mean()),
        separator_gaps.std() / separator_gaps.mean(),
        len(text) / size,
        min(len(zlib.compress(encoded, 1)) / size, 1.0),
    ]
    return content.tobytes(), layout


def _feature_matrix(view: str, values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if view == "content":
        return np.frombuffer(b"".join(values.to_pylist()), np.uint8).reshape(
            -1, 1 << CONTENT_BITS
        )
    metadata = (
        pc.list_flatten(values)
        .to_numpy()
        .reshape(-1, LAYOUT_FEATURES + len(ORIGIN_COLUMNS))
    )
    layout = metadata[:, :LAYOUT_FEATURES]
    origins = metadata[:, LAYOUT_FEATURES:].T
    # Quadratic terms let a linear model penalize both low and high values.
    return np.hstack(
        (
            layout,
            layout**2,
            *[buckets[:, None] == np.arange(ORIGIN_SLOTS) for buckets in origins],
        )
    )


def _log_odds(view: str, model: Linear) -> Column:
    def predict_batch(values: pa.Array) -> pa.Array:
        # Round because the low-order bits of a matrix product depend on a row's position in its batch.
        return pa.array(model.log_odds(_feature_matrix(view, values)).round(8))

    return F.arrow_udf(predict_batch, "double")(view)


def _sigmoid(log_odds: Column) -> Column:
    return 0.5 + 0.5 * F.tanh(log_odds / 2)
