"""A document quality classifier trained with co-training (Blum and Mitchell, COLT 1998).

One logistic regression model uses content features and another uses metadata features. In each round, both score every
unlabelled document, and each trains on the *other* model's high-confidence pseudo-labels. Both are calibrated on
out-of-fold predictions, then blended with weights fitted on those predictions.

Pseudo-labelled documents are never collected to the driver. Their loss is replaced by the Jaakkola-Jordan quadratic
bound at the current weights, which Spark aggregates into one small matrix per view.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, xxhash64

from caremill.llm.arrays import to_list_array
from caremill.llm.id_filter import without_ids
from caremill.llm.labels import sample_labels
from caremill.llm.logistic import calibrate, fit_logistic, sigmoid
from caremill.llm.quality_features import FeatureViews
from caremill.llm.runtime import (
    apply_arrow_udf,
    map_arrow_partitions,
    save,
    save_measured,
)

VIEW_NAMES = ("content", "metadata")

_SCORE_FIELDS = ("score", "content_score", "metadata_score")
_NUM_FOLDS = 4


@dataclass(frozen=True)
class PseudoLabelLoss:
    """The quadratic loss bound for ``count`` pseudo-labelled documents: ``w @ curvature @ w / 2 - pull @ w``."""

    count: int
    curvature: np.ndarray
    pull: np.ndarray


@dataclass(frozen=True)
class ViewModel:
    weights: np.ndarray
    calibration: np.ndarray

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return self.calibration[0] + self.calibration[1] * (features @ self.weights)


@dataclass(frozen=True)
class QualityModel:
    """A fitted co-training model. ``pseudo_labels`` holds the content and metadata pseudo-label counts per round.

    ``studied`` holds the checkpointed features of the training corpus. It is excluded from pickling.
    """

    views: FeatureViews
    models: tuple[ViewModel, ...]
    blend: np.ndarray
    pseudo_labels: tuple[tuple[int, ...], ...]
    studied: DataFrame | None = field(default=None, compare=False, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"studied": None}

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        views: FeatureViews = FeatureViews(),
        *,
        max_labels: int = 20_000,
        exchanges: int = 3,
        confidence: float = 0.95,
        pseudo_weight: float = 0.1,
    ) -> QualityModel:
        """Fit on up to ``max_labels`` ``labels`` (``doc_id``, ``quality``), treating all other ``docs`` as unlabelled.

        A document is pseudo-labelled when its calibrated probability for either class reaches ``confidence``. The total
        weight of pseudo-labels is capped at ``pseudo_weight`` times that of the true labels, regardless of corpus size.
        If there are no labels, every score is 0.5.
        """
        feature_col = apply_arrow_udf(
            partial(_extract_features, views),
            "content array<float>, metadata array<float>",
            *views.inputs(),
        )
        features = docs.select(
            "doc_id", _input_digest(views), feature_col.alias("views")
        ).select("doc_id", "digest", "views.*")
        features = save(
            features.join(
                sample_labels(labels, "quality", max_labels), "doc_id", "left"
            )
        )
        labelled = (
            features.filter("label IS NOT NULL")
            .dropDuplicates(["doc_id"])
            .toArrow()
            .sort_by("doc_id")
        )
        if not labelled.num_rows:
            return cls(views, (), np.zeros(3), ())
        targets = labelled["label"].to_numpy()
        matrices = [_to_matrix(labelled[name].combine_chunks()) for name in VIEW_NAMES]
        fits, history = [_fit_view(matrix, targets, None, 0) for matrix in matrices], []
        for _ in range(exchanges):
            losses = _exchange_pseudo_labels(
                features.filter("label IS NULL"),
                [model for model, _ in fits],
                confidence,
            )
            fits = [
                _fit_view(matrix, targets, loss, pseudo_weight)
                for matrix, loss in zip(matrices, losses)
            ]
            history.append(tuple(loss.count for loss in losses))
        models, oof_log_odds = zip(*fits)
        blend = calibrate(
            np.column_stack(oof_log_odds), targets, default=np.array([0, 0.5, 0.5])
        )
        return cls(views, models, blend, tuple(history), features)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace the quality probability columns ``score``, ``content_score`` and ``metadata_score``."""
        scores = self._scores()
        return docs.withColumns({name: scores[name] for name in _SCORE_FIELDS})

    def keep_good(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score at least ``threshold``, without adding columns.

        If ``docs`` is the training corpus, its saved features are reused, provided that the rejected rows can be
        identified unambiguously by id.
        """
        if self._has_studied(docs):
            scored = self.studied.select(
                "doc_id",
                apply_arrow_udf(self._score_saved, "double", *VIEW_NAMES).alias(
                    "score"
                ),
            )
            score_ranges = scored.groupBy("doc_id").agg(
                F.min("score").alias("worst"), F.max("score").alias("best")
            )
            is_ambiguous = col("doc_id").isNull() | (col("best") >= threshold)
            counts = array(F.count("*"), count_if(is_ambiguous))
            rejected_ids, (n_rejected, n_ambiguous) = save_measured(
                score_ranges.filter(col("worst") < threshold), counts
            )
            if not n_ambiguous:
                return without_ids(docs, rejected_ids, n_rejected)
        return docs.filter(self._scores()["score"] >= threshold)

    def _has_studied(self, docs: DataFrame) -> bool:
        """Check whether ``docs`` is the training corpus. Uses a checksum, as the data at a path may have changed."""
        if self.studied is None or self.studied.sparkSession is not docs.sparkSession:
            return False
        if docs.isStreaming or ("doc_id", "bigint") not in docs.dtypes:
            return False
        checksum = F.count("*"), F.sum(col("digest").cast("decimal(38,0)"))
        return (
            docs.select(_input_digest(self.views)).agg(*checksum).first()
            == self.studied.agg(*checksum).first()
        )

    def _scores(self) -> Column:
        return apply_arrow_udf(
            self._score_batch,
            ", ".join(f"{name} double" for name in _SCORE_FIELDS),
            *self.views.inputs(),
        )

    def _score_batch(self, texts: pa.Array, entries: pa.Array) -> pa.Array:
        return self._score_features(self.views.features(texts, entries))

    def _score_saved(self, *views: pa.Array) -> pa.Array:
        return self._score_features([_to_matrix(view) for view in views]).field("score")

    def _score_features(self, matrices: Sequence[np.ndarray]) -> pa.StructArray:
        log_odds = np.zeros((len(VIEW_NAMES), len(matrices[0])))
        for view, (model, features) in enumerate(zip(self.models, matrices)):
            log_odds[view] = model.log_odds(features)
        combined = self.blend[0] + self.blend[1:] @ log_odds
        return pa.StructArray.from_arrays(
            [pa.array(sigmoid(logits)) for logits in (combined, *log_odds)],
            _SCORE_FIELDS,
        )


def _input_digest(views: FeatureViews) -> Column:
    return xxhash64("doc_id", *views.inputs()).alias("digest")


def _extract_features(
    views: FeatureViews, texts: pa.Array, entries: pa.Array
) -> pa.Array:
    columns = [
        to_list_array(matrix, np.float32) for matrix in views.features(texts, entries)
    ]
    return pa.StructArray.from_arrays(columns, VIEW_NAMES)


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1).astype(float)


def _fit_view(
    features: np.ndarray,
    targets: np.ndarray,
    pseudo_loss: PseudoLabelLoss | None,
    pseudo_weight: float,
) -> tuple[ViewModel, np.ndarray]:
    """Fit a calibrated model for one view and return it with the out-of-fold log-odds of each labelled row."""
    curvature = np.diag(features.var(axis=0) + 1e-3)
    linear_term = np.zeros(features.shape[1])
    if pseudo_loss and pseudo_loss.count:
        scale = min(1.0, pseudo_weight * len(targets) / pseudo_loss.count)
        curvature = curvature + scale * pseudo_loss.curvature
        linear_term = scale * pseudo_loss.pull
    folds = np.argsort(np.argsort(targets, kind="stable")) % _NUM_FOLDS
    oof_log_odds = np.zeros(len(targets))
    for fold in range(_NUM_FOLDS):
        held_out = folds == fold
        oof_log_odds[held_out] = features[held_out] @ fit_logistic(
            features[~held_out], targets[~held_out], curvature, linear_term
        )
    calibration = calibrate(oof_log_odds, targets, default=np.array([0.0, 1.0]))
    model = ViewModel(
        fit_logistic(features, targets, curvature, linear_term), calibration
    )
    return model, calibration[0] + calibration[1] * oof_log_odds


def _exchange_pseudo_labels(
    unlabelled: DataFrame, models: list[ViewModel], confidence: float
) -> list[PseudoLabelLoss]:
    """Return each view's loss on the other view's pseudo-labels, summed over all unlabelled documents."""
    accumulate_loss = partial(_accumulate_pseudo_label_loss, models, confidence)
    partial_sums = map_arrow_partitions(
        unlabelled.select(*VIEW_NAMES),
        accumulate_loss,
        "view long, cell long, amount double",
    )
    sums = partial_sums.groupBy("view", "cell").agg(F.sum("amount")).toArrow()
    view_ids, indices, values = (column.to_numpy() for column in sums.columns)
    losses = []
    for view, model in enumerate(models):
        dim = len(model.weights)
        packed = np.bincount(
            indices[view_ids == view],
            values[view_ids == view],
            minlength=1 + dim + dim**2,
        )
        losses.append(
            PseudoLabelLoss(
                round(packed[0]),
                packed[1 + dim :].reshape(dim, dim),
                packed[1 : 1 + dim],
            )
        )
    return losses


def _accumulate_pseudo_label_loss(
    models: list[ViewModel], confidence: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = [
        np.zeros(1 + len(model.weights) + len(model.weights) ** 2) for model in models
    ]
    for batch in batches:
        features = [_to_matrix(batch[name]) for name in VIEW_NAMES]
        for student, teacher in ((0, 1), (1, 0)):
            probs = sigmoid(models[teacher].log_odds(features[teacher]))
            is_confident = np.maximum(probs, 1 - probs) >= confidence
            rows = features[student][is_confident]
            margin = np.abs(rows @ models[student].weights) + 1e-9
            curvature = (rows.T * (np.tanh(margin / 2) / (2 * margin))) @ rows
            sums[student] += np.concatenate(
                [
                    [len(rows)],
                    (np.round(probs[is_confident]) - 0.5) @ rows,
                    curvature.ravel(),
                ]
            )
    for view, values in enumerate(sums):
        indices = np.flatnonzero(values)
        yield pa.record_batch(
            {
                "view": np.full(len(indices), view),
                "cell": indices,
                "amount": values[indices],
            }
        )
