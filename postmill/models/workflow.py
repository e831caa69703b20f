"""The train, predict and evaluate workflow shared by all supervised models."""

import logging
from typing import Protocol

from pyspark.sql import DataFrame

from postmill.folders import Folder
from postmill.sinks.tables import publish_result

_log = logging.getLogger(__name__)


class SupervisedModel(Protocol):
    """The interface that each supervised model module implements."""

    def split(self, store: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split posts into a training set and a prediction set."""

    def train(self, posts: DataFrame, folder: Folder) -> None:
        """Fit the model on the posts and save it."""

    def predict(self, posts: DataFrame, folder: Folder) -> DataFrame:
        """Apply the saved model."""

    def evaluate(self, store: DataFrame, predictions: DataFrame) -> DataFrame:
        """Return one row of holdout metrics for the model and for a naive baseline."""


def train_and_predict(
    model: SupervisedModel, store: DataFrame, folder: Folder
) -> DataFrame:
    """Write ``model``, ``predictions`` and ``quality`` under the folder; return the predictions."""
    training, to_predict = model.split(store)
    model.train(training, folder / "model")
    predictions = publish_result(
        model.predict(to_predict, folder / "model"), folder / "predictions"
    )
    metrics = publish_result(model.evaluate(store, predictions), folder / "quality")
    _log.info("quality of the model in %s: %s", folder.path, metrics.first().asDict())
    return predictions
