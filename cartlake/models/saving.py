"""Helpers for fitting models and persisting them to the lake."""

from __future__ import annotations

from typing import TypeVar

from pyspark.ml import Estimator, Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.sources.lake import MODEL_ZONE, Lake
from cartlake.sources.swaps import replace_folder

Fitted = TypeVar("Fitted", bound=Transformer)


def fit_or_constant(
    estimator: Estimator, training_data: DataFrame, default: float
) -> Transformer:
    """Fit the estimator, or return a constant predictor if there are fewer than two distinct labels.

    The fit is undefined in that case, so the prediction is the only label, or `default` if there is none.
    """
    label_col = estimator.getOrDefault("labelCol")
    min_label, max_label = training_data.agg(F.min(label_col), F.max(label_col)).first()
    if min_label != max_label:
        return estimator.fit(training_data)
    constant = default if min_label is None else min_label
    return SQLTransformer(
        statement=f"SELECT *, double('{constant!r}') AS prediction FROM __THIS__"
    )


def save_and_reload(lake: Lake, name: str, model: Fitted) -> Fitted:
    """Overwrite the saved model and reload it, so that scoring uses the same model that downstream jobs will load.

    The previous model stays in place until the new one is fully written.
    """
    path = lake.path(MODEL_ZONE, name)
    replace_folder(lake.spark, path, model.save)
    return type(model).load(path)
