"""The result type for training jobs."""

from typing import NamedTuple

from pyspark.sql import DataFrame


class ModelResult(NamedTuple):
    """A model's predictions and a holdout report comparing it with the rule-based baseline."""

    predictions: DataFrame
    report: DataFrame
