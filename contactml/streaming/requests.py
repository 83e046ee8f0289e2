"""Scoring requests as they arrive, each request id exactly once.

Deduplication keeps every scored request id in the state store (no
watermark), so a copy that arrives in a later batch, after a restart or
hours late is still recognised, and nothing is dropped for lateness. Scored
rows are appended to a Parquet folder through the file sink, whose commit log
makes output exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from contactml.operators import classifiers
from contactml.operators.features import complete_features

REQUEST_KEY = "request_id"


def scored_requests(requests: DataFrame, model: PipelineModel, features, keep=("request_id", "client", "received_at")) -> DataFrame:
    """Streaming scores of complete, not yet seen requests."""
    fresh = requests.where(complete_features(requests, features)).dropDuplicates([REQUEST_KEY])
    return classifiers.score(model, fresh, keep=list(keep))
