"""Running ROC AUC of logged model scores as labelled rows stream in.

The state is one row per run and distinct score with its positive and
negative counts; after each micro-batch the exact AUC per run is computed
from that state with the same distributed prefix sums as in batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from contactml.operators import metrics


def score_count_state(scores: DataFrame, score: str = "score", label: str = "label", by: str = "run") -> DataFrame:
    """Streaming ``(run, score, p, n)`` counts of used rows."""
    return metrics.score_counts(scores, score, label, by=[by])


def auc_from_state(state: DataFrame, by: str = "run") -> DataFrame:
    """``(run, n_pos, n_neg, auc)`` from a snapshot of the count state."""
    return metrics.roc_auc_from_steps(metrics.steps_from_counts(state, [by]), [by])
