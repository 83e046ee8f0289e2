"""Structured Streaming jobs over landing folders of Parquet files.

Each job reads new files as they land, keeps its running result in Spark's
state store, and survives restarts through its checkpoint folder. Running
aggregates are written after every micro-batch as a complete snapshot under
``<output>/batch_id=<n>``; :func:`latest_snapshot` reads the newest. Writing
each batch to its own folder makes a retried batch overwrite only its own
output, so a restart never mixes two states.
"""

from contactml.streaming.runner import append_rows, latest_snapshot, run_snapshots

__all__ = ["append_rows", "latest_snapshot", "run_snapshots"]
