"""Jobs: each reads the project's tables from a folder and returns one DataFrame.

Every job takes ``(spark, base_dir)`` where ``base_dir`` holds the Parquet
tables ``header_lines``, ``pair_lines``, ``train_rows``, ``model_scores`` and
``score_requests``.
"""
