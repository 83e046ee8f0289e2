"""contactml: binary classification of residue-pair contacts on Spark.

The package turns ARFF-style header files and headerless CSV data lines into
named example tables, balances the rare contact class, makes reproducible
keyed or seeded splits, assembles and scales features, tunes random forest,
logistic regression and feed-forward network classifiers with MLlib, and
reports predictions, tuning tables and exact ROC and precision-recall areas as
DataFrames.

Layout:

- ``functions``: column expressions (keyed uniform draws, field parsing).
- ``sources``: readers and writers (tables, header files, raw lines, CSV,
  saved models).
- ``operators``: DataFrame-to-DataFrame building blocks (projection,
  aggregation, sampling, features, classifiers, tuning, metrics).
- ``plans``: jobs that read the project's tables from a folder and return one
  result DataFrame each.
- ``streaming``: Structured Streaming versions of the running counts, range
  fits, request scoring and run metrics.
"""

__version__ = "0.1.0"
