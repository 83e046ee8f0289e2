"""The contact extract: its feature list, key, label and the usable-row rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contactml.operators.features import usable_rows
from contactml.sources.tables import load_table

# The six profile features the training job uses, as the header files name them, in model order.
HEADER_FEATURES = (
    "PSSM_central_1_P",
    "PSSM_r1_3_H",
    "PSSM_r1_2_F",
    "PSSM_r2_0_G",
    "PSSM_r1_-4_I",
    "PSSM_r1_2_H",
)
LABEL = "class"
KEY = "pair_id"
SEED = 31


def table_column(header_name: str) -> str:
    """The extract table's name for a header feature: lower case, ``-`` written ``m``."""
    return header_name.lower().replace("-", "m")


# The same six features as the extract table names them.
FEATURES = tuple(table_column(n) for n in HEADER_FEATURES)


def train_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The six-feature extract ``(pair_id, features…, class)``."""
    return load_table(spark, base_dir, "train_rows")


def usable(df: DataFrame) -> DataFrame:
    """Rows with all six features present and class 0 or 1; exact copies are kept."""
    return usable_rows(df, FEATURES, LABEL)
