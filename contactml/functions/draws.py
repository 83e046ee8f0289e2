"""Keyed uniform draws that do not depend on partitioning or row order.

Spark's seeded samplers draw per partition, so the same seed keeps different
rows when the input is laid out differently. A draw derived from a row key is
the same wherever and whenever the row is processed, survives task retries,
and can be reproduced by any SQL engine with MD5.

``u(purpose, key) = first 8 hex digits of md5("<purpose>:<seed>:<key>") / 2**32``

Each decision uses its own purpose (``split``, ``valid``, ``balance``,
``sample``) so that the draws are independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def uniform_draw(purpose: str, key: Column | str, seed: int = 31) -> Column:
    """A value in [0, 1) that depends only on ``purpose``, ``seed`` and the key.

    Integer and string keys are formatted as text in decimal; join the parts
    of a composite key with ``:`` before passing it.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{purpose}:{seed}:"), key_col.cast("string"))
    top32 = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return top32 / F.lit(TWO_POW_32)
