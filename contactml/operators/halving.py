"""Search by successive halving: many candidates on few rows, few candidates on many.

Every round doubles the fit rows and keeps the better half of the candidates. The samples
are nested, because a row's draw depends on its key alone: each round adds rows to those
of the round before. Most of the cost of a full search lies in fitting weak candidates
on all rows, which this leaves out.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from contactml.functions.draws import uniform_draw
from contactml.operators.classifiers import LABEL, with_label
from contactml.operators.features import SCALED
from contactml.operators.projection import col
from contactml.operators.tuning import GRIDS, Prepared, SearchResult, scaled_rows, search_prepared
from contactml.session import fixed_layout

_DRAW = "_halve"

# All candidates of the three model families, in grid order.
CANDIDATES = [(family, settings) for family in ("forest", "logistic", "network") for settings in GRIDS[family]]


@dataclass
class HalvingResult:
    """Validation ROC AUC of every candidate in each round it took part in, and the winner."""

    candidates: list[tuple[str, dict]]
    values: list[list[float]]
    best: int
    n_fit: int
    n_valid: int

    @property
    def winner(self) -> SearchResult:
        """The best candidate as a search of one, ready for a refit."""
        family, settings = self.candidates[self.best]
        return SearchResult(family, [settings], "roc_auc", self.values[self.best][-1:], self.n_fit, self.n_valid, 0)


def better_half(values: dict[int, float | None]) -> list[int]:
    """The candidates with the higher values, rounded up; the lower number goes first on a tie, unmeasured ones last."""
    ranked = sorted(values, key=lambda i: (values[i] is None, -(values[i] or 0.0), i))
    return sorted(ranked[: (len(ranked) + 1) // 2])


def _measure(prepared: Prepared, candidates: Sequence[tuple[str, dict]], left: Sequence[int]) -> dict[int, float | None]:
    """Fit the candidates that are left, the families at the same time, on one copy of the rows."""
    families = {family: [i for i in left if candidates[i][0] == family] for family in dict.fromkeys(candidates[i][0] for i in left)}

    def one(family: str) -> dict[int, float | None]:
        own = families[family]
        return dict(zip(own, search_prepared(prepared, family, [candidates[i][1] for i in own]).values, strict=True))

    with ThreadPool(len(families)) as pool:
        return {i: value for found in pool.map(one, list(families)) for i, value in found.items()}


def halving_search(
    fit_rows: DataFrame,
    valid_rows: DataFrame,
    names: Sequence[str],
    label: str,
    key: str,
    candidates: Sequence[tuple[str, dict]] | None = None,
    rounds: int = 4,
    seed: int = 31,
) -> HalvingResult:
    """Find the best of ``(family, settings)`` candidates in ``rounds`` rounds, the last of them on all fit rows.

    Each round scales the features by the ranges of its own fit rows and measures on all validation rows.
    Both sets are read and cached once for all rounds.
    """
    candidates = list(candidates if candidates is not None else CANDIDATES)
    values: list[list[float]] = [[] for _ in candidates]
    left = list(range(len(candidates)))
    drawn = fit_rows.withColumn(_DRAW, uniform_draw("halve", col(key), seed)).persist(StorageLevel.MEMORY_AND_DISK)
    valid = fixed_layout(with_label(valid_rows, label).select(*[col(c) for c in dict.fromkeys([*names, LABEL])]))
    valid = valid.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n_valid = valid.count()
        for nth in range(1, rounds + 1):
            scaler, fit = scaled_rows(drawn.where(col(_DRAW) < 2.0 ** (nth - rounds)).drop(_DRAW), names, label)
            prepared = Prepared(fit, scaler.transform(valid).select(SCALED, LABEL), len(names), fit.count(), n_valid)
            try:
                found = _measure(prepared, candidates, left)
            finally:
                prepared.release()
            for i in left:
                values[i].append(found[i])
            if nth < rounds:
                left = better_half(found)
    finally:
        drawn.unpersist()
        valid.unpersist()
    best = min(left, key=lambda i: (found[i] is None, -(found[i] or 0.0), i))
    return HalvingResult(candidates, values, best, prepared.n_fit, prepared.n_valid)
