"""Small made-up corpora for the tests, with odd rows."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed: int, n: int, vocabulary: int = 400) -> list[str]:
    draw = random.Random(seed)
    return [f"w{draw.randrange(vocabulary)}" for _ in range(n)]


def spaced(text: str | None) -> list[str]:
    """Words between ASCII white space."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str | None:
    return text and re.sub("[A-Z]", lambda m: m[0].lower(), text)


def texts() -> list[str | None]:
    """Exact and near copies, shared passages, repeated lines, and null, empty, short and long texts."""
    base, passage = words(1, 300), " ".join(words(2, 70))
    near = base.copy()
    near[10] = near[200] = "changed"
    farther = near.copy()
    farther[100] = farther[250] = "again"
    return [
        " ".join(base),
        " ".join(near),
        " ".join(farther),
        " ".join(base),
        " ".join(base).upper(),
        " ".join(words(3, 80)) + "\n" + passage,
        passage + "\n" + " ".join(words(4, 80)),
        passage.replace(" ", "  "),
        None,
        "",
        " \t\n",
        "one",
        "One two three",
        "one two three",
        "é ß 漢字 " * 30,
        "same line here\n" * 60,
        " ".join(words(5, 60)) + " # $ % | " * 20,
        " ".join(words(6, 30_000, 20_000)),
        "trailing space and\ttabs  twice \n",
    ]


def rows() -> list[tuple]:
    """Documents of ``texts`` with one repeated row and one row without values."""
    out = [(3 * i + 1, t, "en", "s", len(t or "")) for i, t in enumerate(texts())]
    return [*out, out[0], (None, None, None, None, None)]
