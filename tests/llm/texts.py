"""Small made-up tables for the text operators, with the rows that real tables should not have but do."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

#: Columns that operators use for their own purposes, as input columns of other kinds.
CLASHING = {"id": "x", "kept": "no", "key": "k", "bands": "b", "start": "s", "label": "l", "component_id": "c", "n_words": "n", "owner": "o"}


def documents(spark: SparkSession, texts: dict[int, str | None], repeat: int | None = None) -> DataFrame:
    """``doc_id, text, lang, source`` and clashing columns; the row ``repeat`` stands twice."""
    ids = [*texts, *([repeat] if repeat is not None else [])]
    rows = [(i, texts[i], "en" if i % 3 else None, None if i % 5 == 0 else "web", *CLASHING.values()) for i in ids]
    return spark.createDataFrame(rows, ", ".join(
        ["doc_id long", "text string", "lang string", "source string", *[f"{c} string" for c in CLASHING]]))


def sample_texts(seed: int = 1) -> dict[int, str | None]:
    """Texts with copies, near copies, shared passages, periodic and long texts, and none at all."""
    draw = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)] + ["É", "ß", "it's", "Ünder"]

    def text(n: int) -> str:
        return " ".join(draw.choices(vocabulary, k=n))

    passage = text(70)
    base = text(300).split(" ")
    found = {0: text(120), 1: None, 2: "", 3: " \t\n ", 4: "one", 5: "one two", 6: "ONE two",
             7: f"{text(30)} {passage} {text(40)}", 8: f"{passage} {text(10)}", 9: f"{text(5)}\n{passage}",
             10: "ab " * 300, 11: "ab " * 200, 12: "a" * 500, 13: "a" * 90, 14: text(20_000), 15: " ".join(base)}
    for i in range(16, 28):  # near copies, some linked to each other only through others
        changed = list(base)
        for at in draw.sample(range(300), i - 13):
            changed[at] = draw.choice(vocabulary)
        found[i] = " ".join(changed)
    found[28] = found[0].replace(" ", "  ")
    found[29] = found[0]
    found[30] = "$$$ *** " * 40
    return found
