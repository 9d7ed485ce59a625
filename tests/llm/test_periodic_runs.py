"""Runs against a search through all periods and places, and the grammar against a plain comparison."""

from __future__ import annotations

import random

import numpy as np
import pytest

from ackrelay.llm import periodic_runs
from ackrelay.llm.grammar import Grammar
from ackrelay.llm.periodic_runs import find_runs
from tests.llm.texts import documents, sample_texts


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Every period in ascending order; a stretch that a smaller one has already is the same run."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - at + period >= max(12, 2 * period):
                found.setdefault((at, end - at + period), period)
            at = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def periodic(draw: random.Random) -> list[bytes]:
    words = []
    while len(words) < draw.choice([0, 5, 12, 60, 300]):
        part = [b"%d" % draw.randrange(draw.choice([1, 2, 3, 50])) for _ in range(draw.randrange(1, 30))]
        words += part * draw.choice([1, 1, 2, 3, 9]) + part[:draw.randrange(len(part))]
    return words


@pytest.mark.parametrize("places", [periodic_runs.GRID_PLACES, 50])
def test_equals_plain_search(monkeypatch, places):
    monkeypatch.setattr(periodic_runs, "GRID_PLACES", places)
    draw = random.Random(5)
    for _ in range(40):
        texts = [periodic(draw) for _ in range(draw.randrange(1, 12))]
        assert [[tuple(r) for r in runs] for runs in find_runs(texts)] == [plain_runs(words) for words in texts]


def test_agreements_equal_plain_comparison():
    draw = np.random.default_rng(2)
    for symbols in (2, 3, 30):
        part = draw.integers(0, symbols, 200)
        row = np.concatenate([[-1], part, part[:150], np.zeros(70, np.int64), part[20:], [-2]])
        a = draw.integers(1, len(row) - 2, 3000)
        b = draw.integers(1, len(row) - 2, 3000)
        a, b = a[a != b], b[a != b]
        for step in (1, -1):
            want = []
            for i, j in zip(a, b):
                n = 0
                while 0 <= min(i, j) + n * step and max(i, j) + n * step < len(row) and row[i + n * step] == row[j + n * step]:
                    n += 1
                want.append(n)
            assert Grammar(row).agreement(a, b, step).tolist() == want


def test_runs_of_a_table(spark):
    texts = sample_texts() | {50: " ".join(f"x{i % 700}" for i in range(30_000))}
    rows = periodic_runs.periodic_runs(documents(spark, texts, repeat=10)).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        words = (texts[row["doc_id"]] or "").encode().split()
        runs = [tuple(r) for r in row["runs"]]
        if row["doc_id"] == 50:
            assert runs == [(0, 30_000, 700)]
        elif row["doc_id"] != 14:  # too long for the plain search
            assert runs == plain_runs(words)
        gone = {at for start, length, period in runs for at in range(start + period, start + length)}
        assert row["n_words"] == len(words)
        assert row["collapsed"] == b" ".join(w for at, w in enumerate(words) if at not in gone).decode()
    assert {r["doc_id"]: r["collapsed"] for r in rows}[10] == "ab"


def test_empty_table(spark):
    assert periodic_runs.periodic_runs(documents(spark, {1: "x"}).where("false")).count() == 0
