"""Exact, near and passage deduplication against plain loops over all documents."""

from __future__ import annotations

import hashlib
import os
import re
import uuid

import numpy as np
import pytest

from ackrelay.llm import near_dedup, repeated_bytes
from ackrelay.llm.components import connected_components
from ackrelay.llm.exact_dedup import directory, exact_duplicates
from ackrelay.llm.near_dedup import near_duplicates, similarity_sketches
from ackrelay.llm.repeated_bytes import remove_repeated_bytes, suffix_order
from ackrelay.llm.repeated_passages import levels, remove_repeated_passages
from tests.llm.texts import documents, sample_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha256(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def covered(symbols: dict[int, list | bytes], window: int) -> dict[int, list[bool]]:
    """For every document, which symbols a window covers that a smaller id has too."""
    first, gone = {}, {}
    for i in sorted(symbols):
        gone[i] = [False] * len(symbols[i])
        for at in range(len(symbols[i]) - window + 1):
            if first.setdefault(tuple(symbols[i][at:at + window]), i) < i:
                gone[i][at:at + window] = [True] * window
    return gone


@pytest.mark.parametrize("key_bits, capacity", [(64, 1_000_000), (64, 3), (2, 1)])
def test_exact_duplicates(spark, key_bits, capacity):
    """With keys of two bits nearly all texts share one, so only the comparison tells them apart."""
    texts = sample_texts()
    plain = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in texts.items()}
    rows = exact_duplicates(documents(spark, texts, repeat=4), capacity=capacity, key_bits=key_bits).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        group = [i for i, t in plain.items() if t == plain[row["doc_id"]]]
        size = len(group) + (4 in group)
        assert tuple(row) == (row["doc_id"], min(group), size, row["doc_id"] == min(group), sha256(plain[row["doc_id"]]))


def test_directory_splits_only_overfull_buckets(spark):
    # 60 keys start with 00, 50 with 01 and 40 with 1.
    keys = spark.createDataFrame([(i,) for i in range(60)] + [(2**62 + i,) for i in range(50)] + [(i - 2**63,) for i in range(40)], "key long")
    slots, bits = directory(keys, 70)
    assert bits == 2 and sorted(map(tuple, slots.collect())) == [(0, 0, 2), (1, 1, 2), (2, 2, 1)]
    slots, bits = directory(keys, 150)
    assert bits == 0 and [tuple(r) for r in slots.collect()] == [(0, 0, 0)]
    assert directory(keys.limit(0), 10)[0].isEmpty()


def test_passages(spark):
    texts = sample_texts()
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    gone = covered(words, 50)
    rows = {r["doc_id"]: r for r in remove_repeated_passages(documents(spark, texts, repeat=8)).collect()}
    assert rows.keys() == texts.keys() and sum(gone[8]) >= 70
    for i in texts:
        kept = " ".join(w for w, out in zip(words[i], gone[i]) if not out)
        assert tuple(rows[i]) == (i, len(words[i]), sum(gone[i]), sha256(kept), kept)


def test_levels_double_up_to_the_window():
    assert levels(50) == [25, 50] and levels(100) == [25, 50, 100] and levels(20) == [20]


def test_bytes(spark):
    texts = {i: t for i, t in sample_texts().items() if i != 14}
    data = {i: (t or "").encode() for i, t in texts.items()}
    gone = covered(data, 50)
    rows = {r["doc_id"]: r for r in remove_repeated_bytes(documents(spark, texts, repeat=9)).collect()}
    assert rows.keys() == texts.keys() and sum(gone[13]) == 90
    for i in texts:
        kept = bytes(b for b, out in zip(data[i], gone[i]) if not out)
        spans = sum(out and not before for out, before in zip(gone[i], [False, *gone[i]]))
        assert tuple(rows[i]) == (i, len(data[i]), sum(gone[i]), spans, sha256(kept), bytes(kept))


def test_segments_around_a_common_phrase_are_spread(spark, monkeypatch, scratch_dir):
    judged = repeated_bytes._judged

    def watched(window):
        run = judged(window)

        def watch(rows):
            packed = rows.filter(rows.column("segments").is_valid()).column("packed").to_pylist()
            keys = repeated_bytes._loosened(packed, 4)[0][3]
            with open(f"{scratch_dir}/{uuid.uuid4().hex}", "w") as out:
                out.write(str(np.unique(keys, return_counts=True)[1].max(initial=0)))
            return run(rows)

        return watch

    monkeypatch.setattr(repeated_bytes, "_judged", watched)
    monkeypatch.setattr(repeated_bytes, "COMMON", 20, raising=False)
    texts = {i: f"{sha256(f'a{i}')} a phrase that all the documents have {sha256(f'b{i}')}" for i in range(100)}
    texts |= {200 + i: f"{texts[i][30:120]}{sha256(f'c{i}')}" for i in range(0, 100, 9)}
    gone = covered({i: t.encode() for i, t in texts.items()}, 50)
    rows = {r["doc_id"]: r["n_removed"] for r in remove_repeated_bytes(documents(spark, texts)).collect()}
    assert rows == {i: sum(gone[i]) for i in texts} and rows[200] == 90
    assert 0 < max(int(open(f"{scratch_dir}/{name}").read()) for name in os.listdir(scratch_dir)) <= 20


def test_suffix_order_sorts_all_suffixes():
    strings = [b"banana", b"anab", b"nan", b"b"]
    flat, bounds = np.frombuffer(b"".join(strings), np.uint8), np.array([0, 6, 10, 13, 14])
    ends = {at: end for start, end in zip(bounds, bounds[1:]) for at in range(start, end)}
    found = [bytes(flat[at:ends[at]]) for at in suffix_order(flat, bounds)[len(strings):]]
    assert found == sorted(found) and len(found) == 14


@pytest.mark.parametrize("block", [near_dedup.BLOCK_SHINGLES, 500])
def test_near_duplicates(spark, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", block)
    texts = sample_texts()
    sets = {}
    for i, text in texts.items():
        words = [w.lower() if w.isascii() else "".join(c.lower() if c.isascii() else c for c in w) for w in WORD.findall(text or "")]
        sets[i] = {tuple(words[j:j + 3]) for j in range(max(1, len(words) - 2))} if words else set()
    lowest = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                linked = sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
                if linked and lowest[b] < lowest[a]:
                    lowest[a], changed = lowest[b], True
    rows = near_duplicates(documents(spark, texts, repeat=20), words=3, similarity=85).collect()
    assert len(rows) == len(texts) + 1
    assert {tuple(r) for r in rows} == {(i, len(sets[i]), lowest[i], lowest[i] == i) for i in texts}
    assert lowest[6] == 5 and lowest[17] == 15 and lowest[27] == 27


def test_unlinked_documents_stay_in_blocks(spark, monkeypatch, scratch_dir):
    compared = near_dedup._compared

    def watched(*args):
        run = compared(*args)

        def watch(rows):
            with open(f"{scratch_dir}/{uuid.uuid4().hex}", "w") as out:
                out.write(str(sum(map(len, rows.column("shingles").to_pylist()))))
            return run(rows)

        return watch

    monkeypatch.setattr(near_dedup, "_compared", watched)
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 1500)
    template = " ".join(f"t{i}" for i in range(80))
    texts = {i: f"{template} " + " ".join(f"own{i}x{j}" for j in range(20)) for i in range(120)}
    texts |= {200 + i: f"{texts[i]} end" for i in range(1, 120, 7)}
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates(documents(spark, texts), words=3, similarity=85).collect()}
    assert found == {i: i - 200 if i >= 200 else i for i in texts}
    sizes = [int(open(f"{scratch_dir}/{name}").read()) for name in os.listdir(scratch_dir)]
    assert 1500 < max(sizes) < 2 * 1500 * 1.5  # ids fall into blocks by hash, so some are larger


@pytest.mark.parametrize("similarity", [70, 80, 85, 95])
def test_bands_miss_few_pairs_at_any_threshold(similarity):
    missed = (1 - (similarity / 100) ** near_dedup.BAND_ROWS) ** near_dedup.band_count(similarity)
    assert missed <= 1 / 4_000_000


def test_sketches_estimate_similarity():
    draw = np.random.default_rng(3).integers(0, 2**63, 1500).astype(np.uint64)
    a, b = np.sort(draw[:1000]), np.sort(draw[500:])
    sketch = similarity_sketches(np.concatenate([a, b, draw[:2]]), np.array([0, 1000, 2000, 2002]), 1000)
    assert abs((sketch[0] == sketch[1]).mean() - 1 / 3) < 0.07
    assert (sketch != 2**64 - 1).all()  # two elements fill all coordinates


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(10, 60)] + [(3, 2), (7, 7)], "a long, b long")
    found = {r["id"]: r["component_id"] for r in connected_components(links).collect()}
    assert found == {**{i: 10 for i in range(10, 61)}, 2: 2, 3: 2}


@pytest.mark.parametrize("operator", [exact_duplicates, near_duplicates, remove_repeated_passages, remove_repeated_bytes])
def test_empty_table(spark, operator):
    assert operator(documents(spark, {1: "x"}).where("false")).count() == 0
