"""Stretches in which a text repeats itself word for word at a fixed distance.

A run with period p is at least 2p words long, so it holds two neighbouring places of every
grid of width p. These grids, one for each period, are harmonic: all of them have no more
than n log n places. Two neighbours are a candidate if the words around them are equal, and
a grammar of the texts tells exactly how far the equality reaches to both sides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ackrelay.llm.grammar import Grammar
from ackrelay.llm.portions import text_portions
from ackrelay.llm.windows import mixed

#: Fewest words of a run. Six words or more then equal those one period on.
RUN_WORDS = 12
#: Grid places that are looked at together.
GRID_PLACES = 1_000_000

_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _candidates(symbols: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Grid places whose surroundings recur one period on, and the periods, in ascending order of these.

    The texts lie behind each other, longest first, up to their ``ends``.
    """
    hashed = mixed(symbols.astype(np.uint64) + np.uint64(1))
    trio = np.zeros(len(hashed) + 2, np.uint64)  # of the word and the two before it
    for back, factor in enumerate((1, 3, 5)):
        trio[back:back + len(hashed)] += hashed * np.uint64(factor)
    periods = np.arange(1, sizes[0] // 2 + 1)
    # Only texts of two periods or more are searched.
    reach = np.append(0, ends)[np.searchsorted(-sizes, -np.maximum(2 * periods, RUN_WORDS), side="right")]
    total = np.cumsum(np.maximum(reach - 1, 0) // periods)
    found, done, before = [], 0, 0
    while done < len(periods):
        stop = max(done + 1, int(np.searchsorted(total, before + GRID_PLACES, side="right")))
        counts = np.diff(np.append(before, total[done:stop]))
        period = np.repeat(periods[done:stop], counts)
        place = (np.arange(len(period)) - np.repeat(np.cumsum(counts) - counts, counts)) * period
        alike = (trio[place] == trio[place + period]) | (trio[place + 2] == trio[place + period + 2])
        found.append((place[alike], period[alike]))
        done, before = stop, total[stop - 1]
    return tuple(np.concatenate(parts) for parts in zip(*found))


def find_runs(texts: list[list[bytes]]) -> list[np.ndarray]:
    """For every text its runs as rows ``start, length, period``, by start and then period."""
    sizes = np.array([len(words) for words in texts], np.int64)
    none = [np.zeros((0, 3), np.int64)] * len(texts)
    order = np.argsort(-sizes, kind="stable")
    order = order[sizes[order] >= RUN_WORDS]
    if not len(order):
        return none
    codes = pd.factorize(np.array([w for i in order for w in [*texts[i], None]], dtype=object), use_na_sentinel=True)[0]
    ends = np.cumsum(sizes[order] + 1)
    codes[ends - 1] = codes.max() + 1 + np.arange(len(ends))  # no text goes on in the next one
    place, period = _candidates(codes, ends, sizes[order])
    text = np.searchsorted(ends, place, side="right")
    within = text == np.searchsorted(ends, place + period, side="right")
    place, period, text = place[within], period[within], text[within]
    if not len(place):
        return none
    # Only texts with candidates get into the grammar; one more symbol marks its beginning.
    chosen = np.unique(text)
    starts = ends - sizes[order] - 1
    kept = np.concatenate([np.arange(starts[t], ends[t]) for t in chosen])
    grammar = Grammar(np.append(-1, codes[kept]))
    bounds = np.append(1, 1 + np.cumsum(ends[chosen] - starts[chosen]))
    base = bounds[np.searchsorted(chosen, text)]
    a = place - starts[text] + base
    after, ahead = grammar.agreement(a, a + period, 1), grammar.agreement(a - 1, a + period - 1, -1)
    start, length = a - ahead, ahead + after + period
    long = length >= np.maximum(RUN_WORDS, 2 * period)
    start, length, period, text, base = (x[long] for x in (start, length, period, text, base))
    # A stretch has several periods if it has a short one; the first found is the smallest.
    _, first = np.unique(start * np.int64(bounds[-1] + 1) + length, return_index=True)
    rows = np.stack([start - base, length, period], axis=1)[first]
    text = text[first]
    by_place = np.lexsort((rows[:, 2], rows[:, 0], text))
    rows, text = rows[by_place], text[by_place]
    found = list(none)
    for t, part in zip(np.unique(text), np.split(rows, np.flatnonzero(np.diff(text)) + 1)):
        found[order[t]] = part
    return found


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words without those that repeat what stands one period before them in a run."""
    gone = np.zeros(len(words) + 1, np.int64)
    np.add.at(gone, runs[:, 0] + runs[:, 2], 1)
    np.add.at(gone, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([word for word, covered in zip(words, np.cumsum(gone).tolist()) if not covered])


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in text_portions(batches):
        texts = [(text or b"").split() for text in rows.column("text").to_pylist()]
        runs = find_runs(texts)
        flat = np.concatenate([*runs, np.zeros((0, 3), np.int64)])
        bounds = np.append(0, np.cumsum([len(r) for r in runs])).astype(np.int32)
        yield pa.record_batch({
            "id": rows.column("id"), "n_words": pa.array([len(words) for words in texts], pa.int64()),
            "runs": pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays([pa.array(c) for c in flat.T], fields=list(_RUNS.value_type))),
            "collapsed": pa.array([_collapsed(words, r) for words, r in zip(texts, runs)], pa.binary())})


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find all runs of every text: ``id_col, n_words, runs, collapsed``, one row per input row.

    A run is a stretch of at least ``RUN_WORDS`` words and two periods in which words one
    period apart are equal, as long as it can be, with its smallest period. ``runs`` has
    ``start`` (from 0), ``length`` and ``period`` in words. ``collapsed`` is the text with one
    period of every run, its words joined by one blank. Null, empty and blank texts have no
    words. Other columns are not read. An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    found = texts.mapInArrow(
        _described, f"id {kind}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed binary")
    return found.select(F.col("id").alias(id_col), "n_words", "runs", F.col("collapsed").cast("string").alias("collapsed"))
