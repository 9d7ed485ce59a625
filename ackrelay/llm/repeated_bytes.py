"""Removal of byte strings that an earlier document has already, by a suffix order of the collection.

Only strings that may be repeated are sorted. Every string of the window's length is
represented by the lowest hash of its shorter substrings, so equal strings have equal
representatives. Tasks exchange the representatives of blocks of documents, packed, and
learn which ones occur twice. The strings around those are cut out as short segments, and
segments with equal representatives meet in one task, which answers each block with the
windows that are gone. Whatever travels is compressed first.

A short phrase that very many documents have, each in other surroundings, would bring all
their segments together. Windows with such a representative take the lowest hash of their
longer substrings instead, and at last their own, which equal windows still share.

There the segments form a collection whose suffixes are ordered column by column: each
round puts one more symbol in front of every segment, and the transform of the round
before (the symbols in front of the sorted suffixes) says where each longer suffix goes.
Neighbours that share a whole window then belong to one repeated string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F

from ackrelay.llm.tables import read_table, stored
from ackrelay.llm.windows import joined, lowest, mixed, window_hashes, window_starts

WINDOW_BYTES = 50
#: Documents with neighbouring ids whose representatives travel together.
BLOCK_DOCS = 1024
#: Text bytes whose representatives meet in one task.
BUCKET_BYTES = 32_000_000
#: Text bytes that are hashed at once in a task.
PORTION_BYTES = 200_000
#: Segments that are compared by hash together, and those that are sorted together, unless one key has more.
COMPARED, COLLECTION = 50_000, 2_000
#: Segments with one representative beyond which longer substrings represent their windows.
COMMON = 50_000

_LOW = np.uint64(2**32 - 1)
_SYMBOLS = mixed(np.arange(1, 257, dtype=np.uint64))


def _bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The rows' UTF-8 bytes behind each other and their bounds."""
    bounds = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    flat = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return flat[bounds[0]:bounds[-1]], bounds - bounds[0]


def _portions(column: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``PORTION_BYTES``; a longer text is a range of its own."""
    _, bounds = _bytes(column)
    start = 0
    while start < len(column):
        stop = max(start + 1, int(np.searchsorted(bounds, bounds[start] + PORTION_BYTES, side="right")) - 1)
        yield start, stop
        start = stop


def _lengths(window: int) -> list[int]:
    """Lengths of the substrings that represent a window, each for those whose shorter ones are too common."""
    return [window // 2, window * 3 // 4, window]


def _runs(column: pa.Array, window: int, buckets: int, common: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with one representative: text, first start, number of windows, representative.

    A run spans at most as many windows as can share one substring, also in periodic text.
    ``common`` has the sorted keys of the too common representatives of each length so far.
    Also returned are a hash of each run's bytes and whether its representative is of the
    last length in use.
    """
    flat, bounds = _bytes(column)
    length = window // 2
    most = window - length + 1
    hashes = window_hashes(_SYMBOLS[flat], length)
    chosen = lowest(hashes, most)
    latest = np.ones(len(chosen), bool)
    for longer, keys in zip(_lengths(window)[1:], common):
        starts = np.flatnonzero(np.append(True, chosen[1:] != chosen[:-1])[:len(chosen)])
        latest = np.repeat(np.isin(_key(chosen[starts], buckets), keys), np.diff(np.append(starts, len(chosen))))
        if latest.any():
            chosen = np.where(latest, lowest(window_hashes(_SYMBOLS[flat], longer), window - longer + 1), chosen)
    inside = window_starts(bounds, window)[:len(chosen)]
    new = inside.copy()
    new[1:] &= (chosen[1:] != chosen[:-1]) | ~inside[:-1]
    first = np.flatnonzero(new)
    past = np.flatnonzero(np.append(inside[:-1] & ~inside[1:], inside[-1:])) + 1
    count = np.append(first[1:], len(chosen)) - first
    last = np.searchsorted(first, past) - 1
    count[last] = past - first[last]
    parts = -(-count // most)
    part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    first, count = np.repeat(first, parts) + part * most, np.minimum(np.repeat(count, parts) - part * most, most)
    doc = np.searchsorted(bounds, first, side="right") - 1
    content = joined(hashes[first], hashes[first + count - 1 + window - length])
    return doc, first - bounds[doc], count, chosen[first], content, latest[first]


def _packed(values: np.ndarray) -> np.ndarray:
    """Four bytes for each number: tasks tell apart by them what one bucket holds."""
    return values.astype("<u4").view(np.uint8)


def _unpacked(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    flat, bounds = _bytes(column)
    return np.frombuffer(flat.tobytes(), "<u4").astype(np.uint64), bounds // 4


def _binary(flat: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(flat))])


def _squeezed(*numbers: np.ndarray) -> bytes:
    """Columns of equal length, compressed; bytes of one rank stand together, as the high ones are mostly zero."""
    table = np.stack([x.astype(np.int64) for x in numbers])
    return zstandard.compress(table.view(np.uint8).reshape(-1, 8).T.tobytes())


def _loosened(packed: list[bytes], columns: int) -> tuple[np.ndarray, np.ndarray]:
    """The columns of all packed tables behind each other, and the tables' lengths."""
    tables = [np.zeros((columns, 0), np.int64)]
    for data in packed:
        ranks = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
        tables.append(np.ascontiguousarray(ranks.T).view(np.int64).reshape(columns, -1))
    return np.concatenate(tables, axis=1), np.array([t.shape[1] for t in tables[1:]], np.int64)


def _bucket(representative: np.ndarray, buckets: int) -> np.ndarray:
    return (representative >> np.uint64(32)) % np.uint64(buckets)


def _key(representative: np.ndarray, buckets: int) -> np.ndarray:
    """What tells representatives apart: the bucket and the four bytes that travel."""
    return (representative & _LOW) | _bucket(representative, buckets) << np.uint64(32)


def _sent(window: int, buckets: int, common: list[np.ndarray]):
    """``(bucket, block, packed)``: each block's representatives of the last length in use.

    One that two of its documents have stands at least twice, and once for each different segment.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            ids = rows.column("id").to_numpy()
            for start, stop in _portions(rows.column("text")):
                doc, _, _, value, content, latest = _runs(rows.column("text").slice(start, stop - start), window, buckets, common)
                doc, value, content = doc[latest], value[latest], content[latest]
                block, bucket = ids[start + doc] // BLOCK_DOCS, _bucket(value, buckets)
                order = np.lexsort((content, value, block, bucket))
                doc, value, content, block, bucket = doc[order], value[order], content[order], block[order], bucket[order]
                new = np.append(True, (value[1:] != value[:-1]) | (block[1:] != block[:-1]))[:len(value)]
                groups = np.flatnonzero(new)
                several = np.repeat(np.logical_or.reduceat(doc != np.repeat(doc[groups], np.diff(np.append(groups, len(doc)))), groups)
                                    if len(groups) else new, np.diff(np.append(groups, len(doc))))
                other = np.append(True, content[1:] != content[:-1])[:len(value)] | np.append(False, new[:-1])[:len(new)]
                keep = new | several & other
                value, block, bucket = value[keep] & _LOW, block[keep], bucket[keep]
                first = np.flatnonzero(np.append(True, (block[1:] != block[:-1]) | (bucket[1:] != bucket[:-1]))[:len(value)])
                yield pa.record_batch({"bucket": bucket[first].astype(np.int32), "block": block[first],
                                       "packed": _binary(_packed(value), 4 * np.append(first, len(value)))})

    return run


def _answered(most: int):
    """Of one bucket's representatives, those that stand twice, sent back to their blocks.

    A row without a block has those that stand more than ``most`` times.
    """
    def run(rows: pa.Table) -> pa.Table:
        column = rows.column("packed").combine_chunks()
        values, bounds = _unpacked(column)
        found, counts = np.unique(values, return_counts=True)
        again = counts[np.searchsorted(found, values)] > 1
        kept = np.append(0, np.cumsum(again))[bounds]
        answers = pa.table({"bucket": rows.column("bucket"), "block": rows.column("block"), "packed": _binary(_packed(values[again]), 4 * kept)})
        common = found[counts > most]
        if not len(common):
            return answers
        return pa.concat_tables([answers, pa.table({
            "bucket": rows.column("bucket")[:1], "block": pa.array([None], pa.int64()), "packed": pa.array([_packed(common).tobytes()], pa.binary())})])

    return run


def _shrunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts, compressed, as rows that stand behind the answers to their block."""
    pack = zstandard.ZstdCompressor(3).compress
    for rows in batches:
        zeros = np.zeros(len(rows), np.int32)
        yield pa.record_batch({"block": rows.column("id").to_numpy() // BLOCK_DOCS, "kind": zeros + 1, "bucket": zeros, "id": rows.column("id"),
                               "packed": pa.array([pack(x.as_py().encode()) for x in rows.column("text")], pa.binary())})


def _met(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[pa.RecordBatch], np.ndarray, pa.Array]]:
    """Of rows in the order of block and kind: each block, its answers, and the ids and texts of some of its documents."""
    unpack = zstandard.ZstdDecompressor().decompress
    current, answers = None, []
    for rows in batches:
        blocks, kinds = rows.column("block").to_numpy(), rows.column("kind").to_numpy()
        edges = np.flatnonzero(np.append(True, (blocks[1:] != blocks[:-1]) | (kinds[1:] != kinds[:-1]))[:len(blocks)])
        for start, stop in zip(edges, np.append(edges[1:], len(blocks))):
            part = rows.slice(start, stop - start)
            if blocks[start] != current:
                current, answers = blocks[start], []
            if kinds[start] == 0:
                answers.append(part)
            else:
                yield current, answers, part.column("id").to_numpy(), pa.array([unpack(x.as_py()) for x in part.column("packed")], pa.binary())


def _least(codes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id of every code."""
    least = np.full(codes.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, codes, ids)
    return least


def _suspects(texts: pa.Array, known: np.ndarray, window: int, buckets: int, common: list[np.ndarray]) -> Iterator[tuple[pa.Array, ...]]:
    """``(segments, text, start, windows, representative)``: the bytes of every run of windows that may be repeated."""
    for low, high in _portions(texts):
        part = texts.slice(low, high - low)
        doc, start, count, value, _, _ = _runs(part, window, buckets, common)
        wanted = _key(value, buckets)
        again = known[np.searchsorted(known, wanted)] == wanted
        doc, start, count, value = doc[again], start[again], count[again], value[again]
        flat, bounds = _bytes(part)
        edges = np.append(0, np.cumsum(count + window - 1))
        at = np.arange(edges[-1]) + np.repeat(bounds[doc] + start - edges[:-1], np.diff(edges))
        yield _binary(flat[at], edges), low + doc, start, count, value


def _segments(window: int, buckets: int, common: list[np.ndarray]):
    """``(bucket, block, packed, segments)``: what each block asks of each bucket.

    ``packed`` holds id, start, number of windows and representative of the segments. Where
    a smaller id of the same block has a segment too, all its windows are gone: those rows
    have no ``segments``, need no answer, and go to any bucket, so that a segment that very
    many documents share does not gather in one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, answers, ids, texts in _met(batches):
            known = [np.array([2**64 - 1], np.uint64)]
            for part in answers:
                values, bounds = _unpacked(part.column("packed"))
                known.append(values | np.repeat(part.column("bucket").to_numpy().astype(np.uint64), np.diff(bounds)) << np.uint64(32))
            segments, *numbers = zip(*_suspects(texts, np.unique(np.concatenate(known)), window, buckets, common))
            segments, (doc, start, count, value) = pa.concat_arrays(segments), map(np.concatenate, numbers)
            codes, owner = segments.dictionary_encode().indices.to_numpy(), ids[doc]
            gone = owner > _least(codes, owner)[codes]
            rows = [(block % buckets, _squeezed(owner[gone], start[gone], count[gone]), None)] if gone.any() else []
            asked = np.flatnonzero(~gone)
            bucket = _bucket(value[asked], buckets).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            for some in np.split(asked[order], np.flatnonzero(np.diff(bucket[order])) + 1) if len(asked) else []:
                rows.append((int(_bucket(value[some[0]], buckets)), _squeezed(owner[some], start[some], count[some], value[some] & _LOW),
                             zstandard.compress(_bytes(segments.take(pa.array(some)))[0].tobytes())))
            yield pa.record_batch({"bucket": pa.array([r[0] for r in rows], pa.int32()), "block": pa.array([block] * len(rows), pa.int64()),
                                   "packed": pa.array([r[1] for r in rows], pa.binary()), "segments": pa.array([r[2] for r in rows], pa.binary())})

    return run


def suffix_order(flat: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where the suffixes of the strings start, in the suffixes' order; the empty ones come first.

    Each round reads the transform, the symbol in front of each sorted suffix, and a
    stable sort of it places the suffixes that are one symbol longer.
    """
    whole = np.zeros(len(flat) + 1, bool)
    whole[bounds[:-1]] = True
    at = bounds[1:].astype(np.int32)
    ends = at
    for turn in range(int(np.diff(bounds).max(initial=0))):
        # An empty suffix starts where the next string does, and only the first ones are empty.
        going = ~whole[at]
        going[:len(ends)] = np.diff(bounds) > 0
        at = at[going] - 1
        at = np.append(ends, at[np.argsort(flat[at], kind="stable")])
    return at


def _window_owners(flat: np.ndarray, bounds: np.ndarray, ids: np.ndarray, window: int) -> np.ndarray:
    """For each string's windows in turn, the smallest id of the strings that have the window."""
    at = suffix_order(flat, bounds)[len(ids):]
    string = np.searchsorted(bounds, at, side="right") - 1
    long = bounds[string + 1] - at >= window
    string, at = string[long], at[long]
    same = np.ones(len(at) - 1, bool)
    for i in range(window):  # the common prefix with the suffix before
        same &= flat[at[1:] + i] == flat[at[:-1] + i]
    first = np.flatnonzero(np.append(True, ~same))
    places = np.append(0, np.cumsum(np.diff(bounds) - window + 1))
    owners = np.empty(len(at), np.int64)
    owners[places[string] + at - bounds[string]] = np.repeat(
        np.minimum.reduceat(ids[string], first), np.diff(np.append(first, len(at))))
    return owners


def _whole_keys(rows: np.ndarray, keys: np.ndarray, size: int) -> list[np.ndarray]:
    """Rows in the order of their keys, in stretches of about ``size`` that hold all rows of their keys."""
    if not len(rows):
        return []
    new = np.append(True, keys[rows][1:] != keys[rows][:-1])
    group = np.maximum.accumulate(np.where(new, np.arange(len(rows)), 0)) // size
    return np.split(rows, np.flatnonzero(np.diff(group)) + 1)


def _owners(segments: pa.Array, keys: np.ndarray, ids: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For the windows of distinct segments in turn the smallest id that has each, and where each segment's begin.

    A segment that shares no window with another one owns all of its windows already. The
    others are sorted in collections that hold every segment of their keys.
    """
    _, bounds = _bytes(segments)
    places = np.append(0, np.cumsum(np.diff(bounds) - window + 1))
    owners = np.repeat(ids, np.diff(places))
    for some in _whole_keys(np.argsort(keys, kind="stable"), keys, COMPARED):
        flat, edges = _bytes(segments.take(pa.array(some)))
        hashes = window_hashes(_SYMBOLS[flat], window)[np.flatnonzero(window_starts(edges, window))]
        order = np.argsort(hashes)
        twin = np.append(hashes[order][1:] == hashes[order][:-1], False)
        shared = np.zeros(len(hashes), bool)
        shared[order] = twin | np.append(False, twin[:-1])
        first = np.append(0, np.cumsum(np.diff(edges) - window + 1))[:-1]
        for part in _whole_keys(some[np.logical_or.reduceat(shared, first)], keys, COLLECTION):
            few, edges = _bytes(segments.take(pa.array(part)))
            counts = places[part + 1] - places[part]
            into = np.arange(counts.sum()) + np.repeat(places[part] - np.append(0, np.cumsum(counts)[:-1]), counts)
            owners[into] = _window_owners(few, edges, ids[part], window)
    return owners, places


def _judged(window: int):
    """Answers every block of one bucket with the runs of windows that are gone: id, first start and number."""
    def run(rows: pa.Table) -> pa.Table:
        decided = rows.filter(rows.column("segments").is_null()).drop_columns("segments")
        rows = rows.filter(rows.column("segments").is_valid())
        (ids, starts, counts, keys), sizes = _loosened(rows.column("packed").to_pylist(), 4)
        flat = np.frombuffer(b"".join(map(zstandard.decompress, rows.column("segments").to_pylist())), np.uint8)
        coded = _binary(flat, np.append(0, np.cumsum(counts + window - 1))).dictionary_encode()
        codes = coded.indices.to_numpy()
        key = np.zeros(len(coded.dictionary), np.int64)
        key[codes] = keys
        owners, places = _owners(coded.dictionary, key, _least(codes, ids), window)

        edges = np.append(0, np.cumsum(counts))
        gone = owners[np.arange(edges[-1]) + np.repeat(places[codes] - edges[:-1], counts)] < np.repeat(ids, counts)
        new = gone.copy()
        new[1:] &= ~gone[:-1]
        new[edges[:-1]] = gone[edges[:-1]]
        first = np.flatnonzero(new)
        stops = np.flatnonzero(np.append(~gone | new, True))
        length = stops[np.searchsorted(stops, first, side="right")] - first
        segment = np.searchsorted(edges, first, side="right") - 1
        runs = np.stack([ids[segment], starts[segment] + first - edges[segment], length])
        frames = np.searchsorted(segment, np.append(0, np.cumsum(sizes)))
        packed = [_squeezed(*runs[:, a:b]) if b > a else None for a, b in zip(frames[:-1], frames[1:])]
        answers = pa.table({"bucket": rows.column("bucket"), "block": rows.column("block"), "packed": pa.array(packed, pa.binary())})
        return pa.concat_tables([decided, answers.filter(answers.column("packed").is_valid())])

    return run


def _cut(window: int, with_kept: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, answers, ids, texts in _met(batches):
            (owner, start, count), _ = _loosened([x for part in answers for x in part.column("packed").to_pylist()], 3)
            order = np.argsort(owner, kind="stable")
            owner, start, stop = owner[order], start[order], (start + count + window - 1)[order]
            out = []
            for text, low, high in zip(texts, np.searchsorted(owner, ids), np.searchsorted(owner, ids, side="right")):
                kept, size, removed, spans = text.as_py(), len(text.as_py()), 0, 0
                if high > low:
                    data = np.frombuffer(kept, np.uint8)
                    change = np.bincount(start[low:high], minlength=size + 1) - np.bincount(stop[low:high], minlength=size + 1)
                    covered = np.cumsum(change[:-1]) > 0
                    kept, removed = data[~covered].tobytes(), int(covered.sum())
                    spans = int(np.count_nonzero(covered[1:] & ~covered[:-1]) + covered[0])
                out.append((size, removed, spans, hashlib.sha256(kept).hexdigest(), kept))
            columns = [pa.array([x[i] for x in out], t) for i, t in enumerate([pa.int64()] * 3 + [pa.string(), pa.binary()])]
            names = ["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"][:5 if with_kept else 4]
            yield pa.record_batch({"id": ids, **dict(zip(names, columns))})

    return run


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          window: int = WINDOW_BYTES, with_kept: bool = True) -> DataFrame:
    """Remove every byte covered by ``window`` bytes that also stand in a document with a smaller id.

    Returns one row per input row: ``id_col, n_bytes, n_removed, n_spans, kept_sha256``
    and, with ``with_kept``, ``kept``: the remaining bytes, which may cut a character.
    Strings are judged on the input, not on what is left. A null text counts as empty;
    texts shorter than a window stay whole. Each document needs its own id, not null; a
    row that is repeated as a whole gets the same result each time. Other columns are not
    read. An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text")).alias("size")).first()["size"] or 0
    buckets = 1 + size // BUCKET_BYTES
    small = texts.mapInArrow(_shrunk, "block long, kind int, bucket int, id long, packed binary")

    def with_texts(answers: DataFrame) -> DataFrame:
        return (answers.select("block", F.lit(0).alias("kind"), "bucket", F.lit(None).cast("long").alias("id"), "packed")
                .unionByName(small).repartition("block").sortWithinPartitions("block", "kind"))

    packed = "bucket int, block long, packed binary"
    common, answers = [], []
    for _ in _lengths(window):
        answers.append(stored(texts.mapInArrow(_sent(window, buckets, common), packed)
                              .groupBy("bucket").applyInArrow(_answered(COMMON), packed), "repeated-strings"))
        keys = [np.frombuffer(r["packed"], "<u4").astype(np.uint64) | np.uint64(r["bucket"] << 32)
                for r in answers[-1].where("block is null").collect()]
        if not keys or len(answers) == len(_lengths(window)):
            break
        common.append(np.sort(np.concatenate(keys)))
    repeated = reduce(DataFrame.unionByName, answers).where("block is not null")
    gone = (with_texts(repeated).mapInArrow(_segments(window, buckets, common), packed + ", segments binary")
            .groupBy("bucket").applyInArrow(_judged(window), packed))
    kinds = "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_kept
    return with_texts(gone).mapInArrow(_cut(window, with_kept), kinds).withColumnRenamed("id", id_col)


def unrepeated_document_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of each document stand in an earlier one already, and a digest of what is left."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents"), with_kept=False)
