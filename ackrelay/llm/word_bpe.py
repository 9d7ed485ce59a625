"""Byte-pair encoding and decoding of whole texts with a word-level vocabulary.

The symbols of many words lie in one flat array. Each round looks up all neighbouring
pairs by binary search over the sorted pair keys of the merge list, and merges each
word's lowest-ranked pair. Words that are done leave the array, so a batch takes as many
rounds as its slowest word, not one loop for each word.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from ackrelay.llm.tables import read_table

VOCABULARY = "word_bpe_49k.json"
#: Words kept encoded in a task; the store starts anew when full, which bounds its memory.
CACHED_WORDS = 200_000
#: Texts are encoded together up to this many characters.
BATCH_CHARS = 2_000_000
WORD_END = "</w>"
BLANKS = r"\t-\r \x85\xa0  -     　"
#: Letters and digits of the pattern library's Unicode version that the vocabulary's has not yet. They count as signs.
LATER_LETTERS = """
558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959 10EC5-10EC7
10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF
18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479
3D000-3FC3F"""
#: Capitals that Python does not know yet, and their small letters.
LATER_CAPITALS = {0x1C89: 0x1C8A, 0xA7CB: 0x264, 0xA7CC: 0xA7CD, 0xA7CE: 0xA7CF, 0xA7D2: 0xA7D3, 0xA7D4: 0xA7D5, 0xA7DA: 0xA7DB, 0xA7DC: 0x19B,
                  **{c: c + 0x20 for c in range(0x10D50, 0x10D66)}, **{c: c + 0x1B for c in range(0x16EA0, 0x16EB9)}}


def words_pattern() -> str:
    """The vocabulary's words: endings, runs of letters, single digits and runs of signs."""
    later = "".join("-".join(chr(int(c, 16)) for c in run.split("-")) for run in LATER_LETTERS.split())
    letter, digit = rf"[\p{{L}}--[{later}]]", rf"[\p{{N}}--[{later}]]"
    return rf"(?V1)'s|'t|'re|'ve|'m|'ll|'d|{letter}++|{digit}|[^{BLANKS}{letter}{digit}]++"


#: The same for lower-case ASCII text, which the standard library matches faster.
PLAIN_WORDS = r"[a-z]+|'(?:[stmd]|re|ve|ll)|[0-9]|[^\t-\r a-z0-9]+"


def byte_letters() -> list[str]:
    """The printable character that stands for each byte: itself, or one from 256 on for blanks and controls."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    letters = dict(zip(shown, map(chr, shown))) | {b: chr(256 + i) for i, b in enumerate(hidden)}
    return [letters[b] for b in range(256)]


class WordEncoder:
    """Encodes texts to token ids and decodes them, for one vocabulary file."""

    def __init__(self, path: str):
        import regex

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        ids = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        named = {i: token for token, i in [*ids.items(), *self.special.items()]}
        self.tokens = [named.get(i, "") for i in range(max(named) + 1)]
        letters = byte_letters()
        self.inner = np.array([ids[c] for c in letters])
        self.last = np.array([ids[c + WORD_END] for c in letters])
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in spec["model"]["merges"]]
        keys = np.array([self._key(ids[a], ids[b]) for a, b in merges], dtype=np.int64)
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]
        self.merged = np.array([ids[a + b] for a, b in merges])
        self.words = regex.compile(words_pattern())
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.plain_words = re.compile(PLAIN_WORDS)
        self.later_capitals = re.compile("[" + "".join(map(chr, LATER_CAPITALS)) + "]")
        self._forget()

    def _key(self, left, right):
        return left * len(self.tokens) + right

    def merge(self, words: list[str]) -> list[list[int]]:
        """The token ids of every word."""
        raw = [w.encode() for w in words]
        sizes = np.array([len(r) for r in raw])
        flat = np.frombuffer(b"".join(raw), np.uint8)
        symbols, word = self.inner[flat], np.repeat(np.arange(len(raw)), sizes)
        ends = np.cumsum(sizes) - 1
        symbols[ends] = self.last[flat[ends]]
        done_ids, done_words = [], []
        never = len(self.keys)
        while len(symbols):
            pair = self._key(symbols[:-1], symbols[1:])
            at = np.minimum(np.searchsorted(self.keys, pair), never - 1)
            rank = np.where((self.keys[at] == pair) & (word[:-1] == word[1:]), self.order[at], never)
            rank = np.append(rank, never)
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(word))))
            going = best < never
            done_ids.append(symbols[~going])
            done_words.append(word[~going])
            hit = np.flatnonzero(going & (rank == best))
            if len(hit):  # of equal neighbours, as in "aaa", every second pair merges
                run = np.append(True, np.diff(hit) != 1)
                place = np.arange(len(hit))
                hit = hit[(place - np.maximum.accumulate(np.where(run, place, 0))) % 2 == 0]
                symbols[hit] = self.merged[rank[hit]]
                going[hit + 1] = False
            symbols, word = symbols[going], word[going]
        word = np.concatenate(done_words)
        ids = np.concatenate(done_ids)[np.argsort(word, kind="stable")].tolist()
        stops = np.cumsum(np.bincount(word, minlength=len(raw))).tolist()
        return [ids[start:stop] for start, stop in zip([0, *stops], stops)]

    def decode(self, ids: list[int]) -> str:
        """The tokens' texts joined by blanks, which is how this vocabulary is written out."""
        return " ".join([self.tokens[i] for i in ids])

    def split(self, text: str) -> list[str]:
        """The text's words and special tokens: composed characters, lower case, white space dropped."""
        found = []
        for part in self.cut.split(text):
            if part in self.special:
                found.append(part)
                continue
            if part.isascii():
                found += self.plain_words.findall(part.lower())
                continue
            part = unicodedata.normalize("NFC", part)
            if self.later_capitals.search(part):
                part = part.translate(LATER_CAPITALS)
            # Letter by letter, for a capital sigma has another small form at a word's end.
            part = "".join(map(str.lower, part)) if "Σ" in part else part.lower()
            found += self.words.findall(part)
        return found

    def encode(self, texts: list[str]) -> Iterator[tuple[str, str, int]]:
        """For every text its ids and its decoded tokens, each joined by blanks, and their number."""
        split = [self.split(t) for t in texts]
        if len(self.ids) > CACHED_WORDS:
            self._forget()
        new = list(set().union(*split).difference(self.ids))
        if new:
            for word, ids in zip(new, self.merge(new)):
                self.ids[word], self.decoded[word] = " ".join(map(str, ids)), self.decode(ids)
        for words in split:
            ids = " ".join(map(self.ids.__getitem__, words))
            yield ids, " ".join(map(self.decoded.__getitem__, words)), ids.count(" ") + bool(ids)

    def _forget(self) -> None:
        """Start the stores of encoded and decoded words with the special tokens alone."""
        self.ids = {t: str(i) for t, i in self.special.items()}
        self.decoded = {t: t for t in self.special}


def _portions(texts: list[str]) -> Iterator[list[str]]:
    portion, size = [], 0
    for text in texts:
        portion.append(text)
        size += len(text)
        if size > BATCH_CHARS:
            yield portion
            portion, size = [], 0
    yield portion


def encode_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                     with_tokens: bool = True) -> DataFrame:
    """Encode every whole text and decode it again.

    Returns one row per input row: ``id_col, n_tokens, ids_sha256, decoded_sha256`` and,
    with ``with_tokens``, ``ids`` as text joined by blanks, and ``decoded``. A null text
    counts as empty and has no tokens. Rows are independent, so repeated ids and an
    empty table need no care. Other columns are not read.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = WordEncoder(vocabulary)
        for batch in batches:
            at = 0
            for texts in _portions([t or "" for t in batch["text"]]):
                rows = [(n, hashlib.sha256(ids.encode()).hexdigest(), hashlib.sha256(out.encode()).hexdigest(),
                         *((ids, out) if with_tokens else ())) for ids, out, n in encoder.encode(texts)]
                out = pd.DataFrame(rows, columns=names[1:])
                out.insert(0, names[0], batch["id"].iloc[at:at + len(rows)].to_numpy())
                at += len(rows)
                yield out

    names = [id_col, "n_tokens", "ids_sha256", "decoded_sha256", *(("ids", "decoded") if with_tokens else ())]
    kinds = ["long", "long"] + ["string"] * (len(names) - 2)
    rows = docs.selectExpr(f"cast(`{id_col}` as long) as id", f"`{text_col}` as text")
    return rows.mapInPandas(run, ", ".join(f"`{n}` {k}" for n, k in zip(names, kinds)))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return encode_documents(read_table(spark, data_dir, "documents"), path, with_tokens=False)
