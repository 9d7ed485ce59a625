"""Quality rules, pseudonyms, encoding, packing, page texts and archives on small made-up rows."""

from __future__ import annotations

import hashlib
import html
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ackrelay.llm.html_text import extract_text, main_text
from ackrelay.llm.packing import CAPACITY, pack_documents
from ackrelay.llm.pseudonyms import permuted_number, permuted_text, pseudonymise
from ackrelay.llm.quality import FLOORS, quality_verdicts
from ackrelay.llm.warc import read_archives, write_archives
from ackrelay.llm.word_bpe import WordEncoder, encode_documents
from tests.llm.texts import documents, sample_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def tokenizer_dir() -> str:
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")


def tokenizer(tokenizer_dir: str, name: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(tokenizer_dir, name))


def test_quality_statistics_and_outliers(spark):
    texts = sample_texts() | {100 + i: t for i, t in enumerate(sample_texts(s)[0] for s in range(2, 202))}
    texts[400] = "same line\n" * 3 + " ".join(f"v{i}" for i in range(60))
    texts[401] = " ".join(f"$$v{i}##" for i in range(100))
    rows = {r["doc_id"]: r for r in quality_verdicts(documents(spark, texts, repeat=0)).collect()}
    assert rows.keys() == texts.keys()
    for i, text in texts.items():
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        places = {}
        for at in range(len(words) - 2):
            places.setdefault(tuple(words[at:at + 3]), []).append(at)
        repeated = len({at + k for found in places.values() if len(found) > 1 for at in found for k in range(3)})
        failed = len(words) < 50 or 100 * repeated > 50 * len(words)
        assert tuple(rows[i])[1:7] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                                       len(lines) - len(set(lines)), repeated, failed)
        assert not (failed and rows[i]["kept"])
    assert not rows[401]["kept"] and all(rows[i]["kept"] for i in range(100, 300))


def robust_distances(own: np.ndarray, fitted: np.ndarray) -> np.ndarray:
    """Distances of the vectors ``own`` from the tightest three quarters of ``fitted``, step by step."""
    floors = np.diag([x ** 2 for x in FLOORS.values()])

    def squared(rows, mean, cov):
        off = rows - mean
        return np.einsum("ij,jk,ik->i", off, np.linalg.inv(cov + floors), off)

    def quantile(values, share):
        return np.sort(values)[int(np.ceil(share * len(values))) - 1]

    low, mean, high = (np.array([quantile(x, q) for x in fitted.T]) for q in (0.25, 0.5, 0.75))
    cov = np.diag(((high - low) / 1.349) ** 2)
    for _ in range(3):
        far = squared(fitted, mean, cov)
        core = fitted[far <= quantile(far, 0.75)]
        mean, cov = core.mean(axis=0), np.cov(core.T, bias=True)
    # 5.385 is the 0.75 quantile of chi-square with 4 degrees of freedom, 0.5045 the share below it with 6.
    return np.sqrt(squared(own, mean, cov * 0.75 / 0.504548))


def test_quality_outliers_equal_a_plain_estimate(spark):
    draw = random.Random(5)
    # Made-up statistics of texts: two large sources, a small one of the same language, and a rare language.
    groups = [("en", "a", 300, 4), ("en", "b", 150, 6), ("en", "c", 20, 5), ("xx", "a", 12, 9), (None, None, 130, 3)]
    rows = []
    for lang, source, n, size in groups:
        for _ in range(n):
            words = [draw.choice("abcdefgh") * max(1, round(draw.gauss(size, 2))) + str(draw.randrange(900)) for _ in range(draw.randint(60, 200))]
            marks = ["#"] * draw.choice([0, 0, 1, 2, 5, 60])
            rows.append((len(rows), " ".join(words + marks), lang, source))
    found = quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    stats = {r["doc_id"]: r for r in found.collect()}
    vector = {i: [np.log(r["word_chars"] / r["n_words"]), np.sqrt(r["n_symbols"] / (r["n_words"] + 50)),
                  np.sqrt(r["n_dup_lines"] / (r["n_words"] + 200)), np.sqrt(r["n_repeat_words"] / (r["n_words"] + 200))]
              for i, r in stats.items() if not r["base_failed"]}
    assert len(stats) == len(rows)
    for lang, source, n, _ in groups:
        own = [i for i, _, *group in rows if i in vector and group == [lang, source]]
        fitted = [i for i, _, l, s in rows if i in vector and (n < 20 or l == lang and (n < 100 or s == source))]
        expected = robust_distances(np.array([vector[i] for i in own]), np.array([vector[i] for i in fitted]))
        assert np.allclose([stats[i]["distance"] for i in own], expected, rtol=1e-3), (lang, source)
        assert [stats[i]["kept"] for i in own] == [d <= 5.7773 for d in expected]
    assert 0 < sum(r["kept"] for r in stats.values()) < len(stats)


def test_pseudonyms_keep_format_and_link(spark):
    # All personal values here are invented for the test.
    texts = {1: "a jo.doe7@mail.example.com b", 2: "4111 1111 1111 1111 or 4111111111111111", 3: "4111-1111-1111-1112",
             4: "+1 (743) 555-3824", 5: "from 203.0.113.9.", 6: "28.02.1987 1987-02-28 1987-02-30", 7: "123-45-6789 666-45-6789",
             8: f'token = "{"0f" * 20}"', 9: None, 10: "", 11: "version 3.14 of 2024", 12: "999.1.1.1"}
    docs = documents(spark, texts, repeat=4)
    out = {r["doc_id"]: r["text"] for r in pseudonymise(docs, "secret").collect()}
    assert pseudonymise(docs, "secret").columns == docs.columns
    assert all(out[i] == texts[i] for i in (3, 9, 10, 11, 12))
    assert re.fullmatch(r"a [a-z]{2}\.[a-z]{3}\d@mail\.example\.com b", out[1]) and out[1] != texts[1]
    spaced, joined = out[2].split(" or ")
    assert spaced.replace(" ", "") == joined != "4111111111111111"
    digits = [int(c) for c in joined]
    assert (sum(digits[1::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[0::2])) % 10 == 0
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", out[4]) and out[4] != texts[4]
    assert re.fullmatch(r"from \d+\.\d+\.\d+\.\d+\.", out[5]) and out[5] != texts[5]
    day, iso, invalid = out[6].split(" ")
    assert ".".join(reversed(iso.split("-"))) == day and iso[:2] == "19" and iso != "1987-02-28" and invalid == "1987-02-30"
    assert out[7].endswith(" 666-45-6789") and not out[7].startswith("123-45-6789")
    assert re.fullmatch(r'token = "[0-9a-f]{40}"', out[8]) and out[8] != texts[8]
    other = {r["doc_id"]: r["text"] for r in pseudonymise(docs, "another").collect()}
    assert other[4] != out[4]


def test_permutations_are_one_to_one(spark):
    numbers = spark.range(92 * 397)
    assert numbers.select(permuted_number(F.col("id"), 92, 397, "k", "t").alias("n")).where("n between 0 and 36523").distinct().count() == 92 * 397
    codes = spark.range(1000).select(permuted_text(F.format_string("%03d", "id"), "k", "t").alias("t"))
    assert codes.where("t rlike '^[0-9]{3}$'").distinct().count() == 1000


def test_word_encoding_equals_the_tokenizers_library(spark, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    expected = tokenizer(tokenizer_dir, "word_bpe_49k.json")
    texts = sample_texts() | {50: "x <|endoftext|> Y", 51: "ΟΔΟΣ Σ İ é É", 52: "aaaaaaa $$$$$", 53: "I'll ½ Ⅷ 日本 😀\x1c\x85"}
    for row in encode_documents(documents(spark, texts, repeat=5), path).collect():
        ids = expected.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        decoded = expected.decode(ids, skip_special_tokens=False)
        assert (row["n_tokens"], row["ids"], row["decoded"]) == (len(ids), " ".join(map(str, ids)), decoded)
        assert row["ids_sha256"] == hashlib.sha256(row["ids"].encode()).hexdigest()
    assert WordEncoder(path).merge(["a"]) == [expected.encode("a", add_special_tokens=False).ids]


def test_packing_loses_no_token(spark, tokenizer_dir):
    expected = tokenizer(tokenizer_dir, "byte_bpe_50k.json")
    texts = sample_texts() | {60: "x <|endoftext|> y", 61: "  two\n\n blanks \x85 "}
    rows = [r.asDict() for r in pack_documents(documents(spark, texts), tokenizer_dir).collect()]
    sequences, seen = {}, {}
    for row in rows:
        sequences.setdefault(row["sequence_id"], []).append(row)
        seen.setdefault(row["doc_id"], []).append(row)
    for i, text in texts.items():
        ids, at = [*expected.encode(text or "", add_special_tokens=False).ids, 0], 0
        for row in sorted(seen[i], key=lambda r: r["start"]):
            part = b"".join(x.to_bytes(4, "little") for x in ids[at:at + row["length"]])
            assert (row["start"], row["ids_crc32"], row["doc_tokens"]) == (at, zlib.crc32(part), len(ids))
            at += row["length"]
        assert at == len(ids)
    for pieces in sequences.values():
        at = 0
        for row in sorted(pieces, key=lambda r: r["offset"]):
            assert row["offset"] == at
            at += row["length"]
        assert at <= CAPACITY
    assert len(sequences) <= sum(r["length"] for r in rows) / CAPACITY + 3


def test_main_text(spark):
    page = """<!DOCTYPE html><html><head><title>No</title><script>var t="</p>";</script></head><body class="has-sidebar">
      <header>Site</header><nav><a href=/>Home</a></nav><div class="ad">Buy!</div>
      <article><h1>A &amp; B</h1><p>A long   paragraph<br>of text that has no tags in it.<p>Short<b>er</b>.
      <div id="comments"><p>First!</div><form>Mail <input></form></article>
      <aside>More to read</aside><p class="cookie-notice">We use cookies.</p><footer>&copy;</footer>"""
    assert main_text(page) == "A & B A long paragraph of text that has no tags in it. Shorter."
    assert main_text("<div><p>only text<![CDATA[ x > left") == "only text left"
    story = "A long paragraph of the story that this page is about, without a single tag in it."
    cards = "".join(f"<article><h3><a href=/{i}><img src={i}>Teaser {i}</a></h3><p>Short <a href=/{i}>more</a></p></article>" for i in range(4))
    assert main_text(f"<div><h1>Title</h1><p>{story}<p>{story}</div><div class=latest>{cards}</div>") == f"Title {story} {story}"
    rows = spark.createDataFrame([(1, None, None, "x"), (2, "u", "", "x"), (3, "u", page, "x"), (3, "u", page, "x")],
                                 "page_id long, url string, html string, text string")
    found = [(r["page_id"], r["n_chars"], len(r["text"])) for r in extract_text(rows).collect()]
    assert sorted(found) == [(1, 0, 0), (2, 0, 0), (3, 63, 63), (3, 63, 63)]


STORY = "A long paragraph of the story that this page is about, without a single tag in it."


@pytest.mark.parametrize("page, text", [
    # Short blocks in containers of their own, in line with the text or inside it.
    (f"<div id=c><div>{STORY}</div><div>{STORY}</div><div class=end>The end.</div></div><div>(c) Site</div>", f"{STORY} {STORY} The end."),
    (f"<div id=c><p>{STORY}<p>{STORY}<div><p>The end.</div></div><div>(c) Site</div>", f"{STORY} {STORY} The end."),
    # Names of page furniture around the text itself.
    (f"<div class=related-story><p>{STORY}<p>{STORY}</div><div class=related><a href=x>Other</a></div>", f"{STORY} {STORY}"),
    (f"<main><div class=menu><p>{STORY}<p>{STORY}</div></main>", f"{STORY} {STORY}"),
    (f"<form id=page><div><p>{STORY}</div></form>", STORY),
    # Comments and adverts, whatever else their names say and however long they are.
    (f"<article><p>{STORY}<div class=comments-wrapper><p>{STORY * 3}</div><div class=comment-body>Yes</div><div class=ad-container>{STORY}</div></article>", STORY),
    (f"<body class=has-sidebar><article class='post comments-open'><p>{STORY}</article><div id=cookieNotice>{STORY}</div>", STORY),
    (f"<article></article><div class=ad>{STORY}</div>", ""),
])
def test_main_text_of_layouts(page, text):
    assert main_text(page) == text


def test_main_text_of_composed_pages():
    """Pages put together from known blocks give back exactly the blocks of the article."""
    rng = random.Random(5)
    furniture = ["<nav><a href=/>Home</a></nav>", "<div class='ad box'>Buy this now, it is cheap!</div>", "<footer>&copy; Site</footer>",
                 "<aside><p>More to read on other pages</aside>", "<script>var t = '<p>no</p>';</script>", "<!-- note -->"]
    for number in range(300):
        words = [" ".join(rng.choice(["stone", "river", "caf\u00e9", "1 < 2", "A&B"]) for _ in range(rng.choice([1, 8, 60]))) for _ in range(rng.randint(1, 9))]
        if number == 0:
            words.append("long " * 300_000 + "end")
        blocks = [f"<{tag}>{html.escape(w)}</{tag}>" for w in words for tag in [rng.choice(["p", "h2", "div", "blockquote", "section"])]]
        for extra in rng.sample(furniture, 3):
            blocks.insert(rng.randint(0, len(blocks)), extra)
        page = f"<html><body>{rng.choice(furniture)}<article>{''.join(blocks)}</article>{rng.choice(furniture)}</body></html>"
        assert main_text(page) == " ".join(words)


def test_every_character_is_encoded_as_the_library_does(tokenizer_dir):
    library, encoder = tokenizer(tokenizer_dir, "word_bpe_49k.json"), WordEncoder(os.path.join(tokenizer_dir, "word_bpe_49k.json"))
    characters = [chr(c) for c in range(1, 0x110000) if not 0xD800 <= c < 0xE000]
    for at in range(0, len(characters), 50_000):
        texts = [f"a{c}b {c}1{c}{c}" for c in characters[at:at + 50_000]]
        want = [" ".join(map(str, e.ids)) for e in library.encode_batch(texts, add_special_tokens=False)]
        assert [ids for ids, _, _ in encoder.encode(texts)] == want


def test_archives_round_trip(spark, scratch_dir):
    long = "<p>" + "é" * 600
    pages = [(1, "http://a.example/x y", long), (2, None, long), (3, "http://b.example", "short"), (4, "http://c.example", "short"),
             (5, "u", None), (9, "u", long), (10, "u", long + "!")]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, shard string")
    results = []
    for name in ("first", "second"):
        manifest = write_archives(table, f"{scratch_dir}/{name}", shard_bytes=1500, file_bytes=400)
        results.append({r["file"]: open(f"{scratch_dir}/{name}/{r['file']}", "rb").read() for r in manifest.collect()})
        assert len([f for f in os.listdir(f"{scratch_dir}/{name}") if f.endswith(".gz")]) == len(results[-1]) > 2
    assert results[0] == results[1]
    rows = {r["page_id"]: r for r in read_archives(manifest, f"{scratch_dir}/second").collect()}
    for i, url, html in pages:
        data, refers = (html or "").encode(), 9 if i in (1, 2) else None
        assert tuple(rows[i]) == (i, url and url.replace(" ", "%20"), "revisit" if refers else "response", refers, len(data),
                                  hashlib.sha1(data).hexdigest(), None if refers else data)
    empty = write_archives(table.where("false"), f"{scratch_dir}/empty")
    assert read_archives(empty, f"{scratch_dir}/empty").count() == 0


def test_archives_of_uneven_ids(spark, scratch_dir):
    """Large ids keep all digits, far outlying ones do not crowd the others, and rows without an id are archived too."""
    long = "<p>" + "x" * 1200
    top = 2**53 + 3
    pages = [(i, "u", f"{hashlib.sha256(str(i).encode()).hexdigest()} {i}" * 15) for i in range(40)]
    pages += [(top - 2, "u", long), (top, "u", long), (None, "v", long), (None, None, None)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    manifest = write_archives(table, f"{scratch_dir}/uneven", shard_bytes=10_000, file_bytes=2_000)
    files = manifest.groupBy("shard").agg(F.count("file").alias("files"), F.sum("records").alias("records")).collect()
    assert len(files) >= 4 and max(r["records"] for r in files) < 20 and max(r["files"] for r in files) > 1
    found = read_archives(manifest, f"{scratch_dir}/uneven")
    assert found.rdd.getNumPartitions() == manifest.count()
    links = sorted(((r["page_id"], r["refers_to"]) for r in found.collect() if r["page_id"] is None or r["page_id"] > 100), key=str)
    assert links == sorted([(top - 2, top), (top, None), (None, None), (None, None)], key=str)


def test_empty_tables(spark, tokenizer_dir):
    none = documents(spark, {1: "x"}).where("false")
    for found in (quality_verdicts(none), pseudonymise(none, "k"), pack_documents(none, tokenizer_dir),
                  encode_documents(none, os.path.join(tokenizer_dir, "word_bpe_49k.json"))):
        assert found.count() == 0
