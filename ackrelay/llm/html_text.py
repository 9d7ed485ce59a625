"""Main text of web pages by text-to-tag ratio.

A streaming parser turns the page into lines, one for each block element. Lines with
much text for each tag are content; the ratios are smoothed with a Gaussian so that a
short line between long ones counts with them, and a threshold between two clusters of
ratios separates content from the rest. A region (an article, or else the innermost
container) that holds a content line is taken whole, so its headings and short
paragraphs stay, and so are short blocks inside it or in line with it.

Adverts and comment sections never become lines. Other names of page furniture, such as
"menu" or "related", only weigh in: such an element counts as text if it holds most of the page's.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from ackrelay.llm.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark meter output q rp rt ruby s "
    "samp small span strike strong sub sup time tt u var wbr".split())
CONTAINERS = frozenset("article blockquote body div figure html main section table td".split())
ARTICLES = frozenset(["article", "main"])
#: Elements that are never main text.
UNWANTED = frozenset(
    "aside audio button canvas datalist dialog footer head iframe map math menu nav noframes noscript object "
    "script select style svg template textarea title video".split())
UNWANTED_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
#: Words in a class or id of adverts, consent boxes and reader comments, which are never main text.
UNWANTED_NAMES = frozenset(
    "ad ads advert advertisement advertisements adverts comment comments consent cookie cookies disqus gdpr replies reply "
    "respond sponsor sponsored".split())
#: Words in a class or id that speak against main text.
DOUBTFUL_NAMES = frozenset(
    "banner breadcrumb breadcrumbs footer login masthead menu modal nav navbar navigation newsletter notice notices "
    "notification overlay pager pagination popup promo promoted promotion recommended related responses share sharing "
    "sidebar signup skip social subscribe subscription toolbar widget widgets".split())
#: Beside one of these, such a word says what the page has or lacks ("with-sidebar", "comments-open").
STATE_NAMES = frozenset("closed enabled free has layout no open with without".split())
#: A new element of the first kind ends an open one of the second, back to the nearest container or list.
ENDED_BY = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
SCOPES = CONTAINERS - {"td"} | {"ul", "ol", "dl"}

#: Spread of the smoothing, in lines.
SMOOTHING = 1.5
#: Characters for each tag from which a line of a doubtful element counts as text, and the fewest of them.
DENSE_RATIO = 20
DENSE_CHARS = 80
#: Regions with a larger share of their text in links are lists of links.
LINK_SHARE = 1 / 3


class Place(NamedTuple):
    """An open element, and what holds for the text in it."""

    tag: str = ""
    wanted: bool = True
    region: int = 0
    in_article: bool = False
    doubt: int = 0
    in_link: bool = False


class Line(NamedTuple):
    text: str
    tags: int
    link_chars: int
    place: Place


class PageLines(HTMLParser):
    """Collects the lines of a page, its regions and its doubtful elements."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[Place] = []
        self.lines: list[Line] = []
        self.parts: list[str] = []
        self.tags = self.link_chars = 0
        self.regions: list[tuple[str, int]] = [("html", 0)]  # tag, region around it
        self.doubts: list[int] = [0]  # the doubtful element around each

    def _place(self) -> Place:
        return self.open[-1] if self.open else Place()

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append(Line(text, self.tags, self.link_chars, self._place()))
            self.tags = 0
        self.parts, self.link_chars = [], 0

    def _judged(self, tag: str, attrs: list[tuple[str, str | None]], in_article: bool) -> tuple[bool, bool]:
        """Whether an element may hold main text, and whether that is doubtful."""
        if tag in UNWANTED or tag == "header" and not in_article:
            return False, False
        if tag in ("html", "body", "main") or not attrs:
            return True, tag == "form"
        values = {k: v or "" for k, v in attrs}
        if "hidden" in values or values.get("aria-hidden") == "true" or values.get("role", "").lower() in UNWANTED_ROLES \
                or re.search(r"display\s*:\s*none", values.get("style", ""), re.I):
            return False, False
        doubtful = tag == "form"
        for name in f"{values.get('class', '')} {values.get('id', '')}".split():
            words = set(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1-\2", name).lower()))
            if not words & STATE_NAMES:
                if words & UNWANTED_NAMES:
                    return False, False
                doubtful = doubtful or bool(words & DOUBTFUL_NAMES)
        return True, doubtful

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_line()
            self._close_implied(tag)
        around = self._place()
        self.tags += around.wanted
        if tag in VOID:
            return
        region, doubt = around.region, around.doubt
        if tag in CONTAINERS and not around.in_article:
            self.regions.append((tag, region))
            region = len(self.regions) - 1
        wanted, doubtful = self._judged(tag, attrs, around.in_article)
        if doubtful and around.wanted:
            self.doubts.append(doubt)
            doubt = len(self.doubts) - 1
        self.open.append(Place(tag, around.wanted and wanted, region, around.in_article or tag in ARTICLES, doubt, around.in_link or tag == "a"))

    def _close_implied(self, tag: str) -> None:
        ended = ("p", *ENDED_BY.get(tag, ())) if tag != "br" else ()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i].tag in ended:
                del self.open[i:]
            elif self.open[i].tag in SCOPES:
                break

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_line()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                break
            if tag in INLINE and self.open[i].tag not in INLINE:
                break

    def handle_data(self, data: str) -> None:
        place = self._place()
        if place.wanted:
            self.parts.append(data)
            self.link_chars += place.in_link * len(data.strip())

    def undoubted_lines(self) -> list[Line]:
        """The lines outside of doubtful elements, and in those that hold most of the page's dense text."""
        dense = [0] * len(self.doubts)
        for line in self.lines:
            if len(line.text) >= DENSE_RATIO * line.tags:
                dense[line.place.doubt] += len(line.text)
        total = sum(dense)
        for doubt in range(len(dense) - 1, 0, -1):
            dense[self.doubts[doubt]] += dense[doubt]
        real = {0}
        for doubt in range(1, len(dense)):
            if self.doubts[doubt] in real and dense[doubt] >= DENSE_CHARS and 2 * dense[doubt] > total:
                real.add(doubt)
        return [line for line in self.lines if line.place.doubt in real]

    def with_short_blocks(self, lines: list[Line], content: set[int]) -> set[int]:
        """Add the regions within a content region, and those in line with at least two.

        Lists of links and further articles stay out, and so does what only shares the page with the content.
        """
        chars, links = Counter(), Counter()
        for line in lines:
            chars[line.place.region] += len(line.text)
            links[line.place.region] += line.link_chars
        beside = Counter(self.regions[region][1] for region in content)
        found = set(content)
        for region, (tag, around) in enumerate(self.regions):
            if tag not in ARTICLES and self.regions[around][0] not in ("html", "body") \
                    and (around in found or beside[around] > 1) and links[region] <= LINK_SHARE * chars[region]:
                found.add(region)
        return found


def content_lines(ratios: np.ndarray, articles: np.ndarray) -> np.ndarray:
    """Which smoothed ratios belong to the upper of two clusters; all, if they do not fall into two.

    Only lines of one article are smoothed together, and those outside of any, so a teaser
    does not count with the text beside it.
    """
    total, weights = ratios.astype(float), np.ones(len(ratios))
    for step in range(1, min(5, len(ratios))):
        weight = np.exp(-0.5 * (step / SMOOTHING) ** 2) * (articles[step:] == articles[:-step])
        total[step:] += weight * ratios[:-step]
        total[:-step] += weight * ratios[step:]
        weights[step:] += weight
        weights[:-step] += weight
    smooth = np.maximum(total / weights, ratios / 2)  # a single long line between short ones is content too
    threshold = smooth.mean()
    for _ in range(50):
        high, low = smooth[smooth >= threshold], smooth[smooth < threshold]
        moved = (high.mean() + low.mean()) / 2 if len(high) and len(low) else smooth.min()
        if moved == threshold:
            break
        threshold = moved
    return smooth >= threshold


def main_text(html: str) -> str:
    """The main text of one page; its blocks in page order, joined by blanks."""
    page = PageLines()
    # In HTML a marked section is a comment that ends at the next ">".
    page.feed(html.replace("<![", "<! ["))
    page.close()
    page.end_line()
    lines = page.undoubted_lines()
    if not lines:
        return ""
    chosen = content_lines(np.array([len(line.text) / max(line.tags, 1) for line in lines]),
                           np.array([line.place.region * line.place.in_article for line in lines]))
    regions = page.with_short_blocks(lines, {line.place.region for line, ok in zip(lines, chosen) if ok})
    return " ".join(line.text for line in lines if line.place.region in regions)


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page.

    Returns one row per input row: ``id_col, url_col, text, n_chars``. A null or empty
    page, and one without main text, gives an empty text. Broken markup is read as far
    as it goes. Pages are independent, so repeated rows need no care, and an empty table
    gives an empty result. Other columns are not read.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(html or "") for html in batch["html"]]
            yield pd.DataFrame({id_col: batch["id"], url_col: batch["url"], "text": texts, "n_chars": [len(t) for t in texts]})

    rows = pages.selectExpr(f"cast(`{id_col}` as long) as id", f"`{url_col}` as url", f"`{html_col}` as html")
    return rows.mapInPandas(run, f"`{id_col}` long, `{url_col}` string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(read_table(spark, data_dir, "pages"))
