"""Main text of web pages by the distribution of text over lines.

Markup is stripped first: scripts, styles, comments and the parts of a page
that are never its article (menus, headers, footers, sidebars, notices,
adverts, forms, reader comments) go, and each remaining block becomes one line.
A form, or a part that only its class, id or role names as no article, stays if
it contains the article, or most of the text of a page that marks none.

Text lengths are then summed over sliding windows of ``WINDOW`` lines.  The text
surges where a window first holds ``SURGE`` characters outside links and dives
where a window has next to none and no sentence ends.  The main text reaches
from the first surge to the last dive; lists, tables, links and short lines in
between belong to it.  Where a page marks an article that holds most of its
text, all lines of the article stay.  Text in it weighs ``WEIGHT`` times as much
and text around it as much less, no window reaches over its edge, and around it
only what lies between a surge and its own dive is kept.

Defined results for odd rows: null or empty html gives an empty text and so
does a page without text; repeated rows each get their text; an empty table
gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.llm.words import slices
from forgepulse.session import table_path

WINDOW = 3
SURGE = 80
DIVE = 20
WEIGHT = 4
SENTENCE_ENDS = ".!?…\"'”»"

#: Elements whose content is never main text.
NEVER = frozenset("script style noscript template head title nav header footer aside button select textarea "
                  "option svg canvas iframe object dialog menu audio video annotation annotation-xml".split())
#: Elements whose content is not markup, up to their own end tag.
RAW = frozenset("script style textarea title noscript iframe template".split())
#: Elements inside a line; all others end it.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr "
                   "math mfrac mi mn mo mover mroot mrow mspace msqrt mstyle msub msubsup msup mtext munder munderover semantics".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_ASIDE = (r"(?:ads?|advert[a-z]*|sponsor[a-z]*|promo[a-z]*|banner|cookies?|consent|notices?|popup|modal|sidebar|side|menu|nav|"
          r"navbar|navigation|breadcrumbs?|header|masthead|footer|comments?|disqus|replies|share|sharing|social|related|recommended|"
          r"newsletter|subscribe|subscription|signup|login|search|pagination|pager|complementary|contentinfo)")
_PART = r"(?:site|page|top|bottom|box|bar|lists?|links|buttons|icons|posts|articles|stories|form|block|section|area|wrapper|container|widget|slot|unit)"
#: Names in an element's class, id or role that mark it as no part of the article; each part of such a name must be known.
ASIDE = re.compile(rf"(?<!\S)(?:{_PART}[_-]+)*{_ASIDE}(?:[_-]+(?:{_ASIDE}|{_PART}))*(?!\S)", re.I)

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.S)
_MARKS = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


def blocks(html: str) -> tuple[list[tuple[str, int, int, int]], list[int], list[int]]:
    """(text, characters outside links, article, aside) of every line, the aside around each aside and the aside around each article.

    Articles and asides are numbered from 1 as they start; 0 is none.
    """
    out, line = [], []
    at = free = article = links = 0
    skip, depth = "", 0
    around, home = [0], [0]
    asides, level, starts = [], Counter(), defaultdict(list)

    def add(text: str) -> None:
        nonlocal free
        if text and not skip:
            line.append(unescape(text) if "&" in text else text)
            if not links:
                free += len(text)

    def aside() -> int:
        return asides[-1][2] if asides else 0

    def end() -> None:
        nonlocal free
        if line:
            if text := " ".join("".join(line).split()):
                out.append((text, min(free, len(text)), len(home) - 1 if article else 0, aside()))
            line.clear()
        free = 0

    def leave(name: str) -> None:
        first = starts[name][-1]
        for inner, *_ in asides[first:]:
            starts[inner].pop()
        del asides[first:]

    while tag := _TAG.search(html, at):
        add(html[at:tag.start()])
        at = tag.end()
        name = (tag[2] or tag[5] or "").lower()
        if not name:
            continue
        closes, marks = bool(tag[1] or tag[4]), tag[3] or tag[6] or ""
        if not closes and name in RAW:
            close = re.compile(rf"</{re.escape(name)}(?=[\s/>]|\Z)[^>]*(?:>|\Z)", re.I).search(html, at)
            at = close.end() if close else len(html)
            if name not in INLINE:
                end()
            continue
        if skip:
            if name == skip:
                depth += -1 if closes else 1
                skip = skip if depth else ""
            continue
        if name == "br":
            add(" ")
        elif name == "a":
            links = 0 if closes else 1
        if name in INLINE:
            continue
        end()
        links = 0
        if starts["p"]:
            leave("p")
        if closes:
            article -= name in ("article", "main") and article > 0
            level[name] -= 1
            while starts[name] and asides[starts[name][-1]][1] > level[name]:
                leave(name)
        elif name in NEVER:
            skip, depth = name, 1
        elif name not in VOID:
            level[name] += 1
            if name in ("article", "main"):
                if not article:
                    home.append(aside())
                article += 1
            elif name == "form" or marks and name not in ("html", "body") and any(ASIDE.search(a or b or c) for a, b, c in _MARKS.findall(marks)):
                around.append(aside())
                starts[name].append(len(asides))
                asides.append((name, level[name], len(around) - 1))
    add(html[at:])
    end()
    return out, around, home


def page_lines(html: str) -> list[tuple[str, int, int]]:
    """(text, characters outside links, article) of the lines that may be main text; only the longest article keeps its mark, as 1."""
    lines, around, home = blocks(html)
    marked, held = Counter(), [0] * len(around)
    for _, free, mark, aside in lines:
        held[aside] += free
        if mark:
            marked[mark] += free
    for aside in range(len(around) - 1, 0, -1):
        held[around[aside]] += held[aside]
    article = max(marked, key=marked.get, default=0)
    kept, aside = {0}, home[article]
    while aside:
        kept.add(aside)
        aside = around[aside]
    if marked[article] < SURGE:
        kept |= {i for i in range(1, len(around)) if held[i] >= SURGE and 2 * held[i] > held[0]}
    return [(text, free, int(mark == article > 0)) for text, free, mark, aside in lines if aside in kept]


def main_text(html: str | None) -> str:
    """The lines between the first surge and the last dive of the text, joined by line feeds."""
    lines = page_lines(html or "")
    article = [mark for *_, mark in lines]
    size = [free for _, free, _ in lines]
    if 2 * sum(n for n, mark in zip(size, article) if mark) > sum(size):
        size = [len(text) + (WEIGHT - 1) * free if mark else free / WEIGHT for text, free, mark in lines]
    else:
        article = [0] * len(lines)
    sums = [sum(n for n, mark in zip(size[i:i + WINDOW], article[i:i + WINDOW]) if mark == article[i]) for i in range(len(lines))]
    surge = min(SURGE, max(sums, default=0))
    kept, i = set(), 0
    while i < len(lines):
        if sums[i] < surge or not size[i]:
            i += 1
            continue
        last = i
        while (last + 1 < len(lines) and article[last + 1] == article[i]
               and (sums[last + 1] >= DIVE or size[last + 1] and lines[last + 1][0][-1] in SENTENCE_ENDS)):
            last += 1
        while not size[last]:
            last -= 1
        kept |= {i, last} if not any(article) else set(range(i, last + 1))
        i = last + 1
    if any(article):
        kept |= {i for i, mark in enumerate(article) if mark}
    elif kept:
        kept = range(min(kept), max(kept) + 1)
    return "\n".join(lines[i][0] for i in sorted(kept))


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = [main_text(html) for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                                              pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
    return rows.mapInArrow(run, "page_id long, url string, text string, n_chars long")


def extract_pages(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page of the ``pages`` table."""
    return extract(spark.read.parquet(table_path(root, "pages")))
