"""Main text of web pages by composite text density.

Every block element gets a density: characters outside links per block tag.
The block whose children's densities add up highest holds the article; it is
widened to the enclosing ``article`` or ``main`` element, or else to
ancestors as long as they stay about as dense, never below the density of
the whole body; dense blocks beside it belong to the article too.

Forms and blocks named like page furniture are left out, unless they wrap the
article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rosterlens.llm.frames import table

#: Elements that start and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never article text.
DROPPED = frozenset(
    "aside button canvas datalist dialog footer head iframe math menu nav noscript object script "
    "select style svg template textarea title".split()
)
#: Words in a class or id that mark a block as not part of the article.
NOISE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer gdpr login menu nav navbar navigation newsletter notice popup promo related "
    "replies respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Share of the text around it from which a form or a block with a noise word is a wrapper and stays.
WRAPPER_SHARE = 2 / 3
#: Elements that a start tag of the key ends when they are still open.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Implied ends don't reach beyond these.
SCOPES = frozenset("ul ol dl table body html article section div".split())
WORD = re.compile(r"[a-z]+")


class _Page(HTMLParser):
    """Blocks in page order with their text, without dropped elements.

    Doubtful elements are blocks too; ``settle`` drops those that don't wrap the article.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.first, self.last = ["html"], [-1], [0], [0]
        self.chars, self.links = [0], [0]
        self.doubtful: list[int] = []
        self.gone: set[int] = set()
        self.events: list[str | None] = []  # text, or None at the border of a block
        self.open: list[tuple[str, int]] = [("html", 0)]  # tag and its block, -1 inside dropped elements
        self.in_link = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.events.append(" ")
        if tag in VOID:
            if tag == "hr":
                self.events.append(None)
            return
        if tag in BLOCKS and any(t == "p" for t, _ in self.open[-8:]):
            self._end("p", SCOPES)
        if tag in ENDED_BY:
            for other in ENDED_BY[tag]:
                self._end(other, SCOPES)
        block = self.open[-1][1]
        if block >= 0 and self._dropped(tag, attrs):
            block = -1
            self.events.append(None if tag in BLOCKS else " ")
        elif block >= 0 and tag not in ("html", "body") and ((doubtful := self._doubtful(tag, attrs)) or tag in BLOCKS):
            if doubtful:
                self.doubtful.append(len(self.tags))
            self.events.append(None if tag in BLOCKS else " ")
            self.tags.append(tag)
            self.parents.append(block)
            self.first.append(len(self.events))
            self.last.append(0)
            self.chars.append(0)
            self.links.append(0)
            block = len(self.tags) - 1
        self.in_link += tag == "a"
        self.open.append((tag, block))

    def _dropped(self, tag: str, attrs: list) -> bool:
        return tag in DROPPED or tag == "header" and not self._inside()

    def _inside(self) -> bool:
        return any(t in ("article", "main") for t, _ in self.open)

    def _doubtful(self, tag: str, attrs: list) -> bool:
        if tag == "form":
            return True
        if tag in ("article", "main", "header"):
            return tag == "header" and self._named(attrs)
        return self._named(attrs)

    def _named(self, attrs: list) -> bool:
        named = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower()
        return bool(named) and (not NOISE_WORDS.isdisjoint(WORD.findall(named)) or "header" in named.split() and not self._inside())

    def settle(self) -> None:
        """End open blocks and drop the doubtful ones, unless they hold the only articles or most of the text around them."""
        for _, block in self.open:
            if block >= 0 and not self.last[block]:
                self.last[block] = len(self.events)
        if not self.doubtful:
            return
        n = len(self.tags)
        plain = [c - k for c, k in zip(self.chars, self.links, strict=True)]
        articles, mains = ([int(t == kind) for t in self.tags] for kind in ("article", "main"))
        end = list(range(1, n + 1))
        for i in range(n - 1, 0, -1):  # children follow their parents
            up = self.parents[i]
            for sums in (plain, articles, mains):
                sums[up] += sums[i]
            end[up] = max(end[up], end[i])
        for i in self.doubtful:
            if i in self.gone or mains[i] or articles[i] and articles[i] == articles[0]:
                continue
            around = self.parents[i]
            while around > 0 and self.tags[around] not in ("article", "main"):
                around = self.parents[around]
            marked_elsewhere = around == 0 and articles[0] + mains[0] > 0
            if marked_elsewhere or plain[i] < WRAPPER_SHARE * plain[around] or not plain[i]:
                self.gone.update(range(i, end[i]))
                self.events[self.first[i] : self.last[i]] = [""] * (self.last[i] - self.first[i])

    def handle_endtag(self, tag: str) -> None:
        if tag not in VOID and tag not in ("html", "body"):
            self._end(tag, frozenset(("html",)))

    def _end(self, tag: str, scopes: frozenset) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                break
            if self.open[i][0] in scopes:
                return
        else:
            return
        while len(self.open) > i:
            name, block = self.open.pop()
            self.in_link -= name == "a"
            if block >= 0 and block != self.open[-1][1]:
                self.last[block] = len(self.events)
                self.events.append(None if name in BLOCKS else " ")

    def handle_data(self, data: str) -> None:
        block = self.open[-1][1]
        if block >= 0:
            self.events.append(data)
            size = len(data) - data.count(" ") if data.isspace() else len(data)
            self.chars[block] += size
            self.links[block] += size if self.in_link else 0


def _article(page: _Page) -> list[int]:
    """The blocks that hold the article, in page order."""
    n = len(page.tags)
    own = [0 if i in page.gone else page.chars[i] - page.links[i] for i in range(n)]
    plain, tags, sums = own[:], [int(i not in page.gone) for i in range(n)], [float(x) for x in own]
    for i in range(n - 1, 0, -1):  # children follow their parents
        up = page.parents[i]
        plain[up] += plain[i]
        tags[up] += tags[i]
        sums[up] += plain[i] / max(tags[i], 1)
    density = [c / max(t, 1) for c, t in zip(plain, tags, strict=True)]
    best = max(range(n), key=lambda i: (sums[i], -i))
    path = [best]
    while page.parents[path[-1]] >= 0:
        path.append(page.parents[path[-1]])
    for i in reversed(path):
        if page.tags[i] in ("article", "main"):
            return [i]
    for i in path[1:-1]:
        if density[i] < max(density[0], density[best] / 2):
            break
        best = i
    above = set(path[path.index(best) + 1 :])
    beside = [i for i in range(1, n) if page.parents[i] in above and i not in path and plain[i] and density[i] >= density[best] / 2]
    return sorted([best, *beside])


def main_text(html: str | None) -> str:
    """The article text of one page, a line per block; empty when there is none.

    Character references are decoded, white space inside a block becomes one
    space. Unclosed and unknown tags are tolerated.
    """
    if not html:
        return ""
    page = _Page()
    page.feed(html)
    page.close()
    page.settle()
    lines, line = [], []
    for event in (e for i in _article(page) for e in [*page.events[page.first[i] : page.last[i]], None]):
        if event is not None:
            line.append(event)
        elif line:
            if text := " ".join("".join(line).split()):
                lines.append(text)
            line = []
    return "\n".join(lines)


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` without ``html``, with ``text`` and ``n_chars`` (its code points).

    Every row is kept: a null page has an empty text, and repeated rows stay
    repeated. Input columns named ``text`` or ``n_chars`` are replaced.
    """
    kept = [c for c in pages.columns if c not in (html, "text", "n_chars")]
    shown = pages.select(*kept, pages[html].alias("_html"))
    schema = shown.drop("_html").selectExpr("*", "'' AS text", "0L AS n_chars").schema

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x.as_py()) for x in batch.column("_html")]
            columns = [batch.column(c) for c in kept] + [pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, "text", "n_chars"])

    return shown.mapInArrow(extracted, schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every row of ``pages``: page_id, url, text, n_chars."""
    return extract_main_text(table(spark, folder, "pages").select("page_id", "url", "html"))
