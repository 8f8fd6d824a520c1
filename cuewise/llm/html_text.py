"""Main text of web pages by comparing each page with the page of its host that has the nearest URL.

Pages become lines of text, one per block. Elements that never hold an article (menus, headers,
footers, sidebars, forms, scripts, adverts, reader comments) are left out at once. Pages of a host are
sorted by URL path, each page is paired with the neighbour whose path agrees longest, and the longest
common subsequence of both pages' lines is taken for the site's frame and deleted. Neighbours with the
same lines are copies and say nothing about the frame, so they are passed over. Lines inside an article
element stay even if the neighbour has them: two URLs may show the same article.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuewise.llm.common import CHUNK_BYTES, chunks

BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol option p pre section
    summary table tbody td tfoot th thead tr ul""".split())
LEFT_OUT = frozenset("""aside button canvas dialog footer head iframe menu nav noscript object script select
    style svg template textarea title""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose end tag may be left out: which ones a start tag closes, and how far up they are looked for.
_CELLS = frozenset(("td", "th")), frozenset(("table",))
_PARTS = frozenset("td th tr thead tbody tfoot".split()), frozenset(("table",))
CLOSED_BY = {
    "li": (frozenset(("li",)), frozenset(("ul", "ol", "menu"))),
    **dict.fromkeys(("dt", "dd"), (frozenset(("dt", "dd")), frozenset(("dl",)))),
    **dict.fromkeys(("td", "th"), _CELLS), "tr": (_CELLS[0] | {"tr"}, _CELLS[1]), **dict.fromkeys(("thead", "tbody", "tfoot"), _PARTS),
    "option": (frozenset(("option",)), frozenset(("select", "datalist"))),
    **dict.fromkeys("""address article aside blockquote center details dir div dl fieldset figure footer form h1 h2 h3 h4 h5 h6
        header hr main menu nav ol p pre section table ul""".split(), (frozenset(("p",)), BLOCKS - {"p"})),
}
_NAMES = (r"ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|newsletter|subscri\w*|popup|modal|"
          r"nav\w*|menu|breadcrumbs?|side-?bar|footer|site-?header|masthead|comments?|replies|disqus|share|social|related|"
          r"complementary|contentinfo|search|login")
#: Parts of class names, ids and roles that mark what isn't the article; inside an article, only whole names do.
NOT_ARTICLE = re.compile(rf"(^|[\s_-])({_NAMES})($|[\s_-])", re.I)
NOT_IN_ARTICLE = re.compile(rf"(^|\s)({_NAMES})($|\s)", re.I)
#: Pages in a URL range on average at least, so that few pages stand at its ends.
LEAST_PAGES = 500
#: What a page takes in an output batch besides its text, roughly.
ROW_BYTES = 200
#: A tag that the end of the page cuts off.
CUT_TAG = re.compile(r"<[A-Za-z/!][^<>]*\Z")


@dataclass(frozen=True)
class _Element:
    name: str = ""
    out: bool = False  # left out, as something above it is
    article: bool = False  # in an article
    form: bool = False  # in a form that no article is in


class _Page(HTMLParser):
    """Collects (line, whether it is inside an article) for each block of a page; lines of forms stand apart."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, bool]] = []
        self.form_lines: list[tuple[str, bool]] = []
        self.text: list[str] = []
        self.open: list[_Element] = []

    def end_line(self) -> None:
        line = " ".join("".join(self.text).split())
        if line:
            above = self.open[-1] if self.open else _Element()
            (self.form_lines if above.form else self.lines).append((line, above.article))
        self.text = []

    def close_before(self, tag: str) -> None:
        """End what the start of ``tag`` ends without an end tag."""
        closed, limits = CLOSED_BY.get(tag, ((), ()))
        last = None
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at].name in closed:
                last = at
            elif self.open[at].name in limits:
                break
        if last is not None:
            del self.open[last:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_line()
        elif tag == "br":
            self.text.append(" ")
        self.close_before(tag)
        if tag in VOID:
            return
        above = self.open[-1] if self.open else _Element()
        names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        outside = tag == "header" and not above.article  # an article's own header holds its headline
        marked = tag not in ("html", "body", "article", "main") and bool(names) and bool(
            (NOT_IN_ARTICLE if above.article else NOT_ARTICLE).search(names))
        starts = tag in ("article", "main")
        self.open.append(_Element(tag, above.out or outside or tag in LEFT_OUT or marked, above.article or starts,
                                  (above.form or tag == "form") and not starts))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at].name == tag:
                del self.open[at:]
                return
            if self.open[at].name in BLOCKS and tag not in BLOCKS:
                return

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1].out):
            self.text.append(data)


def page_lines(html: str | None) -> list[tuple[str, bool]]:
    """The page's lines, each with whether an article or main element holds it.

    Forms are left out, unless the whole text is in one.
    """
    page = _Page()
    page.feed(CUT_TAG.sub("", html or ""))
    page.close()
    page.end_line()
    return page.lines or page.form_lines


def _common_lengths(lines: list[str], other: list[str]) -> list[int]:
    """Length of the longest common subsequence of ``lines`` with each start of ``other``, the empty one first."""
    places: dict[str, int] = {}
    for i, line in enumerate(other):
        places[line] = places.get(line, 0) | 1 << i
    whole = (1 << len(other)) - 1
    rest = whole  # a cleared bit: the common subsequence grows by one there
    for line in lines:
        if line in places:
            met = rest & places[line]
            rest = (rest + met | rest - met) & whole
    return list(accumulate((bit == "0" for bit in reversed(f"{rest:0{len(other)}b}")), initial=0))


def shared_lines(lines: list[str], other: list[str]) -> set[int]:
    """Places in ``lines`` of a longest common subsequence with ``other``.

    Halves ``lines`` and finds where ``other`` is to be cut to match, so memory grows with the lines only.
    """
    found = set()
    parts = [(0, len(lines), 0, len(other))]
    while parts:
        start, end, first, last = parts.pop()
        while start < end and first < last and lines[start] == other[first]:
            found.add(start)
            start, first = start + 1, first + 1
        while start < end and first < last and lines[end - 1] == other[last - 1]:
            end, last = end - 1, last - 1
            found.add(end)
        if start == end or first == last:
            continue
        if end - start == 1:
            if lines[start] in other[first:last]:
                found.add(start)
            continue
        middle = (start + end) // 2
        ahead = _common_lengths(lines[start:middle], other[first:last])
        behind = _common_lengths(lines[middle:end][::-1], other[first:last][::-1])[::-1]
        cut = first + max(range(len(ahead)), key=lambda i: ahead[i] + behind[i])
        parts += [(start, middle, first, cut), (middle, end, cut, last)]
    return found


def _agreement(one: str, other: str) -> int:
    return next((i for i, (a, b) in enumerate(zip(one, other, strict=False)) if a != b), min(len(one), len(other)))


def _main_text(lines: list[tuple[str, bool]], other: list[tuple[str, bool]] | None) -> str:
    outside = [i for i, (_, inside) in enumerate(lines) if not inside]
    frame = shared_lines([lines[i][0] for i in outside], [line for line, inside in other if not inside]) if other else ()
    deleted = {outside[i] for i in frame}
    return "\n".join(line for i, (line, _) in enumerate(lines) if i not in deleted)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and the main text of every page; the text is empty where a page has none.

    Takes page_id, url and html and ignores other columns. Null html counts as empty and null URLs as one
    host without paths. A page alone on its host, or there with copies only, is compared with nothing. Hosts
    may be of any size: pages are dealt by URL ranges, and the first and last text of a range have one
    neighbour to choose from. If a range starts or ends with a single text of a host, that text counts as alone.
    """

    def texts(rows: Iterable[dict]) -> Iterator[tuple[int, str | None, str]]:
        def done(copies, earlier, now, later):
            near = [one for one in (earlier, later) if one and one[0] == now[0]]
            found = {}  # copies have one text for each neighbour
            for page_id, url, path in copies:
                other = max(near, key=lambda one: _agreement(one[1], path), default=None)
                if id(other) not in found:
                    found[id(other)] = _main_text(now[2], other and other[2])
                yield page_id, url, found[id(other)]

        earlier = now = None  # (host, path, lines)
        copies = []
        for row in rows:
            later = (row["host"], row["path"], page_lines(row["html"]))
            if now and (now[0], now[2]) != (later[0], later[2]):
                yield from done(copies, earlier, now, later)
                earlier, copies = now, []
            now = later
            copies.append((row["page_id"], row["url"], row["path"]))
        if now:
            yield from done(copies, earlier, now, None)

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table(rows):
            return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
                zip(*rows, strict=True), (pa.int64(), pa.string(), pa.string()), strict=True)], ["page_id", "url", "text"])

        rows, size = [], 0
        for row in texts(row for batch in chunks(batches, "html") for row in batch.to_pylist()):
            rows.append(row)
            size += len(row[2]) + ROW_BYTES
            if size >= CHUNK_BYTES:
                yield table(rows)
                rows, size = [], 0
        if rows:
            yield table(rows)

    address = F.regexp_replace(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://|[?#].*$", "")
    host = F.lower(F.substring_index(address, "/", 1))
    parts = min(int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")), pages.count() // LEAST_PAGES + 1)
    return (pages.select("page_id", "url", "html", host.alias("host"), F.regexp_replace(address, r"^[^/]*", "").alias("path"))
            .repartitionByRange(parts, "host", "path", "page_id").sortWithinPartitions("host", "path", "page_id")
            .mapInArrow(extract, "page_id long, url string, text string"))
