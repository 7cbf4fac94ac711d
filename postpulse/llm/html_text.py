"""Main text of web pages, found by tag-path ratios.

A page is read as a sequence of text blocks, each with the path of elements
from the root down to it.  All blocks on one path are judged together: a path's
text ratio is its characters per block, its punctuation ratio its marks per
block.  Articles have long, punctuated blocks; menus and labels do not.  The two
ratios are smoothed along the page, so that a path amid running text gains from
it, then multiplied, and paths far below the best one are left out.  Judging
paths keeps the one-word paragraph of an article, which a test of single blocks
would lose.

What HTML itself or an element's class, id or role calls something else (menus,
adverts, notices, forms, reader comments ...) is no candidate.  Such a name can also
be that of a wrapper around the article: an element inside which most of the page's
running text lies stays.  Comments may outweigh an article, so an element named
after them stays only if it holds the main heading too.

Where a page marks its main part with ``article`` or ``main``, and the best path is
in it, only that part is read, and a path in it is left out only if it is far below
the best and mostly links.  Elsewhere the paths near the best one show which element
contains the article.  All of that element stays but paths of mostly links.

A null or empty page, and one without an article, give an empty text.  Markup
may be broken or cut off.  Pages of any length are read whole, and repeated rows alike.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure"
    " footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option p pre search"
    " section summary table tbody td tfoot th thead tr ul".split()
)
NEVER_TEXT = set(
    "applet aside audio button canvas datalist dialog embed footer frameset head iframe input menu"
    " nav noframes noscript object option script search select style svg template textarea title video".split()
)
#: Parts of a class, id or role that name what is not the article.
NOT_ARTICLE = set(
    "ad ads advert adverts advertisement advertising adsense alert banner breadcrumb breadcrumbs byline captcha comment"
    " comments consent contentinfo cookie cookies dialog disclaimer discussion disqus feedback footer gdpr login menu"
    " modal nav navbar navigation newsletter notice notices notification overlay pager pagination paywall popup promo"
    " promoted promotion recommended related replies reply respond search share sharing sidebar signup skip social"
    " sponsor sponsored sponsors subscribe subscription toolbar trackbacks widget".split()
)
#: Those of them that name texts which may be longer than the article, and those that an ``article`` may be.
LONG_PARTS = set("comment comments discussion disqus feedback recommended related replies reply respond trackbacks".split())
OTHER_ARTICLES = LONG_PARTS | set("ad ads advert adverts advertisement promo promoted promotion sponsored".split())
#: What follows these in a name is a feature of the element, not the element.
NEGATED = {"has", "no", "with", "without"}
#: Names that begin so tell what an article is about.
TOPICS = {"category", "tag"}
#: Stands for the name of a part of an article that tells what the part is about.
TOPIC = "topic"
#: Words of a name that say only where or how large an element is, or that it holds something.
PLACES = set(
    "above area bar below body bottom box buttons card column container content cta frame group holder inline inner item items"
    " label left link links list main message module now outer panel right row section slot text this title top unit us wrap wrapper".split()
)
#: Elements that end when another of their kind begins.
ENDS_ITSELF = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Elements that are a part of a text, not what contains it.
PARAGRAPHS = set("blockquote dd dt h1 h2 h3 h4 h5 h6 li p pre".split())
MARKS = re.compile(r"[.,;:!?¿¡…。，、；：！？]")
SPACE = re.compile(r"\s+")
#: Pages whose texts leave a task together.
ROWS = 256
#: Weights of a block and its neighbours in smoothing; share of the best path's score that a path needs.
SMOOTHING, LEAST_SHARE = np.array([0.25, 0.5, 0.25]), 0.05
#: Share of the page's running text that makes an element a wrapper of the article.
MOST = 0.75


def _is_never_text(tag: str, attributes: dict[str, str | None], in_main: bool) -> bool:
    if tag in NEVER_TEXT or (tag == "header" and not in_main) or "hidden" in attributes:
        return True
    return "style" in attributes and bool(re.search(r"display\s*:\s*none", attributes["style"] or "", re.I))


def _names_a_topic(parts: list[str]) -> bool:
    """Whether a name such as ``notice-period`` or ``menu-of-the-day`` is about something, not for it."""
    parts = [part for part in parts if len(part) > 1 and part not in PLACES]
    return bool(parts) and parts[-1] not in NOT_ARTICLE and LONG_PARTS.isdisjoint(parts) and parts[0] not in ("ad", "ads")


def _other_names(tag: str, attributes: dict[str, str | None], in_main: bool) -> set[str]:
    """What the element is called that is not the article."""
    if tag in ("form", "fieldset"):
        return {tag}
    if tag in ("html", "body", "main") or not attributes:
        return set()
    found = set()
    for name in " ".join(attributes.get(k) or "" for k in ("class", "id", "role")).split():
        parts = re.sub(r"([a-z])([A-Z])", r"\1-\2", name).lower()
        parts = re.split(r"[^a-z]+", parts)
        if parts[0] in TOPICS and len(parts) > 1:
            continue
        if not NEGATED.isdisjoint(parts):
            parts = parts[: min(parts.index(x) for x in NEGATED.intersection(parts))]
        named = NOT_ARTICLE.intersection(parts)
        found |= {TOPIC} if named and in_main and _names_a_topic(parts) else named
        if "header" in parts and not in_main:
            found.add("header")
    return found & OTHER_ARTICLES if tag == "article" else found


class _Blocks(HTMLParser):
    """Collects ``(path, text, characters in links, in a marked main part, element)`` for each block of text.

    Elements that hold blocks are numbered as they open, and so are their paths; 0 is the page.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[int, str, int, bool, int]] = []
        self.open: list[tuple[str, int, bool, bool, bool, int]] = []  # tag, path, in a link, left out, in the main part, element
        self.opened: Counter[str] = Counter()
        self.paths: dict[tuple[int, str], int] = {(-1, ""): 0}  # by the path around and the element's name
        self.parents = [0]
        self.others: dict[int, set[str]] = {}  # elements by what they are called that is not the article
        self.headings: set[int] = set()
        self.text: list[str] = []
        self.linked = 0

    def updatepos(self, i: int, j: int) -> int:
        """Positions by line, which nothing here asks for, are not kept."""
        return j

    def end_block(self) -> None:
        if text := SPACE.sub(" ", "".join(self.text)).strip():
            path, _, _, *place = self.open[-1][1:] if self.open else (0, False, False, False, 0)
            self.blocks.append((path, text, self.linked, *place))
        self.text, self.linked = [], 0

    def close_from(self, index: int) -> None:
        if any(tag in BLOCKS for tag, *_ in self.open[index:]):
            self.end_block()
        self.opened.subtract(tag for tag, *_ in self.open[index:])
        del self.open[index:]

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self.end_block()
            # An open paragraph ends at any block, the others at the next of their kind in the same list or table.
            for i in range(len(self.open) - 1, -1, -1):
                seen = self.open[i][0]
                if seen == "p" or seen in ENDS_ITSELF.get(tag, ()):
                    self.close_from(i)
                    break
                if seen in BLOCKS and not (tag == "tr" and seen in ("td", "th")):
                    break
        elif tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        path, linked, out, in_main, element = self.open[-1][1:] if self.open else (0, False, False, False, 0)
        attributes = dict(attrs)
        name = ".".join([tag, *(attributes.get("class") or "").split()[:1]])
        out = out or _is_never_text(tag, attributes, in_main)
        others = set() if out else _other_names(tag, attributes, in_main)
        if tag in BLOCKS:
            path = self.paths.setdefault((path, name), len(self.paths))
        if tag in BLOCKS and not out:
            self.parents.append(element)
            element = len(self.parents) - 1
            if others:
                self.others[element] = others
            if tag == "h1":
                self.headings.add(element)
        out = out or bool(others - {TOPIC}) and tag not in BLOCKS
        self.opened[tag] += 1
        self.open.append((tag, path, linked or tag == "a", out, in_main or tag in ("article", "main"), element))

    def handle_endtag(self, tag):
        if not self.opened[tag]:
            return
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                self.close_from(i)
                return
            if self.open[i][0] in BLOCKS and tag not in BLOCKS:
                return

    def handle_data(self, data):
        if not (self.open and self.open[-1][3]):
            self.text.append(data)
            self.linked += len(data.strip()) * bool(self.open and self.open[-1][2])

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Marked sections are not text, whatever they are called; as in browsers they end at the next ``>``."""
        return self.rawdata.find(">", i) + 1 or -1

    def candidates(self) -> list[tuple[int, str, int, bool, int]]:
        """The blocks outside elements that are called something else, unless those wrap the article."""
        if not self.others:
            return self.blocks
        running, inside = [0] * len(self.parents), [0] * len(self.parents)
        unlinked = [0] * len(self.parents)
        for _, text, linked, _, element in self.blocks:
            unlinked[element] += len(text) - 2 * linked
            if 2 * linked < len(text) and MARKS.search(text):
                running[element] += len(text)
        headed, left_out = set(self.headings), set()
        for element in range(len(self.parents) - 1, 0, -1):
            parent = self.parents[element]
            unlinked[parent] += unlinked[element]
            if self.others.get(element) == {TOPIC} and unlinked[element] > 0:
                del self.others[element]
            if element in headed:
                headed.add(parent)
            elif not LONG_PARTS.isdisjoint(self.others.get(element, ())):
                left_out.add(element)
                continue
            inside[parent] += running[element] + inside[element]
        least = MOST * (running[0] + inside[0])
        for element in range(1, len(self.parents)):
            if self.parents[element] in left_out or element in self.others and (not inside[element] or inside[element] < least):
                left_out.add(element)
        return [block for block in self.blocks if block[4] not in left_out]


def path_scores(blocks: list[tuple[int, str, int, bool, int]]) -> dict[int, float]:
    """Each path's smoothed and fused text and punctuation ratio."""
    total = defaultdict(lambda: np.zeros(3))
    for path, text, *_ in blocks:
        total[path] += (1, len(text), len(MARKS.findall(text)))
    ratios = np.array([total[path][1:] / total[path][0] for path, *_ in blocks])
    around = np.pad(ratios, ((1, 1), (0, 0)), mode="edge")
    smooth = sum(weight * around[i : i + len(ratios)] for i, weight in enumerate(SMOOTHING))
    fused = smooth[:, 0] * (1 + smooth[:, 1])
    scores = defaultdict(float)
    for (path, *_), score in zip(blocks, fused, strict=True):
        scores[path] += score / total[path][0]
    return scores


def _container(page: _Blocks, blocks: list[tuple[int, str, int, bool, int]], near: set, best: int) -> set[int]:
    """The elements inside the one that contains the article, and itself.

    It is the outermost one around the longest block of the best path that adds more
    text of paths ``near`` the best than text in links to the element that the block is a paragraph of.
    """
    parents, names = page.parents, {path: name for (_, name), path in page.paths.items()}
    running, links = [0] * len(parents), [0] * len(parents)
    for path, text, linked, _, element in blocks:
        running[element] += len(text) * (path in near)
        links[element] += linked
    for element in range(len(parents) - 1, 0, -1):
        running[parents[element]] += running[element]
        links[parents[element]] += links[element]
    longest = max((block for block in blocks if block[0] == best), key=lambda block: len(block[1]))
    start = at = found = parents[longest[4]] if names[best].split(".")[0] in PARAGRAPHS else longest[4]
    while at:
        at = parents[at]
        if running[at] - running[start] > links[at] - links[start]:
            found = at
    inside = {found}
    for element in range(found + 1, len(parents)):
        if parents[element] in inside:
            inside.add(element)
    return inside


def main_text(html: str | None) -> str:
    """The blocks of the page's article, one a line."""
    page = _Blocks()
    page.feed(html or "")
    page.close()
    page.end_block()
    blocks = page.candidates()
    if not blocks:
        return ""
    scores = path_scores(blocks)
    best = max(scores, key=scores.get)
    marked = any(path == best and in_main for path, _, _, in_main, _ in blocks)
    if marked and not all(block[3] for block in blocks):
        blocks = [block for block in blocks if block[3]]
        scores = path_scores(blocks)
        best = max(scores, key=scores.get)
    links, length = defaultdict(int), defaultdict(int)
    for path, text, linked, *_ in blocks:
        links[path] += linked
        length[path] += len(text)
    running = {path for path in scores if 2 * links[path] < length[path]}
    near = {path for path, score in scores.items() if score >= LEAST_SHARE * scores[best]}
    if marked:
        return "\n".join(text for path, text, *_ in blocks if path in running or path in near)
    around = {path: parent for (parent, _), path in page.paths.items()}
    near = {path for path in running if path in near or around[path] == around[best]}
    inside = _container(page, blocks, near, best)
    # An ``article`` elsewhere on the page is another one, such as a teaser.
    return "\n".join(
        text for path, text, _, in_main, element in blocks if path in running and (element in inside or path in near and not in_main)
    )


def main_texts(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with the column ``html`` replaced by the ``text`` of its article, and so is a column of that name."""
    kept = [field for field in pages.schema if field.name not in (html, text)]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                rows = batch.slice(start, ROWS)
                texts = pa.array([main_text(page.as_py()) for page in rows[html]], pa.string())
                yield pa.RecordBatch.from_arrays([*(rows[f.name] for f in kept), texts], [*(f.name for f in kept), text])

    return pages.mapInArrow(extract, StructType([*kept, StructField(text, StringType())]))
