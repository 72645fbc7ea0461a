"""Extract the main content of web pages using text-to-tag ratios (Weninger et al., 2010).

Events from the standard library's HTML parser are accumulated into one line per block, without
building a DOM. Per-line text-to-tag ratios are smoothed with a Gaussian kernel and clustered into
high and low density. The high-density lines determine which regions are returned.

Semantic markup only weights the ratios. Text inside an article is upweighted, while link lists,
elements marked as boilerplate, and sections outside the main content are heavily penalized.
A potential wrapper, such as a form, is not penalized when it encloses the page's main content.
"""

import re
from collections import Counter
from collections.abc import Hashable, Sequence
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from patronkit.llm.batches import map_texts

FEED_CHUNK_SIZE = 1 << 16
SMOOTHING_LINES = 1.0
# Clipping bounds: any text gets at least the minimum, and a line at the maximum is clearly prose.
RATIO_RANGE = 1, 200
# A page has no high-density cluster unless some weighted ratio reaches this threshold.
MIN_DENSE_RATIO = 0.5
ARTICLE_WEIGHT = 2
BOILERPLATE_WEIGHT = 1 / 256
# When locating the main content, a title multiplies the score by this and a wrapper divides it.
TITLE_WEIGHT = 8

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINERS = frozenset("article aside body div footer form main nav td".split())
BLOCKS = (
    HEADINGS
    | CONTAINERS
    | frozenset(
        """address blockquote caption center dd details dialog dl dt fieldset figcaption figure head
    header hgroup hr html li menu ol p pre section summary table tbody tfoot th thead tr
    ul""".split()
    )
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
SKIPPED_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
# Keywords in class names, ids and roles that commonly indicate boilerplate.
BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement adverts breadcrumb breadcrumbs comment comments
    contentinfo cookie cookies footer masthead nav navbar newsletter pager pagination popup promo
    signup sponsored subscribe toolbar""".split()
)
# These can also be topics, as in "social-history", so they match only as a name's last noun.
AMBIGUOUS_BOILERPLATE_WORDS = frozenset(
    """advertising alert banner complementary consent copyright dialog gdpr menu modal navigation
    notice related replies reply share sharing social sponsor""".split()
)
# Words that describe only an element's layout or position.
LAYOUT_WORDS = frozenset(
    """area articles bar block body bottom box buttons container content icons info inner item items
    left links list main media message overlay panel posts primary right section stories text this
    tools top warning wrap wrapper""".split()
)
# Boilerplate keywords that also often appear on the element wrapping the main content.
WRAPPER_WORDS = frozenset(["sidebar", "widget"])
# A class such as "has-sidebar" or "tag-social" describes the content and is not boilerplate.
QUALIFIERS = frozenset("category has no tag with without".split())

# Blocks implicitly closed by a start tag. Any block closes a paragraph, a heading or the head.
_ALWAYS_AUTO_CLOSED = HEADINGS | {"head", "p"}
_AUTO_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_BYLINE_BLOCKS = CONTAINERS - {"td"} | {"address", "header"}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_UNFINISHED_MARKUP = re.compile(r"<[A-Za-z/!?]")
_LONG_NUMERIC_CHARREF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_KERNEL_RADIUS = 3
_KERNEL = np.exp(
    -0.5 * (np.arange(-_KERNEL_RADIUS, _KERNEL_RADIUS + 1) / SMOOTHING_LINES) ** 2
)


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add a ``text`` column with each page's main content, one block per line in document order.

    Character references are decoded and whitespace within a block is collapsed. Null pages and
    pages without dense text yield an empty string. Malformed HTML is parsed on a best-effort basis.
    Rows are processed independently, so duplicates are preserved. An existing ``text`` column is
    replaced. Long pages are not truncated, equally dense regions are all kept, and empty input
    produces empty output.
    """
    extracted = map_texts(
        html, lambda batch: list(map(main_text, batch.to_pylist())), "string"
    )
    return pages.withColumn("text", extracted)


def main_text(html: str) -> str:
    """Extract the main content from a single HTML page."""
    # Truncate numeric references: eight digits already exceed Unicode, and thousands fail to parse.
    html, parser = _LONG_NUMERIC_CHARREF.sub(r"&#\1", html), _LineParser()
    for start in range(0, len(html), FEED_CHUNK_SIZE):
        parser.feed(html[start : start + FEED_CHUNK_SIZE])
    parser.close()
    return "\n".join(
        line.text
        for line in _select_content_lines(parser.lines, parser.boxes, parser.furniture)
    )


def dense_lines(ratios: np.ndarray) -> np.ndarray:
    """Return a mask of the lines in the high-density cluster of smoothed ratios.

    Square roots stop one huge paragraph from dominating. Scores are capped at their unsmoothed
    value, so a menu is not selected just for being next to the article. Clustering is 2-means with
    the lower centroid fixed at zero, which puts the threshold at half the upper centroid.
    """
    sqrt_ratios = np.sqrt(ratios)
    smoothed = np.convolve(sqrt_ratios, _KERNEL / _KERNEL.sum())[
        _KERNEL_RADIUS:-_KERNEL_RADIUS
    ]
    scores = np.minimum(sqrt_ratios, smoothed)
    is_dense = ratios >= MIN_DENSE_RATIO
    while is_dense.any() and scores[is_dense].min() < (
        threshold := scores[is_dense].mean() / 2
    ):
        is_dense &= scores >= threshold
    return is_dense


class _ParserContext(NamedTuple):
    """The parser's position in the document. Elements get IDs in opening order; 0 means none.

    ``container``, ``article`` and ``furniture`` (boilerplate) identify the innermost such elements.
    ``is_aside`` marks links and inline boilerplate, which count as markup but stay in their line.
    """

    tag: str = ""
    block: str = ""
    container: int = 0
    article: int = 0
    furniture: int = 0
    is_aside: bool = False
    is_unread: bool = False


class _Line(NamedTuple):
    text: str
    aside_length: int
    tags: int
    place: _ParserContext

    @property
    def is_menu(self) -> bool:
        is_prose = self.place.block in ("p", "pre") or self.place.block in HEADINGS
        return 2 * self.aside_length > len(self.text) and not is_prose

    @property
    def ratio(self) -> float:
        return (len(self.text) - self.aside_length) / max(self.tags, 1)


class _BoilerplateElement(NamedTuple):
    """An element marked as boilerplate, with the ID of its nearest boilerplate ancestor."""

    outer: int
    may_wrap: bool


@dataclass(slots=True)
class _Container:
    """A container element with CSS class ``name``, spanning the lines in ``[start, stop)``."""

    tag: str = ""
    name: str | None = None
    parent: int = 0
    start: int = 0
    stop: int = 0


def _select_content_lines(
    lines: Sequence[_Line],
    containers: dict[int, _Container],
    furniture: dict[int, _BoilerplateElement],
) -> list[_Line]:
    """Select the title, every region with a dense line, and the unpenalized lines between them."""
    if not lines:
        return []
    weights = [ARTICLE_WEIGHT if line.place.article else 1 for line in lines]
    ratios = np.clip([line.ratio for line in lines], *RATIO_RANGE) * weights
    wrappers = _find_wrappers(lines, containers, furniture)
    is_penalized = np.array(
        [line.is_menu or line.place.furniture not in wrappers for line in lines]
    )

    # The first clustering pass locates the article so that lines outside it can be penalized.
    is_dense = dense_lines(np.where(is_penalized, BOILERPLATE_WEIGHT, 1) * ratios)
    if not is_dense.any():
        return []
    regions = _regions(lines, containers)
    title_index, is_outside = _find_article_bounds(
        lines, containers, regions, is_dense, is_penalized
    )
    if (is_outside & ~is_penalized).any():
        is_penalized |= is_outside
        is_dense = dense_lines(np.where(is_penalized, BOILERPLATE_WEIGHT, 1) * ratios)

    dense_regions = {region for i in np.flatnonzero(is_dense) for region in regions[i]}
    candidates = np.flatnonzero(is_dense | ~is_penalized)
    content_indices = [
        title_index,
        *(i for i in candidates if not dense_regions.isdisjoint(regions[i])),
    ]
    first = min(content_indices)
    last = max(content_indices)
    return [lines[i] for i in candidates if first <= i <= last]


def _title_tag(lines: Sequence[_Line]) -> str:
    """Return ``h1``, or the heading tag that opens the first article if the page has no ``h1``."""
    first_block = next((line.place.block for line in lines if line.place.article), "")
    has_h1 = any(line.place.block == "h1" for line in lines)
    return first_block if first_block in HEADINGS and not has_h1 else "h1"


def _find_wrappers(
    lines: Sequence[_Line],
    containers: dict[int, _Container],
    furniture: dict[int, _BoilerplateElement],
) -> set[int]:
    """Return the IDs of the page (0) and any apparent boilerplate enclosing the main content.

    An element qualifies only if it is a potential wrapper or contains a title.
    """

    def collect_ancestors(number: int, visited: set[int]) -> set[int]:
        while number not in visited:
            visited.add(number)
            number = furniture[number].outer
        return visited

    title_ancestors = {0}
    is_under_title = np.zeros(len(lines), bool)
    for context in {line.place for line in lines if line.place.block == "h1"}:
        collect_ancestors(context.furniture, title_ancestors)
        title_container = containers[context.article or context.container]
        is_under_title[title_container.start : title_container.stop] = True

    priors, scores = {0: 1.0}, Counter({0: 0.0})
    for element_id, (parent_id, may_wrap) in furniture.items():
        priors[element_id] = min(
            priors[parent_id],
            (may_wrap or element_id in title_ancestors) / TITLE_WEIGHT,
        )
    for line, has_title in zip(lines, is_under_title.tolist()):
        if line.place.block not in HEADINGS:
            weight = priors[line.place.furniture] * (TITLE_WEIGHT if has_title else 1)
            scores[line.place.furniture] += weight * (
                len(line.text) - line.aside_length
            )
    return collect_ancestors(max(scores, key=scores.get), {0})


def _regions(
    lines: Sequence[_Line], containers: dict[int, _Container]
) -> list[set[Hashable]]:
    """Return each line's region keys: its container, and its group of same-class siblings.

    A single-line container is treated as a paragraph wrapper and grouped with its siblings.
    """
    menu_containers = {line.place.container for line in lines if line.is_menu}
    region_keys: dict[int, Hashable] = {}
    wrappers = set()
    for element_id, container in containers.items():
        region_keys[element_id] = element_id
        if element_id and container.stop - container.start == 1:
            wrappers.add(element_id)
            group_by_class = (
                container.tag == "div"
                and container.name
                and container.parent not in wrappers
            )
            region_keys[element_id] = (
                (container.parent, container.name)
                if group_by_class
                else region_keys[container.parent]
            )

    def get_regions(context: _ParserContext) -> set[Hashable]:
        container = containers[context.container]
        sibling_key = (container.parent, container.name)
        is_bare_text = context.block == "div"
        if (
            is_bare_text
            and context.container in wrappers
            and container.parent not in wrappers
        ):
            return {sibling_key}
        if (
            container.name or is_bare_text
        ) and context.container not in menu_containers:
            return {region_keys[context.container], sibling_key}
        return {region_keys[context.container]}

    return [get_regions(line.place) for line in lines]


def _find_article_bounds(
    lines: Sequence[_Line],
    containers: dict[int, _Container],
    regions: Sequence[set[Hashable]],
    is_dense: np.ndarray,
    is_penalized: np.ndarray,
) -> tuple[int, np.ndarray]:
    """Return the index of the title (or first dense line) and a mask of lines outside the article.

    Lines are outside if they precede the title's container, or follow an article element that
    contains both the title and the midpoint of the dense text. Labelled sections, such as comments
    and teasers, after the article's opening container are also outside, unless that container
    holds only a lead paragraph.
    """
    weights = np.where(is_penalized, BOILERPLATE_WEIGHT, 1) * is_dense
    title_tag = _title_tag(lines)
    cumulative_length = np.cumsum(weights * [len(line.text) for line in lines])
    dense_indices = np.flatnonzero(is_dense)
    midpoint = np.searchsorted(cumulative_length, cumulative_length[-1] / 2)
    candidates = np.flatnonzero(~is_penalized[: midpoint + 1])
    title_indices = [i for i in candidates if lines[i].place.block == title_tag]
    title_index, is_outside = dense_indices[0], np.zeros(len(lines), bool)
    if title_indices:
        # Earlier titles are section headings of the article, unless isolated like a site name.
        article_regions = regions[title_indices[-1]].union(
            *(regions[i] for i in dense_indices)
        )
        title_index = next(
            i for i in title_indices if not article_regions.isdisjoint(regions[i])
        )
        is_outside[
            : containers[
                lines[title_index].place.article or lines[title_index].place.container
            ].start
        ] = True
        articles = (
            container
            for container in containers.values()
            if container.tag in ("article", "main")
        )
        stops = [
            container.stop
            for container in articles
            if container.start <= title_index and midpoint < container.stop
        ]
        is_outside[max(stops, default=len(lines)) :] = True

    body_indices = [
        i
        for i in dense_indices
        if i >= title_index and lines[i].place.block not in HEADINGS
    ] or [title_index]
    article = containers[lines[title_index].place.article]
    content_root = containers[lines[title_index].place.container]
    while (
        content_root.stop <= body_indices[0]
        or article.tag == "article"
        and content_root.stop < article.stop
    ):
        content_root = containers[content_root.parent]
    if min([midpoint, *body_indices[1:2]]) < content_root.stop:
        for container in containers.values():
            if (
                content_root.stop <= container.start < container.stop - 1
                and not is_outside[container.start]
            ):
                block = lines[container.start].place.block
                is_byline = block in _BYLINE_BLOCKS and not is_dense[container.start]
                if is_byline or container.tag == "article" and block != "p":
                    is_outside[container.start : container.stop] = True
    return title_index, is_outside


class _LineParser(HTMLParser):
    """Streaming parser that accumulates text into lines and tracks each container's line range."""

    def __init__(self) -> None:
        super().__init__()
        self.lines: list[_Line] = []
        self.boxes = {0: _Container()}
        self.furniture: dict[int, _BoilerplateElement] = {}
        self._stack = [_ParserContext()]
        self._open: Counter[str] = Counter()
        self._elements = self._tags = self._aside_length = 0
        self._parts: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS or tag == "br":
            self._end_line()
        if tag in BLOCKS:
            auto_closed = _AUTO_CLOSED_BY.get(tag, ())
            while (
                block := self._stack[-1].block
            ) in _ALWAYS_AUTO_CLOSED or block in auto_closed:
                self._leave(block)
        self._tags += 1
        if tag not in VOID_TAGS:
            self._elements += 1
            self._open[tag] += 1
            parent, attributes = self._stack[-1], dict(attrs)
            context = _child_context(parent, tag, attributes, self._elements)
            is_boilerplate, may_wrap = _classify_boilerplate(parent, tag, attributes)
            if (is_boilerplate or may_wrap) and tag in BLOCKS:
                self.furniture[self._elements] = _BoilerplateElement(
                    context.furniture, not is_boilerplate
                )
                context = context._replace(furniture=self._elements)
            elif is_boilerplate:
                context = context._replace(is_aside=True)
            self._stack.append(context)
            if self._stack[-1].container == self._elements:
                class_name = attributes.get("class")
                start = len(self.lines)
                effective_tag = "main" if attributes.get("role") == "main" else tag
                self.boxes[self._elements] = _Container(
                    effective_tag, class_name, parent.container, start
                )

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if self._open[tag]:
            self._leave(tag)

    def handle_data(self, data: str) -> None:
        context = self._stack[-1]
        if not context.is_unread:
            self._parts.append(data)
            self._aside_length += len(data.strip()) if context.is_aside else 0

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![`` as a comment, as browsers do; the base parser fails on unknown sections."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        if _UNFINISHED_MARKUP.match(self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_line()
        for context in self._stack:
            self.boxes[context.container].stop = len(self.lines)

    def _leave(self, tag: str) -> None:
        """Close the innermost ``tag`` and any unclosed descendants."""
        closed_tag = None
        while closed_tag != tag:
            if self._stack[-1].tag in BLOCKS:
                self._end_line()
            self.boxes[self._stack[-1].container].stop = len(self.lines)
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.lines.append(
                _Line(text, self._aside_length, self._tags, self._stack[-1])
            )
            self._tags = 0
        self._parts, self._aside_length = [], 0


def _child_context(
    parent: _ParserContext, tag: str, attributes: dict[str, str | None], number: int
) -> _ParserContext:
    """Build the parser context for a newly opened element."""
    is_block = tag in BLOCKS
    is_main = tag == "main" or attributes.get("role") == "main"
    is_article = is_main or tag == "article"
    # Tables inside an article hold data; elsewhere, their cells may be used for page layout.
    is_container = (
        is_article or tag in CONTAINERS and not (tag == "td" and parent.article)
    )
    is_hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style") or "")
    )
    return _ParserContext(
        tag=tag,
        block=tag if is_block else parent.block,
        container=number if is_container else parent.container,
        article=number if is_article else parent.article,
        furniture=0 if is_main else parent.furniture,
        is_aside=parent.is_aside or (tag == "a" and "href" in attributes),
        is_unread=parent.is_unread or is_hidden or tag in SKIPPED_TAGS,
    )


def _classify_boilerplate(
    parent: _ParserContext, tag: str, attributes: dict[str, str | None]
) -> tuple[bool, bool]:
    """Return whether an element is marked as boilerplate and whether it may wrap main content."""
    words = set()
    if attributes and tag not in ("html", "body", "main"):
        names = " ".join(attributes.get(attr) or "" for attr in ("class", "id", "role"))
        words = words.union(*map(_extract_boilerplate_words, names.split()))
    is_page_header = (tag == "header" or "header" in words) and not parent.article
    is_boilerplate = (
        tag in BOILERPLATE_TAGS
        or is_page_header
        or bool(words - WRAPPER_WORDS - {"header"})
    )
    return is_boilerplate, tag == "form" or not WRAPPER_WORDS.isdisjoint(words)


def _extract_boilerplate_words(name: str) -> set[str]:
    """Return the boilerplate keywords in a single class name, id or role."""
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    if not QUALIFIERS.isdisjoint(words):
        return set()
    last_noun = [word for word in words if word not in LAYOUT_WORDS][-1:]
    keywords = {
        word for word in words if word in BOILERPLATE_WORDS or word in WRAPPER_WORDS
    }
    return keywords | {
        word
        for word in last_noun
        if word in AMBIGUOUS_BOILERPLATE_WORDS or word == "header"
    }
