"""Parse an HTML page into text blocks and select the blocks that make up its article."""

import re
import zlib
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Tags grouped by HTML semantics.
_INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt "
    "ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = set("area base br col embed hr input link meta param source track".split())
_HIDDEN_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_DOCUMENT_TAGS = {"html", "head", "body"}
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_SIBLING_CLOSED_TAGS = {"li", "dt", "dd", "td", "th", "tr"}
_PASSAGE_TAGS = {
    "blockquote",
    "dd",
    "dl",
    "dt",
    "li",
    "ol",
    "p",
    "pre",
    "ul",
    *_HEADING_TAGS,
}
_CONTAINER_TAGS = {"center", "div", "section"}
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}

# Words in a class, id or role that commonly indicate boilerplate.
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share sidebar "
    "social sponsor sponsored subscribe widget".split()
)
# A name with one of these words describes a layout or a topic, as in `has-sidebar`.
_QUALIFIERS = {"category", "has", "no", "tag", "with", "without"}
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# Bit flags that classify a block or element. `FURNITURE` marks boilerplate detected from markup.
FURNITURE, LINKS, HEADLINE, PASSAGE, BOX, ARTICLE, MAIN = (2**bit for bit in range(7))

# Score multiplier for text in the same container as the headline when selecting the article.
_HEADED_WEIGHT = 3

# Repetition levels: a block appears on hardly any, some, most or nearly all of its host's pages.
UNIQUE, RECURRING, COMMON, UBIQUITOUS = range(4)


@dataclass
class Page:
    """A parsed page, stored as parallel lists of block and element properties.

    Block `b` has text `texts[b]` and flags `flags[b]`, and is a direct child of `elements[b]`.
    Elements are numbered in document order, with 0 as the root. Element `e` has parent `parents[e]`
    and flags `kinds[e]`, and `paths[e]` is a hash of the tags and classes on its DOM path.
    """

    texts: list[str]
    flags: list[int]
    elements: list[int]
    parents: list[int]
    kinds: list[int]
    paths: list[int]


def parse_page(html: str) -> Page:
    """Parse possibly malformed HTML into visible text blocks, decoding character references."""
    parser = _BlockParser()
    # HTMLParser raises an error on unknown marked sections, whereas browsers skip them.
    parser.feed(html.replace("<![", "<! ["))
    return parser.finish()


def find_article_blocks(page: Page, repetition_levels: list[int]) -> list[int]:
    """Return the article's block indices, given each block's repetition level on the host.

    The article is the `article` element, or else the smallest element, enclosing the paragraphs
    with the most text below `COMMON`. Articles can share passages, so these paragraphs and the
    headline are dropped only if `UBIQUITOUS`. Blocks directly in a generic container are dropped
    at `RECURRING` or above, and all others at `COMMON` or above. Repeated blocks are kept if they
    make up most of the text in an `article` element or if nothing else would remain, since the
    article itself was then published many times.
    """
    content = [block for block, flags in enumerate(page.flags) if not flags & FURNITURE]
    for region in (ARTICLE, MAIN, 0):
        region_blocks = [
            block for block in content if page.flags[block] & region == region
        ]
        if prose := [block for block in region_blocks if not page.flags[block] & LINKS]:
            break
    else:
        return []

    uncommon = [block for block in prose if repetition_levels[block] < COMMON]
    container, paragraph_path = _find_container(page, uncommon or prose)
    subtree = {container}
    for element in range(container + 1, len(page.parents)):
        if page.parents[element] in subtree:
            subtree.add(element)
    is_article = page.kinds[container] & ARTICLE
    blocks = [
        block
        for block in (region_blocks if is_article else prose)
        if page.elements[block] in subtree
    ]

    def is_boilerplate(block: int) -> bool:
        element = page.elements[block]
        if page.paths[element] == paragraph_path or page.flags[block] & HEADLINE:
            return repetition_levels[block] >= UBIQUITOUS
        return repetition_levels[block] >= (
            RECURRING if page.kinds[element] & BOX else COMMON
        )

    filtered = [block for block in blocks if not is_boilerplate(block)]
    if filtered and not (
        is_article
        and 2 * _total_text_length(page, filtered) < _total_text_length(page, blocks)
    ):
        blocks = filtered
    if is_article or any(page.flags[block] & HEADLINE for block in blocks):
        return blocks
    headlines = [
        block
        for block in uncommon
        if block < blocks[0] and page.flags[block] & HEADLINE
    ]
    return headlines[-1:] + blocks


def _total_text_length(page: Page, blocks: list[int]) -> int:
    return sum(len(page.texts[block]) for block in blocks)


def _find_container(page: Page, blocks: list[int]) -> tuple[int, int]:
    """Return the article's container element and the path hash of its paragraphs.

    Blocks are grouped by container and path, and scored by weighted text length. The result is the
    `article` enclosing the best group, or else the lowest common ancestor of all groups with the
    same container and block paths.
    """
    block_counts = Counter(page.elements)
    # Assign single-block elements, paragraphs and list items to their enclosing container.
    containers = list(range(len(page.parents)))
    for element, parent in enumerate(page.parents):
        if page.kinds[element] & PASSAGE:
            containers[element] = (
                containers[parent] if page.kinds[parent] & PASSAGE else parent
            )
        elif block_counts[element] == 1 and not page.kinds[element] & ARTICLE:
            containers[element] = parent

    headline_containers = {
        containers[page.elements[block]]
        for block in blocks
        if page.flags[block] & HEADLINE
    }
    scores = Counter()
    for block in blocks:
        container, path = (
            containers[page.elements[block]],
            page.paths[page.elements[block]],
        )
        beside_headline = (
            container in headline_containers and not page.flags[block] & HEADLINE
        )
        scores[container, path] += len(page.texts[block]) * (
            _HEADED_WEIGHT if beside_headline else 1
        )
    best, path = max(scores, key=scores.get)

    ancestor = best
    while ancestor and not page.kinds[ancestor] & ARTICLE:
        ancestor = page.parents[ancestor]
    if ancestor:
        return ancestor, path
    matches = [
        candidate
        for candidate, block_path in scores
        if (page.paths[candidate], block_path) == (page.paths[best], path)
    ]
    first, last = min(matches), max(matches)
    while first != last:
        first, last = min(first, last), page.parents[max(first, last)]
    return first, path


def _classify_element(tag: str, attributes: dict[str, str | None]) -> int:
    if tag == "main" or attributes.get("role") == "main":
        return MAIN
    names = " ".join(
        attributes.get(name) or "" for name in ("class", "id", "role")
    ).split()
    for name in names:
        words = {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}
        if words & _BOILERPLATE_WORDS and not words & _QUALIFIERS:
            return FURNITURE
    hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style") or ""
    )
    if tag in _BOILERPLATE_TAGS or hidden:
        return FURNITURE
    if tag in _CONTAINER_TAGS:
        return BOX
    return {"article": ARTICLE, "h1": HEADLINE}.get(tag, 0) | (
        PASSAGE if tag in _PASSAGE_TAGS else 0
    )


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.page = Page([], [], [], [0], [0], [0])
        self.open: list[tuple[str, int]] = [("", 0)]
        self.open_tags: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.unshown = self.link_length = 0
        self.in_link = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.in_link = "href" in dict(attrs)
        if tag in _INLINE_TAGS or tag in _DOCUMENT_TAGS:
            return
        if tag not in _HIDDEN_TAGS:
            self._end_block()
            if tag in _VOID_TAGS:
                return
            innermost = self.open[-1][0]
            if innermost == "p" or innermost == tag and tag in _SIBLING_CLOSED_TAGS:
                self.handle_endtag(innermost)

        page = self.page
        parent = self.open[-1][1]
        attributes = dict(attrs)
        path_segment = f"{tag}.{attributes.get('class') or ''}".encode().translate(
            None, b"0123456789"
        )
        self.open.append((tag, len(page.parents)))
        self.open_tags[tag] += 1
        self.unshown += tag in _HIDDEN_TAGS
        page.parents.append(parent)
        page.kinds.append(_classify_element(tag, attributes))
        page.paths.append(zlib.crc32(path_segment, page.paths[parent]) >> 1)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        if tag in _INLINE_TAGS:
            return
        if tag not in _HIDDEN_TAGS:
            self._end_block()
        if tag in _HEADING_TAGS and self.open[-1][0] in _HEADING_TAGS:
            tag = self.open[-1][0]
        open_count = self.open_tags[tag]
        while open_count and self.open_tags[tag] == open_count:
            closed_tag, _ = self.open.pop()
            self.open_tags[closed_tag] -= 1
            self.unshown -= closed_tag in _HIDDEN_TAGS
            self.in_link = self.in_link and closed_tag in _HIDDEN_TAGS

    def handle_data(self, data: str) -> None:
        if not self.unshown:
            self.pieces.append(data)
            self.link_length += len(data.strip()) * self.in_link

    def finish(self) -> Page:
        """Finish parsing and propagate each element's flags to the blocks it contains."""
        # close() would emit a truncated trailing tag or comment as text.
        if not self.rawdata.startswith("<"):
            self.close()
        self.unshown = 0
        self._end_block()
        page = self.page
        inherited = page.kinds.copy()
        for element, parent in enumerate(page.parents):
            inherited[element] |= inherited[parent]
        # Elements containing the main region or an article's headline are never boilerplate,
        # regardless of their tag or attributes.
        protected = {
            element
            for element, kind in enumerate(page.kinds)
            if kind & MAIN or kind & HEADLINE and inherited[element] & ARTICLE
        }
        for element in reversed(range(len(page.parents))):
            if element in protected:
                protected.add(page.parents[element])
        for element, parent in enumerate(page.parents):
            own_flags = (
                page.kinds[element] & ~FURNITURE
                if element in protected
                else page.kinds[element]
            )
            inherited[element] = own_flags | inherited[parent]
        page.flags = [
            flags | inherited[element]
            for flags, element in zip(page.flags, page.elements)
        ]
        return page

    def _end_block(self) -> None:
        if self.pieces and not self.unshown:
            if text := " ".join("".join(self.pieces).split()):
                self.page.texts.append(text)
                self.page.flags.append(LINKS if 2 * self.link_length > len(text) else 0)
                self.page.elements.append(self.open[-1][1])
            self.pieces, self.link_length = [], 0
