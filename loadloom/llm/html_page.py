"""Parse an HTML page into an element tree and text blocks, mark boilerplate and score content containers.

The parser runs in linear time and tolerates missing or unmatched end tags and truncated pages.
"""

import re
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator
from html import unescape
from operator import attrgetter

import xxhash


def _names(text: str) -> frozenset[str]:
    return frozenset(text.split())


_CONTAINER_TAGS = _names("article body center div form html main section td")
_HEADING_TAGS = _names("h1 h2 h3 h4 h5 h6")
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | _HEADING_TAGS
    | _names(
        "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer header hgroup hr "
        "legend li menu nav ol p pre summary table tbody tfoot th thead tr ul"
    )
)
_VOID_TAGS = _names(
    "area base br col embed head hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = _names("iframe noembed noframes noscript script style textarea title")
_CONTEXT_TAGS = _HEADING_TAGS | _names("a article header main")
# Maps a start tag to the open tags that it implicitly closes.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_TAGS |= {"tr": {"td", "th", "tr"}} | dict.fromkeys(
    _HEADING_TAGS, _HEADING_TAGS
)

# Boilerplate around an article is detected by tag, ARIA role, or a keyword in its class or id.
_BOILERPLATE_TAGS = _names(
    "aside audio button canvas dialog footer form header label menu nav object select svg template video"
)
_BOILERPLATE_ROLES = _names(
    "alert banner complementary contentinfo dialog form menu menubar navigation search"
)
_BOILERPLATE_KEYWORDS = _names(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment commentlist comments "
    "consent cookie cookies copyright disclaimer footer gdpr header masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo related replies reply share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar topbar widget"
)
# A class containing one of these words describes an element's features or topic rather than its role.
_MODIFIER_KEYWORDS = _names("category has no tag with without")
_ARTICLE_KEYWORDS = _names("article content entry post story")

# Fraction of an element's score that propagates to a generic parent container.
_WRAPPER_RATIO = 0.7
# Maximum factor by which the text may grow when a container is expanded to include an adjacent title.
_TITLE_TOLERANCE = 1.1
# Maximum fraction of a container's text that can be treated as boxes rather than article content.
_BOX_RATIO = 0.25
_MENU_TAGS = _names("div ol p section td ul")
_MENU_LINKS, _MENU_LINK_SHARE = 3, 0.8
_MAX_DISPLAYED_PATH_SEGMENTS = 12
_END_OF_BLOCK = (None, None)

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_SERIAL_NUMBER_PATTERN = re.compile(r"\d{3,}")
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")


class Element:
    """An HTML element with subtree totals. ``path`` is the hash of its normalised path segments from the root."""

    def __init__(
        self,
        tag: str,
        segment: str,
        parent: "Element | None",
        is_boilerplate: bool,
        first_piece: int,
    ):
        self.tag = tag
        self.step = segment
        self.parent = parent
        self.is_furniture = is_boilerplate
        self.path = xxhash.xxh3_64_intdigest(segment, parent.path) >> 1 if parent else 0
        self.first_piece = self.end_piece = first_piece
        self.within = parent.within if parent else frozenset()
        if tag in _CONTEXT_TAGS:
            self.within |= {tag}
        self.has_title = tag in ("h1", "main")
        self.links = int(tag == "a")
        self.plain_chars = self.link_chars = self.body_chars = 0
        self.score = 0.0

    def readable_path(self) -> str:
        """Return the trailing path segments, such as ``div.page>article.post``."""
        segments, element = [], self
        while element.parent and len(segments) < _MAX_DISPLAYED_PATH_SEGMENTS:
            segments.append(element.step)
            element = element.parent
        return ">".join(reversed(segments))


class Page:
    """A parsed page. ``containers`` lists the candidate article elements in document order."""

    def __init__(self, html: str):
        parser = _PageParser()
        parser.read(html)
        self._pieces = parser.pieces
        self._elements = parser.elements
        _score_and_mark_boilerplate(self._elements)
        self.containers = [
            element
            for element in self._elements
            if element.tag in _CONTAINER_TAGS and not element.is_furniture
        ]
        self._holders: dict[int, list[Element]] = defaultdict(list)
        for container in self.containers:
            path_containers = self._holders[container.path]
            path_containers.append(container)
            if container.step == container.tag:
                path_containers[:] = [max(path_containers, key=attrgetter("score"))]

    def best_container(self) -> Element:
        """Return the highest-scoring container, expanded to include its title if that adds little other text.

        Scores are doubled within an article or main element. Ties go to an article, then the innermost container.
        """

        def sort_key(container: Element) -> tuple[float, bool]:
            return (
                container.score * (2 if container.within & {"article", "main"} else 1),
                container.tag == "article",
            )

        best = ancestor = max(reversed(self.containers), key=sort_key)
        while (
            ancestor.parent
            and ancestor.body_chars <= _TITLE_TOLERANCE * best.body_chars
        ):
            if ancestor.has_title and ancestor.tag in _CONTAINER_TAGS:
                return ancestor
            ancestor = ancestor.parent
        return best

    def text_at(self, path: int, excluded_paths: Collection[int] = ()) -> str:
        """Return the text at ``path``, one line per block, without boilerplate or the boxes at ``excluded_paths``.

        Containers without a class or id share only their position, so only the highest-scoring one is used.
        ``excluded_paths`` is ignored if it would remove more than ``_BOX_RATIO`` of the text.
        """
        containers = self._holders.get(path, ())
        full_text = self._text_of(containers)
        if not (full_text and excluded_paths):
            return full_text
        parents, skipped = set(containers), set()
        for element in self._elements:
            if element.parent in skipped or (
                element.parent in parents and element.path in excluded_paths
            ):
                skipped.add(element)
        filtered_text = self._text_of(containers, skipped)
        return (
            filtered_text
            if len(filtered_text) >= (1 - _BOX_RATIO) * len(full_text)
            else full_text
        )

    def boxes(self) -> Iterator[tuple[int, int, str]]:
        """Yield ``(container path, box path, text)`` for each box: a container's small child block with a class or id.

        Blocks sharing a path form one box, so an article's same-class paragraphs are measured together.
        """
        containers = {
            container for group in self._holders.values() for container in group
        }
        blocks_by_path = defaultdict(list)
        for element in self._elements[1:]:
            is_named_block = (
                element.step != element.tag
                and element.tag in _BLOCK_TAGS
                and element.tag not in _HEADING_TAGS
            )
            if (
                is_named_block
                and not element.is_furniture
                and element.parent in containers
            ):
                blocks_by_path[element.parent.path, element.path].append(element)
        char_counts = {
            path: _count_text_chars(group) for path, group in self._holders.items()
        }
        for (parent_path, path), elements in blocks_by_path.items():
            if 0 < _count_text_chars(elements) <= _BOX_RATIO * char_counts[
                parent_path
            ] and (text := self._text_of(elements)):
                yield parent_path, path, text

    def _text_of(
        self, elements: Iterable[Element], skipped: Collection[Element] = ()
    ) -> str:
        blocks, parts = [], []
        for element in elements:
            for text, parent in (
                *self._pieces[element.first_piece : element.end_piece],
                _END_OF_BLOCK,
            ):
                if text is None and parts:
                    blocks.append(" ".join("".join(parts).split()))
                    parts = []
                elif text and not parent.is_furniture and parent not in skipped:
                    parts.append(
                        unescape(_OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", text))
                        if "&" in text
                        else text
                    )
        return "\n".join(filter(None, blocks))


class _PageParser:
    """Collects a page's elements and ``(text, parent)`` text fragments in document order."""

    def __init__(self) -> None:
        self.elements = [Element("html", "", None, False, 0)]
        self.pieces: list[tuple[str | None, Element | None]] = []
        self._open = self.elements[:]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._block_depths = [0]

    def read(self, html: str) -> None:
        position = 0
        while markup := _MARKUP_PATTERN.search(html, position):
            if markup.start() > position:
                self._text(html[position : markup.start()])
            position = markup.end()
            closing, tag, attributes = markup.groups()
            if tag is None or (tag := tag.lower()) in ("html", "body"):
                continue
            if closing:
                self._end(tag)
            elif tag not in _RAW_TEXT_TAGS:
                self._start(tag, attributes)
            elif not attributes.endswith("/"):
                end_tag = re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE).search(
                    html, position
                )
                position = end_tag.start() if end_tag else len(html)
        self._text(html[position:])
        self._close_from(0)

    def _text(self, text: str) -> None:
        parent = self._open[-1]
        in_heading = not parent.within.isdisjoint(_HEADING_TAGS)
        length = len(text.strip())
        if "header" in parent.within and not in_heading:
            return
        self.pieces.append((text, parent))
        if "a" in parent.within:
            parent.link_chars += length
        else:
            parent.score = parent.plain_chars = parent.plain_chars + length
            parent.body_chars += 0 if in_heading else length

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.pieces.append(_END_OF_BLOCK)
        elif tag in _BLOCK_TAGS:
            tags_to_close = _IMPLICITLY_CLOSED_TAGS.get(tag, ())
            while (
                open_tag := self._open[self._block_depths[-1]].tag
            ) == "p" or open_tag in tags_to_close:
                self._close_from(self._block_depths[-1])
            self.pieces.append(_END_OF_BLOCK)
        elif tag == "a":
            self._end(tag)
        if tag in _VOID_TAGS or (attributes.endswith("/") and tag != "a"):
            return
        parent = self._open[-1]
        segment, is_boilerplate = _classify_element(tag, attributes, parent.within)
        element = Element(tag, segment, parent, is_boilerplate, len(self.pieces))
        self._depths[tag].append(len(self._open))
        if tag in _BLOCK_TAGS:
            self._block_depths.append(len(self._open))
        self._open.append(element)
        self.elements.append(element)

    def _end(self, tag: str) -> None:
        if depths := self._depths[tag]:
            # Closing an inline formatting tag does not close the blocks opened inside it.
            is_formatting = (
                tag not in _BLOCK_TAGS
                and tag != "a"
                and not self._open[depths[-1]].is_furniture
            )
            if not is_formatting or depths[-1] > self._block_depths[-1]:
                self._close_from(depths[-1])
        elif tag in ("p", "br"):
            self.pieces.append(_END_OF_BLOCK)

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open.pop()
            element.end_piece = len(self.pieces)
            if element.parent:
                self._depths[element.tag].pop()
                if element.tag in _BLOCK_TAGS:
                    self._block_depths.pop()
                    self.pieces.append(_END_OF_BLOCK)


def _count_text_chars(elements: Iterable[Element]) -> int:
    return sum(element.body_chars + element.link_chars for element in elements)


def _classify_element(
    tag: str, attributes: str, ancestor_tags: frozenset[str]
) -> tuple[str, bool]:
    """Return an element's path segment (classes sorted, serial numbers masked) and whether it is boilerplate.

    A nested article is treated as a comment. An article's own header is not boilerplate, so its headings are kept.
    """
    segment = tag
    signals = (
        {tag}
        if tag in _BOILERPLATE_TAGS or (tag == "article" and tag in ancestor_tags)
        else set()
    )
    if attributes:
        values = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        classes = values.get("class", "").split()
        identifiers = values.get("id", "").split()
        segment = ".".join(
            [
                tag,
                *sorted(
                    {
                        _SERIAL_NUMBER_PATTERN.sub("*", name)
                        for name in classes or identifiers
                    }
                ),
            ]
        )
        for name in classes + identifiers:
            words = {word.lower() for word in _WORD_PATTERN.findall(name)}
            if not words & _MODIFIER_KEYWORDS:
                is_title = tag in _HEADING_TAGS or bool(words & _ARTICLE_KEYWORDS)
                signals |= (
                    words - {"header"} if is_title else words
                ) & _BOILERPLATE_KEYWORDS
        style = values.get("style", "").replace(" ", "").lower()
        is_hidden = (
            "hidden" in values
            or values.get("aria-hidden") == "true"
            or "display:none" in style
        )
        if is_hidden or values.get("role") in _BOILERPLATE_ROLES:
            return segment, True
    return segment, bool(
        signals - {"header"} if ancestor_tags & {"article", "main"} else signals
    )


def _score_and_mark_boilerplate(elements: list[Element]) -> None:
    """Aggregate and score subtrees bottom-up, flag boilerplate, then propagate the flag to descendants.

    Tag and class names can mislead: an element containing the title is not boilerplate if it is an article or holds
    most of the page's text, and a list or block with high link density is treated as a menu.
    """
    page_chars = sum(element.plain_chars for element in elements)
    for element in reversed(elements[1:]):
        if element.is_furniture:
            is_main_content = (
                element.tag in ("article", "main")
                or 2 * element.plain_chars > page_chars
            )
            element.is_furniture = not (
                element.has_title and is_main_content and element.body_chars
            )
        elif (
            element.links >= _MENU_LINKS
            and element.tag in _MENU_TAGS
            and not element.has_title
        ):
            element.is_furniture = element.link_chars > _MENU_LINK_SHARE * (
                element.link_chars + element.plain_chars
            )
        parent = element.parent
        parent.plain_chars += element.plain_chars
        if not element.is_furniture:
            parent.link_chars += element.link_chars
            parent.body_chars += element.body_chars
            parent.links += element.links
            parent.has_title |= element.has_title
            has_full_weight = (
                element.tag not in _CONTAINER_TAGS
                or element.tag == "section"
                or parent.tag == "article"
            )
            parent.score += element.score * (1 if has_full_weight else _WRAPPER_RATIO)
    for element in elements[1:]:
        element.is_furniture |= element.parent.is_furniture
