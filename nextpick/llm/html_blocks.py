"""Split an HTML page into text blocks, each annotated with metadata from its enclosing markup."""

import re
from collections import Counter
from collections.abc import Container
from enum import IntEnum
from html import unescape
from itertools import accumulate
from typing import NamedTuple


class Region(IntEnum):
    """An element's classification, where FURNITURE is boilerplate. Higher values are more likely main content."""

    FURNITURE = 0
    UNMARKED = 1
    CONTENT = 2
    ARTICLE = 3


class Block(NamedTuple):
    text: str
    link_chars: int
    tag: str
    region: Region
    # ID of the enclosing container element, shared by sibling blocks.
    container: int


_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_CONTAINER_TAGS = _BOILERPLATE_TAGS | frozenset(
    "article body center details div fieldset html main section".split()
)
_SIBLING_TAGS = frozenset("dd dt li td th tr".split())
_TEXT_TAGS = frozenset(
    "address blockquote caption dl figcaption figure hr ol p pre summary table ul".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | HEADING_TAGS | _SIBLING_TAGS | _TEXT_TAGS

# Keywords matched against class, id and role attributes.
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement advertising adverts alertdialog aside banner breadcrumb breadcrumbs comment
    commentlist comments complementary consent contentinfo cookie cookies copyright dialog foot footer gdpr header
    masthead menu menubar modal nav navbar navigation newsletter notice pager pagination popup promo related replies
    reply respond share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar""".split()
)
_CONTENT_NAMES = frozenset("article content entry main post story".split())
# These describe the surrounding layout (e.g. "has-sidebar") rather than the element itself.
_LAYOUT_NAMES = frozenset("has layout no with without".split())
# Apparent boilerplate with one of these tags or names may actually wrap the article (e.g. "content-sidebar-wrap").
_WRAPPER_TAGS = frozenset(["article", "form"])
_WRAPPER_NAMES = _CONTENT_NAMES | {"container", "wrap", "wrapper"}
# A page header can contain the title without being an article wrapper.
_PAGE_HEADER_NAMES = frozenset(["banner", "header", "masthead"])
# Inside these tags, class names such as "comment" come from syntax highlighting.
_CODE_TAGS = frozenset(["code", "pre"])

# Headings that start a comment section: a comment count, a prompt to reply, or just the keyword.
_COMMENTS = "(?:reader )?(?:comments?|responses?|repl(?:y|ies)|kommentare?|commentaires?|comentarios?)"
_COMMENTS_HEADING = re.compile(
    rf"(?:\d+|leave a|add a|post a|schreibe einen|laisser un|deja un) {_COMMENTS}(?: (?:on|to) [\"“].*)?"
    rf"|{_COMMENTS} ?\(\d+\)|(?P<bare>(?:reader )?comments|kommentare|commentaires|comentarios):?",
    re.IGNORECASE,
)
# With fewer characters than this since the title, a comments heading is a byline counter preceding the article.
_BYLINE_CHARS = 100

_MARKUP = re.compile(
    r"""<(?:(?P<slash>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)>?"""
    r"""|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Truncate long numeric references: eight digits already exceed the Unicode range, and int() rejects thousands of digits.
_LONG_REFERENCE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}


class _Element(NamedTuple):
    tag: str
    block_tag: str
    region: Region
    is_unseen: bool
    is_link: bool
    is_code: bool
    # ID of the nearest container, and the container ID assigned to text directly inside this element.
    inner_container: int
    container: int
    # Region assigned to child headings. Tracked separately because an article's header contains its title.
    heading_region: Region
    # This element's ID if it is classified as boilerplate but is a wrapper candidate.
    suspect: int | None = None


def extract_blocks(html: str) -> list[Block]:
    """Return the visible, non-empty text blocks in document order. Runs in linear time, even on malformed HTML.

    Character references are decoded and whitespace is collapsed. One ``<br>`` becomes a space; two end the block.
    """
    page = _parse_page(html, wrappers=())
    wrappers = page.wrappers()
    return _parse_page(html, wrappers).blocks if wrappers else page.blocks


def _parse_page(html: str, wrappers: Container[int]) -> "_Page":
    page, position = _Page(), 0
    while markup := _MARKUP.search(html, position):
        page.add_text(html[position : markup.start()])
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        if markup["slash"]:
            page.close(tag)
        elif tag in _RAW_TEXT_TAGS:
            if not markup["attributes"].endswith("/"):
                position = _RAW_TEXT_ENDS[tag].search(html, position).end()
        elif tag:
            page.open(tag, markup["attributes"], position, position in wrappers)
    page.add_text(html[position:])
    page.end_block()
    return page


class _Page:
    """Parser state: the stack of open elements and the text buffered for the current block."""

    def __init__(self):
        self.blocks: list[Block] = []
        self._elements = [
            _Element(
                "", "", Region.UNMARKED, False, False, False, 0, 0, Region.UNMARKED
            )
        ]
        self._open_counts = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._after_break = False
        self._chars_since_title = 0
        # Maps each wrapper candidate's ID to its [start, end) block indices; end is -1 while the element is open.
        self._suspects: dict[int, list[int]] = {}

    def wrappers(self) -> set[int]:
        """Return the IDs of elements classified as boilerplate that contain the title and most of the text."""
        title_flags = [block.tag == "h1" for block in self.blocks]
        if any(
            is_title and block.region != Region.FURNITURE
            for is_title, block in zip(title_flags, self.blocks)
        ):
            return set()
        cum_titles = list(accumulate(title_flags, initial=0))
        cum_chars = list(
            accumulate(
                (len(block.text) - block.link_chars for block in self.blocks), initial=0
            )
        )
        return {
            element_id
            for element_id, (start, end) in self._suspects.items()
            if cum_titles[end] > cum_titles[start]
            and 2 * (cum_chars[end] - cum_chars[start]) > cum_chars[-1]
        }

    def add_text(self, text: str) -> None:
        element = self._elements[-1]
        if text and not element.is_unseen:
            text = unescape(_LONG_REFERENCE.sub(r"&#\1", text))
            self._pieces.append(text)
            self._link_chars += len(" ".join(text.split())) if element.is_link else 0
            self._after_break &= text.isspace()

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = self._elements[-1]
            self._add_block(
                Block(
                    text,
                    self._link_chars,
                    element.block_tag,
                    element.region,
                    element.container,
                )
            )
        self._pieces, self._link_chars, self._after_break = [], 0, False

    def open(
        self, tag: str, attributes: str, element_id: int, is_wrapper: bool
    ) -> None:
        if tag in _BLOCK_TAGS or tag == "br" and self._after_break:
            self.end_block()
        if tag in _BLOCK_TAGS:
            self._pop_through("p")
        if tag == "a" or tag in _SIBLING_TAGS and self._elements[-1].block_tag == tag:
            self._pop_through(tag)
        if tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        elif tag not in _VOID_TAGS and not (
            tag in _HIDDEN_TAGS and attributes.endswith("/")
        ):
            self._elements.append(
                _create_child_element(
                    self._elements[-1], tag, attributes, element_id, is_wrapper
                )
            )
            self._open_counts[tag] += 1
            if self._elements[-1].suspect:
                self._suspects[element_id] = [len(self.blocks), -1]

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        self._pop_through(tag)

    def _pop_through(self, tag: str) -> None:
        while self._open_counts[tag]:
            if self._elements[-1].tag in _BLOCK_TAGS:
                self.end_block()
            closed = self._elements.pop()
            self._open_counts[closed.tag] -= 1
            if closed.suspect:
                self._suspects[closed.suspect][1] = len(self.blocks)
            if closed.tag == tag:
                break

    def _add_block(self, block: Block) -> None:
        """Append a block, marking a comment section's heading and the rest of its parent element as boilerplate."""
        if block.tag in HEADING_TAGS and _is_comments_heading(block):
            block = block._replace(region=Region.FURNITURE)
            if self._chars_since_title >= _BYLINE_CHARS:
                parent = self._elements[-2]
                self._elements[-2] = parent._replace(
                    region=Region.FURNITURE, heading_region=Region.FURNITURE
                )
        elif block.tag == "h1":
            self._chars_since_title = 0
        elif block.region != Region.FURNITURE:
            self._chars_since_title += len(block.text) - block.link_chars
        self.blocks.append(block)


def _is_comments_heading(heading: Block) -> bool:
    """Check whether a heading starts a comment section.

    Excludes ``h1`` titles, and a bare "Comments" inside an article, where it may be a regular section heading.
    """
    match = heading.tag != "h1" and _COMMENTS_HEADING.fullmatch(heading.text)
    return bool(match) and not (match["bare"] and heading.region == Region.ARTICLE)


def _create_child_element(
    parent: _Element, tag: str, attribute_text: str, element_id: int, is_wrapper: bool
) -> _Element:
    attributes = {
        name.lower(): "".join(values)
        for name, *values in _ATTRIBUTE.findall(attribute_text)
    }
    is_code = parent.is_code or tag in _CODE_TAGS
    in_heading = (tag if tag in _BLOCK_TAGS else parent.block_tag) in HEADING_TAGS
    if in_heading:
        # Ignore a heading's id, which is a slug of its text, and its permalink, which only points back to it.
        attributes.pop("id", None)
        if attributes.get("href", "").startswith("#"):
            del attributes["href"]
    use_names = (
        attributes
        and tag not in ("html", "body")
        and not (is_code and tag not in _BLOCK_TAGS)
    )
    names = (
        _extract_attribute_names(attributes) - ({"header"} if in_heading else set())
        if use_names
        else set()
    )
    boilerplate_markers = (
        set()
        if is_wrapper
        else (names & _BOILERPLATE_NAMES) | ({tag} & _BOILERPLATE_TAGS)
    )
    has_hidden_attr = "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )
    is_hidden = parent.is_unseen or has_hidden_attr or tag in _HIDDEN_TAGS
    is_link = parent.is_link or tag == "a" and "href" in attributes
    if tag not in _BLOCK_TAGS:
        is_hidden |= bool(boilerplate_markers)
        return parent._replace(
            tag=tag, is_unseen=is_hidden, is_link=is_link, is_code=is_code, suspect=None
        )

    region = parent.heading_region if tag in HEADING_TAGS else parent.region
    if tag == "main" or attributes.get("role") == "main":
        region = max(region, Region.CONTENT)
    elif boilerplate_markers:
        region = Region.FURNITURE
    elif region != Region.FURNITURE and (
        tag == "article" or attributes.get("itemprop") == "articleBody"
    ):
        region = Region.ARTICLE
    elif (
        region != Region.FURNITURE and names & _CONTENT_NAMES and tag in _CONTAINER_TAGS
    ):
        region = max(region, Region.CONTENT)
    heading_region = (
        parent.region
        if boilerplate_markers == {"header"} and parent.region == Region.ARTICLE
        else region
    )
    inner_container = element_id if tag in _CONTAINER_TAGS else parent.inner_container
    may_wrap = (
        tag in _WRAPPER_TAGS
        or names & _WRAPPER_NAMES
        and not boilerplate_markers & _PAGE_HEADER_NAMES
    )
    candidate_id = element_id if boilerplate_markers and may_wrap else None
    return _Element(
        tag,
        tag,
        region,
        is_hidden,
        is_link,
        is_code,
        inner_container,
        parent.inner_container,
        heading_region,
        candidate_id,
    )


def _extract_attribute_names(attributes: dict[str, str]) -> set[str]:
    keywords = set()
    for name in " ".join(
        attributes.get(key, "") for key in ("class", "id", "role")
    ).split():
        words = {word.lower() for word in _NAME_WORD.findall(name)}
        if not words & _LAYOUT_NAMES:
            keywords |= words
    return keywords
