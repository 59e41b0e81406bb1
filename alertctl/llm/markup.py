"""Parse HTML into an outline: a tree of block elements and a list of text blocks.

Layout containers (such as ``div``) are distinguished by their position among siblings with the same label. Text
elements (``p``, ``li`` and so on) are merged with siblings of the same label, so the outline does not depend on
article length. Inline elements contribute only their text.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from enum import IntFlag, auto
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by purpose.
_CONTAINER_TAGS = frozenset(
    "article aside center details div fieldset footer form header main nav section table td".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TABLE_PART_TAGS = frozenset("caption tbody td tfoot th thead tr".split())
_TEXT_TAGS = frozenset(
    "address blockquote dd dl dt figcaption figure hgroup legend li ol p pre summary ul".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | _HEADING_TAGS | _TABLE_PART_TAGS | _TEXT_TAGS
_SUBHEADING_TAGS = _HEADING_TAGS - {"h1"}
_DEPENDENT_TAGS = _SUBHEADING_TAGS | _TABLE_PART_TAGS | {"dt"}
_BREAK_TAGS = frozenset("br hr".split())
_IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = (
    "iframe",
    "noembed",
    "noframes",
    "noscript",
    "script",
    "style",
    "textarea",
    "title",
)
_SKIPPED_CONTENT_TAGS = frozenset(
    "audio button canvas datalist dialog menu object select svg template video".split()
) | {*_RAW_TEXT_TAGS}

# Maps a start tag to (open tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "a": (("a",), ("table",)),
    "li": (("li",), ("ul", "ol", "table")),
    "tr": (("tr",), ("table",)),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), ("dl", "table"))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
    **dict.fromkeys(("tbody", "tfoot"), (("thead", "tbody"), ("table",))),
}
_PARAGRAPH_END = (("p",), ("button", "object", "template", "svg"))

# Boilerplate indicators: tags, ARIA roles, and keywords in classes and ids.
_BOILERPLATE_TAGS = frozenset("aside footer nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_ADVERT_WORDS = frozenset(
    "ad ads advert adverts advertisement promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    """banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright footer gdpr login masthead menu
    modal nav navbar navigation newsletter notice pager pagination popup related replies reply share sharing sidebar
    signup social subscribe toolbar topbar""".split()
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())
# Words after which a class name describes the page, not the element, as in ``has-sidebar`` or ``tag-cookies``.
_QUALIFIERS = frozenset("and category has no tag with without".split())

# Matches comment section headings in English, French, German and Spanish.
_COMMENT_HEADING_PATTERN = re.compile(
    r"[\W\d]*(?:(?:no|reader|readers'?|user|leave a) )?(?:comments?|commentaires?|kommentare?|comentarios?)[\W\d]*",
    re.IGNORECASE,
)

# Some frameworks wrap the whole page in a form. A form with at least this many characters may be such a wrapper.
_WRAPPING_FORM_CHARS = 500

# Once an article has this many characters, any further nested article is treated as a comment.
_MIN_ARTICLE_CHARS = 200

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_SERIAL_NUMBER_PATTERN = re.compile(r"[-_]\d+|\d{4,}")
_DIGITS_PATTERN = re.compile(r"\d+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Role(IntFlag):
    """Node flags derived from the markup. A ``DEPENDENT`` node, such as a subheading, is kept or dropped with its parent."""

    BOX = auto()
    ARTICLE = auto()
    TITLE = auto()
    DEPENDENT = auto()
    FURNITURE = auto()
    CONTENT = auto()


@dataclass(slots=True)
class Node:
    """A single container, or all sibling text elements with the same label.

    ``label`` identifies the element type, and ``place`` is its index among sibling containers with that label.
    ``style`` lists its children's labels. ``chars`` is the length of its own text, of which ``link_chars`` is link
    text. ``marked`` flags boilerplate identified by tag or ARIA role; ``suspected`` flags likely boilerplate based on
    class, id, heading or position.
    """

    parent: int
    tag: str
    label: str
    place: int = 0
    marked: bool = False
    suspected: bool = False
    is_article: bool = False
    is_content: bool = False
    chars: int = 0
    link_chars: int = 0
    style: list[str] = field(default_factory=list)


class Outline(NamedTuple):
    """A page's ``nodes`` (parents before children), their ``roles``, and its ``blocks`` as (node index, text) pairs."""

    nodes: list[Node]
    roles: list[int]
    blocks: list[tuple[int, str]]


def _has_class_keyword(class_names: str, keywords: frozenset[str]) -> bool:
    """Return whether any of ``class_names`` contains one of ``keywords`` with no qualifier before it."""
    for class_name in class_names.split():
        for word in map(str.lower, _NAME_WORD_PATTERN.findall(class_name)):
            if word in _QUALIFIERS:
                break
            if word in keywords:
                return True
    return False


def _is_hidden(attributes: dict[str, str]) -> bool:
    has_hidden_attribute = (
        "hidden" in attributes or attributes.get("aria-hidden") == "true"
    )
    return has_hidden_attribute or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )


def _build_node_label(tag: str, attributes: dict[str, str]) -> str:
    """Build a label from the tag and its first class (or else a container's id), stripping page-specific numbers."""
    if classes := attributes.get("class", "").split():
        return f"{tag}.{_SERIAL_NUMBER_PATTERN.sub('', classes[0])}"
    return (
        f"{tag}#{_DIGITS_PATTERN.sub('', attributes['id'])}"
        if tag in _CONTAINER_TAGS and "id" in attributes
        else tag
    )


class _OpenElement(NamedTuple):
    """An entry on the open element stack: the node that receives its text, and whether that text is linked or skipped."""

    tag: str
    node: int
    linked: bool
    unread: bool
    chars_before: int


class _OutlineParser(HTMLParser):
    """Builds the outline in one pass. Missing end tags are inferred as in browsers, and unmatched ones are ignored."""

    CDATA_CONTENT_ELEMENTS = _RAW_TEXT_TAGS

    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node(-1, "body", "body")]
        self.blocks: list[tuple[int, str]] = []
        self._open = [_OpenElement("body", 0, False, False, 0)]
        self._depths: dict[str, list[int]] = {}
        self._merged: dict[tuple[int, str], int] = {}
        self._boxes: Counter[tuple[int, str]] = Counter()
        self._pieces: list[str] = []
        self._link_chars = self._chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BREAK_TAGS and not self._open[-1].unread:
            self._end_block()
        if tag in _BREAK_TAGS or tag in _IGNORED_TAGS:
            return
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in _BLOCK_TAGS:
            self._close(*_PARAGRAPH_END)
        attributes = {name: value or "" for name, value in attrs}
        _, node_index, in_link, is_skipped, _ = self._open[-1]
        is_skipped = (
            is_skipped
            or tag in _SKIPPED_CONTENT_TAGS
            or bool(attributes)
            and _is_hidden(attributes)
        )
        if tag not in _BLOCK_TAGS:
            in_link = in_link or tag == "a" and "href" in attributes
            is_skipped = is_skipped or _has_class_keyword(
                attributes.get("class", ""), _ADVERT_WORDS
            )
        elif not is_skipped:
            self._end_block()
            node_index = self._child(node_index, tag, attributes)
        self._depths.setdefault(tag, []).append(len(self._open))
        self._open.append(
            _OpenElement(tag, node_index, in_link, is_skipped, self._chars)
        )

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._close(_HEADING_TAGS if tag in _HEADING_TAGS else (tag,), ())
        elif depth := self._depth((tag,)):
            # Except for links, an inline end tag must not close a block that is still open inside the element.
            if self._open[depth].node == self._open[-1].node or tag == "a":
                self._close((tag,), ())

    def handle_data(self, data: str) -> None:
        _, _, in_link, is_skipped, _ = self._open[-1]
        if not is_skipped:
            self._pieces.append(data)
            self._link_chars += len(data) if in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![`` as a comment that ends at the next ``>``, as HTML specifies."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_block()

    def _depth(self, tags: tuple[str, ...] | frozenset[str]) -> int:
        """Return the stack depth of the innermost open element matching ``tags``, or 0 if there is none."""
        return max(
            [depths[-1] for tag in tags if (depths := self._depths.get(tag))], default=0
        )

    def _close(
        self, tags: tuple[str, ...] | frozenset[str], boundary_tags: tuple[str, ...]
    ) -> None:
        depth = self._depth(tags)
        if depth and depth > self._depth(boundary_tags):
            if self._open[depth - 1].node != self._open[-1].node:
                self._end_block()
            while len(self._open) > depth:
                self._depths[self._open.pop().tag].pop()

    def _child(self, parent: int, tag: str, attributes: dict[str, str]) -> int:
        label = _build_node_label(tag, attributes)
        self.nodes[parent].style.append(label)
        if (parent, label) in self._merged:
            return self._merged[parent, label]
        role = attributes.get("role")
        names = attributes.get("class", "")
        # Ignore section and heading ids, which repeat the title rather than describe the element's purpose.
        names += (
            ""
            if tag in _HEADING_TAGS or tag == "section"
            else f" {attributes.get('id', '')}"
        )
        has_boilerplate_name = (
            _has_class_keyword(names, _BOILERPLATE_WORDS)
            or tag == "section"
            and attributes.get("id") in _BOILERPLATE_WORDS
        )
        is_site_header = (
            tag == "header" or "header" in names.split()
        ) and not self._depth(("article", "main", "section"))
        node = Node(
            parent,
            tag,
            label,
            self._boxes[parent, label],
            suspected=has_boilerplate_name or is_site_header or tag == "form",
        )
        if tag == "article" and (outer_depth := self._depth(("article",))):
            node.suspected |= (
                self._chars - self._open[outer_depth].chars_before >= _MIN_ARTICLE_CHARS
            )
        node.marked = tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES
        node.is_article = (
            tag == "article"
            or role == "article"
            or attributes.get("itemprop") == "articleBody"
        )
        node.is_content = tag in _CONTAINER_TAGS and _has_class_keyword(
            f"{tag} {role} {names}", _CONTENT_WORDS
        )
        if tag in _CONTAINER_TAGS or tag == "tr":
            self._boxes[parent, label] += 1
        else:
            self._merged[parent, label] = len(self.nodes)
        self.nodes.append(node)
        return len(self.nodes) - 1

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            index = self._open[-1].node
            node = self.nodes[index]
            node.chars += len(text)
            node.link_chars += (
                0 if node.tag == "h1" else min(self._link_chars, len(text))
            )
            self.blocks.append((index, text))
            self._chars += len(text)
            if node.tag in _SUBHEADING_TAGS and _COMMENT_HEADING_PATTERN.fullmatch(
                text
            ):
                container = self.nodes[node.parent]
                container.suspected |= len(container.style) == 1 and not container.chars
        self._pieces, self._link_chars = [], 0


def _roles(nodes: list[Node]) -> list[int]:
    """Compute each node's ``Role`` flags. A node that wraps the main content is not boilerplate, regardless of its name."""
    prose_chars = [node.chars - node.link_chars for node in nodes]
    contains_title, contains_main = (
        [node.tag == tag for node in nodes] for tag in ("h1", "main")
    )
    for index in range(len(nodes) - 1, 0, -1):
        parent = nodes[index].parent
        prose_chars[parent] += 0 if nodes[index].marked else prose_chars[index]
        contains_title[parent] |= contains_title[index]
        contains_main[parent] |= contains_main[index]
    roles, is_boilerplate = [int(Role.BOX)], [False]
    for index, node in enumerate(nodes[1:], 1):
        is_wrapper_candidate = (
            contains_title[index]
            or node.tag == "form"
            and prose_chars[index] >= _WRAPPING_FORM_CHARS
        )
        is_wrapper = is_wrapper_candidate and 2 * prose_chars[index] > prose_chars[0]
        is_flagged = (
            node.marked or node.suspected and not is_wrapper
        ) and not contains_main[index]
        is_boilerplate.append(is_flagged or is_boilerplate[node.parent])
        flags = {
            Role.BOX: node.tag in _CONTAINER_TAGS,
            Role.ARTICLE: node.is_article,
            Role.TITLE: node.tag == "h1",
            Role.DEPENDENT: node.tag in _DEPENDENT_TAGS,
            Role.FURNITURE: is_boilerplate[index],
            Role.CONTENT: node.is_content,
        }
        roles.append(sum(role for role, is_set in flags.items() if is_set))
    return roles


def parse_outline(html: str) -> Outline:
    """Parse any string as HTML, decoding character references and collapsing whitespace within each block."""
    parser = _OutlineParser()
    parser.feed(html.lstrip("\N{BYTE ORDER MARK}"))
    # Discard the incomplete trailing tag of a truncated page.
    if re.match(r"<[A-Za-z/!?]", parser.rawdata):
        parser.rawdata = ""
    parser.close()
    return Outline(parser.nodes, _roles(parser.nodes), parser.blocks)
