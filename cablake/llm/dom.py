"""Parse HTML into a tree of block elements in linear time, with browser-like error tolerance."""

import html
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

# HTML elements grouped by how they affect text flow. All other elements are inline.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_BLOCKS = HEADINGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure hgroup li ol p pre summary ul".split()
)
SECTIONS = frozenset(
    "article aside center details dialog div fieldset footer form header main menu nav section "
    "table tbody td tfoot th thead tr".split()
)
BLOCKS = TEXT_BLOCKS | SECTIONS | {"template"}
ROLES = ("article", "main")
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps each start tag to the open elements that it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form label menu nav object select svg template "
    "video".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share sidebar "
    "social sponsor sponsored subscribe widget".split()
)
# A header inside an element with one of these keywords belongs to the article.
ARTICLE_WORDS = frozenset("article entry main post story".split())
# As in browsers, elements nested deeper than this are flattened into their ancestor.
MAX_DEPTH = 120
MAX_LABEL = 40

ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"
    r"|(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1[^>]*+>?|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({ATTRIBUTES})>?)",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Only attributes with these names affect how an element is classified.
HINT_ATTRIBUTE_NAME = re.compile("class|hidden|id|role|style")
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# A class like "has-sidebar" describes the surrounding layout, not the element itself.
LAYOUT_CLASS = re.compile(r"(?<![a-z])(?:has|no|with|without)[-_]\S*")
# Eight digits already exceed the Unicode range, and int() rejects thousands of digits.
OVERLONG_CHAR_REF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Node:
    """An HTML element, or a text block if the tag is "#text".

    ``label`` is used to align pages, and ``digest`` is the checksum of a block's text. ``chars``
    and ``link_chars`` are character counts for the subtree, and ``size`` is its node count.
    ``role`` is "article" or "main" if the markup declares it. ``words`` holds the tokens of the
    tag, role, class and id, and ``is_furniture`` flags boilerplate.
    """

    tag: str
    label: str
    words: tuple[str, ...] = ()
    role: str | None = None
    is_furniture: bool = False
    classes: str = ""
    children: list["Node"] = field(default_factory=list)
    text: str = ""
    digest: int | None = None
    chars: int = 0
    link_chars: int = 0
    size: int = 1

    @property
    def is_block(self) -> bool:
        return self.digest is not None

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            if node.children:
                stack += node.children[::-1]

    def add_up(self) -> None:
        chars, link_chars, size = 0, 0, 1
        for child in self.children:
            chars += child.chars
            link_chars += child.link_chars
            size += child.size
        self.chars, self.link_chars, self.size = chars, link_chars, size


def parse(page: str) -> Node:
    """Parse a page into a tree, keeping boilerplate as empty elements to help align pages."""
    builder = _TreeBuilder()
    parts = MARKUP.split(page.removeprefix("\ufeff"))
    builder.add_text(parts[0])
    for closing, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if closing:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
        if text:
            builder.add_text(text)
    root = builder.finish()
    _clear_boilerplate(root, root.chars, in_article=False)
    return root


def to_skeleton(node: Node) -> list:
    """Serialize a tree to nested lists for alignment and article detection, omitting the text."""
    counts = node.chars, node.link_chars, node.size
    children = [to_skeleton(child) for child in node.children]
    return [
        node.tag,
        node.label,
        node.role,
        node.classes,
        node.digest,
        *counts,
        children,
    ]


def of_skeleton(skeleton: list) -> Node:
    """Deserialize the output of `to_skeleton`. The blocks have digests but no text."""
    tag, label, role, classes, digest, chars, link_chars, size, children = skeleton
    node = Node(tag, label)
    node.role, node.classes, node.digest = role, classes, digest
    node.chars, node.link_chars, node.size = chars, link_chars, size
    node.children = [of_skeleton(child) for child in children]
    return node


class _TreeBuilder:
    def __init__(self):
        self._open = [Node("body", "body")]
        self._pending: list[str] = []
        self._link_chars = 0
        self._in_link = False
        self._is_line_start = False
        # The tag of the inline boilerplate being skipped, with one entry per nesting level.
        self._skipping: list[str] = []

    def add_text(self, text: str) -> None:
        if not self._skipping:
            decoded = (
                html.unescape(OVERLONG_CHAR_REF.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._pending.append(decoded)
            if self._in_link:
                self._link_chars += len(text.strip())
            if self._is_line_start:
                self._is_line_start = text.isspace()

    def start(self, tag: str, attributes: str) -> None:
        if tag in VOID or tag in ("html", "head", "body"):
            # A single line break counts as whitespace; a blank line ends the block.
            if tag == "hr" or tag == "br" and self._is_line_start:
                self._end_block()
            elif tag == "br":
                self.add_text(" ")
                self._is_line_start = True
        elif tag in BLOCKS:
            self._end_block()
            auto_closed = IMPLIED_END_TAGS.get(tag, ())
            while (
                (current := self._open[-1].tag) == "p"
                or current in HEADINGS
                or current in auto_closed
            ):
                self._close()
            if len(self._open) < MAX_DEPTH:
                self._open.append(_build_element(tag, attributes))
        elif (
            self._skipping[-1] == tag
            if self._skipping
            else _is_boilerplate(tag, attributes)
        ):
            if not attributes.endswith("/"):
                self._skipping.append(tag)
        elif tag == "a":
            self._in_link = True

    def end(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_block()
            self._skipping, self._in_link = [], False
            if self._open[-1].tag == tag or any(
                node.tag == tag for node in reversed(self._open)
            ):
                while self._close() != tag:
                    pass
        elif self._skipping[-1:] == [tag]:
            self._skipping.pop()
        elif tag == "a":
            self._in_link = False

    def finish(self) -> Node:
        self._end_block()
        while len(self._open) > 1:
            self._close()
        self._open[0].add_up()
        return self._open[0]

    def _end_block(self) -> None:
        if not self._pending:
            return
        if text := _normalize_whitespace("".join(self._pending)):
            block = Node("#text", "#text")
            block.text, block.digest = text, zlib.crc32(text.encode())
            block.chars, block.link_chars = len(text), min(self._link_chars, len(text))
            self._open[-1].children.append(block)
        self._pending, self._link_chars = [], 0

    def _close(self) -> str:
        node = self._open.pop()
        if len(node.children) == 1 and (block := node.children[0]).tag == "#text":
            # Collapse a single text child into its parent element.
            node.text, node.digest, node.children = block.text, block.digest, []
            node.chars, node.link_chars = block.chars, block.link_chars
        else:
            node.add_up()
        self._open[-1].children.append(node)
        return node.tag


def _normalize_whitespace(text: str) -> str:
    """Trim the text and collapse each run of whitespace into a single space."""
    text = text.strip()
    # The ASCII space is the only printable whitespace character.
    return text if text.isprintable() and "  " not in text else " ".join(text.split())


def _is_boilerplate(tag: str, attributes: str) -> bool:
    return (
        _build_element(tag, attributes).is_furniture
        if _has_hint_attributes(attributes)
        else tag in BOILERPLATE_TAGS
    )


def _has_hint_attributes(attributes: str) -> bool:
    return bool(attributes and HINT_ATTRIBUTE_NAME.search(attributes.lower()))


def _build_element(tag: str, attributes: str) -> Node:
    node = Node(
        tag, tag, (tag,), tag if tag in ROLES else None, tag in BOILERPLATE_TAGS
    )
    if not _has_hint_attributes(attributes):
        return node
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in ATTRIBUTE.findall(attributes)
    }
    names = " ".join(attrs.get(name, "") for name in ("role", "class", "id"))
    words = [word.lower() for word in NAME_WORD.findall(LAYOUT_CLASS.sub("", names))]
    node.words, node.classes = (tag, *words), attrs.get("class", "")
    node.label = ".".join(node.words[:2])[:MAX_LABEL]
    if attrs.get("role") in ROLES:
        node.role = attrs["role"]
    is_hidden = "hidden" in attrs or bool(
        INVISIBLE_STYLE.search(attrs.get("style", ""))
    )
    node.is_furniture |= is_hidden or not BOILERPLATE_WORDS.isdisjoint(words)
    return node


def _clear_boilerplate(node: Node, page_chars: int, in_article: bool) -> None:
    for child in node.children:
        is_header = "header" in child.words
        # A "main header" is the site header, whereas a header inside the main element is content.
        hints = ARTICLE_WORDS - {"main"} if is_header else ARTICLE_WORDS
        child_in_article = in_article or not hints.isdisjoint(child.words)
        is_boilerplate = child.is_furniture or is_header and not child_in_article
        if is_boilerplate and not _wraps_article(child, page_chars):
            child.children, child.text, child.digest = [], "", None
            child.add_up()
        elif child.children:
            _clear_boilerplate(child, page_chars, child_in_article)
    node.add_up()


def _wraps_article(node: Node, page_chars: int) -> bool:
    """Return whether the node appears to contain the main content.

    Some sites wrap the whole page in a form, or in an element with a class like "sidebar-left".
    """
    if not node.children:
        return False
    tags = {descendant.role or descendant.tag for descendant in node.walk()}
    return (
        "main" in tags
        or "h1" in tags
        and 2 * (node.chars - node.link_chars) > page_chars
    )
