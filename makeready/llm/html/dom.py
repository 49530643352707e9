"""Parse possibly malformed HTML into flat tables of nodes and text runs, in one non-recursive pass."""

import re
from collections import defaultdict
from collections.abc import Iterable
from html import unescape

# Tag names grouped by element category.
TAG_KINDS = {
    "paragraph": "p pre blockquote",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6 summary",
    "item": "li dt dd caption figcaption",
    "list": "ul ol dl",
    "table": "table thead tbody tfoot tr",
    "cell": "td th",
    "box": "div section center figure details hgroup",
    "article": "article",
    "main": "main",
    "header": "header",
    "form": "form fieldset",
    "apparatus": "nav menu aside footer dialog address button label legend",
}
# Keywords in class, id and role attributes, grouped by the category they suggest.
ATTRIBUTE_HINTS = {
    "content": "article content main post entry story text body prose headline",
    "head": "header head hd hdr top",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs crumbs pagination pager skip topbar "
    "masthead logo brand links toolbar",
    "foot": "footer foot ft ftr contentinfo copyright legal colophon bottom",
    "side": "sidebar side aside widget rail complementary related recommended popular trending "
    "teaser tags",
    "intrusion": "ad ads advert advertisement advertising sponsor sponsored promo banner cookie "
    "cookies consent gdpr notice alert modal popup overlay dialog disclaimer paywall share sharing "
    "social newsletter subscribe signup login search",
    "comments": "comment comments reply replies respond responses discussion thread feedback",
}
NODE_FLAGS = {
    name: 1 << bit
    for bit, name in enumerate([*TAG_KINDS, *ATTRIBUTE_HINTS, "bare_text"])
}
BOILERPLATE_MASK = sum(
    NODE_FLAGS[name]
    for name in ("apparatus", "menu", "foot", "side", "intrusion", "comments")
)

_TAG_FLAGS = {
    tag: NODE_FLAGS[kind] for kind, tags in TAG_KINDS.items() for tag in tags.split()
}
_HINT_FLAGS = {
    w: NODE_FLAGS[kind]
    for kind, words in ATTRIBUTE_HINTS.items()
    for w in words.split()
}
_BLOCK_TAGS = _TAG_FLAGS.keys() - {"button", "label"}
_TEXT_CONTAINER_MASK = sum(
    NODE_FLAGS[kind] for kind in ("paragraph", "title", "heading", "item")
)
_BREAK_TAGS = {"br", "hr"}
_VOID_OR_ROOT_TAGS = set(
    "html head body area base col embed img input link meta source track wbr".split()
)
_NON_TEXT_TAGS = set("template svg select datalist object canvas audio video".split())
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "td": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_IMPLIED_END_TAGS |= {"dd": _IMPLIED_END_TAGS["dt"], "th": _IMPLIED_END_TAGS["td"]}

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
        | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
        | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
        | [!?][^>]*(?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([\w-]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S+))?""")
_ATTRIBUTE_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class DomForest:
    """The DOM trees of a batch of pages, with nodes indexed in document order.

    Nodes are created for each page's root, block elements, inline elements that look like
    boilerplate, and bare text inside a container. Text a browser would not render is skipped.

    Attributes:
        nodes: Each node's root, parent, depth, own ``NODE_FLAGS`` and flags inherited from ancestors.
        ends: The exclusive end index of each node's subtree.
        runs: Each text run's node index, block index, and whether it is inside a link.
        texts: The decoded text of each run.
    """

    def __init__(self, pages: Iterable[str | None]) -> None:
        self.nodes = []
        self.ends = []
        self.runs = []
        self.texts = []
        self._block = 0
        for page in pages:
            self._read(page or "")

    def _read(self, page: str) -> None:
        root = len(self.nodes)
        self.nodes.append((root, root, 0, 0, 0))
        self.ends.append(0)
        # Stack of open elements, as (tag, node, in_link, in_hidden) tuples.
        self._open = [("", root, False, False)]
        self._open_counts = defaultdict(int, {"": 1})
        self._break()
        tokens = iter(_MARKUP_PATTERN.split(page))
        self._text(next(tokens))
        for _, closing, tag, attributes, text in zip(*[tokens] * 5):
            if tag:
                tag = tag.lower()
                if tag in _BREAK_TAGS:
                    self._break()
                elif closing:
                    self._close(tag)
                elif tag not in _VOID_OR_ROOT_TAGS:
                    self._start(tag, attributes)
            if text:
                self._text(text)
        self._close("")

    def _break(self) -> None:
        self._block += 1
        self._block_has_text = False
        self._bare_text = None

    def _add(self, parent: int, flags: int) -> int:
        root, _, depth, parent_flags, inherited_flags = self.nodes[parent]
        self.nodes.append(
            (root, parent, depth + 1, flags, inherited_flags | parent_flags)
        )
        self.ends.append(len(self.nodes))
        return len(self.nodes) - 1

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            # A block element implicitly closes the preceding paragraph or bare text.
            self._close("p")
            while self._open[-1][0] in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(self._open[-1][0])
        elif attributes.endswith("/") and tag != "a":
            return
        hint_flags, is_hidden = (
            _parse_attributes(attributes) if attributes else (0, False)
        )
        flags = _TAG_FLAGS.get(tag, 0) | hint_flags
        _, node, in_link, in_hidden = self._open[-1]
        if tag in _BLOCK_TAGS or flags & BOILERPLATE_MASK:
            node = self._add(node, flags)
        in_link = in_link or tag == "a" and "href" in attributes.lower()
        self._open.append(
            (tag, node, in_link, in_hidden or is_hidden or tag in _NON_TEXT_TAGS)
        )
        self._open_counts[tag] += 1

    def _close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._break()
        elif tag and self._open[-1][0] in _BLOCK_TAGS and tag not in _NON_TEXT_TAGS:
            return
        while self._open_counts[tag]:
            closed_tag, node, _, _ = self._open.pop()
            self._open_counts[closed_tag] -= 1
            self.ends[node] = len(self.nodes)
            if closed_tag == tag:
                break

    def _text(self, text: str) -> None:
        _, node, in_link, in_hidden = self._open[-1]
        if in_hidden or not (self._block_has_text or text.strip()):
            return
        if not self.nodes[node][3] & (_TEXT_CONTAINER_MASK | BOILERPLATE_MASK):
            node = self._bare_text = self._bare_text or self._add(
                node, NODE_FLAGS["bare_text"]
            )
        self._block_has_text = True
        self.runs.append((node, self._block, in_link))
        self.texts.append(_decode_entities(text))


def _decode_entities(text: str) -> str:
    # Python raises on integer strings with thousands of digits, which are not valid code points anyway.
    return unescape(re.sub(r"&#\d{100,};?", "&#0;", text)) if "&" in text else text


def _parse_attributes(attributes: str) -> tuple[int, bool]:
    """Return the flags suggested by an element's attributes, and whether the element is hidden."""
    flags, is_hidden = 0, False
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role", "itemprop", "aria-label"):
            for word in _ATTRIBUTE_WORD_PATTERN.findall(value):
                flags |= _HINT_FLAGS.get(word.lower(), 0)
        elif (
            name == "hidden" or name == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            is_hidden = True
    return flags, is_hidden
