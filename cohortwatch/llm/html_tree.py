"""Parse HTML into an element tree, inferring omitted tags and dropping hidden content."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html import unescape

from cohortwatch.llm.html_style import Cascade, SelectorMatchState

# Element categories, based on the parsing and rendering sections of the HTML standard.
IMPLICIT_TAGS = {"html", "head", "body", "colgroup"}
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = set(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
HIDDEN_TAGS = (RAW_TEXT_TAGS - {"textarea", "xmp"}) | set(
    "audio canvas datalist defs desc rp template video".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
PREFORMATTED_TAGS = set("listing pre textarea xmp".split())
LIST_TAGS = set("dir menu ol ul".split())
PARAGRAPH_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | set("blockquote dl figure hr listing p pre table xmp".split())
)
BLOCK_TAGS = PARAGRAPH_TAGS | set(
    """address article aside caption center dd details dialog div dt fieldset figcaption footer form header hgroup
    legend li main nav search section summary""".split()
)
FOREIGN_TAGS = {"svg", "math"}
CELL_TAGS = {"td", "th"}
ROW_GROUP_TAGS = {"thead", "tbody", "tfoot"}
TABLE_STRUCTURE_TAGS = ROW_GROUP_TAGS | {"table", "tr"}
TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"tr", "caption"}
SCOPE_TAGS = CELL_TAGS | set("button caption object table template".split())

# Maps a start tag to (open tags it implicitly closes, scope boundaries that stop the search).
IMPLIED_END_TAGS = {
    "a": ({"a"}, SCOPE_TAGS | BLOCK_TAGS),
    "li": ({"li"}, SCOPE_TAGS | LIST_TAGS),
    "tr": (CELL_TAGS | {"tr", "caption"}, {"table", "template"}),
    "option": ({"option"}, {"select"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, SCOPE_TAGS | {"dl"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, {"ruby"})),
    **dict.fromkeys(CELL_TAGS, (CELL_TAGS | {"caption"}, {"table", "template"})),
    **dict.fromkeys(
        ROW_GROUP_TAGS | {"caption"}, (TABLE_PART_TAGS, {"table", "template"})
    ),
}

MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"""|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+(?:>|\Z))""",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")


class Element:
    """An HTML element with its attributes, text-related style properties, and child elements and text nodes."""

    def __init__(
        self,
        tag: str,
        attributes: dict[str, str],
        style: dict[str, str],
        matches: SelectorMatchState | None = None,
    ):
        self.tag = tag
        self.attributes = attributes
        self.style = style
        self.matches = matches
        self.children: list[Element | str] = []

    @property
    def is_displayed(self) -> bool:
        """Whether the element takes part in layout, assuming its parent does."""
        return self.tag not in HIDDEN_TAGS and self.style.get("display") != "none"


def build_tree(html: str) -> Element:
    """Parse any string as HTML in linear time, dropping non-displayed elements and their descendants."""
    html = (
        html.removeprefix("\N{BYTE ORDER MARK}")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    tokens = list(_tokens(html))
    builder = _TreeBuilder(Cascade(_extract_style_sheets(tokens)))
    for root_tag in ("html", "body"):
        builder.start(
            root_tag,
            " ".join(
                raw_attrs
                for is_end_tag, tag, raw_attrs, _ in tokens
                if tag == root_tag and not is_end_tag
            ),
        )
    for is_end_tag, tag, raw_attrs, text in tokens:
        if is_end_tag and tag not in IMPLICIT_TAGS:
            builder.end(tag)
        elif tag and tag not in IMPLICIT_TAGS:
            builder.start(tag, raw_attrs)
        if text:
            builder.attach(text)
    return builder.open[0]


def _tokens(html: str) -> Iterator[tuple[bool, str, str, str]]:
    """Tokenize HTML, yielding (is end tag, tag name, raw attributes, following text) for each tag."""
    is_end_tag = False
    tag = ""
    raw_attrs = ""
    position = 0
    while True:
        if tag in RAW_TEXT_TAGS and not is_end_tag:
            end_tag_match = re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE).search(
                html, position
            )
            match = end_tag_match and MARKUP.match(html, end_tag_match.start())
        else:
            match = MARKUP.search(html, position)
        text = html[position : match.start() if match else None]
        yield is_end_tag, tag, raw_attrs, (
            text if tag == "xmp" and not is_end_tag else _unescape_entities(text)
        )
        if not match:
            return
        is_end_tag = bool(match[1])
        tag = (match[2] or "").lower()
        raw_attrs = match[3]
        position = match.end()


def _unescape_entities(text: str) -> str:
    # Python rejects integers with thousands of digits, and they are not valid code points anyway.
    return unescape(
        re.sub(r"&#[0-9]{100,};?", "\N{REPLACEMENT CHARACTER}", text)
        if "&#" in text
        else text
    )


def _parse_attributes(raw_attrs: str) -> dict[str, str]:
    return {
        name.lower(): "".join(value)
        for name, *value in reversed(ATTRIBUTE.findall(raw_attrs))
    }


def _extract_style_sheets(
    tokens: Iterable[tuple[bool, str, str, str]],
) -> Iterator[tuple[str, str]]:
    """Yield the CSS text and media attribute of each style element that is not inside a template."""
    template_depth = 0
    for is_end_tag, tag, raw_attrs, text in tokens:
        if tag == "template":
            template_depth = (
                max(template_depth - 1, 0) if is_end_tag else template_depth + 1
            )
        elif tag == "style" and not is_end_tag and not template_depth:
            yield text, _parse_attributes(raw_attrs).get("media", "")


class _TreeBuilder:
    """Maintains the stack of open elements, indexing their depths by tag to avoid scanning the stack."""

    def __init__(self, cascade: Cascade):
        self.cascade = cascade
        self.open = [Element("", {}, {}, SelectorMatchState())]
        self.depths: dict[str, list[int]] = defaultdict(list)

    def start(self, tag: str, raw_attrs: str = "") -> None:
        if tag in TABLE_PART_TAGS and "table" not in self.depths:
            return self.attach(" ")
        if tag in IMPLIED_END_TAGS:
            while self._close(*IMPLIED_END_TAGS[tag]):
                pass
        if tag in BLOCK_TAGS:
            self._close({"p"}, SCOPE_TAGS)
        current_tag = self.open[-1].tag
        if tag in HEADING_TAGS and current_tag in HEADING_TAGS:
            self._close(HEADING_TAGS, set())
        elif tag == "table" and current_tag in TABLE_STRUCTURE_TAGS:
            self.end("table")
        elif tag in CELL_TAGS and current_tag != "tr":
            self.start("tr")
        elif tag == "tr" and current_tag == "table":
            self.start("tbody")

        attributes = _parse_attributes(raw_attrs)
        element = Element(
            tag, attributes, *self.cascade.style(tag, attributes, self.open[-1].matches)
        )
        if element.is_displayed:
            self.attach(element)
        if tag not in VOID_TAGS and not (
            raw_attrs.endswith("/")
            and (tag in FOREIGN_TAGS or self._innermost(FOREIGN_TAGS))
        ):
            self.depths[tag].append(len(self.open))
            self.open.append(element)

    def end(self, tag: str) -> None:
        if tag == "br":
            self.start("br")
        elif tag == "table" or tag in TABLE_PART_TAGS:
            self._close({tag}, {"table", "template"})
        elif tag in SCOPE_TAGS or tag in HIDDEN_TAGS:
            self._close({tag}, set())
        elif tag in BLOCK_TAGS:
            closed = self._close(
                HEADING_TAGS if tag in HEADING_TAGS else {tag},
                SCOPE_TAGS | LIST_TAGS if tag == "li" else SCOPE_TAGS,
            )
            if tag == "p" and not closed:
                self.attach(Element("p", {}, {}))
        elif (depth := self._innermost({tag})) > self._innermost(SCOPE_TAGS):
            # Blocks opened inside an inline element stay open; the inline element is popped when they close.
            self._forget(depth)
            self._shorten(max(depth, self._innermost(BLOCK_TAGS) + 1))

    def attach(self, node: Element | str) -> None:
        """Append a node to the current element. Misplaced table content goes before the table (foster parenting)."""
        if (
            self.open[-1].tag not in TABLE_STRUCTURE_TAGS
            or getattr(node, "tag", "") in TABLE_PART_TAGS
        ):
            return self.open[-1].children.append(node)
        depth = self._innermost({"table"})
        siblings = self.open[depth - 1].children
        siblings.insert(len(siblings) - (self.open[depth] in siblings[-1:]), node)

    def _innermost(self, tags: set[str]) -> int:
        """Return the depth of the innermost open element in `tags`, or 0 if there is none."""
        return max(
            [self.depths[tag][-1] for tag in self.depths.keys() & tags], default=0
        )

    def _close(self, tags: set[str], boundary_tags: set[str]) -> bool:
        """Close the innermost open element in `tags` and its descendants, unless a scope boundary intervenes."""
        depth = self._innermost(tags)
        if not depth or depth < self._innermost(boundary_tags):
            return False
        self._shorten(depth)
        return True

    def _shorten(self, max_length: int) -> None:
        while len(self.open) > max_length or not self._is_open(len(self.open) - 1):
            self._forget(len(self.open) - 1)
            self.open.pop()

    def _is_open(self, depth: int) -> bool:
        return self.depths.get(self.open[depth].tag, [0])[-1] == depth

    def _forget(self, depth: int) -> None:
        tag = self.open[depth].tag
        if self._is_open(depth):
            self.depths[tag].pop()
            if not self.depths[tag]:
                del self.depths[tag]
