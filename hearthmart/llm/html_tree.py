"""Parse possibly malformed HTML into a tree of visible boxes.

Optional end tags are implied, unmatched end tags are ignored, and content that a browser would not display
is excluded from the tree. Inline elements only propagate their style; their text is added to the enclosing box.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# Element categories from the HTML standard and browsers' default style sheets.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
CELL_TAGS = frozenset("td th".split())
ROW_GROUP_TAGS = frozenset("thead tbody tfoot".split())
_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"caption", "tr"}
_BLOCK_TAGS = (HEADING_TAGS | LIST_TAGS | _TABLE_PART_TAGS).union(
    """address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form
    header hgroup hr legend li listing main nav optgroup option p plaintext pre search section summary table
    xmp""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_UNRENDERED_TAGS = frozenset(
    """audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template title
    video""".split()
)
_PREFORMATTED_TAGS = frozenset("listing plaintext pre textarea xmp".split())
_SCOPE_TAGS = CELL_TAGS | frozenset("button caption object table template".split())
_ALWAYS_OPEN_TAGS = frozenset("html head body".split())
_VISIBILITIES = {"visible": True, "hidden": False, "collapse": False}

# Maps a start tag to (open elements it implicitly closes, scope boundaries that stop the search for them).
_IMPLIED_END_TAGS = {
    "li": (("li",), LIST_TAGS | _SCOPE_TAGS),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), _SCOPE_TAGS | {"dl"})),
    "option": (("option",), ("select",)),
    "optgroup": (("option", "optgroup"), ("select",)),
    **dict.fromkeys(("rp", "rt"), (("rp", "rt"), ("ruby",))),
    **dict.fromkeys(CELL_TAGS, (CELL_TAGS | {"caption"}, ("table",))),
    "tr": (CELL_TAGS | {"caption", "tr"}, ("table",)),
    **dict.fromkeys(ROW_GROUP_TAGS | {"caption"}, (_TABLE_PART_TAGS, ("table",))),
    "table": (("table",), CELL_TAGS | {"caption"}),
}

# Blocks nested deeper than this are flattened into their ancestor's box, keeping their text and line breaks.
MAX_DEPTH = 100

_MARKUP = re.compile(
    r"""<(?: (/?)([A-Za-z][^\s/>]*+) ((?: [^>=]++ | =\s*+(?:"[^"]*+"?|'[^']*+'?)? )*+) (?:>|\Z)
           | !--(?:-?>|.*?(?:--!?>|\Z))
           | [!?/][^>]*+(?:>|\Z) )""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_RAW_TEXT_ENDS["plaintext"] = re.compile(r"\Z")
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True)
class Box:
    """A block element or line break. Its children are boxes and text nodes."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Box | str] = field(default_factory=list)


class PreformattedText(str):
    """Text whose whitespace is preserved when rendered."""


class _OpenElement(NamedTuple):
    """An open element, the box that receives its content, and the state that content inherits."""

    tag: str
    box: Box
    depth: int = 0
    last_block: int = 0
    is_displayed: bool = True
    is_visible: bool = True
    is_verbatim: bool = False
    is_folded: bool = False


def _parse_attributes(raw_attrs: str) -> dict[str, str]:
    return {
        name.lower(): "".join(values)
        for name, *values in reversed(_ATTRIBUTE.findall(raw_attrs))
    }


def _parse_style(raw_style: str) -> dict[str, str]:
    declarations = (
        part.partition(":")
        for part in raw_style.lower().replace("!important", "").split(";")
    )
    return {name.strip(): value.strip() for name, _, value in declarations}


def _decode_entities(text: str) -> str:
    return unescape(_OVERLONG_CHAR_REF.sub("\ufffd", text)) if "&" in text else text


class _TreeBuilder:
    def __init__(self):
        self.root = Box("body")
        self._stack = [_OpenElement("body", self.root)]
        self._places = defaultdict(list)

    def _innermost(self, tags) -> int:
        """Return the stack index of the innermost open element matching ``tags``, or 0 if there is none."""
        return max(
            [indices[-1] for indices in map(self._places.get, tags) if indices],
            default=0,
        )

    def _close_from(self, index: int) -> None:
        while len(self._stack) > index:
            closed = self._stack.pop()
            self._places[closed.tag].pop()
            if closed.depth > MAX_DEPTH and closed.tag in _BLOCK_TAGS:
                closed.box.children.append(Box("div"))

    def _close(self, tags, scope_tags) -> bool:
        index = self._innermost(tags)
        if is_in_scope := bool(index) and index >= self._innermost(scope_tags):
            self._close_from(index)
        return is_in_scope

    def _imply_tags_before(self, tag: str) -> None:
        if tag in _BLOCK_TAGS and tag not in ("option", "optgroup"):
            self._close(("p",), _SCOPE_TAGS)
        while tag in _IMPLIED_END_TAGS and self._close(*_IMPLIED_END_TAGS[tag]):
            pass
        if tag == "a" or tag in HEADING_TAGS and self._stack[-1].tag in HEADING_TAGS:
            self.end(tag)
        elif tag in CELL_TAGS and self._innermost(("tr",)) < self._innermost(
            ("table",)
        ):
            self.start("tr", "")

    def start(self, tag: str, raw_attrs: str) -> None:
        if (
            tag in _ALWAYS_OPEN_TAGS
            or tag in _TABLE_PART_TAGS
            and not self._places["table"]
        ):
            return
        self._imply_tags_before(tag)
        parent = self._stack[-1]
        attributes = _parse_attributes(raw_attrs) if raw_attrs else {}
        style = _parse_style(attributes["style"]) if "style" in attributes else {}
        is_displayed = (
            parent.is_displayed
            and (tag == "summary" or not parent.is_folded)
            and tag not in _UNRENDERED_TAGS
            and "hidden" not in attributes
            and style.get("display") != "none"
            and (tag != "dialog" or "open" in attributes)
        )
        box = parent.box
        depth = parent.depth
        is_block = tag in _BLOCK_TAGS
        if is_displayed and (is_block or tag == "br"):
            depth += 1
            box.children.append(Box(tag, attributes))
            box = box.children[-1] if depth <= MAX_DEPTH else box
        if (
            tag in _VOID_TAGS
            or raw_attrs.endswith("/")
            and (tag in ("svg", "math") or self._innermost(("svg", "math")))
        ):
            return
        is_visible = _VISIBILITIES.get(style.get("visibility"), parent.is_visible)
        is_verbatim = (
            parent.is_verbatim
            or tag in _PREFORMATTED_TAGS
            or style.get("white-space") in ("pre", "pre-wrap")
        )
        is_collapsed = tag == "details" and "open" not in attributes
        index = len(self._stack)
        last_block = index if is_block else parent.last_block
        self._places[tag].append(index)
        self._stack.append(
            _OpenElement(
                tag,
                box,
                depth,
                last_block,
                is_displayed,
                is_visible,
                is_verbatim,
                is_collapsed,
            )
        )

    def end(self, tag: str) -> None:
        if tag in _ALWAYS_OPEN_TAGS:
            return
        if tag == self._stack[-1].tag:
            self._close_from(len(self._stack) - 1)
        elif tag == "table" or tag in _TABLE_PART_TAGS:
            self._close((tag,), ("table",))
        elif tag == "br":
            self.start(tag, "")
        elif tag == "p":
            self.start(tag, "")
            self.end(tag)
        elif (
            tag in _BLOCK_TAGS
            or tag in _SCOPE_TAGS
            or tag in _UNRENDERED_TAGS
            or tag == "select"
        ):
            self._close(
                HEADING_TAGS if tag in HEADING_TAGS else (tag,),
                _SCOPE_TAGS | LIST_TAGS if tag == "li" else _SCOPE_TAGS,
            )
        elif self._innermost((tag,)) > self._stack[-1].last_block:
            self._close((tag,), _SCOPE_TAGS)

    def is_inside(self, tag: str) -> bool:
        return self._stack[-1].tag == tag

    def text(self, text: str) -> None:
        parent = self._stack[-1]
        if parent.is_displayed and not parent.is_folded:
            parent.box.children.append(
                " "
                if not parent.is_visible
                else PreformattedText(text) if parent.is_verbatim else text
            )


def build_tree(html: str) -> Box:
    """Parse the visible content of ``html`` into a box tree in linear time."""
    html = (
        html.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    builder, position = _TreeBuilder(), 0
    while match := _MARKUP.search(html, position):
        if match.start() > position:
            builder.text(_decode_entities(html[position : match.start()]))
        position, (slash, name, raw_attrs) = match.end(), match.groups()
        if not name:
            continue
        tag = name.lower()
        if slash:
            builder.end(tag)
            continue
        builder.start(tag, raw_attrs)
        if tag in _PREFORMATTED_TAGS and html.startswith("\n", position):
            position += 1
        if tag in _RAW_TEXT_ENDS and builder.is_inside(tag):
            start = position
            position = _RAW_TEXT_ENDS[tag].search(html, position).start()
            builder.text(
                _decode_entities(html[start:position])
                if tag == "textarea"
                else html[start:position]
            )
    builder.text(_decode_entities(html[position:]))
    return builder.root
