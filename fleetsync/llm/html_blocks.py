"""The text blocks of a web page, each with the elements it stands in."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

# Elements that end a block of text where they start and end.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hr html label legend li main menu nav ol option p pre search section select summary table "
    "tbody td tfoot th thead tr ul".split()
)
# Elements without content.
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that a slash at the end of their start tag closes.
SELF_CLOSING = frozenset(["svg", "math"])
# An element of the key's kind ends when one of these starts, unless the second set stands between.
ENDED_BY = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}),
    "option": ({"option"}, {"select"}),
}
# Elements at whose start an open paragraph ends.
ENDS_PARAGRAPH = BLOCK_TAGS - {"button", "label", "option", "legend", "td", "th", "tr", "tbody", "thead", "tfoot", "caption", "body", "html", "head"}

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(script|style|template|textarea|title|iframe|noframes)\b(?:[^>"']++|"[^"]*+"|'[^']*+')*+>.*?(?:</\1\s*>|\Z)
    # Drawings and the sources of formulas, if they are closed; otherwise the page goes on inside them.
    |<(svg|annotation(?:-xml)?)\b(?:[^>"']++|"[^"]*+"|'[^']*+')*+>(?<!/>)(?:(?!<\2\b).)*?</\2\s*>
    |<xmp\b(?:[^>"']++|"[^"]*+"|'[^']*+')*+>(?P<verbatim>.*?)(?:</xmp\s*>|\Z)
    |<(?P<closing>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>
    |<[!?/][^>]*(?:>|\Z)
    |<[a-z][^>]*(?:>|\Z)""",
    re.X | re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[a-z]+")


@dataclass(frozen=True)
class Block:
    """A run of text between block elements; ``path`` has the open elements as (tag, words of class, id and role)."""

    text: str
    path: tuple
    link_share: float


def _attribute_words(attributes: str) -> tuple[str, ...]:
    if "=" not in attributes:
        return ()
    values = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes))
    # Words joined in camel case count singly.
    return tuple(dict.fromkeys(_WORD.findall(re.sub(r"(?<=[a-z])(?=[A-Z])", " ", values).lower())))


def _end(path: list, tags: set[str], barriers: set[str]) -> None:
    """Closes the innermost open element of these tags, unless a barrier stands inside it."""
    for i in range(len(path) - 1, -1, -1):
        if path[i][0] in tags:
            del path[i:]
            return
        if path[i][0] in barriers:
            return


def blocks(html: str) -> list[Block]:
    """All text blocks in page order; markup, scripts and styles are left out, character references decoded."""
    found: list[Block] = []
    path: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    linked = links = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            found.append(Block(text, tuple(path), min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            text = unescape(text) if "&" in text else text
            parts.append(text)
            if links:
                linked += len(text.strip())

    place = 0
    for match in _MARKUP.finditer(html):
        add(html[place:match.start()])
        place = match.end()
        closing, tag, attributes, verbatim = match.group("closing", "tag", "attributes", "verbatim")
        if verbatim is not None:
            flush()
            parts.append(verbatim)
            flush()
        if tag is None:
            continue
        tag = tag.lower()
        if tag in BLOCK_TAGS:
            flush()
        elif tag == "br":
            parts.append("\n")
        if closing:
            _end(path, {tag}, {"table"} if tag not in BLOCK_TAGS else set())
        elif tag not in VOID_TAGS and not (tag in SELF_CLOSING and attributes.endswith("/")):
            if tag in ENDS_PARAGRAPH:
                _end(path, {"p"}, {"table", "td", "button"})
            if tag in ENDED_BY:
                _end(path, *ENDED_BY[tag])
            path.append((tag, _attribute_words(attributes)))
        if tag == "a":
            links = any(t == "a" for t, _ in path)
    add(html[place:])
    flush()
    return found
