"""The main text of web pages, by rules on blocks of text in two passes.

A page is cut into blocks: paragraphs, headings, list items, table cells and
other runs of text between block-level tags.  Blocks inside menus, footers,
sidebars, forms, adverts and the like are page furniture whatever they say.
For all others the first pass looks at the text.  Many stop words in a long
block show running text; links around most of a block show a menu.  Short
blocks and those without stop words stay open.  In the second pass an open
block takes the label of the nearest decided block.  Inside an ``article`` or
``main`` element neighbours are looked for in that element only, and one
neighbour that is text is enough, so headings and short paragraphs stay.

The page is read in one pass over its characters, so broken markup of any
length costs no more than well-formed markup.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Common words of English, German, French and Spanish that carry grammar, not meaning.
STOP_WORDS = frozenset(
    """
    the of and to in is that it for was on are as with be this by at from or an not have which but has
    der die und das den von zu mit ist im nicht ein eine auf für sich des dem als auch es werden aus er
    le la les de des et un une du que qui dans en est pour pas sur au par plus avec ce ne se son
    el los las y del al por con una su para lo como más pero sus o este ha si porque esta
    """.split()
)
#: A block of at least so many words is long enough to judge by its stop words.
LONG_WORDS = 8
#: Running text has at least this share of stop words.
STOP_SHARE = 0.2
#: More characters than this share inside links make a block a menu.
LINK_SHARE = 0.5

#: Elements whose text is never shown as part of the page.
UNSEEN = frozenset("head title script style noscript template iframe object svg math canvas audio video noembed noframes xmp".split())
#: Elements whose content is plain characters up to their end tag.
RAW = frozenset("title script style iframe noembed noframes xmp textarea".split())
#: Elements that surround the text of a page: menus, footers, sidebars and forms.
FURNITURE = frozenset("nav aside footer form menu dialog select button textarea fieldset".split())
#: Names that authors give to such elements, and the roles that mark them.
FURNITURE_NAMES = frozenset(
    """
    ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies dialog disclaimer disqus footer menu modal nav navbar navigation newsletter
    notice notices pagination popup promo promoted related search share sharing sidebar signup social sponsor
    sponsored subscribe toolbar widget
    """.split()
)
#: Elements that hold the text itself.
TEXT_ELEMENTS = frozenset(["article", "main"])
HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
#: Elements that begin and end a block.
BLOCK_ELEMENTS = UNSEEN | FURNITURE | TEXT_ELEMENTS | HEADINGS | frozenset(
    """
    address blockquote body caption center dd details dir div dl dt figcaption figure header hgroup hr html legend li
    ol option p pre section summary table tbody td tfoot th thead tr ul
    """.split()
)
#: Elements that have no end tag, or whose end tag authors leave out; they hold no other block.
UNSTACKED = frozenset("br hr img input link meta wbr col area base embed source track param p li dt dd td th tr option".split())

TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>""")
ATTRIBUTE = re.compile(r"""(?:^|[\s"'/])(class|id|role)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++))""", re.IGNORECASE)
LETTERS = re.compile(r"[^\W\d_]+")
NAME = re.compile(r"[a-zA-Z][a-z]*|[A-Z]+")

TEXT, MENU, OPEN = "text", "menu", "open"


@dataclass
class Block:
    """A run of text; ``part`` numbers the article or main element around it (0: none)."""

    text: str
    part: int
    heading: bool
    label: str


def _named_furniture(attributes: str) -> bool:
    for match in ATTRIBUTE.finditer(attributes):
        value = match[2] or match[3] or match[4] or ""
        if any(name.lower() in FURNITURE_NAMES for name in NAME.findall(value)):
            return True
    return False


def label(text: str, linked: int) -> str:
    """What the words of a block with ``linked`` characters inside links show on their own."""
    words = LETTERS.findall(text.lower())
    running = len(words) >= LONG_WORDS and sum(word in STOP_WORDS for word in words) >= STOP_SHARE * len(words)
    if linked > LINK_SHARE * len(text) and not running:
        return MENU
    return TEXT if running else OPEN


def _pieces(html: str) -> Iterator[tuple[str, str, str]]:
    """(text, "", "") for characters, ("", tag, attributes) for tags; end tags begin with a slash."""
    at, size = 0, len(html)
    while at < size:
        found = html.find("<", at)
        if found < 0:
            yield html[at:], "", ""
            return
        if found > at:
            yield html[at:found], "", ""
        follows = html[found + 1 : found + 3]
        if follows[:1].isascii() and follows[:1].isalpha() or follows[:1] == "/" and follows[1:].isascii() and follows[1:].isalpha():
            tag = TAG.match(html, found)
            if not tag:
                return
            name, at = tag[2].lower(), tag.end()
            yield "", tag[1] + name, tag[3]
            if name in RAW and not tag[1]:
                end = re.compile(f"</{name}(?=[\\s/>])", re.IGNORECASE).search(html, at)
                if not end:
                    return
                at = end.start()
        elif follows[:1] in ("!", "?", "/") and follows:
            comment = html.startswith("<!--", found)
            end = html.find("-->", found + 2) if comment else html.find(">", found)
            if end < 0:
                return
            at = end + (3 if comment else 1)
        else:
            yield "<", "", ""
            at = found + 1


def blocks(html: str) -> list[Block]:
    """The blocks of a page in order, labelled by the first pass."""
    found: list[Block] = []
    # Of each open element: its name, whether it is unseen, whether it is furniture, and its part.
    stack: list[tuple[str, bool, bool, int]] = [("", False, False, 0)]
    depth: Counter[str] = Counter()
    pieces: list[str] = []
    linked = parts = 0
    in_link = heading = named_block = False

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        _, unseen, furniture, part = stack[-1]
        if text and not unseen:
            found.append(Block(text, part, heading, MENU if furniture or named_block else label(text, linked)))
        pieces.clear()
        linked = 0

    for text, tag, attributes in _pieces(html):
        if not tag:
            if not stack[-1][1]:
                text = unescape(text)
                pieces.append(text)
                linked += in_link and len(text)
            continue
        name = tag.lstrip("/")
        if name == "br":
            pieces.append(" ")
        elif name == "a":
            in_link = tag == "a"
        if name not in BLOCK_ELEMENTS:
            continue
        flush()
        heading = tag in HEADINGS
        named = tag == name and name not in ("html", "body") and _named_furniture(attributes)
        named_block = named
        if tag != name:
            in_link = False
            if depth[name]:
                while stack[-1][0] != name:
                    depth[stack.pop()[0]] -= 1
                depth[stack.pop()[0]] -= 1
        elif name not in UNSTACKED and name not in HEADINGS:
            _, unseen, furniture, part = stack[-1]
            if name == "main" or name in TEXT_ELEMENTS and not furniture and not named:
                furniture = named = False
                parts += 1
                part = parts
            site_header = name == "header" and not part
            stack.append((name, unseen or name in UNSEEN, furniture or name in FURNITURE or named or site_header, part))
            depth[name] += 1
    flush()
    return found


def settle(found: list[Block]) -> list[bool]:
    """Whether each block is text, after open blocks have taken their neighbours' labels."""
    before: list[tuple[int, str] | None] = []
    last: dict[int, tuple[int, str]] = {}
    for i, block in enumerate(found):
        if block.label != OPEN:
            last[block.part] = i, block.label
        before.append(last.get(block.part))
    last.clear()
    parts = any(block.part for block in found)
    kept = [False] * len(found)
    for i in range(len(found) - 1, -1, -1):
        block = found[i]
        if block.label != OPEN:
            last[block.part] = i, block.label
            kept[i] = block.label == TEXT
            continue
        left, right = before[i], last.get(block.part)
        if not left and not right:
            kept[i] = block.part > 0 or not parts
        elif not left or not right:
            kept[i] = (left or right)[1] == TEXT
        elif block.part:
            kept[i] = TEXT in (left[1], right[1])
        elif block.heading:
            kept[i] = right[1] == TEXT
        else:
            nearest = min(i - left[0], right[0] - i)
            kept[i] = (i - left[0] == nearest and left[1] == TEXT) or (right[0] - i == nearest and right[1] == TEXT)
    return kept


def extract(html: str | None) -> str:
    """The text blocks of a page, one to a line."""
    found = blocks(html or "")
    return "\n".join(block.text for block, kept in zip(found, settle(found)) if kept)


@F.arrow_udf(T.StringType())
def _extracted(pages: pa.Array) -> pa.Array:
    return pa.array((extract(page.as_py()) for page in pages), pa.string())


def main_text(html: Column | str) -> Column:
    """The main text of the page in a column of HTML.

    Character references are decoded and white space inside a block is one
    blank.  A null or empty page, and one without any text, gives an empty
    text.  Pages are independent of each other, so repeated rows get equal
    texts and other columns play no part.
    """
    return _extracted(F.col(html) if isinstance(html, str) else html)
