"""Parse an HTML page into a sequence of text blocks, each with its DOM path."""

from __future__ import annotations

import re
from collections import defaultdict
from functools import lru_cache, reduce
from html.parser import HTMLParser
from operator import or_
from typing import NamedTuple

_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody "
    "td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "canvas iframe noscript object script select style svg template textarea title".split()
)
_CONTROL_TAGS = frozenset(["a", "button", "label"])
# Elements implicitly closed by a start tag, innermost first. Every block tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords in class, id or role attributes that indicate an element's semantic role.
ROLE_WORDS = {
    "content": "article content document entry main post story".split(),
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination".split(),
    "header": "branding header logo masthead topbar".split(),
    "footer": "contentinfo copyright foot footer legal".split(),
    "sidebar": "aside complementary popular rail recommended related side sidebar teaser widget".split(),
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice notification paywall popup".split(),
    "advert": "ad ads advert advertisement advertising banner promo promotion sponsor sponsored".split(),
    "form": "form login newsletter search signup subscribe".split(),
    "comments": "comment comments discussion replies reply responses".split(),
    "tools": "byline meta share sharing social tags".split(),
}
# Common prefix and suffix patterns for role keywords, as in "topnav" or "commentlist".
_NAME_PREFIXES = "bottom global left main page reader right site sub top user".split()
_NAME_SUFFIXES = r"area banner bar block box by\w+ container links list notice section slot unit wrap wrapper".split()
# Tags that imply a role.
_TAG_ROLES = {"address": "footer", "dialog": "notice", "menu": "menu"}
_LANDMARK_TAGS = "article aside footer form header main nav".split()
_PATH_TAGS = sorted(
    [
        *_LANDMARK_TAGS,
        *"blockquote div figure h1 h2 h3 h4 li p pre section table".split(),
    ]
)
# A path is encoded as a bitmask with one bit per tag and per role. Role names are prefixed with a dot.
PATH_BITS = {
    token: 1 << bit
    for bit, token in enumerate([*_PATH_TAGS, *(f".{role}" for role in ROLE_WORDS)])
}

_ROLE_BITS = {
    word: PATH_BITS[f".{role}"] for role, words in ROLE_WORDS.items() for word in words
}
_TAG_BITS = PATH_BITS | {tag: PATH_BITS[f".{role}"] for tag, role in _TAG_ROLES.items()}
_LANDMARKS = sum(
    bit
    for token, bit in PATH_BITS.items()
    if token[0] == "." or token in _LANDMARK_TAGS
)
_HEADER = PATH_BITS["header"] | PATH_BITS[".header"]
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_ROLE_NAME = re.compile(
    "(?:{})?({})s?(?:{})?".format(
        *map("|".join, (_NAME_PREFIXES, _ROLE_BITS, _NAME_SUFFIXES))
    )
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_UNFINISHED_MARKUP = re.compile("<[A-Za-z/!?]")
_OVERLONG_REFERENCE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


class Block(NamedTuple):
    """A run of text between block boundaries or double line breaks, with whitespace collapsed."""

    text: str
    path: int
    landmark: int  # path bits of the nearest element with a landmark tag or role
    control_chars: int  # number of characters inside links, buttons and labels
    container: int  # index of the block element's parent
    closed: int  # number of elements closed since the previous block
    opened: int  # number of elements opened since the previous block
    is_under_headline: (
        bool  # whether the block is inside the section headed by the most recent h1
    )
    path_since_headline: int  # path bits not set on that h1


class _Element(NamedTuple):
    tag: str
    number: int
    path: int
    landmark: int
    is_unseen: bool
    is_control: bool
    block_depth: int


def parse_blocks(html: str) -> list[Block]:
    """Return visible blocks in document order. Tolerates malformed HTML: unclosed elements end with their parent."""
    parser = _BlockParser()
    # Truncate overlong numeric character references, since ``int`` rejects strings with thousands of digits.
    parser.feed(_OVERLONG_REFERENCE.sub(r"&#\1", html))
    if not _UNFINISHED_MARKUP.match(parser.rawdata):
        parser.close()
    parser.end_block()
    return parser.blocks


@lru_cache(maxsize=4096)
def _parse_role_bits(names: str) -> int:
    """Return the path bits for the role keywords in a class, id or role attribute."""
    matches = (_ROLE_NAME.fullmatch(word.lower()) for word in _NAME_WORD.findall(names))
    return sum({_ROLE_BITS[match[1]] for match in matches if match})


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._stack = [_Element("", 0, 0, 0, False, False, 0)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._elements = self._control_chars = self._last_depth = self._least_depth = 0
        self._headed_depth: int | None = None
        self._headline_path = 0
        self._inline_roles: set[int] = set()
        self._follows_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self.end_block()
            for end_tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                if self._stack[self._stack[-1].block_depth].tag == end_tag:
                    self._close_from(self._stack[-1].block_depth)
        elif tag == "br" and self._follows_break:
            self.end_block()
        elif tag == "br":
            self.handle_data(" ")
            self._follows_break = not self._stack[-1].is_unseen
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return

        parent, depth = self._stack[-1], len(self._stack)
        bits = _TAG_BITS.get(tag, 0)
        is_hidden = parent.is_unseen or tag in _INVISIBLE_TAGS
        for name, value in attrs:
            if name in ("class", "id", "role"):
                bits |= _parse_role_bits(value or "")
            elif (
                name == "hidden"
                or name == "style"
                and _HIDDEN_STYLE.search(value or "")
            ):
                is_hidden = True
        self._elements += 1
        self._depths[tag].append(depth)
        landmark = bits & _LANDMARKS or parent.landmark
        is_control = parent.is_control or tag in _CONTROL_TAGS
        block_depth = depth if is_block else parent.block_depth
        element = _Element(
            tag,
            self._elements,
            parent.path | bits,
            landmark,
            is_hidden,
            is_control,
            block_depth,
        )
        self._stack.append(element)

    def handle_endtag(self, tag: str) -> None:
        depths = self._depths[tag]
        if tag in _BLOCK_TAGS or depths and depths[-1] < self._stack[-1].block_depth:
            self.end_block()
        if depths:
            self._close_from(depths[-1])

    def handle_data(self, data: str) -> None:
        element = self._stack[-1]
        if element.is_unseen:
            return
        self._pieces.append(data)
        if visible_chars := len(data.strip()):
            self._control_chars += visible_chars * element.is_control
            self._inline_roles.add(
                element.path & ~self._stack[element.block_depth].path
            )
            self._follows_break = False

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base implementation raises on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            depth = self._stack[-1].block_depth
            element = self._stack[depth]
            container = self._stack[max(depth - 1, 0)].number
            if all(self._inline_roles):
                # A block inherits roles from inline elements only if they cover all of its text.
                roles = reduce(or_, self._inline_roles)
                element = element._replace(path=element.path | roles, landmark=roles)
            common_depth = min(self._least_depth, depth)
            closed = self._last_depth - common_depth
            opened = depth - common_depth
            if element.tag == "h1" and not self._control_chars:
                in_header = self._stack[depth - 1].landmark & _HEADER
                self._headed_depth, self._headline_path = (
                    depth - (2 if in_header else 1),
                    element.path & ~_HEADER,
                )
            has_headline = self._headed_depth is not None
            context = (
                container,
                closed,
                opened,
                has_headline,
                element.path & ~(self._headline_path * has_headline),
            )
            self.blocks.append(
                Block(
                    text, element.path, element.landmark, self._control_chars, *context
                )
            )
            self._last_depth = self._least_depth = depth
        self._pieces, self._control_chars, self._inline_roles = [], 0, set()

    def _close_from(self, depth: int) -> None:
        while len(self._stack) > depth:
            self._depths[self._stack.pop().tag].pop()
        self._least_depth = min(self._least_depth, depth - 1)
        if depth <= (self._headed_depth or 0):
            self._headed_depth = None
