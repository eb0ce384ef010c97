"""Parse an HTML page into text blocks and hashed element subtrees, and classify them by their markup."""

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from itertools import accumulate

from xxhash import xxh3_64_digest

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|noscript|iframe)(?=[\s/>])(?:[^<>]*/>|.*?(?:</\1\s*>|\Z))
    | <(/?)([a-z][^\s/<>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^<>=]++|=)*+)(?:>|\Z)
    | <[!?][^<>]*+>""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")

# Tags grouped by their HTML layout and closing rules.
_INLINE = frozenset(
    """a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong
    sub sup time tt u var wbr""".split()
)
_VOID = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE = _HEADINGS | {"p", "blockquote", "pre"}
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}

# Tags, and keywords in a class, id or role, that indicate boilerplate or article content.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg template".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies foot footer header masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo related replies reply share side sidebar social sponsor sponsored
    subscribe widget""".split()
)
_ARTICLE_WORDS = frozenset("article content entry main post story".split())
_BOILERPLATE_HEADING = re.compile(
    r"\W*\d*\s*(reader )?(comments?|replies|leave a (reply|comment))[\W\d]*",
    re.IGNORECASE,
)

FURNITURE = "furniture"
HEADER = "header"
LIKELY_ARTICLE = "likely article"
MAIN = "main"
ARTICLE = "article"


@dataclass(slots=True)
class Element:
    """A subtree spanning blocks ``first`` to ``end`` (exclusive). ``digest`` is a hash of its tags and text."""

    tag: str
    role: str | None
    first: int
    end: int = 0
    digest: bytes = b""
    children: list[bytes] = field(default_factory=list)


class Outline:
    """Lenient single-pass HTML parser. Unclosed elements end with their parent, and unmatched end tags are skipped."""

    def __init__(self, html: str):
        self.blocks: list[str] = []
        self.elements: list[Element] = []
        self._link_blocks: set[int] = set()
        self._open = [Element("", None, 0)]
        self._n_open = Counter()
        self._texts = []
        self._in_link = False
        self._has_plain_text = False

        tokens = iter(_MARKUP.split(html))
        self._add_text(next(tokens))
        for _, slash, tag, attributes, text in zip(*[tokens] * 5, strict=True):
            if slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._end_block()
        while self._open:
            self._close()

    def article_blocks(self) -> tuple[set[int], bool]:
        """Return the indices of candidate article blocks, and whether the markup explicitly marks them as such."""
        by_role = {
            role: []
            for role in (FURNITURE, HEADER, LIKELY_ARTICLE, MAIN, ARTICLE, None)
        }
        for element in self.elements:
            by_role[element.role].append(element)
        headlines = _collect_block_indices(
            [element for element in self.elements if element.tag == "h1"]
        )
        wraps_article = self._wrapper_test(
            headlines,
            _collect_block_indices(by_role[MAIN])
            or headlines & _collect_block_indices(by_role[ARTICLE]),
        )
        boilerplate = [
            element for element in by_role[FURNITURE] if not wraps_article(element)
        ]
        candidates = set(range(len(self.blocks))) - _collect_block_indices(boilerplate)
        headers = _collect_block_indices(by_role[HEADER])
        for role in (ARTICLE, MAIN):
            if content_blocks := (
                candidates & _collect_block_indices(by_role[role])
            ) - (headers - headlines):
                return content_blocks, True
        keyword_blocks = _collect_block_indices(by_role[LIKELY_ARTICLE])
        candidates -= (headers - (headlines & keyword_blocks)) | (
            self._link_blocks - headlines
        )
        likely = candidates & (keyword_blocks | headlines)
        return (
            likely
            if 2 * self.size(likely) > self.size(candidates) and likely - headlines
            else candidates
        ), False

    def size(self, blocks: set[int]) -> int:
        """Return the total number of characters in the given blocks."""
        return sum(len(self.blocks[block]) for block in blocks)

    def _wrapper_test(
        self, headlines: set[int], content_blocks: set[int]
    ) -> Callable[[Element], bool]:
        """Return a predicate for elements that wrap the article, as a form or a misnamed container may do.

        A wrapper contains all ``content_blocks`` or, if there are none, the last headline and most of the text.
        """
        char_offsets = [0, *accumulate(map(len, self.blocks))]
        first = min(content_blocks, default=-1)
        last = max(content_blocks, default=-1)
        headline = max(headlines, default=-1)

        def wraps_article(element: Element) -> bool:
            has_most_text = (
                2 * (char_offsets[element.end] - char_offsets[element.first])
                > char_offsets[-1]
            )
            return element.first <= first <= last < element.end or (
                not content_blocks
                and has_most_text
                and element.first <= headline < element.end
            )

        return wraps_article

    def _start(self, tag: str, attributes: str) -> None:
        role = _classify_element(tag, attributes)
        self._in_link |= tag == "a"
        if tag in _INLINE and (
            tag in _VOID or role != FURNITURE and not self._n_open[tag]
        ):
            return
        self._end_block()
        if tag in _VOID:
            return
        while tag not in _INLINE and (
            self._open[-1].tag == "p"
            or self._open[-1].tag in _IMPLICITLY_CLOSED_BY.get(tag, ())
        ):
            self._close()
        self._open.append(Element(tag, role, len(self.blocks)))
        self._n_open[tag] += 1

    def _end(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if tag not in _INLINE or self._n_open[tag]:
            self._end_block()
        if self._n_open[tag]:
            while self._close().tag != tag:
                pass

    def _add_text(self, text: str) -> None:
        self._texts.append(text)
        self._has_plain_text = (
            self._has_plain_text or not self._in_link and any(map(str.isalnum, text))
        )

    def _end_block(self) -> None:
        if not self._texts:
            return
        if text := " ".join("".join(map(unescape, self._texts)).split()):
            if not self._has_plain_text:
                self._link_blocks.add(len(self.blocks))
            self.blocks.append(text)
            self._open[-1].children.append(text.encode())
        self._texts, self._has_plain_text = [], False

    def _close(self) -> Element:
        element = self._open.pop()
        self._n_open[element.tag] -= 1
        element.end = len(self.blocks)
        if element.children and self._open:
            parent = self._open[-1]
            element.digest = xxh3_64_digest(
                b"\0".join([element.tag.encode(), *element.children])
            )
            parent.children.append(element.digest)
            self.elements.append(element)
            is_section_heading = (
                element.tag in _HEADINGS
                and element.tag != "h1"
                and 0 < element.first == parent.first
            )
            if (
                is_section_heading
                and not parent.role
                and _BOILERPLATE_HEADING.fullmatch(self.blocks[element.first])
            ):
                parent.role = FURNITURE
        return element


def is_prose(element: Element) -> bool:
    """Return whether the element is a paragraph or heading rather than a container."""
    return element.tag in _PROSE


@lru_cache(maxsize=4096)
def _classify_element(tag: str, attributes: str) -> str | None:
    values = {
        name: value.strip("'\"")
        for name, value in _ATTRIBUTE.findall(attributes.lower())
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    words = set(
        re.findall("[a-z]+", re.sub(r"\b(has|with|no|tag|category)[-_]\S+", "", names))
    )
    if tag in ("html", "body"):
        return None
    if tag == "header" or "header" in words:
        return HEADER
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    if tag in _BOILERPLATE_TAGS or words & _BOILERPLATE_WORDS or is_hidden:
        return FURNITURE
    if tag in (ARTICLE, MAIN) or values.get("role") == MAIN:
        return ARTICLE if tag == ARTICLE else MAIN
    return LIKELY_ARTICLE if words & _ARTICLE_WORDS else None


def _collect_block_indices(elements: list[Element]) -> set[int]:
    """Return the block indices spanned by ``elements``, which must be in closing order. Nested elements are skipped."""
    blocks, covered_start = set(), None
    for element in reversed(elements):
        if covered_start is None or element.end <= covered_start:
            blocks.update(range(element.first, element.end))
            covered_start = element.first
    return blocks
