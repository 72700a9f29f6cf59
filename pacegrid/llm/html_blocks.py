"""Parse a web page into text blocks and score their containers for main content extraction."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from html import unescape

import xxhash

# Tag categories: containers that group blocks, block-level tags (including lists), void tags that
# have no content, and tags whose content is never part of the article.
CONTAINER_TAGS = frozenset(
    """article aside center details dialog div fieldset footer form header main menu nav section
    td""".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | frozenset(
        """address blockquote caption dd dl dt figcaption figure hgroup legend li ol p pre summary table
    tbody tfoot th thead tr ul""".split()
    )
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)

# Keywords in a class, id or role that indicate boilerplate or article content.
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising alert banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies dialog discussion disqus foot
    footer gdpr header masthead menu modal nav navbar navigation newsletter notice pagination popup
    promo recommended related replies reply share sharing sidebar signup social sponsor sponsored
    subscribe toolbar topbar widget""".split()
)
ARTICLE_KEYWORDS = frozenset("article content entry main post story".split())

# The open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys([*HEADING_TAGS, "p"], HEADING_TAGS),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
    |(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    |[!?/][^>]*+>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display:\s*none|visibility:\s*hidden")
_STATE_CLASS_PATTERN = re.compile(r"(?:category|has|is|no|tag|with)-")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NUMBERED_TOKEN_PATTERN = re.compile(r"(?<![a-z0-9])[a-z]*+[0-9][a-z0-9]*+")


@dataclass(frozen=True, slots=True)
class _TagInfo:
    """Element metadata parsed from a start tag. ``step`` is its segment of the normalized path."""

    step: str
    unseen: bool = False
    furniture: bool = False
    header: bool = False
    landmark: bool = False
    bonus: float = 1.0


def _parse_start_tag(tag: str, raw_attrs: str) -> _TagInfo:
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
    }
    classes = [
        name
        for name in attrs.get("class", "").split()
        if not _STATE_CLASS_PATTERN.match(name)
    ]
    element_id = attrs.get("id", "")
    role = attrs.get("role", "")
    names = sorted(
        {
            _NUMBERED_TOKEN_PATTERN.sub("*", name.lower())
            for name in classes or element_id.split()
        }
    )
    words = {
        word.lower()
        for word in _NAME_TOKEN_PATTERN.findall(
            " ".join([*classes, element_id, role, tag])
        )
    }
    boilerplate_words = words & BOILERPLATE_KEYWORDS
    has_article_hint = not words.isdisjoint(ARTICLE_KEYWORDS)
    is_header = boilerplate_words == {"header"}
    is_article = tag == "article" or attrs.get("itemprop") == "articleBody"
    return _TagInfo(
        step=".".join([tag, *names]),
        unseen=tag in NON_CONTENT_TAGS
        or "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))),
        furniture=tag == "form"
        or bool(boilerplate_words)
        and not (is_header and has_article_hint),
        header=is_header,
        landmark=tag in ("h1", "main") or role == "main",
        bonus=2.0 if is_article else 1.2 if has_article_hint else 1.0,
    )


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element. ``path`` is a hash of its normalized DOM path from the root."""

    tag: str
    look: _TagInfo
    parent: Element | None = None
    path: int = 0
    in_article: bool = False
    has_landmark: bool = False
    dropped: bool = False
    has_title: bool = False
    all_prose: int = 0
    prose: int = 0
    link_text: int = 0
    links: int = 0
    direct: int = 0
    nested: float = 0.0
    branches: int = 0
    score: float = 0.0

    def path_text(self) -> str:
        """Return the normalized DOM path, such as ``body>div.post-*>article``."""
        segments, element = [], self
        while element:
            segments.append(element.look.step)
            element = element.parent
        return ">".join(reversed(segments))


def _hash_path(dom_path: str) -> int:
    path_hash = 0
    for segment in dom_path.split(">")[1:]:
        path_hash = xxhash.xxh64_intdigest(segment.encode(), path_hash)
    return path_hash


class ParsedPage:
    """A page's blocks and containers, parsed in linear time. Tolerates unclosed and stray tags.

    ``tag_cache`` caches parsed start tags across pages.
    """

    def __init__(self, html: str, tag_cache: dict[tuple[str, str], _TagInfo]):
        self._looks = tag_cache
        self._elements = [Element("body", _TagInfo("body"))]
        self._blocks: list[tuple[Element, str]] = []
        # Stack of open tags, as (tag, element that receives its text, skip_text, in_link).
        self._open = [("body", self._elements[0], False, False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._link_text = self._articles = 0
        self._read(html)
        self._drop_furniture()
        self._score()

    def _read(self, html: str) -> None:
        parts = [*_MARKUP_PATTERN.split(html), None, None, None, None]
        for text, closing, tag, raw_attrs in zip(
            parts[::5], parts[2::5], parts[3::5], parts[4::5]
        ):
            _, _, skip_text, in_link = self._open[-1]
            if text and not skip_text:
                self._pieces.append(unescape(text))
                self._link_text += in_link * len(self._pieces[-1].strip())
            if tag:
                tag = tag.lower()
                if tag in BLOCK_TAGS or tag in ("br", "hr"):
                    self._end_block()
                if closing and self._depths[tag]:
                    self._close(self._depths[tag][-1])
                elif (
                    not closing
                    and tag not in VOID_TAGS
                    and tag not in ("html", "head", "body")
                ):
                    self._start(tag, raw_attrs)
        self._end_block()

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            element = self._open[-1][1]
            self._blocks.append((element, text))
            element.link_text += min(self._link_text, len(text))
            element.prose += max(len(text) - self._link_text, 0)
            element.all_prose = element.direct = element.prose
        self._pieces, self._link_text = [], 0

    def _close(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop()[0]].pop()

    def _start(self, tag: str, raw_attrs: str) -> None:
        if (tag_info := self._looks.get((tag, raw_attrs))) is None:
            tag_info = self._looks[tag, raw_attrs] = _parse_start_tag(
                tag, raw_attrs.replace(">", "")
            )
        if tag in BLOCK_TAGS:
            while (
                open_tag := self._open[-1][1].tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(self._depths[open_tag][-1])
        _, element, skip_text, in_link = self._open[-1]
        if tag in BLOCK_TAGS:
            path_hash = xxhash.xxh64_intdigest(tag_info.step.encode(), element.path)
            in_article = element.in_article or tag in ("article", "main")
            self._articles += tag == "article"
            is_lead_article = (
                tag == "article" and self._articles == 1 and not tag_info.furniture
            )
            element = Element(
                tag,
                tag_info,
                element,
                path_hash,
                in_article,
                tag_info.landmark or is_lead_article,
            )
            self._elements.append(element)
        elif tag == "a":
            element.links += 1
        elif raw_attrs.endswith("/") or not (
            tag_info.unseen or tag_info.furniture or self._depths[tag]
        ):
            return
        skip_text = (
            skip_text or tag_info.unseen or tag_info.furniture and tag not in BLOCK_TAGS
        )
        self._depths[tag].append(len(self._open))
        self._open.append(
            (
                tag,
                element,
                skip_text,
                in_link or tag == "a" and "href" in raw_attrs.lower(),
            )
        )

    def _drop_furniture(self) -> None:
        """Drop what is named as furniture, unless it wraps the article, like a page-wide form."""
        root, *descendants = self._elements
        for element in reversed(descendants):
            element.parent.all_prose += element.all_prose
            element.parent.has_landmark |= element.has_landmark
        for element in descendants:
            if element.look.header:
                is_content = element.in_article
            else:
                is_content = (
                    element.has_landmark and 4 * element.all_prose > root.all_prose
                )
            element.dropped = (
                element.parent.dropped or element.look.furniture and not is_content
            )

    def _score(self) -> None:
        """Score containers by non-link text length, halving nested text at each branching node."""
        for element in reversed(self._elements):
            is_container = element.tag in CONTAINER_TAGS or not element.parent
            is_menu = element.links > 1 and element.link_text > 3 * element.prose
            if element.dropped or is_menu and element.parent and element.tag != "p":
                element.dropped = True
                continue
            element.has_title |= element.tag == "h1" and element.prose > 0
            is_branching = element.branches + (element.direct > 0) > 1
            weight = element.direct + element.nested / (2 if is_branching else 1)
            if is_container:
                element.score = (
                    weight * element.look.bonus * (2.5 if element.has_title else 1)
                )
            if parent := element.parent:
                parent.prose += element.prose
                parent.link_text += element.link_text
                parent.links += element.links
                parent.has_title |= element.has_title
                if is_container or element.branches:
                    parent.nested += weight
                    parent.branches += weight > 0
                else:
                    parent.direct += weight

    def best_container(self) -> Element | None:
        """Return the highest-scoring container, preferring the innermost on ties."""
        best = max(reversed(self._elements), key=lambda element: element.score)
        return best if best.score else None

    def containers_at(self, dom_path: str) -> list[Element]:
        """Return the containers at ``dom_path`` that score at least 20% of the best match."""
        path_hash = _hash_path(dom_path)
        matches = [
            element
            for element in self._elements
            if element.path == path_hash and element.score
        ]
        best_score = max((element.score for element in matches), default=0)
        return [element for element in matches if 5 * element.score >= best_score]

    def text_of(self, containers: Iterable[Element]) -> str:
        """Return the non-boilerplate blocks in ``containers``, one per line, in document order."""
        included = set(containers)
        for element in self._elements:
            if element.parent in included and not element.dropped:
                included.add(element)
        return "\n".join(text for element, text in self._blocks if element in included)
