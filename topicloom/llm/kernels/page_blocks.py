"""Extract the leaf blocks of a web page (runs of text between block-level tags) and their features."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# HTML element categories: void (no content), never rendered as text, and block-level.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio canvas iframe noscript object script select style svg template textarea title video".split()
)
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hr label legend li main menu nav ol p pre section summary table td "
    "th tr ul".split()
)
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}

# Tag names and class, id and role keywords that commonly identify each section of a page.
CUE_WORDS = {
    "advert": "ad ads adsbygoogle advert advertisement advertising promo promoted sponsor sponsored",
    "article": "article articlebody",
    "comment": "comment commentlist comments discussion disqus feedback replies reply respond responses",
    "content": "content entry main post story",
    "footer": "bottom colophon contentinfo copyright foot footer imprint legal",
    "form": "button form login newsletter search signup subscribe",
    "header": "banner header masthead topbar",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination share sharing social",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice notification paywall popup",
    "sidebar": "aside complementary rail recommended related side sidebar teaser trending widget",
}
MAIN_CUES = frozenset({"article", "content"})

_CUE_BY_WORD = {word: cue for cue, words in CUE_WORDS.items() for word in words.split()}
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# A class such as "has-sidebar" describes an element's context, not the element itself.
_STATE_CLASS = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Element(NamedTuple):
    """An open element and its inherited state: the IDs of its block and that block's ancestors, tags and cues."""

    tag: str = ""
    block_tag: str = ""
    lineage: tuple[int, ...] = (0, 0, 0, 0)
    tags: frozenset[str] = frozenset()
    cues: frozenset[str] = frozenset()
    nearest_cues: frozenset[str] = frozenset()
    is_link: bool = False
    is_unseen: bool = False


class Block(NamedTuple):
    """A leaf block: its whitespace-normalized ``text``, link density and enclosing ``element``."""

    text: str
    link_share: float
    element: Element


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return the visible blocks of ``html`` in document order. Missing and unmatched end tags are tolerated."""
    parser = _BlockParser()
    parser.feed(html.removeprefix("\ufeff"))
    parser.close()
    return _drop_wrapper_cues(parser.blocks)


def extract_block_features(blocks: list[Block]) -> list[list[str]]:
    """Return features describing each block's ancestors, text and location in the page."""
    content_scores = Counter()
    link_lengths = Counter()
    text_lengths = Counter()
    for text, link_density, element in blocks:
        for ancestor in element.lineage[1:3]:
            link_lengths[ancestor] += len(text) * link_density
            text_lengths[ancestor] += len(text)
        content_scores[element.lineage[1]] += (
            len(text) * (1 - link_density) * (1 if element.cues <= MAIN_CUES else 1e-3)
        )
    densest_id = max(content_scores, key=content_scores.get, default=None)
    page_cues = {
        cue
        for block in blocks
        if block.element.cues <= MAIN_CUES
        for cue in block.element.cues
    }
    return [
        [
            "bias",
            f"tag:{element.block_tag}",
            *(f"within:{tag}" for tag in element.tags if tag != "body"),
            *(f"cue:{cue}" for cue in element.cues),
            *(f"nearest:{cue}" for cue in element.nearest_cues),
            *(f"outside:{cue}" for cue in page_cues - element.cues),
            f"unmarked:{element.cues <= MAIN_CUES}",
            f"densest:{element.lineage.index(densest_id) if densest_id in element.lineage else 'elsewhere'}",
            f"length:{min(len(text).bit_length(), 9) // 2}",
            f"links:{round(3 * link_density)}",
            f"links_nearby:{round(3 * link_lengths[element.lineage[1]] / text_lengths[element.lineage[1]])}",
            f"sentence:{text[-1] in '.!?。'}",
            f"copyright:{text.startswith(('©', 'Copyright'))}",
        ]
        for text, link_density, element in blocks
    ]


def _drop_wrapper_cues(blocks: list[Block]) -> list[Block]:
    """Drop boilerplate cues shared by all distinct page sections (e.g. a page-wide form), as they carry no signal."""
    cue_sets = {block.element.cues for block in blocks}
    wrapper_cues = (
        frozenset.intersection(*cue_sets) - MAIN_CUES
        if len(cue_sets) > 1
        else frozenset()
    )

    def strip_cues(element: Element) -> Element:
        return element._replace(
            cues=element.cues - wrapper_cues,
            nearest_cues=element.nearest_cues - wrapper_cues,
        )

    return (
        [block._replace(element=strip_cues(block.element)) for block in blocks]
        if wrapper_cues
        else blocks
    )


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [Element()]
        self._open_tags = Counter()
        self._texts: list[str] = []
        self._link_length = self._numbered = 0

    def handle_starttag(self, tag, attributes):
        if tag in _BLOCK_TAGS:
            self._end_block()
            if self._open[-1].tag == "p" or not self._open[-1].is_unseen:
                self.handle_endtag("p")
            if self._open[-1].block_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(self._open[-1].block_tag)
        if tag == "br":
            self.handle_data(" ")
        elif tag not in _VOID_TAGS:
            self._open.append(self._child(tag, dict(attributes)))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag):
        if tag in _BLOCK_TAGS:
            self._end_block()
        target_depth = self._open_tags[tag] - 1
        while 0 <= target_depth < self._open_tags[tag]:
            if self._open[-1].tag in _BLOCK_TAGS:
                self._end_block()
            self._open_tags[self._open.pop().tag] -= 1

    def handle_data(self, data):
        element = self._open[-1]
        if not element.is_unseen:
            self._texts.append(data)
            self._link_length += element.is_link * len(data.strip())

    def parse_marked_section(self, i, report=1):
        # Browsers treat "<![" as the start of a comment; some versions of the standard parser raise an error.
        return self.parse_bogus_comment(i, report)

    def close(self):
        super().close()
        self._end_block()

    def _child(self, tag: str, attributes: dict[str, str | None]) -> Element:
        parent = self._open[-1]
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style") or "")
        )
        flags = (
            parent.is_link or "href" in attributes,
            parent.is_unseen or is_hidden or tag in _INVISIBLE_TAGS,
        )
        if tag not in _BLOCK_TAGS:
            return Element(tag, *parent[1:6], *flags)
        words = [tag]
        if attributes and tag != "body":
            attribute_text = " ".join(
                attributes.get(name) or ""
                for name in ("class", "id", "itemprop", "role")
            )
            words += [
                part.lower()
                for part in _NAME_PART.findall(_STATE_CLASS.sub("", attribute_text))
            ]
        own_cues = frozenset(
            _CUE_BY_WORD[word] for word in words if word in _CUE_BY_WORD
        )
        # An article's header contains its title, which is part of the main content.
        is_title = tag == "h1" and "article" in parent.cues
        cues = (
            parent.cues - {"header"} | own_cues if is_title else parent.cues | own_cues
        )
        self._numbered += 1
        lineage = (self._numbered, *parent.lineage[:-1])
        return Element(
            tag,
            tag,
            lineage,
            parent.tags | {tag},
            cues,
            own_cues or parent.nearest_cues & cues,
            *flags,
        )

    def _end_block(self) -> None:
        if self._texts:
            if text := " ".join("".join(self._texts).split()):
                self.blocks.append(
                    Block(text, min(self._link_length / len(text), 1.0), self._open[-1])
                )
            self._texts, self._link_length = [], 0
