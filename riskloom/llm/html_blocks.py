"""Parse a web page into text blocks and extract numeric features for each block."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np

FEATURES = (
    "n_words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "is_heading",
    "in_furniture",
    "content_rank",
    "is_outranked",
)

# HTML elements grouped by layout behaviour.
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr
    ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "button canvas iframe noscript object script select style svg template textarea title".split()
)
_CLOSED_BY_SIBLING = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}

# Tags and class, id or role keywords that commonly identify page sections.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment commentlist comments
    complementary consent contentinfo cookie cookies copyright dialog footer gdpr masthead menu menubar modal nav navbar
    navigation newsletter notice pagination popup promo related replies reply respond share sidebar signup social
    sponsor sponsored subscribe toolbar topbar widget""".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
_MAIN_WORDS = frozenset("content main".split())
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_STATE_CLASS = re.compile(r"\b(?:has|no|with|without|tag|category)[-_]\S+")
_MAIN_RANK, _ARTICLE_RANK = 1, 2

# Comment section headings in English, French, German and Spanish.
_COMMENTS_HEADING = re.compile(
    r"(\d+ |readers?'? |user )?(comments?|commentaires?|kommentare?|comentarios?)( \(\d+\))?:?"
    r"|\d+ (responses?|repl(y|ies))|(leave|post|add) a (comment|reply)",
    re.IGNORECASE,
)
# Minimum fraction of the page's prose that an ancestor of the headline must contain to be treated as the article.
_ARTICLE_SHARE = 1 / 3


class ElementContext(NamedTuple):
    """Context inherited from enclosing elements. ``furniture_depth`` is the nesting depth of boilerplate elements."""

    heading: str = ""
    furniture_depth: int = 0
    content_rank: int = 0
    in_link: bool = False
    is_unseen: bool = False


class Block(NamedTuple):
    """Text between two block-level tags, with whitespace collapsed.

    ``shared_depth`` is the number of block-level ancestors shared with the previous block.
    """

    text: str
    n_words: int
    link_density: float
    place: ElementContext
    shared_depth: int


class _OpenElement(NamedTuple):
    tag: str
    place: ElementContext
    block_tag: str
    depth: int


def flatten(html: str) -> list[Block]:
    """Return a page's non-empty text blocks in order. Unclosed and unmatched tags are tolerated."""
    parser = _BlockParser()
    # The standard library parser rejects unknown marked sections, which browsers treat as comments.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    return parser.blocks


def extract_features(blocks: list[Block]) -> np.ndarray:
    """Return one row of ``FEATURES`` per block. Neighbour features are zero-padded at the start and end of the page."""
    contexts = [block.place for block in blocks]
    # Some sites wrap the whole page in a form or a div named after the sidebar. Such wrappers are not boilerplate.
    depths = {context.furniture_depth for context in contexts}
    wrapper_depth = (
        min(depths)
        if any(context.heading or context.content_rank for context in contexts)
        else 0
    )
    best_rank = max(
        (
            context.content_rank
            for context in contexts
            if context.furniture_depth == wrapper_depth
        ),
        default=0,
    )
    is_candidate = [
        context.furniture_depth == wrapper_depth and context.content_rank == best_rank
        for context in contexts
    ]
    article_range = (
        range(len(blocks))
        if best_rank == _ARTICLE_RANK
        else _find_article_range(blocks, is_candidate)
    )
    article_range = _trim_comments(blocks, is_candidate, article_range)
    outranked = (
        context.content_rank < best_rank or i not in article_range
        for i, context in enumerate(contexts)
    )
    markup_features = [
        (
            bool(context.heading),
            context.furniture_depth > wrapper_depth,
            context.content_rank,
            is_outranked,
        )
        for context, is_outranked in zip(contexts, outranked)
    ]
    text_stats = [
        (0, 0),
        *((block.n_words, block.link_density) for block in blocks),
        (0, 0),
    ]
    rows = [
        (*current, *before, *after, *markup)
        for before, current, after, markup in zip(
            text_stats, text_stats[1:], text_stats[2:], markup_features
        )
    ]
    return np.array(rows, float).reshape(-1, len(FEATURES))


def _find_article_range(blocks: list[Block], is_candidate: list[bool]) -> range:
    """Return the block range of the smallest element containing the headline and enough prose.

    Falls back to all blocks unless there is exactly one headline and some other prose.
    """
    prose_counts = (
        np.array([block.n_words * (1 - block.link_density) for block in blocks])
        * is_candidate
    )
    headlines = [
        i
        for i, block in enumerate(blocks)
        if block.place.heading == "h1" and prose_counts[i]
    ]
    if len(headlines) != 1:
        return range(len(blocks))
    (headline_idx,), depths = headlines, np.array(
        [block.shared_depth for block in blocks]
    )
    before = np.minimum.accumulate(depths[headline_idx:0:-1])[::-1]
    after = np.minimum.accumulate(depths[headline_idx + 1 :])
    ancestor_depths = np.concatenate([before, [depths.max() + 1], after])
    prose_counts[headline_idx] = 0
    if not prose_counts.any():
        return range(len(blocks))
    prose_by_depth = np.cumsum(np.bincount(ancestor_depths, prose_counts)[::-1])[::-1]
    indices = np.flatnonzero(
        ancestor_depths
        >= np.flatnonzero(prose_by_depth >= _ARTICLE_SHARE * prose_counts.sum())[-1]
    )
    return range(indices[0], indices[-1] + 1)


def _trim_comments(
    blocks: list[Block], is_candidate: list[bool], article_range: range
) -> range:
    """Truncate the article range at the first comment section heading that follows article prose."""
    seen_prose = False
    for i in article_range:
        block = blocks[i]
        if not is_candidate[i] or block.link_density == 1:
            continue
        if (
            seen_prose
            and block.place.heading
            and _COMMENTS_HEADING.fullmatch(block.text)
        ):
            return range(article_range.start, i)
        seen_prose |= not block.place.heading
    return article_range


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._open = [_OpenElement("", ElementContext(), "", 0)]
        self._n_open = Counter()
        self._texts: list[str] = []
        self._link_chars = 0
        self._place = ElementContext()
        self._shared_depth = 0

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCK_TAGS:
            self._end_block()
            enclosing_tag = self._open[-1].block_tag
            if enclosing_tag == "p" or tag in _CLOSED_BY_SIBLING.get(enclosing_tag, ()):
                self.handle_endtag(enclosing_tag)
        elif tag == "a":
            self.handle_endtag(tag)
        elif tag == "br":
            self.handle_data(" ")
        if tag not in _VOID_TAGS:
            parent = self._open[-1]
            context = _derive_context(parent.place, tag, dict(attrs))
            # Section tags subdivide a single text rather than separate different texts, so they add no depth.
            depth = parent.depth + (tag in _BLOCK_TAGS and tag != "section")
            self._open.append(
                _OpenElement(
                    tag, context, tag if tag in _BLOCK_TAGS else parent.block_tag, depth
                )
            )
            self._n_open[tag] += 1

    def handle_endtag(self, tag):
        if tag in _BLOCK_TAGS:
            self._end_block()
        target_count = self._n_open[tag] - 1
        while self._n_open[tag] > target_count >= 0:
            self._n_open[self._open.pop().tag] -= 1
        self._shared_depth = min(self._shared_depth, self._open[-1].depth)

    def handle_data(self, data):
        context = self._open[-1].place
        if context.is_unseen:
            return
        if context.furniture_depth != self._place.furniture_depth:
            self._end_block()
        if not self._texts:
            self._place = context
        self._texts.append(data)
        if context.in_link:
            self._link_chars += sum(map(len, data.split()))

    def close(self):
        super().close()
        self._end_block()

    def _end_block(self):
        if words := "".join(self._texts).split():
            text = " ".join(words)
            link_density = self._link_chars / (len(text) - len(words) + 1)
            self.blocks.append(
                Block(text, len(words), link_density, self._place, self._shared_depth)
            )
            self._shared_depth = self._open[-1].depth
        self._texts, self._link_chars = [], 0


def _derive_context(
    parent: ElementContext, tag: str, attributes: dict[str, str | None]
) -> ElementContext:
    keywords, is_hidden = set(), False
    if attributes and tag not in ("html", "body"):
        attribute_text = " ".join(
            attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")
        )
        keywords = {
            word.lower()
            for word in _NAME_WORD.findall(_STATE_CLASS.sub("", attribute_text))
        }
        is_hidden = "hidden" in attributes or "display:none" in (
            attributes.get("style") or ""
        ).replace(" ", "")
    rank = parent.content_rank
    if tag in _BLOCK_TAGS and tag != "p" and tag not in _HEADINGS:
        keywords.add(tag)
        rank = max(
            rank,
            (
                _ARTICLE_RANK
                if keywords & _ARTICLE_WORDS
                else _MAIN_RANK if keywords & _MAIN_WORDS else 0
            ),
        )
    if "header" in keywords:
        # An article header contains the headline, whereas a page header is boilerplate.
        is_boilerplate = rank < _ARTICLE_RANK
    else:
        is_boilerplate = tag in _BOILERPLATE_TAGS
    is_boilerplate |= bool(keywords & _BOILERPLATE_WORDS)
    return ElementContext(
        heading=(
            tag if tag in _HEADINGS else "" if tag in _BLOCK_TAGS else parent.heading
        ),
        furniture_depth=0 if tag == "main" else parent.furniture_depth + is_boilerplate,
        content_rank=rank,
        in_link=parent.in_link or (tag == "a" and "href" in attributes),
        is_unseen=parent.is_unseen or is_hidden or tag in _NON_TEXT_TAGS,
    )
