"""Parse HTML into a flat sequence of text blocks, each with its word count, link density and page region."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# HTML elements grouped by their effect on text: inline, void, never rendered, and implicitly closed by a sibling.
INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp"
    " small span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HIDDEN_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
OPTIONAL_END_TAGS = set("dd dt li option p td th tr".split())
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())

# Elements whose start tag implicitly closes an open paragraph.
PARAGRAPH_CLOSING_TAGS = HEADING_TAGS | set(
    "address article aside blockquote details dialog div dl fieldset figcaption figure footer form header hgroup hr"
    " main menu nav ol p pre search section table ul".split()
)

# Tags, and keywords in a class, id or role, that identify a page's boilerplate, masthead and article.
BOILERPLATE_TAGS = set("aside dialog footer menu nav".split())
BOILERPLATE_WORDS = set(
    "ad ads advert advertisement adverts advertising alert banner breadcrumb breadcrumbs comment comments complementary"
    " consent contentinfo cookie cookies copyright dialog disclaimer discussion foot footer gdpr login menu modal nav"
    " navbar navigation newsletter notice pager pagination popup promo recommended related replies reply respond"
    " responses search share sharing side sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
MASTHEAD_WORDS = set("head header masthead topbar".split())
STORY_WORDS = set("article entry post story".split())
ARTICLE_WORDS = STORY_WORDS | {"content", "main"}

# Modifier classes such as "has-sidebar" or "tag-social" do not identify an element's role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:has|no|with|is|tag|category)[-_]\S*|[-_](?:has|no|with)[-_]\S*"
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# The parser rejects numeric character references with thousands of digits. These matches are not valid code points.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{64,}")


class Block(NamedTuple):
    """A text block. ``article`` is 2 inside an ``article`` element, 1 inside another content element, otherwise 0."""

    text: str
    words: int
    link_density: float
    heading: int
    furniture: int
    article: int


class _Region(NamedTuple):
    tag: str = ""
    unseen: bool = False
    link: bool = False
    heading: bool = False
    furniture: bool = False
    form: bool = False
    article: int = 0
    paragraph: bool = False


def extract_text_blocks(html: str | None) -> list[Block]:
    """Split ``html`` into text blocks.

    Character references are decoded, whitespace is collapsed, and unclosed elements end with their parent.
    """
    parser = _BlockParser()
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub("&#0", html or "").replace("<![", "<! ["))
    parser.close()
    parser.end_block()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [_Region()]
        self._open_tags = Counter()
        self._parts: list[tuple[str, _Region]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        elif tag in PARAGRAPH_CLOSING_TAGS and self._open[-1].paragraph:
            self.handle_endtag("p")
        elif tag not in INLINE_TAGS and tag not in HIDDEN_TAGS:
            self.end_block()
        if tag not in VOID_TAGS:
            if tag == "a" or tag in OPTIONAL_END_TAGS and self._open[-1].tag == tag:
                self.handle_endtag(tag)
            self._open.append(_create_child_region(self._open[-1], tag, dict(attrs)))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE_TAGS and tag not in HIDDEN_TAGS and tag not in VOID_TAGS:
            self.end_block()
        open_count = self._open_tags[tag]
        while open_count and self._open_tags[tag] == open_count:
            self._open_tags[self._open.pop().tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._parts.append((data, self._open[-1]))

    def end_block(self) -> None:
        parts, self._parts = self._parts, []
        if words := "".join(text for text, _ in parts).split():
            n_link_words = sum(
                len(text.split()) for text, region in parts if region.link
            )
            _, region = max(parts, key=lambda part: len(part[0].strip()))
            markup_features = (
                int(region.heading),
                int(region.furniture or region.form),
                region.article,
            )
            self.blocks.append(
                Block(
                    " ".join(words),
                    len(words),
                    min(n_link_words / len(words), 1.0),
                    *markup_features,
                )
            )


def _create_child_region(
    parent: _Region, tag: str, attributes: dict[str, str | None]
) -> _Region:
    keywords = set()
    is_hidden = False
    is_heading = parent.heading or tag in HEADING_TAGS
    if attributes and tag not in ("html", "body"):
        element_id = attributes.get("id") or ""
        # A multi-word heading id, such as "social-history", is a slug of the heading text and not a region name.
        if is_heading and len(_NAME_WORD_PATTERN.findall(element_id)) > 1:
            element_id = ""
        attribute_text = " ".join(
            [
                element_id,
                *(attributes.get(name) or "" for name in ("class", "role", "itemprop")),
            ]
        )
        keywords = {
            word.lower()
            for word in _NAME_WORD_PATTERN.findall(
                _MODIFIER_CLASS_PATTERN.sub("", attribute_text)
            )
        }
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
    article_level = (
        2
        if tag == "article"
        else int(tag == "main" or not keywords.isdisjoint(ARTICLE_WORDS))
    )
    in_article = parent.article or not keywords.isdisjoint(STORY_WORDS)
    is_masthead = (
        tag == "header" or not keywords.isdisjoint(MASTHEAD_WORDS)
    ) and not in_article
    is_boilerplate = (
        is_masthead
        or tag in BOILERPLATE_TAGS
        or not keywords.isdisjoint(BOILERPLATE_WORDS)
    )
    return _Region(
        tag,
        parent.unseen or is_hidden or tag in HIDDEN_TAGS,
        parent.link or tag == "a" and "href" in attributes,
        is_heading,
        "main" not in (tag, attributes.get("role"))
        and (parent.furniture or is_boilerplate),
        # Some frameworks wrap the whole page, including the article, in a single form.
        (parent.form or tag == "form") and not article_level,
        max(parent.article, article_level),
        tag == "p" or parent.paragraph and tag in INLINE_TAGS and tag != "a",
    )
