"""Synthetic pages with known main text, used to train the block classifier when no other labelled data is available.

Each page combines one of a few layouts with one of three markup styles. The classifier uses a block's word count, not
its vocabulary, so each block repeats a single word that is unique within the page.
"""

from __future__ import annotations

import random
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from caremill.llm.runtime import create_broadcast_table

# Block type -> (HTML tag, min words, max words, min link density, max link density).
BLOCK_SPECS = {
    "title": ("h1", 1, 16, 0.0, 0.0),
    "subtitle": ("h2", 1, 9, 0.0, 0.0),
    "paragraph": ("p", 18, 300, 0.0, 0.25),
    "plain_paragraph": ("p", 18, 300, 0.0, 0.0),
    "citing_paragraph": ("p", 4, 40, 0.3, 0.7),
    "line": ("p", 1, 17, 0.0, 0.0),
    "item": ("li", 1, 14, 0.0, 0.0),
    "link": ("li", 1, 3, 1.0, 1.0),
    "teaser": ("li", 3, 16, 0.9, 1.0),
    "small_print": ("div", 2, 14, 0.0, 0.3),
}

# Page region -> (tag for semantic markup, CSS class for class-based markup, block types).
REGION_SPECS = {
    "masthead": ("header", "site-header", "title small_print"),
    "menu": ("nav", "menu", "link link link link"),
    "notice": ("dialog", "cookie-notice", "plain_paragraph"),
    "advert": ("aside", "ad", "line"),
    "sidebar": ("aside", "sidebar", "subtitle paragraph teaser teaser"),
    "related": ("div", "more", "teaser teaser teaser"),
    "form": ("form", "newsletter", "subtitle line"),
    "comments": (
        "aside",
        "comments",
        "subtitle line plain_paragraph small_print paragraph plain_paragraph",
    ),
    "blurb": ("div", "box", "plain_paragraph"),
    "footer": ("footer", "footer", "link link small_print"),
    "imprint": ("div", "end", "small_print"),
    "essay": (
        "article",
        "post",
        "title paragraph line plain_paragraph subtitle paragraph item item plain_paragraph",
    ),
    "report": (
        "main",
        "content",
        "title plain_paragraph paragraph citing_paragraph paragraph line",
    ),
    "brief": ("article", "story", "title plain_paragraph"),
    "note": ("article", "entry", "title line line citing_paragraph item item line"),
}
MAIN_REGIONS = {"essay", "report", "brief", "note"}

# Only markup identifies these regions as main content or boilerplate, so pages with bare markup omit them.
MARKUP_DEPENDENT_REGIONS = {
    "notice",
    "sidebar",
    "comments",
    "blurb",
    "note",
    "form",
    "advert",
}

# A region prefixed with ">" is nested inside the preceding top-level region.
LAYOUTS = [
    "masthead menu essay related footer",
    "notice menu advert report sidebar footer",
    "menu advert note imprint",
    "masthead menu sidebar brief comments form footer",
    "menu blurb essay >advert >related >comments blurb footer",
    "masthead menu related report >form menu imprint",
    "menu note >related notice footer",
    "brief",
]
MARKUP_STYLES = ("semantic", "classes", "bare")
NUM_VARIANTS = 6


def generate_labelled_pages(spark: SparkSession) -> DataFrame:
    """Return synthetic pages with ``html`` and ``main_blocks``, the texts of the blocks that belong to the article."""
    rng = random.Random(0)
    pages = [
        _generate_page(layout, markup, rng)
        for layout, markup, _ in product(LAYOUTS, MARKUP_STYLES, range(NUM_VARIANTS))
    ]
    return create_broadcast_table(
        spark, pages, "html string, main_blocks array<string>"
    )


def _generate_page(
    layout: str, markup: str, rng: random.Random
) -> tuple[str, list[str]]:
    html, main_blocks, closing_tag = [], [], ""
    for entry in layout.split():
        region = entry.lstrip(">")
        if markup == "bare" and region in MARKUP_DEPENDENT_REGIONS:
            continue
        semantic_tag, css_class, block_types = REGION_SPECS[region]
        tag = semantic_tag if markup == "semantic" else "div"
        if region == entry:
            html.append(closing_tag)
            closing_tag = f"</{tag}>"
        html.append(
            f'<{tag} class="{css_class}">' if markup == "classes" else f"<{tag}>"
        )
        for block_type in block_types.split():
            text, block_html = _generate_block(block_type, f"w{len(html)}", rng)
            html.append(block_html)
            if region in MAIN_REGIONS:
                main_blocks.append(text)
        if region != entry:
            html.append(f"</{tag}>")
    return "".join([*html, closing_tag]), main_blocks


def _generate_block(block_type: str, word: str, rng: random.Random) -> tuple[str, str]:
    tag, min_words, max_words, min_link_density, max_link_density = BLOCK_SPECS[
        block_type
    ]
    words = [word] * round(min_words * (max_words / min_words) ** rng.random())
    n_linked = round(len(words) * rng.uniform(min_link_density, max_link_density))
    return (
        " ".join(words),
        f'<{tag}><a href="/">{" ".join(words[:n_linked])}</a> {" ".join(words[n_linked:])}</{tag}>',
    )
