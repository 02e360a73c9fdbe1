"""A small labelled dataset of synthetic pages for training the block classifier when no labelled crawl is available.

The pages cover common markup styles: semantic elements, descriptive class names, a bare main column, a headline as the
only hint, and no hints at all. The classifier has no lexical features, so one placeholder word is used for all article
text and another for boilerplate.
"""

import random

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.tables import create_small_dataframe

# Each style maps page sections to their opening tags. Unlisted sections default to a plain div.
_STYLES = (
    {
        "menu": "nav",
        "header": "header",
        "notice": 'div class="cookie-notice"',
        "advert": 'div class="ad"',
        "column": "main",
        "article": "article",
        "comments": 'section id="comments"',
        "sidebar": "aside",
        "footer": "footer",
    },
    {
        "menu": 'div class="menu"',
        "header": 'div id="header"',
        "advert": 'div class="sponsored"',
        "article": 'div class="post"',
        "comments": 'div class="comments"',
        "sidebar": 'div id="sidebar"',
        "footer": 'div id="footer"',
    },
    {"article": "article", "comments": "section"},
    {
        "menu": "nav",
        "advert": "aside",
        "article": 'div id="content"',
        "comments": "section",
        "footer": "footer",
    },
    {
        "headline": "h2",
        "menu": "nav",
        "advert": 'div class="ad"',
        "comments": 'div id="comments"',
        "footer": "footer",
    },
    {},
    {"headline": "h2"},
)


def generate_example_pages(
    spark: SparkSession, pages_per_style: int = 160, seed: int = 0
) -> DataFrame:
    """Generate rows of ``html`` and the expected ``main_text``. Output is deterministic for a given seed."""
    rng = random.Random(seed)
    pages = [
        _generate_page(rng, style) for style in _STYLES for _ in range(pages_per_style)
    ]
    return create_small_dataframe(spark, pages, "html string, main_text string")


def _generate_page(rng: random.Random, style: dict[str, str]) -> tuple[str, str]:
    def render_section(name: str, content: str, probability: float = 1.0) -> str:
        opening_tag = style.get(name, "div")
        return (
            f"<{opening_tag}>{content}</{opening_tag.split()[0]}>"
            if rng.random() < probability
            else ""
        )

    def generate_filler(min_words: int, max_words: int) -> str:
        return "other " * rng.randint(min_words, max_words)

    def sample_small_count() -> int:
        return rng.randint(1, rng.choice((2, 12, 12)))

    def render_links(max_words: int) -> str:
        items = "".join(
            f'<li><a href="/">{generate_filler(1, max_words)}</a>'
            for _ in range(rng.randint(3, 7))
        )
        return f"<ul>{items}</ul>"

    has_article_markup = "article" in style
    short_ratio = rng.choice((0.1, 0.4, 1.0 if has_article_markup else 0.4))
    lengths = [
        sample_small_count() if rng.random() < short_ratio else rng.randint(20, 150)
        for _ in range(sample_small_count())
    ]
    if not has_article_markup:
        lengths[0], lengths[-1] = rng.randint(20, 150), rng.randint(20, 150)
    headline_length = sample_small_count() * (rng.random() < 0.85)
    heading_tag = style.get("headline", "h1")
    body = [f"<{heading_tag}>{'story ' * headline_length}</{heading_tag}>"]
    for length in lengths:
        link_length = (
            round(length * rng.uniform(0, 0.8 if has_article_markup else 0.3) - 0.5)
            if rng.random() < 0.3
            else 0
        )
        body.append(
            f'<p>{"story " * (length - link_length)}<a href="/">{"story " * link_length}</a></p>'
        )
        body.append(
            render_section("advert", generate_filler(2, 60), 0.1 * ("advert" in style))
        )
    body.append(render_section("links", render_links(8), 0.2))
    comments = "".join(
        f"<p>{generate_filler(3, 120)}</p>" for _ in range(rng.randint(1, 5))
    )
    column = render_section("article", "".join(body)) + render_section(
        "comments", comments, 0.6 * ("comments" in style)
    )
    top = [
        render_section("header", generate_filler(1, 6), 0.7),
        render_section(
            "notice", generate_filler(5, 60 if has_article_markup else 16), 0.4
        ),
        render_section("menu", render_links(2)),
        render_section("advert", generate_filler(2, 16), 0.6),
    ]
    bottom = [
        render_section(
            "sidebar", f"<h3>{generate_filler(1, 3)}</h3>{render_links(8)}", 0.7
        ),
        render_section("footer", generate_filler(3, 16)),
    ]
    # Start or end some pages with the article so the tree does not learn to always reject the first and last blocks.
    top, bottom = (
        "".join(sections) * (rng.random() < 0.75) for sections in (top, bottom)
    )
    return (
        f"<html><body>{top}{render_section('column', column)}{bottom}</body></html>",
        "story " * (headline_length + sum(lengths)),
    )
