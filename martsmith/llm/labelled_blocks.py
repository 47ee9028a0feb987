"""A small hand-written dataset of labelled text blocks, based on common page layouts.

Each line describes one page section: its type, followed by the word count of each block. A
``:percent`` suffix gives the block's link density, and an ``h`` prefix marks a heading. Blocks in
an ``article`` are positive examples. In-article ``links``, the surrounding boilerplate (``frame``)
and text without semantic markup (``loose``) are negative examples.
"""

from __future__ import annotations

import re
from itertools import product

from martsmith.llm.html_blocks import CONTENT, FURNITURE, UNMARKED, Block

LAYOUTS = {
    "news story": """
        frame    24:10 2:100 1:100 1:100 2:100 7
        article  h9 4 38 61:5 12 h4 85 3 47:12
        links    1:100 1:100 2:100
        frame    h2 8:100 6:100 11:100 14:20
    """,
    "blog post with comments": """
        frame    h3:100 1:100 1:100 1:100
        article  h6 120 9 74:8 6:100 52 17
        frame    h2 5:40 43 5:40 8 4:50 96 9:30
    """,
    "short note": """
        frame    1:100 1:100 1:100 12
        article  h3 7
        frame    10
    """,
    "manual page": """
        frame    1:100 2:100 3:100 2:100
        loose    5:80
        article  h2 27:15 1 2 5 h1 33 210 14:45 2 1
        links    2:100 2:100
        frame    6:35
    """,
    "recipe": """
        loose    18:15 1:100 2:100
        article  h5 44 h1 3 4 2 3 h1 22 31 8
        frame    9 35 3:100 5:100
        loose    4
    """,
    "essay": """
        frame    2:100 1:100
        article  h11 340 156 19:100 98 280 41:30 5
        links    7:100 9:90 5:100
        loose    13
    """,
    "headline alone": """
        frame    1:100 3
        article  h1 1
        frame    58:5
    """,
    "link digest": """
        frame    1:100 1:100 2:100
        article  h7:100 26 5:100 18 9:60 3 4:100 35 12:70 21
        frame    1:100 2:100 1:100 4
    """,
    "shop notice": """
        frame    2:100 2:100 6
        article  h4 49 8:55 13
        frame    2:100 1:100 2
    """,
    "plain letter": "article 2 64 29 15 3",
    "bare sentence": "article 6",
}

# A block marked up as article content is positive, regardless of its length or its neighbours.
MARKED_LAYOUTS = [
    f"{before}\narticle {word_count}\n{after}"
    for word_count in (1, 8, 20, 90)
    for before, after in product(("", "links 3:100", "frame 30"), repeat=2)
]

_REGIONS = {"article": CONTENT, "links": CONTENT, "frame": FURNITURE, "loose": UNMARKED}

# Sites may mark up all regions, only boilerplate, only content, or nothing. Each layout and its
# article-only version is generated in all four variants, so the model falls back on word counts
# and link density when semantic markup is missing.
_MARKED_REGION_SETS = ({FURNITURE, CONTENT}, {FURNITURE}, {CONTENT}, set())


def build_labelled_pages() -> list[dict]:
    """Build training pages, each with ``blocks`` (without text) and their ``wanted`` labels."""
    article_only_layouts = re.findall("article.*", "\n".join(LAYOUTS.values()))
    variants = [
        *product([*LAYOUTS.values(), *article_only_layouts], _MARKED_REGION_SETS),
        *product(MARKED_LAYOUTS, _MARKED_REGION_SETS[:1]),
    ]
    return [_build_page(layout, marked_regions) for layout, marked_regions in variants]


def _build_page(layout: str, marked_regions: set[int]) -> dict:
    blocks, labels = [], []
    for section, block_specs in re.findall(r"([a-z]+) +(.*)", layout):
        region = _REGIONS[section] if _REGIONS[section] in marked_regions else UNMARKED
        for heading, word_count, link_pct in re.findall(
            r"(h?)(\d+):?(\d*)", block_specs
        ):
            blocks.append(
                Block(
                    "", int(word_count), int(link_pct or 0) / 100, region, bool(heading)
                )
            )
            labels.append(section == "article")
    return {"blocks": blocks, "wanted": labels}
