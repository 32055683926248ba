"""Main text of layouts that the model was not fitted on. All pages are made up for the test."""

import pytest

from lakeledger.llm.main_text import fit, main_text
from lakeledger.llm.page_examples import LABELLED_PAGES

RIVER = "The river rose again on Monday, and the lower town was closed. Nobody was hurt, the mayor said."
WALL = "Repairs will take a year. The old wall had stood since the last flood, which few remember."
NAV = '<nav><ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li></ul></nav>'
FOOT = "<footer><p>Imprint and contact. All rights reserved.</p></footer>"

LAYOUTS = {
    "text right in a div": (f"<body>{NAV}<div>{RIVER}</div>{FOOT}</body>", [RIVER]),
    "text right in the body": (f"<body>{NAV}{RIVER}{FOOT}</body>", [RIVER]),
    "lines in the body": (f"<html><body>{RIVER}<br>{WALL}</body></html>", [f"{RIVER} {WALL}"]),
    "no markup": (RIVER, [RIVER]),
    "no markup, short": ("Closed today", ["Closed today"]),
    "paragraphs without a body": (f"<p>{RIVER}</p><p>{WALL}</p>", [RIVER, WALL]),
    "list of links in the article": (
        f'<body>{NAV}<article><h1>Flood</h1><p>{RIVER}</p><ul><li><a href="/a">Report of the council</a></li>'
        f'<li><a href="/b">Map of the river</a></li></ul><p>{WALL}</p></article>{FOOT}</body>',
        ["Flood", RIVER, "Report of the council", "Map of the river", WALL]),
    "paragraph that is one link": (
        f'<body>{NAV}<article><p>{RIVER}</p><p><a href="/a">Read the full report of the council</a></p><p>{WALL}</p></article>'
        f"{FOOT}</body>", [RIVER, "Read the full report of the council", WALL]),
    "section with the id menu": (
        f'<body>{NAV}<article><h1>Dinner</h1><p>{RIVER}</p><section id="menu"><h2>Menu</h2><p>{WALL}</p></section></article>'
        f"{FOOT}</body>", ["Dinner", RIVER, "Menu", WALL]),
    "menu in a table cell": (
        f'<body><table><tr><td><a href="/">Home</a><br><a href="/n">News</a></td><td><h1>Flood</h1><p>{RIVER}</p><p>{WALL}</p>'
        "</td></tr></table></body>", ["Flood", RIVER, WALL]),
    "rows of a table as header and footer": (
        f'<body><table><tr><td colspan=2><a href="/">Home</a> | <a href="/n">News</a></td></tr><tr><td><ul><li><a href="/">Home'
        f"</a></li></ul></td><td>{RIVER}<br>{WALL}</td></tr><tr><td colspan=2>Copyright 2020</td></tr></table></body>",
        [f"{RIVER} {WALL}"]),
    "unclosed quotes": (
        f'<body>{NAV}<article><h1 title="Flood>Flood</h1><p>{RIVER}</p><p class="x">{WALL}</p><p class="y>{RIVER}</p></article>'
        f"{FOOT}</body>", ["Flood", RIVER, WALL, RIVER]),
    "table of figures": (
        f"<body>{NAV}<article><p>{RIVER}</p><table><tr><th>Year</th><th>Level</th></tr><tr><td>1990</td><td>4 m</td></tr></table>"
        f"</article>{FOOT}</body>", [RIVER, "Year", "Level", "1990", "4 m"]),
    "boxes without names": (
        f'<body><div><div><a href="/">Home</a> <a href="/n">News</a></div><div><h1>Flood</h1><div>{RIVER}</div><div>{WALL}</div>'
        f'</div><div><a href="/x">Imprint</a></div></div></body>', ["Flood", RIVER, WALL]),
    "comments below": (
        f'<body>{NAV}<div>{RIVER}<p>{WALL}</p></div><div class="comments"><div class="comment">{RIVER}</div></div>{FOOT}</body>',
        [RIVER, WALL]),
    "short article, long sidebar": (f"<body>{NAV}<article><p>Yes.</p></article><aside>{RIVER}</aside>{FOOT}</body>", ["Yes."]),
    "advert in the article": (
        f'<body>{NAV}<article><p>{RIVER}</p><div class="ad">Buy now. {WALL}</div><p>{WALL}</p></article>{FOOT}</body>',
        [RIVER, WALL]),
}


@pytest.fixture(scope="module")
def model():
    return fit(LABELLED_PAGES)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_layout(model, layout):
    page, blocks = LAYOUTS[layout]
    assert main_text(model, page) == "\n".join(blocks)


def test_many_open_quotes_take_linear_time(model):
    assert main_text(model, "<p " + "\"'" * 200_000) is not None
