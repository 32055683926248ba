"""Labelled pages in common layouts, for fitting the main-text model.

Elements of the class ``main-text`` and what's inside them are the article; ``not-text``
ends it again. All texts are made up. Each layout comes with short and with long texts.
"""

from __future__ import annotations

LINKS = "".join(f'<li><a href="/{w}">{w}</a></li>' for w in ("Home", "News", "Sport", "World", "Culture", "About"))
SENTENCE = "The committee met on Tuesday, and its members agreed on most of the plan."
ARTICLE = '<h1>Council agrees on the new bridge</h1><p>{0}</p><p>{1}</p><p><b>{2}</b><br><p>{0}</p><h2>What comes next</h2><p>{1}</p>'
EXTRAS = ('<ul><li>{2}</li><li>Short point</li></ul><blockquote><p>{0}</p></blockquote><pre>make all</pre>'
          '<table><tr><th>Year</th><td>Cost, in millions</td></tr></table><figure><figcaption>The old bridge.</figcaption></figure>')
POINTERS = ('<ul><li><a href="/r">The report of the committee</a></li><li><a href="/p">All plans</a></li></ul>'
            '<p><a href="/m">Read the minutes of the meeting</a></p>')

LAYOUTS = (
    '<body><nav><ul>{links}</ul></nav><div class="ad">{2}</div><article class="main-text">{article}<div class="not-text ad">{2}</div><p>{1}</p></article>'
    '<footer>&copy; example.com &middot; {2}</footer></body>',
    '<body><header><a href="/">The Gazette</a><p>{2}</p></header><div class="cookie-notice"><p>We use cookies. {2}</p>'
    '<button>OK</button></div><main class="main-text"><article>{article}{extras}</article><section class="not-text comments">'
    '<h3>Comments</h3><div class="comment"><p>{0}</p></div><div class="comment"><p>{2}</p></div></section></main>'
    '<aside><h3>Related</h3><ul>{links}</ul><p>{2}</p></aside><footer><p>{2}</p><ul>{links}</ul></footer></body>',
    '<body><div id="header"><h2>My site</h2><ul class="menu">{links}</ul></div><div id="wrapper"><div id="content" '
    'class="main-text">{article}<div class="not-text advertisement"><p>{2}</p></div><p>{0}</p></div><div id="sidebar">'
    '<div class="widget"><h3>Popular</h3><ul>{links}</ul></div><div class="widget"><p>{0}</p></div></div></div>'
    '<div id="footer"><p>{2}</p></div></body>',
    '<body><div class="topbar"><a href="/">Start</a></div><div class="post main-text">{article}{extras}<div class="not-text '
    'share"><a href="#">Share</a></div></div><div id="comments"><ol><li><p>{0}</p></li><li><p>{1}</p></li></ol>'
    '<form><label>Your comment</label><textarea></textarea><p>{2}</p></form></div></body>',
    '<body><div class="banner"><p>{2}</p></div><div class="main-text">{article}</div><form class="newsletter"><p>Subscribe '
    'to our newsletter. {2}</p><input></form><div class="sponsored"><p>{0}</p></div><div class="footer">{2}</div></body>',
    '<body><nav class="breadcrumb"><a href="/">Home</a> / <a href="/a">A</a></nav><section class="main-text">{article}<div class="not-text ad">{2}</div>'
    '{extras}</section><aside class="sidebar"><p>{0}</p></aside><div role="alert"><p>{2}</p></div><footer><p>{0}</p>'
    '</footer></body>',
    '<body><div class="site-header"><h1>The Gazette</h1><a href="/">Home</a></div><div class="page"><div class="column '
    'main-text">{article}{extras}</div><div class="right-rail"><p>{0}</p><p>{2}</p></div></div><div class="reader-comments">'
    '<p>{0}</p><p>{2}</p></div><div class="site-footer"><p>{2}</p></div></body>',
    '<body><header class="site"><p>{2}</p></header><div class="layout"><div class="column main-text">{article}</div><aside><p>{0}</p>'
    '</aside></div><section id="responses"><h2>Responses</h2><p>{0}</p></section><footer><p>{0}</p></footer></body>',
    '<body><nav><ul>{links}</ul></nav><article class="main-text">{article}{pointers}<section id="menu"><h2>Menu</h2><p>{0}</p>'
    '<p>{1}</p></section>{pointers}<p>{0}</p></article><aside><ul>{links}</ul></aside><footer><p>{2}</p></footer></body>',
    '<body><div class="main-text">{0}<br>{1}</div><div><a href="/">Home</a> <a href="/a">About</a></div></body>',
    '<body><div><div><a href="/">Home</a> <a href="/a">About</a></div><div class="main-text"><h1>The new bridge</h1><div>{0}</div>'
    '<div>{1}</div><div>{0}</div>{pointers}</div><div><a href="/i">Imprint</a></div></div></body>',
    '<body><table><tr><td><a href="/">Home</a> | <a href="/a">About</a></td></tr><tr><td><ul>{links}</ul></td><td '
    'class="main-text">{article}{pointers}</td></tr><tr><td>Copyright example.com</td></tr></table></body>',
    '<body><table><tr><td><a href="/">Home</a><br><a href="/a">About</a><br><a href="/b">Sport</a></td><td class="main-text">'
    '{0}<br>{1}<br>{0}</td></tr></table></body>',
    '<body><ul>{links}</ul><text class="main-text">{0}<br>{1}</text><footer>{2}</footer></body>',
    '<body><h1 class="main-text">The new bridge</h1><p class="main-text">{0}</p><p class="main-text">{1}</p></body>',
    '<text class="main-text">{0}</text>',
)

LABELLED_PAGES = [
    layout.format(*texts, links=LINKS, article=ARTICLE.format(*texts), extras=EXTRAS.format(*texts), pointers=POINTERS)
    for layout in LAYOUTS
    for texts in (("Yes.", SENTENCE, "Read it."), (SENTENCE, f"{SENTENCE} " * 4, SENTENCE), (f"{SENTENCE} " * 9, SENTENCE, "No."))
]
