"""Main text of web pages by a maximum-scoring run of words and tags.

A page is read as a sequence of tags and text runs.  Each word scores by the
elements around it, each tag costs a little, and one linear scan finds the run
of the sequence with the highest sum: the article.  The scores are log-odds
counted on labelled pages, where the main text is marked.  Runs inside the
region that score below zero, such as reader comments or an advert in the
middle of an article, are left out.

Null and empty pages, and pages in which nothing scores above zero, have an
empty text.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame

from strata.llm.hashing import text_batches
from strata.llm.tokens import row_batches

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg)\b.*?(?:</\1\s*>|\Z)"
                   r"|<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>|<[!?/][^>]*>", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i img ins kbd mark q s samp small span strong sub "
                   "sup time tt u var wbr".split())
#: Words that make a class name tell of a state of the page.
STATES = frozenset("has no not with without is open opened closed enabled disabled".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())

#: Invented pages; elements marked with data-main hold the main text.
LABELLED = (
    """<body><header class="site-header"><a>Daily</a> news today</header><nav class="menu"><ul><li><a>Home</a></li>
    <li><a>World news</a></li></ul></nav><div class="ad">Buy one get one free</div><article data-main><h1>River rises</h1>
    <p>The river rose by two metres over night and reached the old bridge.</p><p>People moved their cars and the school
    stayed closed until noon.</p></article><aside class="sidebar">Most read this week</aside>
    <section class="comments"><p>Great report, thank you all.</p><p>I saw it too from my house.</p></section>
    <footer class="footer">All rights reserved, contact us</footer></body>""",
    """<body><div id="cookie-notice" role="alert">We use cookies on this site <button>Accept all</button></div>
    <div class="navigation"><a>Start</a> <a>Recipes</a></div><main><div class="content" data-main><h2>Bean soup</h2>
    <p>Soak the beans for one night and boil them slowly with salt and bay leaves.</p><ul><li>Two cups of beans</li>
    <li>One onion cut in rings</li></ul><blockquote>Serve it hot with bread.</blockquote></div></main>
    <form class="newsletter">Subscribe to our letter <label>Your mail</label></form>
    <div class="related">You may also like these</div><div class="banner advert">Sale ends soon</div></body>""",
    """<body><header role="banner">The garden journal</header><div class="breadcrumb"><a>Home</a> <a>Trees</a></div>
    <div class="post" data-main><h1>Pruning apple trees</h1><p>Cut in late winter while the tree still rests and the
    buds are closed.</p><table><tr><td>Young trees</td><td>every year</td></tr></table></div>
    <div class="share social">Share this page</div><div id="comments" class="comment">Worked well for mine</div>
    <div class="promo sponsored">Sponsored tools for you</div><footer>Imprint and privacy</footer></body>""",
    """<body><div id="page" class="site"><header class="site-header" role="banner"><a>Harbour post</a> news from the coast
    </header><nav class="site-navigation menu"><a>Home</a> <a>Ships</a> <a>Weather</a></nav><main class="site-main"><article
    data-main><header><h1>New ferry starts in May</h1><p>By our reporter at the harbour</p></header><section><h2>The route
    </h2><p>The ferry leaves the old pier twice a day, as <a>the timetable of the harbour office</a> shows, and needs one
    hour.</p></section><section><h2>The ship</h2><p>It was built in <a>the yard across the bay</a> and carries ninety people
    and their bicycles.</p><div class="notice alert" role="alert">Dogs travel free but need a lead on deck.</div></section>
    </article><section class="comments"><h2>Comments</h2><p>Finally, I have waited years for this.</p><p>Too dear for a
    family, <a>see my list</a>.</p></section></main><aside class="sidebar"><a>Most read</a> this week</aside><footer
    class="site-footer">All rights reserved <a>Contact</a></footer></div></body>""",
    """<body><form><div class="site"><div class="header"><a>Museum</a> opening hours and tickets</div><ul class="menu"><li>
    <a>Visit</a></li><li><a>Collection</a></li></ul><section data-main><div class="header"><h2>How glass is blown</h2></div>
    <p><a>Sand, soda and lime</a> melt in the furnace until the glass runs like honey.</p><section><p>The blower turns the
    pipe all the time, so that <a>the soft bubble</a> keeps its shape.</p><label>Try it: how hot is the furnace?</label>
    <button>Show the answer</button><ul><li><a>Tools of the workshop</a></li><li>
    <a>Colours and the metals behind them</a></li></ul></section></section><section class="related"><a>More from the
    museum</a></section><div class="comments">Lovely show, we will come again.</div><div class="footer"><a>Imprint</a> <a>
    Privacy</a></div></div></form></body>""",
    """<body><div class="modal popup overlay" role="dialog">Join our letter and win a day at the sea</div><div class="post"
    data-main><h1>Mending nets</h1><p>Cut the torn meshes clean and tie the new twine to the knots beside them.</p></div>
    <div class="popup">Before you go, have a look at our offers</div></body>""",
)


class Element:
    """One element of a page: its own features, and the words in it."""

    __slots__ = ("name", "names", "parent", "depth", "words", "wraps", "weight")

    def __init__(self, name: str, names: tuple[str, ...], parent: "Element | None"):
        self.name, self.names, self.parent = name, names, parent
        self.depth = parent.depth + 1 if parent else 0
        self.words, self.wraps, self.weight = 0, False, 0.0

    def own(self) -> tuple[str, ...]:
        """Its element name (but for inline ones) and, unless it wraps the page's text, its class words."""
        named = () if self.name in INLINE and self.name != "a" else (self.name,)
        return named if self.wraps or not named else named + self.names


def _class_words(attributes: str) -> tuple[str, ...]:
    """Words of classes, ids and roles; names of a state, as "has-sidebar", say nothing about the text inside."""
    tokens = (re.findall(r"[a-z]+", token) for token in " ".join("".join(x) for x in NAMES.findall(attributes)).lower().split())
    return tuple(word for words in tokens if not STATES.intersection(words) for word in words)


def _parse(page: str) -> tuple[list[Element], list[tuple[str, Element, str]]]:
    """All elements, parents first, and the page's ("tag", element around, name) and ("text", element, text) in order."""
    root = Element("", (), None)
    elements, events, stack, known = [root], [], [root], Counter()
    at = 0

    def text(end: int) -> None:
        if end > at:
            events.append(("text", stack[-1], page[at:end]))
            stack[-1].words += len(page[at:end].split())

    for match in TOKEN.finditer(page):
        text(match.start())
        at = match.end()
        name = (match[3] or "").lower()
        if not name:
            continue
        if match[2]:
            while known[name]:
                closed = stack.pop().name
                known[closed] -= 1
                if closed == name:
                    break
        elif name not in EMPTY:
            if name == "p" and stack[-1].name == "p":
                known[stack.pop().name] -= 1
            # The names of the body tell of the whole page, not of the text in it.
            names = () if name in ("html", "body") else _class_words(match[4])
            stack.append(Element(name, names + ("*main*",) * ("data-main" in match[4]), stack[-1]))
            elements.append(stack[-1])
            known[name] += 1
        events.append(("tag", stack[-1], name))
    text(len(page))
    for element in reversed(elements[1:]):
        element.parent.words += element.words
    for element in elements:
        if element.name in ("article", "main") and 2 * element.words >= root.words:
            around = element.parent
            while around and not around.wraps:
                around.wraps = True
                around = around.parent
    return elements, events


def _weigh(elements: list[Element], weights: dict[str, float]) -> None:
    """Give each element the score of a word in it: one feature that speaks strongly against a text, or else their sum."""
    path, active = [], Counter()
    for element in elements:
        while path and path[-1][0].depth >= element.depth:
            active.subtract(path.pop()[1])
        own = [f for f in element.own() if f in weights]
        total, low = path[-1][2:] if path else (0.0, 0.0)
        total += sum(weights[f] for f in set(own) if not active[f])
        low = min([low, *(weights[f] for f in own)])
        active.update(own)
        path.append((element, own, total, low))
        element.weight = weights["*word*"] + (low if low < -2 else total)


def fit_weights(pages: tuple[str, ...] = LABELLED) -> dict[str, float]:
    """Log-odds of main text for every element name and class word, from marked pages."""
    inside, outside, tags = Counter(), Counter(), [1, 1]
    for page in pages:
        for kind, element, content in _parse(page)[1]:
            around = set()
            while element:
                around.update((element.name, *element.names) if element.name not in INLINE or element.name == "a" else ())
                element = element.parent
            main = "*main*" in around
            if kind == "tag":
                tags[main] += 1
                continue
            words = len(content.split())
            for feature in around - {"*main*", ""}:
                (inside if main else outside)[feature] += words
    weights = {f: math.log((inside[f] + 0.5) / (outside[f] + 0.5)) for f in {*inside, *outside}}
    balance = math.log(sum(inside.values()) / sum(outside.values()))
    weights = {f: w - balance for f, w in weights.items()}
    return weights | {"*word*": 1.0, "*tag*": -abs(math.log(tags[1] / tags[0])) - 0.1}


@cache
def _trained() -> dict[str, float]:
    return fit_weights()


def main_text(page: str | None, weights: dict[str, float] | None = None) -> str:
    """The page's main text: blocks in page order, one per line."""
    weights = weights or _trained()
    elements, events = _parse(page or "")
    _weigh(elements, weights)
    scores = [element.weight * len(content.split()) if kind == "text" else weights["*tag*"]
              for kind, element, content in events]
    best, begin, end, total, start = 0.0, 0, 0, 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, begin, end = total, start, i + 1
    blocks, block = [], []
    for (kind, _, content), score in zip(events[begin:end], scores[begin:end]):
        if kind == "text" and score >= 0:
            block.append(html.unescape(content))
        elif kind == "tag" and content == "br":
            block.append(" ")
        elif kind == "tag" and content not in INLINE:
            blocks.append(block)
            block = []
    lines = (" ".join("".join(block).split()) for block in [*blocks, block])
    return "\n".join(line for line in lines if line)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every page."""
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string()), ("n_chars", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                for page_id, url, page in zip(*(column.to_pylist() for column in batch.columns)):
                    text = main_text(page)
                    yield page_id, url, text, len(text)

        return row_batches(rows(), schema, 500)

    return (text_batches(pages).select("page_id", "url", "html")
            .mapInArrow(run, "page_id long, url string, text string, n_chars long"))
