"""Main text of web pages by block rules in two passes.

A page is cut into blocks at its block-level tags. The first pass labels
blocks by length, link density and the share of stop words; what stands in
navigation, headers, footers, sidebars, forms, adverts, notices or comments
is bad whatever it says. Short and undecided blocks take the label of their
nearest decided neighbours in the second pass. Where a page marks its article,
only that part is judged, and only links can make a block there bad. Names of
classes say nothing about an element that wraps the page's text, and stop words
nothing about a page in another language.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORT, LONG = 70, 200
FEW_LINKS, MOST_LINKS = 0.2, 0.5
FEW_STOPWORDS, MANY_STOPWORDS = 0.1, 0.25

#: Frequent function words of English, German, French and Spanish.
STOPWORDS = frozenset("""
a an and are as at be been but by for from had has have he her his i if in is it its not of on or she that the their
they this to was we were which will with you
als am auf aus bei bin das dass dem den der des die durch ein eine einem einen einer er es für hat ich ihr im ist mit
nach nicht noch oder sich sie sind so über um und von vor war wie wir zu zum zur
au aux avec ce ces cette dans de des du elle en est et il ils je la le les leur mais nous on ou par pas plus pour que
qui sa se ses son sont sur un une vous
al como con del el ella en entre era es esta este fue ha hay la las lo los más no o para pero por que se sin sobre su
sus también un una y ya
""".split())

BLOCKS = frozenset("""
address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form frameset
h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th
thead tr ul
""".split())
#: Elements without article text. The contents of the first ones are not even markup.
RAW = "script style noscript template iframe textarea title svg math object"
LISTS = frozenset("dl menu ol table ul".split())
BOILERPLATE = frozenset("aside button dialog footer form head header menu nav select".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in the class, id or role of an element that holds no article text.
BOILERPLATE_NAMES = frozenset("""
ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie
cookies consent disqus footer header masthead menu modal nav navbar navigation newsletter notice notices popup promo
promotion related replies search share sharing sidebar social sponsor sponsored subscribe widget
""".split())

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<({RAW.replace(' ', '|')})\b[^<>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^<>]*+>"
    r"""|<(/?)([a-z][a-z0-9:-]*+)((?:[^<>"']++|"[^"<]*+"|'[^'<]*+')*+)>"""
    r"|</?[a-z][^<>]*+>",
    re.IGNORECASE | re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)


def _has_boilerplate_name(tag: str, attributes: str) -> bool:
    if tag in ("html", "body", "h1", "h2", "h3", "h4", "h5", "h6"):  # a heading's class often names its looks
        return False
    return any(name in BOILERPLATE_NAMES for found in _NAMES.findall(attributes)
               for name in re.split(r"[\s_-]+", "".join(found).lower())) if "=" in attributes else False


def blocks(page: str) -> Iterator[tuple[str, int, frozenset[int], bool, bool]]:
    """Text, characters inside links, boilerplate around it, and whether it is in an article and in a list, of each block with text.

    Elements that are boilerplate by their names are given by their places in
    the page, all those that are so by their tags by -1.
    """
    text: list[str] = []
    linked = at = links = 0
    open_tags: list[tuple[str, frozenset[int], bool, bool]] = [("", frozenset(), False, False)]

    def block() -> Iterator[tuple[str, int, frozenset[int], bool, bool]]:
        nonlocal linked
        whole = " ".join(html.unescape("".join(text)).split())
        if whole:
            yield whole, linked, *open_tags[-1][1:]
        text.clear()
        linked = 0

    def add(piece: str) -> None:
        nonlocal linked
        text.append(piece)
        if links:
            linked += len(piece)

    for markup in _MARKUP.finditer(page):
        if markup.start() > at:
            add(page[at: markup.start()])
        at = markup.end()
        closing, tag = markup[2], (markup[3] or "").lower()
        if tag == "br":
            text.append(" ")
        elif tag == "a":
            links = 0 if closing else 1
        elif tag in VOID and tag != "hr" or not tag:
            continue
        elif closing:
            if tag in BLOCKS:
                yield from block()
                links = 0
            for i in range(len(open_tags) - 1, 0, -1):
                if open_tags[i][0] == tag:
                    if tag not in BLOCKS and len(open_tags) - 1 > i:
                        break  # an inline end tag does not close blocks inside it
                    del open_tags[i:]
                    break
        else:
            marked = {-1} if tag in BOILERPLATE else {markup.start()} if _has_boilerplate_name(tag, markup[4]) else set()
            if tag in BLOCKS or marked:
                yield from block()
                if tag in ("p", "hr"):  # often left open, and nothing depends on where it ends
                    if tag == "p" and marked:
                        open_tags.append((tag, open_tags[-1][1] | marked, *open_tags[-1][2:]))
                    continue
                _, bad, article, listed = open_tags[-1]
                open_tags.append((tag, bad | marked, article or tag in ("article", "main"), listed or tag in LISTS))
    if at < len(page):
        add(page[at:])
    yield from block()


def _is_prose(text: str, linked: int) -> bool:
    """Whether a block is long and has few links, whatever its language."""
    return len(text) >= SHORT and linked <= FEW_LINKS * len(text)


def _boilerplate(found: list[tuple[str, int, frozenset[int], bool, bool]]) -> list[bool]:
    """Whether each block is in boilerplate.

    An element that holds most of the page's text is none, whatever its name,
    unless there is prose outside it: comments can be longer than the article.
    """
    held, wrappers = Counter(), set()
    for text, _, around, *_ in found:
        for element in around:
            held[element] += len(text)
    total = sum(len(text) for text, *_ in found)
    for element in sorted(e for e, size in held.items() if e >= 0 and 2 * size > total):
        if not any(_is_prose(text, linked) for text, linked, around, *_ in found if not around - wrappers):
            wrappers.add(element)
    return [bool(around - wrappers) for _, _, around, *_ in found]


def _label(text: str, linked: int, in_article: bool, in_list: bool) -> bool | None:
    """Good, bad or undecided by the block's own text. In an article, only lists of links are bad, not paragraphs with long links."""
    if linked > MOST_LINKS * len(text):
        return None if in_article and not in_list else False
    if len(text) < SHORT:
        return None
    words = text.lower().split()
    share = sum(w in STOPWORDS for w in words) / max(1, len(words))
    if share >= MANY_STOPWORDS or share >= FEW_STOPWORDS and len(text) >= LONG:
        return True
    return None if in_article or share >= FEW_STOPWORDS or _is_prose(text, linked) else False


def main_text(page: str | None) -> str:
    """Blocks of the article in page order, one per line, white space inside each reduced to single spaces."""
    found = list(blocks(page or ""))
    found = [(text, linked, bad, article, listed)
             for (text, linked, _, article, listed), bad in zip(found, _boilerplate(found), strict=True)]
    marked = any(article and not bad for *_, bad, article, _ in found)
    if marked:
        found = [b for b in found if b[3]]
    labels = [False if bad else _label(text, linked, article, listed) for text, linked, bad, article, listed in found]
    unsure = [i for i, label in enumerate(labels) if label is None and _is_prose(*found[i][:2])]
    if sum(len(found[i][0]) for i in unsure) > sum(len(b[0]) for b, label in zip(found, labels, strict=True) if label):
        for i in unsure:  # the page is in a language whose stop words are not known
            labels[i] = True
    # Boilerplate and link lists inside a marked article say nothing about the paragraphs beside them.
    decided = [label or None if marked else label for label in labels]
    before, after = [], []
    for order, near in ((range(len(found)), before), (reversed(range(len(found))), after)):
        last = None
        for i in order:
            near.append(last)
            last = (decided[i], i) if decided[i] is not None else last
    after.reverse()
    kept = []
    for i, label in enumerate(labels):
        if label is None:
            near = [n for n in (before[i], after[i]) if n]
            closest = min((abs(at - i) for _, at in near), default=0)
            label = any(good for good, at in near if abs(at - i) == closest) if near else True
        if label:
            kept.append(found[i][0])
    return "\n".join(kept)


def with_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with a column ``text_col`` holding each page's main text; an existing one is replaced.

    It is empty for a null or empty page and for one without article text. A
    text without markup is one block.
    """
    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in pages], pa.string())

    return pages.withColumn(text_col, extract(F.col(html_col).cast("string")))
