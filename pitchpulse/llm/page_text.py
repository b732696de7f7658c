"""Main text of web pages, as the maximum-scoring run of words and tags.

Every word scores above zero, by the element it stands in, and every tag scores
below zero, by its name. Asides within the content count for nothing, as they are
left out of the text anyway; those around it keep other parts of the page away.
Where a page does not mark its content, any aside may lie within it. The weights
are log odds counted on pages that mark their content themselves with an
``article`` or ``main`` element. One scan over a page finds the contiguous run
with the highest sum; its blocks are the text.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|iframe|svg|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?/][^>]*>"
    r"|(?P<text>[^<]+|<)",
    re.S | re.I,
)
#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select summary table tbody "
    "td tfoot th thead tr ul".split()
)
#: Elements that never hold an article's own text.
ASIDES = frozenset("aside button dialog footer form menu nav select".split())
#: Words in a class, id or role that mark such an element.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies disqus footer masthead menu "
    "modal nav navbar navigation newsletter notice popup promo promoted related share sharing sidebar social sponsor "
    "sponsored subscribe widget".split()
)
#: Words that such a name may have beside them, as in "site-footer" or "comment-list".
NAME_PARTS = frozenset(
    "area articles bar block bottom box button buttons container content global inner left links list main media page posts primary right "
    "secondary section site stories top wrapper".split()
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_CONTENT = frozenset(("article", "main"))
#: Elements that a new sibling ends, though their own end tag is missing.
_SIBLINGS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}


@dataclass
class Token:
    """A tag, or a piece of text with ``words`` words; ``aside`` marks what is no article text."""

    kind: str
    words: int
    text: str
    breaks: bool
    aside: bool
    labelled: bool


def _is_aside(tag: str, attributes: str, in_content: bool) -> bool:
    if tag in ASIDES or (tag == "header" and not in_content):
        return True
    if not attributes or tag in ("html", "body", *_CONTENT):
        return False
    return any(_names_aside(name) for m in _NAMES.findall(attributes) for name in "".join(m).lower().split())


def _names_aside(name: str) -> bool:
    """Whether a whole name says what an aside is; "has-sidebar" or "topic-social" describe other things."""
    parts = {p for p in re.split(r"[^a-z]+", name) if p}
    return not ASIDE_NAMES.isdisjoint(parts) and parts <= ASIDE_NAMES | NAME_PARTS


def _parts(page: str) -> Iterator[tuple[str | None, str | None, str | None, str | None]]:
    """Text, tag name, slash and attributes of each part of a page.

    Past the last closing bracket no tag can end, so the rest is one text.
    """
    at, last = 0, page.rfind(">")
    while at < len(page):
        if at > last and not page.startswith("<!--", at):
            yield page[at:], None, None, None
            return
        m = _TOKEN.match(page, at)
        yield m["text"], m["tag"], m["close"], m["attributes"]
        at = m.end()


def tokens(page: str) -> list[Token]:
    """The page's tags and texts in order; comments, scripts and styles are left out."""
    out: list[Token] = []
    elements: list[tuple[str, bool, bool]] = []  # name, within an aside, within marked content
    for text, tag, closes, attributes in _parts(page):
        name, aside, content = elements[-1] if elements else ("", False, False)
        if text is not None:
            text = html.unescape(text)
            out.append(Token("word aside" if aside else f"word {name}", len(text.split()), text, False, aside, content))
        elif tag is not None:
            tag = tag.lower()
            block = tag in BLOCKS
            if tag == "br":
                out.append(Token("tag br", 0, " ", False, aside, content))
                continue
            if closes:
                if block and any(e[0] == tag for e in elements):
                    while elements.pop()[0] != tag:
                        pass
            elif block and tag not in _VOID:
                while elements and elements[-1][0] in _SIBLINGS.get(tag, ()):
                    elements.pop()
                _, aside, content = elements[-1] if elements else ("", False, False)
                aside = aside or _is_aside(tag, attributes, content)
                elements.append((tag, aside, content or tag in _CONTENT))
            kind = "tag aside" if aside else f"tag {tag}" if block else "tag"
            out.append(Token(kind, 0, "", block, aside, content))
    return out


def count_kinds(page: str) -> Counter:
    """How often each kind of word and tag lies inside and outside the content that the page marks, if it marks any."""
    found: Counter = Counter()
    parsed = tokens(page)
    if any(t.labelled for t in parsed):
        for t in parsed:
            found[t.kind, t.labelled and not t.aside] += max(t.words, 1) if t.kind.startswith("word") else 1
    return found


def learn_weights(pages: DataFrame) -> dict[str, float]:
    """Log odds of each kind of word and tag, over all pages that mark their content.

    Words are kept above zero and tags below. The kinds are element names, so
    the result has at most a few dozen entries.
    """

    def run(batches):
        for batch in batches:
            found = sum((count_kinds(h.as_py() or "") for h in batch.column(0)), Counter())
            rows = [(kind, inside, n) for (kind, inside), n in found.items()]
            columns = list(zip(*rows)) or [[]] * 3
            types = (pa.string(), pa.bool_(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["kind", "inside", "n"])

    counts = pages.select("html").mapInArrow(run, "kind string, inside boolean, n long")
    n = {(r["kind"], r["inside"]): r["n"] for r in counts.groupBy("kind", "inside").agg(F.sum("n").alias("n")).collect()}
    totals = {side: sum(v for (_, s), v in n.items() if s == side) + 1 for side in (True, False)}
    weights = {}
    for kind in {k for k, _ in n}:
        odds = math.log((n.get((kind, True), 0) + 0.5) / totals[True]) - math.log((n.get((kind, False), 0) + 0.5) / totals[False])
        weights[kind] = max(odds, 0.01) if kind.startswith("word") else min(odds, -0.01)
    return weights


def main_text(page: str, weights: dict[str, float]) -> str:
    """Text of the best-scoring run, one line for each block."""
    parsed = tokens(page)
    marked = any(t.labelled for t in parsed)
    best, total, begin, span = 0.0, 0.0, 0, (0, 0)
    for i, t in enumerate(parsed):
        if t.aside and (t.labelled or not marked):
            continue
        if t.kind.startswith("word"):
            total += (-1.0 if t.aside else weights.get(t.kind, 1.0)) * t.words
        else:
            total += weights.get(t.kind, -1.0)
        if total <= 0:
            total, begin = 0.0, i + 1
        elif total > best:
            best, span = total, (begin, i + 1)
    blocks = [""]
    for t in parsed[slice(*span)]:
        if t.breaks:
            blocks.append("")
        elif not t.aside:
            blocks[-1] += t.text
    return "\n".join(filter(None, (" ".join(b.split()) for b in blocks)))


def extract(pages: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """Main text of every page: page_id, url, text and n_chars.

    Without ``weights`` they are learned from the pages themselves. A null or
    empty page, and one without words, has the empty text. Repeated rows give
    repeated results; other columns are not read.
    """
    weights = learn_weights(pages) if weights is None else weights

    def run(batches):
        for batch in batches:
            texts = [main_text(h.as_py() or "", weights) for h in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    return pages.select(pages["page_id"].cast("long").alias("page_id"), "url", "html").mapInArrow(
        run, "page_id long, url string, text string, n_chars long"
    )
