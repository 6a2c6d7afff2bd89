"""Main text of web pages by a tree-structured graphical model.

The block elements of a page form a tree in which each node is main text or
not.  What a node looks like, and what its parent is, speak for one or the
other; sum-product messages, passed up from the leaves and down again, combine
all of it into each node's probability.  All potentials are counted on labelled
pages.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SKIPPED = frozenset("head title script style noscript template iframe object svg canvas audio video button select option textarea datalist annotation annotation-xml".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
MATH = frozenset("math maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle "
                 "msub msubsup msup mtable mtd mtext mtr munder munderover semantics annotation annotation-xml".split())
INLINE = MATH | frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q rp rt ruby s samp small span strike "
                          "strong sub sup time tt u var wbr".split())
#: What may stand in a head; anything else ends it.
IN_HEAD = frozenset("html head title base basefont bgsound link meta style script noscript noframes template".split())
PLAIN = frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table tbody thead tfoot tr td th caption blockquote pre figure figcaption hgroup address".split())
#: A start tag of the first kind ends an open element of the second, up to the nearest of the third.
ENDED_BY = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}),
            "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
_SPACE = re.compile(r"\s+")


def _words(name: str) -> list[str]:
    return sorted(set(re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", name).lower())))


class Page(HTMLParser):
    """Reads a page into nodes and the pieces of text in them; unclosed and stray tags are taken as browsers take them."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        # Every page has a root and in it a body, whether its tags are there or not.
        self.parents, self.tags, self.names, self.labels = [-1, 0], ["root", "body"], ["", ""], [None, None]
        self.letters, self.link_letters = [0, 0], [0, 0]
        self.pieces: list[tuple[int, int, str]] = []  # node, block, text
        self.open: list[tuple[str, int]] = [("root", 1)]
        self.places: dict[str, list[int]] = {"root": [0]}  # of open elements, by tag
        self.block, self.links, self.hidden = 0, 0, 0
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "body" or tag not in IN_HEAD and self.open[-1][0] == "head":
            self._end({"head"}, {"root"})
        if tag not in INLINE:
            self.block += 1
            if tag not in SKIPPED:
                self._end({"p"}, {"table", "td", "th", "button", "root"} if tag != "table" else {"root", "td", "th"})
            if tag in ENDED_BY:
                self._end(*ENDED_BY[tag])
        elif tag == "br":
            self.handle_data(" ")
        if tag in VOID:
            return
        own = dict(attrs)
        name = f"{own.get('class') or ''} {own.get('id') or ''} {own.get('role') or ''}".strip()
        if tag in ("html", "body"):
            self.labels[1] = own.get("data-label", self.labels[1])
            return
        node = self.open[-1][1]
        if tag not in INLINE or name:
            self.parents.append(node)
            node = len(self.tags)
            self.tags.append(tag)
            self.names.append(name)
            self.labels.append(own.get("data-label"))
            self.letters.append(0)
            self.link_letters.append(0)
        self.places.setdefault(tag, []).append(len(self.open))
        self.open.append((tag, node))
        self.links += tag == "a"
        self.hidden += tag in SKIPPED

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag in ("script", "style", "svg", "iframe") or tag in MATH:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.block += 1
        self._end({tag}, {"root"} if tag not in INLINE else {"root", "p", "div", "td", "li"} - {tag})

    def _end(self, tags: set[str], within: set[str]) -> None:
        nearest = lambda names: max((self.places[x][-1] for x in names if self.places.get(x)), default=0)
        k = nearest(tags)
        if k and k >= nearest(within):
            for tag, _ in self.open[k:]:
                self.places[tag].pop()
                self.links -= tag == "a"
                self.hidden -= tag in SKIPPED
            del self.open[k:]

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] == "head" and data.strip():
            self._end({"head"}, {"root"})
        if self.hidden:
            return
        node = self.open[-1][1]
        self.pieces.append((node, self.block, data))
        length = len(data.strip())
        self.letters[node] += length
        if self.links:
            self.link_letters[node] += length

    def is_plain(self, node: int) -> bool:
        return self.tags[node] in PLAIN and not self.names[node]

    def features(self, node: int) -> list[str]:
        letters = self.letters[node]
        tag, size = self.tags[node], letters.bit_length() // 2
        if tag == "body":
            return [f"body size {size}"]
        found = [f"tag {tag}", f"size {size}"]
        if not self.names[node]:
            found.append(f"{tag} in {self.tags[self.parents[node]]}")
        if letters:
            found.append(f"links {round(3 * self.link_letters[node] / letters)}")
        return found + [f"name {x}" for x in _words(self.names[node])] + [f"in name {x}" for x in _words(self.names[self.parents[node]])]


class TreeModel:
    """Potentials of nodes, as log odds, and of parent-child pairs, as probabilities; index 1 is main text.

    Plain text elements seldom differ from their parent, others may; pairs are
    counted apart for the two.
    """

    def __init__(self, pages: Iterable[str]):
        seen, moves, totals = (Counter(), Counter()), (Counter(), Counter()), [0, 0]
        for html in pages:
            page, labels = Page(html), [0]
            for node in range(1, len(page.tags)):
                own, parent = page.labels[node], labels[page.parents[node]]
                labels.append(parent if own is None else int(own == "main"))
                moves[page.is_plain(node)][parent, labels[node]] += 1
                totals[labels[node]] += 1
                seen[labels[node]].update(page.features(node))
        self.odds = {x: math.log((seen[1][x] + 0.5) / (totals[1] + 1)) - math.log((seen[0][x] + 0.5) / (totals[0] + 1)) for x in seen[0] | seen[1]}
        self.steps = [[[(own[a, b] + 1) / (own[a, 0] + own[a, 1] + 2) for b in (0, 1)] for a in (0, 1)] for own in moves]

    def marginals(self, page: Page) -> list[float]:
        """For each node, the probability that it is main text."""
        count, parents = len(page.tags), page.parents
        plain = [page.is_plain(k) for k in range(count)]
        own = [0.0] + [sum(self.odds.get(x, 0.0) for x in page.features(k)) for k in range(1, count)]
        # Upward: each node's odds with all that lies below it, and what it tells its parent.
        told = [0.0] * count
        for k in range(count - 1, 0, -1):
            steps = self.steps[plain[k]]
            main = 1 / (1 + math.exp(-max(-500.0, min(500.0, own[k]))))
            told[k] = math.log((steps[1][1] * main + steps[1][0] * (1 - main)) / (steps[0][1] * main + steps[0][0] * (1 - main)))
            own[parents[k]] += told[k]
        # Downward: what the rest of the tree tells each node; the root is not main text.
        found = [0.0] * count
        for k in range(1, count):
            up, steps = parents[k], self.steps[plain[k]]
            if up:
                rest = math.log(max(found[up], 1e-200) / max(1 - found[up], 1e-200)) - told[k]
                main = 1 / (1 + math.exp(-max(-500.0, min(500.0, rest))))
            else:
                main = 0.0
            odds = own[k] + math.log((steps[1][1] * main + steps[0][1] * (1 - main)) / (steps[1][0] * main + steps[0][0] * (1 - main)))
            found[k] = 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))
        return found

    def main_text(self, html: str | None) -> str:
        """The blocks of main text, with an empty line between them."""
        if not html:
            return ""
        page = Page(html)
        chances, blocks = self.marginals(page), {}
        for node, block, text in page.pieces:
            if chances[node] > 0.5:
                blocks.setdefault(block, []).append(text)
        joined = (_SPACE.sub(" ", "".join(x)).strip() for x in blocks.values())
        return "\n\n".join(x for x in joined if x)


def extract_main_text(pages: DataFrame, model: TreeModel, html: str = "html") -> DataFrame:
    """Add ``text``, the main text of each page, in place of the column ``html``.

    A null or empty page, and one without main text, gets an empty text.  A
    column ``text`` is replaced.
    """
    columns = [f for f in pages.schema.fields if f.name.lower() not in (html.lower(), "text")]
    schema = T.StructType([*columns, T.StructField("text", T.StringType())])

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([model.main_text(x.as_py()) for x in batch.column(batch.num_columns - 1)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], schema.fieldNames())

    return pages.select(*[pages[f.name] for f in columns], pages[html]).mapInArrow(extract, schema)
