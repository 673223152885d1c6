"""Block elements of HTML pages and what describes them."""

from __future__ import annotations

import html
import re

import numpy as np

#: Comments, elements whose content is never text of the page, and other tags.
#: Only scripts, styles, titles and text areas run to the end of the page when
#: they are not closed.  Others then count as a tag alone, so that what follows
#: is not lost; a button or list of choices ends at the latest where the next
#: one or a paragraph begins.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|textarea|title|head\b(?=[^>]*/>))\b.*?(?:</\1\s*>|\Z)"
    r"|<(button|select)\b(?:(?!<(?:button|select|p|div)\b).)*?</\2\s*>"
    r"|<(noscript|template|svg|iframe|object)\b(?:(?!<\3\b).)*?</\3\s*>"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?>\"[^\"]*\"|'[^']*'|[^'\">])*)>"
    r"|<[!?/][^>]*>", re.S | re.I)
_ATTRIBUTE = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements that start and end a block of text.
BLOCKS = frozenset(
    "html body article aside main nav header footer section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd "
    "table thead tbody tfoot tr td th caption form fieldset figure figcaption blockquote pre address "
    "details summary dialog menu center hr".split())
#: Which open elements a start tag ends, and the elements that shield them.
_ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
         "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
         "th": ({"td", "th"}, {"tr", "table"})}


class Page:
    """Block elements in page order, each with its parent, and the text in them.

    ``texts`` holds (element, text, length of linked text) for each block of
    text, white space collapsed and character references decoded.
    """

    def __init__(self, source: str):
        self.parent, self.tags, self.names, self.inputs = [-1], ["html"], [[]], [0]
        self.texts: list[tuple[int, str, int]] = []
        self._open, self._pieces, self._linked, self._in_link = [0], [], 0, False
        end = 0
        for token in _TOKEN.finditer(source):
            self._add(source[end:token.start()])
            end = token.end()
            if token[5]:
                self._tag(token[5].lower(), bool(token[4]), token[6])
            elif token[2] or (token[1] or "").lower() == "textarea":
                self.inputs[self._open[-1]] += 1
        self._add(source[end:])
        self._flush()

    def _add(self, text: str) -> None:
        if text:
            self._pieces.append(text)
            self._linked += len(text) * self._in_link

    def _flush(self) -> None:
        if self._pieces:
            text = " ".join(html.unescape("".join(self._pieces)).split())
            if text:
                self.texts.append((self._open[-1], text, min(self._linked, len(text))))
            self._pieces, self._linked = [], 0

    def _tag(self, tag: str, closes: bool, attributes: str) -> None:
        if tag == "a":
            self._in_link = not closes
        elif tag in ("br", "img", "wbr"):
            self._pieces.append(" ")
        elif tag == "input":
            self.inputs[self._open[-1]] += 1
        elif tag in BLOCKS:
            self._flush()
            self._in_link = False
            if closes:
                self._close({tag}, set())
            elif tag not in ("html", "hr"):
                if self.tags[self._open[-1]] == "p":
                    self._open.pop()
                if tag in _ENDS:
                    self._close(*_ENDS[tag])
                self.parent.append(self._open[-1])
                self._open.append(len(self.tags))
                self.tags.append(tag)
                found = _ATTRIBUTE.findall(attributes) if attributes else ()
                self.names.append([w.lower() for a in found for w in _PART.findall("".join(a))])
                self.inputs.append(0)

    def _close(self, tags: set, shields: set) -> None:
        """End the innermost open element of ``tags``, with all in it."""
        for k in range(len(self._open) - 1, 0, -1):
            if self.tags[self._open[k]] in tags:
                del self._open[k:]
                return
            if self.tags[self._open[k]] in shields:
                return


def describe(page: Page, scores: dict[str, float]) -> np.ndarray:
    """A row of features for each element of a page.

    ``scores`` has the evidence of tag names and attribute words that an
    element holds main text.
    """
    n = len(page.tags)
    parent = np.array(page.parent)
    own = np.zeros((n, 6))  # text, linked text, blocks of text, elements, inputs, sentence ends
    own[:, 3], own[:, 4] = 1, page.inputs
    for element, text, linked in page.texts:
        own[element] += (len(text), linked, 1, 0, 0, text.count(". ") + text.count(", ") + text.endswith("."))
    below, depth = own.copy(), np.zeros(n)
    siblings, place = np.zeros(n), np.zeros(n)
    for k in range(n - 1, 0, -1):  # children come after their parents
        below[parent[k]] += below[k]
        siblings[parent[k]] += 1
    count = np.zeros(n)
    for k in range(1, n):
        depth[k] = depth[parent[k]] + 1
        place[k] = count[parent[k]]
        count[parent[k]] += 1
    tag = np.array([scores.get(f"<{t}>", 0.0) for t in page.tags])
    named = [[scores.get(w, 0.0) for w in words] or [0.0] for words in page.names]
    low, high = np.array([min(v) for v in named]), np.array([max(v) for v in named])
    text, linked, blocks, elements, inputs, stops = below.T
    at = np.maximum(parent, 0)
    text_per_element = text / elements
    return np.stack([
        tag, low, high, tag[at], low[at], high[at],
        np.log1p(text), linked / (text + 1), np.log1p(text_per_element), text / (blocks + 1),
        text / (text[0] + 1), text / (text[at] + 1), stops / (text + 1) * 100, inputs / elements,
        depth, siblings[at], place / np.maximum(siblings[at], 1), siblings,
        np.log1p(text[at] / elements[at]), own[:, 0] / (text + 1)], 1)


def consistent(page: Page, p: np.ndarray) -> np.ndarray:
    """The likeliest choice of elements in which no chosen one lies in one
    that is not chosen; ``p`` is each element's own probability."""
    p = np.clip(p, 1e-6, 1 - 1e-6)
    keep, drop = np.log(p), np.log(1 - p)
    for k in range(len(p) - 1, 0, -1):
        keep[page.parent[k]] += max(keep[k], drop[k])
        drop[page.parent[k]] += drop[k]
    chosen = np.zeros(len(p), bool)
    chosen[0] = True
    for k in range(1, len(p)):
        chosen[k] = chosen[page.parent[k]] and keep[k] > drop[k]
    return chosen
