"""Block elements of an HTML page: their text and the features that tell content from the rest."""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser

#: Elements that begin a new block of text.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td
tfoot th thead tr ul""".split())
#: Elements whose text a reader of the page never sees as text.
SILENT = frozenset("script style title template noscript textarea select button iframe object svg".split())
#: Start tags that end an open element of the same group, up to the nearest list or table.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"},
        "tr": {"tr", "td", "th"}}
SCOPES = frozenset({"ul", "ol", "menu", "dl", "table"})
PAGE_PARTS = frozenset("nav header footer aside form menu dialog".split())
INLINE = frozenset("span a b i em strong small".split())  # elements of their own only if they bear a name

FEATURES = ["part_tag", "content_tag", "heading", "paragraph", "list", "inline", "worst_name", "mean_name",
            "inside_part", "inside_name", "inside_content", "beside_content", "depth", "text_log", "link_share",
            "density", "siblings", "page_share", "sibling_share", "holds_title", "start"]


class PageNodes(HTMLParser):
    """Parses a page into block elements and the text segments that belong to them."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.depths, self.words = ["html"], [-1], [0], [frozenset()]
        self.chars, self.linked, self.children, self.elements = [0], [0], [0], [1]
        self.starts, self.seen = [0], 0
        self.open = [0]
        self.blocks: list[list[tuple[int, str]]] = [[]]
        self.silent, self.link = "", False
        # A page cut off inside a tag ends before that tag.
        self.feed(re.sub(r"<[/!?a-zA-Z][^<>]*\Z", "", html))
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.silent:
            return
        if tag in SILENT:
            self.silent = tag
            return
        self.elements[self.open[-1]] += 1
        words = frozenset(w for name, value in attrs if name in ("class", "id", "role") and value
                          for w in re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", value).lower()))
        if tag == "a":
            self.link = True
        elif tag in BLOCKS:
            self._begin_block()
            self._end_implied(tag)
        if tag == "br":
            self.handle_data("\n")
        elif tag in BLOCKS - {"html", "body", "hr"} or words and tag in INLINE:
            parent = self.open[-1]
            self.children[parent] += 1
            self.open.append(len(self.tags))
            for column, value in ((self.tags, tag), (self.parents, parent), (self.words, words), (self.chars, 0),
                                  (self.depths, self.depths[parent] + 1), (self.linked, 0), (self.children, 0),
                                  (self.elements, 1), (self.starts, self.seen)):
                column.append(value)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data("\n")
        elif tag not in SILENT:  # the slash has no meaning in HTML
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.silent:
            self.silent = "" if tag == self.silent else self.silent
            return
        if tag == "a":
            self.link = False
        if tag in BLOCKS:
            self._begin_block()
        for k in range(len(self.open) - 1, 0, -1):
            if self.tags[self.open[k]] == tag:
                del self.open[k:]
                return
            if self.tags[self.open[k]] in BLOCKS and tag not in BLOCKS:
                return

    def handle_data(self, data: str) -> None:
        if not self.silent:
            node, n = self.open[-1], len(data.strip())
            self.blocks[-1].append((node, data))
            self.chars[node] += n
            self.seen += n
            self.linked[node] += n * self.link

    def _begin_block(self) -> None:
        if self.blocks[-1]:
            self.blocks.append([])

    def _end_implied(self, tag: str) -> None:
        """End what HTML ends by itself: a paragraph before any block, an item before the next."""
        ends = ENDS.get(tag, set()) | {"p"}
        for k in range(len(self.open) - 1, 0, -1):
            name = self.tags[self.open[k]]
            if name in ends:
                del self.open[k:]
                if name != "p":
                    return
            elif name in SCOPES or name in BLOCKS and tag not in ENDS:
                return

    def features(self, names: dict[str, float]) -> list[list[float]]:
        """One row of FEATURES for each element, with sums over its whole subtree.

        ``names`` gives the log odds that an element with a word in its class, id or role is content.
        """
        n = len(self.tags)
        chars, linked, elements = list(self.chars), list(self.linked), list(self.elements)
        longest = [0] * n  # text of an element's longest child
        content = [tag in ("article", "main") for tag in self.tags]
        titled = [tag == "h1" for tag in self.tags]
        for k in range(n - 1, 0, -1):
            up = self.parents[k]
            for column in (chars, linked, elements):
                column[up] += column[k]
            longest[up] = max(longest[up], chars[k])
            content[up] |= content[k]
            titled[up] |= titled[k]
        rows: list[list[float]] = []
        for k in range(n):
            tag, parent = self.tags[k], self.parents[k]
            up = rows[parent] if k else [0.0] * len(FEATURES)
            odds = [names.get(w, 0.0) for w in self.words[k]] or [0.0]
            inside_content = max(up[1], up[10])
            rows.append([
                tag in PAGE_PARTS, tag in ("article", "main"), tag in ("h1", "h2", "h3", "h4", "h5", "h6"), tag == "p",
                tag in ("ul", "ol", "li", "dl"), tag in INLINE, min(odds), sum(odds) / len(odds), max(up[0], up[8]),
                min(up[7], up[9]), inside_content, content[0] and not content[k] and not inside_content,
                self.depths[k], math.log1p(chars[k]), linked[k] / max(chars[k], 1), math.log1p(chars[k] / elements[k]),
                math.log1p(self.children[parent] if k else 0), chars[k] / max(chars[0], 1),
                chars[k] / max(longest[parent] if k else chars[k], 1), titled[k], self.starts[k] / max(chars[0], 1)])
        return rows

    def text(self, kept: list[bool]) -> str:
        """Text of the kept elements: one line per block, white space as single spaces."""
        lines = (" ".join("".join(data for node, data in block if kept[node]).split()) for block in self.blocks)
        return "\n".join(line for line in lines if line)
