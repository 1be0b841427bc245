"""Extract the main text of web pages using the line-block text density algorithm.

Stripping the markup leaves one line per text block, with blank lines in place of layout elements and boilerplate.
Link lists count as zero length. Text lengths are summed over a sliding window of lines. The sum rises sharply
where an article begins and drops to zero where it ends, and the lines in between are kept.
"""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from viewlake.llm.documents import sanitize_text
from viewlake.llm.tasks import Batches, map_batches, slice_batches

WINDOW_LINES = 3
SURGE_CHARS = 120

# HTML tags grouped by their role in extraction: void (no content), text block, layout, or boilerplate.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre summary td th tr ul".split()
)
_LAYOUT_TAGS = frozenset(
    "article aside body center details div footer form header main nav section table".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form iframe menu nav noscript object script select style svg "
    "template textarea title video".split()
)
# Keywords in a class, id or role attribute that commonly indicate boilerplate.
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"(?<![a-z])(ads?|advert\w*|alert|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?"
    r"|dialog|footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|related"
    r"|replies|share|sidebar|social|sponsor\w*|subscribe|widget)(?![a-z])"
)
_HEADER_NAME_PATTERN = re.compile(r"(?<![a-z])header(?![a-z])")
# Classes such as "has-sidebar" describe the surrounding layout, not the element itself.
_STATE_NAME_PATTERN = re.compile(r"(?<![a-z])(has|no|with|without)[-_]\S+")
_UNTERMINATED_TAG_PATTERN = re.compile(r"<[A-Za-z/!][^>]*")


class Line(NamedTuple):
    """A text block, its effective length (0 for a link list), and whether it is inside an ``article`` element."""

    text: str = ""
    length: int = 0
    in_article: bool = False


def extract_main_text(
    pages: DataFrame, window_lines: int = WINDOW_LINES, surge_chars: int = SURGE_CHARS
) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` of the full ``html``, and ``n_chars``, its length in code points.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined by
    a blank line. Null, empty and boilerplate-only pages yield empty text, and malformed markup is parsed on a
    best-effort basis. Each input row yields one output row, regardless of its id and url; other columns are ignored.
    """

    def extract_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "html"):
            texts = [
                html_to_main_text(html, window_lines, surge_chars)
                for html in batch["html"].to_pylist()
            ]
            yield batch.drop_columns("html").append_column(
                "text", pa.array(texts, pa.string())
            )

    columns = (
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        sanitize_text(col("html")).alias("html"),
    )
    texts = map_batches(
        pages.select(*columns),
        extract_batches,
        "page_id bigint, url string, text string",
    )
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def html_to_main_text(
    html: str, window_lines: int = WINDOW_LINES, surge_chars: int = SURGE_CHARS
) -> str:
    """Return the text of each run of positive window sums whose peak reaches the density threshold.

    The threshold is the larger of ``surge_chars`` and a quarter of the page's peak. It is capped at that peak, so
    very short pages still yield text.
    """
    lines = _MarkupStripper.lines_of(html)
    # If ``article`` elements hold at least a quarter of the text, they are not just teasers, so ignore everything else.
    articles_only = 4 * sum(line.length for line in lines if line.in_article) >= sum(
        line.length for line in lines
    )
    lines = [line if line.in_article or not articles_only else Line() for line in lines]
    lengths = np.array([line.length for line in lines])
    if not lengths.any():
        return ""
    # Window ``i`` ends at line ``i``, so a run of positive sums starts at its first line of text.
    window_sums = np.convolve(lengths, np.ones(window_lines, int))
    threshold = min(window_sums.max(), max(surge_chars, window_sums.max() / 4))
    runs = np.flatnonzero(
        np.diff(window_sums > 0, prepend=False, append=False)
    ).reshape(-1, 2)
    sections = (
        lines[start : end - window_lines + 1]
        for start, end in runs
        if window_sums[start:end].max() >= threshold
    )
    return "\n\n".join(
        line.text for section in sections for line in section if line.text
    )


class _Element(NamedTuple):
    tag: str = ""
    is_furniture: bool = False
    in_article: bool = False
    in_content: bool = False
    """Whether the element is inside an ``article`` or ``main`` element."""
    may_hold_main: bool = True
    """Main content may be wrapped in a form or a class such as "sidebar-left", but not in other boilerplate."""


class _MarkupStripper(HTMLParser):
    """Parse an HTML page into one line per text block, ignoring line breaks in the source."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self._lines: list[Line] = []
        self._open = [_Element()]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0

    @classmethod
    def lines_of(cls, html: str) -> list[Line]:
        stripper = cls()
        if unterminated_tag := _UNTERMINATED_TAG_PATTERN.fullmatch(
            html, max(html.rfind("<"), 0)
        ):
            html = html[: unterminated_tag.start()]
        # Browsers parse "<![" as a comment and an overlong numeric reference as U+FFFD; Python may raise on both.
        stripper.feed(re.sub(r"&#\d{100,};?", "\ufffd", html.replace("<![", "<! [")))
        stripper.close()
        stripper._end_line("body")
        return stripper._lines

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._end_line(tag)
        if tag == "br":
            self.handle_data(" ")
        elif tag not in _VOID_TAGS:
            if tag in ("p", "a") or tag == self._open[-1].tag == "li":
                self.handle_endtag(tag)
            elif tag in _BLOCK_TAGS or tag in _LAYOUT_TAGS:
                self.handle_endtag("p")
            self._open.append(_classify_element(tag, dict(attrs), self._open[-1]))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            self._end_line(tag)
            closed_tag = None
            while closed_tag != tag:
                closed_tag = self._open.pop().tag
                self._open_tags[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.is_furniture:
            self._pieces.append(data)
            if self._open_tags["a"] and not element.in_article:
                self._link_chars += len(" ".join(data.split()))

    def _end_line(self, tag: str) -> None:
        if self._pieces and (tag in _BLOCK_TAGS or tag in _LAYOUT_TAGS):
            if text := " ".join("".join(self._pieces).split()):
                is_link_list = 3 * self._link_chars > 2 * len(text)
                self._lines.append(
                    Line(
                        text,
                        0 if is_link_list else len(text),
                        self._open[-1].in_article,
                    )
                )
            self._pieces, self._link_chars = [], 0
        if tag in _LAYOUT_TAGS and not (
            self._open[-1].is_furniture or self._open[-1].in_content
        ):
            self._lines.append(Line())


def _classify_element(
    tag: str, attributes: dict[str, str | None], parent: _Element
) -> _Element:
    if tag in ("html", "body"):
        return _Element(tag)
    names = _STATE_NAME_PATTERN.sub(
        "",
        " ".join(
            attributes.get(name) or "" for name in ("class", "id", "role")
        ).lower(),
    )
    is_main = "main" in (tag, attributes.get("role"))
    is_content = is_main or tag == "article"
    # Content elements often have classes such as "category-social", so only a full match marks them as boilerplate.
    has_boilerplate_name = (
        any(map(_BOILERPLATE_NAME_PATTERN.fullmatch, names.split()))
        if is_content
        else _BOILERPLATE_NAME_PATTERN.search(names)
    )
    # A header inside the content holds its title, whereas the page header is boilerplate.
    is_page_header = not (parent.in_content or is_content) and (
        tag == "header" or _HEADER_NAME_PATTERN.search(names)
    )
    is_hidden = "hidden" in attributes or "display:none" in (
        attributes.get("style") or ""
    ).replace(" ", "")
    in_boilerplate = parent.is_furniture and not (is_main and parent.may_hold_main)
    return _Element(
        tag,
        is_furniture=in_boilerplate
        or tag in _BOILERPLATE_TAGS
        or is_hidden
        or bool(is_page_header or has_boilerplate_name),
        in_article=parent.in_article or tag == "article",
        in_content=parent.in_content or is_content,
        may_hold_main=parent.may_hold_main
        and not is_hidden
        and (tag == "form" or tag not in _BOILERPLATE_TAGS),
    )
