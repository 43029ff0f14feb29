"""Article text extraction from web pages by scoring their element trees.

Each paragraph is scored by its length and comma count, and the score propagates to its ancestors
with a decaying weight. A container's score is discounted by its link density. The highest-scoring
container is selected, along with any siblings that continue the article.

Pages are processed independently, so the job is a single scan with no shuffle.
"""

import itertools
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrace.llm.columns import utf8
from skytrace.llm.html_tree import HEADING_TAGS, Element, ParsedPage, TextRun
from skytrace.llm.page_furniture import has_content_hint, find_boilerplate

ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
FULL_PARAGRAPH_CHARS = 25
# Score multipliers for containers under a content hint and for those that start with an h1.
CONTENT_FACTOR, TITLE_FACTOR = 3, 2
# Split among a page's <article> elements, so a single one of any length wins but teasers do not.
ARTICLE_BONUS = 25
SIBLING_SHARE = 0.2
SIBLING_POINTS = 10
SIBLING_CHARS = 80
MENU_LINK_DENSITY = 0.5
_COMMAS = ",\N{ARABIC COMMA}\N{IDEOGRAPHIC COMMA}\N{FULLWIDTH COMMA}"
_SENTENCE_ENDS = tuple('.!?"”\N{IDEOGRAPHIC FULL STOP}')
_PROSE_TAGS = HEADING_TAGS | {"p", "pre"}
_ARTICLE_PARTS = _PROSE_TAGS | {"blockquote", "dl", "figure", "ol", "table", "ul"}
_COMMENTS_HEADING = re.compile(
    r"(\d+ |no |one |reader |user )?(comments?|repl(y|ies)|responses?)( \(\d+\))?:?"
    r"|(\d+|one) (comments?|repl(y|ies)|responses?|thoughts?) (on|to) [\"“].*"
    r"|(add|leave|post|write) a (comment|reply)",
    re.IGNORECASE,
)


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Replace ``html_col`` with a ``text`` column containing each page's article text.

    Menus, page headers and footers, sidebars, notices, adverts, forms, scripts and reader comments
    are removed. Character references are decoded, whitespace within a block is collapsed, and
    blocks are joined with newlines. A page that is null or has no article yields an empty string.
    Ties between containers go to the first. Duplicate rows are preserved, an existing ``text``
    column is overwritten, and all other columns are kept.
    """
    extracted_df = pages.withColumn("text", main_text(html_col))
    return extracted_df if html_col == "text" else extracted_df.drop(html_col)


def main_text(html: Column | str) -> Column:
    """Return an expression that extracts the article text from an HTML column."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        texts = (
            extract_article_text(page.as_py().decode(errors="replace"))
            for page in pages
        )
        return pa.array(texts, pa.string())

    return extract(utf8(html))


def extract_article_text(html: str) -> str:
    """Extract the article text from a single HTML page."""
    tree = _ScoredTree(ParsedPage(html))
    if not tree.scores:
        return ""
    selected = tree.with_siblings(tree.best())
    blocks = (block for box in selected for block in tree.blocks[box.first : box.end])
    boilerplate = tree.clutter_inside(selected)
    return "\n".join(
        block.text for block in blocks if block.text and block.box not in boilerplate
    )


@dataclass
class _Block:
    box: Element
    text: str
    link_chars: int

    @classmethod
    def of(cls, runs: list[TextRun], boilerplate: set[Element]) -> "_Block":
        content_runs = [run for run in runs if run.element not in boilerplate]
        text = " ".join("".join(run.text for run in content_runs).split())
        link_chars = sum(len(run.text.strip()) for run in content_runs if run.in_link)
        return cls(runs[0].element.box, text, min(link_chars, len(text)))

    @property
    def is_heading(self) -> bool:
        return self.box.tag in HEADING_TAGS and bool(self.text)

    @property
    def ends_prose(self) -> bool:
        """Whether the block ends a sentence, unlike a title, date or byline."""
        return not self.is_heading and self.text.endswith(_SENTENCE_ENDS)

    @property
    def is_paragraph(self) -> bool:
        return self.box.tag == "p" and self.link_chars < MENU_LINK_DENSITY * len(
            self.text
        )


class _ScoredTree:
    """A page's block elements with boilerplate text removed, and its container ``scores``."""

    def __init__(self, page: ParsedPage) -> None:
        boilerplate = find_boilerplate(page)
        self.boxes = [element for element in page.elements if element.box is element]
        self.blocks = [_Block.of(runs, boilerplate) for runs in page.blocks]
        self._silence_comments()
        self._chars = [
            0,
            *itertools.accumulate(len(block.text) for block in self.blocks),
        ]
        self._links = [
            0,
            *itertools.accumulate(block.link_chars for block in self.blocks),
        ]
        self._paragraphs = [
            0,
            *itertools.accumulate(block.is_paragraph for block in self.blocks),
        ]
        self._next_text = _next_non_empty_indices(self.blocks)
        self.scores = {
            box: score * (1 - self.link_density(box))
            for box, score in self._points().items()
        }

    def chars(self, box: Element) -> int:
        return self._chars[box.end] - self._chars[box.first]

    def link_density(self, box: Element) -> float:
        return (self._links[box.end] - self._links[box.first]) / max(self.chars(box), 1)

    def has_paragraph(self, box: Element) -> bool:
        return self._paragraphs[box.end] > self._paragraphs[box.first]

    def best(self) -> Element:
        """Return the highest-scoring container after adjusting for markup hints."""
        in_content = set()
        for box in self.boxes:
            if _parent_block(box) in in_content or has_content_hint(box):
                in_content.add(box)
        n_articles = sum(box.tag == "article" for box in self.scores)

        def adjust_score(box: Element) -> float:
            title, score = self._title(box), self.scores[box]
            score *= CONTENT_FACTOR if box in in_content else 1
            score *= TITLE_FACTOR if title and _parent_block(title) is box else 1
            return score + (ARTICLE_BONUS / n_articles if box.tag == "article" else 0)

        return max(self.scores, key=adjust_score)

    def with_siblings(self, best: Element) -> list[Element]:
        """Return ``best``, expanded to the whole article, and the siblings that continue it."""
        min_score = max(SIBLING_POINTS, SIBLING_SHARE * self.scores[best])
        best = self._widened(best)
        siblings = [
            box
            for box in self.boxes
            if _parent_block(box) is _parent_block(best) and self.chars(box)
        ]
        titled_siblings = (
            box for box in siblings if box.first <= best.first and self._title(box)
        )
        start = max((box.first for box in titled_siblings), default=0)
        paragraph_parents = {
            _parent_block(block.box) for block in self.blocks if block.is_paragraph
        }

        def is_continuation(box: Element) -> bool:
            css_class = box.attributes.get("class")
            same_tag_and_class = (
                box.tag == best.tag and css_class == best.attributes.get("class")
            )
            is_likely_content = (
                self.scores.get(box, 0) >= min_score and box in paragraph_parents
            )
            if box.first < best.first and self._has_only_headings(box):
                return True
            if best.tag == "article":
                return same_tag_and_class and is_likely_content
            if box.tag in _ARTICLE_PARTS:
                return not self._title(best) or self.chars(box) > SIBLING_CHARS
            return (
                is_likely_content
                or same_tag_and_class
                and bool(css_class or box.tag == "section")
            )

        candidates = (
            box for box in siblings if self.link_density(box) <= MENU_LINK_DENSITY
        )
        selected = {
            best,
            *(box for box in candidates if box.first >= start and is_continuation(box)),
        }
        return [box for box in siblings if box in selected]

    def clutter_inside(self, selected: list[Element]) -> set[Element]:
        """Find menus nested in ``selected``, plus short labels if it also contains paragraphs."""
        has_paragraphs = any(map(self.has_paragraph, selected))
        in_selection, boilerplate = set(selected), set()
        for box in self.boxes:
            if (parent := _parent_block(box)) in in_selection:
                in_selection.add(box)
                if (
                    parent in boilerplate
                    or self._is_menu(box)
                    or has_paragraphs
                    and self._is_label(box)
                ):
                    boilerplate.add(box)
        return boilerplate

    def _is_menu(self, box: Element) -> bool:
        if (
            box.tag in _PROSE_TAGS
            or box.tag in ("li", "td", "th")
            or self.has_paragraph(box)
        ):
            return False
        return self.link_density(box) > MENU_LINK_DENSITY

    def _is_label(self, box: Element) -> bool:
        """Return whether ``box`` is a ``<div>`` with only short text and no closing punctuation."""
        if box.tag != "div" or box.end - box.first != 1:
            return False
        block = self.blocks[box.first]
        is_short = len(block.text) < FULL_PARAGRAPH_CHARS
        return block.box is box and is_short and block.text[-1:].isalnum()

    def _widened(self, best: Element) -> Element:
        """Expand ``best`` to its enclosing ``<article>`` or else its titled container, if any."""
        ancestors = [box for box in _iter_self_and_ancestors(best) if box.parent]
        if article := next((box for box in ancestors if box.tag == "article"), None):
            return article
        for box in ancestors:
            title = self._title(box)
            if title and (box in (best, _parent_block(title)) or has_content_hint(box)):
                best = box
                break
        return [
            box
            for box in _iter_self_and_ancestors(best)
            if self.chars(box) == self.chars(best)
        ][-1]

    def _title(self, box: Element) -> Element | None:
        """Return the ``<h1>`` that the container's text starts with, if any."""
        first_idx = self._next_text[box.first]
        if first_idx < box.end and self.blocks[first_idx].box.tag == "h1":
            return self.blocks[first_idx].box
        return None

    def _has_only_headings(self, box: Element) -> bool:
        blocks = self.blocks[box.first : box.end]
        return all(block.box.tag in HEADING_TAGS for block in blocks if block.text)

    def _points(self) -> dict[Element, float]:
        raw_scores = defaultdict(float)
        for block in self.blocks:
            if not block.text:
                continue
            length, box = len(block.text), block.box
            block_score = 1 + sum(map(block.text.count, _COMMAS)) + min(length / 100, 3)
            block_score *= min(length / FULL_PARAGRAPH_CHARS, 1)
            is_bare_text = (
                box.end - box.first == 1 and box.parent and not has_content_hint(box)
            )
            container = (
                _parent_block(box) if box.tag in _PROSE_TAGS or is_bare_text else box
            )
            for weight, ancestor in zip(
                ANCESTOR_WEIGHTS, _iter_self_and_ancestors(container)
            ):
                raw_scores[ancestor] += weight * block_score
        return raw_scores

    def _silence_comments(self) -> None:
        """Clear the text of comment sections, identified by headings such as "12 comments".

        If the heading starts a container, the whole container is cleared. If it follows prose, the
        section ends at the next heading of the same or a higher level. A one-word heading such as
        "Responses" is treated as an article section if more sections of the same level follow.
        """
        heading_indices = [
            idx for idx, block in enumerate(self.blocks) if block.is_heading
        ]
        enclosing_article = {}
        for box in self.boxes:
            enclosing_article[box] = (
                box
                if box.tag == "article"
                else enclosing_article.get(_parent_block(box))
            )

        next_heading_idx = dict.fromkeys(HEADING_TAGS, len(self.blocks))
        later_sections = set()
        comment_ends = [0] * len(self.blocks)
        for idx in reversed(heading_indices):
            box, text = self.blocks[idx].box, self.blocks[idx].text
            section = _parent_block(box)
            article = enclosing_article[box]
            is_article_section = (
                text.isalpha() and article and (article, box.tag) in later_sections
            )
            if (
                box.tag == "h1"
                or is_article_section
                or not _COMMENTS_HEADING.fullmatch(text)
            ):
                later_sections.add((article, box.tag))
            elif section.first == idx and section.parent:
                comment_ends[idx] = section.end
            elif idx > 0 and self.blocks[idx - 1].ends_prose:
                comment_ends[idx] = min(section.end, next_heading_idx[box.tag])
            next_heading_idx |= {tag: idx for tag in HEADING_TAGS if tag >= box.tag}

        for idx, end in enumerate(itertools.accumulate(comment_ends, max)):
            if idx < end:
                self.blocks[idx].text, self.blocks[idx].link_chars = "", 0


def _next_non_empty_indices(blocks: list[_Block]) -> list[int]:
    """Return the index of the first non-empty block at or after each position."""
    indices = [idx if block.text else len(blocks) for idx, block in enumerate(blocks)]
    return list(itertools.accumulate(reversed(indices), min, initial=len(blocks)))[::-1]


def _parent_block(box: Element) -> Element | None:
    return box.parent and box.parent.box


def _iter_self_and_ancestors(box: Element | None) -> Iterator[Element]:
    while box:
        yield box
        box = _parent_block(box)
