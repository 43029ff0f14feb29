"""Boilerplate detection for web pages, based on tags, ARIA roles, class names and IDs."""

import re
from collections import Counter

from skytrace.llm.html_tree import HEADING_TAGS, Element, ParsedPage

# Tags, ARIA roles and class name or ID tokens that sites use for each kind of page component.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form label menu nav object select svg template "
    "video".split()
)
_NON_WRAPPER_TAGS = (_BOILERPLATE_TAGS | {"header"}) - {"form"}
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation "
    "search".split()
)
_COMMENT_NAMES = frozenset(
    "comment commentlist comments discussion disqus replies reply respond".split()
)
_HEADER_NAMES = frozenset({"header", "masthead"})
_BOILERPLATE_NAMES = _COMMENT_NAMES | frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs consent cookie "
    "cookies copyright footer gdpr login menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo related share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar widget widgets".split()
)
# Boilerplate names that are also common words, which an article may use to label its own content.
_TOPIC_NAMES = frozenset(
    "advertising consent cookie cookies copyright discussion login menu modal navigation related "
    "share sharing social".split()
)
_CONTENT_NAMES = frozenset("article body content entry main post story".split())
# Modifier classes such as "has-sidebar" or "tag-social" do not identify the element's own role.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|without|no|category|tag)[-_]\S*")
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_CODE_TAGS = frozenset({"code", "pre"})
_TABLE_HEADER_TAGS = frozenset({"th", "thead", "tr"})
_SIGNATURE_TAGS = frozenset({"address", "footer", "time"})


def tokenize_element_names(element: Element) -> set[str]:
    if not element.attributes:
        return set()
    names = " ".join(
        element.attributes.get(attr, "") for attr in ("class", "id", "itemprop")
    )
    return {
        word.lower()
        for word in _NAME_WORDS.findall(_MODIFIER_CLASS_PATTERN.sub("", names))
    }


def has_content_hint(element: Element) -> bool:
    """Return whether the element's tag, role or names mark it as main content."""
    return (
        element.tag == "article"
        or _is_main(element)
        or not _CONTENT_NAMES.isdisjoint(tokenize_element_names(element))
    )


def find_boilerplate(page: ParsedPage) -> set[Element]:
    """Return the elements whose text should be excluded from the article.

    A form or misleadingly named element that wraps the main content is not boilerplate. For a
    header inside an article, only the headings are kept.
    """
    wrappers = _find_content_wrappers(page.elements)
    in_sentence = _find_mid_sentence_elements(page)
    boilerplate = _find_nested_comments(page.elements) - wrappers
    in_article = set()
    in_header = set()
    in_heading = set()
    in_code = set()
    for element in page.elements:
        parent = element.parent
        names = tokenize_element_names(element)
        for scope, starts_scope in (
            (in_article, element.tag == "article"),
            (in_heading, element.tag in HEADING_TAGS),
            (in_code, element.tag in _CODE_TAGS),
        ):
            if starts_scope or parent in scope:
                scope.add(element)
        if element in wrappers:
            continue
        if element in in_code or element.tag in HEADING_TAGS:
            names = set()
        elif (
            element in in_sentence
            or element in in_article
            and _is_anchored_section(element, page)
        ):
            names -= _TOPIC_NAMES
        elif element in in_article and element.tag in _TABLE_HEADER_TAGS:
            names -= _HEADER_NAMES
        is_header = element.tag == "header" or not _HEADER_NAMES.isdisjoint(names)
        belongs_to_article = element in in_article or bool(
            names & _CONTENT_NAMES - {"main"}
        )
        if (
            parent in boilerplate
            or _is_boilerplate(element, names)
            or is_header
            and not belongs_to_article
        ):
            boilerplate.add(element)
        elif is_header or parent in in_header:
            in_header.add(element)
    return boilerplate | (in_header - in_heading)


def _find_nested_comments(elements: list[Element]) -> set[Element]:
    """Find reader comments marked up per the HTML standard: nested articles after the body text.

    A nested ``<article>`` with a heading or a content name is treated as part of the outer article.
    So is a single nested article, unless it has author or date markup.
    """
    enclosing_article = {}
    with_paragraphs = set()
    with_signature = set()
    replies = {}
    for element in elements:
        article = enclosing_article.get(element.parent)
        enclosing_article[element] = element if element.tag == "article" else article
        if element.tag == "p" and article:
            with_paragraphs.add(article)
        elif element.tag in _SIGNATURE_TAGS:
            with_signature.add(article)
        elif element.tag in HEADING_TAGS:
            replies.pop(article, None)
        elif element.tag == "article" and article in with_paragraphs:
            if _CONTENT_NAMES.isdisjoint(tokenize_element_names(element)):
                replies[element] = article
    reply_counts = Counter(replies.values())
    return {
        reply
        for reply, article in replies.items()
        if reply in with_signature or reply_counts[article] > 1
    }


def _find_mid_sentence_elements(page: ParsedPage) -> set[Element]:
    """Find inline elements with the paragraph's direct text on both sides."""
    inline_elements = set()
    for runs in page.blocks:
        text_indices = [
            idx
            for idx, run in enumerate(runs)
            if run.element.tag == "p" and run.text.strip()
        ]
        if text_indices:
            inline_elements.update(
                run.element
                for run in runs[text_indices[0] : text_indices[-1]]
                if run.element.tag != "p"
            )
    return inline_elements


def _is_anchored_section(element: Element, page: ParsedPage) -> bool:
    """Return whether the element is a section named only by an anchor matching its heading."""
    if (
        element.tag != "section"
        or "class" in element.attributes
        or element.first == element.end
    ):
        return False
    first_block = page.blocks[element.first]
    words = {
        word.lower() for run in first_block for word in _NAME_WORDS.findall(run.text)
    }
    return first_block[
        0
    ].element.box.tag in HEADING_TAGS and words == tokenize_element_names(element)


def _is_main(element: Element) -> bool:
    return element.tag == "main" or element.attributes.get("role") == "main"


def _is_boilerplate(element: Element, names: set[str]) -> bool:
    attributes = element.attributes
    if element.tag in _BOILERPLATE_TAGS or not attributes:
        return element.tag in _BOILERPLATE_TAGS
    return (
        not names.isdisjoint(
            _COMMENT_NAMES if element.tag == "article" else _BOILERPLATE_NAMES
        )
        or attributes.get("role") in _BOILERPLATE_ROLES
        or attributes.get("aria-hidden") == "true"
        or "hidden" in attributes
        or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
    )


def _find_content_wrappers(elements: list[Element]) -> set[Element]:
    """Find the main element, content elements that contain an ``<h1>``, and their ancestors."""
    h1_ancestors, wrappers = set(), set()
    for element in reversed(elements):
        if element.tag == "h1" or element in h1_ancestors:
            h1_ancestors.add(element.parent)
        is_titled_content = (
            element in h1_ancestors
            and has_content_hint(element)
            and (element.tag == "article" or element.end - element.first > 2)
            and tokenize_element_names(element).isdisjoint(
                _BOILERPLATE_NAMES | _HEADER_NAMES
            )
        )
        is_wrapper = is_titled_content or _is_main(element) or element in wrappers
        if is_wrapper and element.tag not in _NON_WRAPPER_TAGS:
            wrappers |= {element, element.parent}
        else:
            wrappers.discard(element)
    return wrappers
