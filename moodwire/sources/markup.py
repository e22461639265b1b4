"""Extract the breadcrumb and comments from one article page. Cleaning is left to Spark.

Nested replies and unclosed tags cannot be handled by ``xpath`` or a regular expression alone. Pages
make up most of the input, so no DOM tree is built: a single pass over the tags records the start
and end offsets of the few relevant elements, and only their text is extracted.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from itertools import takewhile, tee

# The CSS class to match for each tag. "recat" is the site's own spelling.
_TARGET_CLASS_BY_TAG = {
    "ol": "breadcrumb",
    "ul": "comment-list",
    "li": "comment",
    "div": "comment-text",
    "span": "comment-recat-number",
}
_COMMENT_FIELD_BY_TAG = {"div": "text", "span": "score"}

# HTML elements that have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Most tags have no attributes, so that case is tried first.
_ATTRIBUTES_PATTERN = (
    r"""(?:|(?:[^>=/]++|=\s*+(?:"[^"]*+"?+|'[^']*+'?+|[^\s>]*+)|/(?!>))++)"""
)
_MARKUP_RE = re.compile(
    rf"""
    < (?: (?P<code>script|style)(?=[\s/>]){_ATTRIBUTES_PATTERN}>.*?(?:</(?P=code)(?=[\s/>])[^>]*+>|\Z)
        | (?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES_PATTERN})(?P<empty>/?)>
        | !--.*?(?:-->|\Z)
        | /?[a-z].*             # a tag that is cut off
        | [/!?][^>]*+>? )       # a declaration
    """,
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)


@dataclass(slots=True)
class _Element:
    """A list item or target-class element, with its content's ``start`` and ``end`` offsets."""

    name: str
    is_marked: bool
    element_id: str | None
    start: int
    end: int

    def reaches(self, later_element: "_Element") -> bool:
        return later_element.start <= self.end

    def text(self, html: str) -> str:
        text_nodes = _MARKUP_RE.split(html[self.start : self.end])[
            :: _MARKUP_RE.groups + 1
        ]
        return "".join(map(unescape, text_nodes))


def _parse_start_tag(tag: re.Match, tag_name: str) -> _Element | None:
    """Return the element a tag opens, or None if irrelevant. ``end`` defaults to the page end."""
    attributes = tag["attributes"]
    target_class = _TARGET_CLASS_BY_TAG[tag_name]
    has_target_class, element_id = False, None
    if target_class in attributes or "&" in attributes:
        for key, *value in _ATTRIBUTE_RE.findall(attributes):
            match key.lower():
                case "class":
                    has_target_class = target_class in unescape("".join(value)).split()
                case "id":
                    element_id = unescape("".join(value))
    if not has_target_class and tag_name != "li":
        return None
    return _Element(tag_name, has_target_class, element_id, tag.end(), tag.endpos)


def _iter_elements(html: str) -> Iterator[_Element]:
    """Yield relevant elements in document order. An end tag also closes unclosed descendants."""
    open_tags: list[tuple[str, _Element | None]] = []
    open_tag_counts: dict[str, int] = defaultdict(int)
    for tag in _MARKUP_RE.finditer(html):
        _, is_end_tag, tag_name, _, is_self_closing = tag.groups()
        if tag_name is None or (tag_name := tag_name.lower()) in _VOID_TAGS:
            continue
        if not is_end_tag:
            element = (
                _parse_start_tag(tag, tag_name)
                if tag_name in _TARGET_CLASS_BY_TAG
                else None
            )
            open_tags.append((tag_name, element))
            open_tag_counts[tag_name] += 1
            if element:
                yield element
        if (is_end_tag or is_self_closing) and open_tag_counts[tag_name]:
            closed_name = None
            while closed_name != tag_name:
                closed_name, element = open_tags.pop()
                open_tag_counts[closed_name] -= 1
                if element:
                    element.end = tag.start()


def _find_container_elements(
    tag_name: str, elements: Iterator[_Element]
) -> list[_Element] | None:
    """Return descendants of the first ``tag_name`` with its target class, scanning no further."""
    container = next(
        (el for el in elements if el.is_marked and el.name == tag_name), None
    )
    return container and list(takewhile(container.reaches, elements))


def _extract_topic(html: str, elements: Iterator[_Element]) -> str | None:
    breadcrumbs = [
        element
        for element in _find_container_elements("ol", elements) or []
        if element.name == "li"
    ]
    return breadcrumbs[1].text(html) if len(breadcrumbs) > 1 else None


def _new_comment(comment_no: int, element: _Element, ancestors: list[dict]) -> dict:
    return {
        "number": comment_no,
        "element_id": element.element_id,
        "text": None,
        "score": None,
        "parent_no": ancestors[-1]["number"] if ancestors else None,
        "root_no": ancestors[0]["number"] if ancestors else comment_no,
        "depth": len(ancestors),
        "replies": 0,
    }


def _extract_comments(html: str, elements: list[_Element]) -> list[dict]:
    """Parse a comment list, propagating each text or score to enclosing comments that lack one."""
    comments = []
    comment_stack = []
    element_stack = []
    for element in elements:
        while element_stack and not element_stack[-1].reaches(element):
            del element_stack[-1], comment_stack[-1]
        if element.is_marked and element.name == "li":
            comments.append(_new_comment(len(comments) + 1, element, comment_stack))
            comment_stack.append(comments[-1])
            element_stack.append(element)
        elif (
            (field := _COMMENT_FIELD_BY_TAG.get(element.name))
            and comment_stack
            and comment_stack[-1][field] is None
        ):
            text = element.text(html)
            for comment in reversed(comment_stack):
                if comment[field] is not None:
                    break
                comment[field] = text
    for comment in reversed(comments):
        if comment["parent_no"] and comment["text"] is not None:
            comments[comment["parent_no"] - 1]["replies"] += comment["replies"] + 1
    return comments


def read_topic(html: str) -> str | None:
    """Return the text of the second breadcrumb item without scanning the rest of the page."""
    return _extract_topic(html, _iter_elements(html))


def read_page(html: str) -> dict:
    """Return the page's raw ``topic`` and ``comments``; each is None if its element is missing."""
    topic_iter, comment_iter = tee(_iter_elements(html))
    elements = _find_container_elements("ul", comment_iter)
    return {
        "topic": _extract_topic(html, topic_iter),
        "comments": elements and _extract_comments(html, elements),
    }
