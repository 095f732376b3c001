"""Convert HTML to lines of text, inserting blank lines at layout boundaries.

Served pages are often a single physical line, so lines are split on tags rather than on newlines.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

# HTML elements, grouped by their effect on text flow.
_LAYOUT_TAGS = frozenset(
    "article aside body center div footer form header html main nav section td".split()
)
_BLOCK_TAGS = _LAYOUT_TAGS | frozenset(
    """address blockquote br caption dd details dialog dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr
    legend li menu ol p pre summary table tbody tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CLOSED_BY_SIBLING = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}

# Tags, and keywords in a class, id or role, that identify boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object select svg template video".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert adverts advertisement advertising alert aside banner breadcrumb breadcrumbs comment
    comments commentlist complementary consent contentinfo cookie cookies copyright dialog discussion disqus foot
    footer gdpr header login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    related replies reply respond share sharing sidebar signup social sponsor sponsored subscribe teaser toolbar
    topbar widget""".split()
)

# Every alternative also terminates at end of input, so malformed markup is scanned only once.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
    | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    | <(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART = re.compile("[A-Z]?[a-z0-9]+|[A-Z]+")
_STATE_CLASS = re.compile(r"(?<!\S)\S*?\b(?:has|with|no|tag|category)[-_]\S*")
_ARTICLE_HEADER = re.compile(r"(?:article|entry|post|story)[-_]*header", re.IGNORECASE)
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#\d{100,};?")


@dataclass(frozen=True)
class Line:
    """A block of text. `weight` is its length excluding link text; `frame` is its container's tag and classes."""

    text: str = ""
    weight: int = 0
    is_title: bool = False
    frame: str = ""
    in_article: bool = False
    in_content: bool = False


BLANK_LINE = Line()


@dataclass(eq=False)
class _Element:
    name: str
    parent: _Element | None = None
    block: _Element | None = None
    frame: str = ""
    is_furniture: bool = False
    in_link: bool = False
    in_article: bool = False
    in_content: bool = False
    has_title: bool = False
    chars: int = 0
    paragraph_chars: int = 0
    blocks: int = 0


def extract_lines(html: str, gap_lines: int) -> list[Line]:
    """Return the page's lines, with `gap_lines` blank lines around each multi-block layout container.

    Scripts, styles, hidden elements and boilerplate are removed along with their text.
    Blank lines also separate `article` and `main` content from the surrounding text.
    """
    elements, text_flow = _parse_markup(html)
    _resolve_boilerplate(elements)
    visible = [
        (element, text)
        for element, text in text_flow
        if text is None or not element.is_furniture
    ]

    lines: list[Line] = []
    fragments: list[tuple[_Element, str]] = []
    in_content = False
    for element, text in [*visible, (elements[0], None)]:
        if text is None:
            lines += _build_line(fragments, in_content)
            lines += [BLANK_LINE] * gap_lines if _is_layout_region(element) else []
            fragments = []
        elif element.in_content != in_content and text.strip():
            lines += _build_line(fragments, in_content) + [BLANK_LINE] * gap_lines
            fragments = [(element, text)]
            in_content = element.in_content
        else:
            fragments.append((element, text))
    return lines


def _parse_markup(
    html: str,
) -> tuple[list[_Element], list[tuple[_Element, str | None]]]:
    """Return the elements in document order and the (element, text) flow, where None marks a block boundary."""
    root = _Element("")
    root.block = root
    elements, stack, text_flow = [root], [root], []
    open_count: Counter[str] = Counter()

    def close_element(name: str) -> None:
        remaining = open_count[name] - 1
        while open_count[name] > max(remaining, 0):
            element = stack.pop()
            open_count[element.name] -= 1
            if element.name in _BLOCK_TAGS:
                text_flow.append((element, None))

    for text, tag in _tokens(
        _OVERLONG_CHAR_REFERENCE.sub("\ufffd", html.removeprefix("\ufeff"))
    ):
        if text:
            text_flow.append((stack[-1], unescape(text)))
            stack[-1].chars += len(text.strip())
        if tag is None or not tag["name"]:
            continue
        name = tag["name"].lower()
        if name in _BLOCK_TAGS and (
            name in _VOID_TAGS or tag["end"] and not open_count[name]
        ):
            text_flow.append((root, None))
            stack[-1].block.blocks += stack[-1].block.name in _LAYOUT_TAGS
        if tag["end"]:
            close_element(name)
        elif name not in _VOID_TAGS and (
            name in _BLOCK_TAGS or name == "a" or not tag["attributes"].endswith("/")
        ):
            if name in _BLOCK_TAGS or name == "a":
                close_element("p" if name in _BLOCK_TAGS else "a")
            if stack[-1].block.name in _CLOSED_BY_SIBLING.get(name, ()):
                close_element(stack[-1].block.name)
            element = _open_element(name, tag["attributes"], stack[-1])
            elements.append(element)
            stack.append(element)
            open_count[name] += 1
            if name in _BLOCK_TAGS:
                text_flow.append((element, None))
    return elements, text_flow


def _tokens(html: str) -> Iterator[tuple[str, re.Match | None]]:
    """Yield (preceding text, markup match) pairs, followed by (trailing text, None)."""
    offset = 0
    for markup in _MARKUP.finditer(html):
        yield html[offset : markup.start()], markup
        offset = markup.end()
    yield html[offset:], None


def _open_element(name: str, attribute_text: str, parent: _Element) -> _Element:
    attributes = {
        key.lower(): value.strip("\"'")
        for key, value in _ATTRIBUTE.findall(attribute_text)
    }
    classes = attributes.get("class", "")
    role = attributes.get("role", "")
    # Heading ids are ignored because they are derived from the heading text.
    labels = f"{classes} {role} {attributes.get('id', '') if name in _LAYOUT_TAGS or name in ('ul', 'ol', 'p') else ''}"
    # Inside code blocks, a class such as "comment" is only syntax highlighting.
    parts = (
        _NAME_PART.findall(_STATE_CLASS.sub("", labels))
        if attributes and parent.block.name != "pre"
        else ()
    )
    keywords = _BOILERPLATE_WORDS.intersection(
        part.lower().rstrip("0123456789") for part in parts
    )
    if _ARTICLE_HEADER.search(labels):
        keywords -= {"header"}
    is_hidden = "hidden" in attributes or bool(
        _HIDING_STYLE.search(attributes.get("style", ""))
    )
    is_article = name == "article" or role == "article"
    # Per the HTML standard, a nested article is a comment on the outer one.
    is_boilerplate = (
        bool(keywords)
        or name in _BOILERPLATE_TAGS
        or is_hidden
        or is_article
        and parent.in_article
    )
    element = _Element(
        name,
        parent,
        parent.block,
        frame=(
            f"{name}.{classes}"
            if name == "section" or name in _LAYOUT_TAGS and classes
            else ""
        ),
        is_furniture=is_boilerplate and name not in ("html", "body", "main"),
        in_link=parent.in_link or name == "a" and "href" in attributes,
        in_article=parent.in_article or is_article,
        in_content=parent.in_content or is_article or "main" in (name, role),
        has_title=name == "h1",
    )
    if name in _BLOCK_TAGS:
        element.block = element
    return element


def _resolve_boilerplate(elements: list[_Element]) -> None:
    """Clear the boilerplate flag on page and content-title wrappers, and propagate remaining flags to descendants."""
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        element.parent.blocks += element.blocks or (
            element.name in _BLOCK_TAGS and element.chars > 0
        )
        element.parent.has_title |= element.has_title
        element.parent.block.paragraph_chars += (
            element.chars if element.name == "p" else 0
        )
    for element in elements[1:]:
        wraps_page = 2 * element.chars > elements[0].chars and element.name != "header"
        if element.has_title and (
            wraps_page or element.in_content and element.name != "article"
        ):
            element.is_furniture = False
        element.is_furniture |= element.parent.is_furniture


def _is_layout_region(element: _Element) -> bool:
    """Return whether the element is a separate layout region rather than part of the body text."""
    if element.name not in _LAYOUT_TAGS or element.parent.is_furniture:
        return False
    parent_block = element.parent.block
    is_top_level = parent_block.name in ("", "html", "body")
    if (
        parent_block.in_article
        or parent_block.paragraph_chars >= element.chars
        and not is_top_level
    ):
        return False
    return element.blocks > 1 or element.name == "article"


def _build_line(fragments: list[tuple[_Element, str]], in_content: bool) -> list[Line]:
    text = " ".join("".join(text for _, text in fragments).split())
    if not text:
        return []
    links = [
        " ".join(fragment.split()) for element, fragment in fragments if element.in_link
    ]
    link_chars = sum(map(len, links))
    block = fragments[0][0].block
    if (
        links
        and (block.name in ("li", "div") or len(links) > 2)
        and 5 * _count_alphanumeric("".join(links)) > 4 * _count_alphanumeric(text)
    ):
        # Emit no blank line for a menu inside an article, to avoid splitting the article there.
        return [] if block.in_article else [BLANK_LINE]
    container = (
        block
        if block.name in _LAYOUT_TAGS and block.blocks or not block.parent
        else block.parent.block
    )
    is_title = block.name == "h1" and (block.in_content or not link_chars)
    weight = max(len(text) - link_chars, 1)
    if block.in_article:
        return [Line(text, weight, is_title, in_article=True, in_content=True)]
    is_link = 2 * link_chars > len(text) and not is_title
    return [
        Line(
            text,
            0 if is_link else weight,
            is_title,
            container.frame,
            in_content=in_content,
        )
    ]


def _count_alphanumeric(text: str) -> int:
    return sum(map(str.isalnum, text))
