"""Tokenize HTML into a flat sequence of tags and text in linear time, even if the markup is malformed."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container, Iterator
from html import unescape
from typing import NamedTuple

# Elements whose content is neither parsed as markup nor rendered.
_OPAQUE_TAGS = "script style title textarea noscript iframe".split()
# Elements that have no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that start and end a block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer"
    " form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody td"
    " tfoot th thead tr ul".split()
)
# Elements that implicitly close an open element with the same tag name.
_AUTO_CLOSE_TAGS = frozenset("a dd dt li option td th tr".split())
# Tags, and keywords in a class, id or role, that mark the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg template".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup"
    " promo related share sharing sidebar social sponsor sponsored subscribe".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:-->|\Z))
        | (/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)
        | [!?/][^>]*+(?:>|\Z))""",
    re.DOTALL | re.VERBOSE,
)
_OPAQUE_END_PATTERNS = {
    name: re.compile(rf"</{name}\b[^>]*+>?|\Z", re.IGNORECASE) for name in _OPAQUE_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Truncate to eight digits: that already exceeds the Unicode range, and int() rejects thousands of digits.
_DECIMAL_REFERENCE_PATTERN = re.compile("&#0*([0-9]{1,8})[0-9]*")
# A class such as has-sidebar describes the surrounding layout, not the element itself.
_LAYOUT_CLASS_PATTERN = re.compile(r"(?<![a-z])(?:has|no|with|without)[-_][\w-]*")
# On an article, a class such as tag-cookies names its topic.
_TOPIC_CLASS_PATTERN = re.compile(r"(?<!\S)(?:category|tag|topic)[-_]\S*")
# Keywords that identify a content wrapper, as in content-sidebar-wrap.
_WRAPPER_PATTERN = re.compile("content|layout", re.IGNORECASE)


class Token(NamedTuple):
    """A tag (``text`` is None) or a run of text with its character references decoded.

    Attributes:
        tag: the tag name, or the enclosing block's tag name for a text token.
        style: the class, id and role of the nearest element that has any.
        furniture: whether the markup identifies the token as boilerplate, such as a menu, ad or comment.
        landmark: ``article`` or ``main`` if the token is inside such an element.
    """

    text: str | None
    tag: str
    style: str = ""
    furniture: bool = False
    linked: bool = False
    landmark: str = ""


def tokenize_html(html: str) -> list[Token]:
    """Return a page's tokens in document order, omitting tags nested inside boilerplate elements.

    Some sites wrap the whole page in a form, or in a container whose name also mentions the sidebar. If all text is
    classified as boilerplate, tokenize again without treating such wrappers around the first ``h1`` as boilerplate.
    """
    tokens = list(_iter_tokens(html))
    has_content = any(
        token.text and not token.furniture and not token.text.isspace()
        for token in tokens
    )
    return (
        tokens
        if has_content or not (wrapper_indices := _find_wrapper_tags(html))
        else list(_iter_tokens(html, wrapper_indices))
    )


def _find_wrapper_tags(html: str) -> set[int]:
    """Return the start tag indices of the forms and layout containers that enclose the first ``h1``."""
    open_tags = {"form": [], "div": []}
    for i, (_, closing, name, attributes) in enumerate(_split_markup(html)):
        if name == "h1":
            return {
                tag_index
                for stack in open_tags.values()
                for tag_index, is_wrapper in stack
                if is_wrapper
            }
        if name in open_tags and closing:
            del open_tags[name][-1:]
        elif name in open_tags:
            open_tags[name].append(
                (i, name == "form" or bool(_WRAPPER_PATTERN.search(attributes)))
            )
    return set()


def _iter_tokens(html: str, wrapper_indices: Container[int] = ()) -> Iterator[Token]:
    tag_stack = [""]
    context_stack = [Token(None, "body")]
    open_count = Counter()

    def close_element(name: str) -> Iterator[Token]:
        closed_tag = None
        while closed_tag != name:
            closed_tag = tag_stack.pop()
            context = context_stack.pop()
            open_count[closed_tag] -= 1
            if not context_stack[-1].furniture:
                yield Token(None, closed_tag, *context[2:])

    for i, (text, closing, name, attributes) in enumerate(_split_markup(html)):
        if text:
            yield Token(_unescape_text(text), *context_stack[-1][1:])
        if closing and open_count[name]:
            yield from close_element(name)
        if closing or not name:
            continue
        if name in BLOCK_TAGS and open_count["p"]:
            yield from close_element("p")
        if name in _AUTO_CLOSE_TAGS and tag_stack[-1] == name:
            yield from close_element(name)
        context = (
            Token(None, name, *context_stack[-1][2:])
            if i in wrapper_indices
            else _element_context(context_stack[-1], name, attributes)
        )
        if not context_stack[-1].furniture:
            yield Token(None, name, *context[2:])
        if name not in _VOID_TAGS and not _is_self_closing(attributes):
            tag_stack.append(name)
            context_stack.append(context)
            open_count[name] += 1


def _split_markup(html: str) -> Iterator[tuple[str, str, str, str]]:
    """Yield each text run with the tag after it. Comments, declarations and opaque elements have an empty tag name."""
    position = 0
    while match := _MARKUP_PATTERN.search(html, position):
        text, (closing, name, attributes) = html[
            position : match.start()
        ], match.groups("")
        name, position = name.lower(), match.end()
        if (
            name in _OPAQUE_END_PATTERNS
            and not closing
            and not _is_self_closing(attributes)
        ):
            name, position = "", _OPAQUE_END_PATTERNS[name].search(html, position).end()
        yield text, closing, name, attributes
    yield html[position:], "", "", ""


def _unescape_text(text: str) -> str:
    return unescape(
        _DECIMAL_REFERENCE_PATTERN.sub(r"&#\1", text) if "&#" in text else text
    )


def _is_self_closing(attributes: str) -> bool:
    """Return whether the tag ends in a slash that isn't part of an unquoted value such as ``href=/news/``."""
    return attributes.endswith("/") and (
        attributes.endswith(('"/', "'/")) or "=" not in attributes.split()[-1]
    )


def _element_context(parent: Token, name: str, attributes: str) -> Token:
    """Build the context inherited by text directly inside a new element."""
    style = parent.style
    has_boilerplate_marker = name in _BOILERPLATE_TAGS and (
        name != "header" or parent.landmark != "article"
    )
    if attributes:
        values = dict(_ATTRIBUTE_PATTERN.findall(attributes.lower()))
        has_boilerplate_marker |= "hidden" in values or "display:none" in values.get(
            "style", ""
        ).replace(" ", "")
        if element_style := " ".join(
            values[key].strip("\"'") for key in ("class", "id", "role") if key in values
        ):
            style = element_style
            roles = (
                _TOPIC_CLASS_PATTERN.sub("", element_style)
                if name == "article"
                else element_style
            )
            has_boilerplate_marker |= not _BOILERPLATE_KEYWORDS.isdisjoint(
                re.findall("[a-z]+", _LAYOUT_CLASS_PATTERN.sub("", roles))
            )
    is_boilerplate = (parent.furniture or has_boilerplate_marker) and name not in (
        "html",
        "body",
        "main",
    )
    landmark = (
        name
        if name == "article" or name == "main" and not parent.landmark
        else parent.landmark
    )
    return Token(
        None,
        name if name in BLOCK_TAGS else parent.tag,
        style,
        is_boilerplate,
        parent.linked or name == "a",
        landmark,
    )
