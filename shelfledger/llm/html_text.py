"""Extract the text, title and links from an HTML page in linear time, even if it is malformed."""

import re
from html import unescape
from typing import NamedTuple

# Elements that start a new line.
BLOCK_TAGS = frozenset("""
    address article aside blockquote body br caption dd div dl dt figcaption figure footer form h1
    h2 h3 h4 h5 h6 header hr li main nav ol option p pre section table td th title tr ul
    """.split())
# Maps each linking element to its URL attribute.
LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "iframe": "src",
    "img": "src",
}

_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|template)\b.*?(?:</\1[^>]*+>?|\Z)"
    r"|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?)*+)>?"
    r"|[!?][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)\s*+(?:=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)


class Page(NamedTuple):
    """A parsed page. ``text`` has one line per block, whitespace collapsed and entities decoded."""

    text: str
    title: str | None
    language: str | None
    links: list[dict[str, str]]


def parse_html(html: str) -> Page:
    """Parse HTML, skipping comments, scripts and styles. Relative URLs are not resolved."""
    leading_text, *parts = _MARKUP.split(html)
    lines = [[leading_text]]
    title = None
    language = None
    links = []
    for closing_slash, tag, attributes, text in zip(
        parts[1::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        tag = tag and tag.lower()
        if tag in BLOCK_TAGS:
            lines.append([])
        lines[-1].append(text)
        if closing_slash:
            continue
        if tag in LINK_ATTRIBUTES:
            if url := _get_attribute(attributes, LINK_ATTRIBUTES[tag]):
                links.append({"tag": tag, "url": url, "text": _normalize_text(text)})
        elif tag == "title":
            title = title or _normalize_text(text)
        elif tag == "html":
            language = language or _get_attribute(attributes, "lang")
    normalized_lines = map(_normalize_text, filter(None, map("".join, lines)))
    return Page("\n".join(filter(None, normalized_lines)), title, language, links)


def _get_attribute(attributes: str, target_name: str) -> str | None:
    for name, *values in _ATTRIBUTE.findall(attributes):
        if name.lower() == target_name:
            return "".join(values).strip().replace("&amp;", "&")
    return None


def _normalize_text(source: str) -> str:
    return " ".join(unescape(source).split())
