"""A lenient, single-pass HTML parser that extracts a page's visible text, title and links."""

import re
from dataclasses import dataclass, field
from html import unescape

# Every alternative also terminates at end of input, so malformed markup cannot trigger a rescan.
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title)(?=[\s/>])[^>]*+>?(.*?)(?:</\1\b[^>]*+>?|\Z)
           | (/?[a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
           | [!?/][^>]*+>? )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")

# HTML elements whose opening and closing tags produce a line break.
_BLOCK_TAGS = """address article aside blockquote br dd div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section table td th tr ul""".split()
_LINE_BREAK_TAGS = frozenset([*_BLOCK_TAGS, *(f"/{name}" for name in _BLOCK_TAGS)])

# HTML elements that reference another resource, mapped to their URL attribute.
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "img": "src",
    "iframe": "src",
}


@dataclass
class Page:
    """Visible text, metadata and links extracted from an HTML page."""

    text: str = ""
    title: str | None = None
    language: str | None = None
    metas: list[dict[str, str]] = field(default_factory=list)
    links: list[dict[str, str]] = field(default_factory=list)


def parse_page(html: str) -> Page:
    """Parse HTML into a ``Page``.

    The text has one line per block element, with whitespace collapsed and scripts, styles and
    comments removed.
    """
    page, lines = Page(), [[]]
    parts = _MARKUP.split(html)
    for text, raw_tag, raw_text, tag, attributes in zip(*[iter(parts)] * 5):
        if text:
            lines[-1].append(text)
        if tag is None:
            if raw_tag and page.title is None and raw_tag.lower() == "title":
                page.title = _normalise_text(raw_text)
        elif (tag := tag.lower()) in _LINE_BREAK_TAGS:
            if lines[-1]:
                lines.append([])
        elif tag in _LINK_ATTRIBUTES:
            if url := _parse_attributes(attributes).get(_LINK_ATTRIBUTES[tag]):
                page.links.append({"tag": tag, "url": url})
        elif tag == "meta":
            page.metas.append(_parse_attributes(attributes))
        elif tag == "html":
            page.language = _parse_attributes(attributes).get("lang")
    lines[-1].append(parts[-1])
    page.text = "\n".join(
        filter(None, (_normalise_text("".join(line)) for line in lines))
    )
    return page


def _parse_attributes(source: str) -> dict[str, str]:
    matches = _ATTRIBUTE.findall(source)
    return {
        name.lower(): _unescape_html("".join(value_groups))
        for name, *value_groups in matches
    }


def _normalise_text(source: str) -> str:
    return " ".join(_unescape_html(source).split())


def _unescape_html(source: str) -> str:
    # Replace overlong numeric references, which can exceed Python's digit limit for int parsing.
    return unescape(_OVERLONG_REFERENCE.sub("�", source)) if "&" in source else source
