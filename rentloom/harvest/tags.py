"""The standard HTML parser with a fast path for the well-formed tags that make up most pages."""

import re
from html import unescape
from html.parser import HTMLParser

SPACE = r"[ \t\n\f\r]"
NAME = r"[a-zA-Z][a-zA-Z0-9:-]*+"
ATTRIBUTE_NAME = r"[a-zA-Z0-9_:.@-]++"
VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s"'=>][^\s>]*+)"""
# Depending on the Python version, the parser treats these tags' content as raw text, not markup.
RAW_TEXT_TAGS = (
    "script|style|title|textarea|xmp|iframe|noembed|noframes|noscript|plaintext"
)

ATTRIBUTE = re.compile(rf"({ATTRIBUTE_NAME})(?:=({VALUE}))?")
RELEVANT_ATTRIBUTES = re.compile("href|hidden|style")
TEXT_AND_PLAIN_TAG = re.compile(
    rf"(?P<text>[^<]*+)<(?:/(?P<closed>{NAME})|(?!(?i:{RAW_TEXT_TAGS}))(?P<opened>{NAME})"
    rf"(?P<attributes>(?:{SPACE}++{ATTRIBUTE_NAME}(?:={VALUE})?)*+){SPACE}*+(?P<empty>/?))>"
)


class TagParser(HTMLParser):
    """A faster ``HTMLParser`` that emits the same tag and text events.

    The standard parser runs several lenient regexes per tag and tracks line numbers. This one
    matches a well-formed tag and its preceding text with a single regex, falling back to the
    standard parser for scripts, comments and irregular markup.

    Attributes may be omitted for tags without ``href``, ``hidden`` or ``style``.
    """

    def parse_starttag(self, start: int) -> int:
        """Parse a run of plain tags at ``start``, or one fallback tag; return the end offset."""
        html, end = self.rawdata, start
        while match := TEXT_AND_PLAIN_TAG.match(html, end):
            text, end_tag, start_tag, attributes, self_closing = match.groups()
            if text:
                self.handle_data(unescape(text))
            if end_tag:
                self.handle_endtag(end_tag.lower())
            elif self_closing:
                self.handle_startendtag(
                    start_tag.lower(), _parse_attributes(attributes)
                )
            else:
                self.handle_starttag(start_tag.lower(), _parse_attributes(attributes))
            end = match.end()
        return end if end > start else super().parse_starttag(start)


def _parse_attributes(source: str) -> list[tuple[str, str | None]]:
    if not source or not RELEVANT_ATTRIBUTES.search(source.lower()):
        return []
    return [
        (name.lower(), _parse_attribute_value(raw_value))
        for name, raw_value in ATTRIBUTE.findall(source)
    ]


def _parse_attribute_value(raw_value: str) -> str | None:
    if not raw_value:
        return None
    return unescape(raw_value[1:-1] if raw_value[0] in "\"'" else raw_value)
