"""A plain-Python reading of the visible-text rule, built on the standard HTML parser, to check
the Spark expression against."""

from __future__ import annotations

import re
from html.parser import HTMLParser

_WS = re.compile(r"[\s\x1c-\x1f]+")
_DROPPED = {"script", "style", "noscript"}


class _Text(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.pieces: list[str] = []
        self.skip = 0

    def handle_starttag(self, tag, attrs):
        if tag in _DROPPED:
            self.skip += 1

    def handle_endtag(self, tag):
        if tag in _DROPPED and self.skip:
            self.skip -= 1

    def handle_data(self, data):
        if not self.skip:
            self.pieces.append(data)
        else:
            self.pieces.append("")


class _Separated(_Text):
    def handle_starttag(self, tag, attrs):
        super().handle_starttag(tag, attrs)
        self.pieces.append("\x00")

    def handle_endtag(self, tag):
        super().handle_endtag(tag)
        self.pieces.append("\x00")

    def handle_startendtag(self, tag, attrs):
        self.pieces.append("\x00")

    def handle_comment(self, data):
        self.pieces.append("\x00")

    def handle_decl(self, decl):
        self.pieces.append("\x00")


def visible_text(html: str) -> str:
    p = _Separated()
    p.feed(html)
    p.close()
    text = "".join(p.pieces)
    parts = [s.strip() for s in text.split("\x00")]
    return _WS.sub(" ", " ".join(s for s in parts if s)).strip()
