"""Very long texts, special tokens, few labels and masking; all texts are made up for the tests."""

import os
import random
import re
import time
import zlib

import pytest

from leadforge.llm import  personal_data

LONG = {
    "words": " ".join(f"w{i % 997}" for i in range(900_000)),
    "blank lines": "a" + "\n" * 1_000_000 + "b",
    "paragraphs": "user=abcd\n\n" * 200_000,
}


def plain_contamination(text, items):
    words, hit, found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower()), set(), set()
    for item_id, item in items:
        item = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", item.lower())
        for k in range(max(1, len(item) - 9)) if item else ():
            window = item[k : k + 10]
            for at in range(len(words) - len(window) + 1):
                if words[at : at + len(window)] == window:
                    hit |= {*range(at, at + len(window))}
                    found.add(str(item_id))
    return len(words), len(hit), sorted(found)


def test_only_found_spans_are_masked():
    text = "order 9912345678, member 12345, again (12345); mail a@b.de or +49 30 1234567"
    assert personal_data.masked(text, ["12345"]) == "order 9912345678, member [context], again ([context]); mail [email] or [phone]"
    assert personal_data.masked(text, None) == "order 9912345678, member 12345, again (12345); mail [email] or [phone]"
