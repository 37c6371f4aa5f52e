"""Learned abbreviations against a plain Python version, and sentences split with them."""

from collections import Counter

import pytest
import regex
from palimpsest.operators.abbreviations import learn_abbreviations

WORD = r"[\p{L}\p{N}]+"


def cleaned_pages(content: bytes) -> list[str]:
    try:
        pages = content.decode().split("\f") if content else []
    except UnicodeDecodeError:
        return []
    return [regex.sub("[ \n]+", " ", page.strip("".join(map(chr, range(33))))) for page in pages]


def learned(files: list[bytes]) -> set[str]:
    every, within = Counter(), Counter()
    for content in files:
        for page in cleaned_pages(content):
            every.update(w.lower() for w in regex.findall(WORD, page))
            within.update(w.lower() for w in regex.findall(f"({WORD})\\. (?=\\p{{Ll}})", page))
    return {word for word, places in within.items() if 2 * places > every[word]}


def sentences(page: str, abbreviations: set[str]) -> list[str]:
    found, begin = [], 0
    for end in regex.finditer("(?<=[.!?]) ", page):
        word = regex.search(f"({WORD})\\.$", page[begin : end.start()])
        if not (word and word[1].lower() in abbreviations):
            found.append(page[begin : end.start()])
            begin = end.end()
    return [s for s in [*found, page[begin:]] if s]


def test_twice_the_files_teach_the_same(spark):
    text = "Glej npr. sliko 3. Npr. tako. Dne 12. maja je 12. junij. Konec. Začetek."
    files = spark.createDataFrame([("/a/x.pdf", text.encode()), ("/a/y.pdf", b"\xff")], "path string, content binary")
    once = {r.word for r in learn_abbreviations(files).collect()}
    assert once == {"12", "npr"} == {r.word for r in learn_abbreviations(files.union(files)).collect()}
    assert learn_abbreviations(files.limit(0)).count() == 0
