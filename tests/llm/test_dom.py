"""Pages whose elements are not closed keep their text."""

from __future__ import annotations

import pytest

from shoppulse.llm.dom import Page


def texts(source: str) -> list[str]:
    return [text for _, text, _ in Page(source).texts]


@pytest.mark.parametrize("name", ["button", "select", "svg", "iframe", "noscript", "template", "object"])
def test_an_unclosed_element_does_not_end_the_page(name):
    page = f"<article><p>One.</p><{name} class=x><p>Two.</p></article><p>Three.</p>"
    assert texts(page) == ["One.", "Two.", "Three."]
    assert texts(page + f"<{name}>gone</{name}>") == ["One.", "Two.", "Three."]


def test_what_is_never_text():
    page = "<p>One.</p><svg><title>x</title></svg><script>if (a<b) '</p>'</script><button>Go</button><p>Two.</p><style>p {"
    assert texts(page) == ["One.", "Two."]
