"""Pages with markup made up to be broken: each is read in full, in time that grows with its length."""

import time

import pytest

from lakeprep.operators.extract import parse_page


@pytest.mark.parametrize("odd", ["<![x]>", "<![ >", "<![CDATA[ ]]>", "<!ELEMENT a>", "<?php ?>", "</>", "<a href='x>", "<!-- -- -->"])
def test_odd_markup_does_not_hide_a_page(odd):
    found = parse_page(f"<title>T</title>{odd}<h1>Head</h1><article>Text".encode())
    assert (found["title"], found["h1"], found["has_article"]) == ("T", "Head", True)


@pytest.mark.parametrize("part", ["<a ", "<div>", "<h1>", "<!-- ", "<?", "</", '<a x="> " ', "<h1>a</h1>", "<td>b"])
def test_time_grows_with_length(part):
    began = time.monotonic()
    parse_page((part * (500_000 // len(part))).encode())
    assert time.monotonic() - began < 20


def test_only_the_first_of_a_kind_is_returned_but_all_count():
    found = parse_page(b"<h1> </h1><h1>Second <article>inner</article></h1><article> </article>")
    assert (found["h1"], found["has_h1"], found["article"], found["has_article"]) == (None, True, "inner", True)
