"""Templates of hosts whose markup says nothing about its blocks. All pages are made up for the test."""

from __future__ import annotations

import pytest

from paddock.llm.html_extraction import extract_main_text

PAGE = ("<body><div class=a><ul><li>Home<li>About us<li>Contact</ul></div><div class=b>This site stores data on your device, read why.</div>"
        "<div class=c><h1>{title}</h1><p>{text}</p><p>{place}</p></div><div class=d>All rights reserved</div>")


@pytest.mark.parametrize("length", [1, 40])
def test_fixed_texts_go_and_slots_stay(spark, length):
    # The place is the same on all but one page: it is in another class than its container, so it is filled in.
    filled = [{"title": f"Title {i}", "text": f"story{i} " * length + "end.", "place": "Berlin" if i else "Paris"} for i in range(6)]
    rows = [(i, f"http://plain.example/{i}", PAGE.format(**f)) for i, f in enumerate(filled)]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"{f['title']} {f['text']} {f['place']}" for i, f in enumerate(filled)}


def test_repeated_rows_and_pages_of_other_templates(spark):
    rows = [(i, f"http://plain.example/{i}", PAGE.format(title=i, text=f"text {i} " * 9, place="x")) for i in (1, 2, 3, 3)]
    rows += [(4, "http://plain.example/4", "<div class=z>Only here</div>"), (5, "http://plain.example/5", ""), (6, None, "<p>No address")]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id, r.text) for r in found)[-3:] == [(4, "Only here"), (5, ""), (6, "No address")]
    assert len(found) == 7
