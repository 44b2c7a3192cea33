"""Page extraction against an independent parse with Python's own HTML parser.

The stored pages are parsed here by a simpler reader that suits only them, on the
smallest tables and on the odd copy.  Hand-made pages show what it leaves out.
"""

import re
import time
import tracemalloc
from html.parser import HTMLParser

import pyarrow as pa
import pytest

from podium.plans import ingest
from podium.sources.tables import Tables


class Elements(HTMLParser):
    """Collects the text and attributes of the elements a page is read for."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack = []
        self.ems = []          # (first <a> text, its href) per <em>
        self.divs = []         # text of every <div>
        self.h2 = []           # text of every <h2>
        self.tables = []       # per table: header texts and rows of cell texts

    def handle_starttag(self, tag, attrs):
        self.stack.append(tag)
        if tag == "em":
            self.ems.append(None)
        elif tag == "a" and "em" in self.stack[:-1] and self.ems and self.ems[-1] is None:
            self.ems[-1] = ["", dict(attrs).get("href"), True]
        elif tag == "div":
            self.divs.append("")
        elif tag == "h2":
            self.h2.append("")
        elif tag == "table":
            self.tables.append(([], []))
        elif tag == "tr" and self.tables:
            self.tables[-1][1].append([])
        elif tag == "th" and self.tables:
            self.tables[-1][0].append("")
        elif tag == "td" and self.tables:
            self.tables[-1][1][-1].append("")

    def handle_endtag(self, tag):
        if tag == "a" and self.ems and self.ems[-1] is not None:
            self.ems[-1][2] = False
        while self.stack:
            if self.stack.pop() == tag:
                break

    def handle_data(self, data):
        inside = set(self.stack)
        if "em" in inside and "a" in inside and self.ems and self.ems[-1] is not None and self.ems[-1][2]:
            self.ems[-1][0] += data
        if "div" in inside and self.divs:
            self.divs[-1] += data
        if "h2" in inside and self.h2:
            self.h2[-1] += data
        if "th" in inside and self.tables:
            self.tables[-1][0][-1] += data
        if "td" in inside and self.tables and self.tables[-1][1] and self.tables[-1][1][-1]:
            self.tables[-1][1][-1][-1] += data


def parse(html):
    p = Elements()
    p.feed(html)
    p.close()
    return p


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_listing_counts(spark, folder):
    pages = Tables(spark, folder).listing_pages.filter("status = 200").collect()
    expected = []
    for page in pages:
        p = parse(page["html"])
        tenth = p.divs[9] if len(p.divs) >= 10 else ""
        m = re.search(r"měsíc: ([0-9]+)", tenth)
        stated = int(m.group(1)) if m else None
        found = len(p.ems)
        expected.append((page["url"], page["year"], page["month"], stated, found,
                         stated is None or stated != found))
    got = [tuple(r) for r in ingest.reconcile_listing_counts(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def _latest_ok_pages(spark, folder):
    rows = Tables(spark, folder).result_pages.collect()
    latest = {}
    for r in rows:
        if r["url"] not in latest or r["fetched_at"] > latest[r["url"]]["fetched_at"]:
            latest[r["url"]] = r
    return [r for r in latest.values() if r["status"] == 200]


def test_page_titles(spark, folder):
    expected = []
    for page in _latest_ok_pages(spark, folder):
        h2 = parse(page["html"]).h2
        expected.append((page["url"], h2[0].strip() if h2 else None))
    got = [tuple(r) for r in ingest.extract_page_title(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_result_tables(spark, folder):
    expected = []
    for page in _latest_ok_pages(spark, folder):
        p = parse(page["html"])
        comp = int(re.search(r"[?&]id=([0-9]+)", page["url"]).group(1))
        event = p.h2[0].strip() if p.h2 else None
        for pos, (header, rows) in enumerate(p.tables):
            cells = [r for r in rows if r]
            expected.append((comp, page["url"], event, pos, repr(header), repr(cells)))
    got = [(r["competition_id"], r["url"], r["event"], r["table_pos"], repr(list(r["header"])),
            repr([list(c) for c in r["rows"]])) for r in ingest.extract_result_tables(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
