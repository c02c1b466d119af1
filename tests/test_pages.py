"""Membership-page parsing checked against Python's HTML parser on the stored pages."""

import html.parser
import re

import pyarrow.parquet as pq
import pytest

from barcast.sources import tables
from conftest import data_dir

WS = r"[\s\x1c-\x1f]"


def clean(t: str) -> str:
    return re.sub(WS + "{2,}", " ", t.strip())


class FirstBody(html.parser.HTMLParser):
    """Text nodes of each row of the first <tbody>, the header row included."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.state, self.rows = "before", []

    def handle_starttag(self, tag, attrs):
        if tag == "tbody" and self.state == "before":
            self.state = "in"
        elif tag == "tr" and self.state == "in":
            self.rows.append([])

    def handle_endtag(self, tag):
        if tag == "tbody" and self.state == "in":
            self.state = "after"

    def handle_data(self, data):
        if self.state == "in" and self.rows:
            self.rows[-1].append(data)


def expected_rows(path: str):
    out = []
    for page_id, doc in zip(*pq.read_table(path, columns=["page_id", "html"]).to_pydict().values()):
        if doc is None or not re.search(r"(?i)<tbody\b", doc):
            continue
        p = FirstBody()
        p.feed(doc)
        for row_no, texts in enumerate(p.rows[1:], 1):
            nodes = [t.strip() for t in texts if t.strip()]
            if len(nodes) >= 3:
                out.append((page_id, row_no, clean(nodes[0]), clean(nodes[1]), clean(nodes[2]), "ok"))
            else:
                out.append((page_id, row_no, None, None, None, "short_row"))
    return sorted(out, key=repr)


def _pages_meta(path):
    t = pq.read_table(path, columns=["page_id", "url", "fetched_at"]).to_pydict()
    return {pid: (url, ts) for pid, url, ts in zip(t["page_id"], t["url"], t["fetched_at"])}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_refresh_listings_match_brute_force(spark, sf):
    from barcast.plans import ingest

    root = data_dir(sf)
    path = tables.table_path(root, "member_pages")
    meta = _pages_meta(path)
    latest = {}
    for page_id, row_no, symbol, name, gics, status in expected_rows(path):
        if status == "ok":
            key = (meta[page_id][1], page_id, row_no)
            if symbol not in latest or key > latest[symbol][0]:
                latest[symbol] = (key, name, gics)
    stored = pq.read_table(tables.table_path(root, "listings"), columns=["symbol", "name", "gics"]).to_pylist()
    expected = {r["symbol"]: (r["name"], r["gics"]) for r in stored if r["symbol"] not in latest}
    expected.update({s: (v[1], v[2]) for s, v in latest.items()})
    got = ingest.refreshed_listings(tables.listings(spark, root), tables.member_pages(spark, root)).collect()
    assert {r["symbol"]: (r["name"], r["gics"]) for r in got} == expected
    assert len(got) == len(expected)
