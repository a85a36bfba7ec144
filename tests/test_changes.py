"""Changes between fetches and scores of missing pages against plain versions; made-up pages and the stored crawl."""

import datetime as dt
import re
from collections import defaultdict

import pytest

from curricula.operators.html import visible_text
from curricula.operators.pagerank import page_scores
from curricula.plans import changes, crawl
from curricula.schemas import SITE_PAGES
from curricula.sources.tables import read_table

T0 = dt.datetime(2026, 9, 1)


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


def test_page_changes(spark, scratch):
    texts = ["one two three", "one two three", "one 2 three four", None, "", "one"]
    rows = [(i, 1, "u", 0, T0 + dt.timedelta(days=i), 200 if t is not None else 503, t and f"<p>{t}</p>" if t is not None else None) for i, t in enumerate(texts)]
    rows += [(20, 1, "v", 0, T0, 200, "x"), (21, 1, "u", 1, T0, 200, "x")]
    spark.createDataFrame(rows, SITE_PAGES).write.parquet(f"{scratch}/site_pages.parquet")
    got = sorted((r["version"], r["page_id"], r["n_removed"], r["n_added"], [tuple(c) for c in r["changes"]]) for r in changes.page_changes(spark, scratch).collect())
    assert got == [(1, 2, 1, 2, [(1, ["two"], ["2"]), (3, [], ["four"])]), (2, 4, 4, 0, [(0, ["one", "2", "three", "four"], [])]), (3, 5, 0, 1, [(0, [], ["one"])])]


def test_page_changes_turn_stored_versions_into_each_other(spark, root):
    html = {r["page_id"]: r["html"] for r in read_table(spark, root, "site_pages").collect()}
    history = {(r["url"], r["variant"], r["version"]): r["page_id"] for r in crawl.page_history(spark, root).collect()}
    found = changes.page_changes(spark, root).collect()
    assert {(r["url"], r["variant"], r["version"]) for r in found} == {k for k in history if k[2]} and found
    for r in found:
        words = visible_text(html[history[r["url"], r["variant"], r["version"] - 1]]).split()
        for c in reversed(r["changes"]):
            assert words[c["at"]:c["at"] + len(c["removed"])] == c["removed"]
            words[c["at"]:c["at"] + len(c["removed"])] = c["added"]
        assert words == visible_text(html[r["page_id"]]).split()


def test_layout_drift(spark, scratch):
    pages = [("u", '<div class="b a a" ID="X"><p>t</p><!-- <i> --><script>"<b>"</script></div><a href="cut'),
             ("u", None), ("u", '<DIV class="a  b" id="X"></DIV><br/>'), ("u", '<p class>t<br>'), ("v", "<p>")]
    rows = [(i, 1 if i < 3 else 2, url, 0, T0 + dt.timedelta(days=i), 200, html) for i, (url, html) in enumerate(pages)]
    spark.createDataFrame(rows, SITE_PAGES).write.parquet(f"{scratch}/site_pages.parquet")
    day = [T0 + dt.timedelta(days=i) for i in range(5)]
    assert sorted(tuple(r) for r in changes.layout_drift(spark, scratch).collect()) == [
        (1, "br", "", "", 0, 0, 1, None), (1, "div", "X", "a b", 1, 0, 0, None), (1, "p", "", "", 0, 1, 0, day[2]), (1, "script", "", "", 0, 1, 0, day[2]),
        (2, "br", "", "", 1, 0, 0, None), (2, "div", "X", "a b", 0, 1, 0, day[3]), (2, "p", "", "", 0, 0, 1, None)]


def plain_vanished(rows):
    fetches = defaultdict(list)
    for page_id, _, url, variant, at, status, html in rows:
        fetches[url, variant].append((at, page_id, status, status == 200 and html is not None))
    out = []
    for key, own in fetches.items():
        own.sort(key=lambda f: f[:2])
        good = [i for i, f in enumerate(own) if f[3]]
        if good and good[-1] < len(own) - 1:
            last, after = own[good[-1]], own[good[-1] + 1:]
            out.append((*key, last[1], last[0], after[0][0], len(after), after[-1][2]))
    return sorted(out)


def test_vanished_pages_are_found_as_fetches_arrive(spark, scratch):
    def fetch(page_id, url, day, status, html="x"):
        return page_id, 1, url, 0, T0 + dt.timedelta(days=day), status, html
    arrivals = [
        [fetch(1, "a", 5, 200), fetch(2, "a", 6, 404), fetch(3, "b", 5, 503, None), fetch(4, "c", 1, 200), fetch(5, "c", 2, 200, None)],
        [fetch(6, "a", 4, 404), fetch(7, "a", 9, 503, None), fetch(8, "b", 1, 200), fetch(9, "c", 3, 200)],
        [fetch(10, "a", 7, 200), fetch(11, "b", 5, 404)]]
    stored = []
    for rows in arrivals:
        spark.createDataFrame(rows, SITE_PAGES).coalesce(1).write.mode("append").parquet(f"{scratch}/site_pages.parquet")
        stored += rows
        assert sorted(tuple(r) for r in changes.vanished_pages(spark, scratch, f"{scratch}/log").collect()) == plain_vanished(stored)
    # Nothing new arrived, so nothing is read again.
    assert changes.fetch_log(spark, scratch, f"{scratch}/log").count() == len(stored)


def test_vanished_pages_of_the_stored_crawl(spark, root):
    rows = [tuple(r) for r in read_table(spark, root, "site_pages").collect()]
    assert sorted(tuple(r) for r in changes.vanished_pages(spark, root).collect()) == plain_vanished(rows)


def plain_scores(pages, links):
    targets = defaultdict(set)
    for a, b in links:
        targets[a].add(b)
    score = dict.fromkeys(pages, 1 / len(pages))
    for _ in range(400):
        free = sum(s for p, s in score.items() if not targets[p])
        new = dict.fromkeys(pages, 0.15 / len(pages) + 0.85 * free / len(pages))
        for a, own in targets.items():
            for b in own:
                new[b] += 0.85 * score[a] / len(own)
        score = new
    return score


def test_page_scores(spark):
    links = [("a", "b"), ("b", "a"), ("a", "c"), ("d", "a"), ("e", "e2"), ("e2", "e")] + [(f"p{i}", "hub") for i in range(30)] + [("hub", "a")]
    pages = sorted({x for pair in links for x in pair} | {"alone"})
    got = page_scores(spark.createDataFrame([(p,) for p in pages], "url string"), spark.createDataFrame(links, "url string, target string")).collect()
    assert {r["url"]: r["score"] for r in got} == pytest.approx(plain_scores(pages, links), rel=5e-4)


def test_crawl_priority(spark, root):
    pages = {r["page_id"]: r["url"] for r in changes.read_table(spark, root, "site_pages").select("page_id", "url").collect()}
    missing = {r["url"] for r in crawl.missing_pages(spark, root).collect()}
    known = {r["url"] for r in crawl.P.page_index(spark, root).collect()} | missing
    links = {(pages[r["page_id"]], re.sub("#.*", "", r["abs_href"], flags=re.S)) for r in crawl.P.extract_links(spark, root).collect() if r["abs_href"]}
    want = plain_scores(known, {(a, b) for a, b in links if a != b and b in known})
    assert {r["url"]: r["score"] for r in crawl.crawl_priority(spark, root).collect()} == pytest.approx({u: want[u] for u in missing}, rel=1e-3)
