"""HTML element extraction and the page jobs on small made-up pages."""

import datetime as dt
import tracemalloc

import pyarrow as pa
import pytest

from curricula.operators.html import Step, parse_batches, parse_page, select
from curricula.plans import pages as P
from curricula.schemas import SITE_PAGES

T0 = dt.datetime(2026, 9, 1)

# Made-up pages for the tests: messy markup on purpose.
KU_COURSE = ('<html><body><script>var s = "</p><div id=\'course-content\'>";</script>'
             '<div id="course-content">Intro &amp; aims<!-- note --><p>Part <b>two</b></p>\n</div>'
             '<div id="course-description">Desc<br>end</div></body></html>')
KU_NO_CONTAINERS = ('<html><body><ul class="list-unstyled"><li><a href="/course/A">first</a></li>'
                    '<li><a href="/course/B">last</a></li></ul></body></html>')
KU_TARGET = '<div id="course-content">C</div><div id="course-description">D'
KU_STRUCTURE = ('<main><a href="https://kurser.ku.example/course/A">  Course\n A </a>'
                '<a href="https://kurser.ku.example/">See the courses</a><a href="/x">Specialisations</a>'
                '<a href="https://kurser.ku.example/course/B">Master\'s thesis</a>'
                '<a>no href</a><a href="https://kurser.ku.example/course/C">C')
CBS_COURSE = ('<table><tr><td class="label">Learning\nObjectives</td><td class="other">x</td></tr>'
              '<tr><td class="value">Learn <i>things</i></td></tr>'
              '<tr><td class="label">Exam</td><td class="value">no</td></tr>'
              '<tr><td class="label">Course content, structure and pedagogical approach</td>'
              '<td class="value">Content</td></tr></table>')
DTU_COURSE = ('<div class="col-xs-8">000016 Intro To Leadership</div><div class="box">first box</div>'
              '<div class="box"><h3>Content</h3>Alpha<h3>Other</h3>Beta<h3>Remarks</h3>Gamma'
              '<h3>Learning objectives</h3>Delta</div>')


def write_pages(spark, root, rows):
    full = []
    for i, (uid, url, html, *rest) in enumerate(rows):
        fetched = rest[0] if rest else T0
        status = rest[1] if len(rest) > 1 else 200
        full.append((i + 1, uid, url, 0, fetched, status, html))
    spark.createDataFrame(full, SITE_PAGES).write.mode("overwrite").parquet(f"{root}/site_pages.parquet")
    return root


def test_parse_page_rules():
    sel = {"content": select(Step("div", id="course-content"), nodes=True)}
    rows = parse_page(1, "https://k.example/c", KU_COURSE, list(sel.items()))
    assert len(rows) == 1
    r = rows[0]
    assert r["text"] == "Intro & aimsPart two\n"
    assert [(n["kind"], n["text"]) for n in r["nodes"]] == [
        ("text", "Intro & aims"), ("comment", " note "), ("text", "Part "), ("text", "two"), ("text", "\n")]


def test_parse_page_unclosed_and_truncated():
    sel = [("a", select(Step("a", attrs=(("href", None),))))]
    rows = parse_page(1, "https://h.example/p/", '<div><a href="x">one<a href="../y">two</div><a href="z">thr',
                      sel)
    rows = sorted(rows, key=lambda r: r["start"])
    assert [(r["text"], r["abs_href"]) for r in rows] == [
        ("onetwo", "https://h.example/p/x"), ("two", "https://h.example/y"), ("thr", "https://h.example/p/z")]


def test_container_text_and_fallback(spark, scratch):
    root = write_pages(spark, scratch, [
        (4, "https://kurser.ku.example/course/K1", KU_COURSE),
        (4, "https://kurser.ku.example/course/K2", KU_NO_CONTAINERS),
        (4, "https://kurser.ku.example/course/B", KU_TARGET),
        (4, "https://kurser.ku.example/course/K1", "<p>older fetch</p>", T0 - dt.timedelta(days=1)),
        (4, "https://kurser.ku.example/course/K3", None, T0 + dt.timedelta(days=1), 503),
    ])
    got = {r["url"]: r["description"] for r in P.container_text(spark, root).collect()}
    assert got["https://kurser.ku.example/course/K1"] == "Intro & aims  note  Part  two \n Desc end "
    assert got["https://kurser.ku.example/course/K2"] is None
    assert "https://kurser.ku.example/course/K3" not in got
    fb = {r["page_id"]: (r["description"], r["via_page_id"]) for r in P.fallback_description(spark, root).collect()}
    assert fb[2] == ("C D ", 3)
    assert fb[1][1] is None


def test_links_filter_and_specialisations(spark, scratch):
    root = write_pages(spark, scratch, [(4, "https://studies.ku.example/p/programme-structure/", KU_STRUCTURE)])
    links = sorted(tuple(r) for r in P.extract_links(spark, root).collect())
    assert links[0] == (1, 0, "Course A", "https://kurser.ku.example/course/A", "https://kurser.ku.example/course/A")
    assert links[2][4] == "https://studies.ku.example/x"
    assert len(links) == 5
    kept = sorted((r["pos"], r["abs_href"]) for r in P.filter_course_links(spark, root).collect())
    assert kept == [(0, "https://kurser.ku.example/course/A"), (4, "https://kurser.ku.example/course/C")]
    assert [r["flag"] for r in P.has_specialisations(spark, root).collect()] == [True]


def test_labelled_text(spark, scratch):
    root = write_pages(spark, scratch, [(6, "https://catalogue.cbs.example/1", CBS_COURSE),
                                        (6, "https://catalogue.cbs.example/2", "<p>none</p>")])
    got = {r["page_id"]: r["description"] for r in P.labelled_text(spark, root).collect()}
    assert got == {1: "Learn things Content ", 2: ""}


def test_section_text(spark, scratch):
    root = write_pages(spark, scratch, [(2, "https://kurser.dtu.example/course/000016", DTU_COURSE),
                                        (2, "https://kurser.dtu.example/course/1", '<div class="box">one</div>')])
    got = {r["page_id"]: (r["course"], r["description"]) for r in P.section_text(spark, root).collect()}
    assert got[1] == ("intro to leadership", "Alpha Other Beta Delta ")
    assert got[2] == (None, None)


@pytest.mark.parametrize("name", ["extract_links", "container_text", "labelled_text", "zip_card_fields",
                                  "emphasized_cells", "route_layout", "newest_card", "dedupe_both_seen"])
def test_jobs_run_on_stored_pages(spark, data_dir, name):
    df = getattr(P, name)(spark, f"{data_dir}/sf0.001")
    assert df.count() >= 0


def test_parsing_holds_few_pages_at_a_time():
    """The pages of a batch, and the elements found on them, are not all in Python's memory at once."""
    n, html = 1000, "<p>" + "text " * 10_000 + "</p>"
    batch = pa.table({"page_id": range(n), "url": ["https://a.example/"] * n, "variant": pa.array([0] * n, "int32"),
                      "fetched_at": pa.array([0] * n, pa.timestamp("us", "UTC")), "html": [html] * n, "layouts": [["a"]] * n}).to_batches()[0]
    tracemalloc.start()
    try:
        found = sum(part.num_rows for part in parse_batches({"a": {"p": select(Step("p"))}})(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == 2 * n
    assert peak < n * len(html) / 5
