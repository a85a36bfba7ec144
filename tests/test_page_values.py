"""Page jobs and the University 1 recipe on small made-up pages, with the rows written out by hand."""

import datetime as dt

import pytest

from curricula.functions import rules as R
from curricula.plans import pages as P
from curricula.plans import sites
from curricula.schemas import SITE_PAGES, TABLES
from curricula.sources import scan_pages

T0 = dt.datetime(2026, 9, 1)
ITU = "https://learn.itu.example"


def card(title, program, link, language="English"):
    return (f'<div class="card-header">{title} (15.0 ECTS)</div><p class="col-sm-12 cb-icon cb-language">Language{language} </p>'
            f'<p class="col-sm-12 cb-icon cb-studyprogramme">ProgrammeMSc in {program} </p><a class="btn btn-secondary btn-sm" href="{ITU}/course/{link}">x</a>')


def text(*parts):
    return '<div class="col-md-8 cb-content">' + "".join(f"<h3>{h}</h3>{t}" for h, t in parts) + "</div>"


ITU_SITE = [
    ("programmes?page=0", '<div class="col-sm-12 highlight"><a href="/msc-program/d">Design</a></div>'
                          '<div class="col-sm-12 highlight"><a href="/msc-program/g">Games</a></div>'),
    ("catalogue?period=20261", card("Data &amp; Law", "Design", 1) + card("Dansk", "Design", 2, "Danish") + card("Chess", "Nothing", 3) + card("Physics", "Design", 4)),
    ("catalogue?period=20262", card("Data &amp; Law", "Games", 5) + card("Physics", "Games", 6) + card("Physics", "Design", 4)),
    ("programmes/x/msc-design", "<table><td><strong>Physics</strong><strong>second</strong></td><td>plain</td>"
                                "<td><b>x</b><strong>Elective in Law</strong></td><td><strong>Unheard of</strong></td></table>"),
    ("course/1", text(("Abstract", "Old text. "), ("Formal prerequisites", "none"), ("Description", "More."))),
    ("course/2", text(("Abstract", "Danish."))), ("course/3", text(("Abstract", "Chess."))), ("course/4", text(("Abstract", "Physics in design."))),
    ("course/5", text(("Formal prerequisites", "Only this."))), ("course/6", text(("Abstract", "Physics in games."))),
]


def store(spark, root, university_id, pages):
    rows = [(i + 1, university_id, url, 0, T0, 200, html) for i, (url, html) in enumerate(pages)]
    spark.createDataFrame(rows, SITE_PAGES).write.parquet(f"{root}/site_pages.parquet")
    return root


@pytest.fixture(scope="module")
def itu(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("itu"))
    tables = {
        "programs_info": [("msc design", 1, "msc", 1), ("msc games", 1, "msc", 2), ("msc nothing", 4, "msc", 1)],
        "programs_courses": [("msc design", "ethics", 1, 1), ("msc design", "ethics", 1, 2), ("msc games", "chess", 1, 3), ("msc design", "other", 4, 4)],
        "courses_info": [("physics", "msc games", 1, "text", None, 1), ("unheard of", "msc x", 4, "text", None, 1)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, TABLES[name]).write.parquet(f"{root}/{name}.parquet")
    return store(spark, root, 1, [(f"{ITU}/{url}", html) for url, html in ITU_SITE])


def found(df, *columns):
    return sorted(tuple(r[c] for c in columns or df.columns) for r in df.collect())


def test_itu_cards(spark, itu):
    assert found(P.zip_card_fields(spark, itu))[1] == (2, 20261, 1, "Dansk (15.0 ECTS)", "LanguageDanish ", "ProgrammeMSc in Design ", f"{ITU}/course/2")
    assert found(P.zip_card_fields(spark, itu), "page_id", "card_pos") == [(2, 0), (2, 1), (2, 2), (2, 3), (3, 0), (3, 1), (3, 2)]
    assert found(P.exclude_exact(spark, itu), "page_id", "card_pos") == [(2, 0), (2, 2), (2, 3), (3, 0), (3, 1), (3, 2)]
    assert found(P.keep_known_programs(spark, itu)) == [
        (2, 0, "msc design"), (2, 3, "msc design"), (3, 0, "msc games"), (3, 1, "msc games"), (3, 2, "msc design")]


def test_shorter_card_lists_leave_gaps(spark, scratch):
    root = store(spark, scratch, 1, [(f"{ITU}/catalogue?period=x", card("A", "Design", 1) + '<div class="card-header">B</div>')])
    assert [tuple(r) for r in P.zip_card_fields(spark, root).orderBy("card_pos").collect()][1] == (1, None, 1, "B", None, None, None)


def test_latest_period_course(spark, itu):
    """The newest card of Data & Law has no text, so the older one counts; of two newest Physics cards the first one does."""
    assert found(P.latest_period_course(spark, itu)) == [
        ("data and law", 20261, "msc design", "Old text. More."), ("physics", 20262, "msc games", "Physics in games.")]


def test_emphasized_cells_and_curriculum(spark, itu):
    assert found(P.emphasized_cells(spark, itu)) == [(4, 0, "Physics"), (4, 1, "Elective in Law"), (4, 2, "Unheard of")]
    assert found(P.exclude_containing(spark, itu)) == [(4, 0, "Physics"), (4, 2, "Unheard of")]
    assert found(P.augment_curriculum(spark, itu)) == [("msc design", "ethics", "own"), ("msc design", "ethics", "own"), ("msc design", "physics", "page")]


def test_itu_site(spark, itu):
    bundle = sites.itu_bundle(spark, itu)
    assert found(bundle["programs"], "program", "grade") == [("msc design", "msc"), ("msc games", "msc")]
    assert found(bundle["courses"], "course", "program", "description") == [
        ("data and law", "msc design", "Old text. More."), ("physics", "msc games", "Physics in games.")]
    assert found(bundle["bridge"], "program", "course") == [("msc design", "data and law"), ("msc design", "physics"), ("msc games", "physics")]


def test_newest_card(spark, scratch):
    def results(*labels):
        return "".join(f'<div class="cc-listresult"><ul><li>a</li><li>b</li><li>{label}</li></ul><a href="/{i}">x</a><a href="/no">y</a></div>' for i, label in enumerate(labels))
    pages = [results("Autumn 2026", "Spring 2026", "Autumn 2025"), results("Autumn 2025", "Winter 2027", "Autumn 2026", "Autumn 2026"), results("Soon"), "<p>none</p>"]
    root = store(spark, scratch, 3, [(f"https://au.example/search?q={i}", html) for i, html in enumerate(pages)])
    assert [tuple(r) for r in P.newest_card(spark, root).orderBy("page_id").collect()] == [(1, "/1", 202602), (2, "/2", 202601), (3, None, None), (4, None, None)]


def test_resolve_course_codes(spark, scratch):
    """Codes 2 and 1 share a title, which goes to the first one listed; code 9 has no page."""
    def program(*codes):
        return '<div class="table-slide-container remove-gradient">' + "".join(f"<a>{c}</a>" for c in codes) + "</div>"
    titles = {"1": "000001 Maths", "2": "000002 MATHS", "3": "000003 Art"}
    pages = [("https://www.dtu.example/education/101", program("2", "1", "2", "9")), ("https://www.dtu.example/education/102", program("1", "3"))]
    pages += [(R.DTU_COURSE_URL_PREFIX + code, f'<div class="col-xs-8">{title}</div>') for code, title in titles.items()]
    got = {tuple(r) for r in P.resolve_course_codes(spark, store(spark, scratch, 2, pages)).collect()}
    assert got == {(1, "2", "maths"), (1, "1", None), (1, "9", None), (2, "1", None), (2, "3", "art")}


def test_flag_failures(spark, scratch):
    base = "https://kurser.ku.example/course"
    links = "".join(f'<a href="{base}/{i}">Course {i}</a>' for i in (1, 2, 3))
    both = '<div id="course-content">a</div><div id="course-description">b</div>'
    root = store(spark, scratch, 4, [("https://ku.example/programme-structure/", links), (f"{base}/1", both), (f"{base}/2", '<div id="course-content">a</div>')])
    assert [tuple(r) for r in P.flag_failures(spark, root).orderBy("pos").collect()] == [
        (1, 0, f"{base}/1", None), (1, 1, None, "no_containers"), (1, 2, None, "missing_page")]


def test_scan_pages_keeps_the_latest_good_fetch(spark, scratch):
    day = [T0 + dt.timedelta(days=i) for i in range(4)]
    rows = [(1, 1, "a", 0, day[1], 200, "old"), (2, 1, "a", 0, day[2], 200, "new"), (3, 1, "a", 0, day[3], 503, None), (4, 1, "a", 0, day[3], 404, "gone"),
            (5, 1, "a", 1, day[0], 200, "variant"), (6, 2, "a/", 0, day[0], 200, "slash"), (7, 2, "b", 0, day[0], 200, "x"), (8, 2, "b", 0, day[0], 200, "larger id"),
            (9, 2, "c", 0, day[0], 200, None)]
    spark.createDataFrame(rows, SITE_PAGES).write.parquet(f"{scratch}/site_pages.parquet")
    assert found(scan_pages(spark, scratch)) == [
        (2, 1, "a", 0, day[2], "new"), (5, 1, "a", 1, day[0], "variant"), (6, 2, "a/", 0, day[0], "slash"), (8, 2, "b", 0, day[0], "larger id")]


def test_listing_without_a_page_number(spark, scratch):
    link = '<div class="article__link-list"><a href="/x">MSc X</a></div>'
    root = store(spark, scratch, 5, [("https://sdu.example/en/programmes?page=all", link), ("https://sdu.example/en/programmes?page=2", link)])
    assert {tuple(r["pos"]) for r in P.union_listings(spark, root).collect()} == {(None, 0), (2, 0)}
