"""Missing pages and multi-page curricula on small made-up sites."""

import datetime as dt

from curricula.operators.html import visible_text
from curricula.plans import crawl
from curricula.schemas import SITE_PAGES, TABLES

T0 = dt.datetime(2026, 9, 1)


def store(spark, root, table, pages, university_id=4):
    """Pages as (url, status, html) or (url, status, html, variant), fetched one day after another."""
    rows = [(i + 1, university_id, url, variant[0] if variant else 0, T0 + dt.timedelta(days=i), status, html)
            for i, (url, status, html, *variant) in enumerate(pages)]
    spark.createDataFrame(rows, SITE_PAGES).write.parquet(f"{root}/{table}.parquet")
    return root


def test_missing_pages(spark, scratch):
    root = store(spark, scratch, "site_pages", [
        ("https://a.example/", 200, '<a href="/x#top">x</a><a href="/x">x</a><a href="/y">y</a><a href="mailto:m@a.example">m</a>'
                                    '<a href="https://other.example/">o</a><a href="/ok">ok</a>'),
        ("https://a.example/ok", 200, '<a href="https://A.example/z/">z</a><a href="/x">x</a>'),
        ("https://a.example/ok", 503, None), ("https://a.example/y", 404, "<p>no</p>"), ("https://a.example/y", 503, None)])
    assert sorted(tuple(r) for r in crawl.missing_pages(spark, root).collect()) == [
        ("https://A.example/z/", 1, 1, None), ("https://a.example/x", 3, 2, None), ("https://a.example/y", 1, 1, 503)]


def test_visible_text():
    pages = {
        "<html><head><title>T</title><script>'</p>'</script></head><body>a<b>b</b>&amp;\u00a0\n <!-- c --><style>s</style>d": "ab& d",
        "<head><title>T</title><p>no end of the head</p>": "no end of the head",
        "p < 0.05 <a href='x": "p < 0.05", "end </": "end", "open <!-- comment > ": "open", "half &am": "half &am",
        "x<script>if (a < b) y": "x", "": ""}
    assert {page: visible_text(page) for page in pages} == pages


def test_page_history(spark, scratch):
    days = [(30, "a", "<p>one</p>"), (31, "a", None), (32, "a", "<div class='new'>one</div><script>2</script>"), (33, "a", "<p>One</p>"),
            (90, "a", "<p>One</p>"), (91, "a", "<p>one"), (1, "a/", "<p>one</p>"), (91, "b", None)]
    rows = [(i, 1, url, 0, T0 + dt.timedelta(days=day), 200 if html else 503, html) for i, (day, url, html) in enumerate(days)]
    # Another variant, fetched twice at one time: the smaller page_id comes first.
    rows += [(21, 1, "a", 1, T0, 200, "y"), (20, 1, "a", 1, T0, 200, "x"), (22, 1, "a", 1, T0, 404, "y")]
    spark.createDataFrame(rows, SITE_PAGES).write.parquet(f"{scratch}/site_pages.parquet")
    day = {n: T0 + dt.timedelta(days=n) for n in (0, 1, 30, 33, 91)}
    assert sorted((tuple(r) for r in crawl.page_history(spark, scratch).collect()), key=lambda r: r[:3]) == [
        ("a", 0, 0, 0, day[30], day[33], 2), ("a", 0, 1, 3, day[33], day[91], 2), ("a", 0, 2, 5, day[91], None, 1),
        ("a", 1, 0, 20, day[0], day[0], 1), ("a", 1, 1, 21, day[0], None, 1), ("a/", 0, 0, 6, day[1], None, 1)]


def test_ku_curricula_follow_each_layout(spark, scratch):
    base = "https://studies.ku.example/programmes"
    course = "https://kurser.ku.example/course"

    def links(*numbers):
        return "<main>" + "".join(f'<a href="{course}/{n}">Course {n}</a>' for n in numbers) + "</main>"

    def menu(*paths):
        return '<ul id="leftmenu"><li class="active"><a href="specialisations/">Specialisations</a><ul>' + "".join(
            f'<li><a href="{p}">Part</a></li>' for p in paths) + "</ul></li></ul>"
    names = ["plain", "split", "global-health", "anthropology", "bioinformatics"]
    listing = "".join(f'<a class="boxlink" href="{base}/{n}/">{n.replace("-", " ").title()}</a>' for n in names)
    special = '<a href="specialisations/">Specialisations</a>'
    root = store(spark, scratch, "curriculum_pages", [
        (f"{base}?page=0", 200, listing),
        (f"{base}/plain/programme-structure/", 200, links(2, 1, 2)),
        (f"{base}/split/programme-structure/", 200, special + links(9)),
        (f"{base}/split/programme-structure/specialisations/", 200, menu("b/", "a/", "gone/")),
        (f"{base}/split/programme-structure/specialisations/a/", 200, links(3, 4)),
        (f"{base}/split/programme-structure/specialisations/b/", 200, links(4, 5)),
        (f"{base}/global-health/programme-structure/", 200, special + links(6)),
        (f"{base}/anthropology/programme-structure/", 200, special + links(7)),
        (f"{base}/bioinformatics/programme-structure/", 200, '<ul><li class="active"><a href="track/">T</a></li></ul>' + links(9)),
        (f"{base}/bioinformatics/programme-structure/track/", 200, links(8))])
    got = sorted((r.program, r.pos, r.course, r.url[-1]) for r in crawl.ku_curricula(spark, root).collect())
    assert got == [("bioinformatics", 0, "course 8", "8"), ("global health", 0, "course 6", "6"), ("plain", 0, "course 2", "2"), ("plain", 1, "course 1", "1"),
                   ("split", 0, "course 4", "4"), ("split", 1, "course 5", "5"), ("split", 2, "course 3", "3")]


def test_aarhus_curricula_join_the_variants_of_a_diagram(spark, scratch):
    base = "https://www.au.example/education/english"

    def diagram(*links):
        return '<div class="study-diagramme list show-for-small-only">' + "".join(
            f'<a target="_blank" href="{u}">{name}</a>' for name, u in links) + "</div>"

    def listing(*programs):
        return '<div class="csc-frame au_collapsible">' + "".join(f'<a href="{base}/{u}/">{name}</a>' for name, u in programs) + "</div>"
    root = store(spark, scratch, "curriculum_pages", [
        (f"{base}?page=1", 200, listing(("Physics again", "physics"))),
        (f"{base}?page=0", 200, listing(("Physics, MSc", "physics"), ("Finance (EN)", "finance"), ("Public Policy", "policy"),
                                        ("Law (only in Danish)", "law"))),
        (f"{base}/physics/study-diagram/", 200, diagram(("Optics", "u1"), ("Profile", "u0"), ("Waves", "u2"))),
        # Optics and u2 were both seen, if on different links; a new URL keeps the last one.
        (f"{base}/physics/study-diagram/", 200, diagram(("Optics", "u2"), ("Optics", "u3")), 1),
        (f"{base}/finance/study-diagram/", 200, diagram(("Banking", "u4"))),
        (f"{base}/finance/study-diagram/", 200, diagram(("Trading", "u5")), 1),
        (f"{base}/policy/study-diagram/", 200, diagram(("Votes", "u6"))),
        (f"{base}/law/study-diagram/", 200, diagram(("Courts", "u7")))], 3)
    got = sorted((r.program, r.pos, r.course, r.url) for r in crawl.aarhus_curricula(spark, root).collect())
    assert got == [("finance", 0, "banking", "u4"), ("physics", 0, "optics", "u1"), ("physics", 1, "waves", "u2"), ("physics", 2, "optics", "u3")]


def test_sdu_curricula_follow_each_menu_layout(spark, scratch):
    base = "https://my.sdu.example"

    def table(*courses, cell=3):
        return "<table><tbody>" + "".join(
            '<tr class="border"' + (f' onclick="window.open(\'{u}\', \'_blank\')"' if u else "") + ">" + "<td>x</td>" * cell
            + f"<td> {name} </td></tr>" for name, u in courses) + "</tbody></table>"

    def menu(label, to):
        return f'<div class="sidebox-links"><a href="/other">Contact</a><a href="{to}">{label}</a></div>'

    def body(*links):
        return '<div id="article__body__main">' + "".join(f'<a href="{u}">{name}</a>' for name, u in links) + "</div>"
    names = ["a", "b", "c", "d", "none"]
    root = store(spark, scratch, "curriculum_pages", [
        (f"{base}/list?page=0", 200, '<div class="article__link-list">' + "".join(
            f'<a href="/{n}">Master of Science in {n}</a>' for n in names) + "</div>"),
        (f"{base}/a", 200, menu("Curriculum and course descriptions", "/a/menu")),
        (f"{base}/a/menu", 200, body(("Courses, autumn", "/t2"), ("Rules", "/t3"), ("Elective courses", "/t1"), ("Gone courses", "/t9"))),
        (f"{base}/b", 200, menu("Courses and timetable", "/b/menu")),
        (f"{base}/b/menu", 200, '<div class="large-12 columns"><a href="/t3">Plan</a><a href="/t1">Other</a></div>'),
        (f"{base}/c", 200, menu("Programme structure", "/c/menu")),
        (f"{base}/c/menu", 200, '<div class="link-list"><a href="/c/more">Course descriptions</a></div>' + body(("Courses", "/t1"))),
        (f"{base}/c/more", 200, body(("Courses", "/t4"))),
        (f"{base}/d", 200, menu("Programme structure", "/d/menu")),
        (f"{base}/d/menu", 200, body(("Courses", "/t4"))),
        (f"{base}/none", 200, menu("News", "/t1")),
        (f"{base}/t1", 200, table(("One", "u1"), ("Two again", "u2"))),
        (f"{base}/t2", 200, table(("Autumn", None), ("TWO", "u2"), ("Three", "u3"))),
        (f"{base}/t3", 200, table(("Four", "u4"))),
        (f"{base}/t3/naeste_periode", 200, table(("Four", "u5"), ("Five", "u5"))),
        (f"{base}/t4", 200, table(("Six", "u6"), cell=2))], 5)
    got = sorted((r.program, r.pos, r.course, r.url) for r in crawl.sdu_curricula(spark, root).collect())
    assert got == [("msc a", 0, "two", "u2"), ("msc a", 1, "three", "u3"), ("msc a", 2, "one", "u1"),
                   ("msc b", 0, "four", "u4"), ("msc b", 1, "five", "u5"), ("msc c", 0, "six", "u6"), ("msc d", 0, "six", "u6")]


def test_discontinued_programs(spark, scratch):
    root = store(spark, scratch, "site_pages", [
        ("https://studies.ku.example/masters?page=0", 200, '<a class="boxlink" href="/a/"> MSc A </a>')])
    spark.createDataFrame([("msc a", 4, "msc", 1), ("msc b", 4, "msc", 2), ("msc c", 4, None, 3), ("msc b", 5, "msc", 1)],
                          TABLES["programs_info"]).write.parquet(f"{root}/programs_info.parquet")
    spark.createDataFrame([("msc a", "x", 4, 1), ("msc b", "x", 4, 2), ("msc b", "y", 4, 3), ("msc b", "y", 4, 4), ("msc a", "y", 5, 1)],
                          TABLES["programs_courses"]).write.parquet(f"{root}/programs_courses.parquet")
    # Nothing is listed for university 5, so its programs are not reported.
    assert sorted(tuple(r) for r in crawl.discontinued_programs(spark, root).collect()) == [(4, "msc b", 1), (4, "msc c", 0)]
