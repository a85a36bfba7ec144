"""Site builders on small made-up sites, and refresh properties on the stored tables."""

import datetime as dt

from pyspark.sql import functions as F

from conftest import duck

from curricula.operators import store
from curricula.plans import pages as P
from curricula.plans import refresh, sites
from curricula.schemas import CATALOG_TABLES, SITE_PAGES, TABLES

T0 = dt.datetime(2026, 9, 1)


def write_site(spark, root, pages):
    rows = [(i + 1, uid, url, 0, T0, 200, html) for i, (uid, url, html) in enumerate(pages)]
    spark.createDataFrame(rows, SITE_PAGES).write.mode("overwrite").parquet(f"{root}/site_pages.parquet")
    return root


def srt(items):
    return sorted(items, key=lambda t: tuple((x is None, str(x)) for x in t))


def rows(df, cols):
    return srt(tuple(r[c] for c in cols) for r in df.collect())


# A made-up University 4 site: one listing, two programs, three course pages.
KU_SITE = [
    (4, "https://studies.ku.example/masters?page=0",
     '<a class="boxlink" href="https://studies.ku.example/msc-a/">MSc A</a>'
     '<a class="boxlink" href="https://studies.ku.example/msc-b/">MSc B</a>'),
    (4, "https://studies.ku.example/msc-a/programme-structure/",
     '<main><a href="https://kurser.ku.example/course/1">Course One</a>'
     '<a href="https://kurser.ku.example/course/2">Course Two</a>'
     '<a href="https://kurser.ku.example/course/1">Course One again</a>'
     '<a href="https://kurser.ku.example/">See the courses</a></main>'),
    (4, "https://studies.ku.example/msc-b/programme-structure/",
     '<main><a href="https://kurser.ku.example/course/2">Course Two</a>'
     '<a href="https://kurser.ku.example/course/3">Course Three</a></main>'),
    (4, "https://kurser.ku.example/course/1",
     '<div id="course-content">One</div><div id="course-description">text</div>'),
    (4, "https://kurser.ku.example/course/2",
     '<ul class="list-unstyled"><li><a href="/course/1">x</a></li><li><a href="/course/2-en">en</a></li></ul>'),
    (4, "https://kurser.ku.example/course/2-en",
     '<div id="course-content">Two</div><div id="course-description">en</div>'),
]


def test_ku_site(spark, scratch):
    root = write_site(spark, scratch, KU_SITE)
    b = sites.ku_bundle(spark, root)
    assert rows(b["programs"], ["program", "grade"]) == [("msc a", "msc"), ("msc b", "msc")]
    assert rows(b["bridge"], ["program", "course"]) == [
        ("msc a", "course one"), ("msc a", "course two"), ("msc b", "course three"), ("msc b", "course two")]
    assert rows(b["courses"], ["course", "program", "description"]) == [
        ("course one", "msc a", "One text "), ("course two", "msc a", "Two en ")]
    out = sites.export_tables(b, 4, sites.DROP_NULLS[4])
    seqs = [r["seq"] for r in out["programs_courses"].orderBy("seq").collect()]
    assert seqs == [1, 2, 3, 4]


def test_ku_site_with_specialisations(spark, scratch):
    """Made-up pages: courses come from the specialisations, or the structure page while those are not stored."""
    base, special = "https://studies.ku.example", '<a href="specialisations/">Specialisations</a>'
    site = [KU_SITE[0], *KU_SITE[3:],
            (4, f"{base}/msc-a/programme-structure/", special + '<a href="https://kurser.ku.example/course/9">Overview</a>'),
            (4, f"{base}/msc-a/programme-structure/specialisations/", '<ul><li class="active"><a href="./">All</a><ul><li><a href="x/">X</a></li></ul></li></ul>'),
            (4, f"{base}/msc-a/programme-structure/specialisations/x/", '<a href="https://kurser.ku.example/course/1">Course One</a>'),
            (4, f"{base}/msc-b/programme-structure/", special + '<a href="https://kurser.ku.example/course/2">Course Two</a>')]
    b = sites.ku_bundle(spark, write_site(spark, scratch, site))
    assert rows(b["bridge"], ["program", "course"]) == [("msc a", "course one"), ("msc b", "course two")]
    assert rows(b["courses"], ["course", "program", "description"]) == [("course one", "msc a", "One text "), ("course two", "msc b", "Two en ")]


def test_sdu_site(spark, scratch):
    """Made-up pages: one program's menu leads to a course table, the other's to links to tables of two periods."""
    base, course = "https://www.sdu.example/en/programmes", "https://odin.sdu.example/kdb"

    def table(cells, *courses):
        return "<table><tbody>" + "".join(f'<tr class="border" onclick="window.open(\'{course}/{n}\', \'_blank\')">' + "<td>x</td>" * cells
                                          + f"<td>Course {n}</td></tr>" for n in courses) + "</tbody></table>"

    def menu(label, to):
        return f'<div class="sidebox-links"><a href="{to}">{label}</a></div>'
    b = sites.sdu_bundle(spark, write_site(spark, scratch, [
        (5, f"{base}?page=0", f'<div class="article__link-list"><a href="{base}/a">Bachelor of A</a><a href="{base}/b">Master of B</a></div>'),
        (5, f"{base}/a", menu("Programme structure", f"{base}/a/courses")), (5, f"{base}/a/courses", table(2, 1, 2)),
        (5, f"{base}/b", menu("Courses and timetable", f"{base}/b/plan")),
        (5, f"{base}/b/plan", f'<div class="large-12 columns"><a href="{base}/b/table">Plan</a></div>'),
        (5, f"{base}/b/table", table(3, 2)), (5, f"{base}/b/table/naeste_periode", table(3, 3, 2)),
        (5, f"{course}/2", '<h2 class="base-hover-class">Content</h2><div>Two</div>')]))
    assert rows(b["programs"], ["program", "grade"]) == [("bsc a", "bsc"), ("msc b", "msc")]
    assert rows(b["bridge"], ["program", "course"]) == [("bsc a", "course 1"), ("bsc a", "course 2"), ("msc b", "course 2"), ("msc b", "course 3")]
    assert rows(b["courses"], ["course", "program", "description"]) == [("course 2", "bsc a", "Two ")]


# A made-up University 2 site: banners with grade markers, a code table, course pages.
DTU_SITE = [
    (2, "https://www.dtu.example/education?page=0",
     '<div class="banner__item"><a href="https://www.dtu.example/education/108/p1">\nPhysics</a></div>'
     '<div class="banner__item"><a href="https://www.dtu.example/education/999/p2">Unknown</a></div>'
     '<div class="banner__item"><a href="https://www.dtu.example/education/112/p3">Chemistry\n</a></div>'),
    (2, "https://www.dtu.example/education/108/p1",
     '<div class="table-slide-container remove-gradient"><a>01</a><a>02</a><a>01</a><a>03</a></div>'),
    (2, "https://www.dtu.example/education/112/p3",
     '<div class="table-slide-container remove-gradient"><a>03</a><a>04</a></div>'),
    (2, "https://kurser.dtu.example/course/01",
     '<div class="col-xs-8">01 xxx Mechanics</div><div class="box">b</div>'
     '<div class="box">Content\x00</div>'),
    (2, "https://kurser.dtu.example/course/02",
     '<div class="col-xs-8">02 xxx Optics</div><div class="box">b</div><div class="box"><p>Content</p>'
     '<p>Light</p><p>Remarks</p><p>x</p></div>'),
    (2, "https://kurser.dtu.example/course/03",
     '<div class="col-xs-8">03 xxx Mechanics</div><div class="box">b</div><div class="box">y</div>'),
]


def test_dtu_site(spark, scratch):
    root = write_site(spark, scratch, DTU_SITE)
    b = sites.dtu_bundle(spark, root)
    assert rows(b["programs"], ["program", "grade"]) == srt([(None, None), ("bsc physics", "bsc"),
                                                             ("msc chemistry", "msc")])
    bridge = rows(b["bridge"], ["program", "course"])
    # Code 03 has the title of 01, which reached it first, so its rows stay unresolved.
    assert ("bsc physics", "mechanics") in bridge and ("bsc physics", "optics") in bridge
    assert ("msc chemistry", None) in bridge and ("bsc physics", None) in bridge
    courses = rows(b["courses"], ["course", "program", "description"])
    assert courses == srt([("mechanics", "bsc physics", ""), ("optics", "bsc physics", "Light ")])


# A made-up University 3 listing: a blocked program, a Danish-only one, a URL reused by
# a later program, and a second block that is not read.
AU_SITE = [
    (3, "https://kandidat.au.example/education/master?page=0",
     '<div class="csc-frame au_collapsible">'
     '<a href="https://kandidat.au.example/pp/">Public Policy (EN)</a>'
     '<a href="https://kandidat.au.example/bio/">Biology (Only in Danish)</a>'
     '<a href="https://kandidat.au.example/pp/">Chemistry</a>'
     '<a href="https://kandidat.au.example/phy/">Physics, MSc</a>'
     '<a href="https://kandidat.au.example/phy/">Physics Again</a></div>'
     '<div class="csc-frame au_collapsible"><a href="https://kandidat.au.example/x/">Second Block</a></div>'),
]


def test_au_programs_skip_blocked_names(spark, scratch):
    root = write_site(spark, scratch, AU_SITE)
    b = sites.au_bundle(spark, root)
    # The blocked program does not take its URL, so the next program with it is kept.
    assert rows(b["programs"], ["program", "grade"]) == [("chemistry", "msc"), ("physics", "msc")]


def test_au_site_reads_some_programs_in_one_variant(spark, scratch):
    """Made-up study diagrams with two variants; the second one counts for Physics only."""
    base = "https://kandidat.au.example"
    site = [(f"{base}/education/master?page=0", 0, f'<div class="csc-frame au_collapsible"><a href="{base}/phy/">Physics</a><a href="{base}/fin/">Finance</a></div>')]
    for slug in ("phy", "fin"):
        site += [(f"{base}/{slug}/study-diagram/", v, '<div class="study-diagramme list show-for-small-only">'
                  f'<a target="_blank" href="https://catalogue.au.example/search?q={slug}{v}">{slug} {v}</a></div>') for v in (0, 1)]
    site += [("https://catalogue.au.example/search?q=phy1", 0, '<div class="cc-listresult"><ul><li>a</li><li>b</li><li>Autumn 2026</li></ul>'
              '<a href="https://catalogue.au.example/course/1">x</a></div>'),
             ("https://catalogue.au.example/course/1", 0, '<div class="au_coursecatalog_middle">Waves</div>')]
    spark.createDataFrame([(i, 3, url, v, T0, 200, html) for i, (url, v, html) in enumerate(site)], SITE_PAGES).write.parquet(f"{scratch}/site_pages.parquet")
    b = sites.au_bundle(spark, scratch)
    assert rows(b["bridge"], ["program", "course"]) == [("finance", "fin 0"), ("physics", "phy 0"), ("physics", "phy 1")]
    assert rows(b["courses"], ["course", "program", "description"]) == [("phy 1", "physics", "Waves ")]


CBS = "https://www.cbs.example/en/study"
# A made-up University 6 site: an inline-block program, the direct-table program, a
# program that hops to its regulations, one without a regulations link, and a course
# page on the University 4 host.
CBS_SITE = [
    (6, f"{CBS}?page=0",
     f'<div id="acc-0-9"><a href="{CBS}/bachelor/bsc-international-business">IB</a>'
     f'<a href="{CBS}/bachelor/bsc-business-asian-language-and-culture-international-business-asia">Asia</a>'
     f'<a href="{CBS}/bachelor/bsc-data">Data</a><a href="{CBS}/bachelor/bsc-law">Law</a></div>'),
    (6, f"{CBS}/x/bsc-international-business",
     '<div class="course-description">Finance (7.5 ECTS)<p>Learning Objectives</p><p>Money.</p><p>5 ECTS</p>'
     '<p>late</p></div><div class="course-description">Electives<p>x</p></div>'
     '<div class="course-description">Statistics<p>Numbers.</p></div>'),
    (6, f"{CBS}/x/bsc-business-asian-language-and-culture-international-business-asia",
     '<div class="field-cbs-graduate-body"><p><a href="https://rules.cbs.example/asia/">Rules</a></p></div>'
     '<table><tbody><tr><td><a href="https://catalogue.cbs.example/c/korean">Korean (15 ECTS)</a></td></tr>'
     '</tbody></table>'),
    (6, f"{CBS}/x/bsc-data",
     '<div class="field-cbs-graduate-body"><p><a href="https://www.cbs.example/other">Other</a></p>'
     '<p><a href="https://rules.cbs.example/data/">Rules</a></p></div>'),
    (6, f"{CBS}/x/bsc-law",
     '<div class="field-cbs-graduate-body"><p><a href="https://www.cbs.example/about">About</a></p></div>'
     '<table><tbody><tr><td><a href="https://kurser.ku.example/course/lx">Legal Method</a></td></tr>'
     '</tbody></table>'),
    (6, "https://rules.cbs.example/data/",
     '<table><tbody><tr><td><a href="https://catalogue.cbs.example/c/stat">Statistics</a></td>'
     '<td><a href="https://catalogue.cbs.example/c/x">Elective 1</a></td>'
     '<td><a href="https://catalogue.cbs.example/c/t">Master\u2019s thesis</a></td>'
     '<td><a href="https://catalogue.cbs.example/c/stat2">Statistics</a></td>'
     '<td><a href="https://catalogue.cbs.example/c/e">Electives / Exchange / Academic Internship (30 ECTS)</a></td>'
     '</tr></tbody></table>'),
    (6, "https://rules.cbs.example/asia/",
     '<table><tbody><tr><td><a href="https://catalogue.cbs.example/c/wrong">Wrong</a></td></tr></tbody></table>'),
    (6, "https://catalogue.cbs.example/c/stat",
     '<table><tbody><tr><td class="label">Learning objectives</td><td class="value">Infer.</td></tr>'
     '</tbody></table>'),
    (6, "https://catalogue.cbs.example/c/korean",
     '<table><tbody><tr><td class="label">Course content, structure and pedagogical approach</td>'
     '<td class="value">Hangul.</td></tr></tbody></table>'),
    (6, "https://kurser.ku.example/course/lx",
     '<div id="course-content">Law</div><div id="course-description">Cases.</div>'),
]


def test_cbs_site_layouts(spark, scratch):
    root = write_site(spark, scratch, CBS_SITE)
    b = sites.cbs_bundle(spark, root)
    asia = "bsc business asian language and culture international business asia"
    assert rows(b["programs"], ["program", "grade"]) == srt(
        [(asia, "bsc"), ("bsc data", "bsc"), ("bsc international business", "bsc"), ("bsc law", "bsc")])
    assert rows(b["bridge"], ["program", "course"]) == srt(
        [(asia, "korean"), ("bsc data", "statistics"), ("bsc international business", "finance"),
         ("bsc international business", "statistics"), ("bsc law", "legal method")])
    # Statistics keeps the description of the regulation-table program read before the inline ones.
    assert rows(b["courses"], ["course", "program", "description"]) == srt(
        [("finance", "bsc international business", "Money. "), ("korean", asia, "Hangul. "),
         ("legal method", "bsc law", "Law Cases. "), ("statistics", "bsc data", "Infer. ")])
    out = sites.export_tables(b, 6, sites.DROP_NULLS[6])
    last = out["programs_courses"].orderBy(F.col("seq").desc()).first()
    assert (last["program"], last["course"]) == ("bsc international business", "statistics")


def snapshot(spark, catalog):
    return {t: sorted((tuple(r) for r in store.read_catalog(spark, catalog, t).collect()), key=str)
            for t in CATALOG_TABLES}


def test_second_refresh_changes_nothing(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    catalog = store.new_catalog(spark, root, ("university_info",) + CATALOG_TABLES)
    before = snapshot(spark, catalog)
    refresh.refresh_catalog(spark, root, ids=[4, 6], catalog=catalog)
    first = snapshot(spark, catalog)
    refresh.refresh_catalog(spark, root, ids=[4, 6], catalog=catalog)
    assert snapshot(spark, catalog) == first
    for t in CATALOG_TABLES:
        untouched = [r for r in before[t] if r[2 if t != "programs_info" else 1] not in (4, 6)]
        kept = [r for r in first[t] if r[2 if t != "programs_info" else 1] not in (4, 6)]
        assert untouched == kept


def test_refresh_keeps_stored_rows(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    catalog = store.new_catalog(spark, root, ("university_info",) + CATALOG_TABLES)
    old = store.read_catalog(spark, catalog, "courses_info").where(F.col("university_id") == 4)
    keys = {(r["course"], r["program"]) for r in old.collect()}
    seqs = {(r["course"], r["program"]): r["seq"] for r in old.collect()}
    refresh.refresh_catalog(spark, root, ids=[4], catalog=catalog)
    new = store.read_catalog(spark, catalog, "courses_info").where(F.col("university_id") == 4).collect()
    assert keys <= {(r["course"], r["program"]) for r in new}
    assert all(r["seq"] == seqs[(r["course"], r["program"])] for r in new if (r["course"], r["program"]) in seqs)
    assert len({r["seq"] for r in new}) == len(new)


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    jobs = [P.dedupe_either_key, P.latest_period_course, P.resolve_course_codes, P.newest_card]
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("2", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append([sorted((tuple(r) for r in job(spark, root).collect()), key=str) for job in jobs])
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_change_report_agrees_with_refresh(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    con = duck(root)
    counts = {(r["university_id"], r["table_name"]): r for r in refresh.site_catalog_counts(spark, root).collect()}
    assert {u for u, _ in counts} == {r[0] for r in con.sql(
        f"SELECT id FROM university_info WHERE id IN {tuple(sites.SITES)}").fetchall()}
    for t in CATALOG_TABLES:
        stored = dict(con.sql(f"SELECT university_id, count(*) FROM {t} GROUP BY 1").fetchall())
        for (uid, table), r in counts.items():
            if table == t:
                assert r["n_stored"] == stored.get(uid, 0)
    extracted = {(r["university_id"], r["table_name"]): r["count"]
                 for r in sites.export_tables_job(spark, root).groupBy("university_id", "table_name").count().collect()}
    assert {k: r["n_extracted"] for k, r in counts.items() if r["n_extracted"]} == extracted

    changes = {(r["university_id"], r["table_name"]): r for r in refresh.refresh_changes(spark, root).collect()}
    catalog = store.new_catalog(spark, root, ("university_info",) + CATALOG_TABLES)
    done = {(r["university_id"], r["table_name"]): r for r in refresh.refresh_catalog(spark, root, catalog=catalog).collect()}
    assert set(done) == set(changes)
    keys = {"programs_info": "program", "courses_info": "course, program"}
    for (uid, t), r in done.items():
        if t == "programs_courses":
            # Stored bridge rows all stay; the refresh adds the extra occurrences.
            assert r["n_after"] == r["n_before"] + changes[(uid, t)]["n_added"]
        else:
            # Copies of a stored key collapse to one row; new keys are added.
            distinct = con.sql(f"SELECT count(DISTINCT ({keys[t]})) FROM {t} WHERE university_id = {uid}").fetchall()[0][0]
            assert r["n_after"] == distinct + changes[(uid, t)]["n_added"]


def test_repeated_program_and_new_crawl(spark, scratch):
    """A program on two listing pages counts once, and pages stored later in a session are found."""
    listing = (4, "https://studies.ku.example/masters?page=1", '<a class="boxlink" href="https://studies.ku.example/msc-a/">MSc A</a>')
    root = write_site(spark, scratch, KU_SITE + [listing])
    missing = {r["abs_href"]: r["target_page_id"] for r in P.follow_links(spark, root).collect()}
    assert missing["https://kurser.ku.example/course/3"] is None
    names = spark.createDataFrame([(4, "Copenhagen")], "id bigint, university string")
    names.write.parquet(f"{root}/university_info.parquet")
    for table in CATALOG_TABLES:
        spark.createDataFrame([], TABLES[table]).write.parquet(f"{root}/{table}.parquet")
    catalog = store.init_catalog(spark, root, f"{scratch}/catalog")
    refresh.refresh_catalog(spark, root, catalog=catalog)
    assert rows(store.read_catalog(spark, catalog, "programs_info"), ["program", "seq"]) == [("msc a", 1), ("msc b", 2)]
    write_site(spark, root, KU_SITE + [listing, (4, "https://kurser.ku.example/course/3", '<div id="course-content">Three</div>')])
    found = {r["abs_href"]: r["target_page_id"] for r in P.follow_links(spark, root).collect()}
    assert found["https://kurser.ku.example/course/3"] == len(KU_SITE) + 2


def test_ku_names_that_differ_in_case_are_one_course(spark, scratch):
    site = [KU_SITE[0], (4, "https://studies.ku.example/msc-a/programme-structure/",
                         '<main><a href="https://kurser.ku.example/course/1">Ethics</a>'
                         '<a href="https://kurser.ku.example/course/2">ETHICS</a></main>')]
    assert rows(sites.ku_bundle(spark, write_site(spark, scratch, site))["bridge"], ["program", "course"]) == [("msc a", "ethics")]


def test_a_site_is_parsed_once(spark, scratch, monkeypatch):
    """A recipe's steps read written element rows; only one pass reads page bodies."""
    passes = []
    monkeypatch.setattr(P, "extract_layouts", lambda *a, f=P.extract_layouts: passes.append("layouts") or f(*a))
    monkeypatch.setattr(P, "extract_elements", lambda *a, f=P.extract_elements: passes.append("elements") or f(*a))
    root = write_site(spark, scratch, KU_SITE + DTU_SITE + AU_SITE + CBS_SITE)
    for uid, recipe in sites.SITES.items():
        passes.clear()
        frame = sites.stage_exports(recipe(spark, root), uid)
        assert passes == ["layouts"]
        plan = frame._jdf.queryExecution().optimizedPlan().toString()
        assert "MapInPandas" not in plan and "html" not in plan


def test_only_the_latest_fetch_of_a_page_counts(spark, scratch):
    url = "https://studies.ku.example/masters?page=0"
    old, new, failed = [f'<a class="boxlink" href="/{x}/">{x}</a>' for x in ("old", "new", "failed")]
    later = [T0 + dt.timedelta(days=d) for d in range(3)]
    spark.createDataFrame([(1, 4, url, 0, later[1], 200, new), (2, 4, url, 0, later[0], 200, old), (3, 4, url, 0, later[2], 404, failed),
                           (4, 4, url, None, None, 200, old)], SITE_PAGES).write.parquet(f"{scratch}/site_pages.parquet")
    parsed = P.parse_site(spark, scratch, 4)
    assert rows(P.elements_of(spark, scratch, "ku_listing", parsed).where("selector = 'box'"), ["page_id", "text"]) == [(1, "new"), (4, "old")]


def test_new_pages_keep_the_catalogue_current(spark, scratch):
    """After each arrival the catalogue equals a full refresh, and no page is parsed twice."""
    extra = [(4, "https://kurser.ku.example/course/3", '<div id="course-content">Three</div><div id="course-description">x</div>')]
    arrivals, stored = [KU_SITE[:4], KU_SITE[4:] + extra, DTU_SITE], []
    names = spark.createDataFrame([(4, "Copenhagen"), (2, "Technical")], "id bigint, university string")
    names.write.parquet(f"{scratch}/university_info.parquet")
    for table in CATALOG_TABLES:
        spark.createDataFrame([], TABLES[table]).write.parquet(f"{scratch}/{table}.parquet")
    refreshed = []
    for site in arrivals:
        new = [(len(stored) + i + 1, uid, url, 0, T0, 200, html) for i, (uid, url, html) in enumerate(site)]
        stored += new
        spark.createDataFrame(new, SITE_PAGES).write.mode("append").parquet(f"{scratch}/site_pages.parquet")
        done = refresh.refresh_new_pages(spark, scratch, f"{scratch}/live").collect()
        refreshed.append({(r["university_id"], r["n_pages"]) for r in done})
        full = store.init_catalog(spark, scratch, f"{scratch}/full-{len(stored)}")
        refresh.refresh_catalog(spark, scratch, catalog=full)
        for table, column in (("programs_info", "grade"), ("courses_info", "description"), ("programs_courses", "course")):
            live, want = [rows(store.read_catalog(spark, c, table), ["university_id", "program", column]) for c in (f"{scratch}/live/catalogue", full)]
            assert live == want
    assert refreshed[0] == {(4, 4)} and refreshed[1] == {(4, len(arrivals[1]))} and {u for u, _ in refreshed[2]} == {2}
    assert refresh.refresh_new_pages(spark, scratch, f"{scratch}/live").count() == 0
    marks = spark.read.parquet(f"{scratch}/live/elements").where("selector = '__page__'").groupBy("layout", "page_id").count()
    assert marks.where("count > 1").count() == 0
