"""Courses and their pages against plain Python versions; pages and names here are made up for the tests."""

import datetime as dt
import random
import re

import pytest

from curricula.operators.asof import as_of_join
from curricula.operators.edits import word_changes
from curricula.operators.spelling import MAX_ERRORS, similar_names
from curricula.plans import catalogue, courses, crawl
from curricula.schemas import SITE_PAGES, TABLES
from curricula.sources.tables import read_table

T0 = dt.datetime(2026, 9, 1)


def test_as_of_join_equals_a_search_of_all_events(spark):
    rng = random.Random(1)

    def moment():
        return T0 + dt.timedelta(days=rng.choice([0, 1, 25, 29, 30, 31, 62, 200, 400]), seconds=rng.randint(0, 1)), rng.randint(0, 3)
    events = [(rng.choice("abc"), moment(), i) for i in range(60)] + [("e", (T0, 0), 99)]
    rows = [(rng.choice("abcde"), moment(), i) for i in range(200)] + [("a", None, 900), (None, moment(), 901)]
    found = as_of_join(spark.createDataFrame(rows, "k string, moment struct<at: timestamp, id: int>, n int"),
                       spark.createDataFrame(events, "k string, moment struct<at: timestamp, id: int>, event int"), "k").collect()
    got = {r["n"]: r["event"] for r in found}
    times = {i: m for _, m, i in events}
    for k, m, n in rows:
        past = [e for e in events if e[0] == k and m is not None and e[1] <= m]
        assert (times[got[n]] if got[n] is not None else None) == (max(e[1] for e in past) if past else None)
    assert len(found) == len(rows)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_similar_names_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(2)
    base = ["law for start-ups", "ökonomi ii", "ökonomi iii", "math 2", "math 3", "a", "", "ab", "física 🎉 now"]
    names = set(base)
    for name in base * 12:
        letters = list(name)
        for _ in range(rng.randint(1, 3)):
            at = rng.randint(0, len(letters))
            letters[at:at + rng.randint(0, 1)] = rng.choice(["", " ", "x", "i", "2"])
        names.add("".join(letters))
    names = sorted(names)
    left, right = ([(i % 2, n) for i, n in enumerate(names) if i % 3 != k] for k in (0, 1))

    def marks(name):
        return re.findall(r"\d", name), re.findall(r"\b(?:i|ii|iii|iv|v|vi|vii|viii|ix|x)\b", name)
    want = {(u, a, b, distance(a, b)) for u, a in left for v, b in right if u == v and 0 < distance(a, b) < 3 and marks(a) == marks(b)}
    got = similar_names(*(spark.createDataFrame(x, "u long, name string") for x in (left, right)), "u", "name").collect()
    assert sorted(tuple(r) for r in got) == sorted(want) and len(want) > 30


def test_similar_names_of_every_length(spark):
    """Names without values, names that repeat, and names around the length from which they are looked up in another way."""
    rng = random.Random(5)
    pairs = []
    for size in [*range(19), 60, 90]:
        for _ in range(12):
            name = other = "".join(rng.choices("abcdefgh klmnoprstuæøå用户", k=size))
            for _ in range(rng.randint(1, 3)):
                at = rng.randint(0, len(other))
                other = other[:at] + rng.choice(["", "z", "課", " "]) + other[at + rng.randint(0, 1):]
            pairs.append((len(pairs), name, other))
    odd = [(None, "law"), (0, None), (None, None)]
    left, right = ([(p[0], p[side]) for p in pairs] * 2 + odd for side in (1, 2))
    got = similar_names(*(spark.createDataFrame(x, "u long, name string") for x in (left, right)), "u", "name").collect()
    want = [(*p, distance(*p[1:])) for p in pairs if 0 < distance(*p[1:]) <= MAX_ERRORS]
    assert sorted(tuple(r) for r in got) == want and len(want) > 100


def test_rows_to_compare_names_do_not_grow_with_their_length(spark):
    """Names that begin and end alike are told apart without comparing each pair."""
    names = [f"introduction to {a}{b} in the digital age for all students" for a in ("law", "art", "plasma", "chemistry") for b in ("", " history", " and music")]
    found = similar_names(*(spark.createDataFrame([(1, n + end) for n in names], "u long, name string") for end in ("", "s")), "u", "name")
    assert sorted((r["name"], r["other"]) for r in found.collect()) == sorted((n, n + "s") for n in names)
    plan, made = [found._jdf.queryExecution().executedPlan()], []
    while plan:
        node = plan.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.executedPlan()
        if node.nodeName().endswith("QueryStage"):
            node = node.plan()
        if node.nodeName() == "Generate":
            made.append(node.metrics().apply("numOutputRows").value())
        plan += [node.children().apply(i) for i in range(node.children().size())]
    assert len(made) == 2 and max(made) <= 40 * len(names)


def test_word_changes_are_shortest_and_turn_old_into_new():
    rng = random.Random(3)
    for _ in range(300):
        old, new = ([rng.choice("abcd") for _ in range(rng.randint(0, 14))] for _ in range(2))
        common = [[0] * (len(new) + 1) for _ in range(len(old) + 1)]
        for i, x in enumerate(old):
            for j, y in enumerate(new):
                common[i + 1][j + 1] = common[i][j] + 1 if x == y else max(common[i][j + 1], common[i + 1][j])
        changes = word_changes(" ".join(old), " ".join(new))
        assert sum(len(c["removed"]) for c in changes) == len(old) - common[-1][-1]
        assert sum(len(c["added"]) for c in changes) == len(new) - common[-1][-1]
        for c in reversed(changes):
            assert old[c["at"]:c["at"] + len(c["removed"])] == c["removed"]
            old[c["at"]:c["at"] + len(c["removed"])] = c["added"]
        assert old == new


def test_course_pages_of_each_site(spark, scratch):
    card = ('<div class="card-header">Data &amp; Law (15.0 ECTS)</div><p class="col-sm-12 cb-icon cb-language">LanguageEnglish</p>'
            '<p class="col-sm-12 cb-icon cb-studyprogramme">ProgrammeMSc in Design</p><a class="btn btn-secondary btn-sm" href="https://i.example/course/1">x</a>')
    table = '<table><tbody><tr class="border" onclick="window.open(\'https://s.example/kdb/1\',\'_blank\');"><td>1</td><td>2</td><td> Chemistry</td></tr></tbody></table>'
    result = '<div class="cc-listresult"><ul><li>a</li><li>b</li><li>{}</li></ul><a href="https://c.au.example/course/{}">x</a></div>'
    pages = [
        (1, "https://i.example/catalogue?period=20262", card), (1, "https://i.example/course/1", "<p>x</p>"),
        (2, "https://d.example/course/01", '<div class="col-xs-8">000016 Intro To Leadership </div>'),
        (3, "https://a.example/p/study-diagram/", '<div class="study-diagramme list show-for-small-only">'
                                                 '<a target="_blank" href="https://a.example/search?q=History">History</a></div>'),
        (3, "https://a.example/search?q=History", result.format("Spring 2025", 1) + result.format("Autumn 2026", 2)),
        (4, "https://k.example/programme-structure/", '<a href="https://kurser.ku.example/course/9"> Big  Data </a><a href="/x">x</a>'),
        (5, "https://s.example/en/programmes/x/courses", table),
        (6, "https://c.example/x", '<table><tbody><td><a href="/m">Marketing (7.5 ECTS)</a><a href="/e">Elective 1</a></td></tbody></table><a href="/o">out</a>'),
    ]
    rows = [(i, uid, url, 0, T0, 200, html) for i, (uid, url, html) in enumerate(pages)]
    spark.createDataFrame(rows, SITE_PAGES).write.parquet(f"{scratch}/site_pages.parquet")
    spark.createDataFrame([("msc design", 1, "msc", 1)], TABLES["programs_info"]).write.parquet(f"{scratch}/programs_info.parquet")
    assert sorted(tuple(r) for r in courses.course_pages(spark, scratch).collect()) == [
        (1, "data and law", "https://i.example/course/1", 1), (2, "intro to leadership", "https://d.example/course/01", 2),
        (3, "history", "https://c.au.example/course/2", None), (4, "big data", "https://kurser.ku.example/course/9", None),
        (5, "chemistry", "https://s.example/kdb/1", None), (6, "marketing", "https://c.example/m", None)]


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


def test_page_versions_at_request(spark, root):
    urls = {}
    for r in courses.course_pages(spark, root).collect():
        urls.setdefault((r["university_id"], r["course"]), []).append(r["url"])
    fetches, versions = {}, {}
    for r in read_table(spark, root, "site_pages").where("status = 200 and html is not null and variant = 0").drop("html").collect():
        fetches.setdefault(r["url"], []).append((r["fetched_at"], r["page_id"]))
    for r in crawl.page_history(spark, root).where("variant = 0").collect():
        versions.setdefault(r["url"], []).append((r["valid_from"], r["page_id"], r["version"]))
    asked = {r["request_id"]: (r["university_id"], r["requested_at"]) for r in read_table(spark, root, "summary_requests").collect()}
    want = []
    for r in catalogue.select_courses(spark, root).collect():
        uid, at = asked[r["request_id"]]
        for url in urls.get((uid, r["course"]), []):
            found = max((f for f in fetches.get(url, []) if f[0] <= at), default=None)
            version = max(v for v in versions[url] if v[:2] <= found)[2] if found else None
            want.append((r["request_id"], r["pos"], url, *(found or (None, None))[::-1], version, version < len(versions[url]) - 1 if found else None))
    got = [tuple(r) for r in courses.page_versions_at_request(spark, root).collect()]
    assert sorted(got, key=str) == sorted(want, key=str) and any(w[3] for w in want)


def test_same_course_names(spark, root):
    stored = {tuple(r) for t in ("courses_info", "programs_courses") for r in read_table(spark, root, t).select("university_id", "course").collect()}
    listed = {(r["university_id"], r["course"]) for r in courses.course_pages(spark, root).collect()} - stored
    got = {tuple(r) for r in courses.same_course_names(spark, root).collect()}
    digits = re.compile(r"\d")
    near = {(u, a, b, distance(a, b)) for u, a in listed for v, b in stored if u == v and abs(len(a) - len(b)) < 3 and distance(a, b) < 3}
    assert got == {x for x in near if digits.findall(x[1]) == digits.findall(x[2])
                   and re.findall(r"\b(?:i{1,3}|iv|vi{0,3}|ix|x)\b", x[1]) == re.findall(r"\b(?:i{1,3}|iv|vi{0,3}|ix|x)\b", x[2])}


def test_catalogue_periods(spark, scratch):
    card = '<div class="card-header">A</div>'
    link = '<a class="btn btn-secondary btn-sm" href="https://i.example/course/{}">x</a>'
    pages = [("catalogue?period=20262", card + card + link.format(1) + link.format(2)), ("catalogue?period=20261&x", "<p>no cards</p>"),
             ("course/1", "x"), ("catalogue?period=20182", card)]
    spark.createDataFrame([(i, 1, f"https://i.example/{url}", 0, T0, 200, html) for i, (url, html) in enumerate(pages)],
                          SITE_PAGES).write.parquet(f"{scratch}/site_pages.parquet")
    rows = sorted(tuple(r) for r in courses.catalogue_periods(spark, scratch).collect())
    assert rows[:3] == [(0, 20262, 1, 2, 1), (1, 20261, 1, 0, 0), (2, 20252, 0, 0, 0)] and rows[-1][:2] == (15, 20191) and len(rows) == 16
