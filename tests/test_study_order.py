"""Named courses, circles and levels against plain versions; names and texts are made up for the test."""

import random
import re

from curricula.operators import mentions
from curricula.operators.dependencies import dependency_levels
from curricula.plans import catalogue
from curricula.schemas import TABLES


def plain_levels(edges):
    """``{node: (level, circle)}`` by following all paths."""
    nodes = {x for e in edges for x in e}
    reach = {n: {b for a, b in edges if a == n} for n in nodes}
    for k in nodes:
        for n in nodes:
            if k in reach[n]:
                reach[n] |= reach[k]
    group = {n: min([m for m in reach[n] if n in reach[m]] + [n]) for n in nodes}

    def level(n):
        outside = {b for a, b in edges if group[a] == group[n] and group[b] != group[n]}
        return 1 + max(map(level, outside)) if outside else 0
    return {n: (level(n), group[n] if n in reach[n] else None) for n in nodes}


def test_levels_and_circles_equal_all_paths(spark):
    rng = random.Random(9)
    edges = set()
    for graph in range(12):
        size = rng.randint(2, 9)
        edges |= {(f"{graph}n{a}", f"{graph}n{b}") for a, b in ((rng.randrange(size), rng.randrange(size)) for _ in range(rng.randint(1, 12))) if a != b}
    edges |= {(f"z{i}", f"z{i + 1}") for i in range(6)}
    got = dependency_levels(spark.createDataFrame(sorted(edges), "a string, b string")).collect()
    want = plain_levels(edges)
    assert {r["node"]: (r["level"], r["circle"]) for r in got} == want and len(got) == len(want)
    assert any(c for _, c in want.values())
    assert dependency_levels(spark.createDataFrame([], "a string, b string")).count() == 0


def test_study_order(spark, scratch):
    texts = {
        "law": "Starts at zero. Outlaw, law2 and lawful don't count.",
        "data law": "Needs LAW; see also data\n  law itself.",
        "advanced data law": "Follows Data Law.",
        "c++ (intro)": "Nothing before; c++ is new.",
        "systems": "Knows c++  (intro), and Networks.", "networks": "Works with systems; networks.", " art ": "art", "?!": "what?!", "drawing": "After Art?!",
    }
    rows = [(course, "msc x", 1, text, None, i) for i, (course, text) in enumerate(texts.items())] + [("law", "msc y", 2, "Data law is elsewhere.", None, 1)]
    spark.createDataFrame(rows, TABLES["courses_info"]).write.parquet(f"{scratch}/courses_info.parquet")
    got = {(r["university_id"], r["course"]): tuple(r)[2:] for r in catalogue.study_order(spark, scratch).collect()}
    assert got == {
        (1, "law"): ([], 0, None), (1, "data law"): (["law"], 1, None), (1, "advanced data law"): (["data law"], 2, None), (1, "c++ (intro)"): ([], 0, None),
        (1, "systems"): (["c++ (intro)", "networks"], 1, "networks"), (1, "networks"): (["systems"], 1, "networks"),
        (1, " art "): ([], 0, None), (1, "?!"): ([], 0, None), (1, "drawing"): ([" art "], 1, None), (2, "law"): ([], 0, None)}


def test_study_order_of_random_texts(spark, scratch):
    """Names over few words, so that they overlap and contain each other."""
    rng = random.Random(12)
    names = sorted({" ".join(rng.choices("abcd", k=rng.randint(1, 5))) for _ in range(40)})
    texts = {n: rng.choice([" ", ". "]).join(" ".join(rng.choices("abcdxyz", k=rng.randint(1, 9))) for _ in range(3)) for n in names}
    spark.createDataFrame([(n, "p", 1, t, None, i) for i, (n, t) in enumerate(texts.items())], TABLES["courses_info"]).write.parquet(f"{scratch}/courses_info.parquet")
    edges = set()
    for course, text in texts.items():
        spans = {(m.start(1), m.end(1), n) for n in names for m in re.finditer(rf"(?=(?<!\w)({re.escape(n)})(?!\w))", text)}
        edges |= {(course, n) for a, b, n in spans if n != course and not any(c <= a and b <= d and d - c > b - a for c, d, _ in spans)}
    levels = plain_levels(edges)
    got = {r["course"]: (r["builds_on"], r["level"], r["circle"]) for r in catalogue.study_order(spark, scratch).collect()}
    assert got == {n: (sorted(b for a, b in edges if a == n), *levels.get(n, (0, None))) for n in names}


def test_named_courses_of_odd_rows(spark):
    """Missing values name nothing; repeated courses are searched for each of their texts."""
    rows = [(1, "law", "see art"), (1, "law", "see data law"), (1, "law", "see art"), (1, "art", None), (1, "data law", ""), (1, "self", "self, and self"),
            (None, "art", "see law"), (None, "law", "see art"), (1, None, "see law"), (1, "", "see law"), (1, "chess", "DATA\u2003\x1c law, data law"), (2, "music", "see law and art")]
    found = mentions.named_courses(spark.createDataFrame(rows, "university_id long, course string, description string"))
    assert {tuple(r) for r in found.collect()} == {(1, "law", "art"), (1, "law", "data law"), (1, "", "law"), (1, "chess", "data law")}
    assert mentions.named_courses(spark.createDataFrame([], "university_id long, course string, description string")).isEmpty()


def test_rows_without_a_partner_are_dropped_before_a_join(spark):
    rows = spark.range(100_000).selectExpr("id", "id % 7 as a", "cast(id as string) as b")
    others = rows.where("id % 500 = 0").select("a", "b")
    kept = {r["id"] for r in mentions._possible(rows, others, "a", "b").collect()}
    assert set(range(0, 100_000, 500)) <= kept and len(kept) < 1000
    assert mentions._possible(rows, others.limit(0), "a", "b").isEmpty()
