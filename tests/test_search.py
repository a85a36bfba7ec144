"""Ranked search against scoring every text for every query."""

import math
import random
import re
from collections import Counter

from curricula.operators.retrieval import best_texts
from curricula.plans import catalogue
from curricula.sources.tables import read_table


def plain_search(queries, texts, k=10):
    words = {doc: Counter(w.lower() for w in re.findall(r"[^\W_]+", text)) for doc, text in texts}
    holders = Counter(w for c in words.values() for w in c)
    sizes = {doc: sum(c.values()) for doc, c in words.items()}
    mean, out = sum(sizes.values()) / len(sizes), []
    for query in queries:
        scores = []
        for doc, own in words.items():
            parts = [math.log(1 + (len(words) - holders[w] + 0.5) / (holders[w] + 0.5)) * 2.2 * own[w] / (own[w] + 0.3 + 0.9 * sizes[doc] / mean)
                     for w in {w.lower() for w in re.findall(r"[^\W_]+", query)} if w in own]
            if parts:
                scores.append((-round(sum(parts), 6), doc))
        out += [(query, i + 1, doc, -score) for i, (score, doc) in enumerate(sorted(scores)[:k])]
    return sorted(out)


def close(got, want):
    assert [r[:3] for r in got] == [r[:3] for r in want]
    assert all(abs(a[3] - b[3]) < 2e-6 for a, b in zip(got, want))


def test_best_texts_equal_scoring_everything(spark):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(60)]
    weights = [1 / (i + 1) for i in range(60)]
    texts = [(i, " ".join(rng.choices(vocabulary, weights, k=rng.randint(0, 25)))) for i in range(300)] + [(900, "Œuvre, ÉCOLE_1 w0"), (901, "")]
    queries = [" ".join(rng.choices(vocabulary, weights, k=rng.randint(1, 6))) for _ in range(40)] + ["école", "none", "", "W0 w0, w0"]
    queries = sorted(set(queries))
    for k in (10, 3):
        found = best_texts(spark.createDataFrame([(q,) for q in queries], "query string"), spark.createDataFrame(texts, "doc long, text string"), k)
        close(sorted(tuple(r) for r in found.collect()), plain_search(queries, texts, k))


def test_search_courses(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    texts = [((r.university_id, r.course), f"{r.course} {r.description}") for r in catalogue.concat_descriptions(spark, root).collect()]
    queries = {r.program for r in read_table(spark, root, "programs_info").collect()}
    close(sorted((r.query, r.rank, (r.university_id, r.course), r.score) for r in catalogue.search_courses(spark, root).collect()), plain_search(queries, texts))


def test_scores_of_single_pairs_stay_in_their_task(spark):
    """Tasks hand on the best texts of each set of words only, also where every text holds every word."""
    texts = spark.createDataFrame([(i, "common words " * (1 + i % 7)) for i in range(2000)], "doc long, text string")
    queries = spark.createDataFrame([(f"common words {i}",) for i in range(50)], "query string")
    found = best_texts(queries, texts, 3)
    assert sorted((r.query, r.rank, r.doc) for r in found.collect()) == sorted((f"common words {i}", n + 1, doc) for i in range(50) for n, doc in enumerate((6, 13, 20)))
    plan, most = [found._jdf.queryExecution().executedPlan()], 0
    while plan:
        node = plan.pop()
        rows = node.metrics().get("numOutputRows")
        most = max(most, rows.get().value() if rows.isDefined() else 0)
        inner = [node.executedPlan()] if node.nodeName() == "AdaptiveSparkPlan" else [node.plan()] if "QueryStage" in node.nodeName() else []
        plan += inner + [node.children().apply(i) for i in range(node.children().size())]
    assert 0 < most <= 2 * 2000
