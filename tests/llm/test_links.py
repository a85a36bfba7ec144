"""URL verdicts and linked tool calls on small made-up rows."""

import json
import random

import pytest

from curricula.llm import hosts, toolcalls

# Made-up tools.
TOOLS = {"find": {"query": ("string", True), "limit": ("integer", False)}, "none": {}}


def test_url_parts_and_rules(spark):
    urls = {1: "https://a.Example.ORG/es/x?q#f", 2: "http://example.org/en/12", 3: "http://example.org/en/2", 4: "http://b.com?x=/fr/", 5: None, 6: "no scheme",
            7: "ftp://x.com/fr/1://y.org/", 8: "http://com/de/", 9: "http://notexample.org", 10: "http://ÄB.net:80/p"}
    pages = spark.createDataFrame(list(urls.items()), "page_id bigint, url string")
    outcomes = spark.createDataFrame([(3, 1), (4, 0), (4, None), (None, 1)], "page_id bigint, good int")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in hosts.judge_urls(pages, outcomes).where("page_id <> 4").collect()}
    assert got == {
        1: ("a.example.org", "/es/x", "example.org/es/", "block"), 2: ("example.org", "/en/12", "example.org/en/1", "block"),
        3: ("example.org", "/en/2", "org/", "allow"), 5: ("", "", None, got[5][3]), 6: ("", "", None, got[6][3]),
        7: ("x.com", "/fr/1://y.org/", "com/fr/", "allow"), 8: ("com", "/de/", "com/de/", "block"),
        9: ("notexample.org", "", None, got[9][3]), 10: ("Äb.net:80", "/p", None, got[10][3])}
    assert hosts.judge_urls(pages.limit(0), outcomes.limit(0)).count() == 0


def test_reputation_shrinks_towards_the_domain(spark):
    rows = [("bad.site.com", 0)] * 200 + [("good.fine.com", 1)] * 200 + [("new.site.com", None), ("new.fine.com", None), ("one.fine.com", 0)]
    got = {r.host: r for r in hosts.host_reputation(spark.createDataFrame(rows, "host string, good int")).collect()}
    assert got["bad.site.com"].upper_bound < 0.1 and got["good.fine.com"].good_rate > 0.95
    assert got["new.site.com"].good_rate < got["one.fine.com"].good_rate < got["new.fine.com"].good_rate
    assert all(r.good_rate < r.upper_bound for r in got.values())


def call(name, key, arguments):
    return {"name": name, "id": key, "arguments": arguments}


def test_tool_calls_are_linked_ordered_and_checked(spark):
    rows = [
        (1, 0, "assistant", json.dumps({"tool_calls": [call("find", "b", {"query": {"$ref": "a"}}), call("find", "a", {"limit": 2, "query": "x"})]})),
        (1, 1, "tool", json.dumps({"tool_call_id": "a", "content": {"z": 1, "b": [1, 2]}})),
        (1, 2, "tool", json.dumps({"tool_call_id": "a", "content": "again"})),
        (1, 3, "tool", json.dumps({"tool_call_id": "lost", "content": None})),
        (1, 4, "assistant", json.dumps({"tool_calls": [call("find", "c", {"limit": "2", "more": 1}), call("gone", "d", {}), call("none", "e", [1])]})),
        (1, 5, "assistant", json.dumps({"tool_calls": [call("none", "p", {"q": {"$ref": "q"}}), call("none", "q", {"q": {"$ref": "p"}})]})),
        (2, 0, "assistant", "plain text"), (2, 1, "tool", None), (None, 0, "assistant", "{}"), (2, None, None, "{"),
    ]
    messages = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    got = {r.call_id: r for r in toolcalls.link_tool_calls(messages, TOOLS).collect()}
    assert {k: r.status for k, r in got.items()} == {"a": "linked", "b": "no_result", "lost": "no_call", "c": "no_result", "d": "no_result",
                                                     "e": "no_result", "p": "unordered", "q": "unordered"}
    assert got["a"].position < got["b"].position and sorted(r.position for r in got.values()) == list(range(8))
    assert got["a"].json == '{"arguments":{"limit":2,"query":"x"},"content":{"b":[1,2],"z":1},"id":"a","name":"find"}'
    assert got["c"].problems == ["limit is not of type integer", "missing argument query", "unknown argument more"]
    assert (got["a"].problems, got["b"].problems, got["d"].problems, got["e"].problems) == ([], [], ["unknown tool"], ["arguments are not an object"])
    assert toolcalls.link_tool_calls(messages.limit(0), TOOLS).count() == 0


def test_page_outcomes_come_from_the_whole_text(spark):
    same = "The same opening of sixty characters and more, shared by all documents here."
    docs = spark.createDataFrame([(1, f"{same}\nGood & <new>."), (2, f"{same}\nBad."), (3, f"{same}\nUnlabelled."), (4, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (4, 1)], "doc_id bigint, quality int")
    bodies = ["<p><b>Good &amp; &lt;new&gt;.</p>", "<p>Bad.</p>", "<p>Unlabelled.</p>"]
    rows = [(k, f"<title>{same[:60]}</title><article><h1>{same[:60]}</h1><p>{same}<br>{b}</article><footer>x</footer>") for k, b in enumerate(bodies)]
    pages = spark.createDataFrame([*rows, (9, "<article></article>"), (10, None)], "page_id bigint, html string")
    assert {tuple(r) for r in hosts.page_outcomes(pages, docs, labels).collect()} == {(0, 1), (1, 0)}


def test_addresses_are_domains_of_their_own(spark):
    rows = [("10.0.0.7", 0)] * 100 + [("fine.com", 1)] * 100 + [("192.168.1.7", None), ("192.168.1.7:80", None), ("a.gov.xy", 0), ("b.gov.xy", None)]
    outcomes = spark.createDataFrame(rows, "host string, good int")
    got = {r.host: r.good_rate for r in hosts.host_reputation(outcomes).collect()}
    assert got["10.0.0.7"] < 0.1 and 0.4 < got["192.168.1.7"] < 0.6 and got["192.168.1.7"] == pytest.approx(got["192.168.1.7:80"])
    listed = {r.host: r.good_rate for r in hosts.host_reputation(outcomes, ["gov.xy"]).collect()}
    assert listed["b.gov.xy"] > got["b.gov.xy"]


def test_posterior_equals_the_formula_for_each_level(spark, monkeypatch):
    """With a strength of 10 at every level, each rate is (10 * rate above + good) / (10 + n)."""
    monkeypatch.setattr(hosts, "_strength", lambda groups: 10.0)
    counts = {"a.x.com": (8, 10), "b.x.com": (0, 2), "y.com": (3, 3), "c.z.org": (1, 5), "x.y.co.uk": (2, 4)}
    rows = [(h, int(i < good)) for h, (good, n) in counts.items() for i in range(n)]
    levels = {"a.x.com": ("x.com", "com"), "b.x.com": ("x.com", "com"), "y.com": ("y.com", "com"), "c.z.org": ("z.org", "org"), "x.y.co.uk": ("y.co.uk", "co.uk")}

    def shrunk(above, members):
        good, n = (sum(counts[h][k] for h in members) for k in (0, 1))
        return (10 * above + good) / (10 + n)
    for r in hosts.host_reputation(spark.createDataFrame(rows, "host string, good int")).collect():
        domain, suffix = levels[r.host]
        rate = (sum(g for g, _ in counts.values()) + 1) / (len(rows) + 2)
        for members in ([h for h in counts if levels[h][1] == suffix], [h for h in counts if levels[h][0] == domain], [r.host]):
            rate = shrunk(rate, members)
        n = counts[r.host][1] + 10
        assert r.good_rate == pytest.approx(rate)
        assert r.upper_bound == pytest.approx(min(1, rate + 1.645 * (rate * (1 - rate) / (n + 1)) ** 0.5))


def test_references_with_escaped_characters_are_found(spark):
    rows = [(1, 0, "assistant", json.dumps({"tool_calls": [call("find", "b", {"query": {"$ref": 'a"\\1é'}}), call("find", 'a"\\1é', {"query": "x"})]}))]
    got = toolcalls.link_tool_calls(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"), TOOLS).collect()
    assert [(r.call_id, r.status) for r in sorted(got, key=lambda r: r.position)] == [('a"\\1é', "no_result"), ("b", "no_result")]


def plain_links(messages):
    """``(call, call turn, result turn, status)`` of one conversation in order, by following references call by call."""
    calls, results = {}, {}
    for turn, role, value in messages:
        for c in value.get("tool_calls", []) if role == "assistant" else []:
            calls.setdefault(c["id"], (turn, len(calls), [a["$ref"] for a in c["arguments"].values() if isinstance(a, dict)]))
        if role == "tool":
            results.setdefault(value["tool_call_id"], turn)
    level, todo = {}, dict(calls)
    while ready := [k for k, c in todo.items() if all(r in level for r in c[2])]:
        level |= {k: 1 + max((level[r] for r in calls[k][2]), default=-1) for k in ready}
        todo = {k: c for k, c in todo.items() if k not in ready}
    rows = [(level.get(k, 99), turn, at, k, turn, results.get(k), "unordered" if k in todo else "linked" if k in results else "no_result")
            for k, (turn, at, _) in calls.items()]
    rows += [(99, turn, -1, k, None, turn, "no_call") for k, turn in results.items() if k not in calls]
    return [r[3:] for r in sorted(rows)]


def test_links_equal_a_plain_walk_over_random_conversations(spark):
    rng, rows, want = random.Random(7), [], {}
    for conv in range(40):
        names, messages = [f"k{i}" for i in range(8)], []
        for turn in range(6):
            if rng.random() < 0.6:
                made = [call("find", k, {"query": {"$ref": rng.choice(names)} if rng.random() < 0.5 else "x"}) for k in rng.sample(names, rng.randint(0, 2))]
                messages.append((turn, "assistant", {"tool_calls": made}))
            else:
                messages.append((turn, "tool", {"tool_call_id": rng.choice(names), "content": turn}))
        rows += [(conv, t, role, json.dumps(v)) for t, role, v in messages]
        want[conv] = plain_links(messages)
    found = {conv: [] for conv in want}
    for r in toolcalls.link_tool_calls(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"), TOOLS).orderBy("conv_id", "position").collect():
        found[r.conv_id].append((r.call_id, r.call_turn, r.result_turn, r.status))
    assert found == want
