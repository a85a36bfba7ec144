"""Text nodes, inline blocks, registrations and models on small made-up input."""

import os

from pyspark.sql import functions as F

from curricula.operators.extract import inline_blocks
from curricula.operators.html import Step, parse_page, select
from curricula.operators.registry import submitted_pairs
from curricula.functions.text import collapse_spaces


def nodes(html):
    rows = parse_page(1, "https://a.example/", html, [("p", select(Step("p"), nodes=True))])
    return [(n["kind"], n["text"]) for n in rows[0]["nodes"]]


def test_a_bare_angle_bracket_does_not_end_a_text_node():
    assert nodes("<p>a < b &lt; c</p>") == [("text", "a < b < c")]
    assert nodes("<p>p < 0.05<br>next<!-- x -->last</p>") == [("text", "p < 0.05"), ("text", "next"), ("comment", " x "), ("text", "last")]


def test_a_skipped_node_does_not_stop_a_block(spark):
    texts = ["Name", "Learning Objectives, 7.5 ECTS", "about", "5 ECTS", "after"]
    row = spark.createDataFrame([([{"kind": "text", "text": t} for t in texts],)], "nodes array<struct<kind:string,text:string>>")
    assert row.select(inline_blocks(F.col("nodes"), "Learning Objectives", "ECTS")).first()[0] == "about "


def test_registrations_must_be_one_json_object(spark):
    payloads = {1: '{"5": "Ok", "6": "Fine"}', 2: "{'5': 'Single'}", 3: '{"6":"A"} {"7":"B"}', 4: '{"6":"A"}, {"7":"B"}', 5: "{", 6: "{}", 7: None,
                8: '{"1": "a", "1": "b"}'}
    batches = spark.createDataFrame(list(payloads.items()), "batch_id bigint, payload string").withColumn("submitted_at", F.current_timestamp())
    assert sorted((r.batch_id, r.id, r.name) for r in submitted_pairs(batches).collect()) == [(1, 5, "Ok"), (1, 6, "Fine"), (8, 1, "b")]


def test_non_breaking_spaces_are_white_space(spark):
    assert spark.range(1).select(collapse_spaces(F.lit(" a  \n b "))).first()[0] == "a b"


class CountingModel:
    """A stand-in model that answers with its worker and writes down that it was loaded."""

    def __init__(self, folder):
        self.folder = folder

    def __repr__(self):
        return f"counting:{self.folder}"

    def __call__(self):
        import os
        import uuid
        open(f"{self.folder}/{os.getpid()}-{uuid.uuid4().hex}", "w").close()
        return lambda texts: [t[:3] for t in texts]


def test_selector_that_follows_another():
    label = select(Step("h2"))
    html = "<div>no</div><h2>a</h2><div>1<div>no</div></div><h2>b</h2><h2>c</h2><p>x</p><div>2</div><div>no</div>"
    rows = parse_page(1, "https://a.example/", html, [("label", label), ("block", select(Step("div"), after=label))])
    assert [r["text"] for r in rows if r["selector"] == "block"] == ["1no", "2"]
