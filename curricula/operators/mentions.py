"""Finding the courses that a description names."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curricula.functions.text import collapse_spaces
from curricula.operators.html import ship_package
from curricula.session import shared_dir

WORD = r"[\p{L}\p{N}]+"
# Names are looked up by their first words, at most so many.
FIRST_WORDS = 3
# A table of all short hashes takes 21 MB, so every executor can have it at any number of courses.
SHORT_HASHES = 2 ** 19


def named_in(text: str, names: list[tuple[str, str]]) -> set[str]:
    """The courses among ``names`` (course, name to find) that ``text`` names.

    A name has no letter or digit directly beside it, and counts only where it isn't part of
    a longer name.
    """
    spans = []
    for course, name in names:
        at = text.find(name)
        while at >= 0:
            end = at + len(name)
            if not text[max(at - 1, 0):at].isalnum() and not text[end:end + 1].isalnum():
                spans.append((at, -end, course))
            at = text.find(name, at + 1)
    found, longest = set(), (0, 0)
    for at, end, course in sorted(spans):
        if -end > longest[1] or (at, -end) == longest:
            found.add(course)
            longest = at, -end
    return found


def _starts(words: Column, place: Column) -> Column:
    """Hashes of the runs of one to ``FIRST_WORDS`` words from a place on."""
    return F.array(*[F.xxhash64(F.slice(words, place, n), F.lit(n)) for n in range(1, FIRST_WORDS + 1)])


def _possible(rows: DataFrame, others: DataFrame, *key: str) -> DataFrame:
    """``rows`` without most of those whose key isn't in ``others``, so that a join on the key shuffles few of them.

    Keys are compared by their short hashes, so no row that has a partner is lost.
    """
    short = F.pmod(F.xxhash64(*key), F.lit(SHORT_HASHES)).alias("short")
    return rows.select("*", short).join(F.broadcast(others.select(short).distinct()), "short", "left_semi").drop("short")


def named_courses(texts: DataFrame) -> DataFrame:
    """``university_id, course, other`` of each other course of the same university that a description names.

    ``texts`` has ``university_id, course, description``. Case and white-space runs don't matter.
    Names and descriptions meet by the hash of a name's first words, so the names stay
    distributed; only the few that may occur in a description are then searched for in it.
    These few are written to the shared folder.
    """
    ship_package(texts.sparkSession)
    shared_dir(texts.sparkSession)
    key = ["university_id", "course"]
    split = F.regexp_extract_all("name", F.lit(WORD), F.lit(0))
    names = (texts.select("university_id", F.col("course").alias("other"), F.lower(collapse_spaces(F.col("course"))).alias("name"))
             .withColumn("words", split).where(F.size("words") > 0)
             .select("university_id", "other", "name", F.xxhash64(F.slice("words", 1, FIRST_WORDS), F.least(F.size("words"), F.lit(FIRST_WORDS))).alias("start")))
    plain = texts.select(*key, F.lower(collapse_spaces(F.col("description"))).alias("text"))
    # White space is in no word, so the words are taken from the description as it is.
    words = F.regexp_extract_all(F.lower("description"), F.lit(WORD), F.lit(0))
    places = F.sequence(F.lit(1), F.greatest(F.size("words"), F.lit(1)))
    starts = (texts.select(*key, words.alias("words")).select("*", F.explode(places).alias("place"))
              .select(*key, F.explode(_starts(F.col("words"), F.col("place"))).alias("start")))
    # The hint keeps Spark from broadcasting the runs of words, which it takes for as small as the texts.
    likely = (_possible(starts, names, "start").join(names.hint("merge"), ["university_id", "start"]).groupBy(*key)
              .agg(F.collect_set(F.struct("other", "name")).alias("names"))
              .where(F.exists("names", lambda n: n["other"] != F.col("course"))).checkpoint())

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [sorted(named_in(text, [(n["other"], n["name"]) for n in names]) - {course})
                     for course, text, names in zip(batch["course"], batch["text"], batch["names"])]
            yield batch[key].assign(others=found)
    return (_possible(plain, likely, *key).join(likely, key).mapInPandas(search, "university_id bigint, course string, others array<string>")
            .select(*key, F.explode("others").alias("other")))
