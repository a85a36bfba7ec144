"""Finding names that differ by a few typing errors."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_ERRORS = 2
# A name of n characters has about n * n / 2 rests after two deletions, so only names up to this length are looked up by them.
SHORT = 10
# Longer names are looked up by so many kinds of their characters at a time.
KEPT = 3
ROMAN = r"(?iU)\b(i{1,3}|iv|vi{0,3}|ix|x)\b"


def numerals(name: Column) -> Column:
    """The digits of a name and its Roman numerals from i to x, which tell names apart."""
    return F.concat(F.regexp_replace(name, r"\P{Nd}", ""), F.lit(" "),
                    F.array_join(F.regexp_extract_all(F.lower(name), F.lit(ROMAN), F.lit(1)), " "))


def shortened(name: Column, errors: int = MAX_ERRORS) -> Column:
    """Hashes of the name and of all that is left of it after deleting up to ``errors`` characters."""
    size = F.length(name)

    def without(text: Column, at: Column) -> Column:
        return F.concat(F.substring(text, F.lit(1), at - 1), F.substring(text, at + 1, F.length(text)))
    one = F.transform(F.when(size > 0, F.sequence(F.lit(1), size)).otherwise(F.array().cast("array<int>")), lambda i: F.struct(i.alias("i"), without(name, i).alias("t")))
    parts = [F.array(name), F.transform(one, lambda x: x["t"])]
    if errors > 1:
        # Deleting the later character second gives each pair once.
        two = F.transform(one, lambda x: F.transform(
            F.when(x["i"] < size, F.sequence(x["i"], size - 1)).otherwise(F.array().cast("array<int>")), lambda j: without(x["t"], j)))
        parts.append(F.flatten(two))
    return F.array_distinct(F.transform(F.concat(*parts), lambda t: F.xxhash64(t)))


def kinds(name: Column, errors: int = MAX_ERRORS) -> Column:
    """A name's characters of each kind, in order; the kind is the code point modulo ``2 * errors + KEPT``.

    An error takes away a character, adds one, or does both, so it changes two kinds at most.
    Names that are up to ``errors`` errors apart therefore agree in ``KEPT`` kinds at least.
    """
    number = 2 * errors + KEPT
    characters = F.split(name, "")
    return F.array(*[F.array_join(F.filter(characters, lambda c: F.ascii(c) % number == kind), "") for kind in range(number)])


def kept_kinds(kinds: Column, errors: int = MAX_ERRORS) -> Column:
    """A hash for each choice of ``KEPT`` kinds of a name's characters."""
    choices = combinations(range(2 * errors + KEPT), KEPT)
    return F.array(*[F.xxhash64(F.lit(n), *[kinds[kind] for kind in choice]) for n, choice in enumerate(choices)])


def similar_names(left: DataFrame, right: DataFrame, by: str, name: str) -> DataFrame:
    """``by, name, other, distance`` of names of both sides that are one or two errors apart.

    An error is one character inserted, deleted or replaced. Two short names have a common
    rest after deleting up to two characters from each; two long ones agree in all characters
    of some kinds. Only names that share the hash of such a part are compared; it is taken from
    the whole name, so frequent beginnings or words make hardly any candidates. Names with
    different digits or Roman numerals are never alike.
    """
    def keyed(df: DataFrame) -> DataFrame:
        size, none = F.length(name), F.array().cast("array<bigint>")
        # The lengths of similar names differ by MAX_ERRORS at most, so names just above SHORT are looked up both ways.
        parts = F.concat(F.when(size <= SHORT + MAX_ERRORS, shortened(F.col(name))).otherwise(none),
                         F.when(size > SHORT, kept_kinds(F.col("kinds"))).otherwise(none))
        return (df.select(by, name, numerals(F.col(name)).alias("numerals"), kinds(F.col(name)).alias("kinds"))
                .select(by, name, "numerals", F.explode(parts).alias("part")))
    # Candidates are compared where they meet, so only similar names are shuffled again.
    return (keyed(left).join(keyed(right).withColumnRenamed(name, "other"), [by, "numerals", "part"])
            .select(by, name, "other", F.levenshtein(F.col(name), F.col("other"), MAX_ERRORS).alias("distance"))
            .where(F.col("distance").between(1, MAX_ERRORS)).distinct())
