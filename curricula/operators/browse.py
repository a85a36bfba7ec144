"""Browse the stored catalogue: universities, numbered programs and courses, requests.

Users address programs and courses by 0-based position. Positions follow the
stored visit order ``seq`` (ties by name), so they are stable across runs and
independent of partitioning.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curricula.operators.numbering import number_rows


def list_universities(universities: DataFrame, ids: Iterable[int] | None = None) -> DataFrame:
    """All registered ``(id, university)`` rows, or those whose id is in ``ids``."""
    out = universities.select("id", "university")
    if ids is not None:
        out = out.where(F.col("id").isin([int(i) for i in ids]))
    return out


def list_programs(programs: DataFrame, universities: DataFrame) -> DataFrame:
    """Each registered university's programs numbered 0, 1, 2... by ``(seq, program)``.

    Programs of unregistered university ids are dropped. The registry is a small
    dimension; adaptive execution broadcasts it when its measured size allows. A
    university's programs are numbered across all tasks (``number_rows``).
    """
    registered = universities.select(F.col("id").alias("university_id"), "university")
    joined = programs.select("university_id", "program", "grade", "seq").join(registered, "university_id")
    return (number_rows(joined, ["university_id"], ["seq", "program", "grade"], "ordinal", first=0)
            .select("university_id", "university", F.col("ordinal").cast("int").alias("ordinal"),
                    "program", "grade"))


def list_courses(bridge: DataFrame, listed_programs: DataFrame) -> DataFrame:
    """The bridge rows of every listed program numbered by ``(seq, course)``, repeats kept.

    A program's rows are numbered across all tasks (``number_rows``), so one program
    holding much of the bridge is not one task's work.
    """
    progs = listed_programs.select("university_id", "program",
                                   F.col("ordinal").alias("program_ordinal"))
    joined = (bridge.select("university_id", "program", "course", "seq")
              .join(progs, ["university_id", "program"]))
    return (number_rows(joined, ["university_id", "program"], ["seq", "course"], "course_ordinal", first=0)
            .select("university_id", "program_ordinal", "program",
                    F.col("course_ordinal").cast("int").alias("course_ordinal"), "course"))


def course_counts(bridge: DataFrame, listed_programs: DataFrame) -> DataFrame:
    """``(university_id, program_ordinal, n_courses)`` for every listed program.

    The bridge is counted per program before the join, so a course repeated many
    times (one hot key) collapses in the map-side partial aggregate.
    """
    counts = bridge.groupBy("university_id", "program").agg(F.count(F.lit(1)).alias("n_courses"))
    return (listed_programs.select("university_id", "program", F.col("ordinal").alias("program_ordinal"))
            .join(counts, ["university_id", "program"], "left")
            .select("university_id", "program_ordinal", "program",
                    F.coalesce("n_courses", F.lit(0)).alias("n_courses")))


def _from_end(ordinal: Column, size: Column) -> Column:
    return F.when(ordinal < 0, ordinal + size).otherwise(ordinal)


def resolve_requests(requests: DataFrame, universities: DataFrame, listed_programs: DataFrame,
                     counts: DataFrame) -> DataFrame:
    """Each request with its first failing check (``error``) and resolved positions.

    Adds ``university``, ``program_index`` (the program ordinal counted from the
    end when negative), ``program`` and ``n_program_courses``.
    """
    registered = universities.select(F.col("id").alias("university_id"), "university")
    n_programs = listed_programs.groupBy("university_id").agg(F.count(F.lit(1)).alias("n_programs"))
    req = (requests.select("request_id", "university_id", "program_ordinal", "course_ordinals")
           .join(registered, "university_id", "left")
           .join(n_programs, "university_id", "left")
           .withColumn("n_programs", F.coalesce("n_programs", F.lit(0)))
           .withColumn("program_index", _from_end(F.col("program_ordinal"), F.col("n_programs")).cast("int")))
    cnt = counts.select("university_id", F.col("program_ordinal").alias("program_index"),
                        "program", F.col("n_courses").alias("n_program_courses"))
    req = (req.join(cnt, ["university_id", "program_index"], "left")
           .withColumn("n_program_courses", F.coalesce("n_program_courses", F.lit(0))))
    n, m, p = F.col("n_programs"), F.col("n_program_courses"), F.col("program_ordinal")
    bad_course = F.exists("course_ordinals", lambda x: x.isNull() | (x < -m) | (x >= m))
    error = (F.when(F.col("university_id").isNull() | p.isNull() | F.col("course_ordinals").isNull(),
                    F.lit("missing_field"))
             .when(F.col("university").isNull(), F.lit("unknown_university"))
             .when(~((p >= -n) & (p < n)), F.lit("bad_program_ordinal"))
             .when(bad_course, F.lit("bad_course_ordinal")))
    return req.withColumn("error", error)


def validate_requests(resolved: DataFrame) -> DataFrame:
    """``(request_id, error, n_courses)``: why a request cannot be answered, if it can't."""
    return resolved.select(
        "request_id", "error",
        F.when(F.col("error").isNull(), F.size("course_ordinals")).otherwise(F.lit(0))
        .cast("int").alias("n_courses"))


def concat_descriptions(courses: DataFrame) -> DataFrame:
    """All descriptions of a ``(university_id, course)`` joined in ``(seq, program)`` order.

    Each text is followed by one space, the last one too; nothing is trimmed or
    deduplicated. A course has one row per program, so each group is small.
    """
    parts = F.array_sort(F.collect_list(F.struct("seq", "program", "description")))
    return (courses.groupBy("university_id", "course")
            .agg(F.array_join(F.transform(parts, lambda x: F.concat(x["description"], F.lit(" "))), "")
                 .alias("description"),
                 F.count(F.lit(1)).alias("n_rows")))


def pick_courses(resolved: DataFrame, numbered_courses: DataFrame) -> DataFrame:
    """One row per requested course of every valid request, ``pos`` in request order.

    Negative course ordinals count from the end of the program's list.
    """
    valid = resolved.where(F.col("error").isNull())
    picked = (valid.select("request_id", "university_id", "university", "program_index", "program",
                           "n_program_courses", F.posexplode("course_ordinals").alias("pos", "course_ordinal"))
              .withColumn("course_index", _from_end(F.col("course_ordinal"), F.col("n_program_courses")).cast("int")))
    listed = numbered_courses.select("university_id", F.col("program_ordinal").alias("program_index"),
                                     F.col("course_ordinal").alias("course_index"), "course")
    return (picked.join(listed, ["university_id", "program_index", "course_index"])
            .select("request_id", F.col("pos").cast("int").alias("pos"), "university_id", "university", "program",
                    F.col("course_ordinal").cast("int").alias("course_ordinal"), "course"))


def select_courses(picked: DataFrame, descriptions: DataFrame) -> DataFrame:
    """``picked`` courses with their joined description within the university, ``''`` if there is none."""
    texts = descriptions.select("university_id", "course", "description")
    return (picked.join(texts, ["university_id", "course"], "left")
            .select("request_id", "pos", "university", "program", "course_ordinal", "course",
                    F.coalesce("description", F.lit("")).alias("description")))


def count_courses(courses: DataFrame) -> DataFrame:
    """Stored course rows per university (rows, not distinct names)."""
    return courses.groupBy("university_id").agg(F.count(F.lit(1)).alias("n_courses"))


def first_description(bridge: DataFrame, courses: DataFrame) -> DataFrame:
    """The first successful description attempt per ``(university_id, course)``.

    An attempt is a bridge row in ``seq`` order; it succeeds when the course has a
    stored text under that program (``''`` counts). Only the earliest attempt of a
    ``(course, program)`` can matter, so the bridge is reduced to that before the
    join, which also collapses heavily repeated courses.
    """
    attempts = bridge.groupBy("university_id", "course", "program").agg(F.min("seq").alias("seq"))
    texts = courses.select("university_id", "course", "program", "description")
    return (attempts.join(texts, ["university_id", "course", "program"])
            .groupBy("university_id", "course")
            .agg(F.min_by(F.struct("program", "description"), "seq").alias("first"))
            .select("university_id", "course", "first.program", "first.description"))


def scan_university_counts(programs: DataFrame, courses: DataFrame, bridge: DataFrame,
                           university_id: int) -> DataFrame:
    """Rows and distinct programs of one university in each catalogue table."""
    def one(name: str, df: DataFrame) -> DataFrame:
        return (df.where(F.col("university_id") == F.lit(university_id))
                .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("program").alias("n_programs"))
                .select(F.lit(name).alias("table_name"), "n_rows", "n_programs"))
    return (one("programs_info", programs).unionByName(one("courses_info", courses))
            .unionByName(one("programs_courses", bridge)))


def catalogue_quality_report(universities: DataFrame, programs: DataFrame, courses: DataFrame,
                             bridge: DataFrame) -> DataFrame:
    """Per university id found in the catalogue: row counts and gaps.

    The bridge is first reduced to ``(university, program, course)`` counts, so every
    later join sees each key once however often it repeats.
    """
    triples = bridge.groupBy("university_id", "program", "course").agg(F.count(F.lit(1)).alias("n"))
    bridge_stats = triples.groupBy("university_id").agg(
        F.sum("n").alias("n_bridge_rows"),
        (F.sum("n") - F.count(F.lit(1))).alias("n_bridge_repeats"))
    described = courses.select("university_id", "course").distinct()
    undescribed = (triples.groupBy("university_id", "course").agg(F.sum("n").alias("n"))
                   .join(described, ["university_id", "course"], "left_anti")
                   .groupBy("university_id").agg(F.sum("n").alias("n_bridge_undescribed")))
    with_courses = triples.select("university_id", "program").distinct()
    empty_programs = (programs.join(with_courses, ["university_id", "program"], "left_anti")
                      .groupBy("university_id").agg(F.count(F.lit(1)).alias("n_programs_empty")))
    program_stats = programs.groupBy("university_id").agg(F.count(F.lit(1)).alias("n_programs"))
    course_stats = courses.groupBy("university_id").agg(
        F.count(F.lit(1)).alias("n_course_rows"),
        F.count_if(F.col("description") == "").alias("n_empty_descriptions"))
    metrics = ["n_programs", "n_course_rows", "n_bridge_rows", "n_bridge_repeats",
               "n_bridge_undescribed", "n_programs_empty", "n_empty_descriptions"]
    parts = [program_stats, course_stats, bridge_stats, undescribed, empty_programs]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    totals = stacked.groupBy("university_id").agg(
        *[F.coalesce(F.sum(m), F.lit(0)).cast("long").alias(m) for m in metrics])
    registered = universities.select(F.col("id").alias("university_id"), F.lit(True).alias("registered"))
    return (totals.join(registered, "university_id", "left")
            .select("university_id", F.coalesce("registered", F.lit(False)).alias("registered"), *metrics))


def mask_digits_rows(courses: DataFrame) -> DataFrame:
    """Every stored description with each ASCII digit replaced by ``X``."""
    from curricula.functions.text import mask_digits
    return courses.select("course", "program", "university_id", mask_digits(F.col("description")).alias("masked"))


# DuckDB statements of the same results, over views named after the stored tables.
LIST_PROGRAMS_SQL = """
SELECT p.university_id, u.university,
       CAST(row_number() OVER (PARTITION BY p.university_id ORDER BY p.seq, p.program) - 1 AS INTEGER) AS ordinal,
       p.program, p.grade
FROM programs_info p JOIN university_info u ON p.university_id = u.id
"""

LIST_COURSES_SQL = f"""
WITH lp AS ({LIST_PROGRAMS_SQL})
SELECT lp.university_id, lp.ordinal AS program_ordinal, lp.program,
       CAST(row_number() OVER (PARTITION BY b.university_id, b.program ORDER BY b.seq, b.course) - 1 AS INTEGER)
         AS course_ordinal,
       b.course
FROM programs_courses b JOIN lp ON b.university_id = lp.university_id AND b.program = lp.program
"""

RESOLVED_REQUESTS_SQL = f"""
WITH lp AS ({LIST_PROGRAMS_SQL}),
np AS (SELECT university_id, count(*) AS n FROM lp GROUP BY 1),
mc AS (SELECT lp.university_id, lp.ordinal, lp.program, count(b.course) AS m
       FROM lp LEFT JOIN programs_courses b ON b.university_id = lp.university_id AND b.program = lp.program
       GROUP BY 1, 2, 3),
r AS (SELECT r.request_id, r.university_id, r.program_ordinal, r.course_ordinals, u.university,
             coalesce(np.n, 0) AS n,
             CASE WHEN r.program_ordinal < 0 THEN r.program_ordinal + coalesce(np.n, 0)
                  ELSE r.program_ordinal END AS program_index
      FROM summary_requests r LEFT JOIN university_info u ON r.university_id = u.id
      LEFT JOIN np ON r.university_id = np.university_id),
r2 AS (SELECT r.*, mc.program, coalesce(mc.m, 0) AS m
       FROM r LEFT JOIN mc ON r.university_id = mc.university_id AND r.program_index = mc.ordinal)
SELECT r2.*,
  CASE WHEN university_id IS NULL OR program_ordinal IS NULL OR course_ordinals IS NULL THEN 'missing_field'
       WHEN university IS NULL THEN 'unknown_university'
       WHEN NOT (program_ordinal >= -n AND program_ordinal < n) THEN 'bad_program_ordinal'
       WHEN len(list_filter(course_ordinals, lambda x: x IS NULL OR x < -m OR x >= m)) > 0
         THEN 'bad_course_ordinal'
  END AS error
FROM r2
"""

VALIDATE_REQUESTS_SQL = f"""
WITH v AS ({RESOLVED_REQUESTS_SQL})
SELECT request_id, error,
       CAST(CASE WHEN error IS NULL THEN len(course_ordinals) ELSE 0 END AS INTEGER) AS n_courses
FROM v
"""

CONCAT_DESCRIPTIONS_SQL = """
SELECT university_id, course, string_agg(description || ' ', '' ORDER BY seq, program) AS description,
       count(*) AS n_rows
FROM courses_info GROUP BY university_id, course
"""

SELECT_COURSES_SQL = f"""
WITH v AS ({RESOLVED_REQUESTS_SQL}),
lc AS ({LIST_COURSES_SQL}),
d AS ({CONCAT_DESCRIPTIONS_SQL}),
e AS (SELECT v.request_id, v.university_id, v.university, v.program, v.program_index, v.m,
             CAST(g.i - 1 AS INTEGER) AS pos, v.course_ordinals[g.i] AS course_ordinal
      FROM v, LATERAL (SELECT unnest(range(1, len(v.course_ordinals) + 1)) AS i) g
      WHERE v.error IS NULL)
SELECT e.request_id, e.pos, e.university, e.program, e.course_ordinal, lc.course,
       coalesce(d.description, '') AS description
FROM e JOIN lc ON lc.university_id = e.university_id AND lc.program_ordinal = e.program_index
     AND lc.course_ordinal = CASE WHEN e.course_ordinal < 0 THEN e.course_ordinal + e.m ELSE e.course_ordinal END
LEFT JOIN d ON d.university_id = e.university_id AND d.course = lc.course
"""

COUNT_COURSES_SQL = "SELECT university_id, count(*) AS n_courses FROM courses_info GROUP BY 1"

FIRST_DESCRIPTION_SQL = """
SELECT b.university_id, b.course, arg_min(c.program, b.seq) AS program,
       arg_min(c.description, b.seq) AS description
FROM programs_courses b JOIN courses_info c
  ON b.course = c.course AND b.program = c.program AND b.university_id = c.university_id
GROUP BY 1, 2
"""

CATALOGUE_QUALITY_SQL = """
WITH ids AS (SELECT university_id FROM programs_info UNION SELECT university_id FROM courses_info
             UNION SELECT university_id FROM programs_courses),
p AS (SELECT university_id, count(*) AS n FROM programs_info GROUP BY 1),
c AS (SELECT university_id, count(*) AS n, count(*) FILTER (WHERE description = '') AS e
      FROM courses_info GROUP BY 1),
b AS (SELECT university_id, count(*) AS n, count(*) - count(DISTINCT (program, course)) AS r
      FROM programs_courses GROUP BY 1),
bu AS (SELECT b.university_id, count(*) AS n FROM programs_courses b
       WHERE NOT EXISTS (SELECT 1 FROM courses_info c WHERE c.course = b.course AND c.university_id = b.university_id)
       GROUP BY 1),
pe AS (SELECT p.university_id, count(*) AS n FROM programs_info p
       WHERE NOT EXISTS (SELECT 1 FROM programs_courses b WHERE b.program = p.program AND b.university_id = p.university_id)
       GROUP BY 1)
SELECT ids.university_id, ids.university_id IN (SELECT id FROM university_info) AS registered,
       coalesce(p.n, 0) AS n_programs, coalesce(c.n, 0) AS n_course_rows, coalesce(b.n, 0) AS n_bridge_rows,
       coalesce(b.r, 0) AS n_bridge_repeats, coalesce(bu.n, 0) AS n_bridge_undescribed,
       coalesce(pe.n, 0) AS n_programs_empty, coalesce(c.e, 0) AS n_empty_descriptions
FROM ids LEFT JOIN p USING (university_id) LEFT JOIN c USING (university_id) LEFT JOIN b USING (university_id)
LEFT JOIN bu USING (university_id) LEFT JOIN pe USING (university_id)
"""

SCAN_UNIVERSITY_SQL = """
SELECT 'programs_info' AS table_name, count(*) AS n_rows, count(DISTINCT program) AS n_programs
FROM programs_info WHERE university_id = 4
UNION ALL SELECT 'courses_info', count(*), count(DISTINCT program) FROM courses_info WHERE university_id = 4
UNION ALL SELECT 'programs_courses', count(*), count(DISTINCT program) FROM programs_courses WHERE university_id = 4
"""

MASK_DIGITS_SQL = """
SELECT course, program, university_id, regexp_replace(description, '[0-9]', 'X', 'g') AS masked FROM courses_info
"""

LIST_UNIVERSITIES_SQL = "SELECT id, university FROM university_info"
