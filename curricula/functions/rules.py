"""Site rule lists, kept as data. Values must stay exactly as written and in this order:
replacements are literal, global and applied one after another."""

from __future__ import annotations

# University 1 course names: ordered (search, replacement) pairs, lower-casing
# happens between the symbol rules and the spelling rules.
ITU_COURSE_SYMBOL_RULES = [("&", "and"), ("\u00a0", ""), ("*", ""), ("7", ""), (",", ""), ("-", " ")]
ITU_COURSE_WORD_RULES = [
    ("second year project: ", ""), ("2nd yearproject: ", ""),
    ("globalization", "globalisation"), ("visualizing", "visualising"), ("mediaand", "media and"),
    ("anddesign", "and design"), ("co design", "co-design"), ("processes innovation", "process innovation"),
    (" dmd/b ddit", ""), (" gbi", ""), (" msc cs", ""), (" 15 ects", ""),
]

# Words that mark a University 1 curriculum cell as not a course (case-sensitive, tested
# before lower-casing).
ITU_CURRICULUM_BLOCKED = ["Elective", "Thesis", "Specialisation", "Bachelor Project", "Research Project"]

# University 1 catalogue cards in Danish are skipped.
ITU_DANISH_LANGUAGE = "LanguageDanish"

# University 1 course-page headings: sections kept, and headings that end a section.
ITU_KEEP_HEADINGS = ["Abstract", "Description", "Intended learning outcomes", "Learning activities"]
ITU_STOP_HEADINGS = ["Formal prerequisites", "Student Activity Budget", "Course literature", "Ordinary exam",
                     "Time and date", "Mandatory activities"]

# University 2 program grade by URL marker, tested in this order.
DTU_GRADE_MARKERS = [("/109/", "beng"), ("/108/", "bsc"), ("/112/", "msc")]

# University 2 course-page sections.
DTU_KEEP_HEADINGS = ["General course objectives", "Learning objectives", "Content"]
DTU_STOP_HEADINGS = ["Remarks", "CourseLiterature", "Last updated"]

# University 3 program-name qualifiers deleted after lower-casing, in order.
AU_PROGRAM_TAGS = ["(en)", "(da/en)", "(erasmus mundus)", "(herning)", "(eur-organic)", "(imabee)",
                   "(double-degree)", "(double degree)", "(msc in engineering)", ", msc", ", cand.merc."]

# University 3 programs whose study diagram is read in its first variant only.
AU_ONE_VARIANT_PROGRAMS = [
    "business intelligence", "finance", "marketing", "business-to-business marketing and purchasing",
    "information management", "commercial and retail management", "finance and international business",
    "innovation management and business development", "international business", "international business development",
    "international economic consulting", "management accounting and control", "operations and supply chain analytics",
    "strategic communication", "strategy, organisation and leadership", "intercultural studies"]

# University 3 programs left out of the catalogue, compared with the cleaned name, and the
# marker of programs taught only in Danish, tested on the lower-cased name.
AU_BLOCKED_PROGRAMS = ["public policy", "visual anthropology",
                       "international master of biodiversity ecology and evolution",
                       "economics and business administration"]
AU_DANISH_ONLY = "(only in danish)"

# University 3 study-diagram link names dropped before deduplication, exact and by substring.
AU_DIAGRAM_DROPPED = ["tlv", "profile", "master's thesis", "specialisation", "elective courses"]
AU_DIAGRAM_DROPPED_CONTAINING = ["master's thesis"]

# University 4 link texts (lower-cased) that are not single courses; straight and curly
# apostrophes are distinct entries.
KU_NOT_COURSE_TEXTS = [
    "see the course catalogue", "course catalog", "see the courses", "", "the course catalogue",
    "thesis 45 ects", "master thesis project", "master’s thesis 30 ects", "master's thesis",
    "master’s thesis", " ", "medicinal chemistry courses in the ucph course catalogue",
]
KU_CATALOGUE_ROOT = "https://kurser.ku.example/"
KU_COURSE_HOST_MARK = "kurser.ku"

# University 5 menu labels, in priority order, naming the course-table layout.
SDU_LAYOUTS = ["curriculum and course descriptions", "courses and timetable", "programme structure"]

# University 5 degree titles, ordered (search, replacement) pairs.
SDU_DEGREE_RULES = [
    (" in ", " "), ("bachelor of", "bsc"), ("master of science", "msc"), (" (ba int.)", ""),
    ("master of", "msc"), ("m.sc.", "msc"), ("msc.", "msc"), ("american studies", "ma american studies"),
    ("english studies", "ma english studies"), (" (msc)", ""),
]
SDU_DEGREE_PREFIXES = ["msc", "bsc", "ma "]

# University 5 course-page labels whose next block is description text.
SDU_TEXT_LABELS = ["description of outcome - skills", "aim and purpose", "description of outcome - knowledge",
                   "learning goals", "description of outcome - competences", "content"]

# University 3 boilerplate text nodes left out of course descriptions.
AU_DESCRIPTION_SKIPPED = ["Description of qualifications", "Contents", "Objectives of the course:",
                          "Competences and skills:", "Learning outcomes and competences:",
                          "At the end of the course the student will be able to:",
                          "The course will qualify the student to:"]

# University 6 program URLs: prefixes and path segments deleted in order, then word rules.
CBS_URL_DELETIONS = [
    "https://www.cbs.example/en/study/bachelor/", "https://www.cbs.example/uddannelse/kandidat/",
    "https://www.cbs.example/en/study/graduate/", "http://www.cbs.example/en/study/graduate/",
    "msc-in-business-language-and-culture/", "msc-in-economics-and-business-administration/",
    "economics-finance-and-accounting/", "organisation-and-innovation/", "marketing/", "global-business/",
    "candsoc-msc-in-social-science/", "sino-danish-centre/",
]
CBS_URL_WORD_RULES = [("master", "msc"), ("-", " "), (" in ", " ")]

# University 6 credit marks deleted from course names after lower-casing.
CBS_CREDIT_MARKS = ["(15 ects)", "(7.5 ects)", "(7.5)"]

# University 6 regulation-table course names that are placeholders, not courses. The
# last two entries are kept apart here; written without a comma between them they would
# fuse into one name that blocks neither.
CBS_PLACEHOLDER_COURSES = ["", "elective 1", "elective 2", "master's thesis", "master's thesis defence",
                           "master’s thesis", "electives / exchange / academic internship (30 ects)"]

# University 6 programs whose courses are inline blocks on the program page (read after
# every other program), and the one program whose own page holds its course table.
CBS_INLINE_PROGRAMS = ["bsc business language and culture", "bsc business administration and digital management",
                       "bsc business administration and service management",
                       "bsc business administration and sociology", "bsc international business",
                       "bsc international business and politics", "bsc international shipping and trade"]
CBS_DIRECT_TABLE_PROGRAM = "bsc business asian language and culture international business asia"

# University 6 label cells whose next value cell is description text.
CBS_TEXT_LABELS = ["course content, structure and pedagogical approach", "learning objectives"]

# University 2 course pages live at this prefix followed by the course code.
DTU_COURSE_URL_PREFIX = "https://kurser.dtu.example/course/"

# University 6 inline course blocks: nodes skipped, and the node that ends a block.
CBS_INLINE_SKIP = "Learning Objectives"
CBS_INLINE_STOP = "ECTS"
CBS_INLINE_DROPPED = ["electives"]

# University 4 link that names a program's specialisations.
KU_SPECIALISATION_TEXT = "Specialisations"
KU_SPECIALISATION_URL_MARK = "specialisation"

# University 1 URL markers of a program's grade.
ITU_GRADE_MARKERS = [("msc-program", "msc"), ("bsc-program", "bsc")]
