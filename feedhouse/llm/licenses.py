"""Finding licence statements in texts.

Texts are read as lower-case words joined by single spaces, so punctuation and line breaks
don't matter.  Ordered rules, each a regular expression with a keyword, a label and a
priority, run over the texts that hold their keyword.  A detection inside a longer one of
the same or a higher priority is part of it and is suppressed: "apache license version 2 0"
is one statement, not also a mention of the Apache licence in general.

Everything is a column expression over one row; no text is moved.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.llm.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NOT_WORDS = "[\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"

# Phrases that are counted wherever they stand, with their labels
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

GAP = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"  # between the words of a lower-case text

# Label, keyword, and the names of the licence as regular expressions over normalised text.
# Every alternative of an expression holds the keyword at the start of a word.
LICENSES = (
    ("agpl-3.0", "affero", "(?:gnu )?affero general public licen[cs]e(?: as published by the free software foundation)?(?: either)?(?: version| v)? ?3(?: 0)?"),
    ("agpl-3.0", "agpl", "(?:gnu )?agpl(?: version)? ?v?3(?: 0)?"),
    ("agpl", "affero", "(?:gnu )?affero general public licen[cs]e"),
    ("gpl-3.0", "general public", "(?:gnu )?general public licen[cs]e(?: as published by the free software foundation)?(?: either)?(?: version| v)? ?3(?: 0)?"),
    ("gpl-2.0", "general public", "(?:gnu )?general public licen[cs]e(?: as published by the free software foundation)?(?: either)?(?: version| v)? ?2(?: 0)?"),
    ("gpl-3.0", "gpl", "(?:gnu )?gpl(?: version)? ?v?3(?: 0)?"),
    ("gpl-2.0", "gpl", "(?:gnu )?gpl(?: version)? ?v?2(?: 0)?"),
    ("gpl", "general public", "(?:gnu )?general public licen[cs]e"),
    ("lgpl-3.0", "lgpl", "(?:gnu )?lgpl(?: version)? ?v?3(?: 0)?"),
    ("lgpl-2.1", "lgpl", "(?:gnu )?lgpl(?: version)? ?v?2 1"),
    ("lgpl-3.0", "lesser", "(?:gnu )?lesser general public licen[cs]e(?: version| v)? ?3(?: 0)?"),
    ("lgpl-2.1", "lesser", "(?:gnu )?lesser general public licen[cs]e(?: version| v)? ?2 1"),
    ("lgpl", "lesser", "(?:gnu )?lesser general public licen[cs]e"),
    ("lgpl-2.0", "library general", "(?:gnu )?library general public licen[cs]e(?: version| v)?(?: ?2(?: 0)?)?"),
    ("gfdl", "documentation", "(?:gnu )?free documentation licen[cs]e(?: version| v)?(?: 1 [123])?"),
    ("apache-2.0", "apache", "apache(?: software)? licen[cs]e(?: version| v)? ?2(?: 0)?|apache 2(?: 0)?(?: licen[cs]e)?|www apache org licenses license 2 0"),
    ("apache-1.1", "apache", "apache(?: software)? licen[cs]e(?: version| v)? ?1 1"),
    ("cc-by-nc-nd-4.0", "cc by", "cc by nc nd(?: 4 0)?"),
    ("cc-by-nc-sa-4.0", "cc by", "cc by nc sa(?: 4 0)?"),
    ("cc-by-nc-4.0", "cc by", "cc by nc 4 0"),
    ("cc-by-nc-3.0", "cc by", "cc by nc 3 0"),
    ("cc-by-nc", "cc by", "cc by nc"),
    ("cc-by-nd-4.0", "cc by", "cc by nd(?: 4 0)?"),
    ("cc-by-sa-4.0", "cc by", "cc by sa 4 0"),
    ("cc-by-sa-3.0", "cc by", "cc by sa 3 0"),
    ("cc-by-sa", "cc by", "cc by sa"),
    ("cc-by-4.0", "cc by", "cc by 4 0"),
    ("cc-by-3.0", "cc by", "cc by 3 0"),
    ("cc0-1.0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("cc-by-nc-sa", "creative", "creative commons attribution non ?commercial share ?alike(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "creative", "creative commons attribution non ?commercial no ?deriv(?:ative)?s(?: [1-4] [05])?"),
    ("cc-by-nc", "creative", "creative commons attribution non ?commercial(?: [1-4] [05])?"),
    ("cc-by-sa", "creative", "creative commons attribution share ?alike(?: [1-4] [05])?"),
    ("cc-by-nd", "creative", "creative commons attribution no ?deriv(?:ative)?s(?: [1-4] [05])?"),
    ("cc-by", "creative", "creative commons attribution(?: [1-4] [05])?"),
    ("mit", "mit", "(?:the )?mit(?: x11)? licen[cs]e|mit licensed"),
    ("mit", "hereby granted", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "isc", "isc licen[cs]e"),
    ("bsd-2-clause", "bsd", "(?:bsd 2 clause|2 clause bsd|simplified bsd)(?: licen[cs]e)?"),
    ("bsd-2-clause", "freebsd", "freebsd(?: licen[cs]e)?"),
    ("bsd-3-clause", "bsd", "(?:bsd 3 clause|3 clause bsd|new bsd|revised bsd|modified bsd)(?: licen[cs]e)?"),
    ("bsd-4-clause", "bsd", "(?:bsd 4 clause|4 clause bsd|original bsd)(?: licen[cs]e)?"),
    ("bsd", "bsd", "bsd(?: style)? licen[cs]e"),
    ("bsd", "berkeley", "berkeley software distribution(?: style)? licen[cs]e"),
    ("mpl-2.0", "mozilla", "mozilla public licen[cs]e(?: version| v)? ?2(?: 0)?"),
    ("mpl-1.1", "mozilla", "mozilla public licen[cs]e(?: version| v)? ?1 1"),
    ("mpl", "mozilla", "mozilla public licen[cs]e"),
    ("epl-2.0", "eclipse", "eclipse public licen[cs]e(?: version| v)? ?2(?: 0)?"),
    ("epl-1.0", "eclipse", "eclipse public licen[cs]e(?: version| v)? ?1(?: 0)?"),
    ("cddl-1.0", "common development", "common development and distribution licen[cs]e(?: version)?(?: 1 [01])?"),
    ("artistic-2.0", "artistic", "artistic licen[cs]e(?: version)?(?: [12] 0)?"),
    ("bsl-1.0", "boost", "boost software licen[cs]e(?: version)?(?: 1 0)?"),
    ("zlib", "zlib", "zlib(?: libpng)? licen[cs]e"),
    ("unlicense", "unlicense", "(?:the )?unlicense|unlicense org"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("ofl-1.1", "open font", "(?:sil )?open font licen[cs]e(?: version)?(?: 1 1)?"),
    ("odbl-1.0", "open database", "open database licen[cs]e"),
    ("psf-2.0", "python", "python software foundation licen[cs]e"),
    ("eupl-1.2", "european union", "european union public licen[cs]e(?: version)?(?: 1 [12])?"),
    ("public-domain", "domain", "(?:released|placed|dedicated) (?:in|into|to) the public domain"),
    ("all-rights-reserved", "rights reserved", "all rights reserved"),
)

# Short names, which can be ordinary words, so they count only inside a statement
SHORT_NAMES = (
    ("gpl", "gpl", "(?:gnu )?gpl"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl"),
    ("lgpl-2.0", "lgpl", "(?:gnu )?lgpl(?: version)? ?v?2(?: 0)?"),
    ("agpl", "agpl", "(?:gnu )?agpl"),
    ("gfdl", "gfdl", "(?:gnu )?gfdl"),
    ("gfdl", "fdl", "(?:gnu )?fdl"),
    ("apache", "apache", "apache"),
    ("mit", "mit", "mit(?: x11)?"),
    ("mit", "expat", "expat"),
    ("bsd", "bsd", "bsd(?: style)?"),
    ("mpl", "mpl", "mpl"),
    ("mpl-2.0", "mpl", "mpl(?: version)? ?v?2(?: 0)?"),
    ("mpl-1.1", "mpl", "mpl(?: version)? ?v?1 1"),
    ("epl", "epl", "epl"),
    ("epl-2.0", "epl", "epl(?: version)? ?v?2(?: 0)?"),
    ("epl-1.0", "epl", "epl(?: version)? ?v?1(?: 0)?"),
    ("cddl", "cddl", "cddl"),
    ("eupl", "eupl", "eupl"),
    ("odbl-1.0", "odbl", "odbl"),
    ("ofl-1.1", "ofl", "(?:sil )?ofl"),
    ("bsl-1.0", "boost", "boost"),
    ("artistic", "artistic", "artistic"),
    ("psf-2.0", "psf", "psf"),
)

# Identifiers of the SPDX licence list; GNU's "-only" and "-or-later" belong to the statement
SPDX_IDS = """
0BSD AAL AFL-1.1 AFL-1.2 AFL-2.0 AFL-2.1 AFL-3.0 AGPL-1.0 AGPL-3.0 Apache-1.0 Apache-1.1 Apache-2.0 APL-1.0 APSL-1.0
APSL-1.1 APSL-1.2 APSL-2.0 Artistic-1.0 Artistic-1.0-Perl Artistic-1.0-cl8 Artistic-2.0 Beerware BlueOak-1.0.0 BSD-1-Clause
BSD-2-Clause BSD-2-Clause-Patent BSD-3-Clause BSD-3-Clause-Clear BSD-3-Clause-LBNL BSD-4-Clause BSD-4-Clause-UC BSL-1.0
BUSL-1.1 bzip2-1.0.6 CATOSL-1.1 CC-BY-1.0 CC-BY-2.0 CC-BY-2.5 CC-BY-3.0 CC-BY-4.0 CC-BY-NC-1.0 CC-BY-NC-2.0 CC-BY-NC-2.5
CC-BY-NC-3.0 CC-BY-NC-4.0 CC-BY-NC-ND-1.0 CC-BY-NC-ND-2.0 CC-BY-NC-ND-2.5 CC-BY-NC-ND-3.0 CC-BY-NC-ND-4.0 CC-BY-NC-SA-1.0
CC-BY-NC-SA-2.0 CC-BY-NC-SA-2.5 CC-BY-NC-SA-3.0 CC-BY-NC-SA-4.0 CC-BY-ND-1.0 CC-BY-ND-2.0 CC-BY-ND-2.5 CC-BY-ND-3.0
CC-BY-ND-4.0 CC-BY-SA-1.0 CC-BY-SA-2.0 CC-BY-SA-2.5 CC-BY-SA-3.0 CC-BY-SA-4.0 CC0-1.0 CDDL-1.0 CDDL-1.1 CDLA-Permissive-1.0
CDLA-Permissive-2.0 CDLA-Sharing-1.0 CECILL-1.0 CECILL-1.1 CECILL-2.0 CECILL-2.1 CECILL-B CECILL-C CERN-OHL-P-2.0
CERN-OHL-S-2.0 CERN-OHL-W-2.0 ClArtistic CPAL-1.0 CPL-1.0 CUA-OPL-1.0 curl ECL-1.0 ECL-2.0 EFL-1.0 EFL-2.0 Elastic-2.0
Entessa EPL-1.0 EPL-2.0 EUDatagrid EUPL-1.0 EUPL-1.1 EUPL-1.2 Fair Frameworx-1.0 FSFAP FTL GFDL-1.1 GFDL-1.2 GFDL-1.3 GPL-1.0
GPL-2.0 GPL-3.0 HPND ICU IJG ImageMagick Intel IPA IPL-1.0 ISC JSON LGPL-2.0 LGPL-2.1 LGPL-3.0 Libpng libtiff LiLiQ-P-1.1
LiLiQ-R-1.1 LPL-1.0 LPL-1.02 LPPL-1.0 LPPL-1.1 LPPL-1.2 LPPL-1.3a LPPL-1.3c MirOS MIT MIT-0 MIT-CMU Motosoto MPL-1.0 MPL-1.1
MPL-2.0 MPL-2.0-no-copyleft-exception MS-PL MS-RL MulanPSL-1.0 MulanPSL-2.0 Multics NASA-1.3 Naumen NCSA NGPL Nokia NPL-1.0
NPL-1.1 NPOSL-3.0 NTP OCLC-2.0 ODbL-1.0 ODC-By-1.0 OFL-1.0 OFL-1.1 OGL-UK-1.0 OGL-UK-2.0 OGL-UK-3.0 OGTSL OLDAP-2.8 OpenSSL
OSET-PL-2.1 OSL-1.0 OSL-2.0 OSL-2.1 OSL-3.0 PDDL-1.0 PHP-3.0 PHP-3.01 PostgreSQL PSF-2.0 Python-2.0 QPL-1.0 RPL-1.1 RPL-1.5
RPSL-1.0 RSCPL Ruby SGI-B-2.0 SimPL-2.0 SISSL Sleepycat SPL-1.0 SSPL-1.0 TCL UCL-1.0 Unicode-3.0 Unicode-DFS-2016 Unlicense
UPL-1.0 Vim VSL-1.0 W3C Watcom-1.0 WTFPL X11 Xnet Zlib ZPL-1.1 ZPL-2.0 ZPL-2.1
""".split()

UNDER = "(?:licen[cs]ed|released|distributed|available|published|provided|made available) under"
SUBJECT = "(?:subject to|covered by|governed by|in accordance with)"

# Ways to state a licence: priority (1 wins over 2), confidence, expression around the name
STATEMENTS = (
    (1, 1.0, "spdx license identifier (?:{name})(?: only| or later)?"),
    (1, 0.95, UNDER + "(?: the)?(?: terms of)?(?: the)? (?:{name})"),
    (1, 0.9, SUBJECT + "(?: the)?(?: terms of)?(?: the)? (?:{name})"),
    (2, 0.8, "licen[cs]e (?:is )?(?:{name})"),
)
ALONE = (2, 0.6, "(?:{name})")


def short_names() -> list[tuple[str, str, str]]:
    """SHORT_NAMES and the SPDX identifiers, as normalised text has them."""
    spdx = ((name.lower(), re.sub("[^a-z0-9]+", " ", name.lower())) for name in SPDX_IDS)
    return [*((label, words, words) for label, words in spdx), *SHORT_NAMES]


def rules() -> list[tuple[str, str, str, int, float]]:
    """Every way of stating every licence, in order: keyword, expression, label, priority,
    confidence.  An expression takes whole words and leaves the space after them."""
    stated = [(s, name) for s in STATEMENTS for name in (*LICENSES, *short_names())]
    return [
        (keyword, f" (?:{around.format(name=name)})(?= )", label, priority, confidence)
        for (priority, confidence, around), (label, keyword, name) in [*stated, *((ALONE, name) for name in LICENSES)]
    ]


def hints() -> list[str]:
    """Strings of which a text holds at least one if the name of a licence stands alone in it,
    except for names with "cc by".  Most names hold "licen"; others have a word of their
    keyword."""
    found = {"licen"}
    for _, keyword, name in LICENSES:
        needed = re.sub(r"\(\?:[^()]*\)\??", "", name).split("|")
        if keyword != "cc by" and not all("licen" in n for n in needed):
            found.add(max(keyword.split(), key=len))
    return sorted(h for h in found if not any(o in h for o in found - {h}))


def may_state(text: Column) -> Column:
    """Whether a phrase or rule can match; quick, and true for every text where one does.
    Short names need the opening of a statement, or "licen"."""
    low = F.lower(text)
    named = reduce(Column.__or__, (F.contains(low, F.lit(h)) for h in hints()))
    by = F.contains(low, F.lit("cc")) & low.rlike(f"cc{GAP}by")
    return named | by | low.rlike(f"{UNDER}|{SUBJECT}".replace(" ", GAP))


def _literal(values: list) -> Column:
    return F.array(*map(F.lit, values))


def phrase_places(words: Column) -> Column:
    """``(label, at)`` for each place where the words of a phrase stand."""

    def places(phrase: str, label: str) -> Column:
        first, *rest = phrase.split()

        def starts(word: Column, i: Column) -> Column:
            return reduce(lambda c, k: c & F.get(words, i + k[0]).eqNullSafe(k[1]), enumerate(rest, 1), word == first)

        marked = F.transform(words, lambda w, i: F.when(starts(w, i), i))
        return F.transform(F.filter(marked, lambda i: i.isNotNull()), lambda i: F.struct(F.lit(label).alias("label"), i.alias("at")))

    return F.concat(*(places(p, label) for p, label in PHRASES.items()))


def detections(text: Column) -> Column:
    """``(start, less_end, rule, label, confidence, priority)`` of every match of every rule
    whose keyword the text holds, by start, longer ones first."""
    names = ("number", "keyword", "pattern", "label", "priority", "confidence")
    columns = zip(*((number, *rule) for number, rule in enumerate(rules())))
    rule = F.arrays_zip(*(_literal(list(c)).alias(name) for name, c in zip(names, columns)))
    gated = F.filter(rule, lambda r: F.contains(text, F.concat(F.lit(" "), r["keyword"])))

    def matches(r: Column) -> Column:
        found = F.regexp_extract_all(text, r["pattern"], F.lit(0))
        between = F.split(text, r["pattern"])
        none = F.array().cast("array<struct<start:int,less_end:int>>")
        start = F.struct(F.lit(0).alias("at"), none.alias("spans"))

        def add(done: Column, pair: Column) -> Column:
            begin = done["at"] + F.length(pair["between"])
            end = begin + F.length(pair["found"])
            span = F.struct(begin.alias("start"), (-end).alias("less_end"))
            return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

        pairs = F.arrays_zip(found.alias("found"), F.slice(between, F.lit(1), F.size(found)).alias("between"))
        spans = F.aggregate(pairs, start, add, lambda done: done["spans"])
        return F.transform(spans, lambda s: F.struct(
            s["start"], s["less_end"], r["number"].alias("rule"), r["label"].alias("label"),
            r["confidence"].alias("confidence"), r["priority"].alias("priority")))

    return F.when(text.isNotNull(), F.sort_array(F.flatten(F.transform(gated, matches))))


def kept_labels(found: Column) -> Column:
    """``(labels, confidence)`` of the detections that no earlier one of the same or a higher
    priority contains.  In their order, a detection is contained if one before it ends at the
    same place or later."""
    start = F.struct(
        F.lit(0).alias("end_1"), F.lit(0).alias("end_2"),
        F.array().cast("array<string>").alias("labels"), F.lit(0.0).alias("confidence"),
    )

    def add(done: Column, d: Column) -> Column:
        end = -d["less_end"]
        inside = (done["end_1"] >= end) | ((d["priority"] == 2) & (done["end_2"] >= end))
        return F.struct(
            F.when(d["priority"] == 1, F.greatest(done["end_1"], end)).otherwise(done["end_1"]).alias("end_1"),
            F.greatest(done["end_2"], end).alias("end_2"),
            F.when(inside, done["labels"]).otherwise(F.array_union(done["labels"], F.array(d["label"]))).alias("labels"),
            F.when(inside, done["confidence"]).otherwise(F.greatest(done["confidence"], d["confidence"])).alias("confidence"),
        )

    return F.aggregate(found, start, add, lambda done: F.struct(done["labels"], done["confidence"]))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_words``, ``n_base`` (places of PHRASES),
    ``first_word`` and ``last_word`` (the smallest and largest word number, from 0, at which
    one starts; NULL without any), ``base_labels``, ``labels`` (those and the rules' own, all
    sorted and joined by commas) and ``score`` (the confidence of the surest detection, 1 for
    a phrase without one that is surer being 0.5).

    Words are runs of ASCII letters and digits and of all other characters; only A-Z are
    lower-cased.  A NULL text has no words.  Ids are passed through as they are.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    docs = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.array_remove(F.split(text, NOT_WORDS), "").alias("words"))
    joined = F.translate(F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" ")), UPPER, LOWER)
    docs = docs.select("id", F.size("words").cast("bigint").alias("n_words"), F.when(may_state(F.col("text")), joined).alias("joined"))
    docs = docs.withColumn("words", F.split(F.trim("joined"), " ")).withColumn("found", detections(F.col("joined")))
    docs = docs.withColumns({"places": phrase_places(F.col("words")), "kept": kept_labels(F.col("found"))})
    at, own = F.col("places")["at"], F.coalesce(F.col("kept")["labels"], F.array().cast("array<string>"))
    base = F.coalesce(F.array_distinct(F.col("places")["label"]), F.array().cast("array<string>"))
    return docs.select(
        F.col("id").alias(id_col),
        "n_words",
        F.coalesce(F.size("places"), F.lit(0)).cast("bigint").alias("n_base"),
        F.array_min(at).cast("bigint").alias("first_word"),
        F.array_max(at).cast("bigint").alias("last_word"),
        F.array_join(F.sort_array(base), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union(base, own)), ",").alias("labels"),
        F.greatest(F.coalesce(F.col("kept")["confidence"], F.lit(0.0)), F.when(F.size(base) > 0, 0.5).otherwise(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence statements of all documents."""
    return scan_licenses(read_table(spark, root, "documents"))
