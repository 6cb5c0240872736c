"""License detection by ordered signature rules, in Spark's own functions only.

A text is reduced to its words.  A keyword decides which rules are worth trying; each match becomes an
interval of words; an interval inside one of a stronger rule is suppressed."""

from __future__ import annotations

from itertools import groupby
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmap.llm.license_signatures import BODIES, HEADERS, TITLES
from trailmap.sources.tables import read_table

#: Everything between two words: ASCII other than digits and letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Marks of a match's first and last word; no word contains them.
FIRST, LAST = "\x01", "\x02"


class Rule(NamedTuple):
    label: str
    keyword: str
    pattern: str
    priority: int  # 0 to BASE
    strength: float


#: Phrases that always count, wherever their words stand in a row.
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}

#: License, the words one of which its name cannot do without, and the forms of its name.
LICENSES = [
    ("0bsd", "0bsd", "0bsd"),
    ("afl-3.0", "academic", "academic free license(?: (?:version|v))? 3 0"),
    ("agpl-3.0", "affero", "gnu affero general public license(?: (?:version|v))? 3(?: 0)?"),
    ("agpl-3.0", "agpl", "(?:gnu )?agpl ?v? ?3(?: 0)?"),
    ("apache-1.1", "apache", "apache(?: software)?(?: license)?(?: (?:version|v))? 1 1"),
    ("apache-2.0", "apache", "apache(?: software)?(?: license)?(?: (?:version|v))? 2(?: 0)?"),
    ("artistic-2.0", "artistic", "artistic(?: license)? 2 0"),
    ("bsd-2-clause", "bsd", "(?:bsd 2 clause|(?:simplified|freebsd|2 clause|two clause) bsd)"),
    ("bsd-3-clause", "bsd", "(?:bsd 3 clause|(?:new|modified|revised|3 clause|three clause) bsd)"),
    ("bsd-4-clause", "bsd", "(?:bsd 4 clause|(?:original|4 clause|four clause) bsd)"),
    ("bsl-1.0", "boost", "boost software license(?: (?:version|v))?(?: 1 0)?"),
    ("bsl-1.1", "business", "business source license(?: (?:version|v))?(?: 1 1)?"),
    ("cc-by-4.0", "attribution", "creative commons attribution(?: (?:version|v))? 4 0"),
    ("cc-by-nc-4.0", "noncommercial", "creative commons attribution noncommercial(?: 4 0)?"),
    ("cc-by-nc-4.0", "nc", "cc by nc(?: 4 0)?"),
    ("cc-by-nc-sa-4.0", "nc", "cc by nc sa(?: 4 0)?"),
    ("cc-by-nd-4.0", "nd", "cc by nd(?: 4 0)?"),
    ("cc-by-sa-3.0", "sa", "cc by sa 3 0"),
    ("cc-by-sa-4.0", "sa", "cc by sa(?: 4 0)?"),
    ("cc-by-sa-4.0", "sharealike", "creative commons attribution sharealike(?: 4 0)?"),
    ("cc0-1.0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("cddl-1.0", "cddl", "cddl(?: (?:version|v))?(?: 1 0)?"),
    ("cddl-1.0", "distribution", "common development and distribution license"),
    ("cecill-2.1", "cecill", "cecill(?: (?:version|v))?(?: 2 1)?"),
    ("epl-1.0", "eclipse", "eclipse public license(?: (?:version|v))? 1 0"),
    ("epl-2.0", "eclipse", "eclipse public license(?: (?:version|v))? 2(?: 0)?"),
    ("eupl-1.2", "eupl", "eupl(?: (?:version|v))?(?: 1 2)?"),
    ("gfdl-1.3", "documentation", "gnu free documentation license(?: (?:version|v))?(?: 1 3)?"),
    ("gpl-2.0", "general", "(?:gnu )?general public license(?: (?:version|v))? 2(?: 0)?"),
    ("gpl-2.0", "gpl", "(?:gnu )?gpl ?(?:version |v)?2(?: 0)?"),
    ("gpl-3.0", "general", "(?:gnu )?general public license(?: (?:version|v))? 3(?: 0)?"),
    ("gpl-3.0", "gpl", "(?:gnu )?gpl ?(?:version |v)?3(?: 0)?"),
    ("isc", "isc", "isc"),
    ("lgpl-2.1", "lesser", "(?:gnu )?lesser general public license(?: (?:version|v))? 2 1"),
    ("lgpl-2.1", "lgpl", "(?:gnu )?lgpl ?(?:version |v)?2 1"),
    ("lgpl-3.0", "lesser", "(?:gnu )?lesser general public license(?: (?:version|v))? 3(?: 0)?"),
    ("lgpl-3.0", "lgpl", "(?:gnu )?lgpl ?(?:version |v)?3(?: 0)?"),
    ("mit", "mit", "(?:mit|x11 mit|mit x11)"),
    ("mpl-1.1", "mozilla", "mozilla public license(?: (?:version|v))? 1 1"),
    ("mpl-2.0", "mozilla", "mozilla public license(?: (?:version|v))? 2(?: 0)?"),
    ("ms-pl", "microsoft", "microsoft public license"),
    ("odbl-1.0", "database", "open (?:data commons open )?database license"),
    ("ofl-1.1", "font", "(?:sil )?open font license(?: (?:version|v))?(?: 1 1)?"),
    ("openssl", "openssl", "openssl"),
    ("postgresql", "postgresql", "postgresql"),
    ("psf-2.0", "python", "python software foundation(?: license)?(?: (?:version|v))?(?: 2)?"),
    ("unlicense", "unlicense", "(?:the )?unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("zlib", "zlib", "(?:zlib libpng|zlib)"),
]

#: Keywords that a version may follow without a space, as in GPLv2.
JOINED = frozenset(["agpl", "gpl", "lgpl"])

#: How a text refers to a license, strongest first: priority, strength, form.
FORMS = [
    (5, 1.0, "spdx license identifier {}"),
    (4, 0.95, "(?:licensed|released|distributed|available|published|provided) under (?:the )?(?:terms of (?:the )?)?{}(?: license)?"),
    (3, 0.9, "(?:subject to|governed by|covered by) (?:the )?(?:terms of (?:the )?)?{}(?: license)?"),
    (2, 0.8, "licen[cs]e (?:is )?{}"),
    (1, 0.7, "(?:the )?{} licen[cs]e"),
]

#: Notices that name no license.
NOTICES = [
    Rule("copyright", "copyright", "copyright(?: c)? (?:19|20)[0-9]{2}", 1, 0.4),
    Rule("no-warranty", "warranty", "without warranty of any kind", 1, 0.5),
    Rule("no-warranty", "warranties", "without warranties or conditions of any kind", 1, 0.5),
    Rule("public-domain", "domain", "(?:in|into|to) the public domain", 1, 0.6),
    Rule("proprietary", "proprietary", "(?:proprietary and confidential|confidential and proprietary)", 1, 0.6),
]

BASE = 9  # priority of the phrases; they neither suppress nor get suppressed

#: Signatures, strongest first: priority, strength, signatures.
SIGNATURES = [(7, 1.0, BODIES), (6, 0.95, HEADERS), (0, 0.6, TITLES)]
VERSION = "(?: version)? (?:v ?)?"

RULES = [
    *[Rule(label, words.split()[0], words, BASE, 0.5) for label, words in PHRASES.items()],
    *[Rule(n, word, form.format(name), p, s) for n, word, name in LICENSES for p, s, form in FORMS],
    *[Rule(n, word, wording.replace("@", VERSION), p, s) for p, s, own in SIGNATURES for n, word, wording in own],
    *NOTICES,
]


def words_text(text: str | Column = "text") -> Column:
    """The lower-case words of a text, each with a space before it, and a last space."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    plain = F.regexp_replace(F.translate(text, ascii_uppercase, ascii_lowercase), BETWEEN_WORDS, " ")
    return F.concat(F.lit(" "), F.trim(plain), F.lit(" "))


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _matches(words: Column, rule: Column) -> Column:
    """Every match of a rule as an interval of word numbers, end excluded.

    A match is marked at its first and last word, and the marked words tell their own numbers, so
    the time grows with the text alone."""
    marked = F.regexp_replace(words, rule["pattern"], F.lit(f" {FIRST}$1{LAST}"))

    def places(numbered: Column) -> Column:
        starts = F.filter(numbered, lambda w: F.startswith(w["word"], F.lit(FIRST)))
        ends = F.filter(numbered, lambda w: F.endswith(w["word"], F.lit(LAST)))
        return F.zip_with(
            starts,
            ends,
            lambda first, last: F.struct(
                first["at"].alias("start"),
                (-last["at"] - 1).alias("before_end"),
                (-rule["priority"]).alias("rank"),
                rule["label"].alias("label"),
                rule["strength"].alias("strength"),
            ),
        )

    def numbered(text: Column) -> Column:
        return F.transform(F.split(F.trim(text), " "), lambda w, i: F.struct(w.alias("word"), i.alias("at")))

    # one-element arrays name a value, so that it is computed once
    hits = F.filter(F.array(marked), lambda text: F.contains(text, F.lit(FIRST)))
    return F.flatten(F.transform(F.transform(hits, numbered), places))


def _extent(d: Column) -> Column:
    """Orders detections by their end, then by an earlier start, then by priority."""
    return F.struct((-d["before_end"]).alias("end"), (-d["start"]).alias("before_start"), (-d["rank"]).alias("priority"))


def _farthest(detections: Column) -> Column:
    """For each detection, and each priority from 0, the greatest extent among those of at least this
    priority up to it; detections are ordered by start, longer and stronger ones first.

    Each step of the running maximum looks twice as far back, so a text needs few steps."""
    own = F.transform(
        detections,
        lambda d: F.transform(F.sequence(F.lit(0), F.lit(BASE - 1)), lambda p: F.when(-d["rank"] >= p, _extent(d))),
    )

    def look_back(reach: Column, step: Column) -> Column:
        def farther(most: Column, i: Column) -> Column:
            before = F.coalesce(F.get(reach, i - step), most)
            return F.zip_with(most, before, lambda a, b: F.greatest(a, b))

        return F.transform(reach, farther)

    doublings = F.sequence(F.lit(0), F.log2(F.greatest(F.size(detections), F.lit(1))).cast("int"))
    return F.aggregate(F.transform(doublings, lambda n: F.pow(F.lit(2), n).cast("int")), own, look_back)


def _not_contained(detections: Column) -> Column:
    """Those that no stronger, and no longer equally strong, detection contains."""

    def kept(d: Column, most: Column) -> Column:
        return F.when(F.get(most, -d["rank"]) <= _extent(d), d)

    return F.filter(F.zip_with(detections, _farthest(detections), kept), lambda d: d.isNotNull())


def required_text(keyword: str) -> str:
    """What the words of a text must contain for a rule with this keyword to match."""
    return f" {keyword}" if keyword in JOINED else f" {keyword} "


def _rules_by_keyword(rules: list[Rule]) -> Column:
    groups = []
    for keyword, own in groupby(sorted(rules, key=lambda r: r.keyword), key=lambda r: r.keyword):
        tried = [
            F.struct(
                F.lit(r.label).alias("label"),
                F.lit(f" ({r.pattern})(?= )").alias("pattern"),
                F.lit(r.priority).alias("priority"),
                F.lit(r.strength).alias("strength"),
            )
            for r in own
        ]
        groups.append(F.struct(F.lit(required_text(keyword)).alias("keyword"), F.array(*tried).alias("rules")))
    return F.array(*groups)


def detect_licenses(docs: DataFrame, rules: list[Rule] = RULES, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words`` and ``detections``, an array of ``label, start, end, priority,
    strength`` with word numbers from 0.

    A detection is left out if a stronger rule's, or a longer one of an equally strong
    rule, contains it; base phrases are never left out and suppress nothing.  Null and empty texts
    have no words and no detections.  Existing columns of the two names are replaced.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("n_words", "detections")]
    worded = docs.select(*others, words_text(text).alias("__words"))
    words = F.col("__words")
    tried = F.filter(_rules_by_keyword(rules), lambda g: F.contains(words, g["keyword"]))
    found = F.flatten(
        F.transform(tried, lambda g: F.flatten(F.transform(g["rules"], lambda rule: _matches(words, rule))))
    )
    matched = worded.select(
        *others,
        F.when(words == "  ", 0).otherwise(_spaces(words) - 1).cast("long").alias("n_words"),
        found.alias("__found"),
    )

    ranked = matched.select(
        *others,
        "n_words",
        F.filter("__found", lambda d: d["rank"] == -BASE).alias("__base"),
        F.array_sort(F.filter("__found", lambda d: d["rank"] != -BASE)).alias("__ranked"),
    )
    detections = F.transform(
        F.concat("__base", _not_contained(F.col("__ranked"))),
        lambda d: F.struct(
            d["label"].alias("label"),
            d["start"].alias("start"),
            (-d["before_end"]).alias("end"),
            (-d["rank"]).alias("priority"),
            d["strength"].alias("strength"),
        ),
    )
    return ranked.select(*others, "n_words", detections.alias("detections"))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """License notices of every document: where the base phrases stand, and all labels found."""
    found = detect_licenses(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    base = F.filter("detections", lambda d: d["priority"] == BASE)

    def joined(detections: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(detections, lambda d: d["label"]))), ",")

    starts = F.transform(base, lambda d: d["start"].cast("long"))
    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.col("detections")).alias("labels"),
        F.coalesce(F.array_max(F.transform("detections", lambda d: d["strength"])), F.lit(0.0)).alias("score"),
    )
