"""Scanning texts for licences with ordered signature rules.

A text is first reduced to its words. Keywords decide which rules are tried at all, so most texts meet none. Each
rule is a regular expression over the words; a detection that lies within another one is dropped, and of equal
stretches the rule that stands first wins.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.llm.texts import ascii_lower

#: Everything but ASCII letters, digits and characters beyond ASCII parts words (after lower-casing A to Z).
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that name a licence wherever they stand, and its label.
BASE_PHRASES = [("under the mit license", "mit"), ("apache license version 2", "apache-2"), ("cc by nc", "cc-by-nc")]

#: Label, keyword with which a word of the text must begin (a version may be joined to it), and the ways in which the licence's name is written as words.
LICENSES = [
    ("mit", "mit", "mit(?: x11)?"),
    ("mit", "expat", "expat"),
    ("mit-0", "mit", "mit 0|mit no attribution"),
    ("apache-2", "apache", "apache(?: software)?(?: licen[sc]e)?(?: version| v)? ?2(?: 0)?"),
    ("apache-1.1", "apache", "apache(?: software)?(?: licen[sc]e)?(?: version| v)? ?1 1"),
    ("bsd-2-clause", "bsd", "(?:simplified bsd|bsd 2 clause|2 clause bsd)"),
    ("bsd-2-clause", "freebsd", "freebsd"),
    ("bsd-3-clause", "bsd", "(?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd)"),
    ("bsd-4-clause", "bsd", "(?:original bsd|bsd 4 clause|4 clause bsd)"),
    ("0bsd", "0bsd", "0bsd"),
    ("0bsd", "bsd", "bsd zero clause"),
    ("agpl-3", "affero", "(?:gnu )?affero general public(?: licen[sc]e)?(?: version| v)? ?3(?: 0)?"),
    ("agpl-1", "affero", "(?:gnu )?affero general public(?: licen[sc]e)?(?: version| v)? ?1(?: 0)?"),
    ("agpl-3", "agpl", "(?:gnu )?agpl(?: version)? ?v?3(?: 0)?"),
    ("agpl-1", "agpl", "(?:gnu )?agpl(?: version)? ?v?1(?: 0)?"),
    ("lgpl-3", "lesser", "(?:gnu )?lesser general public(?: licen[sc]e)?(?: version| v)? ?3(?: 0)?"),
    ("lgpl-2.1", "lesser", "(?:gnu )?lesser general public(?: licen[sc]e)?(?: version| v)? ?2 1"),
    ("lgpl-2.1", "lgpl", "(?:gnu )?lgpl(?: version)? ?v?2 1"),
    ("lgpl-3", "lgpl", "(?:gnu )?lgpl(?: version)? ?v?3(?: 0)?"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl(?:(?: version)? ?v?2(?: 0)?)?"),
    ("gfdl-1.3", "documentation", "(?:gnu )?free documentation(?: licen[sc]e)?(?: version| v)? ?1 3"),
    ("gfdl", "documentation", "(?:gnu )?free documentation(?: licen[sc]e)?(?:(?: version| v)? ?1 [12])?"),
    ("sspl-1", "server", "server side public(?: licen[sc]e)?(?:(?: version| v)? ?1(?: 0)?)?"),
    ("busl-1.1", "business", "business source(?: licen[sc]e)?(?:(?: version| v)? ?1 [01])?"),
    ("gpl-3", "general", "(?:gnu )?general public(?: licen[sc]e)?(?: version| v)? ?3(?: 0)?"),
    ("gpl-2", "general", "(?:gnu )?general public(?: licen[sc]e)?(?: version| v)? ?2(?: 0)?"),
    ("gpl-3", "gpl", "(?:gnu )?gpl(?: version)? ?v?3(?: 0)?"),
    ("gpl-2", "gpl", "(?:gnu )?gpl(?: version)? ?v?2(?: 0)?"),
    ("mpl-2", "mozilla", "mozilla public(?: licen[sc]e)?(?: version| v)? ?2(?: 0)?"),
    ("mpl-1.1", "mozilla", "mozilla public(?: licen[sc]e)?(?: version| v)? ?1 1"),
    ("mpl-2", "mpl", "mpl(?: version)? ?v? ?2(?: 0)?"),
    ("mpl-1.1", "mpl", "mpl(?: version)? ?v? ?1 1"),
    ("epl-2", "eclipse", "eclipse public(?: licen[sc]e)?(?: version| v)? ?2(?: 0)?"),
    ("epl-1", "eclipse", "eclipse public(?: licen[sc]e)?(?: version| v)? ?1(?: 0)?"),
    ("cddl-1", "cddl", "cddl(?: version)? ?v?1?(?: [01])?"),
    ("eupl-1.2", "eupl", "eupl(?: version)? ?v?(?:1 2)?"),
    ("isc", "isc", "isc"),
    ("zlib", "zlib", "zlib(?: libpng)?"),
    ("bsl-1", "boost", "boost software(?: licen[sc]e)?(?: version)? ?1?(?: 0)?"),
    ("artistic-2", "artistic", "artistic(?: licen[sc]e)?(?: version)? ?2(?: 0)?"),
    ("unlicense", "unlicense", "unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("postgresql", "postgresql", "postgresql"),
    ("python-2", "python", "python software foundation(?: licen[sc]e)?(?: version)? ?2?"),
    ("python-2", "psf", "psf(?: licen[sc]e)?(?: version)? ?2?"),
    ("ofl-1.1", "ofl", "(?:sil )?ofl(?: version)? ?(?:1 1)?"),
    ("ofl-1.1", "sil", "sil open font(?: licen[sc]e)?(?: version)? ?(?:1 1)?"),
    ("cc0", "cc0", "cc0(?: 1 0)?"),
    ("cc-by-nc-sa", "cc", "cc by nc sa(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "cc", "cc by nc nd(?: [1-4] [05])?"),
    ("cc-by-nc", "cc", "cc by nc(?: [1-4] [05])?"),
    ("cc-by-sa", "cc", "cc by sa(?: [1-4] [05])?"),
    ("cc-by-nd", "cc", "cc by nd(?: [1-4] [05])?"),
    ("cc-by", "cc", "cc by(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "commons", "creative commons attribution non ?commercial share ?alike(?: [1-4] [05])?(?: international)?"),
    ("cc-by-nc-nd", "commons", "creative commons attribution non ?commercial no ?deriv[a-z]*(?: [1-4] [05])?(?: international)?"),
    ("cc-by-nc", "commons", "creative commons attribution non ?commercial(?: [1-4] [05])?(?: international)?"),
    ("cc-by-sa", "commons", "creative commons attribution share ?alike(?: [1-4] [05])?(?: international)?"),
    ("cc-by-nd", "commons", "creative commons attribution no ?deriv[a-z]*(?: [1-4] [05])?(?: international)?"),
    ("cc-by", "commons", "creative commons attribution(?: [1-4] [05])?(?: international)?"),
    # Names without a version or kind; a name that has one is longer and wins.
    ("apache", "apache", "apache(?: software)?(?: licen[sc]e)?"),
    ("bsd", "bsd", "bsd"),
    ("lgpl", "general", "(?:gnu )?(?:lesser|library) general public licen[sc]e(?:(?: version| v)? ?2(?: 0)?)?"),
    ("gpl", "general", "(?:gnu )?general public licen[sc]e"),
    ("gpl", "gpl", "(?:gnu )?gpl"),
    ("mpl", "mozilla", "mozilla public licen[sc]e"),
    ("mpl", "mpl", "mpl"),
    ("epl", "eclipse", "eclipse public licen[sc]e"),
    ("agpl", "affero", "(?:gnu )?affero general public licen[sc]e"),
    ("agpl", "agpl", "(?:gnu )?agpl"),
    ("cc", "commons", "creative commons"),
]

#: What is said around a name, with how sure a detection is; the first stand before the others.
FORMS = [
    (1.0, "spdx licen[sc]e identifier (?:{0})"),
    (0.95, "(?:licen[sc]ed|released|distributed|available|published|provided) under (?:the )?(?:terms of )?(?:the |an? )?"
           "(?:{0})(?: licen[sc]e)?"),
    (0.9, "(?:subject to|governed by|covered by) (?:the )?(?:terms of )?(?:the )?(?:{0})(?: licen[sc]e)?"),
    # Plates, fees and numbers belong to licences of another sort.
    (0.85, "(?:{0}) licen[sc]es?(?! (?:plates?|fees?|numbers?|holders?) )"),
    (0.85, "(?:{0})(?= (?:and|or) (?:the )?(?:[^ ]+ ){{1,4}}licen[sc]es )"),
    (0.8, "licen[sc]e (?:is )?(?:the )?(?:{0})"),
]

#: Names that say "licence" themselves, often before a version, need nothing around them.
FULL_NAMES = [(label, keyword, 0.85, name.replace("(?: licen[sc]e)?", " licen[sc]e"))
              for label, keyword, name in LICENSES if "licen[sc]e" in name]

#: Names that can mean nothing else, by their version or their wording.
TELLING = re.compile(r"^(?:lgpl|gpl|agpl|mpl)-[0-9.]+$|^cc-by-")
CLEAR_NAMES = [(label, keyword, 0.75, name) for label, keyword, name in LICENSES if TELLING.match(label)]
CLEAR_NAMES += [("cc-by", "cc", 0.75, "cc by [1-4] [05]"), ("cc-by", "commons", 0.75, "creative commons attribution(?: [1-4] [05])?")]

#: Sentences of licence texts and notices that name no licence: label, keyword, sureness, expression.
NOTICES = [
    ("mit", "hereby", 0.9, "permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "purpose", 0.8, "permission to use copy modify and or distribute this software for any purpose"),
    ("bsd", "redistribution", 0.8, "redistribution and use in source and binary forms with or without modification"),
    ("gpl", "redistribute", 0.7, "this program is free software you can redistribute it and or modify it"),
    ("apache-2", "warranties", 0.8, "distributed on an as is basis without warranties or conditions of any kind"),
    ("zlib", "altered", 0.8, "altered source versions must be plainly marked as such"),
    ("zlib", "liable", 0.7, "in no event will the authors be held liable for any damages arising from the use of this software"),
    ("mit", "merchantability", 0.6, "the software is provided as is without warranty of any kind express or implied including but not "
                                    "limited to the warranties of merchantability"),
    ("mpl-2", "mozilla", 0.8, "this source code form is subject to the terms of the mozilla public licen[sc]e v 2 0"),
    ("unlicense", "unencumbered", 0.9, "this is free and unencumbered software released into the public domain"),
    ("public-domain", "domain", 0.7, "(?:released into|dedicated to|placed in|in) the public domain"),
    ("proprietary", "confidential", 0.7, "(?:proprietary and confidential|confidential and proprietary)"),
    ("all-rights-reserved", "reserved", 0.6, "all rights reserved"),
    ("all-rights-reserved", "reservados", 0.6, "todos los derechos reservados"),
    ("all-rights-reserved", "vorbehalten", 0.6, "alle rechte vorbehalten"),
    ("all-rights-reserved", "réservés", 0.6, "tous droits réservés"),
    ("copyright", "copyright", 0.5, "copyright (?:c )?(?:19|20)[0-9][0-9]"),
]

#: All rules in order of priority: label, keyword, sureness, expression.
RULES = [(label, keyword, sure, form.format(name)) for sure, form in FORMS for label, keyword, name in LICENSES]
RULES += FULL_NAMES + CLEAR_NAMES + NOTICES


def _detections(rule: Column, priority: Column) -> Column:
    """Where a rule's expression matches ``words``, as word positions."""
    def spaces(text: Column) -> Column:
        return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))

    pattern = F.concat(F.lit("(?<= )(?:"), rule.expression, F.lit(")(?= )"))
    matches, between = F.regexp_extract_all("words", pattern, F.lit(0)), F.split("words", pattern, F.lit(-1))
    start = F.struct(F.lit(-1).alias("at"), F.expr(
        "cast(array() as array<struct<start: int, end: int, priority: int, label: string, sure: double>>)").alias("found"))

    def step(state: Column, pair: Column) -> Column:
        first = state.at + spaces(pair.before)
        last = first + spaces(pair.match)
        return F.struct(last.alias("at"), F.array_append(state.found, F.struct(
            first.alias("start"), (last + 1).alias("end"), priority.alias("priority"), rule.label.alias("label"),
            rule.sure.alias("sure"))).alias("found"))

    pairs = F.zip_with(matches, F.slice(between, F.lit(1), F.size(matches)),
                       lambda m, b: F.struct(m.alias("match"), b.alias("before")))
    return F.aggregate(pairs, start, step, lambda state: state.found)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per document with the licences that its text names.

    Columns: ``doc_id``, ``n_words``, ``base`` (label and word position of every place of a base phrase),
    ``detections`` (those that no other one contains: ``start``, ``end``, ``priority``, ``label``, ``sure``), ``labels``
    (of both, sorted) and ``score`` (sureness of the surest, 1 for a base phrase, 0 for none). A null text counts as
    empty, repeated rows stay repeated, an empty table gives an empty result, and other columns are ignored.
    """
    words = F.trim(F.regexp_replace(ascii_lower(F.coalesce("text", F.lit(""))), _BETWEEN, " "))
    rows = docs.select("doc_id", F.concat(F.lit(" "), words, F.lit(" ")).alias("words"))
    rows = rows.withColumn("n_words", F.when(F.length("words") == 2, 0).otherwise(
        F.length("words") - F.length(F.replace("words", F.lit(" "), F.lit(""))) - 1).cast("long"))

    rules = F.array(*[F.struct(F.lit(i).alias("priority"), F.lit(label).alias("label"), F.lit(keyword).alias("keyword"),
                               F.lit(float(sure)).alias("sure"), F.lit(expression).alias("expression"))
                      for i, (label, keyword, sure, expression) in enumerate(RULES)])
    keywords = F.array(*[F.lit(k) for k in sorted({keyword for _, keyword, _, _ in RULES})])
    rows = rows.withColumn("present", F.filter(
        keywords, lambda k: F.contains(F.col("words"), F.concat(F.lit(" "), k))))
    rows = rows.withColumn("tried", F.when(F.size("present") > 0, F.filter(
        rules, lambda r: F.array_contains("present", r.keyword))))
    rows = rows.withColumn("found", F.array_sort(
        F.flatten(F.transform("tried", lambda r: _detections(r, r.priority))),
        lambda a, b: F.coalesce(*[F.when(x < y, -1).when(x > y, 1) for x, y in (
            (a.start, b.start), (b.end, a.end), (a.priority, b.priority))], F.lit(0))))

    # Sorted by start, the longest first, a detection lies within an earlier one if one of those ends no sooner.
    kind = rows.schema["found"].dataType.simpleString()
    outer = F.aggregate(
        "found", F.struct(F.lit(0).alias("end"), F.expr(f"cast(array() as {kind})").alias("kept")),
        lambda state, d: F.when(d.end > state.end, F.struct(d.end.alias("end"), F.array_append(state.kept, d).alias("kept")))
        .otherwise(state), lambda state: state.kept)
    rows = rows.withColumn("detections", F.coalesce(outer, F.expr(f"cast(array() as {kind})")))

    has_phrase = reduce(or_, [F.col("words").contains(f" {phrase} ") for phrase, _ in BASE_PHRASES])
    rows = rows.withColumn("split", F.when(has_phrase, F.split(F.trim("words"), " ")))
    places = F.concat(*[_places_of(phrase.split(), label) for phrase, label in BASE_PHRASES])
    rows = rows.withColumn("base", F.coalesce(F.when(F.col("split").isNotNull(), places), F.expr(
        "cast(array() as array<struct<start: int, label: string>>)")))
    named = F.array_union(F.transform("base", lambda b: b.label), F.transform("detections", lambda d: d.label))
    return rows.select(
        "doc_id", "n_words", "base", "detections", F.array_sort(F.array_distinct(named)).alias("labels"),
        F.when(F.size("base") > 0, 1.0).otherwise(
            F.coalesce(F.array_max(F.transform("detections", lambda d: d.sure)), F.lit(0.0))).alias("score"))


def _places_of(phrase: list[str], label: str) -> Column:
    """Every place in ``split`` where the words of a phrase stand one after another."""
    def here(i: Column) -> Column:
        found = F.get("split", i) == phrase[0]
        for k, word in enumerate(phrase[1:], 1):
            found = found & F.coalesce(F.get("split", i + k) == word, F.lit(False))
        return found

    starts = F.filter(F.sequence(F.lit(0), F.size("split") - 1), here)
    return F.transform(starts, lambda i: F.struct(i.alias("start"), F.lit(label).alias("label")))
