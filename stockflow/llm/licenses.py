"""Finds licence notices in texts by ordered signature rules.

A rule is a pattern over a text's words, lower-cased and joined by single
spaces.  Rules are built from licence names and from the wordings that notices
put around a name.  A cheap search for a few stems decides whether a text is
looked at, and each rule runs only where one of its keywords stands.  Of
overlapping finds the wider one wins, and of equal ones the earlier rule's.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.quality import let

SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Put before the first word of a find; no word holds it.
MARK = "\x01"

#: Every notice holds one of these in lower case, whatever parts its words.
STEMS = ["licen", "gpl", "gfdl", "wtfpl", "cc0", "commons", "spdx", "copyright", "domain", "hereby", "redistribut", "warranty",
         "reserved", "plainly", "reproduced"]
#: The two-letter name that notices without such a stem begin with.
CC = r"(?i)(?<![0-9a-z])cc[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+(?:by|zero|attribution)"

#: Phrases that always count, with their labels.
BASE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


@dataclass(frozen=True)
class Name:
    """``pattern`` names a licence; one of ``keywords`` is in every match.  ``clear`` names need no wording around them."""

    label: str
    keywords: tuple[str, ...]
    pattern: str
    clear: bool = False


V = r"(?: version| v)?"
PUBLIC = r"(?:general )?public licen[cs]e"
COMMONS = r"(?:cc|creative commons)"

#: Specific names stand before general ones.
NAMES = [
    Name("agpl-3", ("agpl", "affero"), rf"(?:(?:gnu )?affero {PUBLIC}|(?:gnu )?agpl){V} ?v?3(?: 0)?", True),
    Name("agpl", ("agpl", "affero"), rf"(?:(?:gnu )?affero {PUBLIC}|(?:gnu )?agpl)", True),
    Name("lgpl-3", ("lgpl", "lesser"), rf"(?:(?:gnu )?lesser {PUBLIC}|(?:gnu )?lgpl){V} ?v?3(?: 0)?", True),
    Name("lgpl-2.1", ("lgpl", "lesser"), rf"(?:(?:gnu )?lesser {PUBLIC}|(?:gnu )?lgpl){V} ?v?2 1", True),
    Name("lgpl-2", ("lgpl", "library"), rf"(?:(?:gnu )?library {PUBLIC}|(?:gnu )?lgpl){V} ?v?2(?: 0)?", True),
    Name("lgpl", ("lgpl", "lesser"), rf"(?:(?:gnu )?lesser {PUBLIC}|(?:gnu )?lgpl)", True),
    Name("gpl-3", ("gpl", "general public"), rf"(?:(?:gnu )?general public licen[cs]e|(?:gnu )?gpl){V} ?v?3(?: 0)?", True),
    Name("gpl-2", ("gpl", "general public"), rf"(?:(?:gnu )?general public licen[cs]e|(?:gnu )?gpl){V} ?v?2(?: 0)?", True),
    Name("gpl-1", ("gpl", "general public"), rf"(?:(?:gnu )?general public licen[cs]e|(?:gnu )?gpl){V} ?v?1(?: 0)?", True),
    Name("gpl", ("gpl", "general public"), r"(?:gnu general public licen[cs]e|gnu gpl|gpl)", True),
    Name("gfdl-1.3", ("gfdl", "free documentation"), rf"(?:gnu )?(?:free documentation licen[cs]e|gfdl){V} 1 3", True),
    Name("gfdl", ("gfdl", "free documentation"), r"(?:gnu )?(?:free documentation licen[cs]e|gfdl)", True),
    Name("apache-2", ("apache",), rf"apache(?: software)?(?: licen[cs]e)?{V} 2(?: 0)?"),
    Name("apache-1.1", ("apache",), rf"apache(?: software)?(?: licen[cs]e)?{V} 1 1"),
    Name("apache-1", ("apache",), rf"apache(?: software)?(?: licen[cs]e)?{V} 1(?: 0)?"),
    Name("apache", ("apache",), r"apache(?: software)?"),
    Name("mit-0", ("mit",), r"mit (?:0|no attribution)"),
    Name("mit", ("mit", "expat"), r"(?:mit|expat|mit x11|x11 mit)"),
    Name("x11", ("x11",), r"x11"),
    Name("isc", ("isc",), r"isc"),
    Name("bsd-4", ("bsd",), r"(?:bsd 4 clause|4 clause bsd|four clause bsd|original bsd)"),
    Name("bsd-3", ("bsd",), r"(?:bsd 3 clause|3 clause bsd|three clause bsd|new bsd|modified bsd|revised bsd)"),
    Name("bsd-2", ("bsd",), r"(?:bsd 2 clause|2 clause bsd|two clause bsd|simplified bsd|freebsd)"),
    Name("0bsd", ("0bsd", "zero clause"), r"(?:0bsd|(?:bsd )?zero clause(?: bsd)?)"),
    Name("bsd", ("bsd",), r"(?:bsd|bsd style|berkeley software distribution)"),
    Name("mpl-2", ("mpl", "mozilla"), rf"(?:mozilla public(?: licen[cs]e)?|mpl){V} 2(?: 0)?"),
    Name("mpl-1.1", ("mpl", "mozilla"), rf"(?:mozilla public(?: licen[cs]e)?|mpl){V} 1 1"),
    Name("mpl", ("mpl", "mozilla"), r"(?:mozilla public|mpl)"),
    Name("epl-2", ("epl", "eclipse"), rf"(?:eclipse public(?: licen[cs]e)?|epl){V} 2(?: 0)?"),
    Name("epl-1", ("epl", "eclipse"), rf"(?:eclipse public(?: licen[cs]e)?|epl){V} 1(?: 0)?"),
    Name("edl", ("eclipse distribution",), r"eclipse distribution"),
    Name("cddl-1.1", ("cddl", "common development"), rf"(?:common development and distribution(?: licen[cs]e)?|cddl){V} 1 1"),
    Name("cddl-1", ("cddl", "common development"), rf"(?:common development and distribution(?: licen[cs]e)?|cddl){V}(?: 1(?: 0)?)?"),
    Name("cpl-1", ("cpl", "common public"), rf"(?:common public(?: licen[cs]e)?|cpl){V}(?: 1(?: 0)?)?"),
    Name("eupl-1.2", ("eupl", "european union"), rf"(?:european union public(?: licen[cs]e)?|eupl){V} 1 2"),
    Name("eupl", ("eupl", "european union"), r"(?:european union public|eupl)"),
    Name("artistic-2", ("artistic",), rf"(?:perl )?artistic(?: licen[cs]e)?{V} 2(?: 0)?"),
    Name("artistic", ("artistic",), r"(?:perl )?artistic"),
    Name("boost-1", ("boost", "bsl 1"), rf"(?:boost software(?: licen[cs]e)?{V}(?: 1(?: 0)?)?|bsl 1 0)"),
    Name("bsl-1.1", ("business source", "busl"), rf"(?:business source(?: licen[cs]e)?|busl){V}(?: 1 1)?"),
    Name("sspl-1", ("sspl", "server side"), rf"(?:server side public(?: licen[cs]e)?|sspl){V}(?: 1(?: 0)?)?"),
    Name("elastic-2", ("elastic",), rf"elastic(?: licen[cs]e)?{V}(?: 2(?: 0)?)?"),
    Name("zlib", ("zlib",), r"zlib(?: libpng)?"),
    Name("libpng", ("libpng",), r"libpng"),
    Name("openssl", ("openssl",), r"openssl"),
    Name("python-2", ("python", "psf"), rf"(?:python software foundation|python|psf)(?: licen[cs]e)?{V}(?: 2(?: 0)?)?"),
    Name("php-3", ("php",), rf"php(?: licen[cs]e)?{V}(?: 3(?: 01?)?)?"),
    Name("ruby", ("ruby",), r"ruby"),
    Name("postgresql", ("postgresql",), r"postgresql"),
    Name("unicode", ("unicode",), r"unicode(?: data files)?"),
    Name("unlicense", ("unlicense",), r"(?:the )?unlicense", True),
    Name("wtfpl", ("wtfpl", "what the"), r"(?:wtfpl|do what the [a-z]+ you want to public licen[cs]e)", True),
    Name("beerware", ("beerware", "beer ware"), r"beer ?ware"),
    Name("ofl-1.1", ("ofl", "open font"), rf"(?:sil )?(?:open font(?: licen[cs]e)?|ofl){V}(?: 1 1)?"),
    Name("odbl-1", ("odbl", "open database"), rf"(?:open database(?: licen[cs]e)?|odbl){V}(?: 1(?: 0)?)?"),
    Name("odc-by-1", ("odc by", "open data commons attribution"), rf"(?:open data commons attribution(?: licen[cs]e)?|odc by){V}(?: 1(?: 0)?)?"),
    Name("pddl-1", ("pddl", "public domain dedication and"), r"(?:public domain dedication and|pddl)"),
    Name("ogl-uk-3", ("open government",), rf"open government(?: licen[cs]e)?{V}(?: 3(?: 0)?)?"),
    Name("ms-pl", ("ms pl", "microsoft public"), r"(?:microsoft public|ms pl)"),
    Name("ms-rl", ("ms rl", "microsoft reciprocal"), r"(?:microsoft reciprocal|ms rl)"),
    Name("ecl-2", ("educational community",), rf"educational community(?: licen[cs]e)?{V}(?: 2(?: 0)?)?"),
    Name("afl-3", ("academic free",), rf"academic free(?: licen[cs]e)?{V}(?: 3(?: 0)?)?"),
    Name("cecill", ("cecill",), r"cecill(?: [abc])?(?: 2 1)?"),
    Name("openrail-m", ("openrail", "open rail"), r"(?:bigscience |creativeml )?open ?rail(?: m)?"),
    Name("llama-community", ("llama",), r"llama(?: [0-9])?(?: [0-9])? community"),
    Name("cc0-1", ("cc0", "cc zero", "commons zero"), rf"(?:cc0|cc zero|creative commons zero){V}(?: 1(?: 0)?)?", True),
    Name("cc-by-nc-nd", ("by nc nd", "noncommercial noderiv"), rf"{COMMONS} (?:by nc nd|attribution noncommercial noderiv(?:s|atives))(?: [1-4] [05])?", True),
    Name("cc-by-nc-sa", ("by nc sa", "noncommercial sharealike"), rf"{COMMONS} (?:by nc sa|attribution noncommercial sharealike)(?: [1-4] [05])?", True),
    Name("cc-by-nc", ("by nc", "attribution noncommercial"), rf"{COMMONS} (?:by nc|attribution noncommercial)(?: [1-4] [05])?", True),
    Name("cc-by-nd", ("by nd", "attribution noderiv"), rf"{COMMONS} (?:by nd|attribution noderiv(?:s|atives))(?: [1-4] [05])?", True),
    Name("cc-by-sa", ("by sa", "attribution sharealike", "attribution share alike"), rf"{COMMONS} (?:by sa|attribution share ?alike)(?: [1-4] [05])?", True),
    Name("cc-by", ("cc by", "cc attribution", "commons attribution", "commons by"), rf"{COMMONS} (?:by|attribution)(?: [1-4] [05])?", True),
    Name("cc", ("creative commons",), r"creative commons"),
]

#: Wordings around a name with the certainty that they give, the surest first.
WORDINGS = [
    (r"spdx license identifier {name}", 1.0),
    (r"licen[cs]ed under(?: the)?(?: terms of)?(?: the)? {name}(?: licen[cs]e)?", 0.95),
    (r"(?:released|distributed|published|available|provided|covered) under(?: the)?(?: terms of)?(?: the)? {name} licen[cs]e", 0.95),
    (r"licen[cs]e (?:is |type |name |terms )?{name}", 0.8),
    (r"{name} licen[cs]e", 0.8),
]
CLEAR_NAME = 0.6

#: Sentences of licence texts: label, keyword, pattern.
SENTENCES = [
    ("mit", "hereby granted", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "with or without fee", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "source and binary forms", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("gpl", "redistribute it", r"free software you can redistribute it and or modify it under the terms of the gnu general public licen[cs]e"),
    ("zlib", "altered source versions", r"altered source versions must be plainly marked as such"),
    ("unlicense", "unencumbered", r"free and unencumbered software released into the public domain"),
    ("public-domain", "public domain", r"(?:released|placed|dedicated) (?:in|into|to) the public domain"),
    ("public-domain", "public domain", r"public domain (?:work|dedication|notice)"),
    ("no-warranty", "without warranty", r"provided as is without warranty of any kind"),
    ("proprietary", "all rights reserved", r"all rights reserved"),
    ("proprietary", "may be reproduced", r"no part of this (?:book|work|publication|document) may be reproduced"),
]


@dataclass(frozen=True)
class Rule:
    label: str
    keywords: tuple[str, ...]
    pattern: str
    certainty: float


def signature_rules() -> list[Rule]:
    """All rules, the strongest first: base phrases, sentences, names in each wording, clear names alone."""
    rules = [Rule(label, (phrase,), phrase, CLEAR_NAME) for phrase, label in BASE_PHRASES.items()]
    rules += [Rule(label, (keyword,), pattern, 1.0) for label, keyword, pattern in SENTENCES]
    rules += [Rule(n.label, n.keywords, wording.format(name=n.pattern), sure) for wording, sure in WORDINGS for n in NAMES]
    return rules + [Rule(n.label, n.keywords, n.pattern, CLEAR_NAME) for n in NAMES if n.clear]


def rule_table(rules: list[Rule]) -> Column:
    return F.array(*[F.struct(
        F.lit(i).alias("rank"), F.lit(r.label).alias("label"), F.array(*map(F.lit, r.keywords)).alias("keywords"),
        F.lit(f"(?<![^ ]){r.pattern}(?![^ ])").alias("pattern"), F.lit(r.certainty).alias("certainty"))
        for i, r in enumerate(rules)])


def finds(text: Column, rule: Column) -> Column:
    """All places where a rule matches: first word, end, and what the rule says."""
    marked = F.split(F.regexp_replace(text, rule["pattern"], F.lit(MARK + "$0")), " ")
    starts = F.array_compact(F.transform(marked, lambda w, i: F.when(w.startswith(MARK), i)))
    sizes = F.transform(F.regexp_extract_all(text, rule["pattern"], F.lit(0)), lambda m: F.size(F.split(m, " ")))
    return F.zip_with(starts, sizes, lambda first, size: F.struct(
        first.alias("first"), (-first - size).alias("minus_end"), rule["rank"].alias("rank"), rule["label"].alias("label"),
        rule["certainty"].alias("certainty")))


def survivors(found: Column) -> Column:
    """The finds that lie in no other, in the order of the text.

    Wider finds come first at each word, then earlier rules, so a find is
    covered exactly if one before it reaches as far.  One pass keeps the
    farthest end, the labels and the greatest certainty.
    """
    start = F.struct(F.lit(0).alias("far"), F.array().cast("array<string>").alias("labels"),
                     F.lit(0.0).alias("certainty"), F.lit(0).alias("n"))

    def step(state: Column, x: Column) -> Column:
        return F.when(-x["minus_end"] <= state["far"], state).otherwise(F.struct(
            (-x["minus_end"]).alias("far"), F.array_union(state["labels"], F.array(x["label"])).alias("labels"),
            F.greatest(state["certainty"], x["certainty"]).alias("certainty"), (state["n"] + 1).alias("n")))

    return F.aggregate(F.sort_array(found), start, step)


def scan(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Licence notices of every row: ``doc_id``, ``n_words``, ``finds`` and ``notices``.

    ``finds`` are all places of all rules, in word positions from 0 (``first``
    to ``-minus_end``, exclusive).  ``notices`` sums up those that lie in no
    other: ``labels``, the greatest ``certainty`` and their number ``n``.

    Needs ``doc_id`` and ``text``; other columns are ignored.  Null, empty and
    wordless texts have no words and no finds; repeated rows are scanned each.
    """
    rules = rules or signature_rules()
    table, keywords = rule_table(rules), F.array(*map(F.lit, sorted({k for r in rules for k in r.keywords})))
    text = F.coalesce("text", F.lit(""))
    lowered = F.lower(text)
    suspect = F.contains(lowered, F.lit("cc")) & text.rlike(CC)
    for stem in STEMS:
        suspect = F.contains(lowered, F.lit(stem)) | suspect
    words = F.array_remove(F.split(text, SEPARATORS), "")
    found = let(F.translate(F.array_join(words, " "), UPPER, LOWER), lambda t: let(
        F.filter(keywords, lambda k: F.contains(t, k)), lambda present: F.flatten(F.transform(
            F.filter(table, lambda r: F.arrays_overlap(r["keywords"], present) & F.rlike(t, r["pattern"])),
            lambda r: finds(t, r)))))
    rows = docs.select("doc_id", F.size(words).cast("long").alias("n_words"), F.when(suspect, found).alias("finds"))
    return rows.withColumn("notices", F.when(F.size("finds") > 0, survivors(F.col("finds"))))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licences that every document names, with the places of the phrases that always count."""
    rows = scan(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    base = F.filter("finds", lambda x: x["rank"] < len(BASE_PHRASES))
    first = F.transform(base, lambda x: x["first"])
    rows = rows.select("doc_id", "n_words", first.alias("first"), F.array_distinct(F.transform(base, lambda x: x["label"])).alias("base"),
                       F.coalesce("notices.labels", F.array().cast("array<string>")).alias("found"),
                       F.coalesce("notices.certainty", F.lit(0.0)).alias("score"))
    none = F.array().cast("array<string>")
    return rows.select(
        "doc_id", "n_words", F.coalesce(F.size("first"), F.lit(0)).cast("long").alias("n_base"),
        F.array_min("first").cast("long").alias("first_word"), F.array_max("first").cast("long").alias("last_word"),
        F.array_join(F.sort_array(F.coalesce("base", none)), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union(F.coalesce("base", none), "found")), ",").alias("labels"), "score")
