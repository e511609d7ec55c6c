"""Licence scan by sentence rules.

A text is cut into sentences, which may run over several lines. Those that
mention licensing are normalised (case, spaces) and searched for known licence
statements, which turns the text into a short sequence of sentence names. Ordered rules
then match runs of names to licences: 'redistribution' followed by 'keep source
notice' and 'keep binary notice' is a BSD licence, with 'no endorsement' in
addition it is the three-clause one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.batches import limit_text_batches
from churnscope.sources.tables import table_path

#: Words that only sentences about licensing or rights use.
_LICENSING = r"licen[sc]e|copyright|copyleft|permission|redistribut|warrant"
#: Cheap test for texts and sentences worth a closer look: whatever a pattern of SENTENCES matches passes it.
#: A space stands for any gap between words, line breaks and comment marks included.
MENTIONS = "(?i)" + (_LICENSING + r"|spdx|creative commons|\bcc0\b|\bcc by|\b[al]?gpl|later version|public domain|all rights reserved"
                     r"|endorse or promote|advertising materials|provided[^a-z0-9]{1,9}as is|\(c\) |© "
                     ).replace(" ", r"[\s*#/;%>|-]+")
#: From a licence's name to its version, unless another statement begins in between.
_VERSION = (r"(?:(?:(?!\b(?:gnu|mit|bsd|isc|apache|mozilla|eclipse|creative|copyright|permission|redistribution|all rights|public domain) "
            r"|\(c\))[^0-9])*(?P<v>[0-9](?:\.[0-9])?)(?![0-9]))?")
_SHORT = r"gpl(?![a-uw-z])(?:(?:version|[ ,v-])*(?P<w>[0-9](?:\.[0-9])?)(?![0-9]))?"

#: Known licence sentences: name, and pattern over the normalised sentence. '{v}' stands for a version.
SENTENCES = (
    ("spdx", r"spdx-license-identifier: ?(?P<name>[a-z0-9.+-]+)"),
    ("cc0", r"\bcc0\b|creative commons zero"),
    ("cc", r"(?:creative commons|\bcc)[ -](?P<name>by(?:-(?:nc|sa|nd))*|attribution(?:-(?:noncommercial|sharealike|noderivatives"
           r"|noderivs))*)\b" + _VERSION),
    ("agpl", rf"(?:gnu )?affero general public license{_VERSION}|\ba{_SHORT}"),
    ("lgpl", rf"gnu (?:lesser|library) general public license{_VERSION}|\bl{_SHORT}"),
    ("gpl", rf"gnu general public license{_VERSION}|\b{_SHORT}"),
    ("later", r"(?<!\S)any later version\b"),
    ("apache", r"apache (?:software )?license" + _VERSION),
    ("mozilla", r"mozilla public license" + _VERSION),
    ("eclipse", r"eclipse public license" + _VERSION),
    ("mit_name", r"\b(?:mit|expat|x11) licen[sc]e"),
    ("bsd_name", r"\b(?:(?P<v>[0-4])-clause )?bsd(?:[ -](?P<w>[0-4])-clause)? licen[sc]e"),
    ("isc_name", r"\bisc licen[sc]e"),
    ("mit_grant", r"permission is hereby granted, free of charge, to any person obtaining a copy"),
    ("isc_grant", r"permission to use, copy, modify, and(?: or)? distribute this software for any purpose"),
    ("keep_notice", r"the above copyright notice and this permission notice shall be included"),
    ("redistribution", r"redistribution and use in source and binary forms"),
    ("keep_source", r"redistributions of source code must retain"),
    ("keep_binary", r"redistributions in binary form must reproduce"),
    ("no_endorsement", r"may be used to endorse or promote products"),
    ("advertising", r"all advertising materials mentioning features"),
    ("public_domain", r"public domain"),
    ("reserved", r"all rights reserved"),
    ("no_warranty", r"(?:without warranty|without warranties|provided .{0,3}as is)"),
    ("copyright", r"(?:copyright|\(c\)|©) .*?[0-9]{4}"),
    ("unknown", r"licen[sc]ed? under|under the terms of|released under|subject to the .* licen[sc]e"),
)
_SENTENCES = [(name, re.compile(pattern)) for name, pattern in SENTENCES]

#: Ordered rules over the sequence of names; the first that fits takes the sentences it matched.
#: '{v}' is the version that the first sentence states; 'later' turns it into 'or later'.
RULES = (
    ("BSD-4-Clause", r"redistribution (?:keep_source )?(?:keep_binary )?advertising (?:no_endorsement )?"),
    ("BSD-3-Clause", r"redistribution (?:keep_source )?(?:keep_binary )?no_endorsement "),
    ("BSD-2-Clause", r"redistribution keep_source (?:keep_binary )?"),
    ("MIT", r"(?:mit_name )?mit_grant (?:keep_notice )?|mit_name "),
    ("ISC", r"(?:isc_name )?isc_grant (?:keep_notice )?|isc_name "),
    ("{spdx}", r"spdx "),
    ("CC0-1.0", r"cc0 (?:public_domain )?"),
    ("CC-{cc}", r"cc "),
    ("AGPL-{v}-or-later", r"agpl later "), ("AGPL-{v}", r"agpl "),
    ("LGPL-{v}-or-later", r"lgpl later "), ("LGPL-{v}", r"lgpl "),
    ("GPL-{v}-or-later", r"gpl later "), ("GPL-{v}", r"gpl "),
    ("Apache-{v}", r"apache "), ("MPL-{v}", r"mozilla "), ("EPL-{v}", r"eclipse "),
    ("BSD-{v}-Clause", r"bsd_name "),
    ("Public-Domain", r"public_domain "),
    ("Proprietary", r"reserved "),
    ("Unknown", r"unknown "),
)
_RULES = [(name, re.compile(r"(?<!\S)" + pattern)) for name, pattern in RULES]
_PARTS = {"attribution": "BY", "noncommercial": "NC", "sharealike": "SA", "noderivatives": "ND", "noderivs": "ND"}
#: Comment marks at the start of a line.
_MARKS = re.compile(r"^[^\S\n]*(?:[*#/;%>|]+|--+|<!--)?[^\S\n]*", re.M)
#: A sentence ends at a blank line or at a stop before white space, other than that of 'v. 2.0'.
_END = re.compile(r"(?<=[.!?])(?<!\sv\.)\s+|\n{2,}")
_MENTIONS = re.compile(MENTIONS)
_ABOUT_LICENSING = re.compile(_LICENSING)
#: Statements that name no licence: an unknown one may stand beside them.
_NO_LICENCE = {"copyright", "reserved", "no_warranty", "unknown"}


def _statements(plain: str) -> list[tuple[str, str]]:
    """Statements of a normalised sentence in order; of overlapping ones, the first in SENTENCES."""
    taken = []
    for name, pattern in _SENTENCES:
        if name == "unknown" and not (_ABOUT_LICENSING.search(plain) and {t[2] for t in taken} <= _NO_LICENCE):
            continue
        for m in pattern.finditer(plain):
            if all(m.end() <= start or end <= m.start() for start, end, *_ in taken):
                groups = m.groupdict()
                detail = "-".join(g for g in (groups.get("name"), groups.get("v") or groups.get("w")) if g)
                taken.append((m.start(), m.end(), name, detail))
    # 'GPL' beside 'GPL 3' and the public domain beside CC0 say nothing new.
    said = {name for *_, name, detail in taken if detail or name == "cc0"}
    return list(dict.fromkeys((name, detail) for *_, name, detail in sorted(taken)
                              if detail or name == "cc0" or name not in said and not (name == "public_domain" and "cc0" in said)))


def sentence_names(text: str) -> list[tuple[str, str]]:
    """Names of the licence statements of a text in order, each with its version or variant."""
    found = []
    for sentence in _END.split(_MARKS.sub("", text)):
        if _MENTIONS.search(sentence):
            found += _statements(re.sub(r"[\s*#/]+", " ", sentence.lower().replace("licence", "license")).strip())
    return found


def _named(rule: str, detail: str) -> str:
    if rule == "{spdx}":
        return detail
    if rule == "CC-{cc}":
        return "CC-" + "-".join(_PARTS.get(p, p.upper()) for p in detail.split("-"))
    filled = rule.replace("{v}", f"{detail}.0" if detail.isdigit() and "Clause" not in rule else detail)
    return filled.replace("--", "-").strip("-")


def licences_of(text: str | None) -> tuple[list[str], list[str]]:
    """Licences of a text in order, without repeats, and the sentence names they come from."""
    names = sentence_names(text or "")
    left = "".join(f"{n} " for n, _ in names)
    places = []
    for rule, pattern in _RULES:
        for m in pattern.finditer(left):
            if "~" not in m[0]:
                places.append((m.start(), _named(rule, names[left[:m.start()].count(" ")][1])))
        # Sentences that a rule has used are closed to the rules after it.
        left = pattern.sub(lambda m: re.sub(r"\S", "~", m[0]), left)
    return list(dict.fromkeys(name for _, name in sorted(places))), [n for n, _ in names]


def scan_licences(text: Column) -> Column:
    """Struct (licences, sentences); both empty for texts that mention no licensing, and for null."""

    @F.pandas_udf("licences array<string>, sentences array<string>")
    def scanned(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([licences_of(t) for t in texts], columns=["licences", "sentences"])

    # Only texts that mention licensing travel to Python.
    return scanned(F.when(text.rlike(MENTIONS), text))


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences stated in every document."""
    limit_text_batches(spark)
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return docs.select("doc_id", scan_licences(F.col("text")).alias("_s")).select(
        "doc_id", F.size("_s.licences").cast("long").alias("n_licences"),
        F.concat_ws(",", "_s.licences").alias("licences"), F.concat_ws(",", "_s.sentences").alias("sentences"))
