"""Licences stated in texts, recognised sentence by sentence.

Each sentence that speaks of licensing is normalised and looked up in a table
of known licence sentences, which gives it an identifier. The identifiers of a
text, in order, are then matched against rules: the first rule whose sequence
stands there names the licence and uses up its sentences.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Every sentence of the table holds one of these, so texts without any need no closer look.
TOPIC = (
    r"(?i)licen[sc]|copyright|\(c\)|©|all\s+rights\s+reserved|warrant|redistribut|public\s+domain|spdx"
    r"|permission|no\s+event\s+shall|endorse\s+or\s+promote|free\s+software|provided\s+.as\s+is"
    r"|(released|distributed|published|available)\s+under|as\s+is\W+basis"
)

#: Names that grants refer to, after normalisation, with the licence's identifier. First match counts.
NAMES = [
    (r"apache (software )?license,? (version )?2(\.0)?|apache-2\.0", "Apache-2.0"),
    (r"mit( license|$)|expat license", "MIT"),
    (r"gnu affero general public license,? (version |v)3.*|agpl-?v?3.*", "AGPL-3.0"),
    (r"gnu lesser general public license,? (version |v)3.*|lgpl-?v?3.*", "LGPL-3.0"),
    (r"gnu lesser general public license,? (version |v)2\.1.*|lgpl-?v?2\.1.*", "LGPL-2.1"),
    (r"gnu general public license,? (version |v)3.*|(gnu )?gpl[ -]?(version |v)?3.*", "GPL-3.0"),
    (r"gnu general public license,? (version |v)2.*|(gnu )?gpl[ -]?(version |v)?2.*", "GPL-2.0"),
    (r"gnu (lesser|library) general public license,? (version |v)2.*|lgpl-?v?2.*", "LGPL-2.0"),
    (r"gnu affero general public license|agpl", "AGPL"),
    (r"gnu (lesser|library) general public license|lgpl", "LGPL"),
    (r"gnu (general )?public license|gpl", "GPL"),
    (r"mozilla public license,? (version |v)?(\. )?2(\.0)?|mpl-2\.0", "MPL-2.0"),
    (r"(the )?(3-clause|new|modified|revised) bsd( license)?|bsd-3-clause", "BSD-3-Clause"),
    (r"(the )?(2-clause|simplified) bsd( license)?|bsd-2-clause", "BSD-2-Clause"),
    (r"bsd( license)?", "BSD"),
    (r"isc( license)?", "ISC"),
    (r"boost software license.*|bsl-1\.0", "BSL-1.0"),
    (r"(creative commons |cc )?(cc0|zero).*", "CC0-1.0"),
    (r"(cc[ -]|creative commons )(by|attribution)[ -](nc|noncommercial)[ -](sa|sharealike)[ -]?(?P<v>\d\.\d)?.*", "CC-BY-NC-SA"),
    (r"(cc[ -]|creative commons )(by|attribution)[ -](nc|noncommercial)[ -](nd|noderivatives|noderivs)[ -]?(?P<v>\d\.\d)?.*", "CC-BY-NC-ND"),
    (r"(cc[ -]|creative commons )(by|attribution)[ -](nc|noncommercial)[ -]?(?P<v>\d\.\d)?.*", "CC-BY-NC"),
    (r"(cc[ -]|creative commons )(by|attribution)[ -](sa|sharealike)[ -]?(?P<v>\d\.\d)?.*", "CC-BY-SA"),
    (r"(cc[ -]|creative commons )(by|attribution)[ -](nd|noderivatives|noderivs)[ -]?(?P<v>\d\.\d)?.*", "CC-BY-ND"),
    (r"(cc[ -]|creative commons )(by|attribution)[ -]?(?P<v>\d\.\d)?.*", "CC-BY"),
]

#: Known licence sentences after normalisation, with their identifiers. "grant", "tag" and "gpl-free" name a licence themselves.
SENTENCES = [
    (r"spdx-license-identifier:? (?P<name>.+)", "tag"),
    (
        r"((this|the) [\w ]+ (is|are) )?(dual[- ])?(licensed|released|distributed|published|made available|available) "
        r"under (the )?((terms|conditions)( and conditions)? of )?(the |an? )?(?P<name>.+)",
        "grant",
    ),
    (r"you may not use this file except in compliance with the license", "apache-compliance"),
    (r"you may obtain a copy of the license at .*", "apache-copy"),
    (r"unless required by applicable law .* distributed on an as is basis.*", "apache-as-is"),
    (r"permission is hereby granted, free of charge, to any person obtaining a copy.*", "mit-permission"),
    (r"the above copyright notice and this permission notice shall be included in all copies.*", "mit-notice"),
    (r"the software is provided as is,? without warranty of any kind.*", "as-is"),
    (r"in no event shall the (authors|copyright holders|author).* be liable.*", "no-liability"),
    (r"redistribution and use in source and binary forms.*are permitted.*", "bsd-permission"),
    (r"redistributions of source code must retain the above copyright notice.*", "bsd-source"),
    (r"redistributions in binary form must reproduce the above copyright notice.*", "bsd-binary"),
    (r"neither the name .* may be used to endorse or promote products.*", "bsd-no-endorsement"),
    (r"this software is provided by .* as is and any express or implied warranties.* disclaimed", "bsd-as-is"),
    (r"permission to use, copy, modify,? and(/or)? distribute this software .* is hereby granted.*", "isc-permission"),
    (r".* is free software[:;,]? you can redistribute it and/or modify it under the terms of the (?P<name>gnu .*?license)(.*?version (?P<v>\d+(\.\d+)?))?.*", "gpl-free"),
    (r"either version [\d.]+ of the license,? or.*any later version", "gpl-version"),
    (r".*distributed in the hope that it will be useful,? but without any warranty.*", "gpl-no-warranty"),
    (r"you should have received a copy of the gnu .* license.*", "gpl-copy"),
    (r"this source code form is subject to the terms of the mozilla public license.*", "mpl-terms"),
    (r"this is free and unencumbered software released into the public domain", "unlicense"),
    (r".*(dedicated|released|placed) (to|into|in) the public domain.*", "public-domain"),
    (r"all rights reserved", "reserved"),
    (r"(copyright|\(c\)|©).*", "copyright"),
]

#: Sequences of sentence identifiers and the licence they state, tried in this order at every place.
RULES = [
    (["bsd-permission", "bsd-source", "bsd-binary", "bsd-no-endorsement"], "BSD-3-Clause"),
    (["bsd-permission", "bsd-source", "bsd-binary"], "BSD-2-Clause"),
    (["mit-permission", "mit-notice"], "MIT"),
    (["isc-permission"], "ISC"),
    (["grant:Apache-2.0", "apache-compliance"], "Apache-2.0"),
    (["apache-compliance", "apache-copy"], "Apache-2.0"),
    (["mpl-terms"], "MPL-2.0"),
    (["unlicense"], "Unlicense"),
    (["public-domain"], "Public-Domain"),
    (["copyright", "reserved"], "Proprietary"),
    (["reserved"], "Proprietary"),
]

_NAMES = [(re.compile(p), name) for p, name in NAMES]
_SENTENCES = [(re.compile(p), name) for p, name in SENTENCES]
_TOPIC = re.compile(TOPIC)
# A sentence ends at its full stop or at the end of its line where the next one is blank or begins anew.
# Lines of a GNU header often begin within the licence's name or another capital that goes on.
_GOES_ON = (
    r"(?:GNU|General|Lesser|Affero|Library|Public)\s+(?:General|Lesser|Affero|Library|Public|License)\b"
    r"|License[\s,;]+(?:[a-z]|Version)|(?:Free\s+)?(?:Software\s+)?Foundation\b|at your option\b"
)
_ENDS = re.compile(rf"(?<=[.!?])\s+|\n\s*\n|\n(?!\W*(?:{_GOES_ON}))(?=\W*[A-Z(©])")
_MARKS = re.compile(r"[\"'`“”‘’*#/]+(?=\s|$)|(?<!\S)[\"'`“”‘’*#/-]+|\s+")


def normalised(sentence: str) -> str:
    """Lower case without quotes, comment signs, closing stops or repeated white space."""
    return " ".join(_MARKS.sub(" ", sentence.lower()).split()).strip(" .;:!?,")


def licence_named(name: str) -> str | None:
    """Identifier of the licence that a grant's name refers to."""
    for pattern, licence in _NAMES:
        if found := pattern.match(name):
            version = found.groupdict().get("v")
            return f"{licence}-{version}" if version else licence
    return None


def sentence_identifier(sentence: str) -> str | None:
    """Identifier of a normalised sentence; grants, tags and GNU headers carry the licence they name."""
    for pattern, identifier in _SENTENCES:
        if found := pattern.fullmatch(sentence):
            if identifier in ("grant", "tag", "gpl-free"):
                version = found.groupdict().get("v")
                licence = licence_named(f"{found['name']} version {version}" if version else found["name"])
                if not licence:
                    continue
                return f"{identifier}:{licence}"
            return identifier
    return None


def licences_of(identifiers: list[str]) -> list[str]:
    """Licences that the rules read from a sequence of sentence identifiers, in order."""
    found, at = [], 0
    while at < len(identifiers):
        for sequence, licence in RULES:
            if identifiers[at : at + len(sequence)] == sequence:
                found.append(licence)
                at += len(sequence)
                break
        else:
            kind, _, licence = identifiers[at].partition(":")
            if licence:
                found.append(licence)
            at += 1
    return found


def scan_licences(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, licences, sentences (identifiers in order), unknown_sentences.

    ``unknown_sentences`` counts those that speak of a licence but aren't in the
    table, for a reader to look at. A null or empty text, or one without any
    such sentence, has empty lists and zero. Repeated rows are read each.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            spoken = pc.match_substring_regex(texts, TOPIC).to_pylist()
            licences, sentences, unknown = [], [], []
            for i, speaks in enumerate(spoken):
                known, rest = [], 0
                for sentence in _ENDS.split(texts[i].as_py()) if speaks else []:
                    if _TOPIC.search(sentence) or known:
                        identifier = sentence_identifier(normalised(sentence))
                        if identifier:
                            known.append(identifier)
                        elif re.search(r"(?i)\blicen[sc]e", sentence):
                            rest += 1
                licences.append(licences_of(known))
                sentences.append(known)
                unknown.append(rest)
            strings = pa.list_(pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(licences, strings), pa.array(sentences, strings), pa.array(unknown, pa.int32())],
                ["doc_id", "licences", "sentences", "unknown_sentences"],
            )

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id bigint, licences array<string>, sentences array<string>, unknown_sentences int"
    )


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document states, with the sentences that show them."""
    return scan_licences(spark.read.parquet(f"{tables_dir}/documents.parquet"))
