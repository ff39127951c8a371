"""Licences recognised from their sentences."""

import re

import pytest

from textsieve.llm import licenses

MIT = """Copyright (c) 2020 Someone

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software, to deal in the Software without restriction.

The above copyright notice and this permission notice shall be included in all copies.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""
BSD = """Redistribution and use in source and binary forms are permitted provided that:
 * Redistributions of source code must retain the above copyright notice.
 * Redistributions in binary form must reproduce the above copyright notice.
"""


@pytest.mark.parametrize(
    "text, licences",
    [
        ("A story.\nReleased under the MIT License.\nMore.", ["MIT"]),
        ("Licensed under the Apache License, Version 2.0.", ["Apache-2.0"]),
        ("This work is licensed under the GNU General Public License, version 3.", ["GPL-3.0"]),
        ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
        ("// SPDX-License-Identifier: BSD-3-Clause", ["BSD-3-Clause"]),
        ("Copyright 2019 A. Body. All rights reserved.", ["Proprietary"]),
        (MIT, ["MIT"]),
        (BSD, ["BSD-2-Clause"]),
        (BSD + " * Neither the name of X nor its contributors may be used to endorse or promote products.", ["BSD-3-Clause"]),
        ("Released under the MIT License.\nLicensed under CC BY-SA 3.0.", ["MIT", "CC-BY-SA-3.0"]),
        ("Released under CC BY-SA 4.0.", ["CC-BY-SA-4.0"]),
        ("Released\nunder Apache-2.0.", ["Apache-2.0"]),
        ("This program is distributed under the GPL v3.", ["GPL-3.0"]),
        ("She lost her driving license.", []),
        ("", []),
        (None, []),
    ],
)
def test_licences(spark, text, licences):
    row = licenses.scan_licences(spark.createDataFrame([(1, text, "x")], "doc_id bigint, text string, licences string")).first()
    assert row.licences == licences


HEADER = """/* This {what} is free software{stop} you can redistribute it and/or
 * modify it under the terms of the GNU {name}
 * License as published by the Free Software Foundation; either
 * version {version} of the License, or
 * (at your option) any later version.
 */"""


@pytest.mark.parametrize(
    "name, version, licence",
    [
        ("General Public", "2", "GPL-2.0"), ("General Public", "3", "GPL-3.0"), ("Lesser General Public", "2.1", "LGPL-2.1"),
        ("Lesser General Public", "3", "LGPL-3.0"), ("Library General Public", "2", "LGPL-2.0"), ("Affero General Public", "3", "AGPL-3.0"),
    ],
)
def test_gnu_headers_name_licence_and_version(name, version, licence):
    for stop in ":;":
        text = HEADER.format(what="program", stop=stop, name=name, version=version)
        found = [licenses.sentence_identifier(licenses.normalised(s)) for s in licenses._ENDS.split(text)]
        assert licenses.licences_of([i for i in found if i]) == [licence]


KNOWN = """SPDX-License-Identifier: MIT
Published under MIT
You may not use this file except in compliance with the License
You may obtain a copy of the License at x
Unless required by applicable law it is distributed on an as is basis
Permission is hereby granted, free of charge, to any person obtaining a copy
The above copyright notice and this permission notice shall be included in all copies
The software is provided as is, without warranty of any kind
In no event shall the authors be liable
Redistribution and use in source and binary forms are permitted
Redistributions of source code must retain the above copyright notice
Redistributions in binary form must reproduce the above copyright notice
Neither the name of X may be used to endorse or promote products
This software is provided by X as is and any express or implied warranties are disclaimed
Permission to use, copy, modify, and distribute this software is hereby granted
Permission to use, copy, modify, and distribute this software for any purpose is hereby granted
X is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License
Either version 3 of the License, or any later version
It is distributed in the hope that it will be useful, but without any warranty
You should have received a copy of the GNU General Public License
This source code form is subject to the terms of the Mozilla Public License
This is free and unencumbered software released into the public domain
It was placed in the public domain
All rights reserved
(c)2020 X""".splitlines()


@pytest.mark.parametrize("pattern", [pattern for pattern, _ in licenses.SENTENCES])
def test_every_known_sentence_passes_the_filter(pattern):
    matching = [s for s in KNOWN if re.fullmatch(pattern, licenses.normalised(s))]
    assert matching and all(re.search(licenses.TOPIC, s) for s in matching)


def test_unknown_sentences_are_counted(spark):
    rows = spark.createDataFrame([(1, "Use needs a license from the guild.")], "doc_id bigint, text string")
    assert licenses.scan_licences(rows).first().unknown_sentences == 1


def test_odd_rows(odd_documents, no_documents):
    assert [r.licences for r in licenses.scan_licences(odd_documents).collect()] == [[]] * 10
    assert licenses.scan_licences(no_documents).count() == 0


def test_every_line_in_given_documents_is_known(spark, data_dir):
    found = licenses.document_licences(spark, f"{data_dir}/sf0.01").collect()
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").collect()}
    assert {r.doc_id for r in found if r.licences} == {
        i for i, t in docs.items() if "icensed under" in t or "Released under" in t or "All rights reserved" in t
    }
    assert sum(r.unknown_sentences for r in found) == 0
