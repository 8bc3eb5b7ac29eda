"""Licence statements, as common projects word them."""

from corpus_tables import documents

from shoplake.llm.licences import licences

# Made up for these tests.
STATEMENTS = {
    "This project is licensed under the MIT License - see the LICENSE file for details.": ["MIT"],
    "The source code in this repository is licensed under the MIT License.": ["MIT"],
    "This work is licensed under a Creative Commons Attribution 4.0 International License.": ["CC-BY-4.0"],
    "Released under CC BY 4.0.": ["CC-BY-4.0"],
    "Text is available under the Creative Commons Attribution-ShareAlike License 3.0;": ["CC-BY-SA-3.0"],
    "Licensed under either of Apache License, Version 2.0 or MIT license at your option.": ["MIT", "Apache-2.0"],
    "SPDX-License-Identifier: (MIT OR GPL-2.0-or-later)": ["MIT", "GPL-2.0-or-later"],
    "It is free software under the GNU GPLv3 or later, and comes as it is.": ["GPL-3.0-or-later"],
    "This work is licensed under the GNU General Public License, version 3.": ["GPL-3.0"],
    "You can use it under the terms of\n# the BSD 3-Clause licence.": ["BSD-3-Clause"],
    "License: ISC": ["ISC"],
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": ["MPL-2.0"],
    'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in compliance'
    " with the License.\nYou may obtain a copy of the License at": ["Apache-2.0"],
    "Permission is hereby granted, free of charge, to any person obtaining a copy of it.\n\nThe above copyright notice"
    " and this permission notice shall be included in all copies.": ["MIT"],
    "It is not licensed under the MIT License.": [],
    "She studied under MIT professors and got a license.": [],
    "Die Apache License mit Ausnahmen": [],
    "Released under MIT-0.": [],
}


BSD = """Copyright (c) 2020, The Examples. All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED."""
ADVERTISING = """3. All advertising materials mentioning features or use of this software must
   display the following acknowledgement: This product includes software
   developed by the Examples.
"""
NAMES = """4. Neither the name of the Examples nor the names of its contributors may be
   used to endorse or promote products derived from this software without
   specific prior written permission.
"""
AUTHOR = """3. The name of the author may not be used to endorse or promote products
   derived from this software without specific prior written permission.
"""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction.

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""
TEXTS = {
    BSD.format(""): ["BSD-2-Clause"],
    BSD.format(NAMES): ["BSD-3-Clause"],
    BSD.format(AUTHOR): ["BSD-3-Clause"],
    BSD.format(ADVERTISING + NAMES): ["BSD-4-Clause"],
    MIT: ["MIT"],
    ISC: ["ISC"],
    f"{MIT}\n\n{BSD.format(NAMES)}": ["BSD-3-Clause", "MIT"],
    "Licensed under the Eclipse Public License 2.0.": ["EPL-2.0"],
    "Neither the name of the town nor its age is known.": [],
}


def test_sentences_do_not_depend_on_other_words(spark):
    texts = ["Neither the name of the town is known.", "Neither the name of the town is known. It lies under a hill."]
    assert {tuple(r.sentences) for r in licences(documents(spark, [*enumerate(texts)])).collect()} == {("bsd-names",)}


def test_licence_texts(spark):
    texts = [*TEXTS]
    found = {r.doc_id: r.licences for r in licences(documents(spark, [*enumerate(texts)])).collect()}
    assert {texts[i]: names for i, names in found.items()} == TEXTS


def test_statements(spark):
    texts = [*STATEMENTS]
    found = {r.doc_id: r.licences for r in licences(documents(spark, [*enumerate(texts)])).collect()}
    assert {texts[i]: names for i, names in found.items()} == STATEMENTS


def test_odd_rows(spark):
    docs = documents(spark, [(1, None), (1, ""), (None, "Released under the " + "the " * 100_000 + "MIT License")])
    assert sorted(r.licences for r in licences(docs).collect()) == [[], [], ["MIT"]]
