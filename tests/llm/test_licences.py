from __future__ import annotations

import pytest

from promptkiln.llm.licences import SENTENCES, find_licences, known_sentences, match_rules
from tests.llm.helpers import DOC_SCHEMA, documents, odd_documents

WRAPPED = """Copyright someone

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."""


def test_licences_of_texts(spark):
    texts = {
        100: (WRAPPED, ["MIT"]),
        101: ("Licensed under CC BY-NC 4.0.\nOther words", ["CC-BY-NC-4.0"]),
        102: ("Words first\nLicensed under the Apache License, Version 2.0.\nReleased under the MIT License.", ["MIT", "Apache-2.0"]),
        103: ("It is not licensed under the Apache License, Version 2.0.", []),
        104: ("a driver's licence and a permission", []),
        105: ("\n\n".join(reversed(WRAPPED.split("\n\n"))), []),
    }
    docs = documents(spark, [(i, t) for i, (t, _) in texts.items()]).unionAll(odd_documents(spark))
    got = find_licences(docs).collect()
    assert len(got) == docs.count()
    for r in got:
        assert r["licences"] == texts.get(r["doc_id"], (None, []))[1]
    assert find_licences(spark.createDataFrame([], DOC_SCHEMA)).count() == 0


def test_rules_need_their_order():
    assert match_rules(["mit-grant", "bsd-grant", "mit-condition", "as-is"]) == ["MIT"]
    assert match_rules(["mit-condition", "mit-grant", "as-is"]) == []
    assert len(set(SENTENCES.values())) == len(SENTENCES)


GNU = """This program is free software{0} you can redistribute it and/or modify
it under the terms of the GNU {1}General Public License as published by
the Free Software Foundation{2} either version {3} of the License, or
(at your option) any later version."""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""


@pytest.mark.parametrize("text, licences", [
    (GNU.format(":", "", ",", "3"), ["GPL-3.0"]), (GNU.format(";", "", ";", "2"), ["GPL-2.0"]),
    (GNU.format(";", "Lesser ", ";", "2.1"), ["LGPL-2.1"]), (GNU.format(":", "Affero ", ",", "3"), ["AGPL-3.0"]),
    ("# " + GNU.format(":", "", ",", "3").replace("\n", "\n# "), ["GPL-3.0"]),
    (BSD, ["BSD-2-Clause"]), (BSD + ENDORSEMENT, ["BSD-3-Clause"]), (BSD + ENDORSEMENT + BSD, ["BSD-3-Clause", "BSD-2-Clause"]),
    (2 * (BSD + ENDORSEMENT), ["BSD-3-Clause"]),
    ("""This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.""", ["MPL-2.0"]),
    ("""Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.""", ["ISC"]),
    ("""Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.""", ["Apache-2.0"]),
    ("This project is licensed under the MIT License.", ["MIT"]),
    ("This project is licensed under the MIT License - see the LICENSE file for details.", ["MIT"]),
    ("Licensed under either of the Apache License, Version 2.0 or the MIT license.", ["MIT", "Apache-2.0"]),
    ("The code is distributed under the GNU GPL v3.", ["GPL-3.0"]), ("// SPDX-License-Identifier: GPL-2.0-or-later\n", ["GPL-2.0"]),
    ("It isn't licensed under the MIT License.", []), ("This project is not\ndistributed under the GPL v3.", []),
])
def test_standard_headers_and_notices(text, licences):
    assert sorted(match_rules([name for _, name in known_sentences(text)])) == sorted(licences)
