"""Licence notices in the places where files have them, and similarities against plain arithmetic."""

from __future__ import annotations

import math
import re
from collections import Counter

from odflow.llm.licenses import MIN_SIMILARITY, TEMPLATES, TERM, file_licences

GPL_HEADER = """/* This program is free software; you can redistribute it and/or
 * modify it under the terms of the GNU General Public License
 * as published by the Free Software Foundation; either version {}
 * of the License, or (at your option) any later version.
 */
int main() {{ return 0; }}"""

NOTICES = {
    "GPL-2.0": GPL_HEADER.format(2),
    "GPL-3.0": GPL_HEADER.format(3),
    "MIT": "Copyright (c) 2020 Jane Roe. Released under the MIT License.",
    "Apache-2.0": "Copyright 2021 The Foo Authors. All rights reserved. Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Some words first. Redistribution and use in source and binary\nforms, with or without modification, are permitted provided that\nthe following conditions are met: more words",
}


def test_notices_are_named_wherever_they_stand(spark):
    rows = [(i, f"p{i}/a.txt", text) for i, text in enumerate(NOTICES.values())]
    rows += [(10, "q/a.txt", "We walked and released under the old bridge a licence to nobody."), (11, None, None), (12, "q/b", ""), (13, "q/c", "license")]
    found = {r.doc_id: r.licence for r in file_licences(spark.createDataFrame(rows, "doc_id long, path string, text string")).collect()}
    assert found == {**dict(enumerate(NOTICES)), 10: None, 11: None, 12: None, 13: None}


def test_similarity_equals_plain_cosine(spark):
    terms = lambda text: re.findall(r"[^\W\d_]+|\d+(?:\.\d+)*", text.lower())
    assert TERM
    held = Counter(t for _, p in TEMPLATES for t in set(terms(p)))
    idf = lambda t: math.log((1 + len(TEMPLATES)) / (1 + held[t])) + 1
    vector = lambda words: {t: n * idf(t) for t, n in Counter(words).items()}

    def cosine(a, b):
        return sum(x * b.get(t, 0) for t, x in a.items()) / math.sqrt(sum(x * x for x in a.values()) * sum(x * x for x in b.values()))

    texts = ["We say it is released under a MIT license now", "licensed under Apache License version 2.0", "Licensed beneath the Apache License, Version 2.0", "licensed under CC BY 3.0"]
    found = {r.doc_id: r for r in file_licences(spark.createDataFrame([(i, None, t) for i, t in enumerate(texts)], "doc_id long, path string, text string")).collect()}
    for i, text in enumerate(texts):
        words, best = terms(text), (0, None)
        for licence, passage in TEMPLATES:
            known = terms(passage)
            for p, word in enumerate(words):
                for q, other in enumerate(known):
                    if word == other and re.match("licen|copyright|permission|redistribut|domain|creative|cc", word):
                        best = max(best, (cosine(vector(words[max(p - q, 0) : p - q + len(known)]), vector(known)), licence))
        assert (found[i].licence, found[i].similarity) == ((best[1], round(best[0], 9)) if best[0] >= MIN_SIMILARITY else (None, None))
