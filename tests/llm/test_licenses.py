"""Licences of a small tree of files, made up for the test."""

import math
import re
import textwrap
from collections import Counter

from eventide.llm.licenses import HEADERS, known_licenses, match_notices, scan_licenses


def scan(spark, rows):
    df = spark.createDataFrame([(p, t, "x", 1) for p, t in rows], "path string, text string, license string, of int")
    return sorted(((r.path, r.license, r.found, r.declared_in) for r in scan_licenses(df).collect()), key=repr)


def test_notices_and_nearest_directory(spark):
    assert scan(spark, [
        ("LICENSE", "Released under the MIT License.\nCopyright 2020 somebody.\nUse it well."),
        ("readme", "Words about something else."),
        ("lib/a/b.txt", "Nothing to see."),
        ("lib/a/own.txt", "A start.\nLicensed under CC BY-NC 4.0. And more text."),
        ("lib/x/COPYING.txt", "Licensed under the Apache License, Version 2.0."),
        ("lib/x/deep/er/c.txt", None),
        ("lib/xy/d.txt", "a driver's license is no software license, as everybody knows by now"),
        ("lib/y/only", "This work is licensed under the GNU General Public License, version 3."),
        ("lib/y/e.txt", ""), ("lib/y/e.txt", ""), (None, "Released under the MIT License."),
    ]) == sorted([
        ("LICENSE", "MIT", "notice", "LICENSE"),
        ("readme", "MIT", "inherited", "LICENSE"),
        ("lib/a/b.txt", "MIT", "inherited", "LICENSE"),
        ("lib/a/own.txt", "CC-BY-NC-4.0", "notice", "lib/a/own.txt"),
        ("lib/x/COPYING.txt", "Apache-2.0", "notice", "lib/x/COPYING.txt"),
        ("lib/x/deep/er/c.txt", "Apache-2.0", "inherited", "lib/x/COPYING.txt"),
        ("lib/xy/d.txt", "MIT", "inherited", "LICENSE"),
        ("lib/y/only", "GPL-3.0", "notice", "lib/y/only"),
        ("lib/y/e.txt", "MIT", "inherited", "LICENSE"),  # a mere neighbour's notice says nothing of it
        ("lib/y/e.txt", "MIT", "inherited", "LICENSE"),
        (None, None, None, None)], key=repr)


def test_without_licences_or_rows(spark):
    assert scan(spark, [("a/b", "plain text")]) == [("a/b", None, None, None)]
    assert scan(spark, []) == []


def test_full_texts_and_wrapped_headers(spark):
    texts = {n: t[-1] for n, t in known_licenses().items()}
    mit = texts["MIT"][texts["MIT"].index("Permission"):]
    apache = textwrap.fill(HEADERS["Apache-2.0"], 40)
    named = ["MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0"]
    found = {path: license for path, license, _, _ in scan(spark, [
        *[(f"{n}/LICENSE", f"Copyright 2020 somebody\n\n{texts[n]}") for n in named], *[(f"{n}/code.c", "int x;") for n in named],
        ("src/a.py", textwrap.indent(apache, "# ") + "\nimport os\nprint(os.name)\n" * 40),
        ("src/b.c", f"/*\n{textwrap.indent(mit, ' * ', lambda line: True)} */\n" + "int main() { return 0; }\n" * 40),
        ("src/c.c", "int other;")])}
    assert found == {**{f"{n}/{f}": n for n in named for f in ("LICENSE", "code.c")},
                     "src/a.py": "Apache-2.0", "src/b.c": "MIT", "src/c.c": None}


def test_cosine_against_plain_vectors(spark):
    """Similarities of made-up passages equal TF-IDF cosines worked out word by word."""
    notices = {"A": ["licence of kind alpha for all"], "B": ["beta licence, only for some of us"]}
    rows = ["licence of kind alpha", "licence for some", "a licence of beta kind for us", "licence licence of alpha"]
    df = spark.createDataFrame([(str(i), t, 1 + i % 2) for i, t in enumerate(rows)], "id string, passage string, n long")
    words = [Counter(re.findall(r"\w+", t)) for t in rows]
    total = sum(1 + i % 2 for i in range(len(rows)))
    frequent = Counter({w: sum(1 + i % 2 for i, c in enumerate(words) if w in c) for c in words for w in c})

    def vector(counts):
        weights = {w: (1 + math.log(n)) * (math.log((1 + total) / (1 + frequent[w])) + 1) for w, n in counts.items()}
        size = math.sqrt(sum(x * x for x in weights.values()))
        return {w: x / size for w, x in weights.items()}

    want = {}
    for i, counts in enumerate(words):
        near = [(sum(x * vector(Counter(re.findall(r"\w+", t))).get(w, 0) for w, x in vector(counts).items()), n) for n, (t,) in notices.items()]
        want[str(i)] = max(near)
    found = {r["id"]: (r["similarity"], r["license"]) for r in match_notices(df, notices, 0.0).collect()}
    assert found.keys() == want.keys()
    assert all(abs(found[i][0] - s) < 1e-6 and found[i][1] == n for i, (s, n) in want.items())
