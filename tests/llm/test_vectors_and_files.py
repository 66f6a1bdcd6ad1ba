"""Nearest neighbours and the licence scan on small made-up rows."""

from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from wardstat.llm import licences
from wardstat.llm.licences import file_licences
from wardstat.llm.neighbours import nearest


def test_nearest_recall_and_odd_vectors(spark):
    vectors = np.random.default_rng(0).standard_normal((600, 16))
    vectors[300:320] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(600, None), (601, [0.0] * 16), (602, [None] + [1.0] * 15), (603, [float("nan")] * 16), (604, [1.0]), (None, [1.0] * 16)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest(df, F.col("vec_id") % 100 == 0).collect()
    assert {r.query_id for r in found} == set(range(0, 600, 100)) and max(r.vec_id for r in found) < 600
    hits = 0
    for q in range(0, 600, 100):
        distance = np.sqrt(((vectors - vectors[q]) ** 2).sum(1))
        distance[q] = np.inf
        best = np.lexsort((np.arange(600), distance))[:10].tolist()
        hits += len(set(best) & {r.vec_id for r in found if r.query_id == q})
    assert hits >= 54
    assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == 0] == list(range(300, 310))


def test_licences_are_inherited_from_the_nearest_directory(spark):
    rows = [
        (1, "p/LICENSE", "Released under the MIT License."), (2, "p/a/x.txt", "text"), (3, "p/b/COPYING", "Licensed under CC BY-NC 4.0."),
        (4, "p/b/c/y.txt", None), (5, "p/b/z.txt", "text\nLicensed under the Apache License, Version 2.0."), (6, "q/w.txt", ""), (7, None, "text"),
    ]
    found = {r.doc_id: (r.licence, r.found_in) for r in file_licences(spark.createDataFrame(rows, "doc_id long, path string, text string")).collect()}
    assert found == {
        1: ("MIT", "p/LICENSE"), 2: ("MIT", "p"), 3: ("CC-BY-NC-4.0", "p/b/COPYING"), 4: ("CC-BY-NC-4.0", "p/b"),
        5: ("Apache-2.0", "p/b/z.txt"), 6: (None, None), 7: (None, None),
    }


def test_licences_in_headers_tags_and_full_texts(spark):
    # Made-up files; the full texts are the licences' own.
    full = {t.stem: t.read_text() for t in (Path(licences.__file__).parent / "licence_texts").iterdir()}
    gnu = "/*\n * This is free software; you can redistribute it under the terms of the GNU {}General Public\n * License as published by the Free Software Foundation; either version {} of the License, or later.\n */\nint x;"
    texts = [
        ("MIT", "# SPDX-License-Identifier: MIT\nimport os"), ("GPL-2.0-only OR MIT", "// SPDX-License-Identifier: GPL-2.0-only OR MIT"),
        ("MIT", "x = 1\n\n" + full["MIT"]), ("MIT", "You may use this small tool, which we wrote in spring, under the MIT License, and tell others."),
        ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"), ("CC-BY-4.0", "Licensed under the Creative Commons Attribution 4.0 International License"),
        ("GPL-2.0", "GNU General Public License, version 2"), ("GPL-2.0", gnu.format("", 2)), ("GPL-3.0", gnu.format("", 3)),
        ("LGPL-2.1", gnu.format("Lesser ", 2.1)), ("AGPL-3.0", gnu.format("Affero ", 3)), ("BSD-3-Clause", "Under the 3-Clause BSD License"),
        ("MPL-2.0", "Subject to the terms of the Mozilla Public License, v. 2.0"), (None, "A licence is needed to drive. This is not like the MIT License."),
    ]
    rows = [(i, f"p{i}/a.c", text) for i, (_, text) in enumerate(texts)]
    rows += [(100 + i, f"q{i}/LICENSE", "Copyright (c) 2020 Some One\n\n" + text) for i, text in enumerate(full.values())]
    found = {r.doc_id: r.licence for r in file_licences(spark.createDataFrame(rows, "doc_id long, path string, text string")).collect()}
    assert [found[i] for i in range(len(texts))] == [name for name, _ in texts]
    assert [found[100 + i] for i in range(len(full))] == list(full)


def test_licences_come_from_the_cosine_with_names_and_texts(spark):
    # Made-up statements, nearer to or further from a licence's name.
    texts = [
        ("Apache-1.1", "Licensed under the Apache Software License, Version 1.1"), ("GPL-3.0", "This code is licensed and governed by GPL v3."),
        ("CC-BY-NC-SA-3.0", "Available under Creative Commons Attribution-NonCommercial-ShareAlike 3.0"), (None, "Licensed under the terms of the public contract, version 2"),
        (None, "Released under the GNU General Public License"), ("LGPL-3.0", "under the GNU Library General Public Licence, version 3. Apache licensed friends"), (None, ""),
    ]
    rows = [(i, f"p{i}/a.c", text, 0, 0) for i, (_, text) in enumerate(texts)]
    schema = "doc_id long, path string, text string, licence int, score int"
    found = {r.doc_id: r for r in file_licences(spark.createDataFrame(rows, schema)).collect()}
    assert [found[i].licence for i in range(len(texts))] == [name for name, _ in texts]
    assert all(licences.NAMED <= found[i].score <= 1 for i, (name, _) in enumerate(texts) if name)
    assert file_licences(spark.createDataFrame([], schema)).collect() == []
