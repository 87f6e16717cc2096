"""Usual licence headers, wrapped over lines as in source files, among prose made up for the test."""

from bizlytics.llm import licenses

HEADERS = {
    "bsd": "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that the following conditions\n# are met:",
    "gpl": "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\nthe Free Software Foundation.",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted",
    "apache": "// SPDX-License-Identifier: Apache-2.0",
    "mit": "Released under the MIT License.",
    "unknown": "Distributed under the terms of the Friendly Beekeepers License.",
}


def test_headers(spark):
    prose = ["we walked under the old bridge and talked about rivers", "she asked for a licence to fish in the lake", "nothing was released that day"]
    texts = [f"{prose[i % 3]}\n\n{header}\n\n{prose[0]}" for i, header in enumerate(HEADERS.values())] + prose * 20 + [None, "", "\n\n"]
    docs = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, line string")
    found = licenses.scan(docs, *licenses.fit(docs)).collect()
    got = sorted((r["doc_id"], r["family"], r["line"]) for r in found)
    assert got == [(i, family, 2) for i, family in enumerate(HEADERS)]
    assert licenses.scan(docs.where("false"), *licenses.fit(docs)).count() == 0


def test_notices_without_the_usual_words(spark):
    """Every line and paragraph is judged, also a short tag and a notice that leaves out its usual key words."""
    texts = ["a walk by the river\n\n \nSource code subject to the terms of the Mozilla Public, v. 2.0", "This program and the accompanying materials are made\navailable under the terms of the Eclipse Public 2.0\n\n12:30", "the river was calm\n\nand the lake too"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = licenses.scan(docs, *licenses.fit(docs)).collect()
    assert sorted((r["doc_id"], r["line"], r["n_lines"], r["family"]) for r in found) == [(0, 3, 1, "mpl"), (1, 0, 2, "epl")]
