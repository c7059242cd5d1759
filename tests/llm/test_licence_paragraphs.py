from __future__ import annotations

import textwrap

from pyspark.sql import functions as F

from quayside.llm.common import documents
from quayside.llm.licence_paragraphs import find_licences

# Statements worded otherwise than those the classifier knows, and sentences that grant nothing.
HELD_OUT = [
    ("This library is released under the MIT License", "mit"),
    ("Code is licensed under the Apache License, Version 2.0", "apache-2.0"),
    ("All of it is licensed under the GNU General Public License version 3", "gpl-3.0"),
    ("Photos: licensed under CC BY-NC 4.0", "cc-by-nc-4.0"),
    ("Text licensed under CC BY-SA 4.0", "cc-by-sa-4.0"),
    ("My driving license was renewed under version 2.0 of the rules", None),
    ("MIT released a report on public health", None), ("", None), (None, None)]


def test_held_out_statements_and_mentions(spark, odd_documents):
    long = "Many words come before it all. " * 30 + "Released under the MIT License. " + "More words follow. " * 30
    rows = [(1000 + i, text) for i, (text, _) in enumerate([*HELD_OUT, (long, "mit")])]
    docs = odd_documents.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    found = {row.doc_id: row.licence for row in find_licences(docs).collect()}
    assert found == {1000 + i: kind for i, (_, kind) in enumerate([*HELD_OUT, (long, "mit")]) if kind}
    assert find_licences(docs.limit(0)).count() == 0


#: The usual notices, which the tests wrap as source files do.
NOTICES = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
           "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
           "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
           "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
           "following conditions:",
    "gpl-3.0": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
               "General Public License as published by the Free Software Foundation, either version 3 of the License, "
               "or (at your option) any later version.",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
           "that the following conditions are met:",
    "apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                  "in compliance with the License. You may obtain a copy of the License at"}


def test_wrapped_notices(spark):
    rows, wanted = [], []
    for kind, notice in NOTICES.items():
        for mark in ("", "# ", " * ", "// "):
            lines = ["Copyright (c) 2020 The authors", "", *textwrap.wrap(notice, 72), "", "import this"]
            wanted.append((len(rows), kind))
            rows.append((len(rows), "\n".join((mark + line).rstrip() for line in lines)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((row.doc_id, row.licence) for row in find_licences(docs).collect()) == wanted


def test_relatives_are_told_apart(spark):
    lines = {
        "This work is licensed under the GNU General Public License, version 2.": "gpl-2.0",
        "This work is licensed under the GNU General Public License.": "gpl",
        "This work is licensed under the GNU Lesser General Public License, version 3.": "lgpl-3.0",
        "This work is licensed under the GNU Lesser General Public License, version 2.1.": "lgpl-2.1",
        "This work is licensed under the GNU Affero General Public License, version 3.": "agpl-3.0",
        "SPDX-License-Identifier: GPL-2.0-only": "gpl-2.0", "Released under the GPLv3": "gpl-3.0",
        "Licensed under CC BY-NC-SA 3.0": "cc-by-nc-sa-3.0", "Released under the ISC License.": "isc",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.": "cc-by-nd-4.0",
        "Licensed under the Eclipse Public License, version 1.0.": "epl-1.0", "SPDX-License-Identifier: CC0-1.0": "cc0-1.0",
        "This is free and unencumbered software released into the public domain.": "unlicense",
        "Licensed under the Mozilla Public License, v. 2.0.": "mpl-2.0", "SPDX-License-Identifier: MIT": "mit",
        "Distributed under the Boost Software License, Version 1.0.": "bsl-1.0"}
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    assert {row.text: row.licence for row in find_licences(docs).collect()} == lines


def test_corpus_statements_are_found(spark, medium_dir):
    docs = documents(spark, medium_dir)
    named = docs.filter(F.col("text").rlike(r"(?i)licensed under|released under the")).select("doc_id")
    found = find_licences(docs).select("doc_id").distinct()
    assert named.exceptAll(found).count() == 0
    assert found.exceptAll(named).count() == 0
