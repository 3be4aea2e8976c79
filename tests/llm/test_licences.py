"""Licence notices in made-up documents, and all notices of the sample documents."""

import re

from pyspark.sql import functions as F

from marketlens.llm.licences import find_licences, fit, run_licences
from tests.conftest import data_dir

ORDINARY = ["the ship left the harbour in the morning", "under the bridge a general spoke to the public", "version two of the work was released"] * 40


def test_families_and_odd_texts(spark):
    rows = [
        (1, "a first line\nReleased under the MIT License.\nthe end"), (2, "licensed under the apache license version 2.0"),
        (3, "This work is licensed under the GNU General Public License, version 3."), (4, "Licensed under CC BY-NC 4.0."),
        (5, None), (6, ""), (7, "\n\n"), (8, "the public general left the harbour with his license to work"),
        (None, "SPDX-License-Identifier: MPL-2.0"), (9, "ship " * 50_000),
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.line, r.family) for r in find_licences(df, fit(ORDINARY)).collect()}
    assert got == {(1, 1, "MIT"), (2, 0, "Apache-2.0"), (3, 0, "GPL"), (4, 0, "CC-BY-NC"), (None, 0, "MPL")}


def test_related_licences_keep_their_own_names(spark):
    gpl = "you can redistribute it and/or modify it under the terms of the GNU {} General Public License as published by the Free Software Foundation"
    cases = {
        gpl.format("Affero"): "AGPL", gpl.format(""): "GPL", gpl.format("Lesser"): "LGPL",
        "Licensed under CC BY-ND 4.0.": "CC-BY-ND", "Licensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA", "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
        "Licensed under CC BY 4.0.": "CC-BY", "Licensed under CC BY-NC-ND 4.0.": "CC-BY-NC-ND", "Licensed under CC BY-SA 4.0.": "CC-BY-SA",
        "Distributed under the Boost Software License, Version 1.0.": "Boost",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": "ISC",
    }
    df = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string").withColumn("family", F.lit("clash"))
    df = df.union(df.limit(1))
    found = [(r.doc_id, r.family) for r in find_licences(df, fit(ORDINARY)).collect()]
    assert sorted(found) == sorted([*enumerate(cases.values()), (0, "AGPL")])
    assert find_licences(df.limit(0), fit([])).count() == 0


def test_wrapped_headers(spark):
    """The usual file headers, wrapped and behind comment signs."""
    mit = """// Permission is hereby granted, free of charge, to any person obtaining a copy
// of this software and associated documentation files (the "Software"), to deal
// in the Software without restriction, including without limitation the rights"""
    bsd = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 *
 * the ship left the harbour in the morning"""
    gpl = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version."""
    lgpl = gpl.replace("GNU General", "GNU Lesser General")
    narrow = "\n".join(mit.replace("//", "").split()[:19])
    apart = "Redistribution and use in source and binary\n\nforms, with or without modification, are permitted"
    rows = [(1, mit), (2, "int x;\n\n" + bsd), (3, gpl), (4, lgpl), (5, narrow), (6, apart), (7, "Redistribution and use in source and binary forms,"), (8, "with or without modification, are permitted provided that")]
    df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = find_licences(df, fit(ORDINARY)).collect()
    assert sorted((r.doc_id, r.line, r.family) for r in found if r.family != "unknown") == [(1, 0, "MIT"), (2, 2, "BSD"), (3, 0, "GPL"), (4, 0, "LGPL"), (5, 0, "MIT")]
    assert next(r.text for r in found if r.doc_id == 2) == "\n".join(bsd.split("\n")[:2]).strip()


def test_sample_documents(spark):
    """Every line that names a licence or reserves rights is found, and no other."""
    docs = spark.read.parquet(data_dir() + "/documents.parquet").select("doc_id", "text").collect()
    want = {(r.doc_id, i) for r in docs for i, line in enumerate((r.text or "").split("\n")) if re.search("licen[sc]e|all rights reserved", line, re.I)}
    found = run_licences(spark, data_dir()).collect()
    assert {(r.doc_id, r.line) for r in found if r.family != "unknown"} == want
