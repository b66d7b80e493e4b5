import pytest

from ledgerloom.llm import queries
from ledgerloom.llm.licenses import scan_licenses
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, get_executed_plan

# The notices use the wording of the public licenses. Copyright holders and program names are fictional.
BSD_GRANT = """/* Copyright (c) 2021 Example Makers. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE = """ * 1. Redistributions of source code must retain the above copyright notice,
 *    this list of conditions and the following disclaimer.
"""
BSD_BINARY = """ * 2. Redistributions in binary form must reproduce the above copyright notice, this list of
 *    conditions and the following disclaimer in the documentation and/or other materials provided with the
 *    distribution.
"""
BSD_ENDORSEMENT = """ * 3. Neither the name of Example Makers nor the names of its contributors may be used to
 *    endorse or promote products derived from this software without specific prior written permission.
"""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software."""
APACHE = """# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License."""
GPL = """Frobnicator is free software: you can redistribute it and/or modify it under the terms of the GNU General
Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any
later version."""

CASES = {
    "three clauses": (
        BSD_GRANT + BSD_SOURCE + BSD_BINARY + BSD_ENDORSEMENT,
        ["BSD-3-Clause"],
        "permissive",
    ),
    "two clauses": (
        BSD_GRANT + BSD_SOURCE + BSD_BINARY,
        ["BSD-2-Clause"],
        "permissive",
    ),
    "clauses out of order": (
        BSD_GRANT + BSD_BINARY + BSD_SOURCE,
        ["All-Rights-Reserved", "Unknown"],
        "proprietary",
    ),
    "whole text": (MIT, ["MIT"], "permissive"),
    "header": (APACHE.replace("\n", "\r\n"), ["Apache-2.0"], "permissive"),
    "wrapped": (GPL, ["GPL-3.0"], "copyleft"),
    "tag without a stop": (
        "title\n// SPDX-License-Identifier: GPL-2.0-or-later\nint x",
        ["GPL-2.0"],
        "copyleft",
    ),
    "spelling": (
        "Hello. THIS WORK IS RELEASED UNDER THE  MIT LICENCE!",
        ["MIT"],
        "permissive",
    ),
    "short version": ("Distributed under GPLv3.", ["GPL-3.0"], "copyleft"),
    "two": (
        "Licensed under CC BY 4.0. Licensed under CC BY-NC-SA 4.0.",
        ["CC-BY", "CC-BY-NC-SA"],
        "restricted",
    ),
    "far down": (
        "Filler words. " * 30_000 + "© 2020 Us, all rights reserved",
        ["All-Rights-Reserved"],
        "proprietary",
    ),
    "denied": (
        "This file is not licensed under the MIT License.",
        ["Unknown"],
        "unknown",
    ),
    "unheard of": ("Licensed under the Friendly Terms.", ["Unknown"], "unknown"),
    "mention": (
        "Someone lost a fishing license at MIT. The MIT License is short.",
        [],
        "none",
    ),
    "forged tag": ("license <MIT_GRANT><MIT_NOTICE> [MIT] ok", [], "none"),
    "endless sentence": ("license is " * 30_000, [], "none"),
}


@pytest.fixture(scope="module")
def scanned(spark):
    rows = (
        scan_licenses(
            make_corpus(spark, enumerate(text for text, _, _ in CASES.values()))
        )
        .orderBy("doc_id")
        .collect()
    )
    return dict(zip(CASES, rows))


@pytest.mark.parametrize("case", CASES)
def test_detects_licenses_and_category(scanned, case):
    assert (scanned[case].licenses, scanned[case].category) == CASES[case][1:]


def test_preserves_sentence_order_and_reports_most_restrictive_license(scanned):
    expected = ["COPYRIGHT", "RIGHTS_RESERVED", "BSD_GRANT", "BSD_SOURCE", "BSD_BINARY"]
    assert scanned["two clauses"].sentence_ids == expected
    assert scanned["two"].license == "CC-BY-NC-SA"


def test_edge_cases_have_no_license_and_plan_has_no_python_udf_or_shuffle(
    spark, sample_dir
):
    rows = scan_licenses(
        make_corpus(spark, [(None, text) for text in EDGE_CASE_TEXTS])
    ).collect()
    assert list(map(tuple, rows)) == [(None, [], [], None, "none")] * len(
        EDGE_CASE_TEXTS
    )
    assert scan_licenses(make_corpus(spark, [])).isEmpty()
    plan = get_executed_plan(queries.document_licenses(spark, sample_dir("sf0.001")))
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "Exchange")
    )


def test_query_reports_license_iff_text_mentions_one(spark, sample_dir):
    data_dir = sample_dir("sf0.01")
    rows = (
        queries.document_licenses(spark, data_dir)
        .join(queries.read_documents(spark, data_dir), "doc_id")
        .collect()
    )
    assert all(
        bool(row.license) == ("Licens" in row.text or "rights reserved" in row.text)
        for row in rows
    )
    assert {row.category for row in rows} == {
        "none",
        "permissive",
        "copyleft",
        "restricted",
        "proprietary",
    }
