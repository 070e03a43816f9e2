"""Test licence scanning on notices held out from the templates. All names and notices are fictional."""

import random

from shoptrail.llm import licence_notices, licences, queries
from shoptrail.llm.licences import scan_licences, train_licence_model
from shoptrail.llm.tables import Corpus
from tests.llm.corpora import (
    collect_by_doc_id,
    make_documents,
    make_edge_case_documents,
    validate_edge_case_results,
    generate_prose,
)

HELD_OUT = {
    "Copyright 2021 Example Ltd. The code is provided under the Apache License, Version 2.0; see NOTICE.": "Apache",
    "# Permission is hereby granted, free of charge, to any person obtaining\n# a copy of this software and "
    'associated documentation files (the\n# "Software"), to deal in the Software without restriction': "MIT",
    "Widget is RELEASED UNDER THE MIT LICENCE and comes with no warranty.": "MIT",
    "// SPDX-License-Identifier: GPL-2.0-only": "GPL",
    "Frobnicate is free software; you can redistribute it and/or modify\r\nit under the terms of the GNU Lesser "
    "General Public\r\nLicense as published by the Free Software Foundation; either version 2.1": "LGPL",
    "The server is licensed under the GNU Affero General Public License v3.": "AGPL",
    "Photo by A. Person, licensed under CC BY-SA 4.0 via the town archive.": "CC-BY-SA",
    "Maps are licensed under CC BY 4.0, unless noted.": "CC-BY",
    "Our slides are licensed under CC BY-NC-ND 4.0.": "CC-BY-NC",
    "(c) 1999 Example GmbH. Alle Rechte vorbehalten.": "proprietary",
    "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.": "BSD",
    "MIT researchers released a study under embargo.": "unknown",
    "Anglers need a license, and the general public may watch.": "unknown",
    "Sie kam mit ihm, und alle waren da.": "unknown",
    "Licensed under the Imaginary Widgets License, Version 7.": "unknown",
    "The Apache reserved all their rights to the land.": "unknown",
}


def test_classifies_held_out_notices_embedded_in_prose(spark):
    rng = random.Random(0)
    texts = [
        f"{generate_prose(rng, 30)}\n{notice}\n\n{generate_prose(rng, 30)}"
        for notice in HELD_OUT
    ]
    rows = sorted(scan_licences(make_documents(spark, texts)).collect())
    assert dict(zip(HELD_OUT, (row.licence for row in rows))) == HELD_OUT
    assert {finding.paragraph for row in rows for finding in row.findings} == {1}


def test_every_template_matches_its_licence_family(spark):
    families, texts = zip(*licence_notices.templates())
    rows = sorted(scan_licences(make_documents(spark, texts)).collect())
    assert [(text, row.licence) for text, row in zip(texts, rows)] == list(
        zip(texts, families)
    )
    assert {row.findings[0].template_match for row in rows} == {1.0}


def test_licence_grant_overrides_proprietary_notice_regardless_of_duplicates(spark):
    text = "All rights reserved.\nReleased under the MIT License."
    original, duplicate, unique = sorted(
        scan_licences(make_documents(spark, [text, text, text + " "])).collect()
    )
    assert (original.licence, original.licences) == ("MIT", ["MIT", "proprietary"])
    assert original[1:] == duplicate[1:] == unique[1:]


def test_prediction_without_matching_template_is_unconfirmed(spark):
    row = scan_licences(
        make_documents(spark, ["Redistribution and use in source and binary forms"])
    ).first()
    assert row.licence == "unknown" and [
        (finding.family, finding.confirmed) for finding in row.findings
    ] == [("BSD", False)]


def test_model_can_be_trained_on_custom_licence_families(spark):
    templates = [
        ("Harbour", "Shared under the Harbour Charter."),
        ("Hill", "Covered by the Hill Pact."),
    ]
    model = train_licence_model(templates, ["The harbour lies under the hill."])
    result = scan_licences(
        make_documents(spark, ["It is shared under the Harbour Charter.", "A hill."]),
        model,
    )
    assert [row.licence for row in sorted(result.collect())] == ["Harbour", "unknown"]


def test_edge_case_documents_have_unknown_licence(spark):
    rows = validate_edge_case_results(scan_licences(make_edge_case_documents(spark)))
    assert all(row[1:] == ("unknown", None, [], []) for row in rows.values())


def test_query_plan_has_no_python_operators(spark, sample_dir, monkeypatch, capsys):
    monkeypatch.setattr(licences, "materialize", lambda df: df)
    queries.licence_scan(spark, sample_dir).explain()
    plan = capsys.readouterr().out
    assert "Generate" in plan and not any(
        name in plan for name in ("Python", "Arrow", "Pandas", "RDD")
    )


def test_licence_scan_finds_notices_in_sample_corpus(spark, sample_dir):
    phrases = {"MIT": "MIT License", "Apache": "Apache License", "GPL": "GNU General"}
    phrases |= {"CC-BY-NC": "CC BY-NC", "proprietary": "All rights reserved"}
    rows = collect_by_doc_id(queries.licence_scan(spark, sample_dir))
    for doc_id, document in collect_by_doc_id(
        Corpus(spark, sample_dir).documents()
    ).items():
        assert rows[doc_id].licences == ",".join(
            sorted(family for family in phrases if phrases[family] in document.text)
        )
