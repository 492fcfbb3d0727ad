"""LicenseScanner identifies the license family of held-out notices, with no false positives."""

import re
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest

from fleetpace.llm.license_templates import build_match_rules, tokenize_string
from fleetpace.llm.licenses import LicenseScanner
from fleetpace.llm.queries import document_licenses
from tests.compare import assert_same_rows, physical_plan, collect_rows
from tests.llm.corpus import (
    generate_text,
    sample_rows,
    create_documents_df,
    with_extra_columns,
)

# Synthetic notices written for this test, worded differently from the training templates.
HELD_OUT_NOTICES = {
    "This project uses the MIT license, see the LICENSE file.": "MIT",
    "// Permission is hereby granted, free of charge, to any person\n// obtaining a copy of this"
    ' software and associated documentation\n// files (the "Software"), to deal in it': "MIT",
    'Licensed to you under the Apache Licence, Version 2.0 (the "Licence");': "Apache",
    "# SPDX-License-Identifier: GPL-3.0-or-later": "GPL",
    "You may copy it under the GNU General Public License, version 3 or later.": "GPL",
    "This library comes under the GNU Lesser General Public License, version 2.1.": "LGPL",
    "The server is offered under the GNU Affero General Public License v3.": "AGPL",
    "Shipped under a three-clause BSD license.": "BSD",
    "These files fall under the Mozilla Public License 2.0.": "MPL",
    "Photo by A. Person, CC BY-SA 4.0": "CC-BY-SA",
    "Photo by A. Person, licensed CC BY 4.0": "CC-BY",
    "Shared under CC BY-NC-SA 4.0.": "CC-BY-NC",
    "© 2021 Example Ltd. ALL RIGHTS RESERVED.": "proprietary",
    "The author placed this in the public domain: it has been dedicated"
    " to the public.": "public-domain",
    "SPDX-License-Identifier: GPL-2.0-only": "GPL",
    "/* SPDX-License-Identifier: LGPL-3.0-only */": "LGPL",
    "Photo licensed under CC BY 2.0": "CC-BY",
    "Map tiles offered under Creative Commons Attribution-ShareAlike 2.5.": "CC-BY-SA",
}
BSD_HEADER = """Copyright (c) 2015, Example Inc.
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:"""
MULTI_LICENSE_NOTICES = {
    "SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache", "MIT"],
    "// SPDX-License-Identifier: (GPL-2.0-only OR BSD-2-Clause)": ["BSD", "GPL"],
    "You may take it under the ISC license or the MPL 2.0.": ["ISC", "MPL"],
    BSD_HEADER: ["BSD"],
    " ".join(
        reversed(re.findall(r"\S+(?:\s+\S+){0,6}", BSD_HEADER.split("\n\n")[1]))
    ): [],
}
UNRECOGNIZED_TEXTS = [
    "Licensed under the Frobnicate Community License.",
    "You need a fishing license, which is available to the general public.",
    "Wir fahren mit dem Zug und mit dem Bus.",
    "The Apache helicopter flew under the bridge.",
    "Version 2.0 was released under great pressure.",
    "This work is not licensed under the MIT License.",
    "The icons were never shipped under the GNU GPL.",
    "The register CC0 holds the capture value of the timer.",
    "Her talk covers the history of the Apache License and of BSD.",
]
LICENSE_MARKERS = {
    "MIT License": "MIT",
    "Apache License": "Apache",
    "GNU General": "GPL",
    "CC BY-NC": "CC-BY-NC",
    "All rights reserved": "proprietary",
}


def lcs_length(first: list, second: list) -> int:
    table = np.zeros((len(first) + 1, len(second) + 1), int)
    for i, j in np.ndindex(len(first), len(second)):
        diagonal = table[i, j] + (first[i] == second[j])
        table[i + 1, j + 1] = max(diagonal, table[i, j + 1], table[i + 1, j])
    return table[-1, -1]


def reference_notices(scanner: LicenseScanner, paragraph: str) -> list[tuple]:
    """Return (family, probability, confirmed, evidence) for families with probability >= 0.5."""

    def normalize(text: str) -> str:
        return (
            f" {' '.join(tokenize_string(text.lower().replace('licence', 'license')))} "
        )

    words = normalize(paragraph).split()
    bigrams = list(map(" ".join, pairwise(words)))
    feature_weights = [
        scanner.weights[ngram]
        for ngram in {*words, *bigrams}
        if ngram in scanner.weights
    ]
    notice_prob, *family_probs = 1 / (
        1 + np.exp(-np.sum([scanner.intercepts, *feature_weights], axis=0))
    )
    clauses = list(map(normalize, re.split(r"(?<!\b[A-Za-z])[.;!?]\s", paragraph)))
    notices = []
    for (family, rule), family_prob in zip(build_match_rules().items(), family_probs):
        grants = (clause for clause in clauses if re.search(rule["granted"], clause))
        is_granted = any(not re.search(rule["denied"], clause) for clause in grants)
        outcomes = [(is_granted, int(is_granted))]
        for template in rule["templates"]:
            if not template["needs_name"] or re.search(
                rule["name"], normalize(paragraph)
            ):
                match_length = lcs_length(bigrams, template["pairs"])
                outcomes.append(
                    (match_length >= 0.75 * len(template["pairs"]), match_length)
                )
        is_confirmed, evidence = max(outcomes)
        notices.append(
            (
                family,
                float(notice_prob * family_prob),
                bool(is_confirmed),
                int(evidence),
            )
        )
    return [notice for notice in notices if notice[1] >= 0.5]


@pytest.fixture(scope="module")
def scanner(spark):
    background_texts = [
        f"{generate_text(seed, 20, 'bb')} mit {seed}" for seed in range(200)
    ]
    background_texts += [None, "", "All rights reserved."]
    return LicenseScanner.fit(create_documents_df(spark, enumerate(background_texts)))


def test_job_detects_licenses_in_sample(spark, sample_dir):
    expected = [
        (
            doc_id,
            sorted(
                family for marker, family in LICENSE_MARKERS.items() if marker in text
            ),
        )
        for doc_id, text in sample_rows(sample_dir, "documents", "doc_id", "text")
    ]
    scanned = document_licenses(spark, sample_dir)
    assert_same_rows(scanned.select("doc_id", "licenses"), expected)
    assert not re.search("Python|Arrow|Pandas|Exchange", physical_plan(scanned))


def test_classifies_held_out_notices(spark, scanner):
    texts = [
        f"{generate_text(1, 30)}.\n{text}\n\n{generate_text(2, 30)}"
        for text in (*HELD_OUT_NOTICES, *UNRECOGNIZED_TEXTS)
    ]
    scanned = scanner.scan(create_documents_df(spark, enumerate(texts))).orderBy(
        "doc_id"
    )
    predicted = [family for (family,) in collect_rows(scanned.select("license"))]
    assert predicted == [
        *HELD_OUT_NOTICES.values(),
        *["unknown"] * len(UNRECOGNIZED_TEXTS),
    ]


def test_dual_licenses_rights_reserved_and_word_order(spark, scanner):
    scanned = scanner.scan(
        create_documents_df(spark, enumerate(MULTI_LICENSE_NOTICES))
    ).select("text", "licenses")
    assert dict(collect_rows(scanned)) == MULTI_LICENSE_NOTICES


def test_full_license_texts_match_only_their_own_family(spark, scanner):
    license_dir = Path("/usr/share/common-licenses")
    names = [
        "Apache-2.0",
        "BSD",
        "GFDL-1.3",
        "GPL-2",
        "GPL-3",
        "LGPL-2",
        "LGPL-2.1",
        "LGPL-3",
    ]
    names += ["MPL-1.1", "MPL-2.0"]
    if not all((license_dir / name).exists() for name in names):
        pytest.skip("this system has no copies of the common licenses")
    scanned = scanner.scan(
        create_documents_df(
            spark, enumerate((license_dir / name).read_text() for name in names)
        )
    )
    families = [name.partition("-")[0] for name in names]
    assert collect_rows(scanned.select("license", "licenses")) == [
        (family, [family]) for family in families
    ]


def test_notices_match_reference(spark, scanner):
    texts = [
        " ".join(text.split())
        for text in (*HELD_OUT_NOTICES, *MULTI_LICENSE_NOTICES, *UNRECOGNIZED_TEXTS)
    ]
    notices = scanner.scan(create_documents_df(spark, enumerate(texts))).selectExpr(
        "doc_id", "inline(notices)"
    )
    assert_same_rows(
        notices.select("doc_id", "family", "probability", "confirmed", "evidence"),
        [
            (doc_id, *notice)
            for doc_id, text in enumerate(texts)
            for notice in reference_notices(scanner, text)
        ],
    )


def test_prediction_without_template_match_is_reported_as_unconfirmed(spark, scanner):
    partial_notice = "Permission is hereby granted, free of charge, to any person"
    scanned = scanner.scan(
        create_documents_df(spark, [(1, partial_notice)]), min_probability=0.3
    ).first()
    assert [(notice.family, notice.confirmed) for notice in scanned.notices] == [
        ("MIT", False)
    ]
    assert scanned.license == "unknown"


def test_edge_case_rows(spark, scanner):
    notice = "Released under the MIT License."
    rows = [(1, None), (2, ""), (None, f"{generate_text(1, 300_000)} {notice}")]
    rows += [(3, f"All rights reserved.\r\n{notice}\n{notice}")] * 2
    scanned = scanner.scan(
        with_extra_columns(
            create_documents_df(spark, rows), "license", "row", "notices"
        )
    )
    assert_same_rows(
        scanned.select("doc_id", "licenses", "notices.paragraph", "row"),
        [(1, [], [], "row"), (2, [], [], "row"), (None, ["MIT"], [0], "row")]
        + [(3, ["MIT"], [0, 1, 2], "row")] * 2,
    )


def test_empty_input(spark):
    assert (
        collect_rows(
            LicenseScanner.fit(create_documents_df(spark, [])).scan(
                create_documents_df(spark, [])
            )
        )
        == []
    )
