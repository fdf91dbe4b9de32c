"""Licence detection tests. The notices are synthetic, based on the wording of public licences."""

import textwrap

import pytest

from hirelake.llm import queries
from hirelake.llm.licence_catalogue import DEFAULT_CATALOGUE
from hirelake.llm.licences import LicenceScanner, scan_licences
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    collect_records,
    read_sample_table,
    very_long_text,
)

MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software, subject to the following conditions:'
)
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies of the Software."
WARRANTY_DISCLAIMER = 'THIS SOFTWARE IS PROVIDED BY EXAMPLE INC. AND CONTRIBUTORS "AS IS" AND ANY WARRANTIES ARE DISCLAIMED.'
BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met:\n"
    "1. Redistributions of source code must retain the above copyright notice, and this list of conditions.\n"
    "2. Redistributions in binary form must reproduce the above copyright notice, and this list of conditions.\n"
)
NON_ENDORSEMENT_CLAUSE = "3. Neither the name of Example may be used to endorse or promote products derived from this software.\n"
GPL_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
    "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
    "option) any later version."
)


def format_as_comment(text: str) -> str:
    return textwrap.fill(text, 60, initial_indent=" * ", subsequent_indent=" * ")


@pytest.mark.parametrize(
    ("text", "licences"),
    [
        ("Released under the MIT Licence", ["MIT"]),
        (
            "A heading without a stop\nLicensed under the Apache License, Version 2.0.",
            ["Apache-2.0"],
        ),
        (
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use it else.',
            ["Apache-2.0"],
        ),
        ("// SPDX-License-Identifier: LGPL-2.1+\nint main() {}", ["LGPL-2.1-or-later"]),
        (
            "Text is available under the Creative Commons Attribution-ShareAlike 4.0 License.",
            ["CC-BY-SA-4.0"],
        ),
        (
            "LICENSED UNDER CC BY-ND 3.0! © Example Ltd. All rights reserved.",
            ["CC-BY-ND-3.0", "All-Rights-Reserved"],
        ),
        (format_as_comment(GPL_HEADER), ["GPL-3.0-or-later"]),
        (
            f"{format_as_comment(MIT_GRANT)}\n *\n{format_as_comment(MIT_NOTICE)}\n *\n{format_as_comment(WARRANTY_DISCLAIMER)}",
            ["MIT"],
        ),
        (f"{MIT_GRANT} {MIT_NOTICE} {WARRANTY_DISCLAIMER}", ["MIT"]),
        (f"{MIT_GRANT}\n\n{WARRANTY_DISCLAIMER}", ["MIT-0"]),
        (BSD + WARRANTY_DISCLAIMER, ["BSD-2-Clause"]),
        (
            f"Copyright 2020 Example. All rights reserved.\n\n{BSD}{NON_ENDORSEMENT_CLAUSE}{WARRANTY_DISCLAIMER}",
            ["BSD-3-Clause"],
        ),
        (f"{MIT_GRANT}\nOne remark. {MIT_NOTICE}", ["MIT"]),
        (f"{MIT_GRANT}\nOne remark. And another. {MIT_NOTICE}", []),
        (f"{MIT_NOTICE}\n{MIT_GRANT}", []),
        ("This code is not licensed under the MIT License.", []),
        (
            "We compared the MIT License with the GNU General Public License, version 3.",
            [],
        ),
    ],
)
def test_matches_only_complete_sentences_in_order(text, licences):
    scanner = LicenceScanner(DEFAULT_CATALOGUE, max_gap=1)
    assert [
        finding.licence for finding in scanner.findings(list(scanner.sentences(text)))
    ] == licences


def test_rules_reference_exactly_the_catalogue_sentences():
    assert {name for rule in DEFAULT_CATALOGUE.rules for name in rule.sentences} == set(
        DEFAULT_CATALOGUE.sentences
    )


def test_detects_notices_at_any_position_and_reports_strictest_category(spark):
    first_notice = "Released under the MIT License."
    last_notice = "Licensed under CC BY-NC 4.0."
    text = f"😀 {generate_prose(1)} {first_notice}\n{very_long_text()}\nA heading\n{last_notice}"
    licensed_row, *other_rows = collect_records(
        scan_licences(make_documents_df(spark, [text, *EDGE_CASE_TEXTS]))
    )
    assert [
        text[span["start"] : span["end"]] for span in licensed_row["licence_spans"]
    ] == [first_notice, last_notice]
    assert (licensed_row["licences"], licensed_row["licence_category"]) == (
        ["CC-BY-NC-4.0", "MIT"],
        "restricted",
    )
    assert all(
        (row["licences"], row["licence_category"]) == ([], "none") for row in other_rows
    )


def test_licences_query_finds_all_notices_in_corpus(spark, medium_export):
    notices = {
        "All-Rights-Reserved": "All rights reserved.",
        "Apache-2.0": "Apache License, Version 2.0.",
        "CC-BY-NC-4.0": "CC BY-NC 4.0.",
        "GPL-3.0-only": "GNU General Public License, version 3.",
        "MIT": "the MIT License.",
    }
    texts = [row["text"] for row in read_sample_table(medium_export, "documents")]
    expected = [
        [licence for licence, notice in notices.items() if notice in text]
        for text in texts
    ]
    assert any(expected)
    assert [
        row["licences"]
        for row in collect_records(queries.document_licences(spark, medium_export))
    ] == expected
