"""Names, patterns and passages that identify license families, based on the public license texts.

Patterns match normalized text: lowercase tokens delimited by single spaces, with every number
replaced by ``0``.
"""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseFamily:
    """Identifying names and passages for a license family.

    Attributes:
        names: Common names and SPDX identifiers, used to generate training examples.
        pattern: Regex matching any spelling of this family's name, but no other family's.
        headers: Passages from the standard notices that apply the license to a work.
        terms: Passages found only in the full license text.
        cites: Other families referenced in the full license text.
    """

    names: tuple[str, ...]
    pattern: str
    headers: tuple[str, ...] = ()
    terms: tuple[str, ...] = ()
    cites: tuple[str, ...] = ()


def _gnu_header(work_type: str, license_name: str) -> str:
    return (
        f"This {work_type} is free software: you can redistribute it and/or modify it under the terms of"
        f" the GNU {license_name} as published by the Free Software Foundation"
    )


def _creative_commons_names(*clauses: tuple[str, str]) -> tuple[str, ...]:
    short_name, long_name = (
        "-".join(parts) for parts in zip(("BY", "Attribution"), *clauses)
    )
    full_name = f"Creative Commons {long_name}"
    return (
        f"CC-{short_name}-4.0",
        f"CC {short_name}",
        f"{full_name} 4.0 International License",
        full_name,
    )


_CC_BY_PATTERN = "(?:cc by|creative commons (?:by|attribution))"
_NC = "nc|non ?commercial"
_ND = r"nd|no ?deriv\w*"
_SA = "sa|share ?alike"

FAMILIES = {
    "AGPL": LicenseFamily(
        ("AGPL-3.0-only", "GNU Affero General Public License", "GNU AGPL", "AGPLv3"),
        "agplv?|affero (?:gpl|general public license)",
        (_gnu_header("program", "Affero General Public License"),),
        (
            "The GNU Affero General Public License is a free, copyleft license for software and"
            " other kinds of works, specifically designed to ensure cooperation with the community",
        ),
        ("GPL",),
    ),
    "Apache": LicenseFamily(
        ("Apache-2.0", "Apache License, Version 2.0", "Apache Software License"),
        "apache (?:v |version )?0|apache (?:software )?license",
        (
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this'
            " file except in compliance with the License.",
        ),
        (
            '"License" shall mean the terms and conditions for use, reproduction, and distribution'
            " as defined by Sections 1 through 9 of this document.",
            "each Contributor hereby grants to You a perpetual, worldwide, non-exclusive,"
            " no-charge, royalty-free, irrevocable copyright license to reproduce, prepare"
            " Derivative Works of, publicly display, publicly perform, sublicense, and distribute"
            " the Work and such Derivative Works in Source or Object form.",
        ),
    ),
    "BSD": LicenseFamily(
        (
            "BSD-3-Clause",
            "BSD 2-Clause License",
            "BSD License",
            "BSD-style license",
            "BSD",
        ),
        "bsd",
        (
            "Redistribution and use in source and binary forms, with or without modification, are"
            " permitted provided that the following conditions are met",
            "Redistributions in binary form must reproduce the above copyright notice, this list of"
            " conditions and the following disclaimer in the documentation and/or other materials",
        ),
    ),
    "CC-BY": LicenseFamily(
        _creative_commons_names(), f"{_CC_BY_PATTERN}(?! (?:{_NC}|{_ND}|{_SA}) )"
    ),
    "CC-BY-NC": LicenseFamily(
        _creative_commons_names(("NC", "NonCommercial"))
        + _creative_commons_names(("NC", "NonCommercial"), ("SA", "ShareAlike"))
        + _creative_commons_names(("NC", "NonCommercial"), ("ND", "NoDerivatives")),
        f"{_CC_BY_PATTERN} (?:{_NC})",
    ),
    "CC-BY-ND": LicenseFamily(
        _creative_commons_names(("ND", "NoDerivatives")), f"{_CC_BY_PATTERN} (?:{_ND})"
    ),
    "CC-BY-SA": LicenseFamily(
        _creative_commons_names(("SA", "ShareAlike")), f"{_CC_BY_PATTERN} (?:{_SA})"
    ),
    "GFDL": LicenseFamily(
        ("GFDL-1.3", "GNU Free Documentation License"),
        "gfdl|free documentation license",
        (
            "Permission is granted to copy, distribute and/or modify this document under the terms"
            " of the GNU Free Documentation License",
        ),
        (
            "The purpose of this License is to make a manual, textbook, or other functional and"
            ' useful document "free" in the sense of freedom',
        ),
        ("CC-BY-SA", "GPL"),
    ),
    "GPL": LicenseFamily(
        (
            "GPL-2.0-only",
            "GPL-3.0-or-later",
            "GNU General Public License",
            "GNU GPL",
            "GPLv2",
        ),
        "(?<!lesser )(?<!library )(?<!affero )(?:gplv?|general public license)",
        (_gnu_header("program", "General Public License"),),
        (
            "The licenses for most software are designed to take away your freedom to share and"
            " change it. By contrast, the GNU General Public License is intended to guarantee your"
            " freedom to share and change free software",
            "The GNU General Public License is a free, copyleft license for software and other"
            " kinds of works.",
        ),
        ("AGPL", "LGPL"),
    ),
    "ISC": LicenseFamily(
        ("ISC License", "ISC"),
        "isc",
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with"
            " or without fee is hereby granted, provided that the above copyright notice and this"
            " permission notice appear in all copies.",
        ),
    ),
    "LGPL": LicenseFamily(
        (
            "LGPL-2.1-or-later",
            "GNU Lesser General Public License",
            "GNU LGPL",
            "LGPLv3",
        ),
        "lgplv?|(?:lesser|library) (?:gpl|general public license)",
        (
            _gnu_header("library", "Lesser General Public License"),
            _gnu_header("library", "Library General Public License"),
        ),
        (
            "This license, the Lesser General Public License, applies to some specially"
            " designated software packages",
            "This license, the Library General Public License, applies to some specially"
            " designated Free Software Foundation software",
            "This version of the GNU Lesser General Public License incorporates the terms and"
            " conditions of version 3 of the GNU General Public License, supplemented by the"
            " additional permissions listed below.",
        ),
        ("GPL",),
    ),
    "MIT": LicenseFamily(
        ("MIT License", "MIT-style license", "MIT"),
        "mit",
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
            ' software and associated documentation files (the "Software"), to deal in the Software'
            " without restriction",
            "The above copyright notice and this permission notice shall be included in all copies"
            " or substantial portions of the Software.",
        ),
    ),
    "MPL": LicenseFamily(
        ("MPL-2.0", "Mozilla Public License", "Mozilla Public License, v. 2.0"),
        "mplv?|mozilla public license",
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
            " If a copy of the MPL was not distributed with this file, You can obtain one",
            "The contents of this file are subject to the Mozilla Public License Version 1.1 (the"
            ' "License"); you may not use this file except in compliance with the License.',
        ),
        (
            '"Contributor" means each individual or legal entity that creates, contributes to the'
            " creation of, or owns Covered Software.",
            'Netscape Communications Corporation ("Netscape") may publish revised and/or new'
            " versions of the License from time to time.",
        ),
        ("AGPL", "GPL", "LGPL"),
    ),
    "proprietary": LicenseFamily(
        ("proprietary license",),
        "proprietary license",
        (
            "No part of this publication may be reproduced without prior written permission.",
            "Proprietary and confidential. Unauthorized copying is strictly prohibited.",
            "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        ),
    ),
    "public-domain": LicenseFamily(
        ("CC0-1.0", "CC0", "Unlicense", "Creative Commons Zero"),
        "cc0|unlicense|creative commons zero",
        (
            "This is free and unencumbered software released into the public domain.",
            "This work has been dedicated to the public domain.",
            "Placed in the public domain.",
            "Placed this in the public domain.",
        ),
        (
            "Affirmer hereby overtly, fully, permanently, irrevocably and unconditionally waives,"
            " abandons, and surrenders all of Affirmer's Copyright and Related Rights",
        ),
    ),
}

# Marks a work as proprietary unless a license is also granted, as in many standard headers.
RIGHTS_RESERVED_NOTICE = "proprietary", "All rights reserved."

# Patterns for the phrases that precede a license name in a grant or in a Creative Commons credit
# line, for negations of a grant, and for clause boundaries.
GRANT_PATTERN = "under|licensed|(?<=^ )license|identifier|(?:governed|covered) by|subject to|uses? the"
CREDIT_PATTERN = "photo|image|credit"
NEGATION_PATTERN = "not|never|no longer|neither|nor|cannot|t|nothing|none|without|instead of|rather than"
CLAUSE_END_PATTERN = (
    r"(?<!\b[A-Za-z])[.;!?](?:\s|$)|(?i)\b(?:but|except)\b|(?=\blicen[cs]e\W?:)"
)

# Words too common to count as evidence on their own.
STOP_WORDS = frozenset(
    "0 a all and any are as be been by can for has in into is it may of on or that the they this to"
    " was with you".split()
)
