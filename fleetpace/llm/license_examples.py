"""Training examples for the license classifier, generated by filling templates with license names.

The sentences are synthetic. Every fourth template of each kind is held out entirely, so the
classifier is calibrated on unseen phrasings.
"""

import random
from collections.abc import Iterator

from fleetpace.llm.license_notices import FAMILIES, RIGHTS_RESERVED_NOTICE

GRANT_TEMPLATES = (
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under a {}.",
    "Published under {} terms.",
    "Distributed under the terms of the {}.",
    "Text is available under the {}; additional terms may apply.",
    "Use of this source code is governed by a {} that can be found in the LICENSE file.",
    "The data set is made available under the {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
    "This package uses the {}.",
    "Except where noted, content on this site is licensed under {}.",
    "Photo: J. Doe, {}",
    "Image credit: Example Archive ({})",
    "You can use, share and modify it under the {}.",
    "Code and documentation are provided under the {}, without warranty.",
    "All files are covered by the {}.",
    "Redistribution is subject to the {}.",
    "This tool is {} licensed.",
    "Copyright 2020 Example Inc. Licensed {}.",
    "Cover photo by J. Doe ({})",
    "Photo by the city archive / {}",
    "Image by J. Doe, {}, cropped",
    "Credit: Example News, {}",
)
MULTI_LICENSE_TEMPLATES = (
    "SPDX-License-Identifier: {} OR {}",
    "Dual licensed under the {} and the {}.",
    "The code is under the {}, and the manual under the {}.",
    "Licensed under either of {} or {}, at your option.",
)
# Sentences that mention a license, or something with the same name, without granting it.
MENTION_TEMPLATES = (
    "This file is not licensed under the {}.",
    "The logo is not released under the {}.",
    "It was never distributed under the terms of the {}.",
    "The fonts are not published under the {}.",
    "The samples aren't covered by the {}.",
    "Text is no longer available under the {}.",
    "The {} is popular with students.",
    "Lawyers disagree about what the {} means.",
    "We compared the {} with other licenses.",
    "{} was first published many years ago.",
    "What is the difference between the {} and a patent?",
    "Write the value to {} before the next cycle.",
)
# Sentences that share vocabulary with license notices but name no known license.
HARD_NEGATIVES = (
    "They renewed their driving license.",
    "They studied at MIT and work in general practice.",
    "The Apache server was released to the general public in version 2.0.",
    "Permission to land was granted to any person on board.",
    "All seats are reserved, and all people have rights.",
    "The domain is available to the public free of charge.",
    "Old books are studied in the public library.",
    "A gnu grazed on the commons.",
)

_HOLDOUT_MODULUS = 4
_OTHER_LICENSES = ("Example License, version 1.0", "Example Public License")
# Each template yields many examples, so fixed sentences are repeated to compensate.
_REPEATS = 8
_FRAGMENT_WORDS = 10


def generate_examples() -> Iterator[dict]:
    """Yield examples with ``text``, ``families``, ``is_notice`` and ``held_out`` fields."""
    rng = random.Random(0)

    def make_example(
        text: str, families: list[str], is_notice: bool, index: int = 1
    ) -> dict:
        held_out = index % _HOLDOUT_MODULUS == 0
        return {
            "text": text,
            "families": families,
            "is_notice": is_notice,
            "held_out": held_out,
        }

    for templates, is_notice in (
        (GRANT_TEMPLATES, True),
        (MULTI_LICENSE_TEMPLATES, True),
        (MENTION_TEMPLATES, False),
    ):
        for index, template in enumerate(templates, 1):
            for family, spec in FAMILIES.items():
                for name in rng.choices(
                    spec.names, k=2 if templates is GRANT_TEMPLATES else 4
                ):
                    families = [
                        family,
                        *rng.sample(list(FAMILIES), template.count("{}") - 1),
                    ]
                    other_names = (
                        rng.choice(FAMILIES[other].names) for other in families[1:]
                    )
                    yield make_example(
                        template.format(name, *other_names), families, is_notice, index
                    )
    for index, template in enumerate(GRANT_TEMPLATES, 1):
        yield from (
            make_example(template.format(name), [], True, index)
            for name in _OTHER_LICENSES
        )
    for index, text in enumerate(HARD_NEGATIVES, 1):
        yield from [make_example(text, [], False, index)] * _REPEATS

    passages = [
        (name, text)
        for name, spec in FAMILIES.items()
        for text in spec.headers + spec.terms
    ]
    for family, text in [*passages, RIGHTS_RESERVED_NOTICE]:
        words = text.split()
        yield from [make_example(text, [family], True)] * _REPEATS
        for start in range(0, len(words) - _FRAGMENT_WORDS // 2, _FRAGMENT_WORDS // 4):
            yield make_example(
                " ".join(words[start : start + _FRAGMENT_WORDS]), [family], True
            )
