"""Notice templates used for licence detection."""

import re
import string
from dataclasses import dataclass

from skytrace.llm.columns import WORD_PATTERN

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@dataclass(frozen=True)
class LicenseTemplate:
    """The standard text of a licence notice, with required key phrases in braces.

    All key phrases must appear at the same relative word offsets as in the template. Other words
    only raise the score. Matching ignores punctuation, whitespace and ASCII case.
    """

    label: str
    notice: str

    def __post_init__(self) -> None:
        if not any(is_required for _, is_required in self._marked_words()):
            raise ValueError(f"a {self.label} template has no key phrase")

    def _marked_words(self) -> list[tuple[str, bool]]:
        parts = re.split("[{}]", self.notice.translate(_LOWER_CASE))
        return [
            (word, i % 2 == 1)
            for i, part in enumerate(parts)
            for word in re.findall(WORD_PATTERN, part)
        ]

    def words(self) -> list[tuple[int, str, bool]]:
        """Return ``(offset, word, is_required)`` tuples, offset from the first required word."""
        tokens = self._marked_words()
        anchor = [is_required for _, is_required in tokens].index(True)
        return [
            (i - anchor, word, is_required)
            for i, (word, is_required) in enumerate(tokens)
        ]


# Short-form notices for the three most commonly mentioned licences.
BASE_TEMPLATES = (
    LicenseTemplate("mit", "released {under the MIT License}"),
    LicenseTemplate("apache-2", "licensed under the {Apache License, Version 2}.0"),
    LicenseTemplate("cc-by-nc", "licensed under {CC BY-NC} 4.0"),
)

# Opening words, standard headers, full names and SPDX tags of widely used public licences.
TEMPLATES = (
    *BASE_TEMPLATES,
    LicenseTemplate(
        "mit",
        "{Permission is hereby granted, free of charge}, to any {person obtaining} a copy of this"
        " software and associated documentation files",
    ),
    LicenseTemplate("mit", "{SPDX-License-Identifier: MIT}"),
    LicenseTemplate("apache-2", "{SPDX-License-Identifier: Apache-2}.0"),
    LicenseTemplate("apache-2", "http://www.{apache.org/licenses/LICENSE-2}.0"),
    LicenseTemplate(
        "cc-by-nc", "{Creative Commons Attribution-NonCommercial} 4.0 International"
    ),
    LicenseTemplate("cc-by-sa", "licensed under {CC BY-SA} 4.0"),
    LicenseTemplate(
        "cc-by-sa", "{Creative Commons Attribution-ShareAlike} 4.0 International"
    ),
    LicenseTemplate("cc-by", "licensed under {CC BY 4.0}"),
    LicenseTemplate("cc-by", "{Creative Commons Attribution 4.0} International"),
    LicenseTemplate("cc0", "{CC0 1.0} Universal Public Domain Dedication"),
    *(
        LicenseTemplate(f"gpl-{version}", notice.replace("#", str(version)))
        for version in (2, 3)
        for notice in (
            "licensed under the {GNU General Public License, version #}",
            "under the terms of the {GNU General Public License} as published by the Free Software"
            " Foundation, either {version #} of the License",
            "{SPDX-License-Identifier: GPL-#}.0",
        )
    ),
    LicenseTemplate(
        "lgpl", "under the terms of the {GNU Lesser General Public License}"
    ),
    LicenseTemplate(
        "agpl", "under the terms of the {GNU Affero General Public License}"
    ),
    LicenseTemplate(
        "mpl-2", "subject to the terms of the {Mozilla Public License}, v. {2.0}"
    ),
    LicenseTemplate(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification,"
        " {are permitted} provided that the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose"
        " {with or without fee} is hereby granted",
    ),
    LicenseTemplate(
        "unlicense",
        "This is {free and unencumbered software} released into the public domain",
    ),
    LicenseTemplate("all-rights-reserved", "{All rights reserved}"),
)
