"""Templates for license detection: full texts of public licenses, their standard notices and their names.

The files in `license_texts` are reference data for matching. None of them is this library's own license.
"""

from dataclasses import dataclass
from importlib.resources import files

# Confidence that a document is under the license, given a complete match of each type.
TEXT, TAG, NOTICE, MENTION = 1.0, 0.9, 0.8, 0.5


@dataclass(frozen=True)
class LicenseTemplate:
    """Reference text that identifies a license. `key_phrases` must match verbatim and default to the whole text."""

    label: str
    name: str
    text: str
    key_phrases: tuple[str, ...] = ()
    strength: float = MENTION


FAMILY_NAME_TEMPLATES = (
    LicenseTemplate("mit", "mit name", "MIT License"),
    LicenseTemplate("apache", "apache name", "Apache License"),
    LicenseTemplate("gpl", "gpl name", "General Public License"),
)

# Phrases that distinguish each full license text from similar licenses and from its other versions.
_KEY_PHRASES = {
    "apache-2.0": ("Apache License Version 2.0, January 2004",),
    "artistic-1.0-perl": ('The "Artistic License" Preamble', "C subroutines"),
    "bsd-2-clause": ("source and binary forms", "in binary form must reproduce"),
    "bsd-3-clause": (
        "source and binary forms",
        "in binary form must reproduce",
        "to endorse or promote",
    ),
    "cc0-1.0": ("CC0 1.0 Universal",),
    "gfdl-1.2": ("Free Documentation License Version 1.2",),
    "gfdl-1.3": ("Free Documentation License Version 1.3",),
    "gpl-1.0": ("GNU General Public License Version 1, February 1989",),
    "gpl-2.0": ("GNU General Public License Version 2, June 1991",),
    "gpl-3.0": ("GNU General Public License Version 3, 29 June 2007",),
    "isc": ("with or without fee", "appear in all copies"),
    "lgpl-2.0": ("Library General Public License Version 2, June 1991",),
    "lgpl-2.1": ("Lesser General Public License Version 2.1, February 1999",),
    "lgpl-3.0": ("Lesser General Public License Version 3, 29 June 2007",),
    "mit": (
        "is hereby granted, free of charge",
        "without restriction",
        "shall be included",
    ),
    "mpl-1.1": ("Mozilla Public License Version 1.1",),
    "mpl-2.0": ("Mozilla Public License Version 2.0",),
    "zlib": ("without any express or implied warranty", "must not be misrepresented"),
}
FULL_TEXT_TEMPLATES = tuple(
    LicenseTemplate(
        label,
        f"{label} text",
        (files(__package__) / "license_texts" / f"{label}.txt").read_text(),
        phrases,
        TEXT,
    )
    for label, phrases in _KEY_PHRASES.items()
)

_GNU_LICENSES = [
    ("gpl-1.0", "GNU General Public License", "1"),
    ("gpl-2.0", "GNU General Public License", "2"),
    ("gpl-3.0", "GNU General Public License", "3"),
    ("lgpl-2.0", "GNU Library General Public License", "2"),
    ("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    ("lgpl-3.0", "GNU Lesser General Public License", "3"),
    ("agpl-3.0", "GNU Affero General Public License", "3"),
]
_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the {} as published by "
    "the Free Software Foundation, either version {} of the License"
)
_GNU_TEMPLATES = tuple(
    template
    for label, title, version in _GNU_LICENSES
    for template in [
        LicenseTemplate(
            label,
            f"{label} name",
            f"{title}, version {version}",
            (title, f"version {version}"),
        ),
        LicenseTemplate(label, f"{label} code", f"{label.partition('-')[0]}v{version}"),
        LicenseTemplate(
            label,
            f"{label} notice",
            _GNU_NOTICE.format(title, version),
            (title, f"version {version}"),
            NOTICE,
        ),
    ]
)

# Other licenses identified by title and version.
_TITLES = {
    "apache": ("Apache License", ["2.0"]),
    "artistic": ("Artistic License", ["2.0"]),
    "bsl": ("Boost Software License", ["1.0"]),
    "cddl": ("Common Development and Distribution License", ["1.0", "1.1"]),
    "epl": ("Eclipse Public License", ["1.0", "2.0"]),
    "gfdl": ("GNU Free Documentation License", ["1.1", "1.2", "1.3"]),
    "mpl": ("Mozilla Public License", ["1.1", "2.0"]),
    "ofl": ("Open Font License", ["1.1"]),
}
_VERSIONED_TEMPLATES = tuple(
    LicenseTemplate(
        f"{family}-{version}",
        f"{family}-{version} name",
        f"{title} {version}",
        (title, version),
    )
    for family, (title, versions) in _TITLES.items()
    for version in versions
)


def _creative_commons_name(terms: str, version: str) -> str:
    no_derivatives = "NoDerivatives" if version == "4.0" else "NoDerivs"
    names = {
        "by": "Attribution",
        "nc": "NonCommercial",
        "sa": "ShareAlike",
        "nd": no_derivatives,
    }
    return " ".join(["Creative Commons", *map(names.get, terms.split("-"))])


_CREATIVE_COMMONS_TEMPLATES = tuple(
    LicenseTemplate(
        f"cc-{terms}-{version}", f"cc-{terms}-{version} {form}", f"{text} {version}"
    )
    for terms in ["by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd"]
    for version in ["2.0", "2.5", "3.0", "4.0"]
    for form, text in [
        ("code", f"CC {terms}"),
        ("name", _creative_commons_name(terms, version)),
        ("link", f"creativecommons.org/licenses/{terms}"),
    ]
)

_NOTICE_TEMPLATES = (
    LicenseTemplate(
        "mit",
        "mit notice",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
        ("permission is hereby granted", "free of charge", "without restriction"),
        NOTICE,
    ),
    LicenseTemplate(
        "apache-2.0",
        "apache-2.0 notice",
        'under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with '
        "the License",
        ("apache license", "2.0", "except in compliance"),
        NOTICE,
    ),
    LicenseTemplate(
        "mpl-2.0",
        "mpl-2.0 notice",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file",
        ("mozilla public license", "2.0"),
        NOTICE,
    ),
    LicenseTemplate(
        "bsd",
        "bsd notice",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        ("source and binary forms", "are permitted"),
        NOTICE,
    ),
    LicenseTemplate(
        "isc",
        "isc notice",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        ("with or without fee", "is hereby granted"),
        NOTICE,
    ),
    LicenseTemplate(
        "unlicense",
        "unlicense notice",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered", "public domain"),
        NOTICE,
    ),
    LicenseTemplate("cc0-1.0", "cc0-1.0 code", "CC0 1.0"),
    LicenseTemplate(
        "all-rights-reserved", "reservation of rights", "All rights reserved"
    ),
)

TEMPLATES = (
    *FAMILY_NAME_TEMPLATES,
    *FULL_TEXT_TEMPLATES,
    *_GNU_TEMPLATES,
    *_VERSIONED_TEMPLATES,
    *_CREATIVE_COMMONS_TEMPLATES,
    *_NOTICE_TEMPLATES,
)
