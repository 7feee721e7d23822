"""Default notice templates for license scanning."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A license identifier, its kind (one of KINDS), and one variant of its notice text."""

    license: str
    kind: str
    text: str


# Ordered from least to most restrictive.
KINDS = (
    "public domain",
    "permissive",
    "copyleft",
    "no derivatives",
    "non-commercial",
    "proprietary",
)

# Identifier, kind, and the names that notices use for the license.
_NAMED_LICENSES = (
    ("CC0-1.0", "public domain", ("CC0 1.0", "CC0")),
    ("Unlicense", "public domain", ("the Unlicense",)),
    ("MIT", "permissive", ("the MIT License",)),
    ("ISC", "permissive", ("the ISC License",)),
    ("BSD", "permissive", ("the BSD License",)),
    (
        "BSD-2-Clause",
        "permissive",
        ("the BSD 2-Clause License", "the 2-Clause BSD License"),
    ),
    (
        "BSD-3-Clause",
        "permissive",
        ("the BSD 3-Clause License", "the 3-Clause BSD License"),
    ),
    (
        "Apache-2.0",
        "permissive",
        (
            "the Apache License, Version 2.0",
            "the Apache License 2.0",
            "the Apache 2.0 License",
        ),
    ),
    (
        "MPL-2.0",
        "copyleft",
        ("the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0"),
    ),
    ("GPL", "copyleft", ("the GNU General Public License", "the GNU GPL")),
    ("GPL-2.0", "copyleft", ("the GNU General Public License, version 2", "the GPLv2")),
    ("GPL-3.0", "copyleft", ("the GNU General Public License, version 3", "the GPLv3")),
    ("LGPL", "copyleft", ("the GNU Lesser General Public License",)),
    ("AGPL", "copyleft", ("the GNU Affero General Public License",)),
    ("GFDL", "copyleft", ("the GNU Free Documentation License",)),
)

# Creative Commons licenses: abbreviation, full name, and kind.
_CREATIVE_COMMONS = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "no derivatives"),
    ("BY-NC", "Attribution-NonCommercial", "non-commercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "non-commercial"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "non-commercial"),
)

_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "Available under",
)

_GPL_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
    "Public License as published by the Free Software Foundation, either version {} of the License, or (at your "
    "option) any later version."
)

# Grant clauses of licenses that are usually included in full rather than cited by name.
_GRANTS = (
    Template("All-Rights-Reserved", "proprietary", "All rights reserved."),
    Template(
        "Unlicense",
        "public domain",
        "This is free and unencumbered software released into the public domain.",
    ),
    Template(
        "MIT",
        "permissive",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so",
    ),
    Template(
        "ISC",
        "permissive",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    Template(
        "BSD",
        "permissive",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
    ),
    Template(
        "MPL-2.0",
        "copyleft",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    Template("GPL-2.0", "copyleft", _GPL_HEADER.format(2)),
    Template("GPL-3.0", "copyleft", _GPL_HEADER.format(3)),
)


def standard_templates() -> list[Template]:
    cc_licenses = [
        (
            f"CC-{code}-{version}",
            kind,
            (f"CC {code} {version}", f"a Creative Commons {full_name} {version}"),
        )
        for code, full_name, kind in _CREATIVE_COMMONS
        for version in ("3.0", "4.0")
    ]
    citation_templates = [
        Template(identifier, kind, f"{prefix} {name}")
        for identifier, kind, names in (*_NAMED_LICENSES, *cc_licenses)
        for name in names
        for prefix in _NOTICE_PREFIXES
    ]
    return [*citation_templates, *_GRANTS]
