"""Templates for the names and standard notices of common public licenses."""

from typing import NamedTuple


class Template(NamedTuple):
    """A ``text`` that identifies a license.

    Up to ``percent_edits`` percent of its words may be substituted, inserted or deleted.
    """

    label: str
    text: str
    percent_edits: int = 0


def build_notice_template(label: str, text: str) -> Template:
    """Build a fuzzy-match template for a notice, since authors often reword it slightly and insert their own names."""
    return Template(label, text, percent_edits=20)


FAMILY_NAMES = (
    Template("mit", "MIT License"),
    Template("apache", "Apache License"),
    Template("gpl", "General Public License"),
)

# Maps each Creative Commons license abbreviation to its full name.
_CREATIVE_COMMONS_LICENSES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
# (label, name, version) for each GNU license.
_GNU_LICENSES = (
    ("gpl-2.0", "GNU General Public License", "2"),
    ("gpl-3.0", "GNU General Public License", "3"),
    ("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    ("lgpl-3.0", "GNU Lesser General Public License", "3"),
    ("agpl-3.0", "GNU Affero General Public License", "3"),
)

EXACT_NAME_TEMPLATES = (
    Template("all-rights-reserved", "All rights reserved"),
    Template("apache-2.0", "Apache License, Version 2.0"),
    Template("bsd-2-clause", "BSD 2-Clause"),
    Template("bsd-3-clause", "BSD 3-Clause"),
    Template("cc0-1.0", "CC0 1.0"),
    Template("gfdl", "GNU Free Documentation License"),
    Template("mpl", "Mozilla Public License"),
    *(
        Template(label, f"{name}, version {version}")
        for label, name, version in _GNU_LICENSES
    ),
    *(
        Template(f"cc-{short_name.lower()}-{version}", f"{name} {version}")
        for short_name, full_name in _CREATIVE_COMMONS_LICENSES.items()
        for name in (f"CC {short_name}", f"Creative Commons {full_name}")
        for version in ("3.0", "4.0")
    ),
)

NOTICE_TEMPLATES = (
    build_notice_template(
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    build_notice_template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    build_notice_template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    build_notice_template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    build_notice_template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at",
    ),
    build_notice_template(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    *(
        build_notice_template(
            label,
            f"is free software: you can redistribute it and/or modify it under the terms of the {name} as published by "
            f"the Free Software Foundation, either version {version} of the License",
        )
        for label, name, version in _GNU_LICENSES
    ),
)

KNOWN_LICENSES = (*FAMILY_NAMES, *EXACT_NAME_TEMPLATES, *NOTICE_TEMPLATES)
