"""Reference names and notice texts used to detect common licences."""

from typing import NamedTuple


class Notice(NamedTuple):
    """A reference `text` for the licence `label`, with `key_phrases` that must match exactly.

    If there are no key phrases, the whole text must match exactly.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Unversioned names of the three most common licence families.
FAMILY_NAMES = (
    Notice("mit", "MIT License"),
    Notice("apache", "Apache License"),
    Notice("gpl", "General Public License"),
)

# Standard notices and opening clauses, as published by the licence stewards.
STANDARD_NOTICES = (
    Notice(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
    ),
    Notice(
        "gpl-2.0",
        "GNU General Public License, version 2",
        ("GNU General Public", "version 2"),
    ),
    Notice(
        "gpl-3.0",
        "GNU General Public License, version 3",
        ("GNU General Public", "version 3"),
    ),
    Notice(
        "gpl-2.0",
        "GNU General Public License as published by the Free Software Foundation; either version 2",
        ("GNU General Public", "version 2"),
    ),
    Notice(
        "gpl-3.0",
        "GNU General Public License as published by the Free Software Foundation, either version 3",
        ("GNU General Public", "version 3"),
    ),
    Notice("lgpl", "GNU Lesser General Public License", ("Lesser General Public",)),
    Notice("agpl", "GNU Affero General Public License", ("Affero General Public",)),
    Notice(
        "mpl-2.0", "Mozilla Public License, v. 2.0", ("Mozilla Public License", "2.0")
    ),
    Notice("epl", "Eclipse Public License"),
    Notice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files",
        ("hereby granted, free of charge", "associated documentation"),
    ),
    Notice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Notice(
        "bsd-2-clause",
        "other materials provided with the distribution. THIS SOFTWARE IS PROVIDED",
    ),
    Notice(
        "bsd-3-clause",
        "may be used to endorse or promote products derived from this software without specific"
        " prior written permission",
        ("endorse or promote products", "prior written permission"),
    ),
    Notice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
        ("with or without fee", "hereby granted"),
    ),
    Notice(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
    Notice("cc0", "CC0 1.0"),
    Notice("cc-by-4.0", "CC BY 4.0"),
    Notice("cc-by-4.0", "Creative Commons Attribution 4.0"),
    Notice("cc-by-sa", "CC BY-SA"),
    Notice("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Notice("cc-by-nc", "CC BY-NC"),
    Notice("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Notice("all-rights-reserved", "All rights reserved"),
)

# Common SPDX identifiers. Variants ending in '-only' or '-or-later' match the base identifier.
SPDX_IDENTIFIERS = """
    0BSD AGPL-3.0 Apache-2.0 Artistic-2.0 BSD-2-Clause BSD-3-Clause BSL-1.0 CC-BY-4.0 CC-BY-SA-4.0
    CC0-1.0 EPL-1.0 EPL-2.0 GPL-2.0 GPL-3.0 ISC LGPL-2.1 LGPL-3.0 MIT MPL-2.0 Unlicense Zlib
""".split()

# Abbreviations and aliases used for licences in free text.
SHORT_NAMES = {
    "agpl-3.0": ("AGPLv3", "AGPL v3", "AGPL 3.0"),
    "apache-2.0": ("Apache 2.0",),
    "bsd-2-clause": ("BSD 2-Clause", "2-Clause BSD", "Simplified BSD License"),
    "bsd-3-clause": ("BSD 3-Clause", "3-Clause BSD", "New BSD License"),
    "gpl-2.0": ("GPLv2", "GPL v2", "GPL 2.0"),
    "gpl-3.0": ("GPLv3", "GPL v3", "GPL 3.0"),
    "isc": ("ISC License",),
    "lgpl-2.1": ("LGPLv2.1", "LGPL v2.1", "LGPL 2.1"),
    "lgpl-3.0": ("LGPLv3", "LGPL v3", "LGPL 3.0"),
    "mit": ("MIT licence", "MIT licensed"),
    "mpl-2.0": ("MPL 2.0",),
}

NOTICES = (
    *FAMILY_NAMES,
    *STANDARD_NOTICES,
    *(
        Notice(name.lower(), f"SPDX-License-Identifier: {name}")
        for name in SPDX_IDENTIFIERS
    ),
    *(Notice(label, name) for label, names in SHORT_NAMES.items() for name in names),
)
