"""Text templates for detecting common licences."""

from __future__ import annotations

from typing import NamedTuple


class LicenceTemplate(NamedTuple):
    """One wording of a licence notice. ``licence`` is the SPDX identifier, if one exists.

    ``includes`` lists the licences whose text is contained in this one. They are suppressed when this template matches.
    """

    licence: str
    kind: str
    text: str
    includes: tuple[str, ...] = ()


# Maps each licence to its kind and the aliases used in one-line notices.
_LICENCES = {
    "MIT": ("permissive", ["the MIT License"]),
    "ISC": ("permissive", ["the ISC License"]),
    "Zlib": ("permissive", ["the zlib License"]),
    "BSD-2-Clause": ("permissive", ["the BSD 2-Clause License"]),
    "BSD-3-Clause": ("permissive", ["the BSD 3-Clause License"]),
    "Apache-2.0": (
        "permissive",
        ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    ),
    "MPL-1.1": ("copyleft", []),
    "MPL-2.0": ("copyleft", ["the Mozilla Public License, version 2.0"]),
    "GPL-1.0": ("copyleft", []),
    "GPL-2.0": (
        "copyleft",
        ["the GNU General Public License, version 2", "the GPLv2", "the GPL v2"],
    ),
    "GPL-3.0": (
        "copyleft",
        ["the GNU General Public License, version 3", "the GPLv3", "the GPL v3"],
    ),
    "LGPL-2.0": ("copyleft", []),
    "LGPL-2.1": ("copyleft", ["the GNU Lesser General Public License, version 2.1"]),
    "LGPL-3.0": ("copyleft", ["the GNU Lesser General Public License, version 3"]),
    "AGPL-3.0": ("copyleft", ["the GNU Affero General Public License, version 3"]),
    "GFDL-1.2": ("copyleft", []),
    "GFDL-1.3": ("copyleft", ["the GNU Free Documentation License, version 1.3"]),
    "CC-BY-4.0": (
        "permissive",
        ["CC BY 4.0", "a Creative Commons Attribution 4.0 International License"],
    ),
    "CC-BY-SA-4.0": (
        "copyleft",
        [
            "CC BY-SA 4.0",
            "a Creative Commons Attribution-ShareAlike 4.0 International License",
        ],
    ),
    "CC-BY-NC-4.0": (
        "restricted",
        [
            "CC BY-NC 4.0",
            "a Creative Commons Attribution-NonCommercial 4.0 International License",
        ],
    ),
    "CC-BY-ND-4.0": (
        "restricted",
        [
            "CC BY-ND 4.0",
            "a Creative Commons Attribution-NoDerivatives 4.0 International License",
        ],
    ),
    "CC-BY-NC-SA-4.0": ("restricted", ["CC BY-NC-SA 4.0"]),
    "CC-BY-NC-ND-4.0": ("restricted", ["CC BY-NC-ND 4.0"]),
    "CC0-1.0": ("public domain", ["CC0 1.0"]),
    "Unlicense": ("public domain", []),
    "All-Rights-Reserved": ("restricted", []),
}

# Maps a licence to the other licences whose wording appears in its text.
_INCLUDED_LICENCES = {
    "BSD-2-Clause": ("All-Rights-Reserved",),
    "BSD-3-Clause": ("All-Rights-Reserved", "BSD-2-Clause"),
}

# Common prefixes of one-line notices.
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
)

# The standard GNU licence notice and the placeholder values for each licence.
_GNU_NOTICE = """This {} is free software: you can redistribute it and/or modify it under the terms of the
    GNU {} Public License as published by the Free Software Foundation, either version {} of the License,
    or (at your option) any later version."""
_GNU_TERMS = {
    "GPL-1.0": ("program", "General", "1"),
    "GPL-2.0": ("program", "General", "2"),
    "GPL-3.0": ("program", "General", "3"),
    "LGPL-2.0": ("library", "Library General", "2"),
    "LGPL-2.1": ("library", "Lesser General", "2.1"),
    "LGPL-3.0": ("library", "Lesser General", "3"),
    "AGPL-3.0": ("program", "Affero General", "3"),
}

# The standard GNU Free Documentation License notice, with a placeholder for the version.
_GFDL_NOTICE = """Permission is granted to copy, distribute and/or modify this document under the terms of the GNU
    Free Documentation License, Version {} or any later version published by the Free Software Foundation;
    with no Invariant Sections, no Front-Cover Texts, and no Back-Cover Texts."""

# The distinguishing paragraph of each licence or its standard header.
_LICENCE_TEXTS = (
    {
        "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions:""",
        "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
        is hereby granted, provided that the above copyright notice and this permission notice appear in all
        copies.""",
        "Zlib": """Permission is granted to anyone to use this software for any purpose, including commercial
        applications, and to alter it and redistribute it freely, subject to the following restrictions:""",
        "BSD-2-Clause": """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met:""",
        "BSD-3-Clause": """Neither the name of the copyright holder nor the names of its contributors may be used to
        endorse or promote products derived from this software without specific prior written permission.""",
        "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
        "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
        the MPL was not distributed with this file, You can obtain one at""",
        "MPL-1.1": """The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License");
        you may not use this file except in compliance with the License.""",
        "GFDL-1.2": _GFDL_NOTICE.format("1.2"),
        "GFDL-1.3": _GFDL_NOTICE.format("1.3"),
        "CC0-1.0": "CC0 1.0 Universal",
        "Unlicense": "This is free and unencumbered software released into the public domain.",
        "All-Rights-Reserved": "All rights reserved.",
    }
    | {licence: _GNU_NOTICE.format(*terms) for licence, terms in _GNU_TERMS.items()}
)

# The full LGPL-3.0 text contains no standard notice, so it is detected by its opening paragraph.
_LESSER_GPL_OPENING = """This version of the GNU Lesser General Public License incorporates the terms and conditions
    of version 3 of the GNU General Public License, supplemented by the additional permissions listed below."""

COMMON_LICENCES = (
    *(
        LicenceTemplate(
            name, _LICENCES[name][0], text, _INCLUDED_LICENCES.get(name, ())
        )
        for name, text in _LICENCE_TEXTS.items()
    ),
    LicenceTemplate("LGPL-3.0", "copyleft", _LESSER_GPL_OPENING),
    *(
        LicenceTemplate(licence, kind, f"SPDX-License-Identifier: {licence}")
        for licence, (kind, _) in _LICENCES.items()
    ),
    *(
        LicenceTemplate(licence, kind, f"{prefix} {alias}")
        for licence, (kind, aliases) in _LICENCES.items()
        for alias in aliases
        for prefix in _NOTICE_PREFIXES
    ),
)
