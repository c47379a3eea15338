"""Built-in catalog of licence texts and notices.

Punctuation, case, line breaks and copyright lines do not matter here, since the scan ignores them.
"""

from itertools import product

# SPDX identifier, category, and the names used in notices for each licence.
_UNVERSIONED_LICENSES = (
    ("MIT", "permissive", ("MIT", "MIT License")),
    ("ISC", "permissive", ("ISC", "ISC License")),
    ("0BSD", "permissive", ("Zero-Clause BSD License",)),
    ("BSD-2-Clause", "permissive", ("BSD 2-Clause License", "Simplified BSD License")),
    ("BSD-3-Clause", "permissive", ("BSD 3-Clause License", "New BSD License")),
    ("Unlicense", "public_domain", ("Unlicense",)),
    ("CC0-1.0", "public_domain", ("CC0", "CC0 1.0 Universal")),
)

# SPDX identifier prefix, category, full name and versions of each versioned licence.
_VERSIONED_LICENSES = (
    ("Apache", "permissive", "Apache License", ("2.0",)),
    ("MPL", "copyleft", "Mozilla Public License", ("1.1", "2.0")),
    ("GPL", "copyleft", "GNU General Public License", ("2.0", "3.0")),
    ("LGPL", "copyleft", "GNU Lesser General Public License", ("2.1", "3.0")),
    ("AGPL", "copyleft", "GNU Affero General Public License", ("3.0",)),
)

# Abbreviation, category and full name of the Creative Commons licences.
_CREATIVE_COMMONS = (
    ("BY", "permissive", "Attribution"),
    ("BY-SA", "copyleft", "Attribution-ShareAlike"),
    ("BY-ND", "restricted", "Attribution-NoDerivatives"),
    ("BY-NC", "restricted", "Attribution-NonCommercial"),
    ("BY-NC-SA", "restricted", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "restricted", "Attribution-NonCommercial-NoDerivatives"),
)

# The parts of a one-sentence notice that precede the licence name.
_NOTICE_SUBJECTS = (
    "",
    "This work is",
    "This software is",
    "This project is",
    "This file is",
)
_NOTICE_VERBS = ("licensed", "released", "distributed", "available")
_NOTICE_CONNECTORS = ("under", "under the", "under the terms of the")

# The published texts of the short licences, and the standard headers of the long ones.
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_ISC_CONDITION = """, provided that the above copyright notice and this permission notice appear in
all copies"""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
{clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the {name} as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
http://mozilla.org/MPL/2.0/."""

# Prefixes that can precede the licence name in a one-line notice.
NOTICE_PREFIXES = (
    "License:",
    "SPDX-License-Identifier:",
    *(
        " ".join(parts)
        for parts in product(_NOTICE_SUBJECTS, _NOTICE_VERBS, _NOTICE_CONNECTORS)
    ),
)


def license_names() -> list[tuple[str, str, str]]:
    """Return (identifier, category, name) rows. Each name can follow any of `NOTICE_PREFIXES`."""
    licenses = list(_UNVERSIONED_LICENSES)
    for family, category, name, versions in _VERSIONED_LICENSES:
        for version in versions:
            version_forms = (version, version.removesuffix(".0"))
            forms = product((name, family), ("version", "v", ""), version_forms)
            licenses.append(
                (f"{family}-{version}", category, [" ".join(form) for form in forms])
            )
    for (abbreviation, category, name), version in product(
        _CREATIVE_COMMONS, ("3.0", "4.0")
    ):
        suffixes = ("", "License", "International License")
        names = [f"Creative Commons {name} {version} {suffix}" for suffix in suffixes]
        licenses.append((f"CC-{abbreviation}-{version}", category, names))
    return [
        (spdx, category, name)
        for spdx, category, names in licenses
        for name in (spdx, *names)
    ]


def license_texts() -> list[tuple[str, str, str]]:
    """Return (identifier, category, text) rows, with and without each licence's common titles."""
    permissive_licenses = (
        ("MIT", MIT, ("MIT License", "The MIT License", "The MIT License (MIT)")),
        ("ISC", _ISC.format(condition=_ISC_CONDITION), ("ISC License",)),
        ("0BSD", _ISC.format(condition=""), ("BSD Zero Clause License",)),
        ("BSD-2-Clause", _BSD.format(clause=""), ("BSD 2-Clause License",)),
        (
            "BSD-3-Clause",
            _BSD.format(clause=_BSD_THIRD_CLAUSE),
            ("BSD 3-Clause License",),
        ),
        ("Apache-2.0", _APACHE_HEADER, ()),
    )
    texts = [
        (spdx, "permissive", f"{title}\n{text}")
        for spdx, text, titles in permissive_licenses
        for title in ("", *titles)
    ]
    texts += [
        (
            f"{family}-{v}-or-later",
            category,
            _GNU_HEADER.format(name=name, version=v.removesuffix(".0")),
        )
        for family, category, name, versions in _VERSIONED_LICENSES
        if name.startswith("GNU")
        for v in versions
    ]
    all_rights_reserved = (
        "LicenseRef-All-Rights-Reserved",
        "restricted",
        "All rights reserved.",
    )
    return [*texts, ("MPL-2.0", "copyleft", _MPL_HEADER), all_rights_reserved]
