"""Known licences by SPDX identifier: digests of long licences, full texts of short ones, headers and notices."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

# The ``flat_digest`` of the published English text of each long licence.
FLAT_DIGESTS = (
    ("Apache-2.0", "6dc23afd90654e6746c23eab7a5760829637902c3f4cf3c21f7da1db0ad3d879"),
    (
        "Artistic-1.0-Perl",
        "9b5f83b2a810b7403678ba09a709d657519733d4c12d57fac5f2570f18a141f6",
    ),
    ("CC0-1.0", "331915aec6e69952aaf2b0ad20bc6e5a39e6d7c2ce5c5be2949b1a7e8aa61ae1"),
    (
        "GFDL-1.2-only",
        "b3d800c7dc79bfb56ba60dca27cb5f3ddc2d488f3f99b7b33058dec5b02f624e",
    ),
    (
        "GFDL-1.3-only",
        "0c1361594c9eaed6ad8ad7701e82a74fbafb33a59602528e04ca5805901f6b5c",
    ),
    (
        "GPL-1.0-only",
        "930e15bc5f0c889261dcd7a7dbbb086db2af838238ffdd841b2c99194d2b01fd",
    ),
    (
        "GPL-2.0-only",
        "09d04aa6db2459a0d19c3813c6dbfababacd5307fdc63f9a33f538dbc8656dc4",
    ),
    (
        "GPL-3.0-only",
        "d8d963ac8ac6664f71139b7b99ae0afc37287ff61a08496c0769bdbebcffa0cd",
    ),
    (
        "LGPL-2.0-only",
        "123dc97fd8c235116f711e8f96a179597183629f7bc045a4cd4894e0e6002e13",
    ),
    (
        "LGPL-2.1-only",
        "da85fbe6f00ce11d025a0b9482a998641c919c92106aca42e5205747a1226a0b",
    ),
    (
        "LGPL-3.0-only",
        "0d55d0a1c5b7c450f0733ed5cf3a1bc310ff9dfcadfa391e59aa7324fc947f68",
    ),
    ("MPL-1.1", "99979544e12213120566dffd9e5ab6d1b1bcd86d90a48baaf775a5cc7f45349e"),
    ("MPL-2.0", "42a1c0eca55a11c6134c8a1541af4466b491bd374e8e6ef403e3f85f4f825555"),
)

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.

{third_clause}

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_NOTICE_RETENTION_CLAUSE = ", provided that the above copyright notice and this permission notice appear in all copies"

_APACHE_GRANT = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""

_APACHE_HEADER = f"""{_APACHE_GRANT}

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

_GNU_GRANT = """This {work} is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

# Identifier, title and text.
_FULL_TEXTS = (
    ("MIT", "MIT License", _MIT),
    ("BSD-2-Clause", "BSD 2-Clause License", _BSD.format(third_clause="")),
    ("BSD-3-Clause", "BSD 3-Clause License", _BSD.format(third_clause=_NO_ENDORSEMENT)),
    ("ISC", "ISC License", _ISC.format(condition=_NOTICE_RETENTION_CLAUSE)),
    ("0BSD", "BSD Zero Clause License", _ISC.format(condition="")),
)
# Family, name and versions.
_GNU = (
    ("GPL", "GNU General Public License", ("2.0", "3.0")),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")),
    ("AGPL", "GNU Affero General Public License", ("3.0",)),
)
_VERSIONED = (
    ("Apache", "Apache License", ("2.0",)),
    ("MPL", "Mozilla Public License", ("2.0",)),
    ("EPL", "Eclipse Public License", ("1.0", "2.0")),
    ("CC0", "Creative Commons Zero", ("1.0",)),
    ("CC-BY", "Creative Commons Attribution", ("3.0", "4.0")),
    ("CC-BY-SA", "Creative Commons Attribution-ShareAlike", ("3.0", "4.0")),
    ("CC-BY-ND", "Creative Commons Attribution-NoDerivatives", ("3.0", "4.0")),
    ("CC-BY-NC", "Creative Commons Attribution-NonCommercial", ("3.0", "4.0")),
    (
        "CC-BY-NC-SA",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        ("3.0", "4.0"),
    ),
    (
        "CC-BY-NC-ND",
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
        ("3.0", "4.0"),
    ),
)


def _generate_notices(identifier: str, *names: str) -> Iterator[tuple[str, str]]:
    yield identifier, f"SPDX-License-Identifier: {identifier}"
    for name, suffix in product((identifier, *names), ("", " License")):
        yield identifier, f"Licensed under {name}{suffix}"


def _versioned_names(family: str, name: str, version: str) -> list[str]:
    version_variants = sorted({version, version.removesuffix(".0")})
    return [
        "".join(parts)
        for parts in product((family, name), (" ", " v", " version "), version_variants)
    ]


def known_licenses() -> Iterator[tuple[str, str]]:
    """Yield an ``(identifier, text)`` pair for each known variant of a licence text, header or notice."""
    for identifier, title, text in _FULL_TEXTS:
        for heading in ("", title, f"The {title}", f"The {title} ({identifier})"):
            yield identifier, f"{heading}\n\n{text}"
        yield from _generate_notices(identifier, title)
    for family, name, versions in _VERSIONED:
        for version in versions:
            yield from _generate_notices(
                f"{family}-{version}", *_versioned_names(family, name, version)
            )
    for family, name, versions in _GNU:
        for version in versions:
            yield from _generate_notices(
                f"{family}-{version}-only", *_versioned_names(family, name, version)
            )
            yield from _generate_notices(or_later_id := f"{family}-{version}-or-later")
            for work in ("program", "library"):
                yield or_later_id, _GNU_GRANT.format(
                    work=work, name=name, version=version.removesuffix(".0")
                )
    yield "Apache-2.0", _APACHE_GRANT
    yield "Apache-2.0", _APACHE_HEADER
    yield "MPL-2.0", _MOZILLA_HEADER
    yield "LicenseRef-All-Rights-Reserved", "All rights reserved."
