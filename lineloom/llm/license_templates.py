"""Public texts, standard notices and names of common licenses, keyed by SPDX identifier."""

from collections.abc import Iterator
from typing import NamedTuple


class Template(NamedTuple):
    """One text variant of a license. Matching ignores case and punctuation."""

    license: str
    text: str


# Clauses shared by several of the short licenses.
_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_NO_ENDORSEMENT = """nor the names of its contributors may be used to endorse or promote products derived from this
software without specific prior written permission."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted"""
_ISC_CONDITION = "provided that the above copyright notice and this permission notice appear in all copies."
_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
USE OR PERFORMANCE OF THIS SOFTWARE."""
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction"""
_WARRANTY_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."""
_LIABILITY_CLAUSE = """BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_UNLICENSE_OPENING = (
    "This is free and unencumbered software released into the public domain."
)
_APACHE_OPENING = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""
_MOZILLA_OPENING = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."

# The full text of each short license and the full standard notice of each long one.
FULL_TEXTS = {
    "0BSD": f"{_ISC_GRANT}. {_ISC_DISCLAIMER}",
    "Apache-2.0": f"""{_APACHE_OPENING} http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or
        agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
        WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
        governing permissions and limitations under the License.""",
    "BSD-2-Clause": f"{_BSD_GRANT} {_BSD_DISCLAIMER}",
    "BSD-3-Clause": f"{_BSD_GRANT} 3. Neither the name of the copyright holder {_NO_ENDORSEMENT} {_BSD_DISCLAIMER}",
    "ISC": f"{_ISC_GRANT}, {_ISC_CONDITION} {_ISC_DISCLAIMER}",
    "MIT": f"""{_MIT_GRANT}, including without limitation the rights to use, copy, modify, merge, publish, distribute,
        sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do
        so, subject to the following conditions: The above copyright notice and this permission notice shall be
        included in all copies or substantial portions of the Software. {_WARRANTY_DISCLAIMER} IN NO EVENT SHALL THE AUTHORS OR
        COPYRIGHT HOLDERS {_LIABILITY_CLAUSE}""",
    "MPL-2.0": f"""{_MOZILLA_OPENING} If a copy of the MPL was not distributed with this file, You can obtain one at
        https://mozilla.org/MPL/2.0/.""",
    "Unlicense": f"""{_UNLICENSE_OPENING} Anyone is free to copy, modify, publish, use, compile, sell, or distribute
        this software, either in source code form or as a compiled binary, for any purpose, commercial or
        non-commercial, and by any means. In jurisdictions that recognize copyright laws, the author or authors of this
        software dedicate any and all copyright interest in the software to the public domain. We make this dedication
        for the benefit of the public at large and to the detriment of our heirs and successors. We intend this
        dedication to be an overt act of relinquishment in perpetuity of all present and future rights to this software
        under copyright law. {_WARRANTY_DISCLAIMER} IN NO EVENT SHALL THE AUTHORS {_LIABILITY_CLAUSE}""",
    "Zlib": """This software is provided 'as-is', without any express or implied warranty. In no event will the authors
        be held liable for any damages arising from the use of this software. Permission is granted to anyone to use
        this software for any purpose, including commercial applications, and to alter it and redistribute it freely,
        subject to the following restrictions: 1. The origin of this software must not be misrepresented; you must not
        claim that you wrote the original software. If you use this software in a product, an acknowledgment in the
        product documentation would be appreciated but is not required. 2. Altered source versions must be plainly
        marked as such, and must not be misrepresented as being the original software. 3. This notice may not be
        removed or altered from any source distribution.""",
}

# Names and single sentences used to reference a license.
_MENTIONS = (
    Template("AGPL-3.0", "GNU Affero General Public License"),
    Template("Apache-2.0", "Apache License, Version 2.0"),
    Template("Apache-2.0", "under the Apache License 2.0"),
    Template("Apache-2.0", _APACHE_OPENING),
    Template("BSD-2-Clause", "BSD 2-Clause License"),
    Template("BSD-2-Clause", _BSD_GRANT.partition(":")[0]),
    Template("BSD-3-Clause", "BSD 3-Clause License"),
    Template("BSD-3-Clause", _NO_ENDORSEMENT),
    Template("BSL-1.0", "Boost Software License, Version 1.0"),
    Template("CC0-1.0", "CC0 1.0 Universal"),
    Template("EPL-2.0", "Eclipse Public License 2.0"),
    Template("ISC", f"{_ISC_GRANT}, {_ISC_CONDITION}"),
    Template("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    Template("MIT", "under the MIT License"),
    Template("MIT", _MIT_GRANT),
    Template("MPL-2.0", "Mozilla Public License, version 2.0"),
    Template("MPL-2.0", _MOZILLA_OPENING),
    Template("Unlicense", _UNLICENSE_OPENING),
)

_GNU_LICENSES = {
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
}
_CREATIVE_COMMONS_VARIANTS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CREATIVE_COMMONS_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _generate_gnu_templates() -> Iterator[Template]:
    for spdx_id, (name, version) in _GNU_LICENSES.items():
        terms = f"""terms of the {name} as published by the Free Software Foundation, either version {version} of the
            License"""
        notice = f"""is free software: you can redistribute it and/or modify it under the {terms}, or (at your option)
            any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY
            WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the
            {name} for more details."""
        yield from (
            Template(spdx_id, text)
            for text in (f"{name}, version {version}", terms, notice)
        )


def _generate_creative_commons_templates() -> Iterator[Template]:
    for version in _CREATIVE_COMMONS_VERSIONS:
        no_derivatives = "NoDerivatives" if version == "4.0" else "NoDerivs"
        full_names = {
            "BY": "Attribution",
            "SA": "ShareAlike",
            "NC": "NonCommercial",
            "ND": no_derivatives,
        }
        for variant in _CREATIVE_COMMONS_VARIANTS:
            name = "-".join(full_names[part] for part in variant.split("-"))
            for text in (
                f"CC {variant}",
                f"Creative Commons {name}",
                f"creativecommons.org/licenses/{variant}/",
            ):
                yield Template(f"CC-{variant}-{version}", f"{text} {version}")


_TEXT_TEMPLATES = (
    *map(Template._make, FULL_TEXTS.items()),
    *_MENTIONS,
    *_generate_gnu_templates(),
    *_generate_creative_commons_templates(),
)

TEMPLATES = (
    *_TEXT_TEMPLATES,
    *(
        Template(name, f"SPDX-License-Identifier: {name}")
        for name in sorted({name for name, _ in _TEXT_TEMPLATES})
    ),
)
