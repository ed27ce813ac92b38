"""Built-in catalog of common license texts and license notices, keyed by SPDX identifier."""

from collections.abc import Iterator
from itertools import product

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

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

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted"""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"
_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""
_APACHE_HEADER_END = """http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the
GNU {family} Public License as published by the Free Software Foundation, either version {version} of the License, or
(at your option) any later version."""
_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""

# Full license texts, each with the optional titles that may precede it.
FULL_TEXTS = {
    "0BSD": (
        f"{_ISC_GRANT}.\n\n{_ISC_DISCLAIMER}",
        ["BSD Zero Clause License", "Zero-Clause BSD"],
    ),
    "BSD-2-Clause": (
        f"{_BSD_CONDITIONS}\n\n{_BSD_DISCLAIMER}",
        ["BSD 2-Clause License"],
    ),
    "BSD-3-Clause": (
        f"{_BSD_CONDITIONS}\n\n{_BSD_ENDORSEMENT}\n\n{_BSD_DISCLAIMER}",
        ["BSD 3-Clause License"],
    ),
    "ISC": (
        f"{_ISC_GRANT}{_ISC_CONDITION}.\n\n{_ISC_DISCLAIMER}",
        ["ISC License", "The ISC License"],
    ),
    "MIT": (_MIT, ["MIT License", "The MIT License", "The MIT License (MIT)"]),
}

# Precomputed ``licenses.catalog_digests`` output for the published texts of long licenses. If an ID has
# two digests, the second covers the text up to "END OF TERMS AND CONDITIONS", without the appendix.
DIGESTS = (
    ("Apache-2.0", "f60f8d2e92e99fe178d9276783a2fd857f8a3f6edf37446a099e0483cebce6d2"),
    ("Apache-2.0", "e5973be2bfbeb124ea99d765ba259a425d123f4b33b3acb078ceb3a802d757fa"),
    (
        "Artistic-1.0-Perl",
        "e1fa9a11cce5cc6214496f02833af373a6b77897fa3287b804c2488f505d058c",
    ),
    ("CC0-1.0", "2fcc0a733ca86eb3d1d620d7edf798a1d8fb5566e70adccc61d5e430c420b60f"),
    ("GFDL-1.2", "a52ade75e42029c853f718f5ffdc321c3101f428e723035dd126c8c1248ca8f9"),
    ("GFDL-1.3", "45858bdb704677188cab58efff17aad91bb01b805d8084b20f2dadf451fa4103"),
    ("GPL-1.0", "841e66f7614bf678ee540fc193654edc5fe67379e7645340d6e08b56e246b926"),
    ("GPL-1.0", "b22d0014afa3d8206ec00cbd7a0f9e8e23f9791a5f46503216030214cb375911"),
    ("GPL-2.0", "5fc8d1eb79e6808272a01e6e9ae6b8d734050881e58db56a51c96db3926d9367"),
    ("GPL-2.0", "3f4f55ef8c3c9732171ec35fe19de593a34a9657aabe4e69a32242e85e18b370"),
    ("GPL-3.0", "b689a527ff3330ae8fefb6c4db95a9e7c8268acb7d9938fae86558fb2dfd560e"),
    ("GPL-3.0", "7fcd902aa0da0d6989674f01ac9882fb3e8c4fe407ed1a8282b525465b261903"),
    ("LGPL-2.0", "9c605ac1baafe7fecfa5992647a430501a3e1d758205af8d28443f7b487d6cd4"),
    ("LGPL-2.0", "8e47f47c0d29da672548a42b493f9daa7feda94b5e786242cf6886d175bd5674"),
    ("LGPL-2.1", "c3eb20dce867ac44c490f1c9e22a60be1d3e3d7a14e446559b536ed01e99edce"),
    ("LGPL-2.1", "0ee3efb78dfadae0e3b326d8c0d94336441c1fe32fbd6fbdbc4e4e87750bb6d9"),
    ("LGPL-3.0", "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98"),
    ("MPL-1.1", "53c8158fd9e5836e06dd3720254f8992253d1b60fdcc6326be976d618adef4f3"),
    ("MPL-2.0", "8634c42508452655a2ebcde0805ce2f94498dba6c0d3d4c998a10575633b395d"),
)

# Standard file headers for licenses that are too long to include in full.
HEADERS = (
    ("AGPL-3.0", _GNU_HEADER.format(family="Affero General", version=3)),
    ("Apache-2.0", _APACHE_HEADER),
    ("Apache-2.0", f"{_APACHE_HEADER}\n\n{_APACHE_HEADER_END}"),
    ("GPL-2.0", _GNU_HEADER.format(family="General", version=2)),
    ("GPL-3.0", _GNU_HEADER.format(family="General", version=3)),
    ("LGPL-3.0", _GNU_HEADER.format(family="Lesser General", version=3)),
    ("MPL-2.0", _MOZILLA_HEADER),
)

# One-line notices follow the template "[subject] <verb> under [article] <license name>".
_SUBJECTS = ("", "This work is", "This project is", "This software is", "This file is")
_VERBS = ("licensed", "released", "distributed", "available")
_NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPLv3"],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
    "GPL-2.0": [
        "GNU General Public License, version 2",
        "GNU General Public License v2.0",
        "GPLv2",
    ],
    "GPL-3.0": [
        "GNU General Public License, version 3",
        "GNU General Public License v3.0",
        "GPLv3",
    ],
    "ISC": ["ISC License"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPLv3"],
    "MIT": ["MIT License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
}
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_LICENSES = ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")


def iter_license_texts() -> Iterator[tuple[str, str]]:
    """Yield a ``(license_id, text)`` pair for every known text variant of each license."""
    rights_notice = "All rights reserved."
    yield ALL_RIGHTS_RESERVED, rights_notice
    yield from HEADERS
    for license_id, (body, titles) in FULL_TEXTS.items():
        for title, rights_line in product(["", *titles], ["", rights_notice]):
            yield license_id, f"{title}\n{rights_line}\n{body}"

    aliases_by_id = dict(_NAMES)
    for code in _CC_LICENSES:
        terms = "-".join(_CC_TERMS[term] for term in code.split("-"))
        aliases_by_id[f"CC-{code}-4.0"] = [
            f"CC {code} 4.0 License",
            f"Creative Commons {terms} 4.0 International License",
        ]
    for license_id, aliases in aliases_by_id.items():
        yield license_id, f"SPDX-License-Identifier: {license_id}"
        for subject, verb, article, name in product(
            _SUBJECTS, _VERBS, ["", "a", "the"], [license_id, *aliases]
        ):
            yield license_id, f"{subject} {verb} under {article} {name}."
