"""Licence texts and notices that documents are compared with, by SPDX identifier.

The folder ``licenses`` holds whole texts. Each version and each member of a
family has templates of its own, as the wrong one would still be similar.
"""

from importlib.resources import files

#: Short licences and the notices of long ones, as their publishers word them. For the GNU notices see below.
NOTICES = {
    "MIT": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial portions of the
        Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
        LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
        SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION
        OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
        DEALINGS IN THE SOFTWARE.""",
    "ISC": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE
        IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
        WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
        INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER
        IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
        PERFORMANCE OF THIS SOFTWARE.""",
    "Apache-2.0": """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
        required by applicable law or agreed to in writing, software distributed under the License is distributed on an
        "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
        specific language governing permissions and limitations under the License.""",
    "MPL-2.0": """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "MPL-1.1": """
        The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use
        this file except in compliance with the License. You may obtain a copy of the License at
        http://www.mozilla.org/MPL/ Software distributed under the License is distributed on an "AS IS" basis, WITHOUT
        WARRANTY OF ANY KIND, either express or implied. See the License for the specific language governing rights and
        limitations under the License.""",
    "EPL-1.0": """
        All rights reserved. This program and the accompanying materials are made available under the terms of the
        Eclipse Public License v1.0 which accompanies this distribution, and is available at
        http://www.eclipse.org/legal/epl-v10.html""",
    "EPL-2.0": """
        This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0
        which is available at https://www.eclipse.org/legal/epl-2.0/""",
    "BSL-1.0": """
        Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or copy at
        http://www.boost.org/LICENSE_1_0.txt)""",
}

#: Name and versions of the GNU licences.
GNU = [
    ("GPL", "GNU General Public License", ("1.0", "2.0", "3.0")),
    ("LGPL", "GNU Library General Public License", ("2.0",)),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")),
    ("AGPL", "GNU Affero General Public License", ("3.0",)),
]
GNU_NOTICE = """
    This {work} is free software: you can redistribute it and/or modify it under the terms of the {name}{terms} This {work}
    is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details."""
GNU_TERMS = {
    "or-later": " as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version.",
    "only": " version {} as published by the Free Software Foundation.",
}

#: Name, identifier and versions of the Creative Commons licences.
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CREATIVE_COMMONS_VERSIONS = {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}

#: How one-line statements call a licence, besides the GNU and Creative Commons ones.
NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "Apache-1.1": ["the Apache License, Version 1.1", "the Apache License 1.1"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0"],
    "MPL-1.1": ["the Mozilla Public License, version 1.1"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "EPL-1.0": ["the Eclipse Public License, version 1.0"],
    "EPL-2.0": ["the Eclipse Public License, version 2.0"],
    "BSL-1.0": ["the Boost Software License, version 1.0"],
    "Artistic-2.0": ["the Artistic License 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "CC0-1.0": ["CC0 1.0"],
}
STATEMENTS = ("Licensed under {}", "Released under {}", "This work is licensed under {}")


def _gnu_notices() -> list[tuple[str, str]]:
    return [
        (f"{key}-{version}-{kind}", GNU_NOTICE.format(work=work, name=name, terms=terms.format(version.removesuffix(".0"))))
        for key, name, versions in GNU
        for version in versions
        for kind, terms in GNU_TERMS.items()
        for work in ("program", "library")
    ]


def _names() -> list[tuple[str, str]]:
    """Licences and what statements call them."""
    own = [(key, name) for key, names in NAMES.items() for name in names]
    gnu = [(f"{key}-{v}", f"the {name}, version {v.removesuffix('.0')}") for key, name, versions in GNU for v in versions]
    commons = [
        (f"CC-{key}-{v}", called)
        for key, name in CREATIVE_COMMONS.items()
        for v, scope in CREATIVE_COMMONS_VERSIONS.items()
        for called in (f"CC {key} {v}", f"a Creative Commons {name} {v} {scope} License")
    ]
    return own + gnu + commons


def templates() -> list[tuple[str, str]]:
    """All texts to compare with, each with its licence."""
    folder = files("strata.llm") / "licenses"
    whole = sorted((f.name.removesuffix(".txt"), f.read_text(encoding="utf-8")) for f in folder.iterdir())
    lines = [(key, s.format(name)) for key, name in _names() for s in STATEMENTS]
    return [*whole, *NOTICES.items(), *_gnu_notices(), *lines]
