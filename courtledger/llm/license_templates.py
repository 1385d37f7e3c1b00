"""Standard notice templates for common public licenses, by SPDX id, in their official wording."""

from itertools import product

_GNU_GRANT = (
    "This {work} is free software: you can redistribute it and/or modify it under the terms of the "
    "{name} as published by the Free Software Foundation, either version {version} of the License, "
    "or (at your option) any later version."
)
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code must "
    "retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
_BSD_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to "
    "endorse or promote products derived from this software without specific prior written "
    "permission."
)

_GNU = {
    "GPL-2.0": ("program", "GNU General Public License", "2"),
    "GPL-3.0": ("program", "GNU General Public License", "3"),
    "LGPL-2.1": ("library", "GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("library", "GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("program", "GNU Affero General Public License", "3"),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# A one-line notice is one of these prefixes followed by a license name.
_NOTICE_PREFIXES = (
    "",
    "Licensed under",
    "This work is licensed under",
    "Released under",
)
_LICENSE_NAMES = [
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("ISC", "the ISC License"),
    ("MIT", "the MIT License"),
    ("MPL-2.0", "the Mozilla Public License, Version 2.0"),
    *[
        (spdx, f"the {name}, version {version}")
        for spdx, (_, name, version) in _GNU.items()
    ],
    *[(f"CC-{terms}-4.0", f"CC {terms} 4.0") for terms in _CREATIVE_COMMONS],
    *[
        (f"CC-{terms}-4.0", f"a Creative Commons {name} 4.0 International License")
        for terms, name in _CREATIVE_COMMONS.items()
    ],
]

_GRANTS = {
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to "
        'in writing, software distributed under the License is distributed on an "AS IS" BASIS, '
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."
    ),
    "BSD-2-Clause": _BSD_CONDITIONS,
    "BSD-3-Clause": f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT}",
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies."
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions: "
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software."
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one"
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free to "
        "copy, modify, publish, use, compile, sell, or distribute this software"
    ),
    **{
        spdx: _GNU_GRANT.format(work=work, name=name, version=version)
        for spdx, (work, name, version) in _GNU.items()
    },
}

# A standalone "All rights reserved". It often precedes a license, which then takes precedence.
RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

TEMPLATES: tuple[tuple[str, str], ...] = (
    *[
        (spdx, f"{prefix} {name}")
        for (spdx, name), prefix in product(_LICENSE_NAMES, _NOTICE_PREFIXES)
    ],
    *[
        (spdx, f"SPDX-License-Identifier: {spdx}")
        for spdx in dict(_LICENSE_NAMES) | _GRANTS
    ],
    *_GRANTS.items(),
    (RIGHTS_RESERVED, "All rights reserved."),
)
