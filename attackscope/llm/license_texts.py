"""What public licences are known by: short notices, file headers and passages of their full texts.

A full text is known by passages that every copy of it has. They are short, so
that a changed name or a cut end does not hide the licence. Names without a
version (``BSD``, ``GPL``) stand for notices that leave the version open.
"""

from __future__ import annotations

_GNU = {"GPL": "General Public License", "LGPL": "Lesser General Public License", "AGPL": "Affero General Public License"}
_GNU_TITLES = {
    "GPL-2.0": "Version 2, June 1991",
    "GPL-3.0": "Version 3, 29 June 2007",
    "LGPL-2.1": "Version 2.1, February 1999",
    "LGPL-3.0": "Version 3, 29 June 2007",
    "AGPL-3.0": "Version 3, 19 November 2007",
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _under(*names: str) -> list[str]:
    """Usual sentences that put a work under a licence of a short name."""
    leads = [f"{verb} under" for verb in ("licensed", "released", "distributed", "available", "published")]
    return [f"{lead} the {name}" for name in names for lead in [*leads, "terms of"]]


def _gnu(family: str, version: str) -> list[str]:
    name, number = f"GNU {_GNU[family]}", version.removesuffix(".0")
    published = f"under the terms of the {name} as published by the Free Software Foundation"
    return [
        *(f"{lead} the {name}{v}" for lead in ("under", "of") for v in (f", version {number}", f" v{number}", f" {number}")),
        f"version {number} of the {name}",
        f"under {family}v{number}",
        f"under the {family}v{number}",
        *_under(f"{family}v{number} license", f"{family} v{number}", f"{family} version {number}", f"{family}-{version}"),
        f"{published}, either version {number} of the License",
        f"{published}; version {number} of the License",
        f"{name} {_GNU_TITLES[f'{family}-{version}']}",
        f"SPDX-License-Identifier: {family}-{version}",
    ]


def _creative_commons(kind: str, version: str) -> list[str]:
    name = _CREATIVE_COMMONS[kind]
    return [
        f"Creative Commons {name} {version}",
        f"Creative Commons {name} License {version}",
        f"Licensed under CC {kind} {version}",
        *(f"Licensed under {article} CC {kind} {version[0]}" for article in ("a", "the") if version in ("4.0", "3.0")),
        f"creativecommons.org/licenses/{kind.lower()}/{version}",
        f"SPDX-License-Identifier: CC-{kind}-{version}",
    ]


#: Licence: its notices.
NOTICES: dict[str, list[str]] = {
    "Apache-2.0": [
        *(f"{lead} the Apache License{v} 2.0" for lead in ("under", "of") for v in (", Version", "", " v")),
        *_under("Apache 2.0 license", "Apache-2.0 license"),
        "Apache License Version 2.0, January 2004",
        "www.apache.org/licenses/LICENSE-2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "BSD": [
        *_under("BSD License"),
        "governed by a BSD-style license",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "BSD-2-Clause": [
        *_under("BSD 2-Clause", "2-Clause BSD", "Simplified BSD License"),
        "materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE",
        "SPDX-License-Identifier: BSD-2-Clause",
    ],
    "BSD-3-Clause": [
        *_under("BSD 3-Clause", "3-Clause BSD", "New BSD License", "Modified BSD License"),
        "nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    **{f"CC-{kind}-{version}": _creative_commons(kind, version) for kind in _CREATIVE_COMMONS for version in ("4.0", "3.0", "2.5", "2.0")},
    "CC0-1.0": [
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "Creative Commons CC0 1.0",
        "Creative Commons Legal Code CC0 1.0 Universal",
        "Licensed under CC0 1.0",
        "creativecommons.org/publicdomain/zero/1.0",
        "SPDX-License-Identifier: CC0-1.0",
    ],
    **{family: [f"{lead} the GNU {name}" for lead in ("under", "of")] + _under(f"GNU {family}", f"{family} license") for family, name in _GNU.items()},
    **{name: _gnu(*name.split("-")) for name in _GNU_TITLES},
    "ISC": [
        *_under("ISC License"),
        "SPDX-License-Identifier: ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice",
    ],
    "MIT": [
        *_under("MIT License"),
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "https://opensource.org/licenses/MIT",
        "MIT License Copyright",
        "SPDX-License-Identifier: MIT",
    ],
    "MIT-0": [
        *_under("MIT No Attribution License"),
        "MIT No Attribution Copyright",
        "SPDX-License-Identifier: MIT-0",
    ],
    "MPL-2.0": [
        *(f"{lead} the Mozilla Public License{v} 2.0" for lead in ("under", "of") for v in (", v.", ", version", "", " v")),
        "Mozilla Public License Version 2.0 1. Definitions",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain",
        "SPDX-License-Identifier: Unlicense",
    ],
}
