"""Templates for detecting common licences: full texts, excerpts and short notices."""

from collections.abc import Iterator
from importlib.resources import as_file, files
from itertools import product
from pathlib import Path
from typing import NamedTuple

PUBLIC_DOMAIN, PERMISSIVE, COPYLEFT, RESTRICTED = TERMS = (
    "public domain",
    "permissive",
    "copyleft",
    "restricted",
)

# Not a licence: the legal default when no licence is granted.
ALL_RIGHTS_RESERVED = "All-Rights-Reserved"


class LicenseTemplate(NamedTuple):
    """A template ``text`` that identifies a ``license``. All words in square brackets are required for a match.

    ``terms`` is the licence category, one of ``TERMS``, which is ordered from least to most restrictive.
    """

    license: str
    terms: str
    text: str


def read_templates(directory: str | Path) -> list[LicenseTemplate]:
    """Read full licence texts from ``<directory>/<terms>/<identifier>.txt``, e.g. ``public_domain/CC0-1.0.txt``.

    Any appendix after "END OF TERMS AND CONDITIONS" is dropped, because copies often omit it.
    """
    templates = []
    for path in sorted(Path(directory).glob("*/*.txt")):
        text = "".join(
            path.read_text(encoding="utf-8").partition("END OF TERMS AND CONDITIONS")[
                :2
            ]
        )
        templates.append(
            LicenseTemplate(
                path.stem, path.parent.name.replace("_", " "), text.replace("[", "(")
            )
        )
    return templates


# Maps (SPDX identifier, category) to the licence names used in notices.
_LICENSE_NAMES = {
    ("MIT", PERMISSIVE): ["the [MIT] License"],
    ("Apache-2.0", PERMISSIVE): [
        "the [Apache] License, Version [2].0",
        "the [Apache] [2].0 License",
    ],
    ("BSD-2-Clause", PERMISSIVE): ["the [BSD] [2]-Clause License"],
    ("BSD-3-Clause", PERMISSIVE): ["the [BSD] [3]-Clause License"],
    ("ISC", PERMISSIVE): ["the [ISC] License"],
    ("BSL-1.0", PERMISSIVE): ["the [Boost] Software License, Version [1].0"],
    ("Zlib", PERMISSIVE): ["the [zlib] License"],
    ("EPL-2.0", COPYLEFT): ["the [Eclipse] Public License, version [2].0"],
    ("MPL-1.1", COPYLEFT): ["the [Mozilla] Public License, version [1.1]"],
    ("MPL-2.0", COPYLEFT): ["the [Mozilla] Public License, version [2].0"],
    ("GPL-2.0", COPYLEFT): [
        "the GNU [General Public] License, version [2]",
        "[GPL-2].0",
        "[GPLv2]",
    ],
    ("GPL-3.0", COPYLEFT): [
        "the GNU [General Public] License, version [3]",
        "[GPL-3].0",
        "[GPLv3]",
    ],
    ("LGPL-2.0", COPYLEFT): ["the GNU [Library] General Public License, version [2]"],
    ("LGPL-2.1", COPYLEFT): ["the GNU [Lesser] General Public License, version [2.1]"],
    ("LGPL-3.0", COPYLEFT): ["the GNU [Lesser] General Public License, version [3]"],
    ("AGPL-3.0", COPYLEFT): ["the GNU [Affero] General Public License, version [3]"],
    ("GFDL-1.2", COPYLEFT): ["the GNU Free [Documentation] License, version [1.2]"],
    ("GFDL-1.3", COPYLEFT): ["the GNU Free [Documentation] License, version [1.3]"],
    ("CC0-1.0", PUBLIC_DOMAIN): ["[CC0] 1.0"],
    ("Unlicense", PUBLIC_DOMAIN): ["the [Unlicense]"],
}

# Creative Commons licences: category by conditions (besides attribution), condition spellings, and versions.
_CC_TERMS = {
    "": PERMISSIVE,
    "SA": COPYLEFT,
    **dict.fromkeys(("ND", "NC", "NC SA", "NC ND"), RESTRICTED),
}
_CC_CONDITION_NAMES = {
    "NC": ("NonCommercial", "Non-Commercial"),
    "ND": ("NoDerivatives", "NoDerivs", "No Derivatives", "No Derivative Works"),
    "SA": ("ShareAlike", "Share Alike"),
}
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _generate_cc_notices() -> Iterator[LicenseTemplate]:
    """Yield templates for each Creative Commons licence's short code and full names, with and without a version."""
    for (conditions, terms), version in product(_CC_TERMS.items(), (*_CC_VERSIONS, "")):
        code = "-".join(f"CC BY {conditions} {version}".split())
        yield LicenseTemplate(
            code,
            terms,
            f"[{code}]" if conditions or version else f"[Licensed under {code}]",
        )
        for condition_names in product(
            *map(_CC_CONDITION_NAMES.get, conditions.split())
        ):
            name = " ".join(
                ["Creative Commons Attribution", *condition_names, version]
            ).strip()
            yield LicenseTemplate(code, terms, f"[{name}]")


# Opening paragraphs and recommended file headers, as published by the licence stewards.
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions"""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution."""

_BSD_NO_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to
[endorse] or promote products derived from this software without specific prior written permission."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the [Mozilla] Public License, v. [2].0. If a copy of
the MPL was not distributed with this file, You can obtain one at"""

_GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the [GNU] {name}
Public License as published by the Free Software Foundation, either version {version} of the License, or (at your
option) any later version."""

_UNLICENSE_GRANT = (
    "This is free and [unencumbered] software released into the public domain."
)

NOTICES = (
    *_generate_cc_notices(),
    *(
        LicenseTemplate(spdx_id, terms, f"[SPDX-License-Identifier: {spdx_id}]")
        for spdx_id, terms in _LICENSE_NAMES
    ),
    *(
        LicenseTemplate(spdx_id, terms, f"{verb} under {name}")
        for (spdx_id, terms), names in _LICENSE_NAMES.items()
        for name in names
        for verb in ("Licensed", "Released")
    ),
    LicenseTemplate("MIT", PERMISSIVE, _MIT_GRANT),
    LicenseTemplate("ISC", PERMISSIVE, _ISC_GRANT),
    LicenseTemplate("BSD-2-Clause", PERMISSIVE, _BSD_CONDITIONS),
    LicenseTemplate(
        "BSD-3-Clause", PERMISSIVE, f"{_BSD_CONDITIONS} {_BSD_NO_ENDORSEMENT}"
    ),
    LicenseTemplate("MPL-2.0", COPYLEFT, _MPL_HEADER),
    LicenseTemplate(
        "GPL-1.0", COPYLEFT, _GNU_HEADER.format(name="General", version="[1]")
    ),
    LicenseTemplate(
        "GPL-2.0", COPYLEFT, _GNU_HEADER.format(name="General", version="[2]")
    ),
    LicenseTemplate(
        "GPL-3.0", COPYLEFT, _GNU_HEADER.format(name="General", version="[3]")
    ),
    LicenseTemplate(
        "LGPL-2.0",
        COPYLEFT,
        _GNU_HEADER.format(name="[Library] General", version="[2]"),
    ),
    LicenseTemplate(
        "LGPL-2.1",
        COPYLEFT,
        _GNU_HEADER.format(name="[Lesser] General", version="[2].[1]"),
    ),
    LicenseTemplate(
        "LGPL-3.0", COPYLEFT, _GNU_HEADER.format(name="[Lesser] General", version="[3]")
    ),
    LicenseTemplate(
        "AGPL-3.0", COPYLEFT, _GNU_HEADER.format(name="[Affero] General", version="[3]")
    ),
    LicenseTemplate("Unlicense", PUBLIC_DOMAIN, _UNLICENSE_GRANT),
    LicenseTemplate(ALL_RIGHTS_RESERVED, RESTRICTED, "[All rights reserved]"),
)


def load_catalogue() -> list[LicenseTemplate]:
    """Return ``NOTICES`` plus the official full licence texts bundled with this package."""
    with as_file(files(__package__) / "license_texts") as directory:
        return [*NOTICES, *read_templates(directory)]
