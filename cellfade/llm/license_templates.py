"""Text templates for detecting common licenses by name or by standard notice."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """An SPDX ``license`` id, its ``terms`` category, the ``text`` to match, and the words ``required`` in a match."""

    license: str
    terms: str
    text: str
    required: str = ""


def _build_name_templates(
    spdx_id: str, terms: str, *names: str
) -> list[LicenseTemplate]:
    """Build one template per name, requiring all words but "version" and "license" as names can differ by one word."""
    required = (
        " ".join(
            word for word in name.split() if word.lower() not in ("version", "license")
        )
        for name in names
    )
    return [
        LicenseTemplate(spdx_id, terms, name, words)
        for name, words in zip(names, required)
    ]


_GNU_LICENSES = {
    "GPL": ("GNU General Public License", ("2", "3")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3")),
    "AGPL": ("GNU Affero General Public License", ("3",)),
}
_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the Free "
    "Software Foundation, either version {version} of the License, or (at your option) any later version."
)
_CC_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_TERMS = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-ND": "restricted",
    "BY-NC": "non-commercial",
    "BY-NC-SA": "non-commercial",
    "BY-NC-ND": "non-commercial",
}
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
_BSD_THIRD_CONDITION = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
    "to permit persons to whom the Software is furnished to do so, subject to the following conditions:"
)
_ISC_GRANT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies."
)
_APACHE_NOTICE = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
    "with the License. You may obtain a copy of the License at"
)
_MPL_NOTICE = (
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
    "distributed with this file, You can obtain one at"
)
_UNLICENSE_NOTICE = (
    "This is free and unencumbered software released into the public domain."
)


def _build_gnu_templates() -> list[LicenseTemplate]:
    templates = []
    for abbrev, (name, versions) in _GNU_LICENSES.items():
        for version in versions:
            spdx_id = f"{abbrev}-{float(version)}"
            templates += _build_name_templates(
                spdx_id, "copyleft", f"{name} version {version}", f"{abbrev} {version}"
            )
            notice = _GNU_NOTICE.format(name=name, version=version)
            templates.append(
                LicenseTemplate(spdx_id, "copyleft", notice, f"{name} {version}")
            )
    return templates


def _build_creative_commons_templates() -> list[LicenseTemplate]:
    templates = []
    for code, terms in _CC_TERMS.items():
        full_name = " ".join(_CC_ELEMENTS[element] for element in code.split("-"))
        for version in ("2.0", "2.5", "3.0", "4.0"):
            names = f"CC {code} {version}", f"Creative Commons {full_name} {version}"
            templates += _build_name_templates(f"CC-{code}-{version}", terms, *names)
    return templates


TEMPLATES = (
    *_build_name_templates(
        "MIT", "permissive", "MIT License", "SPDX-License-Identifier: MIT"
    ),
    LicenseTemplate("MIT", "permissive", _MIT_GRANT, "permission granted"),
    *_build_name_templates(
        "Apache-2.0",
        "permissive",
        "Apache License Version 2.0",
        "Apache License 2.0",
        "Identifier: Apache-2.0",
    ),
    LicenseTemplate("Apache-2.0", "permissive", _APACHE_NOTICE, "Apache 2.0"),
    *_build_name_templates("BSD-2-Clause", "permissive", "BSD 2-Clause"),
    LicenseTemplate("BSD-2-Clause", "permissive", _BSD_CONDITIONS, "redistributions"),
    *_build_name_templates("BSD-3-Clause", "permissive", "BSD 3-Clause"),
    LicenseTemplate(
        "BSD-3-Clause",
        "permissive",
        f"{_BSD_CONDITIONS} {_BSD_THIRD_CONDITION}",
        "redistributions endorse",
    ),
    *_build_name_templates("ISC", "permissive", "ISC License"),
    LicenseTemplate("ISC", "permissive", _ISC_GRANT, "permission fee"),
    *_build_name_templates(
        "MPL-2.0", "copyleft", "Mozilla Public License Version 2.0", "MPL 2.0"
    ),
    LicenseTemplate("MPL-2.0", "copyleft", _MPL_NOTICE, "Mozilla 2.0"),
    *_build_gnu_templates(),
    *_build_creative_commons_templates(),
    *_build_name_templates("CC0-1.0", "public-domain", "CC0 1.0"),
    LicenseTemplate("Unlicense", "public-domain", _UNLICENSE_NOTICE, "unencumbered"),
    *_build_name_templates(
        "LicenseRef-All-Rights-Reserved", "restricted", "All rights reserved"
    ),
)
