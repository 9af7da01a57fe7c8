"""Text templates for common license notices."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One text variant of a license. Licenses in a ``family`` have similar text, so a passage is assigned its best match."""

    license: str
    family: str
    text: str


# Short notices and standard paragraphs of public licenses, labeled with SPDX identifiers where available.
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
_BSD_ENDORSEMENT = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
_GNU_HEADER = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by the "
    "Free Software Foundation, either version {version} of the License, or (at your option) any later version."
)
_GNU_LICENSES = {
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.0": ("Library General Public License", "2"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
    "AGPL-3.0": ("Affero General Public License", "3"),
}
_CREATIVE_COMMONS_LICENSES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_TEXT_TEMPLATES = (
    LicenseTemplate("All-Rights-Reserved", "reserved", "All rights reserved"),
    LicenseTemplate("Apache-2.0", "Apache", "Apache License, Version 2.0"),
    LicenseTemplate("Apache-2.0", "Apache", "Apache License 2.0"),
    LicenseTemplate("BSD-2-Clause", "BSD", _BSD_CONDITIONS),
    LicenseTemplate("BSD-3-Clause", "BSD", f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT}"),
    LicenseTemplate("CC0-1.0", "CC", "CC0 1.0 Universal"),
    *(
        LicenseTemplate(f"CC-{code}-4.0", "CC", text)
        for code, name in _CREATIVE_COMMONS_LICENSES.items()
        for text in (f"CC {code} 4.0", f"Creative Commons {name} 4.0")
    ),
    *(
        LicenseTemplate(license_id, "GNU", text.format(name=name, version=version))
        for license_id, (name, version) in _GNU_LICENSES.items()
        for text in ("GNU {name}, version {version}", _GNU_HEADER)
    ),
    LicenseTemplate(
        "ISC",
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    LicenseTemplate("MIT", "MIT", "under the MIT License"),
    LicenseTemplate(
        "MIT",
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so",
    ),
    LicenseTemplate(
        "MPL-2.0", "MPL", "subject to the terms of the Mozilla Public License, v. 2.0"
    ),
    LicenseTemplate("MPL-2.0", "MPL", "Mozilla Public License Version 2.0"),
    LicenseTemplate(
        "Unlicense",
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

# Source files declare their license with an SPDX identifier tag.
_SPDX_TEMPLATES = dict.fromkeys(
    LicenseTemplate(license_id, family, f"SPDX-License-Identifier: {license_id}")
    for license_id, family, _ in _TEXT_TEMPLATES
    if family != "reserved"
)

TEMPLATES = (*_TEXT_TEMPLATES, *_SPDX_TEMPLATES)
