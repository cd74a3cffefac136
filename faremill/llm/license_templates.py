"""Text and notice templates for common licenses, by SPDX identifier.

Words in square brackets distinguish a license from similar ones, so all of them are required for a match.
"""

_MIT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software without restriction, including without limitation
    the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
    to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
    copyright notice and this permission notice shall be included in all copies or substantial portions of the
    Software.
"""
_ISC = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
    granted, provided that the above copyright notice and this permission notice appear in all copies.
"""
_BSD = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this
    list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
    copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution.
"""
_BSD_THIRD_CLAUSE = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to [endorse] or promote
    products derived from this software without specific prior written permission.
"""
_APACHE = """
    Licensed under the [Apache] License, Version [2.0] (the "License"); you may not use this file except in
    compliance with the License. You may obtain a copy of the License at
"""
_GNU = """
    This program is free software: you can redistribute it and/or modify it under the terms of the {name} as
    published by the Free Software Foundation, either version [{version}] of the License, or (at your option) any
    [later] version.
"""
_MOZILLA = """
    This Source Code Form is subject to the terms of the [Mozilla] Public License, v. [2.0]. If a copy of the MPL was
    not distributed with this file, You can obtain one at
"""
_UNLICENSE = """
    This is free and [unencumbered] software released into the public domain. Anyone is free to copy, modify, publish,
    use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
    purpose, commercial or non-commercial, and by any means.
"""

_GNU_LICENSES = {
    "GPL-2.0": ("[GNU] General Public License", "2"),
    "GPL-3.0": ("[GNU] General Public License", "3"),
    "LGPL-2.1": ("GNU [Lesser] General Public License", "2.1"),
    "LGPL-3.0": ("GNU [Lesser] General Public License", "3"),
    "AGPL-3.0": ("GNU [Affero] General Public License", "3"),
}
_CC_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_LICENSES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_NOTICE_VERBS = ("licensed", "released", "distributed")


def _license_notice_names() -> list[tuple[str, str]]:
    """Return (SPDX identifier, name) pairs for the license names used in one-line notices."""
    names = [
        ("MIT", "the [MIT License]"),
        ("ISC", "the [ISC License]"),
        ("BSD-2-Clause", "the [BSD 2]-Clause License"),
        ("BSD-3-Clause", "the [BSD 3]-Clause License"),
        ("Apache-2.0", "the [Apache] License, Version [2.0]"),
        ("MPL-2.0", "the [Mozilla] Public License, Version [2.0]"),
        ("CC0-1.0", "[CC0 1.0]"),
    ]
    names += [
        (spdx, f"the {name}, version [{version}]")
        for spdx, (name, version) in _GNU_LICENSES.items()
    ]
    for short_name in _CC_LICENSES:
        full_name = "-".join(_CC_ELEMENTS[element] for element in short_name.split("-"))
        for version in ("3.0", "4.0"):
            names.append((f"CC-{short_name}-{version}", f"[CC {short_name} {version}]"))
            names.append(
                (
                    f"CC-{short_name}-{version}",
                    f"a Creative Commons [{full_name} {version}]",
                )
            )
    return names


# (SPDX identifier, template text) pairs. A license can have multiple templates.
TEMPLATES = (
    ("MIT", _MIT),
    ("ISC", _ISC),
    ("BSD-2-Clause", _BSD),
    ("BSD-3-Clause", _BSD + _BSD_THIRD_CLAUSE),
    ("Apache-2.0", _APACHE),
    ("MPL-2.0", _MOZILLA),
    ("Unlicense", _UNLICENSE),
    ("LicenseRef-All-Rights-Reserved", "[All rights reserved]"),
    *(
        (f"{spdx}-or-later", _GNU.format(name=name, version=version))
        for spdx, (name, version) in _GNU_LICENSES.items()
    ),
    *(
        (spdx, f"{verb} under {name}")
        for spdx, name in _license_notice_names()
        for verb in _NOTICE_VERBS
    ),
)
