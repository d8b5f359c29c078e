"""Templates for detecting licenses by their names and standard notices.

Square brackets mark key phrases, which must match word for word. The remaining words allow minor variations.
"""

from typing import NamedTuple


class Template(NamedTuple):
    label: str
    text: str


# Every scan reports these three license names, wherever they occur in the text.
BASE_PHRASES = (
    Template("mit", "[under the MIT license]"),
    Template("apache-2", "[Apache License, Version 2]"),
    Template("cc-by-nc", "[CC BY-NC]"),
)

NAMES = (
    Template("agpl-3", "[GNU Affero General Public License, version 3]"),
    Template("all-rights-reserved", "[All rights reserved]"),
    Template("boost-1", "[Boost Software License, Version 1]"),
    Template("cc-by", "[CC BY 4.0]"),
    Template("cc-by", "[Creative Commons Attribution 4.0]"),
    Template("cc-by-nc", "[Creative Commons Attribution-NonCommercial]"),
    Template("cc-by-nd", "[CC BY-ND]"),
    Template("cc-by-sa", "[CC BY-SA]"),
    Template("cc-by-sa", "[Creative Commons Attribution-ShareAlike]"),
    Template("cc0", "[CC0 1.0]"),
    Template("epl-2", "[Eclipse Public License 2.0]"),
    Template("gpl-2", "[GNU General Public License, version 2]"),
    Template("gpl-3", "[GNU General Public License, version 3]"),
    Template("lgpl", "[GNU Lesser General Public License]"),
)

SPDX_TAGS = tuple(
    Template(label, f"[SPDX-License-Identifier: {identifier}]")
    for label, identifier in {
        "agpl-3": "AGPL-3.0",
        "apache-2": "Apache-2.0",
        "bsd": "BSD",
        "gpl-2": "GPL-2.0",
        "gpl-3": "GPL-3.0",
        "isc": "ISC",
        "lgpl": "LGPL",
        "mit": "MIT",
        "mpl-2": "MPL-2.0",
    }.items()
)

_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the [{name}] as published by the "
    "Free Software Foundation, either [version {version}] of the License, or (at your option) any later version."
)

NOTICES = (
    Template(
        "agpl-3",
        _GNU_NOTICE.format(name="GNU Affero General Public License", version=3),
    ),
    Template("gpl-2", _GNU_NOTICE.format(name="GNU General Public License", version=2)),
    Template("gpl-3", _GNU_NOTICE.format(name="GNU General Public License", version=3)),
    Template(
        "apache-2",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.[apache.org/licenses/LICENSE-2.0]",
    ),
    Template(
        "bsd",
        "Redistribution and use in [source and binary forms], with or without modification, [are permitted] provided "
        "that the following conditions are met: Redistributions of source code [must retain] the above copyright "
        "notice, this list of conditions and the following disclaimer.",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose [with or without fee is "
        "hereby granted], provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    Template(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software [without restriction], including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software",
    ),
    Template(
        "mpl-2",
        "This Source Code Form is subject to the terms of the [Mozilla Public License], v. [2.0]. If a copy of the "
        "MPL was not distributed with this file, You can obtain one at",
    ),
    Template(
        "unlicense",
        "This is [free and unencumbered] software released into the [public domain]. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software",
    ),
    Template(
        "zlib",
        "Permission is granted to anyone to use this software for any purpose, [including commercial applications], "
        "and to alter it and [redistribute it freely], subject to the following restrictions",
    ),
)

TEMPLATES = BASE_PHRASES + NAMES + SPDX_TAGS + NOTICES
