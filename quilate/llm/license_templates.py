"""Default license names and standard notices for the license scan."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """Text that identifies a license. An ``exact`` template must match word for word."""

    label: str
    text: str
    exact: bool = False


# The names of the four license families that every scan reports.
BASE_PHRASES = (
    Template("gpl", "GNU General Public License", exact=True),
    Template("apache", "Apache License", exact=True),
    Template("cc-by", "CC BY", exact=True),
    Template("mit", "MIT License", exact=True),
)

# Additional license names, plus the "All rights reserved" statement.
_LICENSE_NAMES = {
    "agpl": "GNU Affero General Public License",
    "all-rights-reserved": "All rights reserved",
    "apache-2.0": "Apache License, Version 2.0",
    "cc-by-nc": "CC BY-NC",
    "cc-by-nd": "CC BY-ND",
    "cc-by-sa": "CC BY-SA",
    "cc0": "CC0 1.0",
    "gfdl": "GNU Free Documentation License",
    "gpl-2.0": "GNU General Public License, version 2",
    "gpl-3.0": "GNU General Public License, version 3",
    "lgpl": "GNU Lesser General Public License",
    "mpl": "Mozilla Public License",
}

# Standard notices that these licenses ask users to include in a work, in their official wording.
_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the
    terms of the GNU {} Public License as published by the Free Software Foundation, either version
    {} of the License, or (at your option) any later version."""
_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
    modification, are permitted provided that the following conditions are met: Redistributions of
    source code must retain the above copyright notice, this list of conditions and the following
    disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list
    of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_NOTICES = {
    "agpl-3.0": _GNU_NOTICE.format("Affero General", "3"),
    "apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License. You may obtain a copy of the License at""",
    "bsd-2-clause": _BSD_CONDITIONS,
    "bsd-3-clause": f"""{_BSD_CONDITIONS} Neither the name of the copyright holder nor the names of
        its contributors may be used to endorse or promote products derived from this software
        without specific prior written permission.""",
    "gpl-2.0": _GNU_NOTICE.format("General", "2"),
    "gpl-3.0": _GNU_NOTICE.format("General", "3"),
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "lgpl-2.1": _GNU_NOTICE.format("Lesser General", "2.1"),
    "lgpl-3.0": _GNU_NOTICE.format("Lesser General", "3"),
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions""",
    "mpl-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License,
        v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at""",
    "unlicense": """This is free and unencumbered software released into the public domain. Anyone
        is free to copy, modify, publish, use, compile, sell, or distribute this software, either in
        source code form or as a compiled binary, for any purpose, commercial or non-commercial, and
        by any means.""",
}

DEFAULT_TEMPLATES = (
    *BASE_PHRASES,
    *(Template(label, name, exact=True) for label, name in _LICENSE_NAMES.items()),
    *(Template(label, notice) for label, notice in _NOTICES.items()),
)
