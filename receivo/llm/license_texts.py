"""Wordings by which texts state their licence, by SPDX identifier."""

NOTICES = {
    "AGPL-3.0": ["This program is licensed under the GNU Affero General Public License, version 3."],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    ],
    "BSD-3-Clause": [
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC0-1.0": ["Released under CC0 1.0 into the public domain."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3."],
    "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3."],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}

_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution."""
_NO_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission."""
_ADVERTISING = """3. All advertising materials mentioning features or use of this software must display the following acknowledgement:
This product includes software developed by"""
_GNU_HEADER = """This {what} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public License as published by
the Free Software Foundation, either version {version} of the License, or (at your option) any later version."""
_GNU_ONLY = """This {what} is free software; you can redistribute it and/or modify it under the terms of the GNU {kind} Public License version {version}
as published by the Free Software Foundation."""
_GNU = {
    "AGPL-3.0": ("Affero General", "3", "19 November 2007"),
    "GPL-2.0": ("General", "2", "June 1991"),
    "GPL-3.0": ("General", "3", "29 June 2007"),
    "LGPL-2.0": ("Library General", "2", "June 1991"),
    "LGPL-2.1": ("Lesser General", "2.1", "February 1999"),
    "LGPL-3.0": ("Lesser General", "3", "29 June 2007"),
}
# Standard headers and texts. Long licences are known by the title and date that open their text.
_STANDARD = {
    "Apache-2.0": ["Apache License Version 2.0, January 2004", "Licensed under the Apache License, Version 2.0"],
    "BSD-2-Clause": [_CONDITIONS, "Released under the BSD 2-Clause License."],
    "BSD-3-Clause": [f"{_CONDITIONS} 3. {_NO_ENDORSEMENT}"],
    "BSD-4-Clause": [f"{_CONDITIONS} {_ADVERTISING}"],
    "CC0-1.0": ["Creative Commons Legal Code CC0 1.0 Universal"],
    "ISC": [
        "Released under the ISC License.",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that
the above copyright notice and this permission notice appear in all copies.""",
    ],
    "MIT": [
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files
(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.""",
    ],
    "MPL-2.0": ["Mozilla Public License Version 2.0 1. Definitions"],
}
for _name, (_kind, _version, _date) in _GNU.items():
    _STANDARD[_name] = [f"GNU {_kind} Public License Version {_version}, {_date}"]
    for _form in (_GNU_HEADER, _GNU_ONLY):
        _STANDARD[_name] += [_form.format(what=what, kind=_kind, version=_version) for what in ("program", "library")]
for _name, _texts in _STANDARD.items():
    NOTICES[_name] = NOTICES.get(_name, []) + _texts
# Names by which texts refer to a licence, after "under the" or as a heading.
NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License v3.0", "AGPL-3.0 License"],
    "Apache-2.0": ["Apache License 2.0", "Apache License, Version 2.0", "Apache 2.0 License", "Apache-2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "BSD-2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "BSD-3-Clause License"],
    "GPL-2.0": ["GNU General Public License v2.0", "GPL-2.0 License", "GPLv2"],
    "GPL-3.0": ["GNU General Public License v3.0", "GPL-3.0 License", "GPLv3"],
    "ISC": ["ISC License"],
    "LGPL-3.0": ["GNU Lesser General Public License v3.0", "LGPL-3.0 License"],
    "MIT": ["MIT License"],
    "MPL-2.0": ["Mozilla Public License 2.0", "MPL-2.0 License"],
    "Unlicense": ["Unlicense"],
}
for _name, _names in NAMES.items():
    NOTICES[_name] += [f"under the {n}" for n in _names]

# Identifiers of a licence in machine-readable tags.
TAG = "SPDX-License-Identifier:"
IDENTIFIERS = {n: [n, f"{n}-only", f"{n}-or-later"] if "GPL" in n else [n] for n in NOTICES}
for _name, _identifiers in IDENTIFIERS.items():
    NOTICES[_name] += [f"{TAG} {i}" for i in _identifiers]

# Words without which no line states a licence.
KEYWORDS = ["licen[sc]e", r"redistribution\W+and", r"permission\W+(?:is|to)\b", r"public\W+domain", r"cc\W+by", "cc0", r"creative\W+commons", r"\bgplv"]

# Words that tell licences of one family apart.
VARIANTS = {"affero", "lesser", "library", "attribution", "attribution-noncommercial", "attribution-sharealike"}
