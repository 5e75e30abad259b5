"""Default templates for detecting licence names and notices."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """Reference text that identifies the licence ``label`` when a match reaches ``min_score``.

    A ``min_score`` of 1 requires all words to match consecutively. Lower values allow
    substitutions, insertions and deletions.
    """

    name: str
    label: str
    text: str
    min_score: float = 1.0


def exact_phrase_template(text: str, label: str) -> LicenseTemplate:
    """Create a template that must match word for word, using ``text`` as its name."""
    return LicenseTemplate(text, label, text)


COMMON_NAME_TEMPLATES = (
    exact_phrase_template("mit license", "mit"),
    exact_phrase_template("apache license", "apache"),
    exact_phrase_template("general public license", "gpl"),
)

OTHER_NAME_TEMPLATES = (
    exact_phrase_template("lesser general public license", "lgpl"),
    exact_phrase_template("affero general public license", "agpl"),
    exact_phrase_template("mozilla public license", "mpl"),
    exact_phrase_template("eclipse public license", "epl"),
    exact_phrase_template("bsd license", "bsd"),
    exact_phrase_template("isc license", "isc"),
    exact_phrase_template("cc0 1.0", "cc0"),
    exact_phrase_template("cc by 4.0", "cc-by"),
    exact_phrase_template("cc by-sa", "cc-by-sa"),
    exact_phrase_template("cc by-nc", "cc-by-nc"),
    exact_phrase_template("cc by-nd", "cc-by-nd"),
    exact_phrase_template("all rights reserved", "all-rights-reserved"),
)

# Grant clauses of public licences, quoted from the official texts.
NOTICE_TEMPLATES = (
    LicenseTemplate(
        "MIT grant",
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""",
        0.75,
    ),
    LicenseTemplate(
        "Apache 2.0 header",
        "apache",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
        writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
        WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
        0.75,
    ),
    LicenseTemplate(
        "GPL header",
        "gpl",
        """This program is free software: you can redistribute it and/or modify it under the terms
        of the GNU General Public License as published by the Free Software Foundation, either
        version 3 of the License, or (at your option) any later version.""",
        0.75,
    ),
    LicenseTemplate(
        "BSD conditions",
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: 1. Redistributions of source code
        must retain the above copyright notice, this list of conditions and the following
        disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
        this list of conditions and the following disclaimer in the documentation and/or other
        materials provided with the distribution.""",
        0.75,
    ),
    LicenseTemplate(
        "ISC grant",
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
        0.75,
    ),
    LicenseTemplate(
        "MPL 2.0 header",
        "mpl",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at
        https://mozilla.org/MPL/2.0/.""",
        0.75,
    ),
    LicenseTemplate(
        "Unlicense grant",
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free to
        copy, modify, publish, use, compile, sell, or distribute this software, either in source
        code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
        means.""",
        0.75,
    ),
)

TEMPLATES = COMMON_NAME_TEMPLATES + OTHER_NAME_TEMPLATES + NOTICE_TEMPLATES
