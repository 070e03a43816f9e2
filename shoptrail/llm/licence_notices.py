"""Reference texts that the licence classifier uses for training and matching."""

# Names and SPDX identifiers for each licence family.
LICENCE_NAMES = {
    "Apache": [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 license",
        "Apache-2.0",
    ],
    "MIT": ["MIT License", "MIT (Expat) license", "MIT"],
    "BSD": [
        "BSD 3-Clause License",
        "BSD 2-Clause License",
        "New BSD License",
        "BSD-style license",
        "BSD-3-Clause",
    ],
    "ISC": ["ISC License", "ISC"],
    "MPL": [
        "Mozilla Public License, v. 2.0",
        "Mozilla Public License Version 1.1",
        "MPL-2.0",
    ],
    "GPL": [
        "GNU General Public License",
        "GNU General Public License, version 2",
        "GNU General Public License, version 3",
        "GNU GPL v3",
        "GPLv2",
        "GPLv3",
        "GPL-2.0-only",
        "GPL-3.0-or-later",
    ],
    "LGPL": [
        "GNU Lesser General Public License",
        "GNU Lesser General Public License, version 3",
        "GNU Library General Public License, version 2",
        "GNU LGPL",
        "LGPL-2.1-or-later",
        "LGPL-3.0-only",
    ],
    "AGPL": [
        "GNU Affero General Public License",
        "GNU Affero General Public License, version 3",
        "GNU AGPL",
        "AGPL-3.0-or-later",
    ],
    "CC-BY": [
        "Creative Commons Attribution 4.0 International License",
        "CC BY 4.0",
        "CC BY 3.0",
    ],
    "CC-BY-SA": [
        "Creative Commons Attribution-ShareAlike 4.0 International License",
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
    ],
    "CC-BY-ND": [
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
        "CC BY-ND 4.0",
    ],
    "CC-BY-NC": [
        "Creative Commons Attribution-NonCommercial 4.0 International License",
        "Creative Commons Attribution-NonCommercial-ShareAlike License",
        "Creative Commons Attribution-NonCommercial-NoDerivatives License",
        "CC BY-NC 4.0",
        "CC BY-NC-SA 3.0",
        "CC BY-NC-ND 4.0",
    ],
    "public-domain": [
        "CC0 1.0 Universal Public Domain Dedication",
        "Creative Commons Zero",
        "CC0-1.0",
        "Unlicense",
    ],
    "proprietary": [],
}

# Licence grant sentences, with a placeholder for the licence name.
GRANT_TEMPLATES = [
    "Licensed under the {}.",
    "Licensed under {}.",
    "Released under the {}.",
    "Distributed under the terms of the {}.",
    "This work is licensed under the {}.",
    "This work is licensed under a {}.",
    "This project is published under {}.",
    "Text is available under the {}.",
    "Use of this source code is governed by a {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
]

# The opening words of each family's standard notices.
NOTICES = {
    "Apache": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except '
        "in compliance with the License.",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.",
    ],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met:",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
        "fee is hereby granted",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    ],
    "GPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation",
    ],
    "LGPL": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
        "Lesser General Public License as published by the Free Software Foundation",
    ],
    "AGPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "Affero General Public License as published by the Free Software Foundation",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "This work has been dedicated to the public domain.",
    ],
    "proprietary": [
        "All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
        "No part of this publication may be reproduced without prior written permission.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
    ],
}

# Synthetic sentences that share vocabulary with the notices but don't grant a licence from a known family.
HARD_NEGATIVES = [
    "She studied physics at MIT and now teaches there.",
    "Wir fahren mit dem Zug und mit dem Rad.",
    "The Apache helicopter landed under heavy rain.",
    "We upgraded the Apache web server to version 2.4.",
    "The gnu is an antelope, and the general public loves it.",
    "The museum is open to the general public, free of charge.",
    "His driving license was suspended under the new law.",
    "The restaurant is licensed to serve wine under local rules.",
    "The prisoner was released under the terms of an amnesty.",
    "Version 3.0 of this software was released last week.",
    "This work is part of a project published by the foundation.",
    "All seats are reserved, and all passengers know their rights.",
    "Human rights belong to all.",
    "Please cc me by Friday at 4.",
    "The House of Commons debated creative industries and attribution.",
    "The source code is available, and a copy of the documentation is distributed with it.",
    "You may not use this door without permission.",
    "BSD and Mozilla were discussed in clause 3 of the report.",
    "The public hearing concerned a domain name.",
    "This library has a free program for children.",
    "Licensed under the Example Corporation Community License, Version 2.0.",
    "Released under the Harbour License.",
    "This work is licensed under the Northern Archive Agreement, version 3.",
    "SPDX-License-Identifier: LicenseRef-Custom",
]


def templates() -> list[tuple[str, str]]:
    """Return (family, text) pairs for every licence name in every grant template, plus the standard notices."""
    grants = [
        (family, template.format(name))
        for family, names in LICENCE_NAMES.items()
        for name in names
        for template in GRANT_TEMPLATES
    ]
    return grants + [
        (family, notice) for family, notices in NOTICES.items() for notice in notices
    ]
