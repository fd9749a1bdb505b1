"""Reference texts used to train the licence classifier and confirm its predictions."""

# Licence names as they appear in notices, by family.
NAMES = {
    "AGPL": ["GNU Affero General Public License", "GNU AGPL", "AGPL-3.0", "AGPLv3"],
    "Apache": ["Apache License", "Apache Software License", "Apache-2.0"],
    "BSD": [
        "BSD License",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "3-clause BSD",
        "BSD-style license",
    ],
    "CC-BY": [
        "CC BY 4.0",
        "CC BY 3.0",
        "CC BY 2.0",
        "CC BY license",
        "Creative Commons Attribution",
    ],
    "CC-BY-NC": [
        "CC BY-NC",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "Creative Commons Attribution-NonCommercial",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
    ],
    "CC-BY-ND": [
        "CC BY-ND",
        "Creative Commons Attribution-NoDerivatives",
        "Creative Commons Attribution-NoDerivs",
    ],
    "CC-BY-SA": [
        "CC BY-SA",
        "Creative Commons Attribution-ShareAlike",
        "Creative Commons Attribution-Share Alike",
    ],
    "EPL": ["Eclipse Public License", "EPL-1.0", "EPL-2.0"],
    "GFDL": ["GNU Free Documentation License", "GNU FDL", "GFDL-1.3"],
    "GPL": [
        "GNU General Public License",
        "GNU GPL",
        "GPL license",
        "GPL-2.0",
        "GPL-3.0",
        "GPLv2",
        "GPLv3",
    ],
    "ISC": ["ISC License", "SPDX-License-Identifier: ISC"],
    "LGPL": [
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "GNU LGPL",
        "LGPL-2.1",
        "LGPL-3.0",
    ],
    "MIT": [
        "MIT License",
        "License: MIT",
        "Expat License",
        "SPDX-License-Identifier: MIT",
    ],
    "MPL": ["Mozilla Public License", "MPL-1.1", "MPL-2.0"],
    "public-domain": [
        "CC0 1.0",
        "Creative Commons Zero",
        "Public Domain Dedication",
        "Unlicense",
    ],
}

# Sentences from the standard notice or licence grant, by family.
SENTENCES = {
    "Apache": [
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS',
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files",
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software",
    ],
    "MPL": [
        "If a copy of the MPL was not distributed with this file, You can obtain one at"
    ],
    "proprietary": [
        "All rights reserved",
        "Proprietary and confidential",
        "Unauthorized copying of this file, via any medium, is strictly prohibited",
        "No part of this publication may be reproduced without prior written permission",
        "Alle Rechte vorbehalten",
        "Tous droits réservés",
        "Todos los derechos reservados",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain",
        "released into the public domain",
        "dedicated to the public domain",
    ],
}

# Boilerplate that surrounds a licence name, shared by all families.
NOTICE_TEMPLATES = [
    "{}",
    "Licensed under the {}, Version 2.0.",
    "Licensed under {} 4.0.",
    "Released under the {}.",
    "This work is licensed under the {}, version 3.",
    "This work is licensed under a {} 4.0 International License.",
    "Distributed under the terms of the {}. See the LICENSE file for details.",
    "Text is available under the {}; additional terms may apply.",
    "Use of this source code is governed by the {} that can be found in the LICENSE file.",
    "This Source Code Form is subject to the terms of the {}, v. 2.0.",
    "This program is free software: you can redistribute it and/or modify it under the terms of the {} as published "
    "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "SPDX-License-Identifier: {}",
]
# "All rights reserved" often appears before an open licence, in which case the licence takes precedence.
RIGHTS_RESERVED_TEMPLATE = (
    "Copyright (c) the authors. All rights reserved. Licensed under the {}."
)

# Hard negatives for the unknown class: licences outside the known families, and unrelated text with similar vocabulary.
NEGATIVE_NAMES = [
    "Artistic License",
    "Boost Software License",
    "Common Public License",
    "End User License Agreement",
    "Open Font License",
    "same terms",
    "Zlib",
]
NEGATIVE_SENTENCES = [
    "A fishing license is required by law and may be obtained free of charge",
    "She studied at MIT and is licensed to practise in the state",
    "The Apache web server and the GNU tools are distributed with this version of the software",
    "The general public has the right to use the library and the commons",
    "All seats are reserved, and human rights apply to all",
    "Mozilla released a public statement about the eclipse",
    "Please cc me on the creative work by Friday, with attribution",
    "The domain is public, but the files are confidential and copying them needs permission",
    "The BSD kernel is available in source and binary forms with documentation",
]
