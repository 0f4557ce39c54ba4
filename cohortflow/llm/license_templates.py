"""Templates and hard negatives for training the license classifier and confirming predictions."""


def _creative_commons_templates(code: str, name: str) -> tuple[str, ...]:
    return (
        f"This work is licensed under a Creative Commons {name} 4.0 International License.",
        f"Text is available under the Creative Commons {name} License.",
        f"Licensed under CC {code} 4.0.",
        f"CC {code} 3.0",
        f"https://creativecommons.org/licenses/{code}/4.0/",
        f"SPDX-License-Identifier: CC-{code}-4.0",
    )


def _gnu_templates(code: str, name: str) -> tuple[str, ...]:
    return (
        "This program is free software: you can redistribute it and/or modify it under the terms "
        f"of the GNU {name} as published by the Free Software Foundation, either version 3 of the "
        "License, or (at your option) any later version.",
        f"You should have received a copy of the GNU {name} along with this program.",
        f"Licensed under the GNU {name}, version 2.",
        f"Released under the GNU {code}.",
        f"SPDX-License-Identifier: {code}-3.0-or-later",
    )


# Standard notices and opening clauses of public licenses, keyed by license family.
TEMPLATES = {
    "AGPL": _gnu_templates("AGPL", "Affero General Public License"),
    "Apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License.",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license "
        "agreements.",
        "Distributed under the Apache License, Version 2.0.",
        "http://www.apache.org/licenses/LICENSE-2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met:",
        "Use of this source code is governed by a BSD-style license that can be found in the "
        "LICENSE file.",
        "Licensed under the BSD 3-Clause License.",
        "Released under the BSD License.",
        "SPDX-License-Identifier: BSD-2-Clause",
    ),
    "CC-BY": _creative_commons_templates("BY", "Attribution"),
    "CC-BY-NC": (
        *_creative_commons_templates("BY-NC", "Attribution-NonCommercial"),
        *_creative_commons_templates(
            "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
        ),
        *_creative_commons_templates(
            "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
        ),
    ),
    "CC-BY-ND": _creative_commons_templates("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-SA": _creative_commons_templates("BY-SA", "Attribution-ShareAlike"),
    "GPL": _gnu_templates("GPL", "General Public License"),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
        "Licensed under the ISC License.",
        "SPDX-License-Identifier: ISC",
    ),
    "LGPL": _gnu_templates("LGPL", "Lesser General Public License"),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        "This project is licensed under the terms of the MIT license.",
        "Distributed under the MIT License.",
        "https://opensource.org/licenses/MIT",
        "SPDX-License-Identifier: MIT",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "If a copy of the MPL was not distributed with this file, You can obtain one at "
        "https://mozilla.org/MPL/2.0/.",
        "Licensed under the Mozilla Public License.",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "proprietary": (
        "All rights reserved.",
        "No part of this publication may be reproduced, distributed or transmitted in any form "
        "without the prior written permission of the publisher.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "To the extent possible under law, the author has waived all copyright and related or "
        "neighboring rights to this work.",
        "This work is dedicated to the public domain.",
        "CC0 1.0 Universal",
        "SPDX-License-Identifier: CC0-1.0",
    ),
}

# Sentences that resemble license notices but belong to none of the families above.
HARD_NEGATIVES = (
    "You need a valid driver's license to rent a car.",
    "The restaurant is licensed under the laws of the state.",
    "She studied at MIT and then worked on the Apache helicopter.",
    "The park is open to the general public free of charge.",
    "All seats are reserved, and all rights of way must be respected.",
    "The prisoner was released under the terms of an amnesty.",
    "Version 2.0 of this program was released in March, and version 3 will follow.",
    "The House of Commons debated creative work and its attribution.",
    "The gnu is an antelope that is distributed over southern Africa.",
    "Mozilla and the BSD projects publish free software.",
    "This work is licensed under the terms of the Eclipse Public License, version 2.0.",
    "Distributed under the Boost Software License, Version 1.0.",
    "Released under the Artistic License.",
    "Licensed under a custom license.",
    "SPDX-License-Identifier: Zlib",
)
