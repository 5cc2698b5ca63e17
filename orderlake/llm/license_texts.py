"""Training texts for the licence classifier."""

# Public licence notices, identifiers and opening clauses, by family.
TEMPLATES = {
    "AGPL": (
        "Licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU Affero General Public License as published by the Free Software Foundation.",
        "under the GNU Affero General Public License",
        "SPDX-License-Identifier: AGPL-3.0",
    ),
    "Apache": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License.",
        "under the Apache 2.0 license",
        "under the Apache License",
        "www.apache.org/licenses/LICENSE-2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met.",
        "Licensed under the BSD 3-Clause License.",
        "Licensed under the BSD 2-Clause License.",
        "under the BSD License",
        "Use of this source code is governed by a BSD-style license.",
        "SPDX-License-Identifier: BSD",
    ),
    "CC-BY": (
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Creative Commons Attribution 3.0 Unported License",
        "Licensed under CC BY 4.0.",
        "creativecommons.org/licenses/by/4.0",
    ),
    "CC-BY-NC": (
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
        "International License.",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
        "Licensed under CC BY-NC 4.0.",
        "under CC BY-NC-SA",
        "under CC BY-NC-ND",
        "creativecommons.org/licenses/by-nc",
    ),
    "CC-BY-ND": (
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 "
        "International License.",
        "Licensed under CC BY-ND 4.0.",
        "creativecommons.org/licenses/by-nd",
    ),
    "CC-BY-SA": (
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International "
        "License.",
        "under the Creative Commons Attribution-ShareAlike License",
        "Licensed under CC BY-SA 4.0.",
        "under CC BY-SA",
        "creativecommons.org/licenses/by-sa",
    ),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation.",
        "under the GNU General Public License",
        "under the GNU GPL",
        "SPDX-License-Identifier: GPL",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted.",
        "under the ISC License",
        "SPDX-License-Identifier: ISC",
    ),
    "LGPL": (
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation.",
        "under the GNU Lesser General Public License",
        "SPDX-License-Identifier: LGPL",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction.",
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "under the MIT License",
        "SPDX-License-Identifier: MIT",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "under the Mozilla Public License",
        "SPDX-License-Identifier: MPL",
    ),
    "proprietary": (
        "All rights reserved.",
        "Copyright. All rights reserved.",
        "No part of this publication may be reproduced without prior written permission.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
        "CC0 1.0 Universal",
        "SPDX-License-Identifier: CC0",
        "SPDX-License-Identifier: Unlicense",
    ),
}

# Synthetic sentences that resemble licence notices but match none of the families above.
HARD_NEGATIVES = (
    "Licensed under the Example License, Version 2.0.",
    "This work is licensed under the Example Public License, version 3.",
    "This project is licensed under the terms of the Example license.",
    "This work is licensed under a special 4.0 International License.",
    "Released under the Example License.",
    "SPDX-License-Identifier: Example-1.0",
    "The bar is licensed under the laws of the state.",
    "You need a license to fish in public waters.",
    "The general public may use the free software in the library.",
    "The prisoner was released under the terms of the treaty.",
    "Version 2.0 of the Apache server was released with or without this file.",
    "She studied at MIT and is now doing creative work.",
    "All seats are reserved, and all people have rights.",
    "The commons are not part of the domain of any person.",
    "Permission is granted provided that you copy the following form.",
)
