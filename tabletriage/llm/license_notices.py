"""Short licence notices by family, and ordinary sentences, for training the licence classifier."""

from __future__ import annotations

NOTICES = {
    "MIT": ["Released under the MIT License.", "Licensed under the MIT license", "This project is MIT licensed.",
            "SPDX-License-Identifier: MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy "
            "of this software and associated documentation files"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "Released under the Apache License 2.0",
                   "SPDX-License-Identifier: Apache-2.0", "Apache License Version 2.0, January 2004",
                   "you may not use this file except in compliance with the License"],
    "GPL": ["This work is licensed under the GNU General Public License, version 3.", "Released under the GPL v3",
            "SPDX-License-Identifier: GPL-3.0-or-later", "it under the terms of the GNU General Public License as "
            "published by the Free Software Foundation", "Distributed under the GNU GPL version 2 or later"],
    "LGPL": ["Licensed under the GNU Lesser General Public License, version 3.", "SPDX-License-Identifier: LGPL-2.1-only",
             "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"],
    "BSD": ["Released under the BSD 3-Clause License.", "Use of this source code is governed by a BSD-style license",
            "SPDX-License-Identifier: BSD-2-Clause", "Redistribution and use in source and binary forms, with or without "
            "modification, are permitted provided that the following conditions are met"],
    "MPL-2.0": ["Licensed under the Mozilla Public License, version 2.0.", "SPDX-License-Identifier: MPL-2.0",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 "
              "International License.", "SPDX-License-Identifier: CC-BY-4.0"],
    "CC-BY-SA": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons "
                 "Attribution-ShareAlike 4.0 International License.", "Text is available under CC BY-SA 3.0"],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons "
                 "Attribution-NonCommercial 4.0 International License.", "Shared under CC BY-NC 3.0"],
    "public-domain": ["Released into the public domain under CC0 1.0.", "SPDX-License-Identifier: CC0-1.0",
                      "This is free and unencumbered software released into the public domain."],
}

#: Notices of no family above.
UNKNOWN = ["Licensed under the terms of our own community license.", "Released under the Zeta Licence, version 7.",
           "All rights reserved. No part of this text may be reproduced without written permission.",
           "Use of this document is subject to the license agreement of its publisher.",
           "Copyright by the authors, used with permission.", "Distributed under a commercial license."]

#: Sentences that aren't notices, some with a notice's words.
ORDINARY = ["He renewed his driving license before the trip to the coast.", "The public was free to use the road again.",
            "General interest in the work has grown since the second version.", "She is under no obligation to sell.",
            "The apache helicopter landed near the village.", "Our students at MIT built a small boat.",
            "The software foundation held a dinner for its members.", "Creative people in the commons met on Sunday.",
            "The restaurant lost its liquor license in May.", "It was released in spring and sold well.",
            "The terms of the peace were published the next day.", "Permission to land was granted at noon.",
            "Sie kam mit dem Zug und fuhr mit ihm weiter.", "Das Haus mit dem roten Dach steht noch.",
            "Mit der Zeit wurde es still.", "Er lebt mit den Kindern in der Stadt.", "Mit ihr kam der Regen."]
