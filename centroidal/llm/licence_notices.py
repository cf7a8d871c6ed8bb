"""Wording of common licence notices, by licence. Several texts of one licence are alternatives."""

NOTICES = {
    "0bsd": [
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted.""",
    ],
    "agpl-3.0": [
        """This program is free software: you can redistribute it and/or modify it under the terms of
        the GNU Affero General Public License as published by the Free Software Foundation, either
        version 3 of the License, or (at your option) any later version.""",
        "Licensed under the GNU Affero General Public License, version 3.",
    ],
    "apache-2.0": [
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0""",
        "Licensed under the Apache License, Version 2.0.",
    ],
    "bsd": [
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: Redistributions of source code must
        retain the above copyright notice, this list of conditions and the following disclaimer.
        Redistributions in binary form must reproduce the above copyright notice, this list of
        conditions and the following disclaimer in the documentation and/or other materials provided
        with the distribution.""",
        "Released under the BSD License.",
        "Use of this source code is governed by a BSD-style license.",
    ],
    "cc-by-4.0": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
    ],
    "cc-by-nc-4.0": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC 4.0.",
    ],
    "cc-by-nc-sa-4.0": [
        """This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0
        International License.""",
        "Licensed under CC BY-NC-SA 4.0.",
    ],
    "cc-by-sa-4.0": [
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Licensed under CC BY-SA 4.0.",
    ],
    "cc0-1.0": [
        """To the extent possible under law, the author has waived all copyright and related or
        neighboring rights to this work.""",
    ],
    "gpl-2.0": [
        """This program is free software; you can redistribute it and/or modify it under the terms of
        the GNU General Public License as published by the Free Software Foundation; either version 2
        of the License, or (at your option) any later version.""",
        "This work is licensed under the GNU General Public License, version 2.",
    ],
    "gpl-3.0": [
        """This program is free software: you can redistribute it and/or modify it under the terms of
        the GNU General Public License as published by the Free Software Foundation, either version 3
        of the License, or (at your option) any later version.""",
        "This work is licensed under the GNU General Public License, version 3.",
    ],
    "lgpl-2.1": [
        """This library is free software; you can redistribute it and/or modify it under the terms of
        the GNU Lesser General Public License as published by the Free Software Foundation; either
        version 2.1 of the License, or (at your option) any later version.""",
    ],
    "mit": [
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
        and associated documentation files (the "Software"), to deal in the Software without
        restriction, including without limitation the rights to use, copy, modify, merge, publish,
        distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
        Software is furnished to do so, subject to the following conditions:""",
        "Released under the MIT License.",
        "Licensed under the MIT License.",
    ],
    "mpl-2.0": [
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
        of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    ],
    "unlicense": [
        "This is free and unencumbered software released into the public domain.",
    ],
}

#: Phrases that count wherever they stand, by label.
PHRASES = {
    "cc-by": "cc by",
    "gpl": "general public license",
    "reserved": "all rights reserved",
}
