"""The names and standard notices of common public licenses."""

from typing import NamedTuple


class Template(NamedTuple):
    """A phrase that identifies a license. Matching ignores case and punctuation."""

    label: str
    text: str


# The plain names of the three most common software licenses.
BASE_PHRASES = (
    Template("mit", "mit license"),
    Template("apache", "apache license"),
    Template("gpl", "general public license"),
)

# Additional license names, SPDX identifiers and rights-reserved statements.
LICENSE_NAMES = (
    Template("agpl", "GNU Affero General Public"),
    Template("all-rights-reserved", "All rights reserved"),
    Template("apache", "SPDX-License-Identifier: Apache"),
    Template("bsd", "BSD License"),
    Template("bsd", "SPDX-License-Identifier: BSD"),
    Template("cc-by", "CC BY 3.0"),
    Template("cc-by", "CC BY 4.0"),
    Template("cc-by", "Creative Commons Attribution 4"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0", "CC0 1.0"),
    Template("gpl", "SPDX-License-Identifier: GPL"),
    Template("lgpl", "GNU Lesser General Public"),
    Template("mit", "SPDX-License-Identifier: MIT"),
    Template("mpl", "Mozilla Public License"),
)

# The opening sentences of the licenses' published texts or file headers.
LICENSE_NOTICES = (
    Template(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License. You may obtain a copy of the License at",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        " the GNU General Public License as published by the Free Software Foundation",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies",
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction, including without limitation the rights to use, copy, modify, merge,"
        " publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a"
        " copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to"
        " copy, modify, publish, use, compile, sell, or distribute this software",
    ),
)

TEMPLATES = BASE_PHRASES + LICENSE_NAMES + LICENSE_NOTICES
