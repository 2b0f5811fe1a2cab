"""Text templates for license detection."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license label, its text, and the minimum fraction of words that must match in order."""

    label: str
    text: str
    min_share: float = 0.8


# Short phrases that name a license. They must match exactly, as one word can change the license.
CORE_PHRASES = (
    Template("mit", "under the MIT license", 1.0),
    Template("apache-2", "Apache License, Version 2", 1.0),
    Template("cc-by-nc", "CC BY-NC", 1.0),
)
MORE_PHRASES = (
    Template("agpl-3", "GNU Affero General Public License, version 3", 1.0),
    Template("all-rights-reserved", "All rights reserved", 1.0),
    Template("cc-by", "Creative Commons Attribution 4.0", 1.0),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial", 1.0),
    Template("cc-by-nd", "CC BY-ND", 1.0),
    Template("cc-by-sa", "CC BY-SA", 1.0),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike", 1.0),
    Template("cc0", "CC0 1.0 Universal", 1.0),
    Template("gpl-2", "GNU General Public License, version 2", 1.0),
    Template("gpl-3", "GNU General Public License, version 3", 1.0),
    Template("lgpl", "GNU Lesser General Public License", 1.0),
)

# Opening sentences of standard notices. These are often slightly reworded, so matching is fuzzy.
NOTICES = (
    Template(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies",
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    Template(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free "
        "to copy, modify, publish, use, compile, sell, or distribute this software",
    ),
)

TEMPLATES = (*CORE_PHRASES, *MORE_PHRASES, *NOTICES)
