"""Licence names and standard notices used for licence detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """Reference text that identifies a licence. Without ``key_phrases`` it must match exactly.

    With ``key_phrases``, a partial match is accepted as long as every phrase matches exactly.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Unversioned names of the four most common licence families.
BASE_NAMES = (
    Template("gpl", "gnu general public license"),
    Template("apache", "apache license"),
    Template("cc-by", "cc by"),
    Template("mit", "mit license"),
)

# Names of specific versions and additional licences.
OTHER_NAMES = (
    Template("agpl", "GNU Affero General Public License"),
    Template("all-rights-reserved", "All rights reserved"),
    Template("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    Template("bsd", "SPDX-License-Identifier: BSD"),
    Template("cc-by", "Creative Commons Attribution"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0", "CC0 1.0"),
    Template("gpl", "SPDX-License-Identifier: GPL"),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("mit", "SPDX-License-Identifier: MIT"),
)

# Opening sentences of the standard licence headers for source files.
NOTICES = (
    Template(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("apache", "version 2"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        " the GNU General Public License as published by the Free Software Foundation",
        ("can redistribute", "gnu general public"),
    ),
    Template(
        "gpl-2.0",
        "under the GNU General Public License, version 2",
        ("gnu general", "version 2"),
    ),
    Template(
        "gpl-3.0",
        "under the GNU General Public License, version 3",
        ("gnu general", "version 3"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
        ("with or without fee", "is hereby granted"),
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
        ("is hereby granted", "free of charge", "without restriction"),
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("mozilla public", "2.0"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered", "public domain"),
    ),
)

TEMPLATES = (*BASE_NAMES, *OTHER_NAMES, *NOTICES)
