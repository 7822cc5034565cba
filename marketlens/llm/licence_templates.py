"""Default templates for the licence scan."""

from typing import NamedTuple


class Template(NamedTuple):
    """A notice's standard wording. Matches need all `key_phrases`, or the full wording if unset."""

    label: str
    wording: str
    key_phrases: tuple[str, ...] = ()


# Generic phrases that identify a licence family and must match word for word.
BASE_PHRASES = (
    Template("cc-by", "cc by"),
    Template("gpl", "general public license"),
    Template("reserved", "all rights reserved"),
)

# Sentences from the standard notices and texts of common licences.
NOTICES = (
    Template(
        "agpl",
        "under the GNU Affero General Public License",
        ("affero general public",),
    ),
    Template(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("apache", "2.0"),
    ),
    Template("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Template("cc-by", "Creative Commons Attribution"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0", "CC0 1.0 Universal", ("cc0",)),
    Template(
        "gpl-2.0", "GNU General Public License, version 2", ("gnu general", "version 2")
    ),
    Template(
        "gpl-2.0",
        "under the terms of the GNU General Public License as published by the Free Software "
        "Foundation; either version 2 of the License",
        ("gnu general public license", "version 2"),
    ),
    Template(
        "gpl-3.0", "GNU General Public License, version 3", ("gnu general", "version 3")
    ),
    Template(
        "gpl-3.0",
        "under the terms of the GNU General Public License as published by the Free Software "
        "Foundation, either version 3 of the License",
        ("gnu general public license", "version 3"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        ("with or without fee",),
    ),
    Template(
        "lgpl",
        "under the GNU Lesser General Public License",
        ("lesser general public",),
    ),
    Template("mit", "MIT License"),
    Template("mit", "SPDX-License-Identifier: MIT"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
        ("free of charge", "any person obtaining a copy"),
    ),
    Template(
        "mpl-2.0",
        "the Mozilla Public License, v. 2.0",
        ("mozilla public license", "2.0"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
)
