"""Text templates for license detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """Reference text for a license. Without ``key_phrases``, it must match word for word.

    With them, a fuzzy match is allowed as long as the passage contains every key phrase word for word.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Short phrases that unambiguously identify a license.
PHRASES = (
    LicenseTemplate("mit", "under the MIT license"),
    LicenseTemplate("apache-2", "Apache License, Version 2"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
)

GPL_WORDINGS = (
    "under the GNU General Public License, version {}",
    "under the terms of the GNU General Public License as published by the Free Software Foundation, either "
    "version {} of the License",
)

# Standard notices and opening sentences of common public licenses.
NOTICES = (
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
        ("permission is hereby granted", "free of charge", "without restriction"),
    ),
    LicenseTemplate(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License",
        ("apache license", "2.0"),
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
        ("with or without fee", "is hereby granted"),
    ),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("mozilla public license", "2.0"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered", "public domain"),
    ),
    *(
        LicenseTemplate(
            f"gpl-{version}",
            wording.format(version),
            ("gnu general public license", f"version {version}"),
        )
        for version in (2, 3)
        for wording in GPL_WORDINGS
    ),
    LicenseTemplate(
        "lgpl",
        "the GNU Lesser General Public License",
        ("lesser general public license",),
    ),
    LicenseTemplate(
        "agpl",
        "the GNU Affero General Public License",
        ("affero general public license",),
    ),
    LicenseTemplate(
        "cc-by",
        "Creative Commons Attribution 4.0 International License",
        ("commons attribution 4.0",),
    ),
    LicenseTemplate(
        "cc-by-sa",
        "Creative Commons Attribution-ShareAlike License",
        ("attribution sharealike",),
    ),
    LicenseTemplate("cc-by-sa", "under CC BY-SA", ("cc by sa",)),
    LicenseTemplate(
        "cc-by-nc",
        "Creative Commons Attribution-NonCommercial License",
        ("attribution noncommercial",),
    ),
    LicenseTemplate("cc0", "CC0 1.0 Universal", ("cc0 1.0",)),
    LicenseTemplate(
        "all-rights-reserved", "All rights reserved", ("all rights reserved",)
    ),
)
