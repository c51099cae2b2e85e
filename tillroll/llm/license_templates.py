"""Templates of standard license notices, used for license detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A license notice. A file matches only if it contains all ``key_phrases`` (excerpts of ``text``) word for word."""

    label: str
    text: str
    key_phrases: tuple[str, ...]


# Names that identify a license family wherever they appear in a file.
FAMILY_NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the {name} "
    "as published by the Free Software Foundation, either version {version} of the License"
)
_GNU_LICENSES = (
    ("gpl-2.0", "GNU General Public License", "2"),
    ("gpl-3.0", "GNU General Public License", "3"),
    ("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    ("lgpl-3.0", "GNU Lesser General Public License", "3"),
    ("agpl-3.0", "GNU Affero General Public License", "3"),
)
_CREATIVE_COMMONS_LICENSES = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)

# Official license notices and their common one-line forms, labeled with lowercase SPDX identifiers.
TEMPLATES = (
    LicenseTemplate(
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); '
        "you may not use this file except in compliance with the License.",
        ("Apache License", "2.0"),
    ),
    LicenseTemplate(
        "apache-2.0", "under the Apache License, Version 2.0", ("Apache License", "2.0")
    ),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
        ("free of charge", "without restriction"),
    ),
    LicenseTemplate("mit", "under the MIT License", ("under the MIT License",)),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted",
        ("with or without fee", "is hereby granted"),
    ),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ("Mozilla Public License", "2.0"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        ("unencumbered software", "public domain"),
    ),
    LicenseTemplate("cc0-1.0", "CC0 1.0 Universal", ("CC0 1.0",)),
    LicenseTemplate(
        "all-rights-reserved", "All rights reserved.", ("All rights reserved",)
    ),
    *(
        LicenseTemplate(
            label,
            wording.format(name=name, version=version),
            (name, f"version {version}"),
        )
        for label, name, version in _GNU_LICENSES
        for wording in (_GNU_NOTICE, "under the {name}, version {version}")
    ),
    *(
        LicenseTemplate(f"cc-{code.lower()}-4.0", f"under {name} 4.0", (f"{name} 4.0",))
        for code, terms in _CREATIVE_COMMONS_LICENSES
        for name in (f"CC {code}", f"Creative Commons {terms}")
    ),
)
