"""Names and standard notices used to detect common licenses."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Text that identifies the license `label`. Names are unique within a list of templates."""

    name: str
    label: str
    text: str


# The names of the three most common software licenses.
BASE_PHRASES = (
    LicenseTemplate("mit-name", "mit", "MIT License"),
    LicenseTemplate("apache-name", "apache", "Apache License"),
    LicenseTemplate("gpl-name", "gpl", "General Public License"),
)

# Official names and abbreviations of other licenses.
OTHER_PHRASES = (
    LicenseTemplate("agpl-name", "agpl", "Affero General Public License"),
    LicenseTemplate("lgpl-name", "lgpl", "Lesser General Public License"),
    LicenseTemplate("gfdl-name", "gfdl", "Free Documentation License"),
    LicenseTemplate("mpl-name", "mpl", "Mozilla Public License"),
    LicenseTemplate("epl-name", "epl", "Eclipse Public License"),
    LicenseTemplate("bsd-name", "bsd", "BSD License"),
    LicenseTemplate("isc-name", "isc", "ISC License"),
    LicenseTemplate("cc-name", "cc", "Creative Commons"),
    LicenseTemplate("cc-by-3-name", "cc-by", "CC BY 3.0"),
    LicenseTemplate("cc-by-4-name", "cc-by", "CC BY 4.0"),
    LicenseTemplate("cc-by-nc-name", "cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nd-name", "cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-sa-name", "cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc0-name", "cc0", "CC0 1.0"),
    LicenseTemplate("reserved-name", "all-rights-reserved", "All rights reserved"),
)

# The opening text of each license's standard notice.
NOTICES = (
    LicenseTemplate(
        "mit-notice",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    LicenseTemplate(
        "apache-notice",
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
    ),
    LicenseTemplate(
        "gpl-notice",
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ),
    LicenseTemplate(
        "bsd-notice",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    LicenseTemplate(
        "isc-notice",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies",
    ),
    LicenseTemplate(
        "mpl-notice",
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    LicenseTemplate(
        "unlicense-notice",
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

TEMPLATES = (*BASE_PHRASES, *OTHER_PHRASES, *NOTICES)
