"""Templates for detecting common licenses, as (label, text) pairs."""

# License names that must match in full, as consecutive words.
PHRASES = (
    ("gpl", "GNU General Public License"),
    ("apache", "Apache License"),
    ("cc-by", "CC BY"),
    ("mit", "MIT License"),
)

_GNU_NOTICE = """
    This program is free software: you can redistribute it and/or modify it under the terms of the
    {name} as published by the Free Software Foundation, either version 3 of the License, or (at
    your option) any later version.
"""
_GNU_NAMES = {
    "gpl": "GNU General Public License",
    "lgpl": "GNU Lesser General Public License",
    "agpl": "GNU Affero General Public License",
}

_BSD_TERMS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: 1. Redistributions of source code must retain
    the above copyright notice, this list of conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution.
"""
_BSD_ENDORSEMENT = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission.
"""

_CREATIVE_COMMONS_TITLES = {
    "cc-by": "Attribution",
    "cc-by-sa": "Attribution-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

# Standard license notices or opening terms. A text matches if it contains most of the template.
_STANDARD_NOTICES = (
    *((label, _GNU_NOTICE.format(name=name)) for label, name in _GNU_NAMES.items()),
    (
        "apache",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
    ),
    (
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software""",
    ),
    ("bsd-2-clause", _BSD_TERMS),
    ("bsd-3-clause", _BSD_TERMS + _BSD_ENDORSEMENT),
    (
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    (
        "cc0",
        """To the extent possible under law, the author has waived all copyright and related or
        neighboring rights to this work.""",
    ),
    *(
        (label, f"Creative Commons {title} 4.0 International License")
        for label, title in _CREATIVE_COMMONS_TITLES.items()
    ),
)

# Common one-line license references.
_CITATIONS = (
    *((label, f"under the {name}, version") for label, name in _GNU_NAMES.items()),
    ("apache", "under the Apache License, Version 2.0"),
    ("mit", "under the MIT License"),
    *((label, f"licensed under {label} 4.0") for label in _CREATIVE_COMMONS_TITLES),
    ("all-rights-reserved", "All rights reserved."),
)

NOTICES = _STANDARD_NOTICES + _CITATIONS
