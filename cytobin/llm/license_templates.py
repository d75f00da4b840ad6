"""Text templates for common licences and licence notices.

Templates use the SPDX licence list markup. Text between `<<beginOptional>>` and `<<endOptional>>` is
optional. `<<var;...>>` matches either up to `words` arbitrary words or one of the alternatives in
`match`. All other words are required. Matching ignores case, punctuation and whitespace.
"""

# Key phrases that suggest a licence regardless of context.
PHRASES = (
    ("cc-by", "CC BY"),
    ("gpl", "General Public License"),
    ("reserved", "All rights reserved"),
)

_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided
    that the following conditions are met: <<var;name=bullet;words=1>> Redistributions of source code must
    retain the above copyright notice, this list of conditions and the following disclaimer.
    <<var;name=bullet;words=1>> Redistributions in binary form must reproduce the above copyright notice, this
    list of conditions and the following disclaimer in the documentation and/or other materials provided with
    the distribution."""

_GNU_NOTICE = """
    is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published
    by the Free Software Foundation, <<beginOptional>>either<<endOptional>> version {version} of the License
    <<beginOptional>>, or (at your option) any later version<<endOptional>>"""

_GRANT_CLAUSE = "<<var;name=verb;match=licensed|licenced|released|distributed|published|available>> under"
_GRANT_PREFIX = (
    _GRANT_CLAUSE
    + " <<beginOptional>>the terms of<<endOptional>> <<var;name=article;match=the|a|an|>> "
)
_LICENSE = " <<var;name=spelling;match=License|Licence>> "
_VERSION = " <<var;name=version;match=version {0}|v{0}|v {0}|{0}>>"

_GNU_LICENSES = (
    ("gpl-2.0", "General Public License", "GPL", "2"),
    ("gpl-3.0", "General Public License", "GPL", "3"),
    ("lgpl-2.1", "Lesser General Public License", "LGPL", "2.1"),
    ("lgpl-3.0", "Lesser General Public License", "LGPL", "3"),
    ("agpl-3.0", "Affero General Public License", "AGPL", "3"),
)

_CREATIVE_COMMONS = (
    ("by", "Attribution"),
    ("by-sa", "Attribution-ShareAlike"),
    ("by-nd", "Attribution-NoDerivatives"),
    ("by-nc", "Attribution-NonCommercial"),
    ("by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
    ("by-nc-nd", "Attribution-NonCommercial-NoDerivatives"),
)

_LICENSE_TEXTS = (
    ("mit", _GRANT_PREFIX + "MIT" + _LICENSE),
    (
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of
        <<var;name=work;words=12>>, to deal in the <<var;name=noun;match=Software|Materials>> without
        restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute,
        sublicense, and/or sell copies of the <<var;name=noun;match=Software|Materials>>, and to permit persons
        to whom the <<var;name=noun;match=Software is|Materials are>> furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice
        <<beginOptional>>(including the next paragraph)<<endOptional>> shall be included in all copies or
        substantial portions of the <<var;name=noun;match=Software|Materials>>.""",
    ),
    (
        "isc",
        """Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for
        any purpose with or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    ),
    (
        "bsd-2-clause",
        _BSD_CONDITIONS
        + ' THIS SOFTWARE IS PROVIDED <<var;name=holder;words=16>> "AS IS"',
    ),
    (
        "bsd-3-clause",
        _BSD_CONDITIONS
        + """ <<var;name=bullet;words=1>> Neither the name of <<var;name=holder;words=16>> nor the names of its
        contributors may be used to endorse or promote products derived from this software without specific
        prior written permission.""",
    ),
    (
        "apache-2.0",
        _GRANT_PREFIX
        + "Apache"
        + _LICENSE
        + _VERSION.format("2.0")
        + """ <<beginOptional>>(the "License"); you may not use <<var;name=work;words=4>> except in compliance
        with the License.<<endOptional>>""",
    ),
    ("mpl-2.0", _GRANT_PREFIX + "Mozilla Public License" + _VERSION.format("2.0")),
    (
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License"
        + _VERSION.format("2.0"),
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("cc0-1.0", "CC0 1.0 <<beginOptional>>Universal<<endOptional>>"),
    *(
        (label, _GNU_NOTICE.format(name=name, version=version))
        for label, name, _, version in _GNU_LICENSES
    ),
    *(
        (
            label,
            f"{_GRANT_PREFIX}<<var;name=title;match=GNU {name}|GNU {short}|{short}>>{_VERSION.format(version)}",
        )
        for label, name, short, version in _GNU_LICENSES
    ),
    *(
        (
            f"cc-{short}-{version}",
            f"""<<var;name=title;match=CC {short}|Creative Commons {name}>> {version}
            <<beginOptional>><<var;name=scope;match=International|Unported>><<endOptional>>""",
        )
        for short, name in _CREATIVE_COMMONS
        for version in ("3.0", "4.0")
    ),
)

# One-line SPDX tag in a source file. Labels are SPDX identifiers, which may follow others in a licence expression.
_SPDX_TAG = "SPDX-License-Identifier: <<beginOptional>><<var;name=others;words=12>> <<var;name=link;match=OR|AND>>"

TEMPLATES = (
    *_LICENSE_TEXTS,
    *((label, f"{_SPDX_TAG}<<endOptional>> {label}") for label in dict(_LICENSE_TEXTS)),
)
