"""Signature rules for licence texts and notices.

A rule is a regular expression over a text's words in lower case, joined by single spaces. Its keyword is a word
or phrase that every match contains, and gates the expression; only the rule "licensed" wants its keyword anywhere
in the text. Priority 3 is for sentences of a licence's own text and machine-readable identifiers, 2 for a licence
named with its version, 1 for a name or notice alone.
"""

from __future__ import annotations

import re
from typing import NamedTuple


class Rule(NamedTuple):
    label: str
    priority: int
    keyword: str
    pattern: str


# Sentences that only occur in the text of one licence.
SENTENCES = """
mit | permission is hereby granted | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
x11 | dealings in this software | the name of [a-z ]{1,60} shall not be used in advertising or otherwise to promote the sale use or other dealings in this software
isc | permission to use copy modify | permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted
0bsd | permission to use copy modify | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software is provided
bsd | redistribution and use in source | redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause | endorse or promote | neither the name of .{1,80}? may be used to endorse or promote products derived from this software
bsd-4-clause | advertising materials | all advertising materials mentioning features or use of this software must display the following acknowledge?ment
apache-2.0 | limitations under the license | see the license for the specific language governing permissions and limitations under the license
apache-2.0 | in compliance with the license | you may not use this file except in compliance with the license
gpl | the terms of the gnu general | (redistribute it and or modify it|redistributed) under the terms of the gnu general public license
lgpl | the terms of the gnu l | redistribute it and or modify it under the terms of the gnu (lesser|library) general public license
agpl | the terms of the gnu affero | redistribute it and or modify it under the terms of the gnu affero general public license
gfdl | free documentation license | permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license
mpl-2.0 | source code form is subject | this source code form is subject to the terms of the mozilla public license v 2 0
mpl-1.1 | contents of this file are subject | the contents of this file are subject to the mozilla public license version 1 1
cddl-1.0 | common development and distribution | subject to the terms of the common development and distribution license
epl | accompanying materials | this program and the accompanying materials are made available under the terms of the eclipse public license
zlib | origin of this software | the origin of this software must not be misrepresented
unlicense | released into the public domain | this is free and unencumbered software released into the public domain
wtfpl | fuck | you just do what the fuck you want to
boost-1.0 | boost software license | distributed under the boost software license version 1 0
postgresql | without a written agreement | for any purpose without fee and without a written agreement is hereby granted
cc0-1.0 | waived all copyright | has waived all copyright and related or neighbou?ring rights
artistic | as perl | under the same terms as perl
artistic | artistic license | under the terms of the artistic license
ofl-1.1 | font software | this font software is licensed under the sil open font license
python-2.0 | python software foundation license | python software foundation license version 2
openssl | openssl toolkit | this product includes software developed by the openssl project for use in the openssl toolkit
php-3.0 | php software freely available | this product includes php software freely available from
proprietary | confidential | (proprietary and confidential|confidential and proprietary)
proprietary | prior written permission | no part of this (publication|book|work|document|material) may be reproduced .{0,200}?without the prior written permission
proprietary | unauthori | unauthori[sz]ed (copying|use|reproduction|distribution) .{0,80}?is (strictly )?prohibited
public-domain | public domain | (released|placed|dedicated|is|are) (in|into|to|in to) the public domain
apache-2.0 | obtain a copy of the license | you may obtain a copy of the license at http www apache org licenses license 2 0
apache-1.1 | apache software foundation | this product includes software developed by the apache software foundation
gpl | general public license | you should have received a copy of the gnu general public license along with
lgpl | general public license | you should have received a copy of the gnu (lesser|library) general public license along with
agpl | general public license | you should have received a copy of the gnu affero general public license along with
gpl-classpath | permission to link | the copyright holders of this library give you permission to link this library with independent modules
bsd-4-clause-uc | university of california | this product includes software developed by the university of california berkeley and its contributors
ncsa | deal with the software | to deal with the software without restriction including without limitation the rights to use copy modify
hpnd | permission to use copy modify | permission to use copy modify and distribute this software and its documentation for any purpose and without fee is hereby granted
icu | permission notice appear in all copies | provided that the above copyright notice s and this permission notice appear in all copies of the software
json | software shall be used for good | the software shall be used for good not evil
beerware | beer | you can buy me a beer in return
libpng | png | the png reference library is supplied as is
ijg | this software is based | this software is based in part on the work of the independent jpeg group
freetype | this software are copyright | portions of this software are copyright .{0,40}?the freetype project
info-zip | info zip license | of the info zip license
afl | academic free license | licensed under the academic free license version
osl | open software license | licensed under the open software license version
eupl | licensed under the eupl | licensed under the eupl version
cecill | license under french law | this software is governed by the cecill (b |c )?license under french law
ms-pl | this license governs use | this license governs use of the accompanying software if you use the software you accept this license
cc0-1.0 | creative commons | creative commons legal code cc0 1 0 universal
odbl-1.0 | open database license | this .{1,60}? is made available under the open database license
odc-by-1.0 | open data commons | this .{1,60}? is made available under the open data commons attribution license
pddl-1.0 | dedication and license | made available under the public domain dedication and license
ogl | licensed under the open government | contains public sector information licensed under the open government licen[cs]e
proprietary | trade secrets | contains (confidential information and )?trade secrets of
proprietary | licensed not sold | (the|this) software is licensed not sold
proprietary | disassemble the software | you may not reverse engineer decompile or disassemble the software
non-commercial | non commercial use only | for (personal )?non commercial use only
"""

# Identifiers that follow "SPDX-License-Identifier:" in source files, as published in the SPDX licence list.
IDENTIFIERS = """
0BSD AFL-1.1 AFL-1.2 AFL-2.0 AFL-2.1 AFL-3.0 AGPL-1.0-only AGPL-1.0-or-later AGPL-3.0-only AGPL-3.0-or-later
Apache-1.0 Apache-1.1 Apache-2.0 APSL-2.0 Artistic-1.0 Artistic-1.0-Perl Artistic-2.0 Beerware BlueOak-1.0.0
BSD-1-Clause BSD-2-Clause BSD-2-Clause-Patent BSD-3-Clause BSD-3-Clause-Clear BSD-4-Clause BSD-4-Clause-UC BSL-1.0
BUSL-1.1 bzip2-1.0.6 CC-BY-3.0 CC-BY-4.0 CC-BY-NC-4.0 CC-BY-NC-ND-4.0 CC-BY-NC-SA-4.0 CC-BY-ND-4.0 CC-BY-SA-3.0
CC-BY-SA-4.0 CC0-1.0 CDDL-1.0 CDDL-1.1 CECILL-2.1 CECILL-B CECILL-C CPAL-1.0 CPL-1.0 curl ECL-2.0 EFL-2.0 EPL-1.0
EPL-2.0 EUPL-1.1 EUPL-1.2 FTL GFDL-1.1-only GFDL-1.2-only GFDL-1.3-only GFDL-1.3-or-later GPL-1.0-only
GPL-1.0-or-later GPL-2.0-only GPL-2.0-or-later GPL-3.0-only GPL-3.0-or-later HPND ICU IJG IPL-1.0 ISC JSON
LGPL-2.0-only LGPL-2.0-or-later LGPL-2.1-only LGPL-2.1-or-later LGPL-3.0-only LGPL-3.0-or-later Libpng LPPL-1.3c
MIT MIT-0 MPL-1.0 MPL-1.1 MPL-2.0 MS-PL MS-RL MulanPSL-2.0 NCSA NPL-1.1 ODbL-1.0 OFL-1.1 OpenSSL OSL-3.0
PDDL-1.0 PHP-3.0 PHP-3.01 PostgreSQL PSF-2.0 Python-2.0 QPL-1.0 Ruby SISSL Sleepycat SSPL-1.0 Unicode-DFS-2016
Unlicense UPL-1.0 Vim W3C WTFPL X11 Zlib ZPL-2.0 ZPL-2.1
"""

# Licences by name: label, keyword, name, and the versions that exist.
NAMED = """
gpl | general public license | (gnu )?general public license | 1 0, 2 0, 3 0, 1, 2, 3
gpl | gpl | gnu gpl | 1 0, 2 0, 3 0, 1, 2, 3
gpl | gpl | gpl | 2 0, 3 0, 2, 3
lgpl | general public license | (gnu )?(lesser|library) general public license | 2 0, 2 1, 3 0, 2, 3
lgpl | lgpl | (gnu )?lgpl | 2 0, 2 1, 3 0, 2, 3
agpl | affero general public license | (gnu )?affero general public license | 1 0, 3 0, 1, 3
agpl | agpl | (gnu )?agpl | 1 0, 3 0, 3
gfdl | free documentation license | (gnu )?free documentation license | 1 1, 1 2, 1 3
apache | apache | apache (software )?license | 1 0, 1 1, 2 0, 2
mpl | mozilla public license | mozilla public license | 1 0, 1 1, 2 0
epl | eclipse public license | eclipse public license | 1 0, 2 0
cpl | common public license | common public license | 1 0
eupl | european union public li | european union public licen[cs]e | 1 0, 1 1, 1 2
osl | open software license | open software license | 1 0, 2 0, 2 1, 3 0
afl | academic free license | academic free license | 1 2, 2 0, 2 1, 3 0
artistic | artistic license | artistic license | 1 0, 2 0
boost | boost software license | boost software license | 1 0
cddl | common development and distribution | common development and distribution license | 1 0, 1 1
ofl | open font license | (sil )?open font license | 1 0, 1 1
odbl | database license | open (data commons )?(open )?database license | 1 0
odc-by | open data commons | open data commons attribution license | 1 0
ogl | open government licen | open government licen[cs]e | 1 0, 2 0, 3 0
php | php license | php license | 3 0, 3 01
zpl | zope public license | zope public license | 1 1, 2 0, 2 1
ms-pl | microsoft public license | microsoft public license |
ms-rl | microsoft reciprocal license | microsoft reciprocal license |
mit | mit license | mit license |
mit | expat license | expat license |
x11 | x11 license | x11 license |
isc | isc license | isc license |
bsd | bsd | bsd (style )?license |
bsd-2-clause | bsd | (simplified bsd|freebsd|bsd 2 clause|2 clause bsd|two clause bsd) license |
bsd-3-clause | bsd | (new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd|three clause bsd) license |
bsd-4-clause | bsd | (original bsd|bsd 4 clause|4 clause bsd|four clause bsd) license |
zlib | zlib | zlib (libpng )?license |
unlicense | unlicense | the unlicense |
wtfpl | wtfpl | wtfpl |
postgresql | postgresql license | postgresql license |
python | python | python (software foundation )?license |
openssl | openssl license | openssl license |
cc0 | cc0 | (creative commons )?cc0 | 1 0
public-domain | public domain | public domain (work|dedication|mark) |
cc | creative commons | creative commons licen[cs]e |
copyright | copyright | copyright( c)? (19|20)[0-9]{2} |
copyright | rights reserved | (some|no) rights reserved |
licensed | license | (licensed|released|distributed|published|available) under (the|a|an) |
"""

CC_TERMS = {"by": "attribution", "by sa": "attribution share ?alike", "by nd": "attribution no ?deriv(ative)?s",
            "by nc": "attribution non ?commercial", "by nc sa": "attribution non ?commercial share ?alike",
            "by nc nd": "attribution non ?commercial no ?deriv(ative)?s"}
CC_VERSIONS = ("1 0", "2 0", "2 5", "3 0", "4 0")


def _cells(table: str) -> list[list[str]]:
    return [re.split(r" \|(?: |$)", line.strip()) for line in table.strip().splitlines()]


def _sentences() -> list[Rule]:
    return [Rule(label, 3, keyword, pattern) for label, keyword, pattern in _cells(SENTENCES)]


def _identifiers() -> list[Rule]:
    """One rule for each identifier, which is its own label in lower case."""
    names = [name.lower() for name in IDENTIFIERS.split()]
    return [Rule(n, 3, "spdx license", "spdx license identifier " + re.sub("[-.]", " ", n)) for n in names]


def _versioned(label: str, keyword: str, name: str, version: str) -> Rule:
    return Rule(f"{label}-{version.replace(' ', '.')}", 2, keyword, f"{name} (version |v )?v?{version}")


def rules() -> list[Rule]:
    """All rules: sentences, identifiers, named licences with and without versions, and the Creative Commons family."""
    found = _sentences() + _identifiers()
    for label, keyword, name, versions in _cells(NAMED):
        found.append(Rule(label, 1, keyword, name))
        found += [_versioned(label, keyword, name, v.strip()) for v in versions.split(",") if v.strip()]
    for short, long in CC_TERMS.items():
        label = f"cc-{short.replace(' ', '-')}"
        for keyword, name in ((f"cc {short}", f"cc {short}"), ("creative commons", f"creative commons {long}")):
            found.append(Rule(label, 1, keyword, name))
            found += [_versioned(label, keyword, f"{name}( international)?", v) for v in CC_VERSIONS]
    return found
