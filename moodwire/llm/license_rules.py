"""Detection rules for licenses and rights notices, in priority order.

Each line holds a label and a regular expression matched against a text's lowercased words joined
by single spaces, so ``Version 2.0`` becomes ``version 2 0``. The single uppercase word is the
rule's keyword: every match must contain it, and the rule is evaluated only on texts that do.
``VERSION`` expands to an optional version prefix, ``LATER`` to variants of "or any later version",
and ``license`` to both spellings.
"""

import re
from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A detection rule. ``always_kept`` matches neither suppress others nor are suppressed."""

    label: str
    keyword: str
    pattern: str
    confidence: float
    always_kept: bool = False


_SHORTHAND = {
    "VERSION ": "(?:version |ver |v ?)?",
    "LATER": "or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?",
    "license": "licen[cs]e",
}


def parse_rules(table: str, confidence: float) -> list[LicenseRule]:
    """Parse a rule table in the format described in the module docstring."""
    rules = []
    for line in filter(str.strip, table.splitlines()):
        label, pattern = line.strip().split(maxsplit=1)
        for shorthand, expansion in _SHORTHAND.items():
            pattern = pattern.replace(shorthand, expansion)
        (keyword,) = re.findall(r"\b[0-9]*[A-Z][A-Z0-9]*\b", pattern)
        rules.append(LicenseRule(label, keyword.lower(), pattern.lower(), confidence))
    return rules


# Phrases that are always reported, regardless of other matches.
_BASE = [
    LicenseRule("mit", "mit", "under the mit license", 0.8, always_kept=True),
    LicenseRule(
        "apache-2", "apache", "apache license version 2", 0.8, always_kept=True
    ),
    LicenseRule("cc-by-nc", "cc", "cc by nc", 0.8, always_kept=True),
]

# SPDX identifiers and license URLs.
_IDENTIFIERS = """
mit-0               SPDX license identifier mit 0
mit                 SPDX license identifier mit
apache-2            SPDX license identifier apache 2 0
gpl-2-or-later      SPDX license identifier gpl 2 0 or later
gpl-2               SPDX license identifier gpl 2 0(?: only)?
gpl-3-or-later      SPDX license identifier gpl 3 0 or later
gpl-3               SPDX license identifier gpl 3 0(?: only)?
lgpl-2.1            SPDX license identifier lgpl 2 1(?: only| or later)?
lgpl-3              SPDX license identifier lgpl 3 0(?: only| or later)?
agpl-3              SPDX license identifier agpl 3 0(?: only| or later)?
bsd-2-clause        SPDX license identifier bsd 2 clause
bsd-3-clause        SPDX license identifier bsd 3 clause
0bsd                SPDX license identifier 0bsd
isc                 SPDX license identifier isc
mpl-2               SPDX license identifier mpl 2 0
epl-2               SPDX license identifier epl 2 0
bsl-1               SPDX license identifier bsl 1 0
busl-1.1            SPDX license identifier busl 1 1
zlib                SPDX license identifier zlib
unlicense           SPDX license identifier unlicense
cc0                 SPDX license identifier cc0 1 0
cc-by-nc-nd         CREATIVECOMMONS org licenses by (?:nc nd|nd nc)
cc-by-nc-sa         CREATIVECOMMONS org licenses by nc sa
cc-by-nc            CREATIVECOMMONS org licenses by nc
cc-by-nd            CREATIVECOMMONS org licenses by nd
cc-by-sa            CREATIVECOMMONS org licenses by sa
cc-by               CREATIVECOMMONS org licenses by
cc0                 CREATIVECOMMONS org publicdomain zero
public-domain       CREATIVECOMMONS org (?:publicdomain mark|licenses publicdomain)
apache-2            APACHE org licenses license 2 0
apache-1.1          APACHE org licenses license 1 1
agpl-3              GNU org licenses agpl(?: 3 0)?
lgpl-2.1            GNU org licenses (?:old licenses )?lgpl 2 1
lgpl-3              GNU org licenses lgpl(?: 3 0)?
gpl-2               GNU org licenses (?:old licenses )?gpl 2 0
gpl-3               GNU org licenses gpl(?: 3 0)?
gfdl                GNU org (?:licenses|copyleft) fdl
mit                 OPENSOURCE org licenses? mit
isc                 OPENSOURCE org licenses? isc
bsd-2-clause        OPENSOURCE org licenses? bsd 2 clause
bsd-3-clause        OPENSOURCE org licenses? bsd 3 clause
mpl-2               MOZILLA org (?:en us )?mpl 2 0
epl-1               ECLIPSE org legal epl v10
epl-2               ECLIPSE org legal epl (?:2 0|v20)
bsl-1               BOOST org license 1 0
odbl                OPENDATACOMMONS org licenses odbl
odc-by              OPENDATACOMMONS org licenses by
pddl                OPENDATACOMMONS org licenses pddl
ofl                 scripts SIL org ofl
unlicense           UNLICENSE org
"""

# Excerpts from license texts and standard headers.
_WORDING = """
mit                 permission is HEREBY granted free of charge to any person obtaining a copy
mit                 this permission notice shall be included in all copies or substantial PORTIONS
bsl-1               permission is HEREBY granted free of charge to any person or organization
isc                 and or distribute this software for any purpose with or without fee is HEREBY
hpnd                and its documentation for any purpose and without fee is HEREBY granted
bsd-4-clause        all advertising materials MENTIONING features or use of this software
bsd-3-clause        may be used to ENDORSE or promote products derived from this software
bsd                 REDISTRIBUTION and use in source and binary forms
bsd                 REDISTRIBUTIONS in binary form must reproduce the above copyright notice
zlib                the origin of this software must not be MISREPRESENTED
zlib                altered source versions must be PLAINLY marked as such
unlicense           free and UNENCUMBERED software released into the public domain
apache-2            licensed to the APACHE software foundation asf under one or more contributor
mpl-2               if a copy of the MPL was not distributed with this file
gpl                 you can REDISTRIBUTE it and or modify it under the terms of the gpl
artistic-or-gpl     under the same terms as PERL(?: 5)? itself
gfdl                with no INVARIANT sections no front cover texts
cc0                 has WAIVED all copyright and related or neighbou?ring rights
beerware            you can buy me a BEER in return
fsfap               permitted in any medium without ROYALTY provided the copyright notice
openssl             this product includes software developed by the OPENSSL project
json                the software shall be used for good not EVIL
ofl                 with reserved FONT names?
gutenberg           under the terms of the project GUTENBERG license
ogl-uk              contains public SECTOR information licensed under the open government license
"""

# License names, with specific patterns before general ones.
_NAMES = """
agpl-3-or-later     AFFERO general public license VERSION 3(?: 0)? LATER
agpl-3              (?:gnu )?AFFERO (?:general public license|gpl) VERSION 3(?: 0)?
agpl-3              AFFERO general public license as published by (?:[^ ]+ ){4,5}version 3
agpl-1              AFFERO general public license VERSION 1(?: 0)?
agpl                (?:gnu )?AFFERO (?:general public license|gpl)
lgpl-3-or-later     LESSER general public license VERSION 3(?: 0)? LATER
lgpl-3              (?:gnu )?LESSER (?:general public license|gpl) VERSION 3(?: 0)?
lgpl-3              LESSER general public license as published by (?:[^ ]+ ){4,5}version 3
lgpl-2.1-or-later   LESSER general public license VERSION 2 1 LATER
lgpl-2.1            (?:gnu )?LESSER (?:general public license|gpl) VERSION 2 1
lgpl-2.1            LESSER general public license as published by (?:[^ ]+ ){4,5}version 2 1
lgpl-2              GNU library general public license(?: VERSION 2)?
lgpl                (?:gnu )?LESSER (?:general public license|gpl)
gpl-3-or-later      GNU general public license VERSION 3(?: 0)? LATER
gpl-3-or-later      GNU general public license as (?:[^ ]+ ){7}version 3 of the license LATER
gpl-3               GNU general public license (?:gpl )?VERSION 3(?: 0)?
gpl-3               version 3 of the GNU general public license
gpl-2-or-later      GNU general public license VERSION 2(?: 0)? LATER
gpl-2-or-later      GNU general public license as (?:[^ ]+ ){7}version 2 of the license LATER
gpl-2               GNU general public license (?:gpl )?VERSION 2(?: 0)?
gpl-2               version 2 of the GNU general public license
gpl-1               GNU general public license VERSION 1(?: 0)?
gpl                 GNU (?:general )?public license
gfdl-1.3            GNU free documentation license VERSION 1 3
gfdl-1.2            GNU free documentation license VERSION 1 2
gfdl                GNU free documentation license
classpath-exception (?:gnu )?CLASSPATH exception
gcc-exception       GCC runtime library exception
llvm-exception      with LLVM exceptions?
apache-2            APACHE (?:software )?license VERSION 2(?: 0)?
apache-2            APACHE VERSION 2(?: 0)? licensed?
apache-1.1          APACHE (?:software )?license VERSION 1 1
apache-1            APACHE (?:software )?license VERSION 1 0
apache              APACHE (?:software )?license
mit-0               MIT no attribution(?: license)?
mit                 (?:the )?MIT (?:style |x11 |expat )?licensed?
mit                 (?:licensed|released|distributed|available) under (?:the )?MIT(?: license)?
mit                 EXPAT license
x11                 X11 license
0bsd                (?:zero|0) clause BSD(?: license)?
bsd-2-clause        (?:2 clause|two clause|simplified) BSD(?: license)?
bsd-2-clause        BSD (?:2|two) clause(?: simplified)?(?: license)?
bsd-2-clause        FREEBSD license
bsd-3-clause        (?:3 clause|three clause|new|revised|modified) BSD license
bsd-3-clause        BSD (?:3|three) clause(?: new or revised)?(?: license)?
bsd-4-clause        (?:4 clause|four clause|original) BSD license
bsd-4-clause        BSD (?:4|four) clause(?: license)?
bsd                 BSD (?:style |like )?licensed?
isc                 ISC licensed?
mpl-2               MOZILLA public license VERSION 2(?: 0)?
mpl-1.1             MOZILLA public license VERSION 1 1
mpl                 MOZILLA public license
epl-2               ECLIPSE public license VERSION 2(?: 0)?
epl-1               ECLIPSE public license VERSION 1(?: 0)?
epl                 ECLIPSE public license
edl-1               ECLIPSE distribution license
cddl                common DEVELOPMENT and distribution license
cpl-1               COMMON public license
eupl                EUROPEAN union public license
cecill-b            CECILL b(?: license)?
cecill-c            CECILL c(?: license)?
cecill              CECILL (?:free software )?license
artistic-2          ARTISTIC license VERSION 2(?: 0)?
artistic-1          ARTISTIC license VERSION 1(?: 0)?
afl                 ACADEMIC free license
osl                 open SOFTWARE license VERSION [123](?: [01])?
ecl-2               EDUCATIONAL community license
bsl-1               BOOST software license
zlib                ZLIB (?:libpng )?license
libpng              LIBPNG license
psf                 PYTHON software foundation license
php                 PHP license VERSION 3(?: 01?)?
ruby                RUBY (?:s )?license
postgresql          POSTGRESQL license
openssl             OPENSSL license
openldap            OPENLDAP public license
ncsa                (?:university of illinois )?NCSA open source license
ms-pl               MICROSOFT public license
ms-rl               MICROSOFT reciprocal license
apsl                APPLE public source license
ipl-1               IBM public license
npl                 NETSCAPE public license
zpl                 ZOPE public license
lppl                LATEX project public license
nasa-1.3            NASA open source agreement
w3c                 W3C (?:software|document)(?: and document)?(?: notice and)? license
upl-1               universal PERMISSIVE license
mulanpsl            MULAN (?:permissive software license|psl)
blueoak-1           blue OAK model license
unicode             UNICODE (?:inc )?license(?: agreement)?
vim                 VIM license
ofl                 (?:sil )?open FONT license
ufl                 UBUNTU font license
unlicense           the UNLICENSE
beerware            BEER ware license
sspl                SERVER side public license
busl-1.1            BUSINESS source license
elastic-2           ELASTIC license(?: VERSION 2(?: 0)?)?
commons-clause      COMMONS clause(?: license condition)?
polyform-nc         POLYFORM noncommercial(?: license)?
polyform            POLYFORM (?:shield|strict|perimeter|small business|free trial)(?: license)?
hippocratic         HIPPOCRATIC license
openrail            (?:creativeml |bigscience |bigcode )open RAIL(?: m)?(?: license)?
llama               LLAMA (?:[0-9] ){1,2}community license
cc-by-nc-nd         ATTRIBUTION non ?commercial no ?deriv(?:s|atives|ative works)
cc-by-nc-sa         ATTRIBUTION non ?commercial share ?alike
cc-by-nc            (?:creative commons )?ATTRIBUTION non ?commercial
cc-by-nd            (?:creative commons )?ATTRIBUTION no ?deriv(?:s|atives|ative works)
cc-by-sa            (?:creative commons )?ATTRIBUTION share ?alike
cc-by               creative commons ATTRIBUTION(?: [1-4] [05])?
cc-by               ATTRIBUTION [1-4] [05] (?:international|unported|generic)
cc0                 creative COMMONS (?:zero|cc0|public domain dedication)
cc-by-nc            NAMENSNENNUNG (?:nicht ?kommerziell|keine kommerzielle nutzung)
cc-by-sa            NAMENSNENNUNG weitergabe unter gleichen bedingungen
cc-by-nc            ATTRIBUTION pas d(?: |’)utilisation commerciale
cc-by-sa            ATTRIBUTION partage dans les mêmes conditions
cc-by-nc            (?:reconocimiento|atribución) NOCOMERCIAL
cc-by-sa            (?:reconocimiento|atribución) COMPARTIRIGUAL
odbl                open DATABASE license
odc-by              open data COMMONS attribution license
pddl                public domain DEDICATION and license
cdla-permissive     community data license AGREEMENT permissive
cdla-sharing        community data license AGREEMENT sharing
ogl-canada          open GOVERNMENT license canada
ogl-uk              open GOVERNMENT license(?: VERSION [123](?: 0)?)?
etalab              license OUVERTE(?: open license)?
dl-de               DATENLIZENZ deutschland
free-art            free ART license
"""

# Abbreviations, which are more prone to false positives.
_ABBREVIATIONS = """
cc-by-nc-nd         CC by nc nd(?: [1-4] [05])?
cc-by-nc-sa         CC by nc sa(?: [1-4] [05])?
cc-by-nc            CC by nc(?: [1-4] [05])?
cc-by-nd            CC by nd(?: [1-4] [05])?
cc-by-sa            CC by sa(?: [1-4] [05])?
cc-by               CC by (?:[1-4] [05]|license)
cc0                 CC0(?: 1 0)?(?: universal)?
agpl-3              AGPL VERSION 3(?: 0)?
agpl-3              AGPLV3
lgpl-3              LGPL VERSION 3(?: 0)?
lgpl-3              LGPLV3
lgpl-2.1            LGPL VERSION 2 1
lgpl-2.1            LGPLV2 1
gpl-3-or-later      GPL VERSION 3(?: 0)? LATER
gpl-3-or-later      GPLV3 LATER
gpl-3               GPL VERSION 3(?: 0)?
gpl-3               GPLV3
gpl-2-or-later      GPL VERSION 2(?: 0)? LATER
gpl-2-or-later      GPLV2 LATER
gpl-2               GPL VERSION 2(?: 0)?
gpl-2               GPLV2
agpl                (?:gnu|under the) AGPL
lgpl                (?:gnu|under the) LGPL
gpl                 (?:gnu|under the) GPL
gfdl                (?:gnu|under the) GFDL
mpl-2               MPL VERSION 2(?: 0)?
mpl-1.1             MPL VERSION 1 1
eupl                EUPL VERSION 1 [12]
cddl                CDDL (?:VERSION 1 [01]|header|license)
odbl                ODBL(?: VERSION 1 0)?
wtfpl               WTFPL
openrail            OPENRAIL(?: m)?
"""

# Rights notices that do not name a specific license.
_NOTICES = """
no-ai-training      not be used (?:to train|for (?:the )?training(?: of)?) ARTIFICIAL intelligence
no-ai-training      not be used (?:to train|for (?:the )?training(?: of)?) (?:generative )?AI
no-data-mining      rights (?:are )?reserved including those for text and data MINING
no-data-mining      text and data MINING (?:is )?(?:prohibited|not permitted)
non-commercial      for (?:personal (?:and |or )?)?non COMMERCIAL (?:use|purposes) only
non-commercial      not (?:licensed )?for COMMERCIAL use
research-only       for (?:academic|research|educational) PURPOSES only
no-redistribution   may not be (?:published broadcast rewritten or |copied or )?REDISTRIBUTED
no-reproduction     no part of this (?:publication|book|work|document|website) may be REPRODUCED
no-reproduction     REPRODUCTION (?:[^ ]+ ){0,8}is (?:strictly )?(?:prohibited|forbidden)
by-permission       REPRINTED (?:with|by) (?:kind )?permission
proprietary         PROPRIETARY and confidential
proprietary         confidential and PROPRIETARY
proprietary         end user license AGREEMENT
all-rights-reserved all rights (?:are )?RESERVED
all-rights-reserved alle rechte VORBEHALTEN
all-rights-reserved tous DROITS r[eéÉ]serv[eéÉ]s
all-rights-reserved todos los derechos RESERVADOS
all-rights-reserved todos os direitos RESERVADOS
all-rights-reserved tutti i diritti (?:sono )?RISERVATI
all-rights-reserved alle rechten VOORBEHOUDEN
crown-copyright     CROWN copyright
public-domain       (?:released|placed|dedicated) (?:in|into|to) the public DOMAIN
public-domain       this (?:work|file|code|image|text) is in the public DOMAIN
public-domain       public DOMAIN mark
public-domain       no known copyright RESTRICTIONS
creative-commons    creative COMMONS (?:public )?licensed?
creative-commons    some rights RESERVED
"""

RULES = (
    *_BASE,
    *parse_rules(_IDENTIFIERS, 1.0),
    *parse_rules(_WORDING, 0.95),
    *parse_rules(_NAMES, 0.9),
    *parse_rules(_ABBREVIATIONS, 0.8),
    *parse_rules(_NOTICES, 0.6),
)
