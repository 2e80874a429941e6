"""License detection rules, in priority order.

Each line holds a label and a regular expression matched against lowercase words joined by single spaces, so
"GPL-2.0" is normalized to "gpl 2 0". Angle brackets mark the rule's keyword, which every match contains.
Uppercase words are macros defined in ``_PATTERN_MACROS``. The label "-" marks a negation rule, which identifies
no license and only suppresses other matches.
"""

import re
from typing import NamedTuple


class Rule(NamedTuple):
    label: str | None
    keyword: str
    pattern: str
    confidence: float


_PATTERN_MACROS = {
    "LICENSE": "licen[sc]e",
    "GRANTED": "(?:licen[sc]ed|released|distributed|published|available|provided|offered)",
    "VERSION": "(?:version |ver |v |v)?",
    "LATER": "or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?",
    "AS_PUBLISHED": "(?:as published by the free software foundation )?(?:either )?",
    "NONCOMMERCIAL": "non ?commercial",
    "SHAREALIKE": "share ?alike",
    "NODERIVATIVES": "no ?deriv(?:s|atives|ative works)",
}

_NEGATION_RULES = """
-  (?:not|never|no longer) GRANTED <under> (?:the |an? )?(?:[a-z0-9]+ ){1,5}?LICENSE(?: VERSION[0-9](?: [0-9])?)?
-  (?:not|never|no longer) GRANTED <under> (?:the )?(?:gnu )?[al]?gpl(?: ?VERSION[23](?: [01])?)?
-  (?:not|never|no longer) (?:in|part of|dedicated to) the <public domain>
-  (?:in)?<compatible with> the (?:gnu )?[al]?gpl(?: ?VERSION[23](?: [01])?)?
"""

_SPDX_TAG_RULES = """
agpl-3+       <spdx> LICENSE identifier agpl 3 0 or later
agpl-3        <spdx> LICENSE identifier agpl 3 0(?: only)?
lgpl-3+       <spdx> LICENSE identifier lgpl 3 0 or later
lgpl-3        <spdx> LICENSE identifier lgpl 3 0(?: only)?
lgpl-2.1+     <spdx> LICENSE identifier lgpl 2 1 or later
lgpl-2.1      <spdx> LICENSE identifier lgpl 2 1(?: only)?
gpl-3+        <spdx> LICENSE identifier gpl 3 0 or later
gpl-3         <spdx> LICENSE identifier gpl 3 0(?: only)?
gpl-2+        <spdx> LICENSE identifier gpl 2 0 or later
gpl-2         <spdx> LICENSE identifier gpl 2 0(?: only)?
mit-0         <spdx> LICENSE identifier mit 0
mit           <spdx> LICENSE identifier mit
apache-2      <spdx> LICENSE identifier apache 2 0
bsd-2-clause  <spdx> LICENSE identifier bsd 2 clause
bsd-3-clause  <spdx> LICENSE identifier bsd 3 clause
isc           <spdx> LICENSE identifier isc
zlib          <spdx> LICENSE identifier zlib
mpl-2         <spdx> LICENSE identifier mpl 2 0
boost-1       <spdx> LICENSE identifier bsl 1 0
unlicense     <spdx> LICENSE identifier unlicense
"""

_URL_RULES = """
cc-by-nc-nd   <creativecommons> org licenses by nc nd
cc-by-nc-sa   <creativecommons> org licenses by nc sa
cc-by-nc      <creativecommons> org licenses by nc
cc-by-nd      <creativecommons> org licenses by nd
cc-by-sa      <creativecommons> org licenses by sa
cc-by         <creativecommons> org licenses by
cc0           <creativecommons> org publicdomain zero
public-domain <creativecommons> org publicdomain mark
apache-2      <apache> org licenses license 2 0
apache-1.1    <apache> org licenses license 1 1
agpl-3        <gnu org> licenses agpl(?: 3 0)?
lgpl-3        <gnu org> licenses lgpl 3 0
lgpl-2.1      <gnu org> licenses (?:old licenses )?lgpl 2 1
gpl-3         <gnu org> licenses gpl 3 0
gpl-2         <gnu org> licenses (?:old licenses )?gpl 2 0
gfdl          <gnu org> (?:licenses|copyleft) fdl
mit           <opensource org> licenses? mit
bsd-2-clause  <opensource org> licenses? bsd 2 clause
bsd-3-clause  <opensource org> licenses? bsd 3 clause
isc           <opensource org> licenses? isc
mpl-2         <mozilla> org (?:en us )?mpl 2 0
epl-1         <eclipse> org legal epl v10
epl-2         <eclipse> org legal epl (?:v20|2 0)
boost-1       <boost> org license 1 0 txt
odbl          <opendatacommons> org licenses odbl
odc-by        <opendatacommons> org licenses by
pddl          <opendatacommons> org licenses pddl
ofl           scripts <sil org> ofl
unlicense     <unlicense> org
ogl-uk        <nationalarchives> gov uk doc open government licence
"""

_LICENSE_TEXT_RULES = """
mit           permission is <hereby granted> free of charge to any person obtaining a copy of this software
mit           shall be included in all copies or <substantial portions> of the software
boost-1       permission is <hereby granted> free of charge to any person or organization obtaining a copy
ofl           permission is <hereby granted> free of charge to any person obtaining a copy of the font software
isc           distribute this software for any purpose with or without fee is <hereby granted> provided that
apache-2      licensed to the <apache> software foundation (?:asf )?under one or more contributor license agreements
bsd-4-clause  all <advertising materials> mentioning features or use of this software must display
bsd-3-clause  may (?:not )?be used to <endorse or promote> products derived from this software
bsd           <redistribution> and use in source and binary forms with or without modification are permitted
zlib          the origin of this software must not be <misrepresented>
zlib          <altered source> versions must be plainly marked as such
unlicense     this is free and <unencumbered> software released into the public domain
mpl-2         source code form is subject to the terms of the <mozilla> public LICENSE VERSION2 0
cc0           has <waived all> copyright and related or neighbou?ring rights
beerware      you can <buy me a beer> in return
json          the software shall be used for <good not evil>
fsf-ap        are permitted in any medium <without royalty> provided the copyright notice
public-domain the authors? <disclaim>s? (?:all )?copyright to this (?:source code|work)
proprietary   no part of this (?:publication|book|work|document|website|site) may be <reproduced>
proprietary   <unauthori>[sz]ed (?:copying|reproduction|distribution) (?:[a-z]+ ){0,8}?is (?:strictly )?prohibited
proprietary   may not be published broadcast <rewritten> or redistributed
"""

_LICENSE_NAME_RULES = """
agpl-3+       (?:gnu )?<affero> general public LICENSE AS_PUBLISHEDVERSION3(?: 0)?(?: of the LICENSE)? LATER
agpl-3        (?:gnu )?<affero> general public LICENSE AS_PUBLISHEDVERSION3(?: 0)?
agpl-3+       (?:gnu )?<agpl> ?VERSION3(?: 0)? LATER
agpl-3        (?:gnu )?<agpl> ?VERSION3(?: 0)?
lgpl-3+       (?:gnu )?<lesser general> public LICENSE AS_PUBLISHEDVERSION3(?: 0)?(?: of the LICENSE)? LATER
lgpl-3        (?:gnu )?<lesser general> public LICENSE AS_PUBLISHEDVERSION3(?: 0)?
lgpl-2.1+     (?:gnu )?<lesser general> public LICENSE AS_PUBLISHEDVERSION2 1(?: of the LICENSE)? LATER
lgpl-2.1      (?:gnu )?<lesser general> public LICENSE AS_PUBLISHEDVERSION2 1
lgpl-2        (?:gnu )?<library general> public LICENSE(?: AS_PUBLISHEDVERSION2(?: 0)?(?:(?: of the LICENSE)? LATER)?)?
lgpl-3+       (?:gnu )?<lgpl> ?VERSION3(?: 0)? LATER
lgpl-3        (?:gnu )?<lgpl> ?VERSION3(?: 0)?
lgpl-2.1+     (?:gnu )?<lgpl> ?VERSION2 1 LATER
lgpl-2.1      (?:gnu )?<lgpl> ?VERSION2 1
lgpl-2        (?:gnu )?<lgpl> ?VERSION2(?: 0)?
gpl-3+        (?:gnu )?<general public> LICENSE AS_PUBLISHEDVERSION3(?: 0)?(?: of the LICENSE)? LATER
gpl-3         (?:gnu )?<general public> LICENSE AS_PUBLISHEDVERSION3(?: 0)?
gpl-2+        (?:gnu )?<general public> LICENSE AS_PUBLISHEDVERSION2(?: 0)?(?: of the LICENSE)? LATER
gpl-2         (?:gnu )?<general public> LICENSE AS_PUBLISHEDVERSION2(?: 0)?
gpl-1         (?:gnu )?<general public> LICENSE AS_PUBLISHEDVERSION1(?: 0)?
gpl-3         version 3 of the gnu <general public> LICENSE
gpl-2         version 2 of the gnu <general public> LICENSE
gpl-3+        (?:gnu )?<gpl> ?VERSION3(?: 0)? LATER
gpl-3         (?:gnu )?<gpl> ?VERSION3(?: 0)?
gpl-2+        (?:gnu )?<gpl> ?VERSION2(?: 0)? LATER
gpl-2         (?:gnu )?<gpl> ?VERSION2(?: 0)?
gfdl          (?:gnu )?<free documentation> LICENSE
gfdl          <gfdl>(?: VERSION1 [123])?
apache-2      <apache> license version 2
apache-2      <apache> (?:software )?LICENSE VERSION2(?: 0)?
apache-2      <apache> ?VERSION2(?: 0)? licen[sc]ed?
apache-2      (?:under|LICENSE) (?:the )?<apache> ?VERSION2(?: 0)?
apache-1.1    <apache> (?:software )?LICENSE VERSION1 1
apache-1      <apache> (?:software )?LICENSE VERSION1 0
mit-0         <mit no> attribution(?: LICENSE)?
mit           under the <mit licen>se
mit           under the terms of the <mit licen>[sc]e
mit           <mit licen>[sc]ed?
mit           GRANTED <under mit>
mit           (?:mit )?<expat licen>[sc]e
x11           (?:mit )?<x11> LICENSE
0bsd          <0bsd>
0bsd          (?:zero|0) clause <bsd>(?: LICENSE)?
bsd-2-clause  <bsd> (?:2|two) clause(?: simplified)?(?: LICENSE)?
bsd-2-clause  (?:2 clause |two clause |simplified )<bsd>(?: LICENSE)?
bsd-2-clause  free<bsd> LICENSE
bsd-3-clear   clear <bsd> LICENSE
bsd-3-clause  <bsd> (?:3|three) clause(?: new or revised)?(?: LICENSE)?
bsd-3-clause  (?:3|three) clause <bsd>(?: LICENSE)?
bsd-3-clause  (?:new|revised|modified) <bsd> LICENSE
bsd-4-clause  <bsd> (?:4|four) clause(?: LICENSE)?
bsd-4-clause  (?:4 clause|four clause|original) <bsd> LICENSE
isc           <isc licen>[sc]ed?
mpl-2         <mozilla> public LICENSE VERSION2(?: 0)?
mpl-1.1       <mozilla> public LICENSE VERSION1 1
mpl-2         <mpl> ?VERSION2(?: 0)?
mpl-1.1       <mpl> ?VERSION1 1
epl-2         <eclipse> public LICENSE VERSION2(?: 0)?
epl-1         <eclipse> public LICENSE VERSION1(?: 0)?
epl-2         <epl >VERSION2 0
epl-1         <epl >VERSION1 0
edl           <eclipse> distribution LICENSE
cpl           <common public> LICENSE
cpal          <common public> attribution LICENSE
cddl          <common development> and distribution LICENSE
cddl          <cddl>(?: VERSION1 [01])?
eupl          <european union public> LICENSE
eupl          <eupl> VERSION1 [012]
cecill-b      <cecill> b
cecill-c      <cecill> c
cecill        <cecill>(?: VERSION[12](?: [01])?)?
artistic-2    <artistic> (?:LICENSE )?VERSION2 0
artistic-1    <artistic> (?:LICENSE )?VERSION1 0
perl          under the same terms as <perl> (?:5 )?itself
boost-1       <boost> software LICENSE(?: VERSION1 0)?
zlib          <zlib> (?:libpng )?LICENSE
libpng        <libpng> LICENSE
python        <python software> foundation LICENSE
python        <psf licen>[sc]e
php           <php licen>[sc]e
ruby          <ruby licen>[sc]e
postgresql    <postgresql> LICENSE
openssl       <openssl> LICENSE
openldap      <openldap> public LICENSE
ncsa          (?:university of illinois )?<ncsa> (?:open source )?LICENSE
unicode       <unicode> (?:inc )?LICENSE
w3c           <w3c> (?:software|document)(?: and document)?(?: notice and)? LICENSE
afl           <academic free> LICENSE
osl           <open software> LICENSE
ecl           <educational community> LICENSE
upl           <universal permissive> LICENSE
ms-pl         <microsoft> public LICENSE
ms-rl         <microsoft> reciprocal LICENSE
apsl          <apple public> source LICENSE
ipl           <ibm public> LICENSE
npl           <netscape> public LICENSE
qpl           <q public> LICENSE
zpl           <zope> public LICENSE
lppl          <latex project> public LICENSE
mulan         <mulan> (?:psl|permissive software LICENSE)
blue-oak      <blue oak> model LICENSE
wtfpl         <wtfpl>
beerware      <beer> ?ware LICENSE
unlicense     the <unlicense>
sspl          <server side public> LICENSE
sspl          <sspl>(?: ?VERSION1(?: 0)?)?
busl          <business source> LICENSE
elastic       <elastic licen>[sc]e(?: VERSION2 0)?
commons-clause <commons clause>
polyform-nc   <polyform> NONCOMMERCIAL
hippocratic   <hippocratic> LICENSE
openrail      (?:creativeml|bigscience|bigcode) open ?<rail>(?: m)?
ofl           (?:sil )?<open font> LICENSE
ofl           <ofl 1> [01]
cc-by-nc-nd   <cc by> nc nd
cc-by-nc-sa   <cc by> nc sa
cc-by-nc      <cc by> nc
cc-by-nd      <cc by> nd
cc-by-sa      <cc by> sa
cc-by         <cc by> (?:VERSION[1-4] [05]|LICENSE)
cc-by-nc-nd   (?:creative commons )?<attribution> NONCOMMERCIAL NODERIVATIVES
cc-by-nc-sa   (?:creative commons )?<attribution> NONCOMMERCIAL SHAREALIKE
cc-by-nc      (?:creative commons )?<attribution> NONCOMMERCIAL
cc-by-nd      (?:creative commons )?<attribution> NODERIVATIVES
cc-by-sa      (?:creative commons )?<attribution> SHAREALIKE
cc-by-nc-nd   (?:creative commons )?<attribution> pas d(?: |’)utilisation commerciale pas de modification
cc-by-nc-sa   (?:creative commons )?<attribution> pas d(?: |’)utilisation commerciale partage dans les mêmes conditions
cc-by-nc      (?:creative commons )?<attribution> pas d(?: |’)utilisation commerciale
cc-by-sa      (?:creative commons )?<attribution> partage dans les mêmes conditions
cc-by-nc-nd   (?:creative commons )?<namensnennung> nicht ?kommerziell keine bearbeitung(?:en)?
cc-by-nc-sa   (?:creative commons )?<namensnennung> nicht ?kommerziell weitergabe unter gleichen bedingungen
cc-by-nc      (?:creative commons )?<namensnennung> nicht ?kommerziell
cc-by-sa      (?:creative commons )?<namensnennung> weitergabe unter gleichen bedingungen
cc-by-nc-nd   (?:creative commons )?(?:atribución|reconocimiento) no ?<comercial> sin ?(?:obra ?)?derivadas?
cc-by-nc-sa   (?:creative commons )?(?:atribución|reconocimiento) no ?<comercial> compartir ?igual
cc-by-nc      (?:creative commons )?(?:atribución|reconocimiento) no ?<comercial>
cc-by-sa      (?:creative commons )?(?:atribución|reconocimiento) <compartir> ?igual
cc-by         <creative commons> (?:attribution|namensnennung|atribución|reconocimiento)
cc0           <cc0>(?: 1 0)?(?: universal)?(?: public domain dedication)?
cc0           <creative commons> (?:zero|cc0)
odbl          <open database> LICENSE
odbl          <odbl>
odc-by        <open data commons> attribution
pddl          <public domain> dedication and LICENSE
cdla-sharing  <community data> LICENSE agreement sharing
cdla-permissive <community data> LICENSE agreement permissive
ogl-canada    <open government> LICENSE canada
ogl-uk        <open government> LICENSE(?: VERSION[123] 0)?
etalab        <licence ouverte>(?: open licence)?(?: etalab)?
dl-de         <datenlizenz> deutschland
free-art      <free art> LICENSE
free-art      licence <art libre>
"""

_LICENSE_FAMILY_RULES = """
agpl          (?:gnu )?<affero> (?:general public LICENSE|gpl)
agpl          (?:gnu )?<agpl>
lgpl          (?:gnu )?<lesser general> public LICENSE
lgpl          (?:gnu )?<lgpl>
gpl           gnu <general public> LICENSE
gpl           (?:gnu|under(?: the)?) <gpl>
gpl           <gpl> licen[sc]ed?
gpl           licence <publique générale> gnu
gpl           licencia <pública general> (?:de )?gnu
apache        <apache> (?:software )?licen[sc]ed?
bsd           <bsd> (?:style |like )?licen[sc]ed?
mpl           <mozilla> public LICENSE
epl           <eclipse> public LICENSE
artistic      (?:perl|under the) <artistic> LICENSE
mit           (?:sous|bajo(?: la)?) <licen>(?:ce|cia) mit
mit           unter der <mit lizenz>
cc            <creative commons> (?:LICENSE|lizenz)
cc            (?:licence|licencia) <creative commons>
public-domain (?:released|placed|dedicated|donated) (?:in|into|to) the <public domain>
public-domain this (?:work|file|text|image|code|software|book) is in the <public domain>
public-domain dans le <domaine public>
public-domain (?:es de|en el) <dominio público>
public-domain ist <gemeinfrei>
"""

_RIGHTS_RESERVED_RULES = """
all-rights-reserved  all <rights reserved>
all-rights-reserved  tous <droits> (?:réservés|reserves)
all-rights-reserved  alle rechte <vorbehalten>
all-rights-reserved  todos los <derechos reservados>
all-rights-reserved  todos os <direitos reservados>
all-rights-reserved  tutti i <diritti> (?:sono )?riservati
all-rights-reserved  alle rechten <voorbehouden>
all-rights-reserved  wszelkie prawa <zastrzeżone>
proprietary          <proprietary> and confidential
proprietary          confidential and <proprietary>
proprietary          <end user licen>[sc]e agreement
non-commercial       for (?:personal (?:and |or )?)?non ?<commercial> (?:use|purposes) only
non-commercial       <commercial> use is (?:strictly )?(?:prohibited|forbidden|not (?:permitted|allowed))
research-only        for (?:academic|research|educational) (?:use|purposes) <only>
no-training          may not be used (?:to|for) <train>(?:ing)? (?:any )?(?:ai|artificial intelligence|machine learning)
no-training          text and <data mining> (?:rights )?(?:are |is )?(?:expressly )?(?:reserved|prohibited)
"""


def parse_rules(table: str, confidence: float) -> list[Rule]:
    """Parse a rule table in the format described in the module docstring."""
    rules = []
    for line in table.strip().splitlines():
        label, raw_pattern = line.split(maxsplit=1)
        prefix, keyword, suffix = re.split("[<>]", raw_pattern)
        pattern = re.sub(
            "|".join(_PATTERN_MACROS),
            lambda match: _PATTERN_MACROS[match[0]],
            prefix + keyword + suffix,
        )
        rules.append(
            Rule(None if label == "-" else label, keyword, pattern, confidence)
        )
    return rules


RULES = (
    *parse_rules(_NEGATION_RULES, 0.0),
    *parse_rules(_SPDX_TAG_RULES, 1.0),
    *parse_rules(_URL_RULES, 0.95),
    *parse_rules(_LICENSE_TEXT_RULES, 0.95),
    *parse_rules(_LICENSE_NAME_RULES, 0.9),
    *parse_rules(_LICENSE_FAMILY_RULES, 0.7),
    *parse_rules(_RIGHTS_RESERVED_RULES, 0.6),
)
