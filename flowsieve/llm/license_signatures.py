"""Hand-written signatures for detecting licenses and rights statements.

Patterns are matched against a text's lower-cased words, joined by single spaces, so "Apache-2.0"
is normalized to "apache 2 0". They cover license names, URLs and distinctive license text.
"""

import re
from dataclasses import dataclass

# Match priorities, from verbatim license text (highest) to a weak hint (lowest).
WORDING = 98
ADDRESS = 95
VERSIONED = 90
NAMED = 75
STATEMENT = 60
HINT = 30

_GROUP = re.compile(r"\([^()]*\)(\?|\{[0-9,]+\})?")
_MAX_KEYWORDS = 3


@dataclass(frozen=True)
class Signature:
    """A regex `pattern` that detects `label`. Every match must contain all `keywords` as words."""

    label: str
    priority: int
    keywords: tuple[str, ...]
    pattern: str

    @classmethod
    def of(cls, label: str, priority: int, pattern: str) -> "Signature":
        """Build a signature, using the longest literal words outside regex groups as keywords.

        Alternations must be inside a group. An optional word's group must include its space.
        """
        masked_pattern, n_groups = pattern.replace(" ?", "#"), 1
        while n_groups:
            masked_pattern, n_groups = _GROUP.subn(_mask_regex_group, masked_pattern)
        words = sorted(
            {word for word in masked_pattern.split() if word.isalnum() or word == "©"}
        )
        if not words or "|" in masked_pattern:
            raise ValueError(f"no word is certain to be in every match of {pattern!r}")
        keywords = sorted(words, key=lambda word: (word.isdigit(), -len(word)))[
            :_MAX_KEYWORDS
        ]
        return cls(label, priority, tuple(keywords), pattern)


def _mask_regex_group(group: re.Match) -> str:
    """Return a non-word placeholder for a regex group.

    It disqualifies adjoining words as keywords unless the group includes its own separating space.
    """
    if "|" not in group[0] and group[0].startswith("(?: "):
        return " #"
    return "# " if "|" not in group[0] and " )" in group[0] else "#"


def _signatures(priority: int, table: str) -> list[Signature]:
    """Parse each `label pattern` line of `table` into a signature."""
    lines = (line.split(maxsplit=1) for line in table.strip().splitlines())
    return [Signature.of(label, priority, pattern) for label, pattern in lines]


BASE_PHRASES = _signatures(
    STATEMENT,
    """
    cc-by     cc by
    gpl       general public license
    reserved  all rights reserved
""",
)

_WORDING_SIGNATURES = _signatures(
    WORDING,
    """
    0bsd          distribute this software for any purpose with or without fee is hereby granted the
    agpl          under the terms of the gnu affero general public licen[cs]e as published
    apache-2.0    you may not use this file except in compliance with the licen[cs]e
    apache-2.0    licensed to the apache software foundation
    artistic      under the same terms as perl(?: 5)? itself
    beerware      you can buy me a beer in return
    blessing      in place of a legal notice here is a blessing
    bsd           redistribution and use in source and binary forms
    bsd           redistributions of source code must retain the above copyright notice
    bsd           redistributions in binary form must reproduce the above copyright
    bsd-3-clause  be used to endorse or promote products derived from this software
    bsd-4-clause  all advertising materials mentioning features or use of this software
    bsl-1.0       to any person or organization obtaining a copy of the software
    cc0           has waived all copyright and related or neighbou?ring rights
    cc0           dedicated all copyright and related and neighbou?ring rights
    cddl          include this cddl header in each file
    epl           this program and the accompanying materials are made available under
    fsfap         are permitted in any medium without royalty provided the copyright notice
    fsful         gives unlimited permission to copy (?:and or )?distribute
    gfdl          with no invariant sections no front cover texts
    gfdl          permission is granted to copy distribute and or modify this document
    gpl           under the terms of the gnu general public licen[cs]e as published
    hpnd          this software and its documentation for any purpose and without fee
    isc           for any purpose with or without fee is hereby granted provided that
    json          the software shall be used for good not evil
    lgpl          under the terms of the gnu lesser general public licen[cs]e as published
    mit           permission is hereby granted free of charge to any person obtaining a copy
    mit           to deal in the software without restriction
    mit           shall be included in all copies or substantial portions of the software
    mpl-2.0       if a copy of the mpl was not distributed with this file
    mpl-2.0       this source code form is incompatible with secondary licenses
    ncsa          to deal with the software without restriction
    ofl           neither the font software nor any of its individual components
    openssl       this product includes software developed by the openssl project
    postgresql    without fee and without a written agreement is hereby granted
    unlicense     this is free and unencumbered software released into the public domain
    w3c           by obtaining using and or copying this work you the licensee agree
    x11           the name of the x consortium shall not be used in advertising
    zlib          the origin of this software must not be misrepresented
    zlib          altered source versions must be plainly marked as such
""",
)

_URL_SIGNATURES = _signatures(
    ADDRESS,
    """
    agpl          gnu org licenses agpl
    apache-2.0    apache org licenses license 2 0
    bsd-2-clause  opensource org licenses? bsd 2 clause
    bsd-3-clause  opensource org licenses? bsd 3 clause
    bsl-1.0       boost org license 1 0
    cc-by         creativecommons org licenses by [1-4] [05]
    cc-by-nc      creativecommons org licenses by nc [1-4] [05]
    cc-by-nc-nd   creativecommons org licenses by nc nd
    cc-by-nc-sa   creativecommons org licenses by nc sa
    cc-by-nd      creativecommons org licenses by nd
    cc-by-sa      creativecommons org licenses by sa
    cc0           creativecommons org publicdomain zero
    epl-1.0       eclipse org legal epl v10
    epl-2.0       eclipse org legal epl (?:2 0|v20)
    gfdl          gnu org (?:licenses|copyleft) fdl
    gpl           gnu org (?:licenses|copyleft) gpl
    lgpl          gnu org (?:licenses lgpl|copyleft lesser)
    lppl          latex project org lppl
    mit           opensource org licenses? mit
    mit           mit license org
    mpl-2.0       mozilla org mpl 2 0
    odbl          opendatacommons org licenses odbl
    odc-by        opendatacommons org licenses by
    ofl           scripts sil org ofl
    ogl-uk        nationalarchives gov uk doc open government licence
    pddl          opendatacommons org licenses pddl
    php           php net license 3 01?
    public-domain creativecommons org publicdomain mark
    unlicense     unlicense org
""",
)

_VERSION_SIGNATURES = _signatures(
    VERSIONED,
    """
    afl-3.0       academic free licen[cs]e (?:version |v ?)?3 0
    agpl-3.0      (?:gnu )?affero general public licen[cs]e (?:version |v ?)?3
    agpl-3.0      agpl (?:version |v ?)?3
    agpl-3.0      agplv3
    apache-1.1    apache (?:software )?licen[cs]e (?:version |v ?)?1 1
    apache-2.0    apache (?:software )?licen[cs]e (?:version |v ?)?2(?: 0)?
    apache-2.0    apache v?2(?: 0)? licen[cs]ed?
    apache-2.0    (?:identifier|licen[cs]e|under) apache 2 0
    apsl-2.0      apple public source licen[cs]e (?:version |v ?)?2 0
    artistic-1.0  artistic (?:licen[cs]e )?(?:version |v ?)?1 0
    artistic-2.0  artistic (?:licen[cs]e )?(?:version |v ?)?2 0
    bsd-2-clause  bsd (?:2|two) clause
    bsd-2-clause  (?:2|two) clause bsd
    bsd-2-clause  simplified bsd licen[cs]e
    bsd-2-clause  freebsd licen[cs]e
    bsd-3-clause  bsd (?:3|three) clause
    bsd-3-clause  (?:3|three) clause bsd
    bsd-3-clause  (?:new|modified|revised) bsd licen[cs]e
    bsd-4-clause  bsd (?:4|four) clause
    bsd-4-clause  (?:original|4 clause) bsd licen[cs]e
    bsl-1.0       boost software licen[cs]e (?:version |v ?)?1 0
    busl-1.1      business source licen[cs]e (?:version |v ?)?1 1
    busl-1.1      busl 1 1
    cc-by         cc by [1-4] [05]
    cc-by         creative commons attribution [1-4] [05]
    cc-by-nc      cc by nc [1-4] [05]
    cc-by-nc-nd   cc by nc nd [1-4] [05]
    cc-by-nc-sa   cc by nc sa [1-4] [05]
    cc-by-nd      cc by nd [1-4] [05]
    cc-by-sa      cc by sa [1-4] [05]
    cc0           cc0 1 0
    cddl-1.0      cddl (?:version |v ?)?1 0
    cddl-1.1      cddl (?:version |v ?)?1 1
    cecill-2.1    cecill (?:version |v ?)?2 1
    ecl-2.0       educational community licen[cs]e (?:version |v ?)?2 0
    elastic-2.0   elastic licen[cs]e (?:version |v ?)?2(?: 0)?
    epl-1.0       eclipse public licen[cs]e (?:version |v ?)?1 0
    epl-1.0       epl 1 0
    epl-2.0       eclipse public licen[cs]e (?:version |v ?)?2 0
    epl-2.0       epl 2 0
    eupl-1.1      eupl (?:version |v ?)?1 1
    eupl-1.2      eupl (?:version |v ?)?1 2
    gfdl-1.2      gnu free documentation licen[cs]e (?:version |v ?)?1 2
    gfdl-1.3      gnu free documentation licen[cs]e (?:version |v ?)?1 3
    gpl-1.0       (?:gnu )?general public licen[cs]e (?:version |v ?)1
    gpl-2.0       (?:gnu )?general public licen[cs]e (?:version |v ?)?2
    gpl-2.0       gpl (?:version |v ?)?2
    gpl-2.0       gplv2
    gpl-3.0       (?:gnu )?general public licen[cs]e (?:version |v ?)?3
    gpl-3.0       gpl (?:version |v ?)?3
    gpl-3.0       gplv3
    lgpl-2.0      (?:gnu )?library general public licen[cs]e (?:version |v ?)?2
    lgpl-2.1      (?:gnu )?lesser general public licen[cs]e (?:version |v ?)?2 1
    lgpl-2.1      lgpl (?:version |v ?)?2 1
    lgpl-2.1      lgplv2 1
    lgpl-3.0      (?:gnu )?lesser general public licen[cs]e (?:version |v ?)?3
    lgpl-3.0      lgpl (?:version |v ?)?3
    lgpl-3.0      lgplv3
    lppl-1.3      lppl (?:version |v ?)?1 3[abc]?
    mit-0         mit no attribution
    mit-0         (?:identifier|licen[cs]e) mit 0
    mpl-1.1       mozilla public licen[cs]e (?:version |v ?)?1 1
    mpl-1.1       mpl (?:version |v ?)?1 1
    mpl-2.0       mozilla public licen[cs]e (?:version |v ?)?2 0
    mpl-2.0       mpl (?:version |v ?)?2 0
    mulan-2.0     mulan (?:psl|permissive software licen[cs]e) (?:version |v ?)?2
    odbl          odbl (?:version |v ?)?1 0
    ofl-1.1       (?:sil )?open font licen[cs]e (?:version |v ?)?1 1
    ofl-1.1       ofl 1 1
    osl-3.0       open software licen[cs]e (?:version |v ?)?3 0
    php           php licen[cs]e (?:version |v ?)?3 01?
    psf-2.0       python (?:software foundation )?licen[cs]e (?:version |v ?)?2
    upl-1.0       universal permissive licen[cs]e (?:upl )?(?:version |v ?)?1 0
    zpl-2.1       zope public licen[cs]e (?:zpl )?(?:version |v ?)?2 1
""",
)

_NAME_SIGNATURES = _signatures(
    NAMED,
    """
    0bsd          0bsd
    0bsd          zero clause bsd
    afl           academic free licen[cs]e
    agpl          (?:gnu )?affero (?:gpl|general public licen[cs]e)
    agpl          (?:gnu|under the) agpl
    apache        apache (?:software )?licen[cs]e
    apsl          apple public source licen[cs]e
    artistic      (?:perl|under the) artistic licen[cs]e
    beerware      beer ware licen[cs]e
    blueoak       blue oak model licen[cs]e
    bsd           bsd (?:style |like )?licen[cs]ed?
    bsl-1.0       boost software licen[cs]e
    busl          business source licen[cs]e
    cc-by         creative commons attribution
    cc-by         creative commons (?:namensnennung|reconocimiento|atribución|paternité)
    cc-by-nc      cc by nc
    cc-by-nc      (?:creative commons )?attribution non ?commercial
    cc-by-nc      (?:creative commons )?namensnennung nicht ?kommerziell
    cc-by-nc      (?:creative commons )?attribution pas d utilisation commerciale
    cc-by-nc-nd   cc by nc nd
    cc-by-nc-nd   (?:creative commons )?attribution non ?commercial no ?deriv(?:s|atives?)
    cc-by-nc-sa   cc by nc sa
    cc-by-nc-sa   (?:creative commons )?attribution non ?commercial share ?alike
    cc-by-nd      cc by nd
    cc-by-nd      (?:creative commons )?attribution no ?deriv(?:s|atives?)
    cc-by-nd      (?:creative commons )?namensnennung keine bearbeitung(?:en)?
    cc-by-sa      cc by sa
    cc-by-sa      (?:creative commons )?attribution share ?alike
    cc-by-sa      (?:creative commons )?namensnennung weitergabe unter gleichen bedingungen
    cc-by-sa      (?:creative commons )?attribution partage dans les mêmes conditions
    cc-by-sa      (?:creative commons )?atribución compartir ?igual
    cc0           cc0
    cc0           creative commons (?:zero|public domain dedication)
    cddl          common development and distribution licen[cs]e
    cdla          community data licen[cs]e agreement
    cdla          cdla (?:permissive|sharing)
    cecill        cecill(?: [bc])? licen[cs]e
    cecill        licence cecill
    cpal          common public attribution licen[cs]e
    cpl           common public licen[cs]e
    dl-de         datenlizenz deutschland
    ecl           educational community licen[cs]e
    edl           eclipse distribution licen[cs]e
    epl           eclipse public licen[cs]e
    etalab        licence ouverte
    eupl          european union public licen[cs]e
    eupl          under the eupl
    fal           free art licen[cs]e
    fal           licence art libre
    ftl           freetype (?:project )?licen[cs]e
    gfdl          gnu free documentation licen[cs]e
    gfdl          gfdl
    gfdl          gnu lizenz für freie dokumentation
    gpl           (?:gnu )?general public licen[cs]e
    gpl           (?:gnu|under the) gpl
    gpl           gpl licen[cs]ed?
    gpl           licence publique générale gnu
    gpl           licencia pública general (?:de )?gnu
    hippocratic   hippocratic licen[cs]e
    hpnd          historical permission notice and disclaimer
    icu           icu licen[cs]e
    ipl           ibm public licen[cs]e
    isc           isc licen[cs]ed?
    isc           (?:identifier|licen[cs]e) isc
    lgpl          (?:gnu )?(?:lesser|library) general public licen[cs]e
    lgpl          (?:gnu|under the) lgpl
    libpng        libpng licen[cs]e
    lppl          latex project public licen[cs]e
    mit           mit (?:style )?licen[cs]ed?
    mit           (?:identifier|licen[cs]e|licencia|licensed under) mit
    mit           expat licen[cs]e
    ms-pl         microsoft public licen[cs]e
    ms-rl         microsoft reciprocal licen[cs]e
    mpl           mozilla public licen[cs]e
    nasa          nasa open source agreement
    ncsa          ncsa open source licen[cs]e
    npl           netscape public licen[cs]e
    odbl          open database licen[cs]e
    odc-by        open data commons attribution
    ofl           (?:sil )?open font licen[cs]e
    ogl-canada    open government licen[cs]e canada
    ogl-uk        open government licen[cs]e
    openldap      openldap public licen[cs]e
    openrail      openrail(?: m)? licen[cs]e
    openssl       openssl licen[cs]e
    opl           open publication licen[cs]e
    osl           open software licen[cs]e
    pddl          public domain dedication and licen[cs]e
    php           php licen[cs]e
    polyform      polyform (?:noncommercial|shield|strict|small business|free trial)
    postgresql    postgresql licen[cs]e
    psf           python software foundation licen[cs]e
    qpl           q public licen[cs]e
    rpl           reciprocal public licen[cs]e
    ruby          ruby(?: s)? licen[cs]e
    sleepycat     sleepycat licen[cs]e
    sspl          server side public licen[cs]e
    unicode       unicode (?:inc )?licen[cs]e
    unlicense     (?:the|identifier|licen[cs]e) unlicense
    upl           universal permissive licen[cs]e
    vim           vim licen[cs]e
    w3c           w3c (?:software|document) (?:and document )?(?:notice and )?licen[cs]e
    wtfpl         wtfpl
    x11           x11 licen[cs]e
    zlib          zlib(?: libpng)? licen[cs]e
    zpl           zope public licen[cs]e
""",
)

_STATEMENT_SIGNATURES = _signatures(
    STATEMENT,
    """
    no-mining       text and data mining (?:is |are )?(?:prohibited|reserved|not permitted)
    no-mining       not be used (?:for training|to train) (?:machine learning|language) models
    no-reproduction no part of this (?:publication|book|work|document|site) may be reproduced
    no-reproduction may not be (?:published broadcast rewritten|copied|reproduced) or redistributed
    no-reproduction unauthori[sz]ed (?:reproduction|copying) is (?:strictly )?prohibited
    no-reproduction reproduction (?:est )?interdite
    no-reproduction nachdruck verboten
    no-reproduction prohibida (?:su|la) reproducción
    non-commercial  for (?:personal (?:and )?)?non ?commercial (?:use|purposes) only
    non-commercial  commercial use is (?:strictly )?(?:prohibited|forbidden|not permitted)
    non-commercial  commons clause licen[cs]e condition
    proprietary     proprietary and confidential
    proprietary     confidential and proprietary
    proprietary     end user licen[cs]e agreement
    proprietary     is licensed not sold
    proprietary     for internal use only
    public-domain   (?:released|placed|dedicated) (?:in|into|to) the public domain
    public-domain   this (?:work|file|code|text|image) is in the public domain
    public-domain   no known copyright restrictions
    public-domain   ist gemeinfrei
    public-domain   dans le domaine public
    public-domain   (?:es de|en el) dominio público
    reserved        all rights (?:are )?reserved
    reserved        alle rechte vorbehalten
    reserved        tous droits r[ée]serv[ée]s
    reserved        todos los derechos reservados
    reserved        todos os direitos reservados
    reserved        tutti i diritti riservati
    reserved        alle rechten voorbehouden
    reserved        wszelkie prawa zastrzeżone
""",
)

_HINT_SIGNATURES = _signatures(
    HINT,
    """
    copyright         copyright (?:c |© )?(?:19|20)[0-9]{2}
    copyright         © (?:copyright )?(?:19|20)[0-9]{2}
    copyright         copyright ©
    copyright         protected by copyright
    copyright         urheberrechtlich geschützt
    creative-commons  creative commons
    creative-commons  some rights reserved
    dual-license      dual licen[cs]ed
""",
)

SIGNATURES = (
    *_WORDING_SIGNATURES,
    *_URL_SIGNATURES,
    *_VERSION_SIGNATURES,
    *_NAME_SIGNATURES,
    *_STATEMENT_SIGNATURES,
    *_HINT_SIGNATURES,
)
