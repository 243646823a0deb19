"""Signature rules for licence statements.

A phrase is a regular expression over words: a blank stands for any run of separators, and a phrase begins and
ends at a word's edge.  The words it can begin with are the keywords that let the rule run at all; only optional parts
may vary them.
"""

from __future__ import annotations

import re

#: Runs of these separate words: ASCII characters other than letters and digits.
SEPARATOR = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"

#: Phrases that always count, with their labels.
BASE = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Names of licences by label.
NAMES = {
    "0bsd": ["0bsd", "zero clause bsd", "bsd zero clause license"],
    "afl": ["academic free license( v?3( 0)?)?", "afl (2 1|3 0)"],
    "agpl-3.0": ["affero general public license( version 3| v3)?", "agpl(v3| v3| 3 0)?", "gnu affero gpl"],
    "apache-1.1": ["apache software license( version)? 1 1", "apache 1 1"],
    "apache-2.0": ["apache (software )?license( version)? 2 0", "apache 2 0", "asl 2 0", "apache license"],
    "apsl": ["apple public source license", "apsl( 2 0)?"],
    "artistic": ["artistic license( 2 0)?", "perl artistic license", "clarified artistic license"],
    "beerware": ["beerware", "beer ware license"],
    "bsd-2-clause": ["bsd 2 clause", "simplified bsd license", "freebsd license", "two clause bsd"],
    "bsd-3-clause": ["bsd 3 clause", "new bsd license", "modified bsd license", "revised bsd license", "three clause bsd"],
    "bsd-4-clause": ["bsd 4 clause", "original bsd license", "four clause bsd"],
    "bsd": ["bsd (style )?licen[cs]e", "berkeley software distribution license"],
    "bsl-1.0": ["boost software license( version)?( 1 0)?", "bsl 1 0"],
    "bsl-1.1": ["business source license( 1 1)?", "busl 1 1"],
    "cc-by-nc": ["cc by nc( [1-4] [0-9])?", "creative commons attribution non ?commercial"],
    "cc-by-nc-nd": ["cc by nc nd( [1-4] [0-9])?", "creative commons attribution non ?commercial no ?deriv[a-z]*"],
    "cc-by-nc-sa": ["cc by nc sa( [1-4] [0-9])?", "creative commons attribution non ?commercial share ?alike"],
    "cc-by-nd": ["cc by nd( [1-4] [0-9])?", "creative commons attribution no ?deriv[a-z]*"],
    "cc-by-sa": ["cc by sa( [1-4] [0-9])?", "creative commons attribution share ?alike"],
    "cc-by": ["creative commons attribution( [1-4] [0-9])?", "creativecommons org licenses by"],
    "cc0": ["cc0( 1 0)?", "creative commons zero", "creativecommons org publicdomain zero"],
    "cddl": ["common development and distribution license", "cddl( 1 [01])?"],
    "cecill": ["cecill( [bc])?( [12] [01])?", "licence cecill"],
    "cpl-1.0": ["common public license( version)?( 1 0)?", "cpl 1 0"],
    "ecl-2.0": ["educational community license( 2 0)?", "ecl 2 0"],
    "efl": ["eiffel forum license( 2)?", "efl 2 0"],
    "elastic-2.0": ["elastic license( 2 0)?", "elv2"],
    "epl": ["eclipse public license( version| v)?( [12] 0)?", "epl [12] 0"],
    "eupl": ["european union public licen[cs]e( v? ?1 [12])?", "eupl( 1 [12])?"],
    "fair": ["fair license", "fair source license"],
    "gfdl": ["gnu free documentation license( version 1 [1-3])?", "gfdl( 1 [1-3])?", "free documentation license"],
    "gpl-2.0": ["gnu general public license( version| v) ?2( 0)?", "gpl ?v?2( 0)?( only| or later)?", "gplv2"],
    "gpl-3.0": ["gnu general public license( version| v) ?3( 0)?", "gpl ?v?3( 0)?( only| or later)?", "gplv3"],
    "gpl": ["gnu general public licen[cs]e", "gnu gpl", "gnu public license"],
    "hpnd": ["historical permission notice and disclaimer", "hpnd"],
    "ijg": ["independent jpeg group license", "ijg license"],
    "imagemagick": ["imagemagick license"],
    "ipl-1.0": ["ibm public license( version)?( 1 0)?", "ipl 1 0"],
    "isc": ["isc licen[cs]e", "internet systems consortium license"],
    "json": ["json license", "software shall be used for good not evil"],
    "lgpl-2.1": ["gnu lesser general public license( version| v) ?2 1", "lgpl ?v?2 1", "gnu library general public license"],
    "lgpl-3.0": ["gnu lesser general public license( version| v) ?3", "lgpl ?v?3( 0)?", "lgplv3"],
    "lgpl": ["lesser general public license", "gnu lgpl"],
    "llama": ["llama [234]( [1-9])? community license", "meta llama license"],
    "lppl": ["latex project public license( 1 3c?)?", "lppl( 1 3c?)?"],
    "mit-0": ["mit no attribution", "mit 0"],
    "mit": ["mit licen[cs]e", "expat license", "x11 license", "massachusetts institute of technology license"],
    "mpl-1.1": ["mozilla public license( version)? 1 1", "mpl 1 1"],
    "mpl-2.0": ["mozilla public license( version| v)?( 2 0)?", "mpl 2 0"],
    "ms-pl": ["microsoft public license", "ms pl"],
    "ms-rl": ["microsoft reciprocal license", "ms rl"],
    "mulan": ["mulan permissive software license", "mulanpsl( 2 0)?", "mulan psl v2"],
    "ncsa": ["university of illinois ncsa open source license", "ncsa open source license"],
    "npl": ["netscape public license( 1 [01])?", "npl 1 [01]"],
    "odbl": ["open database license", "odbl( 1 0)?", "opendatacommons org licenses odbl"],
    "odc-by": ["odc by( 1 0)?", "open data commons attribution license"],
    "ofl-1.1": ["sil open font license( version)?( 1 1)?", "ofl 1 1", "open font license"],
    "openldap": ["openldap public license", "oldap 2 8"],
    "openrail": ["openrail( m)?", "bigscience (rail|openrail m) license", "creativeml open ?rail( m)?"],
    "openssl": ["openssl license", "ssleay license"],
    "osl-3.0": ["open software license( version| v)?( 3 0)?", "osl 3 0"],
    "pddl": ["pddl( 1 0)?", "public domain dedication and license"],
    "php": ["php license( version)?( 3 0[01]?)?"],
    "polyform": ["polyform (noncommercial|small business|strict|shield|perimeter)( license)?"],
    "postgresql": ["postgresql licen[cs]e"],
    "psf": ["python software foundation license( version 2)?", "psf license", "python license"],
    "public-domain": ["dedicated to the public domain", "released into the public domain", "placed in the public domain"],
    "qpl": ["q public license( 1 0)?", "qpl 1 0"],
    "ruby": ["ruby license"],
    "sleepycat": ["sleepycat license", "sleepycat public license"],
    "sspl": ["server side public license( v1)?", "sspl( 1 0)?"],
    "sunpl": ["sun public license( version)?( 1 0)?", "sissl"],
    "unicode": ["unicode license agreement", "unicode terms of use"],
    "unlicense": ["unlicense", "unlicense org"],
    "upl-1.0": ["universal permissive license( 1 0)?", "upl 1 0"],
    "vim": ["vim license"],
    "w3c": ["w3c software notice and license", "w3c license", "w3c document license"],
    "wtfpl": ["wtfpl", "do what the fuck you want to public license"],
    "zlib": ["zlib licen[cs]e", "zlib libpng license"],
    "zpl": ["zope public license( 2 1)?", "zpl 2 [01]"],
}

#: Statements about rights that name no licence.
NOTICES = {
    "copyright": ["copyright (c )?(19|20)[0-9][0-9]", "copyrighted (by|material)"],
    "no-redistribution": ["redistribution is (strictly )?prohibited", "reproduction (in whole or in part )?is (strictly )?prohibited",
                          "unauthorized (copying|use|reproduction|distribution)( [a-z]+){0,6} prohibited"],
    "permissive": ["permission is hereby granted free of charge", "redistribution and use in source and binary forms",
                   "permission to use copy modify and or distribute this software"],
    "proprietary": ["proprietary and confidential", "confidential and proprietary", "licensed material property of"],
    "warranty-disclaimer": ["provided as is without warranty", "without warranties or conditions of any kind"],
    "licensed": ["licensed under", "released under", "spdx license identifier"],
}


def pattern(phrase: str) -> str:
    """The phrase as a regular expression over raw text; ASCII case does not matter."""
    return f"(?i)(?<!{WORD})(?:" + phrase.replace(" ?", f"{SEPARATOR}*").replace(" ", f"{SEPARATOR}+") + f")(?!{WORD})"


def first_words(phrase: str) -> set[str]:
    """Every word that a match of the phrase can begin with: ``gpl ?v?2`` gives gpl, gplv2 and gpl2."""
    if option := re.match(r"([a-z0-9]*)(?:\(([^()]*)\)|([a-z0-9 ]))\?", phrase):
        start, group, single = option.groups()
        choices = ["", *(group.split("|") if single is None else [single])]
        return set().union(*(first_words(start + choice + phrase[option.end():]) for choice in choices))
    return {re.match("[a-z0-9]+", phrase)[0]}


def rules() -> list[tuple[str, list[str], str, int, bool]]:
    """``label, keywords, pattern, priority, base`` of every rule.

    A stated grant outranks a licence's name, and a name outranks a notice.
    """
    found = [(label, phrase, phrase, 1, True) for phrase, label in BASE.items()]
    found += [(label, phrase, phrase, 1, False) for label, phrases in NOTICES.items() for phrase in phrases]
    for label, names in NAMES.items():
        for name in names:
            found += [(label, name, name, 2, False),
                      (label, name, f"(licensed|released|available) under (the |an? )?(terms of (the )?)?({name})", 3, False),
                      (label, name, f"spdx license identifier ({name})", 3, False)]
    return [(label, sorted(first_words(named)), pattern(phrase), priority, base)
            for label, named, phrase, priority, base in found]
