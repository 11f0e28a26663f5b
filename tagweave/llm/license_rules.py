"""Signature rules for licence texts, notices and names.

Patterns are matched on texts in lower case whose words are separated by one space, so ``apache 2 0``
stands for "Apache-2.0".  A rule is tried only on texts that hold its keyword.
"""

from __future__ import annotations

from typing import NamedTuple

MENTION, NAMED, CERTAIN = 1, 2, 3


class Rule(NamedTuple):
    label: str
    priority: int
    keyword: str
    pattern: str
    base: bool = False


# Names that always count, wherever they stand: (label, keyword, words).
BASE_PHRASES = [
    ("gpl", "gnu", "gnu general public license"),
    ("apache", "apache", "apache license"),
    ("cc-by", "cc", "cc by"),
    ("mit", "license", "mit license"),
]

# Licence names: (label, keyword, pattern).
NAMES = [
    ("agpl-3.0", "affero", r"gnu affero general public licen[cs]e(?: (?:version|v) ?3(?: 0)?)?"),
    ("agpl-3.0", "agplv3", r"(?:gnu )?agplv3"),
    ("agpl-3.0", "agpl", r"(?:gnu )?agpl(?: v?3(?: 0)?)?"),
    ("lgpl-2.1", "lesser", r"gnu lesser general public licen[cs]e (?:version |v ?)?2 1"),
    ("lgpl-3.0", "lesser", r"gnu lesser general public licen[cs]e (?:version |v ?)?3(?: 0)?"),
    ("lgpl", "lesser", r"gnu lesser general public licen[cs]e"),
    ("lgpl-2.0", "library", r"gnu library general public licen[cs]e(?: (?:version |v ?)?2(?: 0)?)?"),
    ("lgpl-2.1", "lgpl", r"(?:gnu )?lgpl v?2 1"),
    ("lgpl-3.0", "lgplv3", r"(?:gnu )?lgplv3"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl"),
    ("gpl-2.0", "gnu", r"gnu general public licen[cs]e (?:version |v ?)2(?: 0)?"),
    ("gpl-3.0", "gnu", r"gnu general public licen[cs]e (?:version |v ?)3(?: 0)?"),
    ("gpl", "gnu", r"gnu (?:general public licen[cs]e|gpl)"),
    ("gpl-2.0", "gplv2", r"(?:gnu )?gplv2"),
    ("gpl-3.0", "gplv3", r"(?:gnu )?gplv3"),
    ("gpl-2.0", "gpl", r"gpl (?:version |v ?)?2(?: 0)?(?: only| or later)?"),
    ("gpl-3.0", "gpl", r"gpl (?:version |v ?)?3(?: 0)?(?: only| or later)?"),
    ("gfdl", "gnu", r"gnu free documentation licen[cs]e(?: (?:version |v ?)?1 [123])?"),
    ("gfdl", "gfdl", r"(?:gnu )?gfdl"),
    ("apache-1.1", "apache", r"apache (?:software )?licen[cs]e (?:version |v ?)?1 1"),
    ("apache-2.0", "apache", r"apache (?:software )?licen[cs]e (?:version |v ?)?2(?: 0)?"),
    ("apache-2.0", "apache", r"apache (?:v ?)?2(?: 0)?(?: licen[cs]e)?"),
    ("apache", "apache", r"apache (?:software |public )?licen[cs]e"),
    ("mit", "license", r"mit (?:x11 |expat )?license"),
    ("mit", "licence", r"mit (?:x11 |expat )?licence"),
    ("mit", "expat", r"expat licen[cs]e"),
    ("mit-0", "attribution", r"mit no attribution(?: licen[cs]e)?"),
    ("x11", "x11", r"x11 licen[cs]e"),
    ("bsd-2-clause", "bsd", r"(?:(?:2|two) clause|simplified|freebsd) bsd(?: licen[cs]e)?"),
    ("bsd-2-clause", "bsd", r"bsd (?:2|two) clause(?: licen[cs]e)?"),
    ("bsd-3-clause", "bsd", r"(?:(?:3|three) clause|new|modified|revised) bsd(?: licen[cs]e)?"),
    ("bsd-3-clause", "bsd", r"bsd (?:3|three) clause(?: licen[cs]e)?"),
    ("bsd-4-clause", "bsd", r"(?:(?:4|four) clause|original|old) bsd(?: licen[cs]e)?"),
    ("0bsd", "bsd", r"(?:zero clause|0 clause) bsd(?: licen[cs]e)?"),
    ("bsd", "bsd", r"bsd (?:style )?licen[cs]e"),
    ("isc", "isc", r"isc licen[cs]e"),
    ("mpl-1.1", "mozilla", r"mozilla public licen[cs]e (?:version |v ?)?1 1"),
    ("mpl-2.0", "mozilla", r"mozilla public licen[cs]e (?:version |v ?)?2(?: 0)?"),
    ("mpl", "mozilla", r"mozilla public licen[cs]e"),
    ("mpl-2.0", "mpl", r"mpl v?2(?: 0)?"),
    ("epl-1.0", "eclipse", r"eclipse public licen[cs]e (?:version |v ?)?1(?: 0)?"),
    ("epl-2.0", "eclipse", r"eclipse public licen[cs]e (?:version |v ?)?2(?: 0)?"),
    ("epl", "eclipse", r"eclipse public licen[cs]e"),
    ("edl-1.0", "eclipse", r"eclipse distribution licen[cs]e(?: (?:version |v ?)?1(?: 0)?)?"),
    ("cddl", "cddl", r"cddl(?: (?:version |v ?)?1 [01])?"),
    ("cddl", "common", r"common development and distribution licen[cs]e"),
    ("cpl-1.0", "common", r"common public licen[cs]e"),
    ("cpal-1.0", "common", r"common public attribution licen[cs]e"),
    ("eupl", "eupl", r"eupl(?: v?1 [012])?"),
    ("eupl", "european", r"european union public licen[cs]e"),
    ("cecill", "cecill", r"cecill(?: [bc])?(?: v?[12](?: [01])?)?"),
    ("artistic-2.0", "artistic", r"artistic licen[cs]e (?:version |v ?)?2(?: 0)?"),
    ("artistic", "artistic", r"artistic licen[cs]e"),
    ("zlib", "zlib", r"zlib(?: libpng)? licen[cs]e"),
    ("libpng", "libpng", r"libpng licen[cs]e"),
    ("bsl-1.0", "boost", r"boost software licen[cs]e(?: (?:version |v ?)?1(?: 0)?)?"),
    ("busl-1.1", "business", r"business source licen[cs]e(?: 1 1)?"),
    ("sspl-1.0", "server", r"server side public licen[cs]e"),
    ("elastic-2.0", "elastic", r"elastic licen[cs]e(?: 2 0)?"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("ofl-1.1", "font", r"(?:sil )?open font licen[cs]e(?: (?:version |v ?)?1 [01])?"),
    ("ofl-1.1", "ofl", r"sil ofl(?: 1 1)?"),
    ("python-2.0", "python", r"python software foundation licen[cs]e"),
    ("php-3.01", "php", r"php licen[cs]e(?: (?:version |v ?)?3 01)?"),
    ("ruby", "ruby", r"ruby licen[cs]e"),
    ("postgresql", "postgresql", r"postgresql licen[cs]e"),
    ("openssl", "openssl", r"openssl licen[cs]e"),
    ("ncsa", "ncsa", r"(?:university of illinois )?ncsa open source licen[cs]e"),
    ("ms-pl", "microsoft", r"microsoft public licen[cs]e"),
    ("ms-rl", "microsoft", r"microsoft reciprocal licen[cs]e"),
    ("afl-3.0", "academic", r"academic free licen[cs]e"),
    ("osl-3.0", "osl", r"osl(?: v?3(?: 0)?)?"),
    ("osl-3.0", "open", r"open software licen[cs]e(?: (?:version |v ?)?3(?: 0)?)?"),
    ("upl-1.0", "universal", r"universal permissive licen[cs]e"),
    ("mulan-2.0", "mulan", r"mulan (?:psl|permissive software licen[cs]e)(?: v?2)?"),
    ("odbl", "odbl", r"odbl(?: v?1 0)?"),
    ("odbl", "database", r"open (?:data commons )?(?:open )?database licen[cs]e"),
    ("odc-by", "attribution", r"open data commons attribution licen[cs]e"),
    ("pddl", "pddl", r"pddl(?: v?1 0)?"),
    ("ogl", "government", r"open government licen[cs]e(?: v?[123](?: 0)?)?"),
    ("cc0", "cc0", r"(?:creative commons )?cc0(?: 1 0)?(?: universal)?"),
    ("cc0", "zero", r"creative commons zero"),
    ("cc-by-nc-nd", "cc", r"cc by nc nd(?: [1234] [05])?"),
    ("cc-by-nc-sa", "cc", r"cc by nc sa(?: [1234] [05])?"),
    ("cc-by-nc", "cc", r"cc by nc(?: [1234] [05])?"),
    ("cc-by-nd", "cc", r"cc by nd(?: [1234] [05])?"),
    ("cc-by-sa", "cc", r"cc by sa(?: [1234] [05])?"),
    ("cc-by", "cc", r"cc by(?: [1234] [05])?"),
    ("cc-by-nc-nd", "commons", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: [1234] [05])?"),
    ("cc-by-nc-sa", "commons", r"creative commons attribution non ?commercial share ?alike(?: [1234] [05])?"),
    ("cc-by-nc", "commons", r"creative commons attribution non ?commercial(?: [1234] [05])?"),
    ("cc-by-nd", "commons", r"creative commons attribution no ?deriv(?:ative)?s?(?: [1234] [05])?"),
    ("cc-by-sa", "commons", r"creative commons attribution share ?alike(?: [1234] [05])?"),
    ("cc-by", "commons", r"creative commons attribution(?: [1234] [05])?"),
    ("cc", "commons", r"creative commons licen[cs]e"),
]

# Sentences that stand only in a licence or its notice: (label, keyword, pattern).
SENTENCES = [
    ("mit", "hereby", r"permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mit", "noninfringement", r"merchantability fitness for a particular purpose and noninfringement in no event shall the authors"),
    ("isc", "fee", r"permission to use copy modify and or distribute this software for any purpose with or without fee"),
    ("bsd", "redistributions", r"redistributions of source code must retain the above copyright notice"),
    ("bsd", "redistributions", r"redistributions in binary form must reproduce the above copyright notice"),
    ("bsd-3-clause", "endorse", r"neither the names? of .{1,80} may be used to endorse or promote products derived from this software"),
    ("bsd-4-clause", "advertising", r"all advertising materials mentioning features or use of this software must display"),
    ("apache-2.0", "compliance", r"you may not use this (?:file|work|software) except in compliance with the licen[cs]e"),
    ("apache-2.0", "apache", r"apache licen[cs]e version 2 0 january 2004"),
    ("gpl", "redistribute", r"you can redistribute it and or modify it under the terms of the gnu general public licen[cs]e"),
    ("lgpl", "redistribute", r"you can redistribute it and or modify it under the terms of the gnu lesser general public licen[cs]e"),
    ("agpl-3.0", "redistribute", r"you can redistribute it and or modify it under the terms of the gnu affero general public licen[cs]e"),
    ("gpl-2.0", "gnu", r"gnu general public licen[cs]e version 2 june 1991"),
    ("gpl-3.0", "gnu", r"gnu general public licen[cs]e version 3 29 june 2007"),
    ("gpl", "verbatim", r"everyone is permitted to copy and distribute verbatim copies of this licen[cs]e document"),
    ("gpl", "option", r"either version [23] of the licen[cs]e or at your option any later version"),
    ("mpl-2.0", "mozilla", r"subject to the terms of the mozilla public licen[cs]e v 2 0"),
    ("mpl-1.1", "mozilla", r"subject to the mozilla public licen[cs]e version 1 1"),
    ("epl", "accompanying", r"this program and the accompanying materials are made available under the terms of the eclipse public licen[cs]e"),
    ("cddl", "common", r"subject to the terms of the common development and distribution licen[cs]e"),
    ("bsl-1.0", "machine", r"machine executable object code generated by a source language processor"),
    ("zlib", "misrepresented", r"the origin of this software must not be misrepresented"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("wtfpl", "want", r"you just do what the fuck you want to"),
    ("ofl-1.1", "font", r"this font software is licensed under the sil open font licen[cs]e"),
    ("cc0", "neighboring", r"to the extent possible under law .{1,80} waived? all copyright and related or neighboring rights"),
    ("cc-by", "commons", r"this work is licensed under (?:a|the) creative commons attribution (?:[1234] [05] )?(?:international |unported )?licen[cs]e"),
    ("public-domain", "domain", r"(?:released|placed|dedicated) (?:in|into|to) the public domain"),
    ("proprietary", "reserved", r"all rights reserved(?: worldwide)?"),
    ("proprietary", "confidential", r"(?:proprietary and confidential|confidential and proprietary)"),
    ("proprietary", "unauthorized", r"unauthorized copying of this file"),
    ("proprietary", "prohibited", r"(?:reproduction|redistribution|copying) (?:is )?strictly prohibited"),
]

# Identifiers that follow "SPDX-License-Identifier:" or end the address of a licence; these are also the labels.
IDENTIFIERS = [
    "0BSD", "AFL-3.0", "AGPL-3.0", "Apache-1.1", "Apache-2.0", "Artistic-2.0", "BSD-2-Clause", "BSD-3-Clause",
    "BSD-4-Clause", "BSL-1.0", "BUSL-1.1", "CC-BY-3.0", "CC-BY-4.0", "CC-BY-NC-4.0", "CC-BY-NC-ND-4.0",
    "CC-BY-NC-SA-4.0", "CC-BY-ND-4.0", "CC-BY-SA-3.0", "CC-BY-SA-4.0", "CC0-1.0", "CDDL-1.0", "CDDL-1.1",
    "CECILL-2.1", "CPAL-1.0", "CPL-1.0", "ECL-2.0", "EFL-2.0", "EPL-1.0", "EPL-2.0", "EUPL-1.1", "EUPL-1.2",
    "GFDL-1.3", "GPL-1.0", "GPL-2.0", "GPL-3.0", "HPND", "IPL-1.0", "ISC", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0",
    "LPPL-1.3c", "MIT", "MIT-0", "MPL-1.1", "MPL-2.0", "MS-PL", "MS-RL", "MulanPSL-2.0", "NCSA", "NPL-1.1",
    "ODbL-1.0", "OFL-1.1", "OpenSSL", "OSL-3.0", "PDDL-1.0", "PHP-3.01", "PostgreSQL", "PSF-2.0", "QPL-1.0",
    "Ruby", "SSPL-1.0", "Unlicense", "UPL-1.0", "Vim", "W3C", "WTFPL", "X11", "Zlib", "ZPL-2.1",
]

# What comes before the name of a licence in a notice.
GRANT = (r"(?:licen[cs]ed|released|distributed|available|provided|published|covered|governed) (?:under|by) "
         r"(?:the )?(?:terms (?:and conditions )?of )?(?:the |an? )?")


def _words(identifier: str) -> str:
    return " ".join("".join(c if c.isalnum() else " " for c in identifier.lower()).split())


def ordered_rules() -> list[Rule]:
    """All rules, the first of several equal ones first.

    Every name also makes a rule for notices, and every identifier one for tags and one for addresses.
    """
    return [
        *[Rule(label, NAMED, keyword, words, True) for label, keyword, words in BASE_PHRASES],
        *[Rule(label, CERTAIN, keyword, pattern) for label, keyword, pattern in SENTENCES],
        *[Rule(name.lower(), CERTAIN, "spdx", f"spdx licen[cs]e identifier {_words(name)}(?: only| or later)?")
          for name in IDENTIFIERS],
        *[Rule(label, CERTAIN, keyword, GRANT + f"(?:{pattern})") for label, keyword, pattern in NAMES],
        *[Rule(label, NAMED, keyword, pattern) for label, keyword, pattern in NAMES],
        *[Rule(name.lower(), MENTION, "licenses", f"(?:org|com|net) licenses {_words(name)}(?: html| txt| php)?")
          for name in IDENTIFIERS],
    ]
