"""Sentence patterns and matching rules for licence detection.

Patterns are regular expressions over normalised sentences: lower case, "license" spelled with an s, no punctuation,
and versions as bare numbers, so that "Version 2.0" becomes "2" and "v2.1" becomes "2 1". A space matches any
whitespace, and `~` matches a few words of free text such as a name.
"""

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = [
    "none",
    "public_domain",
    "permissive",
    "copyleft",
    "unknown",
    "restricted",
    "proprietary",
]

# Prefilter: sentences without any of these keywords are skipped. Every known licence sentence contains one.
LEGAL_KEYWORDS_PATTERN = "licen[cs]|copyright|©|reserved|domain|warrant|redistribut|permission|advertising|commons|gpl|cc[ -]by|cc0"

# Fallback for licence grants that match no known sentence pattern.
UNKNOWN_GRANT = r"licensed under|(released|distributed|available|published) under~ license|spdx license identifier"

_CC = "(cc|creative commons)"
_BY = "(by|attribution)"
_SA = "(sa|share( )?alike)"
_NC = "(nc|non( )?commercial)"
_ND = "(nd|no( )?deriv(ative)?s)"
_CC_VERSION = r"( \d( \d)?)?( international| unported| generic| universal)?"
_GPL = "(gnu )?(gpl|general public license( gpl)?)"
_LATER = "( or later| or any later version)"

# Licences detectable from a one-sentence notice: licence ID -> (category, name pattern).
NAMED_LICENSES = {
    "CC0": ("public_domain", f"(cc0|creative commons zero){_CC_VERSION}"),
    "Unlicense": ("public_domain", "unlicense"),
    "Apache-2.0": ("permissive", "apache( software)?( license)? 2"),
    "BSD-2-Clause": ("permissive", "(bsd 2 clause|2 clause bsd|simplified bsd)"),
    "BSD-3-Clause": ("permissive", "(bsd 3 clause|3 clause bsd|new bsd)"),
    "CC-BY": ("permissive", f"{_CC} {_BY}{_CC_VERSION}"),
    "ISC": ("permissive", "isc"),
    "MIT": ("permissive", "mit"),
    "AGPL-3.0": (
        "copyleft",
        f"(gnu )?(agpl|affero general public license) 3( only)?{_LATER}?",
    ),
    "CC-BY-SA": ("copyleft", f"{_CC} {_BY} {_SA}{_CC_VERSION}"),
    "GPL": ("copyleft", _GPL),
    "GPL-2.0": ("copyleft", f"{_GPL} 2( only)?{_LATER}?"),
    "GPL-3.0": ("copyleft", f"{_GPL} 3( only)?{_LATER}?"),
    "LGPL": (
        "copyleft",
        rf"(gnu )?(lgpl|lesser general public license)( \d( \d)?)?( only)?{_LATER}?",
    ),
    "MPL-2.0": ("copyleft", "(mpl|mozilla public license) 2"),
    "CC-BY-NC": ("restricted", f"{_CC} {_BY} {_NC}{_CC_VERSION}"),
    "CC-BY-NC-ND": ("restricted", f"{_CC} {_BY} {_NC} {_ND}{_CC_VERSION}"),
    "CC-BY-NC-SA": ("restricted", f"{_CC} {_BY} {_NC} {_SA}{_CC_VERSION}"),
    "CC-BY-ND": ("restricted", f"{_CC} {_BY} {_ND}{_CC_VERSION}"),
}

_NOTICE = (
    r"((\w+~ (is|are) )?(licensed|released|distributed|available|published) under( the terms of)?( the| an?)?"
    r"|spdx license identifier|license)"
)
_FREE_SOFTWARE = r"\w+~ is free software you can redistribute it and or modify it under the terms of the gnu"
_PUBLISHED = (
    "general public license as published by the free software foundation( either)?"
)
_OF_THE_LICENSE = "( of the license)?( or at your option any later version)?"

# Sentence ID -> pattern, matched in this order.
SENTENCES = {
    **{
        f"NAMES_{key}": f"{_NOTICE} {pattern}( license)?"
        for key, (_, pattern) in NAMED_LICENSES.items()
    },
    "APACHE_GRANT": "licensed under the apache license 2 the license you may not use this file except in compliance~",
    "APACHE_COPY": "you may obtain a copy of the license at~",
    "BSD_GRANT": "redistribution and use in source and binary forms with or without modification are permitted"
    " provided that the following conditions are met~",
    "BSD_SOURCE": r"(\d )?redistributions of source code must retain the above copyright notice~ disclaimer",
    "BSD_BINARY": r"(\d )?redistributions in binary form must reproduce the above copyright notice~ disclaimer~"
    " distribution",
    "BSD_ADVERTISING": r"(\d )?all advertising materials mentioning features or use of this software must display~~",
    "BSD_ENDORSEMENT": r"(\d )?(neither )?the names? of~ be used to endorse or promote products~ permission",
    "FSF_AGPL3": f"{_FREE_SOFTWARE} affero {_PUBLISHED} 3{_OF_THE_LICENSE}",
    "FSF_GPL2": f"{_FREE_SOFTWARE} {_PUBLISHED} 2{_OF_THE_LICENSE}",
    "FSF_GPL3": f"{_FREE_SOFTWARE} {_PUBLISHED} 3{_OF_THE_LICENSE}",
    "FSF_LGPL": rf"{_FREE_SOFTWARE} (lesser|library) {_PUBLISHED} \d( \d)?{_OF_THE_LICENSE}",
    "FSF_NO_WARRANTY": r"\w+~ is distributed in the hope that it will be useful but without any warranty~ purpose",
    "ISC_GRANT": "permission to use copy modify and( or)? distribute this software for any purpose with or without fee"
    " is hereby granted provided that~ copies",
    "MIT_GRANT": "permission is hereby granted free of charge to any person obtaining a copy of this software~ to deal"
    " in the software without restriction~~ furnished to do so( subject to the following conditions)?",
    "MIT_NOTICE": "the above copyright notice and this permission notice shall be included in all copies or"
    " substantial portions of the software",
    "MPL_GRANT": "this source code form is subject to the terms of the mozilla public license 2",
    "UNLICENSE_GRANT": "this is free and unencumbered software released into the public domain",
    "AS_IS": "(the|this) software is provided~ as is~ warrant(y|ies)~~",
    "PUBLIC_DOMAIN": r"(\w+~ is (released |dedicated |placed )?|released |dedicated |placed )(in|into|to) the public"
    " domain",
    "RIGHTS_RESERVED": "(copyright~ )?all rights reserved",
    "COPYRIGHT": r"copyright( c| copyright)? \d{4}~",
}


class Rule(NamedTuple):
    """A sequence of consecutive sentence IDs that identifies a licence. An ID ending in `?` is optional."""

    license: str
    category: str
    sentences: str


_BSD = "RIGHTS_RESERVED? BSD_GRANT BSD_SOURCE BSD_BINARY"

# Rules are applied in order, and each consumes the sentences it matches. Longer licence variants must therefore precede
# the shorter ones they contain, and "all rights reserved" only matches if no earlier rule has consumed it.
RULES = [
    Rule("BSD-4-Clause", "permissive", f"{_BSD} BSD_ADVERTISING BSD_ENDORSEMENT"),
    Rule("BSD-3-Clause", "permissive", f"{_BSD} BSD_ENDORSEMENT"),
    Rule("BSD-2-Clause", "permissive", _BSD),
    Rule("MIT", "permissive", "RIGHTS_RESERVED? MIT_GRANT MIT_NOTICE"),
    Rule("MIT-0", "permissive", "RIGHTS_RESERVED? MIT_GRANT AS_IS"),
    Rule("ISC", "permissive", "RIGHTS_RESERVED? ISC_GRANT"),
    Rule("Apache-2.0", "permissive", "RIGHTS_RESERVED? APACHE_GRANT APACHE_COPY?"),
    Rule("AGPL-3.0", "copyleft", "RIGHTS_RESERVED? FSF_AGPL3 FSF_NO_WARRANTY?"),
    Rule("GPL-2.0", "copyleft", "RIGHTS_RESERVED? FSF_GPL2 FSF_NO_WARRANTY?"),
    Rule("GPL-3.0", "copyleft", "RIGHTS_RESERVED? FSF_GPL3 FSF_NO_WARRANTY?"),
    Rule("LGPL", "copyleft", "RIGHTS_RESERVED? FSF_LGPL FSF_NO_WARRANTY?"),
    Rule("MPL-2.0", "copyleft", "RIGHTS_RESERVED? MPL_GRANT"),
    Rule("Unlicense", "public_domain", "UNLICENSE_GRANT"),
    *(
        Rule(key, category, f"NAMES_{key}")
        for key, (category, _) in NAMED_LICENSES.items()
    ),
    Rule("Public-Domain", "public_domain", "PUBLIC_DOMAIN"),
    Rule("All-Rights-Reserved", "proprietary", "RIGHTS_RESERVED"),
    *(
        Rule("Unknown", "unknown", sentence_id)
        for sentence_id in ("BSD_GRANT", "MIT_GRANT", "UNKNOWN")
    ),
]
