"""Sentence patterns for licence detection, and the rules that map sequences of sentences to licences.

Sentence patterns are regular expressions over a whole normalised sentence: lower case, American spelling, words
separated by single spaces, and no punctuation except the dot in a version number. They have no capturing groups.
"""

from dataclasses import dataclass

PUBLIC_DOMAIN, PERMISSIVE, COPYLEFT, RESTRICTED, PROPRIETARY = CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "restricted",
    "proprietary",
)


@dataclass(frozen=True)
class LicenceRule:
    """A rule that matches when the sentence identifiers in ``sentences`` occur consecutively and in order."""

    licence: str
    category: str
    sentences: tuple[str, ...]


@dataclass(frozen=True)
class Catalogue:
    """Patterns keyed by sentence identifier, and rules in priority order.

    Every sentence that a pattern matches must contain a word starting with one of the ``keywords``, ignoring case.
    This lets the keywords act as a prefilter: text without such a word contains no licence sentence.
    """

    sentences: dict[str, str]
    rules: tuple[LicenceRule, ...]
    keywords: tuple[str, ...]


_WORK_SUBJECT = r"(?:(?:this|the|all|our) (?:\w+ ){1,5}?|\w+ )(?:is|are|was|has been) "
_GRANT = (
    r"(?:(?!(?:not|never|no|t) )\S+ ){0,16}?(?:licensed|released|distributed|published|provided|available) under "
    r"(?:the terms (?:and conditions )?of )?(?:the |an? )?"
)
_FREE_SOFTWARE = r"(?:\S+ ){1,6}is free software you can redistribute it and or modify it under the terms of the "
_TAG = r"(?:spdx license identifier|license) "
_LICENCE_NAME_PREFIX = f"(?:{_GRANT}|{_FREE_SOFTWARE}|{_TAG})"
_TRAILING_CLAUSE = r"(?: (?:see|unless|except|which|and|additional|the license)\b.*)?"
_FSF_CLAUSE = r"(?: as published by the free software foundation)?"
_OR_LATER = (
    r"(?: of the license)? or (?:at your option )?(?:any )?(?:later|newer)(?: version)?"
)


def _version_pattern(version: str) -> str:
    major, minor = version.split(".")
    return rf" ?(?:either )?(?:version |v ?)?{major}(?:\.{minor}){'?' if minor == '0' else ''}"


# Licences that a single sentence can grant by name: (identifier, category, name pattern).
_NAMED_LICENCES = (
    ("MIT", PERMISSIVE, r"(?:mit|expat)(?: license)?"),
    (
        "Apache-2.0",
        PERMISSIVE,
        rf"apache(?: software)?(?: license)?{_version_pattern('2.0')}(?: license)?",
    ),
    (
        "BSD-2-Clause",
        PERMISSIVE,
        r"(?:bsd 2 clause|2 clause bsd|simplified bsd)(?: license)?",
    ),
    (
        "BSD-3-Clause",
        PERMISSIVE,
        r"(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)(?: license)?",
    ),
    ("ISC", PERMISSIVE, r"isc(?: license)?"),
    (
        "BSL-1.0",
        PERMISSIVE,
        rf"(?:boost software license|bsl){_version_pattern('1.0')}",
    ),
    ("MPL-2.0", COPYLEFT, rf"(?:mozilla public license|mpl){_version_pattern('2.0')}"),
    ("EPL-2.0", COPYLEFT, rf"(?:eclipse public license|epl){_version_pattern('2.0')}"),
    ("Unlicense", PUBLIC_DOMAIN, r"unlicense"),
    (
        "CC0-1.0",
        PUBLIC_DOMAIN,
        r"(?:cc0|creative commons (?:cc0|zero))(?: 1\.0)?(?: universal)?(?: license)?",
    ),
)

# GNU licence families: (short name, long name pattern, versions).
_GNU_FAMILIES = (
    ("GPL", "general public license", ("2.0", "3.0")),
    ("LGPL", "(?:lesser|library) general public license", ("2.0", "2.1", "3.0")),
    ("AGPL", "affero general public license", ("3.0",)),
)

# Creative Commons licence conditions, their combinations, and versions.
_CC_CONDITIONS = {
    "BY": "(?:by|attribution)",
    "NC": "(?:nc|non ?commercial)",
    "SA": "(?:sa|share ?alike)",
    "ND": "(?:nd|no ?deriv(?:ative)?s)",
}
_CC_CATEGORIES = {
    "BY": PERMISSIVE,
    "BY-SA": COPYLEFT,
    "BY-ND": RESTRICTED,
    "BY-NC": RESTRICTED,
    "BY-NC-SA": RESTRICTED,
    "BY-NC-ND": RESTRICTED,
}
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

# Sentences from the bodies of licences and notices.
_BODY_SENTENCES = {
    "all_rights_reserved": r"(?:.* )?(?<!not )all rights reserved",
    "no_reproduction": r"no part of this .* may be reproduced .* without .*permission.*",
    "mit_permission": r"permission is hereby granted free of charge to any person obtaining a copy of this software .*",
    "mit_notice": r"the above copyright notice and this permission notice shall be included in all copies .*",
    "isc_permission": r"permission to use copy modify and(?: or)? distribute this software for any purpose .*",
    "as_is": r"(?:the|this) software is provided (?:by .* )?as is .*",
    "bsd_permission": r"redistribution and use in source and binary forms with or without modification are .*",
    "bsd_source": r"(?:\d )?redistributions of source code must retain the above copyright notice .*",
    "bsd_binary": r"(?:\d )?redistributions in binary form must reproduce the above copyright notice .*",
    "bsd_advertising": r"(?:\d )?all advertising materials mentioning features or use of this software must .*",
    "bsd_endorsement": r"(?:\d )?(?:neither )?the names? of .* to endorse or promote products derived from this .*",
    "mpl_subject": r"this source code form is subject to the terms of the mozilla public license v ?2\.0",
    "unlicense_release": r"this is free and unencumbered software released into the public domain",
    "public_domain": rf"{_WORK_SUBJECT}(?:hereby )?(?:(?:released|placed|dedicated) )?(?:in|into|to) the public domain",
}
_BSD_SENTENCES = ("bsd_permission", "bsd_source", "bsd_binary")

# Longer sequences must come before their prefixes.
_BODY_RULES = (
    LicenceRule(
        "BSD-4-Clause",
        PERMISSIVE,
        (*_BSD_SENTENCES, "bsd_advertising", "bsd_endorsement", "as_is"),
    ),
    LicenceRule(
        "BSD-3-Clause", PERMISSIVE, (*_BSD_SENTENCES, "bsd_endorsement", "as_is")
    ),
    LicenceRule("BSD-2-Clause", PERMISSIVE, (*_BSD_SENTENCES, "as_is")),
    LicenceRule("MIT", PERMISSIVE, ("mit_permission", "mit_notice", "as_is")),
    LicenceRule("MIT", PERMISSIVE, ("mit_permission", "mit_notice")),
    LicenceRule("MIT-0", PERMISSIVE, ("mit_permission", "as_is")),
    LicenceRule("ISC", PERMISSIVE, ("isc_permission", "as_is")),
    LicenceRule("MPL-2.0", COPYLEFT, ("mpl_subject",)),
    LicenceRule("Unlicense", PUBLIC_DOMAIN, ("unlicense_release",)),
    LicenceRule("Public-Domain", PUBLIC_DOMAIN, ("public_domain",)),
)
_RIGHTS_RESERVED_RULES = (
    LicenceRule(
        "All-Rights-Reserved", PROPRIETARY, ("all_rights_reserved", "no_reproduction")
    ),
    LicenceRule("All-Rights-Reserved", PROPRIETARY, ("all_rights_reserved",)),
    LicenceRule("All-Rights-Reserved", PROPRIETARY, ("no_reproduction",)),
)
_KEYWORDS = (
    "licen",
    "under",
    "reserved",
    "permission",
    "software",
    "redistribution",
    "endorse",
    "domain",
)


def _build_name_patterns() -> list[tuple[str, str, str]]:
    name_patterns = list(_NAMED_LICENCES)
    for short_name, long_name, versions in _GNU_FAMILIES:
        pattern = rf"(?:gnu )?(?:{long_name}(?: {short_name.lower()})?|{short_name.lower()}){_FSF_CLAUSE}"
        for version in versions:
            name_patterns.append(
                (
                    f"{short_name}-{version}-or-later",
                    COPYLEFT,
                    pattern + _version_pattern(version) + _OR_LATER,
                )
            )
            only_suffix = rf"(?: of the license| only| license)?{_FSF_CLAUSE}"
            name_patterns.append(
                (
                    f"{short_name}-{version}-only",
                    COPYLEFT,
                    pattern + _version_pattern(version) + only_suffix,
                )
            )
    for variant, category in _CC_CATEGORIES.items():
        pattern = "(?:cc|creative commons) " + " ".join(
            _CC_CONDITIONS[condition] for condition in variant.split("-")
        )
        scope_suffix = "(?: international| unported| generic)?(?: public)?(?: license)?"
        for version in _CC_VERSIONS:
            name_patterns.append(
                (
                    f"CC-{variant}-{version}",
                    category,
                    f"{pattern}(?: license)?{_version_pattern(version)}{scope_suffix}",
                )
            )
    return name_patterns


def _build_default_catalogue() -> Catalogue:
    grant_patterns = {
        f"grant_{licence}": _LICENCE_NAME_PREFIX + pattern + _TRAILING_CLAUSE
        for licence, _, pattern in _build_name_patterns()
    }
    grant_rules = [
        LicenceRule(licence, category, (f"grant_{licence}",))
        for licence, category, _ in _build_name_patterns()
    ]
    # BSD notices usually start with "All rights reserved"; the licence that follows takes precedence.
    prefixed_rules = [
        LicenceRule(
            rule.licence, rule.category, ("all_rights_reserved", *rule.sentences)
        )
        for rule in _BODY_RULES
        if len(rule.sentences) > 1
    ]
    return Catalogue(
        _BODY_SENTENCES | grant_patterns,
        (*prefixed_rules, *_BODY_RULES, *grant_rules, *_RIGHTS_RESERVED_RULES),
        _KEYWORDS,
    )


DEFAULT_CATALOGUE = _build_default_catalogue()
