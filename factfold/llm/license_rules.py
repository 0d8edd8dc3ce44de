"""Detection rules for public licences and rights statements.

Patterns match normalised text: lower-case words separated by single spaces, without punctuation.
For example, "Apache License, Version 2.0" becomes ``apache license version 2 0``. Labels are
lower-case SPDX identifiers, or a licence family when the version is unknown.
"""

from enum import IntEnum
from typing import NamedTuple


class Evidence(IntEnum):
    """Evidence types. The value is both the priority and the confidence in percent."""

    TAG = 99
    WORDING = 95
    LINK = 90
    VERSION = 85
    NAME = 70
    PHRASE = 60
    NOTICE = 40


class LicenseRule(NamedTuple):
    """A regex detection rule with a keyword prefilter.

    Every match of ``pattern`` must contain one of the space-separated ``keywords`` as a whole word.
    """

    label: str
    keywords: str
    pattern: str
    evidence: Evidence


_LICENSE = "licen[cs]e"
_VERSION_PREFIX = "(?:version |v |v)?"
_GPL = f"general public {_LICENSE}"
_OR_LATER = "or (?:at your option )?(?:any )?later"
_CC = "creative commons attribution"
_NC = "non ?commercial"
_SA = "share ?alike"
_ND = "no ?deriv(?:s|atives|ative works)"
_PUBLISHED_BY_FSF = "as published by the free software foundation (?:either )?version"
_USE_PERMISSION = "permission to use copy modify"

# Each entry is (label, keywords, pattern). Within a list, earlier entries win ties.
_LICENSE_TEXT_PATTERNS = [
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "mit",
        "substantial",
        "shall be included in all copies or substantial portions of the software",
    ),
    (
        "bsl-1.0",
        "hereby",
        "is hereby granted free of charge to any person or organization obtaining",
    ),
    ("ncsa", "restriction", "to deal with the software without restriction"),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    ("unicode", "unicode", "obtaining a copy of the unicode data files"),
    (
        "isc",
        "fee",
        f"{_USE_PERMISSION} and (?:or )?distribute this software for any purpose with or without fee",
    ),
    (
        "0bsd",
        "fee",
        "with or without fee is hereby granted the software is provided as is",
    ),
    (
        "hpnd",
        "fee",
        "distribute this software and its documentation for any purpose and without fee is",
    ),
    (
        "postgresql",
        "fee",
        "without fee and without a written agreement is hereby granted",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "may be used to endorse or promote products derived from this software",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "bsd-3-clause-clear",
        "patent",
        "no express or implied licenses to any party s patent rights are granted",
    ),
    (
        "apache-2.0",
        "compliance",
        f"you may not use this file except in compliance with the {_LICENSE}",
    ),
    (
        "apache-2.0",
        "asf",
        f"licensed to the apache software foundation asf under one or more contributor {_LICENSE}",
    ),
    (
        "apache-1.1",
        "apache",
        "products derived from this software may not be called apache",
    ),
    ("agpl-3.0", "affero", f"affero {_GPL} {_PUBLISHED_BY_FSF} 3"),
    ("lgpl-3.0", "lesser", f"lesser {_GPL} {_PUBLISHED_BY_FSF} 3"),
    ("lgpl-2.1", "lesser", f"lesser {_GPL} {_PUBLISHED_BY_FSF} 2 1"),
    ("lgpl-2.0", "library", f"library {_GPL} {_PUBLISHED_BY_FSF} 2"),
    ("gpl-3.0", "gnu", f"gnu {_GPL} {_PUBLISHED_BY_FSF} 3"),
    ("gpl-2.0", "gnu", f"gnu {_GPL} {_PUBLISHED_BY_FSF} 2"),
    ("gpl-3.0", "copyleft", f"gnu {_GPL} is a free copyleft {_LICENSE} for software"),
    (
        "gfdl",
        "invariant",
        "with no invariant sections no front cover texts and no back cover texts",
    ),
    (
        "classpath-exception",
        "link",
        "give you permission to link this library with independent modules",
    ),
    (
        "fsfap",
        "royalty",
        "are permitted in any medium without royalty provided the copyright notice",
    ),
    ("fsful", "unlimited", "gives unlimited permission to copy (?:and or )?distribute"),
    (
        "mpl-2.0",
        "mozilla",
        f"this source code form is subject to the terms of the mozilla public {_LICENSE}",
    ),
    (
        "mpl-1.1",
        "mozilla",
        f"the contents of this file are subject to the mozilla public {_LICENSE} version 1 1",
    ),
    ("cddl", "cddl", "include this cddl header in each file"),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "openssl",
        "openssl",
        "this product includes software developed by the openssl project",
    ),
    (
        "unlicense",
        "unencumbered",
        "this is free and unencumbered software released into the public domain",
    ),
    ("cc0-1.0", "waived", "waived all copyright and related or neighbou?ring rights"),
    ("json", "evil", "the software shall be used for good not evil"),
    ("beerware", "beer", "you can buy me a beer in return"),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    ("artistic-1.0-perl", "perl", "under the same terms as perl itself"),
    ("ruby", "ruby", "under the same terms as ruby"),
    ("ofl", "font", "neither the font software nor any of its individual components"),
    (
        "commons-clause",
        "sell",
        f"the {_LICENSE} does not grant to you the right to sell the software",
    ),
]

_URL_PATTERNS = [
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("apache-1.1", "apache", "apache org licenses license 1 1"),
    ("mit", "opensource", "opensource org licenses? mit"),
    ("isc", "opensource", "opensource org licenses? isc"),
    ("bsd-3-clause", "opensource", "opensource org licenses? bsd 3 clause"),
    ("bsd-2-clause", "opensource", "opensource org licenses? bsd (?:2 clause|license)"),
    ("agpl-3.0", "gnu", "gnu org licenses agpl"),
    ("lgpl-2.1", "gnu", "gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("lgpl-3.0", "gnu", "gnu org licenses lgpl 3 0"),
    ("lgpl", "gnu", "gnu org (?:licenses lgpl|copyleft lesser)"),
    ("gpl-2.0", "gnu", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3.0", "gnu", "gnu org licenses gpl 3 0"),
    ("gpl", "gnu", "gnu org (?:licenses|copyleft) gpl"),
    ("gfdl", "gnu", "gnu org (?:licenses|copyleft) fdl"),
    ("mpl-2.0", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("bsl-1.0", "boost", "boost org license 1 0 txt"),
    ("php-3.01", "php", "php net license 3 01"),
    ("ofl", "sil", "scripts sil org ofl"),
    ("unlicense", "unlicense", "unlicense org"),
    ("wtfpl", "wtfpl", "wtfpl net"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero 1 0"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark 1 0"),
    ("odbl-1.0", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by-1.0", "opendatacommons", "opendatacommons org licenses by"),
    ("pddl-1.0", "opendatacommons", "opendatacommons org licenses pddl"),
    ("lppl", "lppl", "latex project org lppl"),
]

_VERSION_PATTERNS = [
    (
        "apache-2.0",
        "apache",
        f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}2(?: 0)?|apache {_VERSION_PREFIX}2(?: 0)? {_LICENSE}",
    ),
    ("apache-1.1", "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 1"),
    ("apache-1.0", "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 0"),
    (
        "agpl-3.0-or-later",
        "affero agpl",
        f"(?:affero {_GPL}|agpl) {_VERSION_PREFIX}3(?: 0)? {_OR_LATER}",
    ),
    (
        "agpl-3.0",
        "affero agpl agplv3",
        f"(?:affero {_GPL}|agpl) {_VERSION_PREFIX}3(?: 0)?|agplv3",
    ),
    ("agpl-1.0", "affero", f"affero {_GPL} {_VERSION_PREFIX}1(?: 0)?"),
    (
        "lgpl-3.0-or-later",
        "lesser lgpl",
        f"(?:lesser {_GPL}|lgpl) {_VERSION_PREFIX}3(?: 0)? {_OR_LATER}",
    ),
    (
        "lgpl-3.0",
        "lesser lgpl lgplv3",
        f"(?:lesser {_GPL}|lgpl) {_VERSION_PREFIX}3(?: 0)?|lgplv3",
    ),
    (
        "lgpl-2.1-or-later",
        "lesser lgpl",
        f"(?:lesser {_GPL}|lgpl) {_VERSION_PREFIX}2 1 {_OR_LATER}",
    ),
    (
        "lgpl-2.1",
        "lesser lgpl lgplv2",
        f"(?:lesser {_GPL}|lgpl) {_VERSION_PREFIX}2 1|lgplv2 1",
    ),
    (
        "lgpl-2.0",
        "library lgpl",
        f"(?:library {_GPL}|lgpl) {_VERSION_PREFIX}2(?: 0)?(?: {_OR_LATER})?",
    ),
    (
        "gpl-3.0-or-later",
        "general gpl",
        f"(?:{_GPL}|gpl) {_VERSION_PREFIX}3(?: 0)? {_OR_LATER}",
    ),
    ("gpl-3.0", "general gpl gplv3", f"(?:{_GPL}|gpl) {_VERSION_PREFIX}3(?: 0)?|gplv3"),
    (
        "gpl-2.0-or-later",
        "general gpl",
        f"(?:{_GPL}|gpl) {_VERSION_PREFIX}2(?: 0)? {_OR_LATER}",
    ),
    ("gpl-2.0", "general gpl gplv2", f"(?:{_GPL}|gpl) {_VERSION_PREFIX}2(?: 0)?|gplv2"),
    ("gpl-1.0", "general gplv1", f"{_GPL} version 1|gplv1"),
    (
        "gfdl-1.3",
        "documentation gfdl",
        f"(?:free documentation {_LICENSE}|gfdl) {_VERSION_PREFIX}1 3",
    ),
    (
        "gfdl-1.2",
        "documentation gfdl",
        f"(?:free documentation {_LICENSE}|gfdl) {_VERSION_PREFIX}1 2",
    ),
    (
        "gfdl-1.1",
        "documentation gfdl",
        f"(?:free documentation {_LICENSE}|gfdl) {_VERSION_PREFIX}1 1",
    ),
    (
        "mpl-2.0",
        "mozilla mpl",
        f"(?:mozilla public {_LICENSE}|mpl) {_VERSION_PREFIX}2 0",
    ),
    (
        "mpl-1.1",
        "mozilla mpl",
        f"(?:mozilla public {_LICENSE}|mpl) {_VERSION_PREFIX}1 1",
    ),
    ("mpl-1.0", "mozilla", f"mozilla public {_LICENSE} {_VERSION_PREFIX}1 0"),
    ("epl-2.0", "eclipse", f"eclipse public {_LICENSE} {_VERSION_PREFIX}2 0"),
    ("epl-1.0", "eclipse", f"eclipse public {_LICENSE} {_VERSION_PREFIX}1 0"),
    (
        "cddl-1.1",
        "cddl distribution",
        f"(?:common development and distribution {_LICENSE}|cddl) {_VERSION_PREFIX}1 1",
    ),
    (
        "cddl-1.0",
        "cddl distribution",
        f"(?:common development and distribution {_LICENSE}|cddl) {_VERSION_PREFIX}1 0",
    ),
    (
        "eupl-1.2",
        "eupl european",
        f"(?:european union public {_LICENSE}|eupl) {_VERSION_PREFIX}1 2",
    ),
    (
        "eupl-1.1",
        "eupl european",
        f"(?:european union public {_LICENSE}|eupl) {_VERSION_PREFIX}1 1",
    ),
    (
        "bsd-4-clause",
        "bsd",
        f"bsd (?:4|four) clause|(?:4 clause|four clause|original) bsd {_LICENSE}",
    ),
    (
        "bsd-3-clause",
        "bsd",
        f"bsd (?:3|three) clause|(?:3 clause|new|revised|modified) bsd {_LICENSE}",
    ),
    (
        "bsd-2-clause",
        "bsd",
        f"bsd (?:2|two) clause|(?:2 clause|two clause|simplified) bsd {_LICENSE}",
    ),
    ("0bsd", "bsd 0bsd", "bsd zero clause|zero clause bsd|0bsd"),
    ("mit-0", "mit", f"mit no attribution|mit 0 {_LICENSE}"),
    ("artistic-2.0", "artistic", f"artistic {_LICENSE} {_VERSION_PREFIX}2 0"),
    ("artistic-1.0", "artistic", f"artistic {_LICENSE} {_VERSION_PREFIX}1 0"),
    ("afl-3.0", "academic", f"academic free {_LICENSE} {_VERSION_PREFIX}3 0"),
    ("afl-2.1", "academic", f"academic free {_LICENSE} {_VERSION_PREFIX}2 1"),
    ("osl-3.0", "software", f"open software {_LICENSE} {_VERSION_PREFIX}3 0"),
    (
        "ecl-2.0",
        "educational",
        f"educational community {_LICENSE} {_VERSION_PREFIX}2 0",
    ),
    ("apsl-2.0", "apple", f"apple public source {_LICENSE} {_VERSION_PREFIX}2 0"),
    ("ofl-1.1", "font ofl", f"(?:open font {_LICENSE}|ofl) {_VERSION_PREFIX}1 1"),
    (
        "lppl-1.3c",
        "latex lppl",
        f"(?:latex project public {_LICENSE}|lppl) {_VERSION_PREFIX}1 3c",
    ),
    ("zpl-2.1", "zope", f"zope public {_LICENSE} {_VERSION_PREFIX}2 1"),
    ("cecill-2.1", "cecill", f"cecill (?:{_LICENSE} )?{_VERSION_PREFIX}2 1"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("php-3.01", "php", f"php {_LICENSE} {_VERSION_PREFIX}3 01"),
    ("elastic-2.0", "elastic", f"elastic {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("busl-1.1", "business", f"business source {_LICENSE} {_VERSION_PREFIX}1 1"),
    (
        "mulanpsl-2.0",
        "mulan",
        f"mulan (?:psl|permissive software {_LICENSE}) {_VERSION_PREFIX}2",
    ),
    ("cc0-1.0", "cc0", "cc0 1 0"),
    (
        "cdla-permissive",
        "cdla community",
        f"(?:community data {_LICENSE} agreement|cdla) permissive",
    ),
    (
        "cdla-sharing",
        "cdla community",
        f"(?:community data {_LICENSE} agreement|cdla) sharing",
    ),
    ("ogl-uk-3.0", "government", f"open government {_LICENSE} {_VERSION_PREFIX}3 0"),
    ("etalab-2.0", "ouverte", f"licence ouverte {_VERSION_PREFIX}2 0"),
    ("dl-de-by-2.0", "datenlizenz", "datenlizenz deutschland namensnennung"),
]

_NAME_PATTERNS = [
    ("agpl", "affero", f"affero (?:{_GPL}|gpl)"),
    ("lgpl", "general lgpl", f"(?:lesser|library) {_GPL}|gnu lgpl"),
    ("gpl", "gnu", f"gnu (?:{_GPL}|gpl|public {_LICENSE})"),
    ("gpl", "publique", "licence publique générale"),
    ("gpl", "licencia", "licencia pública general"),
    ("gfdl", "gnu", f"gnu (?:free documentation {_LICENSE}|fdl)"),
    (
        "mit",
        "mit",
        f"under (?:the terms of )?(?:the |an? )?mit {_LICENSE}|mit licensed|mit licence",
    ),
    ("mit", "expat", f"expat {_LICENSE}"),
    ("mit", "mit", "(?:sous licence|licencia) mit|unter der mit lizenz"),
    ("apache", "apache", f"apache software {_LICENSE}|apache licence|apache licensed"),
    ("bsd", "bsd", f"bsd (?:style )?{_LICENSE}d?"),
    ("isc", "isc", f"isc {_LICENSE}"),
    ("x11", "x11", f"x11 {_LICENSE}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}"),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}"),
    ("npl", "netscape", f"netscape public {_LICENSE}"),
    ("epl", "eclipse", f"eclipse public {_LICENSE}"),
    ("bsd-3-clause", "eclipse", f"eclipse distribution {_LICENSE}"),
    ("cpl-1.0", "common", f"common public {_LICENSE}"),
    ("cpal-1.0", "attribution", f"common public attribution {_LICENSE}"),
    ("ipl-1.0", "ibm", f"ibm public {_LICENSE}"),
    ("cddl", "distribution", f"common development and distribution {_LICENSE}"),
    ("eupl", "european", f"european union public {_LICENSE}"),
    ("afl", "academic", f"academic free {_LICENSE}"),
    ("osl", "software", f"open software {_LICENSE}"),
    ("artistic", "perl", f"perl artistic {_LICENSE}"),
    ("bsl-1.0", "boost", f"boost software {_LICENSE}"),
    ("psf-2.0", "python psf", f"(?:python software foundation|psf) {_LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("openssl", "openssl ssleay", f"(?:openssl|ssleay) {_LICENSE}"),
    ("oldap", "openldap", f"openldap public {_LICENSE}"),
    ("ncsa", "ncsa", f"ncsa open source {_LICENSE}"),
    ("nasa-1.3", "nasa", "nasa open source agreement"),
    ("ms-pl", "microsoft", f"microsoft public {_LICENSE}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {_LICENSE}"),
    ("upl-1.0", "permissive", f"universal permissive {_LICENSE}"),
    ("blueoak-1.0.0", "oak", f"blue oak model {_LICENSE}"),
    ("qpl-1.0", "q", f"q public {_LICENSE}"),
    ("rpl", "reciprocal", f"reciprocal public {_LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat {_LICENSE}"),
    ("vim", "vim", f"vim {_LICENSE}"),
    ("w3c", "w3c", f"w3c software (?:and document )?(?:notice and )?{_LICENSE}"),
    ("sspl-1.0", "server", f"server side public {_LICENSE}"),
    ("polyform-noncommercial", "polyform", "polyform noncommercial"),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
    ("openrail", "openrail responsible", f"openrail|responsible ai {_LICENSE}"),
    ("unlicense", "unlicense", "the unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("ofl", "font", f"open font {_LICENSE}"),
    ("lppl", "latex", f"latex project public {_LICENSE}"),
    ("odbl-1.0", "database odbl", f"open database {_LICENSE}|odbl"),
    ("odc-by-1.0", "commons", f"open data commons attribution {_LICENSE}"),
    ("pddl-1.0", "dedication", f"public domain dedication and {_LICENSE}"),
    ("ogl", "government", f"open government {_LICENSE}"),
    ("opl", "publication", f"open publication {_LICENSE}"),
    ("lal", "art", f"free art {_LICENSE}|licence art libre"),
    ("cc0-1.0", "cc0 commons", "cc0|creative commons zero"),
]

_PHRASE_PATTERNS = [
    ("mit", "license", "mit license"),
    ("apache", "license", "apache license"),
    ("gpl", "license", "general public license"),
]

_NOTICE_PATTERNS = [
    ("all-rights-reserved", "reserved", "all rights reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous droits r(?:é|e)serv(?:é|e)s"),
    (
        "all-rights-reserved",
        "reservados",
        "todos (?:los derechos|os direitos) reservados",
    ),
    ("all-rights-reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    (
        "proprietary",
        "prohibited",
        r"unauthori[sz]ed (?:copying|reproduction)(?: \S+){0,10}? prohibited",
    ),
    ("proprietary", "reproduced", r"no part of this \S+ may be reproduced"),
    (
        "proprietary",
        "rewritten",
        "may not be published broadcast rewritten or redistributed",
    ),
    ("proprietary", "agreement", f"end user {_LICENSE} agreement"),
    ("non-commercial", "commercial noncommercial", f"for {_NC} (?:use|purposes) only"),
    ("non-commercial", "personal", "for personal use only"),
    (
        "no-mining",
        "mining",
        "text and data mining (?:is prohibited|rights are reserved)",
    ),
    (
        "public-domain",
        "domain",
        "(?:released|dedicated|placed) (?:in|into|to) the public domain",
    ),
    (
        "public-domain",
        "domain",
        "this (?:work|file|code|software) is in the public domain",
    ),
    ("cc", "commons", f"creative commons {_LICENSE}"),
    ("cc", "reserved", "some rights reserved"),
]

# Maps each Creative Commons short code to the pattern for its full name.
_CC_KINDS = {
    "by-nc-nd": f"{_CC} {_NC} {_ND}",
    "by-nc-sa": f"{_CC} {_NC} {_SA}",
    "by-nc": f"{_CC} {_NC}",
    "by-nd": f"{_CC} {_ND}",
    "by-sa": f"{_CC} {_SA}",
    "by": _CC,
}
_CC_VERSIONS = "4.0", "3.0", "2.5", "2.0", "1.0"


def _identifier_to_words(identifier: str) -> str:
    return identifier.replace("-", " ").replace(".", " ")


def _build_creative_commons_rules() -> list[LicenseRule]:
    rules = []
    for code, full_name in _CC_KINDS.items():
        name_pattern = f"(?:cc {_identifier_to_words(code)}|{full_name})"
        for version in _CC_VERSIONS:
            label = f"cc-{code}-{version}"
            version_words = _identifier_to_words(version)
            url_pattern = f"creativecommons org licenses {_identifier_to_words(code)} {version_words}"
            rules.append(
                LicenseRule(label, "creativecommons", url_pattern, Evidence.LINK)
            )
            rules.append(
                LicenseRule(
                    label,
                    "cc commons",
                    f"{name_pattern} {version_words}",
                    Evidence.VERSION,
                )
            )
        rules.append(
            LicenseRule(f"cc-{code}", "cc commons", name_pattern, Evidence.NAME)
        )
    return rules


def _build_all_rules() -> tuple[LicenseRule, ...]:
    patterns_by_evidence = {
        Evidence.WORDING: _LICENSE_TEXT_PATTERNS,
        Evidence.LINK: _URL_PATTERNS,
        Evidence.VERSION: _VERSION_PATTERNS,
        Evidence.NAME: _NAME_PATTERNS,
        Evidence.PHRASE: _PHRASE_PATTERNS,
        Evidence.NOTICE: _NOTICE_PATTERNS,
    }
    rules = [
        LicenseRule(*entry, evidence)
        for evidence, entries in patterns_by_evidence.items()
        for entry in entries
    ]
    rules += _build_creative_commons_rules()
    spdx_tag_rules = [
        LicenseRule(
            label,
            "spdx",
            f"spdx license identifier {_identifier_to_words(label)}",
            Evidence.TAG,
        )
        for label in dict.fromkeys(
            rule.label for rule in rules if rule.evidence > Evidence.NOTICE
        )
    ]
    return (*spdx_tag_rules, *rules)


LICENSE_RULES = _build_all_rules()
