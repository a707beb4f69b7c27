"""Signatures that tell which licence a text names or quotes.

Patterns are written over normalised words: lower case, one space between words, so
``Apache License, Version 2.0`` reads ``apache license version 2 0``. Rules are ordered; the
earlier of two rules wins where one match lies inside the other.
"""

from __future__ import annotations

import re
from dataclasses import dataclass


@dataclass(frozen=True)
class Licence:
    """A licence family: its label, its spoken names, its versions and its short names."""

    label: str
    names: tuple[str, ...]
    versions: tuple[str, ...] = ()
    tags: tuple[str, ...] = ()


@dataclass(frozen=True)
class Rule:
    """A signature. ``keyword`` is a word of every match and is looked for first; ``form`` ranks it."""

    label: str
    form: str
    keyword: bytes
    pattern: re.Pattern[bytes]
    base: bool = False


#: How sure a match of each form is, strongest first. A form wins over all that follow it.
FORMS = {"text": 1.0, "tag": 1.0, "notice": 0.9, "address": 0.8, "version": 0.7, "name": 0.5}

#: Phrases that are always reported, wherever their words stand side by side.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

LICENCES = (
    Licence("gpl", ("gnu general public license", "gnu gpl", "gpl"), ("1.0", "2.0", "3.0"), ("gpl",)),
    Licence("lgpl", ("gnu lesser general public license", "gnu library general public license", "gnu lgpl", "lgpl"), ("2.0", "2.1", "3.0"), ("lgpl",)),
    Licence("agpl", ("gnu affero general public license", "affero general public license", "gnu agpl", "agpl"), ("1.0", "3.0"), ("agpl",)),
    Licence("gfdl", ("gnu free documentation license", "gfdl"), ("1.1", "1.2", "1.3"), ("gfdl",)),
    Licence("apache", ("apache license", "apache software license"), ("1.0", "1.1", "2.0"), ("apache",)),
    Licence("mit", ("mit license", "expat license", "x11 license"), (), ("mit", "x11")),
    Licence("mit-0", ("mit no attribution license",), (), ("mit 0",)),
    Licence("bsd", ("bsd license", "berkeley software distribution license"), (), ()),
    Licence("bsd-2-clause", ("bsd 2 clause license", "2 clause bsd license", "simplified bsd license", "freebsd license"), (), ("bsd 2 clause",)),
    Licence("bsd-3-clause", ("bsd 3 clause license", "3 clause bsd license", "new bsd license", "modified bsd license"), (), ("bsd 3 clause",)),
    Licence("bsd-4-clause", ("bsd 4 clause license", "4 clause bsd license", "original bsd license"), (), ("bsd 4 clause",)),
    Licence("0bsd", ("zero clause bsd license", "bsd zero clause license"), (), ("0bsd",)),
    Licence("isc", ("isc license",), (), ("isc",)),
    Licence("mpl", ("mozilla public license", "mpl"), ("1.0", "1.1", "2.0"), ("mpl",)),
    Licence("epl", ("eclipse public license", "epl"), ("1.0", "2.0"), ("epl",)),
    Licence("cpl", ("common public license",), ("1.0",), ("cpl",)),
    Licence("cddl", ("common development and distribution license", "cddl"), ("1.0", "1.1"), ("cddl",)),
    Licence("eupl", ("european union public licen[cs]e", "eupl"), ("1.0", "1.1", "1.2"), ("eupl",)),
    Licence("cecill", ("cecill license", "cecill"), ("1.0", "2.0", "2.1"), ("cecill",)),
    Licence("artistic", ("artistic license", "perl artistic license"), ("1.0", "2.0"), ("artistic",)),
    Licence("afl", ("academic free license",), ("1.1", "2.0", "2.1", "3.0"), ("afl",)),
    Licence("osl", ("open software license",), ("1.0", "2.0", "2.1", "3.0"), ("osl",)),
    Licence("bsl", ("boost software license",), ("1.0",), ("bsl",)),
    Licence("busl", ("business source license",), ("1.1",), ("busl",)),
    Licence("sspl", ("server side public license", "sspl"), ("1.0",), ("sspl",)),
    Licence("zlib", ("zlib license", "zlib libpng license"), (), ("zlib",)),
    Licence("libpng", ("libpng license",), ("2.0",), ("libpng",)),
    Licence("unlicense", ("the unlicense",), (), ("unlicense",)),
    Licence("wtfpl", ("wtfpl",), ("2.0",), ("wtfpl",)),
    Licence("ms-pl", ("microsoft public license",), (), ("ms pl",)),
    Licence("ms-rl", ("microsoft reciprocal license",), (), ("ms rl",)),
    Licence("openssl", ("openssl license",), (), ("openssl",)),
    Licence("php", ("php license",), ("3.0", "3.01"), ("php",)),
    Licence("python", ("python software foundation license", "psf license"), ("2.0",), ("psf", "python")),
    Licence("ruby", ("ruby license",), (), ("ruby",)),
    Licence("postgresql", ("postgresql license",), (), ("postgresql",)),
    Licence("ncsa", ("ncsa open source license",), (), ("ncsa",)),
    Licence("upl", ("universal permissive license",), ("1.0",), ("upl",)),
    Licence("ofl", ("sil open font license", "open font license"), ("1.0", "1.1"), ("ofl",)),
    Licence("odbl", ("open database license", "odbl"), ("1.0",), ("odbl",)),
    Licence("odc-by", ("open data commons attribution license",), ("1.0",), ("odc by",)),
    Licence("pddl", ("public domain dedication and license",), ("1.0",), ("pddl",)),
    Licence("cc0", ("cc0", "creative commons zero"), ("1.0",), ("cc0",)),
    *(
        Licence(
            "cc-" + "-".join(parts),
            ("cc " + " ".join(parts), "creative commons " + " ".join(words) + "(?: license)?"),
            ("1.0", "2.0", "2.5", "3.0", "4.0"),
            ("cc " + " ".join(parts),),
        )
        for parts, words in (
            (("by",), ("attribution",)),
            (("by", "sa"), ("attribution", "share ?alike")),
            (("by", "nd"), ("attribution", "no ?deriv(?:ative)?s")),
            (("by", "nc"), ("attribution", "non ?commercial")),
            (("by", "nc", "sa"), ("attribution", "non ?commercial", "share ?alike")),
            (("by", "nc", "nd"), ("attribution", "non ?commercial", "no ?deriv(?:ative)?s")),
        )
    ),
)

#: Sentences of the licences themselves: label, pattern.
SENTENCES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("isc", "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "neither the names? of .{1,200}? may be used to endorse or promote products derived from this software"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "this library is free software you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license"),
    ("gpl", "everyone is permitted to copy and distribute verbatim copies of this license document"),
    ("apache-2.0", "you may not use this file except in compliance with the license"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("zlib", "this software is provided as is without any express or implied warranty in no event will the authors be held liable"),
    ("bsl-1.0", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("proprietary", "all rights reserved"),
    ("proprietary", "confidential and proprietary"),
    ("public-domain", "(?:placed|released|dedicated|is) (?:in|into|to) the public domain"),
)

#: Addresses of licence texts, as words: label, address.
ADDRESSES = (
    ("gpl-2.0", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3.0", "gnu org licenses gpl 3 0"),
    ("gpl", "gnu org licenses gpl"),
    ("lgpl", "gnu org licenses lgpl"),
    ("agpl", "gnu org licenses agpl"),
    ("apache-2.0", "apache org licenses license 2 0"),
    ("mpl-2.0", "mozilla org mpl 2 0"),
    ("cc0-1.0", "creativecommons org publicdomain zero 1 0"),
    ("mit", "opensource org licenses? mit"),
    ("bsd", "opensource org licenses? bsd(?: license)?"),
)
#: Words that texts about other things hold too; no rule is tried for one of these alone if it has another.
COMMON_WORDS = {"license", "licenses", "public", "general", "software", "version", "free", "identifier", "creative", "org"}
CREATIVE_COMMONS = tuple(x for x in LICENCES if x.label.startswith("cc-"))
GRANT = "(?:licensed|released|distributed|available|published|provided|covered) (?:under|by) (?:the )?(?:terms of )?(?:the )?"


def _version(number: str) -> str:
    """``2.0`` as it is spoken: version 2, v2, 2 0."""
    major, minor = number.split(".")
    return f"(?: version| v)? v?{major}" + (f"(?: {minor})?" if minor == "0" else f" {minor}")


def _keyword(pattern: str) -> str:
    """The most telling word that every match of ``pattern`` contains whole."""
    plain = re.sub(r"\((?:[^()]|\([^()]*\))*\)\??|\[[^\]]*\]|.[?*+]", "\n", pattern)
    whole = [w for w in plain.split(" ") if "\n" not in w]
    return max(whole, key=lambda w: (w not in COMMON_WORDS, len(w)))


def _rule(label: str, form: str, pattern: str, core: str | None = None, base: bool = False) -> Rule:
    """``core`` is the part of ``pattern`` that holds the keyword; by default, all of it."""
    whole = re.compile(f"(?<= )(?:{pattern})(?= )".encode())
    return Rule(label, form, _keyword(core or pattern).encode(), whole, base)


def signature_rules() -> tuple[Rule, ...]:
    """All rules in order of precedence: quoted texts, tags, notices, addresses, names."""
    rules = [_rule(label, "text", pattern) for label, pattern in SENTENCES]
    for x in LICENCES:
        for tag in x.tags:
            for v in x.versions:
                rules.append(_rule(f"{x.label}-{v}", "tag", f"license identifier {tag}{_version(v)}(?: only| or later)?", tag))
            rules.append(_rule(x.label, "tag", f"license identifier {tag}", tag))
    rules += [_rule(label, "address", address) for label, address in ADDRESSES]
    for x in CREATIVE_COMMONS:
        for v in x.versions:
            path = " ".join(x.label.split("-")[1:] + v.split("."))
            rules.append(_rule(f"{x.label}-{v}", "address", f"creativecommons org licenses {path}"))
    for x in LICENCES:
        for name in x.names:
            for v in x.versions:
                rules.append(_rule(f"{x.label}-{v}", "notice", f"{GRANT}{name}{_version(v)}", name))
                rules.append(_rule(f"{x.label}-{v}", "version", f"{name}{_version(v)}", name))
            rules.append(_rule(x.label, "notice", f"{GRANT}{name}", name))
            rules.append(_rule(x.label, "name", name))
    rules.sort(key=lambda r: list(FORMS).index(r.form))
    return tuple(_rule(label, "name", phrase, base=True) for phrase, label in BASE_PHRASES.items()) + tuple(rules)
