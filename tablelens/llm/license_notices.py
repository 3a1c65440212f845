"""Templates for the standard text of common licenses and their notices."""

from __future__ import annotations

from collections.abc import Iterator

from tablelens.llm.license_templates import Template


def _optional(text: str) -> str:
    return f"<<beginOptional>>{text}<<endOptional>>"


def _one_of(*alternatives: str) -> str:
    return f'<<var;name="variant";match="{"|".join(alternatives)}">>'


_NAME = '<<var;name="name";match=".{1,20}">>'
_COPYRIGHT = _optional(f"Copyright {_NAME}")
_LIST_MARKER = _optional(_one_of("1", "2", "3", "a", "b", "c"))
_LICENSE = _one_of("License", "Licence")
_UNDER = f"under {_optional('the terms of')} {_one_of('the', 'a', 'an', '')}"

_MIT = f"""{_COPYRIGHT} Permission is hereby granted, free of charge, to any person obtaining a copy
of {_NAME} to deal in the Software without restriction, including without limitation the rights to
use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice {_optional("including the next paragraph")}
shall be included in all copies or substantial portions of the Software."""

_ISC = f"""{_COPYRIGHT} Permission to use, copy, modify, and{_optional("/or")} distribute this
software for any purpose with or without fee is hereby granted, provided that the above copyright
notice and this permission notice appear in all copies."""

_BSD = f"""{_COPYRIGHT} Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met: {_LIST_MARKER} Redistributions
of source code must retain the above copyright notice, this list of conditions and the following
disclaimer. {_LIST_MARKER} Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided
with the distribution."""

_NO_ENDORSEMENT = f"""{_LIST_MARKER} Neither the name of {_NAME} nor the names of its contributors may be
used to endorse or promote products derived from this software without specific prior written
permission."""

_APACHE_HEADER = (
    '(the "License"); you may not use this file except in compliance with the License.'
)

# Label, full name, short name and versions of each GNU license.
_GNU_LICENSES = (
    ("gpl", "General Public", "GPL", ("2", "3")),
    ("lgpl", f"{_one_of('Lesser', 'Library')} General Public", "LGPL", ("2.1", "3")),
    ("agpl", "Affero General Public", "AGPL", ("3",)),
)

# Creative Commons license conditions that apply in addition to attribution.
_CREATIVE_COMMONS_TERMS = {
    "nc": _one_of("NonCommercial", "Non-Commercial"),
    "sa": _one_of("ShareAlike", "Share Alike"),
    "nd": _one_of("NoDerivatives", "NoDerivs", "No Derivative Works"),
}


def standard_templates() -> list[Template]:
    """Return templates for the MIT, ISC, BSD, Apache, Mozilla, GNU and Creative Commons families."""
    return [Template(label, markup) for label, markup in _iter_notices()]


def _iter_notices() -> Iterator[tuple[str, str]]:
    yield "mit", _MIT
    yield "mit", f"{_UNDER} MIT {_LICENSE}"
    yield "isc", _ISC
    yield "isc", f"{_UNDER} ISC {_LICENSE}"
    yield "bsd-2-clause", f"{_BSD} This software is provided"
    yield "bsd-3-clause", f"{_BSD} {_NO_ENDORSEMENT}"
    for n in "23":
        yield f"bsd-{n}-clause", f"{_one_of(f'BSD {n}-Clause', f'{n}-Clause BSD')} License"
    yield "apache-2", f"Apache {_LICENSE} {_version_template('2')} {_optional(_APACHE_HEADER)}"
    yield "apache-2", f"{_UNDER} Apache {_version_template('2')} {_LICENSE}"
    yield "mpl-2", f"Mozilla Public {_LICENSE} {_version_template('2')}"
    yield "unlicense", "This is free and unencumbered software released into the public domain."

    published_by = _optional(
        f"as published by the Free Software Foundation {_optional('either')}"
    )
    for label, name, abbrev, versions in _GNU_LICENSES:
        for version in versions:
            yield f"{label}-{version}", f"GNU {name} {_LICENSE} {published_by} {_version_template(version)}"
            variants = _one_of(
                f"{abbrev}v{version}", f"{abbrev} v{version}", f"{abbrev} {version}"
            )
            yield f"{label}-{version}", f"{_UNDER} {_optional('GNU')} {variants}"
            yield f"{label}-{version}", f"SPDX-License-Identifier: {abbrev}-{version}"
    for label in (
        "mit",
        "isc",
        "bsd-2-clause",
        "bsd-3-clause",
        "apache-2",
        "mpl-2",
        "unlicense",
    ):
        yield label, f"SPDX-License-Identifier: {label}"

    suffix = _one_of("1.0", "2.0", "2.5", "3.0", "4.0", "License", "Licence")
    for terms in ((), ("sa",), ("nd",), ("nc",), ("nc", "sa"), ("nc", "nd")):
        label = "-".join(["cc", "by", *terms])
        term_names = " ".join(map(_CREATIVE_COMMONS_TERMS.get, terms))
        yield label, f"{label} {suffix}"
        yield label, f"Creative Commons Attribution {term_names} {suffix}"
    yield "cc0", f"CC0 {_one_of('1.0', 'License', 'Public Domain')}"


def _version_template(version: str) -> str:
    variants = _one_of(f"version {version}", f"v. {version}", f"v{version}", version)
    return f"{variants}{_optional('.0')}"
