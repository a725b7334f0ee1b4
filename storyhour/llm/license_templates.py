"""Default templates for licence scanning.

The templates are the licences' public names, notices and grant clauses, written in SPDX licence
template markup. Matching ignores case and punctuation.
"""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A licence template and the ``label`` for its matches.

    ``kind`` is "name", "notice" or "grant".
    """

    label: str
    kind: str
    markup: str


def _optional(markup: str) -> str:
    return f"<<beginOptional>>{markup}<<endOptional>>"


def _var(name: str, match: str = ".+") -> str:
    return f'<<var;name="{name}";match="{match}">>'


def _build_cc_templates(code: str, terms: str) -> list[Template]:
    version = _optional(_var("version", "1.0|2.0|2.5|3.0|4.0"))
    return [
        Template(f"cc-{code}", "notice", f"CC {code} {version}"),
        Template(f"cc-{code}", "notice", f"Creative Commons {terms} {version}"),
    ]


def _build_gnu_template(code: str, title: str, version: str) -> Template:
    short_version = version.removesuffix(".0")
    publisher = _optional(
        f"as published by the Free Software Foundation, {_optional('either')}"
    )
    version_var = _var(
        "version",
        f"version {version}|version {short_version}|v{version}|v{short_version}",
    )
    or_later = _optional(f"or {_optional('(at your option)')} any later version")
    terms = f"{publisher} {version_var} {_optional('of the License')} {or_later}"
    return Template(
        f"{code}-{version}", "notice", f"GNU {title} Public License {terms}"
    )


_SOFTWARE = _var("software", "software|materials|work")
_BULLET = _optional(_var("bullet", "1|2|3|a|b|c|i|ii|iii"))
_BSD_GRANT = f"""
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: {_BULLET} Redistributions of source code must
    retain the above copyright notice, this list of conditions and the following disclaimer.
    {_BULLET} Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_BSD_NO_ENDORSEMENT = f"""
    {_BULLET} Neither the name of {_var("holder")} nor the names of {_optional("its")} contributors
    may be used to endorse or promote products derived from this software without specific prior
    written permission."""
_MIT_GRANT = f"""
    Permission is hereby granted, free of charge, to any person obtaining a copy of
    {_var("subject")} to deal in the {_SOFTWARE} without restriction, including without limitation
    the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of
    the {_SOFTWARE}, and to permit persons to whom the {_SOFTWARE} {_var("verb", "is|are")}
    furnished to do so, subject to the following conditions: The above copyright notice and this
    permission notice {_optional("(including the next paragraph)")} shall be included in all copies
    or substantial portions of the {_SOFTWARE}."""
_ISC_GRANT = f"""
    Permission to use, copy, modify, and {_optional("or")} distribute this software for any purpose
    with or without fee is hereby granted, provided that the above copyright notice and this
    permission notice appear in all copies."""
_VERSION_TWO = _var("version", "version 2.0|version 2|v. 2.0|v2.0|v2|2.0")

TEMPLATES = (
    Template("gpl", "name", "GNU General Public License"),
    Template("apache", "name", "Apache License"),
    Template("cc-by", "name", "CC BY"),
    Template("mit", "name", "MIT License"),
    Template(
        "apache-2.0",
        "notice",
        f"Apache {_optional('Software')} License, {_VERSION_TWO}",
    ),
    Template("mpl-2.0", "notice", f"Mozilla Public License, {_VERSION_TWO}"),
    Template(
        "mit",
        "notice",
        f"{_var('verb', 'licensed|released|distributed')} under"
        f" {_optional('the terms of')} the MIT {_var('license', 'license|licence')}",
    ),
    _build_gnu_template("gpl", "General", "2.0"),
    _build_gnu_template("gpl", "General", "3.0"),
    _build_gnu_template("lgpl", "Lesser General", "2.1"),
    _build_gnu_template("lgpl", "Lesser General", "3.0"),
    _build_gnu_template("agpl", "Affero General", "3.0"),
    *_build_cc_templates("by", "Attribution"),
    *_build_cc_templates("by-sa", "Attribution-ShareAlike"),
    *_build_cc_templates("by-nd", "Attribution-NoDerivatives"),
    *_build_cc_templates("by-nc", "Attribution-NonCommercial"),
    *_build_cc_templates("by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
    *_build_cc_templates("by-nc-nd", "Attribution-NonCommercial-NoDerivatives"),
    Template("cc0-1.0", "notice", f"CC0 1.0 {_optional('Universal')}"),
    Template("all-rights-reserved", "notice", "All rights reserved."),
    Template("mit", "grant", _MIT_GRANT),
    Template("isc", "grant", _ISC_GRANT),
    Template("bsd", "grant", _BSD_GRANT),
    Template("bsd-3-clause", "grant", _BSD_GRANT + _BSD_NO_ENDORSEMENT),
    Template(
        "unlicense", "grant", "unencumbered software released into the public domain"
    ),
)
