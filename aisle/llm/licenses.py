"""Licences named or quoted in documents, recognised from their sentences."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Names by which notices call a licence. All texts here are in lower case, with one space for anything but a-z and 0-9.
NAMES = {
    "MIT": ["mit license", "mit", "expat license"],
    "Apache-2.0": ["apache license version 2 0", "apache license version 2 0 the license", "apache license 2 0", "apache 2 0 license", "apache 2 0"],
    "BSD-2-Clause": ["bsd 2 clause license", "2 clause bsd license", "simplified bsd license"],
    "BSD-3-Clause": ["bsd 3 clause license", "3 clause bsd license", "new bsd license", "modified bsd license"],
    "GPL-2.0-only": ["gnu general public license version 2", "gnu general public license v2", "gnu gpl version 2", "gpl v2", "gplv2"],
    "GPL-3.0-only": ["gnu general public license version 3", "gnu general public license v3", "gnu gpl version 3", "gpl v3", "gplv3"],
    "LGPL-2.1-only": ["gnu lesser general public license version 2 1", "gnu lesser general public license v2 1", "lgpl v2 1", "lgplv2 1"],
    "LGPL-3.0-only": ["gnu lesser general public license version 3", "gnu lesser general public license v3", "lgpl v3", "lgplv3"],
    "AGPL-3.0-only": ["gnu affero general public license version 3", "gnu affero general public license v3", "agpl v3", "agplv3"],
    "MPL-2.0": ["mozilla public license version 2 0", "mozilla public license 2 0", "mpl 2 0"],
    "ISC": ["isc license"],
    "Unlicense": ["unlicense"],
    "CC0-1.0": ["cc0 1 0 universal", "cc0 1 0", "creative commons zero v1 0 universal"],
    "CC-BY-4.0": ["cc by 4 0", "creative commons attribution 4 0 international license"],
    "CC-BY-SA-4.0": ["cc by sa 4 0", "creative commons attribution sharealike 4 0 international license"],
    "CC-BY-NC-4.0": ["cc by nc 4 0", "creative commons attribution noncommercial 4 0 international license"],
}
_UNDER = r"^(?:.* )?(?:licensed|released|distributed|published|provided|available|covered) (?:under|by) (?:the )?(?:terms of )?(?:the )?(?=\S)"

# The licences of the free software foundation: how their notices go on, by name and version.
_GNU = {("gnu general", "2"): "GPL-2.0-or-later", ("gnu general", "3"): "GPL-3.0-or-later", ("gnu lesser general", "2 1"): "LGPL-2.1-or-later",
        ("gnu lesser general", "3"): "LGPL-3.0-or-later", ("gnu affero general", "3"): "AGPL-3.0-or-later"}

_TERMS = "you can redistribute it and or modify it under the terms of the {} public license as published by the free software foundation"
_LATER = "either version {} of the license or at your option any later version"

# Sentences of licence texts. Sentences end at ; and : too.
SENTENCES = {
    "mit-title": ["the mit license mit", "mit license", "the mit license"],
    "mit-grant": [
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation"
        " files the software to deal in the software without restriction including without limitation the rights to use copy modify"
        " merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is"
        " furnished to do so subject to the following conditions"],
    "mit-keep-notice": ["the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"],
    "as-is": ["the software is provided as is without warranty of any kind express or implied including but not limited to the"
              " warranties of merchantability fitness for a particular purpose and noninfringement"],
    "apache-comply": ["you may not use this file except in compliance with the license"],
    "apache-copy": ["you may obtain a copy of the license at http www apache org licenses license 2 0"],
    "gpl2-text": ["by contrast the gnu general public license is intended to guarantee your freedom to share and change free software to"
                  " make sure the software is free for all its users"],
    "gpl3-text": ["the gnu general public license is a free copyleft license for software and other kinds of works"],
    "lgpl3-text": ["this version of the gnu lesser general public license incorporates the terms and conditions of version 3 of the gnu"
                   " general public license supplemented by the additional permissions listed below"],
    "lgpl21-text": ["this license the lesser general public license applies to some specially designated software packages typically"
                    " libraries of the free software foundation and other authors who decide to use it"],
    "agpl3-text": ["the gnu affero general public license is a free copyleft license for software and other kinds of works specifically"
                   " designed to ensure cooperation with the community in the case of network server software"],
    "mpl-notice": ["this source code form is subject to the terms of the mozilla public license v"],
    "isc-grant": ["permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"
                  " provided that the above copyright notice and this permission notice appear in all copies",
                  "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted"
                  " provided that the above copyright notice and this permission notice appear in all copies"],
    "unlicense-text": ["this is free and unencumbered software released into the public domain"],
    "cc0-title": ["cc0 1 0 universal", "creative commons cc0 1 0 universal"],
    "bsd-grant": ["redistribution and use in source and binary forms with or without modification are permitted provided that the"
                  " following conditions are met"],
    "bsd-source": ["redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"],
    "bsd-binary": ["redistributions in binary form must reproduce the above copyright notice this list of conditions and the following"
                   " disclaimer in the documentation and or other materials provided with the distribution"],
    "bsd-names": ["neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products"
                  " derived from this software without specific prior written permission"],
} | {f"{name.lower()}-notice": [f"{_TERMS.format(kind)} {_LATER.format(version)}"] for (kind, version), name in _GNU.items()
} | {f"{kind} terms": [_TERMS.format(kind)] for kind, _ in _GNU  # some notices have a ; before the version
} | {f"later than {version}": [_LATER.format(version)] for _, version in _GNU
} | {f"under-{name.lower()}": [f"under {n}" for n in names] for name, names in NAMES.items()}

# Ordered sentences that state a licence. Rules that come first take their sentences first.
RULES = [
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("MIT", ["mit-grant", "mit-keep-notice", "as-is"]),
    ("Apache-2.0", ["under-apache-2.0", "apache-comply", "apache-copy"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("MIT", ["mit-grant", "as-is"]),
    ("MIT", ["mit-grant"]),
    ("MIT", ["mit-title"]),
    ("GPL-2.0-only", ["gpl2-text"]),
    ("GPL-3.0-only", ["gpl3-text"]),
    ("LGPL-2.1-only", ["lgpl21-text"]),
    ("LGPL-3.0-only", ["lgpl3-text"]),
    ("AGPL-3.0-only", ["agpl3-text"]),
    ("MPL-2.0", ["mpl-notice"]),
    ("ISC", ["isc-grant"]),
    ("Unlicense", ["unlicense-text"]),
    ("CC0-1.0", ["cc0-title"]),
    *((name, [f"{name.lower()}-notice"]) for name in _GNU.values()),
    *((name, [f"{kind} terms", f"later than {version}"]) for (kind, version), name in _GNU.items()),
    *((name, [f"under-{name.lower()}"]) for name in NAMES),
]

# A line break inside a sentence, with the comment mark that may start the next line.
_WRAPPED = r"(?<![.!?:;\s])[ \t]*\r?\n[ \t]*(?:(?:#|//|\*)[ \t]*)?(?=[a-z(]|[A-Z]{2})"
_SOME_WORD = "(?i)licen[cs]e|permission|software|redistrib|warranty|cc0"  # every known sentence has one of these
_SENTENCE_END = r"[.!?;:]+(?=\s)|[\r\n]+"  # known sentences end at ; and : too, so texts on one line are cut alike


def _literal_map(pairs: dict[str, str]) -> Column:
    return F.create_map(*map(F.lit, chain.from_iterable(pairs.items())))


def license_scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the licences that each whole text states.

    The text is cut into sentences and each normalised sentence is looked up among the
    known ones; notices such as "released under the terms of the MIT License" count from "under" on. Rules then match runs of the identifiers found, in the order of the
    text; other sentences in between don't matter, and longer rules come first.

    Returns one row for each row of ``docs``: ``id``, ``sentences`` (identifiers in
    order) and ``licenses`` (distinct, sorted). Both are empty for null and empty
    texts and texts without a known sentence.
    """
    known = _literal_map({text: name for name, texts in SENTENCES.items() for text in texts})
    plain = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), _WRAPPED, " ")
    pieces = F.filter(F.split(plain, _SENTENCE_END), lambda s: s.rlike(_SOME_WORD))  # spares normalising the rest

    def name(piece: Column) -> Column:
        sentence = F.trim(F.regexp_replace(F.lower(piece), "[^a-z0-9]+", " "))
        return F.coalesce(F.try_element_at(known, sentence), F.try_element_at(known, F.regexp_replace(sentence, _UNDER, "under ")))

    names = F.transform(pieces, name)
    rules = {" ".join(f"<{s}>" for s in steps): license_name for license_name, steps in reversed(RULES)}
    pattern = "|".join(" ".join(f"<{s}>" for s in steps) for _, steps in RULES)
    stated = F.regexp_extract_all(F.array_join(F.transform("sentences", lambda s: F.concat(F.lit("<"), s, F.lit(">"))), " "), F.lit(pattern), F.lit(0))
    return (docs.select(F.col(id_col).alias("id"), F.array_compact(names).alias("sentences"))
            .select("id", "sentences", F.array_sort(F.array_distinct(F.transform(stated, lambda s: F.element_at(_literal_map(rules), s)))).alias("licenses")))
