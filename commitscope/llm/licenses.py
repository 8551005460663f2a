"""License and copyright notices in texts, by ordered signature rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commitscope.llm.common import ALNUM_SEPARATORS, ascii_lower, stored, with_summary, words

# Phrases whose every place counts, with their labels.
PHRASES = (("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved"))

# One family a line: label; keyword that a text must hold; name as a pattern over
# lower-case words with single spaces; its versions.
FAMILIES = """
apache; apache; apache(?: software)? license; 1 0|1 1|2 0
gpl; gnu; gnu(?: general public license| gpl); 1 0|1|2 0|2|3 0|3
gpl; gpl; gpl ?; 1|2|3
lgpl; lesser; (?:gnu )?lesser general public license; 2 0|2 1|3 0|3
lgpl; lgpl; lgpl ?; 2 0|2 1|3 0|3
agpl; affero; (?:gnu )?affero general public license; 1 0|3 0|3
agpl; agpl; agpl ?; 1 0|3 0|3
gfdl; documentation; (?:gnu )?free documentation license; 1 1|1 2|1 3
mpl; mozilla; mozilla public license; 1 0|1 1|2 0
epl; eclipse; eclipse public license; 1 0|2 0
eupl; european; european union public licen[cs]e; 1 0|1 1|1 2
cddl; distribution; common development and distribution license; 1 0|1 1
cpl; common; common public license; 0 5|1 0
artistic; artistic; artistic license; 1 0|2 0
academic; academic; academic free license; 1 1|1 2|2 0|2 1|3 0
osl; open; open software license; 1 0|1 1|2 0|2 1|3 0
boost; boost; boost software license; 1 0
python; python; python software foundation license; 2
php; php; php license; 3 0|3 01
zlib; zlib; zlib(?: libpng)? license; 1 0
odbl; database; open database license; 1 0
ofl; font; (?:sil )?open font license; 1 0|1 1
cc0; cc0; cc0; 1 0
cc-by; creative; creative commons attribution; 1 0|2 0|2 5|3 0|4 0
cc-by; cc; cc by; 1 0|2 0|2 5|3 0|4 0
cc-by-sa; creative; creative commons attribution share ?alike; 1 0|2 0|2 5|3 0|4 0
cc-by-sa; cc; cc by sa; 1 0|2 0|2 5|3 0|4 0
cc-by-nc; creative; creative commons attribution non ?commercial; 1 0|2 0|2 5|3 0|4 0
cc-by-nc; cc; cc by nc; 1 0|2 0|2 5|3 0|4 0
cc-by-nd; creative; creative commons attribution no ?deriv(?:ative)?s?; 1 0|2 0|2 5|3 0|4 0
cc-by-nd; cc; cc by nd; 1 0|2 0|2 5|3 0|4 0
cc-by-nc-sa; cc; cc by nc sa; 1 0|2 0|2 5|3 0|4 0
cc-by-nc-nd; cc; cc by nc nd; 1 0|2 0|2 5|3 0|4 0
bsd; bsd; bsd(?: license)?; 2 clause|3 clause|4 clause|0 clause
"""
# Notices without versions: label; keyword; pattern.
NOTICES = """
mit; mit; (?:the )?mit license
isc; isc; (?:the )?isc license
wtfpl; wtfpl; wtfpl
unlicense; unlicense; (?:the )?unlicense
beerware; beerware; beerware(?: license)?
mit; permission; permission is hereby granted free of charge to any person obtaining a copy
isc; permission; permission to use copy modify and or distribute this software for any purpose
bsd; redistribution; redistribution and use in source and binary forms with or without modification are permitted
gpl; redistribute; you can redistribute it and or modify it under the terms of the gnu general public license
public-domain; public; (?:released|placed|dedicated)(?: in)?(?: to)? the public domain
public-domain; public; this (?:work|file|text) is in the public domain
copyright; copyright; copyright (?:c )?(?:19|20)\\d\\d(?: (?:19|20)\\d\\d)?
copyright; copyright; copyright (?:c )?by
reserved; rights; (?:all|some|no) rights reserved
reserved; reproduction; reproduction (?:in whole or in part )?(?:is )?(?:strictly )?(?:prohibited|forbidden)
reserved; permission; may not be (?:reproduced|copied|distributed) without (?:prior |written |express )*permission
proprietary; confidential; proprietary and confidential
proprietary; proprietary; proprietary (?:license|software|information)
apache; apache; apache(?: version| v)? 2 0(?! (?:\\d+|x|https?|httpd|web|servers?|modules?) )
gpl; gpl2; gpl2
gpl; gpl3; gpl3
lgpl; lgpl2; lgpl2(?: 1)?
lgpl; lgpl21; lgpl21
lgpl; lgpl3; lgpl3
agpl; agpl3; agpl3
mpl; mpl2; mpl2
apache; apache; apache v2(?: 0)?
apache; apachev2; apachev2(?: 0)?
mit; spdx; spdx licen[cs]e identifier x11
python; spdx; spdx licen[cs]e identifier (?:python|psf) 2 0
php; spdx; spdx licen[cs]e identifier php 3 01?
ruby; spdx; spdx licen[cs]e identifier ruby
postgresql; spdx; spdx licen[cs]e identifier postgresql
cc-by; creativecommons; creativecommons org licenses by \\d \\d
cc-by-sa; creativecommons; creativecommons org licenses by sa \\d \\d
cc-by-nc; creativecommons; creativecommons org licenses by nc \\d \\d
cc-by-nd; creativecommons; creativecommons org licenses by nd \\d \\d
cc-by-nc-sa; creativecommons; creativecommons org licenses by nc sa \\d \\d
cc-by-nc-nd; creativecommons; creativecommons org licenses by nc nd \\d \\d
cc0; creativecommons; creativecommons org publicdomain zero 1 0
public-domain; creativecommons; creativecommons org publicdomain mark 1 0
cc-by; creative; under a creative commons attribution(?: \\d \\d)?(?: international| unported| generic)? license
cc0; universal; cc0 1 0 universal
apache; apache; (?:https? )?(?:www )?apache org licenses license 2 0
gpl; gnu; (?:https? )?(?:www )?gnu org licenses(?: old licenses)? gpl(?: \\d \\d)?(?: (?:html|txt))?
lgpl; gnu; (?:https? )?(?:www )?gnu org licenses(?: old licenses)? lgpl(?: \\d \\d)?(?: (?:html|txt))?
agpl; gnu; (?:https? )?(?:www )?gnu org licenses agpl(?: \\d \\d)?(?: (?:html|txt))?
gfdl; gnu; (?:https? )?(?:www )?gnu org licenses fdl(?: \\d \\d)?(?: (?:html|txt))?
mit; opensource; opensource org licenses? mit(?: license)?(?: (?:php|html))?
bsd; opensource; opensource org licenses? bsd(?: \\d clause| license)?(?: (?:php|html))?
isc; opensource; opensource org licenses? isc(?: license)?(?: (?:php|html|txt))?
mpl; mozilla; mozilla org mpl(?: \\d \\d)?
epl; eclipse; eclipse org legal epl v\\d0(?: html)?
boost; boost; boost org license 1 0 txt
ofl; sil; scripts sil org ofl
unlicense; unlicense; unlicense org
mit; warranty; the software is provided as is without warranty of any kind express or implied
mit; portions; the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software
bsd; endorse; may be used to endorse or promote products derived from this software without specific prior written permission
bsd; redistributions; redistributions of source code must retain the above copyright notice
bsd; redistributions; redistributions in binary form must reproduce the above copyright notice
bsd; advertising; all advertising materials mentioning features or use of this software must display the following acknowledge?ment
apache; compliance; you may not use this file except in compliance with the license
gpl; foundation; gnu general public license as published by the free software foundation
lgpl; foundation; gnu (?:lesser|library) general public license as published by the free software foundation
agpl; foundation; gnu affero general public license as published by the free software foundation
gpl; gplv2; gplv2(?: only| or later)
gpl; gplv3; gplv3(?: only| or later)
mpl; mozilla; this source code form is subject to the terms of the mozilla public license
epl; eclipse; this program and the accompanying materials are made available under the terms of the eclipse public license
gfdl; documentation; permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license
unlicense; unencumbered; this is free and unencumbered software released into the public domain
wtfpl; fuck; do what the fuck you want to public license
beerware; beer; you can buy me a beer in return
zlib; misrepresented; the origin of this software must not be misrepresented
zlib; altered; altered source versions must be plainly marked as such
boost; boost; distributed under the boost software license
ofl; font; this font software is licensed under the sil open font license
isc; hereby; permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
postgresql; postgresql; postgresql licen[cs]e
ruby; ruby; (?:the )?ruby licen[cs]e
vim; vim; (?:the )?vim licen[cs]e
curl; curl; (?:the )?curl licen[cs]e
openssl; openssl; (?:the )?openssl licen[cs]e
perl; perl; (?:under the )?same terms as perl(?: \\d)?(?: itself)?
ms-pl; microsoft; microsoft public licen[cs]e
ms-rl; microsoft; microsoft reciprocal licen[cs]e
upl; universal; universal permissive licen[cs]e
ogl; government; open government licen[cs]e(?: v\\d(?: 0)?)?
sspl; server; server side public licen[cs]e
busl; business; business source licen[cs]e
elastic; elastic; elastic licen[cs]e(?: \\d 0)?
commons-clause; commons; commons clause(?: license condition)?
dual; dual; dual licen[cs]ed
cecill; cecill; cecill(?: (?:a|b|c))?(?: \\d \\d)?
public-domain; public; (?:is|are|now) in the public domain
public-domain; restrictions; no (?:known )?copyright restrictions
public-domain; waived; waived all copyright and related or neighboring rights
public-domain; disclaims; the author disclaims copyright to this source code
copyright; copyrighted; copyrighted (?:by|material|work)
copyright; trademarks; all (?:other )?trademarks are (?:the )?property of their respective owners
reserved; droits; tous droits réservés
reserved; rechte; alle rechte vorbehalten
reserved; derechos; todos los derechos reservados
reserved; diritti; tutti i diritti riservati
reserved; direitos; todos os direitos reservados
reserved; rechten; alle rechten voorbehouden
reserved; reproduced; no part of this (?:publication|book|work|document|website) may be reproduced
proprietary; confidential; this (?:document|message|file) is confidential
proprietary; trade; contains trade secrets
proprietary; agreement; end user licen[cs]e agreement
"""
# Short names, each its own keyword: label; name; versions with which it names the
# license by itself, apart or joined by a v.  Without one it needs a context.
SHORT_NAMES = """
apache; apache;
apache; asl; 2 0
mit; mit;
isc; isc;
bsd; bsd;
bsd; 0bsd;
zlib; zlib;
ncsa; ncsa;
artistic; artistic; 1 0|2 0
boost; bsl; 1 0
busl; busl; 1 1
sspl; sspl; 1|1 0
gpl; gpl; 1|1 0|2|2 0|3|3 0
lgpl; lgpl; 2|2 0|2 1|3|3 0
agpl; agpl; 1 0|3|3 0
gfdl; gfdl; 1 1|1 2|1 3
mpl; mpl; 1 0|1 1|2|2 0
epl; epl; 1|1 0|2|2 0
eupl; eupl; 1 0|1 1|1 2
cddl; cddl; 1 0|1 1
cpl; cpl; 1 0
academic; afl; 1 1|1 2|2 0|2 1|3 0
osl; osl; 1 0|1 1|2 0|2 1|3 0
odbl; odbl; 1 0
ofl; ofl; 1 0|1 1
wtfpl; wtfpl;
unlicense; unlicense;
"""
# Contexts in which a short name means its license: priority; keyword, if not the name; pattern.
CONTEXTS = (
    (3, "spdx", r"spdx licen[cs]e identifier {name}(?: \d(?= )){{0,2}}"),
    (2, "spdx", r"(?:or|and) {name}(?: \d(?= )){{0,2}}"),
    (3, "", r"(?:licen[cs]ed|released|distributed|published|available) under (?:the )?(?:terms of )?(?:the )?{name}(?:(?: version| v)? \d(?= )(?: \d(?= ))?)?"),
    (2, "", r"licen[cs]e {name}(?: \d(?= )){{0,2}}"),
    (2, "", r"{name} licen[cs]ed"),
)
# How a license is named, the surest way first.  A detection inside one that is as
# sure, or surer, counts as part of it.
FRAMES = (
    (3, r"(?:licen[cs]ed|released|distributed|published|available) under (?:the )?(?:terms of )?(?:the )?{name}(?: license)?(?: version| v)? {version}"),
    (3, r"(?:licen[cs]ed|released|distributed|published|available) under (?:the )?(?:terms of )?(?:the )?{name}"),
    (2, r"{name}(?: license)?(?: version| v)? {version}"),
    (1, r"{name}"),
)
SURENESS = {1: 0.5, 2: 0.8, 3: 1.0}
START, END = "\x01", "\x02"


def rules() -> list[tuple[str, str, str, int]]:
    """All signature rules as (label, keyword, pattern, priority): each family in each frame and version, notices, and short names."""
    found = {}
    for line in FAMILIES.strip().splitlines():
        label, keyword, name, versions = (x.strip(" ") for x in line.split("; "))
        for priority, frame in FRAMES:
            for version in versions.split("|") if "{version}" in frame else [""]:
                found[frame.format(name=name, version=version)] = (label, keyword, priority)
    for line in NOTICES.strip().splitlines():
        label, keyword, pattern = line.split("; ")
        found[pattern] = (label, keyword, 2)
    for line in SHORT_NAMES.strip().splitlines():
        label, name, versions = (x.strip(" ") for x in line.split(";"))
        for priority, keyword, context in CONTEXTS:
            found[context.format(name=name)] = (label, keyword or name, priority)
        for version in filter(None, versions.split("|")):
            joined = f"{name}v{version}"
            found[joined] = (label, joined.split()[0], 2)
            found[f"{name} (?:version |v ?)?{version}"] = (label, name, 2)
    return [(label, keyword, pattern, priority) for pattern, (label, keyword, priority) in found.items()]


def _any_of(keywords: set[str]) -> str:
    """A pattern for the keywords that tells them apart by their first letter, so most words fail at once."""
    first = {k[0] for k in keywords}
    return "|".join(f"{c}(?:{'|'.join(sorted(k[1:] for k in keywords if k[0] == c))})" for c in sorted(first))


def _places(pattern: Column) -> Column:
    """Structs (start, end) of a pattern's matches in ``line``, in words from 0, end exclusive."""
    marked = F.split(F.regexp_replace("line", F.concat(F.lit("(?<= )(?:"), pattern, F.lit(")(?= )")), F.lit(f"{START}$0{END}")), " ")

    def at(mark: str, found, move: int) -> Column:
        numbered = F.transform(marked, lambda w, i: F.when(found(w, mark), i + move))
        return F.filter(numbered, lambda i: i.isNotNull())

    return F.arrays_zip(at(START, Column.startswith, -1).alias("start"), at(END, Column.endswith, 0).alias("end"))


def detections(lines: DataFrame, signatures: list[tuple[str, str, str, int]] | None = None) -> DataFrame:
    """(doc_id, label, priority, start, end) of all signature matches, those inside others left out.

    ``lines`` has doc_id and the text as lower-case words with single spaces, one at
    each end too.  Only rules whose keyword is among a text's words are tried.  A
    match inside another one of the same or a higher priority is dropped.
    """
    signatures = signatures or rules()
    keywords = _any_of({s[1] for s in signatures})
    table = F.broadcast(lines.sparkSession.createDataFrame(signatures, "label string, keyword string, pattern string, priority int"))
    found = F.array_distinct(F.regexp_extract_all("line", F.lit(f"(?<= )({keywords})(?= )"), F.lit(1)))
    matches = stored(
        lines.select("doc_id", "line", F.explode(found).alias("keyword"))
        .join(table, "keyword")
        .where(F.expr("line rlike concat('(?<= )(?:', pattern, ')(?= )')"))
        .select("doc_id", "label", "priority", F.inline(_places(F.col("pattern"))))
        .distinct(),
        "license-matches",
    )
    return _outermost(matches)


def _outermost(matches: DataFrame) -> DataFrame:
    """The matches that lie in no other of the same or a higher priority.

    Sorted by start, longest first, a match lies in an earlier one exactly if one of
    those ends no sooner.
    """
    before = Window.partitionBy("doc_id").orderBy("start", F.desc("end"), F.desc("priority"), "label").rowsBetween(Window.unboundedPreceding, -1)
    furthest = {p: F.coalesce(F.max(F.when(F.col("priority") >= p, F.col("end"))).over(before), F.lit(-1)) for p in SURENESS}
    inside = F.lit(False)
    for p, end in furthest.items():
        inside = inside | ((F.col("priority") == p) & (end >= F.col("end")))
    return matches.withColumn("inside", inside).where("not inside").drop("inside")


def license_report(documents: DataFrame) -> DataFrame:
    """The license notices of every document.

    Columns: doc_id, n_words, n_base (places of the ``PHRASES``), first_word and
    last_word (the smallest and largest of their starts, words from 0, else null),
    base_labels (the phrases' labels), labels (with those of the signature rules;
    distinct, sorted, joined by commas), score (how sure the surest notice is; 0
    without any).  Null and empty texts have no words.  Rows that repeat a doc_id
    count as one document.
    """
    found = words(ascii_lower(F.col("text")), ALNUM_SEPARATORS)
    keywords = _any_of({s[1] for s in rules()} | {p.split()[0] for p, _ in PHRASES})
    line = F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" "))
    counted = documents.select("doc_id", found.alias("words")).select("doc_id", F.size("words").cast("long").alias("n_words"), line.alias("line"))
    counted = stored(counted.withColumn("line", F.when(F.col("line").rlike(f"(?<= )(?:{keywords})(?= )"), F.col("line"))), "keyword-texts")
    lines = counted.where("line is not null").select("doc_id", "line")
    base = (
        lines.select("doc_id", F.inline(F.array(*(F.struct(F.lit(label).alias("label"), _places(F.lit(phrase)).alias("places")) for phrase, label in PHRASES))))
        .select("doc_id", "label", F.inline("places"))
        .distinct()
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_base"), F.min("start").cast("long").alias("first_word"), F.max("start").cast("long").alias("last_word"), F.collect_set("label").alias("base"))
    )
    sure = F.element_at(F.create_map(*(F.lit(x) for pair in SURENESS.items() for x in pair)), F.max("priority"))
    more = detections(lines).groupBy("doc_id").agg(F.collect_set("label").alias("more"), sure.alias("sure"))
    report = with_summary(with_summary(counted.drop("line"), base, "doc_id"), more, "doc_id")
    none = F.array().cast("array<string>")
    base_labels = F.coalesce("base", none)
    return report.select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        F.array_join(F.array_sort(base_labels), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base_labels, F.coalesce("more", none))), ",").alias("labels"),
        F.greatest(F.coalesce("sure", F.lit(0.0)), F.when(F.col("n_base") > 0, 1.0).otherwise(0.0)).alias("score"),
    )
