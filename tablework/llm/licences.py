"""Licence scan: texts and lines that are a known licence, however they are typed.

Letter case, punctuation, copyright lines and spellings are normalised, and the digest of the whole result is
joined with the digests of known licences. Licence texts are looked up among whole documents, notices among
lines as well.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Parts of words that licences spell in more than one way, with the form to which they are brought.
SPELLINGS = {
    "licenc": "licens", "organis": "organiz", "merchantib": "merchantab", "noninfring": "non infring", "sub licens": "sublicens",
    "https": "http", " v2": " version 2", " v3": " version 3", " lgpl ": " gnu lesser general public license ", " gpl ": " gnu general public license ",
    "copyright owner ": "copyright holder ", "copyright owners ": "copyright holder ", "copyright holders ": "copyright holder ",
}

#: What follows the word copyright where it belongs to a sentence, not to the name of an owner.
NOT_OWNERS = (
    "also|and|are|disclaimers?|doctrines|holders?|if|in|including|interest|laws?|license|like|line|more|notices?|on|or|owners?|ownership|patent|"
    "permission|resulting|rights|statements?|the (software|library|program)|then|those|to|treaty")

#: Short notices by SPDX identifier.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0", "SPDX-License-Identifier: Apache-2.0", "This work is licensed under the Apache License, Version 2.0"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License", "SPDX-License-Identifier: MIT", "This work is licensed under the MIT License"],
    "GPL-3.0-only": ["This work is licensed under the GNU General Public License, version 3", "Licensed under the GNU General Public License, version 3", "SPDX-License-Identifier: GPL-3.0-only"],
    "GPL-2.0-only": ["This work is licensed under the GNU General Public License, version 2", "Licensed under the GNU General Public License, version 2", "SPDX-License-Identifier: GPL-2.0-only"],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License", "Released under the BSD 3-Clause License", "SPDX-License-Identifier: BSD-3-Clause"],
    "MPL-2.0": ["Licensed under the Mozilla Public License, version 2.0", "SPDX-License-Identifier: MPL-2.0"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC0-1.0": ["Licensed under CC0 1.0", "SPDX-License-Identifier: CC0-1.0"],
}

#: Whole licence texts by SPDX identifier.
TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use,
copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall
be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND,
EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN
AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
THE SOFTWARE.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE
AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO
EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM
LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION
WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    "0BSD": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES
OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR
ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS
ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    "Zlib": """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable
for any damages arising from the use of this software. Permission is granted to anyone to use this software for any purpose, including
commercial applications, and to alter it and redistribute it freely, subject to the following restrictions: 1. The origin of this
software must not be misrepresented; you must not claim that you wrote the original software. If you use this software in a product, an
acknowledgment in the product documentation would be appreciated but is not required. 2. Altered source versions must be plainly marked
as such, and must not be misrepresented as being the original software. 3. This notice may not be removed or altered from any source
distribution.""",
} | {path.stem: path.read_text(encoding="utf-8") for path in sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))}


def _spelled(text: Column, spellings: dict[str, str] = SPELLINGS) -> Column:
    for found, usual in spellings.items():
        text = F.replace(text, F.lit(found), F.lit(usual))
    return text


#: How a line begins that names an owner.
OWNER = rf"(copyright( (?!({NOT_OWNERS})( |$))|$)|c [0-9]{{4}})"


def _plain(text: Column) -> Column:
    """A text in lower case, without punctuation and in one spelling."""
    text = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n]+", " ")
    # with spaces around each line, its first and last words are found like others
    return _spelled(F.concat(F.lit(" "), F.replace(text, F.lit("\n"), F.lit(" \n ")), F.lit(" ")))


def _without_owners(plain: Column) -> Column:
    """The text without what follows the name of an owner in its paragraph, as names can take several lines."""
    return F.array_join(F.transform(
        F.split(plain, r"\n *\n"), lambda x: F.regexp_replace(x, rf"(?ms)^ *{OWNER}.*\z", "")), "\n")


def canonical_lines(text: Column) -> Column:
    """The lines of a text in lower case, without punctuation and in one spelling; copyright lines and titles are empty."""
    return _lines(_plain(text))


def _lines(text: Column) -> Column:
    owner = rf"^({OWNER}|all rights reserved$)"
    title = r"^(the )?(mit|isc|zlib|bsd zero clause|bsd [23] clause( \w+ or \w+)?) license( \w+)?$"
    return F.transform(
        F.transform(F.split(text, "\n"), lambda x: F.trim(x)), lambda x: F.when(x.rlike(owner) | x.rlike(title), "").otherwise(x))


def _whole(lines: Column) -> Column:
    # spellings of several words can have been divided by a line break
    return _spelled(F.array_join(F.filter(lines, lambda x: x != ""), " "), {k: v for k, v in SPELLINGS.items() if " " in k.strip()})


def _forms(text: str) -> set[str]:
    """A licence text as it is, without the numbers of its conditions, and without the advice that follows its terms."""
    terms = re.match(r"(?s).*?END OF TERMS AND CONDITIONS", text)
    return {text, re.sub(r"(?<!\S)[1-9]\. (?=[A-Z])", "", text) if len(text) < 3000 else text} | ({terms[0], terms[0].removesuffix("END OF TERMS AND CONDITIONS")} if terms else set())


def known_licences(spark: SparkSession, texts: dict[str, str] = TEXTS, notices: dict[str, list[str]] = NOTICES) -> DataFrame:
    """``digest``, ``licence`` and ``kind`` (``text`` or ``notice``) of the known licences, one row each."""
    rows = [(k, "text", form) for k, t in texts.items() for form in sorted(_forms(t))] + [(k, "notice", t) for k, found in notices.items() for t in found]
    entries = lambda names, rows: F.array(*(F.struct(*(F.lit(x).alias(n) for n, x in zip(names, row))) for row in rows))
    one = spark.range(1)
    bodies = one.select(F.explode(entries(("licence", "kind", "body"), rows)).alias("entry")).select("entry.*")
    # digests are made here, so that the plans of scans don't carry all texts
    made = bodies.select(F.sha2(_whole(canonical_lines(F.col("body"))), 256).alias("digest"), "licence", "kind").collect()
    known = {r.digest: tuple(r) for r in reversed(made)}
    return one.select(F.explode(entries(("digest", "licence", "kind"), known.values())).alias("entry")).select("entry.*")


def scan_licences(docs: DataFrame, known: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Where documents are, or hold, a known licence.

    The name of an owner may take several lines, if an empty line follows.

    One row for each find: the key, ``line`` (from 1; 0 if the whole text is the licence), ``licence`` and ``kind``.
    ``known`` must be small enough for every executor, as lists of licences are. A null or empty text has no
    finds; repeated rows are each reported.
    """
    plain = docs.where(F.col(text).isNotNull()).select(F.col(key).alias("key"), _plain(F.col(text)).alias("plain"))
    short = F.when(F.col("plain").rlike(rf"(?m)^ *{OWNER}"), _whole(_lines(_without_owners(F.col("plain")))))
    lines = plain.select("key", _lines(F.col("plain")).alias("lines"), short.alias("short"))
    whole = F.array_distinct(F.array_compact(F.array(_whole(F.col("lines")), F.col("short"))))
    # a text of one line is reported as a whole only
    units = F.concat(
        F.transform(whole, lambda x: F.struct(F.lit(0).alias("line"), x.alias("unit"))),
        F.when(F.size("lines") > 1, F.transform("lines", lambda x, i: F.struct((i + 1).alias("line"), x.alias("unit")))).otherwise(F.array()))
    found = (
        lines.select("key", F.inline(units)).where("unit != ''")
        .select("key", "line", F.sha2("unit", 256).alias("digest")).join(F.broadcast(known), "digest")
    )
    return found.select(F.col("key").alias(key), "line", "licence", "kind")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences and licence notices in all documents."""
    return scan_licences(spark.read.parquet(f"{data_dir}/documents.parquet"), known_licences(spark))
