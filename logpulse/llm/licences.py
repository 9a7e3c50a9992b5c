"""Recognise licence texts by the digest of a canonical form.

Case, punctuation, line breaks, copyright lines and equivalent spellings don't
change a licence, so they are normalised away before a text is hashed.  A whole
text, and each of its lines, is then looked up among the digests of known
licences with an equi-join.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logpulse.llm.tokens import NO_ID, evaluate_once
from logpulse.session import checkpoint_root

#: Spellings that mean the same in a licence, British or hyphenated to the usual form.
SPELLINGS = {
    "acknowledgement": "acknowledgment", "authorisation": "authorization", "authorised": "authorized",
    "copyright owner": "copyright holder", "favour": "favor", "fulfilment": "fulfillment", "judgement": "judgment",
    "labour": "labor", "licence": "license", "merchantibility": "merchantability", "non commercial": "noncommercial",
    "organisation": "organization", "per cent": "percent", "programme": "program", "recognise": "recognize",
    "sub license": "sublicense", "utilisation": "utilization", "whilst": "while",
}

MIT_TERMS = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC_TERMS = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

#: Licence texts and the usual one-line notices, by text; the value is the SPDX identifier.
KNOWN: dict[str, str] = {
    MIT_TERMS: "MIT",
    "MIT License\n" + MIT_TERMS: "MIT",
    "The MIT License (MIT)\n" + MIT_TERMS: "MIT",
    ISC_TERMS: "ISC",
    "ISC License\n" + ISC_TERMS: "ISC",
    "Released under the MIT License.": "MIT",
    "Licensed under the MIT License.": "MIT",
    "This project is licensed under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under the Apache License, Version 2.0 (the \"License\");": "Apache-2.0",
    "SPDX-License-Identifier: MIT": "MIT",
    "SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0-only",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "Licensed under CC BY 4.0.": "CC-BY-4.0",
    "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA-4.0",
}


#: Every known text has one of these, in any spelling.
SIGNS = ["licen", "permission", "copyright"]
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~‘’“”\t\r\f\v"


def _line(line: Column) -> Column:
    """A plain line with single blanks; empty for a copyright line."""
    plain = F.array_join(F.array_remove(F.split(line, " "), ""), " ")
    return F.when(plain.rlike(r"^(copyright |©)(.*\d{4}|c )|^all rights reserved$"), "").otherwise(plain)


def _digest(canonical: Column) -> Column:
    """SHA-256, with equal spellings in texts that may be about a licence."""
    spelled = reduce(lambda t, x: F.replace(t, F.lit(x[0]), F.lit(x[1])), SPELLINGS.items(), canonical)
    about = reduce(Column.__or__, [F.contains(canonical, F.lit(x)) for x in SIGNS])
    return F.when(canonical != "", F.sha2(F.when(about, spelled).otherwise(canonical), 256))


def _digests(df: DataFrame, text: str) -> DataFrame:
    """Add ``digest`` of the whole text and ``_line_digests``."""
    plain = F.translate(F.lower(F.coalesce(text, F.lit(""))), PUNCTUATION, " " * len(PUNCTUATION))
    df = evaluate_once(df, _lines=F.array_remove(F.transform(F.split(plain, "\n"), _line), ""))
    return evaluate_once(df, digest=_digest(F.array_join("_lines", " ")), _line_digests=F.transform("_lines", _digest)).drop("_lines")


def scan_licences(documents: DataFrame, known: Mapping[str, str] | None = None) -> DataFrame:
    """One row per row of ``documents``: ``doc_id, digest, licence, notices``.

    ``digest`` is the SHA-256 of the canonical text, null if nothing is left
    of it; ``licence`` the identifier of the licence that the whole text is,
    or null; ``notices`` the sorted identifiers of those that single lines are.
    ``known`` maps licence texts to identifiers.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    known = known or KNOWN
    texts = spark.range(1).select(F.explode(F.create_map(*[F.lit(x) for pair in known.items() for x in pair])).alias("text", "name"))
    table = _digests(texts, "text").select(F.col("digest").alias("unit"), "name").dropDuplicates(["unit"])

    rows = _digests(documents.select("doc_id", F.coalesce("doc_id", F.lit(NO_ID)).alias("_id"), F.xxhash64("text").alias("_key"), "text"), "text").drop("text").checkpoint()
    units = rows.select("_id", "_key", F.explode(F.array_union(F.array("digest"), "_line_digests")).alias("unit"), (F.col("unit") == F.col("digest")).alias("whole"))
    # The table of known licences is part of the program, so it may be broadcast.
    found = units.join(F.broadcast(table), "unit").groupBy("_id", "_key").agg(
        F.max(F.when(F.col("whole"), F.col("name"))).alias("licence"), F.sort_array(F.collect_set("name")).alias("notices"))
    return rows.join(found, ["_id", "_key"], "left").select(
        "doc_id", "digest", "licence", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))
