"""Recognise licences by the digest of their canonical text.

A text is made canonical by lower-casing it and dropping copyright lines, punctuation and
layout, with one spelling for words that are written in several ways. Its digest is then
joined with the digests of known licences and licence notices. A document is looked up as
a whole, and so is each of its lines.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spellings that mean the same in a licence, as patterns and what they become.
SPELLINGS = (
    ("licence", "license"), ("sub license", "sublicense"), ("non commercial", "noncommercial"), ("per cent", "percent"),
    ("copyright owner", "copyright holder"), ("merchantibility", "merchantability"), ("acknowledgement", "acknowledgment"),
    ("favour", "favor"), ("organisation", "organization"), ("https", "http"),
)
COPYRIGHT_LINE = r"(?im)^[^\p{L}\p{N}©(\n\r\x{85}\x{2028}\x{2029}]*+(?:copyright\s*(?:\(c\)|©|\d{4})|\(c\)\s|©|all rights reserved).*$"

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
_BSD_START = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_THIRD = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""
_BSD_WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT
LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF
THE POSSIBILITY OF SUCH DAMAGE."""

# Whole licence texts by their public short names, and the titles they are printed with.
TEXTS = {
    "MIT": (_MIT_GRANT, ("", "MIT License", "The MIT License", "The MIT License (MIT)")),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.\n" + _ISC_WARRANTY,
        ("", "ISC License", "The ISC License"),
    ),
    "0BSD": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.\n"
        + _ISC_WARRANTY,
        ("", "BSD Zero Clause License", "Zero-Clause BSD"),
    ),
    "BSD-2-Clause": (f"{_BSD_START}\n{_BSD_WARRANTY}", ("", "BSD 2-Clause License", "The 2-Clause BSD License")),
    "BSD-3-Clause": (f"{_BSD_START}\n{_BSD_THIRD}\n{_BSD_WARRANTY}", ("", "BSD 3-Clause License", "The 3-Clause BSD License")),
}
# Canonical digests of long licence texts: whole, without the advice after the terms, and with Apache's notice filled in.
# They depend on the canonical form and must be computed anew when it changes.
DIGESTS = {
    "Apache-2.0": (
        "84ed161685d232dab5187a7a7101279668d583e8fcead2d41433e4fd4a1dbe68",
        "0b8c1a9e0ec99ab3b27e123e667fe4843df4dd7e6c667ccdc634dd6878c5dd6c",
        "67e6c9864a42fc797b7f0244a9e5402dbe5d51fd1cbfdbca4f454f8892ab077d",
        "4580e5390400d27df89edd0617548ac0e66eaa029f6e07cf98aac9cd100b3a37",
    ),
    "GPL-1.0": (
        "8f586b09c093668e2db772bdcfc1d5dc0b03e0e862fccbff035e1bf134e9b224",
        "6375a768fd262bf5281905a9585411d2d0fb4ea15cb08cfcba49f73fedb82abc",
        "89f75ffda938e788be38679f9f83e317c2a03398fccf03ee60505d44d1bf9f70",
    ),
    "GPL-2.0": (
        "efe73660e5476cf0368fc0fc143f624ff9d1b73c4484b14a9969dd20c5786821",
        "e1270b653c300290e7c039142bccb8776f9b5d14e8a05bc4e87dc7d1614a3b34",
        "6d332dc4c3c5293a73c6c9da402f9bbc970b3bb1eb472f577e00580573469808",
    ),
    "GPL-3.0": (
        "eaab5d82fdcca441d83a1913bbf07e4de3a739e190578c0bffde24f84e93bb2a",
        "ac6b52d57c0104e687039148f7b8e370e04c9bb5705bb786f8ef814eb65e8636",
        "092a7f3b82e6c22949b46388bca99e725b6e756f1c2b1e3f575447fbd44b6191",
    ),
    "LGPL-2.0": (
        "61af4dcea4e412e8ccfb8877fd2762bd6d962f8d42a9fa2c06cf7b4613f2c908",
        "504542bce5421b0f5a7e63ddb55443ccb300b27a65ba6bfc1370fed16a3af260",
        "430627da7218a92ab4a6d75d5140cdb70ee750be7a53f913299b37e0d1b0eea2",
    ),
    "LGPL-2.1": (
        "4d55922bdeafabde164d75448bbfb0b474bf952bbb541325364010900acd9891",
        "48d2010e70a815a564f914b0c7c1e80d7a6843793348fed3684c957112fe0aa4",
        "bf2f0c6bf1c47b3b1e3cbedeefecddd1e7db21d1919858d45c2f918efaf426df",
    ),
    "LGPL-3.0": (
        "aae2b222477171fb64e298e7965e768a9a6f85320646b266c94399ac029d42be",
    ),
    "MPL-1.1": (
        "fcb579371133afd771fed87cd5d8c6dc5648746c9945d4adf08ec5c79aba5c61",
    ),
    "MPL-2.0": (
        "9e79a7d513376f6fa1500e4df4f6276c6e7e61c5c3e28dcdb1acee24033acc56",
    ),
    "CC0-1.0": (
        "96bdc7f63190fb4bd1ae584b890300ed7517d858b34c945642a3b9b2f1612a5f",
    ),
    "GFDL-1.2": (
        "15f6a8d360ffdecc988c29279c00f23e20de17f14f2a06572ab0d41de6e98b7b",
    ),
    "GFDL-1.3": (
        "2d36daeff2ad303badb6dee8149748be25e22974dd468e1e8a55cf40f16fc01d",
    ),
    "Artistic-1.0-Perl": (
        "e963bc30f4d3c45f45030c34409ee37315564625649c1394e32bb5ddd99e01b2",
    ),
}
# One-line notices: each opening with each name of a licence.
OPENINGS = ("Licensed under", "Released under", "Distributed under", "This work is licensed under", "This software is licensed under")
NAMES = {
    "MIT": ("the MIT License",),
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache License 2.0"),
    "GPL-2.0": ("the GNU General Public License, version 2", "the GPL v2"),
    "GPL-3.0": ("the GNU General Public License, version 3", "the GPL v3"),
    "MPL-2.0": ("the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0"),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "CC-BY-4.0": ("CC BY 4.0",),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0",),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0",),
    "CC0-1.0": ("CC0 1.0",),
}


def canonical_digest(text: Column) -> Column:
    """SHA-256 of a text's canonical form."""
    plain = F.regexp_replace(F.lower(F.regexp_replace(text, COPYRIGHT_LINE, " ")), r"[^\p{L}\p{N}]+", " ")
    for other, usual in SPELLINGS:
        plain = F.replace(plain, F.lit(other), F.lit(usual))
    return F.sha2(F.trim(plain), 256)


def known_licences(like: DataFrame) -> DataFrame:
    """``digest, licence`` of the built-in licence texts and notices; a few hundred rows at most."""
    rows = [(f"{title}\n{text}", name) for name, (text, titles) in TEXTS.items() for title in titles]
    rows += [(f"{opening} {called}.", name) for name, names in NAMES.items() for opening, called in product(OPENINGS, names)]
    known = like.sparkSession.createDataFrame(rows, "text string, licence string")
    long = like.sparkSession.createDataFrame([(d, name) for name, digests in DIGESTS.items() for d in digests], "digest string, licence string")
    return known.select(canonical_digest(F.col("text")).alias("digest"), "licence").unionByName(long).distinct()


def find_licences(documents: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """``doc_id, digest, licence, line_licences, n_licence_lines`` for each document.

    ``licence`` is the one that the whole text is, else null; ``line_licences`` are those
    that lines of it are. A null text counts as empty, which is no licence. Rows that repeat
    an id are reported once. ``known`` must be small: it is sent to every executor.
    """
    known = known_licences(documents) if known is None else known
    text = F.coalesce("text", F.lit(""))
    lines = F.transform(F.filter(F.split(text, "\n"), lambda t: t.rlike(r"\p{L}")), lambda t: F.struct(F.lit(False).alias("whole"), t.alias("text")))
    return (
        documents.select("doc_id", F.explode(F.concat(F.array(F.struct(F.lit(True).alias("whole"), text.alias("text"))), lines)).alias("unit"))
        .select("doc_id", "unit.whole", canonical_digest(F.col("unit.text")).alias("digest"))
        .join(F.broadcast(known), "digest", "left")
        .where("whole or licence is not null")
        .groupBy("doc_id")
        .agg(
            F.max(F.when(F.col("whole"), F.col("digest"))).alias("digest"),
            F.max(F.when(F.col("whole"), F.col("licence"))).alias("licence"),
            F.array_sort(F.collect_set(F.when(~F.col("whole"), F.col("licence")))).alias("line_licences"),
            F.count(F.when(~F.col("whole"), 1)).alias("n_licence_lines"),
        )
    )
