"""Licence texts and notices in a corpus, found by the digest of their canonical form.

A text is brought into a form that does not depend on layout: copyright lines are dropped, letters
made small, equivalent spellings made one, and punctuation and white space turned into single
spaces. The digest of what is left is looked up among those of known licences. Both a document as a
whole and each of its lines are looked up, so a notice at the end of other text is found too.
"""

from __future__ import annotations

import re
from hashlib import sha256
from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A line that names who holds the copyright since when, unlike the conditions that speak of copyright, or reserves all rights.
_COPYRIGHT = (
    r"(?im)^[^a-z\n]*(?:(?:copyright[^a-z\n]*(?:\(c\)|©|\d{4}|yyyy\])|\(c\)|©)[^\n]*|all rights reserved[^a-z\n]*)$"
)
#: Spellings that are treated as the same, applied in this order to lower-case text.
EQUIVALENT = (
    ("licence", "license"),
    ("licensor's", "licensors"),
    ("sub-license", "sublicense"),
    ("non-infringement", "noninfringement"),
    ("merchantibility", "merchantability"),
    ("copyright holder", "copyright owner"),
    ("https://", "http://"),
    ("&", " and "),
)

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted"""
_ISC_NOTICE = ", provided that the above copyright notice and this permission notice appear in all copies"
_ISC_WARRANTY = """.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_NAMES = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""
_BSD_WARRANTY = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_APACHE_LINE = 'Licensed under the Apache License, Version 2.0 (the "License");'
_APACHE_HEADER = f"""{_APACHE_LINE}
you may not use this file except in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""
_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""


def _full_texts() -> list[tuple[str, str]]:
    """The texts in the folder licenses, named by SPDX identifier, with and without what follows their terms."""
    found = []
    for file in sorted(files("pulseframe.llm").joinpath("licenses").iterdir(), key=lambda x: x.name):
        name, text = file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")
        terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
        found += [(name, text), (name, terms + end), (name, terms)]
    return found


#: Known texts by SPDX identifier: whole licences and the short notices that stand for one.
KNOWN: tuple[tuple[str, str], ...] = (
    ("MIT", _MIT),
    ("MIT", f"MIT License\n\n{_MIT}"),
    ("MIT", f"The MIT License (MIT)\n\n{_MIT}"),
    ("ISC", _ISC_GRANT + _ISC_NOTICE + _ISC_WARRANTY),
    ("ISC", f"ISC License\n\n{_ISC_GRANT}{_ISC_NOTICE}{_ISC_WARRANTY}"),
    ("0BSD", _ISC_GRANT + _ISC_WARRANTY),
    ("BSD-2-Clause", _BSD_GRANT + _BSD_WARRANTY),
    ("BSD-2-Clause", f"BSD 2-Clause License\n\n{_BSD_GRANT}{_BSD_WARRANTY}"),
    ("BSD-3-Clause", _BSD_GRANT + _BSD_NAMES + _BSD_WARRANTY),
    ("BSD-3-Clause", f"BSD 3-Clause License\n\n{_BSD_GRANT}{_BSD_NAMES}{_BSD_WARRANTY}"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-only"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("Apache-2.0", _APACHE_LINE),
    ("Apache-2.0", _APACHE_HEADER),
    ("MPL-2.0", _MPL_HEADER),
    *_full_texts(),
)


def canonical(text: Column) -> Column:
    text = F.lower(F.regexp_replace(text, _COPYRIGHT, " "))
    for spelling, same in EQUIVALENT:
        text = F.replace(text, F.lit(spelling), F.lit(same))
    return F.btrim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))


def canonical_text(text: str) -> str:
    """The same form of one string, for the texts in KNOWN."""
    text = re.sub(_COPYRIGHT, " ", text).lower()
    for spelling, same in EQUIVALENT:
        text = text.replace(spelling, same)
    return re.sub(r"[\W_]+", " ", text).strip()


def find_licenses(docs: DataFrame, known: tuple[tuple[str, str], ...] = KNOWN) -> DataFrame:
    """One row for each document and licence found: doc_id, license, whole_text and n_lines.

    `docs` needs doc_id and text; other columns are ignored. whole_text is true if the entire text
    is the licence, n_lines counts the lines that are one of its texts by themselves. Documents
    without a licence, and null or empty texts, give no row; rows that share an id are counted
    together.
    """
    digests = {sha256(canonical_text(text).encode()).hexdigest(): name for name, text in known}
    table = docs.sparkSession.createDataFrame(sorted(digests.items()), "digest string, license string")
    lines = F.transform(F.split("text", "\n"), lambda line: F.struct(F.lit(False).alias("whole"), line.alias("text")))
    texts = docs.select("doc_id", F.explode(F.concat(F.array(F.struct(F.lit(True).alias("whole"), F.col("text").cast("string").alias("text"))), lines)).alias("part"))
    return (
        texts.where(F.length("part.text") > 0)
        .select("doc_id", "part.whole", F.sha2(canonical(F.col("part.text")), 256).alias("digest"))
        .join(F.broadcast(table), "digest")
        .groupBy("doc_id", "license")
        .agg(F.bool_or("whole").alias("whole_text"), F.count_if(~F.col("whole")).alias("n_lines"))
    )
