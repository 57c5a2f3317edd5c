"""Find texts that are a known licence, by the digest of a canonical form.

Copies of a licence differ in case, punctuation, line breaks, the copyright line
and a few spellings.  With those evened out, equal licences are equal texts.
"""

from __future__ import annotations

import re
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.batches import text_or_empty

#: Spellings that licence matching treats as the same, without punctuation: as found, as kept.
SAME_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "behaviour": "behavior",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "fulfil ": "fulfill ",
    "licence": "license",
    "merchantibility": "merchantability",
    "noncommercial": "non commercial",
    "organisation": "organization",
    "per cent": "percent",
    "recognised": "recognized",
    "sub license": "sublicense",
    "whilst": "while",
    "wilful": "willful",
}

#: A line that only names the copyright holder, and the words that often follow it.  "(c)" alone may also number a clause.
_COPYRIGHT_LINE = (r"(?m)^[^\p{L}\p{N}\n]*(?:copyright[ \t]*(?:\(c\)|©|[0-9]{4}|[<\[{])|©|\(c\)[ \t]*(?:[0-9]{4}|[<\[{]))[^\n]*$"
                   r"|^[^\p{L}\p{N}\n]*all rights reserved[^\p{L}\p{N}\n]*$")

_NO_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. """
_NO_WARRANTY_ISC = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
_BSD_START = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in
the documentation and/or other materials provided with the distribution.
"""
_BSD_END = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING,
BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL
THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)
HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

#: Published licence texts by their SPDX identifier.
KNOWN_LICENSES = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify,
merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to
do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
""" + _NO_WARRANTY + """IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER
IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
THE SOFTWARE.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.
""" + _NO_WARRANTY_ISC,
    "0BSD": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.\n"
            + _NO_WARRANTY_ISC,
    "BSD-2-Clause": _BSD_START + _BSD_END,
    "BSD-3-Clause": _BSD_START + """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission.
""" + _BSD_END,
    "Zlib": """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for
any damages arising from the use of this software.
Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and
redistribute it freely, subject to the following restrictions:
1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If you use this
software in a product, an acknowledgment in the product documentation would be appreciated but is not required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.
3. This notice may not be removed or altered from any source distribution.""",
    "Apache-2.0 notice": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing
permissions and limitations under the License.""",
}

#: Whole licence files as published.  The GNU texts do not say whether later versions may be used, so their names do not either.
LICENSE_FILES = {f.name.removesuffix(".txt"): f.read_text(encoding="utf-8")
                 for f in (resources.files("tripflow.llm") / "license_texts").iterdir() if f.name.endswith(".txt")}
KNOWN_LICENSES = LICENSE_FILES | KNOWN_LICENSES

#: The publisher's address in GNU licences, and what other printings have there; some have it on the copyright line.
_ADDRESS = re.compile(r"51 Franklin St(?:reet)?, Fifth Floor, Boston,? MA\s+02110-1301,?\s+USA")
_ADDRESSES = ("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "51 Franklin St, Fifth Floor, Boston, MA 02110-1301 USA",
              "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA", "59 Temple Place - Suite 330, Boston, MA 02111-1307, USA",
              "675 Mass Ave, Cambridge, MA 02139, USA", "https://fsf.org/", "")

#: Lines that licence files have above the copyright line, each also found with "The" before it.
TITLES = {
    "MIT": ["MIT License", "MIT License (MIT)", "MIT", "Expat License", "MIT/Expat License", "MIT (Expat) License"],
    "ISC": ["ISC License", "ISC License (ISC)", "ISC License (ISCL)", "ISC"],
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD", "Zero-Clause BSD License", "BSD Zero Clause License (0BSD)",
             "Zero-Clause BSD (0BSD)", "BSD 0-Clause License", "0BSD License", "0BSD"],
    "BSD-2-Clause": ["BSD 2-Clause License", 'BSD 2-Clause "Simplified" License', "2-Clause BSD License", "Simplified BSD License",
                     "FreeBSD License", "BSD License", "BSD-2-Clause"],
    "BSD-3-Clause": ["BSD 3-Clause License", 'BSD 3-Clause "New" or "Revised" License', "3-Clause BSD License", "New BSD License",
                     "Modified BSD License", "Revised BSD License", "BSD License", "BSD-3-Clause"],
    "Zlib": ["zlib License", "zlib/libpng License", "zlib License (Zlib)", "zlib"],
    "Apache-2.0 notice": ["Apache License 2.0", "Apache License, Version 2.0"],
}


def canonical_words(text: str | Column) -> Column:
    """A lower-case text without punctuation, line breaks and differences of spelling."""
    plain = F.regexp_replace(text, r"https?://", "")
    # Hyphens and apostrophes inside words vanish; every other sign separates words.
    plain = F.regexp_replace(plain, r"(?<=\p{L})['’‐‑-](?=\p{L})", "")
    plain = F.concat(F.lit(" "), F.regexp_replace(plain, r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    for found, kept in SAME_SPELLINGS.items():
        plain = F.replace(plain, F.lit(found), F.lit(kept))
    return F.trim(F.regexp_replace(plain, r" {2,}", " "))


def _printings(text: str) -> set[str]:
    """A licence file as it is also found: without the advice after its terms, or with another address of its publisher."""
    terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
    found = {text, terms, terms + end, text.removeprefix("Creative Commons Legal Code"), text.replace("licenses/why-not", "philosophy/why-not")}
    return found | {_ADDRESS.sub(address, t) for t in found for address in _ADDRESSES}


def known_licenses(spark: SparkSession) -> DataFrame:
    """The packaged licences with and without their usual titles and in other printings, as ``license_id`` and ``text``."""
    titled = [(name, f"{the}{title}\n{KNOWN_LICENSES[name]}") for name, titles in TITLES.items() for title in titles for the in ("", "The ")]
    printed = [(name, t) for name, text in LICENSE_FILES.items() for t in _printings(text)]
    return spark.createDataFrame([*KNOWN_LICENSES.items(), *titled, *printed], "license_id string, text string")


def _digests(rows: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id``, the digest without copyright lines, and where there are such lines, ``noticed_sha256`` with them."""
    digest = lambda text: F.when((words := canonical_words(text)) != "", F.sha2(words, 256))
    rows = rows.select(F.col(id_col).alias("id"), F.regexp_replace(F.lower(text_or_empty(text_col)), r"\r\n?", "\n").alias("whole"))
    rows = rows.select("id", "whole", F.regexp_replace("whole", _COPYRIGHT_LINE, "").alias("bare"))
    return rows.select("id", digest("bare").alias("canonical_sha256"),
                       F.when(F.col("whole") != F.col("bare"), digest("whole")).alias("noticed_sha256"))


def find_licenses(docs: DataFrame, licenses: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id of every row, its ``canonical_sha256``, and the ``license_id`` that its whole text is, or null.

    ``licenses`` has ``license_id`` and ``text``; of several licences with one
    canonical form the smallest id is given.  A text is also looked up with its
    copyright lines: a licence that has its own notice, broken into other lines,
    would otherwise lose other words than the known text.  Only digests are
    joined, so a text of any length costs a few bytes.  Null texts, and texts or
    licences without a word, match nothing.  Repeated rows and null ids are
    treated like any other row, and other columns are not returned.
    """
    known = _digests(licenses, "license_id", "text").select(
        "id", F.explode(F.array("canonical_sha256", "noticed_sha256")).alias("digest")).dropna().groupBy("digest").agg(F.min("id").alias("found"))
    rows = _digests(docs, id_col, text_col)
    for column, found in (("canonical_sha256", "license_id"), ("noticed_sha256", "noticed_id")):
        rows = rows.join(known.select(F.col("digest").alias(column), F.col("found").alias(found)), column, "left")
    return rows.select(F.col("id").alias(id_col), "canonical_sha256", F.coalesce("license_id", "noticed_id").alias("license_id"))
