"""Licences of files in a directory tree: notices matched to templates, and inheritance from directories.

Templates are short notices, the standard headers of source files, and whole licence texts. Each is compared, by
the cosine of TF-IDF vectors, with every passage of its own length that shares half of its words, so it does not
matter how a text is wrapped or what stands around the notice. Word weights come from how many lines of the
whole corpus hold a word; words that no template has weigh like words seen once. Lines that only name the
holder of a copyright are left out.

A file speaks for its directory if it begins with its notice, if the notice closes the article of a web page, or if
it is named as a licence, readme or index file. A file without a notice of its own inherits from the nearest directory
above it that has one.

Null and empty files have no notice; they still inherit. A null path has no directory.
Of several notices the most similar counts, but not those inside a passage that matches a template more than
twice as long. Of several in a directory the most frequent counts. Ties go to the first name.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from importlib.resources import files as package_files
from math import log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from unitledger.llm.corpus import Scratch, read

LEAST_SIMILARITY = 0.8
#: Short notices by SPDX name.
NOTICES = {
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD-2-Clause": "Released under the BSD 2-Clause License",
    "BSD-3-Clause": "Released under the BSD 3-Clause License",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "LGPL-2.1": "This work is licensed under the GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MPL-2.0": "This file is subject to the terms of the Mozilla Public License, version 2.0",
}
#: Standard headers of source files.
HEADERS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
        on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
        the specific language governing permissions and limitations under the License.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
}
#: Name and version in the headers of the GNU licences, which share their wording.
GNU_LICENCES = {
    "AGPL-3.0": ("Affero General Public License", "3"),
    "GPL-1.0": ("General Public License", "1"),
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.0": ("Library General Public License", "2"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
}
_GNU_GRANT = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} as
    published by the Free Software Foundation, either version {1} of the License, or (at your option) any later version."""
_GNU_WARRANTY = """This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
    implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} for more details. You should
    have received a copy of the GNU {0} along with this program; if not, """
_GNU_ENDINGS = (
    "see https://www.gnu.org/licenses/.",
    "write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA.",
)

_WORD = re.compile(r"\w+(?:\.\d+)*")
_TAG = re.compile(r"<(?:script|style)\b.*?</(?:script|style)>|<[^>]*>", re.S | re.I)
_HOLDER = re.compile(r"\W*(?:copyright\b\W*)?(?:\(c\)|©|copyright\s+[\[<\d])", re.I)
_SPEAKING_NAME = r"(?i)/(un)?(licen[cs]e|copying|readme|index)[^/]*$"


@lru_cache(maxsize=1)
def known_templates() -> tuple[tuple[str, str], ...]:
    """(licence, text) of all short notices, standard headers and whole licence texts."""
    found = [*NOTICES.items(), *HEADERS.items()]
    for name, terms in GNU_LICENCES.items():
        found.append((name, _GNU_GRANT.format(*terms)))
        found += [(name, f"{_GNU_GRANT}\n{_GNU_WARRANTY}{end}".format(*terms)) for end in _GNU_ENDINGS]
    for p in package_files("unitledger.llm").joinpath("licence_texts").iterdir():
        found.append((p.name.removesuffix(".txt"), p.read_text(encoding="utf-8")))
    return tuple(sorted(found))


def _lines(text: str | None) -> list[str]:
    """Lines of a text without those that name a copyright holder; tags of markup part lines too."""
    lines = unescape(_TAG.sub("\n", text or "")).split("\n")
    return [x for line in lines if (x := line.strip()) and not _HOLDER.match(x)]


def _words(text: str | None) -> list[str]:
    return _WORD.findall("\n".join(_lines(text)).lower())


def word_weights(files: DataFrame, templates: tuple[tuple[str, str], ...]) -> tuple[dict[str, float], float]:
    """Inverse line frequency over all files of the words that templates use, and that of a word seen once."""
    known = {w for _, text in templates for w in _words(text)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for b in batches:
            for text in b.column("text").to_pylist():
                for line in _lines(text):
                    found[""] += 1
                    found.update(known.intersection(_WORD.findall(line.lower())))
        yield pa.RecordBatch.from_pydict({"word": pa.array(list(found), pa.string()), "n": pa.array(list(found.values()), pa.int64())})

    counts = files.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    n = {r["word"]: r["n"] for r in counts.collect()}  # one row per word of the templates
    lines = n.get("", 0)
    weight = lambda seen: 1 + log((1 + lines) / (1 + seen))
    return {w: weight(n.get(w, 0)) for w in known}, weight(1)


class NoticeMatcher:
    """Finds the passage of a text that is most similar to a template."""

    def __init__(self, templates: tuple[tuple[str, str], ...], weights: dict[str, float], other: float, least: float = LEAST_SIMILARITY):
        self.weights, self.other, self.least = weights, other, least
        self.number = {w: i for i, w in enumerate(sorted(weights))}
        self.names = [name for name, _ in templates]
        words = [_words(text) for _, text in templates]
        self.lengths = [len(w) for w in words]
        self.vectors = [self._vector(w) for w in words]
        #: Share of each word in each template's squared length.
        self.shares = np.zeros((len(weights), len(templates)), np.float32)
        for t, v in enumerate(self.vectors):
            for w, x in v.items():
                self.shares[self.number[w], t] = x * x

    def _vector(self, words: list[str]) -> dict[str, float]:
        """Unit vector of a passage; repeated words count by the logarithm of their number."""
        v = {w: (1 + log(n)) * self.weights.get(w, self.other) for w, n in Counter(words).items()}
        size = sqrt(sum(x * x for x in v.values()))
        return {w: x / size for w, x in v.items()}

    def _places(self, numbers: np.ndarray, t: int) -> list[int]:
        """Starts of passages that share half of their words with a template: the best of every template's length."""
        length = min(self.lengths[t], len(numbers))
        shared = np.concatenate([[0], np.cumsum(np.append(self.shares[:, t] > 0, False)[numbers])])
        n = shared[length:] - shared[:-length]
        rows = np.full(-(-len(n) // length) * length, -1)
        rows[: len(n)] = n
        rows = rows.reshape(-1, length)
        best = rows.argmax(axis=1)
        return (np.arange(len(rows)) * length + best)[2 * rows.max(axis=1) >= length].tolist()

    def best(self, words: list[str]) -> tuple[float, str | None, int, int]:
        """Similarity, licence, first word and end of the best passage; (0, None, 0, 0) if none is similar enough."""
        numbers = np.array([self.number.get(w, -1) for w in words], np.int64)
        # No passage is more similar to a template than the text's words allow, wherever they stand.
        reach = self.shares[np.unique(numbers[numbers >= 0])].sum(axis=0)
        found = []
        for t in np.flatnonzero(reach >= self.least**2 - 1e-4).tolist():
            for a in self._places(numbers, t):
                z = min(a + self.lengths[t], len(words))
                v = self._vector(words[a:z])
                s = sum(x * v[w] for w, x in self.vectors[t].items() if w in v)
                if s >= self.least:
                    found.append((s, self.names[t], a, z))
        whole = [f for f in found if not any(a <= f[2] and f[3] <= z and z - a > 2 * (f[3] - f[2]) for _, _, a, z in found)]
        return min(whole, key=lambda f: (-round(f[0], 9), f[1], f[2] - f[3]), default=(0.0, None, 0, 0))


def _closes_article(text: str, end: int) -> bool:
    """Whether the first ``end`` words of a web page are all up to the end of its last article."""
    low = text.lower()
    at = max(low.rfind("</article"), low.rfind("</main"))
    return at >= 0 and len(_words(text[:at])) == end


_FOUND = T.StructType([
    T.StructField("licence", T.StringType()), T.StructField("similarity", T.DoubleType()), T.StructField("speaks", T.BooleanType()),
])


def own_notice(text: Column, matcher: NoticeMatcher) -> Column:
    """Struct of the file's licence, its similarity, and whether it begins the file or closes its article."""

    @F.arrow_udf(_FOUND)
    def scan(texts: pa.Array) -> pa.Array:
        rows = []
        for t in texts.to_pylist():
            s, name, a, z = matcher.best(_words(t))
            rows.append((name, s, a == 0 or _closes_article(t, z)) if name else (None, None, False))
        return pa.StructArray.from_arrays(
            [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.string(), pa.float64(), pa.bool_()))], _FOUND.names
        )

    return scan(text)


def with_ancestors(directories: DataFrame) -> DataFrame:
    """(directory, ancestor, depth): each directory with itself and all above it; parts are parted by slashes."""
    parts = F.split("directory", "/")
    return directories.select("directory", F.explode(F.sequence(F.lit(1), F.size(parts))).alias("depth")).select(
        "directory", F.array_join(F.slice(parts, F.lit(1), F.col("depth")), "/").alias("ancestor"), "depth"
    )


def scan_licences(files: DataFrame, scratch: Scratch) -> DataFrame:
    """One row per file of ``files`` (file_id, path, text): its own licence, or the one it inherits and from where."""
    matcher = NoticeMatcher(known_templates(), *word_weights(files, known_templates()))
    directory = F.regexp_extract("path", "^(.*)/[^/]*$", 1)
    scanned = scratch.keep(
        files.select("file_id", "path", directory.alias("directory"), own_notice(F.col("text"), matcher).alias("own")), "files"
    )
    speaking = F.col("own.licence").isNotNull() & (F.col("own.speaks") | F.col("path").rlike(_SPEAKING_NAME))
    votes = scanned.where(speaking & (F.col("directory") != "")).groupBy("directory", "own.licence").count()
    first = Window.partitionBy("directory").orderBy(F.desc("count"), "licence")
    speaks = votes.withColumn("_place", F.row_number().over(first)).where("_place = 1").select(
        F.col("directory").alias("ancestor"), F.col("licence").alias("inherited")
    )
    nearest = (
        with_ancestors(scanned.select("directory").where("directory <> ''").distinct()).join(speaks, "ancestor")
        .groupBy("directory").agg(F.max(F.struct("depth", "ancestor", "inherited")).alias("from"))
    )
    nearest = scratch.keep(nearest, "inherited")
    own = F.col("own.licence")
    return scanned.join(nearest, "directory", "left").select(
        "file_id", "path", F.coalesce(own, F.col("from.inherited")).alias("licence"), F.col("own.similarity").alias("similarity"),
        F.when(own.isNull(), F.col("from.ancestor")).alias("inherited_from"),
    )


def url_path(url: Column) -> Column:
    """Host and path of a URL, without scheme, query, fragment and closing slash."""
    return F.regexp_replace(F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.-]*://|[?#].*$", ""), "/+$", "")


def licence_job(spark: SparkSession, folder: str) -> DataFrame:
    """Licences of all web pages; the directories are those of their URLs."""
    pages = read(spark, folder, "pages").select(
        F.col("page_id").alias("file_id"), url_path(F.col("url")).alias("path"), F.col("html").alias("text")
    )
    return scan_licences(pages, Scratch(spark, "licences")).withColumnRenamed("file_id", "page_id")
