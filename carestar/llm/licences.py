"""Licence scans: passages compared to licence templates by the Dice coefficient of word bigrams.

Works with built-in functions only. A text is normalised to lower-case words, so line ends, comment
signs and what stands around a notice don't matter. A passage is compared with a template of about its
size: it begins at one of the template's bigrams and is as long as the template at most. The
sizes tell how many bigrams have to be shared, so only places where so many stand close together are
compared, and a text without any of a few telling words is passed over.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Notices and short licence texts, by licence.
TEMPLATES = {
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.", (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.")],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0")],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.", (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
        "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.")],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", (
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.")],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "ISC": [(
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
        "the above copyright notice and this permission notice appear in all copies.")],
}
# What follows the last text of a licence above in its complete standard text.
_REST = {
    "MIT": (
        "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF "
        "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR "
        "ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH "
        "THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."),
    "Apache-2.0": (
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, "
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions "
        "and limitations under the License."),
    "GPL-3.0": (
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
        "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details. You should have received a copy "
        "of the GNU General Public License along with this program. If not, see <https://www.gnu.org/licenses/>."),
    "ISC": (
        "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF "
        "MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY "
        "DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, "
        "ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."),
}
TEMPLATES |= {name: [*TEMPLATES[name], f"{TEMPLATES[name][-1]} {rest}"] for name, rest in _REST.items()}
_WORD = "[\\p{L}\\p{N}]+"


def _tokens(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def _bigrams(text: str) -> list[str]:
    parts = _tokens(text)
    return sorted({f"{a} {b}" for a, b in zip(parts, parts[1:])})


def _telling_words(template: list[str], reach: float) -> set[str]:
    """Words of which every text that is similar enough to the template has one.

    A similar text shares at least ``len(template) / reach`` of the bigrams, so any larger set than
    the rest holds a shared one. Words of five letters or more are taken first, as shorter ones are mostly common.
    """
    missing, open_, out = len(template) - math.ceil(len(template) / reach - 1e-9), list(template), set()
    while open_ and len(template) - len(open_) <= missing:
        counts = Counter(w for gram in open_ for w in set(gram.split()))
        best = max(counts, key=lambda w: (len(w) > 4, counts[w], len(w), w))
        out.add(best)
        open_ = [gram for gram in open_ if best not in gram.split()]
    return out


def scan(docs: DataFrame, templates: Mapping[str, list[str]] = TEMPLATES, min_dice: float = 0.8) -> DataFrame:
    """Licence notices in ``docs`` (doc_id, text): (doc_id, line, last_line, licence, dice).

    Lines count from 1. Of passages that overlap, the one that shares most with its template is returned, then
    the most similar, then the last by name. Null texts and those without two words match
    nothing. Other columns are ignored, repeated rows give theirs each.
    """
    known = [(name, text, _bigrams(text)) for name, texts in sorted(templates.items()) for text in texts if _bigrams(text)]
    reach = (2 - min_dice) / min_dice
    telling = sorted(set().union(*(_telling_words(g, reach) for _, _, g in known)), key=lambda w: (-len(w), w))
    every = sorted(set().union(*(g for _, _, g in known)))

    def tells(text: Column) -> Column:
        return reduce(or_, [_has_word(text, w) for w in telling], F.lit(False))

    # Lambda variables hold what several templates use, so that it is computed once.
    def passages(pairs: Column) -> Column:
        placed = F.transform(pairs, lambda p, i: F.struct((i + 1).alias("at"), p.gram.alias("gram")))
        hits = F.array(F.filter(placed, lambda h: h.gram.isin(every)))
        return F.flatten(F.transform(hits, lambda h: F.concat(*[_similar(pairs, h, name, len(_tokens(text)) - 1, g, min_dice) for name, text, g in known])))

    docs = docs.where(F.exists(F.array(F.lower("text")), tells))
    found = F.flatten(F.transform(F.array(_pairs(F.lower("text"))), lambda pairs: F.transform(_apart(passages(pairs)), lambda p: F.struct(
        F.get(pairs, p.start - 1).line.alias("line"), F.get(pairs, p.stop - 1).last_line.alias("last_line"), p.licence.alias("licence"), p.dice.alias("dice")))))
    return docs.select("doc_id", F.explode(found).alias("found")).select("doc_id", "found.*")


def _has_word(text: Column, word: str) -> Column:
    """Whether a text may have the word. Short words are common inside others, so their ends count."""
    return text.contains(word) if len(word) > 4 else text.rlike(f"{word}(?![a-z0-9])(?<![a-z0-9]{word})")


def _pairs(text: Column) -> Column:
    """Bigrams of a text in order, with the lines of both words."""
    def line_words(line: Column, i: Column) -> Column:
        return F.transform(F.regexp_extract_all(line, F.lit(f"({_WORD})")), lambda w: F.struct(w.alias("word"), (i + 1).alias("line")))

    def paired(words: Column) -> Column:
        rest = F.greatest(F.size(words) - 1, F.lit(0))
        return F.zip_with(F.slice(words, 1, rest), F.slice(words, 2, rest), lambda a, b: F.struct(
            F.concat_ws(" ", a.word, b.word).alias("gram"), a.line.alias("line"), b.line.alias("last_line")))

    return F.flatten(F.transform(F.array(F.flatten(F.transform(F.split(text, "\n"), line_words))), paired))


def _similar(pairs: Column, hits: Column, name: str, length: int, template: list[str], min_dice: float) -> Column:
    """Passages that are similar enough to a template of ``length`` bigrams: (start, stop, shared, dice, licence).

    ``hits`` are the places of bigrams that any template has.
    """
    size = len(template)
    needed = math.ceil(size * min_dice / (2 - min_dice) - 1e-9)

    def compared(start: Column, near: Column) -> Column:
        stop, shared = F.element_at(near, -1).at, F.size(F.array_distinct(near.gram))
        run = F.slice(pairs, start, stop - start + 1)
        return F.struct(start.alias("start"), stop.alias("stop"), shared.alias("shared"),
                        (shared * 2 / (F.size(F.array_distinct(run.gram)) + size)).alias("dice"), F.lit(name).alias("licence"))

    def passage(own: Column) -> Column:
        def begin(hit: Column, i: Column) -> Column:
            near = F.filter(F.slice(own, i + 1, F.lit(length)), lambda h: h.at < hit.at + length)
            return F.when(F.get(own, i + needed - 1).at < hit.at + length, F.element_at(F.transform(F.array(near), lambda n: compared(hit.at, n)), 1))

        return F.filter(F.transform(own, begin), lambda p: p.dice >= min_dice)

    return F.flatten(F.transform(F.array(F.filter(hits, lambda h: h.gram.isin(template))), passage))


def _apart(passages: Column) -> Column:
    """The best ones of passages that overlap, in order."""
    def worth(p: Column) -> Column:
        return F.struct(p.shared, p.dice, p.licence)

    def add(kept: Column, p: Column) -> Column:
        last = F.get(kept, F.size(kept) - 1)
        return (F.when((F.size(kept) == 0) | (last.stop < p.start), F.concat(kept, F.array(p)))
                .when(worth(p) > worth(last), F.concat(F.slice(kept, 1, F.size(kept) - 1), F.array(p))).otherwise(kept))

    return F.flatten(F.transform(F.array(F.array_sort(passages)), lambda p: F.aggregate(p, F.slice(p, 1, 0), add)))


def licence_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence notices in all documents, at a Dice coefficient of 0.8 or more."""
    return scan(spark.read.parquet(f"{source_dir}/documents.parquet"))
