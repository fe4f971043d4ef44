"""Licence notices in documents, by similarity with templates."""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardcast.llm.decontaminate import words_of

#: Short notices and full texts by licence identifier.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""),
]


def likeness(common: int, n: int, m: int) -> float:
    """Dice coefficient of ``n`` and ``m`` word pairs with ``common`` ones."""
    return 2 * common / (n + m)


def best_run(words: list[bytes], template: Counter, least: float) -> tuple[float, int, int] | None:
    """Dice coefficient, first word and number of words of the run of words
    most like ``template``, if it reaches ``least``.

    Only runs that start and end with a word pair of the template can be the
    best.  Where the template goes on with a number, a number in the text
    belongs to the run, so that another version is not cut down to a match."""
    m, best = sum(template.values()), None
    most = m * (2 - least) / least
    pairs = list(zip(words, words[1:]))
    hits = [i for i, pair in enumerate(pairs) if pair in template]
    numbered = {a for a, b in template if b.isdigit()}
    # What the longest run from the current hit on has in common with the template: no shorter one has more.
    within, reach, end = Counter(), 0, 0
    for at, first in enumerate(hits):
        while end < len(hits) and hits[end] < first + most:
            pair = pairs[hits[end]]
            within[pair] += 1
            reach += within[pair] <= template[pair]
            end += 1
        if likeness(reach, reach, m) >= least and (best is None or likeness(reach, reach, m) > best[0]):
            seen, common = Counter(), 0
            for i in hits[at:end]:
                pair = pairs[i]
                seen[pair] += 1
                common += seen[pair] <= template[pair]
                n = i - first + 1 + (pair[1] in numbered and i + 2 < len(words) and words[i + 2].isdigit())
                dice = likeness(common, n, m)
                if dice >= least and (best is None or dice > best[0]):
                    best = dice, first, n + 1
        pair = pairs[first]
        reach -= within[pair] <= template[pair]
        within[pair] -= 1
    return best


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, least: float = 0.8,
                  doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For every document: doc_id and licenses, one entry for each licence
    found (license, dice, first_line, lines), ordered by identifier.

    Texts are compared as pairs of neighbouring words in lower case, without
    punctuation.  A licence is found if the Dice coefficient of some run of
    words and one of its templates is at least ``least``; the lines that hold
    the most similar run are reported, the first one in a tie.  Null and empty
    texts hold no licence.  Repeated rows give repeated results.
    """
    known = [(name, Counter(zip(w, w[1:]))) for name, t in templates if len(w := words_of(t)) > 1]
    pairs = frozenset(p for _, t in known for p in t)
    entry = pa.struct([("license", pa.string()), ("dice", pa.float64()), ("first_line", pa.int32()), ("lines", pa.int32())])
    kept = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))

    def find(batches):
        for batch in batches:
            out = []
            for t in batch.column(1):
                t, found = t.as_py(), {}
                words = words_of(t)
                hits = pairs.intersection(zip(words, words[1:]))
                ends = None
                for name, template in known:
                    # A run that is similar enough holds at least this many pairs of the template.
                    most = sum(template[p] for p in hits if p in template)
                    if likeness(most, most, sum(template.values())) >= least:
                        run = best_run(words, template, least)
                        if run and run[0] > found.get(name, (0,))[0]:
                            dice, first, n = run
                            if ends is None:
                                ends = np.cumsum([len(words_of(line)) for line in t.split("\n")])
                            top, bottom = np.searchsorted(ends, [first, first + n - 1], side="right").tolist()
                            found[name] = dice, top, bottom - top + 1
                out.append([{"license": k, "dice": d, "first_line": f, "lines": n} for k, (d, f, n) in sorted(found.items())])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.list_(entry))], ["doc_id", "licenses"])

    return kept.mapInArrow(find, f"doc_id {kept.schema['doc_id'].dataType.simpleString()}, "
                                 "licenses array<struct<license: string, dice: double, first_line: int, lines: int>>")
