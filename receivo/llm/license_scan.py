"""Licence notices in texts: ranked by conditional compression, confirmed word by word."""

from __future__ import annotations

import re
from bisect import bisect_right
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receivo.llm.common import bounded_batches
from receivo.llm.license_texts import IDENTIFIERS, KEYWORDS, NAMES, NOTICES, TAG, VARIANTS

_KEYWORD = re.compile("|".join(KEYWORDS), re.I)
_WORD = re.compile(r"\w[\w.-]*\w|\w")
_VERSION = re.compile(r"\d+\.\d+")
LEVEL = 9
_PLAIN = {"write_content_size": False, "write_checksum": False}
_BUILT: dict = {}


@dataclass(frozen=True)
class Template:
    """A wording, a compressor that has it as raw dictionary, and where it counts.

    Names count as a notice if they are a whole line (`line`), and further
    identifiers if they go on a machine-readable tag (`tag`).
    """

    license: str
    words: list[str]
    compressor: zstandard.ZstdCompressor
    place: str = ""

    def stands(self, text: str, begin: int, end: int) -> bool:
        before = text[text.rfind("\n", 0, begin) + 1 : begin]
        if self.place == "line":
            after = text[end : end + 1 + text[end:].find("\n")] if "\n" in text[end:] else text[end:]
            return not _WORD.search(before) and not _WORD.search(after)
        return not self.place or TAG.lower() in before.lower()


def _templates() -> list[Template]:
    if not _BUILT:

        def of(name: str, text: str, place: str = "", around: str = "") -> Template:
            # Too short a dictionary would not be used.
            raw = zstandard.ZstdCompressionDict((around + text).lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            raw.precompute_compress(level=LEVEL)
            return Template(name, _WORD.findall(text.lower()), zstandard.ZstdCompressor(dict_data=raw, write_dict_id=False, **_PLAIN), place)

        _BUILT["all"] = [of(name, text) for name, texts in NOTICES.items() for text in texts]
        _BUILT["all"] += [of(name, text, "line") for name, texts in NAMES.items() for text in texts]
        _BUILT["all"] += [of(name, f"{also} {i}", "tag", f"{TAG} {i} ") for name, ids in IDENTIFIERS.items() for i in ids for also in ("or", "and")]
    return _BUILT["all"]


def blocks(text: str) -> list[list[re.Match]]:
    """The words around each keyword, as many on either side as the longest wording has; runs that meet are one."""
    hits = [m.start() for m in _KEYWORD.finditer(text)]
    if not hits:
        return []
    words = list(_WORD.finditer(text))
    starts = [w.start() for w in words]
    reach = max(len(t.words) for t in _templates()) * 11 // 10 + 1
    found: list[list[int]] = []
    for hit in hits:
        k = bisect_right(starts, hit)
        a, b = max(0, k - reach), k + reach
        if found and a <= found[-1][1]:
            found[-1][1] = b
        else:
            found.append([a, b])
    return [words[a:b] for a, b in found]


def naming_words(words: list[str]) -> set[str]:
    """The words that tell related licences apart: versions and the names of variants."""
    return {w for before, w in zip(["", *words], words) if before == "version" or w in VARIANTS or _VERSION.fullmatch(w)}


def stretches(wording: np.ndarray, words: np.ndarray, most: int) -> list[tuple[int, int, int]]:
    """Where a wording stands in a block with at most `most` words changed, added or dropped: changes, first word, end.

    The alignment goes through the wording word by word and holds, for each end
    in the block, the fewest changes and with them the latest start.
    """
    n = len(words)
    at = np.arange(n + 1)
    one = n + 1
    cost = n - at
    for word in wording:
        new = cost + one
        new[1:] = np.minimum(new[1:], cost[:-1] + one * (words != word))
        cost = np.minimum.accumulate(new - at * one) + at * one
    return [(int(cost[k] // one), int(n - cost[k] % one), int(k)) for k in np.flatnonzero(cost // one <= most)]


def ranked(block: str) -> list[tuple[int, Template]]:
    """The templates that shorten the compressed block, by how much they do; longer wordings first among equals."""
    raw = block.lower().encode()
    alone = len(zstandard.ZstdCompressor(level=LEVEL, **_PLAIN).compress(raw))
    found = [(alone - len(t.compressor.compress(raw)), t) for t in _templates()]
    return sorted((f for f in found if f[0] > 0), key=lambda f: (-f[0], -len(f[1].words)))


def scan(text: str, most_changed: float = 0.1) -> list[dict]:
    """The notices of a text: first line, licence, bytes saved per byte of its block, and changed words.

    A block is compressed with every wording at hand, and the wordings are tried in
    the order of what they save. One is confirmed where its words stand in the
    block: at most a share `most_changed` of them may differ, and none that names
    the licence. Words that a better wording has taken are not looked at again, so
    each stretch gives one notice; of licences that save as much, the one with the
    longer wording counts.
    """
    found = []
    for block in blocks(text):
        own = [w[0].lower() for w in block]
        number = {w: k for k, w in enumerate(dict.fromkeys(own))}
        words = np.array([number[w] for w in own])
        taken = np.zeros(len(words), bool)
        whole = text[block[0].start() : block[-1].end()]
        for saved, t in ranked(whole):
            most = int(most_changed * len(t.words))
            if sum(w not in number for w in t.words) > most:
                continue
            places = stretches(np.array([number.get(w, -1) for w in t.words]), words, most)
            for changed, a, b in sorted(places):
                begin, end = block[a].start(), block[b - 1].end()
                if not taken[a:b].any() and naming_words(own[a:b]) == naming_words(t.words) and t.stands(text, begin, end):
                    taken[a:b] = True
                    line = text.count("\n", 0, begin)
                    found.append({"line": line, "license": t.license, "gain": saved / len(whole.encode()), "changed_words": changed})
    return sorted(found, key=lambda f: (f["line"], f["license"]))


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every licence notice in the whole texts: `id`, `line`, `license` (SPDX identifier), `gain` and `changed_words`.

    Texts without a notice, null and empty ones included, have no row. Repeated
    rows give repeated notices. Other columns are not read.
    """
    bounded_batches(docs.sparkSession)
    kind = pa.list_(pa.struct([("line", pa.int32()), ("license", pa.string()), ("gain", pa.float64()), ("changed_words", pa.int32())]))

    @F.arrow_udf("array<struct<line: int, license: string, gain: double, changed_words: int>>")
    def notices(texts: pa.Array) -> pa.Array:
        return pa.array([scan(t or "") for t in texts.to_pylist()], kind)

    rows = docs.where(F.col(text_col).rlike("(?i)" + "|".join(KEYWORDS)))
    return rows.select(F.col(id_col).alias("id"), F.explode(notices(text_col)).alias("notice")).select("id", "notice.*")
