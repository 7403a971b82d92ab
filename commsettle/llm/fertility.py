"""Quality rules from how well a public vocabulary fits a text.

A tokenizer trained on clean text needs few tokens for more of the same. Per
document this measures characters per token, the share of tokens that are raw
bytes, and the entropy of its tokens. Text that is far from what is usual in
its script, at its length, is rejected: shouting, symbol noise, encoding damage
and endless repetition all move one of the three.

What is usual comes from all documents: a rejection band for each script and
doubling of length, `width` times the spread between the quartiles away from
the median. Copies of a text count once, so that no text sets the band however
often it occurs. The number of bands is bounded by that of scripts and
doublings, whatever the corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commsettle.llm.common import id_and_text, slices, utf8, written

MIN_WORDS = 20
REPEAT_WORDS = 8
REPEAT_PERCENT = 30
MEASURES = ("chars_per_token", "byte_share", "token_entropy")
#: How far from the median a measure is always usual, however alike the documents of a band are.
LEAST_WIDTH = {"chars_per_token": 0.4, "byte_share": 0.02, "token_entropy": 0.6}
#: Most byte tokens of one character.
CHARACTER_BYTES = 4

_SPACE = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
#: First bytes of UTF-8 characters that tell a script.
_LEADS = {
    "latin": (*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC3, 0xCA)),
    "greek": (0xCE, 0xCF),
    "cyrillic": (0xD0, 0xD1, 0xD2, 0xD3),
    "hebrew": (0xD7,),
    "arabic": (0xD8, 0xD9, 0xDA, 0xDB),
    "indic": (0xE0,),
    "kana": (0xE3,),
    "han": (0xE4, 0xE5, 0xE6, 0xE7, 0xE8, 0xE9),
    "hangul": (0xEA, 0xEB, 0xEC, 0xED),
}
_SCRIPT_OF = np.full(256, len(_LEADS))
for _i, _bytes in enumerate(_LEADS.values()):
    _SCRIPT_OF[list(_bytes)] = _i
_SCRIPTS = [*_LEADS, "other"]

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens"]
_MEASURED = pa.schema([("doc_id", pa.int64()), ("script", pa.string()), *[(n, pa.int64()) for n in _COUNTS], *[(n, pa.float64()) for n in MEASURES]])
_MEASURED_SQL = "doc_id long, script string, " + ", ".join([f"{n} long" for n in _COUNTS] + [f"{n} double" for n in MEASURES])


class WordPieces:
    """Token ids of single words by a SentencePiece model; at most `limit` words are remembered, in about 30 MB."""

    def __init__(self, path: str, limit: int = 150_000):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        self.is_byte = np.array([self.model.IsByte(i) for i in range(self.model.GetPieceSize())])
        self.limit = limit
        self.known: dict[bytes, bytes] = {}

    def learn(self, words: set[bytes]) -> dict[bytes, bytes]:
        new = words.difference(self.known)
        if len(self.known) + len(new) > self.limit:
            self.known, new = {}, words
        new = list(new)
        found = self.model.encode([w.decode("utf-8", "replace") for w in new], num_threads=1)
        self.known.update(zip(new, (np.array(i, "<u4").tobytes() for i in found), strict=True))
        return self.known


def repeated_words(words: list[bytes], size: int = REPEAT_WORDS) -> int:
    """Words that lie in a window of `size` words found twice or more in the text."""
    n = len(words) - size + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).astype(np.uint64)
    rolled = np.zeros(n, np.uint64)
    for i in range(size):
        rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + n]
    order = np.argsort(rolled, kind="stable")
    same = rolled[order][1:] == rolled[order][:-1]
    if not same.any():
        return 0
    suspects = np.unique(np.concatenate([order[1:][same], order[:-1][same]])).tolist()
    found = Counter(tuple(words[i : i + size]) for i in suspects)
    edges = np.zeros(len(words) + 1, np.int64)
    for i in suspects:
        if found[tuple(words[i : i + size])] > 1:
            edges[i] += 1
            edges[i + size] -= 1
    return int((np.cumsum(edges) > 0).sum())


def _measure(model: str):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Made for each task, so that an idle worker holds no words while other steps need the memory.
        pieces = WordPieces(model)
        for batch in slices(batches, 1 << 21):
            texts = utf8(batch["text"])
            split = [t.split() for t in texts]  # on ASCII white space, as these are bytes
            ids_of = pieces.learn({w for words in split for w in words})
            rows = []
            for doc_id, text, words in zip(batch["doc_id"].to_pylist(), texts, split, strict=True):
                ids = np.frombuffer(b"".join([ids_of[w] for w in words]), "<u4")
                raw = np.frombuffer(text, np.uint8)
                chars = int(((raw & 0xC0) != 0x80).sum()) - (len(text) - len(text.translate(None, _SPACE)))
                scripts = np.bincount(_SCRIPT_OF[raw], minlength=len(_SCRIPTS))[:-1]
                script = _SCRIPTS[int(scripts.argmax())] if scripts.any() else "other"
                lines = [line for line in text.split(b"\n") if line.strip()]
                counts = np.unique(ids, return_counts=True)[1]
                share = counts / max(len(ids), 1)
                rows.append((doc_id, script, len(words), chars, len(text) - len(text.translate(None, _SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words), len(ids), chars / max(len(ids), 1), float(pieces.is_byte[ids].mean()) if len(ids) else 0.0, float(-(share * np.log2(share)).sum())))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _MEASURED, strict=True)], schema=_MEASURED)

    return measure


def fertility_measures(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts and tokenizer measures of every document; see `quality_verdicts`."""
    return id_and_text(docs, id_col, text_col).mapInArrow(_measure(model), _MEASURED_SQL)


def _doubling() -> Column:
    """Of the token count: 1, 2-3, 4-7, and so on."""
    return F.floor(F.log2(F.greatest("n_tokens", F.lit(1)))).cast("int")


def rejection_bands(measured: DataFrame, width: float) -> DataFrame:
    """Lowest and highest usual value of each measure, by script and doubling of length.

    Documents with equal measures count once. No band is narrower than
    `LEAST_WIDTH` to either side, and one character that the vocabulary lacks
    is within the band of byte_share at any length.
    """
    quartiles = [F.percentile_approx(m, [0.25, 0.5, 0.75], 10_000).alias(m) for m in MEASURES]
    distinct = measured.select("script", _doubling().alias("doubling"), *MEASURES).distinct()
    found = distinct.groupBy("script", "doubling").agg(*quartiles)
    limits = []
    for m in MEASURES:
        low, mid, high = (F.col(m)[i] for i in range(3))
        reach = F.greatest(width * (high - low), F.lit(LEAST_WIDTH[m]))
        if m == "byte_share":
            reach = F.greatest(reach, CHARACTER_BYTES / F.pow(F.lit(2.0), "doubling"))
        limits += [(mid - reach).alias(f"{m}_low"), (mid + reach).alias(f"{m}_high")]
    return found.select("script", "doubling", *limits)


def quality_verdicts(docs: DataFrame, model: str, width: float = 3.0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts, measures and verdict for every document.

    `base_failed`: fewer than 20 words, or over 30 percent of the words in
    repeated windows of 8 words. `kept`: not so, and every measure within its
    band. `reason` names the first rule that rejects a document, else null.

    A null or empty text has no words and fails. Rows that repeat an id are
    judged one by one, as are rows without an id. An empty table gives an empty
    result. Other columns are ignored.
    """
    measured = written(fertility_measures(docs, model, id_col, text_col), "fertility")
    bands = rejection_bands(measured, width)
    judged = measured.withColumn("doubling", _doubling()).join(F.broadcast(bands), ["script", "doubling"], "left")
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > REPEAT_PERCENT * F.col("n_words"))
    reason = F.when(base, F.lit("base"))
    for m in MEASURES:
        reason = reason.when(~F.col(m).between(F.col(f"{m}_low"), F.col(f"{m}_high")), F.lit(m))
    return judged.select("doc_id", *_COUNTS[:5], base.alias("base_failed"), reason.isNull().alias("kept"), "script", "n_tokens", *MEASURES, reason.alias("reason"))
