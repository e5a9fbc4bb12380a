"""Find and remove benchmark passages in training documents.

The words of every benchmark item are cut into windows of ten; the set of all
windows, coded as integers, is broadcast and the word windows of each document
are looked up in it.  A hit on the code is verified word by word.  A benchmark
larger than one broadcast block is handled in several blocks, each scanning
all documents and adding to what the earlier ones found.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z in
lower case.  An item of fewer than ten words, but at least one, is a single
window.

Defined results for unusual rows: a null or wordless text has no words and no
hits; a null or wordless item matches nothing; an item without an id marks
words but is not listed; repeated documents each get their own result and
repeated items count once.  An existing column with the result's name is
replaced.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landbook.llm.tables import read_table
from landbook.session import checkpointed

#: Bytes of lower-cased text that belong to words stay, all others become spaces.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Benchmark text that one broadcast holds.
BLOCK_BYTES = 32_000_000

LEAKS = "struct<n_words:bigint,runs:array<struct<start:int,end:int>>,items:array<string>>"
_RUN = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_LEAKS = pa.struct([("n_words", pa.int64()), ("runs", pa.list_(_RUN)), ("items", pa.list_(pa.string()))])


def words_of(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(WORD_BYTES).split() if text else []


class WindowSet:
    """The distinct word windows of some benchmark items, for exact lookup."""

    def __init__(self, items: list[tuple[str | None, str | None]], width: int):
        self.vocabulary: dict[bytes, int] = {}
        windows: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text)]
            for i in range(max(1, len(ids) - width + 1) if ids else 0):
                windows.setdefault(tuple(ids[i : i + width]), set()).update([item] if item is not None else [])
        self.windows = windows
        self.codes = {
            n: np.unique(self.code(np.array([w for w in windows if len(w) == n]).T)) for n in {len(w) for w in windows}
        }

    @staticmethod
    def code(columns) -> np.ndarray:
        """One integer for each window, given its first words, second words, and so on."""
        total = np.zeros(len(columns[0]), np.uint64)
        for column in columns:
            total = total * np.uint64(0x9E3779B97F4A7C15) + column.astype(np.uint64)
        return total

    def scan(self, words: list[bytes], hit: np.ndarray, items: set[str]) -> None:
        """Mark the words inside windows of this set and add the items these come from."""
        known = self.vocabulary.get
        ids = np.fromiter((known(w, 0) for w in words), np.int64, len(words))
        if not ids.any():
            return
        for n, codes in self.codes.items():
            if len(ids) < n:
                continue
            found = self.code([ids[k : len(ids) - n + 1 + k] for k in range(n)])
            at = np.minimum(np.searchsorted(codes, found), len(codes) - 1)
            for i in np.flatnonzero(codes[at] == found):
                if (of := self.windows.get(tuple(ids[i : i + n].tolist()))) is not None:
                    hit[i : i + n] = True
                    items |= of


def runs_of(marked: np.ndarray) -> list[dict[str, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[False], marked, [False]]).astype(np.int8)))
    return [{"start": int(a), "end": int(b)} for a, b in edges.reshape(-1, 2)]


def _scanner(shared: Broadcast, width: int):
    """A column function that adds the hits of the broadcast items to earlier ones."""

    @F.arrow_udf(LEAKS)
    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        windows = WindowSet(shared.value, width)
        for texts, earlier in batches:
            out = []
            for text, before in zip(texts, earlier):
                words = words_of(text.as_py())
                hit, items = np.zeros(len(words), bool), set()
                if before.is_valid:
                    known = before.as_py()
                    items.update(known["items"])
                    for run in known["runs"]:
                        hit[run["start"] : run["end"]] = True
                windows.scan(words, hit, items)
                out.append({"n_words": len(words), "runs": runs_of(hit), "items": sorted(items)})
            yield pa.array(out, _LEAKS)

    return scan


def find_leaks(docs: DataFrame, benchmark: DataFrame, width: int = 10, into: str = "leaks") -> DataFrame:
    """``docs`` with a struct column: n_words, runs of word numbers that leak, items found.

    ``docs`` needs text, ``benchmark`` item_id and text.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    found = docs.withColumn(into, F.lit(None).cast(LEAKS))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast([(r["item"], r["text"]) for r in rows])

        found = found.withColumn(into, _scanner(shared, width)("text", into))
        if blocks > 1:  # so that only one block's windows are in memory at a time
            found = checkpointed(found)
    return found


@F.arrow_udf(T.StringType())
def _without_runs(texts: pa.Array, leaks: pa.Array) -> pa.Array:
    out = []
    for text, leak in zip(texts.to_pylist(), leaks.to_pylist()):
        if leak["runs"]:
            spans = [m.span() for m in WORD_PATTERN.finditer(text)]
            kept, last = [], 0
            for run in leak["runs"]:
                kept.append(text[last : spans[run["start"]][0]])
                last = spans[run["end"] - 1][1]
            text = "".join([*kept, text[last:]])
        out.append(text)
    return pa.array(out, pa.string())


def decontaminate(docs: DataFrame, benchmark: DataFrame, width: int = 10, spans_only: bool = False) -> DataFrame:
    """``docs`` without the documents that hold benchmark windows.

    With ``spans_only`` all documents stay and just the leaked words go, from
    the first character of a run's first word to the last one of its last.
    """
    found = find_leaks(docs, benchmark, width, "_leaks")
    if spans_only:
        return found.withColumn("text", _without_runs("text", "_leaks")).drop("_leaks")
    return found.where(F.size("_leaks.runs") == 0).drop("_leaks")


def benchmark_leaks_job(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document also occurs in the benchmark, and in which items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_leaks(docs, read_table(spark, folder, "benchmark"))
    n_hit = F.aggregate("leaks.runs", F.lit(0), lambda n, r: n + r["end"] - r["start"]).cast("long")
    return found.select(
        "doc_id",
        F.col("leaks.n_words").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size("leaks.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leaks.items", ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
        F.col("leaks.items").alias("items"),
    )
