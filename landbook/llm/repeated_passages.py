"""Remove passages that documents repeat from earlier documents.

A byte is removed if it lies in a string of 50 bytes that also occurs in a
document with a smaller doc_id.  The corpus is treated as one set of suffixes,
of which only those that start a repeated string matter and only the first 50
bytes count.  Suffixes are never sorted all at once:

1.  *Cover samples.*  Of the 31 strings of 20 bytes inside each 50-byte window
    the one with the smallest hash is the window's sample.  Equal windows have
    equal samples at the same place, whatever surrounds them, and about every
    sixteenth position is one.  The samples' hashes are dealt to buckets, and
    samples that occur in several documents are reported back to these.
2.  *Suffix buckets.*  Only windows with such a sample can repeat.  They are
    dealt to buckets by their sample, so equal windows meet, as short pieces of
    text that hold all windows of one sample.  Each bucket is sorted by itself
    and gives its windows the smallest doc_id they occur in.

Within a batch of documents, all but two occurrences of a common sample and all
but the first of a common piece are settled on the spot, so a passage found in
much of the corpus adds just a few rows for each batch to its bucket.

Defined results for unusual rows: a null text counts as empty; texts under 50
bytes, first occurrences, and repetitions within one document stay; rows that
repeat a doc_id never remove each other's text; a row without doc_id is
returned whole and removes nothing.  Only doc_id and text are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landbook.llm.tables import read_table

LENGTH, GRAM = 50, 20
#: Text handled at a time: what one pass of array operations covers, and one batch of output.
STRETCH, SLICE = 1 << 18, 1 << 23
#: Text per bucket, which bounds what a task sorts.
SAMPLE_BUCKET, SUFFIX_BUCKET = 32_000_000, 6_000_000

_PRIME = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.random.default_rng(4).integers(0, 1 << 64, 256, np.uint64)
_PLACE = np.uint64((1 << 20) - 1)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(32))


def _powers(n: int) -> np.uint64:
    return np.uint64(pow(int(_PRIME), n, 1 << 64))


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the 20 bytes from every position on, built from hashes of 1, 2, 4, 8 and 16."""
    h = _BYTES[data]
    four = None
    for n in (1, 2, 4, 8):
        h = h[:-n] * _powers(n) + h[n:]
        four = h if n == 2 else four
    return mixed(h[:-4] * _powers(4) + four[16:])


def window_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the 50 bytes from every position on."""
    h = gram_hashes(data)
    return mixed((h[:-30] * _PRIME + h[20:-10]) * _PRIME + h[30:])


def sampled_runs(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, last window and sample hash of every run of windows with one sample.

    ``data`` holds texts one after the other that end at ``ends``; no window
    spans two.
    """
    firsts, lasts, grams = [], [], []
    for start in range(0, max(len(data) - LENGTH + 1, 0), STRETCH):
        part = data[start : start + STRETCH + LENGTH - 1]
        h = gram_hashes(part)
        # equal hashes go by place, so the leftmost one is the sample
        least = (h & ~_PLACE) | np.arange(len(h), dtype=np.uint64)
        for n in (1, 2, 4, 8):
            least = np.minimum(least[:-n], least[n:])
        sample = (np.minimum(least[:-15], least[15:]) & _PLACE).astype(np.int32)
        near = ends[np.searchsorted(ends, start, "right") : np.searchsorted(ends, start + len(part), "right")]
        across = (near[:, None] - np.arange(1, LENGTH) - start).ravel()
        sample[across[(across >= 0) & (across < len(sample))]] = -1
        edges = np.flatnonzero(np.diff(sample)) + 1
        first, last = np.concatenate([[0], edges]), np.concatenate([edges, [len(sample)]]) - 1
        real = sample[first] >= 0
        firsts.append(first[real] + start)
        lasts.append(last[real] + start)
        grams.append(h[sample[first[real]]])
    if not firsts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(firsts), np.concatenate(lasts), np.concatenate(grams)


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of a batch of about SLICE bytes, with the text bytes and where each text ends."""
    sizes = pa.compute.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE)) + 1
    for a, b in zip([0, *cuts], [*cuts, len(sizes)]):
        if b > a:
            part = batch.slice(a, b - a)
            text = b"".join(x.as_buffer() for x in part["text"] if x.is_valid)
            yield part, np.frombuffer(text, np.uint8), np.cumsum(sizes[a:b])


def _ids(batch: pa.RecordBatch) -> np.ndarray:
    return np.stack([batch["doc_id"].to_numpy(), batch["text_key"].to_numpy()], axis=1)


def _by_group(order: np.ndarray, *keys: np.ndarray) -> Iterator[np.ndarray]:
    """``order`` cut wherever one of the keys, taken in that order, changes."""
    if len(order):
        change = np.zeros(len(order) - 1, bool)
        for key in keys:
            change |= key[order][1:] != key[order][:-1]
        yield from np.split(order, np.flatnonzero(change) + 1)


def _short(gram: np.ndarray, buckets: int) -> np.ndarray:
    """32 bits that tell a bucket's samples apart; a chance match only costs a look at the text."""
    return (gram // np.uint64(buckets)).astype(np.uint32)


def _first_of_each(sorted_keys: np.ndarray) -> np.ndarray:
    return np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1]]) if len(sorted_keys) else np.zeros(0, bool)


#: Where a piece of text starts in its document, and its length.
_PLACES = np.dtype([("at", "<i8"), ("width", "u1")])
_PACKED = "bucket int, settled boolean, ids binary, counts binary, first binary, second binary"
_PACKED_SCHEMA = pa.schema(
    [("bucket", pa.int32()), ("settled", pa.bool_()), *[(n, pa.binary()) for n in ("ids", "counts", "first", "second")]]
)


def _packed(bucket: np.ndarray, settled: bool, doc: np.ndarray, ids: np.ndarray, pack) -> pa.RecordBatch | None:
    """One row for each bucket: the ids of its documents, items per document, and packed items."""
    rows = []
    for items in _by_group(np.lexsort((doc, bucket)), bucket):
        docs, counts = np.unique(doc[items], return_counts=True)
        rows.append((int(bucket[items[0]]), settled, ids[docs].tobytes(), counts.astype(np.int32).tobytes(), *pack(items)))
    if not rows:
        return None
    columns = [pa.array(column, field.type) for column, field in zip(zip(*rows), _PACKED_SCHEMA)]
    return pa.RecordBatch.from_arrays(columns, schema=_PACKED_SCHEMA)


def _unpacked(table: pa.Table, *kinds) -> tuple[np.ndarray, ...]:
    """Ids of the documents, the document of each item, and the items' packed columns."""

    def joined(name: str, kind) -> np.ndarray:
        return np.frombuffer(b"".join(x.as_buffer() for x in table[name]), kind)

    ids, counts = joined("ids", np.int64).reshape(-1, 2), joined("counts", np.int32)
    return ids, np.repeat(np.arange(len(ids)), counts), *[joined(n, k) for n, k in zip(("first", "second"), kinds)]


#: A stretch of repeated text in a document, as first byte and the one after the last.
_STRETCHES = np.dtype([("start", "<i8"), ("end", "<i8")])
_FOUND = "doc_id bigint, text_key bigint, found binary"


def _reported(parts: int, *found: tuple[np.ndarray, np.ndarray, np.ndarray]) -> pa.Table:
    """What a bucket tells its documents, packed by groups of documents."""
    made = []
    for ids, doc, values in found:
        part = (mixed(ids[:, 0].astype(np.uint64)) % np.uint64(parts)).astype(np.int64)[doc]
        made.append(_packed(part, False, doc, ids, lambda i, values=values: (values[i].tobytes(), b"")))
    return pa.Table.from_batches([m for m in made if m is not None], _PACKED_SCHEMA)


def _by_document(kind):
    def gather(table: pa.Table) -> pa.Table:
        """One row for each document of a group, with all that was reported to it."""
        ids, doc, values = _unpacked(table, kind)
        order = np.lexsort((ids[:, 1][doc], ids[:, 0][doc]))
        groups = list(_by_group(order, ids[:, 0][doc], ids[:, 1][doc]))
        which = np.array([doc[g[0]] for g in groups], np.int64)
        return pa.table(
            {
                "doc_id": pa.array(ids[which, 0], pa.int64()),
                "text_key": pa.array(ids[which, 1], pa.int64()),
                "found": pa.array([values[g].tobytes() for g in groups], pa.binary()),
            }
        )

    return gather


def _sampler(buckets: int):
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, ends in _slices(batch):
                first, _, gram = sampled_runs(data, ends)
                doc = np.searchsorted(ends, first, "right")
                order = np.lexsort((doc, gram))
                order = order[_first_of_each(gram[order]) | _first_of_each(doc[order])]
                gram, doc = gram[order], doc[order]
                # the third and further documents of a sample need not be sent to know that it repeats
                begin = np.flatnonzero(_first_of_each(gram))
                nth = np.arange(len(gram)) - np.repeat(begin, np.diff(np.append(begin, len(gram))))
                ids = _ids(part)
                for settled, chosen in ((False, nth < 2), (True, nth >= 2)):
                    g, d = gram[chosen], doc[chosen]
                    bucket = (d if settled else g % np.uint64(buckets)).astype(np.int64) % buckets
                    short = _short(g, buckets)
                    made = _packed(bucket, settled, d, ids, lambda i, short=short: (short[i].tobytes(), b""))
                    if made is not None:
                        yield made

    return sample


def _repeated_samples(table: pa.Table) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The samples of one bucket that occur in several documents, for each of these."""
    ids, doc, gram = _unpacked(table.filter(pa.compute.invert(table["settled"])), np.uint32)
    order = np.argsort(gram, kind="stable")
    begin = np.flatnonzero(_first_of_each(gram[order]))
    owner = ids[:, 0][doc[order]]
    several = np.zeros(0, bool)
    if len(order):
        several = np.minimum.reduceat(owner, begin) != np.maximum.reduceat(owner, begin)
        several = np.repeat(several, np.diff(np.append(begin, len(order))))
    repeated = order[several]
    more_ids, more_doc, more_gram = _unpacked(table.filter(table["settled"]), np.uint32)
    return [(ids, doc[repeated], gram[repeated]), (more_ids, more_doc, more_gram)]


def _suffix_dealer(sample_buckets: int, buckets: int):
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch["found"].is_valid())
            for part, data, ends in _slices(batch):
                first, last, gram = sampled_runs(data, ends)
                doc = np.searchsorted(ends, first, "right")
                known = [np.frombuffer(x.as_buffer(), np.uint32) for x in part["found"]]
                of = np.repeat(np.arange(len(known)), [len(k) for k in known])
                chosen = np.isin((doc << 32) | _short(gram, sample_buckets), (of << 32) | np.concatenate(known))
                first, last, gram, doc = first[chosen], last[chosen], gram[chosen], doc[chosen]
                if not len(first):
                    continue
                ids = _ids(part)
                # pieces that are equal byte for byte: only the smallest document's goes on
                width = last - first + LENGTH
                whole = _piece_hashes(data, first, last)
                order = np.lexsort((ids[doc, 0], whole))
                begin = np.flatnonzero(_first_of_each(whole[order]))
                least = np.repeat(ids[doc[order[begin]], 0], np.diff(np.append(begin, len(order))))
                again = np.zeros(len(order), bool)
                again[order] = ids[doc[order], 0] > least
                at = first - np.concatenate([[0], ends])[doc]
                for settled, chosen in ((False, ~again), (True, again)):
                    f, w, d, a = first[chosen], width[chosen], doc[chosen], at[chosen]
                    bucket = (d if settled else gram[chosen] % np.uint64(buckets)).astype(np.int64) % buckets

                    def pack(i, f=f, w=w, a=a, settled=settled):
                        places = np.rec.fromarrays([a[i], w[i]], dtype=_PLACES).tobytes()
                        text = b"" if settled else data[_stretches(f[i], w[i])].tobytes()
                        return places, pa.compress(text, "zstd", asbytes=True)

                    made = _packed(bucket, settled, d, ids, pack)
                    if made is not None:
                        yield made

    return deal


def _stretches(first: np.ndarray, width: np.ndarray) -> np.ndarray:
    """All positions of the stretches that start at ``first``, one after the other."""
    begin = np.cumsum(width) - width
    return np.arange(width.sum()) + np.repeat(first - begin, width)


def _piece_hashes(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A hash of the bytes from each first window's start to its last window's end."""
    total = (last - first).astype(np.uint64)
    for at in (first, first + 20, first + 30, last, last + 20, last + 30):
        part = np.zeros(len(at), np.uint64)
        for k in range(0, GRAM, 4):  # four bytes at a time
            word = sum(data[at + k + b].astype(np.uint64) << np.uint64(8 * b) for b in range(4))
            part = mixed(part * _PRIME + word)
        total = mixed(total * _PRIME + part)
    return total


def _repeated_windows(table: pa.Table) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Stretches of one bucket's windows that a smaller document holds too, for each document."""
    pieces = table.filter(pa.compute.invert(table["settled"]))
    ids, doc, place = _unpacked(pieces, _PLACES)
    more_ids, more_doc, more = _unpacked(table.filter(table["settled"]), _PLACES)
    settled = (more_ids, more_doc, np.rec.fromarrays([more["at"], more["at"] + more["width"]], dtype=_STRETCHES))
    if not len(place):
        return [settled]
    at, width = place["at"], place["width"].astype(np.int64)
    sizes = [int(np.frombuffer(x.as_buffer(), _PLACES)["width"].sum(dtype=np.int64)) for x in pieces["first"]]
    text = b"".join(pa.decompress(x.as_buffer(), n, "zstd", asbytes=True) for x, n in zip(pieces["second"], sizes))
    text = np.frombuffer(text, np.uint8)
    begin = np.cumsum(width) - width
    window = _stretches(begin, width - LENGTH + 1)
    piece = np.repeat(np.arange(len(at)), width - LENGTH + 1)
    key = window_hashes(text)[window]
    owner = ids[:, 0][doc[piece]]
    order = np.argsort(key, kind="stable")
    first = np.flatnonzero(_first_of_each(key[order]))
    least = np.repeat(np.minimum.reduceat(owner[order], first), np.diff(np.append(first, len(order))))
    again = np.zeros(len(order), bool)
    again[order] = owner[order] > least
    # neighbouring windows of a piece become one stretch
    window, piece = window[again], piece[again]
    if not len(window):
        return [settled]
    new = np.concatenate([[True], (np.diff(window) != 1) | (np.diff(piece) != 0)])
    start = np.flatnonzero(new)
    end = np.append(start[1:], len(window)) - 1
    shift = (at - begin)[piece[start]]
    stretches = np.rec.fromarrays([window[start] + shift, window[end] + shift + LENGTH], dtype=_STRETCHES)
    return [(ids, doc[piece[start]], stretches), settled]


_CUT = T.StructType().add("n_bytes", T.LongType()).add("n_removed", T.LongType()).add("n_spans", T.LongType()).add("kept", T.BinaryType())
_CUT_ARROW = pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])


@F.arrow_udf(_CUT)
def _cut(texts: pa.Array, found: pa.Array) -> pa.Array:
    out = []
    for text, stretches in zip(texts, found):
        data = text.as_py().encode("utf-8", "replace") if text.is_valid else b""
        kept, last, spans = [], 0, 0
        if stretches.is_valid:
            pairs = np.frombuffer(stretches.as_buffer(), _STRETCHES)
            for start, end in pairs[np.argsort(pairs["start"], kind="stable")].tolist():
                if start > last or not spans:
                    spans += 1
                    kept.append(data[last:start])
                last = max(last, end)
        rest = b"".join([*kept, data[last:]])
        out.append({"n_bytes": len(data), "n_removed": len(data) - len(rest), "n_spans": spans, "kept": rest})
    return pa.array(out, _CUT_ARROW)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept), one row per row of ``docs``.

    ``kept`` holds the remaining bytes, which may end within a character.
    """
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    known = docs.where("doc_id is not null and octet_length(text) >= 50")
    sample_buckets = 1 + size // SAMPLE_BUCKET
    samples = known.mapInArrow(_sampler(sample_buckets), _PACKED)
    deal = _suffix_dealer(sample_buckets, 1 + size // SUFFIX_BUCKET)
    key = ["doc_id", "text_key"]

    def told(packed: DataFrame, judge, kind) -> DataFrame:
        """What ``judge`` finds in every bucket, one row for each document it concerns."""

        def report(table: pa.Table) -> pa.Table:
            return _reported(sample_buckets, *judge(table))

        reports = packed.groupBy("bucket").applyInArrow(report, _PACKED)
        return reports.groupBy("bucket").applyInArrow(_by_document(kind), _FOUND)

    repeated = told(samples, _repeated_samples, np.uint32)
    suffixes = docs.join(repeated, key, "left").mapInArrow(deal, _PACKED)
    stretches = told(suffixes, _repeated_windows, _STRETCHES)
    return docs.join(stretches, key, "left").select("doc_id", _cut("text", "found").alias("cut")).select("doc_id", "cut.*")


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier ones, and a digest of what is left."""
    made = remove_repeated_passages(read_table(spark, folder, "documents"))
    return made.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
