"""Score texts with a small causal attention model over subword ids.

Texts are lower-cased words and an end.  A word enters the model as the id of
its leading subword, the longest piece of a public subword vocabulary that it
starts with.  One head of masked self-attention looks at the ids before a word,
up to a window's length, and predicts the class of the word's own id: frequent
ids have a class of their own, others share some.  Word counts of the whole
corpus, with one added to each, then divide a class among its words:

    P(word | text before) = P(class | ids before) * (count + 1) / (words + types + 1 of the class)

An unseen word has the count 0, so probabilities add up as in the unigram model
of whole words that is scored beside it as a baseline.

1.  *Counts.*  Words are counted over all training documents.  The most
    frequent ones, a fixed number, are broadcast with their counts; all others
    are looked up by a join.
2.  *Training.*  Training documents are used whole, window after window.  Each
    task trains on one half of its documents with numpy, starting from shared
    weights; the results are averaged by their number of windows, and this is
    done again with the other half.
3.  *Scoring.*  Documents are laid out in overlapping windows.  The second half
    of a window is scored and the first half is context, so every word is
    scored once.

Defined results for unusual rows: a null text counts as empty and consists of
its end alone; repeated rows each get the same scores; without training
documents all classes are equally likely.  Existing columns with a result's
name are replaced.
"""

from __future__ import annotations

import base64
import math
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landbook.llm.tables import id_bucket, read_table
from landbook.session import checkpointed

#: Words that are broadcast with their counts.
FREQUENT = 150_000
#: Subwords that the model tells apart; all others share one input.  One more stands for the end.
INPUTS = 1024
END = INPUTS
CLASSES, WIDTH = 64, 16
#: Words scored in a window, and as many before them as context.
STRIDE = 16
#: Words, and bytes of one text, that a training task lays out at a time.
PORTION, PIECE = 400_000, 1 << 20
#: Tasks' weights averaged at a time.
AVERAGED = 64
#: Windows in one training step, and scored at a time.
BATCH = 64
#: Bytes of several texts that are split into words at a time.
TOGETHER = 1 << 25
#: Words after which windows for scoring start anew, and how often they do before words are looked up again.
SCORED, LOOKED_UP = 100_000, 8

#: Shows bytes as a space or as a part of a word.
_MARKS = bytes(ord(" ") if bytes([b]).isspace() else ord("x") for b in range(256))


def lowered(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace").lower()


def words_of(text: str | None) -> list[bytes]:
    """The words of one text; ``split_words`` finds the same in many at once."""
    return lowered(text).split()


def number_of_words(data: bytes) -> int:
    """As many as ``data.split()`` has, without making them."""
    return (b" " + data).translate(_MARKS).count(b" x")


def split_words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, one text after the other, and the number of them in each."""
    trimmed = pc.ascii_trim_whitespace(pa.array(texts, pa.string()))
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return words.flatten().cast(pa.binary()), pc.list_value_length(words).fill_null(0).to_numpy().astype(np.int64)


def _pieces(text: str | None) -> Iterator[tuple[bytes, bool]]:
    """A text in lower case, PIECE bytes or little more at a time, and whether it ends there."""
    data, start = lowered(text), 0
    while cut := re.compile(rb"\s").search(data, start + PIECE):
        yield data[start : cut.start()], False
        start = cut.start()
    yield data[start:], True


def _portions(texts: Iterable[str | None], most: float = PORTION) -> Iterator[tuple[list[bytes], bool]]:
    """Texts of about ``most`` words at a time, and whether the last of them ends there or goes on in the next portion."""
    portion, size, data = [], 0, 0
    for text in texts:
        for piece, ends in _pieces(text):
            portion.append(piece)
            size += number_of_words(piece) + 1
            data += len(piece)
            if size > most or data > TOGETHER or not ends:
                yield portion, ends
                portion, size, data = [], 0, 0
    if portion:
        yield portion, True


def read_subwords(path: str) -> dict[bytes, int]:
    """Ids of the pieces in a rank file that can begin a lower-cased word.

    In these files, a piece at the start of a word begins with a space.
    """
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    return {p[1:]: i for p, i in ranks.items() if p[:1] == b" " and p == p.lower() and b" " not in p[1:]}


def leading_subword(subwords: dict[bytes, int], word: bytes, longest: int) -> int:
    """Id of the longest piece that ``word`` starts with; a lone space is always one."""
    for size in range(min(len(word), longest), 0, -1):
        if (found := subwords.get(word[:size])) is not None:
            return found
    return subwords.get(b"", 0)


def _turned(matrices: np.ndarray) -> np.ndarray:
    """Each matrix transposed and laid out anew, which makes products of small ones about twice as fast."""
    return np.ascontiguousarray(matrices.transpose(0, 2, 1))


class Attention:
    """One causal self-attention head between an input and an output layer.

    ``weights`` are one vector: queries, keys, values and a direct path for
    each input, an output layer, its bias, and a bias for each distance.
    """

    SHAPES = ((INPUTS + 1, WIDTH),) * 4 + ((WIDTH, CLASSES), (CLASSES,), (2 * STRIDE,))
    SIZE = sum(math.prod(s) for s in SHAPES)

    def __init__(self, weights: np.ndarray):
        self.weights = weights
        cuts = np.cumsum([math.prod(s) for s in self.SHAPES])[:-1]
        parts = [p.reshape(s) for p, s in zip(np.split(weights, cuts), self.SHAPES)]
        self.query, self.key, self.value, self.direct, self.out, self.bias, self.near = parts

    @classmethod
    def start(cls, class_odds: np.ndarray) -> Attention:
        model = cls(np.random.default_rng(3).normal(0, 0.3, cls.SIZE).astype(np.float32))
        model.bias[:], model.near[:] = np.log(class_odds), -0.2 * np.arange(2 * STRIDE)
        return model

    def forward(self, inputs: np.ndarray, fresh: np.ndarray, scored: int):
        """Odds of the class after each of the last ``scored`` inputs of every window, and the logs of their sums.

        The odds are logs too; less the latter they are log probabilities.  An
        input attends to itself and those before it, back to where its text
        starts, at place ``fresh`` of the window.
        """
        size = inputs.shape[1]
        places = np.arange(size)
        back = places[size - scored :, None] - places
        near = np.where(back >= 0, self.near[np.clip(back, 0, 2 * STRIDE - 1)], np.float32(-np.inf))
        share = self.query.take(inputs[:, size - scored :], axis=0) @ _turned(self.key.take(inputs, axis=0))
        share += near
        np.exp(np.minimum(share, 60, out=share), out=share)
        begun = np.flatnonzero((fresh > 0).any(axis=1))  # few windows hold the start of a text
        share[begun] *= places >= fresh[begun, size - scored :, None]
        share /= share.sum(axis=2, keepdims=True)
        hidden = share @ self.value.take(inputs, axis=0)
        hidden += self.direct.take(inputs[:, size - scored :], axis=0)
        odds = hidden.reshape(-1, WIDTH) @ self.out
        odds += self.bias
        np.clip(odds, -60, 60, out=odds)
        return odds, np.log(np.exp(odds).sum(axis=1, keepdims=True)), hidden, share, back

    def gradient(self, inputs: np.ndarray, fresh: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Of the mean loss over all targets but those of -1, in the layout of ``weights``."""
        wrong, total, hidden, share, back = self.forward(inputs, fresh, inputs.shape[1])
        wrong -= total
        np.exp(wrong, out=wrong)
        wrong[np.arange(target.size), target.ravel()] -= 1
        wrong[target.ravel() < 0] = 0
        wrong /= max((target >= 0).sum(), 1)
        wrong = wrong.reshape(*target.shape, CLASSES)
        d_hidden = wrong @ self.out.T
        d_scores = d_hidden @ _turned(self.value.take(inputs, axis=0))
        d_scores -= (share * d_scores).sum(axis=2, keepdims=True)
        d_scores *= share

        cells = (inputs.reshape(-1, 1) * WIDTH + np.arange(WIDTH)).ravel()

        def by_input(x: np.ndarray) -> np.ndarray:
            return np.bincount(cells, x.ravel(), (INPUTS + 1) * WIDTH)

        parts = [
            by_input(d_scores @ self.key.take(inputs, axis=0)),
            by_input(d_scores.transpose(0, 2, 1) @ self.query.take(inputs, axis=0)),
            by_input(share.transpose(0, 2, 1) @ d_hidden),
            by_input(d_hidden),
            np.tensordot(hidden, wrong, axes=((1, 0), (1, 0))),
            wrong.sum(axis=(0, 1)),
            np.bincount(np.clip(back, 0, 2 * STRIDE - 1).ravel(), d_scores.sum(axis=0).ravel(), 2 * STRIDE),
        ]
        return np.concatenate([p.ravel() for p in parts]).astype(np.float32)

    def train(self, portions: Iterable[tuple[np.ndarray, ...]], rate: float, passes: int) -> int:
        """Adam over the windows of each portion in random order, ``passes`` times; returns their number."""
        mean, square, change = np.zeros((3, self.SIZE), np.float32)
        order, step, windows = np.random.default_rng(5), 0, 0
        for portion in portions:
            n = len(portion[0])
            windows += n
            for some in (s for _ in range(passes) for s in np.array_split(order.permutation(n), math.ceil(n / BATCH))):
                g, step = self.gradient(*(part[some] for part in portion)), step + 1
                mean += np.multiply(np.subtract(g, mean, out=change), 0.1, out=change)
                g *= g
                g -= square
                g *= 0.01
                square += g
                np.sqrt(np.divide(square, 1 - 0.99**step, out=g), out=g)
                g += 1e-6
                np.multiply(mean, rate / (1 - 0.9**step), out=change)
                change /= g
                self.weights -= change
        return windows


def classes_of_inputs() -> np.ndarray:
    """Class of each input: frequent ones and the end have their own, the others share some."""
    inputs, alone = np.arange(INPUTS + 1), CLASSES * 3 // 4
    shared = alone + inputs % (CLASSES - alone - 1)
    return np.where(inputs == END, CLASSES - 1, np.where(inputs < alone, inputs, shared))


def _text_starts(sizes: np.ndarray) -> np.ndarray:
    """For each place of texts laid one after the other, where its text starts."""
    return np.repeat(np.cumsum(sizes) - sizes, sizes)


class Scorer:
    """What a task needs to score texts or to train on them, from broadcast values."""

    def __init__(self, subwords, input_of, words, counts, inputs, weights):
        self.subwords, self.input_of = subwords, input_of
        self.longest: dict[bytes, int] = {}  # piece with the same first three bytes
        for piece in subwords:
            self.longest[piece[:3]] = max(self.longest.get(piece[:3], 0), len(piece))
        self.words = pa.array(words, pa.binary())
        self.counts, self.inputs = counts, inputs
        self.model = Attention(weights)

    def lay_out(self, texts: list[bytes]):
        """Inputs of all words and ends, the number of them in each text, and what is known of the words.

        The latter is the place of each word among the frequent ones, or -1,
        and the list of those that are not frequent.
        """
        words, sizes = split_words(texts)
        at = pc.index_in(words, value_set=self.words).fill_null(-1).to_numpy().astype(np.int64)
        rare = words.filter(pa.array(at < 0))
        inputs = self.inputs[at]
        if len(rare):
            leading = [leading_subword(self.subwords, w, self.longest.get(w[:3], 2)) for w in rare.to_pylist()]
            inputs[at < 0] = self.input_of[leading]
        return np.insert(inputs, np.cumsum(sizes), END), sizes + 1, at, rare

    def class_odds(self, inputs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Natural log probability of each word's class, given the words before it in its text."""
        # before a text's first word stands an end, so what the model sees is one place behind
        pad = -len(inputs) % STRIDE
        before = np.insert(inputs[:-1], 0, END)
        before[np.cumsum(sizes)[:-1]] = END
        shown = np.pad(before, (STRIDE, pad), constant_values=END)
        start = np.pad(_text_starts(sizes) + STRIDE, (STRIDE, pad))
        target = np.pad(classes_of_inputs()[inputs], (0, pad))
        windows = np.lib.stride_tricks.sliding_window_view(shown, 2 * STRIDE)[::STRIDE]
        fresh = np.lib.stride_tricks.sliding_window_view(start, 2 * STRIDE)[::STRIDE]
        odds = np.empty(target.shape, np.float32)
        for i in range(0, len(windows), BATCH):
            some = slice(i, i + BATCH)
            place = fresh[some] - STRIDE * np.arange(i, i + len(windows[some]))[:, None]
            each, total, *_ = self.model.forward(windows[some], place, STRIDE)
            words = slice(i * STRIDE, i * STRIDE + len(each))
            odds[words] = each[np.arange(len(each)), target[words]] - total[:, 0]
        return odds[: len(inputs)]

    def windows(self, texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Training windows over whole texts, in portions: inputs, text starts, and classes to predict.

        Windows follow each other without a gap, also from one portion to the
        next; the class is -1 where the last one is filled up.
        """
        size, class_of = 2 * STRIDE, classes_of_inputs()
        rows, at = np.zeros((3, 0), np.int64), 0  # inputs, starts and classes not handed on yet, and their place
        last, begun = END, 0

        def cut(n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            inputs, start, target = rows[:, : n * size].reshape(3, n, size)
            return inputs, start - at - size * np.arange(n)[:, None], target

        for portion, ends in _portions(texts):
            inputs, sizes, *_ = self.lay_out(portion)
            if not ends:
                inputs, sizes[-1] = inputs[:-1], sizes[-1] - 1
            place = at + rows.shape[1]
            starts = np.cumsum(sizes) - sizes + place
            starts[0] = begun
            begun = place + len(inputs) if ends else starts[-1]
            before = np.append(last, inputs)
            last = before[-1]
            rows = np.hstack([rows, [before[:-1], np.repeat(starts, sizes), class_of[inputs]]])
            if n := rows.shape[1] // size:
                yield cut(n)
                rows, at = rows[:, n * size :], at + n * size
        if pad := -rows.shape[1] % size:
            rows = np.hstack([rows, np.repeat([[END], [0], [-1]], pad, axis=1)])
            yield cut(1)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for portion, _ in _portions((text.as_py() for batch in batches for text in batch["text"]), math.inf):
        counts = split_words(portion)[0].value_counts()
        yield pa.RecordBatch.from_arrays(counts.flatten(), ["word", "n"])


def _subword_counter(shared):
    """Words and types of each leading subword, from a table of word counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = shared.value
        longest = max(map(len, subwords), default=0)
        totals: dict[int, list[int]] = {}
        for batch in batches:
            for word, n in zip(batch["word"].to_pylist(), batch["n"].to_pylist()):
                total = totals.setdefault(leading_subword(subwords, word, longest), [0, 0])
                total[0] += n
                total[1] += 1
        rows = [(i, n, types) for i, (n, types) in totals.items()]
        columns = [pa.array([r[k] for r in rows], pa.int64()) for k in range(3)]
        yield pa.RecordBatch.from_arrays(columns, ["subword", "n", "types"])

    return count


def _most_frequent(counts: DataFrame) -> DataFrame:
    """Words from a count on that at most FREQUENT words reach, without sorting them all."""
    step = F.floor(8 * F.log2("n"))
    left, least = FREQUENT, None
    for row in counts.groupBy(step.alias("step")).count().orderBy(F.col("step").desc()).collect():
        left -= row["count"]
        if left < 0:
            break
        least = row["step"]
    return counts.where(step >= least) if least is not None else counts.limit(0)


def _trainer(shared, passes: int, rate: float):
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(**shared.value)
        model = Attention(scorer.model.weights.copy())
        texts = (text.as_py() for batch in batches for text in batch["text"])
        if n := model.train(scorer.windows(texts), rate, passes):
            yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([model.weights.tobytes()])], ["n", "weights"])

    return train


def _averaged(table: pa.Table) -> pa.Table:
    n = table["n"].to_numpy()
    total = sum(np.frombuffer(w.as_buffer(), np.float32) * (k / n.sum()) for w, k in zip(table["weights"], n))
    return pa.table({"n": [int(n.sum())], "weights": [total.astype(np.float32).tobytes()]})


def _average(trained: DataFrame) -> bytes | None:
    """The average of all rows' weights by n, taken over groups of about AVERAGED rows, level by level."""
    trained = checkpointed(trained)
    while (rows := trained.count()) > 1:
        groups = F.pmod(F.xxhash64("weights"), F.lit(math.ceil(rows / AVERAGED) if rows > AVERAGED else 1))
        trained = checkpointed(trained.groupBy(groups).applyInArrow(_averaged, "n bigint, weights binary"))
    row = trained.first()
    return bytes(row["weights"]) if row else None


def train(docs: DataFrame, subwords: dict[bytes, int], rounds: int = 2, passes: int = 1) -> tuple[dict, DataFrame, np.ndarray]:
    """Learn from the texts of ``docs``, each of which is gone over ``passes`` times.

    Returns the values for a Scorer, the counts of all words, and the words
    (ends included) and types of each class.
    """
    context = docs.sparkSession.sparkContext
    words = docs.select("text").mapInArrow(_count_words, "word binary, n bigint")
    counts = checkpointed(words.groupBy("word").agg(F.sum("n").alias("n")))
    n_docs = docs.count()
    of_subword = counts.mapInArrow(_subword_counter(context.broadcast(subwords)), "subword bigint, n bigint, types bigint")
    of_subword = of_subword.groupBy("subword").agg(F.sum("n").alias("n"), F.sum("types").alias("types"))
    seen = np.zeros((max(subwords.values(), default=0) + 1, 2))
    for row in of_subword.collect():  # one row per piece of the vocabulary
        seen[row["subword"]] = row["n"], row["types"]
    input_of = np.full(len(seen), INPUTS - 1)
    frequent = np.argsort(-seen[:, 0], kind="stable")[: INPUTS - 1]
    input_of[frequent] = np.arange(len(frequent))
    class_of = classes_of_inputs()
    of_class = np.stack([np.bincount(class_of[input_of], column, CLASSES) for column in seen.T], axis=1)
    of_class[class_of[END]] = n_docs, n_docs > 0
    odds = of_class[:, 0] + 0.5

    top = _most_frequent(counts).collect()
    known = [bytes(r["word"]) for r in top]
    longest = max(map(len, subwords), default=0)
    values = {
        "subwords": subwords,
        "input_of": input_of,
        "words": known,
        "counts": np.array([r["n"] for r in top], np.int64),
        "inputs": np.append(input_of[[leading_subword(subwords, w, longest) for w in known] or [0]], 0),
        "weights": Attention.start(odds / odds.sum()).weights,
    }
    for turn in range(rounds):
        task = _trainer(context.broadcast(values), passes, 0.02 / (1 + 3 * turn))
        part = docs.select("text").where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == turn)
        trained = part.mapInArrow(task, "n bigint, weights binary")
        if weights := _average(trained):
            values["weights"] = np.frombuffer(weights, np.float32).copy()
    return values, counts, of_class


_SCORED = "struct<n_words:bigint,n_known:bigint,logs:double,rare:array<binary>,classes:double>"
_SCORED_ARROW = pa.struct(
    [("n_words", pa.int64()), ("n_known", pa.int64()), ("logs", pa.float64()), ("rare", pa.list_(pa.binary())), ("classes", pa.float64())]
)


def _scoring(shared, of_class: np.ndarray):
    """Per text: words, frequent ones, their logs of count + 1, the others, and the classes' part of the score."""

    @F.arrow_udf(_SCORED)
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Scorer(**shared.value)
        logs = np.append(np.log10(scorer.counts + 1.0), 0.0)
        within = np.log10(of_class.sum(axis=1) + 1)[classes_of_inputs()]

        def scored(texts: list[bytes], cuts: list[int]) -> pa.Array:
            inputs, sizes, at, rare = scorer.lay_out(texts)
            groups = zip(np.split(inputs, np.cumsum(sizes)[np.array(cuts) - 1]), np.split(sizes, cuts))
            each = np.concatenate([scorer.class_odds(*group) for group in groups if len(group[1])])
            each = each / math.log(10) - within[inputs]
            ends = np.append(0, np.cumsum(sizes - 1))
            unseen = np.append(0, np.cumsum(at < 0))[ends]
            known = np.append(0.0, np.cumsum(logs[at]))[ends]
            columns = [
                pa.array(sizes - 1),
                pa.array(sizes - 1 - np.diff(unseen)),
                pa.array(np.diff(known)),
                pa.ListArray.from_arrays(pa.array(unseen.astype(np.int32)), rare),
                pa.array(np.add.reduceat(each, np.cumsum(sizes) - sizes)),
            ]
            return pa.StructArray.from_arrays(columns, fields=list(_SCORED_ARROW))

        for batch in batches:
            parts, texts, cuts, size = [], [], [], 0
            for text in batch:
                texts.append(lowered(text.as_py()))
                size += number_of_words(texts[-1])
                if size > SCORED:
                    cuts.append(len(texts))
                    size = 0
                if len(cuts) == LOOKED_UP:
                    parts.append(scored(texts, cuts))
                    texts, cuts = [], []
            if texts:
                parts.append(scored(texts, cuts or [len(texts)]))
            yield pa.concat_arrays(parts) if parts else pa.array([], _SCORED_ARROW)

    return score


def score_texts(docs: DataFrame, learn_from: DataFrame, vocabulary_path: str) -> DataFrame:
    """``docs`` without text, with n_tokens, n_known, train_tokens, base_score and score.

    The scores are log10 probabilities; tokens are words and the end of a text.
    """
    made = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    values, counts, of_class = train(learn_from, read_subwords(vocabulary_path))
    score = _scoring(docs.sparkSession.sparkContext.broadcast(values), of_class)
    scored = docs.drop(*made).withColumn("_s", score("text")).drop("text")
    scored = checkpointed(scored.withColumn("_row", F.monotonically_increasing_id()))
    rare = scored.select("_row", F.explode("_s.rare").alias("word")).join(counts, "word")
    rare = rare.groupBy(F.col("_row").alias("_of")).agg(
        F.count(F.lit(1)).alias("_found"), F.sum(F.log10(F.col("n") + 1)).alias("_logs")
    )
    tokens, types = (int(x) for x in of_class.sum(axis=0))
    ends = int(of_class[CLASSES - 1, 0])
    n_tokens = F.col("_s.n_words") + 1
    logs = F.col("_s.logs") + F.coalesce("_logs", F.lit(0.0)) + math.log10(ends + 1)
    return (
        scored.join(rare, F.col("_row") == F.col("_of"), "left")
        .withColumn("n_tokens", n_tokens)
        .withColumn("n_known", F.col("_s.n_known") + F.coalesce("_found", F.lit(0)) + int(ends > 0))
        .withColumn("train_tokens", F.lit(tokens).cast("long"))
        .withColumn("base_score", logs - n_tokens * math.log10(tokens + types + 1))
        .withColumn("score", logs + F.col("_s.classes"))
        .drop("_s", "_row", "_of", "_found", "_logs")
    )


def language_model_job(spark: SparkSession, folder: str, vocabulary_path: str | None = None) -> DataFrame:
    """Scores of all documents by models of six sevenths of them.

    The vocabulary is a rank file of a byte-level tokenizer, by default the
    multilingual one in the folder that TOKENIZER_DIR names.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(id_bucket(F.col("doc_id"), 7) == 2, F.lit(False))
    return score_texts(docs.withColumn("held_out", held_out), docs.where(~held_out), path)
