"""Texts scored by a small causal self-attention model, beside a word-frequency score.

The model predicts subword ids. It learns from every training text: in each of
:data:`ROUNDS` rounds all partitions train a copy of the weights on their own
texts, and the copies are averaged. It then scores every text in overlapping
windows: each id is scored once, with at least :data:`CONTEXT` earlier ids in view
where the text has them, by one masked attention over a batch of windows. An id is a leaf of a binary tree, so its probability takes
:data:`LEVELS` yes-or-no steps and no sum over the vocabulary.
"""

from __future__ import annotations

import base64
import copy
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

from stationflow.llm.packing import SPLIT
from stationflow.llm.storage import materialize
from stationflow.llm.text import ascii_lower, whole_text, words
from stationflow.llm.weighted_sampling import weighted_terms

LEVELS = 12
END, START = (1 << LEVELS) - 1, 1 << LEVELS
CONTEXT, SCORED = 64, 64
WIDTH = 16
BATCH, RATE = 32, 0.03
#: Times that the partitions' weights are averaged. Each round takes its own share of the texts.
ROUNDS = 8
#: Texts with fewer ids than this are gone through repeatedly until the model has seen so many.
LEAST_IDS = 2_000_000
#: Windows scored at once; their arrays fit a core's cache.
SCORING_BATCH = 32
#: Windows from which the texts read so far are scored or trained on.
GROUP = 2048
#: Stands for the end of a text among its words, none of which has a space.
END_WORD = " end"


def load_ranks(rank_file: str) -> dict[bytes, int]:
    """The first entries of a byte-level BPE rank file: every byte and the most common merges, one less than leaves."""
    with open(rank_file, "rb") as file:
        pairs = (line.split() for line in file)
        return {base64.b64decode(token): int(rank) for token, rank in pairs if int(rank) < END}


def make_subwords(ranks: dict[bytes, int]) -> Callable[[str], np.ndarray]:
    """A function from a text to its subword ids with the end id."""
    import tiktoken

    encoding = tiktoken.Encoding("subwords", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return lambda text: np.array([*encoding.encode_ordinary(text), END], np.int16)


def windows(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inputs (n, CONTEXT + SCORED) and the ids to predict (n, SCORED), -1 after the end of the text."""
    count = -(-len(ids) // SCORED)
    padded = np.full(count * SCORED + CONTEXT, START, np.int16)
    padded[CONTEXT:][1:len(ids)] = ids[:-1]
    inputs = np.lib.stride_tricks.sliding_window_view(padded, CONTEXT + SCORED)[::SCORED]
    targets = np.full(count * SCORED, -1, np.int16)
    targets[:len(ids)] = ids
    return inputs, targets.reshape(count, SCORED)


def window_groups(texts: Iterable[np.ndarray]) -> Iterator[list[tuple[np.ndarray, np.ndarray]]]:
    """The windows of each text. Short texts share a group; a long one is a group of any size."""
    waiting, size = [], 0
    for ids in texts:
        waiting.append(windows(ids))
        size += len(waiting[-1][0])
        if size >= GROUP:
            yield waiting
            waiting, size = [], 0
    if waiting:
        yield waiting


def _add_rows(out: np.ndarray, keys: np.ndarray, rows: np.ndarray) -> None:
    """Add to ``out`` the sums of the rows of each key. Equal keys stand together."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    out[keys[starts]] += np.add.reduceat(rows, starts)


class AttentionModel:
    """One causal attention layer and one hidden layer over subword ids, with a binary tree as output."""

    def __init__(self, seed: int = 0) -> None:
        rng, d = np.random.default_rng(seed), WIDTH
        shapes = {"embed": (START + 1, d), "place": (CONTEXT + SCORED, d), "query": (d, d), "key": (d, d), "value": (d, d),
                  "hidden": (d, 2 * d), "out": (2 * d, d), "node": (1 << LEVELS, d)}
        self.weights = {k: (rng.standard_normal(s) * 0.25).astype(np.float32) for k, s in shapes.items()}
        self.weights["node"] *= 0.1
        self.weights["bias"] = np.zeros(1 << LEVELS, np.float32)
        self.mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        self.steps = 0
        # Position CONTEXT + i may look at all inputs up to itself.
        seen = np.arange(CONTEXT + SCORED)[None, :] <= np.arange(CONTEXT, CONTEXT + SCORED)[:, None]
        self.mask = np.where(seen, 0, -1e9).astype(np.float32)
        leaf, level = np.arange(1 << LEVELS)[:, None], np.arange(LEVELS)[None, :]
        self.path = (1 << level) | (leaf >> (LEVELS - level))
        self.side = (1 - 2 * (leaf >> (LEVELS - 1 - level) & 1)).astype(np.float32)

    def forward(self, inputs: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Natural log-probability of each target, and what :meth:`gradients` needs."""
        w = self.weights
        x = w["embed"][inputs] + w["place"]
        late = x[:, CONTEXT:]
        q, k, v = late @ w["query"], x @ w["key"], x @ w["value"]
        scores = q @ k.transpose(0, 2, 1) / np.float32(WIDTH**0.5) + self.mask
        scores = np.exp(scores - scores.max(axis=2, keepdims=True))
        attention = scores / scores.sum(axis=2, keepdims=True)
        mixed = late + attention @ v
        hidden = np.maximum(mixed @ w["hidden"], 0)
        final = mixed + hidden @ w["out"]
        nodes, side = self.path.take(targets, axis=0), self.side.take(targets, axis=0)
        at_nodes = w["node"].take(nodes, axis=0)
        margin = side * ((at_nodes @ final[..., None])[..., 0] + w["bias"][nodes])
        log_p = -np.log(np.prod(1 + np.exp(-margin.astype(np.float64)), axis=2))
        return log_p, (inputs, x, q, k, v, attention, mixed, hidden, final, nodes, side, at_nodes, margin)

    def gradients(self, kept: tuple, used: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean negative log-probability over the ``used`` targets."""
        inputs, x, q, k, v, attention, mixed, hidden, final, nodes, side, at_nodes, margin = kept
        w, d = self.weights, WIDTH
        flat = lambda a, b: a.reshape(-1, a.shape[-1]).T @ b.reshape(-1, b.shape[-1])
        g = {name: np.zeros_like(value) for name, value in w.items()}
        d_score = (-side / (1 + np.exp(np.clip(margin, -30, 30))) * used[..., None] / used.sum()).astype(np.float32)
        # Sorted by the last node, ids below any node of the tree stand together.
        order = np.argsort(nodes[..., -1], axis=None)
        paths, shares, finals = nodes.reshape(-1, LEVELS)[order], d_score.reshape(-1, LEVELS)[order], final.reshape(-1, d)[order]
        for level in range(LEVELS):
            _add_rows(g["bias"], paths[:, level], shares[:, level])
            _add_rows(g["node"], paths[:, level], shares[:, level, None] * finals)
        d_final = (d_score[..., None, :] @ at_nodes)[..., 0, :]
        g["out"] = flat(hidden, d_final)
        d_hidden = d_final @ w["out"].T * (hidden > 0)
        g["hidden"] = flat(mixed, d_hidden)
        d_mixed = d_final + d_hidden @ w["hidden"].T
        d_attention = d_mixed @ v.transpose(0, 2, 1)
        d_v = attention.transpose(0, 2, 1) @ d_mixed
        d_scores = attention * (d_attention - (d_attention * attention).sum(axis=2, keepdims=True)) / np.float32(d**0.5)
        d_q, d_k = d_scores @ k, d_scores.transpose(0, 2, 1) @ q
        g["query"], g["key"], g["value"] = flat(x[:, CONTEXT:], d_q), flat(x, d_k), flat(x, d_v)
        d_x = d_k @ w["key"].T + d_v @ w["value"].T
        d_x[:, CONTEXT:] += d_mixed + d_q @ w["query"].T
        g["place"] = d_x.sum(axis=0)
        order = np.argsort(inputs, axis=None)
        _add_rows(g["embed"], inputs.reshape(-1)[order], d_x.reshape(-1, d)[order])
        return g

    def start_from(self, counts: np.ndarray) -> AttentionModel:
        """Let the tree nodes give each id its own frequency, from the count of every id."""
        for level in range(LEVELS):
            halves = (counts + 0.5).reshape(1 << level, 2, -1).sum(axis=2)
            self.weights["bias"][1 << level:2 << level] = np.log(halves[:, 0] / halves[:, 1])
        return self

    def fit(self, inputs: np.ndarray, targets: np.ndarray, steps: int, rate: float = RATE, seed: int = 0) -> AttentionModel:
        """Adam over batches of windows in random order. None comes again before all have been used."""
        rng = np.random.default_rng(seed)
        order = np.concatenate([rng.permutation(len(inputs)) for _ in range(-(-steps * BATCH // len(inputs)))])
        for at in range(0, steps * BATCH, BATCH):
            rows = order[at:at + BATCH]
            _, kept = self.forward(inputs[rows], targets[rows])
            self.steps += 1
            for name, g in self.gradients(kept, targets[rows] >= 0).items():
                mean, square = self.mean[name], self.square[name]
                mean += np.float32(0.1) * (g - mean)
                square += np.float32(0.01) * (g * g - square)
                size = np.sqrt(square / np.float32(1 - 0.99**self.steps)) + np.float32(1e-8)
                self.weights[name] -= np.float32(rate / (1 - 0.9**self.steps)) * mean / size
        return self

    def state(self) -> np.ndarray:
        """All that training changes, as one vector that can be averaged."""
        parts = (part[name].ravel() for part in (self.weights, self.mean, self.square) for name in self.weights)
        return np.concatenate([*parts, [self.steps]])

    def with_state(self, state: np.ndarray) -> AttentionModel:
        """A copy of the model with another :meth:`state`."""
        other, at = copy.deepcopy(self), 0
        for part in (other.weights, other.mean, other.square):
            for name, old in part.items():
                part[name] = state[at:at + old.size].reshape(old.shape).astype(np.float32)
                at += old.size
        other.steps = round(state[at])
        return other

    def scorer(self) -> Callable[[Iterable[np.ndarray]], Iterator[float]]:
        """A function from the ids of whole texts to each text's log10 probability.

        Gives what :meth:`forward` gives, for a fraction of its time: products of weights are taken once, each id's
        path through the tree is one row of a table, and nothing is kept for gradients.
        """
        w = self.weights
        match = w["query"] @ w["key"].T / np.float32(WIDTH**0.5)
        paths = w["node"][self.path] * self.side[..., None]
        biases = np.ascontiguousarray((w["bias"][self.path] * self.side).T)
        ones = np.ones(CONTEXT + SCORED, np.float32)

        def log_p(inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
            x = w["embed"].take(inputs, axis=0)
            x += w["place"]
            late = x[:, CONTEXT:].reshape(-1, WIDTH)
            scores = (late @ match).reshape(-1, SCORED, WIDTH) @ x.transpose(0, 2, 1)
            scores += self.mask
            np.minimum(scores, 80, out=scores)
            np.exp(scores, out=scores)
            mixed = (scores @ x).reshape(-1, WIDTH)
            mixed /= (scores.reshape(-1, CONTEXT + SCORED) @ ones)[:, None]
            mixed = late + mixed @ w["value"]
            final = mixed + np.maximum(mixed @ w["hidden"], 0) @ w["out"]
            ids = targets.reshape(-1)
            margin = np.einsum("nld,nd->ln", paths.take(ids, axis=0), final) + biases.take(ids, axis=1)
            return -np.log(np.prod(1 + np.exp(-margin.astype(np.float64)), axis=0))

        def log10(texts: Iterable[np.ndarray]) -> Iterator[float]:
            for waiting in window_groups(texts):
                yield from group(waiting)

        def group(waiting: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[float]:
            inputs, targets = map(np.concatenate, zip(*waiting, strict=True))
            sums = np.empty(len(inputs))
            for at in range(0, len(inputs), SCORING_BATCH):
                wanted = targets[at:at + SCORING_BATCH]
                found = log_p(inputs[at:at + SCORING_BATCH], wanted).reshape(wanted.shape)
                sums[at:at + SCORING_BATCH] = np.where(wanted >= 0, found, 0).sum(axis=1)
            starts = np.cumsum([0, *(len(one) for one, _ in waiting[:-1])])
            yield from (np.add.reduceat(sums, starts) / np.log(10)).tolist()

        return log10


def lower_words(text: str) -> list[bytes]:
    """The words of a text with A-Z lower-cased. On bytes, both steps touch ASCII only."""
    return text.encode().lower().split()


def model_text(text: str) -> str:
    """What the model reads: lower-cased words, a space before each."""
    return b"".join(b" " + word for word in lower_words(text)).decode()


def word_counts(df: DataFrame) -> DataFrame:
    """(term, c): how often each word, by its hash, and the end of a text stand in the non-null column ``text``.

    Each batch of texts is counted before anything is shuffled.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = Counter()
            for text in batch["text"]:
                seen.update(lower_words(text))
            yield pd.DataFrame({"word": [*(word.decode() for word in seen), END_WORD], "n": [*seen.values(), len(batch)]})

    counted = df.select("text").mapInPandas(count, "word string, n long")
    return counted.groupBy(F.xxhash64("word").alias("term")).agg(F.sum("n").alias("c")).where("c > 0")


def subword_ids(text: Column, ranks: dict[bytes, int]) -> Column:
    """The ids that the model reads of a non-null text, two bytes each."""
    def encode(texts: pd.Series) -> pd.Series:
        subwords = make_subwords(ranks)
        return pd.Series([subwords(model_text(t)).tobytes() for t in texts], dtype="object")

    return F.pandas_udf(encode, BinaryType())(text)


def id_counts(df: DataFrame) -> np.ndarray:
    """How often each id stands in the column ``ids``."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(1 << LEVELS, np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                seen += np.bincount(np.frombuffer(ids, np.int16), minlength=1 << LEVELS)
        yield pd.DataFrame({"id": np.flatnonzero(seen), "n": seen[seen > 0]})

    counts = np.zeros(1 << LEVELS, np.int64)
    for row in df.select("ids").mapInPandas(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[row["id"]] = row["n"]
    return counts


def train_round(df: DataFrame, model: AttentionModel, repeats: int, rate: float) -> AttentionModel:
    """Train a copy of the model on the ``ids`` of each partition, and average the copies by their windows."""
    def train(rows: Iterator) -> Iterator[tuple[int, np.ndarray]]:
        mine, n = copy.deepcopy(model), 0
        for group in window_groups(np.frombuffer(row["ids"], np.int16) for row in rows):
            inputs, targets = map(np.concatenate, zip(*group, strict=True))
            mine.fit(inputs, targets, -(-repeats * len(inputs) // BATCH), rate, seed=n)
            n += len(inputs)
        if n:
            yield n, n * mine.state()

    def add(a: tuple, b: tuple) -> tuple:
        return a[0] + b[0], a[1] + b[1]

    # Sums are merged on the executors first, so the driver gets few of them however many partitions there are.
    n, total = df.select("ids").rdd.mapPartitions(train).treeAggregate((0, 0.0), add, add)
    return model.with_state(total / n) if n else model


def fit_attention(df: DataFrame) -> AttentionModel:
    """Train on all rows (ids, part), where ``part`` deals them over the rounds. Without any, the model stays untrained."""
    model, counts = AttentionModel(), id_counts(df)
    if not counts.any():
        return model
    model.start_from(counts)
    passes = -(-LEAST_IDS // int(counts.sum()))
    for turn in range(ROUNDS):
        parts = {(turn * passes + i) % ROUNDS for i in range(min(passes, ROUNDS))}
        rate = RATE * min(1.0, 2 * (1 - turn / ROUNDS))
        model = train_round(df.where(F.col("part").isin(parts)), model, -(-passes // ROUNDS), rate)
    return model


def attention_score(ids: Column, model: AttentionModel) -> Column:
    """The model's log10 probability of a text, from its ids."""
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(list(model.scorer()(np.frombuffer(ids, np.int16) for ids in texts)), dtype="float64")

    return F.pandas_udf(score, DoubleType())(ids)


def score_texts(df: DataFrame, training: Column, rank_file: str, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row (id, n_tokens, n_known, train_tokens, base_score, score) per input row.

    ``training`` marks the rows to learn from. ``base_score`` sums the smoothed
    log10 frequencies of the words and the end among all training tokens, and
    ``score`` is the attention model's. A null or empty text is its end alone.
    """
    ranks = load_ranks(rank_file)
    body = whole_text(text)
    rows = df.select(F.col(id_column), F.xxhash64(body).alias("_print"), body.alias("text"), training.alias("_training"))
    # The id takes part, so that copies of one text are spread over the rounds.
    part = F.pmod(F.xxhash64(F.lit(9), "_print", id_column), F.lit(ROUNDS))
    encoded = materialize(rows.select(id_column, "_print", "_training", part.alias("part"),
                                      subword_ids(F.col("text"), ranks).alias("ids")), "subwords")
    model = fit_attention(encoded.where("_training").select("ids", "part"))
    scored = materialize(encoded.select(id_column, "_print", attention_score(F.col("ids"), model).alias("score")),
                         "attention-scores")
    terms = weighted_terms(rows, [id_column, "_print"],
                           F.array_append(words(ascii_lower(F.col("text"))), F.lit(END_WORD)))
    counts = materialize(word_counts(rows.where("_training")), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    smooth = F.log10((F.coalesce("c", F.lit(0)) + 0.5) / F.lit(total + 0.5 * (distinct + 1)))
    # Repeated rows add up in one group; each brings one end, so the number of ends tells how many they are.
    ends = F.sum((F.col("term") == F.xxhash64(F.lit(END_WORD))).cast("long"))
    base = terms.join(counts, "term", "left").groupBy(id_column, "_print").agg(
        (F.sum("weight") / ends).cast("long").alias("n_tokens"),
        (F.sum(F.when(F.col("c") > 0, F.col("weight")).otherwise(0)) / ends).cast("long").alias("n_known"),
        (F.sum(F.col("weight") * smooth) / ends).alias("base_score"))
    same = F.col("s._print").eqNullSafe(F.col("b._print")) & F.col(f"s.{id_column}").eqNullSafe(F.col(f"b.{id_column}"))
    return scored.alias("s").join(base.alias("b"), same).select(
        f"s.{id_column}", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
