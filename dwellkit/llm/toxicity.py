"""Toxic passages: a small recurrent network over overlapping windows of words.

Every word is described by how strongly the word itself, its beginnings and its
character n-grams point to toxic documents.  A bidirectional gated recurrent network reads
these inputs, attention pools its states, and a document scores as its most
toxic window.  Training and scoring are plain numpy.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellkit.llm.hashing import Buffer, in_chunks, shingle_sets


@dataclass(frozen=True)
class ToxicityConfig:
    """Network and training sizes.

    ``sample`` bounds the labelled documents that training reads and
    ``sample_chars`` their text; everything else covers all rows.  ``stems`` and
    ``grams`` are the byte lengths of word beginnings and of n-grams.
    """

    window: int = 64
    hidden: int = 12
    grams: tuple[int, ...] = (4, 6)
    stems: tuple[int, ...] = (5, 8)
    buckets: int = 1 << 18
    sample: int = 6000
    sample_chars: int = 40_000_000
    folds: int = 4
    steps: int = 500
    batch: int = 256
    rate: float = 0.01
    threshold: float = 0.7
    seed: int = 5


class Evidence:
    """Smoothed log-odds of toxic documents per hashed word, word beginning and character n-gram."""

    def __init__(self, config: ToxicityConfig):
        self.config = config
        self.kinds = 1 + len(config.stems) + len(config.grams)
        self.tables = np.zeros((self.kinds, config.buckets), dtype=np.float32)

    def keys(self, texts: list[bytes]) -> tuple[Buffer, list[tuple[np.ndarray, np.ndarray]]]:
        """For each kind: bucket of every word, beginning or n-gram, and the word it belongs to."""
        buffer = Buffer([t.lower() for t in texts])
        mask = np.uint64(self.config.buckets - 1)
        out = [((buffer.words() & mask).astype(np.int64), np.arange(len(buffer.starts)))]
        lengths = buffer.ends - buffer.starts
        for n in self.config.stems:
            stem = buffer.hash_spans(buffer.starts, np.minimum(buffer.ends, buffer.starts + n))
            out.append(((stem & mask).astype(np.int64), out[0][1]))
        for n in self.config.grams:
            count = np.maximum(lengths - n + 1, 0)
            word = np.repeat(np.arange(len(lengths)), count)
            at = np.arange(len(word)) - np.repeat(np.cumsum(count) - count, count) + buffer.starts[word]
            out.append(((buffer.hash_spans(at, at + n) & mask).astype(np.int64), word))
        return buffer, out

    def count(self, texts: list[bytes], toxic: np.ndarray) -> np.ndarray:
        """Documents of each class that have each bucket, by kind: (2, kinds, buckets)."""
        counts = np.zeros((2, self.kinds, self.config.buckets), dtype=np.float32)
        at = 0
        for chunk in in_chunks(texts):
            buffer, keys = self.keys(chunk)
            doc = np.repeat(np.arange(len(chunk)), np.diff(buffer.first_word))
            for kind, (bucket, word) in enumerate(keys):
                pairs = np.unique(doc[word] * self.config.buckets + bucket)
                label = toxic[at + pairs // self.config.buckets]
                np.add.at(counts, (label, kind, pairs % self.config.buckets), 1)
            at += len(chunk)
        return counts

    def fit(self, counts: np.ndarray, sizes: np.ndarray) -> None:
        """Set the tables; evidence from few documents shrinks towards none."""
        share = sizes[1] / max(1, sizes.sum())
        seen = counts.sum(axis=0)
        rate = (counts[1] + 2 * share) / (seen + 2)
        self.tables = (np.log(rate / (1 - rate)) - np.log(share / (1 - share))).astype(np.float32)

    def inputs(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Features of every word (word, its beginnings, strongest n-gram of each length), and each text's first word."""
        buffer, keys = self.keys(texts)
        out = np.zeros((len(buffer.starts), self.kinds), dtype=np.float32)
        for kind, (bucket, word) in enumerate(keys):
            value = self.tables[kind][bucket]
            if kind <= len(self.config.stems):
                out[:, kind] = value
            elif len(word):
                first = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
                out[word[first], kind] = np.maximum.reduceat(value, first)
        return out, buffer.first_word


def window_starts(n_words: int, window: int) -> np.ndarray:
    """Starts of windows that overlap by half and cover every word."""
    last = max(0, n_words - window)
    return np.unique(np.append(np.arange(0, last + 1, window // 2), last))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """Bidirectional gated recurrent network with attention pooling."""

    def __init__(self, inputs: int, hidden: int, seed: int):
        rng = np.random.default_rng(seed)

        def start(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) / np.sqrt(shape[-2])).astype(np.float32)

        self.hidden = hidden
        self.weights = {
            "W": start(2, inputs, 3 * hidden), "U": start(2, hidden, 3 * hidden),
            "b": np.zeros((2, 1, 3 * hidden), dtype=np.float32),
            "A": start(2 * hidden, hidden), "a": start(hidden, 1),
            "v": start(2 * hidden, 1), "c": np.zeros(1, dtype=np.float32)}

    def forward(self, x: np.ndarray, mask: np.ndarray, keep: bool = False) -> tuple[np.ndarray, dict]:
        """Log-odds of windows ``x`` (time, window, input); ``mask`` marks real words."""
        p, h, (steps, n, _) = self.weights, self.hidden, x.shape
        both = np.stack([x, x[::-1]], axis=1)
        real = np.stack([mask, mask[::-1]], axis=1)[..., None].astype(np.float32)
        into = both @ p["W"] + p["b"]
        states = np.zeros((steps + 1, 2, n, h), dtype=np.float32)
        gates = np.zeros((steps, 2, n, 3 * h), dtype=np.float32) if keep else None
        for t in range(steps):
            back = states[t] @ p["U"]
            zr = _sigmoid(into[t, ..., :2 * h] + back[..., :2 * h])
            new = np.tanh(into[t, ..., 2 * h:] + zr[..., h:] * back[..., 2 * h:])
            states[t + 1] = states[t] + real[t] * zr[..., :h] * (new - states[t])
            if keep:
                gates[t, ..., :2 * h], gates[t, ..., 2 * h:] = zr, new
        joint = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=-1)
        hidden = np.tanh(joint @ p["A"])
        energy = np.where(mask, (hidden @ p["a"])[..., 0], -1e9)
        weight = np.exp(energy - energy.max(axis=0))
        weight = (weight / weight.sum(axis=0))[..., None].astype(np.float32)
        pooled = (weight * joint).sum(axis=0)
        return (pooled @ p["v"] + p["c"])[:, 0], {
            "both": both, "real": real, "states": states, "gates": gates, "joint": joint,
            "hidden": hidden, "weight": weight, "pooled": pooled}

    def gradients(self, kept: dict, error: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the weights, given the derivative of the loss by the log-odds."""
        p, h = self.weights, self.hidden
        error = error[:, None].astype(np.float32)
        joint, weight, hidden = kept["joint"], kept["weight"], kept["hidden"]
        g = {"v": kept["pooled"].T @ error, "c": error.sum(axis=0)}
        pooled = error @ p["v"].T
        toward = (joint * pooled).sum(axis=-1, keepdims=True)
        energy = weight * (toward - (weight * toward).sum(axis=0))
        g["a"] = np.einsum("tnh,tno->ho", hidden, energy)
        inner = energy @ p["a"].T * (1 - hidden ** 2)
        g["A"] = np.einsum("tnj,tnh->jh", joint, inner)
        outer = weight * pooled + inner @ p["A"].T
        outer = np.stack([outer[..., :h], outer[::-1, :, h:]], axis=1)
        into = np.zeros(kept["gates"].shape, dtype=np.float32)
        g["U"] = np.zeros_like(p["U"])
        state = np.zeros_like(kept["states"][0])
        for t in range(len(outer) - 1, -1, -1):
            state = state + outer[t]
            before, real = kept["states"][t], kept["real"][t]
            z, r, new = (kept["gates"][t, ..., k * h:(k + 1) * h] for k in range(3))
            back = before @ p["U"][..., 2 * h:]
            d_new = state * real * z * (1 - new ** 2)
            into[t] = np.concatenate([state * real * (new - before) * z * (1 - z), d_new * back * r * (1 - r), d_new], axis=-1)
            through = np.concatenate([into[t, ..., :2 * h], d_new * r], axis=-1)
            g["U"] += before.transpose(0, 2, 1) @ through
            state = state * (1 - real * z) + through @ p["U"].transpose(0, 2, 1)
        g["b"] = into.sum(axis=(0, 2))[:, None]
        g["W"] = np.einsum("tdni,tdnk->dik", kept["both"], into)
        return g


@dataclass
class ToxicityModel:
    """Trained evidence tables and network; small enough to travel with each task."""

    config: ToxicityConfig
    evidence: Evidence
    network: Network
    slope: float = 1.0
    bias: float = 0.0

    def log_odds(self, texts: list[bytes]) -> np.ndarray:
        """Calibrated log-odds of each text's most toxic window."""
        x, first = self.evidence.inputs(texts)
        return self.slope * document_log_odds(self.network, x, first, self.config.window) + self.bias


def _windows(x: np.ndarray, first: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word numbers of every window (time, window), which are real, and each window's text."""
    starts = [lo + window_starts(hi - lo, window) for lo, hi in zip(first[:-1], first[1:], strict=True)]
    text = np.repeat(np.arange(len(starts)), [len(s) for s in starts])
    at = np.concatenate(starts)[None] + np.arange(window)[:, None]
    real = at < first[text + 1]
    real[0] = True  # a text without words is one window of one blank word
    return np.minimum(at, len(x) - 1), real, text


def document_log_odds(network: Network, x: np.ndarray, first: np.ndarray, window: int,
                      at_once: int = 512) -> np.ndarray:
    x = np.concatenate([x, np.zeros((1, x.shape[1]), dtype=np.float32)])
    at, real, text = _windows(x, first, window)
    out = np.concatenate([network.forward(x[at[:, k:k + at_once]], real[:, k:k + at_once])[0]
                          for k in range(0, at.shape[1], at_once)])
    return np.maximum.reduceat(out, np.flatnonzero(np.concatenate(([True], text[1:] != text[:-1]))))


def calibrate(odds: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and bias of a logistic regression of labels on log-odds (Newton steps, slight ridge)."""
    x = np.stack([odds, np.ones(len(odds))], axis=1).astype(float)
    w = np.array([1.0, 0.0])
    for _ in range(50):
        p = _sigmoid(x @ w)
        slope = x.T @ (p - label) + 0.1 * (w - [1, 0])
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), slope)
        w = w - step * min(1, 1 / max(1e-9, np.abs(step).max()))
    return max(0.05, float(w[0])), float(w[1])


def train_toxicity(texts: list[bytes], toxic: np.ndarray, config: ToxicityConfig = ToxicityConfig()) -> ToxicityModel:
    """Train on labelled texts.

    The network must not see evidence that was counted on its own training text,
    so counts of each fold are taken out of the evidence for that fold's texts.
    Near copies would carry such evidence from fold to fold, so one of each group
    is learned from.
    A toxic document need not be toxic all over: after every pass its windows are
    weighted by how toxic they look, so the label settles on the right ones.
    Finally the documents' own scores are calibrated to their labels.
    """
    evidence = Evidence(config)
    toxic = np.asarray(toxic, dtype=np.int64)
    rng = np.random.default_rng(config.seed)
    # near copies mostly share their smallest shingle hash
    near = np.array([s[0] if len(s) else 0 for s in shingle_sets((t.lower() for t in texts), 3)], dtype=np.uint64)
    one = np.unique(np.stack([near, toxic.astype(np.uint64)]), axis=1, return_index=True)[1]
    texts, toxic, near = [texts[i] for i in one], toxic[one], near[one]
    fold = (near % np.uint64(config.folds)).astype(np.int64)
    parts = [[texts[i] for i in np.flatnonzero(fold == k)] for k in range(config.folds)]
    counts = [evidence.count(part, toxic[fold == k]) for k, part in enumerate(parts)]
    sizes = [np.bincount(toxic[fold == k], minlength=2) + 0.5 for k in range(config.folds)]
    total, all_sizes = sum(counts), sum(sizes)
    features, reals, labels, owner, texts_read, seen = [], [], [], [], [], 0
    for k, part in enumerate(parts):
        evidence.fit(total - counts[k], all_sizes - sizes[k])
        at_text = 0
        for chunk in in_chunks(part):
            x, first = evidence.inputs(chunk)
            x = np.concatenate([x, np.zeros((1, x.shape[1]), dtype=np.float32)])
            at, real, text = _windows(x, first, config.window)
            label = toxic[fold == k][at_text + text]
            # all windows of toxic texts, and as many of the others
            chosen = (label == 1) | (rng.random(len(label)) < 0.25)
            features.append(x[at[:, chosen]])
            reals.append(real[:, chosen])
            labels.append(label[chosen])
            owner.append(seen + at_text + text[chosen])
            texts_read.append((x[:-1], first, toxic[fold == k][at_text:at_text + len(chunk)]))
            at_text += len(chunk)
        seen += len(part)
    evidence.fit(total, all_sizes)
    network = Network(evidence.kinds, config.hidden, config.seed)
    if not toxic.any() or toxic.all():
        return ToxicityModel(config, evidence, network, 0.0, 10.0 if toxic.any() else -10.0)
    features, reals = np.concatenate(features, axis=1), np.concatenate(reals, axis=1)  # frees the parts
    _fit(network, features, reals, np.concatenate(labels), np.concatenate(owner), config, rng)
    del features, reals
    odds = np.concatenate([document_log_odds(network, x, first, config.window) for x, first, _ in texts_read])
    return ToxicityModel(config, evidence, network, *calibrate(odds, np.concatenate([t[2] for t in texts_read])))


def _fit(network: Network, x: np.ndarray, real: np.ndarray, label: np.ndarray, owner: np.ndarray,
         config: ToxicityConfig, rng: np.random.Generator) -> None:
    """Adam steps on windows; only a toxic text's most toxic windows keep its label."""
    moment = {k: (np.zeros_like(w), np.zeros_like(w)) for k, w in network.weights.items()}
    positive, negative = np.flatnonzero(label == 1), np.flatnonzero(label == 0)
    weight = np.ones(len(positive))
    for step in range(1, config.steps + 1):
        if step % 100 == 1 and step > 1:
            odds = np.concatenate([network.forward(x[:, positive[k:k + 512]], real[:, positive[k:k + 512]])[0]
                                   for k in range(0, len(positive), 512)])
            best = np.full(owner.max() + 1, -np.inf)
            np.maximum.at(best, owner[positive], odds)
            weight = np.exp(np.maximum(odds - best[owner[positive]], -20))
        chosen = np.concatenate([rng.choice(positive, config.batch // 2, p=weight / weight.sum()),
                                 rng.choice(negative, config.batch // 2)]) if len(negative) else positive
        odds, kept = network.forward(x[:, chosen], real[:, chosen], keep=True)
        error = (_sigmoid(odds) - label[chosen]) / len(chosen)
        rate = config.rate * (1 - (step - 1) / config.steps)
        for name, g in network.gradients(kept, error).items():
            first, second = moment[name]
            first += 0.1 * (g - first)
            second += 0.01 * (g * g - second)
            network.weights[name] -= (rate * (first / (1 - 0.9 ** step))
                                      / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-7)).astype(np.float32)


def labelled_sample(docs: DataFrame, labels: DataFrame, label_column: str, usable, rows: int, chars: int,
                    id_column: str = "doc_id", text_column: str = "text") -> tuple[list[bytes], np.ndarray]:
    """A bounded, repeatable sample of labelled texts, in the order of a hash of their id.

    ``usable`` is a condition on the label table.  The hash order makes equal
    tables give equal samples; ``rows`` and ``chars`` bound what is returned.
    """
    known = (labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull()).where(usable)
             .groupBy(id_column).agg(F.max(label_column).cast("int").alias("_label"))
             .orderBy(F.xxhash64(id_column), id_column).limit(rows))
    found = (docs.select(F.col(id_column), F.col(text_column).alias("_text")).join(known, id_column)
             .withColumn("_size", F.length("_text")).orderBy(F.xxhash64(id_column), id_column, "_text"))
    texts, values, total = [], [], 0
    for row in found.select("_text", "_label").toLocalIterator():
        size = len(row["_text"] or "")
        if total + size > chars:
            continue
        total += size
        texts.append((row["_text"] or "").encode("utf-8", "surrogatepass"))
        values.append(row["_label"])
    return texts, np.array(values, dtype=np.int64)


def _scores(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    encoded = ((t.as_py() or "").encode("utf-8", "surrogatepass") for t in texts)
    return _sigmoid(np.concatenate([model.log_odds(chunk) for chunk in in_chunks(encoded)]).astype(float))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Score every whole text: id, ``score`` (0 to 1, higher: more toxic), ``predicted`` (0 or 1).

    A document scores as its most toxic window; windows overlap by half and cover
    every word.  NULL and empty texts score as a text without evidence.  Rows are
    scored one by one, repeated rows each; an empty table gives no rows.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                value = _scores(sent.value, batch.column(1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(value), pa.array((value >= sent.value.config.threshold).astype(np.int32))],
                    names=["id", "score", "predicted"])

    return (docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
            .mapInArrow(score, "id long, score double, predicted int").withColumnRenamed("id", id_column))


def drop_toxic_documents(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`score_toxicity` does not predict toxic, with all columns."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text_column)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.filter(pa.array(_scores(sent.value, batch.column(at)) < sent.value.config.threshold))

    return docs.mapInArrow(keep, docs.schema)


def id_remainder(column: str, divisor: int):
    """crc32 of an id as text, modulo ``divisor``: a fixed way to hold rows out."""
    return F.pmod(F.crc32(F.col(column).cast("string").cast("binary")), F.lit(divisor))
