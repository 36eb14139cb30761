"""Log-likelihood of whole documents under a small gated recurrent language model.

The network (GRU, numpy) reads a document word by word and carries its state from window
to window, so every word is predicted from all before it. Its output is factored: first
the class of the next word, then the word within the class.

* The most frequent words (and the end of text) have classes of their own, and the
  network predicts which of them comes.
* All other words fall into classes by a hash; within one, a word has its share of the
  corpus counts. Those counts are kept in a table and joined, never held in one place.

Training reads every word of every training document: truncated backpropagation over
consecutive windows, with the state carried from one to the next. Each task trains on its
own rows and the results are averaged by words, so more data means more tasks and not
longer ones.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ironledger.llm import words
from ironledger.llm.storage import stored

HIDDEN, CLASS = 16, 32
HEAD = 1024  # words that the network tells apart, the end of text included
TAIL = 24  # classes of all others
WINDOW, LANES, ROUNDS = 32, 128, 2
STATES = 1 << 15  # states scored at once, at most, unless more texts are read side by side
FREQUENT = 1 << 18  # words whose counts every task holds; others are joined
END = np.uint64(0)


def sigmoid(x: np.ndarray) -> np.ndarray:
    x = np.multiply(x, 0.5)
    np.tanh(x, out=x)
    x *= 0.5
    x += 0.5
    return x


def log_softmax(x: np.ndarray, pick: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The log-softmax of each column of ``x`` at ``pick``, and the sums that make the columns probabilities.

    ``x`` is overwritten with its exponentials. Columns, as numpy adds rows up much faster.
    """
    x -= x.max(0)
    own = x[pick]
    np.exp(x, out=x)
    total = x.sum(0)
    return own - np.log(total), total


class Network:
    """Parameters: ``i`` input rows by symbol, ``u`` recurrent, ``c``/``cb`` classes, ``w``/``wb`` words."""

    def __init__(self, values: dict[str, np.ndarray]):
        self.values = values
        self.__dict__.update(values)

    @classmethod
    def start(cls, shares: np.ndarray) -> Network:
        """Predicts each symbol by its share of the corpus, whatever came before."""
        rng = np.random.default_rng(3)
        classes = np.concatenate([shares[:HEAD].reshape(-1, CLASS).sum(1), shares[HEAD:]])
        normal = lambda *n: rng.normal(0, 0.1, n).astype(np.float32)
        return cls({"i": normal(HEAD + TAIL, 3 * HIDDEN), "u": normal(HIDDEN, 3 * HIDDEN),
                    "c": 0 * normal(HIDDEN, len(classes)), "cb": np.log(classes).astype(np.float32),
                    "w": 0 * normal(HEAD, HIDDEN), "wb": np.log(shares[:HEAD]).astype(np.float32)})

    def step(self, symbol: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state, and what the way back needs."""
        x, a = self.i[symbol], h @ self.u
        gates = sigmoid(x[:, :2 * HIDDEN] + a[:, :2 * HIDDEN])
        z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
        n = np.tanh(x[:, 2 * HIDDEN:] + r * a[:, 2 * HIDDEN:])
        return n + z * (h - n), z, r, n, a[:, 2 * HIDDEN:]

    def log_likelihood(self, h: np.ndarray, symbol: np.ndarray, slopes: dict | None = None) -> np.ndarray:
        """ln P(symbol | state); with ``slopes``, adds those of the parameters and sets ``h``'s."""
        kind = np.where(symbol < HEAD, symbol // CLASS, symbol - HEAD + HEAD // CLASS)
        off, pick = self.c.T @ h.T + self.cb[:, None], (kind, np.arange(len(h)))
        out, total = log_softmax(off, pick)
        if slopes is not None:
            off /= total
            off[pick] -= 1
            slopes["c"] += (off @ h).T
            slopes["cb"] += off.sum(1)
            slopes["h"] = off.T @ self.c.T
        order = np.argsort(kind.astype(np.int16), kind="stable")
        cuts = np.searchsorted(kind[order], np.arange(HEAD // CLASS + 1))
        for k in np.flatnonzero(np.diff(cuts)):
            at, own = order[cuts[k]:cuts[k + 1]], slice(k * CLASS, (k + 1) * CLASS)
            states = h[at]
            off, pick = self.w[own] @ states.T + self.wb[own, None], (symbol[at] - k * CLASS, np.arange(len(at)))
            inside, total = log_softmax(off, pick)
            out[at] += inside
            if slopes is not None:
                off /= total
                off[pick] -= 1
                slopes["w"][own] += off @ states
                slopes["wb"][own] += off.sum(1)
                slopes["h"][at] += off.T @ self.w[own]
        return out

    def slopes(self, windows: np.ndarray, h: np.ndarray, slopes: dict[str, np.ndarray]) -> np.ndarray:
        """Add the slopes of one window, by truncated backpropagation; returns the states after it.

        Each row holds the symbol before the window and then its own, -1 after the last; longer
        rows come first. ``h`` are the states before.
        """
        steps = []
        for t, n in enumerate((windows[:, 1:] >= 0).sum(0).tolist()):
            if not n:
                break
            symbol = windows[:n, t]
            within = (symbol != 0)[:, None]  # nothing is carried over the end of a text
            before = h[:n] * within
            h, *kept = self.step(symbol, before)
            steps.append((h, windows[:n, t + 1], before, symbol, within, *kept))
        states, target, before, symbol, within, z, r, n, a = (np.concatenate(x) for x in zip(*steps, strict=True))
        self.log_likelihood(states, target, slopes)
        to_z, to_n, to_r = (before - n) * z * (1 - z), (1 - z) * (1 - n ** 2), a * r * (1 - r)
        da, dn = np.empty((len(states), 3 * HIDDEN), np.float32), np.empty_like(states)
        back, end = np.zeros((0, HIDDEN), np.float32), len(states)
        for step in reversed(steps):
            at = slice(end - len(step[0]), end)
            end = at.start
            d, own = slopes["h"][at], da[at]
            d[:len(back)] += back
            dn[at] = d * to_n[at]
            own[:, :HIDDEN] = d * to_z[at]
            own[:, HIDDEN:2 * HIDDEN] = dn[at] * to_r[at]
            own[:, 2 * HIDDEN:] = dn[at] * r[at]
            back = (d * z[at] + own @ self.u.T) * within[at]
        slopes["u"] += before.T @ da
        da[:, 2 * HIDDEN:] = dn
        order = np.argsort(symbol, kind="stable")
        found, first = np.unique(symbol[order], return_index=True)
        slopes["i"][found] += np.add.reduceat(da[order], first)
        return h

    def train(self, symbols: np.ndarray, bounds: np.ndarray, known: dict[str, np.ndarray], rate: float = 0.05) -> None:
        """Learn from every symbol of the texts ``symbols[bounds[i]:bounds[i + 1]]``, several texts at a time.

        An AdaGrad step follows each ``LANES * WINDOW`` words or so, also where one long text is left, so
        all words weigh the same.
        """
        lanes = [(0, i, []) for i in range(min(LANES, len(bounds) - 1))]
        lengths = np.diff(bounds)
        for text in np.argsort(-lengths, kind="stable").tolist():  # each follows the shortest lane's last
            filled, i, texts = lanes[0]
            texts.append(text)
            heapq.heapreplace(lanes, (filled + int(lengths[text]), i, texts))
        lanes.sort(reverse=True)
        stream = np.concatenate([symbols[:0], *(symbols[bounds[t]:bounds[t + 1]] for _, _, texts in lanes for t in texts)])
        lengths = np.array([filled for filled, _, _ in lanes], np.int64)
        first, longest = np.cumsum(lengths) - lengths, int(lengths.max(initial=0))
        h, slopes, gathered = np.zeros((len(lanes), HIDDEN), np.float32), {}, 0
        for start in range(0, longest, WINDOW):
            n = int((lengths > start).sum())
            at = start + np.arange(-1, WINDOW)
            rows = stream[np.clip(first[:n, None] + at, 0, len(stream) - 1)]
            rows = np.where(at < 0, 0, np.where(at < lengths[:n, None], rows, -1)).astype(np.int16)
            slopes = slopes or {k: np.zeros_like(v) for k, v in self.values.items()}
            h = self.slopes(rows, h[:n], slopes)
            gathered += int((rows[:, 1:] >= 0).sum())
            if 2 * gathered < LANES * WINDOW and start + WINDOW < longest:
                continue
            for k, v in self.values.items():
                slope = slopes[k] / np.float32(LANES * WINDOW)
                known[k] += slope ** 2
                v -= rate * slope / (np.sqrt(known[k]) + 1e-6)
            slopes, gathered = {}, 0

    def score(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """ln P of each text ``symbols[bounds[i]:bounds[i + 1]]``, each ending with the end symbol."""
        lengths = np.diff(bounds)
        order = np.argsort(-lengths, kind="stable")
        first, lengths = bounds[:-1][order], lengths[order]
        total, h = np.zeros(len(order)), np.zeros((len(order), HIDDEN), np.float32)
        last = np.zeros(len(order), np.int64)  # a text begins as if another had just ended
        start, longest = 0, int(lengths.max(initial=0))
        while start < longest:
            states, target, lane = [], [], []
            window = min(max(STATES // len(h), 1), WINDOW)
            for t in range(start, start + window):
                n = int(np.searchsorted(-lengths, -t, "left"))  # texts longer than t
                if not n:
                    break
                h = self.step(last[:n], h[:n])[0]
                last = symbols[first[:n] + t]
                states.append(h)
                target.append(last)
                lane.append(np.arange(n))
            found = self.log_likelihood(np.concatenate(states), np.concatenate(target))
            lanes = np.concatenate(lane)
            total[:int(lanes.max()) + 1] += np.bincount(lanes, found)
            start += window
        out = np.empty(len(order))
        out[order] = total
        return out


def _streams(batch: pa.RecordBatch, size: int = 1 << 20):
    """``(first row, word hashes, bounds)`` with the end of text after each row's words.

    Each has about ``size`` words, so that many texts are read side by side. They are hashed in
    smaller slices, as that takes many times the memory of the text.
    """
    first, streams, lengths = 0, [], []
    for part in words.split(batch.column("text")):
        streams.append(np.insert(part.hashes, part.bounds[1:], END))
        lengths.append(np.diff(part.bounds) + 1)
        last = part.first_row + len(part)
        if last == batch.num_rows or sum(map(len, streams)) >= size:
            yield first, np.concatenate(streams), np.concatenate([[0], np.cumsum(np.concatenate(lengths))])
            first, streams, lengths = last, [], []


def _tail(hashes: np.ndarray) -> np.ndarray:
    return HEAD + (hashes % np.uint64(TAIL)).astype(np.int64)


class Vocabulary:
    """The most frequent words with their counts, sorted by hash, and the head's symbols."""

    def __init__(self, hashes: np.ndarray, counts: np.ndarray):
        head = np.concatenate([[END], hashes[hashes != END][:HEAD - 1]])  # arrives by falling count
        symbol = np.full(len(hashes), -1)
        at = np.argsort(hashes)
        self.hashes, self.counts = hashes[at], counts[at]
        place = np.searchsorted(self.hashes, head)
        symbol[place[np.minimum(place, len(hashes) - 1) == place]] = np.flatnonzero(place < len(hashes))
        self.symbol = symbol

    def find(self, stream: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's symbol, and its count where it is frequent (else 0)."""
        if not len(self.hashes):
            return np.where(stream == END, 0, _tail(stream)), np.zeros(len(stream), np.int64)
        at = np.minimum(np.searchsorted(self.hashes, stream), len(self.hashes) - 1)
        known = self.hashes[at] == stream
        symbol = np.where(known, self.symbol[at], -1)
        symbol = np.where(symbol >= 0, symbol, np.where(stream == END, 0, _tail(stream)))
        return symbol, np.where(known, self.counts[at], 0)


def _count(docs: DataFrame) -> DataFrame:
    """``word, n`` over all of ``docs``, the end of text included."""
    def count(batches):
        for batch in batches:
            for _, stream, _ in _streams(batch):
                found, n = np.unique(stream, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["word", "n"])

    return (docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))


def _fit(docs: DataFrame, vocabulary: Vocabulary, network: Network) -> Network:
    """Train on all words of every document: each task on its own, then the mean weighted by words."""
    def look_up(batches):
        for batch in batches:
            for _, stream, bounds in _streams(batch):
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(
                    bounds.astype(np.int32), vocabulary.find(stream)[0].astype(np.int16))], ["symbols"])

    texts = stored(docs.select("text").mapInArrow(look_up, "symbols array<short>"))
    for _ in range(ROUNDS):
        given = network.values

        def learn(batches, given=given):
            own, seen = Network({k: v.copy() for k, v in given.items()}), 0
            known = {k: np.full_like(v, 1e-4) for k, v in given.items()}
            for batch in batches:
                column = batch.column("symbols")
                bounds = column.offsets.to_numpy()
                own.train(column.values.to_numpy(), bounds, known)
                seen += int(bounds[-1] - bounds[0])
            if seen:
                flat = np.concatenate([v.ravel() for v in own.values.values()]).astype(float)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat * seen),
                                                  pa.array(np.full(len(flat), seen))], ["at", "value", "words"])

        mean = (texts.mapInArrow(learn, "at long, value double, words long").groupBy("at")
                .agg((F.sum("value") / F.sum("words")).alias("value")).toArrow())
        if not len(mean):
            break
        flat = np.zeros(len(mean), np.float32)
        flat[mean["at"].to_numpy()] = mean["value"].to_numpy()
        cuts = np.cumsum([v.size for v in given.values()])[:-1]
        network = Network({k: x.reshape(v.shape) for (k, v), x in zip(given.items(), np.split(flat, cuts), strict=True)})
    return network


def score_documents(docs: DataFrame, training: DataFrame) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for each row of ``docs``.

    Counts and the network come from all texts of ``training``. ``base_score`` is the log10
    probability by counts alone: (c + 0.1) / (N + 0.1 (V + 1)) for each word and the end of
    text. ``score`` is the network's, in log10 too. A null text has only its end. Without
    training texts every word is unknown.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    counts = stored(_count(training.select(F.col("text").cast("string"))))
    tail = F.when(F.col("word") < 0, F.pmod(F.pmod("word", F.lit(TAIL)) + ((1 << 64) % TAIL), F.lit(TAIL))
                  ).otherwise(F.col("word") % TAIL)
    by_class = counts.groupBy(tail.alias("tail")).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).collect()
    tokens, types = sum(r["n"] for r in by_class), sum(r["v"] for r in by_class)
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    vocabulary = Vocabulary(top["word"].to_numpy().view(np.uint64), top["n"].to_numpy())
    # Each class's mass: its words' counts, smoothed, and one unseen word; the head has its own classes.
    mass = np.full(TAIL, 0.1)
    for r in by_class:
        mass[r["tail"]] += r["n"] + 0.1 * r["v"]
    in_head = vocabulary.symbol >= 0
    np.subtract.at(mass, _tail(vocabulary.hashes[in_head]) - HEAD, vocabulary.counts[in_head] + 0.1)
    mass = np.maximum(mass, 0.1)
    shares = np.concatenate([np.full(HEAD, 0.1), mass])
    shares[vocabulary.symbol[in_head]] += vocabulary.counts[in_head]
    network = _fit(training.select(F.col("text").cast("string")), vocabulary, Network.start(shares / shares.sum()))
    given, bottom = network.values, np.log10(tokens + 0.1 * (types + 1))

    def score(batches):
        model = Network(given)
        for batch in batches:
            for first, stream, bounds in _streams(batch):
                n = len(bounds) - 1
                symbol, count = vocabulary.find(stream)
                row = np.repeat(np.arange(n), np.diff(bounds))
                other = symbol >= HEAD
                rare = (count == 0) & (stream != END)
                by_count = np.where(rare, 0, np.log10(count + 0.1))
                within = np.bincount(row[other], by_count[other] - np.log10(mass[symbol[other] - HEAD]), n)
                pairs = np.rec.fromarrays([row[rare], stream[rare]], names="row,word")
                order = np.lexsort((pairs.word, pairs.row))
                pairs = pairs[order]
                new = np.flatnonzero(np.concatenate([[True], (pairs.row[1:] != pairs.row[:-1])
                                                     | (pairs.word[1:] != pairs.word[:-1])])[:len(pairs)])
                times = np.diff(np.append(new, len(pairs)))
                cuts = np.searchsorted(pairs.row[new], np.arange(n + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id")[first:first + n], pa.array(np.diff(bounds)),
                    pa.array(np.bincount(row[count > 0], minlength=n)), pa.array(np.bincount(row, by_count, n)),
                    pa.array(model.score(symbol, bounds) / np.log(10) + within),
                    pa.ListArray.from_arrays(cuts, pa.array(pairs.word[new].view(np.int64))),
                    pa.ListArray.from_arrays(cuts, pa.array(times))],
                    ["doc_id", "n_tokens", "n_known", "base", "model", "rare", "times"])

    scored = stored(docs.mapInArrow(score, "doc_id long, n_tokens long, n_known long, base double, model double, "
                                           "rare array<long>, times array<long>")
                    .withColumn("row", F.monotonically_increasing_id()))
    uses = scored.select("row", F.explode(F.arrays_zip("rare", "times")).alias("u")).select(
        "row", F.col("u.rare").alias("word"), "u.times")
    n = F.coalesce("n", F.lit(0))
    rest = (uses.join(counts, "word", "left").groupBy("row")
            .agg(F.sum(F.when(n > 0, F.col("times")).otherwise(0)).alias("_known"),
                 F.sum(F.col("times") * F.log10(n + 0.1)).alias("_log")))
    extra = F.coalesce("_log", F.lit(0.0))
    return (scored.drop("rare", "times").join(rest, "row", "left")
            .select("doc_id", "n_tokens", (F.col("n_known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
                    F.lit(int(tokens)).cast("bigint").alias("train_tokens"),
                    (F.col("base") + extra - F.col("n_tokens") * float(bottom)).alias("base_score"),
                    (F.col("model") + extra).alias("score")))
