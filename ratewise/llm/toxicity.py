"""Score texts for toxicity with a small recurrent network trained in numpy.

A text is read in overlapping windows of words.  A word enters as its own vector, if training knew it,
plus the mean of vectors for its character triples, so unknown spellings have a meaning too.  Long runs
without a space, as in Chinese or Thai, enter as several pieces, each in a place of its own.  A gated
recurrent network reads the window in both directions, attention weighs its words, and a logistic unit
scores it.  The text's score comes from its highest window, calibrated on labelled texts kept apart.

Training takes a bounded sample of labelled texts and runs on the driver; all windows of all texts are
scored in the tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.texts import ALPHANUMERIC, TextSlice, Words, find_words, give_back_memory, span_codes, text_slices

#: At most this many labelled texts are used for training, half of them toxic where there are enough.
TRAINING_TEXTS = 4000
#: Longer texts are not used for training, so that the sample fits into the driver's memory.
TRAINING_CHARS = 20_000
#: Windows that a training text lends to each epoch.
TRAINING_WINDOWS = 12

WINDOW, STRIDE = 16, 8
#: Longer words are cut into pieces of so many bytes.
PIECE = 64
SIZE, HIDDEN, TRIPLES = 16, 8, 4096
VOCABULARY, MIN_TEXTS = 30_000, 3
EPOCHS, STEPS, BATCH, RATE = 6, 400, 256, 0.01
CHUNK = 8192


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


@dataclass
class Network:
    """Weights by name, the known words' hashes in order, and the calibration of the highest window."""

    weights: dict[str, np.ndarray]
    vocabulary: np.ndarray
    slope: float = 1.0
    shift: float = 0.0


def _new_weights(rng: np.random.Generator, n_words: int) -> dict[str, np.ndarray]:
    def draw(*shape):
        return rng.normal(0, 0.3 / np.sqrt(shape[0]) if len(shape) > 1 and shape[0] < 1000 else 0.1, shape).astype(np.float32)

    weights = {"words": draw(n_words + 1, SIZE), "triples": draw(TRIPLES, SIZE) * 0.3,
               "attend": draw(2 * HIDDEN, 1), "out": draw(2 * HIDDEN, 1), "bias": np.full(1, -1.5, np.float32)}
    weights["words"][n_words] = 0
    for way in ("f", "b"):
        weights |= {f"in_{way}": draw(SIZE, 3 * HIDDEN) * 3, f"gates_{way}": draw(HIDDEN, 2 * HIDDEN),
                    f"state_{way}": draw(HIDDEN, HIDDEN), f"bias_{way}": np.zeros(3 * HIDDEN, np.float32)}
    return weights


def _find_pieces(part: TextSlice) -> Words:
    """The words of a slice, long ones in pieces; neighbours share two bytes, so each triple is in one piece."""
    words = find_words(part, ALPHANUMERIC)
    counts = np.maximum(-(-(words.end - words.begin - 2) // (PIECE - 2)), 1)
    if counts.max(initial=1) == 1:
        return words
    ends = np.concatenate([[0], np.cumsum(counts)])
    order = np.arange(ends[-1]) - np.repeat(ends[:-1], counts)
    begin = np.repeat(words.begin, counts) + order * (PIECE - 2)
    end = np.minimum(begin + PIECE, np.repeat(words.end, counts))
    codes = np.empty(len(begin), np.uint64)
    for own in (order % 2 == 0, order % 2 == 1):  # spans must not overlap to be hashed together
        codes[own] = span_codes(part.data, begin[own], end[own])
    return Words(begin, end, codes, ends[words.bounds])


def _word_inputs(part, words, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words of a slice: for every place its word; per word its vocabulary row and character triples."""
    _, first, inverse = np.unique(words.codes, return_index=True, return_inverse=True)
    codes = words.codes[first]
    known = np.minimum(np.searchsorted(vocabulary, codes), max(len(vocabulary) - 1, 0))
    rows = np.where(vocabulary[known] == codes, known, len(vocabulary)) if len(vocabulary) else np.zeros(len(codes), int)
    begin, sizes = words.begin[first], words.end[first] - words.begin[first]
    counts = np.maximum(sizes - 2, 1)
    ends = np.cumsum(counts)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(begin - ends + counts, counts)
    data = np.append(part.data, np.zeros(3, np.uint8)).astype(np.uint32)
    letters = np.where((data >= 65) & (data < 91), data + 32, data)
    triples = ((letters[at] * 961 + letters[at + 1] * 31 + letters[at + 2]) * np.uint32(2654435761) >> np.uint32(20)) % TRIPLES
    return inverse, rows, triples, counts


def _word_vectors(weights: dict[str, np.ndarray], rows, triples, counts) -> np.ndarray:
    if not len(rows):
        return np.zeros((0, SIZE), np.float32)
    means = np.add.reduceat(weights["triples"][triples], np.cumsum(counts) - counts, axis=0) / counts[:, None]
    return weights["words"][rows] + means.astype(np.float32)


def _windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First place of each window and its row; windows overlap by half, and short rows have one."""
    sizes = np.diff(bounds)
    counts = np.where(sizes > WINDOW, -(-(sizes - WINDOW) // STRIDE) + 1, np.minimum(sizes, 1))
    rows = np.repeat(np.arange(len(sizes)), counts)
    order = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
    return bounds[:-1][rows] + order * STRIDE, rows


def _forward(weights, inputs: dict[str, np.ndarray], mask: np.ndarray, keep: bool = False):
    """Logits of windows; ``inputs`` has the projected words per direction, time first."""
    steps, n = mask.shape
    states, kept = np.zeros((steps, n, 2 * HIDDEN), np.float32), {}
    for way, order in (("f", range(steps)), ("b", range(steps - 1, -1, -1))):
        h, side, trace = np.zeros((n, HIDDEN), np.float32), slice(0, HIDDEN) if way == "f" else slice(HIDDEN, None), []
        for t in order:
            x = inputs[way][t]
            gates = _sigmoid(x[:, :2 * HIDDEN] + h @ weights[f"gates_{way}"])
            update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(x[:, 2 * HIDDEN:] + (reset * h) @ weights[f"state_{way}"])
            if keep:
                trace.append((t, h, update, reset, new))
            h = h + update * mask[t][:, None] * (new - h)
            states[t][:, side] = h
        kept[way] = trace
    pull = (states @ weights["attend"])[..., 0] + np.where(mask > 0, 0, -1e9).astype(np.float32)
    pull = np.exp(pull - pull.max(0))
    pull /= pull.sum(0)
    values = (states @ weights["out"])[..., 0]
    logits = (pull * values).sum(0) + weights["bias"]
    return logits, (states, pull, values, kept)


def _backward(weights, mask, logits, labels, cache):
    """Gradients of the mean logistic loss, and of the projected words per direction."""
    states, pull, values, kept = cache
    steps, n = mask.shape
    error = ((_sigmoid(logits) - labels) / n).astype(np.float32)
    grads = {"bias": np.array([error.sum()], np.float32)}
    d_value = pull * error
    d_pull = pull * (values - (pull * values).sum(0)) * error
    flat = states.reshape(-1, 2 * HIDDEN)
    grads["out"], grads["attend"] = flat.T @ d_value.reshape(-1, 1), flat.T @ d_pull.reshape(-1, 1)
    d_states = d_value[..., None] * weights["out"][:, 0] + d_pull[..., None] * weights["attend"][:, 0]
    d_inputs = {}
    for way in ("f", "b"):
        side = slice(0, HIDDEN) if way == "f" else slice(HIDDEN, None)
        gates_w, state_w = weights[f"gates_{way}"], weights[f"state_{way}"]
        d_gates_w, d_state_w, d_h = np.zeros_like(gates_w), np.zeros_like(state_w), np.zeros((n, HIDDEN), np.float32)
        d_x = np.zeros((steps, n, 3 * HIDDEN), np.float32)
        for t, h, update, reset, new in reversed(kept[way]):
            d_h = d_h + d_states[t][:, side]
            own = mask[t][:, None]
            d_new = d_h * update * own * (1 - new * new)
            d_reset_h = d_new @ state_w.T
            d_gates = np.concatenate([d_h * (new - h) * own * update * (1 - update),
                                      d_reset_h * h * reset * (1 - reset)], 1)
            d_state_w += (reset * h).T @ d_new
            d_gates_w += h.T @ d_gates
            d_x[t] = np.concatenate([d_gates, d_new], 1)
            d_h = d_h * (1 - update * own) + d_reset_h * reset + d_gates @ gates_w.T
        grads |= {f"gates_{way}": d_gates_w, f"state_{way}": d_state_w, f"bias_{way}": d_x.sum((0, 1))}
        d_inputs[way] = d_x
    return grads, d_inputs


def _places(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word places of windows, time first, and which of them lie inside their row."""
    at = first + np.arange(WINDOW)[:, None]
    return np.minimum(at, last - 1), (at < last).astype(np.float32)


def train(texts: list[str], labels: np.ndarray, seed: int = 1) -> Network:
    """Fit the network; every fifth text is kept apart for calibration."""
    rng = np.random.default_rng(seed)
    column, labels = pa.array(texts, pa.large_string()), np.asarray(labels, np.float32)
    part = next(text_slices(column, 1 << 62), None)
    if part is None or not 0 < labels.sum() < len(labels):
        share = float(np.clip(labels.mean() if len(labels) else 0, 0.01, 0.99))
        return Network(_new_weights(rng, 0), np.zeros(0, np.uint64), 0.0, float(np.log(share / (1 - share))))
    words = _find_pieces(part)
    first, rows = _windows(words.bounds)
    row_of_word = np.repeat(np.arange(part.rows), words.counts())
    apart = np.arange(part.rows) % 5 == 4
    pairs = np.unique(np.stack([words.codes, row_of_word.astype(np.uint64)], 1)[~apart[row_of_word]], axis=0)
    codes, n_texts = np.unique(pairs[:, 0], return_counts=True)
    order = np.argsort(-n_texts, kind="stable")[:VOCABULARY]
    vocabulary = np.sort(codes[order[n_texts[order] >= MIN_TEXTS]])
    inverse, known, triples, counts = _word_inputs(part, words, vocabulary)
    starts = np.cumsum(counts) - counts
    network = Network(_new_weights(rng, len(vocabulary)), vocabulary)
    weights = network.weights
    moments = {k: (np.zeros_like(w), np.zeros_like(w)) for k, w in weights.items()}
    usable = np.flatnonzero(~apart[rows])
    step = epoch = 0
    while epoch < EPOCHS or step < STEPS:  # few texts are read more often
        epoch += 1
        # Long texts lend a few windows per epoch, others in each.
        shuffled = rng.permutation(usable)
        shuffled = shuffled[np.argsort(rows[shuffled], kind="stable")]
        rank = np.arange(len(shuffled)) - np.searchsorted(rows[shuffled], rows[shuffled])
        chosen = rng.permutation(shuffled[rank < TRAINING_WINDOWS])
        for at in range(0, len(chosen), BATCH):
            some = chosen[at:at + BATCH]
            places, mask = _places(first[some], words.bounds[rows[some] + 1])
            mask = mask * (rng.random(mask.shape) > 0.1)
            mask[0] = 1
            tokens = inverse[places]
            distinct, where = np.unique(tokens, return_inverse=True)
            where = where.reshape(tokens.shape)
            n_triples = counts[distinct]
            ends = np.cumsum(n_triples)
            own = triples[np.arange(ends[-1]) + np.repeat(starts[distinct] - ends + n_triples, n_triples)]
            vectors = _word_vectors(weights, known[distinct], own, n_triples)
            inputs = {w: (vectors @ weights[f"in_{w}"] + weights[f"bias_{w}"])[where] for w in "fb"}
            logits, cache = _forward(weights, inputs, mask, keep=True)
            grads, d_inputs = _backward(weights, mask, logits, labels[rows[some]], cache)
            d_vectors = np.zeros_like(vectors)
            for w in "fb":
                d_word = np.zeros((len(distinct), 3 * HIDDEN), np.float32)
                np.add.at(d_word, where.ravel(), d_inputs[w].reshape(-1, 3 * HIDDEN))
                grads[f"in_{w}"] = vectors.T @ d_word
                d_vectors += d_word @ weights[f"in_{w}"].T
            grads["words"] = (known[distinct], d_vectors)
            grads["triples"] = (own, np.repeat(d_vectors / n_triples[:, None], n_triples, 0))
            step += 1
            _adam(weights, grads, moments, step)
            weights["words"][-1] = 0
    tops = _highest(network, column)
    network.slope, network.shift = _calibrate(tops[apart], labels[apart])
    return network


def _adam(weights, grads, moments, step: int) -> None:
    """One step of Adam; word and character vectors are only touched where they were used."""
    scale = RATE * np.sqrt(1 - 0.99 ** step) / (1 - 0.9 ** step)
    for name, grad in grads.items():
        mean, square = moments[name]
        rows = slice(None)
        if isinstance(grad, tuple):
            rows, where = np.unique(grad[0], return_inverse=True)
            summed = np.zeros((len(rows), grad[1].shape[1]), np.float32)
            np.add.at(summed, where, grad[1])
            grad = summed
        mean[rows] = 0.9 * mean[rows] + 0.1 * grad
        square[rows] = 0.99 * square[rows] + 0.01 * grad * grad
        weights[name][rows] -= scale * mean[rows] / (np.sqrt(square[rows]) + 1e-8)


def _calibrate(tops: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Logistic fit of labels on the highest window's logit, with two pseudo-texts against extremes."""
    x = np.concatenate([np.clip(tops, -12, 12), [-6.0, 6.0]])
    y = np.concatenate([labels, [0.0, 1.0]])
    slope, shift = 1.0, 0.0
    for _ in range(50):
        p = _sigmoid(slope * x + shift)
        w, e = p * (1 - p) + 1e-6, y - p
        a, b, c = (w * x * x).sum() + 1e-2, (w * x).sum(), w.sum() + 1e-2
        g, h = (e * x).sum() - 1e-2 * (slope - 1), e.sum() - 1e-2 * shift
        det = a * c - b * b
        slope, shift = slope + np.clip((c * g - b * h) / det, -1, 1), shift + np.clip((a * h - b * g) / det, -1, 1)
    return float(max(slope, 0.05)), float(shift)


def _highest(network: Network, column: pa.Array) -> np.ndarray:
    """The highest window's logit for each text; texts without words get a very low one."""
    found = np.full(len(column), -12.0, np.float32)
    weights = network.weights
    for part in text_slices(column):
        words = _find_pieces(part)
        if not len(words.codes):
            continue
        inverse, known, triples, counts = _word_inputs(part, words, network.vocabulary)
        vectors = _word_vectors(weights, known, triples, counts)
        projected = {w: vectors @ weights[f"in_{w}"] + weights[f"bias_{w}"] for w in "fb"}
        first, rows = _windows(words.bounds)
        logits = np.empty(len(first), np.float32)
        for at in range(0, len(first), CHUNK):
            some = slice(at, at + CHUNK)
            places, mask = _places(first[some], words.bounds[rows[some] + 1])
            tokens = inverse[places]
            logits[some] = _forward(weights, {w: projected[w][tokens] for w in "fb"}, mask)[0]
        np.maximum.at(found, part.first_row + rows, logits)
    return found


def scores(network: Network, column: pa.Array) -> np.ndarray:
    """Toxicity of each text from 0 to 1."""
    return _sigmoid(network.slope * np.clip(_highest(network, column), -12, 12) + network.shift).astype(np.float64)


def train_on(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
             texts: int = TRAINING_TEXTS, max_chars: int = TRAINING_CHARS) -> Network:
    """Train on up to ``texts`` labelled texts of at most ``max_chars``, half of each label where there are enough.

    ``labels`` has labels of some documents by ``key``.  Texts are chosen by their hash, so the choice doesn't
    depend on how the tables are laid out.  Of equal texts with the same label one counts, so that copies don't
    crowd out others.  Rows with a null text or label are left out.  With one label only, every text gets its share.
    """
    # Only hashes are joined with labels; the texts are read once it is known which ones are needed.
    docs = docs.where(F.length(text) <= max_chars).select(key, F.col(text).alias("text"), F.xxhash64(text).alias("code"))
    labels = labels.select(key, F.col(label).cast("int").alias("label"))
    codes = docs.select(key, "code").join(labels, key)
    picked = [(row["code"], value) for value in (1, 0) for row in codes.where(F.col("label") == value).select("code").distinct()
              .orderBy("code").limit(texts // 2).collect()]
    wanted = F.col("code").isin([code for code, _ in picked])
    found = {row["code"]: row["text"] for row in docs.where(wanted).select("code", "text").distinct().collect()}
    chosen = sorted(((found[code], value) for code, value in picked), key=lambda row: (len(row[0]), row[0]))
    return train([t for t, _ in chosen], np.array([value for _, value in chosen]))


def score_texts(docs: DataFrame, network: Network, text: str = "text", score: str = "score") -> DataFrame:
    """Add the toxicity of every text, from 0 to 1, as the column ``score``.

    All windows of whole texts are scored.  Null and empty texts get the lowest score that there is.
    """
    if score in docs.columns:
        raise ValueError(f"column {score} exists already")
    names = [f"c{i}" for i in range(len(docs.columns))]
    renamed, at = docs.toDF(*names), docs.columns.index(text)
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores(shared.value, batch.column(at)))], [*names, "score"])
        give_back_memory()

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in renamed.schema)
    return renamed.mapInArrow(run, f"{schema}, score double").toDF(*docs.columns, score)
