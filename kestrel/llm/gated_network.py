"""A gated recurrent network over token ids, trained and applied in NumPy.

The output is factored: a softmax over classes, then one over the words of the class. Ids
below ``words`` are words, CLASS_WORDS to a class; each id above is a class of its own, whose
members are told apart by counts elsewhere.

Texts are read in lanes that advance together. States and errors hold one column per lane, so
that NumPy works along long rows.
"""

from __future__ import annotations

import math

import numpy as np

HIDDEN = 32
CLASS_WORDS = 64
STEPS = 16  # tokens through which errors are propagated back
LANES = 1024  # texts scored side by side
TRAINING_LANES = 256
CHUNK = 512  # columns whose classes are predicted at once, few enough for the processor's cache

Weights = dict[str, np.ndarray]


def initial_weights(counts: np.ndarray, words: int, seed: int = 0) -> Weights:
    """Small random weights, with biases that reproduce the given counts per id."""
    rng = np.random.default_rng(seed)
    classes = words // CLASS_WORDS + len(counts) - words
    by_class = np.concatenate([counts[:words].reshape(-1, CLASS_WORDS).sum(axis=1), counts[words:]])

    def draw(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) / np.sqrt(HIDDEN)).astype(np.float32)

    return {
        "embed": draw(len(counts), HIDDEN),
        "enter": draw(HIDDEN, 3 * HIDDEN),
        "recur": draw(HIDDEN, 3 * HIDDEN),
        "gate": np.zeros(3 * HIDDEN, dtype=np.float32),
        "class": 0.1 * draw(HIDDEN, classes),
        "class_bias": np.log(by_class + 0.5).astype(np.float32),
        "word": 0.1 * draw(words, HIDDEN),
        "word_bias": np.log(counts[:words] + 0.5).astype(np.float32),
    }


def _squash(x: np.ndarray) -> np.ndarray:
    """Softsign: between -1 and 1 as the hyperbolic tangent, at an eighth of its cost."""
    return x / (1 + np.abs(x))


def _slope(y: np.ndarray) -> np.ndarray:
    """Derivative of _squash where its value is ``y``."""
    return (1 - np.abs(y)) ** 2


def _step(entered: np.ndarray, state: np.ndarray, recur: np.ndarray) -> tuple[np.ndarray, ...]:
    """Next state, and what the way back needs."""
    inner = recur.T @ state
    gates = _squash(entered[: 2 * HIDDEN] + inner[: 2 * HIDDEN])
    gates += 1
    gates *= 0.5
    keep, reset = gates[:HIDDEN], gates[HIDDEN:]
    new = _squash(entered[2 * HIDDEN :] + reset * inner[2 * HIDDEN :])
    return new + keep * (state - new), keep, reset, new, inner[2 * HIDDEN :]


def _exponentials(x: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Turns each column of ``x`` into its softmax before division, in place. Returns the log-share
    of the column's chosen row, the sum to divide by, and where the chosen ones stand in ``x``."""
    at = chosen.astype(np.intp) * x.shape[1] + np.arange(x.shape[1])
    x -= x.max(axis=0)
    logs = x.ravel().take(at)
    np.exp(x, out=x)
    total = np.ones(len(x), dtype=x.dtype) @ x
    return logs - np.log(total), total, at


def _errors(x: np.ndarray, at: np.ndarray, total: np.ndarray, n: int) -> np.ndarray:
    """Gradient of the mean loss over ``n`` targets, from exponentials and their sums, in place."""
    x *= 1 / (total * n)
    x.reshape(-1)[at] -= 1 / n
    return x


def classes_of(ids: np.ndarray, words: int) -> np.ndarray:
    return np.where(ids < words, ids // CLASS_WORDS, words // CLASS_WORDS + ids - words)


def output(w: Weights, states: np.ndarray, targets: np.ndarray, grads: Weights | None = None) -> tuple[np.ndarray, np.ndarray | None]:
    """Log-probability (base e) of each target id after its column of ``states``; with ``grads``,
    adds the gradients of the mean loss there and returns that of the states."""
    words, n = len(w["word"]), len(targets)
    group = classes_of(targets, words)
    order = np.argsort(group.astype(np.int16), kind="stable")
    states, group, places = np.take(states, order, axis=1), group[order], targets[order] % CLASS_WORDS
    logs = np.empty(n, dtype=states.dtype)
    back = None if grads is None else np.empty_like(states)
    for at in range(0, n, CHUNK):
        part = slice(at, at + CHUNK)
        shares = w["class"].T @ states[:, part]
        shares += w["class_bias"][:, None]
        logs[part], total, at_chosen = _exponentials(shares, group[part])
        if grads is not None:
            error = _errors(shares, at_chosen, total, n)
            grads["class"] += states[:, part] @ error.T
            grads["class_bias"] += error.sum(axis=1)
            back[:, part] = w["class"] @ error
    edges = np.searchsorted(group, np.arange(words // CLASS_WORDS + 1))
    for k in np.flatnonzero(np.diff(edges)):
        part, span = slice(edges[k], edges[k + 1]), slice(k * CLASS_WORDS, (k + 1) * CLASS_WORDS)
        shares = w["word"][span] @ states[:, part]
        shares += w["word_bias"][span, None]
        inside, total, at_chosen = _exponentials(shares, places[part])
        logs[part] += inside
        if grads is not None:
            error = _errors(shares, at_chosen, total, n)
            grads["word"][span] += error @ states[:, part].T
            grads["word_bias"][span] += error.sum(axis=1)
            back[:, part] += w["word"][span].T @ error
    given = np.empty(n, dtype=np.int64)
    given[order] = np.arange(n)
    return logs[given], None if grads is None else np.take(back, given, axis=1)


def _window_gradients(w: Weights, inputs: np.ndarray, targets: np.ndarray, going: np.ndarray, state: np.ndarray) -> tuple[Weights, np.ndarray]:
    """Gradients of one window (steps, lanes) from the given state, and the state after it. Where
    ``going`` is 0, a text begins, and neither state nor error passes."""
    steps, lanes = inputs.shape
    grads = {k: np.zeros_like(v) for k, v in w.items()}
    embedded = w["embed"].take(inputs.ravel(), axis=0)
    entered = w["enter"].T @ embedded.T
    entered += w["gate"][:, None]
    before, after = np.empty((2, HIDDEN, steps * lanes), dtype=state.dtype)
    kept = []
    for t in range(steps):
        here = slice(t * lanes, (t + 1) * lanes)
        started = before[:, here] = state * going[t]
        state, *rest = _step(entered[:, here], started, w["recur"])
        after[:, here] = state
        kept.append(rest)
    _, back = output(w, after, targets.ravel(), grads)
    flow = np.zeros_like(state)
    error = np.empty((3 * HIDDEN, steps * lanes), dtype=state.dtype)
    recurred = np.empty_like(error)  # as ``error``, but past the reset gate
    for t in reversed(range(steps)):
        keep, reset, new, inner = kept[t]
        here = slice(t * lanes, (t + 1) * lanes)
        flow += back[:, here]
        to_new = flow * (1 - keep) * _slope(new)
        to_keep = flow * (before[:, here] - new) * (0.5 * _slope(2 * keep - 1))
        to_reset = to_new * inner * (0.5 * _slope(2 * reset - 1))
        through = np.concatenate([to_keep, to_reset, to_new])
        error[:, here] = through
        through[2 * HIDDEN :] *= reset
        recurred[:, here] = through
        flow *= keep
        flow += w["recur"] @ through
        flow *= going[t]
    grads["recur"] += before @ recurred.T
    grads["enter"] += embedded.T @ error.T
    grads["gate"] += error.sum(axis=1)
    ids = inputs.ravel().astype(np.intp)
    grads["embed"] += np.array([np.bincount(ids, row, len(w["embed"])) for row in w["enter"] @ error], dtype=state.dtype).T
    return grads, state


def train(w: Weights, inputs: np.ndarray, targets: np.ndarray, going: np.ndarray, rate: float = 0.01) -> Weights:
    """One pass of Adam over a stream of texts, by truncated backpropagation: errors stop at a
    window's start, the state goes on. ``going`` is 0 where a text begins. The stream is cut into
    equally long lanes; the last is filled up with the stream's beginning, by fewer tokens than
    there are lanes."""
    w = {k: v.copy() for k, v in w.items()}
    first = {k: np.zeros_like(v) for k, v in w.items()}
    second = {k: np.zeros_like(v) for k, v in w.items()}
    lanes = min(TRAINING_LANES, -(-len(inputs) // STEPS))
    length = -(-len(inputs) // lanes)
    inputs, targets, going = (np.resize(x, (lanes, length)).T for x in (inputs, targets, going))
    state = np.zeros((HIDDEN, lanes), dtype=np.float32)
    for updates, start in enumerate(range(0, length, STEPS), 1):
        window = slice(start, start + STEPS)
        grads, state = _window_gradients(w, inputs[window], targets[window], going[window], state)
        scale = rate * math.sqrt(1 - 0.99**updates) / (1 - 0.9**updates)
        for k, g in grads.items():
            # The moments are kept without their factors of 0.1 and 0.01, and all steps work in place.
            first[k] *= 0.9
            first[k] += g
            second[k] *= 0.99
            second[k] += np.square(g, out=g)
            np.sqrt(second[k], out=g)
            g += 1e-5
            np.divide(first[k], g, out=g)
            g *= scale
            w[k] -= g
    return w


def score(w: Weights, texts: list[np.ndarray], start: int) -> np.ndarray:
    """Log-probability (base e) of each non-empty id sequence, read whole after ``start``.

    Texts are queued in lanes that advance together; a lane's state is carried from window to
    window and cleared only where a new text begins."""
    lengths = np.array([len(t) for t in texts])
    lanes: list[list[int]] = [[] for _ in range(min(LANES, len(texts)))]
    load = np.zeros(len(lanes), dtype=np.int64)
    for k in np.argsort(-lengths, kind="stable"):
        lane = int(load.argmin())
        lanes[lane].append(int(k))
        load[lane] += lengths[k]
    lanes = [lanes[k] for k in np.argsort(-load, kind="stable")]
    load = -np.sort(-load)
    queue = np.array([k for lane in lanes for k in lane])
    ids = np.concatenate([texts[k] for k in queue])
    begins = np.cumsum(lengths[queue]) - lengths[queue]
    inputs, going = np.roll(ids, 1), np.ones(len(ids), dtype=np.int8)
    inputs[begins], going[begins] = start, 0
    entered = w["embed"] @ w["enter"] + w["gate"]
    offsets = np.cumsum(load) - load
    state = np.zeros((HIDDEN, len(lanes)), dtype=np.float32)
    logs = np.empty(len(ids), dtype=np.float32)
    places, states = [], []
    for t in range(int(load[0])):
        active = int(np.searchsorted(-load, -t, side="left"))
        at = offsets[:active] + t
        state = _step(np.ascontiguousarray(entered[inputs[at]].T), state[:, :active] * going[at], w["recur"])[0]
        places.append(at)
        states.append(state)
        if len(places) == STEPS or t == load[0] - 1:
            spots = np.concatenate(places)
            logs[spots] = output(w, np.concatenate(states, axis=1), ids[spots])[0]
            places, states = [], []
    out = np.empty(len(texts))
    out[queue] = np.add.reduceat(logs, begins, dtype=np.float64)
    return out
