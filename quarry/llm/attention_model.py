"""A small causal self-attention model over subwords, trained and applied in numpy.

One attention layer with a direct path predicts the next subword from those so far in a
window, in two levels: first its class, then which subword of the class it is. The frequent
subwords have a class each, the others share classes with those of similar frequency. Every
subword has an embedding of its own, as input and within its class.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

WINDOW, STEP = 32, 24  # tokens in a window, and how far the next one starts; the overlap is context only
CLASSES, OWN_CLASS, WIDTH = 256, 128, 24
END_CLASS = CLASSES - 1


@dataclass
class SubwordClasses:
    """Subwords numbered by falling frequency, so that a class is a range of numbers.

    The last number, ``end``, stands before the first subword of a text and is predicted after its last.
    """
    number: np.ndarray      # of each subword id
    of_number: np.ndarray   # class of each number
    begins: np.ndarray      # first number of each class, and the end of the last
    log_share: np.ndarray   # natural log of each number's share of its class, float32

    @property
    def end(self) -> int:
        return len(self.of_number) - 1

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> SubwordClasses:
        """Classes from how often each subword occurs; unseen ones count as half an occurrence."""
        order = np.argsort(-counts, kind="stable")
        number = np.empty(len(counts), np.int64)
        number[order] = np.arange(len(counts))
        rank = np.arange(len(counts))
        growth = np.log(max(len(counts), OWN_CLASS + 1) / OWN_CLASS) / (END_CLASS - OWN_CLASS)
        shared = OWN_CLASS + (np.log(np.maximum(rank, OWN_CLASS) / OWN_CLASS) / growth).astype(np.int64)
        of_number = np.append(np.where(rank < OWN_CLASS, rank, np.minimum(shared, END_CLASS - 1)), END_CLASS)
        smoothed = np.append(counts[order] + 0.5, 1.0)
        share = smoothed / np.bincount(of_number, smoothed, CLASSES)[of_number]
        return cls(number, of_number, np.searchsorted(of_number, np.arange(CLASSES + 1)), np.log(share).astype(np.float32))


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


def sums_by(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys, and the sum of each one's rows."""
    order = np.argsort(keys, kind="stable")
    first = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return keys[order][first], np.add.reduceat(rows[order], first)


class AttentionModel:
    """Weights of the layer: embeddings, positions, query, key, value, output, classes and bias.

    A subword's input is its class's embedding plus its ``own``; within its class, ``member``
    weighs it by context. Both start at zero, where a subword is like all others of its class.
    All weights are parts of one ``table`` with rows of WIDTH numbers, so models can be averaged
    row by row; ``seen`` has how many tokens each row has learned from.
    """

    def __init__(self, classes: SubwordClasses, seed: int = 1):
        self.by = classes
        rng = np.random.default_rng(seed)
        shapes = {"embed": (CLASSES, WIDTH), "place": (WINDOW, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH),
                  "value": (WIDTH, WIDTH), "out": (WIDTH, WIDTH), "classes": (WIDTH, CLASSES), "bias": (CLASSES,),
                  "own": (classes.end + 1, WIDTH), "member": (classes.end + 1, WIDTH)}
        rows = {k: -(-int(np.prod(s)) // WIDTH) for k, s in shapes.items()}
        self.table = np.zeros((sum(rows.values()), WIDTH), np.float32)
        self.seen = np.zeros(len(self.table), np.int64)
        self.w, start = {}, 0
        for k, s in shapes.items():
            self.w[k] = self.table[start:start + rows[k]].reshape(-1)[:int(np.prod(s))].reshape(s)
            if k not in ("bias", "own", "member"):
                self.w[k][:] = rng.standard_normal(s) * WIDTH ** -0.5
            start += rows[k]
        self.own, self.member = self.w.pop("own"), self.w.pop("member")
        self.mask = np.triu(np.full((WINDOW, WINDOW), -1e9, np.float32), 1)

    def hidden(self, inputs: np.ndarray) -> tuple[np.ndarray, ...]:
        w = self.w
        x = w["embed"][self.by.of_number[inputs]] + self.own[inputs] + w["place"]
        q, k, v = x @ w["query"], x @ w["key"], x @ w["value"]
        a = softmax(q @ k.transpose(0, 2, 1) * np.float32(WIDTH ** -0.5) + self.mask)
        c = a @ v
        return x + c @ w["out"], x, q, k, v, a, c

    def in_classes(self, targets: np.ndarray) -> Iterator[tuple[np.ndarray, slice]]:
        """For each class with several subwords: where ``targets`` are of it, and the range of its numbers."""
        of_target = self.by.of_number[targets]
        order = np.argsort(of_target, kind="stable")
        cuts = np.searchsorted(of_target[order], np.arange(OWN_CLASS, CLASSES))
        for c, start, stop in zip(range(OWN_CLASS, END_CLASS), cuts, cuts[1:]):
            if start < stop:
                yield order[start:stop], slice(self.by.begins[c], self.by.begins[c + 1])

    def gradients(self, inputs: np.ndarray, targets: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray, list]:
        """The gradient of the mean loss for every shared weight, and of the summed loss for the subwords' own.

        The latter are one row for each input, and the range and rows of each class among the targets.
        """
        w = self.w
        h, x, q, k, v, a, c = self.hidden(inputs)
        targets, flat = targets.ravel(), h.reshape(-1, WIDTH)
        p = softmax(flat @ w["classes"] + w["bias"])
        n = len(p)
        p[np.arange(n), self.by.of_number[targets]] -= 1
        dh, members = p @ w["classes"].T, []
        for at, numbers in self.in_classes(targets):
            inner = softmax(flat[at] @ self.member[numbers].T + self.by.log_share[numbers])
            inner[np.arange(len(at)), targets[at] - numbers.start] -= 1
            dh[at] += inner @ self.member[numbers]
            members.append((numbers, inner.T @ flat[at]))
        dz, dh = (p / n).reshape(*inputs.shape, CLASSES), (dh / n).reshape(h.shape)

        def outer(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return left.reshape(-1, left.shape[-1]).T @ right.reshape(-1, right.shape[-1])

        dc = dh @ w["out"].T
        da = dc @ v.transpose(0, 2, 1)
        ds = a * (da - (da * a).sum(axis=-1, keepdims=True)) * np.float32(WIDTH ** -0.5)
        dq, dk, dv = ds @ k, ds.transpose(0, 2, 1) @ q, a.transpose(0, 2, 1) @ dc
        dx = dh + dq @ w["query"].T + dk @ w["key"].T + dv @ w["value"].T
        embed = np.zeros_like(w["embed"])
        found, sums = sums_by(self.by.of_number[inputs.ravel()], dx.reshape(-1, WIDTH))
        embed[found] = sums
        return {"embed": embed, "place": dx.sum(axis=0), "query": outer(x, dq), "key": outer(x, dk), "value": outer(x, dv),
                "out": outer(c, dh), "classes": outer(h, dz), "bias": dz.sum(axis=(0, 1))}, dx.reshape(-1, WIDTH) * n, members

    def learn(self, documents: list[np.ndarray], least_steps: int, begin: float = 0.0, end: float = 1.0, batch: int = 64,
              rate: float = 0.01, own_rate: float = 0.3, seed: int = 2) -> None:
        """Adam over windows that cover all ``documents`` (numbers of subwords); Adagrad by row for the subwords' own weights.

        Every window is taken once, and again in turn until there were ``least_steps`` steps.
        ``begin`` and ``end`` say which stretch of the whole training this is, as the rate falls.
        """
        stream = self.stream(documents)
        starts = np.arange(0, len(stream) - WINDOW, WINDOW)
        steps = max(least_steps, -(-len(starts) // batch))
        rng = np.random.default_rng(seed)
        order = np.concatenate([rng.permutation(starts) for _ in range(-(-steps * batch // len(starts)))])
        mean = {k: np.zeros_like(x) for k, x in self.w.items()}
        square = {k: np.zeros_like(x) for k, x in self.w.items()}
        squares = np.ones((2, len(self.own)), np.float32)

        def move(weights: np.ndarray, square: np.ndarray, rows: np.ndarray | slice, g: np.ndarray, pace: float) -> None:
            square[rows] += np.einsum("ij,ij->i", g, g)
            weights[rows] -= g * (pace / np.sqrt(square[rows]))[:, None]

        for t in range(1, steps + 1):
            at = order[(t - 1) * batch:t * batch, None] + np.arange(WINDOW + 1)
            inputs = stream[at[:, :-1]]
            gradient, own, members = self.gradients(inputs, stream[at[:, 1:]])
            left = 1 - begin - (end - begin) * t / (steps + 1)
            move(self.own, squares[0], *sums_by(inputs.ravel(), own), own_rate * left)
            for numbers, g in members:
                move(self.member, squares[1], numbers, g, own_rate * left)
            pace = rate * left * np.sqrt(1 - 0.99**t) / (1 - 0.9**t)
            for k, g in gradient.items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                self.w[k] -= (pace * mean[k] / (np.sqrt(square[k]) + 1e-8)).astype(np.float32)
        count = np.bincount(stream[:-WINDOW], minlength=len(self.own))
        of_class = np.bincount(self.by.of_number, count, CLASSES).astype(np.int64)
        self.seen[:] = count.sum()
        self.seen[-2 * len(count):] = np.concatenate([count, of_class[self.by.of_number]])

    def stream(self, documents: list[np.ndarray]) -> np.ndarray:
        """All documents in turn, with ``end`` before each and enough of it after the last to fill a window."""
        end = self.by.end
        return np.concatenate([x for d in documents for x in ([end], d)] + [np.full(WINDOW + 1, end)]).astype(np.int64)

    def log_probabilities(self, documents: list[np.ndarray], windows: int = 256) -> np.ndarray:
        """Natural log probability of every subword (by number) of every document in turn, and of the end after each.

        A document longer than a window is read in windows that overlap; each token is scored
        once, in the first window that reaches it, with at least WINDOW - STEP tokens before it.
        """
        lengths = np.array([len(d) + 1 for d in documents])
        stream = self.stream(documents)
        begins = np.cumsum(lengths) - lengths
        counts = 1 + np.maximum(0, -(-(lengths - WINDOW) // STEP))
        owner = np.repeat(np.arange(len(documents)), counts)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        starts, ends = begins[owner] + nth * STEP, (begins + lengths)[owner]
        out = np.empty(int(lengths.sum()), np.float32)
        place = np.arange(WINDOW)
        for i in range(0, len(starts), windows):
            at = starts[i:i + windows, None] + place
            scored = (at < ends[i:i + windows, None]) & ((place >= WINDOW - STEP) | (nth[i:i + windows, None] == 0))
            h = self.hidden(stream[at])[0][scored]
            z = h @ self.w["classes"] + self.w["bias"]
            target = np.where(at + 1 < ends[i:i + windows, None], stream[at + 1], self.by.end)[scored]
            z -= z.max(axis=1, keepdims=True)
            found = z[np.arange(len(z)), self.by.of_number[target]] - np.log(np.exp(z).sum(axis=1))
            for rows, numbers in self.in_classes(target):
                z = h[rows] @ self.member[numbers].T + self.by.log_share[numbers]
                z -= z.max(axis=1, keepdims=True)
                found[rows] += z[np.arange(len(z)), target[rows] - numbers.start] - np.log(np.exp(z).sum(axis=1))
            out[at[scored]] = found
        return out
