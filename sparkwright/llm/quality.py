"""Rule statistics of documents, judged by an isolation forest calibrated on labelled rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwright.llm.symbols import BYTE_VALUES, Fingerprints, mix, text_chunks, words_of

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Further counts that only the forest looks at.
EXTRA = ("n_lines", "n_upper", "n_digits")
_COUNTS_SCHEMA = ", ".join(f"{name} long" for name in (*COUNTS, *EXTRA))


def _class(characters: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters.encode())] = True
    return table


_SYMBOLS = _class("#*$%&|<>")
_UPPER = _class("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGITS = _class("0123456789")


def _again(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value: does it occur more than once, and is this its first place?"""
    _, first, back, counts = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
    initial = np.zeros(len(key), dtype=bool)
    initial[first] = True
    return counts[back] > 1, initial


def text_counts(data: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
    """The counts of ``COUNTS`` and ``EXTRA`` for texts laid end to end."""
    n = len(starts) - 1

    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(flags))[starts])

    prints = Fingerprints(BYTE_VALUES[data])
    begin, end, before = words_of(data, starts)
    n_words = np.diff(before)
    chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    out = {"n_words": n_words, "word_chars": np.diff(np.append(0, np.cumsum(chars[end] - chars[begin]))[before]),
           "n_symbols": per_text(_SYMBOLS[data]), "n_upper": per_text(_UPPER[data]),
           "n_digits": per_text(_DIGITS[data])}

    # Lines that hold a word, by the fingerprint of the line and its text.
    breaks = np.flatnonzero(data == 0x0A)
    owner = np.repeat(np.arange(n), np.diff(np.searchsorted(breaks, starts)) + 1)
    line_begin = np.sort(np.concatenate([starts[:-1], breaks + 1]), kind="stable")
    line_end = np.sort(np.concatenate([starts[1:], breaks]), kind="stable")
    full = np.searchsorted(begin, line_end) > np.searchsorted(begin, line_begin)
    owner, line_begin, line_end = owner[full], line_begin[full], line_end[full]
    salt = mix(np.arange(1, n + 1, dtype=np.uint64))
    _, initial = _again(prints.of(line_begin, line_end) ^ salt[owner])
    out["n_lines"] = np.bincount(owner, minlength=n)
    out["n_dup_lines"] = np.bincount(owner[~initial], minlength=n)

    words = prints.of(begin, end)
    owner = np.repeat(np.arange(n), n_words)
    windows = Fingerprints(words).rolling(5)
    at = np.flatnonzero(owner[: len(windows)] == owner[4:]) if len(windows) else np.zeros(0, dtype=np.int64)
    at = at[_again(windows[at] ^ salt[owner[at]])[0]]
    step = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(step, at, 1)
    np.add.at(step, at + 5, -1)
    out["n_repeat_words"] = np.bincount(owner[np.cumsum(step)[:-1] > 0], minlength=n)
    return out


class IsolationForest:
    """Random split trees; rows that few splits set apart from the others are anomalous.

    Each tree is fitted to ``sample`` random rows. A node splits a random feature at a
    random value between its least and largest, down to single rows or ``depth`` levels;
    constant features are left out. The score is ``2 ** (-mean path length / expected)``,
    from 0 to 1, higher for rows that are easier to isolate.
    """

    def __init__(self, rows: np.ndarray, trees: int = 200, sample: int = 256, seed: int = 7):
        random = np.random.default_rng(seed)
        self.sample = max(2, min(sample, len(rows)))
        self.depth = int(np.ceil(np.log2(self.sample)))
        size = (1 << (self.depth + 1)) - 1
        self.feature = np.full((trees, size), -1, dtype=np.int64)
        self.value = np.zeros((trees, size))
        self.path = np.zeros((trees, size))
        for tree in range(trees):
            chosen = rows[random.choice(len(rows), self.sample, replace=False)] if len(rows) > 1 else rows
            self._grow(random, tree, 0, 0, chosen)

    @staticmethod
    def _expected(n: float) -> float:
        """Mean path length of an unsuccessful search in a random binary tree of ``n`` rows."""
        return 0.0 if n <= 1 else 1.0 if n == 2 else 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n

    def _grow(self, random: np.random.Generator, tree: int, node: int, depth: int, rows: np.ndarray) -> None:
        low, high = (rows.min(axis=0), rows.max(axis=0)) if len(rows) else (np.zeros(1), np.zeros(1))
        open_features = np.flatnonzero(high > low)
        if depth == self.depth or len(rows) <= 1 or not len(open_features):
            self.path[tree, node] = depth + self._expected(len(rows))
            return
        feature = random.choice(open_features)
        value = random.uniform(low[feature], high[feature])
        self.feature[tree, node], self.value[tree, node] = feature, value
        left = rows[:, feature] <= value
        self._grow(random, tree, 2 * node + 1, depth + 1, rows[left])
        self._grow(random, tree, 2 * node + 2, depth + 1, rows[~left])

    def score(self, rows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows))
        index = np.arange(len(rows))
        for feature, value, path in zip(self.feature, self.value, self.path, strict=True):
            node = np.zeros(len(rows), dtype=np.int64)
            for _ in range(self.depth):
                inner = feature[node] >= 0
                right = rows[index, np.maximum(feature[node], 0)] > value[node]
                node = np.where(inner, 2 * node + 1 + right, node)
            total += path[node]
        return 2.0 ** (-total / len(self.path) / max(self._expected(self.sample), 1e-9))


def graded(counts: dict[str, np.ndarray]) -> np.ndarray:
    """What the forest sees: five rates between 0 and 1, each in steps of a third.

    Symbols per word (at most 1), repeated lines, words in repeated windows, capitals and
    digits. The steps keep the small differences between ordinary documents out of it.
    """
    get = {name: np.asarray(value, dtype=np.float64) for name, value in counts.items()}
    words, chars, lines = (np.maximum(get[x], 1) for x in ("n_words", "word_chars", "n_lines"))
    rates = np.column_stack([get["n_symbols"] / words, get["n_dup_lines"] / lines, get["n_repeat_words"] / words,
                             get["n_upper"] / chars, get["n_digits"] / chars])
    return np.floor(np.minimum(rates, 1) * 3)


def base_failed(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Fewer than ten words, or more than a fifth of them in repeated five-word windows."""
    return (counts["n_words"] < 10) | (100 * counts["n_repeat_words"] > 20 * counts["n_words"])


class QualityModel:
    """An isolation forest over rule statistics and the score above which a document goes."""

    def __init__(self, counts: dict[str, np.ndarray], good: np.ndarray):
        """Fit the forest to labelled documents and take the threshold that errs least on them.

        Without labelled documents of both kinds that pass the base rules, nothing beyond
        those rules is rejected.
        """
        passed = ~base_failed(counts)
        rows, good = graded(counts)[passed], good[passed]
        self.threshold, self.forest = np.inf, None
        if good.any() and not good.all():
            self.forest = IsolationForest(rows)
            score = self.forest.score(rows)
            levels = np.unique(score)
            right = [int(((score <= level) == good).sum()) for level in levels]
            self.threshold = float(levels[len(right) - 1 - int(np.argmax(right[::-1]))]) + 1e-9

    def score(self, counts: dict[str, np.ndarray]) -> np.ndarray:
        """Anomaly scores; documents have few distinct grades, so each is scored once."""
        rows = graded(counts)
        if self.forest is None or not len(rows):
            return np.zeros(len(rows))
        distinct, back = np.unique(rows, axis=0, return_inverse=True)
        return self.forest.score(distinct)[back.ravel()]

    def keeps(self, counts: dict[str, np.ndarray]) -> np.ndarray:
        return ~base_failed(counts) & (self.score(counts) <= self.threshold)


def fit_quality_model(docs: DataFrame, labels: DataFrame, most_labels: int = 20_000) -> QualityModel:
    """Fit to at most ``most_labels`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; null rows are left out). The
    bound keeps what the driver collects, a few counts per row, under 2 MB.
    """
    chosen = (labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labels))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text")

    def run(batches):
        for rows, data, starts in text_chunks(batches):
            counts = {name: pa.array(value, pa.int64()) for name, value in text_counts(data, starts).items()}
            yield pa.RecordBatch.from_pydict(
                {"quality": rows.column("quality").cast(pa.int64()), **{k: counts[k] for k in (*COUNTS, *EXTRA)}})

    found = texts.mapInArrow(run, f"quality long, {_COUNTS_SCHEMA}").toPandas().sort_values([*COUNTS, *EXTRA, "quality"])
    return QualityModel({name: found[name].to_numpy() for name in (*COUNTS, *EXTRA)}, found["quality"].to_numpy() == 1)


def judge_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Counts and verdict for every document, from its whole text.

    Returns ``doc_id``, the counts of ``COUNTS``, ``base_failed``, ``kept`` and the anomaly
    ``score``. A null or empty text has no words and fails the base rules; repeated rows
    give repeated results; other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for rows, data, starts in text_chunks(batches):
            counts = text_counts(data, starts)
            yield pa.RecordBatch.from_pydict(
                {"doc_id": rows.column("doc_id"), **{k: pa.array(counts[k], pa.int64()) for k in COUNTS},
                 "base_failed": pa.array(base_failed(counts)), "kept": pa.array(shared.value.keeps(counts)),
                 "score": pa.array(shared.value.score(counts))})

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id long, {', '.join(f'{k} long' for k in COUNTS)}, base_failed boolean, kept boolean, score double")


def keep_good_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of ``docs``, with all their columns, that :func:`judge_documents` keeps."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for rows, data, starts in text_chunks(batches):
            yield rows.filter(pa.array(shared.value.keeps(text_counts(data, starts))))

    return docs.mapInArrow(run, docs.schema)
