"""Toxic texts, found by a support vector machine on a subsequence string kernel."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.llm.scratch import stored
from docweave.session import ship_library

# Places of a subsequence's later letters after its first: three or four letters, up to two gaps.
SHAPES = [(*inner, last) for letters in (3, 4) for last in range(letters - 1, letters + 2)
          for inner in combinations(range(1, last), letters - 2)]
CODES = 2**20
_MARKS = dict.fromkeys(map(ord, " \t\r\n!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~«»“”‘’…¡¿"))
# Four or more single letters in a row are read as one word: "i d i o t".
_SPACED = re.compile(r"(?<!\S)\w(?: \w){3,}(?!\S)")


def subsequences(words: list[str], decay: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The kernel's feature space: subsequences of three or four letters with up to two gaps.

    Returns, per occurrence, the word it is from, its code and its weight ``decay ** gaps``.
    Word ends count as letters. Inserted or missing letters leave many subsequences whole.
    """
    joined = "\n".join(f"\x02{w}\x03" for w in words)
    letters = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.int64)
    owner = np.cumsum(letters == 10)
    rows, codes, weights = [], [], []
    for shape in SHAPES:
        n = len(letters) - shape[-1]
        if n <= 0:
            continue
        ok = np.flatnonzero((owner[:n] == owner[shape[-1]:]) & (letters[:n] != 10))
        code = letters[ok] + 7 * len(shape)
        for place in shape:
            code = code * 1_000_003 % 2**31 ^ letters[ok + place]
        rows.append(owner[ok])
        codes.append(code * 40_503 % 2**31 % CODES)
        weights.append(np.full(len(ok), decay ** (shape[-1] - len(shape))))
    if not rows:
        return np.array([], np.int64), np.array([], np.int64), np.array([])
    return np.concatenate(rows), np.concatenate(codes), np.concatenate(weights)


def kernel(words: list[str], landmarks: list[str], decay: float) -> np.ndarray:
    """Subsequences that two words share, relative to the words' own; one column a landmark."""
    row, code, weight = subsequences(words, decay)
    size = np.sqrt(np.bincount(row, weight**2, len(words)))
    out = np.empty((len(words), len(landmarks)), np.float32)
    for j, mark in enumerate(landmarks):
        _, own, own_weight = subsequences([mark], decay)
        table = np.bincount(own, own_weight, CODES)
        out[:, j] = np.bincount(row, weight * table[code], len(words)) / size / np.sqrt((own_weight**2).sum())
    return out


def plain(word: str) -> str:
    """A word in lower case without punctuation."""
    return word.lower().translate(_MARKS)


def words_of(text: str) -> list[str]:
    """A text's words as they stand, spaced-out ones joined."""
    spaced = [m.replace(" ", "") for m in _SPACED.findall(text)]
    return text.split() + spaced


@dataclass
class WordModel:
    """Scores words by ``weights``, one number per subsequence code."""

    weights: np.ndarray
    bias: float
    decay: float
    known: dict[str, float] = field(default_factory=dict)
    remembered: int = 300_000

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}}

    def margins(self, words: list[str], at_once: int = 5000) -> np.ndarray:
        """How far each word is on the toxic side; computed ``at_once`` at a time."""
        return np.concatenate([np.empty(0), *(self._margins(words[i:i + at_once])
                                              for i in range(0, len(words), at_once))])

    def _margins(self, words: list[str]) -> np.ndarray:
        row, code, weight = subsequences(words, self.decay)
        size = np.sqrt(np.bincount(row, weight**2, len(words)))
        found = np.bincount(row, weight * self.weights[code], len(words))
        return found / np.maximum(size, 1e-9) + self.bias

    def features(self, texts: list[str]) -> np.ndarray:
        """Per text: its three highest word margins, and the share and number of toxic words."""
        rows = [words_of(t) for t in texts]
        new: set[str] = set()
        for row in rows:
            new.update(set(row).difference(self.known))
        added = list(new)
        self.known.update(zip(added, self.margins([plain(w) for w in added]).tolist(), strict=True))
        out = np.empty((len(texts), 5))
        for i, row in enumerate(rows):
            found = np.fromiter(map(self.known.__getitem__, row), np.float64, len(row))
            top = np.full(3, -1.5)
            if len(found):
                best = np.sort(np.partition(found, -min(3, len(found)))[-3:])[::-1]
                top[:len(best)] = best
            toxic = np.count_nonzero(found > 0)
            out[i] = [*np.clip(top, -1.5, 1.5), toxic / max(1, len(found)), np.log1p(toxic)]
        if len(self.known) > self.remembered:
            for word in added:
                del self.known[word]
        return out


def fit_words(words: list[str], toxic: np.ndarray, clean: np.ndarray, *, landmarks: int, decay: float,
              penalty: float) -> WordModel:
    """Train on words with the number of toxic and clean labelled texts that hold them.

    The Nyström method replaces the kernel by its values at landmark words, half of them those
    most typical of toxic texts. In that space a linear machine with squared hinge loss is
    solved by Newton steps. As the kernel is an inner product of subsequence counts, the sum
    over landmarks then folds into one weight per subsequence.
    """
    rng = np.random.default_rng(7)
    typical = np.argsort(-(toxic - clean) / np.sqrt(toxic + clean + 1), kind="stable")
    chosen = list(typical[:landmarks // 2])
    chosen += list(rng.permutation(np.setdiff1d(np.arange(len(words)), chosen))[:landmarks - len(chosen)])
    marks = [words[i] for i in chosen]
    values, vectors = np.linalg.eigh(kernel(marks, marks, decay).astype(float))
    keep = values > 1e-4
    root = vectors[:, keep] / np.sqrt(values[keep])
    x = np.column_stack([kernel(words, marks, decay) @ root, np.ones(len(words))])
    w = np.zeros(x.shape[1])
    w[-1] = -1
    ridge = penalty * np.eye(len(w))
    ridge[-1, -1] = 1e-6
    for _ in range(30):
        f = x @ w
        cost = toxic * (f < 1) + clean * (f > -1)
        aim = toxic * (f < 1) - clean * (f > -1)
        new = np.linalg.solve((x * cost[:, None]).T @ x + ridge, x.T @ aim)
        if np.abs(new - w).max() < 1e-6:
            break
        w = new
    share = root @ w[:-1]
    weights = np.zeros(CODES)
    for mark, a in zip(marks, share, strict=True):
        _, code, weight = subsequences([mark], decay)
        np.add.at(weights, code, a * weight / np.sqrt((weight**2).sum()))
    return WordModel(weights, float(w[-1]), decay)


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression, the constant last."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (y - p) - penalty * w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w)), slope)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


@dataclass
class ToxicityModel:
    """Word scores and how a text's highest ones combine into the chance that it is toxic."""

    words: WordModel
    combine: np.ndarray
    name: str

    def scores(self, texts: list[str]) -> np.ndarray:
        found = self.words.features(texts) @ self.combine[:-1] + self.combine[-1]
        return 1 / (1 + np.exp(-found))


# The latest model of this Python worker, so that words scored in one task are known in the next.
_WORDS: dict[str, WordModel] = {}


def _in_worker(name: str, words: WordModel) -> WordModel:
    if name not in _WORDS:
        _WORDS.clear()
        _WORDS[name] = words
    return _WORDS[name]


def train(docs: DataFrame, labels: DataFrame, *, max_texts: int = 6000, max_words: int = 16_000,
          landmarks: int = 400, decay: float = 0.5, penalty: float = 0.1, toxic_weight: float = 3.0,
          key: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Fit the model on the documents that ``labels`` marks (1 toxic, 0 clean; others are ignored).

    At most ``max_texts`` labels are used, picked by a hash of their key, and at most
    ``max_words`` of the words that at least two of their texts hold: a quarter most typical of
    toxic texts, the rest picked by hash. Without words from texts of both labels there is nothing to
    learn: every text then scores the smoothed share of toxic labels, a half if there are none.
    """
    ship_library(docs.sparkSession)
    picked = (labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("key"), "label").limit(max_texts))
    texts = docs.where(F.col(text).isNotNull()).select(F.col(key).alias("key"), F.col(text).alias("text"))
    sample = stored(texts.join(F.broadcast(picked), "key").limit(max_texts), "labelled-sample")
    sample = sample.repartition(4 * sample.sparkSession.sparkContext.defaultParallelism, "key")

    def vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t, y in zip(*(c.to_pylist() for c in batch.columns[1:]), strict=True):
                found = list({plain(w) for w in words_of(t)} - {""})
                yield pa.RecordBatch.from_pydict({"word": pa.array(found, pa.string()),
                                                  "toxic": pa.array([y] * len(found), pa.int64())})

    counts = (sample.mapInArrow(vocabulary, "word string, toxic long").groupBy("word")
              .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
              .where("toxic + clean > 1")
              .withColumn("typical", F.expr("(toxic - clean) / sqrt(toxic + clean + 1)")))
    counts = stored(counts, "word-counts")
    typical = counts.orderBy(F.desc("typical"), "word").limit(max_words // 4)
    rest = counts.join(typical.select("word"), "word", "left_anti")
    others = rest.orderBy(F.xxhash64("word"), "word").limit(max_words - max_words // 4)
    typical, others = typical.toPandas(), others.toPandas()
    if typical.toxic.sum() == 0 or typical.clean.sum() + others.clean.sum() == 0:
        n, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
        constant = np.append(np.zeros(5), np.log((toxic + 1) / (n - toxic + 1)))
        return ToxicityModel(WordModel(np.zeros(CODES), -1.0, decay), constant, uuid.uuid4().hex)
    share = max(1.0, (counts.count() - len(typical)) / max(1, len(others)))
    weight = np.concatenate([np.ones(len(typical)), np.full(len(others), share)])
    toxic = np.concatenate([typical.toxic, others.toxic]) * weight * toxic_weight
    clean = np.concatenate([typical.clean, others.clean]) * weight
    words = fit_words([*typical.word, *others.word], toxic, clean, landmarks=landmarks, decay=decay,
                      penalty=penalty)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _in_worker(name, words)
        for batch in batches:
            found = own.features(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_pydict({"x": found.tolist(), "y": batch.column(2).cast(pa.int64())})

    name = uuid.uuid4().hex

    rows = sample.mapInArrow(features, "x array<double>, y long").toPandas()
    return ToxicityModel(words, fit_logistic(np.stack(rows.x), rows.y.to_numpy()), name)


def score(docs: DataFrame, model: ToxicityModel, *, text: str = "text", column: str = "score") -> DataFrame:
    """Add the chance, 0 to 1, that each whole text is toxic. Null texts count as empty.

    Other columns are kept, and one already named ``column`` is replaced.
    """
    ship_library(docs.sparkSession)
    docs = docs.drop(column)
    names = docs.columns
    at = names.index(text)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = ToxicityModel(_in_worker(model.name, model.words), model.combine, model.name)
        for batch in batches:
            found = [own.scores([t or "" for t in batch.column(at).slice(i, 500).to_pylist()])
                     for i in range(0, batch.num_rows, 500)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate([[], *found]))],
                                             names=[*names, column])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema]
    return docs.mapInArrow(each, ", ".join([*fields, f"`{column}` double"]))
