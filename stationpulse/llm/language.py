"""Language of documents by a bidirectional gated recurrent network.

The network reads the bytes of a word, with the spaces around it, in both
directions and labels every byte with a probability for each language.  A
document's probability pools the labels of all its bytes.  As each word is
read by itself, a worker labels a word once and remembers the result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from stationpulse.llm.samples import even_sample
from stationpulse.llm.storage import saved
from stationpulse.llm.text import pieces

UNKNOWN = "und"
#: Distinct words whose labels a Python worker remembers.
REMEMBERED = 400_000
#: Words after which new ones are labelled together.
TOGETHER = 50_000
#: Bytes read at once; longer words are read in parts.
PART = 24

_WORD = re.compile(r"[^\W\d_]+")
# That pattern takes numerals such as ½ for letters.  Those beyond U+FFFF are
# looked at one by one, since a long list of them slows the search down.
_NUMERAL = re.compile("[" + "".join(
    c for c in map(chr, range(0x10000)) if c.isnumeric() and not c.isdecimal() and not c.isalpha()) + "\U00010000-\U0010FFFF]")


def words_of(text: str) -> list[str]:
    """Runs of letters."""
    return _WORD.findall(_NUMERAL.sub(lambda c: c[0] if c[0].isalpha() or not c[0].isnumeric() else " ", text))


@dataclass
class Network:
    """Weights of both directions and of the output, and the languages."""

    languages: list[str]
    inputs: list[np.ndarray]     # for each direction: byte, 3 gates * hidden
    hidden: list[np.ndarray]     # for each direction: hidden, 3 gates * hidden
    output: np.ndarray           # both hidden states and 1, language

    @classmethod
    def new(cls, languages: list[str], size: int, random: np.random.Generator) -> "Network":
        def draw(*shape: int) -> np.ndarray:
            return (random.standard_normal(shape) / np.sqrt(size)).astype(np.float32)

        return cls(languages, [draw(256, 3 * size) for _ in range(2)], [draw(size, 3 * size) for _ in range(2)],
                   draw(2 * size + 1, len(languages)))

    def weights(self) -> list[np.ndarray]:
        return [*self.inputs, *self.hidden, self.output]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _padded(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Words as rows of bytes, with their lengths."""
    lengths = np.array([len(w) for w in words])
    rows = np.zeros((len(words), lengths.max()), np.uint8)
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = np.frombuffer(b"".join(words), np.uint8)
    return rows, lengths


def _mirror(lengths: np.ndarray, width: int) -> np.ndarray:
    """For each position its counterpart from the end of the word."""
    at = np.arange(width)
    return np.where(at < lengths[:, None], lengths[:, None] - 1 - at, at)


def _run(rows: np.ndarray, inputs: np.ndarray, hidden: np.ndarray, steps: list | None = None) -> np.ndarray:
    """Hidden states of one direction at each position."""
    size = len(hidden)
    state = np.zeros((len(rows), size), np.float32)
    states = np.empty((*rows.shape, size), np.float32)
    for t in range(rows.shape[1]):
        given, own = inputs[rows[:, t]], state @ hidden
        gates = _sigmoid(given[:, :2 * size] + own[:, :2 * size])
        keep, reset = gates[:, :size], gates[:, size:]
        new = np.tanh(given[:, 2 * size:] + reset * own[:, 2 * size:])
        if steps is not None:
            steps.append((state, keep, reset, new, own[:, 2 * size:]))
        state = new + keep * (state - new)
        states[:, t] = state
    return states


def _label(net: Network, rows: np.ndarray, lengths: np.ndarray, steps: tuple | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of each language at each position, and the states."""
    mirror = _mirror(lengths, rows.shape[1])
    line = np.arange(len(rows))[:, None]
    forward = _run(rows, net.inputs[0], net.hidden[0], steps and steps[0])
    backward = _run(rows[line, mirror], net.inputs[1], net.hidden[1], steps and steps[1])[line, mirror]
    states = np.concatenate([forward, backward, np.ones((*rows.shape, 1), np.float32)], axis=2)
    scores = states @ net.output
    scores -= scores.max(2, keepdims=True)
    return scores - np.log(np.exp(scores).sum(2, keepdims=True)), states


def _back(rows: np.ndarray, hidden: np.ndarray, steps: list, given: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of a direction's weights from those of its states."""
    inputs, own_weights = np.zeros((256, hidden.shape[1]), np.float32), np.zeros_like(hidden)
    carried = np.zeros_like(given[:, 0])
    for t in reversed(range(rows.shape[1])):
        state, keep, reset, new, own = steps[t]
        at = given[:, t] + carried
        d_new = at * (1 - keep) * (1 - new * new)
        d_keep = at * (state - new) * keep * (1 - keep)
        d_reset = d_new * own * reset * (1 - reset)
        d_own = np.concatenate([d_keep, d_reset, d_new * reset], axis=1)
        np.add.at(inputs, rows[:, t], np.concatenate([d_keep, d_reset, d_new], axis=1))
        own_weights += state.T @ d_own
        carried = at * keep + d_own @ hidden.T
    return inputs, own_weights


def _gradients(net: Network, words: list[bytes], labels: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean loss over all positions, through time."""
    rows, lengths = _padded(words)
    steps: tuple[list, list] = ([], [])
    logs, states = _label(net, rows, lengths, steps)
    inside = (np.arange(rows.shape[1]) < lengths[:, None])[..., None]
    error = np.exp(logs)
    error[np.arange(len(rows)), :, labels] -= 1
    error *= inside / np.float32(lengths.sum())
    of_states = error @ net.output.T
    size, line, mirror = len(net.hidden[0]), np.arange(len(rows))[:, None], _mirror(lengths, rows.shape[1])
    forward = _back(rows, net.hidden[0], steps[0], of_states[..., :size])
    backward = _back(rows[line, mirror], net.hidden[1], steps[1], of_states[..., size:2 * size][line, mirror])
    output = np.einsum("ijk,ijl->kl", states, error)
    return [forward[0], backward[0], forward[1], backward[1], output]


def spaced(word: str) -> list[bytes]:
    """A word's bytes between spaces, in parts of bounded length."""
    text = b" " + word.encode() + b" "
    return [text[at:at + PART] for at in range(0, len(text), PART)]


def train(examples: list[tuple[str, str, int]], size: int = 8, rounds: int = 1200, batch: int = 256, seed: int = 1) -> Network:
    """Fit a network to words, given with their language and number, by
    backpropagation through time.  A batch has about as many words of each
    language, and draws them as often as they occur."""
    random = np.random.default_rng(seed)
    by_language: dict[str, list[tuple[bytes, int]]] = {}
    for word, language, number in examples:
        by_language.setdefault(language, []).extend((part, number) for part in spaced(word))
    languages = sorted(by_language)
    parts = [[part for part, _ in by_language[language]] for language in languages]
    until = [np.cumsum([number for _, number in by_language[language]]) for language in languages]
    net = Network.new(languages, size, random)
    first, second = ([np.zeros_like(w) for w in net.weights()] for _ in range(2))
    for step in range(1, rounds + 1):
        labels = random.integers(len(languages), size=batch)
        words = [parts[n][np.searchsorted(until[n], random.integers(until[n][-1]), "right")] for n in labels]
        rate = 0.01 * (1 - step / (rounds + 1)) * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
        for w, g, m, v in zip(net.weights(), _gradients(net, words, labels), first, second):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= (rate * m / (np.sqrt(v) + 1e-8)).astype(np.float32)
    return net


class Identifier:
    """Pools the labels of all bytes of a text."""

    def __init__(self, net: Network) -> None:
        self.net = net
        self.known: dict[str, int] = {}
        self.labels = np.zeros((REMEMBERED, len(net.languages) + 1), np.float32)

    def _words(self, words: list[str]) -> np.ndarray:
        """Summed log probabilities and number of positions of each word."""
        found = np.zeros((len(words), self.labels.shape[1]), np.float32)
        parts = [(len(part), n, part) for n, word in enumerate(words) for part in spaced(word)]
        parts.sort()
        for at in range(0, len(parts), 2048):
            lengths, owners, texts = zip(*parts[at:at + 2048])
            rows, lengths = _padded(texts)
            logs, _ = _label(self.net, rows, lengths)
            logs *= (np.arange(rows.shape[1]) < lengths[:, None])[..., None]
            np.add.at(found, np.array(owners), np.column_stack([logs.sum(1), lengths]))
        return found

    def _add(self, group: list[tuple[int, list[str]]], totals: list[np.ndarray]) -> None:
        """Add the labels of words to the totals of their texts."""
        words = set().union(*(w for _, w in group))
        if len(self.known) + len(words) > REMEMBERED:
            self.known.clear()
        new = list(words.difference(self.known))
        first = len(self.known)
        if first + len(new) > len(self.labels):
            self.labels = np.concatenate([self.labels, np.zeros((len(new), self.labels.shape[1]), np.float32)])
        self.labels[first:first + len(new)] = self._words(new)
        self.known.update(zip(new, range(first, first + len(new))))
        for text, found in group:
            totals[text] += self.labels[np.fromiter(map(self.known.__getitem__, found), np.int64, len(found))].sum(0)

    def identify(self, texts: Iterable[str | None]) -> Iterator[tuple[str, float]]:
        """The most probable language of each whole text and its probability."""
        totals: list[np.ndarray] = []
        group, size = [], 0
        for number, text in enumerate(texts):
            totals.append(np.zeros(self.labels.shape[1]))
            for part in pieces(text or ""):
                group.append((number, words_of("".join(part))))
                size += len(group[-1][1])
                if size > TOGETHER:
                    self._add(group, totals)
                    group, size = [], 0
        self._add(group, totals)
        for total in totals:
            if not total[-1]:
                yield UNKNOWN, 0.0
                continue
            # The mean label says which language; more bytes make it more certain.
            logs = total[:-1] / total[-1] * min(total[-1], 20)
            shares = np.exp(logs - logs.max())
            best = int(shares.argmax())
            yield self.net.languages[best], float(shares[best] / shares.sum())


def labelled_words(docs: DataFrame, learn: Column, documents: int) -> list[tuple[str, str, int]]:
    """All words of so many documents at most, always the same ones and about
    as many of each language: word, language and number."""
    def count(batches):
        counts: Counter[tuple[str, str]] = Counter()
        for batch in batches:
            for text, lang in zip(batch.column("text"), batch.column("lang").to_pylist()):
                for part in pieces(text.as_py()):
                    counts.update((word, lang) for word in words_of("".join(part)))
        words, languages = zip(*counts) if counts else ((), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(words, pa.string()), pa.array(languages, pa.string()), pa.array(counts.values(), pa.int64())],
            names=["word", "lang", "n"])

    usable = docs.filter(learn & F.col("text").isNotNull() & F.col("lang").isNotNull())
    chosen = even_sample(saved(usable.select("doc_id", "lang")), "lang", documents).select("doc_id")
    # At most `documents` ids; the texts stay where they are read.
    sample = usable.select("doc_id", "text", "lang").join(F.broadcast(chosen), "doc_id", "left_semi").select("text", "lang")
    counted = sample.mapInArrow(count, "word string, lang string, n long").groupBy("word", "lang").agg(F.sum("n"))
    return sorted(tuple(r) for r in counted.collect())


def identify_languages(docs: DataFrame, learn: Column, documents: int = 2000) -> DataFrame:
    """Predict the language of every whole text.

    ``docs`` has doc_id, text and lang; other columns are ignored.  The
    network learns from ``documents`` rows at most of those for which
    ``learn`` holds and text and lang aren't null, about as many of each
    language.  Returns doc_id, lang_pred
    and score (0 to 1), one row for each row of ``docs``.  A text that is null
    or has no letter gets ``und`` with score 0, as do all if there is nothing
    to learn from.
    """
    examples = labelled_words(docs, learn, documents)
    shared = docs.sparkSession.sparkContext.broadcast(train(examples) if examples else None)

    def predict(batches):
        net = shared.value
        identify = Identifier(net).identify if net else lambda texts: ((UNKNOWN, 0.0) for _ in texts)
        for batch in batches:
            languages, scores = zip(*identify(t.as_py() for t in batch.column("text"))) if len(batch) else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double")
