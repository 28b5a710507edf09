"""Personal data in texts: by exact rules, and by a network for other spellings.

The rules find what is written in the usual way.  A bidirectional LSTM over
letters with CRF transitions between its tags also finds numbers and addresses
that are written otherwise: telephone numbers without a plus sign, card numbers
with dots, addresses with ``(at)``.  It learns from texts of the corpus into
which made-up data is put, never from the personal data of real people.

The network reads overlapping windows around digits and at signs; no other
stretch can hold what it looks for.  Each letter takes its tag from the window
in whose middle half it lies, and spans are read off the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

KINDS = ("email", "ip", "card", "phone")
#: Letters whose tags are taken from one window, and letters in a window.
CELL, WINDOW = 48, 96

#: A span: kind, start and end in code points.
Span = tuple[str, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Matches begin where digits begin, which keeps long numbers from being tried at each digit.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_HINT = re.compile(r"[0-9@]+|[(\[]at[)\]]")
_WORD_START, _WORD_END = re.compile("[A-Za-z0-9]*"), re.compile("[A-Za-z0-9]*$")
_AT, _DOT = r" ?(?:@|\(at\)|\[at\]) ?", r" ?(?:\.|\(dot\)|\[dot\]) ?"
_OTHER_EMAIL = re.compile(rf"[A-Za-z0-9._%+-]+{_AT}[A-Za-z0-9-]+(?:{_DOT}[A-Za-z0-9-]+)+")


def _digits(text: str) -> list[int]:
    return [ord(c) - 48 for c in text if "0" <= c <= "9"]


def is_card(text: str) -> bool:
    """Whether the digits make a card number: 12 to 19 with a right checksum."""
    digits = _digits(text)
    doubled = [d * 2 - 9 * (d > 4) for d in digits[-2::-2]]
    return 12 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def is_ip(parts: Iterable[str]) -> bool:
    """Whether there are four numbers of at most 255."""
    parts = [p.lstrip("0") or "0" for p in parts]
    return len(parts) == 4 and all(len(p) < 4 and int(p) < 256 for p in parts)


def is_phone(text: str) -> bool:
    """Whether there are 9 to 15 digits."""
    return 9 <= len(_digits(text)) <= 15


def _emails(text: str) -> list[Span]:
    found, done = [], 0
    while (at := text.find("@", done)) >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append(("email", start, domain.end()))
        done = domain.end() if domain else at + 1
    return found


def usual_spans(text: str) -> list[Span]:
    """Personal data in its usual spelling, by start, then kind."""
    found = _emails(text)
    found += [("ip", *m.span()) for m in _IP.finditer(text) if is_ip(m[0].split("."))]
    found += [("card", *m.span()) for m in _CARD.finditer(text) if is_card(m[0])]
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if is_phone(m[0])]
    return in_order(found)


def in_order(spans: Iterable[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


# ------------------------------------------------------------ made-up examples


def made_up(chance: Random) -> tuple[str | None, str]:
    """A piece of invented personal data with its kind, or another number
    without a kind."""
    def number(*digits: int) -> list[str]:
        return ["".join(chance.choices("0123456789", k=n)) for n in digits]

    def word() -> str:
        return "".join(chance.choices("abcdefghijklmnoprstuvwz", k=chance.randint(2, 8)))

    kind = chance.choice([*KINDS, None])
    if kind == "email":
        at = chance.choice(["@", "@", "(at)", " (at) ", "[at]", " [at] ", " @ "])
        dot = chance.choice([".", ".", "(dot)", " [dot] ", " (dot) "]) if at != "@" else "."
        local = chance.choice([word(), word() + "." + word(), word() + number(2)[0], number(2)[0]])
        return kind, local + at + dot.join([word() + chance.choice(["", "7"]), *([word()] * chance.randint(0, 1)), word()[:3]])
    if kind == "ip":
        return kind, chance.choice([".", ".", "[.]", " . ", "(.)"]).join(str(chance.randint(0, 255)) for _ in range(4))
    if kind == "card":
        groups = number(4, 4, 4, 4)
        groups[3] = next(g for d in range(10) if is_card("".join(groups[:3]) + (g := groups[3][:3] + str(d))))
        return kind, chance.choice(["", " ", "-", ".", "/", "  "]).join(groups)
    if kind == "phone":
        country, area, first, last = number(2, 3, 3, 4)
        form = chance.choice(["+{0} ({1}) {2}-{3}", "+{0}{1}{2}{3}", "({1}) {2}-{3}", "{1}-{2}-{3}", "{1}.{2}.{3}",
                              "00{0} {1} {2}{3}", "0{1}/{2}{3}", "{0} {1} {2} {3}"])
        return kind, form.format(country, area, first, last)
    year, month, day = chance.randint(1900, 2050), chance.randint(1, 12), chance.randint(1, 28)
    return None, chance.choice([
        str(year), f"{year}-{month:02}-{day:02}", f"{day}.{month}.{year}", f"{year}-{year + month}", f"{month}.{day}", f"{day}.{month}.0",
        f"{day}:{month:02}", "{},{}.{}".format(*number(2, 3, 2)), *number(1, 5, 8), f"{year}-{month:02}-{day:02} {day}:{month:02}:{day:02}",
        '"' + "".join(chance.choices("0123456789abcdef", k=40)) + '"', f"{day}, {month}, {year}, {year + 1}", "@" + word(), f"{day} @ {month}"])


def examples(snippets: list[str], number: int, chance: Random) -> tuple[np.ndarray, np.ndarray]:
    """Windows with made-up data between the words of snippets, as letters and
    tags: 0 outside, then a first and a further letter of each kind."""
    rows, tags = np.zeros((number, WINDOW), np.uint8), np.zeros((number, WINDOW), np.int64)
    for row, tag in zip(rows, tags):
        text, labels = "", []
        while len(text) < 2 * WINDOW:
            context = chance.choice(snippets) if snippets else ""
            start = chance.randrange(len(context) + 1)
            context = context[start:start + chance.randint(0, 60)]
            if usual_spans(context) or len(_digits(context)) > 8:
                context = ""
            kind, item = made_up(chance)
            before, after = chance.choice([(" ", " ")] * 4 + [(" ", ". "), (" (", ") "), (": ", "\n"), (" ", "%%% "), ("\n", ", ")])
            first = 1 + 2 * KINDS.index(kind) if kind else 0
            text += context + before + item + after
            labels += [0] * (len(context) + len(before)) + [first] + [first and first + 1] * (len(item) - 1) + [0] * len(after)
        start = chance.randrange(len(text) - WINDOW)
        length = chance.choice([WINDOW] * 4 + [chance.randint(8, WINDOW)])
        row[:length] = letters(text[start:start + length])
        tag[:length] = labels[start:start + length]
    return rows, tags


# ------------------------------------------------------------ network


def letters(text: str) -> np.ndarray:
    """Letters as small numbers: ASCII as it is, 128 for all others."""
    return np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), 128).astype(np.uint8)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis, keepdims=True))).squeeze(axis)


@dataclass
class Tagger:
    """Weights: for each direction letter to gates and state to gates; states
    to tags; score of each tag after each other."""

    inputs: list[np.ndarray]
    hidden: list[np.ndarray]
    output: np.ndarray
    follows: np.ndarray

    @classmethod
    def new(cls, size: int, random: np.random.Generator) -> "Tagger":
        def draw(*shape: int) -> np.ndarray:
            return (random.standard_normal(shape) / np.sqrt(size)).astype(np.float32)

        tags = 1 + 2 * len(KINDS)
        return cls([draw(129, 4 * size) for _ in range(2)], [draw(size, 4 * size) for _ in range(2)],
                   draw(2 * size + 1, tags), np.zeros((tags, tags), np.float32))

    def weights(self) -> list[np.ndarray]:
        return [*self.inputs, *self.hidden, self.output, self.follows]

    def _read(self, rows: np.ndarray, way: int, steps: list | None) -> np.ndarray:
        """States of one direction after each letter."""
        inputs, hidden = self.inputs[way], self.hidden[way]
        size = len(hidden)
        state, cell = np.zeros((2, len(rows), size), np.float32)
        states = np.empty((*rows.shape, size), np.float32)
        for t in range(rows.shape[1]):
            given = inputs[rows[:, t]] + state @ hidden
            gates, new = _sigmoid(given[:, :3 * size]), np.tanh(given[:, 3 * size:])
            keep, add, show = gates[:, :size], gates[:, size:2 * size], gates[:, 2 * size:]
            before, cell = cell, keep * cell + add * new
            shown = np.tanh(cell)
            if steps is not None:
                steps.append((state, before, keep, add, show, new, shown))
            state = show * shown
            states[:, t] = state
        return states

    def scores(self, rows: np.ndarray, steps: tuple[list, list] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Score of each tag at each letter, and the states behind them."""
        forward = self._read(rows, 0, steps and steps[0])
        backward = self._read(rows[:, ::-1], 1, steps and steps[1])[:, ::-1]
        states = np.concatenate([forward, backward, np.ones((*rows.shape, 1), np.float32)], axis=2)
        return states @ self.output, states

    def tags(self, rows: np.ndarray) -> np.ndarray:
        """The best sequence of tags for each window."""
        scores, _ = self.scores(rows)
        best, came = scores[:, 0], []
        for t in range(1, rows.shape[1]):
            ways = best[:, :, None] + self.follows
            came.append(ways.argmax(1))
            best = ways.max(1) + scores[:, t]
        found = [best.argmax(1)]
        for way in reversed(came):
            found.append(way[np.arange(len(rows)), found[-1]])
        return np.stack(found[::-1], axis=1)

    def gradients(self, rows: np.ndarray, tags: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean loss for each letter, and its gradients, through time."""
        steps: tuple[list, list] = ([], [])
        scores, states = self.scores(rows, steps)
        number, length = rows.shape
        line = np.arange(number)
        ahead = [scores[:, 0]]
        for t in range(1, length):
            ahead.append(_log_sum(ahead[-1][:, :, None] + self.follows, 1) + scores[:, t])
        total = _log_sum(ahead[-1], 1)
        behind, errors, follows = np.zeros_like(ahead[0]), np.empty_like(scores), np.zeros_like(self.follows)
        for t in reversed(range(length)):
            errors[:, t] = np.exp(ahead[t] + behind - total[:, None])
            if t:
                rest = scores[:, t] + behind
                both = ahead[t - 1][:, :, None] + self.follows + rest[:, None, :] - total[:, None, None]
                follows += np.exp(both).sum(0)
                behind = _log_sum(self.follows + rest[:, None, :], 2)
        right = scores[line[:, None], np.arange(length), tags].sum() + self.follows[tags[:, :-1], tags[:, 1:]].sum()
        errors[line[:, None], np.arange(length), tags] -= 1
        np.subtract.at(follows, (tags[:, :-1], tags[:, 1:]), 1)
        errors /= rows.size
        of_states, size = errors @ self.output.T, len(self.hidden[0])
        ahead_in, ahead_own = self._back(rows, 0, steps[0], of_states[..., :size])
        back_in, back_own = self._back(rows[:, ::-1], 1, steps[1], of_states[:, ::-1, size:2 * size])
        output = np.einsum("ijk,ijl->kl", states, errors, optimize=True)
        return float(total.sum() - right) / rows.size, [ahead_in, back_in, ahead_own, back_own, output, follows / rows.size]

    def _back(self, rows: np.ndarray, way: int, steps: list, given: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of one direction's weights from those of its states."""
        hidden = self.hidden[way]
        inputs, own = np.zeros_like(self.inputs[way]), np.zeros_like(hidden)
        all_gates = np.empty((*rows.shape, hidden.shape[1]), np.float32)
        from_state, from_cell = np.zeros((2, len(rows), len(hidden)), np.float32)
        for t in reversed(range(rows.shape[1])):
            state, before, keep, add, show, new, shown = steps[t]
            at = given[:, t] + from_state
            cell = from_cell + at * show * (1 - shown * shown)
            gates = np.concatenate([cell * before * keep * (1 - keep), cell * new * add * (1 - add),
                                    at * shown * show * (1 - show), cell * add * (1 - new * new)], axis=1)
            all_gates[:, t] = gates
            own += state.T @ gates
            from_state, from_cell = gates @ hidden.T, cell * keep
        for letter in np.unique(rows):
            inputs[letter] = all_gates[rows == letter].sum(0)
        return inputs, own


def train(snippets: list[str], size: int = 16, rounds: int = 400, batch: int = 64, seed: int = 1) -> Tagger:
    """Fit a tagger to made-up data between the words of ``snippets``."""
    random, chance = np.random.default_rng(seed), Random(seed)
    net = Tagger.new(size, random)
    rows, tags = examples(snippets, 100 * batch, chance)
    first, second = ([np.zeros_like(w) for w in net.weights()] for _ in range(2))
    for step in range(1, rounds + 1):
        some = random.integers(len(rows), size=batch)
        _, gradients = net.gradients(rows[some], tags[some])
        rate = 0.02 * (1 - step / (rounds + 1)) * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
        for w, g, m, v in zip(net.weights(), gradients, first, second):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= (rate * m / (np.sqrt(v) + 1e-8)).astype(np.float32)
    return net


# ------------------------------------------------------------ search


def _confirmed(kind: str, text: str) -> bool:
    """Whether what the network found can be of its kind."""
    if kind == "email":
        return _OTHER_EMAIL.fullmatch(text) is not None
    if kind == "ip":
        return is_ip(re.findall("[0-9]+", text))
    return is_card(text) if kind == "card" else is_phone(text)


def tagged_spans(texts: list[str], tags: Callable[[np.ndarray], np.ndarray]) -> list[list[Span]]:
    """Spans that the network finds in each text, where digits or at signs are."""
    cells = []
    for n, text in enumerate(texts):
        near = {c for hint in _HINT.finditer(text) for c in range(hint.start() // CELL - 1, (hint.end() - 1) // CELL + 2)}
        cells += [(n, c) for c in sorted(near) if 0 <= c * CELL < len(text)]
    side, middle = (WINDOW - CELL) // 2, []
    for at in range(0, len(cells), 512):
        rows = np.zeros((len(cells[at:at + 512]), WINDOW), np.uint8)
        for row, (n, c) in zip(rows, cells[at:at + 512]):
            start = c * CELL - side
            part = letters(texts[n][max(start, 0):start + WINDOW])
            row[max(-start, 0):][:len(part)] = part
        middle.append(tags(rows)[:, side:side + CELL])
    found: list[list[Span]] = [[] for _ in texts]
    if not cells:
        return found
    # Tags in a row with the place of each letter; cells that touch go on.
    owner = np.repeat([n for n, _ in cells], CELL)
    place = (np.array([c for _, c in cells])[:, None] * CELL + np.arange(CELL)).ravel()
    tag = np.concatenate(middle).ravel()
    kind = (tag + 1) // 2
    begins = (np.diff(kind, prepend=0) != 0) | (tag % 2 == 1) | (np.diff(place, prepend=-2) != 1) | (np.diff(owner, prepend=-1) != 0)
    first = np.flatnonzero(begins)
    last = np.append(first[1:], len(tag)) - 1
    for a, b in zip(first[kind[first] > 0].tolist(), last[kind[first] > 0].tolist()):
        name, text = KINDS[kind[a] - 1], texts[owner[a]]
        start, end = int(place[a]), min(int(place[b]) + 1, len(text))
        # A span never ends within a word or number.
        start -= len(_WORD_END.search(text[max(start - 20, 0):start])[0]) if text[start:start + 1].isalnum() else 0
        end += len(_WORD_START.match(text[end:end + 20])[0]) if text[end - 1:end].isalnum() else 0
        if _confirmed(name, text[start:end]):
            found[owner[a]].append((name, start, end))
    return found


def all_spans(text: str, usual: list[Span], tagged: list[Span]) -> list[Span]:
    """The usual spans, and those of the network that overlap none of them."""
    added = set(tagged).difference(usual)
    if added and usual:
        taken = np.zeros(len(text), bool)
        for _, start, end in usual:
            taken[start:end] = True
        added = {span for span in added if not taken[span[1]:span[2]].any()}
    return in_order([*usual, *added])


def _snippets(docs: DataFrame, number: int) -> list[str]:
    """One stretch of 120 letters from each of so many texts at most, always
    the same ones."""
    place = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - 120, F.lit(1))).cast("int") + 1
    parts = docs.filter(F.length("text") > 0).select(F.col("text").substr(place, F.lit(120)).alias("part"))
    # An even share by hash, so that what tasks send doesn't grow with their number.
    order, share = F.xxhash64("part") / 2.0 ** 64 + 0.5, 4 * number / max(docs.count(), 1)
    return [r["part"] for r in parts.filter(order <= share).orderBy(order, "part").limit(number).collect()]


def find_personal_data(docs: DataFrame, sample: int = 2000) -> DataFrame:
    """Find e-mail and IP addresses, card and telephone numbers in whole texts.

    ``docs`` has doc_id and text; other columns are ignored.  The network
    learns from snippets of ``sample`` texts at most, with made-up data.
    Returns doc_id, usual (spans that the rules find) and spans (these and what
    the network adds), both lists of kind, start and end in code points, by
    start; one row for each row of ``docs``.  A null or empty text has none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(train(_snippets(docs, sample)))

    def find(batches):
        tags = shared.value.tags
        span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

        def listed(spans: list[list[Span]]) -> pa.Array:
            return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in found] for found in spans], span)

        for batch in batches:
            texts = [text.as_py() or "" for text in batch.column("text")]
            usual = [usual_spans(text) for text in texts]
            both = list(map(all_spans, texts, usual, tagged_spans(texts, tags)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), listed(usual), listed(both)], names=["doc_id", "usual", "spans"])

    spans = "array<struct<kind:string,start:long,end:long>>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, f"doc_id long, usual {spans}, spans {spans}")
