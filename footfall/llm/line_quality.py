"""Quality rules over words and lines, and a line labeller that finds boilerplate.

The labeller is a linear-chain conditional random field with two labels,
content and boilerplate. Only whole documents have labels to train it on. So
it learns from stretches of lines of good documents and of bad ones, one
behind the other: each line takes the label of its document, and the joints
show the field where content ends and boilerplate begins. It marks the lines
of other documents by Viterbi decoding, and a document is kept if enough of
its words are in content lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrow import find, repeated_values, text_bytes, text_slices

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
MIN_CONTENT_SHARE = 0.5
# Documents, at most about as many of each label, that the labeller is trained on.
SAMPLE_PER_LABEL = 1000
# Lines of one document, at most, that are trained on in a row.
TRAINING_LINES = 12

FEATURES = ("bias", "words", "symbols", "exclamations", "digits", "capitals", "word_length", "ends_sentence", "repeated")


@dataclass
class LineLabeller:
    """Weights of the line features for content over boilerplate, and of each pair of labels.

    ``transitions[i][j]`` scores label ``j`` after label ``i``; 0 is
    boilerplate and 1 content.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, lines: np.ndarray) -> np.ndarray:
        """The most probable labels of one document's lines (a row of features each, one at least)."""
        (a00, a01), (a10, a11) = self.transitions.tolist()
        first, *scores = (lines @ self.weights).tolist()
        low, high, came = 0.0, first, []
        for score in scores:
            from_low, from_high = low + a01, high + a11
            stay, back = low + a00, high + a10
            came.append((back > stay, from_high > from_low))
            low, high = max(stay, back), max(from_low, from_high) + score
        labels = [high > low]
        for before in reversed(came):
            labels.append(before[labels[-1]])
        return np.array(labels[::-1], bool)


@dataclass
class Lines:
    """Counts over a slice of texts: per text, and per line that has a word."""

    texts: dict[str, np.ndarray]
    features: np.ndarray
    words: np.ndarray
    owner: np.ndarray


def _kind(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


SPACE, SYMBOL, DIGIT = _kind(b" \t\n\v\f\r"), _kind(SYMBOLS), _kind(b"0123456789")
CAPITAL, SENTENCE_END, EXCLAMATION = _kind(bytes(range(65, 91))), _kind(b".?:;\"')"), _kind(b"!")


def measure(texts: pa.Array) -> Lines:
    """Count words, symbols and repeats of whole texts, and describe their lines.

    Words are runs of characters other than ASCII white space, lines are cut
    at newlines, and only lines with a word are described.
    """
    raw, offsets = text_bytes(texts)
    count = len(texts)
    text_of = np.repeat(np.arange(count), np.diff(offsets))
    blank = SPACE[raw]
    first = np.ones(len(raw), bool)
    first[1:] = blank[:-1]
    first[offsets[:-1][offsets[:-1] < len(raw)]] = True
    word_start = first & ~blank
    character = ((raw & 0xC0) != 0x80) & ~blank

    cuts = np.flatnonzero(raw == 10)
    starts = np.sort(np.concatenate([offsets[:-1], cuts + 1]), kind="stable")
    owner = np.sort(np.concatenate([np.arange(count), text_of[cuts]]), kind="stable")
    last = np.append(owner[1:] != owner[:-1], True) if count else np.empty(0, bool)
    ends = np.where(last, offsets[1:][owner], np.append(starts[1:], 0) - 1)

    def per_line(mask: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(mask, dtype=np.int32)])
        return total[ends] - total[starts]

    words = per_line(word_start)
    filled = np.flatnonzero(words)
    starts, ends, owner, words = starts[filled], ends[filled], owner[filled], words[filled]
    chars, symbols = per_line(character), per_line(SYMBOL[raw])
    earlier = _repeated_lines(raw, starts, ends, owner)
    solid = np.maximum.accumulate(np.where(blank, 0, np.arange(len(raw)))) if len(raw) else raw
    ending = SENTENCE_END[raw[solid[ends - 1]]] if len(ends) else np.empty(0, bool)
    features = np.column_stack(
        [
            np.ones(len(filled)),
            np.log1p(words) / 4,
            np.minimum(symbols / words, 4),
            np.minimum(per_line(EXCLAMATION[raw]) / words, 2),
            per_line(DIGIT[raw]) / chars,
            per_line(CAPITAL[raw]) / chars,
            np.minimum(chars / words / 10, 3),
            ending,
            earlier,
        ]
    ).astype(np.float64)

    def per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(owner, values, count).astype(np.int64)

    totals = {
        "n_words": per_text(words),
        "word_chars": per_text(chars),
        "n_symbols": per_text(symbols),
        "n_dup_lines": per_text(earlier),
    }
    totals["n_repeat_words"] = _repeated_words(texts, totals["n_words"])
    return Lines(totals, features, words, owner)


def _repeated_lines(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Whether each line equals an earlier line of its text."""
    data, seen, text = raw.tobytes(), set(), -1
    found = np.zeros(len(starts), bool)
    for i, (start, end, of) in enumerate(zip(starts.tolist(), ends.tolist(), owner.tolist())):
        if of != text:
            seen, text = set(), of
        line = data[start:end]
        if line in seen:
            found[i] = True
        seen.add(line)
    return found


def _repeated_words(texts: pa.Array, per_text: np.ndarray, window: int = REPEAT_WINDOW) -> np.ndarray:
    """Words of each text that lie in a window of words which the text holds twice or more."""
    words = pc.ascii_split_whitespace(texts).flatten()
    words = words.filter(pc.not_equal(words, "")) if len(words) else words
    if len(words) < window:
        return np.zeros(len(per_text), np.int64)
    codes = words.dictionary_encode().indices.to_numpy().astype(np.uint64) + np.uint64(1)
    owner = np.repeat(np.arange(len(per_text)), per_text)
    # Odd 64-bit factors from a fixed seed: different windows get different sums.
    factors = np.random.default_rng(7).integers(0, 1 << 63, window + 1, np.uint64) * np.uint64(2) + np.uint64(1)
    size = len(codes) - window + 1
    sums = owner[:size].astype(np.uint64) * factors[window]
    for i in range(window):
        sums += codes[i : i + size] * factors[i]
    whole = np.flatnonzero(owner[:size] == owner[window - 1 :])
    at, _ = find(sums[whole], repeated_values(sums[whole]))
    covered = np.zeros(len(codes), bool)
    for i in range(window):
        covered[whole[at] + i] = True
    return np.bincount(owner[covered], minlength=len(per_text))


def train(docs: DataFrame, labels: DataFrame, sample_per_label: int = SAMPLE_PER_LABEL) -> LineLabeller | None:
    """Train a line labeller on ``docs`` (``doc_id, text``) that have a label.

    ``labels`` has ``doc_id, quality``, 1 for good and 0 for bad; other rows
    are left out. At most about ``sample_per_label`` documents of each label
    are used, chosen by a hash of ``doc_id``. Returns None unless both labels
    occur.
    """
    usable = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", F.col("quality").cast("int"))
    sizes = {r["quality"]: r["count"] for r in usable.groupBy("quality").count().collect()}
    if len(sizes) < 2:
        return None
    share = F.when(F.col("quality") == 1, min(1, sample_per_label / sizes[1])).otherwise(
        min(1, sample_per_label / sizes[0])
    )
    drawn = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    # The limit only matters if one doc_id has very many labels.
    drawn = docs.sparkSession.createDataFrame(drawn.limit(4 * sample_per_label).collect(), usable.schema)
    chosen = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            lines = measure(texts)
            quality = batch.column("quality").to_pylist()
            cuts = np.searchsorted(lines.owner, np.arange(len(texts) + 1))
            rows = [(q, lines.features[a:b].tobytes()) for q, a, b in zip(quality, cuts, cuts[1:]) if b > a]
            yield pa.RecordBatch.from_arrays(
                [pa.array([q for q, _ in rows], pa.int32()), pa.array([f for _, f in rows], pa.binary())],
                names=["quality", "lines"],
            )

    sample = chosen.select("text", "quality").mapInArrow(describe, "quality int, lines binary").toPandas()
    if sample["quality"].nunique() < 2:
        return None
    stretches: dict[int, list[np.ndarray]] = {0: [], 1: []}
    for quality, lines in sorted(zip(sample["quality"], sample["lines"])):
        rows = np.frombuffer(lines).reshape(-1, len(FEATURES))
        stretches[quality] += [rows[i : i + TRAINING_LINES] for i in range(0, len(rows), TRAINING_LINES)]
    return _fit(*mixed_sequences(stretches[0], stretches[1]))


def mixed_sequences(bad: list[np.ndarray], good: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Sequences of one stretch of each kind, in either order, and the labels of their lines.

    The fewer stretches of one kind are used again and again.
    """
    draw = np.random.default_rng(5)
    bad, good = ([side[i] for i in draw.permutation(len(side))] for side in (bad, good))
    lines, labels = [], []
    for i in range(max(len(bad), len(good))):
        pair = [(0, bad[i % len(bad)]), (1, good[i % len(good)])][:: 1 - 2 * (i % 2)]
        lines.append(np.vstack([rows for _, rows in pair]))
        labels.append(np.concatenate([np.full(len(rows), label) for label, rows in pair]))
    return lines, labels


def _fit(sequences: list[np.ndarray], labels: list[np.ndarray], rounds: int = 150, rate: float = 0.3, decay: float = 1e-3) -> LineLabeller:
    """Maximise the labels' likelihood by gradient steps, all sequences at once."""
    length = np.array([len(s) for s in sequences])
    steps = length.max()
    x, truth = np.zeros((len(sequences), steps, len(FEATURES))), np.zeros((len(sequences), steps), int)
    for i, (rows, marks) in enumerate(zip(sequences, labels)):
        x[i, : len(rows)], truth[i, : len(rows)] = rows, marks
    inside = np.arange(steps) < length[:, None]
    share = 1 / length.sum()
    observed = np.zeros((2, 2))
    np.add.at(observed, (truth[:, :-1][inside[:, 1:]], truth[:, 1:][inside[:, 1:]]), share)
    weights, transitions = np.zeros(len(FEATURES)), np.zeros((2, 2))
    momentum = [np.zeros_like(weights), np.zeros_like(transitions)]
    for _ in range(rounds):
        single, pairs = _marginals(x @ weights, transitions, inside)
        toward = (truth - single[:, :, 1]) * inside * share
        steps_by = [
            np.einsum("nt,ntf->f", toward, x) - decay * weights,
            observed - share * pairs.sum(0) - decay * transitions,
        ]
        momentum = [0.9 * m + s for m, s in zip(momentum, steps_by)]
        weights = weights + rate * momentum[0]
        transitions = transitions + rate * momentum[1]
    return LineLabeller(weights, transitions)


def _marginals(scores: np.ndarray, transitions: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each label at each line, and expected counts of label pairs, per stretch."""
    count, steps = scores.shape
    emit = np.exp(np.stack([np.zeros_like(scores), np.clip(scores, -30, 30)], axis=2))
    move = np.exp(transitions)
    forward, backward = np.empty((count, steps, 2)), np.ones((count, steps, 2))
    forward[:, 0] = emit[:, 0]
    forward[:, 0] /= forward[:, 0].sum(1, keepdims=True)
    for t in range(1, steps):
        forward[:, t] = (forward[:, t - 1] @ move) * emit[:, t]
        forward[:, t] /= forward[:, t].sum(1, keepdims=True)
    pairs = np.zeros((count, 2, 2))
    for t in range(steps - 2, -1, -1):
        ahead = emit[:, t + 1] * backward[:, t + 1]
        joint = forward[:, t, :, None] * move * ahead[:, None, :]
        joint /= joint.sum((1, 2), keepdims=True)
        pairs += joint * inside[:, t + 1, None, None]
        value = ahead @ move.T
        backward[:, t] = np.where(inside[:, t + 1, None], value / value.sum(1, keepdims=True), 1)
    single = forward * backward
    return single / single.sum(2, keepdims=True), pairs


RESULT = (
    "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, kept boolean, content_share double"
)


def judge(docs: DataFrame, labeller: LineLabeller | None, min_content_share: float = MIN_CONTENT_SHARE) -> DataFrame:
    """Measure every document and decide whether to keep it.

    ``docs`` has ``doc_id, text``; the result has a row for each of its rows:
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines equal
    to an earlier one), ``n_repeat_words`` (words in repeated windows of
    five), ``base_failed`` (under ten words, or over a fifth of them
    repeated), ``content_share`` (of words, in lines labelled content) and
    ``kept``. Null and blank texts count as empty and fail. Without a
    labeller every line is content.
    """

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            lines = measure(texts)
            content = np.ones(len(lines.words), bool)
            if labeller is not None:
                cuts = np.flatnonzero(np.diff(lines.owner, prepend=-1, append=-1))
                for a, b in zip(cuts, cuts[1:]):
                    content[a:b] = labeller.decode(lines.features[a:b])
            words = lines.texts["n_words"]
            good = np.bincount(lines.owner, lines.words * content, len(texts))
            share = np.divide(good, words, out=np.zeros(len(texts)), where=words > 0)
            failed = (words < MIN_WORDS) | (100 * lines.texts["n_repeat_words"] > MAX_REPEAT_PERCENT * words)
            columns = {"doc_id": batch.column("doc_id"), **lines.texts}
            columns |= {"base_failed": failed, "kept": ~failed & (share >= min_content_share), "content_share": share}
            yield pa.RecordBatch.from_pydict({k: pa.array(v) if isinstance(v, np.ndarray) else v for k, v in columns.items()})

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(decide, RESULT)
