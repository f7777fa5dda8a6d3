"""Find passwords, keys and other secrets in documents.

Three written patterns find secrets of known form.  A linear-chain conditional
random field adds others: it tags every word as the begin of a secret, inside
one, or outside, from the word's shape, what precedes an assignment sign in
it, its neighbours, and how the whole document looks.  It learns from the
surroundings of the patterns' own matches and is decoded by Viterbi.  In half of
these examples it does not see names before assignment signs, so that it
also learns to know a secret under another name.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldgrade.llm.documents import drawn_by_hash, table
from foldgrade.llm.words import Words, joined_bytes, mix, slices, split_words
from foldgrade.session import stored

PATTERNS = {
    "assign": re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
}
KEYWORDS = (b"password", b"passwd", b"secret", b"token", b"api")
LEAST_ASSIGNED, LEAST_ACCESS, LEAST_HEX = 6, 20, 24
LEARNED = "learned"
OUTSIDE, BEGIN, INSIDE = range(3)
CONTEXT = 12
EXAMPLES = 2000
HASHED = 1 << 12
STEPS = 100
RARE = 30.0
PADDING = np.array([0.0, -50.0, -50.0])
FEATURES = {"always": 1, "length": 5, "changes": 4, "letters": 8, "signs": 2, "before": 8, "after": 8, "lead": HASHED,
            "previous": HASHED, "next": HASHED, "file": 16}
RESULT = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the patterns' matches that are long enough, by start and then kind."""
    found = []
    for kind, pattern in PATTERNS.items():
        for match in pattern.finditer(text):
            if kind == "assign" and len(match[2]) < LEAST_ASSIGNED or kind == "access" and len(match[0]) < LEAST_ACCESS:
                continue
            found.append((match.start(), match.end(), kind))
    return sorted(found, key=lambda span: span[0])


def texts_to_search(data: np.ndarray, lowered: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Texts that hold a keyword, an access-key mark or a long run of hexadecimal digits: all others match no pattern."""
    places = []
    for source, marks in ((lowered.tobytes(), KEYWORDS), (data.tobytes(), (b"AKIA",))):
        for mark in marks:
            at = source.find(mark)
            while at >= 0:
                places.append(at)
                text_end = text_starts[np.searchsorted(text_starts, at, "right")]
                at = source.find(mark, int(text_end))
    digits = ((data - np.uint8(48)) < 10) | ((data - np.uint8(97)) < 6)
    edges = np.flatnonzero(np.diff(digits.view(np.int8), prepend=np.int8(0)))
    starts, ends = edges[::2], edges[1::2]
    places.extend(starts[ends - starts >= LEAST_HEX])
    return np.unique(np.searchsorted(text_starts, np.array(places, np.int64), "right") - 1)


def word_features(words: Words, data: np.ndarray) -> dict[str, np.ndarray]:
    """Index of each word's value for every feature."""
    def within(flags: np.ndarray) -> np.ndarray:
        total = np.append(0, np.cumsum(flags, dtype=np.int32))
        return total[words.ends] - total[words.starts]

    digit, upper = (data - np.uint8(48)) < 10, (data - np.uint8(65)) < 26
    lower = (data - np.uint8(97)) < 26
    length = words.ends - words.starts
    digits, uppers, lowers = within(digit), within(upper), within(lower)
    changes = within(np.diff(digit.view(np.int8), prepend=np.int8(0)) != 0)
    assigns = (data == 61) | (data == 58)
    signs = within(assigns)
    changed, signed = np.minimum(changes // 2, 3), (signs > 0).astype(np.int64)
    letters = ((digits > 0) * 2 + (uppers > 1)) * 2 + (lowers > 0)
    shape = changed * 2 + signed
    lead = np.zeros(len(length), np.int64)
    for i in np.flatnonzero(signs > 0):
        word = words.data[words.starts[i]:words.ends[i]].tobytes()
        lead[i] = 1 + int.from_bytes(hashlib.blake2b(re.split(rb"[:=]", word)[0].strip(b"\"'"), digest_size=4).digest(), "big") % (HASHED - 1)
    same = np.diff(words.text, prepend=-1) == 0
    hashed = (words.hashes >> np.uint64(52)).astype(np.int64)
    before, after = np.zeros((2, len(length)), np.int64), np.zeros((2, len(length)), np.int64)
    before[:, 1:] = np.stack([shape, hashed])[:, :-1] * same[1:]
    after[:, :-1] = np.stack([shape, hashed])[:, 1:] * same[1:]
    sums = np.bincount(words.text, digits > 0, len(words.counts)) / np.maximum(words.counts, 1)
    marked = np.bincount(words.text, signs > 0, len(words.counts)) / np.maximum(words.counts, 1)
    look = np.searchsorted([0.01, 0.05, 0.2], sums, "right") * 4 + np.searchsorted([0.01, 0.05, 0.2], marked, "right")
    return {"always": np.zeros(len(length), np.int64), "length": np.searchsorted([6, 12, 20, 32], length, "right"), "changes": changed,
            "letters": letters, "signs": signed, "before": before[0], "after": after[0], "lead": lead, "previous": before[1],
            "next": after[1], "file": look[words.text]}


@dataclass
class TagModel:
    """Weights of every feature value for each tag, and of each tag after another."""

    weights: dict[str, np.ndarray]
    transitions: np.ndarray

    def scores(self, features: dict[str, np.ndarray]) -> np.ndarray:
        return sum(self.weights[name][values] for name, values in features.items())

    def decode(self, scores: np.ndarray, text: np.ndarray) -> np.ndarray:
        """The best tags of every text.  A word whose lead for `outside` exceeds what tags beside it can
        make up for is outside on the best path, so only the short runs between such words are searched."""
        reach = 2 * (self.transitions.max() - self.transitions.min())
        open_ = scores[:, OUTSIDE] - scores[:, 1:].max(axis=1) <= reach
        tags = np.zeros(len(scores), np.int8)
        at = np.flatnonzero(open_)
        if not len(at):
            return tags
        first = np.flatnonzero(np.append(True, (np.diff(at) > 1) | (np.diff(text[at]) != 0)))
        lengths = np.diff(np.append(first, len(at)))
        for length in np.unique(lengths):
            rows = at[first[lengths == length]][:, None] + np.arange(length)
            tags[rows] = self.viterbi(scores[rows])
        return tags

    def viterbi(self, scores: np.ndarray) -> np.ndarray:
        """Best tags of equally long runs that stand between words outside of secrets."""
        runs, length, _ = scores.shape
        best, back = self.transitions[OUTSIDE] + scores[:, 0], np.zeros((runs, length, 3), np.int8)
        for i in range(1, length):
            ways = best[:, :, None] + self.transitions
            back[:, i] = ways.argmax(axis=1)
            best = ways.max(axis=1) + scores[:, i]
        tags = np.empty((runs, length), np.int8)
        tags[:, -1] = (best + self.transitions[:, OUTSIDE]).argmax(axis=1)
        for i in range(length - 1, 0, -1):
            tags[:, i - 1] = back[np.arange(runs), i, tags[:, i]]
        return tags


def marginals(scores: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of every tag at every word, and expected number of moves between tags (forward-backward)."""
    moves = np.exp(transitions)
    local = np.exp(scores - scores.max(axis=2, keepdims=True))
    ahead, behind = np.empty_like(local), np.ones_like(local)
    ahead[:, 0] = local[:, 0]
    for i in range(1, scores.shape[1]):
        step = (ahead[:, i - 1] @ moves) * local[:, i]
        ahead[:, i] = step / step.sum(axis=1, keepdims=True)
    for i in range(scores.shape[1] - 2, -1, -1):
        step = (local[:, i + 1] * behind[:, i + 1]) @ moves.T
        behind[:, i] = step / step.sum(axis=1, keepdims=True)
    tags = ahead * behind
    tags /= tags.sum(axis=2, keepdims=True)
    left, right = ahead[:, :-1].reshape(-1, 3), (local * behind)[:, 1:].reshape(-1, 3)
    weight = ((left @ moves) * right).sum(axis=1, keepdims=True)
    return tags, ((left / weight).T @ right) * moves


def learn_tags(features: dict[str, np.ndarray], tags: np.ndarray, inside: np.ndarray) -> TagModel:
    """Maximise the regularised likelihood of tagged runs (one a row) by gradient ascent.

    Places that are not `inside` pad runs of short texts; they are known to be outside of secrets."""
    model = TagModel({name: np.zeros((size, 3)) for name, size in FEATURES.items()}, np.zeros((3, 3)))
    true = np.eye(3)[tags]
    moves = np.zeros((3, 3))
    np.add.at(moves, (tags[:, :-1].ravel(), tags[:, 1:].ravel()), 1)
    parameters = [*model.weights.values(), model.transitions]
    squares = [np.full(p.shape, RARE ** 2) for p in parameters]
    for _ in range(STEPS):
        scores = np.where(inside[:, :, None], model.scores(features), PADDING)
        likely, expected = marginals(scores, model.transitions)
        missing = ((true - likely) * inside[:, :, None]).reshape(-1, 3).T
        gradients = [np.stack([np.bincount(features[name].ravel(), row, len(weights)) for row in missing], axis=1)
                     for name, weights in model.weights.items()]
        for parameter, square, gradient in zip(parameters, squares, [*gradients, moves - expected]):
            gradient = gradient - 0.1 * parameter
            square += gradient ** 2
            parameter += 0.5 * gradient / np.sqrt(square)
    return model


def character_offsets(data: np.ndarray, text_start: int, places: np.ndarray) -> np.ndarray:
    """Code points between the start of a text and byte places in the joined texts."""
    starts = np.append(0, np.cumsum((data[text_start:places.max(initial=text_start)] & 0xC0) != 0x80))
    return starts[places - text_start]


def tagged_matches(words: Words, data: np.ndarray, texts: pa.Array, rows: np.ndarray) -> np.ndarray:
    """Tags of all words by the patterns' matches."""
    tags = np.zeros(len(words.starts), np.int8)
    for row in rows:
        text = texts[int(row)].as_py()
        for start, end, _ in pattern_spans(text):
            low, high = (words.text_starts[row] + len(text[:x].encode()) for x in (start, end))
            first, last = np.searchsorted(words.ends, low, "right"), np.searchsorted(words.starts, high)
            tags[first:last] = INSIDE
            tags[first] = BEGIN
    return tags


def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of words around the patterns' matches, and as many from elsewhere, with features and tags."""
    width = 2 * CONTEXT + 1
    for batch in batches:
        for first, texts in slices(batch["text"]):
            words = split_words(texts)
            data, _ = joined_bytes(texts)
            tags = tagged_matches(words, data, texts, texts_to_search(data, words.data, words.text_starts))
            centres = np.flatnonzero(tags == BEGIN)
            if len(tags):
                centres = np.concatenate([centres, mixed_places(len(centres) + 1, len(tags))])
                at = centres[:, None] + np.arange(width) - CONTEXT
                inside = (at >= 0) & (at < len(tags))
                at = np.where(inside, at, 0)
                inside &= words.text[at] == words.text[centres][:, None]
                rank = np.zeros(len(at), np.uint64)
                for column in np.where(inside, words.hashes[at], np.uint64(0)).T:
                    rank = mix(rank + column)
                columns = {name: values[at] for name, values in word_features(words, data).items()} | {"tags": tags[at] * inside, "inside": inside}
                yield pa.RecordBatch.from_pydict({"rank": rank.view(np.int64)} | {
                    name: pa.ListArray.from_arrays(np.arange(len(at) + 1, dtype=np.int32) * width, values.astype(np.int32).ravel()) for name, values in columns.items()})


def mixed_places(n: int, size: int) -> np.ndarray:
    """n places below `size`, spread by a fixed rule."""
    return (np.arange(1, n + 1, dtype=np.int64) * 2654435761) % max(size, 1)


def learn_secrets(docs: DataFrame, limit: int = EXAMPLES) -> TagModel | None:
    """Learn from about `limit` distinct runs of words, drawn by hash from all documents; None if there is no example."""
    columns = [*FEATURES, "tags", "inside"]
    schema = "rank long, " + ", ".join(f"{c} array<int>" for c in columns)
    found = stored(docs.select("text").mapInArrow(examples, schema).dropDuplicates(["rank"]), "secret-examples")
    drawn = found.where(drawn_by_hash(F.col("rank"), limit, found.count())).toPandas().sort_values("rank")
    if not len(drawn):
        return None
    arrays = {c: np.stack(drawn[c]) for c in columns}
    arrays["lead"][::2] = 0
    return learn_tags({c: arrays[c] for c in FEATURES}, arrays["tags"], arrays["inside"] > 0)


def learned_spans(model: TagModel | None, words: Words, data: np.ndarray) -> dict[int, list[tuple[int, int, str]]]:
    """Spans of the words tagged as secrets, by text; an assignment's name and enclosing punctuation are left out."""
    found: dict[int, list[tuple[int, int, str]]] = {}
    if model is None or not len(words.starts):
        return found
    tags = model.decode(model.scores(word_features(words, data)), words.text)
    for i in np.flatnonzero(tags == BEGIN):
        last = i
        while last + 1 < len(tags) and tags[last + 1] == INSIDE and words.text[last + 1] == words.text[i]:
            last += 1
        raw = data[words.starts[i]:words.ends[last]].tobytes()
        inner = re.fullmatch(rb"(?s)(?:[^:=]*[:=])?[\"'(\[<]*(.*?)[\"')\]>.,;:!?]*", raw)
        if inner[1]:
            low, high = character_offsets(data, words.text_starts[words.text[i]], words.starts[i] + np.array(inner.span(1)))
            found.setdefault(int(words.text[i]), []).append((int(low), int(high), LEARNED))
    return found


def written(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def scan(model: TagModel | None):
    nothing = hashlib.sha256(b"").hexdigest()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch["text"]):
                words = split_words(texts)
                data, _ = joined_bytes(texts)
                more = learned_spans(model, words, data)
                counts, digests, spans = np.zeros((3, len(texts)), np.int64), [nothing] * len(texts), [""] * len(texts)
                for row in {*texts_to_search(data, words.data, words.text_starts).tolist(), *more}:
                    base = pattern_spans(texts[row].as_py())
                    for k, kind in enumerate(PATTERNS):
                        counts[k, row] = sum(span[2] == kind for span in base)
                    digests[row] = hashlib.sha256(written(base).encode()).hexdigest()
                    added = [x for x in more.get(row, []) if not any(x[0] < end and start < x[1] for start, end, _ in base)]
                    spans[row] = written(sorted(base + added, key=lambda span: span[0]))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].slice(first, len(texts)), "n_assign": counts[0], "n_access": counts[1], "n_hex": counts[2],
                    "base_sha256": digests, "spans": spans})

    return find


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of every document.

    Reads doc_id and text.  Returns doc_id, the number of matches of each
    pattern, the SHA-256 of those matches written as kind:start:end, and all
    spans written the same way, with `learned` for those the model adds; places
    are code points, the end exclusive.  Null and empty texts have none;
    repeated rows are searched each; other columns are ignored."""
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan(learn_secrets(docs)), RESULT)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the secrets in all documents."""
    return find_secrets(table(spark, tables_dir, "documents"))
