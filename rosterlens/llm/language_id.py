"""The language of a text, by a small recurrent network over its bytes.

A gated recurrent unit reads pieces of a text forwards, another one backwards;
together they give every byte position probabilities of the languages. The
text's probabilities are the mean over all of its positions. The network is
trained by backpropagation through time, on pieces of a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterlens.llm.byte_hashes import text_bytes
from rosterlens.llm.frames import slices, stored, table

#: The language of texts without letters.
UNDETERMINED = "und"
#: Labelled documents for training, for each language, and pieces of each.
SAMPLE_DOCUMENTS, SAMPLE_PIECES = 500, 4
#: Bytes that are read in a row, and pieces read together.
PIECE, BATCH = 64, 2048
#: Units in each direction.
UNITS = 16
#: Training steps, pieces in a step, and step width.
STEPS, STEP_PIECES, RATE = 300, 128, 0.01
#: Stands for the places after the end of a text; it leaves the network's state as it is.
END = 256


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


@dataclass
class Network:
    """Weights of both directions: reset, update and new state from the byte and from the state, and the languages' scores."""

    languages: list[str]
    of_byte: np.ndarray  # (2, 257, 3 * units)
    of_state: np.ndarray  # (2, units, 3 * units)
    scores: np.ndarray  # (2, units, languages)
    usual: np.ndarray  # (languages,)

    @classmethod
    def random(cls, languages: list[str], units: int, rng: np.random.Generator) -> Network:
        draw = lambda *shape: (rng.normal(size=shape) / np.sqrt(units)).astype(np.float32)
        return cls(languages, draw(2, END + 1, 3 * units), draw(2, units, 3 * units), draw(2, units, len(languages)), np.zeros(len(languages), np.float32)).closed()

    def closed(self) -> Network:
        """Keep the state unchanged at places after the end."""
        units = self.of_state.shape[1]
        self.of_byte[:, END] = 0
        self.of_byte[:, END, units : 2 * units] = 50
        return self

    def step(self, codes: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state of both directions and what it was made from; ``codes`` has a row for each direction."""
        units = state.shape[2]
        given = np.stack([self.of_byte[0][codes[0]], self.of_byte[1][codes[1]]])
        kept = state @ self.of_state
        gates = _sigmoid(given[..., : 2 * units] + kept[..., : 2 * units])
        reset, update = gates[..., :units], gates[..., units:]
        fresh = np.tanh(given[..., 2 * units :] + reset * kept[..., 2 * units :])
        return fresh + update * (state - fresh), reset, update, fresh, kept[..., 2 * units :]

    def probabilities(self, pieces: np.ndarray) -> np.ndarray:
        """Of each language at each position: (pieces, length, languages)."""
        length = pieces.shape[1]
        state = np.zeros((2, len(pieces), self.of_state.shape[1]), np.float32)
        scores = np.empty((2, length, len(pieces), len(self.languages)), np.float32)
        codes = np.ascontiguousarray(pieces.T)
        for t in range(length):
            state = self.step((codes[t], codes[length - 1 - t]), state)[0]
            scores[:, t] = state @ self.scores
        return _softmax(scores[0] + scores[1, ::-1] + self.usual).transpose(1, 0, 2)

    def gradients(self, pieces: np.ndarray, language: np.ndarray) -> list[np.ndarray]:
        """Of the mean surprise at the right language over all positions, by weight."""
        count, length = pieces.shape
        units = self.of_state.shape[1]
        codes = np.stack([pieces.T, pieces.T[::-1]], axis=1)  # (length, 2, pieces)
        states, steps = [np.zeros((2, count, units), np.float32)], []
        for t in range(length):
            state, *made = self.step(codes[t], states[-1])
            states.append(state)
            steps.append(made)
        after = np.stack(states[1:])
        scores = after @ self.scores
        surprise = _softmax(scores[:, 0] + scores[::-1, 1] + self.usual)
        surprise[:, np.arange(count), language] -= 1
        surprise *= ((pieces.T < END) / max((pieces < END).sum(), 1)).astype(np.float32)[..., None]
        both = np.stack([surprise, surprise[::-1]], axis=1)  # (length, 2, pieces, languages)
        of_scores = np.einsum("tdpu,tdpl->dul", after, both, optimize=True)
        back = both @ self.scores.transpose(0, 2, 1)
        of_given = np.empty((length, 2, count, 3 * units), np.float32)
        of_state = np.zeros_like(self.of_state)
        flow = np.zeros_like(states[0])
        for t in range(length - 1, -1, -1):
            reset, update, fresh, kept = steps[t]
            flow = flow + back[t]
            new = flow * (1 - update) * (1 - fresh**2)
            gates = np.concatenate([new * kept * reset * (1 - reset), flow * (states[t] - fresh) * update * (1 - update), new], axis=2)
            of_given[t] = gates
            gates[..., 2 * units :] *= reset
            of_state += states[t].transpose(0, 2, 1) @ gates
            flow = flow * update + gates @ self.of_state.transpose(0, 2, 1)
        of_byte = np.zeros_like(self.of_byte)
        for side in (0, 1):
            code = codes[:, side].ravel()
            order = np.argsort(code, kind="stable")
            seen, first = np.unique(code[order], return_index=True)
            of_byte[side, seen] = np.add.reduceat(of_given[:, side].reshape(-1, 3 * units)[order], first, axis=0)
        return [of_byte, of_state, of_scores, surprise.sum(axis=(0, 1))]


def train(pieces: np.ndarray, language: np.ndarray, languages: list[str], steps: int = STEPS, units: int = UNITS) -> Network:
    """A network fitted to pieces of texts (rows of byte values, ``END`` after the end) and the index of their language."""
    rng = np.random.default_rng(0)
    network = Network.random(languages, units, rng)
    weights = [network.of_byte, network.of_state, network.scores, network.usual]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    by_language = [np.flatnonzero(language == k) for k in range(len(languages))]
    for step in range(1, steps + 1):
        # every language has the same share of a step
        chosen = np.array([rng.choice(by_language[k]) for k in rng.integers(0, len(languages), STEP_PIECES)])
        batch = pieces[chosen].copy()
        # some pieces are cut short, as short texts are
        ends = np.where(rng.random(STEP_PIECES) < 0.5, PIECE, rng.integers(4, PIECE, STEP_PIECES))
        batch[np.arange(PIECE) >= ends[:, None]] = END
        rate = RATE * min(1, 2 * (1 - step / (steps + 1)))
        for w, m, s, g in zip(weights, means, squares, network.gradients(batch, language[chosen]), strict=True):
            m += 0.1 * (g - m)
            s += 0.01 * (g**2 - s)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
        network.closed()
    return network


def text_pieces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in rows of ``PIECE``, and the text of each row."""
    data, starts = text_bytes(texts)
    ends = starts[1:]
    many = -(-(ends - starts[:-1]) // PIECE)
    text = np.repeat(np.arange(len(many)), many)
    first = starts[text] + PIECE * (np.arange(len(text)) - np.repeat(np.cumsum(many) - many, many))
    place = first[:, None] + np.arange(PIECE)
    codes = np.append(data, np.uint8(0)).astype(np.int16)[np.minimum(place, len(data))]
    codes[place >= ends[text][:, None]] = END
    return codes, text


def sample_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Some pieces of every text, evenly spread over its length."""
    for batch in batches:
        for part in slices([batch], "text"):
            codes, text = text_pieces(part.column("text"))
            many = np.bincount(text, minlength=len(part))
            rank = np.arange(len(text)) - np.repeat(np.cumsum(many) - many, many)
            taken = rank * SAMPLE_PIECES // many[text] != (rank - 1) * SAMPLE_PIECES // many[text]
            languages = part.column("lang").to_numpy(zero_copy_only=False)[text[taken]]
            yield pa.RecordBatch.from_pydict({"lang": languages, "piece": [c.tobytes() for c in codes[taken]]})


def fitted(labelled: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> Network | None:
    """A network trained on up to ``documents`` texts of each language (columns doc_id, text, lang); None if there are none.

    Texts without letters and rows without a language take no part. The
    sample is the same on every run.
    """
    rows = labelled.where(F.col("lang").isNotNull() & has_letter(F.col("text")))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ranked = rows.select("lang", "doc_id").withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= documents)
    chosen = stored(ranked.select("doc_id").distinct(), "language-sample")
    texts = rows.join(chosen, "doc_id", "left_semi").select("lang", "text")
    pieces = texts.mapInArrow(sample_pieces, "lang string, piece binary").toPandas().sort_values(["lang", "piece"])
    if not len(pieces):
        return None
    languages = sorted(set(pieces["lang"]))
    codes = np.frombuffer(b"".join(pieces["piece"]), np.int16).reshape(-1, PIECE)
    return train(codes, np.searchsorted(languages, pieces["lang"]), languages)


def has_letter(text: Column) -> Column:
    """Whether there is a letter of any script; false for a null."""
    return F.coalesce(F.regexp_like(text, F.lit(r"\p{L}")), F.lit(False))


def with_language(docs: DataFrame, network: Network | None) -> DataFrame:
    """``docs`` (a column text and any others) with lang_pred and score, the text's share of that language.

    Texts that are null or have no letter get ``und`` and 0, as do all texts
    if there is no network. Columns of these two names are replaced.
    """
    if network is None:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})

    @F.arrow_udf("struct<lang: string, score: double>")
    def predicted(texts: pa.Array) -> pa.Array:
        found = [_languages(network, part.column("text")) for part in slices([pa.RecordBatch.from_arrays([texts], names=["text"])], "text")]
        best, share = (np.concatenate(c) for c in zip(*found, strict=True)) if found else (np.zeros(0, np.int64), np.zeros(0))
        return pa.StructArray.from_arrays([pa.array(np.array(network.languages, object)[best], pa.string()), pa.array(share, pa.float64())], names=["lang", "score"])

    letters = has_letter(F.col("text"))
    found = F.when(letters, predicted(F.when(letters, F.col("text"))))
    return docs.withColumns({"lang_pred": F.coalesce(found["lang"], F.lit(UNDETERMINED)), "score": F.coalesce(found["score"], F.lit(0.0))})


def _languages(network: Network, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Index of each text's most likely language and the mean of its probabilities over all positions."""
    codes, text = text_pieces(texts)
    total, length = np.zeros((len(texts), len(network.languages))), np.zeros(len(texts))
    for start in range(0, len(codes), BATCH):
        piece, of = codes[start : start + BATCH], text[start : start + BATCH]
        there = (piece < END).astype(np.float32)
        np.add.at(total, of, np.einsum("pil,pi->pl", network.probabilities(piece), there))
        np.add.at(length, of, there.sum(axis=1))
    best = total.argmax(axis=1)
    return best, np.clip(total[np.arange(len(texts)), best] / np.maximum(length, 1), 0, 1)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, held_out, lang_pred, score of all ``documents``; a fifth of them are held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = table(spark, folder, "documents").withColumn("held_out", held_out)
    network = fitted(docs.where(~F.col("held_out")).select("doc_id", "text", "lang"))
    return with_language(docs.select("doc_id", "held_out", "text"), network).drop("text")
