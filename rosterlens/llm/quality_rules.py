"""Quality rules on documents: repetition and length, then tokenizer fertility.

How a public vocabulary splits a text tells a lot about it. Prose has a
typical number of characters per token for its language; decorated or
shouted words fall into many short tokens; texts that repeat themselves have
a low token entropy; broken encodings need many raw bytes. Documents outside
the bands of their language (or, for other languages, script) are rejected.
"""

from __future__ import annotations

import base64
import functools
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterlens.llm.frames import own_names, table, vocabulary_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOL = re.compile(r"[#*$%&|<>]")
#: Letters of other scripts than Latin.
OTHER_SCRIPT = re.compile("[\u0250-\u1dff\u2c00-\U0010ffff]+")
#: How the byte-level vocabulary cuts a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The text that stands for a single id of its own.
END_MARK = "<|endoftext|>"
#: White-space characters in a row that the fast encoder is not given.
LONG_SPACE = 100_000
LONG_SPACE_RUN = re.compile(rf"(?<!\s)\s{{{LONG_SPACE}}}")
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


@dataclass(frozen=True)
class Band:
    """Accepted values: characters per token, tokens per word, raw-byte share, token entropy in bits."""

    min_chars: float
    max_chars: float = 8.0
    max_tokens_per_word: float = math.inf
    max_fallback: float = 0.1
    min_entropy: float = 5.0


#: Bands of languages, for texts in Latin letters.
LANGUAGE_BANDS = {
    "en": Band(2.0, max_tokens_per_word=3.2),
    "de": Band(1.9, max_tokens_per_word=3.8),
    "fr": Band(1.8, max_tokens_per_word=3.8),
    "es": Band(1.7, max_tokens_per_word=4.2),
}
#: Bands of scripts, where the language has none. Scripts without spaces have no bound on tokens per word.
SCRIPT_BANDS = {
    "latin": Band(1.5, max_tokens_per_word=5.0),
    "other": Band(0.25, max_fallback=0.9),
}


class ByteVocabulary:
    """Ids of the byte-level vocabulary ``byte_bpe_50k`` in ``folder``.

    A fast encoder takes most texts. It does not know the mark that ends a
    text, and fails on runs of about a million white-space characters; the
    vocabulary's own, slower encoder takes the texts with either.
    """

    def __init__(self, folder: str) -> None:
        import tiktoken
        from tokenizers import Tokenizer

        with open(f"{folder}/byte_bpe_50k.tiktoken", "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.fast = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.full = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")

    def encode(self, text: str) -> list[int]:
        if END_MARK in text or len(text) >= LONG_SPACE and LONG_SPACE_RUN.search(text):
            return self.full.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


@functools.cache
def byte_vocabulary(folder: str) -> ByteVocabulary:
    """The encoder of a folder, loaded once per process."""
    return ByteVocabulary(folder)


@functools.cache
def spelled_characters(folder: str) -> frozenset:
    """Characters that ``piece_bpe_32k.model`` has a piece for; it spells others as raw bytes."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()) if not model.is_byte(i))
    return frozenset(p for p in pieces if len(p) == 1) | frozenset(" \n\t\r")


def fertility(text: str, folder: str) -> tuple[float, float, float, int]:
    """Characters per token, raw-byte share, token entropy in bits, and tokens of a text."""
    ids = np.asarray(byte_vocabulary(folder).encode(text), np.int64)
    if not len(ids):
        return 0.0, 0.0, 0.0, 0
    counts = np.unique(ids, return_counts=True)[1]
    shares = counts / len(ids)
    raw = set(text) - spelled_characters(folder)
    raw_bytes = sum(text.count(c) * len(c.encode("utf-8", "replace")) for c in raw) if raw else 0
    return len(text) / len(ids), raw_bytes / len(text.encode("utf-8", "replace")), float(-(shares * np.log2(shares)).sum()), len(ids)


def band_of(text: str, word_chars: int, lang: str | None) -> Band:
    """The band for a text: that of its language if most of it is in Latin letters, else that of its script."""
    if 2 * sum(map(len, OTHER_SCRIPT.findall(text))) > word_chars:
        return SCRIPT_BANDS["other"]
    return LANGUAGE_BANDS.get(lang or "", SCRIPT_BANDS["latin"])


def repetition(text: str) -> tuple[int, int, int, int]:
    """Words, code points in words, repeated lines, and words in repeated three-word windows."""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = list(zip(words, words[1:], words[2:]))
    covered = 0
    counts = Counter(windows)
    if len(counts) < len(windows):
        end = 0
        for i, window in enumerate(windows):
            if counts[window] > 1:
                covered += i + 3 - max(i, end)
                end = i + 3
    return len(words), sum(map(len, words)), len(lines) - len(set(lines)), covered


MEASURES = T.StructType(
    [T.StructField(c, T.LongType()) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    + [T.StructField(c, T.BooleanType()) for c in ("base_failed", "kept")]
    + [T.StructField(c, T.DoubleType()) for c in ("chars_per_token", "fallback_share", "token_entropy")]
)


def measure(text: str | None, lang: str | None, folder: str) -> tuple:
    """The values of ``MEASURES`` for one document; a null text counts as empty."""
    text = text or ""
    words, chars, dup_lines, repeated = repetition(text)
    failed = words < MIN_WORDS or 100 * repeated > MAX_REPEAT_PERCENT * words
    per_token, fallback, entropy, tokens = fertility(text, folder)
    band = band_of(text, chars, lang)
    fits = (
        band.min_chars <= per_token <= band.max_chars
        and tokens <= band.max_tokens_per_word * words
        and fallback <= band.max_fallback
        and entropy >= band.min_entropy
    )
    return words, chars, len(SYMBOL.findall(text)), dup_lines, repeated, failed, fits and not failed, per_token, fallback, entropy


def with_quality(docs: DataFrame, vocabularies: str | None = None) -> DataFrame:
    """``docs`` with a struct column ``_quality`` of ``MEASURES``; needs ``text``, uses ``lang`` if there is one.

    One pass without a shuffle. Rows, repeated ones included, are judged one by one.
    """
    folder = vocabulary_folder(vocabularies)

    @F.pandas_udf(MEASURES)
    def measured(texts, langs):
        import pandas as pd

        rows = [measure(t, lang, folder) for t, lang in zip(texts, langs, strict=True)]
        return pd.DataFrame(rows, columns=MEASURES.names)

    lang = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")
    return docs.withColumn("_quality", measured(F.col("text"), lang))


@own_names
def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that pass the quality rules, with all their columns."""
    return with_quality(docs).where("_quality.kept").select(*[docs[c] for c in docs.columns])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict for every row of ``documents``."""
    return with_quality(table(spark, folder, "documents").select("doc_id", "text", "lang")).select("doc_id", "_quality.*")
