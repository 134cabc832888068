"""A common interface for pretrained tokenizers that splits long texts at token-safe boundaries."""

from __future__ import annotations

import os
import re
from abc import ABC, abstractmethod
from array import array
from collections.abc import Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from cartledger.llm.batches import DictionaryEncodedWords, balanced_slices

TOKEN_ID_DTYPE = np.dtype("<u4")

# Two ways to split at a single space between words: drop it, or start the next segment with it.
_BOUNDARIES = (re.compile(r"(?<=\w) (?=\w)"), re.compile(r"(?<=\w)(?= \w)"))
# A split pattern is used only if it leaves the token ids of this text unchanged.
_PROBE = " It's 42 naïve  words,\tthen 3.5 more:\n\nΟΔΟΣ 東京 and a \u0301mark _ here. "
# Words whose only preprocessing is lowercasing and splitting off trailing punctuation, provided
# the tokenizer handles the probe words that way.
_PLAIN_WORD = "^[A-Za-z]+[.,]?$"
_PLAIN_PROBES = ["a", "I.", "The", "WORDS,", "camelCase", "quizzicallyunheardof."]
_PIECE_SPACE = "▁"
_ENCODE_BYTES = 2**18


class Tokenizer(ABC):
    """Wraps a vocabulary file's bytes, which are small enough to broadcast and are loaded lazily.

    Token ids match the underlying library's, without BOS, EOS or other special tokens, truncation
    or padding.
    """

    def __init__(self, content: bytes, segment_chars: int):
        self._content = content
        self._segment_chars = segment_chars

    @staticmethod
    def read(path: str, segment_chars: int = 256) -> Tokenizer:
        """Read a SentencePiece ``.model`` or a ``tokenizers`` ``.json`` file."""
        class_by_suffix = {".model": _SentencePiece, ".json": _TokenizerJson}
        if Path(path).suffix not in class_by_suffix:
            raise ValueError(f"{path} is neither a .model nor a .json file")
        return class_by_suffix[Path(path).suffix](
            Path(path).read_bytes(), segment_chars
        )

    def __reduce__(self):
        return type(self), (self._content, self._segment_chars)

    def lengths(self, texts: pa.Array, batch_bytes: int = _ENCODE_BYTES) -> np.ndarray:
        """Return each text's token count, holding only one batch of ids in memory at a time."""
        segments, starts = self._split(texts)
        counts = np.fromiter(
            map(len, self._ids(segments, batch_bytes)), np.int64, len(segments)
        )
        return np.diff(np.concatenate([[0], counts.cumsum()])[starts])

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids, packed as ``TOKEN_ID_DTYPE`` into one binary value."""
        segments, starts = self._split(texts)
        ids = (array("I", ids).tobytes() for ids in self._ids(segments, _ENCODE_BYTES))
        return _concatenate(pa.array(ids, pa.binary()), starts)

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Like ``encode``, for texts that contain no whitespace."""
        return self.encode(words)

    @cached_property
    def encodes_by_word(self) -> bool:
        """Whether whitespace is only a delimiter, so that words can be encoded independently."""
        return self._encodes_alike(_PROBE.split())

    @abstractmethod
    def _encode_batch(self, texts: list[str]) -> list[list[int]]:
        """Return the underlying library's token ids for each text."""

    @cached_property
    def _boundary(self) -> re.Pattern | None:
        return next(
            (
                regex
                for regex in _BOUNDARIES
                if self._encodes_alike(regex.split(_PROBE))
            ),
            None,
        )

    def _encodes_alike(self, parts: list[str]) -> bool:
        expected_ids, *part_ids = self._encode_batch([_PROBE, *parts])
        return expected_ids == list(chain.from_iterable(part_ids))

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split only at safe boundaries, returning the segments and each text's start index."""
        segments = []
        starts = [0]
        boundary = self._boundary
        for text in texts.to_pylist():
            start = 0
            while boundary and (
                match := boundary.search(text, start + self._segment_chars)
            ):
                segments.append(text[start : match.start()])
                start = match.end()
            segments.append(text[start:])
            starts.append(len(segments))
        return pa.array(segments, pa.string()), np.array(starts, np.int32)

    def _ids(self, segments: pa.Array, batch_bytes: int) -> Iterator[list[int]]:
        for batch in balanced_slices(segments, batch_bytes):
            yield from self._encode_batch(segments[batch].to_pylist())


class _SentencePiece(Tokenizer):
    @cached_property
    def _library(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._content)

    @cached_property
    def _boundary(self) -> re.Pattern | None:
        pieces = self._library.id_to_piece(list(range(self._library.vocab_size())))
        spans_words = any(
            _PIECE_SPACE in piece.lstrip(_PIECE_SPACE) for piece in pieces
        )
        return None if spans_words else super()._boundary

    def _encode_batch(self, texts: list[str]) -> list[list[int]]:
        return self._library.encode(texts, num_threads=1)


class _TokenizerJson(Tokenizer):
    @cached_property
    def _library(self) -> tokenizers.Tokenizer:
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self._content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_batch(self, texts: list[str]) -> list[list[int]]:
        encodings = self._library.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, passing plain ones directly to the model at a third of the cost."""
        if not self._has_plain_words:
            return self.encode(words)
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        plain_ids = (
            array("I", self._plain_ids(w)).tobytes()
            for w in words.filter(is_plain).to_pylist()
        )
        ids = pa.concat_arrays(
            [self.encode(words.filter(~is_plain)), pa.array(plain_ids, pa.binary())]
        )
        return ids.take(np.argsort(np.argsort(is_plain, kind="stable")))

    @cached_property
    def _has_plain_words(self) -> bool:
        added_tokens = self._library.get_added_tokens_decoder().values()
        if any(re.fullmatch("[A-Za-z.,]+", token.content) for token in added_tokens):
            return False
        return self._encode_batch(_PLAIN_PROBES) == list(
            map(self._plain_ids, _PLAIN_PROBES)
        )

    @cached_property
    def _model(self) -> tokenizers.models.Model:
        return self._library.model

    def _plain_ids(self, word: str) -> list[int]:
        parts = (word,) if word.isalpha() else (word[:-1], word[-1])
        return [
            token.id for part in parts for token in self._model.tokenize(part.lower())
        ]


class MemoizedTokenizer:
    """Caches token ids per word on each worker, if the tokenizer encodes words independently.

    Frequent words appear early, so the cache has no eviction and stops growing at ``memo_bytes``.
    """

    def __init__(self, tokenizer: Tokenizer, memo_bytes: int = 48 * 2**20):
        self._tokenizer = tokenizer
        self._memo_bytes = memo_bytes
        self._memo = pa.table(
            {"word": pa.array([], pa.string()), "ids": pa.array([], pa.binary())}
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the same result as ``Tokenizer.encode``, using cached ids where possible."""
        if not self._tokenizer.encodes_by_word:
            return self._tokenizer.encode(texts)
        words = DictionaryEncodedWords.of(texts.cast(pa.string()))
        cached = self._memo.filter(pc.is_in(self._memo["word"], words.distinct))
        new_words = words.distinct.filter(
            pc.invert(pc.is_in(words.distinct, cached["word"]))
        )
        new_entries = pa.table(
            {"word": new_words, "ids": self._tokenizer.encode_words(new_words)}
        )
        if (
            len(new_words)
            and self._memo.nbytes + new_entries.nbytes <= self._memo_bytes
        ):
            self._memo = pa.concat_tables([self._memo, new_entries])
        lookup = pa.concat_tables([cached, new_entries])
        ids = (
            lookup["ids"]
            .combine_chunks()
            .take(pc.index_in(words.distinct, lookup["word"]))
        )
        return _concatenate(ids.take(words.codes), words.starts)


def resolve_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return a vocabulary file's path in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _concatenate(parts: pa.Array, starts: np.ndarray) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(starts, parts), b"")
