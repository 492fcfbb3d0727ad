"""Tokenizers that are loaded once on the driver and broadcast to the executors."""

import base64
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from fleetpace.llm.batches import Words, lengths_to_offsets

# Pre-tokenization pattern for GPT-2 style byte-level BPE vocabularies. Whitespace is matched in
# atomic groups, because the regex engine cannot backtrack over a million characters.
BYTE_BPE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?>\s{1,9999}(?!\S))+|\s+"

MAX_WORDS = 1_500_000

_WORDS_PER_CALL = 256
_SEPARATOR = "\x00"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


class TextEncoder:
    """Encodes whole texts with any ``tokenizers`` file, adding no special tokens."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each text."""
        # Spark gives the task one core, which the library's thread pool would oversubscribe.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return self._encode(texts)

    def _encode(self, texts: pa.Array) -> pa.LargeListArray:
        return self._encode_each(texts.to_pylist())

    def _encode_each(self, texts: list[str]) -> pa.LargeListArray:
        return pa.array([self._ids(text) for text in texts], pa.large_list(pa.uint32()))

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)


class WordEncoder(TextEncoder):
    """A caching :class:`TextEncoder`, about ten times faster, for tokenizers that drop whitespace.

    Such a tokenizer encodes a word independently of its context, so encoding each distinct word
    once gives the same ids. Each worker caches about ``max_words`` words across tasks and evicts
    the least frequently used.
    """

    def __init__(self, path: str, max_words: int = MAX_WORDS):
        super().__init__(path)
        if self._ids(" a\n\tb ").tolist() != [*self._ids("a"), *self._ids("b")]:
            raise ValueError(f"{path} encodes white space, so it needs a TextEncoder")
        self._max_words = max_words
        self._words = pa.array([], pa.large_string())
        self._word_ids = self._encode_each([])
        self._uses = np.empty(0, np.int32)

    def _make_room(self) -> None:
        keep_idx = np.argsort(-self._uses, kind="stable")[: 2 * self._max_words // 3]
        self._words, self._word_ids = self._words.take(keep_idx), self._word_ids.take(
            keep_idx
        )
        self._uses = self._uses[keep_idx]

    def _encode(self, texts: pa.Array) -> pa.LargeListArray:
        words = Words.of(texts)
        ids = self._look_up(words.vocabulary.cast(pa.large_string())).take(words.codes)
        return pa.LargeListArray.from_arrays(
            ids.offsets.to_numpy()[words.bounds], ids.values
        )

    def _look_up(self, vocabulary: pa.Array) -> pa.LargeListArray:
        if len(self._words) > self._max_words:
            self._make_room()
        vocab_idx = pc.index_in(self._words, vocabulary).fill_null(-1).to_numpy()
        hit_idx = np.flatnonzero(vocab_idx >= 0)
        cache_idx = np.full(len(vocabulary), -1)
        cache_idx[vocab_idx[hit_idx]] = hit_idx
        misses = vocabulary.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(misses))
        batches = (
            misses.slice(i, _WORDS_PER_CALL)
            for i in range(0, len(misses), _WORDS_PER_CALL)
        )
        encoded = [self._encode_words(batch.to_pylist()) for batch in batches]
        self._word_ids = pa.concat_arrays([self._word_ids, *encoded])
        self._words = pa.concat_arrays([self._words, misses])
        self._uses = np.pad(self._uses, (0, len(misses)))
        self._uses[cache_idx] += 1
        return self._word_ids.take(cache_idx)

    def _encode_words(self, words: list[str]) -> pa.LargeListArray:
        """Encode separator-joined words in one call, or singly if the separator is ambiguous."""
        sep_ids = self._ids(_SEPARATOR)
        ids = self._ids(f" {_SEPARATOR} ".join(["", *words, ""]))
        sep_idx = np.flatnonzero(np.isin(ids, sep_ids))
        if len(sep_ids) != 1 or len(sep_idx) != len(words) + 1:
            return self._encode_each(words)
        return pa.LargeListArray.from_arrays(
            sep_idx - np.arange(len(sep_idx)), np.delete(ids, sep_idx)
        )


class SpanEncoder:
    """Computes the character span of each token, using a byte-level BPE rank file."""

    def __init__(self, path: str, pattern: str = BYTE_BPE_PATTERN):
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._encoding = tiktoken.Encoding(
            Path(path).stem, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._token_bytes[list(ranks.values())] = list(map(len, ranks))

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start (inclusive) and end (exclusive) offsets in code points.

        If a character is split across tokens, each of their spans includes it.
        """
        ids = self._encoding.encode_to_numpy(text, disallowed_special=())
        byte_offsets = lengths_to_offsets(self._token_bytes[ids])
        if byte_offsets[-1] == len(text):
            return byte_offsets[:-1], byte_offsets[1:]
        is_char_start = np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80
        cumulative_chars = np.cumsum(is_char_start)
        return (
            cumulative_chars[byte_offsets[:-1]] - 1,
            cumulative_chars[byte_offsets[1:] - 1],
        )
