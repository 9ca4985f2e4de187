"""Text to token ids with public vocabularies, fast enough for whole corpora.

Encoders live once per Python worker and remember words, so the cost of a text
is close to one dictionary lookup for each of its words.
"""

from __future__ import annotations

import base64
import functools
import os
import re
import string
import struct

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"

#: How the byte-level vocabulary splits text before it merges bytes.
BYTE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Latin letters followed by ASCII punctuation without apostrophes: two tokeniser words at most.
_LATIN = "a-zß-öø-ÿ"
_PLAIN = re.compile(rf"([{_LATIN}]*)([{re.escape(string.punctuation.replace(chr(39), ''))}]*)")


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file, in ``folder`` or in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordEncoder(dict):
    """Ids of a word-level BPE as little-endian uint32 bytes.

    The vocabulary lower-cases and never merges across white space, so a text's
    ids are those of its white-space separated chunks in order.  This dict maps
    chunks to ids.  It and the words behind the chunks are emptied at their
    largest sizes to bound memory.
    """

    def __init__(self, path: str, max_chunks: int = 400_000, max_words: int = 800_000):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.max_chunks, self.max_words = max_chunks, max_words
        self.words: dict[str, bytes] = {}
        as_symbols = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        latin = [chr(c) for c in range(0xDF, 0x100) if chr(c) != "÷"]
        self.symbols = {ord(c): as_symbols.pre_tokenize_str(c)[0][0] for c in latin}

    def encode(self, text: bytes | None) -> bytes:
        return b"".join(map(self.__getitem__, (text or b"").split()))

    def __missing__(self, chunk: bytes) -> bytes:
        if len(self) >= self.max_chunks:
            self.clear()
        text = chunk.decode("utf-8", "replace")
        if plain := _PLAIN.fullmatch(text.lower()):
            ids = self._word(plain[1]) + self._word(plain[2])
        else:
            ids = self._pack(self.tokenizer.encode(text, add_special_tokens=False).ids)
        self[chunk] = ids
        return ids

    def _word(self, word: str) -> bytes:
        """Ids of one run of letters or of punctuation."""
        ids = self.words.get(word)
        if ids is None:
            if len(self.words) >= self.max_words:
                self.words.clear()
            symbols = word if word.isascii() else word.translate(self.symbols)
            ids = self.words[word] = self._pack([t.id for t in self.model.tokenize(symbols)]) if word else b""
        return ids

    @staticmethod
    def _pack(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)


@functools.cache
def word_encoder(path: str) -> WordEncoder:
    """The worker's encoder for the vocabulary at ``path``."""
    return WordEncoder(path)


@functools.cache
def byte_encoder(path: str):
    """The worker's byte-level encoder (``encode_ordinary``, ``decode``) for the rank file at ``path``."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=BYTE_PATTERN, mergeable_ranks=ranks, special_tokens={})


class ChunkEncoder(dict):
    """Ids of a byte-level vocabulary as little-endian uint16 bytes.

    The vocabulary always splits between a word and the space after it, so a text
    can be cut before each single space and the ids of ``" word"`` remembered.  A
    text with white space before a space, where that does not hold, is encoded whole.
    """

    def __init__(self, path: str, max_chunks: int = 800_000):
        self.encode_ordinary = byte_encoder(path).encode_ordinary
        self.max_chunks = max_chunks

    def encode(self, text: str | None) -> bytes:
        first, *rest = (text or "").split(" ")
        if rest and first and not first[-1].isspace():
            try:
                return self._pack(first) + b"".join(map(self.__getitem__, rest))
            except KeyError:
                pass
        return self._pack(text or "")

    def __missing__(self, chunk: str) -> bytes:
        if not chunk or chunk[-1].isspace():
            raise KeyError(chunk)
        if len(self) >= self.max_chunks:
            self.clear()
        ids = self[chunk] = self._pack(" " + chunk)
        return ids

    def _pack(self, text: str) -> bytes:
        ids = self.encode_ordinary(text)
        return struct.pack(f"<{len(ids)}H", *ids)


@functools.cache
def chunk_encoder(path: str) -> ChunkEncoder:
    """The worker's remembering encoder for the rank file at ``path``."""
    return ChunkEncoder(path)
