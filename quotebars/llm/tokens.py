"""Token ids of whole texts, with bounded caches of the ids of chunks and words."""

from __future__ import annotations

import json
import os
import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Chunks that the cache of a worker process holds at most; a full one is emptied.
CACHE = 400_000
#: Words that each half of its word cache holds at most.
WORDS = 300_000

#: The split pattern of tokenizers with word ends, as their files state it.
WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LETTERS = "a-zß-öø-ÿ"
#: Chunks of printable ASCII and Latin letters, which need no normalisation but lower case.
_PLAIN = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
#: Words of plain chunks in lower case; a line end stands alone.
_PIECES = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[0-9]|\n|[^{_LETTERS}0-9\n]+")
#: Stands for a line end among ids.
_END = b"\xff" * 4


class ChunkEncoder:
    """Encodes texts for a tokenizer file whose pre-tokenizer splits at, and drops, white space.

    The ids of a text are then those of its chunks, one after another, and a
    chunk that comes again costs one look-up.  Where the file splits by
    ``WORD_SPLIT``, a new plain chunk is put together from its words.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            self._by_word = WORD_SPLIT in json.dumps(json.load(file)["pre_tokenizer"]).replace("\\\\", "\\")
        self._model = self._tokenizer.model
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self._spelling = {ord(c): spell(c)[0][0] for c in map(chr, range(0xDF, 0x100)) if c != "÷"}
        self._chunks: dict[bytes, bytes] = {}
        # a full half of the word cache becomes the older one, whose words are taken over when they come again
        self._words: dict[str, bytes] = {"\n": _END}
        self._older: dict[str, bytes] = {}

    def _word(self, word: str) -> bytes:
        """The ids of a word that ``_words`` lacks."""
        if len(self._words) >= WORDS:
            self._older, self._words = self._words, {"\n": _END}
        ids = self._older.get(word)
        if ids is None:
            found = self._model.tokenize(word if word.isascii() else word.translate(self._spelling))
            ids = array("I", [t.id for t in found]).tobytes()
        self._words[word] = ids
        return ids

    def _new(self, chunk: bytes) -> bytes:
        text = chunk.decode()
        if not self._by_word or "<|" in text or not _PLAIN.fullmatch(text):
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32).tobytes()
        return b"".join([self._words.get(word) or self._word(word) for word in _PIECES.findall(text.lower())])

    def _plain(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of plain chunks, one after another, and how many each has."""
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(chunks)], pa.int32()), chunks), "\n")[0].as_py()
        pieces = _PIECES.findall(f"{joined}\n".lower()) if len(chunks) else []
        found = list(map(self._words.get, pieces))
        for k in [k for k, ids in enumerate(found) if ids is None]:
            found[k] = self._words.get(pieces[k]) or self._word(pieces[k])
        ids = np.frombuffer(b"".join(found), np.int32)
        ends = np.flatnonzero(ids == -1)
        return ids[ids != -1].view(np.uint32), np.diff(ends, prepend=-1) - 1

    def encode_column(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a column, one after another, and how many each has; null counts as empty.

        Chunks that come several times in the column are worked on once.
        """
        split = pc.ascii_split_whitespace(texts.fill_null(""))
        coded = split.flatten().dictionary_encode()
        chunks, plain = coded.dictionary, np.zeros(len(coded.dictionary), bool)
        if self._by_word:
            plain = pc.and_not(pc.match_substring_regex(chunks, f"^{_PLAIN.pattern}$"), pc.match_substring(chunks, "<|")).to_numpy(zero_copy_only=False)
        ids, sizes = self._plain(chunks.filter(pa.array(plain)))
        others = [self._chunk(x) for x in chunks.filter(pa.array(~plain)).cast(pa.binary()).to_pylist()]
        ids = np.append(ids, np.frombuffer(b"".join(others), np.uint32))
        sizes = np.append(sizes, np.array([len(x) // 4 for x in others], np.int64))
        place = np.empty(len(chunks), np.int64)
        place[np.append(np.flatnonzero(plain), np.flatnonzero(~plain))] = np.arange(len(chunks))
        used = place.take(coded.indices.to_numpy())
        lists = pa.LargeListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes))), pa.array(ids))
        before = np.append(0, np.cumsum(sizes.take(used)))
        starts = split.offsets.to_numpy()
        return lists.take(pa.array(used)).flatten().to_numpy(), np.diff(before.take(starts - starts[0]))

    def _chunk(self, chunk: bytes) -> bytes:
        if chunk not in self._chunks:
            if len(self._chunks) >= CACHE:
                self._chunks.clear()
            self._chunks[chunk] = self._new(chunk)
        return self._chunks[chunk]

    def encode(self, text: bytes) -> np.ndarray:
        """The ids of one UTF-8 text, special tokens not added."""
        chunks, known = text.split(), self._chunks
        found = list(map(known.get, chunks))
        if None in found:
            if len(known) >= CACHE:
                known.clear()
            for k, (chunk, ids) in enumerate(zip(chunks, found)):
                if ids is None:
                    if chunk not in known:
                        known[chunk] = self._new(chunk)
                    found[k] = known[chunk]
        return np.frombuffer(b"".join(found), np.uint32)


_encoders: dict[str, ChunkEncoder] = {}


def encoder(path: str) -> ChunkEncoder:
    """The encoder of this worker process for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = ChunkEncoder(path)
    return _encoders[path]
