"""Token ids of whole texts, from a tokenizer file of the tokenizers library.

Texts repeat their words, and a word-level tokenizer gives a word the same ids wherever it stands.
The encoder therefore cuts texts at places that the tokenizer itself always cuts, encodes each
distinct piece once and looks up the rest. Texts for which that could change the ids (with
combining marks or the strings of special tokens) are encoded whole, and so is every text if the
tokenizer isn't such a one.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shoplake.llm.memory import kept
from shoplake.llm.textbytes import flat

WORD_TOKENIZER = "word_bpe_49k.json"
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
ENCODING = "token ids"  # kind of the steps that use an encoder
KNOWN_PIECES = 250_000  # distinct pieces kept; beyond that only those of the current texts stay
BATCH_BYTES = 3 << 20  # text to encode at once; more of it repeats more pieces

SPACE, LETTER, MARK, OTHER = range(4)
KINDS = np.full(256, OTHER, np.uint8)
KINDS[[*range(0x21, 0x27), *range(0x28, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = MARK
KINDS[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = LETTER
KINDS[[0x20, *range(0x09, 0x0E)]] = SPACE
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
WHOLE = np.isin(np.arange(256), [0x00, 0xCC, 0xCD])  # NUL parts pieces; the others begin combining marks


def tokenizer_path(name: str = WORD_TOKENIZER, folder: str | None = None) -> str:
    """A tokenizer file in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encoder(path: str) -> Encoder:
    """One encoder for each worker process, kept from task to task of the same kind."""
    return kept(ENCODING, path, Encoder)


class Encoder:
    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.by_word = spec["pre_tokenizer"]["type"] == "Sequence" and spec["pre_tokenizer"]["pretokenizers"][0].get("pattern") == {"Regex": WORD_PATTERN} and "Lowercase" in json.dumps(spec["normalizer"])
        self.special = [x["content"] for x in spec["added_tokens"]]
        self.part = self._whole("\0")[0]
        self.known: dict[bytes, int] = {}
        self.pool = np.zeros(0, np.int32)  # ids of all known pieces, one after the other
        self.from_, self.size = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _keep(self, pieces: list[bytes]) -> None:
        """Forget all pieces but these."""
        pieces = [x for x in pieces if x in self.known]
        which = np.fromiter((self.known[x] for x in pieces), np.int64, len(pieces))
        size = self.size[which]
        begin = np.cumsum(size) - size
        self.pool = self.pool[np.repeat(self.from_[which] - begin, size) + np.arange(size.sum())]
        self.from_, self.size = begin, size
        self.known = dict(zip(pieces, range(len(pieces)), strict=True))

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.int32)

    def _learn(self, pieces: list[bytes]) -> None:
        """Encode new pieces, hundreds in a text, with a NUL after each."""
        texts = [b" \0 ".join(pieces[k : k + 300]).decode() + " \0" for k in range(0, len(pieces), 300)]
        ids = np.concatenate([np.array(x.ids, np.int32) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)])
        ends = np.flatnonzero(ids == self.part)
        starts = np.concatenate([[0], ends[:-1] + 1])
        self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces)), strict=True))
        self.from_ = np.concatenate([self.from_, starts + len(self.pool)])
        self.size = np.concatenate([self.size, ends - starts])
        self.pool = np.concatenate([self.pool, ids])

    def _by_piece(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        data = LOWER[data]
        kinds = KINDS[data]
        lead = np.flatnonzero(data[:-1] == 0xC3)  # accented Latin letters, but for the signs of times and division
        lead = lead[(data[lead + 1] != 0x97) & (data[lead + 1] != 0xB7)]
        kinds[lead] = kinds[lead + 1] = LETTER
        cut = np.zeros(len(data) + 1, bool)
        cut[at] = True
        a, b = kinds[:-1], kinds[1:]
        cut[1:-1] |= (a != b) & (((a != OTHER) & (b != OTHER)) | (a == SPACE) | (b == SPACE))
        cuts = np.flatnonzero(cut)
        pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)]).dictionary_encode()
        distinct = pieces.dictionary.to_pylist()
        if len(self.known) + len(distinct) > KNOWN_PIECES:
            self._keep(distinct)
        if new := [x for x in distinct if x not in self.known]:
            self._learn(new)
        which = np.fromiter((self.known[x] for x in distinct), np.int64, len(distinct))[pieces.indices.to_numpy()]
        size = self.size[which]
        ends = np.concatenate([[0], np.cumsum(size)])
        ids = self.pool[np.repeat(self.from_[which] - ends[:-1], size) + np.arange(ends[-1])]
        return ids, ends[np.searchsorted(cuts, at)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, and each text's first place, then the end; null is empty."""
        data, at = flat(texts)
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(at), np.int64)
        whole = np.full(len(texts), not self.by_word)
        if self.by_word:
            whole[np.searchsorted(at, np.flatnonzero(WHOLE[data]), "right") - 1] = True
            for content in self.special:
                whole |= pc.fill_null(pc.match_substring(texts, content), False).to_numpy(zero_copy_only=False)
        if not whole.any():
            return self._by_piece(data, at)
        found = []
        for row, is_whole in enumerate(whole):
            part = data[at[row] : at[row + 1]]
            found.append(self._whole(part.tobytes().decode()) if is_whole else self._by_piece(part, np.array([0, len(part)]))[0] if len(part) else np.zeros(0, np.int32))
        return np.concatenate(found), np.concatenate([[0], np.cumsum([len(x) for x in found])])


def id_type(size: int) -> np.dtype:
    return np.dtype("<u2") if size <= 1 << 16 else np.dtype("<u4")
