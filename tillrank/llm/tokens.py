"""Token ids of many texts at once, with a tokenizer file of the ``tokenizers`` library."""

import json
import os
import string
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillrank.llm.texts import sizes_to_offsets, flatten_to_bytes, slice_by_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ENCODE_BATCH_SIZE = 1 << 15
WORDS_PER_PHRASE = 32
REMEMBERED_BYTES = 16 << 20
# The first UTF-8 bytes of the white-space characters beyond ASCII.
UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def read_tokenizer_definition(path: str | None = None) -> str:
    """A tokenizer's definition; by default the byte-level one in the folder ``$TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        "utf-8"
    )


def _build_byte_mask(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


def _is_plain_byte_level(definition: dict) -> bool:
    """Whether a tokenizer cuts text by the usual byte-level pattern alone, and keeps every byte."""
    usual = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    model = definition["model"]
    added = definition["added_tokens"]
    return (
        usual.items() <= (definition["pre_tokenizer"] or {}).items()
        and not definition["normalizer"]
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added)
        and all(t["content"].isascii() and " " not in t["content"] for t in added)
    )


def _to_binary_array(content: np.ndarray, bounds: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(bounds * content.itemsize), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


class TextEncoder:
    """Gives the ids that the tokenizer gives for whole texts, but encodes each distinct word once.

    Texts are cut only where the byte-level pattern must cut as well: before a space that opens a
    word, and between a letter and a mark. The first ``REMEMBERED_BYTES`` of words and their ids
    are kept for later calls. Other kinds of tokenizers get whole texts.
    """

    def __init__(self, definition: str):
        # A task has one core, and the library would start a thread for each of the machine's.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.id_type = np.dtype(
            "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        )
        settings = json.loads(definition)
        self._by_words = _is_plain_byte_level(settings)
        reserved = _build_byte_mask(
            "".join(t["content"] for t in settings["added_tokens"]).encode()
        )
        self._letter = _build_byte_mask(string.ascii_letters.encode())
        self._mark = (
            _build_byte_mask((string.punctuation + string.whitespace).encode())
            & ~reserved
        )
        self._opens_word = ~_build_byte_mask(
            bytes(range(33)) + UNICODE_SPACE_LEAD_BYTES
        )
        vocabulary = self.tokenizer.get_vocab()
        self._token_bytes = np.bincount(
            [*vocabulary.values()], [*map(len, vocabulary)]
        ).astype(int)
        nothing = pa.array([], pa.large_binary())
        self._remembered = pa.table({"word": nothing, "ids": nothing})

    def _word_openings(self, content: np.ndarray) -> np.ndarray:
        """For each byte and the end, whether it is a space that opens a word."""
        openings = np.zeros(len(content) + 1, bool)
        openings[:-2] = (content[:-1] == ord(" ")) & self._opens_word[content[1:]]
        return openings

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [np.empty(0, self.id_type)], []
        for rows in slice_by_bytes(texts, ENCODE_BATCH_SIZE):
            part = texts[rows].cast(pa.large_string()).fill_null("").to_pylist()
            encodings = self.tokenizer.encode_batch_fast(part, add_special_tokens=False)
            encoded = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(encoded), self.id_type))
            counts += map(len, encoded)
        return np.concatenate(ids), sizes_to_offsets(counts)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """The ids of each word, as bytes.

        A word that opens with a space is encoded alike after any other, so such words are passed
        as phrases, whose ids are then parted by the tokens' sizes.
        """
        content, bounds = flatten_to_bytes(words)
        follows = self._word_openings(content)[bounds] & (np.diff(bounds, append=0) > 1)
        follows[::WORDS_PER_PHRASE] = False
        ids, _ = self._encode_whole(_to_binary_array(content, bounds[~follows]))
        return _to_binary_array(
            ids, sizes_to_offsets(self._token_bytes[ids]).searchsorted(bounds)
        )

    def _recall_or_encode(self, words: pa.Array) -> pa.Array:
        """The ids of each of some distinct words, as bytes."""
        known = self._remembered.filter(pc.is_in(self._remembered["word"], words))
        unknown = words.filter(pc.invert(pc.is_in(words, known["word"])))
        learned = pa.table({"word": unknown, "ids": self._encode_words(unknown)})
        if self._remembered.nbytes < REMEMBERED_BYTES:
            self._remembered = pa.concat_tables(
                [self._remembered, learned]
            ).combine_chunks()
        both = pa.concat_tables([known, learned])
        return both["ids"].take(pc.index_in(words, both["word"])).combine_chunks()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the bounds of each. Null counts as empty."""
        if not self._by_words:
            return self._encode_whole(texts)
        content, bounds = flatten_to_bytes(texts)
        cuts = self._word_openings(content)
        cuts[1:-1] |= self._letter[content[:-1]] & self._mark[content[1:]]
        cuts[bounds] = True
        cuts = np.flatnonzero(cuts)
        words = _to_binary_array(content, cuts).dictionary_encode()
        ids, offsets = flatten_to_bytes(
            self._recall_or_encode(words.dictionary).take(words.indices)
        )
        return (
            ids.view(self.id_type),
            offsets[cuts.searchsorted(bounds)] // self.id_type.itemsize,
        )
