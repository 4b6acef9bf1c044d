"""Turning texts into token ids inside a task."""

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tablewarden.llm.batches import flatten_lists, arrow_offsets, slice_texts

REMEMBERED_WORDS = 1 << 20
BYTES_PER_CALL = 1 << 12

# A tokenizer that encodes this as the sum of its words is taken to ignore white space.
PROBE = " Two  words,\tit's\x0bÉTÉ\x0c12\r\n3 ! ? ́a ΟΔΟΣ x\n\nend "


class TokenEncoder:
    """Encodes whole texts without special tokens.

    If the tokenizer ignores white space, each distinct word is encoded once and remembered, which gives
    the same ids many times faster. The words used least lately are forgotten first.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = self._ids(PROBE) == [
            token for word in PROBE.split() for token in self._ids(word)
        ]
        self._known = pa.record_batch(
            {
                "word": pa.array([], pa.string()),
                "ids": pa.array([], pa.list_(pa.uint32())),
            }
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` in one array, and how many each text has."""
        if not self._by_words:
            ids, counts = flatten_lists(
                pa.array(map(self._ids, texts.to_pylist()), pa.list_(pa.uint32()))
            )
            return ids.to_numpy(), counts
        words, word_counts = flatten_lists(
            pc.ascii_split_whitespace(texts.cast(pa.string()))
        )
        words = words.dictionary_encode()
        ids, counts = flatten_lists(self._look_up(words.dictionary).take(words.indices))
        return ids.to_numpy(), np.diff(
            arrow_offsets(counts)[arrow_offsets(word_counts)]
        ).astype(np.int64)

    def _look_up(self, words: pa.Array) -> pa.Array:
        wanted_as = pc.index_in(self._known["word"], words)
        hit = wanted_as.is_valid()
        places = wanted_as.drop_null().to_numpy()
        new = np.delete(np.arange(len(words)), places)
        fresh = map(self._encode_words, slice_texts(words.take(new), BYTES_PER_CALL))
        order = np.empty(len(words), np.int64)
        order[np.concatenate([places, new])] = np.arange(len(words))
        ids = pa.concat_arrays([self._known["ids"].filter(hit), *fresh]).take(order)
        latest_first = [
            pa.record_batch({"word": words, "ids": ids}),
            self._known.filter(pc.invert(hit)),
        ]
        self._known = pa.concat_batches(latest_first)[:REMEMBERED_WORDS]
        return ids

    def _encode_words(self, words: pa.Array) -> pa.Array:
        encoding = self._tokenizer.encode(
            " ".join(words.to_pylist()), add_special_tokens=False
        )
        word_starts = arrow_offsets(pc.utf8_length(words).to_numpy() + 1)
        counts = np.diff(
            np.searchsorted([start for start, _ in encoding.offsets], word_starts)
        )
        return pa.ListArray.from_arrays(
            arrow_offsets(counts), pa.array(encoding.ids, pa.uint32())
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> TokenEncoder:
    """The encoder of a tokenizer's JSON, which the tasks of one worker process share."""
    return TokenEncoder(definition)
