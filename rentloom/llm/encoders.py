"""Encode batches of texts as token ids using the ``tokenizers`` library."""

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rentloom.llm.batches import bounded_slices
from rentloom.llm.words import split_words

MAX_REMEMBERED_BYTES = 64 << 20
# Limit the input per tokenizer call, because encodings use far more memory than their texts.
BYTES_PER_CALL = 1 << 16


class Encoder:
    """Encodes each text as a whole, without special tokens, padding or truncation."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.highest_id = max(self.tokenizer.get_vocab().values())
        self.list_type = pa.list_(
            pa.from_numpy_dtype(np.min_scalar_type(self.highest_id))
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts must be non-null."""
        id_arrays = [pa.array([], self.list_type)]
        for batch in bounded_slices(pc.binary_length(texts).to_numpy(), BYTES_PER_CALL):
            strings = texts[batch].to_numpy(zero_copy_only=False).tolist()
            encodings = self.tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            id_arrays.append(
                pa.array([encoding.ids for encoding in encodings], self.list_type)
            )
        return pa.concat_arrays(id_arrays)


class WordEncoder(Encoder):
    """Encodes each distinct word once and caches the result, which is several times faster.

    The ids match :class:`Encoder` only if the tokenizer splits on whitespace and discards it.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        self.known = pa.schema(
            {"word": pa.string(), "ids": self.list_type}
        ).empty_table()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts must be non-null."""
        words = split_words(texts)
        ids_by_word = self._encode_distinct(words.vocabulary.cast(pa.string())).take(
            words.ids
        )
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(words.bounds), ids_by_word.values
        )

    def _encode_distinct(self, words: pa.Array) -> pa.ListArray:
        indices = pc.index_in(self.known["word"], words)
        cached_ids = self.known["ids"].filter(indices.is_valid())
        hits = indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        new_ids = super().encode(words.take(misses))

        new_entries = pa.table({"word": words.take(misses), "ids": new_ids})
        self.known = pa.concat_tables([self.known, new_entries])
        if self.known.nbytes > MAX_REMEMBERED_BYTES:
            # Evict the newer half of the cache: words seen first tend to be the most frequent.
            self.known = self.known.take(np.arange(len(self.known) // 2))
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(
            np.argsort(np.append(hits, misses))
        )


@lru_cache(maxsize=1)
def worker_encoder(definition: str, by_word: bool) -> Encoder:
    """Return the encoder for a tokenizer's JSON, cached across tasks on this Python worker."""
    return WordEncoder(definition) if by_word else Encoder(definition)
