"""Text tokenization using a `tokenizers` file.

Token ids are passed between steps as packed little-endian unsigned 32-bit integers, which
`numpy.frombuffer(cell, ID_TYPE)` reads without copying.
"""

import os
from dataclasses import dataclass, field
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa

from pulsegate.llm.arrays import sizes_to_offsets, iter_text_slices
from pulsegate.llm.word_cache import WordCache
from pulsegate.llm.worker import kept

ID_TYPE = np.dtype("<u4")


@dataclass(frozen=True)
class Encoding:
    """A tokenizer definition and its end-of-document token id. Serialized to executors with each task."""

    definition: str = field(repr=False)
    end_id: int

    @classmethod
    def load(cls, file_name: str, end_id: int, directory: str | None = None) -> Self:
        """Load a tokenizer file from `directory`, which defaults to the `TOKENIZER_DIR` environment variable."""
        return cls(
            Path(directory or os.environ["TOKENIZER_DIR"], file_name).read_text(
                encoding="utf-8"
            ),
            end_id,
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the full texts, with `end_id` after each text, and the text offsets.

        Nulls are treated as empty strings, and the tokenizer adds no special tokens of its own.
        """
        encoded = [
            kept(WordCache, self.definition).encode(texts[text_slice])
            for text_slice in iter_text_slices(texts)
        ]
        token_ids, counts = (
            np.concatenate(parts) for parts in zip(*encoded, strict=True)
        )
        return np.insert(token_ids, counts.cumsum(), self.end_id).astype(
            ID_TYPE, copy=False
        ), sizes_to_offsets(counts + 1)
