"""Main text extraction from web pages with a recurrent block labeller.

As in BoilerNet (Leonhardt, Anand and Khosla, 2020), a page is represented as a sequence of leaf
blocks. Each block is encoded as a vector of its tag path and hashed words, and a bidirectional LSTM
classifies each block using the whole page as context.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from offerchef.llm.arrays import Ragged
from offerchef.llm.frames import bounded_sample
from offerchef.llm.html_blocks import MARKS, Block, extract_leaf_blocks
from offerchef.llm.lstm import BiLstm
from offerchef.llm.page_examples import (
    generate_synthetic_pages,
    infer_labels_from_markup,
)
from offerchef.llm.tasks import Columns, map_pieces, apply_arrow_udf
from offerchef.llm.training import Adam, linear_decay_schedule
from offerchef.llm.words import Words

_WORD_SLOTS = 48
_N_FEATURES = 3 * len(MARKS) + 4 + _WORD_SLOTS
_STATE_SIZE = 32
_SYNTHETIC_PAGES = 1500
_EXAMPLE_BLOCKS = 48
_STEPS = 450
_BATCH_PAGES = 32


def vectorize_blocks(blocks: list[Block]) -> np.ndarray:
    """Encode each block as three markup bitmasks, layout features and hashed term frequencies."""
    vectors = np.zeros((len(blocks), _N_FEATURES), np.float32)
    if not blocks:
        return vectors
    tag_path, layout, freqs = np.split(vectors, [3 * len(MARKS), -_WORD_SLOTS], axis=1)
    texts, link_density, *masks, levels_up, levels_down = zip(*blocks)

    mask_bytes = (
        np.array(masks, "<u8").T.copy().view(np.uint8).reshape(len(blocks), 3, 8)
    )
    tag_path[:] = np.unpackbits(mask_bytes, 2, len(MARKS), "little").reshape(
        len(blocks), -1
    )

    words = Words.of(pa.array(texts, pa.string())).hashes(fold_case=True)
    hops = np.minimum([levels_up, levels_down], 4) / 2
    layout[:] = np.stack(
        [link_density, np.log1p(np.minimum(words.sizes, 150)) / 2, *hops], axis=1
    )
    counts = np.bincount(
        words.owners * _WORD_SLOTS + words.values % _WORD_SLOTS, None, freqs.size
    )
    freqs[:] = counts.reshape(freqs.shape) / np.maximum(words.sizes, 1)[:, None]
    return vectors


@dataclass(frozen=True)
class MainTextExtractor:
    """Extracts article text, removing boilerplate like menus, notices, ads, forms and comments."""

    labeller: BiLstm

    @classmethod
    def fit(
        cls, pages: DataFrame, max_pages: int = 500, seed: int = 0
    ) -> "MainTextExtractor":
        """Train on synthetic pages and up to ``max_pages`` of ``pages``. No labels are required.

        Long training pages are truncated to their leading and trailing blocks.
        """
        sample = bounded_sample(pages.select("html"), ["html"], max_pages, seed)
        rows = map_pieces(
            sample, _extract_examples, "vectors binary, labels array<boolean>"
        ).collect()
        examples = [
            (np.frombuffer(vectors, np.float16).reshape(len(labels), -1), labels)
            for vectors, labels in sorted(rows)
        ]
        for blocks, labels in generate_synthetic_pages(_SYNTHETIC_PAGES, seed):
            examples.append((vectorize_blocks(blocks).astype(np.float16), labels))
        return cls.from_examples(examples, seed)

    @classmethod
    def from_examples(
        cls, examples: list[tuple[np.ndarray, list[bool]]], seed: int = 0
    ) -> "MainTextExtractor":
        """Train on pages given as ``vectorize_blocks`` output and per-block main text labels."""
        rng = np.random.default_rng(seed)
        labeller = BiLstm.untrained(_N_FEATURES, _STATE_SIZE, rng)
        optimizer = Adam(labeller.weights, decay=0.05)
        for learning_rate in linear_decay_schedule(0.015, _STEPS):
            batch = [
                examples[i] for i in rng.integers(len(examples), size=_BATCH_PAGES)
            ]
            pages = Ragged.from_rows(
                [vectors.astype(np.float32) for vectors, _ in batch]
            )
            labels = np.array(
                [label for _, labels in batch for label in labels], np.float32
            )
            optimizer.step(labeller.gradients(pages, labels), learning_rate)
        return cls(labeller)

    def extract(self, pages: DataFrame) -> DataFrame:
        """Add ``text`` and its length ``n_chars``, overwriting existing columns with these names.

        The text consists of the main text blocks of the full ``html``, separated by blank lines. It
        is empty if there are no such blocks or ``html`` is null. Rows are processed independently.
        """
        result = apply_arrow_udf(
            lambda html: {"text": self.main_texts(html)}, "text string", "html"
        )
        extracted = pages.withColumn("text", result["text"])
        return extracted.withColumn("n_chars", length("text").cast("long"))

    def main_texts(self, html: pa.Array) -> list[str]:
        pages = [extract_leaf_blocks(page or "") for page in html.to_pylist()]
        vectors = vectorize_blocks([block for blocks in pages for block in blocks])
        sequences = Ragged(
            vectors, np.array([len(blocks) for blocks in pages], np.int64)
        )
        predictions = sequences.like(self.labeller.logits(sequences) > 0)
        return [
            "\n\n".join(
                block.text
                for block, is_main_text in zip(blocks, labels)
                if is_main_text
            )
            for blocks, labels in zip(pages, predictions)
        ]


def _extract_examples(piece: pa.RecordBatch) -> Columns:
    examples = {"vectors": [], "labels": []}
    for page in piece["html"].to_pylist():
        blocks = extract_leaf_blocks(page or "")
        if labels := infer_labels_from_markup(blocks):
            middle = slice(_EXAMPLE_BLOCKS // 2, -_EXAMPLE_BLOCKS // 2)
            del blocks[middle], labels[middle]
            examples["vectors"].append(
                vectorize_blocks(blocks).astype(np.float16).tobytes()
            )
            examples["labels"].append(labels)
    return examples
