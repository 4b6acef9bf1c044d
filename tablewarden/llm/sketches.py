"""FracMinHash document sketches, which keep every shingle hash in a fixed fraction of the hash space.

Every document samples the same hash range, so sketch size scales with text length, the sketch of a
union is the union of the sketches, and a short text can be detected inside a very long one (Irber et al.,
"Lightweight compositional analysis of metagenomes with FracMinHash", 2022). Sketches can be compared
and merged only if they were built with the same parameters.

These column functions depend only on their arguments. They are unaffected by ids, duplicate rows and
other columns, and they add no shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewarden.llm.batches import map_texts
from tablewarden.llm.shingles import shingle_hashes

SHINGLE_WORDS = 5
SAMPLE_FRACTION = 1 / 8


def sketch(
    text: Column | str,
    fraction: float = SAMPLE_FRACTION,
    shingle_words: int = SHINGLE_WORDS,
) -> Column:
    """Return the full text's distinct 63-bit shingle hashes in the lowest ``fraction`` of the hash space, ascending.

    If no hash is in that range, the minimum hash is kept so that short texts remain distinguishable.
    Only null texts and texts with no words have an empty sketch.
    """
    max_hash = _max_sampled_hash(fraction)

    def compute_sketch(content: bytes) -> np.ndarray:
        hashes = (shingle_hashes(content, shingle_words) >> np.uint64(1)).view(np.int64)
        return np.unique(hashes[hashes <= max(max_hash, hashes.min(initial=2**63 - 1))])

    def sketch_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(compute_sketch, texts.to_pylist()), pa.list_(pa.int64()))

    return map_texts(text, sketch_batch, "array<bigint>")


def merged(left: Column, right: Column, fraction: float = SAMPLE_FRACTION) -> Column:
    """Merge two sketches into the sketch of the union of their shingle sets."""
    max_hash = _max_sampled_hash(fraction)
    return F.filter(
        F.sort_array(F.array_union(left, right)),
        lambda value, index: (value <= max_hash) | (index == 0),
    )


def resemblance(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts' shingle sets; 1 if both are empty."""
    return F.coalesce(
        F.try_divide(
            F.size(F.array_intersect(left, right)), F.size(F.array_union(left, right))
        ),
        F.lit(1.0),
    )


def containment(
    part: Column, whole: Column, fraction: float = SAMPLE_FRACTION
) -> Column:
    """Estimate the proportion of shingles in ``part`` that also occur in ``whole``; 1 if ``part`` is empty.

    Returns null if ``part`` has shingles but no hash in the lowest ``fraction``. A longer text's sketch
    drops hashes outside that range, so containment cannot be determined.
    """
    ratio = F.coalesce(
        F.try_divide(F.size(F.array_intersect(part, whole)), F.size(part)), F.lit(1.0)
    )
    return F.when(
        F.array_min(part) > _max_sampled_hash(fraction), F.lit(None)
    ).otherwise(ratio)


def sketch_to_hex(hashes: Column) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(hashes, lambda value: F.lpad(F.hex(value), 16, "0")), ""
        )
    )


def _max_sampled_hash(fraction: float) -> int:
    if not 0 < fraction <= 1:
        raise ValueError(f"fraction must be above 0 and at most 1, not {fraction}")
    return int(fraction * 2**63) - 1
