"""Scaled (FracMinHash) document sketches, built with DataFrame operations only.

A sketch keeps every shingle hash in the lowest ``1 / scale`` of the hash range, so it grows with
its text. Whether a shingle is kept does not depend on the rest of the text. Sketches can therefore
be merged, and they estimate both similarity and containment, even for texts of very different size.
See Broder, "On the resemblance and containment of documents" (1997), and Irber et al., "Lightweight
compositional analysis of metagenomes with FracMinHash" (2022).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyplane.llm.rows import text_or_empty, with_results

SCALE = 8
SHINGLE_WORDS = 5


def with_fingerprints(
    docs: DataFrame,
    text_col: str = "text",
    prefix: str = "",
    scale: int = SCALE,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Add each full text's ``sketch`` and hex-encoded ``fingerprint``, named with ``prefix``.

    Identical texts get identical fingerprints. Null and empty texts get an empty fingerprint, and
    short texts may too. No rows are shuffled or dropped.
    """
    return with_results(
        docs,
        scaled_sketch(text_or_empty(text_col), scale, shingle_words),
        lambda sketch: {
            f"{prefix}sketch": sketch,
            f"{prefix}fingerprint": sketch_to_hex(sketch),
        },
    )


def scaled_sketch(
    text: Column, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return the sorted, distinct shingle hashes in the lowest ``1 / scale`` of the hash range.

    The text is lowercased and split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words forms a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    def hash_shingles(words: Column) -> Column:
        def hash_shingle_at(first_word: Column, index: Column) -> Column:
            return F.xxhash64(
                first_word, *(F.get(words, index + n) for n in range(1, shingle_words))
            )

        num_shingles = F.greatest(
            F.size(words) - shingle_words + 1, F.least(F.size(words), F.lit(1))
        )
        return F.transform(F.slice(words, 1, num_shingles), hash_shingle_at)

    # Passing the words through a lambda splits the text once, not once per shingle.
    words = F.array_remove(F.split(F.lower(text), r"\s"), "")
    return F.sort_array(
        F.array_distinct(
            downsample_sketch(F.transform(F.array(words), hash_shingles)[0], scale)
        )
    )


def downsample_sketch(sketch: Column | str, scale: int) -> Column:
    """Downsample a sketch to a larger ``scale`` without recomputing it from the text."""
    if scale < 1:
        raise ValueError("the scale must be at least 1")
    return F.filter(sketch, lambda value: value <= 2**64 // scale - 2**63 - 1)


def merge_sketches(first: Column | str, second: Column | str) -> Column:
    """Return the sketch of the union of both texts' shingles."""
    return F.sort_array(F.array_union(first, second))


def containment(query: Column | str, reference: Column | str) -> Column:
    """Estimate the fraction of ``query`` shingles in ``reference``; null if ``query`` is empty."""
    return F.try_divide(F.size(F.array_intersect(query, reference)), F.size(query))


def jaccard_similarity(first: Column | str, second: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts; null if both sketches are empty."""
    intersection = F.array_intersect(first, second)
    union = F.array_union(first, second)
    return F.try_divide(F.size(intersection), F.size(union))


def sketch_to_hex(sketch: Column | str) -> Column:
    """Encode a sketch as a string with 16 hex digits per hash."""
    return F.array_join(
        F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0")), ""
    )
