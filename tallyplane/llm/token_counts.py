"""Compute exact token counts without encoding every word or shuffling words or texts.

Token counts for the corpus's frequent pre-tokens are broadcast as a compact hash table. Other
pre-tokens are encoded on demand and cached per worker. The contents of the table and caches affect
only performance.
"""

import os
from dataclasses import dataclass
from functools import partial
from pathlib import PurePath

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tallyplane.llm.kernels import pretokens
from tallyplane.llm.rows import apply_text_kernel, text_or_empty
from tallyplane.workspace import measure

_SUMMARY_SCHEMA = "pretokens array<binary>, counts array<long>"
_SUMMARIES_PER_MERGE = 8


@dataclass(frozen=True)
class TokenCounter:
    """A tokenizer and its lookup table of frequent pre-tokens, reusable on any corpus."""

    shared: Broadcast

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        tokenizer: str,
        text_col: str = "text",
        table_size: int = 2**18,
    ) -> "TokenCounter":
        """Build a counter from up to ``table_size`` of the most frequent pre-tokens in ``docs``.

        ``tokenizer`` is a SentencePiece ``.model`` or a ``tokenizers`` ``.json`` file on the
        driver. Relative paths are resolved against ``TOKENIZER_DIR``, if set. Tokenizers whose
        tokens cross word boundaries are rejected.

        Each task builds one bounded summary of its texts, and a tree reduction merges them.
        """
        with open(
            os.path.join(os.environ.get("TOKENIZER_DIR", ""), tokenizer), "rb"
        ) as file:
            model = PurePath(tokenizer).suffix, file.read()
        pretokens.load_encoder(*model)

        summarise = partial(pretokens.frequent_pretokens, size=table_size)
        merge = partial(pretokens.merge_frequent, size=table_size)
        texts = docs.select(text_or_empty(text_col).alias("text"))
        partition_summaries = measure(texts.mapInArrow(summarise, _SUMMARY_SCHEMA))
        summaries = partition_summaries.frame
        num_summaries = partition_summaries.rows
        while num_summaries > 1:
            num_summaries = -(-num_summaries // _SUMMARIES_PER_MERGE)
            summaries = summaries.repartition(num_summaries).mapInArrow(
                merge, _SUMMARY_SCHEMA
            )
        encode = partial(pretokens.table_entries, tokenizer=model)
        packed = summaries.mapInArrow(encode, "entries binary")
        entries = b"".join(row.entries for row in packed.collect())

        table = pretokens.build_length_table(np.frombuffer(entries, np.uint64))
        return cls(
            docs.sparkSession.sparkContext.broadcast(
                {"tokenizer": model, "table": table}
            )
        )

    def count(
        self, docs: DataFrame, text_col: str = "text", output_col: str = "n_tokens"
    ) -> DataFrame:
        """Add a column with each text's token count, matching the tokenizer's own library.

        No special tokens, truncation or padding are applied. Null and empty texts have zero tokens.
        Rows are counted independently, regardless of ids or duplicates.
        """
        broadcast = self.shared
        counts = apply_text_kernel(
            lambda texts: pretokens.count_slice_tokens(broadcast.value, texts),
            "long",
            text_or_empty(text_col),
        )
        return docs.withColumn(output_col, counts)


def count_tokens(docs: DataFrame, tokenizer: str, text_col: str = "text") -> DataFrame:
    """Add ``n_tokens`` using a :class:`TokenCounter` built from the same documents."""
    return TokenCounter.of(docs, tokenizer, text_col).count(docs, text_col)
