"""Count tokens by looking up pre-tokens: text segments whose boundaries no token crosses.

A text is split at every space that follows a non-whitespace character, and the next pre-token
starts with that space. The first pre-token of a text is prefixed with a newline instead, since a
tokenizer may treat the start of a text differently.
"""

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from tallyplane.llm.kernels.arrays import counts_to_offsets, hash_ranges
from tallyplane.llm.kernels.words import slice_batches, concat_text_bytes

# Indexed by the two bytes before a space. True where they prevent a split: after whitespace, and
# after the character that represents a space in a SentencePiece vocabulary.
_BINDS_SPACE = np.zeros((256, 256), bool)
_BINDS_SPACE[:, : ord(" ") + 1] = True
for _character in [*filter(str.isspace, map(chr, range(128, 0x3001))), "▁"]:
    _BINDS_SPACE[tuple(_character.encode()[-2:])] = True

_LENGTH_MASK = np.uint64(255)
_CACHE_SLOTS = 2**22
_ENCODE_BATCH_SIZE = 8192
_PRECEDING_WORD = "a"

Encoder = Callable[[list[str]], list[int]]


def load_encoder(suffix: str, content: bytes) -> Encoder:
    """Load a ``.model`` or ``.json`` tokenizer as a token counter that adds no special tokens."""
    if suffix == ".model":
        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        vocabulary = model.decode(
            [[piece_id] for piece_id in range(len(model))], num_threads=1
        )

        def encode(texts: list[str]) -> Iterable:
            return model.encode(texts, num_threads=1)

    elif suffix == ".json":
        tokenizer = tokenizers.Tokenizer.from_buffer(content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = [
            tokenizer.decode([token]) for token in range(tokenizer.get_vocab_size())
        ]

        def encode(texts: list[str]) -> Iterable:
            return (tokenizer.encode(text, add_special_tokens=False) for text in texts)

    else:
        raise ValueError(f"a tokenizer file ends in .model or .json, not {suffix!r}")
    if multiword := next(filter(re.compile(r"\S +\S").search, vocabulary), None):
        raise ValueError(
            f"the token {multiword!r} spans words, so words cannot be counted apart"
        )
    return lambda texts: [len(tokens) for tokens in encode(texts)]


def frequent_pretokens(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Yield one summary row with a task's top ``size`` pre-tokens (at most) and their counts."""

    def count_pretokens(batch: pa.RecordBatch) -> pa.Table:
        pretokens, _ = _pretokenize(batch["text"])
        return pa.table(pretokens.value_counts().flatten(), ["pretokens", "counts"])

    return _merge_top_counts(map(count_pretokens, slice_batches(batches)), size)


def merge_frequent(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Merge summary rows from :func:`frequent_pretokens` into one row with the same schema."""
    names = ["pretokens", "counts"]
    return _merge_top_counts(
        (pa.table([b[name].flatten() for name in names], names) for b in batches), size
    )


def table_entries(
    batches: Iterator[pa.RecordBatch], tokenizer: tuple[str, bytes]
) -> Iterator[pa.RecordBatch]:
    """Encode a summary's pre-tokens into entries for :func:`build_length_table`, rarest first."""
    for batch in batches:
        pretokens = (
            batch["pretokens"]
            .flatten()
            .take(pc.sort_indices(batch["counts"].flatten()))
        )
        entries = _pack_entries(
            _hash_pretokens(pretokens), _encode(load_encoder(*tokenizer), pretokens)
        )
        yield pa.record_batch({"entries": [entries.tobytes()]})


def build_length_table(entries: np.ndarray) -> np.ndarray:
    """Build a hash table with one 64-bit slot per entry: a 56-bit hash and an 8-bit token count.

    The table keeps a low load factor instead of resolving collisions. If an entry is overwritten,
    its pre-token is simply encoded again.
    """
    table = np.zeros(2 ** (2 * len(entries)).bit_length(), np.uint64)
    _store(table, entries)
    return table


def count_slice_tokens(state: dict, texts: pa.Array) -> pa.Array:
    """Count each text's tokens using the broadcast table, then the cache, then the encoder.

    Workers reuse broadcast values across tasks, so the encoder and cache are stored in the
    broadcast ``state``.
    """
    if "cache" not in state:
        state["encoder"] = load_encoder(*state["tokenizer"])
        state["cache"] = np.zeros(_CACHE_SLOTS, np.uint64)
    pretokens, bounds = _pretokenize(texts)
    hashes = _hash_pretokens(pretokens)

    lengths = _look_up(state["table"], hashes)
    misses = np.flatnonzero(lengths < 0)
    lengths[misses] = _look_up(state["cache"], hashes[misses])
    misses = misses[lengths[misses] < 0]
    new_hashes, first_idx, inverse = np.unique(
        hashes[misses], return_index=True, return_inverse=True
    )
    new_lengths = _encode(state["encoder"], pretokens.take(misses[first_idx]))
    _store(state["cache"], _pack_entries(new_hashes, new_lengths))
    lengths[misses] = new_lengths[inverse]
    return pa.array(np.diff(counts_to_offsets(lengths)[bounds]))


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all pre-tokens and each text's offsets into that array."""
    data, offsets = concat_text_bytes(texts)
    data = b"\n" + data[:-1]
    codes = np.frombuffer(data, np.uint8)
    is_split = codes == ord(" ")
    spaces = np.flatnonzero(is_split)
    is_split[spaces[_BINDS_SPACE[codes[spaces - 2], codes[spaces - 1]]]] = False
    is_split[offsets[:-1]] = True
    split_offsets = np.append(np.flatnonzero(is_split), len(data)).astype(np.int32)
    buffers = [None, pa.py_buffer(split_offsets), pa.py_buffer(data)]
    pretokens = pa.Array.from_buffers(pa.binary(), len(split_offsets) - 1, buffers)
    return pretokens, np.searchsorted(split_offsets, offsets)


def _hash_pretokens(pretokens: pa.Array) -> np.ndarray:
    _, offsets_buffer, data = pretokens.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(pretokens) + 1).astype(
        np.int64
    )
    return hash_ranges(data.to_pybytes(), offsets[:-1], offsets[1:])


def _encode(encoder: Encoder, pretokens: pa.Array) -> np.ndarray:
    """Count each pre-token's tokens in the context its prefix marks: text start or after a word."""
    lengths = []
    for start in range(0, len(pretokens), _ENCODE_BATCH_SIZE):
        batch = pretokens[start : start + _ENCODE_BATCH_SIZE].to_numpy(
            zero_copy_only=False
        )
        texts = [text.decode(errors="replace") for text in batch]
        lengths += encoder(
            [_PRECEDING_WORD + t if t[0] == " " else t[1:] for t in texts]
        )
    follows_word = pc.starts_with(pretokens, " ").to_numpy(zero_copy_only=False)
    return np.array(lengths, np.int64) - follows_word * encoder([_PRECEDING_WORD])[0]


def _pack_entries(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return (hashes & ~_LENGTH_MASK | lengths.astype(np.uint64))[lengths <= _LENGTH_MASK]


def _slots(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 8).view(np.int64) & (len(table) - 1)


def _store(table: np.ndarray, entries: np.ndarray) -> None:
    table[_slots(table, entries)] = entries


def _look_up(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the stored token count for each hash, or -1 on a miss."""
    entries = table[_slots(table, hashes)]
    return np.where(
        entries ^ hashes <= _LENGTH_MASK, (entries & _LENGTH_MASK).view(np.int64), -1
    )


def _merge_top_counts(
    count_tables: Iterable[pa.Table], size: int
) -> Iterator[pa.RecordBatch]:
    """Sum count tables in bounded memory, evicting the least frequent pre-tokens as needed."""

    def aggregate_top_k(tables: list[pa.Table]) -> pa.Table:
        groups = pa.concat_tables(tables).group_by("pretokens", use_threads=False)
        sums = groups.aggregate([("counts", "sum")]).rename_columns(
            {"counts_sum": "counts"}
        )
        if len(sums) <= size:
            return sums
        return sums.take(np.argpartition(sums["counts"].to_numpy(), -size)[-size:])

    pending = []
    for table in count_tables:
        pending.append(table)
        if sum(map(len, pending)) > 3 * size:
            pending = [aggregate_top_k(pending)]
    if pending:
        repeated = aggregate_top_k(pending).filter(pc.field("counts") > 1)
        columns = [
            pa.ListArray.from_arrays([0, len(c)], c.combine_chunks()) for c in repeated
        ]
        yield pa.record_batch(columns, repeated.column_names)
