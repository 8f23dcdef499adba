"""Byte-level BPE encoding and decoding using the vocabulary of a `tokenizer.json` file.

Text is pre-tokenized into words, and each word starts as a doubly linked list of its bytes. A
priority queue orders adjacent pairs by merge rank; entries invalidated by an earlier merge are
skipped when popped. Decoding concatenates the vocabulary's byte strings.

Token IDs are stored in the format that training code reads: one binary value of little-endian
unsigned 32-bit integers per text. No shuffle is needed, and the merge tables are broadcast once.
"""

import json
import re
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barledger.llm.rows import column, split_batches_by_size, text_of

# The pre-tokenization pattern used by byte-level BPE vocabularies.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Letters and digits added after Unicode 16. `regex` recognises them, but the tokenizers library
# treats them as symbols.
_NEWER_THAN_UNICODE_16 = (
    "\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd"
    "\ua7e2\ua7f1\uab6c-\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7"
    "\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1"
    "\U0001246f\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016eb8"
    "\U00016ebb-\U00016ed3\U00016ff2-\U00016ff3\U00016ff4-\U00016ff6\U000187f8-\U000187ff"
    "\U00018cd6-\U00018cda\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191"
    "\U000191a0-\U000191d2\U0001b123-\U0001b128\U0001b168\U0001d6a6\U0001df1f-\U0001df24"
    "\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6de"
    "\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4"
    "\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead"
    "\U000323b0-\U00033479\U0003d000-\U0003fc3f"
)
_POST_UNICODE_16_PATTERN = re.compile(f"[{_NEWER_THAN_UNICODE_16}]")
# Lookup table of the bytes that can start a UTF-8 whitespace character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*b"\t\n\v\f\r ", 0xC2, 0xE1, 0xE2, 0xE3]
)

_TOKEN_ID_DTYPE = np.dtype("<u4")
_MAX_FILE_BYTES = 64 << 20
_CACHED_WORDS, _LONGEST_CACHED_WORD = 400_000, 40
_POSITION_BITS = 32


class Tokenizer:
    """A byte-level BPE tokenizer with a bounded cache of encoded words."""

    def __init__(self, config: dict) -> None:
        _require_plain_byte_level(config)
        vocabulary = config["model"]["vocab"]
        char_to_byte = _byte_alphabet()
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        added_tokens = {
            token["content"]: token["id"] for token in config.get("added_tokens", [])
        }

        self._strings = [b""] * (
            max([*vocabulary.values(), *added_tokens.values()]) + 1
        )
        for token, token_id in [*vocabulary.items(), *added_tokens.items()]:
            in_alphabet = all(char in char_to_byte for char in token)
            self._strings[token_id] = (
                bytes(map(char_to_byte.get, token)) if in_alphabet else token.encode()
            )
        self._byte_ids = [
            vocabulary[char] for char in sorted(char_to_byte, key=char_to_byte.get)
        ]
        self._merged_ids = [vocabulary[left + right] for left, right in merges]
        self._ranks: list[dict[int, int]] = [{} for _ in self._strings]
        for rank, (left, right) in enumerate(merges):
            self._ranks[vocabulary[left]][vocabulary[right]] = rank

        self._added = {
            token: pack("<I", token_id) for token, token_id in added_tokens.items()
        }
        added_pattern = "|".join(
            map(regex.escape, sorted(added_tokens, key=len, reverse=True))
        )
        self._around_added = regex.compile(f"({added_pattern or '(?!)'})")
        self._words = regex.compile(_PRETOKENIZE_PATTERN)
        self._cache: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's packed token IDs, encoding distinct space-delimited segments once."""
        offsets, data = _to_buffers(texts)
        # A space followed by non-whitespace always starts a word.
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces[~_IS_WHITESPACE_LEAD_BYTE[data[spaces + 1]]]] = is_boundary[
            offsets
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = _to_binary_array(boundaries, data).dictionary_encode()
        distinct_segments = segments.dictionary.to_numpy(zero_copy_only=False)
        encoded = pa.array(
            list(map(self._encode_run, distinct_segments)), pa.large_binary()
        )
        id_offsets, ids = _to_buffers(encoded.take(segments.indices))
        return _to_binary_array(id_offsets[np.searchsorted(boundaries, offsets)], ids)

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode packed token IDs, skipping unknown IDs and replacing invalid UTF-8 with U+FFFD."""
        offsets, data = _to_buffers(packed_ids)
        if (offsets % _TOKEN_ID_DTYPE.itemsize).any():
            raise ValueError("packed ids must have four bytes each")
        token_bytes = pa.array([*self._strings, b""], pa.large_binary())
        starts, joined = _to_buffers(
            token_bytes.take(np.minimum(data.view(_TOKEN_ID_DTYPE), len(self._strings)))
        )
        texts = _to_binary_array(
            starts[offsets // _TOKEN_ID_DTYPE.itemsize], joined
        ).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def split(self, text: str) -> list[str]:
        """Pre-tokenize text using Unicode 16 character classes. Merges never span words."""
        if text.isascii() or not _POST_UNICODE_16_PATTERN.search(text):
            return self._words.findall(text)
        masked_text = _POST_UNICODE_16_PATTERN.sub("#", text)
        return [
            text[match.start() : match.end()]
            for match in self._words.finditer(masked_text)
        ]

    def merge(self, word: bytes) -> list[int]:
        """Apply BPE merges to one word, lowest rank first, breaking ties from left to right."""
        ranks = self._ranks
        merged_ids = self._merged_ids
        position_mask = (1 << _POSITION_BITS) - 1
        ids: list[int | None] = [*map(self._byte_ids.__getitem__, word), None]
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(word) + 2))
        queue = [
            rank << _POSITION_BITS | pos
            for pos in range(len(word) - 1)
            if (rank := ranks[ids[pos]].get(ids[pos + 1])) is not None
        ]
        heapify(queue)
        while queue:
            entry = heappop(queue)
            rank, pos = entry >> _POSITION_BITS, entry & position_mask
            symbol, pair_pos = ids[pos], next_pos[pos]
            if symbol is None or ranks[symbol].get(ids[pair_pos]) != rank:
                continue
            symbol = ids[pos] = merged_ids[rank]
            ids[pair_pos] = None
            left, right = prev_pos[pos], next_pos[pair_pos]
            next_pos[pos], prev_pos[right] = right, pos
            if left >= 0 and (rank := ranks[ids[left]].get(symbol)) is not None:
                heappush(queue, rank << _POSITION_BITS | left)
            if (rank := ranks[symbol].get(ids[right])) is not None:
                heappush(queue, rank << _POSITION_BITS | pos)
        return [symbol for symbol in ids if symbol is not None]

    def _encode_run(self, segment: bytes) -> bytes:
        text = segment.decode(errors="replace")
        # Fast path: most segments are one word plus an optional period or comma and need no regex.
        if text.removeprefix(" ").isalpha():
            return self._encode_word(text)
        if text[-1] in ".," and text[:-1].removeprefix(" ").isalpha():
            return self._encode_word(text[:-1]) + self._encode_word(text[-1])
        packed = []
        for part in self._around_added.split(text):
            if part in self._added:
                packed.append(self._added[part])
            else:
                packed += map(self._encode_word, self.split(part))
        return b"".join(packed)

    def _encode_word(self, word: str) -> bytes:
        if cached := self._cache.get(word):
            return cached
        ids = self.merge(word.encode())
        packed = pack(f"<{len(ids)}I", *ids)
        if len(word) <= _LONGEST_CACHED_WORD:
            if len(self._cache) >= _CACHED_WORDS:
                self._cache.clear()
            self._cache[word] = packed
        return packed


def load_tokenizer(path: str | Path) -> Tokenizer:
    """Load a `tokenizer.json` of at most 64 MB. Executors do not need a copy of the file."""
    if Path(path).stat().st_size > _MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large to broadcast")
    return Tokenizer(json.loads(Path(path).read_bytes()))


def encode_texts(
    docs: DataFrame,
    tokenizer: Tokenizer,
    id_col: str = "doc_id",
    text_col: str = "text",
    decode_again: bool = False,
) -> DataFrame:
    """Return `doc_id`, `token_ids` and `n_tokens` for every input row, including duplicates.

    Null and empty texts produce no tokens, and null document IDs are preserved. No tokens are
    added, and there is no truncation or padding. A special token's string in the text is encoded
    as that token. `decode_again` adds a `decoded` column with the decoded token IDs, without a
    second round trip to the Python worker.
    """

    def encode_batch(worker_tokenizer: Tokenizer, texts: pa.Array) -> list[pa.Array]:
        ids = worker_tokenizer.encode(texts)
        return [
            ids.cast(pa.binary()),
            *([worker_tokenizer.decode(ids)] if decode_again else []),
        ]

    texts = docs.select(
        column(id_col).alias("doc_id"), text_of(text_col).alias("value")
    )
    output_types = {"token_ids": "binary"} | (
        {"decoded": "string"} if decode_again else {}
    )
    encoded = _convert_values(texts, tokenizer, encode_batch, output_types)
    return encoded.withColumn(
        "n_tokens", (F.length("token_ids") / _TOKEN_ID_DTYPE.itemsize).cast("long")
    )


def decode_tokens(
    df: DataFrame,
    tokenizer: Tokenizer,
    id_col: str = "doc_id",
    ids_col: str = "token_ids",
) -> DataFrame:
    """Return `doc_id` and `decoded` for every row. Null token IDs decode to an empty string."""
    packed = F.coalesce(column(ids_col), F.lit(b""))
    values = df.select(column(id_col).alias("doc_id"), packed.alias("value"))
    return _convert_values(
        values,
        tokenizer,
        lambda worker_tokenizer, ids: [worker_tokenizer.decode(ids)],
        {"decoded": "string"},
    )


def _convert_values(
    df: DataFrame,
    tokenizer: Tokenizer,
    convert: Callable[[Tokenizer, pa.Array], list[pa.Array]],
    output_types: dict[str, str],
) -> DataFrame:
    # Python workers reuse broadcast values across tasks, which also preserves the word cache.
    broadcast_tokenizer = df.sparkSession.sparkContext.broadcast(tokenizer)
    output_cols = ["doc_id", *output_types]

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "value"):
            yield pa.record_batch(
                [batch["doc_id"], *convert(broadcast_tokenizer.value, batch["value"])],
                output_cols,
            )

    placeholders = [
        F.lit(None).cast(dtype).alias(name) for name, dtype in output_types.items()
    ]
    return df.mapInArrow(convert_batches, df.select("doc_id", *placeholders).schema)


def _to_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return an Arrow array's zero-based offsets and its concatenated bytes."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def _to_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible Latin-1 is unchanged; others start at U+0100."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {
        chr(256 + n): b for n, b in enumerate(remapped)
    }


def _require_plain_byte_level(config: dict) -> None:
    """Reject tokenizer settings for which this module would produce incorrect token IDs."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported = [
        model.get("type") != "BPE" or pre_tokenizer.get("type") != "ByteLevel",
        config.get("normalizer") or pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(model.get(name) for name in model_options),
        *(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        ),
        *(
            regex.search(r" |\A[\p{L}.,]+\Z", token["content"])
            for token in added_tokens
        ),
    ]
    if any(unsupported):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
