"""Batch encoding of texts to byte-level BPE token ids.

The ids match those of the `tokenizers` library. Most words in a batch are duplicates, so texts are split at guaranteed
token boundaries and each distinct piece is encoded once. Ordinary words take a fast path through `tiktoken`, which is
several times faster with the same vocabulary; everything else falls back to `tokenizers`.
"""

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from studyloom.llm.batches import get_utf8_buffers

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Pre-tokenization regex that a byte-level tokenizer applies before the BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A space followed by a short run of Latin, Greek or Cyrillic text. Excludes '<', which starts special tokens.
ORDINARY_WORD_PATTERN = r"^ [!-;=-~\x{A1}-\x{4FF}][\n!-;=-~\x{A1}-\x{4FF}]{0,63}$"

# Both tokenizers and the byte length of each token. A plain tuple so that it can be broadcast.
Encoder = tuple[Tokenizer, tiktoken.Encoding, np.ndarray]


def load_encoder(tokenizer_file: str | None = None) -> Encoder:
    """Load an encoder from a `tokenizers` byte-level BPE file, by default DEFAULT_TOKENIZER_FILE in $TOKENIZER_DIR."""
    tokenizer = Tokenizer.from_file(
        tokenizer_file
        or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )
    pre_tokenizer = tokenizer.pre_tokenizer
    if (
        type(pre_tokenizer).__name__ != "ByteLevel"
        or pre_tokenizer.add_prefix_space
        or tokenizer.normalizer
    ):
        raise ValueError(
            "the tokenizer must be a byte-level BPE that neither normalises nor adds a space"
        )

    # The file stores printable bytes as is and maps the others, in order, to code points starting at 256.
    unprintable = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    to_latin1 = {256 + i: byte for i, byte in enumerate(unprintable)}
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    ranks = {
        token.translate(to_latin1).encode("latin-1"): token_id
        for token, token_id in vocabulary.items()
    }
    token_lengths = np.zeros(tokenizer.get_vocab_size(), np.int64)
    token_lengths[list(ranks.values())] = [len(token) for token in ranks]
    fast_encoding = tiktoken.Encoding(
        "byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return tokenizer, fast_encoding, token_lengths


def encode_pieces(encoder: Encoder, pieces: pa.LargeStringArray) -> pa.LargeListArray:
    """Encode each piece independently into a list of uint32 token ids."""
    tokenizer, fast_encoding, token_lengths = encoder
    is_ordinary = pc.match_substring_regex(pieces, ORDINARY_WORD_PATTERN).to_numpy(
        zero_copy_only=False
    )

    # Every ordinary word starts a new token, so encode them as one string and split the result by byte offset.
    data, offsets = get_utf8_buffers(pieces.filter(is_ordinary))
    ids = fast_encoding.encode_to_numpy(data.tobytes().decode(), disallowed_special=())
    token_offsets = np.concatenate([[0], np.cumsum(token_lengths[ids])])
    fast_ids = pa.LargeListArray.from_arrays(
        np.searchsorted(token_offsets, offsets), ids
    )

    fallback_ids = [
        tokenizer.encode(piece, add_special_tokens=False).ids
        for piece in pieces.filter(~is_ordinary).to_pylist()
    ]
    indices = (
        np.where(
            is_ordinary, np.cumsum(is_ordinary), len(fast_ids) + np.cumsum(~is_ordinary)
        )
        - 1
    )
    return pa.concat_arrays([fast_ids, pa.array(fallback_ids, fast_ids.type)]).take(
        indices
    )


def encode_texts(
    encoder: Encoder, texts: pa.LargeStringArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the `len(texts) + 1` offsets that delimit each text's ids."""
    data, offsets = get_utf8_buffers(texts)

    # A space next to a visible ASCII character always starts a new token.
    is_visible = (data > 32) & (data < 127)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (data[1:-1] == 32) & (is_visible[:-2] | is_visible[2:])
    is_boundary[offsets[1:] - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)

    pieces = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    ).dictionary_encode()
    ids = encode_pieces(encoder, pieces.dictionary).take(pieces.indices)
    return (
        ids.values.to_numpy(),
        ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
    )
