"""Gap-weighted subsequence kernel between the sentences in a batch of texts and a set of landmark strings.

The kernel follows Lodhi et al., "Text Classification using String Kernels" (2002), with a separate decay factor for
each character class. A string's feature value for a subsequence is the sum over all its occurrences of

    LETTER_DECAY ** (letters skipped) * SPACE_DECAY ** (spaces skipped),

counted from the start of the word where the occurrence begins to the end of the word where it ends. Matching is
case-insensitive, and digits and symbols are skipped without penalty. As in the restricted gappy kernel of Leslie and
Kuang (2004), an occurrence that skips more than MAX_SKIPPED letters has zero weight.

The kernels for all subsequence lengths are summed, and each is approximated using the landmarks of that length. These
are orthonormal under that kernel, so a sentence's kernel values against the landmarks are already its Nystrom features.
"""

from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from studyloom.llm.batches import concat_ranges, split_words, get_utf8_buffers

LETTER_DECAY, SPACE_DECAY = 0.6, 0.98
MAX_SKIPPED = 2
MAX_SENTENCE_WORDS = 16


class Sentences(NamedTuple):
    """Tokenized sentences for a batch of texts.

    `words` holds indices into `vocabulary` in text order, `sentence_of` maps each word to its sentence, and `rows`
    maps each sentence to its input row.
    """

    vocabulary: pa.LargeStringArray
    words: np.ndarray
    sentence_of: np.ndarray
    rows: np.ndarray


def split_sentences(texts: pa.LargeStringArray) -> Sentences:
    """Split texts into sentences of lowercase words with non-letter characters removed.

    A sentence ends at a newline, after '.', '!' or '?', or after MAX_SENTENCE_WORDS words.
    """
    tokens, rows = split_words(pc.replace_substring(texts, "\n", ". "))
    tokens = tokens.dictionary_encode()
    token_ids = tokens.indices.to_numpy()
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(tokens.dictionary), r"\PL+", ""
    )
    has_letters = (pc.binary_length(normalised).to_numpy() > 0)[token_ids]
    normalised = normalised.dictionary_encode()

    data, offsets = get_utf8_buffers(tokens.dictionary)
    is_end = np.isin(data[offsets[1:] - 1], list(b".!?"))[token_ids]
    uncapped_lengths = np.diff(
        np.flatnonzero((np.diff(rows, prepend=-1) > 0) | np.roll(is_end, 1)),
        append=len(rows),
    )
    is_start = concat_ranges(0, uncapped_lengths) % MAX_SENTENCE_WORDS == 0
    word_ids = normalised.indices.to_numpy()[token_ids[has_letters]]
    return Sentences(
        normalised.dictionary,
        word_ids,
        (np.cumsum(is_start) - 1)[has_letters],
        rows[is_start],
    )


def sum_by_key(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique keys and the total weight of each."""
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return unique_keys, np.bincount(inverse, weights, len(unique_keys)).astype(float)


class SubsequenceKernel:
    """Compute the kernel for all landmarks at once by dynamic programming over their prefix trie.

    A state is a matched prefix plus the number of letters skipped so far. Only states with nonzero weight are kept,
    so the cost scales with text length rather than the number of landmarks.
    """

    def __init__(self, landmarks: list[str]):
        alphabet = sorted({ord(letter) for word in landmarks for letter in word})
        self.size = len(landmarks)
        self.symbols = np.zeros(0x110000, np.int32)
        self.symbols[alphabet] = np.arange(1, len(alphabet) + 1)

        trie, terminal_nodes = {}, []
        for word in landmarks:
            node = 0
            for letter in word:
                node = trie.setdefault((node, self.symbols[ord(letter)]), len(trie) + 1)
            terminal_nodes.append(node)
        states = np.arange((len(trie) + 1) * (MAX_SKIPPED + 1)).reshape(
            -1, MAX_SKIPPED + 1
        )
        self.after_match = np.zeros((states.size, len(alphabet) + 1), np.int32)
        for (node, symbol), child in trie.items():
            self.after_match[states[node], symbol] = states[child]
        self.may_skip = (states % (MAX_SKIPPED + 1) < MAX_SKIPPED).ravel()
        self.landmark_at = np.full(states.size, -1)
        self.landmark_at[states[terminal_nodes]] = np.arange(self.size)[:, None]

    def read_words(
        self,
        letters: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        states: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Advance each state through its span of `letters` and return sorted span indices, end states and weights."""
        span_ids = np.arange(len(states))
        weights = np.ones(len(states))
        keys = [span_ids[:0]]
        key_weights = [weights[:0]]
        num_states = len(self.may_skip)
        for step in count():
            if not len(span_ids):
                break
            next_states = self.after_match[states, letters[starts[span_ids] + step]]
            match_idx = np.flatnonzero(next_states)
            skip_idx = np.flatnonzero(self.may_skip[states])
            span_ids = np.append(span_ids[match_idx], span_ids[skip_idx])
            states = np.append(next_states[match_idx], states[skip_idx] + 1)
            weights = np.append(weights[match_idx], weights[skip_idx] * LETTER_DECAY)
            # Repeated letters reach the same state by many paths. Merging duplicates only pays off for long words.
            if step >= 8:
                merged_keys, weights = sum_by_key(
                    span_ids * num_states + states, weights
                )
                span_ids, states = np.divmod(merged_keys, num_states)
            is_done = starts[span_ids] + step + 1 == stops[span_ids]
            keys.append(span_ids[is_done] * num_states + states[is_done])
            key_weights.append(weights[is_done])
            span_ids = span_ids[~is_done]
            states = states[~is_done]
            weights = weights[~is_done]
        merged_keys, weights = sum_by_key(
            np.concatenate(keys), np.concatenate(key_weights)
        )
        return *np.divmod(merged_keys, num_states), weights

    def features(
        self, sentences: Sentences
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the nonzero kernel values in sparse COO format: sentence indices, landmark indices and values.

        An occurrence is attributed to the sentence where it begins, and may span later sentences of the same text.
        """
        vocabulary = sentences.vocabulary
        words = sentences.words
        letters = self.symbols[
            np.frombuffer(
                get_utf8_buffers(vocabulary)[0].tobytes().decode().encode("utf-32-le"),
                "<i4",
            )
        ]
        offsets = np.append(0, np.cumsum(pc.utf8_length(vocabulary).to_numpy()))
        has_next = np.diff(sentences.rows[sentences.sentence_of], append=-1) == 0

        # Compute the partial matches that begin in a word only once per vocabulary entry.
        nonempty = np.flatnonzero(np.diff(offsets))
        span_ids, states, weights = self.read_words(
            letters, offsets[nonempty], offsets[nonempty + 1], np.zeros_like(nonempty)
        )
        match_idx = np.flatnonzero(states > MAX_SKIPPED)
        match_offsets = np.searchsorted(
            nonempty[span_ids[match_idx]], np.arange(len(vocabulary) + 1)
        )
        counts = np.diff(match_offsets)[words]
        match_idx = match_idx[concat_ranges(match_offsets[words], counts)]
        start_pos = np.repeat(np.arange(len(words)), counts)
        states = states[match_idx]
        weights = weights[match_idx]

        keys, values, has_advanced = [], [], True
        for num_spaces in count():
            complete = np.flatnonzero((self.landmark_at[states] >= 0) & has_advanced)
            keys.append(
                sentences.sentence_of[start_pos[complete]] * self.size
                + self.landmark_at[states[complete]]
            )
            values.append(weights[complete])
            active = np.flatnonzero(has_next[start_pos + num_spaces])
            if not len(active):
                break
            next_words = words[start_pos[active] + num_spaces + 1]
            span_ids, next_states, factors = self.read_words(
                letters, offsets[next_words], offsets[next_words + 1], states[active]
            )
            active = active[span_ids]
            has_advanced = next_states // (MAX_SKIPPED + 1) != states[active] // (
                MAX_SKIPPED + 1
            )
            start_pos = start_pos[active]
            states = next_states
            weights = weights[active] * factors * SPACE_DECAY
        keys, values = sum_by_key(np.concatenate(keys), np.concatenate(values))
        return *np.divmod(keys, max(self.size, 1)), values
