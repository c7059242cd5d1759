"""Token ids of whole texts, encoded word by word."""

from __future__ import annotations

import functools
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words that a Python worker keeps from task to task: some 30 MB.
CACHED_WORDS = 200_000
#: So many new words are encoded in one call.
GROUP = 1000
#: Signs at the end of a word that ends with a letter or digit have ids of their own. In lower
#: case, U+0130 ends with an accent, which goes with the signs.
SIGNS_AFTER_WORD = r"([^\PL\x{130}]|\pN)([,.;:!?]+)( |$)"
#: Stands between words that are encoded in one call; texts hardly ever hold it.
SEPARATOR = "\x01"


def plain(word: str) -> bool:
    """Whether a word has only letters that no tokenizer splits or combines (up to U+012F)."""
    return word.isalpha() and (word.isascii() or max(word) < "\u0130")


class WordEncoder(dict):
    """Encodes texts with a tokenizer that drops case and white space and whose tokens
    never span white space, nor a letter and a sign.

    Each word is encoded once and its ids are kept as little-endian unsigned
    32-bit integers, so a text's ids are those of its words joined together.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer, normalizers

        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.normalizer, self.unchanged = self.tokenizer.normalizer, normalizers.Sequence([])
        self.separator = self.tokenizer.encode(SEPARATOR, add_special_tokens=False).ids
        vocabulary, suffix = self.tokenizer.get_vocab(), self.tokenizer.model.end_of_word_suffix
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[number for token, number in vocabulary.items() if suffix and token.endswith(suffix)]] = True

    def encode(self, texts: pa.Array) -> list[bytes]:
        texts = pc.replace_substring(pc.ascii_lower(texts), "\n", " ")
        split = pc.split_pattern(pc.replace_substring_regex(texts, SIGNS_AFTER_WORD, r"\1 \2\3"), " ")
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()  # to_pylist takes ten times as long
        if len(self) > CACHED_WORDS:
            self.clear()
        new = [word for word in words if word not in self]
        if self.normalizer is not None:
            self.tokenizer.normalizer = self.unchanged  # lower-case ASCII letters need no change
        self.learn_plain([word for word in new if word.isascii() and word.isalpha()])
        if self.normalizer is not None:
            self.tokenizer.normalizer = self.normalizer
        new = [word for word in new if word not in self]
        self.learn_plain([word for word in new if plain(word)])
        self.learn_apart([word for word in new if word not in self])
        ids = pa.array(map(self.__getitem__, words), pa.large_binary(), size=len(words)).take(coded.indices)
        _, ends, joined = ids.buffers()
        words_before = np.r_[0, np.cumsum(pc.list_value_length(split).to_numpy())]
        bounds = np.frombuffer(ends, np.int64)[words_before].tolist() if len(ids) else []
        return [joined[low:high].to_pybytes() for low, high in zip(bounds, bounds[1:], strict=False)]

    def learn_plain(self, words: list[str]) -> None:
        """Add plain words, many to a call; the ids that end a word tell them apart."""
        groups = [words[low:low + GROUP] for low in range(0, len(words), GROUP)]
        for group, encoding in zip(groups, self.tokenizer.encode_batch_fast(
                list(map(" ".join, groups)), add_special_tokens=False), strict=True):
            ids = np.array(encoding.ids, "<u4")
            bounds = [0, *(4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()]
            if len(bounds) != len(group) + 1:  # a tokenizer without ids of that kind
                self.learn_alone(group)
                continue
            joined = ids.tobytes()
            for word, low, high in zip(group, bounds, bounds[1:], strict=False):
                self[word] = joined[low:high]

    def learn_apart(self, words: list[str]) -> None:
        """Add words of any kind, many to a call, with a separator between them."""
        groups = [words[low:low + GROUP] for low in range(0, len(words), GROUP)]
        for group, encoding in zip(groups, self.tokenizer.encode_batch_fast(
                list(map(f" {SEPARATOR} ".join, groups)), add_special_tokens=False), strict=True):
            ids = np.array(encoding.ids, "<u4")
            ends = np.flatnonzero(ids == self.separator[0]) if len(self.separator) == 1 else []
            if len(ends) != len(group) - 1:  # a word holds the separator, or it has no id of its own
                self.learn_alone(group)
                continue
            joined, low = ids.tobytes(), 0
            for word, end in zip(group, [*(4 * ends).tolist(), len(joined)], strict=True):
                self[word] = joined[low:end]
                low = end + 4

    def learn_alone(self, words: list[str]) -> None:
        for word, encoding in zip(words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False), strict=True):
            self[word] = np.array(encoding.ids, "<u4").tobytes()


@functools.lru_cache(maxsize=2)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder per Python worker and tokenizer, kept from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(tokenizer_file)


def default_tokenizer() -> str:
    """The word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
