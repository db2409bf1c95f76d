"""Token ids of whole texts, encoding each distinct word once.

For tokenizers that drop white space, the ids of a text are those of its words, one after the
other.  Most words of a corpus are repeated, so every worker keeps the ids of the words it has
seen and looks them up.
"""

from __future__ import annotations

import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

# Words of these letters alone pass normalisation and splitting unchanged.
PLAIN = re.compile("[a-zß-öø-ÿ]+")
# Such a mark after a plain word is a token of its own.
MARKS = frozenset(".,;:!?")
# Distinct words whose ids are kept at a time; beyond it the store begins anew.
MOST_WORDS = 1_000_000


class WordTokens(dict):
    """Ids of texts under one tokenizer.  Maps every word seen to its number in the store of ids."""

    def __init__(self, tokenizer: str):
        """``tokenizer`` is the tokenizer's definition in JSON."""
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.model = self.tokenizer.model
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        spelled = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.spelling = {c: spelled.pre_tokenize_str(chr(c))[0][0] for c in range(0xDF, 0x100)}
        self.forget()

    def forget(self) -> None:
        """Empty the store."""
        self.clear()
        self.ids, self.ends = array("I"), array("q", [0])

    def __missing__(self, word: str) -> int:
        if PLAIN.fullmatch(word):
            ids = [t.id for t in self.model.tokenize(word if word.isascii() else word.translate(self.spelling))]
        elif word[-1:] in MARKS and PLAIN.fullmatch(word, 0, len(word) - 1):
            stem, mark = self[word[:-1]], self[word[-1]]
            ids = self.ids[self.ends[stem] : self.ends[stem + 1]] + self.ids[self.ends[mark] : self.ends[mark + 1]]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        self.ids.extend(ids)
        self.ends.append(len(self.ids))
        self[word] = n = len(self.ends) - 2
        return n

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` one after the other, and where each text begins, then the end.

        They are the tokenizer's own ids without special tokens; a null text has none.
        """
        if len(self) > MOST_WORDS:
            self.forget()
        texts = pc.fill_null(texts, "")
        # A text that spells out a special token is left to the tokenizer as a whole.
        odd = [False] * len(texts)
        for token in self.special:
            odd = pc.or_(odd, pc.match_substring(texts, token))
        plain = pc.if_else(odd, "", texts)
        # Only ASCII letters change case here, and only ASCII white space parts words.
        words = pc.ascii_split_whitespace(pc.ascii_lower(plain))
        coded = words.flatten().dictionary_encode()
        known = np.fromiter(map(self.__getitem__, coded.dictionary.to_pylist()), np.int64, len(coded.dictionary))
        number = known[coded.indices.to_numpy()]
        bounds = np.frombuffer(self.ends, np.int64).copy()
        sizes = np.diff(bounds)[number]
        ends = np.r_[0, np.cumsum(sizes)]
        places = np.repeat(bounds[number] - ends[:-1], sizes) + np.arange(ends[-1])
        ids = np.array(self.ids, np.uint32)[places]
        starts = ends[np.r_[0, np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False))]]
        for i in np.flatnonzero(odd)[::-1]:
            whole = np.array(self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids, np.uint32)
            ids = np.r_[ids[: starts[i]], whole, ids[starts[i] :]]
            starts[i + 1 :] += len(whole)
        return ids, starts
