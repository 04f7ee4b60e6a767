"""What a tokenizer makes of texts, looked up word by word."""

from __future__ import annotations

from collections.abc import Iterable
from unicodedata import is_normalized

#: How byte-level vocabularies spell those bytes of letters that have no printable Latin-1 character.
BYTE_UNITS = {byte: 290 + byte - 128 for byte in range(128, 161)} | {173: 323}
#: Marks that never join the letters before them.
MARKS = ".,;:!?*#$%&|)"
#: Letters that libraries turn to lower case in different ways.
UNEVEN = frozenset("\u0130\u03a3")


class WordTable(dict):
    """A value for each word: its token ids, or how many there are.

    For a tokenizer that drops white space and never joins over it, the tokens
    of a text are those of its words in turn; each distinct word is worked out
    once and kept while it is among the last `most_words` to twice as many. If
    case and the marks after a word do not change its tokens, all such forms
    share them, and a word of lower-case letters, which needs no cleaning, goes
    to the vocabulary directly. Any other tokenizer gets whole texts.
    """

    def __init__(self, path: str, most_words: int = 250_000):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.split_units = self.tokenizer.model.tokenize
        self.most_words = most_words
        self.earlier: dict = {}
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self.by_word = ids("a b\nc") == ids("a") + ids("b") + ids("c")
        self.any_case = ids("THE") == ids("the") and ids("the,") == ids("the") + ids(",")

    def of_text(self, text: str):
        """The value of any text."""
        raise NotImplementedError

    def of_units(self, units: str):
        """The value of a word that is spelled in the vocabulary's characters."""
        raise NotImplementedError

    def __missing__(self, word: str):
        found = self.earlier.get(word)
        if found is None:
            plain = self.any_case and word.isascii() and word.isalpha() and word.islower()
            found = self.of_units(word) if plain else self.of_forms(word)
        self[word] = found
        return found

    def of_forms(self, word: str):
        """The value of a word with capitals, marks, accents or other signs."""
        stem = word.rstrip(MARKS)
        if not self.any_case or not stem.isalpha() or not is_normalized("NFC", stem) or not UNEVEN.isdisjoint(stem):
            return self.of_text(word)
        if len(stem) < len(word):
            return self[stem] + self[word[len(stem) :]]
        if stem != stem.lower():
            return self[stem.lower()]
        return self.of_units(word.encode().decode("latin-1").translate(BYTE_UNITS))

    def values_of(self, text: str) -> Iterable:
        """Values of the text's words, in order."""
        if not self.by_word:
            return [self.of_text(text)]
        if len(self) > self.most_words:
            self.earlier = dict(self)
            self.clear()
        return map(self.__getitem__, text.replace("\n", " ").split(" "))
