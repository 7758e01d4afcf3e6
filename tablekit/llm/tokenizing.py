"""Token ids of whole texts with a vocabulary file of the ``tokenizers`` library.

Encoding word by word and remembering each word's ids is several times faster
than encoding texts, and gives the same ids: both kinds of vocabulary split at
white space before they merge anything.  They also split between letters and
the punctuation behind them, so words of plain letters are remembered without
their punctuation, once for all its variants.
"""

from __future__ import annotations

import os
import re
from array import array
from codecs import charmap_decode
from collections.abc import Iterable

from tokenizers import Tokenizer

# Letters of ASCII and Latin-1 that no normalisation changes; runs of them are written so that most steps take a whole stretch of ASCII.
_ANY_CASE = rb"(?:[A-Za-z]++|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])(?:\xc3[\x80-\x96\x98-\xb6\xb8-\xbf]|[A-Za-z]++)*+"
_LOWER_CASE = rb"(?:[a-z]++|\xc3[\x9f-\xb6\xb8-\xbf])(?:\xc3[\x9f-\xb6\xb8-\xbf]|[a-z]++)*+"
# ASCII punctuation without the apostrophe, behind which endings may begin.
_MARKS = rb"[!-&(-/:-@\[-`{-~]"
# A word of letters with marks alone behind it, such marks, or else all up to the next white space.
_PIECES = rb"%s(?=[ \t-\r]|%s*+(?:[ \t-\r]|\Z))|%s++(?=[ \t-\r]|\Z)|"
_REST, _REST_WITH_SPACE = rb"[^ \t-\r]+", rb"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+"
# Other white space could join the ASCII white space beside it, so such texts are encoded as a whole.
_ODD_SPACE = re.compile("[\x1c-\x1f\x85\xa0\u1680\u180e\u2000-\u200b\u2028\u2029\u202f\u205f\u2060\u3000\ufeff]")
# The characters that stand for the 256 bytes in byte-level vocabularies: printable Latin-1 for itself, the rest from U+0100 on.
_PRINTED = {*range(33, 127), *range(161, 173), *range(174, 256)}
_SHOWN = "".join(chr(b if b in _PRINTED else 256 + sum(x not in _PRINTED for x in range(b))) for b in range(256))
# Words remembered by one worker process.
MEMORY = 500_000
# Text that is split into words at once; the words take many times as much memory.
GROUP_BYTES = 256 << 10


def vocabulary(name: str, folder: str | None = None) -> str:
    """The JSON text of a vocabulary file, read once by the driver and sent to the tasks.

    ``folder`` defaults to the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class Encoder:
    """Encodes texts to bytes of little-endian unsigned 32-bit ids.

    ``keep_space``: whether white space is part of the tokens, as in byte-level
    vocabularies; otherwise it only separates words.
    """

    def __init__(self, model: str, keep_space: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.encode_special_tokens = True
        self.merge = self.tokenizer.model.tokenize
        letters, rest = (b" ?" + _ANY_CASE, _REST_WITH_SPACE) if keep_space else (_LOWER_CASE, _REST)
        self.word = re.compile(letters).fullmatch
        self.split = re.compile(_PIECES % (letters, _MARKS, _MARKS) + rest).findall
        self.fold = bytes if keep_space else bytes.lower
        self.known: dict[bytes, bytes | None] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [array("I", x.ids).tobytes() for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _word_ids(self, word: bytes) -> bytes:
        """Ids of a word of letters alone, which no rule changes or splits, so only the vocabulary's merges are left to do."""
        return array("I", [x.id for x in self.merge(charmap_decode(word, "strict", _SHOWN)[0])]).tobytes()

    def _learn(self, pieces: Iterable[bytes]) -> None:
        """Remember the ids of new pieces; None for those with other white space."""
        others = []
        for piece in pieces:
            if self.word(piece):
                self.known[piece] = self._word_ids(piece)
            else:
                others.append(piece)
        plain = [piece.decode() for piece in others]
        self.known.update(zip(others, self._ids(plain), strict=True))
        self.known.update((piece, None) for piece, text in zip(others, plain, strict=True) if _ODD_SPACE.search(text))

    def _encode(self, texts: list[bytes]) -> list[bytes]:
        pieces = [self.split(self.fold(text)) for text in texts]
        if len(self.known) > MEMORY:
            self.known.clear()
        self._learn(set().union(*pieces).difference(self.known))
        out = []
        for text, parts in zip(texts, pieces, strict=True):
            try:
                out.append(b"".join(map(self.known.__getitem__, parts)))
            except TypeError:  # a piece with other white space
                out.append(self._ids([text.decode()])[0])
        return out

    def __call__(self, texts: list[bytes | None]) -> list[bytes]:
        """Ids of each text; null counts as empty."""
        out, group, size = [], [], 0
        for text in texts:
            group.append(text or b"")
            size += len(group[-1])
            if size >= GROUP_BYTES:
                out += self._encode(group)
                group, size = [], 0
        return out + self._encode(group)


_encoders: dict[tuple[int, bool], Encoder] = {}


def encoder(model: str, keep_space: bool) -> Encoder:
    """This process's encoder for a vocabulary, made once."""
    key = (hash(model), keep_space)
    if key not in _encoders:
        _encoders[key] = Encoder(model, keep_space)
    return _encoders[key]
