"""Token ids of whole texts, with each distinct word encoded once per worker."""

from __future__ import annotations

import functools
import gc
import os
import re
import string

import numpy as np

PUNCTUATION = string.punctuation.encode()
# Latin letters: composed already, and lower-cased one by one.
LAST_LATIN = "\u024f"


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space and case.

    Such a tokenizer never joins characters across white space, so a text's
    ids are those of its words in a row.  Distinct words go to the tokenizer
    many at a time, parted by ``separator``, one of its special tokens.  Words
    of Latin letters, which it keeps whole, go straight to its merges; there
    the suffix that marks the last token of a word parts them.
    Upper-case ASCII letters and closing punctuation are split off first: they
    never change the ids of what stands before them.  The memory for known
    words is emptied when it holds ``max_words``.
    """

    def __init__(self, path: str, separator: str = "<|startoftext|>", max_words: int = 1_200_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.separator, self.separator_id = separator, self.tokenizer.token_to_id(separator)
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile(b"|".join(re.escape(t.encode().lower()) for t in added)).search
        self.letters = Tokenizer(self.tokenizer.model)
        self.letters.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        suffix = self.tokenizer.model.end_of_word_suffix
        self.last = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        self.last[[i for token, i in self.letters.get_vocab().items() if token.endswith(suffix)]] = True
        self.dtype = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        self.max_words = max_words
        self.known: dict[bytes, bytes] = {}
        self.stems: dict[bytes, bytes] = {}

    def _store(self, group: list[bytes], ids: np.ndarray, ends: np.ndarray, gap: int) -> None:
        """Add the pieces of ``group``, whose ids end at ``ends`` with ``gap`` ids between them, to ``stems``."""
        data, width = ids.tobytes(), ids.itemsize
        begins = [0, *((ends[:-1] + gap) * width).tolist()]
        self.stems.update(zip(group, [data[a:b] for a, b in zip(begins, (ends * width).tolist())], strict=True))

    def _encode(self, pieces: list[bytes]) -> None:
        """Add the ids of new pieces to ``stems``."""
        latin, latin_texts, plain = [p for p in pieces if p.isalpha()], [], []
        latin_texts = b" ".join(latin).decode().split()
        for piece in pieces:
            if piece.isalpha():  # ASCII letters only
                continue
            text = piece.decode().lower()
            if text.isalpha() and max(text) <= LAST_LATIN:
                latin.append(piece)
                latin_texts.append(text)
            else:
                plain.append(piece)
        for i in range(0, len(latin), 500):
            found = self.letters.encode_batch_fast([" ".join(latin_texts[i:i + 500])], add_special_tokens=False)
            ids = np.array(found[0].ids, dtype=self.dtype)
            self._store(latin[i:i + 500], ids, np.flatnonzero(self.last[ids]) + 1, 0)
        for i in range(0, len(plain), 500):
            joined = self.separator.join(p.decode() for p in plain[i:i + 500])
            found = self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)
            ids = np.array(found[0].ids, dtype=self.dtype)
            self._store(plain[i:i + 500], ids, np.append(np.flatnonzero(ids == self.separator_id), len(ids)), 1)

    def _learn(self, words: list[bytes]) -> None:
        """Add new words to ``known``; what matters for many words is done to all of them at once."""
        lower = b" ".join(words).lower()
        if self.special(lower):  # a special token's string keeps its case and whatever follows it
            marked = [w for w in words if self.special(w.lower())]
            for word in marked:
                ids = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
                self.known[word] = np.array(ids, dtype=self.dtype).tobytes()
            words = [w for w in words if w not in self.known]
            lower = b" ".join(words).lower()
        wholes = lower.split()
        stems = [s if (s := w.rstrip(PUNCTUATION))[-1:].isalnum() else w for w in wholes]
        tails = [w[len(s):] for w, s in zip(wholes, stems)]
        ids = self.stems
        self._encode([p for p in {*stems, *tails} if p and p not in ids])
        self.known.update(zip(words, [ids[s] + ids[t] if t else ids[s] for s, t in zip(stems, tails)], strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian ids of each text as ``dtype``."""
        if len(self.known) > self.max_words:
            self.known, self.stems = {}, {}
        collecting = gc.isenabled()
        gc.disable()  # millions of new strings hold no cycles, and looking for some takes long
        try:
            split = [t.encode().split() for t in texts]
            known = self.known
            self._learn([w for w in set().union(*split) if w not in known])
            find = known.__getitem__
            return [b"".join(map(find, words)) for words in split]
        finally:
            if collecting:
                gc.enable()


@functools.cache
def word_encoder(path: str) -> WordEncoder:
    """One encoder for all tasks that a Python worker runs."""
    return WordEncoder(path)
