"""Token ids of texts by a tokenizer file, quick for texts with recurring words."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

# Words kept with their ids in each Python worker before it starts afresh.
MOST_WORDS = 250_000
# White space that a tokenizer may take as one.
RUNS = re.compile(r"\s\s(?:\s|\Z)")
# Words encoded in one string.
RUN = 200
# Characters of texts whose words are looked up together.
TOGETHER = 1 << 20
# Signs that are encoded apart from a letter before them.
SIGNS = frozenset(",.;:!?")


class Encoder:
    """Texts to ids (little-endian unsigned 32-bit), as the tokenizer encodes them whole.

    Both byte-level tokenizers, which join a space to the word after it, and those that
    drop white space never merge across the gap before a word. So each distinct word is
    encoded once, and a text is put together from its words. Texts in which that doesn't
    hold (longer runs of white space, special tokens written out) are encoded whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self.joins = ids("a b") != ids("a") + ids("b")
        specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        mark = re.match(r"[^\w\s]*", os.path.commonprefix(specials))[0] if specials else None
        self.marks = ["\0"] * self.joins + [mark] * bool(specials)
        # ids that start a word with its space, or end a run of letters
        vocab = self.tokenizer.get_vocab()
        self.bounds = np.zeros(max(vocab.values()) + 1, bool)
        if self.joins:
            space = self.tokenizer.id_to_token(ids(" ")[0])
            self.bounds[[i for t, i in vocab.items() if t.startswith(space)]] = True
        elif end := getattr(self.tokenizer.model, "end_of_word_suffix", None):
            self.bounds[[i for t, i in vocab.items() if t.endswith(end)]] = True
        self.known: dict[str, bytes] = {}

    def encoded(self, texts: list[str]) -> Iterator[np.ndarray]:
        for made in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False):
            yield np.array(made.ids, "<u4")

    def learn(self, new: set[str]) -> None:
        """Add the ids of words; a sign at a word's end is encoded apart, so the rest is shared."""
        # letters up to ÿ stay single letters in lower case
        cut = {w: (w[:-1], w[-1]) for w in new if w[-1:] in SIGNS and w[-2:-1].isalpha() and w[-2] <= "ÿ"}
        rest = {part for parts in cut.values() for part in parts}.union(new.difference(cut)).difference(self.known)
        # runs of words of letters are encoded at once and cut where words start or end
        rows = [w for w in rest if (w[:1] == " " and w[1:].isalpha() if self.joins else w.isalpha())]
        runs = [rows[k : k + RUN] for k in range(0, len(rows), RUN)]
        for run, ids in zip(runs, self.encoded([("" if self.joins else " ").join(r) for r in runs])):
            at = np.flatnonzero(self.bounds[ids])
            if len(at) == len(run):
                ends = 4 * (np.append(at[1:], len(ids)) if self.joins else at + 1)
                packed, start = ids.tobytes(), 0
                for word, end in zip(run, ends.tolist()):
                    self.known[word] = packed[start:end]
                    start = end
        rows = [w for w in rest if w not in self.known]
        self.known.update(zip(rows, (ids.tobytes() for ids in self.encoded(rows))))
        self.known.update((w, self.known[a] + self.known[b]) for w, (a, b) in cut.items())

    def words(self, text: str) -> list[str] | None:
        """The parts of a text that are encoded apart, or none if it must be encoded whole."""
        if any(m in text for m in self.marks) or self.joins and RUNS.search(text):
            return None
        if self.joins:
            return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")
        return text.replace("\n", " ").split(" ")

    def joined(self, texts: list[str]) -> Iterator[bytes]:
        rows = [self.words(text) for text in texts]
        met = set().union(*(r for r in rows if r))
        new = met.difference(self.known)
        if len(self.known) + len(new) > MOST_WORDS:
            self.known.clear()
            new = met
        self.learn(new)
        for text, row in zip(texts, rows):
            yield next(self.encoded([text])).tobytes() if row is None else b"".join(map(self.known.__getitem__, row))

    def __call__(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text; a null text has none."""
        held, size = [], 0
        for text in texts:
            held.append(text or "")
            size += len(held[-1])
            if size >= TOGETHER:
                yield from self.joined(held)
                held, size = [], 0
        yield from self.joined(held)


@lru_cache(1)
def encoder(path: str) -> Encoder:
    """The worker's encoder, which keeps its words from task to task."""
    return Encoder(path)
