"""The main text of web pages: a recurrent network labels every block of a page.

A page is a sequence of text blocks. Each is described by hashed vectors of its tag path
(tags, classes and ids of all elements around it) and of its words. A bidirectional LSTM
reads the whole sequence both ways, so each label depends on the entire page.
"""

from __future__ import annotations

import html
import re
import zlib
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATH_CELLS, WORD_CELLS = 192, 32
INPUTS = PATH_CELLS + WORD_CELLS + 3
HIDDEN = 16
# Pages whose texts the training layouts are filled with: a sample by hash of the page.
MOST_PAGES = 400
STEPS, BATCH = 500, 32

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup "
    "time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SPACE = re.compile(r"\s+")

Block = tuple[str, tuple[str, ...], int]  # text, tag path, characters within links


# Comments; elements that go with their content, of which only scripts and the like run to the
# page's end if they aren't closed; tags (quoted values may hold ">", other quotes mean nothing); declarations.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|textarea|title)\b(?:[^>]*/>|[^>]*>.*?(?:</(?P=raw)\s*>|\Z))"
    r"|<(?P<left>noscript|template|iframe|svg|select|button)\b(?:[^>]*/>|[^>]*>(?:(?:(?!<(?P=left)\b).)*?</(?P=left)\s*>)?)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^>"'=]++|=\s*+(?:"[^"]*"|'[^']*')|[="'])*+)(?:>|\Z)|<[!?/][^>]*>""",
    re.S | re.I,
)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
SIBLINGS = frozenset("p li tr td th dt dd option".split())


@lru_cache(1 << 14)
def names_of(tag: str, rest: str) -> tuple[str, ...]:
    """A tag's name and the words of its class, id and role; none for tags that only style text."""
    if tag in INLINE:
        return ()
    named = re.sub(r"([a-z])([A-Z])", r"\1 \2", " ".join(NAMED.findall(rest))).lower()
    return (tag, *("." + w for w in re.findall(r"[a-z]+", named)))


def blocks_of(page: str | None) -> list[Block]:
    """Splits a page at every tag that isn't inline; never fails on bad markup."""
    page = page or ""
    path: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    blocks: list[Block] = []
    at = linked = 0

    def end_block() -> None:
        nonlocal parts, linked
        if parts and (text := SPACE.sub(" ", html.unescape("".join(parts))).strip()):
            blocks.append((text, tuple(w for _, words in path for w in words), linked))
        parts, linked = [], 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(text)
            linked += len(text) * any(tag == "a" for tag, _ in path)

    for m in MARKUP.finditer(page):
        add(page[at : m.start()])
        at, tag = m.end(), (m["tag"] or "").lower()
        if m["raw"] or m["left"] or (tag and tag not in INLINE):
            end_block()
        if not tag or tag in VOID:
            continue
        if not m["end"]:
            if tag in SIBLINGS and path and path[-1][0] == tag:
                path.pop()
            if not m["rest"].endswith("/"):
                path.append((tag, names_of(tag, m["rest"])))
        else:
            opened = next((k for k in range(len(path) - 1, -1, -1) if path[k][0] == tag), None)
            if opened is not None:
                del path[opened:]
    add(page[at:])
    end_block()
    return blocks


@lru_cache(1 << 14)
def path_cells(path: tuple[str, ...]) -> np.ndarray:
    held = np.zeros(PATH_CELLS, np.float32)
    held[[zlib.crc32(name.encode()) % PATH_CELLS for name in path]] = 1
    return held


def word_counts(texts: list[str]) -> np.ndarray:
    """Words of each text per hashed cell; a word's hash takes its length, first and last characters."""
    b = np.frombuffer(("\n" + "\n".join(texts) + "\n").encode(errors="replace"), np.uint8)
    gaps = np.flatnonzero((b == 32) | (b == 10))
    text = np.cumsum(b[gaps[:-1]] == 10) - 1
    first, last = gaps[:-1] + 1, gaps[1:] - 1
    key = (b[first].astype(np.int64) * 31 + b[last]) * 31 + (last - first)
    return np.bincount(text * WORD_CELLS + key % WORD_CELLS, minlength=len(texts) * WORD_CELLS).reshape(-1, WORD_CELLS)


def features(pages: list[list[Block]]) -> list[np.ndarray]:
    """For each page one row per block."""
    blocks = [b for page in pages for b in page]
    if not blocks:
        return [np.zeros((0, INPUTS), np.float32) for _ in pages]
    words = word_counts([b[0] for b in blocks])
    x = np.empty((len(blocks), INPUTS), np.float32)
    for row, b in zip(x, blocks):
        row[:PATH_CELLS] = path_cells(b[1])
    x[:, PATH_CELLS:-3] = words / np.linalg.norm(words, axis=1, keepdims=True) / 4
    x[:, -3] = np.log1p(words.sum(axis=1)) / 5
    x[:, -2] = [min(1, b[2] / len(b[0])) for b in blocks]
    x[:, -1] = 1
    return np.split(x, np.cumsum([len(page) for page in pages])[:-1])


class Labeller:
    """A bidirectional LSTM with one logistic output per block."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        n = INPUTS + HIDDEN
        self.w = [rng.normal(0, n**-0.5, (n, 4 * HIDDEN)).astype(np.float32) for _ in range(2)]
        for w in self.w:
            w[:PATH_CELLS] = 0  # names that training never meets stay without effect
        self.w += [rng.normal(0, 0.2, (2 * HIDDEN, 1)).astype(np.float32), np.zeros(1, np.float32)]

    def states(self, x: np.ndarray, mask: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, list]:
        """Hidden states over time of a batch (time, page, input); padding keeps the state."""
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        inner, out, steps = x @ w[:INPUTS], np.empty((*x.shape[:2], HIDDEN), np.float32), []
        for t in range(len(x)):
            z = inner[t] + h @ w[INPUTS:]
            gates = 1 / (1 + np.exp(-z[:, : 3 * HIDDEN]))
            i, f, o = np.split(gates, 3, axis=1)
            g, m = np.tanh(z[:, 3 * HIDDEN :]), mask[t][:, None]
            new = f * c + i * g
            steps.append((h, c, i, f, o, g, new, m))
            c = m * new + (1 - m) * c
            h = m * o * np.tanh(new) + (1 - m) * h
            out[t] = h
        return out, steps

    def logits(self, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, tuple]:
        ahead, a = self.states(x, mask, self.w[0])
        back, b = self.states(x[::-1], mask[::-1], self.w[1])
        both = np.concatenate([ahead, back[::-1]], axis=2)
        return (both @ self.w[2])[..., 0] + self.w[3], (both, a, b)

    def gradients(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        z, (both, ahead, back) = self.logits(x, mask)
        d = ((1 / (1 + np.exp(-z)) - y) * mask / mask.sum())[..., None].astype(np.float32)
        d_both = d @ self.w[2].T
        out = []
        for k, (inputs, steps, d_h) in enumerate(((x, ahead, d_both[..., :HIDDEN]), (x[::-1], back, d_both[::-1, :, HIDDEN:]))):
            w, d_w = self.w[k], np.zeros_like(self.w[k])
            dh = dc = np.zeros((x.shape[1], HIDDEN), np.float32)
            for t in reversed(range(len(x))):
                h, c, i, f, o, g, new, m = steps[t]
                dh = dh + d_h[t]
                th = np.tanh(new)
                inner = m * (dc + dh * o * (1 - th**2))
                d_z = np.concatenate([inner * g * i * (1 - i), inner * c * f * (1 - f), m * dh * th * o * (1 - o), inner * i * (1 - g**2)], axis=1)
                d_w[:INPUTS] += inputs[t].T @ d_z
                d_w[INPUTS:] += h.T @ d_z
                dh, dc = d_z @ w[INPUTS:].T + (1 - m) * dh, inner * f + (1 - m) * dc
            out.append(d_w)
        return [*out, np.tensordot(both, d, ([0, 1], [0, 1])), d.sum((0, 1))]

    def fit(self, pages: list[tuple[np.ndarray, np.ndarray]], seed: int = 11) -> "Labeller":
        """Adam over random batches of (features, labels)."""
        rng, m, v = np.random.default_rng(seed), [0.0] * 4, [0.0] * 4
        for step in range(1, STEPS + 1):
            own = [pages[k] for k in rng.integers(0, len(pages), BATCH)]
            x, mask = padded([p[0] for p in own])
            y = padded([p[1][:, None] for p in own])[0][..., 0]
            for k, g in enumerate(self.gradients(x, mask, y)):
                m[k], v[k] = 0.9 * m[k] + 0.1 * g, 0.99 * v[k] + 0.01 * g**2
                self.w[k] = (self.w[k] - 0.01 * m[k] / (1 - 0.9**step) / (np.sqrt(v[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
        return self

    def labels(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Whether each block of each page is main text."""
        out: list[np.ndarray] = [np.zeros(len(p), bool) for p in pages]
        order = sorted((k for k in range(len(pages)) if len(pages[k])), key=lambda k: len(pages[k]))
        while order:
            n = max(1, min(256, 20_000 // len(pages[order[-1]])))
            own, order = order[-n:], order[:-n]
            z = self.logits(*padded([pages[k] for k in own]))[0]
            for j, k in enumerate(own):
                out[k] = z[: len(pages[k]), j] > 0
        return out


def padded(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    x = np.zeros((max(map(len, rows)), len(rows), rows[0].shape[1]), np.float32)
    mask = np.zeros(x.shape[:2], np.float32)
    for k, r in enumerate(rows):
        x[: len(r), k], mask[: len(r), k] = r, 1
    return x, mask


# Elements around each part of a page, as sites commonly write them. An article's may stand
# inside any of the frames; the other parts are drawn around, within and after it.
FRAMES = ('<div id="page">', '<div class="container">', '<div class="wrapper row">', "<main>", '<div id="content">', "")
ARTICLES = (
    "<article>", "<article>", '<article class="post">', '<div class="article-body">', '<div class="post-content">', "<main>",
    '<div class="entry-content">', '<section class="story">', '<div id="main-content">', '<div class="text">', '<div class="content">',
)
OTHERS = {
    "menu": ("<nav>", '<nav class="menu">', '<ul class="nav">', '<div class="navbar">', '<div id="menu">', '<div class="breadcrumb">', '<div class="pagination">'),
    "header": ("<header>", '<div class="header">', '<div id="masthead">', '<div class="site-title">', '<div class="topbar">'),
    "footer": ("<footer>", '<div class="footer">', '<div id="footer">', '<div class="copyright">', '<footer class="site-footer">'),
    "sidebar": ("<aside>", '<aside class="sidebar">', '<div class="sidebar">', '<div class="widget">', '<div class="related">', '<section class="recommended">', '<div class="share social">'),
    "notice": ('<div class="cookie-banner">', '<div class="notice">', '<div id="consent">', '<div class="newsletter subscribe">', '<div class="alert">', '<div class="popup modal">', '<div role="dialog">'),
    "advert": ('<div class="ad">', '<div class="ads">', '<div class="advert">', '<div id="banner">', '<div class="sponsored promo">', '<aside class="advertisement">'),
    "form": ("<form>", '<form class="search">', '<form id="login">', '<form class="contact">'),
    "comments": ('<div id="comments">', '<section class="comments">', '<div class="comment-list">', '<ol class="commentlist">', '<div id="disqus thread">', '<div class="replies">', '<section id="responses">', '<div class="comment">'),
}


def layout(texts: list[str], rng: np.random.Generator) -> list[tuple[Block, bool]]:
    """A made-up page of real texts: its blocks, and which are main text."""
    pick = lambda items: items[rng.integers(len(items))]
    close = lambda opening: f"</{re.match(r'<(\w+)', opening)[1]}>" if opening else ""
    mark = "\x01"  # stands in each block of main text and is taken out again

    def paragraphs(n: int, sign: str, short: bool) -> str:
        out = []
        for _ in range(n):
            words = pick(texts).split(" ")
            size = int(rng.integers(1, 12 if short else 120))
            at = int(rng.integers(max(1, len(words) - size)))
            text = html.escape(" ".join(words[at : at + size]))
            tag = pick(("p", "p", "p", "div", "li", "h2", "blockquote", "td", "pre"))
            out.append(f"<{tag}>{sign}{text}</{tag}>" if rng.random() < 0.9 else f"{sign}{text}<br>")
        return "".join(out)

    def other(kind: str) -> str:
        opening = pick(OTHERS[kind])
        if kind == "menu":
            words = pick(texts).split(" ")
            inner = "<ul>" + "".join(f'<li><a href="/">{html.escape(w)}</a></li>' for w in words[: rng.integers(2, 9)]) + "</ul>"
        else:
            inner = paragraphs(int(rng.integers(1, 6 if kind in ("comments", "sidebar") else 3)), "", kind not in ("comments",) and rng.random() < 0.6)
            inner = inner if rng.random() < 0.5 else re.sub("</?(p|li|td|h2|div|pre|blockquote)>", " ", inner)
        return opening + inner + close(opening)

    frame, article = pick(FRAMES), pick(ARTICLES)
    kinds = list(OTHERS)
    before = [other(k) for k in ("menu", "header", "notice", "advert", "form", "sidebar") if rng.random() < 0.45]
    after = [other(k) for k in ("comments", "sidebar", "form", "advert", "menu", "notice", "footer") if rng.random() < 0.45]
    rng.shuffle(before)
    title = f"<h1>{mark}{html.escape(' '.join(pick(texts).split(' ')[:9]))}</h1>" if rng.random() < 0.8 else ""
    body = [paragraphs(int(rng.integers(1, 9)), mark, rng.random() < 0.2)]
    if rng.random() < 0.3:
        body += [other(pick(kinds)), paragraphs(int(rng.integers(1, 5)), mark, False)]
    if rng.random() < 0.2:
        body.append(other("comments"))
    page = "".join([*before[: len(before) // 2], frame, *before[len(before) // 2 :], article, title, *body, close(article), *after[:3], close(frame), *after[3:]])
    page = f"<html><body>{page}</body></html>" if rng.random() < 0.7 else page
    return [((text.replace(mark, ""), path, linked), mark in text) for text, path, linked in blocks_of(page) if text.strip(mark)]


def train(pages: list[str]) -> Labeller:
    """A labeller trained on made-up layouts filled with the texts of these pages."""
    texts = [t for p in pages for t, _, _ in blocks_of(p)] or ["text"]
    rng = np.random.default_rng(3)
    made = [page for _ in range(1500) if (page := layout(texts, rng))]
    return Labeller().fit(list(zip(features([[b for b, _ in page] for page in made]), [np.array([y for _, y in page], np.float32) for page in made])))


def main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with ``text``: the blocks labelled main text, joined by single spaces in page
    order, white space within them collapsed and character references decoded.

    A page that is null, empty or without text has an empty text. Every row is labelled for
    itself, whatever its other columns hold; a column named ``text`` is overwritten.
    """
    sample = pages.select(F.col(html_col).cast("string").alias("html")).where("html is not null").distinct()
    sample = sample.orderBy(F.xxhash64("html"), "html").limit(MOST_PAGES)
    model = pages.sparkSession.sparkContext.broadcast(train([r.html for r in sample.collect()]))

    @F.pandas_udf("string")
    def labelled(column: pd.Series) -> pd.Series:
        out = []
        for at in range(0, len(column), 500):
            split = [blocks_of(p) for p in column.iloc[at : at + 500]]
            kept = model.value.labels(features(split))
            out += [" ".join(b[0] for b, k in zip(blocks, keep) if k) for blocks, keep in zip(split, kept)]
        return pd.Series(out, dtype="object")

    return pages.drop("text").withColumn("text", labelled(F.col(html_col).cast("string")))
