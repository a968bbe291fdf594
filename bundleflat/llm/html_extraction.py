"""The main text of web pages, found by a recurrent network that labels every block of a page.

A page is cut into its leaf blocks: runs of text between block-level tags.  Each block is
described by hashed vectors of its tag path (tags, classes and ids from the root down) and of its
words, and a bidirectional LSTM reads the blocks in page order, so that a block's label takes in
the whole page.  The text of the blocks labelled as main text is the result.

The network is trained on pages laid out by ``sample_page``: common page furniture and articles in
varying markup, filled with text from the pages at hand.
"""

from __future__ import annotations

import html
import random
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATH_SIZE, WORD_SIZE, HIDDEN = 512, 16, 16
TRAINING_PAGES, TEXT_PAGES = 2_000, 200
# Characters of text, not of markup, that each of those pages supplies at most.
TEXT_CHARS = 20_000
EPOCHS, BATCH, RATE = 6, 25, 0.01
BLOCKS_AT_ONCE = 1 << 14  # labelled together, padding included, but for single pages with more

# Quotes open a value only directly after its equals sign; elsewhere they are characters like any other.
VALUE = r"""=\s*(?:"[^"]*"|'[^']*'|[^\s"'>][^\s>]*)?"""
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|{VALUE})*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?][^>]*>",
    re.DOTALL,
)
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
# Elements without content, those whose content is no markup, and those that do not end a block.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style noscript template iframe svg".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
# Elements that an opening tag of the same kind ends, as authors leave out the closing tag.
SIBLINGS = {name: group for group in ({"p"}, {"li"}, {"dt", "dd"}, {"option"}, {"tr"}, {"td", "th"}) for name in group}
CONTAINERS = frozenset("html body div section article main aside nav header footer form ul ol dl table td th li".split())


def leaf_blocks(page: str | None) -> list[tuple[tuple[str, ...], str, float]]:
    """``(tag path, text, share of link text)`` of every non-empty block, in page order.

    Character references are decoded and white space inside a block becomes one space.
    """
    page = page or ""
    blocks: list[tuple[tuple[str, ...], str, float]] = []
    path: list[tuple[str, str]] = []
    held: list[str] = []
    linked, links = 0, 0  # characters inside links in this block; open links

    def close() -> None:
        nonlocal linked
        if held:
            text = " ".join(html.unescape("".join(held)).split())
            if text:
                around = tuple(names for tag, names in path if tag not in INLINE)
                blocks.append((around, text, min(1.0, linked / len(text))))
            held.clear()
        linked = 0

    def say(text: str) -> None:
        nonlocal linked
        if text:
            held.append(text)
            linked += len(text) if links else 0

    at = 0
    while True:
        found = MARKUP.search(page, at)
        say(page[at : found.start()] if found else page[at:])
        if not found:
            break
        at = found.end()
        closing, tag, attributes = found.group(1, 2, 3) if found[2] else found.group(4, 5, 6)
        if not tag:
            continue
        tag = tag.lower()
        if tag not in INLINE:
            close()
        if closing:
            for k in range(len(path) - 1, -1, -1):
                if path[k][0] == tag:
                    links -= sum(name == "a" for name, _ in path[k:])
                    del path[k:]
                    break
                if tag not in CONTAINERS and path[k][0] in CONTAINERS:
                    break  # a stray closing tag must not end what stands around it
        elif tag in RAW:
            end = re.compile(rf"</{tag}\b[^>]*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID and not attributes.endswith("/"):
            for k in range(len(path) - 1, -1, -1):
                if path[k][0] in SIBLINGS.get(tag, ()):
                    links -= sum(name == "a" for name, _ in path[k:])
                    del path[k:]
                    break
                if path[k][0] in CONTAINERS:
                    break
            named = " ".join(a or b or c for a, b, c in NAMES.findall(attributes)) if attributes else ""
            path.append((tag, f"{tag} {named}".lower()))
            links += tag == "a"
    close()
    return blocks


@lru_cache(1 << 14)
def path_vector(path: tuple[str, ...]) -> np.ndarray:
    """Which hashed tags and names stand on the path, the innermost element marked apart."""
    vector = np.zeros(PATH_SIZE, np.float32)
    for names in path:
        tag, *words = re.findall(r"[a-z]+[0-9]?", names) or [""]
        for word in [f"<{tag}>", *words]:
            vector[crc32(word.encode()) % PATH_SIZE] = 1
    if path:
        vector[crc32(f"leaf {path[-1].split()[0]}".encode()) % PATH_SIZE] = 1
    return vector


def page_vectors(blocks: Sequence[tuple[tuple[str, ...], str, float]]) -> np.ndarray:
    """One row per block: its path, its words, its length and its share of links."""
    out = np.zeros((len(blocks), PATH_SIZE + WORD_SIZE + 4), np.float32)
    for row, (path, text, links) in zip(out, blocks):
        row[:PATH_SIZE] = path_vector(path)
        words = text.lower().encode().split()
        counts = np.bincount(np.fromiter(map(crc32, words), np.int64, len(words)) % WORD_SIZE, minlength=WORD_SIZE)
        row[PATH_SIZE:-4] = counts / len(words)
        row[-4:] = min(len(words), 200) / 100, np.log1p(len(words)) / 4, links, text[-1] in ".!?"
    return out


class BlockLabeller:
    """A bidirectional LSTM with one output per block."""

    def __init__(self, seed: int = 3) -> None:
        rng = np.random.default_rng(seed)
        size = PATH_SIZE + WORD_SIZE + 4
        self.weights = {}
        for way in ("forward", "backward"):
            bias = np.zeros(4 * HIDDEN)
            bias[HIDDEN : 2 * HIDDEN] = 1  # remember at first
            self.weights |= {
                f"{way} input": rng.normal(0, 0.1, (size, 4 * HIDDEN)),
                f"{way} state": rng.normal(0, 0.1, (HIDDEN, 4 * HIDDEN)),
                f"{way} bias": bias,
            }
        self.weights |= {"output": rng.normal(0, 0.1, 2 * HIDDEN), "output bias": np.zeros(1)}
        self.weights = {name: w.astype(np.float32) for name, w in self.weights.items()}

    def _read(self, x: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """Hidden states for ``x`` (time, page, feature), and what the backward pass needs."""
        return self._run(x @ self.weights[f"{way} input"], way)

    def _run(self, given: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """The same for what the features of each block have already become at the gates."""
        steps, pages, _ = given.shape
        given = given + self.weights[f"{way} bias"]
        h = c = np.zeros((pages, HIDDEN), np.float32)
        states, kept = np.empty((steps, pages, HIDDEN), np.float32), []
        for t in range(steps):
            z = given[t] + h @ self.weights[f"{way} state"]
            gates = 1 / (1 + np.exp(-z[:, : 3 * HIDDEN]))  # write, keep, show
            write, keep, show = gates[:, :HIDDEN], gates[:, HIDDEN : 2 * HIDDEN], gates[:, 2 * HIDDEN :]
            new = np.tanh(z[:, 3 * HIDDEN :])
            before, c_before = h, c
            c = keep * c + write * new
            shown = np.tanh(c)
            h = states[t] = show * shown
            kept.append((before, c_before, write, keep, show, new, shown))
        return states, kept

    def _learn(self, x: np.ndarray, way: str, kept: list, error: np.ndarray, change: dict[str, np.ndarray]) -> None:
        """Add to ``change`` what ``error`` in the hidden states asks of this direction's weights."""
        dz = np.empty((len(x), x.shape[1], 4 * HIDDEN), np.float32)
        dh = dc = np.zeros((x.shape[1], HIDDEN), np.float32)
        for t in range(len(x) - 1, -1, -1):
            before, c_before, write, keep, show, new, shown = kept[t]
            dh = dh + error[t]
            dc = dc + dh * show * (1 - shown**2)
            dz[t] = np.hstack(
                [dc * new * write * (1 - write), dc * c_before * keep * (1 - keep), dh * shown * show * (1 - show), dc * write * (1 - new**2)]
            )
            change[f"{way} state"] += before.T @ dz[t]
            dh, dc = dz[t] @ self.weights[f"{way} state"].T, dc * keep
        change[f"{way} input"] += np.einsum("tpi,tpo->io", x, dz, optimize=True)
        change[f"{way} bias"] += dz.sum(axis=(0, 1))

    @staticmethod
    def _batch(pages: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Pages side by side, padded at the end, and the places that turn each one around."""
        steps = max(map(len, pages))
        x = np.zeros((steps, len(pages), pages[0].shape[1]), np.float32)
        turned = np.tile(np.arange(steps)[:, None], len(pages))
        for k, page in enumerate(pages):
            x[: len(page), k] = page
            turned[: len(page), k] = np.arange(len(page))[::-1]
        return x, turned

    def gates(self, blocks: Sequence[tuple[tuple[str, ...], str, float]], part: int = 2048) -> np.ndarray:
        """What the blocks' features become at the gates of both directions; few features are held at once."""
        both = np.hstack([self.weights["forward input"], self.weights["backward input"]])
        return np.concatenate([page_vectors(blocks[k : k + part]) @ both for k in range(0, len(blocks), part)])

    def labels(self, pages: Sequence[np.ndarray]) -> list[np.ndarray]:
        """For each page, given by its ``gates``, which blocks are main text.  Pages must have blocks."""
        x, turned = self._batch(pages)
        column = np.arange(len(pages))
        forward, _ = self._run(x[:, :, : 4 * HIDDEN], "forward")
        backward, _ = self._run(x[turned, column, 4 * HIDDEN :], "backward")
        out = np.concatenate([forward, backward[turned, column]], axis=2) @ self.weights["output"] + self.weights["output bias"]
        return [out[: len(page), k] > 0 for k, page in enumerate(pages)]

    def train(self, pages: Sequence[np.ndarray], main: Sequence[np.ndarray], seed: int = 3) -> None:
        rng = np.random.default_rng(seed)
        first = {name: np.zeros_like(w) for name, w in self.weights.items()}
        second = {name: np.zeros_like(w) for name, w in self.weights.items()}
        step = 0
        for epoch in range(EPOCHS):
            order = rng.permutation(len(pages))
            for start in range(0, len(order), BATCH):
                chosen = order[start : start + BATCH]
                x, turned = self._batch([pages[k] for k in chosen])
                column = np.arange(len(chosen))
                forward, kept = self._read(x, "forward")
                backward, kept_back = self._read(x[turned, column], "backward")
                states = np.concatenate([forward, backward[turned, column]], axis=2)
                out = states @ self.weights["output"] + self.weights["output bias"]
                error = np.zeros_like(out)
                for k, page in enumerate(chosen):
                    n = len(pages[page])
                    error[:n, k] = 1 / (1 + np.exp(-out[:n, k])) - main[page]
                error /= len(chosen)
                change = {name: np.zeros_like(w) for name, w in self.weights.items()}
                change["output"] += np.einsum("tp,tph->h", error, states)
                change["output bias"] += error.sum()
                back = error[:, :, None] * self.weights["output"]
                self._learn(x, "forward", kept, back[:, :, :HIDDEN], change)
                self._learn(x[turned, column], "backward", kept_back, back[:, :, HIDDEN:][turned, column], change)
                step += 1
                for name, w in self.weights.items():
                    g = np.clip(change[name], -1, 1)
                    first[name] += 0.1 * (g - first[name])
                    second[name] += 0.01 * (g * g - second[name])
                    rate = RATE * (1 - 0.8 * epoch / EPOCHS)
                    w -= rate * (first[name] / (1 - 0.9**step)) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-6)


# Common names in page layouts: what holds the article, and what stands around or inside it.
ARTICLES = ["<article>", "<article class='post'>", "<main>", "<main id='content'>", "<div class='content'>", "<div id='main-content'>",
            "<div class='article-body'>", "<section class='post-content'>", "<div class='entry-content'>", "<div class='story'>"]
MENUS = ["<nav>", "<nav class='menu'>", "<div class='navigation'>", "<ul class='menu'>", "<div id='navbar'>", "<nav class='breadcrumb'>"]
HEADERS = ["<header>", "<div id='header'>", "<div class='site-header'>", "<header class='top'>", "<div class='masthead'>"]
FOOTERS = ["<footer>", "<div id='footer'>", "<footer class='site-footer'>", "<div class='copyright'>"]
SIDEBARS = ["<aside>", "<div class='sidebar'>", "<aside class='related'>", "<div id='sidebar'>", "<div class='widget'>", "<div class='share'>"]
NOTICES = ["<div class='ad'>", "<div class='advert'>", "<div class='ads'>", "<div class='banner'>", "<div class='cookie-notice'>", "<div class='notice'>",
           "<div class='cookie'>", "<div id='consent'>", "<div class='promo'>", "<div class='sponsored'>", "<div class='newsletter'>", "<div class='popup'>"]
FORMS = ["<form>", "<form class='search'>", "<form id='subscribe'>", "<form class='login'>"]
COMMENTS = ["<div class='comments'>", "<section id='comments'>", "<div class='comment'>", "<ol class='comment-list'>", "<div id='disqus'>",
            "<section class='comments'>", "<div class='user-comments'>", "<div class='replies'>"]


def sample_page(rng: random.Random, texts: Sequence[str]) -> tuple[str, list[bool]]:
    """A page in a random common layout, and for each of its blocks whether it is main text."""
    parts: list[str] = []
    main: list[bool] = []

    def text(longest: int) -> str:
        words = rng.choice(texts).split()
        start = rng.randrange(len(words))
        return html.escape(" ".join(words[start : start + rng.randint(1, longest)]) or "x")

    def put(tag: str, said: str, is_main: bool) -> None:
        parts.append(f"<{tag}>{said}</{tag}>")
        main.append(is_main)

    def furniture(kinds: list[str], most: int = 6) -> None:
        opening = rng.choice(kinds)
        tag = re.match(r"<(\w+)", opening)[1]
        parts.append(opening)
        if tag in ("ul", "ol") or kinds is MENUS or rng.random() < 0.3:
            for _ in range(rng.randint(1, most)):
                said = text(4 if kinds is not COMMENTS else 60)
                put("li", f"<a href='/x'>{said}</a>" if rng.random() < 0.7 and kinds is not COMMENTS else said, False)
        elif rng.random() < 0.5:
            parts.append(text(60))
            main.append(False)
        else:
            for _ in range(rng.randint(1, 4)):
                put(rng.choice(["p", "p", "div", "h3", "h2"]), text(80 if kinds is COMMENTS else 40), False)
        parts.append(f"</{tag}>")

    parts.append("<html><head>")
    put("title", text(12), False)
    parts.append("</head><body>")
    for kinds, chance in ((HEADERS, 0.5), (MENUS, 0.8), (NOTICES, 0.6), (FORMS, 0.2), (SIDEBARS, 0.2), (NOTICES, 0.2)):
        if rng.random() < chance:
            furniture(kinds)
    wrapped = rng.random() < 0.4
    parts.append("<div class='wrapper'>" if wrapped else "")
    opening = rng.choice(ARTICLES[:2] if rng.random() < 0.4 else ARTICLES)
    parts.append(opening)
    if rng.random() < 0.8:
        put("h1", text(12), True)
    for _ in range(1 if rng.random() < 0.2 else rng.randint(1, 25)):
        kind = rng.random()
        if kind < 0.03:
            furniture(rng.choice([NOTICES, SIDEBARS, FORMS]), 3)
        elif kind < 0.1:
            put(rng.choice(["h2", "h3"]), text(8), True)
        elif kind < 0.2:
            parts.append("<ul>")
            for _ in range(rng.randint(1, 5)):
                put("li", text(25), True)
            parts.append("</ul>")
        else:
            put(rng.choice(["p", "p", "p", "p", "p", "blockquote", "pre", "td", "div"]), text(rng.choice([3, 20, 150])), True)
    inside = rng.random() < 0.5
    closing = f"</{re.match(r'<(\w+)', opening)[1]}>"
    parts.append("" if inside else closing)
    if rng.random() < 0.5:
        furniture(COMMENTS, 8)
    parts.append(closing if inside else "")
    parts.append("</div>" if wrapped else "")
    for kinds, chance in ((SIDEBARS, 0.4), (NOTICES, 0.2), (FORMS, 0.2), (FOOTERS, 0.9)):
        if rng.random() < chance:
            furniture(kinds)
    return "".join(parts) + "</body></html>", main


def train_labeller(texts: Sequence[str], pages: int = TRAINING_PAGES, seed: int = 3) -> BlockLabeller:
    """Train on generated pages filled from ``texts``, which may be any text of the languages read."""
    rng = random.Random(seed)
    texts = [t for t in texts if t.strip()] or ["text"]
    laid_out = [sample_page(rng, texts) for _ in range(pages)]
    labeller = BlockLabeller()
    labeller.train([page_vectors(leaf_blocks(page)) for page, _ in laid_out], [np.array(main, np.float32) for _, main in laid_out])
    return labeller


def main_texts(labeller: BlockLabeller, pages: Sequence[str | None], at_once: int = 64) -> list[str]:
    """The main text of each page; empty for a page without any."""
    blocks = [leaf_blocks(page) for page in pages]
    out = [""] * len(pages)
    # Pages of like length go together, so that little is padded.
    waiting = sorted((k for k in range(len(pages)) if blocks[k]), key=lambda k: len(blocks[k]))
    while waiting:
        room = min(at_once, max(1, BLOCKS_AT_ONCE // len(blocks[waiting[-1]])))
        chosen, waiting = waiting[-room:], waiting[:-room]
        for k, main in zip(chosen, labeller.labels([labeller.gates(blocks[k]) for k in chosen])):
            out[k] = " ".join(text for (_, text, _), is_main in zip(blocks[k], main) if is_main)
    return out


def texts_within(page: str, chars: int) -> Iterator[str]:
    """The texts of the page's blocks, up to ``chars`` characters in all."""
    for _, text, _ in leaf_blocks(page):
        if chars <= 0:
            return
        yield text[:chars]
        chars -= len(text)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every row of ``pages`` (``page_id, url, html``).

    A null or empty page has an empty text.  The words for training come from at most TEXT_PAGES
    pages, the first TEXT_CHARS characters of the text of each; every page is labelled whole.
    """

    @F.pandas_udf("array<string>")
    def first_texts(htmls: pd.Series) -> pd.Series:
        return pd.Series([list(texts_within(html, TEXT_CHARS)) for html in htmls], dtype=object)

    drawn = pages.where(F.length("html") > 0).select(F.xxhash64("html").alias("h"), "html")
    # Only hashes are compared across the table; the drawn pages' texts alone reach the driver, copies once.
    chosen = [row.h for row in drawn.select("h").distinct().orderBy("h").limit(TEXT_PAGES).collect()]
    found = drawn.where(F.col("h").isin(chosen)).select("h", first_texts("html").alias("texts")).dropDuplicates(["h"])
    texts = [text for row in (sorted(found.collect()) if chosen else []) for text in row.texts]
    shared = pages.sparkSession.sparkContext.broadcast(train_labeller(texts))  # some 100 KB

    @F.pandas_udf("string")
    def main_text(htmls: pd.Series) -> pd.Series:
        return pd.Series(main_texts(shared.value, list(htmls)), dtype=object)

    return pages.select("page_id", "url", main_text("html").alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("bigint")
    )
