"""Main text of web pages, chosen block by block by a recurrent labeller.

A page is read as a sequence of text blocks, each with the path of tags that leads to it.
Inline tags do not end a block; scripts, styles, comments and the page's head have no text.
A bidirectional LSTM in numpy reads the sequence: hashed tags, classes and ids of the path,
hashed words, and a few measures such as the share of linked text. It labels every block
with the whole page in view, so a short paragraph between long ones counts as text and a
short line between menu entries does not.

The model is trained on a bounded sample of pages that mark their article. Their texts are
also put into other layouts, with plain containers, columns and tables instead of telling tags
and with sidebars, notices, forms and reader comments around them, and there the hashed words
trade places, so that it rests neither on one template nor on one vocabulary.

Defined results: a null or empty page has no text. Unclosed and misplaced tags are closed
where the next fitting tag stands; an unclosed script, comment or declaration ends the page.
Reading takes time in proportion to a page's length, whatever its markup. Training needs
pages that mark their article or main part; without any, every block counts as text.
"""

from __future__ import annotations

import html
import random
import re
import zlib
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from expworks.sources.tables import load

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SILENT = frozenset("script style title template noscript svg iframe object canvas".split())
ENDS_ITSELF = frozenset("p li dt dd tr td th option".split())
CONTAINERS = frozenset("article aside body div footer form header main nav ol section table ul".split())

TAGS, WORDS, UNITS = 96, 64, 16  # hashed path entries, hashed words, LSTM units in each direction
FADING = 0.8  # weight of a tag's names against those of the tag inside it
SAMPLE_PAGES, SAMPLE_LENGTH = 300, 50_000  # bounds of the training pages; whole pages are labelled
EPOCHS, BATCH = 10, 32

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/<>]*+)((?:"[^"<]*"|'[^'<]*'|[^"'<>]|["'])*+)>""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


class Place:
    """An open tag with its names, inside another place. Its vector hashes the names of all tags around it."""

    def __init__(self, around: Place | None = None, names: tuple[str, ...] = ()):
        self.around, self.names = around, names
        self.vector = np.zeros(TAGS, np.float32) if around is None else around.vector * FADING
        for name in names:
            self.vector[_bucket(name, TAGS)] += 1

    def all_names(self) -> set[str]:
        found, place = set(), self
        while place:
            found.update(place.names)
            place = place.around
        return found


@dataclass
class Block:
    """A run of text between block tags, the place it stands in, and how much of it is linked."""

    place: Place
    raw: list[str] = field(default_factory=list)
    linked: int = 0

    @property
    def text(self) -> str:
        return " ".join(html.unescape("".join(self.raw)).split())


def blocks(page: str | None) -> list[Block]:
    """The page's blocks that have text, in order."""
    page, at, found = page or "", 0, []
    # Open tags with their places, and where each name and the containers stand among them.
    stack: list[tuple[str, Place]] = []
    standing: dict[str, list[int]] = {"": []}
    outside = Place()
    block, links = Block(outside), 0

    def end_block() -> Block:
        if block.raw and not "".join(block.raw).isspace():
            found.append(block)
        return Block(stack[-1][1] if stack else outside)

    def close(depth: int) -> None:
        while len(stack) > depth:
            name = stack.pop()[0]
            standing[name].pop()
            if name in CONTAINERS:
                standing[""].pop()

    while at < len(page):
        tag = _MARKUP.search(page, at)
        text = page[at:tag.start() if tag else len(page)]
        if text:
            block.raw.append(text)
            block.linked += len(text) * (links > 0)
        if not tag:
            break
        at, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        if name in SILENT and not tag[1]:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name in INLINE:
            links = max(0, links + (-1 if tag[1] else 1)) if name == "a" else links
        elif name in VOID:
            if name in ("br", "hr"):
                block.raw.append(" ")
        else:
            own = standing.setdefault(name, [])
            if tag[1]:
                if own:
                    close(own[-1])
            else:
                if name in ENDS_ITSELF and own and own[-1] > (standing[""] or [-1])[-1]:
                    close(own[-1])
                own.append(len(stack))
                if name in CONTAINERS:
                    standing[""].append(len(stack))
                names = " ".join("".join(m) for m in _NAMES.findall(tag[3])).lower()
                stack.append((name, Place(stack[-1][1] if stack else outside, (name, *re.findall(r"[a-z]+", names)))))
            block, links = end_block(), 0
    end_block()
    return found


def _bucket(entry: str, size: int) -> int:
    return zlib.crc32(entry.encode(errors="replace")) % size


def features(page: list[Block]) -> np.ndarray:
    """One row per block: path, words, and measures of length, links, marks and place."""
    out = np.zeros((len(page), TAGS + WORDS + 5), np.float32)
    for i, block in enumerate(page):
        text = block.text
        words = text.split()
        out[i, :TAGS] = block.place.vector
        if words:
            out[i, TAGS:TAGS + WORDS] = np.bincount([_bucket(w, WORDS) for w in words], minlength=WORDS) / len(words) ** 0.5
        length = max(sum(map(len, block.raw)), 1)
        out[i, -5:] = (np.log1p(len(words)) / 3, 3 * block.linked / length, sum(text.count(c) for c in ".,;:?!") / (len(words) + 1),
                       i / len(page), len(words) > 0 and text[-1] in ".?!")
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x.clip(-30, 30)))


class BlockLabeller:
    """A bidirectional LSTM with one output per block."""

    def __init__(self, seed: int = 1):
        rng, size = np.random.default_rng(seed), TAGS + WORDS + 5
        self.weights = {}
        for side in "fb":
            self.weights[side] = rng.normal(0, 0.1, (size + UNITS + 1, 4 * UNITS)).astype(np.float32)
            self.weights[side][-1, UNITS:2 * UNITS] = 1  # remember at first
        self.weights["out"] = rng.normal(0, 0.1, 2 * UNITS + 1).astype(np.float32)

    @staticmethod
    def _padded(pages: list[np.ndarray], backward: bool = False) -> np.ndarray:
        out = np.zeros((max(map(len, pages)), len(pages), pages[0].shape[1]), np.float32)
        for i, page in enumerate(pages):
            out[:len(page), i] = page[::-1] if backward else page
        return out

    def _read(self, x: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, list]:
        h, c = np.zeros((x.shape[1], UNITS), np.float32), np.zeros((x.shape[1], UNITS), np.float32)
        states, steps = np.zeros((*x.shape[:2], UNITS), np.float32), []
        given = x @ w[:x.shape[2]] + w[-1]
        for t in range(len(x)):
            gates = given[t] + h @ w[x.shape[2]:-1]
            i, f, o = (_sigmoid(gates[:, k * UNITS:(k + 1) * UNITS]) for k in range(3))
            g = np.tanh(gates[:, 3 * UNITS:])
            before, c = c, f * c + i * g
            steps.append((h, before, i, f, o, g, np.tanh(c)))
            h = states[t] = o * steps[-1][-1]
        return states, steps

    @staticmethod
    def _learn(x: np.ndarray, w: np.ndarray, steps: list, slope: np.ndarray) -> np.ndarray:
        """The gradient of the weights from the slope at every state."""
        total, back = np.zeros_like(w), w[x.shape[2]:-1].T
        dh, dc = np.zeros_like(slope[0]), np.zeros_like(slope[0])
        for t in reversed(range(len(x))):
            h, before, i, f, o, g, tc = steps[t]
            dh = dh + slope[t]
            dc = dc + dh * o * (1 - tc**2)
            d = np.hstack([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * tc * o * (1 - o), dc * i * (1 - g**2)])
            total += np.vstack([x[t].T @ d, h.T @ d, d.sum(0, keepdims=True)])
            dh, dc = d @ back, dc * f
        return total

    def _states(self, pages: list[np.ndarray]):
        x = {"f": self._padded(pages), "b": self._padded(pages, True)}
        read = {side: self._read(x[side], self.weights[side]) for side in "fb"}
        joined = [np.hstack([read["f"][0][:len(p), i], read["b"][0][:len(p), i][::-1]]) for i, p in enumerate(pages)]
        return x, read, joined

    def probabilities(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page the probability of each block to be main text."""
        out: list = [np.zeros(0, np.float32)] * len(pages)
        order = [i for i in np.argsort([len(p) for p in pages], kind="stable") if len(pages[i])]
        for k in range(0, len(order), BATCH):
            some = order[k:k + BATCH]
            for i, states in zip(some, self._states([pages[i] for i in some])[2]):
                out[i] = _sigmoid(states @ self.weights["out"][:-1] + self.weights["out"][-1])
        return out

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], seed: int = 1) -> BlockLabeller:
        rng, mean, power, step = np.random.default_rng(seed), {}, {}, 0
        for _ in range(EPOCHS):
            order = rng.permutation(len(pages))
            for some in np.split(order, range(BATCH, len(order), BATCH)):
                x, read, joined = self._states([pages[i] for i in some])
                slope = {side: np.zeros_like(read[side][0]) for side in "fb"}
                gradient = {"out": np.zeros_like(self.weights["out"])}
                blocks_read = sum(map(len, joined))
                for n, (i, states) in enumerate(zip(some, joined)):
                    error = (_sigmoid(states @ self.weights["out"][:-1] + self.weights["out"][-1]) - labels[i]) / blocks_read
                    gradient["out"] += np.append(error @ states, error.sum())
                    d = error[:, None] * self.weights["out"][None, :-1]
                    slope["f"][:len(d), n], slope["b"][:len(d), n] = d[:, :UNITS], d[::-1, UNITS:]
                for side in "fb":
                    gradient[side] = self._learn(x[side], self.weights[side], read[side][1], slope[side])
                step += 1
                for k, g in gradient.items():  # Adam
                    mean[k] = 0.9 * mean.get(k, 0) + 0.1 * g
                    power[k] = 0.99 * power.get(k, 0) + 0.01 * g**2
                    self.weights[k] -= 0.01 * (mean[k] / (1 - 0.9**step)) / (np.sqrt(power[k] / (1 - 0.99**step)) + 1e-8)
        return self


def marked_as_article(page: list[Block]) -> np.ndarray:
    """1 for blocks inside an article or main element and outside menus, forms and the like."""
    other = {"nav", "aside", "footer", "form", "comments", "comment", "ad", "sidebar", "related", "share"}
    return np.array([bool({"article", "main"} & (names := b.place.all_names())) and not other & names for b in page], np.float32)


def other_layout(texts: list[str], scraps: list[str], rng: random.Random) -> tuple[str, list[bool]]:
    """A page with the given article texts in a layout made up of common parts, and its labels."""
    parts, labels = [], []

    def put(kind: str, entries: list[str], main: bool, tag: str = "p") -> None:
        box = rng.choice(["div", "section", *{"content": ["article", "main"], "menu": ["nav"], "sidebar": ["aside"], "footer": ["footer"],
                                               "header": ["header"], "form": ["form"]}.get(kind, [])])
        names = {"content": "content post entry story body text article", "menu": "menu navbar links topnav", "sidebar": "sidebar related widget popular",
                 "notice": "cookie notice banner consent alert", "ad": "ad ads sponsor promo advert", "comments": "comments comment replies discussion responses",
                 "footer": "footer bottom copyright legal", "header": "header masthead top brand", "form": "form search newsletter subscribe login"}[kind].split()
        plain = rng.choice(["", *(f' class="{c}"' for c in "box col row inner wrap unit".split())])
        name = rng.choice([f' class="{rng.choice(names)}"', f' id="{rng.choice(names)}"', plain if main or kind != "ad" else ' class="ad"'])
        tags = ["h1"] + rng.choices(["p", "div", "blockquote", "li", "h2", "td"], [12, 1, 1, 1, 1, 1], k=len(entries)) if main else [tag] * len(entries)
        inner = "".join(f"<{t}>{html.escape(entry)}</{t}>" for t, entry in zip(tags, entries))
        before, after = rng.choice([("", ""), ("", ""), ("<div>", "</div>"), ('<div class="row">', "</div>"), ("<table><tr><td>", "</td></tr></table>")])
        parts.append(f"{before}<{box}{name}>{inner}</{box}>{after}")
        labels.extend([main] * len(entries))

    def scrap(few: int, many: int, words: int = 99) -> list[str]:
        return [" ".join(rng.choice(scraps).split()[:rng.randint(1, words)]) for _ in range(rng.randint(few, many))]

    menu = [f'<a href="#">{html.escape(t)}</a>' for t in scrap(1, 8, 2)]
    box, entry = rng.choice([("nav", "li"), ("div", "li"), ("ul", "li"), ("div", "div"), ("table", "td")])
    parts.append(f"<{box}>" + "".join(f"<{entry}>{t}</{entry}>" for t in menu) + f"</{box}>")
    labels += [False] * len(menu)
    for kind, share in (("header", 0.5), ("notice", 0.4), ("ad", 0.4), ("sidebar", 0.3)):
        if rng.random() < share:
            put(kind, scrap(1, 3, 14), False)
    put("content", texts, True)
    for kind, share in (("form", 0.4), ("comments", 0.5), ("sidebar", 0.4), ("ad", 0.2), ("notice", 0.2), ("footer", 0.9)):
        if rng.random() < share:
            put(kind, scrap(1, 5 if kind == "comments" else 3, 40 if kind == "comments" else 12), False, rng.choice(["p", "div", "li"]))
    return "<html><body>" + "".join(parts) + "</body></html>", labels


def train(pages: DataFrame) -> BlockLabeller:
    """Fit on a bounded sample of pages(page_id, html) that mark their article, chosen by a hash of their id."""
    chosen = pages.select("page_id").distinct().orderBy(F.xxhash64("page_id")).limit(SAMPLE_PAGES)
    rows = pages.filter(F.length("html") <= SAMPLE_LENGTH).join(F.broadcast(chosen), "page_id").select("page_id", "html").distinct().collect()
    rng, x, y = random.Random(1), [], []
    read = [(p, marked_as_article(p)) for p in (blocks(r.html) for r in sorted(rows, key=lambda r: (r.page_id, r.html)))]
    marked = [(p, m) for p, m in read if m.any()]
    scraps = [b.text for p, m in marked for b, main in zip(p, m) if not main] + [b.text for p, m in marked[::3] for b, main in zip(p, m) if main]
    for page, main in marked:
        x.append(features(page))
        y.append(main)
        texts = [b.text for b, wanted in zip(page, main) if wanted and b.text]
        for _ in range(3):
            made, labels = other_layout(texts[:rng.choice([3, 6, len(texts)])], scraps, rng)
            again = blocks(made)
            if len(again) == len(labels):
                seen = features(again)
                seen[:, TAGS:TAGS + WORDS] = seen[:, TAGS + np.array(rng.sample(range(WORDS), WORDS))]  # as if in other words
                x.append(seen)
                y.append(np.array(labels, np.float32))
    if x:
        return BlockLabeller().fit(x, y)
    accepting = BlockLabeller()
    accepting.weights["out"][:] = [*[0] * 2 * UNITS, 1]
    return accepting


def main_text(page: Column, labeller: BlockLabeller) -> Column:
    """string: the blocks labelled as main text, joined by one space."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        out = []
        for i in range(0, len(pages), 8 * BATCH):
            read = [blocks(p.as_py()) for p in pages[i:i + 8 * BATCH]]
            told = labeller.probabilities([features(p) for p in read])
            out += [" ".join(b.text for b, q in zip(page, p) if q >= 0.5 and b.text) for page, p in zip(read, told)]
        return pa.array(out, pa.string())

    return extract(page)


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's main text and its length in characters."""
    pages = load(spark, data_dir, "pages")
    labeller = train(pages)
    return pages.select("page_id", "url", main_text(F.col("html"), labeller).alias("text")).withColumn("n_chars", F.length("text").cast("long"))
