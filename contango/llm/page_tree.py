"""Web pages as trees of blocks: what each block is, how it hangs together and which text stands in it."""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import numpy as np

MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    |<(?P<raw>script|style|textarea|title|noscript|template|iframe|noembed|noframes)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^"'>]++|"[^"]*+"|'[^']*+')*+|[^>]*+)(?:>|\Z)
    |<[!?/][^>]*+(?:>|\Z)""", re.S | re.I | re.X)
ATTRIBUTE = re.compile(r"""\b(?:class|id|role|itemprop|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
HIDDEN = re.compile(r"""\shidden\b|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)

# Elements that begin a block of their own. Those of the first kind hold text, the others mostly hold blocks.
TEXT_BLOCKS = "p h1 h2 h3 h4 h5 h6 li dt dd caption blockquote pre figcaption summary legend address".split()
BLOCKS = TEXT_BLOCKS + (
    "body main article section div center nav header footer aside form fieldset menu search dialog details ul ol dl "
    "table thead tbody tfoot tr td th figure hgroup hr button select option svg").split()
EMPTY = {"hr"}
# What an opening tag ends, if it is the innermost open block.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"},
        "tr": {"td", "th", "tr"}, "tbody": {"td", "th", "tr", "thead", "tbody"}, "tfoot": {"td", "th", "tr", "thead", "tbody"}}

# Words in class names, ids and roles that tell what a block is for.
PURPOSES = {
    "advert": r"ads?|adv|advert\w*|adsense|dfp|sponsor\w*|promo\w*|banner\w*|commercial|outbrain|taboola",
    "menu": r"nav\w*|menu\w*|breadcrumbs?|crumbs?|pagination|pager|tabs?|toc|toolbar|skip",
    "comments": r"comment\w*|repl(?:y|ies)|respon[ds]\w*|disqus\w*|discussion|reviews?|guestbook|forum",
    "notice": r"cookies?|consent|notices?|notification\w*|gdpr|privacy|alert\w*|popup|modal|overlay|warning|message|dialog|paywall",
    "side": r"side\w*|aside|widgets?|related\w*|recommend\w*|popular|trending|rail|complementary|more",
    "footer": r"foot\w*|copyright|legal|colophon|bottom|contentinfo|credits?|imprint",
    "header": r"header|head|masthead|top\w*|logo|brand\w*",
    "form": r"forms?|search\w*|log-?in|sign-?(?:in|up)|newsletter|subscri\w*|register",
    "share": r"shar(?:e|ing)\w*|social\w*|follow|tweet|facebook|tags?|tagcloud",
    "main": r"articles?|articlebody|content\w*|posts?|entry|hentry|story\w*|body\w*|text|main\w*|prose",
}
_PURPOSE = {k: re.compile(rf"(?<![a-z])(?:{v})(?![a-z])") for k, v in PURPOSES.items()}

_TAG_FEATURES = [t for t in BLOCKS if t not in TEXT_BLOCKS]
_CUES = [*PURPOSES, "hidden"]
_WITHIN = ["header", "footer", "aside", "section"]  # mean something else inside an article
_SIZES, _LINKS = (1, 25, 100, 400), (0.2, 0.6)
_SHARES = (0.001, 0.05, 0.2, 0.5)
_NAMES = ([f"tag:{t}" for t in _TAG_FEATURES] + [f"cue:{c}" for c in _CUES] + [f"inner:{t}" for t in _WITHIN]
          + [f"chars:{i}" for i in range(len(_SIZES) + 1)] + [f"links:{i}" for i in range(len(_LINKS) + 1)]
          + [f"share:{i}" for i in range(len(_SHARES) + 1)] + [f"near:{i}" for i in range(len(_SHARES) + 1)]
          + [f"links below:{i}" for i in range(len(_LINKS) + 1)]
          + ["page"])
FEATURE = {name: i for i, name in enumerate(_NAMES)}


class Forest(NamedTuple):
    """The blocks of several pages, parents before children."""
    parent: np.ndarray  # -1 for the first block of a page
    depth: np.ndarray
    holds_text: np.ndarray  # 1 for kinds of block that hold text
    node: np.ndarray  # with `feature`, one entry per feature of a block
    feature: np.ndarray
    mark: np.ndarray  # 1 or 0 where a tag is marked as main text or not, else -1
    pages: list[list[tuple[int, str]]]  # per page, its texts in order with their blocks


@lru_cache(1 << 14)
def _looks(tag: str, attributes: str, inside: bool) -> tuple[int, ...]:
    """Features of a block that its tag tells."""
    names = " ".join(ATTRIBUTE.findall(re.sub("([a-z])([A-Z])", r"\1-\2", attributes))).lower() if attributes else ""
    out = [FEATURE[f"tag:{tag}"]] if tag not in _TEXT_SET else []
    out += [FEATURE[f"cue:{k}"] for k, words in _PURPOSE.items() if names and words.search(names)]
    if attributes and HIDDEN.search(attributes):
        out.append(FEATURE["cue:hidden"])
    if inside and tag in _WITHIN:
        out.append(FEATURE[f"inner:{tag}"])
    return tuple(out)


def _mark(attributes: str) -> int:
    return {"+": 1, "-": 0}.get(attributes.rstrip()[-1:], -1)


_TAG_SET, _TEXT_SET = set(BLOCKS), set(TEXT_BLOCKS)


def read_pages(pages: list[str | None]) -> Forest:
    """Blocks and texts of pages. Character references are decoded and white space becomes single spaces.

    Tags are read as browsers do in the main: paragraphs, list items and cells
    end where the next begins, and end tags without a start count for nothing.
    Inline elements belong to the block around them. Scripts, styles, comments
    and the like leave nothing. A null page has one block without text.
    """
    parent, depth, kind, mark, nodes, features = [], [], [], [], [], []
    chars, linked, texts_of = [], [], []

    for html in pages:
        html = html or ""
        texts: list[tuple[int, str]] = []
        open_: list[tuple[str, int]] = []
        count: Counter = Counter()
        pieces: list[str] = []
        links = in_link = articles = 0

        def begin(tag: str, attributes: str = "") -> None:
            nonlocal articles
            i = len(parent)
            parent.append(open_[-1][1] if open_ else -1)
            depth.append(len(open_))
            kind.append(tag in _TEXT_SET)
            mark.append(_mark(attributes))
            looks = _looks(tag, attributes, articles > 0)
            nodes.extend([i] * len(looks))
            features.extend(looks)
            chars.append(0)
            linked.append(0)
            articles += tag == "article"
            open_.append((tag, i))
            count[tag] += 1

        def end() -> None:
            nonlocal articles
            tag, _ = open_.pop()
            count[tag] -= 1
            articles -= tag == "article"

        def flush() -> None:
            nonlocal links
            text = " ".join(unescape("".join(pieces)).split()) if pieces else ""
            pieces.clear()
            if text:
                i = open_[-1][1]
                texts.append((i, text))
                chars[i] += len(text)
                linked[i] += min(links, len(text))
            links = 0

        begin("body")  # stands for the page, whether or not it has such tags
        at = 0
        for m in MARKUP.finditer(html):
            if m.start() > at:
                pieces.append(html[at:m.start()])
                links += in_link * (m.start() - at)
            at = m.end()
            if not m["tag"]:
                continue
            tag = m["tag"].lower()
            if tag == "a":
                in_link = int(not m["end"])
            elif tag == "br":
                pieces.append(" ")
            if tag == "body" and not m["end"]:
                mark[open_[0][1]] = _mark(m["attributes"])
            if tag == "body" or tag not in _TAG_SET:
                continue
            flush()
            if m["end"]:
                while count[tag]:
                    if open_[-1][0] == tag:
                        end()
                        break
                    end()
            else:
                while len(open_) > 1 and (open_[-1][0] == "p" or open_[-1][0] in ENDS.get(tag, ())):
                    end()
                begin(tag, m["attributes"])
                if tag in EMPTY or m["attributes"].endswith("/") and tag == "svg":
                    end()
        if at < len(html):
            pieces.append(html[at:])
            links += in_link * (len(html) - at)
        flush()
        texts_of.append(texts)

    parent, depth = np.array(parent, np.int64), np.array(depth, np.int64)
    own, own_links = np.array(chars, float), np.array(linked, float)
    whole, whole_links = own.copy(), own_links.copy()
    for level in reversed(levels(depth)[1:]):
        np.add.at(whole, parent[level], whole[level])
        np.add.at(whole_links, parent[level], whole_links[level])
    # The text of a block and of the paragraphs and the like right in it, and how long those are on average.
    near, pieces = own.copy(), (own > 0).astype(float)
    text = np.array(kind, bool)
    child = np.flatnonzero((parent >= 0) & text)
    np.add.at(near, parent[child], own[child])
    np.add.at(pieces, parent[child], own[child] > 0)
    page = np.cumsum(parent < 0) - 1
    everything = np.maximum(whole[parent < 0][page], 1)
    linked_text = np.flatnonzero(own_links > _LINKS[0] * own)
    holder = np.flatnonzero(~text)

    def steps(name: str, bounds: tuple, at: np.ndarray, value: np.ndarray) -> tuple:
        return at, FEATURE[f"{name}:0"] + np.searchsorted(bounds, value[at], side="right")

    # A plain paragraph tells nothing by itself, or a long page's many paragraphs would outweigh all else.
    groups = [
        steps("links", _LINKS, linked_text, own_links / np.maximum(own, 1)),
        steps("chars", _SIZES, holder, near / np.maximum(pieces, 1)),
        steps("share", _SHARES, holder, whole / everything),
        steps("near", _SHARES, holder, near / everything),
        steps("links below", _LINKS, holder[whole[holder] > 0], whole_links / np.maximum(whole, 1)),
        (np.flatnonzero(parent < 0), FEATURE["page"]),
    ]
    return Forest(
        parent, depth, np.array(kind, np.int64), np.concatenate([np.array(nodes, np.int64), *(g for g, _ in groups)]),
        np.concatenate([np.array(features, np.int64), *(np.broadcast_to(f, len(g)) for g, f in groups)]),
        np.array(mark, np.int64), texts_of)


def levels(depth: np.ndarray) -> list[np.ndarray]:
    """The blocks at each depth, from the top."""
    order = np.argsort(depth, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(depth[order])) + 1) if len(depth) else [order]
