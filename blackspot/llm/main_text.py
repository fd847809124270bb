"""Main text of web pages by wrapper induction.

Pages of one host come from the same template.  One page of each host is its
wrapper; every other page's block tree is aligned with it by simple tree
matching.  A wrapper node whose text stays the same on nearly all pages is
template, the others are slots.  A page's text is what stands in its slots,
without slots that the template marks as menu, advert, footer or the like.
An <article> or <main> is the whole text only where it holds most of the
slots' text, or where a host has too few pages to tell its slots.
The counts behind this cover all pages of a host, each distinct text once, as
copies of one article would else make its paragraphs template.
"""

from __future__ import annotations

import hashlib
import html as entities
import re
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blackspot.session import checkpoint_dir

#: Pages with distinct texts, besides the wrapper, that must agree before a text counts as template,
#: and the share of them that has the same text there.
LEAST_PAGES = 10
TEMPLATE_SHARE = 0.9
#: Levels of the block tree; what lies deeper is put side by side.
DEEPEST = 150

#: Elements whose content isn't text of the page.
_SILENT = "script|style|noscript|template|textarea|iframe|svg|head|title|select|object"
#: Elements within a line; they don't end a block.
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q rp rt "
                    "ruby s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold the page or its text; their names tell what else the page has.
_FRAME_TAGS = frozenset("html body main article".split())
#: Elements and whole names that mark menus, adverts, notices, forms and comments.
_ASIDE_TAGS = frozenset("nav footer aside form dialog menu button fieldset label header".split())
_ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion cookie cookies "
    "consent gdpr notice notices alert newsletter subscribe subscription popup modal overlay nav navbar "
    "navigation menu breadcrumb breadcrumbs sidebar widget related recommended share sharing social comment "
    "comments disqus reply replies respond pagination pager toolbar login signup copyright contentinfo "
    "complementary search dialog "
    "ad-banner ad-box ad-container ad-slot ad-unit ad-wrapper adsbygoogle banner-ad google-ad sponsored-content "
    "sponsored-links promo-box cookie-banner cookie-bar cookie-consent cookie-notice cookie-popup newsletter-form "
    "newsletter-signup subscribe-form main-menu main-nav main-navigation nav-links nav-menu post-navigation "
    "posts-navigation site-menu site-nav site-navigation sub-menu top-menu top-nav widget-area related-articles "
    "related-content related-posts recommended-articles recommended-posts share-bar share-buttons share-links "
    "social-icons social-links social-media social-share comment-form comment-list comment-respond comments-area "
    "comments-list comments-section post-comments disqus-thread page-navigation login-form search-form "
    "search-box".split())
_WHOLE_NAMES = frozenset("header footer masthead site-header site-footer page-header page-footer".split())

_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_SILENT})\b[^>]*+>.*?(?:</\1\s*+>|\Z)|<(/?)([a-z][^\s/>]*+)"
    r"((?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>|</?[a-z][^>]*+>|<[!?/][^>]*+>", re.I | re.S)
_NAMES = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)


class Node:
    """A block element: its children, own text and whether it is set apart."""

    __slots__ = ("tag", "aside", "article", "children", "texts", "shape", "size", "number")

    def __init__(self, tag: str, aside: bool = False, article: bool = False):
        self.tag, self.aside, self.article = tag, aside, article
        self.children: list[Node] = []
        self.texts: list[str] = []


def _set_apart(tag: str, attributes: str, inside_article: bool) -> bool:
    if tag in _ASIDE_TAGS and not (tag == "header" and inside_article):
        return True
    if not attributes or tag in ("html", "body"):
        return False
    for groups in _NAMES.findall(attributes) if tag not in _FRAME_TAGS else ():
        for name in "".join(groups).lower().replace("_", "-").split():
            if name in _WHOLE_NAMES and not inside_article:
                return True
            # Elements of a kind are often numbered: ad-2, comment-17.
            if name.rstrip("-0123456789") in _ASIDE_NAMES:
                return True
    return bool(_HIDDEN.search(_NAMES.sub("", attributes)))


def parse(page: str) -> tuple[Node, list[tuple[Node, str]]]:
    """Block tree of a page, and its texts in page order with their nodes.

    Unclosed elements end where the one around them does; a paragraph also
    ends at the next block, a list item or cell at the next of its kind.
    """
    root = Node("")
    stack, texts, run = [root], [], []

    def flush() -> None:
        text = " ".join(entities.unescape("".join(run)).split())
        run.clear()
        if text:
            stack[-1].texts.append(text)
            texts.append((stack[-1], text))

    at = 0
    for match in _MARKUP.finditer(page):
        run.append(page[at:match.start()])
        at = match.end()
        tag = (match[3] or "").lower()
        if not tag or tag in _INLINE:
            continue
        flush()
        if tag in _VOID:
            continue
        if match[2]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
            continue
        if stack[-1].tag == "p" or stack[-1].tag == tag and tag in ("li", "td", "th", "tr", "dt", "dd", "option"):
            stack.pop()
        above = stack[-1]
        node = Node(tag, above.aside or _set_apart(tag, match[4] or "", above.article),
                    above.article or tag in ("article", "main"))
        if len(stack) > DEEPEST:
            stack.pop()
        stack[-1].children.append(node)
        stack.append(node)
    run.append(page[at:])
    flush()
    todo, order = [root], []
    while todo:
        node = todo.pop()
        node.number = len(order)
        order.append(node)
        todo += reversed(node.children)
    for node in reversed(order):
        node.shape = hash((node.tag, *(c.shape for c in node.children)))
        node.size = 1 + sum(c.size for c in node.children)
    return root, texts


def align(left: Node, right: Node) -> list[tuple[Node, Node]]:
    """Largest order-keeping match of two trees: pairs of nodes with equal tags
    whose parents match too (simple tree matching)."""
    known: dict[tuple[int, int], tuple[int, list]] = {}

    def match(a: Node, b: Node) -> tuple[int, list]:
        """Matched nodes below and with a and b, and the child pairs."""
        key = (a.number, b.number)
        if key in known:
            return known[key]
        x, y, head, tail = a.children, b.children, [], []
        # Children of equal shape at either end match whole.
        start = 0
        while start < min(len(x), len(y)) and x[start].shape == y[start].shape:
            head.append((x[start], y[start]))
            start += 1
        end = 0
        while end < min(len(x), len(y)) - start and x[-1 - end].shape == y[-1 - end].shape:
            tail.append((x[-1 - end], y[-1 - end]))
            end += 1
        x, y = x[start:len(x) - end], y[start:len(y) - end]
        total = 1 + sum(p.size for p, _ in head + tail)
        if x and y:
            best = [[0] * (len(y) + 1) for _ in range(len(x) + 1)]
            for i, p in enumerate(x):
                for j, q in enumerate(y):
                    both = match(p, q)[0] if p.tag == q.tag else 0
                    best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + both)
            total += best[-1][-1]
            i, j = len(x), len(y)
            while i and j:
                if best[i][j] == best[i - 1][j]:
                    i -= 1
                elif best[i][j] == best[i][j - 1]:
                    j -= 1
                else:
                    i, j = i - 1, j - 1
                    head.append((x[i], y[j]))
        known[key] = (total, head + tail)
        return known[key]

    pairs, todo = [], [(left, right)]
    while todo:
        a, b = todo.pop()
        pairs.append((a, b))
        todo += match(a, b)[1]
    return pairs


class _Wrappers:
    """Parsed wrappers of the hosts that a task meets."""

    def __init__(self):
        self.trees: dict[str, Node] = {}
        self.keys: dict[str, bytes] = {}

    def tree(self, page: str) -> Node:
        if page not in self.trees:
            if len(self.trees) > 500:
                self.trees.clear()
                self.keys.clear()
            self.trees[page], texts = parse(page)
            self.keys[page] = _text_key(texts)
        return self.trees[page]


def _main_part(kept: list[tuple[Node, str]]) -> list[str]:
    """The texts inside <article> and <main> if they are most of the text, else all."""
    inside, whole = [text for node, text in kept if node.article], [text for _, text in kept]
    return inside if 2 * sum(map(len, inside)) > sum(map(len, whole)) else whole


def _text_key(texts: list[tuple[Node, str]]) -> bytes:
    """Equal for pages with the same text, whatever their marked parts say."""
    text = "\n".join([text for node, text in texts if not node.aside])
    return hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=16).digest()


def _agreement(batches):
    """For each page with another text than its host's wrapper: a key of the text, and the
    aligned wrapper nodes as twice their number, plus 1 if they have equal text."""
    wrappers = _Wrappers()
    for batch in batches:
        hosts, keys, nodes = [], [], []
        for host, page, seed in zip(*(batch.column(c).to_pylist() for c in ("host", "html", "wrapper"))):
            if page == seed:
                continue
            (root, texts), wrapper = parse(page), wrappers.tree(seed)
            key = _text_key(texts)
            if key != wrappers.keys[seed]:
                hosts.append(host)
                keys.append(key)
                nodes.append(sorted(2 * own.number + (own.texts == other.texts)
                                    for own, other in align(wrapper, root) if own.texts))
        yield pa.RecordBatch.from_arrays(
            [pa.array(hosts, pa.string()), pa.array(keys, pa.binary()), pa.array(nodes, pa.list_(pa.int32()))],
            ["host", "key", "nodes"])


def page_text(page: str, wrapper: Node | None = None, template: frozenset | None = None) -> str:
    """Text in the slots of a page; ``template`` numbers the wrapper's constant nodes.

    Without a template, which isn't an empty one, marks alone tell the text.
    """
    root, texts = parse(page)
    fixed = {b.number: a.texts for a, b in align(wrapper, root) if a.number in template} if template else {}
    kept = [(node, text) for node, text in texts if not node.aside and fixed.get(node.number) != node.texts]
    if template is not None:
        return " ".join(_main_part(kept))
    return " ".join([text for node, text in kept if node.article] or [text for _, text in kept])


def _extracted(batches):
    wrappers = _Wrappers()
    for batch in batches:
        columns = (batch.column(c).to_pylist() for c in ("html", "wrapper", "template"))
        texts = [page_text(page or "", wrappers.tree(seed) if template else None,
                           None if template is None else frozenset(template))
                 for page, seed, template in zip(*columns)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())],
            ["page_id", "text", "n_chars"])


def main_texts(pages: DataFrame) -> DataFrame:
    """page_id, text and n_chars (code points) of every row of ``pages``.

    ``pages`` needs page_id, url and html.  A null or empty html gives an
    empty text.  Pages without a readable host share one group; a host with
    few pages has no template, so only marked parts are left out.
    """
    base = f"{checkpoint_dir(pages.sparkSession)}/wrappers-{uuid.uuid4().hex}"

    def stored(table: DataFrame, name: str) -> DataFrame:
        # Of files Spark knows the size: it sends few wrappers to the pages, and moves pages only for many.
        table.write.parquet(f"{base}/{name}")
        return pages.sparkSession.read.parquet(f"{base}/{name}")

    host = F.coalesce(F.lower(F.regexp_extract("url", r"^\s*[A-Za-z][A-Za-z0-9+.-]*://([^/?#\s]*)", 1)), F.lit(""))
    own = pages.select("page_id", "html", host.alias("host"))
    seeds = stored(own.filter("html is not null").groupBy("host")
                   .agg(F.min_by("html", F.struct(F.xxhash64("page_id"), "page_id")).alias("wrapper")), "seeds")
    agreed = (own.filter("html is not null").select("host", "html").join(seeds, "host")
              .mapInArrow(_agreement, "host string, key binary, nodes array<int>")
              .groupBy("host", "key").agg(F.min("nodes").alias("nodes")).select("host", F.explode("nodes").alias("at"))
              .groupBy("host", F.shiftright("at", 1).alias("node"))
              .agg(F.count("*").alias("pages"), F.sum(F.col("at") % 2).alias("same"))
              .filter(F.col("pages") >= LEAST_PAGES)
              .groupBy("host").agg(F.collect_set(F.when(F.col("same") >= TEMPLATE_SHARE * F.col("pages"), F.col("node")))
                                   .alias("template")))
    # A host whose pages have no text in common has an empty template and needs no wrapper.
    wrappers = stored(seeds.join(agreed, "host").select(
        "host", F.when(F.size("template") > 0, F.col("wrapper")).alias("wrapper"), "template"), "templates")
    return (own.join(wrappers, "host", "left").select("page_id", "html", "wrapper", "template")
            .mapInArrow(_extracted, "page_id long, text string, n_chars long"))
