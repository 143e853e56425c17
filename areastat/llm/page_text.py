"""The main text of web pages, with a wrapper inferred for each host.

A page is a stream of text blocks, each named by the elements around it. The wrapper of a host
is a regular expression without alternatives over such names. It starts as one page's stream
and is aligned with the others: what repeats becomes a repeated group, what some pages lack an
optional one. A text that stands on most of the host's pages with such a block belongs to the
template, not to the article, also within a repeated group. Equal streams are counted first, so a host of any
number of pages costs no more than its different layouts.

Elements and class names tell menus, notices, adverts, comments and the like from the article. A word in a name
excludes no element that holds the article itself, as in ``content has-sidebar``.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from difflib import SequenceMatcher
from hashlib import blake2b

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastat.llm.storage import saved
from areastat.sources.tables import read_table

LEAST_PAGES = 3         # pages with one text in a block before that is a template's

# Elements whose content is never text to read
_RAW = "script|style|noscript|template|iframe|object|svg|select|textarea|button|title"
# Elements within a block
_INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small "
              "span strike strong sub sup time tt u var wbr br img".split())
_VOID = set("area base col embed hr input link meta param source track".split())
# Elements and words of class, id or role around what isn't the article
_ASIDE = set("nav header footer aside form dialog menu".split())
_ASIDE_WORDS = set("ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
                   "consent contentinfo cookie cookies dialog disqus footer header masthead menu modal nav navbar "
                   "navigation newsletter notice pagination popup promo promotion related replies search share sharing "
                   "sidebar signup social sponsor sponsored subscribe toolbar widget".split())
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_RAW})\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"""|<(/?)([a-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*+)>""", re.I | re.S)
_ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?=\s|=|/|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HEADING = re.compile("h[1-6]$")


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extracted(read_table(spark, data_dir, "pages"))


def extracted(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for each row of ``(page_id, url, html)``.

    Blocks stand in page order, two newlines between them. Pages without text, and null html, give an empty one.
    Pages without a readable url form one host. Repeated rows are read alike.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1), F.lit("")))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    templates = saved(wrappers(pages).where("size(template) > 0").select(
        F.col("host").alias("own"), "template"), "templates")
    return (pages.join(templates, F.col("host") == F.col("own"), "left")
            .select("page_id", "url", "html", "template")
            .mapInArrow(_texts, "page_id long, url string, text string")
            .withColumn("n_chars", F.length("text").cast("long")))


def wrappers(pages: DataFrame) -> DataFrame:
    """``host, wrapper, template`` from ``(host, html)``: the expression as JSON, and the hashes of its fixed texts."""
    streams = saved(pages.select("host", "html").mapInArrow(
        _streams, "host string, stream string, blocks array<struct<slot: int, path: long, text: long, path_first: boolean, "
                  "text_first: boolean>>"), "streams")
    layout = F.xxhash64("stream").alias("layout")
    found = streams.select("host", layout, F.inline("blocks"))
    pages_with = found.where("path_first").groupBy("host", "path").agg(F.count("*").alias("pages"))
    fixed = (found.where("text_first").groupBy("host", "path", "text").agg(F.count("*").alias("n"))
             .where(F.col("n") >= LEAST_PAGES).join(pages_with, ["host", "path"]).where("2 * n > pages").select("host", "text"))
    held = (found.select("host", "layout", "slot", "text").distinct().join(fixed, ["host", "text"])
            .groupBy("host", "layout").agg(F.to_json(F.collect_list(F.struct("slot", "text"))).alias("fixed")))    # pandas would round numbers
    layouts = (streams.select("host", "stream", layout).distinct().join(held, ["host", "layout"], "left")
               .select("host", F.pmod("layout", F.lit(32)).alias("part"), "stream", F.coalesce("fixed", F.lit("[]")).alias("fixed")))
    some = layouts.groupBy("host", "part").applyInPandas(_first_wrapper, "host string, wrapper string")
    return some.groupBy("host").applyInPandas(_wrapper, "host string, wrapper string, template array<long>")


@dataclass
class Block:
    """A text block: the elements around it, outermost first, and how far they are the article's."""

    path: str
    text: str
    aside: bool
    article: int        # number of the outermost article around it, or 0
    main: bool
    marks: tuple[tuple[int, bool], ...]     # elements around it named like no article: number, and whether by their whole name
    linked: int         # characters in links


def blocks(page: str) -> list[Block]:
    """The text blocks of a page in order; broken and unclosed markup is read as browsers do."""
    found: list[Block] = []
    stack = [("", False, 0, False, ())]     # element, aside, article, main, marks
    words: list[str] = []
    linked = articles = elements = 0
    link = False

    def close() -> None:
        nonlocal linked
        if text := " ".join(html.unescape("".join(words)).split()):
            found.append(Block("/".join(s[0] for s in stack[1:]), text, *stack[-1][1:], linked))
        words.clear()
        linked = 0

    at = 0
    for token in _TOKEN.finditer(page):
        if token.start() > at:
            words.append(page[at:token.start()])
            linked += link * (token.start() - at)
        at = token.end()
        name = (token[3] or "").lower()
        if name in _INLINE:
            if name == "a":
                link = not token[2]
            elif name == "br":
                words.append(" ")
            continue
        if not name:
            continue
        close()
        if token[2]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0].split(".")[0] == name), 0)
            if depth:
                del stack[depth:]
            continue
        if name in _VOID:
            continue
        if stack[-1][0].split(".")[0] == "p" or name == "li" == stack[-1][0].split(".")[0]:
            stack.pop()         # these end where the next begins
        _, aside, article, main, marks = stack[-1]
        named = {k.lower(): a or b or c for k, a, b, c in _ATTRIBUTE.findall(token[4])} if token[4] else {}
        if name not in ("html", "body"):
            said = [{w.lower() for w in _WORD.findall(v)} for v in named.values()]
            if any(x & _ASIDE_WORDS for x in said):
                elements += 1
                marks += ((elements, any(x and x <= _ASIDE_WORDS for x in said)),)
            aside = aside or name in _ASIDE or bool(token[4] and _HIDDEN.search(token[4]))
        if article and _HEADING.match(name) and stack[-1][0].split(".")[0] == "header":
            aside = False       # an article's own header has its title
            marks = tuple(m for m in marks if m not in stack[-1][4] or m in stack[-2][4])
        if name == "article" and not article and not aside:
            articles += 1
            article = articles
        main = main or name == "main" or named.get("role") == "main"
        stack.append((".".join([name, *named.get("class", "").split()]), aside, article, main, marks))
    words.append(page[at:])
    close()
    _judge_marks(found)
    return found


def _judge_marks(found: list[Block]) -> None:
    """Blocks in marked elements are aside, unless the element holds the main element, the article or most of the text."""
    read = [b for b in found if not b.aside]
    if not any(b.marks for b in read):
        return
    size = lambda some: sum(len(b.text) for b in some)
    void = {m for b in read if b.main for m in b.marks if all(m in c.marks for c in read if c.main)}     # around all of main
    weak = [b for b in read if not any(whole and (m, whole) not in void for m, whole in b.marks)]
    held: dict[tuple[int, bool], int] = {}
    for b in weak:
        for m in b.marks:
            held[m] = held.get(m, 0) + len(b.text)
    void |= {m for m, n in held.items() if 2 * n > size(weak)}
    plain = [b for b in read if void.issuperset(b.marks)]
    if not any(b.article or b.main for b in plain):
        articles: dict[int, list[Block]] = {}
        for b in read:
            if b.article:
                articles.setdefault(b.article, []).append(b)
        around = {a: set.intersection(*(set(b.marks) for b in own)) - void for a, own in articles.items()}
        best = min(articles, key=lambda a: (len(around[a]), -size(articles[a])), default=None)
        if best and size(articles[best]) > size(plain):
            void |= around[best]
    if not any(void.issuperset(b.marks) for b in read):     # nothing else to read
        fewest = min(len(b.marks) for b in read)
        void |= {m for b in read if len(b.marks) == fewest for m in b.marks}
    for b in read:
        b.aside = not void.issuperset(b.marks)


def article(page: str, template: set[int] = frozenset()) -> list[str]:
    """The texts of the article's blocks."""
    every = [b for b in blocks(page) if not b.aside]
    sizes: dict[int, int] = {}
    for b in every:
        if b.article:
            sizes[b.article] = sizes.get(b.article, 0) + len(b.text)
    if sizes:
        longest = max(sizes, key=lambda a: (sizes[a], -a))
        every = [b for b in every if b.article == longest]
    else:
        every = [b for b in every if b.main] or every
        every = [b for b in every if 2 * b.linked <= len(b.text)]
    own = [b for b in every if _text_hash(b) not in template] if template else every
    # A page that is mostly "template" is a copy of others.
    return [b.text for b in (own if 2 * sum(len(b.text) for b in own) > sum(len(b.text) for b in every) else every)]


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), signed=True)


def _text_hash(block: Block) -> int:
    return _hash(f"{block.path}\n{block.text}")


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = ["\n\n".join(article(page or "", frozenset(template or ())))
                 for page, template in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                         ["page_id", "url", "text"])


# Wrappers

@dataclass
class Item:
    """Part of a wrapper: block names in a row, whether they repeat or may be missing, and the fixed texts they have."""

    names: tuple[str, ...]
    many: bool = False
    maybe: bool = False
    texts: tuple[int, ...] = ()


def _together(items: list[Item]) -> tuple[int, ...]:
    return tuple(sorted({t for item in items for t in item.texts}))


def folded(items: list[Item]) -> list[Item]:
    """Neighbouring equal groups of up to three blocks become one repeated group."""
    for size in (1, 2, 3):
        out: list[Item] = []
        i = 0
        while i < len(items):
            group = items[i:i + size]
            names = tuple(n for item in group for n in item.names)
            j = i + size
            while len(group) == size and tuple(n for item in items[j:j + size] for n in item.names) == names:
                j += size
            if j > i + size:
                out.append(Item(names, many=True, maybe=all(item.maybe for item in items[i:j]), texts=_together(items[i:j])))
                i = j
            else:
                out.append(items[i])
                i += 1
        items = out
    return items


def aligned(a: list[Item], b: list[Item]) -> list[Item]:
    """The expression that matches what either matches: differences become optional and repeated groups."""
    out: list[Item] = []
    matcher = SequenceMatcher(None, [i.names for i in a], [i.names for i in b], autojunk=False)
    for kind, a0, a1, b0, b1 in matcher.get_opcodes():
        if kind == "equal":
            out += [Item(x.names, x.many or y.many, x.maybe or y.maybe, _together([x, y]))
                    for x, y in zip(a[a0:a1], b[b0:b1])]
        else:
            out += [Item(x.names, x.many, True, x.texts) for x in a[a0:a1] + b[b0:b1]]
    return folded(out)


def _streams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's folded stream, and the hashes of its blocks' paths and texts with their places in it."""
    kind = pa.list_(pa.struct([("slot", pa.int32()), ("path", pa.int64()), ("text", pa.int64()),
                               ("path_first", pa.bool_()), ("text_first", pa.bool_())]))
    for batch in batches:
        streams, places = [], []
        for page in batch.column(1).to_pylist():
            every = blocks(page or "")
            texts = [_text_hash(b) for b in every]
            items = folded([Item((b.path,), texts=(t,)) for b, t in zip(every, texts)])
            streams.append(json.dumps([[i.names, i.many] for i in items]))
            slot = {t: n for n, item in enumerate(items) for t in item.texts}
            paths, seen, own = set(), set(), []
            for b, t in zip(every, texts):
                own.append({"slot": slot[t], "path": _hash(b.path), "text": t, "path_first": b.path not in paths, "text_first": t not in seen})
                paths.add(b.path)
                seen.add(t)
            places.append(own)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(streams), pa.array(places, kind)], ["host", "stream", "blocks"])


def _all_aligned(wrappers: Iterator[list[Item]]) -> list[Item]:
    whole: list[Item] | None = None
    for wrapper in wrappers:
        whole = wrapper if whole is None else aligned(whole, wrapper)
    return whole or []


def _layout(stream: str, fixed: str) -> list[Item]:
    items = [Item(tuple(names), many) for names, many in json.loads(stream)]
    for at in json.loads(fixed):
        items[at["slot"]].texts += (at["text"],)
    return items


def _first_wrapper(layouts: pd.DataFrame) -> pd.DataFrame:
    layouts = layouts.sort_values("stream")
    items = _all_aligned(_layout(stream, fixed) for stream, fixed in zip(layouts["stream"], layouts["fixed"]))
    return pd.DataFrame({"host": [layouts["host"].iloc[0]], "wrapper": [json.dumps([asdict(i) for i in items])]})


def _wrapper(parts: pd.DataFrame) -> pd.DataFrame:
    items = _all_aligned([Item(**i | {"names": tuple(i["names"]), "texts": tuple(i["texts"])}) for i in json.loads(w)]
                         for w in sorted(parts["wrapper"]))
    return pd.DataFrame({"host": [parts["host"].iloc[0]], "wrapper": [json.dumps([asdict(i) for i in items])],
                         "template": [list(_together(items))]})
