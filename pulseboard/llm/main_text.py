"""Main text of web pages, by a template deduced for each host.

Pages of one host come from one template. Each page is read as tokens, the paths of its
structural elements, and the texts that stand in them. The tokens of a host fall into
equivalence classes by their occurrence vectors: how often each page has them. Classes
found on many of the host's pages are valid and nest by their paths into its template.

What the pages show about each slot then tells where the main text is. From the outermost
element, the way leads into the one that stands once on each page and holds nearly all
prose, until an element has prose of its own. Slots in it that hold the same text on all
pages, or hardly anything but links, are furniture. So are elements that are named as
menus, adverts and the like. A page unlike its host's template is judged by its own slots.

An occurrence vector is kept as its sum of hashes, so pages are counted where they
are read, and no host is ever gathered in one task.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.llm import spans
from pulseboard.sources.shared import saved

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|select|textarea|iframe)\b[^>]*+(?:>.*?(?:</(?P=raw)\s*>|\Z)|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*+)(?P<rest>(?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+>|[^>]*+(?:>|\Z))"
    r"|<[!?][^>]*+(?:>|\Z)",
    re.S | re.I,
)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

#: Elements that pages are laid out with. Those of text have ends that authors often leave out.
STRUCTURE = set("html head body article main section div nav header footer aside form menu ul ol dl table figure details dialog blockquote".split())
BLOCKS = STRUCTURE | set("title p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption figcaption pre hr address summary".split())
EMPTY = set("hr br img input meta link area base col embed source track wbr".split())
#: Text elements that end where any other block begins.
PARAGRAPHS = set("p h1 h2 h3 h4 h5 h6".split())
ARTICLE = {"article", "main"}
#: Elements around the whole page; their names tell of its layout, as in class="no-sidebar".
WRAPPERS = {"html", "body", "main"}
#: Elements, and words in class, id and role, that name what isn't main text.
FURNITURE = set("head nav footer aside form dialog menu button".split())
FURNITURE_WORDS = set(
    """nav navigation navbar menu breadcrumb breadcrumbs footer sidebar aside ad ads advert adverts advertisement banner sponsor sponsored
    promo cookie cookies consent notice notices alert popup modal newsletter subscribe signup login share sharing social related recommended
    comment comments disqus replies pagination pager toolbar widget complementary contentinfo search""".split()
)
#: Words that say where furniture stands or what it is made of: "site-footer" names a footer, "has-footer" what is around one.
PART_WORDS = set(
    """site main global primary secondary top bottom left right header area section block box bar wrap wrapper container inner outer
    list links link items item buttons button icons posts articles stories form widgets panel social media message
    slot unit space zone label text content law info policy user reader this""".split()
)
#: A class of tokens belongs to the template if it is on this part of the host's pages, and on two at least.
TEMPLATE_SHARE = 0.5
#: The element of the main text holds this part of the prose around it.
MAIN_SHARE = 0.7
#: A slot is a menu if links make up this part of its text.
LINK_SHARE = 0.75


def names_furniture(name: str, furniture: set[str]) -> bool:
    """Whether a whole class, id or role names furniture: by one of these words, and others only of PART_WORDS."""
    words = set(re.findall("[a-z]+", name))
    return not furniture.isdisjoint(words) and words <= furniture | FURNITURE_WORDS | PART_WORDS


@lru_cache(1 << 14)
def named(names: str) -> tuple[str, bool, bool]:
    """The words in these classes, ids and roles, and whether one of them names furniture or a header."""
    each = names.lower().split()
    words = "".join(f".{w}" for x in each for w in re.findall("[a-z]+", x))
    return words, any(names_furniture(x, FURNITURE_WORDS) for x in each), any(names_furniture(x, {"header"}) for x in each)


def element(name: str, rest: str) -> tuple[str, bool, bool]:
    """An element's token, and whether it is furniture or a header by name."""
    words, furniture, header = named(" ".join(map("".join, NAMED.findall(rest)))) if "=" in rest else ("", False, False)
    if name in WRAPPERS:
        return name + words, False, False
    return name + words, furniture or name in FURNITURE, header or name == "header"


def blocks(page: str) -> tuple[dict[str, list[int]], list[tuple[str, bool, str]]]:
    """What each path of structural elements holds on the page; and its blocks of text with their path, in page order, and whether that is furniture.

    A path holds its occurrences, and directly in it, furniture aside, the code points of prose and of links, and the main headings."""
    slots: dict[str, list[int]] = defaultdict(lambda: [0, 0, 0, 0])
    found: list[tuple[str, bool, str]] = []
    stack: list[tuple[str, str, bool]] = [("", "", False)]
    text: list[str] = []
    at = linked = 0
    link = heading = False
    hidden, inside = "", []  # The text element that is furniture, and the elements open in it.

    def take(piece: str) -> None:
        nonlocal linked
        if piece and not hidden:
            text.append(piece)
            linked += len(piece) if link else 0

    def close() -> None:
        nonlocal linked
        joined = " ".join(html.unescape("".join(text)).split())
        if joined:
            _, path, furniture = stack[-1]
            found.append((path, furniture, joined))
            if not furniture:
                slot = slots[path]
                slot[1] += max(0, len(joined) - linked)
                slot[2] += min(len(joined), linked)
                slot[3] += heading
        text.clear()
        linked = 0

    for tag in TAG.finditer(page):
        take(page[at : tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if hidden:
            if name not in BLOCKS and name != hidden:
                continue
            if tag["end"] and name in inside:
                del inside[len(inside) - 1 - inside[::-1].index(name) :]
                continue
            if not tag["end"] and (inside or hidden not in PARAGRAPHS and (name != hidden or name not in BLOCKS)):
                inside.append(name)
                continue
            hidden = ""
        if name == "br":
            take(" ")
        elif name == "a":
            link = not tag["end"]
        if name in BLOCKS:
            close()
            heading = name == "h1" and not tag["end"]
        if name not in STRUCTURE:
            # The head ends where text begins, even if its end tag is missing.
            if name in BLOCKS and stack[-1][0] == "head" and name != "title":
                stack.pop()
            if name and not tag["end"] and name not in EMPTY and element(name, tag["rest"])[1]:
                hidden, inside = name, []
        elif tag["end"]:
            link = False
            open_names = [x[0] for x in stack]
            if name in open_names:
                del stack[len(open_names) - 1 - open_names[::-1].index(name) :]
        else:
            if stack[-1][0] == "head":
                stack.pop()
            token, furniture, header = element(name, tag["rest"])
            # A header names the page, or the article that it stands in.
            furniture |= header and not any(x[0] in ARTICLE for x in stack)
            stack.append((name, f"{stack[-1][1]}/{token}", stack[-1][2] or furniture))
            slots[stack[-1][1]][0] += 1
    take(page[at:])
    close()
    return slots, found


class Slot(NamedTuple):
    """What the pages that have a path hold there, summed up. fixed: the same text on all of them, while they differ elsewhere."""

    path: str
    pages: int
    times: int
    prose: int
    links: int
    headings: int
    fixed: bool


def layout(template: list[Slot]) -> tuple[str, set[str]]:
    """The path of the element with the main text, and the slots that are furniture wherever they stand."""
    menus = {s.path for s in template if s.links > LINK_SHARE * (s.prose + s.links)}
    fixed = {s.path for s in template if s.fixed}
    prose: dict[str, int] = defaultdict(int)
    headings: dict[str, int] = defaultdict(int)
    inner: dict[str, list[str]] = defaultdict(list)
    own = {s.path: s.prose for s in template if s.path not in menus | fixed}
    for slot in template:
        if slot.path and slot.times == slot.pages:
            inner[slot.path.rpartition("/")[0]].append(slot.path)
        path = slot.path
        while slot.path in own and (slot.prose or slot.headings):
            prose[path] += slot.prose
            headings[path] += slot.headings
            if not path:
                break
            path = path.rpartition("/")[0]
    at = ""
    while not own.get(at) and inner[at]:
        best = max(inner[at], key=lambda path: (prose[path], path))
        if not prose[best] or prose[best] < MAIN_SHARE * prose[at] or headings[best] < MAIN_SHARE * headings[at]:
            break
        at = best
    return at, fixed | menus - {at} if prose[""] else fixed


def host(url: str) -> F.Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


#: Sums over the pages that have a path, and the ends of the digests of its text and of these pages' texts.
SUMS = ("pages", "vector", "times", "prose", "links", "headings")
ENDS = {"least": F.min, "greatest": F.max, "least_page": F.min, "greatest_page": F.max}


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SUMS and ENDS of each batch by host and path."""
    names = ["host", "path", *SUMS, *ENDS]
    for batch in spans.slices(batches, "html"):
        sums: dict[tuple[str, str], list] = {}
        for host_name, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
            slots, found = blocks(page or "")
            texts: dict[str, list[str]] = defaultdict(list)
            for path, _, text in found:
                texts[path].append(text)
            whole = xxhash.xxh64_intdigest("\n".join(text for _, furniture, text in found if not furniture)) >> 1
            own = xxhash.xxh64_intdigest(page or "")
            slots[""][0] = 1
            for path, held in slots.items():
                text = xxhash.xxh64_intdigest("\n".join(texts[path])) >> 1 if path in texts else -1
                vector = xxhash.xxh64_intdigest(f"{own} {held[0]}") >> 24
                row = sums.get((host_name, path))
                if row is None:
                    sums[host_name, path] = [1, vector, *held, text, text, whole, whole]
                else:
                    row[:6] = [x + y for x, y in zip(row, (1, vector, *held), strict=False)]
                    row[6:] = min(row[6], text), max(row[7], text), min(row[8], whole), max(row[9], whole)
        columns = zip(*[(*key, *row) for key, row in sums.items()], strict=True)
        yield pa.record_batch([pa.array(x, pa.string() if i < 2 else pa.int64()) for i, x in enumerate(columns)], names)


def _layouts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The layout of each host by its classes of slots."""
    for batch in batches:
        templates = [[Slot(**slot) for slots in classes for slot in slots] for classes in batch.column("classes").to_pylist()]
        found = [layout(template) for template in templates]
        columns = [batch.column("host"), pa.array([x for x, _ in found], pa.string()), pa.array([sorted(x) for _, x in found], pa.list_(pa.string()))]
        yield pa.record_batch(columns, ["host", "main", "furniture"])


def templates(pages: DataFrame) -> DataFrame:
    """For each host of two pages or more: main, the path of the element with the main text, and furniture, the slots that aren't.

    Only classes on many pages are gathered, so a host's template is about as long as one of its pages."""
    tokens = pages.mapInArrow(_tokens, f"host string, path string, {', '.join(f'{x} bigint' for x in (*SUMS, *ENDS))}")
    tokens = saved(tokens.groupBy("host", "path").agg(*[F.sum(x).alias(x) for x in SUMS], *[f(x).alias(x) for x, f in ENDS.items()]))
    hosts = tokens.where(F.col("path") == "").select("host", F.col("pages").alias("total"))
    valid = tokens.join(hosts, "host").where((F.col("pages") >= 2) & (F.col("pages") >= TEMPLATE_SHARE * F.col("total")))
    fixed = (F.col("least") == F.col("greatest")) & (F.col("least") >= 0) & (F.col("least_page") != F.col("greatest_page"))
    classes = valid.groupBy("host", "vector", "pages").agg(F.collect_list(F.struct(*Slot._fields[:-1], fixed.alias("fixed"))).alias("slots"))
    return saved(classes.groupBy("host").agg(F.collect_list("slots").alias("classes")).mapInArrow(_layouts, "host string, main string, furniture array<string>"))


def main_blocks(page: str, main: str | None, furniture: set[str]) -> list[str]:
    """The blocks of main text, given the layout of the page's host; if the page has no text there, by its own layout."""
    slots, found = blocks(page)

    def within(path: str, aside: set[str]) -> list[str]:
        return [text for at, named, text in found if not named and at not in aside and f"{at}/".startswith(f"{path}/")]

    texts = [] if main is None else within(main, furniture)
    if not texts:
        slots[""][0] = 1
        own, aside = layout([Slot(path, 1, *held, path in furniture) for path, held in slots.items()])
        texts = within(own, aside)
    return texts


def with_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of each row of `pages` (page_id, url, html).

    Blocks are in page order with an empty line between them. A page without main text,
    or with a null html, has an empty text. Pages without a url share one host."""
    pages = pages.select("page_id", "url", "html", host("url").alias("host"))
    kinds = {f.name: f.dataType.simpleString() for f in pages.schema}

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in spans.slices(batches, "html"):
            rows = zip(*[batch.column(x).to_pylist() for x in ("html", "main", "furniture")], strict=True)
            texts = ["\n\n".join(main_blocks(page or "", main, set(furniture or ()))) for page, main, furniture in rows]
            yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    joined = pages.join(templates(pages.select("host", "html")), "host", "left")
    return joined.mapInArrow(extracted, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars bigint")
