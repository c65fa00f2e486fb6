"""The main text of web pages: what is left without the template that the pages of a site share.

Every block of text at its place (a path of container elements) is a token, and its occurrence vector says how often it
occurs on each page of the site. Tokens with equal vectors form an equivalence class: they were written by the same part of
the template. A class is valid if it is on every page, or on most pages and made of several texts; a line that many articles
happen to quote is alone in its class. On a page, valid classes are nested into a template from the most common one
down: a class fits if all its texts lie in one slot of every class around it. What fills the remaining slots is the page's own
text, and so is a repeated heading that introduces such text.

Menus, footers, adverts, reader comments and other parts that markup names are never text. Words in a class, id or role that
an article may use as well, such as ``social``, are only evidence: their container is left out if the site has it on many
pages, or if it stands outside the article. Vectors are compared by a hash that is combined
map-side, so a site with very many pages is never gathered in one task.
"""

from __future__ import annotations

import html
import re
from bisect import bisect
from collections import Counter
from collections.abc import Collection, Iterator, Mapping
from functools import lru_cache
from hashlib import blake2b
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.llm.storage import PAGE_COLUMNS, read, stored

#: Elements whose content is never text of the page. Those in the second line hold the rest of a page that never closes them.
RAW = frozenset("noscript template svg math iframe object canvas select button label datalist".split())
SWALLOWING = frozenset("script style title textarea".split())
#: Elements that may close themselves.
FOREIGN = frozenset(("svg", "math"))
#: Elements that make up places. Others, such as paragraphs, are often left open.
CONTAINERS = frozenset("article aside body details dialog div fieldset footer form header main menu nav ol section table ul".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that begin and end a block of text.
BLOCKS = CONTAINERS | HEADINGS | frozenset(
    "address blockquote caption center dd dl dt figcaption figure hr legend li p pre summary tbody tfoot thead tr".split())
SPACES = frozenset(("br", "td", "th"))
#: Elements that are never part of the article, words in a class, id or role that name such parts, and words that hint at them.
ASIDE_TAGS = frozenset("aside dialog footer menu nav".split())
NAMED_WORDS = frozenset(
    "ad ads advert advertisement advertising comment comments disqus replies reply sponsor sponsored".split())
ASIDE_WORDS = NAMED_WORDS | frozenset(
    "aside banner breadcrumb breadcrumbs complementary consent cookie cookies copyright disclaimer footer form header login "
    "masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo recommended related search "
    "share sharing sidebar signup social subscribe toolbar widget".split())
MAIN_WORDS = frozenset("article content entry main post story".split())
#: Words that make a header the article's, not the site's, and a container with other words the article itself.
HEADED = frozenset("article entry post story".split())

#: The token that is once on every page.
PAGE = 0

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>|<[!?][^>]*>", re.S)
_CLOSING = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.I) for tag in RAW | SWALLOWING}
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Block(NamedTuple):
    """A block of text, its place (labels joined by ``/``) and the heading element it is in, if any.

    A block without text says that a container for the article begins; ``heading`` is its element.
    """

    place: str
    text: str
    heading: str


@lru_cache(maxsize=4096)
def label(tag: str, attributes: str) -> str:
    """An element's name in a place: its tag and the telling words of its class, id and role.

    Other words are left out: they can name the page, which would make the same place another one on every page.
    """
    names = " ".join("".join(found) for found in _NAMES.findall(attributes))
    return ".".join([tag, *sorted({w.lower() for w in _WORD.findall(names)} & (ASIDE_WORDS | MAIN_WORDS))])


def text_blocks(page: str) -> Iterator[Block]:
    """The blocks of text of a page in order, and the beginnings of containers for the article, so that empty ones show too."""
    stack: list[str] = []
    parts: list[str] = []
    heading = ""
    unclosed = set()
    at = 0

    def block() -> Iterator[Block]:
        text = " ".join("".join(parts).split())
        parts.clear()
        if text:
            yield Block("/".join(stack), text, heading)

    while found := _MARKUP.search(page, at):
        if found.start() > at:
            parts.append(html.unescape(page[at:found.start()]))
        at = found.end()
        closes, tag = bool(found[1]), (found[2] or "").lower()
        if tag in _CLOSING:
            if closes or tag in unclosed or (tag in FOREIGN and found[3].endswith("/")):
                continue
            end = _CLOSING[tag].search(page, at)
            if end:
                at = end.start()
            elif tag in SWALLOWING:
                at = len(page)
            else:
                unclosed.add(tag)
        elif tag in SPACES:
            parts.append(" ")
        elif tag in BLOCKS:
            yield from block()
            heading = tag if tag in HEADINGS and not closes else ""
            if tag in CONTAINERS and not closes:
                stack.append(label(tag, found[3]))
                if tag in ("article", "main") or (tag != "body" and not MAIN_WORDS.isdisjoint(stack[-1].split(".")[1:])):
                    yield Block("/".join(stack), "", tag)
            elif tag in CONTAINERS:
                for i in range(len(stack) - 1, -1, -1):
                    if stack[i].split(".", 1)[0] == tag:
                        del stack[i:]
                        break
    parts.append(html.unescape(page[at:]))
    yield from block()


@lru_cache(maxsize=65536)
def doubtful(place: str) -> tuple[tuple[str, bool, bool], ...] | None:
    """The containers of a place that may stand beside the article. None if the place surely does.

    Each comes with whether it is a form and whether it lies outside all that markup names as the article.
    """
    found = []
    length = 0
    inside = in_article = False
    for name in place.split("/"):
        tag, *words = name.split(".")
        length += len(name) + 1
        whole = tag in ("body", "main") or (tag == "article" and not in_article)
        headed = not HEADED.isdisjoint(words)
        if tag in ASIDE_TAGS or (tag == "header" and not (inside or headed)):
            return None
        if not whole and not headed and not NAMED_WORDS.isdisjoint(words):
            return None
        marked = tag != "body" and not MAIN_WORDS.isdisjoint(words)
        hints = ASIDE_WORDS.intersection(words) - ({"header"} if inside or headed else set())
        if not whole and (hints or tag == "form"):
            found.append((place[:length - 1], tag == "form", not (inside or marked)))
        in_article = in_article or tag == "article"
        inside = inside or marked or tag in ("article", "main")
    return tuple(found)


def own_blocks(page: str, fixtures: Collection[int] | None = None) -> list[Block]:
    """The blocks of a page that do not stand beside its article.

    ``fixtures`` are the containers that the site has on many pages, as tokens; None if nothing is known of the site. A form
    around the page's title or article is the page, not a form to fill in.
    """
    blocks, mains, pages = [], set(), set()
    for b in text_blocks(page):
        containers = doubtful(b.place)
        if containers is None:
            continue
        if b.text:
            blocks.append(b)
        else:
            mains.add(b.place)
        if b.heading in ("h1", "article", "main"):
            pages.update(container for container, is_form, _ in containers if is_form)

    @lru_cache(maxsize=None)
    def beside(container: str, is_form: bool, outside: bool) -> bool:
        if is_form:
            return container not in pages
        if fixtures is not None and token(container) in fixtures:
            return True
        return outside and (fixtures is None or any(not m.startswith(f"{container}/") and not container.startswith(m) for m in mains))

    return [b for b in blocks if not any(beside(*c) for c in doubtful(b.place))]


def token(*parts: str) -> int:
    """A place, or a place and a text there, as a 64-bit hash."""
    return int.from_bytes(blake2b("\0".join(parts).encode("utf-8", "replace"), digest_size=8).digest(), signed=True)


def template_blocks(blocks: list[Block], template: Mapping[int, tuple[int, int]]) -> set[int]:
    """Which blocks of a page the site's template wrote, by their numbers.

    ``template`` maps a text's token to its class and the number of pages that have the class. Classes are nested from the most common one down; one
    whose texts are spread over several slots of a class already placed is a coincidence and stays text.
    """
    found: dict[tuple[int, int], list[int]] = {}
    for i, b in enumerate(blocks):
        if (owner := template.get(token(b.place, b.text))) is not None:
            found.setdefault((-owner[1], owner[0]), []).append(i)
    placed: list[list[int]] = []
    for _, at in sorted(found.items()):
        if all(bisect(around, at[0]) == bisect(around, at[-1]) for around in placed):
            placed.append(at)
    written = {i for at in placed for i in at}
    # From the end, so that headings above a heading that stays are kept too.
    for i in sorted(written, reverse=True):
        if blocks[i].heading and i + 1 < len(blocks) and i + 1 not in written:
            written.remove(i)
    return written


def main_text(page: str, template: Mapping[int, tuple[int, int]] | tuple[()] = (), fixtures: Collection[int] | None = None) -> str:
    """The text of a page, one line for each block, without the ``template`` and what stands beside the article."""
    blocks = own_blocks(page, fixtures)
    written = template_blocks(blocks, template) if template else ()
    return "\n".join(b.text for i, b in enumerate(blocks) if i not in written)


def site_templates(pages: DataFrame) -> DataFrame:
    """What the pages of each site share: ``host``, ``template`` and ``fixtures``. ``pages`` has ``host`` and ``html``.

    ``template`` lists the texts of valid classes as tokens, each with its class and the pages that have it; ``fixtures`` lists
    the containers with a hint that are on at least three pages and a tenth of all. Pages with the same text count once, so
    copies of an article do not make it a template. Sites with fewer than three different pages are left out.
    """
    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
                blocks = [b for b in text_blocks(page or "") if b.text and doubtful(b.place) is not None]
                if not blocks:
                    continue
                whole = token(*(b.text for b in blocks))
                rows.append((host, whole, PAGE, False, 1))
                hinted = {container for b in blocks for container, is_form, _ in doubtful(b.place) or () if not is_form}
                rows += [(host, whole, token(container), False, 1) for container in hinted]
                rows += [(host, whole, token(*b), True, n) for b, n in Counter((b.place, b.text) for b in blocks).items()]
            columns = list(zip(*rows, strict=True)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.int64()), strict=True)],
                names=["host", "page", "token", "is_text", "times"])

    found = pages.select("host", "html").mapInArrow(tokens, "host string, page long, token long, is_text boolean, times long")
    vectors = found.groupBy("host", "token", "is_text", "page").agg(F.max("times").alias("times")).groupBy(
        "host", "token", "is_text").agg(F.bit_xor(F.xxhash64("page", "times")).alias("vector"), F.count("*").alias("pages"))
    repeated = stored(vectors.filter("pages > 2"), "repeated")
    sites = repeated.filter(F.col("token") == PAGE).select("host", F.col("pages").alias("site"))
    # The texts of a class are on the same pages, so a class and the valid classes of a site are no longer than a few pages.
    classes = repeated.filter("is_text").groupBy("host", "vector").agg(
        F.count("*").alias("texts"), F.max("pages").alias("support"), F.collect_list("token").alias("tokens"))
    valid = classes.join(sites, "host").filter("support = site or (2 * support > site and texts > 1)").groupBy("host").agg(
        F.flatten(F.collect_list(F.transform("tokens", lambda t: F.struct(
            t.alias("token"), F.col("vector").alias("class"), F.col("support").alias("pages"))))).alias("template"))
    fixed = repeated.filter(~F.col("is_text") & (F.col("token") != PAGE)).join(sites, "host").filter("10 * pages >= site").groupBy("host").agg(
        F.collect_list("token").alias("fixtures"))
    return sites.join(valid, "host", "left").join(fixed, "host", "left").select("host", "template", F.coalesce("fixtures", F.array()).alias("fixtures"))


def page_texts(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text``.

    Character references are decoded, white space inside a block becomes one space, and blocks are joined by
    line feeds. Menus, site headers, footers, sidebars, notices, adverts, forms, scripts, comments and what the
    site's template repeats are left out; nothing else is. Null and empty pages have an empty text. Pages without a url count as one
    site. Repeated rows are each returned. Other columns are ignored.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    named = pages.select("page_id", "url", "html", host.alias("host"))
    # Written first, so that its measured size decides between broadcasting it and shuffling the pages.
    templates = stored(site_templates(named), "templates")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, sites = [], {}
            for i, (host, page) in enumerate(zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True)):
                if host not in sites:
                    template, fixtures = (batch.column(c)[i].as_py() for c in ("template", "fixtures"))
                    sites[host] = ({t["token"]: (t["class"], t["pages"]) for t in template or ()},
                                   None if fixtures is None else frozenset(fixtures))
                texts.append(main_text(page or "", *sites[host]))
            yield pa.RecordBatch.from_pydict({
                "page_id": batch.column("page_id"), "url": batch.column("url"), "text": pa.array(texts, pa.string())})

    return named.join(templates, "host", "left").select("page_id", "url", "html", "host", "template", "fixtures").mapInArrow(
        extract, "page_id long, url string, text string")


def page_texts_at(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages in ``folder`` and its length in code points."""
    return page_texts(read(spark, folder, "pages", PAGE_COLUMNS)).withColumn("n_chars", F.length("text").cast("long"))
