"""Main text of web pages, without what a site repeats on its pages.

Every element of a page that holds text is hashed with all its content.  Counted
per host over all pages, the hashes show the site's template: elements that
recur on many pages with different content.  Those go, as do elements that say
by tag or class that they are no content.  Where a page marks its main part, the
text outside that is left out.

Pages also mark teasers and comments as articles.  The page's own article is the
one with most of the text; without one, it is the main part.  Neither it nor what
holds it is template, and inside it only containers can be: a paragraph that
many articles share is a quotation, not a menu.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalframe.llm.common import stored, without

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:"[^"]*"|'[^']*'|[^>"'])*)>""", re.S)
NAMED = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe template svg xmp".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
SECTIONS = frozenset("article main section".split())
TEXT_BLOCKS = INLINE | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre td th tr br figcaption".split())
NO_CONTENT = RAW | frozenset("head nav footer aside form button select dialog menu object canvas".split())
NO_CONTENT_WORDS = frozenset(
    "ad ads advert adverts advertisement banner promo sponsor sponsored cookie cookies consent notice notices alert "
    "comment comments respond disqus sidebar menu nav navigation navbar breadcrumb breadcrumbs footer share sharing "
    "social related newsletter subscribe popup modal complementary contentinfo".split())
# Whole names; has-sidebar or no-sidebar tell of a layout around the text.
NO_CONTENT_NAMES = NO_CONTENT_WORDS | {
    f"{word}-{part}" for word in NO_CONTENT_WORDS for part in "area bar block box buttons form links list section widget".split()
} | frozenset("main-menu main-nav main-navigation site-footer site-navigation page-footer related-articles "
              "related-posts".split())
# An opening tag of the first set ends an open element of the second.
ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 "
                           "header hr main nav ol p pre section table ul".split())
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"},
            "option": {"option"}}


@dataclass
class Element:
    tag: str
    no_content: bool = False
    parts: list = field(default_factory=list)
    digest: int = 0
    is_article: bool = False
    holds_article: bool = False


def parse(source: str) -> Element:
    """Element tree of a page; unclosed and stray tags are tolerated."""
    root = Element("html")
    stack, at = [root], 0
    while found := MARKUP.search(source, at):
        if found.start() > at:
            stack[-1].parts.append(html.unescape(source[at:found.start()]))
        at = found.end()
        if found["tag"] is None:
            continue
        tag = found["tag"].lower()
        if found["end"]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if depth:
                del stack[depth:]
            continue
        closes = SIBLINGS.get(tag, set()) | ({"p"} if tag in ENDS_PARAGRAPH else set())
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag in closes:
                del stack[i:]
                break
            if stack[i].tag not in INLINE and stack[i].tag != "p":
                break
        names = " ".join(NAMED.findall(found["rest"])).lower().replace("_", "-")
        element = Element(tag, tag in NO_CONTENT or (tag not in ("html", "body", "article", "main") and
                                                     not NO_CONTENT_NAMES.isdisjoint(re.split(r"[\s\"']+", names))))
        stack[-1].parts.append(element)
        if tag in RAW:
            close = re.compile(rf"</{re.escape(tag)}[^>]*>|\Z", re.I).search(source, at)
            at = close.end()
        elif tag not in VOID and not found["rest"].endswith("/"):
            stack.append(element)
    if at < len(source):
        stack[-1].parts.append(html.unescape(source[at:]))
    _mark_article(root)
    return root


def _mark_article(root: Element) -> None:
    """Mark the page's own article and the elements that hold it, which are content whatever their names.

    Beside an article, a header that belongs to no section is the site's, so no content.
    """
    found, above = [root], [-1]
    for at, element in enumerate(found):
        inner = [p for p in element.parts if isinstance(p, Element) and p.tag not in NO_CONTENT]
        found += inner
        above += [at] * len(inner)
    size = [sum(len(p.strip()) for p in e.parts if isinstance(p, str)) for e in found]
    for at in range(len(found) - 1, 0, -1):
        size[above[at]] += size[at]
    own = [i for i, e in enumerate(found) if e.tag == "article" and 2 * size[i] > size[0]]
    own += [i for i, e in enumerate(found) if e.tag == "main" and size[i]]
    if own:
        found[own[0]].is_article = True
        at = own[0]
        while at >= 0:
            found[at].holds_article, found[at].no_content = True, False
            at = above[at]
        in_section = [False]
        for element, at in zip(found[1:], above[1:]):
            in_section.append(in_section[at] or element.tag in SECTIONS)
            if element.tag == "header" and not in_section[-1] and not element.holds_article:
                element.no_content = True


def _walk(root: Element) -> Iterator[tuple[Element, bool]]:
    """All elements with content after their children, and whether each lies in the page's article."""
    todo = [(root, False, False)]
    while todo:
        element, inside, done = todo.pop()
        if done:
            yield element, inside
            continue
        todo.append((element, inside, True))
        within = inside or element.is_article
        todo += [(p, within, False) for p in element.parts if isinstance(p, Element) and not p.no_content]


def template_candidates(root: Element) -> list[int]:
    """Hash every element and return the hashes of those that could be template."""
    found = []
    for element, inside in _walk(root):
        inner = [str(p.digest) if isinstance(p, Element) else " ".join(p.split()) for p in element.parts]
        inner = [p for p in inner if p and p != "0"]
        if inner:
            element.digest = xxhash.xxh3_64_intdigest("\x1f".join([element.tag, *inner])) - 2**63 or 1
            if not element.holds_article and element.tag not in ("html", "body") and not (
                    inside and element.tag in TEXT_BLOCKS):
                found.append(element.digest)
    return found


def main_text(root: Element, template: frozenset[int] = frozenset()) -> str:
    """Text of the main part, or of the whole page if it marks none with text, in page order."""
    main: list[str] = []
    whole: list[str] = []
    todo: list[tuple[object, bool, bool]] = [(root, False, False)]
    while todo:
        part, in_main, in_article = todo.pop()
        if isinstance(part, Element):
            quotation = in_article and part.tag in TEXT_BLOCKS
            if not part.no_content and (part.digest not in template or part.holds_article or quotation):
                in_main = in_main or part.tag == "main"
                in_article = in_article or part.is_article
                gap = [] if part.tag in INLINE else [(" ", in_main, in_article)]
                todo += gap + [(p, in_main, in_article) for p in reversed(part.parts)] + gap
                continue
            part = " "
        whole.append(part)
        if in_main:
            main.append(part)
    return " ".join("".join(main).split()) or " ".join("".join(whole).split())


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hosts, keys, digests, texts = [], [], [], []
        for host, key, source in zip(batch.column("host").to_pylist(), batch.column("key").to_pylist(), batch.column("html")):
            root = parse(source.as_py() or "")
            own = set(template_candidates(root))
            if own:
                article = next((e for e, _ in _walk(root) if e.is_article), root)
                hosts += [host] * len(own)
                keys += [key] * len(own)
                digests += own
                texts += [xxhash.xxh3_64_intdigest(main_text(article)) - 2**63] * len(own)
        yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(keys, pa.int64()),
                                          pa.array(digests, pa.int64()), pa.array(texts, pa.int64())],
                                         ["host", "key", "digest", "page"])


def page_templates(pages: DataFrame, min_pages: int = 5) -> DataFrame:
    """``(host, key, template)``: hashes of the elements of each page that are its host's template.

    ``pages`` has ``host``, ``key`` (a hash of the page) and ``html``.  An element
    counts once for each distinct main text it appears with, so copies of one
    page are no template; with ``min_pages`` of them it is.  Pages without
    template have no row.
    """
    seen = stored(pages.mapInArrow(_candidates, "host string, key long, digest long, page long"), "page-elements")
    template = stored(seen.select("host", "digest", "page").distinct().groupBy("host", "digest").agg(F.count("*").alias("n"))
                      .where(F.col("n") >= min_pages).select("host", "digest"), "site-templates")
    return stored(seen.join(template, ["host", "digest"]).groupBy("host", "key")
                  .agg(F.collect_set("digest").alias("template")), "page-templates")


def extract_text(pages: DataFrame, url: str = "url", source: str = "html", name: str = "text",
                 min_pages: int = 5) -> DataFrame:
    """Add the main text of every page as column ``name``, replacing one of that name.

    Character references are decoded; white space inside and between blocks
    becomes one space.  Null and empty pages have an empty text.  Pages whose URL
    names no host count as one site.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url), r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)", 1)), F.lit(""))
    keyed = (without(pages, name) if name.lower() not in (url.lower(), source.lower()) else pages).withColumns(
        {"_host": host, "_key": F.xxhash64(F.col(source))})
    templates = page_templates(keyed.select(F.col("_host").alias("host"), F.col("_key").alias("key"),
                                            F.col(source).alias("html")), min_pages)
    templates = templates.withColumnsRenamed({"host": "_of", "key": "_page", "template": "_template"})

    @F.arrow_udf("string")
    def text_of(sources: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for page, template in zip(sources, found.to_pylist()):
            root = parse(page.as_py() or "")
            if template:
                template_candidates(root)
            out.append(main_text(root, frozenset(template or ())))
        return pa.array(out, pa.string())

    return (keyed.join(templates, (F.col("_host") == F.col("_of")) & (F.col("_key") == F.col("_page")), "left")
            .withColumn(name, text_of(F.col(source), F.col("_template")))
            .drop("_host", "_key", "_of", "_page", "_template"))
