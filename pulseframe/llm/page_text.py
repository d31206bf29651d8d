"""Main text of web pages, by wrappers inferred from the pages of each host.

Pages of one host are mostly filled-in templates. A page becomes a stream of tokens: tags with
their classes, and digests of the texts between them. Runs that repeat are folded into repeated groups. The
streams of a host are then aligned one after the other. What they share stays, what only some
have becomes an optional group, and where their texts differ is a slot, so the result, the wrapper, is a
regular expression without unions. The innermost element that holds nearly all text of the slots is the main part of
that host's pages. Elements next to the article whose text never changes, such as menus without a telling name, are left out.

Streams are folded, and those of one form merged, before any are brought together, and a host's streams are
first aligned in many small groups, so a host with a third of all pages is no single task's work.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Callable, Collection, Iterator
from difflib import SequenceMatcher

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseframe.llm.storage import stored
from pulseframe.llm.words import chunks

#: A text in a stream: its digest, or "*" for a slot whose text differs, and its length.
_TEXT = re.compile(r"#([0-9a-f]+|\*):(\d+)")
#: Share of the differing text that the main element holds at least.
MAIN_SHARE = 0.98
#: Pages of a host from which on a text that never changes counts as part of the template.
TEMPLATE_PAGES = 3
#: A host's distinct streams are aligned in so many groups, and the groups' wrappers after them.
GROUPS = 32
#: Longest run of tokens that is looked for as a repeated group.
LONGEST_GROUP = 8

#: Elements whose content is not text of the page.
_NO_TEXT = set("script style noscript template svg math iframe object canvas textarea select title video audio".split())
# Possessive repeats: what does not end as a tag fails at once.
_TAG = re.compile(r"<(/?)([a-z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>", re.I)
_PLAIN_TAG = re.compile(r"<(/?)([a-z][^\s/>]*+)([^>]*+)>", re.I)
_ENDS = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in _NO_TEXT}
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements without an end tag, and those that only shape text inside a block.
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements whose end tag may be missing; one ends where the next begins.
_OPEN_ENDED = set("p li tr td th dt dd option".split())
#: Elements whose text is not part of an article, and words that name such parts in class, id or role.
_ASIDE = set("nav footer aside form button dialog menu head".split())
_ASIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner popup modal overlay cookie cookies consent gdpr "
    "notice notices alert nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar header masthead footer "
    "contentinfo sidebar aside complementary widget related recommended newsletter subscribe signup login search share sharing social "
    "comment comments respond disqus replies".split()
)
#: Words that say nothing about what a part is for; the word before them does.
_PLAIN_WORDS = set(
    "area articles bar block box buttons container content icons inner items left links list main outer posts right section slot stories text "
    "tools top unit wrap wrapper".split()
)
_TEXT_BLOCKS = set("ul ol dl blockquote pre h1 h2 h3 h4 h5 h6 table tbody thead figure".split())
_MAIN = ("article", "main")
_MAIN_WORDS = set("article main content post entry story articlebody".split())


def _names_aside(names: str) -> bool:
    """Whether a class, id or role is for a part beside the article: "comment-list" and "ad" are, "share-price-table" isn't."""
    for name in names.split():
        words = [word for word in re.split(r"[^a-z]+", name) if word]
        while len(words) > 1 and words[-1] in _PLAIN_WORDS:
            words.pop()
        if words and words[-1] in _ASIDE_WORDS:
            return True
    return False


class Element:
    """An open element: its tag with names, and whether text in it belongs to the main part."""

    __slots__ = ("tag", "key", "aside")

    def __init__(self, tag: str, attributes: str, outer: "Element | None"):
        names = " ".join(next(filter(None, m), "") for m in _NAMES.findall(attributes)).lower() if "=" in attributes else ""
        self.tag = tag
        self.key = f"{tag}.{'.'.join(names.split())}" if names else tag
        aside = tag in _ASIDE or bool(names) and tag not in ("html", "body", *_MAIN) and _names_aside(names)
        # A header is the page's own unless it stands in an article.
        self.aside = aside or outer is not None and outer.aside or tag == "header" and (outer is None or outer.tag not in _MAIN)


def markup(page: str) -> Iterator[tuple[str, str, str]]:
    """("text", value, ""), ("open", tag, attributes) and ("close", tag, "") in page order, each character read once or twice.

    A comment or an element without text that never ends goes on to the end of the page. A tag whose quotes never
    close ends at the next ">", and so do all tags after it.
    """
    at, tags = 0, _TAG
    while at < len(page):
        start = page.find("<", at)
        if start < 0:
            yield "text", page[at:], ""
            return
        if start > at:
            yield "text", page[at:start], ""
        if page.startswith("<!--", start):
            end = page.find("-->", start + 4)
            at = end + 3 if end >= 0 else len(page)
        elif page[start + 1 : start + 2] in ("!", "?"):
            end = page.find(">", start)
            at = end + 1 if end >= 0 else len(page)
        elif not re.match("/?[a-zA-Z]", page[start + 1 : start + 3]):
            yield "text", "<", ""
            at = start + 1
        else:
            found = tags.match(page, start)
            if not found and tags is _TAG:
                tags = _PLAIN_TAG
                found = tags.match(page, start)
            if not found:  # the page ends within a tag
                return
            tag, at = found[2].lower(), found.end()
            if found[1]:
                yield "close", tag, ""
            elif tag not in _NO_TEXT:
                yield "open", tag, found[3]
            elif not found[3].endswith("/"):
                end = _ENDS[tag].search(page, at)
                at = end.end() if end else len(page)


def parts(page: str) -> Iterator[tuple[str, str, list[Element]]]:
    """("text" | "open" | "close", value, open elements) in page order; missing end tags are borne with."""
    stack: list[Element] = []
    for kind, value, attributes in markup(page):
        if kind == "text":
            yield "text", value, stack
        elif value in _INLINE or value in _VOID:
            yield ("text", " ", stack) if value in ("br", "hr", "img") else ("inline", value, stack)
        elif kind == "close":
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i].tag == value), None)
            if depth is not None:
                del stack[depth:]
            yield "close", value, stack
        else:
            if value in _OPEN_ENDED and stack and stack[-1].tag == value:
                stack.pop()
            stack.append(Element(value, attributes, stack[-1] if stack else None))
            yield "open", stack[-1].key, stack


def form(tokens: str) -> str:
    """The tokens without digests and lengths of their texts."""
    return _TEXT.sub("#", tokens)


def _with_texts(tokens: str, others: str, length: Callable[[int, int], int]) -> str:
    """Tokens whose texts are combined with those of tokens of the same form; where they differ is a slot."""
    theirs = iter(_TEXT.findall(others))

    def combine(own: re.Match) -> str:
        digest, size = next(theirs)
        return f"#{own[1] if own[1] == digest else '*'}:{length(int(own[2]), int(size))}"

    return _TEXT.sub(combine, tokens)


def fold(tokens: list[str]) -> list[str]:
    """Runs that follow each other more than once become one repeated group, written "(a b)+"."""
    out: list[str] = []
    forms: list[str] = []
    for token in tokens:
        out.append(token)
        forms.append(form(token))
        for size in range(1, min(LONGEST_GROUP, len(out) - 1) + 1):
            before = forms[-size - 1]
            if before[0] == "(" and before == f"({' '.join(forms[-size:])})+":
                out[-size - 1 :] = [_with_texts(out[-size - 1], " ".join(out[-size:]), int.__add__)]
                del forms[-size:]
                break
            if before == forms[-1] and len(out) >= 2 * size and forms[-size:] == forms[-2 * size : -size]:
                group = _with_texts(" ".join(out[-2 * size : -size]), " ".join(out[-size:]), int.__add__)
                out[-2 * size :] = [f"({group})+"]
                forms[-2 * size :] = [form(out[-1])]
                break
    return out


def stream(page: str) -> str:
    """The folded token stream of a page's blocks, one token a line."""
    tokens: list[str] = []
    texts: list[str] = []

    def end_text() -> None:
        if text := " ".join(" ".join(texts).split()):
            tokens.append(f"#{zlib.crc32(text.encode()):x}:{len(text)}")
        texts.clear()

    for kind, value, _ in parts(page):
        if kind == "text":
            texts.append(value)
        elif kind != "inline":
            end_text()
            if kind == "open":
                tokens.append(f"<{value}>")
            elif value not in _OPEN_ENDED:
                tokens.append(f"</{value}>")
    end_text()
    return "\n".join(fold(tokens))


def align(wrapper: list[str], tokens: list[str]) -> list[str]:
    """The wrapper widened to match the tokens too: what either lacks becomes optional, written "a?"."""
    bare = [form(token.removesuffix("?")) for token in wrapper]
    other = [form(token.removesuffix("?")) for token in tokens]
    out: list[str] = []
    same = [("equal", 0, len(bare), 0, len(other))] if bare == other else SequenceMatcher(None, bare, other, autojunk=False).get_opcodes()
    for kind, a, b, c, d in same:
        if kind == "equal":
            out += [_with_texts(x if x.endswith("?") else y, y if x.endswith("?") else x, max) for x, y in zip(wrapper[a:b], tokens[c:d])]
        else:
            out += [f"{x}?" for x in fold([x.removesuffix("?") for x in wrapper[a:b] + tokens[c:d]])]
    return out


def main_part(wrapper: list[str], pages: int) -> list[str]:
    """The main element's name ("" if the text has no element in common), and after it those of elements to leave out as their text never changes."""
    stack: list[Element] = []
    places: list[int] = []
    elements: list[tuple[Element, int]] = []
    texts: list[tuple[list[int], bool, int]] = []
    for token in re.findall(r"<[^>\n]+>|#[0-9a-f*]+:\d+", " ".join(wrapper)):
        if found := _TEXT.fullmatch(token):
            if not (stack and stack[-1].aside):
                texts.append((list(places), found[1] == "*", int(found[2])))
        elif token.startswith("</"):
            while stack:
                places.pop()
                if stack.pop().tag == token[2:-1]:
                    break
        else:
            tag, _, names = token[1:-1].partition(".")
            if tag not in _OPEN_ENDED:
                stack.append(Element(tag, f'class="{names.replace(".", " ")}"', stack[-1] if stack else None))
                stack[-1].key = token[1:-1]
                places.append(len(elements))
                elements.append((stack[-1], len(stack)))
    if any(differs for _, differs, _ in texts):
        slots = [text for text in texts if text[1]]
    else:
        slots = texts
    held: Counter[int] = Counter()
    for within, _, size in slots:
        held.update(dict.fromkeys(within, size))
    total = sum(size for _, _, size in slots)
    fit = [i for i in held if held[i] >= MAIN_SHARE * total and elements[i][0].tag not in _TEXT_BLOCKS]

    def named(i: int) -> bool:
        element = elements[i][0]
        return element.tag in _MAIN or not _MAIN_WORDS.isdisjoint(re.split(r"[^a-z]+", element.key.partition(".")[2]))

    # An article's name decides where most of the text is in it; the outermost element so named has its title too.
    names = [i for i in held if 2 * held[i] > total and named(i)]
    main = min(names) if names else max(fit, key=lambda i: elements[i][1], default=None)
    still: set[str] = set()
    if pages >= TEMPLATE_PAGES and not names:
        changing = {elements[i][0].key for within, differs, _ in texts if differs for i in within}
        still = {elements[i][0].key for within, _, _ in texts for i in within if elements[i][0].tag not in _TEXT_BLOCKS} - changing
    return ["" if main is None else elements[main][0].key, *sorted(still)]


def extract(page: str, main: str | None, still: Collection[str] = ()) -> str:
    """Blocks of text inside the main element, one a line; of the whole page if it has no such element.

    Elements named in `still` are left out.
    """
    inside: list[str] = []
    outside: list[str] = []
    block: list[str] = []
    into = outside
    for kind, value, stack in parts(page):
        if kind == "text":
            if stack and (stack[-1].aside or still and any(x.key in still for x in stack)):
                continue
            if not block:
                into = inside if any(x.key == main for x in stack) else outside
            block.append(value)
        elif kind != "inline" and block:
            if text := " ".join(html.unescape("".join(block)).split()):
                into.append(text)
            block = []
    if block and (text := " ".join(html.unescape("".join(block)).split())):
        into.append(text)
    return "\n".join(inside or outside)


def _merged(own: pd.DataFrame) -> pd.DataFrame:
    wrapper: list[str] | None = None
    for tokens in sorted(own["stream"], key=lambda x: (len(x), x)):
        wrapper = align(wrapper, tokens.split("\n")) if wrapper else tokens.split("\n")
    return pd.DataFrame({"host": own["host"].iloc[:1], "stream": ["\n".join(wrapper or [])], "pages": [own["pages"].sum()]})


def wrappers(pages: DataFrame) -> DataFrame:
    """(host, wrapper, main) of all hosts in (host, html); `main` is as `main_part` gives it."""

    def streams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "html"):
                # Pages of one form are merged here, so that only their slots are left to align.
                found: dict[tuple[str, str], tuple[str, int]] = {}
                for host, page in zip(part.column("host").to_pylist(), part.column("html").to_pylist()):
                    tokens = stream(page or "")
                    key = (host, form(tokens))
                    known, count = found.get(key, (tokens, 0))
                    found[key] = _with_texts(known, tokens, max), count + 1
                hosts, merged, counts = zip(*((host, tokens, count) for (host, _), (tokens, count) in found.items()))
                columns = [pa.array(hosts, pa.string()), pa.array(merged, pa.string()), pa.array(counts, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["host", "stream", "pages"])

    schema = "host string, stream string, pages long"
    distinct = pages.mapInArrow(streams, schema).where("stream != ''").groupBy("host", "stream").agg(F.sum("pages").alias("pages"))
    group = F.pmod(F.xxhash64("stream"), F.lit(GROUPS))
    partly = distinct.groupBy("host", group).applyInPandas(lambda key, own: _merged(own), schema)
    merged = partly.groupBy("host").applyInPandas(_merged, schema)
    main = F.udf(lambda wrapper, count: main_part(wrapper.split("\n"), count), "array<string>")
    return merged.select("host", F.col("stream").alias("wrapper"), main("stream", "pages").alias("main"))


def page_texts(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url and text.

    `pages` needs page_id, url and html; other columns are ignored. The text has the article's
    blocks in page order, one a line, with character references decoded and white space inside a
    block made one space. Menus, headers, footers, sidebars, notices, adverts, forms and reader
    comments are left out. Repeated rows each give their own text. Pages without a host are a host of their own. A null page, or one
    without text, gives an empty text.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[^/?#]*//([^/?#]+)", 1)), F.lit(""))
    rows = pages.select("page_id", "url", host.alias("host"), F.col("html").cast("string").alias("html"))
    mains = stored(wrappers(rows.select("host", "html")), "wrappers").select("host", "main")

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "html"):
                found = [extract(page or "", main[0] if main else None, (main or [])[1:]) for page, main in zip(part.column("html").to_pylist(), part.column("main").to_pylist())]
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(found, pa.string())], names=["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return rows.join(mains, "host", "left").select("page_id", "url", "html", "main").mapInArrow(texts, f"page_id {kind}, url string, text string")
