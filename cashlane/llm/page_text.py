"""The main text of web pages, told from the rest by what a site's pages have in common.

Pages of one host are merged into a style tree: a node for every path of block
elements, with how its branches look and read on each page. Branches that look
and read alike everywhere have little entropy and are the site's frame, not the
page's content; they are cut from each page. Branches of one page that share a path and
names can't be told apart by their place, so each is judged by its own text: it
goes if most pages have it word for word. Where the markup itself names a branch
(a footer, an article), the name decides.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashlane.llm.textbytes import bounded, durable
from cashlane.llm.url_filter import host_and_path

#: A branch is judged once so many different pages of its host have it.
MIN_PAGES = 5
#: Branches below this mean of presentation and content entropy (0: always alike, 1: never) are cut.
MIN_IMPORTANCE = 0.25
#: One of several branches alike in path and names is cut if this share of the pages has its very text.
COMMON_SHARE = 0.5
#: Cut branches of all hosts are broadcast up to this number, else joined by host.
BROADCAST_BRANCHES = 100_000
#: Pages of one host are joined in so many groups.
HOST_GROUPS = 16

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^<>"']|"[^"]*"|'[^']*')*+)>|<[a-zA-Z/!?][^>]*>""", re.S)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)

_SIGNS = {"class": ".", "id": "#", "role": "@"}

_CONTAINERS = frozenset("html body main article section div nav aside header footer form ul ol dl table figure fieldset details dialog menu".split())
_TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd thead tbody tfoot tr td th caption pre blockquote figcaption address summary center hr button select option legend".split())
_WITHOUT_TEXT = frozenset("script style noscript template svg annotation annotation-xml iframe object textarea title".split())  # annotations repeat a formula unseen
_VOID = frozenset({"hr"})
# An element that starts ends an open one of these at the top.
_ENDS = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"td", "th", "tr", "p"}, "td": {"td", "th", "p"},
         "th": {"td", "th", "p"}, "option": {"option"}}

_FRAME_TAGS = frozenset("head nav aside header footer form menu dialog button select fieldset".split())
_MAIN_TAGS = frozenset({"article", "main"})
# Parts of class, id and role names by which sites mark what is not their article.
_FRAME_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies discussion disqus footer header masthead menu menubar modal nav navbar navigation newsletter "
    "notice notices pagination popup promo promotion related replies respond search share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget widgets".split())
# Of these, words that an article's own sections are named by, too, if their heading has the word.
_TOPIC_NAMES = frozenset(
    "advertisement advertising banner consent cookie cookies discussion header menu modal navigation newsletter notice notices "
    "promotion related replies search share sharing social sponsor widget widgets".split())
# An article's own title may stand in a branch of this name.
_TITLE_NAMES = frozenset({"header"})
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_COMMENT_NAMES = frozenset("comment comments discussion disqus replies respond".split())


@dataclass
class _Node:
    tag: str
    names: tuple[str, ...]  # as in CSS: .class, #id; and @role
    parent: int
    key: int
    children: list[str] = field(default_factory=list)
    holds_main: bool = False


def parse(source: str) -> tuple[list[_Node], list[tuple[int, str]]]:
    """Block elements of a page in order, and its blocks of text with the element each stands in."""
    nodes, blocks = [_Node("", (), -1, 0)], []
    stack, run, at = [0], [], 0

    def end_block() -> None:
        text = " ".join(html.unescape("".join(run)).split())
        run.clear()
        if text:
            blocks.append((stack[-1], text))

    last = source.rfind(">")
    while at <= last and (found := _TOKEN.search(source, at)):
        run.append(source[at:found.start()])
        at = found.end()
        tag = (found[2] or "").lower()
        if tag in _WITHOUT_TEXT:
            if not found[1] and not found[3].endswith("/"):
                closing = re.compile(rf"</{tag}[^>]*>", re.I).search(source, at)
                at = closing.end() if closing else len(source)
        elif tag == "br":
            run.append(" ")
        elif tag in _CONTAINERS or tag in _TEXT_BLOCKS or tag == "head":
            end_block()
            if found[1]:
                if (place := next((i for i in range(len(stack) - 1, 0, -1) if nodes[stack[i]].tag == tag), 0)):
                    del stack[place:]
                continue
            ended = _ENDS.get(tag, {"p"})
            while nodes[stack[-1]].tag in ended:
                stack.pop()
            if tag in _VOID:
                continue
            names = tuple(_SIGNS[kind.lower()] + name for kind, a, b, c in _NAMES.findall(found[3]) for name in (a or b or c).lower().split())
            parent = nodes[stack[-1]]
            parent.children.append(tag)
            key = zlib.crc32(" ".join((tag, *names)).encode("utf-8", "replace"), parent.key)
            nodes.append(_Node(tag, names, stack[-1], key))
            stack.append(len(nodes) - 1)
    # No tag ends here any more; looking for one would read the rest again and again.
    run.append(source[at:].partition("<!--")[0])
    end_block()
    return nodes, blocks


def _heading_words(nodes: list[_Node], blocks: list[tuple[int, str]]) -> list[frozenset[str]]:
    """The words of the first heading in each element."""
    words: list[frozenset[str] | None] = [None] * len(nodes)
    for place, text in blocks:
        if nodes[place].tag in _HEADINGS:
            own = frozenset(re.split(r"[^a-z]+", text.lower()))
            while place >= 0 and words[place] is None:
                words[place], place = own, nodes[place].parent
    return [own or frozenset() for own in words]


def _text_digests(nodes: list[_Node], blocks: list[tuple[int, str]]) -> list[int]:
    """A digest of all text in each element, 0 if it has none."""
    texts = [0] * len(nodes)
    for place, text in blocks:
        data = text.encode("utf-8", "replace")
        while place >= 0:
            texts[place] = zlib.crc32(data, texts[place])
            place = nodes[place].parent
    return texts


def _repeated_keys(nodes: list[_Node]) -> set[int]:
    """Keys that several containers of the page share."""
    return {key for key, n in Counter(node.key for node in nodes if node.tag in _CONTAINERS).items() if n > 1}


def _own_key(key: int, words: int) -> int:
    """The key of a branch that is told from others of its kind by its text."""
    return key << 31 ^ words


def _marked(node: _Node, names: frozenset[str]) -> bool:
    return any(part in names for name in node.names for part in re.split(r"[^a-z]+", name))


def _marked_in_article(node: _Node, heading: frozenset[str]) -> bool:
    """Whether names mark part of an article as frame beyond doubt.

    Ids are often made from the words of a heading, so one counts only if it is a
    frame's name as a whole, and never on a heading itself. A paper's section
    "Discussion" may be named so; a branch without such a heading is no topic,
    unless it is a section with another heading of its own.
    """
    topics = _TOPIC_NAMES & heading
    if node.tag == "section" and heading and not heading & (_FRAME_NAMES - _TOPIC_NAMES):
        topics = _TOPIC_NAMES
    for name in node.names:
        parts = [part for part in re.split(r"[^a-z]+", name) if part]
        known = _FRAME_NAMES if name[0] == "@" else _FRAME_NAMES - _TITLE_NAMES - topics
        if name[0] == "#" and (len(parts) > 1 or node.tag in _HEADINGS):
            continue
        if any(part in known for part in parts):
            return True
    return False


def main_text(source: str, cut: frozenset[int] = frozenset()) -> str:
    """The page's article, one line per block; ``cut`` holds the keys of its site's unimportant branches."""
    nodes, blocks = parse(source)
    main = []
    for node in nodes:
        above = nodes[node.parent] if node.parent >= 0 else None
        inside_frame = above is not None and (above.tag in _FRAME_TAGS or _marked(above, _COMMENT_NAMES) or main[node.parent] == "frame")
        main.append("frame" if inside_frame else "main" if node.tag in _MAIN_TAGS and not _marked(node, _FRAME_NAMES) else "")
    for place, node in enumerate(nodes):
        while main[place] == "main" and node.parent >= 0 and not nodes[node.parent].holds_main:
            node = nodes[node.parent]
            node.holds_main = True
    keys = [node.key for node in nodes]
    if cut and (repeated := _repeated_keys(nodes)):
        keys = [_own_key(key, words) if key in repeated else key for key, words in zip(keys, _text_digests(nodes, blocks))]
    has_main, kept = "main" in main, []
    for node, kind, key, heading in zip(nodes, main, keys, _heading_words(nodes, blocks)):
        above, in_main = kept[node.parent] if node.parent >= 0 else (True, not has_main)
        in_article = has_main and in_main and node.tag not in _MAIN_TAGS
        unwanted = node.tag in _FRAME_TAGS or (
            node.tag not in ("", "html", "body") and kind != "main" and not node.holds_main
            and ((_marked_in_article(node, heading) if in_article else _marked(node, _FRAME_NAMES)) or (node.tag in _CONTAINERS and key in cut)))
        kept.append((above and not unwanted, in_main or kind == "main"))
    return "\n".join(text for place, text in blocks if all(kept[place]))


def _branches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each container of each page: its key, and digests of how it looks (tags within) and reads, and of the page.

    Containers that share a key have no look; one more row without words counts their page.
    """
    for batch in bounded(batches, 1):
        rows = []
        for host, source in zip(*(batch.column(i).to_pylist() for i in (0, 1))):
            nodes, blocks = parse(source or "")
            texts, repeated = _text_digests(nodes, blocks), _repeated_keys(nodes)
            rows += [(host, node.key, zlib.crc32(" ".join(node.children).encode()), words, texts[0])
                     for node, words in zip(nodes, texts) if node.tag in _CONTAINERS and node.key not in repeated]
            rows += {(host, node.key, None, each, texts[0]) for node, words in zip(nodes, texts) if node.key in repeated for each in (0, words)}
        columns = list(zip(*rows)) or [()] * 5
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), *(pa.array(c, pa.int64()) for c in columns[1:])],
                                         ["host", "branch", "look", "words", "page"])


def unimportant_branches(pages: DataFrame) -> DataFrame:
    """host and branches: keys of the branches that are much alike on all its pages; ``pages`` has host and html."""
    rows = pages.filter("host != ''").select("host", "html").mapInArrow(
        _branches, "host string, branch long, look long, words long, page long")
    feature = lambda kind, value: F.struct(F.lit(kind).alias("kind"), F.col(value).alias("value"))
    features = F.explode(F.when(F.col("look").isNull(), F.array(feature("one of several", "words")))
                         .otherwise(F.array(feature("look", "look"), feature("words", "words")))).alias("feature")
    counts = durable(rows.select("host", "branch", "page", features).distinct()  # copies of a page say nothing about its site
                     .groupBy("host", "branch", "feature").agg(F.count("*").alias("n")))
    entropy = (counts.filter("feature.kind != 'one of several'").groupBy("host", "branch", "feature.kind")
               .agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.log2("n")).alias("bits"))
               .filter(F.col("pages") >= MIN_PAGES)
               .withColumn("entropy", 1 - F.col("bits") / F.col("pages") / F.log2("pages")))
    alike = entropy.groupBy("host", "branch").agg(F.avg("entropy").alias("importance")).filter(F.col("importance") < MIN_IMPORTANCE)
    several = counts.filter((F.col("feature.kind") == "one of several") & (F.col("n") >= MIN_PAGES)).select("host", "branch", "feature.value", "n")
    pages_with = several.filter("value = 0").select("host", "branch", F.col("n").alias("pages"))
    common = (several.filter("value != 0").join(pages_with, ["host", "branch"]).filter(F.col("n") >= COMMON_SHARE * F.col("pages"))
              .select("host", F.shiftleft("branch", 31).bitwiseXOR(F.col("value")).alias("branch")))  # as in _own_key
    return alike.select("host", "branch").unionByName(common).groupBy("host").agg(F.collect_list("branch").alias("branches"))


def extract_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Per row: page_id, url, text (the main text, empty if there is none) and n_chars (its code points).

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by line feeds. Null html counts as empty. Pages
    without a host are judged by their own markup alone; so are repeated pages.
    """
    rows = pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url"), host_and_path(F.col(url_column))[0].alias("host"),
                        F.col(html_column).alias("html"))
    cut = durable(unimportant_branches(rows))
    if (cut.agg(F.sum(F.size("branches"))).first()[0] or 0) <= BROADCAST_BRANCHES:
        joined = rows.join(F.broadcast(cut), "host", "left")
    else:
        spread = cut.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(HOST_GROUPS - 1))))
        joined = rows.withColumn("part", F.pmod(F.xxhash64("page_id"), F.lit(HOST_GROUPS)).cast("int")).join(spread, ["host", "part"], "left")

    def texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, 2):
            found = [main_text(source or "", frozenset(branches or ()))
                     for source, branches in zip(*(batch.column(i).to_pylist() for i in (2, 3)))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.string())], ["page_id", "url", "text"])

    kind = rows.schema["page_id"].dataType.simpleString()
    return (joined.select("page_id", "url", "html", "branches").mapInArrow(texts, f"page_id {kind}, url string, text string")
            .withColumn("n_chars", F.length("text").cast("long")))


def page_texts(spark: SparkSession, path: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(spark.read.parquet(f"{path}/pages.parquet"))
