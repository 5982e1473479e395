"""Main text of web pages, found where the pages of a host agree that it stands.

Pages of one host mostly share a layout.  Each page scores its containers, the elements
that hold blocks of text, and votes for their paths: tags with their first class, in
which digits are blurred, so that ``div.post-17`` and ``div.post-18`` are one.  Votes are
added up per host, and then every page is read again and gives the text of the
container whose path its host ranks highest.  A page that is hard to judge by itself, such
as a short article beside a long notice, follows the others.
"""

from __future__ import annotations

import re
from collections import defaultdict
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructType

from millrace.llm.common import lower_ascii, stored

# Elements that stand apart from the text around them.
BLOCKS = set("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
             "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split())
# Blocks that hold other blocks and can hold an article.
CONTAINERS = frozenset(("article", "body", "center", "div", "main", "section", "td"))
# Never part of an article.
LEFT_OUT = set("aside audio button canvas datalist dialog footer form head iframe input label map menu nav noscript object script search select style "
               "svg template textarea title video".split())
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Words in class, id or role that say the same.
SIDE_WORDS = set("ad ads advert advertisement advertising adsense breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer gdpr menu modal "
                 "nav navbar navigation newsletter notice pager pagination popup promo promotion related replies respond share sharing signup social "
                 "sponsor sponsored subscribe".split())
# The same, unless the element is also named as content ("content with-sidebar").
WEAK_SIDE_WORDS = set("banner header masthead sidebar toolbar widget".split())
CONTENT_WORDS = set("article body content entry main post story text".split())
# Elements whose end tag may be missing: what their start closes, and how far up that reaches.
CLOSES = {"li": (("li",), frozenset(("ul", "ol", "menu"))), "dt": (("dt", "dd"), frozenset(("dl",))), "dd": (("dt", "dd"), frozenset(("dl",))),
          "td": (("td", "th"), frozenset(("tr", "table"))), "th": (("td", "th"), frozenset(("tr", "table"))), "tr": (("tr",), frozenset(("table",)))}
PATHS = 16               # paths that a host ranks
UPWARDS = 0.6            # share of a block's score that passes from a container to the one around it
DEEPEST = 60             # containers nested deeper count as part of the one around them
# Elements without text of the page, comments, declarations and tags.
_TAG = re.compile(r"""<(?:(script|style|textarea|title|iframe|noframes)\b[^>]*>.*?(?:</\1[^>]*>|\Z)|!--.*?(?:-->|\Z)|[!?][^>]*>
                      |(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>"']++|"[^"]*"|'[^']*')*+|[^>]*)>)""", re.I | re.S | re.X)
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
_TELLING = re.compile("class|id|role|hidden|style", re.I)
_NAME, _DIGITS = re.compile(r"[A-Za-z]+"), re.compile(r"\d+")
_SPACES = re.compile(r"[\t-\r][\t-\r ]*| [\t-\r ]+")   # all white space that is more than a single space


@lru_cache(10_000)
def classes_and_side(attributes: str) -> tuple[list[str], bool]:
    """An element's classes, and whether its attributes mark it as something beside the text or hide it."""
    found = {k.lower(): (v[1:-1] if v[:1] in "\"'" else v) for k, v in _ATTRIBUTE.findall(attributes)}
    words = {w.lower() for key in ("class", "id", "role") for w in _NAME.findall(found.get(key, ""))}
    hidden = "hidden" in found or found.get("aria-hidden") == "true" or "display:none" in found.get("style", "").replace(" ", "").lower()
    return found.get("class", "").split(), bool(hidden or words & SIDE_WORDS or words & WEAK_SIDE_WORDS and not words & CONTENT_WORDS)


class Page:
    """Blocks of text of one page, each with its container.

    ``containers`` has the number of the container around, the path, a weight and the depth;
    ``blocks`` has the container's number, the text and how many of its characters are links.
    """

    def __init__(self, html: str | None):
        html = html or ""
        self.containers = [(-1, "", 1.0, 0)]
        self.blocks: list[tuple[int, str, int]] = []
        self.open: list[tuple[str, int, bool, bool]] = [("", 0, False, False)]   # tag, container, left out, inside an article
        self.count: dict[str, int] = defaultdict(int)
        self.parts: list[str] = []
        self.linked = at = 0
        for tag in _TAG.finditer(html):
            if tag.start() > at:
                self.add(html[at:tag.start()])
            at, name = tag.end(), tag["name"]
            if name:
                self.end(name.lower()) if tag["end"] else self.start(name.lower(), tag["attributes"])
        self.add(html[at:])
        self.end_block()

    def add(self, text: str) -> None:
        if not self.open[-1][2]:
            text = unescape(text) if "&" in text else text
            self.parts.append(text)
            if self.count["a"]:
                self.linked += len(text)

    def end_block(self) -> None:
        if self.parts:
            text = _SPACES.sub(" ", "".join(self.parts)).strip(" ")
            if text:
                self.blocks.append((self.open[-1][1], text, self.linked))
            self.parts, self.linked = [], 0

    def close(self, tags: tuple[str, ...], until: frozenset[str] = frozenset()) -> None:
        """Close the innermost open element of ``tags``, unless one of ``until`` lies between."""
        if self.count[tags[0]] or self.count[tags[-1]]:
            for i in range(len(self.open) - 1, 0, -1):
                name = self.open[i][0]
                if name in tags:
                    for o in self.open[i:]:
                        self.count[o[0]] -= 1
                    del self.open[i:]
                    return
                if name in until:
                    return

    def start(self, tag: str, attributes: str) -> None:
        block = tag in BLOCKS
        if block:
            self.end_block()
            self.close(("p",), CONTAINERS)
            if tag in CLOSES:
                self.close(*CLOSES[tag])
        elif tag == "br":
            self.parts.append(" ")
        telling = _TELLING.search(attributes)
        if tag in VOID or not (block or telling or tag == "a" or tag in LEFT_OUT):
            return
        _, container, out, inside = self.open[-1]
        classes, side = classes_and_side(attributes) if telling else ([], False)
        whole = tag in ("html", "body", "main", "article")
        out = out or tag in LEFT_OUT or tag == "header" and not inside or side and not whole
        if tag in CONTAINERS and not out and self.containers[container][3] < DEEPEST:
            _, path, _, depth = self.containers[container]
            classes = classes[:tag != "body"]   # those of the body differ from page to page
            named = CONTENT_WORDS & {w.lower() for c in classes for w in _NAME.findall(c)}
            weight = 2.0 if tag in ("article", "main") else 1.25 if named else 1.0
            self.containers.append((container, f"{path}/{tag}" + "".join("." + _DIGITS.sub("#", c) for c in classes), weight, depth + 1))
            container = len(self.containers) - 1
        self.open.append((tag, container, out, inside or tag in ("article", "main")))
        self.count[tag] += 1

    def end(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        self.close((tag,))

    def scores(self) -> dict[str, float]:
        """Score of each container's path: the characters of its blocks, links counting against them."""
        own: dict[int, float] = defaultdict(float)
        for container, text, linked in self.blocks:
            own[container] += max(0, len(text) - 3 * linked)
        found: dict[str, float] = defaultdict(float)
        # Containers come after those around them.
        for i in range(len(self.containers) - 1, 0, -1):
            around, path, weight, _ = self.containers[i]
            if own[i] > 0:
                found[path] += weight * own[i]
                own[around] += UPWARDS * own[i]
        return found

    def text(self, ranked: list[str]) -> tuple[str, str | None]:
        """Text of the page's containers with the first path it has of ``ranked``, else of its own best, and that path."""
        paths = {c[1] for c in self.containers}
        scores = self.scores()
        best = next((p for p in ranked if p in paths), None) or max(scores, key=lambda p: (scores[p], p), default="")
        inside = [False] * len(self.containers)
        for i, (around, path, _, _) in enumerate(self.containers):
            inside[i] = path == best or around >= 0 and inside[around]
        return " ".join(text for container, text, _ in self.blocks if inside[container]), best or None


@F.arrow_udf(ArrayType(StructType().add("path", StringType()).add("score", DoubleType())))
def container_scores(pages: pa.Array) -> pa.Array:
    """Scores of each page's containers, as shares of their sum, so that long pages have no more votes than others."""
    out = []
    for page in pages:
        found = Page(page.as_py()).scores()
        total = sum(found.values())
        out.append([{"path": p, "score": s / total} for p, s in sorted(found.items())])
    return pa.array(out, pa.list_(pa.struct([("path", pa.string()), ("score", pa.float64())])))


@F.arrow_udf(StructType().add("text", StringType()).add("path", StringType()))
def container_text(pages: pa.Array, ranked: pa.Array) -> pa.Array:
    found = [Page(page.as_py()).text(paths.as_py() or []) for page, paths in zip(pages, ranked)]
    return pa.StructArray.from_arrays([pa.array([f[i] for f in found], pa.string()) for i in (0, 1)], ["text", "path"])


def extract_main_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """The article on each page, without menus, notices, adverts, forms, comments and the like.

    Returns the id, the url, ``text`` (blocks in page order, joined by one space, with single
    spaces inside), ``n_chars`` and ``container``, the path the text was found under.

    A null or empty page has an empty text and no container.  Pages without a host are a
    group like those of a host.  Rows that repeat each other all come back.  Other columns
    are ignored, and an empty table gives an empty result.
    """
    host = lower_ascii(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")))
    rows = pages.select(F.col(page_id).alias("id"), F.col(url).alias("url"), F.col(html).alias("html"), host.alias("host"))
    votes = (rows.select("host", F.explode(container_scores("html")).alias("vote"))
             .groupBy("host", "vote.path").agg(F.sum(F.round("vote.score", 6).cast("decimal(20,6)")).alias("votes")))
    rank = F.row_number().over(Window.partitionBy("host").orderBy(F.desc("votes"), F.desc("path")))
    hosts = stored(votes.withColumn("rank", rank).where(F.col("rank") <= PATHS).groupBy("host")
                   .agg(F.array_sort(F.collect_list(F.struct("rank", "path"))).alias("ranked")).select(F.col("host").alias("of"), "ranked.path"), "host-paths")
    found = rows.join(hosts, F.col("host") == F.col("of"), "left").select("id", "url", container_text("html", "path").alias("found"))
    return found.select(F.col("id").alias(page_id), F.col("url").alias(url), F.col("found.text").alias("text"),
                        F.char_length("found.text").cast("long").alias("n_chars"), F.col("found.path").alias("container"))
