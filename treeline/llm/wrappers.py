"""Main text of web pages through wrappers inferred per host and template.

Pages of one host come from a few templates. A wrapper is a template written as
a regular expression over page tokens without alternatives: elements in order,
some optional, some repeated, with slots where the text differs. It grows page by
page: aligning the next page with the wrapper turns every mismatch into an
optional or repeated group or a text slot. The slots that hold the article are
then chosen once for the wrapper, and the text of all its pages is read from them.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treeline.llm.steps import StepTables

#: Elements that are part of the running text.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var wbr br".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements without article text.
SKIPPED = frozenset(
    "nav footer aside form script style head noscript template iframe object svg button select textarea dialog menu".split()
)
#: Words in a class or id that mark menus, notices, adverts, comments and the like.
SKIPPED_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer menu nav navbar navigation newsletter notice popup promo related share sharing sidebar social sponsor "
    "sponsored subscribe toolbar widget".split()
)
#: Those of them that mark comments.
COMMENT_NAMES = frozenset("comment comments disqus".split())
#: An open element of a key is closed by a new element of its value.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
#: Elements nested deeper than this are kept only if they tell the article from other parts of the page.
DEPTH = 40
TEXT = "#"


class Node:
    """A wrapper or page element: its label, children, and what is known of it."""

    __slots__ = ("label", "kids", "optional", "repeated", "text", "chars", "linked", "told")

    def __init__(self, label: str, kids=(), optional=False, repeated=False, text=None, chars=0, linked=0, told=False):
        self.label, self.kids, self.optional, self.repeated = label, list(kids), optional, repeated
        #: ``told``: on some page, most of the text in slots of this path is outside links.
        self.text, self.chars, self.linked, self.told = text, chars, linked, told

    def dump(self) -> list:
        kids = [k.dump() for k in self.kids]
        return [self.label, kids, self.optional, self.repeated, self.text, self.chars, self.linked, self.told]

    @staticmethod
    def load(x: list) -> Node:
        return Node(x[0], map(Node.load, x[1]), *x[2:])

    def __str__(self) -> str:
        inner = "".join(map(str, self.kids))
        if self.label == TEXT:
            inner = TEXT if self.text is None else re.escape(self.text)
        elif not self.label.startswith("("):
            inner = f"<{self.label}>{inner}</{self.label.split('.')[0]}>"
        mark = "*" if self.repeated and self.optional else "+" if self.repeated else "?" if self.optional else ""
        return f"({inner}){mark}" if mark else inner


def _telling_labels(tag: str, names: set[str]) -> list[str]:
    """What an element's tag and names say about the part of the page it is, as one label each."""
    tags = [tag] if tag in SKIPPED or tag in ("article", "main", "header") else []
    return tags + [f"div.{name}" for name in sorted(names & (SKIPPED_NAMES | {"main"}))]


class _Parser(HTMLParser):
    """Builds a page's tree of block elements, with running text as leaves.

    The tree has a bounded depth. Of the elements below ``DEPTH``, those that mark an
    article, a menu and the like get a node, each kind once; the text of all others
    goes to the node around them.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("page")
        #: Open elements: tag, the node that takes their text, and the kinds of deep elements around them.
        self.open: list[tuple[str, Node, frozenset[str]]] = [("", self.root, frozenset())]
        self.count: Counter[str] = Counter()
        self.links = self.linked = 0
        self.said: list[str] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.said).split())
        if text:
            self.open[-1][1].kids.append(Node(TEXT, text=text, chars=len(text), linked=min(self.linked, len(text))))
        self.said, self.linked = [], 0

    def close_last(self) -> str:
        tag = self.open.pop()[0]
        self.count[tag] -= 1
        return tag

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in INLINE:
            self.links += tag == "a"
            if tag == "br":
                self.said.append(" ")
            return
        self.end_block()
        self.links = 0
        top = self.open[-1][0]
        if top == "p" or tag in CLOSED_BY.get(top, ()):
            self.close_last()
            if top in ("td", "th") and tag == "tr" and self.open[-1][0] == "tr":
                self.close_last()
        if tag in VOID:
            return
        _, node, kinds = self.open[-1]
        names = set(re.findall(r"[^\W\d_]+", " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()))
        deep = len(self.open) > DEPTH
        for label in _telling_labels(tag, names) if deep else [".".join([tag, *sorted(names)])]:
            if label not in kinds:
                node.kids.append(Node(label))
                node = node.kids[-1]
                kinds = kinds | {label} if deep else kinds
        self.open.append((tag, node, kinds))
        self.count[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self.links = max(0, self.links - (tag == "a"))
            return
        self.end_block()
        if self.count[tag]:
            while self.close_last() != tag:
                pass

    def handle_data(self, data: str) -> None:
        self.said.append(data)
        if self.links:
            self.linked += len(data)


def parse(html: str) -> Node:
    """A page as a tree of its block elements."""
    parser = _Parser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.root


def merge(a: Node, b: Node) -> Node:
    """The smallest wrapper of what ``a`` and ``b``, two nodes of one label, wrap."""
    return Node(
        a.label,
        fold(align(a.kids, b.kids)),
        a.optional or b.optional,
        a.repeated or b.repeated,
        a.text if a.text == b.text else None,
        a.chars + b.chars,
        a.linked + b.linked,
        a.told or b.told,
    )


def align(x: list[Node], y: list[Node]) -> list[Node]:
    """Align two sequences of nodes; what only one of them has becomes optional."""
    out, i, j = [], 0, 0
    matches = SequenceMatcher(None, [k.label for k in x], [k.label for k in y], autojunk=False).get_matching_blocks()
    for at, other, n in matches:
        for alone in (*x[i:at], *y[j:other]):
            alone.optional = True
            out.append(alone)
        out += map(merge, x[at : at + n], y[other : other + n])
        i, j = at + n, other + n
    return out


def fold(kids: list[Node]) -> list[Node]:
    """Turn up to three nodes that follow themselves into one repeated group."""
    out: list[Node] = []
    for kid in kids:
        out.append(kid)
        for width in (1, 2, 3):
            first, second = out[-2 * width : -width], out[-width:]
            if len(first) == width and [k.label for k in first] == [k.label for k in second]:
                same = list(map(merge, first, second))
                if width > 1:
                    same = [Node(f"({' '.join(k.label for k in same)})", same)]
                same[0].repeated = True
                out[-2 * width :] = same
                break
            group = f"({' '.join(k.label for k in second)})"
            if width > 1 and len(out) > width and out[-width - 1].label == group:
                again = merge(out[-width - 1], Node(group, second))
                again.repeated = True
                out[-width - 1 :] = [again]
                break
    return out


def folded(node: Node) -> Node:
    """A page as a wrapper of itself."""
    node.kids = fold([folded(k) for k in node.kids])
    return node


def slots(node: Node, path: str = "") -> Iterator[tuple[str, Node]]:
    """Every text slot with the path of element labels that leads to it."""
    for kid in node.kids:
        if kid.label == TEXT:
            yield path, kid
        else:
            yield from slots(kid, path if kid.label.startswith("(") else f"{path}/{kid.label}")


def _is_article(path: str) -> bool:
    return any(x.split(".")[0] in ("article", "main") or "main" in x.split(".")[1:] for x in path.split("/"))


def _is_skipped(path: str, spared: frozenset[str] = frozenset()) -> bool:
    """Whether a slot lies in a part of the page other than the article. Names of ``spared`` elements don't count."""
    inside, at = False, ""
    for label in path.split("/"):
        at = f"{at}/{label}" if label else at
        tag, *names = label.split(".")
        inside |= tag in ("article", "main")
        # A header inside the article holds its title.
        if tag in SKIPPED or tag == "header" and not inside:
            return True
        if tag not in ("body", "article", "main", "html") and SKIPPED_NAMES & set(names) and at not in spared:
            return True
    return False


def spared_elements(found: list[tuple[str, Node]]) -> frozenset[str]:
    """Paths of elements that enclose the article, although their names sound like another part of the page.

    Layout names such as ``content-sidebar-wrap`` or ``no-sidebar`` do so. These
    elements hold the main element or, without one, most of the unlinked text. Comments and
    teasers may be article elements too, so an article alone is not enough.
    """
    total, held, least, mains = 0, {}, {}, False
    for path, slot in found:
        labels = path.split("/")[1:]
        if any(x.split(".")[0] in SKIPPED for x in labels):
            continue
        chars = slot.chars - slot.linked
        total += chars
        mains |= any(x.split(".")[0] == "main" for x in labels)
        for i, label in enumerate(labels):
            names = SKIPPED_NAMES.intersection(label.split(".")[1:])
            if names:
                at, below = "/" + "/".join(labels[: i + 1]), {x.split(".")[0] for x in labels[i + 1 :]}
                held[at] = held.get(at, 0) + chars
                share = 0 if "main" in below else 0.5 if "article" in below and not names & COMMENT_NAMES else 0.8
                least[at] = min(share, least.get(at, 1))
    return frozenset(at for at, chars in held.items() if (least[at] == 0 if mains else chars > least[at] * total))


def article_elements(found: list[tuple[str, Node]]) -> list[str]:
    """Paths of the elements that hold the article, given all slots outside other parts of the page.

    These are the outermost article and main elements. Without any, it is the
    deepest element that holds most of the unlinked text.
    """
    marked = set()
    for path in {path for path, _ in found}:
        labels = path.split("/")
        first = next((i for i, label in enumerate(labels) if _is_article(label)), None)
        if first is not None:
            marked.add("/".join(labels[: first + 1]))
    if marked:
        return sorted(marked)
    told = {path for path, slot in found if slot.told}
    if not told:
        return []
    plain: Counter[str] = Counter()
    for path, slot in found:
        plain[path] += slot.chars - slot.linked
    root, total = "", sum(plain.values())
    while True:
        below: Counter[str] = Counter()
        for path, chars in plain.items():
            if path.startswith(f"{root}/"):
                below[root + "/" + path[len(root) + 1 :].split("/")[0]] += chars
        best = max(below, key=below.__getitem__, default=None)
        if best is None or 10 * below[best] < 7 * total or best in told:
            return [root]
        root = best


def article_slots(wrapper: Node) -> list[str]:
    """Paths of the slots that hold the article; outside article and main elements, none that only ever hold links."""
    found = list(slots(wrapper))
    spared = spared_elements(found)
    skipped = {path: _is_skipped(path, spared) for path, _ in found}
    found = [(path, slot) for path, slot in found if not skipped[path]]
    within = article_elements(found)
    paths = {path for path, slot in found if slot.told or _is_article(path)}
    return sorted(path for path in paths if any(f"{path}/".startswith(f"{element}/") for element in within))


def template_of(page: Node) -> str:
    """The name of the template that a page follows: the elements that seem to hold its article.

    Pages whose articles lie in the same elements share a wrapper. All sums that
    choose these elements are additive, so a wrapper chooses those of its pages, and no
    page loses its article to pages of another layout. Also notes in the page's slots
    whether they hold more than links.
    """
    found = list(slots(page))
    plain: Counter[str] = Counter()
    for path, slot in found:
        plain[path] += slot.chars - 2 * slot.linked
    for path, slot in found:
        slot.told = plain[path] >= 0
    spared = spared_elements(found)
    skipped = {path: _is_skipped(path, spared) for path in plain}
    within = article_elements([(path, slot) for path, slot in found if not skipped[path]])
    has_main = any("main" in (label.split(".")[0] for label in path.split("/")) for path in plain)
    return json.dumps([has_main, *within])


def _host(url):
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))


def _outside_skipped_elements(path: str) -> bool:
    return SKIPPED.isdisjoint(label.split(".")[0] for label in path.split("/"))


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse every page once, into its text slots and a share of its template's wrapper.

    Result: a row for each page (page_id, url, host, template, and the paths and texts of
    its slots, in page order), and for each task and template a row with the wrapper of the pages
    that the task read (host, template, part, wrapper).
    """
    kind = pages.schema["page_id"].dataType.simpleString()

    def parse_all(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        wrappers: dict[tuple[str, str], Node] = {}
        for frame in frames:
            templates, paths, texts = [], [], []
            for host, html in zip(frame["host"], frame["html"]):
                page = parse(html)
                template = template_of(page)
                found = [(path, slot.text) for path, slot in slots(page) if _outside_skipped_elements(path)]
                templates.append(template)
                paths.append([path for path, _ in found])
                texts.append([text for _, text in found])
                page, key = folded(page), (host, template)
                wrappers[key] = merge(wrappers[key], page) if key in wrappers else page
            yield frame[["page_id", "url", "host"]].assign(template=templates, path=paths, text=texts, part=None, wrapper=None)
        if wrappers:
            hosts, templates = zip(*wrappers)
            rows = pd.DataFrame({"page_id": None, "url": None, "host": hosts, "template": templates, "path": None, "text": None})
            part = TaskContext.get().partitionId() % 256
            yield rows.assign(part=part, wrapper=[json.dumps(w.dump()) for w in wrappers.values()])

    return pages.select(
        "page_id", "url", _host(F.col("url")).alias("host"), F.coalesce("html", F.lit("")).alias("html")
    ).mapInPandas(
        parse_all,
        f"page_id {kind}, url string, host string, template string, path array<string>, text array<string>, part int, wrapper string",
    )


def infer_wrappers(parsed: DataFrame) -> DataFrame:
    """One wrapper per host and template from all of its pages, given the result of ``parse_pages``.

    The wrappers that tasks made of their own pages are merged in two steps, so a host
    may have any share of the pages.

    Result: host, template, wrapper (nodes as JSON), expression (the wrapper in readable
    form), article (paths of the slots that hold the article).
    """

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        first, *others = (Node.load(json.loads(x)) for x in rows["wrapper"].sort_values())
        for other in others:
            first = merge(first, other)
        return rows.iloc[:1].assign(
            wrapper=json.dumps(first.dump()), expression=str(first), article=[article_slots(first)]
        )

    schema = "host string, template string, part int, wrapper string, expression string, article array<string>"
    partial = parsed.filter(F.col("wrapper").isNotNull()).select("host", "template", "part", "wrapper")
    some = partial.groupBy("host", "template", "part").applyInPandas(join, schema)
    return some.groupBy("host", "template").applyInPandas(join, schema).drop("part")


def read_articles(parsed: DataFrame, wrappers: DataFrame) -> DataFrame:
    """The text of each parsed page in the article slots of its wrapper, a line for each block."""
    chosen = F.filter(F.arrays_zip("path", "text"), lambda slot: F.array_contains("article", slot["path"]))
    return (
        parsed.filter(F.col("wrapper").isNull())
        .select("page_id", "url", "host", "template", "path", "text")
        .join(wrappers.select("host", "template", "article"), ["host", "template"])
        .select("page_id", "url", F.array_join(F.transform(chosen, lambda slot: slot["text"]), "\n").alias("text"))
    )


def extract_articles(pages: DataFrame) -> DataFrame:
    """The main text of every whole page.

    Left out are menus, headers, footers, sidebars, notices, adverts, forms,
    comments, scripts and styles. Character references are decoded, white space in
    a block becomes one space, and blocks are joined by a line break.

    ``pages`` needs page_id, url and html; other columns are ignored. A null or
    empty page has empty text. Pages without a host in their url count as one host.
    Repeated rows get equal texts. An empty table gives an empty result.

    Result: page_id, url, text.
    """
    steps = StepTables(pages.sparkSession, "wrappers")
    parsed = steps.write(parse_pages(pages), "parsed")
    return read_articles(parsed, steps.write(infer_wrappers(parsed), "wrappers"))


def article_text_of_pages(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every row of ``pages`` and its length in characters."""
    return extract_articles(spark.read.parquet(f"{root}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
