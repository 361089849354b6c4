"""Parsing fetched pages into fields, once per page, inside ``mapInArrow``.

Spark's XPath functions reject ordinary HTML (``<br>``, unclosed tags), so
pages are parsed with the Python standard library's ``html.parser`` inside
Arrow-batched ``mapInArrow`` tasks: no shuffle, one parse per page, and every
field a page yields comes out of that single parse.  Everything after the
parse (filtering, joining, date parsing) is done with Spark expressions.

Tree rules, chosen to match common lenient parsers:

* an end tag closes the nearest open element of that name; a stray end tag
  is ignored; void elements (``br``, ``img`` ...) never hold children;
* a new ``p`` closes an open ``p`` (unclosed paragraphs do not nest);
* ``script``/``style``/``template`` text and comments are not page text;
* entities are decoded in text and attribute values.

Selectors follow class-matching rules of the usual HTML libraries: a
one-word class matches any element whose class list contains it, a
multi-word class must equal the element's whole class list, in order.
"""

from __future__ import annotations

from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from warta.shipping import ship_package

VOID_ELEMENTS = frozenset((
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
    "source", "track", "wbr", "basefont", "bgsound", "frame", "keygen", "menuitem", "spacer",
    "command"))
NON_TEXT_ELEMENTS = frozenset(("script", "style", "template"))


@dataclass(frozen=True)
class Selector:
    """An element name plus an optional class rule."""
    tag: str
    cls: str | None = None

    def matches(self, node: "Node") -> bool:
        if node.tag != self.tag:
            return False
        if self.cls is None:
            return True
        if " " in self.cls.strip():
            return " ".join(node.classes) == " ".join(self.cls.split())
        return self.cls in node.classes


@dataclass(frozen=True)
class SiteProfile:
    """Where a site's pages keep each field.  Defaults describe the news site
    layout the crawler was written for."""
    link_heading: Selector = Selector("h2", "title")
    link_anchor: Selector = Selector("a")
    next_link: Selector = Selector("a", "next")
    title: Selector = Selector("h1", "title margin-bottom-sm")
    byline_block: Selector = Selector("div", "block-avatar")
    byline_name: Selector = Selector("p", "title bold")
    date: Selector = Selector("p", "date margin-bottom-sm")
    content_block: Selector = Selector("div", "detail-konten")
    paragraph: Selector = Selector("p")
    # "read also" and advert blocks, and the "editor's pick" line.
    excluded_classes: tuple = ("bacajuga", "iklan")
    excluded_phrases: tuple = ("Pilihan Editor",)
    # Stands between the text nodes of one element, such as those around a <b>.
    text_separator: str = ""


DEFAULT_PROFILE = SiteProfile()


class Node:
    __slots__ = ("tag", "attrs", "classes", "children", "parent")

    def __init__(self, tag, attrs, parent):
        self.tag = tag
        self.attrs = attrs
        cls = attrs.get("class")
        self.classes = tuple(cls.split()) if cls else ()
        self.children = []
        self.parent = parent

    def iter(self):
        """Descendant elements in document order (pre-order)."""
        stack = [iter(self.children)]
        while stack:
            for child in stack[-1]:
                if isinstance(child, Node):
                    yield child
                    stack.append(iter(child.children))
                    break
            else:
                stack.pop()

    def find(self, selector: Selector):
        for n in self.iter():
            if selector.matches(n):
                return n
        return None

    def find_all(self, selector: Selector):
        return [n for n in self.iter() if selector.matches(n)]

    def strings(self):
        """Text nodes in document order, skipping script, style and template."""
        stack = [iter(self.children)]
        while stack:
            for child in stack[-1]:
                if isinstance(child, str):
                    yield child
                elif child.tag not in NON_TEXT_ELEMENTS:
                    stack.append(iter(child.children))
                    break
            else:
                stack.pop()

    def text(self, separator: str | None = "") -> str:
        """The trimmed text nodes, joined by ``separator``; without one, all text as it stands."""
        if separator is None:
            return "".join(self.strings())
        trimmed = (s.strip() for s in self.strings())
        return separator.join(s for s in trimmed if s)

    def ancestor_classes(self):
        out = set()
        node = self.parent
        while node is not None:
            out.update(node.classes)
            node = node.parent
        return sorted(out)


# Start tags of block elements end a paragraph that was left open.
CLOSES_PARAGRAPH = frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre search section summary "
    "table ul".split())


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {}, None)
        self.stack = [self.root]
        self.in_text = False  # whether the next data continues the last text node

    def _open(self, tag, attrs, push):
        self.in_text = False
        if tag in CLOSES_PARAGRAPH:
            for i in range(len(self.stack) - 1, 0, -1):
                if self.stack[i].tag == "p":
                    del self.stack[i:]
                    break
        attr_map = {}
        for k, v in attrs:
            attr_map.setdefault(k, v if v is not None else "")
        node = Node(tag, attr_map, self.stack[-1])
        self.stack[-1].children.append(node)
        if push and tag not in VOID_ELEMENTS:
            self.stack.append(node)

    def handle_starttag(self, tag, attrs):
        self._open(tag, attrs, True)

    def handle_startendtag(self, tag, attrs):
        self._open(tag, attrs, False)

    def handle_comment(self, data):
        self.in_text = False

    def handle_endtag(self, tag):
        self.in_text = False
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        children = self.stack[-1].children
        if self.in_text:
            children[-1] += data
        else:
            children.append(data)
        self.in_text = True


def parse_tree(html: str) -> Node:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def article_fields(html: str, profile: SiteProfile = DEFAULT_PROFILE) -> dict:
    """Title, byline, raw date text and paragraphs of one article page."""
    root, glue = parse_tree(html), profile.text_separator
    title = root.find(profile.title)
    block = root.find(profile.byline_block)
    names = block.find_all(profile.byline_name) if block is not None else []
    date = root.find(profile.date)
    content = root.find(profile.content_block)
    paragraphs = []
    if content is not None:
        for pos, p in enumerate(content.find_all(profile.paragraph), start=1):
            paragraphs.append({"pos": pos, "text": p.text(glue), "raw_text": p.text(None),
                               "ancestor_classes": p.ancestor_classes()})
    return {
        "title": title.text(glue) if title is not None else "",
        "reporter": names[0].text(glue) if len(names) > 0 else "",
        "editor": names[1].text(glue) if len(names) > 1 else "",
        "date_raw": date.text(glue) if date is not None else "",
        "has_content_block": content is not None,
        "paragraphs": paragraphs,
    }


def index_fields(html: str, profile: SiteProfile = DEFAULT_PROFILE) -> dict:
    """Article links (with their heading position) and the next-page link."""
    root = parse_tree(html)
    links = []
    for pos, heading in enumerate(root.find_all(profile.link_heading), start=1):
        anchor = heading.find(profile.link_anchor)
        if anchor is not None and "href" in anchor.attrs:
            links.append({"link_pos": pos, "href": anchor.attrs["href"]})
    nxt = root.find(profile.next_link)
    return {"links": links, "next_href": nxt.attrs.get("href") if nxt is not None else None}


PARAGRAPH_TYPE = T.StructType([
    T.StructField("pos", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("raw_text", T.StringType()),
    T.StructField("ancestor_classes", T.ArrayType(T.StringType())),
])
ARTICLE_FIELDS = [
    T.StructField("title", T.StringType()),
    T.StructField("reporter", T.StringType()),
    T.StructField("editor", T.StringType()),
    T.StructField("date_raw", T.StringType()),
    T.StructField("has_content_block", T.BooleanType()),
    T.StructField("paragraphs", T.ArrayType(PARAGRAPH_TYPE)),
]
LINK_TYPE = T.StructType([T.StructField("link_pos", T.IntegerType()),
                          T.StructField("href", T.StringType())])
INDEX_FIELDS = [
    T.StructField("links", T.ArrayType(LINK_TYPE)),
    T.StructField("next_href", T.StringType()),
]

_ARROW_PARAGRAPH = pa.struct([("pos", pa.int32()), ("text", pa.string()),
                              ("raw_text", pa.string()),
                              ("ancestor_classes", pa.list_(pa.string()))])
_ARROW_ARTICLE = {"title": pa.string(), "reporter": pa.string(), "editor": pa.string(),
                  "date_raw": pa.string(), "has_content_block": pa.bool_(),
                  "paragraphs": pa.list_(_ARROW_PARAGRAPH)}
_ARROW_INDEX = {"links": pa.list_(pa.struct([("link_pos", pa.int32()), ("href", pa.string())])),
                "next_href": pa.string()}


#: Pages whose parsed fields a task holds at once; each has many more objects than its HTML.
PAGES_AT_ONCE = 128


def _map_pages(df: DataFrame, html_col: str, extract, out_fields, arrow_types, profile):
    keep = [f for f in df.schema.fields if f.name != html_col]
    out_schema = T.StructType(keep + out_fields)
    keep_names = [f.name for f in keep]
    names = [f.name for f in out_fields]

    def run(batches):
        for whole in batches:
            for first in range(0, whole.num_rows, PAGES_AT_ONCE):
                batch = whole.slice(first, PAGES_AT_ONCE)
                htmls = batch.column(html_col).to_pylist()
                parsed = [extract(h, profile) if h is not None else None for h in htmls]
                arrays = [batch.column(n) for n in keep_names]
                for n in names:
                    arrays.append(pa.array([p[n] if p is not None else None for p in parsed],
                                           type=arrow_types[n]))
                yield pa.RecordBatch.from_arrays(arrays, names=keep_names + names)

    ship_package(df.sparkSession)
    return df.mapInArrow(run, out_schema)


def parse_article_pages(pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE,
                        html_col: str = "html") -> DataFrame:
    """Replace the HTML column with the parsed article fields (one parse per row)."""
    return _map_pages(pages, html_col, article_fields, ARTICLE_FIELDS, _ARROW_ARTICLE, profile)


def parse_index_pages(pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE,
                      html_col: str = "html") -> DataFrame:
    """Replace the HTML column with the page's article links and next link."""
    return _map_pages(pages, html_col, index_fields, INDEX_FIELDS, _ARROW_INDEX, profile)
