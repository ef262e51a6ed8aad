"""Parse HTML into lines, one per text block, annotated with structural metadata from the markup.

Pages are often malformed, so the parser tolerates unclosed and improperly nested tags.
"""

import html
import re
from collections import Counter
from functools import lru_cache
from typing import NamedTuple

# HTML tags grouped by their role in a page.
UNRENDERED_TAGS_PATTERN = (
    "script|style|title|textarea|noscript|template|iframe|noframes|noembed"
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = ("p", "blockquote", *HEADING_TAGS)
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd details dl dt figcaption figure hgroup hr legend li ol p pre summary table tbody "
    "tfoot th thead tr ul".split()
)
CONTAINER_TAGS = frozenset(
    "article aside body center dialog div fieldset footer form header main menu nav section td".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg video".split()
)

# Keywords in a class, id or role that mark an element as boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "commentlist comments complementary consent contentinfo cookie cookies copyright disqus foot footer gdpr masthead "
    "menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended related replies reply "
    "respond share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
HEADER_KEYWORDS = frozenset(("head", "header"))
ARTICLE_KEYWORDS = frozenset(("article", "entry", "post", "section", "story"))

_MARKUP_PATTERN = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
            | ({UNRENDERED_TAGS_PATTERN})(?=[\s>]) .*? (?:</\1\s*>|\Z)
            | (/?)([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) (?:>|\Z)
            | [!?/][^>]*+(?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as `has-sidebar` or `tag-cookies` do not indicate the element's own role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<![a-z])(?:has|with|no|tag|category)[-_]\S*", re.IGNORECASE
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"(?<=&#)0*([0-9]{1,8})[0-9]*")


class ElementScope(NamedTuple):
    """An open element and the context inherited by its text. Element ids are sequential, starting at 1."""

    tag: str = ""
    # The innermost container's id, depth, and a hash of the tags and names along its DOM path.
    container: int = 0
    depth: int = 0
    make: int = 0
    is_named: bool = False
    # The id of the outermost article element, or 0 if there is none.
    article: int = 0
    # Whether an article or main element marks this as content, and whether that element is itself nested in
    # boilerplate, such as a form wrapping the whole page.
    is_declared: bool = False
    is_enclosed: bool = False
    is_furniture: bool = False


class Line(NamedTuple):
    """A text block from a page. `distance` is the number of containers exited and entered since the previous line."""

    text: str
    link_chars: int
    distance: int
    is_headline: bool
    is_marked_as_prose: bool
    scope: ElementScope


def strip_markup(page: str) -> list[Line]:
    """Extract a page's text blocks in document order, skipping boilerplate such as menus, ads and comments."""
    parser, position = _LineParser(), 0
    for markup in _MARKUP_PATTERN.finditer(page):
        if markup.start() > position:
            parser.add_text(page[position : markup.start()])
        position = markup.end()
        _, closing_slash, tag, attributes = markup.groups()
        if tag and closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.add_text(page[position:])
    parser.end_line()
    return parser.lines


class _LineParser:
    def __init__(self):
        self.lines: list[Line] = []
        self.scopes = [ElementScope()]
        self.open_tags = Counter()
        self.parts: list[str] = []
        self.link_chars = 0
        self.in_link = False
        self.after_break = False
        self.line_scope = self.last_scope = ElementScope()
        self.shallowest = self.elements = 0

    def add_text(self, text: str) -> None:
        scope = self.scopes[-1]
        if scope.is_furniture:
            return
        # Truncate numeric character references: int() rejects thousands of digits, and eight already exceed the Unicode range.
        self.parts.append(
            html.unescape(
                _OVERLONG_CHARREF_PATTERN.sub(r"\1", text) if "&#" in text else text
            )
        )
        if visible_chars := len(self.parts[-1].strip()):
            self.line_scope, self.after_break = scope, False
            self.link_chars += visible_chars if self.in_link else 0

    def open(self, tag: str, attributes: str) -> None:
        if (
            tag in PARAGRAPH_TAGS
            or tag in CONTAINER_TAGS
            or (tag == "br" and self.after_break)
        ):
            self.end_line()
            if tag != "br" and self.open_tags["p"]:
                self.close("p")
            if tag in ("li", "dd", "dt", "td", "th") and self.scopes[-1].tag == tag:
                self.close(tag)
        if tag == "br":
            self.parts.append(" ")
            self.after_break = True
        elif tag == "a":
            self.in_link = "href" in attributes.lower()
        if tag not in VOID_TAGS and not (
            attributes.endswith("/") and tag not in CONTAINER_TAGS
        ):
            self.elements += 1
            self.scopes.append(
                _enter_element(self.scopes[-1], self.elements, tag, attributes)
            )
            self.open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in PARAGRAPH_TAGS or tag in CONTAINER_TAGS:
            self.end_line()
        closed_tag = None
        while self.open_tags[tag] and closed_tag != tag:
            closed_tag = self.scopes.pop().tag
            self.open_tags[closed_tag] -= 1
            self.in_link &= closed_tag != "a"
        self.shallowest = min(self.shallowest, self.scopes[-1].depth)

    def end_line(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            distance = (
                self.line_scope.depth + self.last_scope.depth - 2 * self.shallowest
            )
            flags = self.open_tags["h1"] > 0, any(map(self.open_tags.get, PROSE_TAGS))
            self.lines.append(
                Line(text, self.link_chars, distance, *flags, self.line_scope)
            )
            self.last_scope, self.shallowest = self.line_scope, self.line_scope.depth
        self.parts, self.link_chars = [], 0


def _enter_element(
    parent: ElementScope, element_id: int, tag: str, attributes: str
) -> ElementScope:
    name, role = _classify_element(tag, attributes)
    updates = {}
    if tag in CONTAINER_TAGS:
        path_hash = hash((parent.make, tag, name))
        is_named = bool(name) or tag == "section"
        updates = {
            "container": element_id,
            "depth": parent.depth + 1,
            "make": path_hash,
            "is_named": is_named,
        }
    if role in ("article", "main"):
        article_id = (not parent.is_furniture and parent.article) or element_id * (
            role == "article"
        )
        is_enclosed = parent.is_enclosed or parent.is_furniture
        updates |= {
            "article": article_id,
            "is_declared": True,
            "is_enclosed": is_enclosed,
            "is_furniture": False,
        }
    # Keep headers inside the main content, since they contain the headline.
    elif role == "furniture" or (role == "header" and not parent.is_declared):
        updates["is_furniture"] = True
    return parent._replace(tag=tag, **updates)


@lru_cache(maxsize=256)
def _classify_element(tag: str, attributes: str) -> tuple[str, str | None]:
    """Return an element's name (its class and id, without the id's numeric suffix) and its role.

    The role is "main", "furniture" (boilerplate), "header", "article" or None.
    """
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    # Ignore heading ids, which usually just repeat the heading text.
    id_prefix = "" if tag in HEADING_TAGS else attrs.get("id", "").rstrip("0123456789")
    name = f"{attrs.get('class', '')} {id_prefix}".strip()
    role = attrs.get("role", "")
    tokens = {
        token.lower()
        for token in _NAME_TOKEN_PATTERN.findall(
            _MODIFIER_CLASS_PATTERN.sub("", f"{name} {role}")
        )
    }
    if tag in ("html", "head", "body"):
        return name, None
    if "main" in (tag, role):
        return name, "main"
    if (
        tag in BOILERPLATE_TAGS
        or tokens & BOILERPLATE_KEYWORDS
        or "hidden" in attrs
        or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    ):
        return name, "furniture"
    if (tag == "header" or tokens & HEADER_KEYWORDS) and not tokens & ARTICLE_KEYWORDS:
        return name, "header"
    return name, (
        "article"
        if "article" in (tag, role) or attrs.get("itemprop") == "articleBody"
        else None
    )
