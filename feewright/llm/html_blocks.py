"""Parse possibly malformed HTML into text blocks, each with its root-to-leaf tag path."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that structure body text, and elements that divide a page into regions.
TEXT_TAGS = HEADINGS | set(
    "p pre blockquote ul ol li dl dt dd table caption thead tbody tfoot tr td th figure figcaption hgroup".split()
)
_REGION_TAGS = frozenset(
    "html body main article section div center details summary header".split()
)
# Elements that contain boilerplate, and elements whose content is never rendered as text.
_BOILERPLATE_TAGS = frozenset(
    "nav aside footer form fieldset menu dialog address".split()
)
_NON_RENDERED_TAGS = frozenset(
    "title script style noscript template svg iframe object canvas audio video select textarea button".split()
)
_BLOCK_TAGS = TEXT_TAGS | _REGION_TAGS | _BOILERPLATE_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes. Any block tag also closes a paragraph or heading.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
}
# Tokens in a class, id or role that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset("""
    ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies copyright dialog disclaimer disqus foot footer gdpr login masthead menu modal
    nav navbar navigation newsletter notice pager pagination popup promo recommended related replies reply respond
    search share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget
    """.split())
_ARTICLE_KEYWORDS = frozenset("article entry post story".split())
# Classes such as `has-sidebar` and `tag-cookies` describe the surrounding layout or the topic, not the element's role.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(has|with|no|tag|category)[-_]\S*")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


@dataclass(eq=False)
class TagPath:
    """The tags and class names from the root to an element. Structurally similar elements share one path."""

    parent: "TagPath | None"
    tag: str
    is_furniture: bool = False
    is_article: bool = False
    is_named: bool = False
    elements: int = 0
    has_text_children: bool = False
    children: dict[tuple, "TagPath"] = field(default_factory=dict)


class Block(NamedTuple):
    path: TagPath
    text: str
    link_chars: int


class Page(NamedTuple):
    """A parsed page: visible blocks in document order with whitespace collapsed, and paths ordered parents first."""

    title: str
    blocks: list[Block]
    paths: list[TagPath]


class LenientParser(HTMLParser):
    def feed(self, data: str) -> None:
        """Parse `data`, truncating decimal character references to eight digits.

        Eight digits already exceed the Unicode range, and the base class fails on references with thousands.
        """
        super().feed(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", data))

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Parse `<![...>` as a comment, as browsers do; the base class fails on unknown section types."""
        return self.parse_bogus_comment(start, report)


def parse_page(html: str) -> Page:
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    return Page(" ".join("".join(parser.title).split()), parser.blocks, parser.paths)


class _Element(NamedTuple):
    tag: str
    path: TagPath
    is_shown: bool
    in_article: bool
    in_story: bool
    block_depth: int


class _BlockParser(LenientParser):
    def __init__(self):
        super().__init__()
        self.title: list[str] = []
        self.blocks: list[Block] = []
        self.paths = [TagPath(None, "")]
        self._open = [
            _Element(
                "",
                self.paths[0],
                is_shown=True,
                in_article=False,
                in_story=False,
                block_depth=0,
            )
        ]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._link_chars = 0

    def handle_starttag(
        self, tag: str, attr_pairs: list[tuple[str, str | None]]
    ) -> None:
        if tag == "br":
            self.handle_data(" ")
        elif tag == "hr":
            self._end_block()
        if tag in _VOID_TAGS:
            return
        if tag in _BLOCK_TAGS:
            self._close_implied(tag)
        attrs, parent = dict(attr_pairs), self._open[-1]
        tokens = _extract_name_tokens(tag, attrs)
        is_shown = (
            parent.is_shown
            and tag not in _NON_RENDERED_TAGS
            and not (attrs and _is_hidden(attrs))
        )
        if tag in _BLOCK_TAGS and (parent.is_shown or parent.tag in _BLOCK_TAGS):
            self._end_block()
            path = self._step(parent, tag, tokens, attrs.get("class"))
            in_story = (
                parent.in_story
                or tag in ("article", "main")
                or not tokens.isdisjoint(_ARTICLE_KEYWORDS)
            )
            element = _Element(
                tag,
                path,
                is_shown,
                parent.in_article or tag == "article",
                in_story,
                len(self._open),
            )
        else:
            is_standalone = parent.path.tag not in TEXT_TAGS
            element = parent._replace(
                tag=tag,
                is_shown=is_shown
                and not (is_standalone and tokens & _BOILERPLATE_KEYWORDS),
            )
        self._depths[tag].append(len(self._open))
        self._open.append(element)

    def handle_endtag(self, tag: str) -> None:
        if not self._depths[tag]:
            return
        depth = self._depths[tag][-1]
        if (
            tag in _BLOCK_TAGS
            or depth > self._open[-1].block_depth
            or not self._open[depth].is_shown
        ):
            self._close_from(depth)
        else:
            # Closing a misnested formatting element must not close a block that was opened after it.
            self._open[depth] = self._open[depth]._replace(tag="")
            self._depths[tag].pop()

    def handle_data(self, data: str) -> None:
        if self._open[-1].tag == "title" and not self._depths["svg"]:
            self.title.append(data)
        elif self._open[-1].is_shown:
            self._pieces.append(data)
            self._link_chars += len(" ".join(data.split())) if self._depths["a"] else 0

    def close(self) -> None:
        # If the page is truncated inside a tag or comment, the base class would emit that fragment as text.
        if not re.match(r"<[A-Za-z/!?]", self.rawdata):
            super().close()
        self._end_block()

    def _step(
        self, parent: _Element, tag: str, tokens: frozenset[str], classes: str | None
    ) -> TagPath:
        is_article = tag == "article" or tokens >= {"article", "body"}
        has_boilerplate_name = (
            not tokens.isdisjoint(_BOILERPLATE_KEYWORDS) and tag != "h1"
        )
        # A header inside the main content is not a page banner. A nested article is treated as a comment.
        is_banner = (
            (tag == "header" or "header" in tokens)
            and not parent.in_story
            and tokens.isdisjoint(_ARTICLE_KEYWORDS)
        )
        is_comment = tag == "article" and parent.in_article
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS
            or has_boilerplate_name
            or is_comment
            or is_banner
            and tag not in HEADINGS
        )
        # Articles and unnamed layout containers can only be distinguished by position.
        parent_path = parent.path
        is_container = (
            tag in ("div", "td")
            and not tokens
            and (tag == "td" or not parent_path.has_text_children)
        )
        key = (
            tag,
            tokens,
            classes,
            len(self.paths) if is_container or tag == "article" else 0,
        )
        if key not in parent_path.children:
            parent_path.children[key] = TagPath(
                parent_path, tag, is_boilerplate, is_article, is_named=bool(tokens)
            )
            self.paths.append(parent_path.children[key])
        parent_path.has_text_children |= tag == "p" or tag in HEADINGS
        parent_path.children[key].elements += 1
        return parent_path.children[key]

    def _close_implied(self, tag: str) -> None:
        while True:
            current = self._open[-1]
            block = self._open[current.block_depth]
            should_close = (
                block.tag == "p"
                or block.tag in HEADINGS
                or block.tag in _IMPLIED_END_TAGS.get(tag, ())
            )
            if not should_close or current.is_shown != block.is_shown:
                return
            self._close_from(current.block_depth)

    def _close_from(self, depth: int) -> None:
        if depth <= self._open[-1].block_depth:
            self._end_block()
        while len(self._open) > depth:
            del self._depths[self._open.pop().tag][-1:]

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                Block(self._open[-1].path, text, min(self._link_chars, len(text)))
            )
        self._pieces, self._link_chars = [], 0


def _extract_name_tokens(tag: str, attrs: dict[str, str | None]) -> frozenset[str]:
    """Return lowercase tokens from an element's class, id, role and itemprop attributes.

    `html` and `body` are skipped because their attributes describe the whole page. Headings use only their class,
    because a heading's id repeats its text.
    """
    if not attrs or tag in ("html", "body"):
        return frozenset()
    attr_keys = ("class",) if tag in HEADINGS else ("class", "id", "role", "itemprop")
    names = " ".join(attrs.get(key) or "" for key in attr_keys)
    return frozenset(
        token.lower()
        for token in _NAME_TOKEN_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", names))
    )


def _is_hidden(attrs: dict[str, str | None]) -> bool:
    style_match = _HIDDEN_STYLE_PATTERN.search(attrs.get("style") or "")
    return bool(style_match) or "hidden" in attrs or attrs.get("aria-hidden") == "true"
