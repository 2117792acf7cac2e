"""A lenient, single-pass HTML parser that extracts a page's containers and text blocks."""

import re
from collections import defaultdict
from hashlib import sha256
from html import unescape
from operator import add

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)
         (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_LETTERS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# A long number in a class or id identifies a post. A short one, as in col-8, is from the template.
_SERIAL_NUMBER = re.compile(r"\d{3,}")

# Modifier classes describe a state or a topic rather than an element's role or position.
_MODIFIER = re.compile(
    r"(has|is|no|with|without|tag|category|lang)[-_]|(odd|even|first|last|active)$"
)

_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | frozenset(
    "p pre li dt dd caption figcaption address summary hr".split()
)
_CONTAINER_TAGS = frozenset(
    """article aside blockquote center details dialog div dl fieldset figure footer form header
    hgroup main menu nav ol section table tbody td tfoot th thead tr ul""".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | _CONTAINER_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IMPLIED_TAGS = frozenset(["html", "head", "body"])

# Inline markup tags. A misnested end tag for one of these does not close a container.
_INLINE_TAGS = frozenset(
    "a b big code em font i nobr s small span strike strong tt u".split()
)

# The open elements that a start tag implicitly closes, in addition to a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, and words in a class, id or role, that indicate boilerplate around an article.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav select svg template video".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright dialog
    footer gdpr login masthead menu modal nav navbar navigation newsletter notice pager pagination
    popup promo related replies reply share sharing sidebar signup social sponsor sponsored
    subscribe toolbar topbar widget""".split()
)

# Minimum link count and link density (share of text in links) for a container to be a menu.
_MENU_LINKS, _MENU_LINK_SHARE = 3, 0.8

# Elements nested deeper than this keep their text, but add no path segment.
_MAX_PATH_DEPTH = 40

# A longer path is passed to child containers as a hash, so that they do not each copy it.
_MAX_PATH_PREFIX_LENGTH = 500


class Element:
    """An HTML element with its normalised ``path``, and character and link counts for its own text.

    ``is_furniture`` flags boilerplate by tag or hidden state. ``named_furniture`` flags it by
    class, id or role, which is a weaker signal.
    """

    def __init__(self, tag: str, attributes: str = "", parent: "Element | None" = None):
        self.tag, self.parent = tag, parent
        self.characters = self.linked_characters = self.links = 0
        if parent is None:
            self.depth = 0
            self.path = ""
            self.article = None
            self.is_container = True
            self.block = self.container = self
            self._stem = ""
            self.is_furniture = self.in_furniture = self.named_furniture = False
            return

        segment, words, is_hidden = (
            _describe_element(tag, attributes) if attributes else (tag, set(), False)
        )
        self.depth = parent.depth + 1
        self.block = self if tag in _BLOCK_TAGS else parent.block
        self.container = self if tag in _CONTAINER_TAGS else parent.container
        self.is_container = tag in _CONTAINER_TAGS and self.depth <= _MAX_PATH_DEPTH
        self.path = f"{parent._stem}/{segment}" if self.is_container else parent.path
        self._stem = _hash_long_path(self.path) if self.is_container else parent._stem
        self.article = (
            self if tag == "article" and self.is_container else parent.article
        )
        is_page_header = (
            not self.article and tag not in _HEADING_TAGS and "header" in (tag, *words)
        )
        self.is_furniture = (
            is_hidden
            or tag in _BOILERPLATE_TAGS
            or (is_page_header and tag == "header")
        )
        self.in_furniture = self.is_furniture or parent.in_furniture
        self.named_furniture = is_page_header or not _BOILERPLATE_WORDS.isdisjoint(
            words
        )


def _hash_long_path(path: str) -> str:
    return (
        path
        if len(path) <= _MAX_PATH_PREFIX_LENGTH
        else f"#{sha256(path.encode()).hexdigest()}"
    )


def _parse_attributes(attributes: str) -> dict[str, str]:
    return {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }


def _describe_element(tag: str, attributes: str) -> tuple[str, set[str], bool]:
    """Return an element's path segment, its class, id and role words, and whether it is hidden."""
    values = _parse_attributes(attributes)
    classes = [
        name for name in values.get("class", "").split() if not _MODIFIER.match(name)
    ]
    # A heading's id usually repeats its text rather than describing its purpose.
    element_id = "" if tag in _HEADING_TAGS else values.get("id", "")
    names = " ".join([*classes, element_id, values.get("role", "")])
    labels = {
        _SERIAL_NUMBER.sub("", name.lower()) for name in classes or element_id.split()
    }
    is_hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or "display:none" in values.get("style", "").replace(" ", "").lower()
    )
    words = {word.lower() for word in _LETTERS.findall(names)}
    return ".".join([tag, *sorted(labels)]), words, is_hidden


class Outline:
    """A parsed page: its text ``blocks``, as lists of (element, text) pairs, and its ``content``.

    ``content`` lists the elements outside menus, adverts and other boilerplate, parents first.
    Missing end tags are inferred, unmatched ones are ignored, and unterminated markup consumes
    the rest of the page.
    """

    def __init__(self, html: str):
        self._elements = [Element("")]
        self.blocks: list[list[tuple[Element, str]]] = [[]]
        self._current = self._elements[0]
        self._in_link = False
        self._open: dict[str, list[Element]] = defaultdict(list)
        position = 0
        for markup in _MARKUP.finditer(html):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            if markup["tag"]:
                self._add_tag(
                    markup["tag"].lower(), markup["attributes"], bool(markup["closing"])
                )
        self._add_text(html[position:])
        self.content = _remove_boilerplate(self._elements)

    def _add_text(self, text: str) -> None:
        if not text:
            return
        if "&" in text:
            text = unescape(_LONG_REFERENCE.sub(r"&#\1", text))
        self.blocks[-1].append((self._current, text))
        size = len(text.strip())
        self._current.characters += size
        if self._in_link:
            self._current.linked_characters += size
            self._current.links += size > 0

    def _add_tag(self, tag: str, attributes: str, is_closing: bool) -> None:
        if (tag in _BLOCK_TAGS or tag == "br") and self.blocks[-1]:
            self.blocks.append([])
        if is_closing:
            self._close(tag)
        elif tag not in _IMPLIED_TAGS:
            self._close_implied(tag)
            if tag not in _VOID_TAGS and (
                tag in _BLOCK_TAGS or not _is_self_closing(attributes)
            ):
                self._current = Element(tag, attributes, self._current)
                self._in_link |= tag == "a" and not _is_named_anchor(attributes)
                self._open[tag].append(self._current)
                self._elements.append(self._current)

    def _close_implied(self, tag: str) -> None:
        if tag == "a":
            self._close("a")
        while tag in _BLOCK_TAGS:
            block_tag = self._current.block.tag
            if (
                block_tag != "p"
                and block_tag not in _HEADING_TAGS
                and block_tag not in _IMPLIED_END_TAGS.get(tag, ())
            ):
                return
            self._close(block_tag)

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with its descendants."""
        if tag in _HEADING_TAGS and self._current.block.tag in _HEADING_TAGS:
            tag = self._current.block.tag
        if not self._open[tag]:
            return
        element = self._open[tag][-1]
        if tag not in _INLINE_TAGS or element.container is self._current.container:
            while self._current is not element.parent:
                self._current = self._open[self._current.tag].pop().parent
        self._in_link &= tag != "a" and bool(self._open["a"])


def _is_named_anchor(attributes: str) -> bool:
    """Return whether an ``a`` tag has a ``name`` but no ``href``, and so is not a link."""
    names = _parse_attributes(attributes).keys() if "name" in attributes.lower() else ()
    return "name" in names and "href" not in names


def _is_self_closing(attributes: str) -> bool:
    return attributes == "/" or attributes.endswith((" /", '"/', "'/"))


def _find_article_containers(elements: list[Element]) -> set[Element]:
    """Return the ``main`` elements, the article with the first headline, and their ancestors.

    Their class names, such as ``content-sidebar-wrap``, describe the layout rather than their role.
    """
    headline_articles = (
        node.article for node in elements if node.tag == "h1" and not node.in_furniture
    )
    containers = {
        next(headline_articles, None),
        *(node for node in elements if node.tag == "main"),
    }
    for element in reversed(elements):
        if element in containers:
            containers.add(element.parent)
    return containers - {None}


def _remove_boilerplate(elements: list[Element]) -> list[Element]:
    """Classify elements bottom-up by their contents, and drop boilerplate subtrees."""
    subtree_counts = {
        node: [node.characters, node.linked_characters, node.links] for node in elements
    }
    article_containers = _find_article_containers(elements)
    article_ancestors = set()
    dropped = set()
    for element in reversed(elements[1:]):
        characters, linked_characters, links = subtree_counts[element]
        if element.tag in ("article", "main") or element in article_ancestors:
            article_ancestors.add(element.parent)
            # Some frameworks wrap the whole page in a form.
            is_boilerplate = element.is_furniture and element.tag != "form"
        else:
            is_menu = (
                links >= _MENU_LINKS
                and linked_characters >= _MENU_LINK_SHARE * characters
            )
            is_boilerplate = element.is_furniture or (element.is_container and is_menu)
        if is_boilerplate or (
            element.named_furniture and element not in article_containers
        ):
            dropped.add(element)
        else:
            subtree_counts[element.parent] = list(
                map(add, subtree_counts[element.parent], subtree_counts[element])
            )
    for element in elements:
        if element.parent in dropped:
            dropped.add(element)
    return [element for element in elements if element not in dropped]
