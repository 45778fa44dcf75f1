"""Parse an HTML page into containers and text blocks, tolerating malformed markup like a browser.

An element is only removed unconditionally because of its tag or role, or because it is hidden.
Class and id keywords are weaker signals, since a real section may be named 'side-effects'. They
affect which container is selected as the article. Within the article, they only remove an element
when its structure or position also indicates boilerplate, or when it recurs across the host's
pages.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass

import xxhash

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
# Comments, declarations and elements with non-prose content are skipped entirely.
_MARKUP_RE = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))|<[!?][^>]*+>?"
    r"|<(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_OVERLONG_CHARREF_RE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PARAGRAPH_TAGS = set(
    "p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote address caption figcaption summary legend "
    "tr th thead tbody tfoot hgroup html head".split()
)
_CONTAINER_TAGS = set(
    "body main article section div table td ul ol dl figure details center fieldset "
    "header footer nav aside form menu dialog".split()
)
# Open elements that each start tag implicitly closes, in addition to an open <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles and class name keywords that identify boilerplate around an article.
_BOILERPLATE_TAGS = set(
    "nav aside footer menu dialog button select svg template".split()
)
_BOILERPLATE_ROLES = set(
    "navigation banner contentinfo complementary search menu dialog alertdialog alert".split()
)
_BOILERPLATE_WORDS_RE = re.compile(
    r"ads?|adv|advert\w*|adsbygoogle|ad(box|slot|unit)|banner|sponsor\w*|promo\w*"
    r"|cookies?|consent|gdpr|notices?|alert|popup|modal|paywall|newsletter|subscribe|signup|login"
    r"|nav|navbar|navigation|(top|main|sub|side)(nav|menu|bar)|menu|breadcrumbs?|pagination|pager"
    r"|masthead|footer|foot|copyright|aside|side|widgets?|related|recommended|share|sharing|social"
    r"|comments?|commentlist|replies|reply|respond|disqus"
)
# Generic words that are ignored when classifying a class name or id.
_FILLER_WORDS_RE = re.compile(
    r"[0-9]+|js|area|bar|block|box|buttons?|container|form|inner|items?|links|list|panel|section"
    r"|slot|thread|wrap|wrapper|top|bottom|left|right|site|page|user|reader|inline|body"
    r"|posts?|articles?|entry|story|stories"
)
# Non-semantic tags, and block tags that can be removed without breaking the surrounding prose.
_GENERIC_CONTAINER_TAGS = {"div", "ins", "center"}
_STANDALONE_TAGS = _CONTAINER_TAGS - {"td"} | {"p", "blockquote", "address"}
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_CONTENT_WORDS = set("article content entry main post story text body".split())
# A class such as 'has-sidebar' describes the layout and not the element itself.
_LAYOUT_CLASS_RE = re.compile(r"(?:^|[-_])(?:has|with|without|no|tag|category)[-_]")

# Trust weights applied to an element's score, from definite boilerplate to ordinary content.
_FURNITURE = 0.0
_SUSPECT = 0.02
_HINTED = 0.5
_PLAIN = 1.0
# Fraction of a container's prose length that propagates to its parent.
_SCORE_DECAY = 0.6
_SCORE_BOOSTS = {"article": 4.0, "headline": 1.75, "content": 1.25}
# Wildcard content hash: a suspect element is boilerplate if its path recurs, regardless of text.
_ANY_CONTENT = 0


def fingerprint(text: str, seed: int = 0) -> int:
    """Return a hash of the text that fits a signed 64-bit column."""
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1


@dataclass(slots=True, eq=False)
class Container:
    """An element that is a candidate for the article, or for removal from it."""

    parent: Container | None
    tag: str
    step: str
    # Hash of the path from the root: tags and classes, without sibling positions.
    path: int = 0
    trust: float = _PLAIN
    bonus: float = 1.0
    # Whether the element is definite boilerplate because of its tag or role, or is hidden.
    is_furniture: bool = False
    # Whether it has a multi-word boilerplate class or id, such as 'cookie-notice'.
    has_telling_name: bool = False
    has_headline: bool = False
    # Level of the highest-ranking heading at any depth; 7 if there is none.
    top_heading: int = 7
    # Index range of the page's text fragments that are inside this element.
    start: int = 0
    end: int = 0
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    prose: float = 0.0
    score: float = 0.0

    @property
    def steps(self) -> str:
        """The path from the root as a readable string."""
        steps, node = [], self
        while node.parent:
            steps.append(node.step)
            node = node.parent
        return ">".join(reversed(steps))

    @property
    def is_box(self) -> bool:
        """Whether this is an article candidate: a container tag or the root."""
        return self.tag in _CONTAINER_TAGS or not self.parent

    @property
    def is_declared(self) -> bool:
        """Whether its tag, its class or a headline marks it as the article."""
        return self.bonus > 1 or self.has_headline

    @property
    def is_suspect(self) -> bool:
        """Whether it is likely boilerplate, e.g. by name or as an article without the headline."""
        return self.trust <= _SUSPECT

    @property
    def is_link_list(self) -> bool:
        """Whether it is mostly links. This matches reference lists as well as menus."""
        return self.links >= 3 and self.link_chars > 0.8 * self.chars


class Page:
    """A parsed page whose article candidates (``boxes``) are scored by their direct prose."""

    def __init__(self, markup: str) -> None:
        self.containers = [Container(None, "", "")]
        self._pieces: list[tuple[Container | None, str]] = []
        # Maps the index of each non-blank, non-link text fragment to whether it is in a heading.
        self._prose: dict[int, bool] = {}
        # Stack of open elements as (tag, container, depth of the enclosing block).
        self._open = [("", self.containers[0], 0)]
        self._depths: dict[str, list[int]] = defaultdict(list)

        pos = 0
        for match in _MARKUP_RE.finditer(markup):
            if match.start() > pos:
                self._text(markup[pos : match.start()])
            pos = match.end()
            _, slash, tag, attributes = match.groups()
            if slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._text(markup[pos:])
        self._close_from(1)
        self._demote_rival_articles()
        self._score()
        self.boxes = [container for container in self.containers if container.is_box]

    def ranked_paths(self) -> list[int]:
        """Return the distinct candidate paths by descending score, then in document order."""
        ranked = sorted(self.boxes, key=lambda container: -container.score)
        return list(dict.fromkeys(container.path for container in ranked))

    def own_article(self) -> list[Container]:
        """Select the article containers using only this page; empty if it has no prose."""
        best = max(self.boxes, key=lambda container: container.score)
        candidates = [
            container for container in self.boxes if container.path == best.path
        ]
        return self.article_among(candidates) if best.score > 0 else []

    @staticmethod
    def article_among(candidates: Sequence[Container]) -> list[Container]:
        """Select the article containers from candidates that share a path.

        Sections and containers with a class are treated as parts of one article. Otherwise, only
        the highest-scoring candidate is returned.
        """
        best = max(candidates, key=lambda container: container.score)
        if best.step == "section" or ("." in best.step and "#" not in best.step):
            return [
                container
                for container in candidates
                if container.is_suspect <= best.is_suspect
            ]
        return [best]

    def parts_of(
        self, article: Sequence[Container]
    ) -> dict[Container, tuple[int, int]]:
        """Map each descendant that could be boilerplate to its (path, content hash) key."""
        descendants = self._inside(article)
        hashes = dict.fromkeys(descendants, 0)
        for container, text in self._pieces if descendants else ():
            if container in hashes and not text.isspace():
                hashes[container] = fingerprint(
                    " ".join(text.split()), hashes[container]
                )
        for node in reversed(descendants):
            if hashes[node] and node.parent in hashes:
                hashes[node.parent] = fingerprint(
                    str(hashes[node]), hashes[node.parent]
                )
        return {
            node: (node.path, _ANY_CONTENT if node.is_suspect else hashes[node])
            for node in descendants
            if hashes[node] and (node.is_suspect or node.tag in _STANDALONE_TAGS)
        }

    def text_of(
        self,
        article: Sequence[Container],
        repeated_keys: Collection[tuple[int, int]] = (),
    ) -> str:
        """Extract the article's text in document order, with boilerplate removed.

        ``repeated_keys`` are the :meth:`parts_of` keys classified as boilerplate for the host. If
        repeated text makes up most of the article, the page is treated as a near-duplicate of
        another page and that text is kept.
        """

        def extract_text(excluded: set[Container]) -> str:
            included = {None, *article, *self._inside(article, excluded)}
            return " ".join(
                "".join(t for node, t in self._pieces if node in included).split()
            )

        node_keys = self.parts_of(article) if repeated_keys else {}
        repeated = {node for node, key in node_keys.items() if key in repeated_keys}
        boilerplate = self._evident_furniture(article)
        boilerplate.update(
            node for node in repeated if node.is_suspect or node.is_link_list
        )
        full_text = extract_text(boilerplate)
        pruned_text = (
            extract_text(boilerplate | repeated)
            if repeated - boilerplate
            else full_text
        )
        return pruned_text if 2 * len(pruned_text) >= len(full_text) else full_text

    def _inside(
        self, article: Sequence[Container], excluded: Collection[Container] = ()
    ) -> list[Container]:
        visited, descendants = set(article), []
        for node in self.containers:
            if (
                node.parent in visited
                and not node.is_furniture
                and node not in excluded
            ):
                visited.add(node)
                descendants.append(node)
        return descendants

    def _evident_furniture(self, article: Sequence[Container]) -> set[Container]:
        """Find the boilerplate detectable from this page alone, requiring two signals per element.

        A suspect element is boilerplate if it is a generic container, is nested in another suspect,
        is outside the remaining prose or has a multi-word boilerplate name. A link list is
        boilerplate if its name suggests so, if it precedes all prose, or if it follows all prose in
        a container that is not explicitly marked as the article.
        """
        descendants = self._inside(article)
        candidates = {
            node for node in descendants if node.is_suspect or node.is_link_list
        }
        trusted = {*article, *self._inside(article, candidates)}
        prose_indices = (
            [i for i in self._prose if self._pieces[i][0] in trusted]
            if candidates
            else []
        )
        if all(self._prose[index] for index in prose_indices):
            return set()

        def is_boilerplate(node: Container) -> bool:
            is_leading = node.end <= prose_indices[0]
            is_trailing = node.start > prose_indices[-1]
            if node.is_link_list:
                return (
                    node.trust < _PLAIN
                    or is_leading
                    or (is_trailing and not article[0].is_declared)
                )
            is_separate = (
                is_leading
                or is_trailing
                or node.tag in _GENERIC_CONTAINER_TAGS
                or node.parent in candidates
            )
            return is_separate or node.has_telling_name

        return set(filter(is_boilerplate, candidates))

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in _PARAGRAPH_TAGS or tag in _CONTAINER_TAGS
        if is_block or tag in ("br", "hr"):
            self._pieces.append((None, " "))
        if tag in _VOID_TAGS or (
            not is_block and tag != "a" and attributes.endswith("/")
        ):
            return
        if is_block:
            while (
                open_tag := self._open[self._open[-1][2]][0]
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_from(self._open[-1][2])
        elif tag == "a":
            self._end("a")
        is_link = tag == "a" and "href" in _parse_attributes(attributes)
        if tag == "a" and not is_link:
            return

        _, container, block_depth = self._open[-1]
        if tag in _CONTAINER_TAGS or tag in _BOILERPLATE_TAGS or attributes:
            in_code = bool(self._depths["pre"] or self._depths["code"])
            element = _build_container(
                container, tag, attributes, bool(self._depths["article"]), in_code
            )
            if element.is_box or element.is_suspect or tag in _STANDALONE_TAGS:
                element.path = fingerprint(element.step, container.path)
                element.start = len(self._pieces)
                self.containers.append(container := element)
        container.links += is_link
        container.has_headline |= tag == "h1"
        self._depths[tag].append(len(self._open))
        self._open.append(
            (tag, container, len(self._open) if is_block else block_depth)
        )

    def _end(self, tag: str) -> None:
        is_block = tag in _PARAGRAPH_TAGS or tag in _CONTAINER_TAGS
        if is_block or tag == "br":
            self._pieces.append((None, " "))
        depths = self._depths[tag]
        closes_blocks = is_block or tag == "a" or tag in _BOILERPLATE_TAGS
        if depths and (closes_blocks or depths[-1] > self._open[-1][2]):
            self._close_from(depths[-1])

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            tag, container, _ = self._open.pop()
            self._depths[tag].pop()
            container.end = len(self._pieces)

    def _text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_OVERLONG_CHARREF_RE.sub(r"&#\1", text))
        container = self._open[-1][1]
        self._pieces.append((container, text))
        n_chars = len(text.strip())
        container.chars += n_chars
        if self._depths["a"]:
            container.link_chars += n_chars
        elif n_chars:
            container.prose += n_chars
            block_tag = self._open[self._open[-1][2]][0]
            self._prose[len(self._pieces) - 1] = block_tag in _HEADING_TAGS
            if block_tag in _HEADING_TAGS:
                container.top_heading = min(container.top_heading, int(block_tag[1]))

    def _demote_rival_articles(self) -> None:
        """Mark secondary ``<article>`` elements as suspect.

        An article without a headline, next to or inside the main one, is a comment or teaser. The
        main article has the page's headline or, if none does, comes first and has a heading.
        """
        for container in reversed(self.containers[1:]):
            if container.trust > _FURNITURE:
                parent = container.parent
                parent.top_heading = min(parent.top_heading, container.top_heading)
        articles = [
            container for container in self.containers if container.tag == "article"
        ]
        levels = [article.top_heading for article in articles]
        max_level = 1 if 1 in levels else 6 if levels and levels[0] <= 6 else 7
        for article in articles:
            if article.top_heading > (1 if article.parent.is_suspect else max_level):
                article.trust = min(article.trust, _SUSPECT)

    def _score(self) -> None:
        for container in reversed(self.containers[1:]):
            if not (container.is_suspect or container.is_link_list):
                container.parent.prose += (
                    _SCORE_DECAY if container.is_box else 1
                ) * container.prose
                container.parent.chars += container.chars
                container.parent.link_chars += container.link_chars
                container.parent.links += container.links
        trust = {None: _PLAIN}
        for container in self.containers:
            trust[container] = trust[container.parent] * container.trust
            # Ignore a weak boilerplate keyword on the headline's ancestors: it describes the layout.
            if container.trust == _HINTED and container.top_heading == 1:
                trust[container] = trust[container.parent]
            headline_boost = _SCORE_BOOSTS["headline"] if container.has_headline else 1
            container.score = (
                container.prose * trust[container] * container.bonus * headline_boost
            )


def _parse_attributes(attributes: str) -> dict[str, str]:
    matches = _ATTRIBUTE_RE.findall(attributes)
    return {name.lower(): "".join(value) for name, *value in reversed(matches)}


def _split_identifier(name: str) -> set[str]:
    return {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+|[0-9]+", name)}


def _is_boilerplate_name(name: str) -> bool:
    """Check whether a class or id contains only boilerplate keywords, ignoring filler words.

    Matches 'ad', 'cookieNotice' and 'share-bar', but not 'market-share'.
    """
    keywords = [
        word for word in _split_identifier(name) if not _FILLER_WORDS_RE.fullmatch(word)
    ]
    return bool(keywords) and all(map(_BOILERPLATE_WORDS_RE.fullmatch, keywords))


def _build_container(
    parent: Container, tag: str, attributes: str, in_article: bool, in_code: bool
) -> Container:
    if tag in ("html", "body"):
        return Container(parent, tag, tag)
    attrs = _parse_attributes(attributes)
    # Ignore classes in code blocks, where syntax highlighters use names such as 'comment'.
    classes = [] if in_code else attrs.get("class", "").split()
    classes, element_id = [
        c for c in classes if not _LAYOUT_CLASS_RE.search(c)
    ], attrs.get("id", "")
    words = _split_identifier(" ".join([*classes, element_id]))
    role = attrs.get("role", "").lower()
    style = attrs.get("style", "").replace(" ", "").lower()

    names = [*classes, element_id] if _is_boilerplate_name(element_id) else classes
    normalized_names = {re.sub("[0-9]{3,}", "#", name) for name in names}
    element = Container(parent, tag, ".".join([tag, *sorted(normalized_names)]))
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or "display:none" in style
    )
    is_site_header = "header" in (tag, *words) and not (
        in_article or words & _CONTENT_WORDS - {"main"}
    )
    if is_hidden or tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES:
        element.trust, element.is_furniture = _FURNITURE, True
    elif tag == "form" or is_site_header:
        element.trust, element.is_furniture = _SUSPECT, tag in ("form", "header")
    elif tag != "main" and any(map(_is_boilerplate_name, names)):
        stripped_names = (
            re.sub("[0-9]", "", name) for name in filter(_is_boilerplate_name, names)
        )
        element.trust, element.has_telling_name = (
            _SUSPECT,
            max(map(len, map(_split_identifier, stripped_names))) > 1,
        )
    elif tag != "main" and any(map(_BOILERPLATE_WORDS_RE.fullmatch, words)):
        element.trust = _HINTED
    if element.is_suspect:
        return element
    if tag == "article" or attrs.get("itemprop") == "articleBody":
        element.bonus = _SCORE_BOOSTS["article"]
    elif "main" in (tag, role) or words & _CONTENT_WORDS:
        element.bonus = _SCORE_BOOSTS["content"]
    return element
