"""Main text of web pages, by two passes of block rules.

A page is cut into blocks of running text.  The first pass judges each block by its share of function
words, its length and its share of linked text; markup that names a menu, an advert or the like
convicts what is inside.  Blocks too short or too unclear to judge take, in a second pass, the label of the
nearest judged block.  A marked article is one more clue: on a page that has one, no block beside it is judged
main text, no block in it is judged otherwise, and labels do not cross its border.
"""

from __future__ import annotations

import html
import re
from bisect import bisect
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.sources.tables import load

#: Common function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be but by for from had has have he her his i in is it its not of on or she that the their there
they this to was we were what when which who will with you
aber als am auch auf aus bei das dass dem den der des die ein eine einem einen einer er es für hat ich im ist mit nach
nicht noch nur oder sich sie sind so über um und von vor war wie wird zu zum zur
au aux avec ce ces cette dans de du elle en est et il ils je la le les leur mais ne nous on ou par pas plus pour qu que
qui sa se ses son sont sur un une vous y
al como con del el ella ellos era eran esta este ha hay la las lo los más me mi muy no nos para pero por porque si sin
sobre su sus también una uno unos ya
""".split())

#: Elements that end the block before them.
BLOCKS = frozenset("""
address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form
h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol optgroup option p pre section select summary table tbody
td tfoot th thead title tr ul
""".split())

#: Elements that never hold the main text.
OUTSIDE = frozenset("aside button dialog footer form head menu nav noscript object select svg template".split())

#: Words in an element's class, id or role that mark what is not main text.
OUTSIDE_NAMES = frozenset("""
ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo
cookie cookies footer form header login menu modal nav navbar navigation newsletter notice notices pagination popup
promo promotion related replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget
""".split())

#: Elements whose content is text without markup, and never main text.
RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Elements that a following one of the same kind closes.
SIBLINGS = frozenset("dd dt li option p td th tr".split())

_TAG = re.compile(r"""
    <!--.*?(?:-->|\Z)
  | <(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>=]|=\s*(?:"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))?)*+)(?:>|\Z)
  | <[!?/][^>]*(?:>|\Z)""", re.S | re.X)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=/]|$)|aria-hidden\s*=\s*["']?true""", re.I)
_HREF = re.compile(r"(?:^|\s)href\s*=", re.I)
_LINK = re.compile(r"<(/?)a(?=[\s/>])", re.I)
_SPLIT = re.compile(r"[^a-z0-9]+")
_LETTERS = re.compile(r"[^\W\d_]+")


@dataclass
class Block:
    """``article``: number of the innermost article element around it; ``suspect``: of the innermost element named like an advert or menu."""

    text: str
    linked: int
    article: int
    outside: bool
    suspect: int


@dataclass(frozen=True)
class Rules:
    """Limits of the first pass: characters and share of function words of running text, share of linked text.

    Long blocks with hardly any function words (under ``stop_none``) are no running text.

    An element holding over ``most`` of the running text is not convicted by its name while less than ``rest`` is elsewhere.
    """

    short: int = 70
    long: int = 200
    stop_none: float = 0.03
    stop_low: float = 0.15
    stop_high: float = 0.3
    linked: float = 0.5
    most: float = 0.5
    rest: float = 0.2


def _names(attributes: str) -> set[str]:
    found = set()
    for _, *values in _NAMES.findall(attributes):
        found.update(_SPLIT.split("".join(values).lower()))
    return found


def _blocks(page: str) -> tuple[list[Block], list[int], list[int]]:
    """The page's blocks, and for each suspect and each article element the suspect around it (0: none)."""
    blocks: list[Block] = []
    suspects, articles = [0], [0]
    #: Open elements: name, innermost article, outside the main text, innermost suspect.
    stack: list[tuple[str, int, bool, int]] = [("", 0, False, 0)]
    pieces: list[str] = []
    linked = at = 0
    #: Whether a link is open, and whether its own end tag closes it.
    link = closed = False

    def close() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            blocks.append(Block(text, linked, *stack[-1][1:]))
        pieces.clear()
        linked = 0

    while at < len(page):
        tag = _TAG.search(page, at)
        text = html.unescape(page[at:tag.start() if tag else len(page)])
        if text:
            pieces.append(text)
            linked += len("".join(text.split())) if link else 0
        if not tag:
            break
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if name in BLOCKS:
            close()
            link = link and closed
        elif name == "br":
            pieces.append("\n")
        if name == "a":
            link = not tag["end"] and bool(_HREF.search(tag["attributes"]))
            following = _LINK.search(page, at) if link else None
            closed = bool(following and following[1])
        if tag["end"]:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == name), 0)
            if depth:
                if any(x[2:] != stack[depth - 1][2:] for x in stack[depth:]):
                    close()
                del stack[depth:]
            continue
        if name in RAW:
            end = re.compile(rf"</{name}(?=[\s/>])", re.I).search(page, at)
            at = end.start() if end else len(page)
            continue
        if name in VOID:
            continue
        if name in SIBLINGS and stack[-1][0] == name:
            stack.pop()
        _, article, outside, suspect = stack[-1]
        names = _names(tag["attributes"]) if tag["attributes"] else set()
        starts = name in BLOCKS and (name in ("article", "main") or "main" in names)
        if starts:
            articles.append(suspect)
        if name not in ("html", "body", "main"):
            hidden = bool(tag["attributes"]) and bool(_HIDDEN.search(tag["attributes"]))
            marked = name in OUTSIDE or hidden or name == "header" and not article
            named = bool(names & OUTSIDE_NAMES - ({"header"} if article or starts else set()))
            if (marked or named) and not outside:
                close()
            outside = outside or marked
            if named and not outside:
                suspects.append(suspect)
                suspect = len(suspects) - 1
        if name in BLOCKS or (outside, suspect) != stack[-1][2:]:
            stack.append((name, len(articles) - 1 if starts else article, outside, suspect))
    close()
    return blocks, suspects, articles


def _convict(blocks: list[Block], suspects: list[int], articles: list[int], rules: Rules) -> None:
    """Put the blocks of suspects outside, but for suspects that hold the article or most of the running text."""
    running = [b for b in blocks if not b.outside and b.linked <= rules.linked * len(b.text)]
    clear = [True] + [False] * (len(suspects) - 1)
    sizes = [0] * len(articles)
    for b in running:
        sizes[b.article] += len(b.text)
    sizes[0] = 0
    if any(sizes):
        around = articles[sizes.index(max(sizes))]
        while around:
            clear[around] = True
            around = suspects[around]
        running = [b for b in running if b.article]
    own = [0] * len(suspects)
    for b in running:
        own[b.suspect] += len(b.text)
    held = own[:]
    for k in range(len(suspects) - 1, 0, -1):
        held[suspects[k]] += held[k]
    free = own[0]
    for k in range(1, len(suspects)):
        around = clear[suspects[k]]
        clear[k] = around and (clear[k] or held[k] > rules.most * held[0] and free < rules.rest * held[0])
        free += own[k] if clear[k] else 0
    for b in blocks:
        b.outside = b.outside or not clear[b.suspect]


def blocks_of(page: str, rules: Rules = Rules()) -> list[Block]:
    """The page's blocks of text in order, white space collapsed and character references decoded."""
    blocks, suspects, articles = _blocks(page)
    _convict(blocks, suspects, articles, rules)
    return blocks


def _common(text: str) -> float:
    """The share of function words."""
    words = _LETTERS.findall(text.lower())
    return sum(w in STOP_WORDS for w in words) / max(1, len(words))


def _judge(blocks: list[Block], rules: Rules) -> list[bool | None]:
    """First pass: main text, not main text, or too short to say.

    Where most of the running text has hardly any known function words, its language is not among those of
    ``STOP_WORDS``, and length and links alone decide.
    """
    marked = any(b.article for b in blocks)
    labels: list[bool | None] = [False if not b.article and (marked or b.linked > rules.linked * len(b.text)) else None for b in blocks]
    shares = {k: _common(b.text) for k, b in enumerate(blocks) if labels[k] is None and len(b.text) >= rules.short}
    known = sum(len(blocks[k].text) * (1 if share >= rules.stop_low else -1) for k, share in shares.items()) >= 0
    for k, share in shares.items():
        long = len(blocks[k].text) >= rules.long
        if not known or share >= rules.stop_high or long and share >= rules.stop_low:
            labels[k] = True
        elif long and share < rules.stop_none and not marked:
            labels[k] = False
    return labels


def _inherit(blocks: list[Block], labels: list[bool | None]) -> list[bool]:
    """Second pass: undecided blocks take the label of the nearest decided one on their side of an article's border.

    Of equally near ones main text wins, and so it does where nothing was decided or no block was judged main text.
    """
    found = []
    sides = {side: [k for k, b in enumerate(blocks) if labels[k] is not None and bool(b.article) == side] for side in (False, True)}
    if True not in labels:
        sides = {False: [], True: []}
    for k, (b, label) in enumerate(zip(blocks, labels)):
        if label is None:
            judged = sides[bool(b.article)]
            after = bisect(judged, k)
            label = max(((-abs(j - k), labels[j]) for j in judged[max(0, after - 1):after + 1]), default=(0, True))[1]
        found.append(label)
    return found


def main_text(page: str | None, rules: Rules = Rules()) -> str:
    """The page's main text, blocks joined by an empty line; empty if there is none."""
    blocks = [b for b in blocks_of(page or "", rules) if not b.outside]
    return "\n\n".join(b.text for b, kept in zip(blocks, _inherit(blocks, _judge(blocks, rules))) if kept)


@F.arrow_udf(T.StringType())
def _extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for pages in batches:
        yield pa.array([main_text(p.as_py()) for p in pages], pa.string())


def extract_main_text(pages: DataFrame, *, page: str = "html", column: str = "text") -> DataFrame:
    """Add ``column``, the main text of each page; a null or empty page, or one without main text, gives ''."""
    return pages.withColumn(column, _extract(F.col(page)))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page, with its length."""
    found = extract_main_text(load(spark, base_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))
