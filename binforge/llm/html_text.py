"""The main text of web pages, by rules over blocks in two passes.

A page is cut into blocks at its block-level tags. The first pass classifies blocks that
are clear by themselves, from their length, their share of link text and their share of
common words. In the second pass an unclear block takes the class of the nearest decided
blocks around it in the same part of the page.

Elements around the main text, such as menus, are left out whole, and so are parts named like
a sidebar, comments or a notice. Wrappers of whole pages carry such names too. A part is such a
wrapper if it holds an article, or most of the text while there is no clear text beside it.

Common words tell text from lists and code only in languages whose words are known. Where
they are rare in most of a page's text, length and links decide alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from binforge.llm.storage import prepare_workers


#: Frequent words of English, German, French, Spanish, Italian, Portuguese, Dutch, Swedish, Danish and Norwegian, Polish,
#: Czech, Romanian, Turkish, Indonesian, Vietnamese, Russian, Ukrainian, Greek, Arabic, Persian, Hebrew and Hindi.
COMMON_WORDS = frozenset(
    """
    a an and are as at be but by for from had has have he her his i in is it its not of on or she that the their they this
    to was we were which will with you
    als am auf aus bei das dem den der des die ein eine einer er es für hat ich im ist mit nach nicht sich sie sind und von
    war wie wir zu zum zur
    au aux ce ces dans de des du elle en est et il je la le les mais ne nous ou par pas plus pour que qui sa se son sont
    sur un une vous
    al como con del el ella en es esta este fue ha las lo los más no para pero por que se ser sin su sus una uno y
    anche che chi ci come con da dal dalla degli dei della delle di gli ha hanno il in io lo ma nel nella non o per più quando
    questa questo sono su sul sulla tra è
    ao aos às com como da das do dos e ela ele em essa esse esta foi mais mas na nas no não nos o os ou para pela pelo por quando
    que são se sem seu sua também um uma
    aan bij dat de deze die dit door een en er het hij hun ik is maar met naar niet nog om ook op of te tot uit van voor waren wat
    werd wij wordt ze zich zijn
    att av de den det där efter eller en ett från för har hon han inte jag kan med men mot när och om på sig som till under var vi
    är af at blev der efter eller et fra for hun ikke jeg kan med og også om på var ved være
    a ale ale był była było być co czy dla do gdy go i ich jak jako jego jej jest już ją która które który lub ma może na nie niż o
    od oraz po pod przez przy się są ta tak to tylko tym w we z za ze że
    ale až byl byla bylo být co do i jak jako je jeho jejich jen jsem jsou k která které který na nebo není o od po pro při s se si
    tak že u v ve z za
    au ca care ce cu de din este fi fost în la mai nu o pe pentru prin sau se și sunt un unei
    bir bu bunu çok da daha de değil diye en gibi her için ile ise kadar ki ne olan olarak oldu sonra ve veya
    ada adalah akan atau bahwa dalam dan dapat dari dengan di ini itu juga karena ke oleh pada saya sebagai telah tidak untuk yang
    các cho có của để đã được không là một này những trong và với
    а без бы был была были было быть в вас во вот все всё вы где да для до его ее её если есть еще ещё же за и из или им их к как
    ко когда которая которые который кто ли мне может мы на не него нет ни но о об он она они от по под при с со так также такой то
    только ты у уже чем через что чтобы эта эти это этот я
    або але був була були було від він вона вони де для до з за й його її із і їх коли має ми на не ні про та так також те то тому
    у це цей ця що щоб як який яка які є
    αλλά αν από αυτό για δεν είναι ενός η ή θα και κατά με μια μία να ο οι όπως που σε στα στη στην στις στο στον στους τα τη την της τις
    το τον του τους των ως
    أن أو إلى إن التي الذي بعد بين ثم حتى ذلك على عن عند غير في قبل قد كان كانت كل كما لا لم ما مع من هذا هذه هو هي و
    آن از است اما این با بر برای بود تا خود در را شد شده که می نیز هم های و یا یک
    את אם אני אבל או אל אשר גם הוא היא היה הם זה זו יש כי כל לא מה על עם רק של
    इस उस एक और कर करने का कि की के को गया जो तक तो था थी थे ने नहीं पर भी में यह ये लिए वह से हैं है हो
    """.split()
)
#: Elements whose content is never text of the page. Tags inside the first ones are no tags.
RAW = frozenset("script style textarea title iframe noembed noframes".split())
HIDDEN = frozenset("noscript template svg object canvas select button annotation annotation-xml".split())
#: Elements around the main text, and those that hold it.
APART = frozenset("nav footer aside dialog menu".split())
MAIN = frozenset("article main".split())
ROOTS = frozenset("html body".split())
#: Elements that stay inside a line of text. All others begin a new block.
INLINE = frozenset(
    """
    a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span strike
    strong sub sup time tt u var wbr
    math maction menclose merror mfrac mfenced mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt
    mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics
    """.split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Words in a class, id or role that suggest a part other than the main text.
_APART_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|modal|nav\w*"
    r"|newsletter|notice|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^'">]|"[^"]*"|'[^']*')*+)>""", re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

#: Signs that say as much as about three letters.
_DENSE = re.compile("[\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af\uf900-\ufaff\U00020000-\U0003ffff]")
_AROUND_WORDS = ".,;:!?\"'()«»„“”‘’…،؛؟।"

LONG, SHORT = 200, 70
MOST_LINKS = 0.5
MANY_COMMON, SOME_COMMON = 0.3, 0.1
#: Share of a page's text with some common words from which on its language counts as known.
KNOWN = 0.25


class Place(NamedTuple):
    """The part of the page a block is in."""

    number: int = 0
    in_main: bool = False
    apart: bool = False


@dataclass
class Element:
    """An element that may set its content apart; ``kind`` is main, apart, doubtful or empty."""

    name: str = ""
    kind: str = ""
    around: Element | None = None
    in_main: bool = False
    holds_main: bool = False
    chars: int = 0
    #: Clear text that is in no other doubtful part inside this one, and whether the element is such a part itself.
    clear: int = 0
    place: Place = Place()

    @property
    def named_part(self) -> Element:
        """The innermost doubtful part, or the page, that this element is in."""
        element = self
        while element.around and element.kind != "doubtful":
            element = element.around
        return element


@dataclass
class Block:
    """Text between two block-level tags."""

    element: Element
    texts: list[str] = field(default_factory=list)
    link_chars: int = 0

    @property
    def place(self) -> Place:
        return self.element.place

    @cached_property
    def text(self) -> str:
        return " ".join("".join(self.texts).split())

    @cached_property
    def length(self) -> int:
        return len(self.text) + (0 if self.text.isascii() else 2 * len(_DENSE.findall(self.text)))

    @cached_property
    def common(self) -> float:
        """The share of common words."""
        words = self.text.lower().split()
        return sum(word.strip(_AROUND_WORDS) in COMMON_WORDS for word in words) / len(words)

    @property
    def left_out(self) -> bool:
        return self.place.apart or self.link_chars > MOST_LINKS * len(self.text)


def _is_side_part(element: Element, page: Element) -> bool:
    """Whether an element with a doubtful name is one beside the main text, and no wrapper of it."""
    if element.holds_main:
        return False
    scope, beside = element.around, 0
    while scope:
        if scope.kind == "doubtful" or not scope.around:
            beside = max(beside, scope.clear)
        scope = scope.around
    # Beside an article any paragraph of it is enough; inside one, or without one, it takes a long text.
    enough = SHORT if page.holds_main and not element.in_main else LONG
    return beside >= enough or 2 * element.chars <= page.chars or element.chars < LONG


def _set_places(elements: list[Element], blocks: list[Block], by_name: bool) -> None:
    """Decide for each element, outer ones first, what it is a part of."""
    page = elements[0]
    for block in blocks:
        if block.link_chars <= MOST_LINKS * len(block.text):
            block.element.chars += len(block.text) - block.link_chars
            inside = block.element
            while inside and inside.kind != "apart":
                inside = inside.around
            part = block.element.named_part
            if not inside and (block.element.in_main or not page.holds_main):
                part.clear = max(part.clear, block.length)
    for element in reversed(elements[1:]):
        element.around.chars += 0 if element.kind == "apart" else element.chars
    for number, element in enumerate(elements[1:], 1):
        outer = element.around.place
        if element.kind == "main":
            element.place = Place(number, in_main=True)
        elif outer.apart or element.kind == "apart" and not element.holds_main:
            element.place = Place(-1, apart=True)
        elif element.kind == "doubtful" and by_name and _is_side_part(element, page):
            element.place = Place(-1, apart=True)
        else:
            element.place = outer


def _end_of_hidden(html: str, name: str, at: int) -> int:
    """Where an element without text of the page ends; ``at`` if its end tag is missing.

    Without an end tag of its own, what follows is not inside it.
    """
    if name in RAW:
        end = re.compile(rf"</{name}\s*>", re.IGNORECASE).search(html, at)
        return end.end() if end else len(html) if name in ("script", "style") else at
    depth = 1
    for tag in re.compile(rf"<(/?)(?:({name})|article|main|body)\b[^>]*>", re.IGNORECASE).finditer(html, at):
        if not tag[2]:
            return at
        depth += -1 if tag[1] else not tag[0].endswith("/>")
        if not depth:
            return tag.end()
    return at


def page_blocks(html: str, by_name: bool = True) -> list[Block]:
    """The blocks with text, in page order. Broken markup never loses text outside hidden elements.

    Unless ``by_name`` is set, no part is set apart for its name alone.
    """
    page = Element()
    elements, opened, blocks, links, at = [page], [page], [], 0, 0
    block = Block(page)

    def add(text: str) -> None:
        if text:
            text = unescape(text)
            block.texts.append(text)
            block.link_chars += len(text.strip()) if links else 0

    while found := _TAG.search(html, at):
        add(html[at : found.start()])
        at = found.end()
        closing, name = found[1], (found[2] or "").lower()
        if name in RAW or name in HIDDEN:
            if not closing and (name in RAW or not found[3].endswith("/")):
                at = _end_of_hidden(html, name, at)
        elif name == "a":
            links = 0 if closing else 1
        elif name == "br":
            add(" ")
        elif name and name not in INLINE:
            links = 0
            blocks.append(block)
            if closing:
                for depth in range(len(opened) - 1, 0, -1):
                    if opened[depth].name == name:
                        del opened[depth:]
                        break
            elif name not in VOID and not found[3].endswith("/"):
                around = opened[-1]
                names = " ".join(filter(None, (value for match in _NAMES.findall(found[3]) for value in match)))
                kind = None
                if name in MAIN:
                    kind, outer = "main", around
                    while outer and not outer.holds_main:
                        outer.holds_main, outer = True, outer.around
                elif name in ROOTS:
                    for outer in opened:
                        outer.kind = "main" if outer.kind == "main" else ""
                elif name in APART or (name == "header" and not around.in_main):
                    kind = "apart"
                elif name == "form" or _APART_NAME.search(names):
                    kind = "doubtful"
                elif name in ("div", "section", "header", "ul", "ol", "table", "pre"):
                    kind = ""  # so that its end is not taken for another's
                if kind is not None:
                    opened.append(Element(name, kind, around, around.in_main or kind == "main"))
                    elements.append(opened[-1])
            block = Block(opened[-1])
    add(html[at:])
    blocks = [b for b in [*blocks, block] if b.text]
    _set_places(elements, blocks, by_name)
    return blocks


def knows_language(blocks: list[Block]) -> bool:
    """Whether common words can tell what is text on this page."""
    texts = [block for block in blocks if not block.left_out and block.length >= SHORT]
    return sum(b.length for b in texts if b.common >= SOME_COMMON) >= KNOWN * sum(b.length for b in texts)


def classify(block: Block, by_words: bool = True) -> bool | None:
    """Whether the block is main text; None if it is unclear by itself."""
    if block.left_out:
        return False
    if block.length >= LONG and (block.common >= SOME_COMMON or not by_words):
        return True
    if block.length >= SHORT and (block.common >= MANY_COMMON or not by_words):
        return True
    return None


def main_text(html: str) -> str:
    """The main text of a page, one line per block; empty if there is none."""
    blocks = page_blocks(html)
    kept = _main_blocks(blocks)
    if not kept and any(block.place.apart and block.length >= LONG for block in blocks):
        # Several parts with doubtful names share the text between them.
        kept = [block for block in _main_blocks(page_blocks(html, by_name=False)) if block.length >= LONG]
    return "\n".join(block.text for block in kept)


def _main_blocks(blocks: list[Block]) -> list[Block]:
    by_words = knows_language(blocks)
    labels = [classify(block, by_words) for block in blocks]
    before, after = _nearest_labels(blocks, labels), _nearest_labels(blocks[::-1], labels[::-1])[::-1]
    kept = []
    for block, good, *near in zip(blocks, labels, before, after, strict=True):
        if good is None:
            # One good neighbour is enough; the edges of an article count as good ones. Long lists of
            # words often follow a text, so outside articles they need two, unless marked up as code or table.
            edge = block.place.in_main
            is_list = block.length >= LONG and not block.place.in_main and block.element.name not in ("pre", "table")
            good = (all if is_list else any)(edge if label is None else label for label in near)
        if good:
            kept.append(block)
    return kept


def _nearest_labels(blocks: list[Block], labels: list[bool | None]) -> list[bool | None]:
    """For each block the label of the last decided one before it in the same part."""
    last: dict[int, bool] = {}
    found = []
    for block, label in zip(blocks, labels, strict=True):
        found.append(last.get(block.place.number))
        if label is not None:
            last[block.place.number] = label
    return found


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page, from its whole ``html``; null counts as empty.

    Other columns are ignored; repeated rows are repeated in the result.
    """
    prepare_workers(pages.sparkSession)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html.as_py() or "") for html in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], texts], ["page_id", "url", "text"])

    id_type = pages.schema["page_id"].dataType.simpleString()
    found = pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {id_type}, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("bigint"))
