"""Main text of web pages by two passes over their blocks.

A page is cut into blocks at block-level tags. The first pass decides clear cases by length,
stop-word density and link density. In the second, blocks too short or too plain to tell take the
label of their nearest decided neighbours, so that a one-line paragraph stays in its article and
a caption goes with its menu. Parts whose tag or role is not for articles (navigation, footers,
scripts ...) and hidden parts are never blocks.

Forms and classes or ids such as "comments" or "has-sidebar" are weaker signs, since they can also
wrap the article. Such an element goes if no block in it is clearly article text. If its name says
nothing else ("comments", but not "has-sidebar"), it also goes when at least half of what can be
the page's article lies outside of such elements.

The stop words are those of four languages. On pages in others no block has enough of them, and then
length and links decide alone. Linked lines between two article paragraphs, such as sources, stay.

A null or empty page has an empty text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from signalmill.llm.batches import prepare_workers, slices

#: Characters from which a block can be told by itself.
LONG_BLOCK = 70
LEAST_STOP_WORDS = 0.1
MOST_LINKS = 0.5
#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be by for from has have he her his in is it its not of on or she that the their they this to was were which who will with you "
    "au aux avec ce ces dans de des du elle en est et eux il ils je la le les leur lui mais ne nous on ou par pas pour que qui sa se ses son sur un une vous "
    "aber als am auch auf aus bei das dass dem den der des die durch ein eine einem einen einer er es für ich im ist mit nach nicht oder sich sie sind und von war wie wird zu zum zur "
    "al como con cuando del donde el ella ellos es esta este ha hay las lo los más mi muy no o para pero por se ser si sin sobre su sus también uno y ya".split()
)
BLOCK_TAGS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure form h1 h2 h3 h4 h5 h6 header hgroup hr html li main ol p pre section summary table tbody td tfoot th thead title tr ul".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
LEFT_OUT_TAGS = frozenset("aside button datalist dialog footer head iframe label menu nav noscript object select svg template textarea title".split())
LEFT_OUT_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split())
#: Tags inside sentences; such an element is no wrapper.
PHRASE_TAGS = frozenset("a abbr b cite code em i mark q s small span strong sub sup time u".split())
#: Words in a class or id that name a part outside the article.
LEFT_OUT_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer discussion disqus footer form gdpr login masthead menu modal nav navbar navigation "
    "newsletter notice notification pagination popup promo promotion recommended related replies reply responses share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style)\b.*?(?:</(?P=raw)[^>]*>|\Z)|<!\[CDATA\[|<[!?][^>]*>"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^>\"']+|\"[^\"]*\"|'[^']*')*+)>|</?[a-z][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"([^\s\"'>/=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_WORD = re.compile(r"[^\W\d_]+")


def _attributes(rest: str) -> dict[str, str]:
    """Lower-case names and values of a tag's attributes; the first of a repeated name counts."""
    found: dict[str, str] = {}
    for name, *values in _ATTRIBUTE.findall(rest):
        found.setdefault(name.lower(), "".join(values).lower())
    return found


def _left_out(tag: str, given: dict[str, str], inside: list[tuple]) -> bool:
    """Whether an element is hidden or of a kind that holds no article."""
    if tag in LEFT_OUT_TAGS:
        return True
    if tag == "header":
        return not any(t in ("article", "main") for t, *_ in inside)
    if tag in ("html", "body", "article", "main"):
        return False
    hidden = "hidden" in given or given.get("aria-hidden") == "true" or _HIDDEN.search(given.get("style", ""))
    return bool(hidden) or given.get("role") in LEFT_OUT_ROLES


def _named(tag: str, given: dict[str, str]) -> bool | None:
    """Whether a form, class or id names a part outside the article: wholly (true), partly (false) or not (none)."""
    if tag in ("html", "body", "article", "main"):
        return None
    names = [set(re.findall("[a-z]+", name)) for name in f"{given.get('class', '')} {given.get('id', '')}".split()]
    if tag == "form" or given.get("role") == "form" or any(words and words <= LEFT_OUT_NAMES for words in names):
        return True
    return None if all(LEFT_OUT_NAMES.isdisjoint(words) for words in names) else False


def blocks_of(page: str) -> list[tuple[str, float, frozenset[tuple[int, bool]]]]:
    """Every block outside the parts that are left out: text, share of linked characters, and the
    named elements around it, each with its place in the page and whether it is wholly named."""
    blocks, text, linked = [], [], 0
    inside: list[tuple[str, bool, tuple[int, bool] | None]] = []
    out = links = at = 0

    def close() -> None:
        nonlocal linked
        joined = " ".join(html.unescape("".join(text)).split())
        if joined:
            blocks.append((joined, min(1.0, linked / len(joined)), frozenset(name for *_, name in inside if name)))
        text.clear()
        linked = 0

    def leave(depth: int) -> None:
        nonlocal out, links
        if any(name for *_, name in inside[depth:]):
            close()
        for tag, hidden, _ in inside[depth:]:
            out -= hidden
            links -= tag == "a"
        del inside[depth:]

    for token in _TOKEN.finditer(page):
        if not out and token.start() > at:
            text.append(page[at : token.start()])
            linked += (token.start() - at) * (links > 0)
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag in BLOCK_TAGS or tag in LEFT_OUT_TAGS:
            close()
        elif tag == "br":
            text.append(" ")
        if token["end"]:
            depth = next((k for k in range(len(inside) - 1, -1, -1) if inside[k][0] == tag), None)
            if depth is not None:
                leave(depth)
        elif tag not in VOID_TAGS:
            if tag in BLOCK_TAGS:  # an open paragraph ends where the next block begins
                depth = next((k for k in range(len(inside) - 1, -1, -1) if inside[k][0] in BLOCK_TAGS), None)
                if depth is not None and inside[depth][0] == "p":
                    leave(depth)
            given = _attributes(token["rest"])
            hidden, name = _left_out(tag, given, inside), _named(tag, given)
            if tag in PHRASE_TAGS:
                hidden, name = hidden or bool(name), None
            if name is not None:
                close()
            inside.append((tag, hidden, None if name is None else (at, name)))
            out += hidden
            links += tag == "a"
    if not out:
        text.append(page[at:])
    close()
    return blocks


def classify(text: str, linked: float, least: float = LEAST_STOP_WORDS) -> bool | None:
    """First pass: article (true), not article (false), or too short or plain to tell (none)."""
    if linked > MOST_LINKS:
        return False
    if len(text) < LONG_BLOCK:
        return None
    words = _WORD.findall(text.lower())
    return True if words and sum(w in STOP_WORDS for w in words) >= least * len(words) else None


def first_labels(blocks: list[tuple]) -> list[bool | None]:
    """The first pass over a page. If no block has enough stop words, as in a language without a list, length and links decide."""
    labels = [classify(text, linked) for text, linked, _ in blocks]
    return labels if True in labels else [classify(text, linked, 0) for text, linked, _ in blocks]


def _without_named_parts(blocks: list[tuple], labels: list[bool | None]) -> list[tuple[str, bool | None]]:
    """Text and label of the blocks that no named element takes out of the article."""
    sure = True in labels
    holding = frozenset().union(*(names for (*_, names), label in zip(blocks, labels) if label or label is None and not sure))
    core = [(len(text), names) for (text, _, names), label in zip(blocks, labels) if label is not False and names <= holding]
    # Of nested parts, those around most of the article are wrappers and the inner ones are not.
    depth, reached, wanted = -1, 0, sum(size for size, _ in core) / 2 if sure else min(1, len(core))
    while reached < wanted:
        depth += 1
        reached = sum(size for size, names in core if sum(wholly for _, wholly in names) <= depth)
    return [(text, label) for (text, _, names), label in zip(blocks, labels) if names <= holding and sum(wholly for _, wholly in names) <= depth]


def main_text(page: str | None) -> str:
    """The article of a page: its blocks in order, with an empty line between them."""
    found = blocks_of(page or "")
    blocks = _without_named_parts(found, first_labels(found))
    # Linked lines right between two article paragraphs, such as a list of sources, are part of the article.
    sure = [k for k, (_, label) in enumerate(blocks) if label]
    blocks = [(text, True if label is False and sure and sure[0] < k < sure[-1] else label) for k, (text, label) in enumerate(blocks)]
    before, last = [], None
    for _, label in blocks:
        last = label if label is not None else last
        before.append(last)
    kept, following = [], None
    for (text, label), previous in zip(reversed(blocks), reversed(before)):
        following = label if label is not None else following
        # Undecided blocks go only if all decided neighbours do.
        if label or label is None and (previous or following or previous is following is None):
            kept.append(text)
    return "\n\n".join(reversed(kept))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages``."""
    prepare_workers(pages.sparkSession)
    schema = T.StructType([pages.schema["page_id"], pages.schema["url"]]).add("text", "string").add("n_chars", "long")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column("html")):
                texts = [main_text(page.as_py()) for page in batch.column("html")[a:b]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("page_id")[a:b], batch.column("url")[a:b], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    schema.names,
                )

    return pages.select("page_id", "url", "html").mapInArrow(extract, schema)
