"""Main text of web pages, found where a host's pages agree that it stands."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.frames import stored
from tidemark.llm.url_filter import host_and_path
from tidemark.sources.tables import small, table_path

# Elements whose text is not main text, by tag and by the words of class, id and role.
NOT_MAIN_TAGS = frozenset(
    "aside button dialog footer form head header iframe menu nav noscript script select style svg template textarea title".split()
)
NOT_MAIN_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer menu modal nav navbar navigation newsletter notice popup promo recommended related share sharing "
    "sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Words that say where a part is or what shape it has: "site-footer" is a footer, but "market-share" is none.
PLACE_WORDS = frozenset(
    "area article bar block blog body bottom box btn button buttons card cloud col column container content elementor "
    "entry feed fixed float form global group head header holder icons inline inner item items js left links list "
    "main module outer overlay page panel post posts primary region right row secondary section signup site slot sticky "
    "tags text title top unit user wrap wrapper".split()
)
# With one of these words, a name tells what a page has, not what the element is: "has-sidebar".
STATE_WORDS = frozenset("closed disabled enabled has hide no open show with without".split())
# Comments can be longer than the article.
COMMENT_WORDS = frozenset("comment comments disqus".split())
# Elements that never hold others, and those that stand within a line of text.
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
# Blocks that hold lines of text; containers are all other elements.
TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption caption hr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
RAW_TAGS = frozenset("script style textarea title".split())
# Elements that hold the page or its article, whatever their class says.
WHOLE_TAGS = frozenset("html body main article".split())

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?/][^>]*(?:>|\Z)|<[a-zA-Z][^<]*\Z""", re.S
)
# A path's part for an article or main element.
_WHOLE = re.compile(r"(?:^|>)(article|main)(?=[.>]|$)[^>]*")
_NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


def _name(tag: str, names: list[tuple[str, ...]]) -> str:
    """A container's tag with its class, numbers generalised so that pages of a kind agree."""
    classes = " ".join("".join(found[1:]) for found in names if found[0].lower() == "class").split()
    return ".".join([tag, *sorted({re.sub(r"\d+", "#", one) for one in classes})])


def _marks(names: list[tuple[str, ...]]) -> frozenset[str]:
    """The names among an element's class, id and role that say it is not main text."""
    marks = set()
    for name in " ".join("".join(one[1:]) for one in names).lower().split():
        parts = set(re.split("[^a-z]+", name)) - {""}
        if parts & NOT_MAIN_WORDS and not parts & STATE_WORDS and parts <= NOT_MAIN_WORDS | PLACE_WORDS:
            marks.add(name)
    return frozenset(marks)


def blocks(page: str) -> list[tuple[str, str]]:
    """Text blocks of a page outside navigation and the like, each with its container's path.

    A name does not count where it stands around the page's main element, its only article or most
    of the text (that of articles, if there are any): it is then the layout's, such as
    "sidebar-right" or "elementor-widget".
    """
    found = list(_marked_blocks(page))
    sizes: defaultdict[str, int] = defaultdict(int)
    holders: defaultdict[str, list[frozenset[str]]] = defaultdict(list)
    for _, _, marks, opened in found:
        if opened:
            holders[opened].append(marks)
    comments = {mark for _, _, marks, _ in found for mark in marks if COMMENT_WORDS & set(re.split("[^a-z]+", mark))}
    lines = [(path, line, marks) for path, line, marks, _ in found if line]
    inside = [one for one in lines if _WHOLE.search(one[0]) and not one[2] & comments] or lines
    for _, line, marks in inside:
        for mark in marks:
            sizes[mark] += len(line)
    total = sum(len(line) for _, line, _ in inside)
    layout = {mark for mark, size in sizes.items() if 2 * size > total}
    for tag in ("main", "article"):
        if len(holders[tag]) == 1:
            layout |= holders[tag][0]
    return [(path, line) for path, line, marks in lines if marks <= layout - comments]


def _marked_blocks(page: str) -> Iterator[tuple[str, str, frozenset[str], str]]:
    """Each text block's path, text and the marks around it; also where main and article begin.

    These have no text, but their tag as the last value.
    """
    # Tag, path so far, what of it may be main text (all, only headings or nothing), and the marks of it
    # and those around it.
    path: list[tuple[str, str, str, frozenset[str]]] = []
    text: list[str] = []
    at = 0

    def flush() -> Iterator[tuple[str, str, frozenset[str], str]]:
        line = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if line:
            yield (path[-1][1] if path else ""), line, (path[-1][3] if path else frozenset()), ""

    main = True
    while at < len(page):
        found = _MARKUP.search(page, at)
        if main:
            text.append(page[at : found.start() if found else len(page)])
        if not found:
            break
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if found[1]:
            if tag in INLINE_TAGS and all(tag != one[0] for one in path):
                continue
            yield from flush()
            if any(tag == one[0] for one in path):
                while path.pop()[0] != tag:
                    pass
        else:
            names = _NAMES.findall(found[3])
            skipped = tag in NOT_MAIN_TAGS
            # A heading's or paragraph's name tells what it is about.
            marks = frozenset() if tag in WHOLE_TAGS | TEXT_TAGS else _marks(names)
            if tag in INLINE_TAGS and not skipped and not marks:
                text.append(" " if main and tag == "br" else "")
                continue
            yield from flush()
            if path and path[-1][0] in TEXT_TAGS and tag in TEXT_TAGS:
                path.pop()  # its end tag was left out
            if tag in RAW_TAGS:
                end = re.compile(f"</{tag}", re.I).search(page, at)
                at = end.start() if end else len(page)
            elif tag not in VOID_TAGS and (skipped or marks or tag not in TEXT_TAGS or (tag in HEADINGS and not main)):
                above = path[-1][1] + ">" if path else ""
                inside = path[-1][2] if path else "all"
                if tag == "header" and inside and any(one[0] in ("article", "main") for one in path):
                    inside, skipped = "headings", False  # it has the article's title
                elif tag in HEADINGS and inside == "headings":
                    inside = "all"
                around = path[-1][3] if path else frozenset()
                path.append((tag, above + _name(tag, names), "" if skipped else inside, around | marks))
                if tag in ("main", "article") and inside:
                    yield path[-1][1], "", around, tag
        main = path[-1][2] == "all" if path else True
    yield from flush()


def container_scores(found: list[tuple[str, str]]) -> dict[str, float]:
    """Each container's part of a page's text: all of its own blocks, half of those one level down."""
    scores: defaultdict[str, float] = defaultdict(float)
    total = sum(len(line) for _, line in found)
    for path, line in found:
        scores[path] += len(line) / total
        scores[path.rpartition(">")[0]] += len(line) / total / 2
    return scores


def _whole(path: str) -> str:
    """The path of the article around a container, else of the main element, else its own."""
    around = {one[1]: path[: one.end()] for one in reversed(list(_WHOLE.finditer(path)))}
    return around.get("article") or around.get("main") or path


def _belongs(at: str, path: str) -> bool:
    """Whether a block at ``at`` stands below ``path``, or directly in an element around it.

    The latter are headings and first paragraphs beside an article's body. What stands directly in
    the page is not among them.
    """
    if path == "" or at == path or at.startswith(f"{path}>"):
        return True
    return path.startswith(f"{at}>") and re.split("[>.]", at.rpartition(">")[2])[0] not in ("", "html", "body")


def winning_paths(scores: dict[str, float]) -> list[str]:
    """The path with the highest score, then those in the same parent with half of that or more.

    The latter hold the rest of an article in several containers. An article or main element needs none.
    """
    best = min(scores, key=lambda one: (-scores[one], one))
    parent = best.rpartition(">")[0]
    if not parent or _WHOLE.search(best):
        return [best]
    beside = [one for one in scores if one != best and one.rpartition(">")[0] == parent]
    return [best, *sorted(one for one in beside if 2 * scores[one] >= scores[best])]


def main_text(page: str, winner: str | None, *beside: str) -> str:
    """The article around the containers at ``winner`` and ``beside``, or around the page's own best.

    The latter is for pages that have nothing at ``winner``.
    """
    found = blocks(page)
    if not found:
        return ""
    whole = None if winner is None else _whole(winner)
    if whole is None or whole and not any(at == whole or at.startswith(f"{whole}>") for at, _ in found):
        winner, *beside = winning_paths(container_scores(found))
    paths = {_whole(path) for path in (winner, *beside)}
    return "\n".join(line for at, line in found if any(_belongs(at, path) for path in paths))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of each page: its article without menus, notices, adverts, comments and markup.

    Every page scores its containers by the text in them. The scores are votes for the containers'
    tag-class paths, summed per host; the text then comes from the article around the host's
    winning paths, or around the page's own best containers where the page lacks the first of them.
    Returns page_id, url and text:
    blocks in page order, one per line, with character references decoded. Null and empty pages
    have an empty text. Pages without a host vote together; repeated rows vote and count each.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    host = host_and_path(F.col("url"))[0]

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes: defaultdict[tuple[str, str], float] = defaultdict(float)
            for of, page in zip(batch["host"].to_pylist(), batch["html"]):
                for path, score in container_scores(blocks(page.as_py())).items():
                    votes[of, path] += score
            yield pa.RecordBatch.from_pylist(
                [{"host": of, "path": path, "votes": score} for (of, path), score in votes.items()],
                pa.schema([("host", pa.string()), ("path", pa.string()), ("votes", pa.float64())]),
            )

    votes = pages.select(host.alias("host"), "html").mapInArrow(vote, "host string, path string, votes double")
    # Rounded, so that the order in which votes are added cannot decide between equal paths.
    votes = stored(votes.groupBy("host", "path").agg(F.round(F.sum("votes"), 6).alias("votes")), "extraction")
    # A page gives at most 1.5 votes, so few paths of a host can have a tenth of all.
    totals = votes.groupBy(F.col("host").alias("of")).agg(
        F.sum("votes").alias("total"), F.min(F.struct((-F.col("votes")).alias("rank"), "path"))["path"].alias("best")
    )
    winners = (
        votes.join(totals, F.col("host").eqNullSafe(F.col("of")))
        .where((F.col("path") == F.col("best")) | (F.col("votes") * 10 >= F.col("total")))
        .groupBy("of").agg(F.map_from_entries(F.collect_list(F.struct("path", "votes"))).alias("scores"))
    )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                main_text(page.as_py(), *winning_paths(dict(scores.as_py())) if scores.is_valid else [None])
                for page, scores in zip(batch["html"], batch["scores"])
            ]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"]
            )

    return (
        pages.join(small(winners), host == F.col("of"), "left")
        .select("page_id", "url", "html", "scores")
        .mapInArrow(extract, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string")
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    texts = extract_main_text(spark.read.parquet(table_path(tables_dir, "pages")))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
