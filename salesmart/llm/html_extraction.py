"""Extract the main text of web pages using wrapper induction.

A few pages per host are sampled as exemplars. Every page of the host is aligned with them by simple
tree matching, then votes for the nodes whose text it shares with the exemplar and for the slot that
contains its remaining text. Votes are aggregated over all pages: nodes that are constant on most
pages form the host's template, and the variable slot with the most votes is the content slot.
More exemplars are sampled from the unaligned pages until every recurring layout has one.

Menus, adverts and comments also vary, so elements that the markup identifies as boilerplate are
removed as well.
"""

import json
from collections.abc import Callable, Iterator
from functools import cache, partial, reduce
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from salesmart.llm.batches import slice_batches
from salesmart.llm.rows import pack_rows, unpack_rows
from salesmart.llm.wrappers import Shape, SlottedPage, simple_tree_matching
from salesmart.operators.joins import lookup_join
from salesmart.sinks.workspace import ScratchSpace, stash

# Two pages have the same layout if at least this fraction of the smaller tree's nodes match.
_MIN_LAYOUT_SIMILARITY = 0.6
_LARGE_EXEMPLAR_BYTES = 2**18

_LAYOUT_KEY = ["host", "exemplar"]
_MODEL_SCHEMA = "host string, exemplar long, shape string, headline string, article string, fillings string"
_VOTE_SCHEMA = """host string, exemplar long, article string, content_slot int, unaligned long,
    constants array<struct<slot int, text long, in_article boolean>>"""


class _Alignment(NamedTuple):
    """A mapping from page slots to exemplar slots, and the fraction of the larger tree it covers."""

    slots: dict[int, int]
    fit: float


def extract_host(url: Column | str) -> Column:
    """Return the URL's lowercase host without user info or port, or null if it has none."""
    host = F.regexp_extract(
        url, r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)", 1
    )
    return F.nullif(F.lower(host), F.lit(""))


def induce_wrappers(
    pages: DataFrame, num_exemplars: int = 3, min_share: float = 0.7, min_pages: int = 3
) -> DataFrame:
    """Return one row per ``host`` with its ``wrappers``: each exemplar's ``shape``, ``content_slot`` and ``template``.

    A node is part of the template if its text appears on at least ``min_share`` of the layout's pages
    and on at least ``min_pages`` pages (twice ``min_pages`` inside an ``article`` element). Duplicates
    of an article count as one vote.
    """
    host_pages = (
        pages.select(extract_host("url").alias("host"), "html")
        .dropna()
        .withColumn("lot", F.xxhash64("html"))
    )
    with ScratchSpace(pages.sparkSession) as scratch:
        # Two pages are enough to agree on a content slot.
        models, votes = _gather_exemplar_votes(
            host_pages, num_exemplars, min(2, min_pages), scratch
        )
        vote_totals = votes.groupBy(*_LAYOUT_KEY).agg(F.count("*").alias("voters"))

        def filter_by_support(df: DataFrame, vote_col: str) -> DataFrame:
            vote_counts = (
                df.groupBy(*_LAYOUT_KEY, vote_col)
                .count()
                .join(vote_totals, _LAYOUT_KEY)
            )
            return vote_counts.where(F.col("count") >= min_share * F.col("voters"))

        slots = (
            filter_by_support(votes, "content_slot")
            .where("count > 1")
            .groupBy(*_LAYOUT_KEY)
        )
        constants = filter_by_support(
            votes.withColumn("node", F.explode("constants")), "node"
        )
        templates = constants.where(
            f"count >= if(node.in_article, 2, 1) * {min_pages}"
        ).groupBy(*_LAYOUT_KEY)
        wrappers = (
            models.join(vote_totals, _LAYOUT_KEY)
            .join(
                slots.agg(F.expr("max_by(content_slot, count) AS content_slot")),
                _LAYOUT_KEY,
                "left",
            )
            .join(
                templates.agg(
                    F.expr("collect_list(array(node.slot, node.text)) AS template")
                ),
                _LAYOUT_KEY,
                "left",
            )
        )
        wrapper = F.struct("voters", "exemplar", "shape", "content_slot", "template")
        ranked_wrappers = F.sort_array(F.collect_list(wrapper), asc=False).alias(
            "wrappers"
        )
        return stash(wrappers.groupBy("host").agg(ranked_wrappers))


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Replace ``html`` with the article's ``text`` and ``n_chars``. By default, wrappers are induced from ``pages``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are separated
    by a blank line. Every row is returned, with empty text if its HTML is null or has no article.
    Pages with no host or no matching exemplar fall back to markup-only extraction.
    """
    wrappers = induce_wrappers(pages) if wrappers is None else wrappers
    packed = pack_rows(pages, extract_host("url").alias("host"), "html").withColumn(
        "row", F.col("row").dropFields("html")
    )
    schema = StructType([packed.schema["row"]]).add("text", "string")
    extracted = lookup_join(packed, wrappers, ["host"]).mapInArrow(
        _extract_batches, schema
    )
    return unpack_rows(
        extracted, text=F.col("text"), n_chars=F.length("text").cast("long")
    )


def _gather_exemplar_votes(
    pages: DataFrame, sample_size: int, min_pages: int, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Sample exemplars and gather their votes until every host has fewer than ``min_pages`` unaligned pages.

    An exemplar always aligns with itself and the sample size doubles on each iteration, so the loop
    converges quickly even with many layouts.
    """
    model_dfs = []
    vote_dfs = []
    pending = pages
    id_offset = 0
    while True:
        sampled = scratch.stash(_sample_exemplars(pending, sample_size, id_offset))
        by_host = sampled.groupBy("host").agg(
            F.collect_list(F.struct(*sampled.columns[1:])).alias("exemplars")
        )
        pages_with_exemplars = lookup_join(
            pages, scratch.stash(by_host), ["host"], "inner"
        )
        votes = scratch.stash(
            _map_rows(pages_with_exemplars, _compute_votes, _VOTE_SCHEMA).distinct()
        )
        model_dfs.append(sampled)
        vote_dfs.append(votes.where("unaligned IS NULL"))
        unaligned = votes.selectExpr("host", "unaligned AS lot").dropna()
        if unaligned.isEmpty():
            break
        pending = pending.join(unaligned, ["host", "lot"], "left_semi")
        hosts = (
            pending.groupBy("host")
            .agg(F.count_distinct("lot").alias("pages"))
            .where(F.col("pages") >= min_pages)
        )
        pending = scratch.stash(lookup_join(pending, hosts, ["host"], "left_semi"))
        if pending.isEmpty():
            break
        id_offset = id_offset + sample_size
        sample_size = 2 * sample_size
    return reduce(DataFrame.union, model_dfs), reduce(DataFrame.union, vote_dfs)


def _sample_exemplars(pages: DataFrame, sample_size: int, id_offset: int) -> DataFrame:
    """Sample up to ``sample_size`` pages per host by hash.

    Very large pages rank last, because every page of the host is aligned with each exemplar.
    """
    exemplar_html = F.min_by(
        "html", F.struct(F.floor(F.octet_length("html") / _LARGE_EXEMPLAR_BYTES), "lot")
    ).alias("html")
    sampled = pages.groupBy(
        "host", (F.pmod("lot", F.lit(sample_size)) + id_offset).alias("exemplar")
    ).agg(exemplar_html)
    return _map_rows(sampled, _build_models, _MODEL_SCHEMA)


def _map_rows(
    df: DataFrame, func: Callable[[list[dict]], Iterator[dict]], schema_ddl: str
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "html"):
            yield pa.RecordBatch.from_pylist(
                list(func(batch.to_pylist())), arrow_schema
            )

    return df.mapInArrow(map_batches, schema_ddl)


def _build_models(rows: list[dict]) -> Iterator[dict]:
    for row in rows:
        page = SlottedPage(row["html"])
        article_fields = {
            "headline": page.article().headline,
            "article": _page_digest(page),
        }
        yield row | article_fields | {
            "shape": json.dumps(page.shape),
            "fillings": json.dumps(page.fillings),
        }


def _compute_votes(rows: list[dict]) -> Iterator[dict]:
    align = cache(_align)
    parse_fillings = cache(lambda encoded: set(map(tuple, json.loads(encoded))))
    for row in rows:
        page = SlottedPage(row["html"])
        markup_article = page.article()
        digest = _page_digest(page)
        if not any(
            align(page.shape, model["shape"]).slots for model in row["exemplars"]
        ):
            yield {"host": row["host"], "unaligned": row["lot"]}
        for model in row["exemplars"]:
            if not (slot_map := align(page.shape, model["shape"]).slots):
                continue
            shared = _find_matching_blocks(
                page, slot_map, parse_fillings(model["fillings"])
            )
            # Skip near-duplicates of the exemplar, whose votes would add the article itself to the template.
            is_exemplar = digest == model["article"]
            mostly_shared = 2 * len(shared.intersection(markup_article.blocks)) > len(
                markup_article.blocks
            )
            if (
                not is_exemplar
                and mostly_shared
                and markup_article.headline
                and markup_article.headline == model["headline"]
            ):
                continue
            article = (
                markup_article if is_exemplar or not shared else page.article(shared)
            )
            nodes = {
                (
                    *page.fillings[i],
                    page.blocks[i].element.closest("article") is not None,
                )
                for i in shared
            }
            yield {
                "host": row["host"],
                "exemplar": model["exemplar"],
                "article": digest,
                "content_slot": slot_map.get(article.slot),
                "constants": sorted(
                    (slot_map[slot], text_hash, in_article)
                    for slot, text_hash, in_article in nodes
                ),
            }


def _extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "html"):
        texts = map(
            partial(_extract_page_text, cache(_align)),
            batch["html"].to_pylist(),
            batch["wrappers"].to_pylist(),
        )
        yield pa.record_batch(
            {"row": batch["row"], "text": pa.array(texts, pa.string())}
        )


def _extract_page_text(
    align: Callable[[Shape, str], _Alignment],
    html: str | None,
    wrappers: list[dict] | None,
) -> str:
    page, template_blocks, content_slot = SlottedPage(html), set(), None
    if wrappers:
        wrapper = max(
            wrappers, key=lambda wrapper: align(page.shape, wrapper["shape"]).fit
        )
        slot_map = align(page.shape, wrapper["shape"]).slots
        template_blocks = _find_matching_blocks(
            page, slot_map, set(map(tuple, wrapper["template"] or ()))
        )
        content_slot = next(
            (
                slot
                for slot, exemplar_slot in slot_map.items()
                if exemplar_slot == wrapper["content_slot"]
            ),
            None,
        )
    blocks = page.article(template_blocks, content_slot).blocks
    return "\n\n".join(page.blocks[i].text for i in blocks if i not in template_blocks)


def _align(shape: Shape, exemplar_json: str) -> _Alignment:
    def decode_shape(node: list) -> Shape:
        return node[0], node[1], tuple(map(decode_shape, node[2]))

    exemplar = decode_shape(json.loads(exemplar_json))
    pairs = simple_tree_matching(shape, exemplar)
    if len(pairs) < _MIN_LAYOUT_SIMILARITY * min(shape[1], exemplar[1]):
        return _Alignment({}, 0.0)
    return _Alignment(dict(pairs), len(pairs) / max(shape[1], exemplar[1]))


def _find_matching_blocks(
    page: SlottedPage, slot_map: dict[int, int], fillings: set[tuple[int, int]]
) -> set[int]:
    """Return the indices of the blocks whose text appears in the corresponding exemplar slot."""
    return {
        i
        for i, (slot, text_hash) in enumerate(page.fillings)
        if (slot_map.get(slot), text_hash) in fillings
    }


def _page_digest(page: SlottedPage) -> str:
    return xxhash.xxh3_64_hexdigest(
        str([page.fillings[i][1] for i in page.visible]).encode()
    )
