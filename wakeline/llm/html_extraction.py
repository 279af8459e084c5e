"""Extract article text from web pages using per-host wrapper induction.

1. Infer a wrapper for each page. Pages with the same host and shape are pre-aggregated before the shuffle.
2. Align and generalize each host's wrappers in a merge tree, so that a heavily skewed host is spread
   over many tasks. Pages that would make a wrapper too large form a separate layout for the host.
3. Align each page with its layout's wrapper to identify template text and the slots that usually
   contain prose. This locates even short articles, and works separately for each of a host's
   templates. The blocks in the article's slots are kept.
"""

import json
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property, lru_cache, partial, reduce
from itertools import chain, groupby, repeat
from operator import add, itemgetter
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.articles import MIN_PAGES_FOR_CONSTANT, find_article_slots
from wakeline.llm.batches import iter_chunks, strings, make_text_udf
from wakeline.llm.columns import pack_row, unpack_rows
from wakeline.llm.html_tokens import TEXT, Block, Tokens
from wakeline.llm.spreading import salted_join
from wakeline.llm.url_filter import url_host
from wakeline.llm.wrappers import GROUP, Evidence, Term, align_terms, generalised
from wakeline.operators.joins import Lookup
from wakeline.sources.scratch import materialize

# Number of partitions per host in each merge round.
MERGE_PARTITIONS = (4096, 64, 1)

# A wrapper is joined to each of its pages, so its term count is capped at twice its smallest member's plus this.
MAX_TERMS = 2000

SHAPE_CACHE_SIZE = 512

WRAPPERS_SCHEMA = (
    "host string, shape long, wrapper string, room long, members array<long>"
)


def extract_main_text(
    pages: DataFrame, url: str = "url", html: str = "html"
) -> DataFrame:
    """Add each page's article as `text`, excluding menus, notices, ads, comments and markup.

    Character references are decoded and whitespace within a block is collapsed. Blocks are joined in page
    order with a blank line. Boilerplate markers apply at any depth. Beyond 60 levels of nesting, plain
    containers outside the innermost 20 levels are flattened into their parent, preserving their text.

    A null page or one without an article yields an empty string, and long pages are not truncated. Pages
    without a host are grouped under the empty host, and a single-page host uses that page's own wrapper.
    There is no limit on wrappers per host. Duplicate rows are preserved and get identical text. Empty input
    returns no rows. An existing `text` column is overwritten.
    """
    keyed_pages = pages.select(
        pack_row(), url_host(url).alias("host"), F.col(url).alias("url")
    )
    keyed_pages, wrappers_by_kind = _with_page_kinds(
        keyed_pages, _build_merge_tree(pages, url, html), html
    )
    wrapper_lookup = Lookup(wrappers_by_kind, ["kind"])
    if wrapper_lookup.is_small:
        joined = wrapper_lookup.join(keyed_pages, "left")
    else:
        joined = salted_join(keyed_pages, wrapper_lookup.table, "kind", "url")
    return unpack_rows(
        joined,
        {
            "text": make_text_udf(_ArticleExtractor(), "string")(
                "wrapper", F.col("row")[html]
            )
        },
    )


def infer_wrappers(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Return one row per `host` and layout, with a `wrapper` that `Term.from_json` can parse."""
    return _build_merge_tree(pages, url, html)[-1].select("host", "wrapper")


def _build_merge_tree(pages: DataFrame, url: str, html: str) -> list[DataFrame]:
    """Return the layouts at each merge level. Their `members` are `shape` ids from the previous level."""
    wrappers = pages.select(url_host(url).alias("host"), html).mapInArrow(
        _infer_page_wrappers, WRAPPERS_SCHEMA
    )
    levels = []
    for n_partitions in MERGE_PARTITIONS:
        partitioned = wrappers.withColumn(
            "part", F.pmod("shape", F.lit(n_partitions))
        ).repartition("host", "part")
        merge = partial(_merge_partition_layouts, whole_hosts=n_partitions == 1)
        wrappers = materialize(
            partitioned.sortWithinPartitions("host", "part", "shape").mapInArrow(
                merge, WRAPPERS_SCHEMA
            )
        )
        levels.append(wrappers)
    return levels


def _with_page_kinds(
    pages: DataFrame, levels: list[DataFrame], html: str
) -> tuple[DataFrame, DataFrame]:
    """Return the pages with a `kind` join key, and a lookup table from `kind` to `wrapper`.

    The key is (host, shape). Computing the shape requires parsing the page, so single-layout hosts skip it.
    """
    *earlier_levels, layouts = levels
    split_hosts = Lookup(
        layouts.groupBy("host")
        .agg((F.count("*") > 1).alias("is_split"))
        .filter("is_split"),
        ["host"],
    )
    # If the host list is too large to broadcast, treat every host as split to avoid shuffling the pages.
    pages, layouts = (
        (
            split_hosts.join(df, "left")
            if split_hosts.is_small
            else df.withColumn("is_split", F.lit(True))
        )
        for df in (pages, layouts)
    )
    shape = wildcard_shape = F.lit(-1).cast("long")
    wrappers = layouts.filter("is_split IS NULL").select(
        "host", wildcard_shape.alias("shape"), "wrapper"
    )
    if split_hosts.n_rows:
        page_shape = make_text_udf(_ArticleExtractor().shapes, "long")(
            F.when(F.col("is_split"), F.col("row")[html])
        )
        shape = F.when(F.col("is_split"), page_shape).otherwise(wildcard_shape)
        wrappers = wrappers.union(
            _wrappers_by_shape(layouts.filter("is_split"), earlier_levels)
        )
    join_key = F.struct("host", "shape").alias("kind")
    return pages.withColumn("shape", shape).select(
        "row", "url", join_key
    ), wrappers.select(join_key, "wrapper")


def _wrappers_by_shape(
    layouts: DataFrame, earlier_levels: list[DataFrame]
) -> DataFrame:
    """Map each `host` and page `shape` to its final `wrapper` by walking back down the merge tree."""
    member_columns = ["host", F.explode("members").alias("shape"), "wrapper"]
    mapping = layouts.select(*member_columns)
    for level in reversed(earlier_levels):
        mapping = mapping.join(level.drop("wrapper"), ["host", "shape"]).select(
            *member_columns
        )
    return mapping


class _Shape(NamedTuple):
    """A page's text-free `outline`, its hash (`number`), and the block indices in each of its `slots`."""

    outline: Term
    number: int
    slots: list[Sequence[int]]

    @classmethod
    def of(cls, stream: tuple[str, ...]) -> "_Shape":
        outline = Term.outline(stream)
        shape_id = xxhash.xxh3_64_intdigest(str(outline).encode()) >> 1
        return cls(
            outline.filled(repeat(())),
            shape_id,
            [text.holds for text in outline.texts()],
        )

    def evidence(self, blocks: list[Block]) -> Iterator[Evidence]:
        for slot in self.slots:
            texts, link_lengths = zip(*[blocks[i] for i in slot], strict=True)
            digest = xxhash.xxh3_64_intdigest("\n".join(texts).encode())
            yield Evidence(digest, 1, sum(map(len, texts)), sum(link_lengths))


class _Layout(NamedTuple):
    """A `wrapper`, its maximum term count (`room`), and the shape ids of its merged `members`, smallest first.

    `labels` holds term counts by label, excluding groups.
    """

    wrapper: Term
    room: int
    members: list[int]
    labels: Counter

    @classmethod
    def of(cls, wrapper: Term, shape_id: int, capacity: int | None = None) -> "_Layout":
        label_counts = _count_labels(wrapper)
        return cls(
            wrapper,
            capacity or MAX_TERMS + 2 * label_counts.total(),
            [shape_id],
            label_counts,
        )

    def likeness(self, other: "_Layout") -> float:
        n_shared = self._n_shared(other)
        return n_shared / max(1, self.labels.total() + other.labels.total() - n_shared)

    def may_take(self, other: "_Layout") -> bool:
        """Return False if label counts alone, without alignment, show that a merge would exceed capacity."""
        return self.labels.total() + other.labels.total() - self._n_shared(
            other
        ) <= min(self.room, other.room)

    def _n_shared(self, other: "_Layout") -> int:
        return sum(
            min(self.labels[label], other.labels[label])
            for label in self.labels.keys() & other.labels.keys()
        )


def _count_labels(wrapper: Term) -> Counter:
    return Counter(term.label for term in wrapper.walk() if term.label != GROUP)


def _infer_page_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    get_shape = lru_cache(SHAPE_CACHE_SIZE)(_Shape.of)
    for batch in batches:
        totals = {}
        for host, page in chain.from_iterable(
            zip(*map(strings, chunk), strict=True) for chunk in iter_chunks(*batch)
        ):
            tokens = Tokens(page)
            shape = get_shape(tuple(tokens.stream))
            key = (host, shape.number, shape.outline)
            evidence = shape.evidence(tokens.blocks)
            totals[key] = list(
                map(add, totals[key], evidence) if key in totals else evidence
            )
        yield _to_record_batch(
            (host, _Layout.of(outline.filled(iter(total)), shape_id))
            for (host, shape_id, outline), total in totals.items()
        )


def _merge_partition_layouts(
    batches: Iterator[pa.RecordBatch], whole_hosts: bool
) -> Iterator[pa.RecordBatch]:
    """Merge layouts within each (host, part) group. A layout's smallest member is its shape id at the next level."""
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    for (host, _), partition_rows in groupby(rows, itemgetter("host", "part")):
        layouts = []
        # Aggregate identical shapes first, so the result does not depend on how they were split across rows.
        for (shape_id, capacity), shape_rows in groupby(
            partition_rows, itemgetter("shape", "room")
        ):
            wrapper = reduce(
                generalised, (Term.from_json(row["wrapper"]) for row in shape_rows)
            )
            _place(_Layout.of(wrapper, shape_id, capacity), layouts)
        if whole_hosts and len(layouts) > 1:
            layouts = _pool_layout_evidence(layouts)
        yield _to_record_batch((host, layout) for layout in layouts)


def _place(incoming: _Layout, layouts: list[_Layout]) -> None:
    """Merge `incoming` into the most similar layout, or else the latest. Append it if neither has capacity."""
    if candidates := [
        i for i, layout in enumerate(layouts) if layout.may_take(incoming)
    ]:
        for i in sorted(
            {
                max(candidates, key=lambda i: incoming.likeness(layouts[i])),
                candidates[-1],
            }
        ):
            wrapper = generalised(layouts[i].wrapper, incoming.wrapper)
            capacity = min(layouts[i].room, incoming.room)
            if (label_counts := _count_labels(wrapper)).total() <= capacity:
                layouts[i] = layouts[i]._replace(
                    wrapper=wrapper, room=capacity, labels=label_counts
                )
                layouts[i].members.extend(incoming.members)
                return
    layouts.append(incoming)


def _pool_layout_evidence(layouts: list[_Layout]) -> list[_Layout]:
    """Pool evidence from layouts with too few pages for template detection with the most similar common layout.

    If no layout has enough pages, the smallest is the donor. Common layouts are unchanged, so outliers cannot skew them.
    """
    common, rare = [], []
    for layout in layouts:
        is_common = any(
            text.holds.n_pages >= MIN_PAGES_FOR_CONSTANT
            for text in layout.wrapper.texts()
        )
        (common if is_common else rare).append(layout)
    donors = common or [
        min(rare, key=lambda layout: (TEXT not in layout.labels, layout.labels.total()))
    ]
    pooled_wrappers = [donor.wrapper for donor in donors]
    donor_indices = [
        max(range(len(donors)), key=lambda i: layout.likeness(donors[i]))
        for layout in rare
    ]
    for layout, i in zip(rare, donor_indices, strict=True):
        if layout is not donors[i]:
            pooled_wrappers[i] = _combine_evidence(
                pooled_wrappers[i], layout.wrapper, add
            )
    return common + [
        layout._replace(
            wrapper=_combine_evidence(
                layout.wrapper, pooled_wrappers[i], lambda _, pooled: pooled
            )
        )
        for layout, i in zip(rare, donor_indices, strict=True)
    ]


def _combine_evidence(
    wrapper: Term, other: Term, combine: Callable[[Evidence, Evidence], Evidence]
) -> Term:
    """Return `wrapper` with its evidence combined with that of `other` in the slots they share."""
    pairs = zip(wrapper.texts(), _iter_aligned_evidence(other, wrapper), strict=True)
    return wrapper.filled(
        combine(text.holds, evidence) if evidence else text.holds
        for text, evidence in pairs
    )


def _to_record_batch(layouts: Iterable[tuple[str, _Layout]]) -> pa.RecordBatch:
    rows = [
        (
            host,
            layout.members[0],
            json.dumps(layout.wrapper),
            layout.room,
            layout.members,
        )
        for host, layout in layouts
    ]
    string, int64 = pa.string(), pa.int64()
    row_type = pa.struct(
        {
            "host": string,
            "shape": int64,
            "wrapper": string,
            "room": int64,
            "members": pa.list_(int64),
        }
    )
    return pa.RecordBatch.from_struct_array(pa.array(rows, row_type))


class _ArticleExtractor:
    """Extracts article text using host wrappers, caching per-shape results within each task."""

    @cached_property
    def _shape(self) -> Callable[[tuple[str, ...]], _Shape]:
        return lru_cache(SHAPE_CACHE_SIZE)(_Shape.of)

    @cached_property
    def _known(self) -> Callable[[str | None, Term], list[Evidence | None]]:
        return lru_cache(SHAPE_CACHE_SIZE)(_get_host_evidence)

    @cached_property
    def _article(self) -> Callable[[Term, tuple[Evidence, ...]], list[int]]:
        return lru_cache(SHAPE_CACHE_SIZE)(
            lambda outline, evidence: find_article_slots(outline.filled(iter(evidence)))
        )

    def __call__(self, wrappers: pa.Array, pages: pa.Array) -> list[str]:
        return list(
            map(self._main_text, wrappers.to_pylist(), map(Tokens, strings(pages)))
        )

    def shapes(self, pages: pa.Array) -> list[int]:
        """Return each page's shape id, which is used to look up its wrapper."""
        return [
            self._shape(tuple(Tokens(page).stream)).number for page in strings(pages)
        ]

    def _main_text(self, wrapper: str | None, tokens: Tokens) -> str:
        shape = self._shape(tuple(tokens.stream))
        evidence = self._known(wrapper, shape.outline)
        if not all(evidence):
            evidence = [
                known or default
                for known, default in zip(
                    evidence, shape.evidence(tokens.blocks), strict=True
                )
            ]
        article_slots = self._article(shape.outline, tuple(evidence))
        return "\n\n".join(
            tokens.blocks[i].text
            for i in sorted(i for slot in article_slots for i in shape.slots[slot])
        )


def _get_host_evidence(wrapper: str | None, outline: Term) -> list[Evidence | None]:
    """Return the host wrapper's evidence for each text slot in a page outline, or None for unmatched slots."""
    return list(
        _iter_aligned_evidence(Term.from_json(wrapper) if wrapper else None, outline)
    )


def _iter_aligned_evidence(
    source: Term | None, target: Term
) -> Iterator[Evidence | None]:
    if target.label == TEXT:
        yield source and source.holds
    for source_child, target_child in align_terms(
        source.body if source else (), target.body
    ):
        if target_child:
            yield from _iter_aligned_evidence(source_child, target_child)
