"""Detect benchmark contamination in a corpus with a prefix-filtered set similarity join in pure Spark SQL.

Each window of a benchmark item is a set of positional shingles. The *containment* of an equal-length
document span is the fraction of those shingles that it has at the same offsets. If a match may miss at
most m shingles, it must include one of any m + 1, so only the m + 1 rarest in the corpus need to be joined
(Chaudhuri, Ganti and Kaushik, 2006). Length and positional filters (Xiao et al., 2008) prune most
candidates, and the rest are verified by counting matching shingles.

The corpus is scanned once, materializing only a row per document and per shingle that passes a Bloom
filter built from the benchmark. Those shingles are then compared as strings, so the result is exact.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.values import ColumnLike
from wakeline.llm.columns import (
    SPANS_TYPE,
    ascii_lower,
    document_key,
    indices,
    let,
    pack_row,
    consecutive_spans,
)
from wakeline.operators.joins import Lookup
from wakeline.sources.scratch import checkpoint_with_metrics, materialize

WINDOW_WORDS = 10
SHINGLE_WORDS = 5

# Maximum Bloom filter size in 64-bit words, so it can be broadcast regardless of benchmark size.
# The false positive rate is about 1% with ten million shingles.
FILTER_WORDS = 2**21

# Any ASCII character except digits and lowercase letters. Non-ASCII characters are word characters.
WORD_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_containment: float = 1.0,
    shingle_words: int = SHINGLE_WORDS,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Find the spans of each document that match a benchmark item. `benchmark` needs `item_id` and `text` columns.

    Text is split into words on ASCII punctuation and whitespace, and A-Z are lowercased. A window is
    `window_words` consecutive words of an item, or the whole item if it is shorter. A span matches a window
    if it contains at least `min_containment` of its shingles. The default requires an exact match.

    Returns each row's id with `n_words`, `hits` (word spans covered by any match), `n_hit` (their total
    length), `items` (sorted distinct ids of the matched items) and a `contaminated` flag.

    Null and blank texts have no words, and long texts are not truncated. An item with a null id produces hits
    but is omitted from `items`. Duplicate items count once. Document ids may be null or duplicated, and duplicate
    rows are preserved. An empty corpus returns no rows and an empty benchmark no hits. Other columns are ignored.
    """
    report = _build_contamination_report(
        docs, benchmark, window_words, min_containment, shingle_words, id_column, text
    )
    return report.select(
        F.col("doc.id").alias(id_column),
        "n_words",
        "hits",
        "n_hit",
        "items",
        "contaminated",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_containment: float = 1.0,
    shingle_words: int = SHINGLE_WORDS,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Drop the rows flagged by `find_contamination`, preserving all input columns."""
    report = _build_contamination_report(
        docs, benchmark, window_words, min_containment, shingle_words, id_column, text
    )
    keyed_docs = docs.select(pack_row(), document_key(id_column, text).alias("doc"))
    return keyed_docs.join(report.filter("contaminated"), "doc", "left_anti").select(
        "row.*"
    )


def _build_contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    min_containment: float,
    shingle_words: int,
    id_column: str,
    text: str,
) -> DataFrame:
    if min(window_words, shingle_words) < 1 or not 0 < min_containment <= 1:
        raise ValueError(
            "Windows and shingles need a word, and the containment must be in (0, 1]."
        )
    windows, metrics = checkpoint_with_metrics(
        _build_benchmark_windows(
            benchmark, window_words, min_containment, shingle_words
        ),
        widths=F.collect_set("width"),
        n_shingles=F.max(F.size("shingles")),
    )
    tokenized = docs.select(
        document_key(id_column, text).alias("doc"), _words(text).alias("words")
    )
    scanned = materialize(
        _scan_candidate_shingles(tokenized, windows, sorted(metrics["widths"]) or [1])
    )
    shingles = scanned.filter("shingle IS NOT NULL").distinct()
    matches = _find_window_matches(
        shingles,
        _build_prefix_index(windows, shingles),
        reach=(metrics["n_shingles"] or 1) - 1,
    )
    hits_by_doc = matches.groupBy("doc").agg(
        consecutive_spans(
            _array_union_agg(F.sequence("start", F.col("start") + F.col("length") - 1))
        ).alias("hits"),
        F.sort_array(_array_union_agg("items")).alias("items"),
    )
    hits = F.coalesce("hits", F.array().cast(SPANS_TYPE))
    return (
        scanned.filter("is_first")
        .join(hits_by_doc, "doc", "left")
        .select(
            "doc",
            F.col("n_words").cast("long"),
            hits.alias("hits"),
            F.aggregate(
                hits,
                F.lit(0).cast("long"),
                lambda acc, span: acc + span.end - span.start,
            ).alias("n_hit"),
            F.coalesce("items", F.array()).alias("items"),
            F.isnotnull("hits").alias("contaminated"),
        )
    )


def _words(text: ColumnLike) -> Column:
    return F.array_remove(
        F.split(ascii_lower(F.coalesce(text, F.lit(""))), WORD_SEPARATOR_PATTERN), ""
    )


def _word_ngrams(words: Column, width: Column | int) -> Column:
    """Return all n-grams of `width` words as space-separated strings."""
    return F.transform(
        indices(F.size(words) - width + 1),
        lambda i: F.concat_ws(" ", F.slice(words, i + 1, width)),
    )


def _array_union_agg(arrays: ColumnLike) -> Column:
    """Aggregate a group's arrays into one array of distinct elements."""
    return F.array_distinct(F.flatten(F.collect_set(arrays)))


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int, min_containment: float, shingle_words: int
) -> DataFrame:
    """Return each distinct `window` with its `items`, `length`, `shingles`, their `width` and the overlap `needed`."""
    windows = let(
        _words("text"),
        lambda words: _word_ngrams(words, F.least(F.size(words), F.lit(window_words))),
    )
    return (
        benchmark.select("item_id", F.explode(windows).alias("window"))
        .filter("window <> ''")
        .groupBy("window")
        .agg(F.collect_set("item_id").alias("items"))
        .withColumn("length", F.size(F.split("window", " ")))
        .withColumn("width", F.least("length", F.lit(shingle_words)))
        .withColumn(
            "shingles",
            let(
                F.split("window", " "),
                lambda words: _word_ngrams(words, F.col("width")),
            ),
        )
        .withColumn("needed", F.ceil(F.round(F.size("shingles") * min_containment, 9)))
    )


def _scan_candidate_shingles(
    docs: DataFrame, windows: DataFrame, widths: list[int]
) -> DataFrame:
    """Return each `shingle` passing the Bloom filter, with `width` and `place`, and one `is_first` row per document.

    This runs on every word in the corpus, so it avoids higher-order functions, which Spark evaluates without codegen.
    """
    word_index = F.shiftrightunsigned("hash", 18) % FILTER_WORDS
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {6 * i}) & 63))" for i in range(3)
        )
    )
    item_shingles = windows.select(F.explode("shingles").alias("shingle")).withColumn(
        "hash", F.xxhash64("shingle")
    )
    bloom_filter = item_shingles.groupBy(word_index.alias("word")).agg(
        F.bit_or(mask).alias("set_bits")
    )

    shifted = [
        F.slice("words", i + 1, F.size("words")).alias(f"word_{i}")
        for i in range(widths[-1])
    ]
    ngrams = docs.select(
        "doc",
        F.size("words").alias("n_words"),
        F.posexplode_outer(F.arrays_zip(*shifted)).alias("place", "run"),
    )
    sql_by_width = {
        width: " || ' ' || ".join(f"run.word_{i}" for i in range(width))
        for width in widths
    }
    shingles = F.array(
        *[
            F.expr(f"({width} AS width, {sql} AS shingle)")
            for width, sql in sql_by_width.items()
        ]
    )
    return (
        ngrams.select("doc", "n_words", "place", F.inline(shingles))
        .withColumn("hash", F.xxhash64("shingle"))
        .join(F.broadcast(bloom_filter), word_index == F.col("word"), "left")
        .withColumn(
            "shingle",
            F.when(mask.bitwiseAND(F.col("set_bits")) == mask, F.col("shingle")),
        )
        .withColumn(
            "is_first", (F.zeroifnull("place") == 0) & (F.col("width") == widths[0])
        )
        .filter("shingle IS NOT NULL OR is_first")
        .select("doc", "n_words", "is_first", "width", "place", "shingle")
    )


def _build_prefix_index(windows: DataFrame, doc_shingles: DataFrame) -> DataFrame:
    """Return one row per window and prefix `shingle`, with the shingle's `offset` in the window."""
    frequencies = doc_shingles.groupBy("shingle").agg(F.count("*").alias("frequency"))
    rarity_rank = F.row_number().over(
        Window.partitionBy("window").orderBy(F.asc_nulls_first("frequency"), "offset")
    )
    return (
        windows.select("*", F.posexplode("shingles").alias("offset", "shingle"))
        .join(frequencies, "shingle", "left")
        .withColumn("rarity", rarity_rank)
        .filter("rarity <= size(shingles) - needed + 1 AND frequency > 0")
        .select("shingle", "offset", "shingles", "needed", "length", "items")
    )


def _find_window_matches(
    doc_shingles: DataFrame, prefix_index: DataFrame, reach: int
) -> DataFrame:
    """Find the `start` of every document span that meets a window's containment threshold."""
    window_spec = (
        Window.partitionBy("doc", "width").orderBy("place").rangeBetween(-reach, reach)
    )
    with_neighbors = doc_shingles.withColumn(
        "nearby", F.collect_set(F.struct("place", "shingle")).over(window_spec)
    )
    candidates = (
        Lookup(prefix_index, ["shingle"])
        .join(with_neighbors)
        .withColumn("start", F.expr("place - offset"))
    )
    length_filter = (
        "start >= 0 AND start + length <= n_words AND size(nearby) >= needed"
    )
    positional_filter = """
        least(offset, size(filter(nearby, other -> other.place < place))) + 1
        + least(size(shingles) - offset - 1, size(filter(nearby, other -> other.place > place))) >= needed
    """
    containment_filter = "size(filter(nearby, other -> get(shingles, other.place - start) = other.shingle)) >= needed"
    return (
        candidates.filter(length_filter)
        .filter(positional_filter)
        .filter(containment_filter)
    )
