"""Detect benchmark passages in training documents by winnowing, using built-in Spark functions.

Every word k-gram is hashed, and the minimum hash in each sliding window of k-grams is selected as a
fingerprint. Identical windows select the same fingerprint at the same offset, so a document that
contains a benchmark window shares a fingerprint with it, even though only about two in seven hashes
are kept. Each matching fingerprint is extended to its candidate windows, which are then verified by
exact comparison. See Schleimer, Wilkerson and Aiken, "Winnowing" (2003).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode_outer,
    expr,
    flatten,
    greatest,
    inline,
    isnull,
    least,
    lit,
    posexplode_outer,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from fieldcost.llm.corpus import can_broadcast, select_id_and_text, exclude_documents
from fieldcost.llm.expressions import (
    indices,
    element_or_null,
    bind_once,
    plain_words,
    text_or_empty,
)
from fieldcost.scale.joins import lookup_join
from fieldcost.scale.staging import stage

_DOCUMENT_KEYS = ["doc_id", "text_hash"]
_BLOOM_SLOT_BITS = 21


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Find every `window`-word sequence from a benchmark item (`item_id`, `text`) in the documents.

    Words are split on non-alphanumeric ASCII characters, and ASCII case is ignored. An item shorter
    than `window` must match in full. `gram`, the number of words per hash, only affects speed.

    Returns `doc_id`, `text_hash`, `n_words`, `n_hit` (words covered by any match), `spans` (the
    `start` and exclusive `end` of each run of matched words) and the sorted `item_ids`. Null and
    empty texts have no words. Rows are deduplicated by id and text, including null ids. Items with
    the same id count as one; an item with a null id is matched but omitted from `item_ids`. Texts
    are never truncated. An empty `docs` yields no rows, and an empty `benchmark` yields no hits.
    """
    windows_df = stage(_build_benchmark_windows(benchmark, window))
    occurrences_df = stage(_find_occurrences(docs, windows_df, window, gram))
    hits_df = occurrences_df.filter(col("window").isNotNull())

    span_positions = transform(
        collect_set("span"), lambda x: sequence(x.start, x.end - 1)
    )
    coverage_df = hits_df.groupBy(*_DOCUMENT_KEYS).agg(
        sort_array(array_distinct(flatten(span_positions))).alias("hit")
    )
    window_items_df = windows_df.select("window", "item_id").distinct()
    item_ids_df = (
        lookup_join(
            hits_df.select(*_DOCUMENT_KEYS, "window").distinct(),
            window_items_df,
            ["window"],
            "inner",
        )
        .groupBy(*_DOCUMENT_KEYS)
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    word_counts_df = (
        occurrences_df.filter("is_first").select(*_DOCUMENT_KEYS, "n_words").distinct()
    )
    hit_positions = coalesce("hit", array())
    return lookup_join(
        lookup_join(word_counts_df, coverage_df, _DOCUMENT_KEYS),
        item_ids_df,
        _DOCUMENT_KEYS,
    ).select(
        *_DOCUMENT_KEYS,
        "n_words",
        size(hit_positions).cast("long").alias("n_hit"),
        bind_once(hit_positions, _consecutive_runs).alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the rows of `docs` in which `find_contamination` finds a match, keeping all columns."""
    occurrences_df = _find_occurrences(
        docs,
        stage(_build_benchmark_windows(benchmark, window)),
        window,
        (window + 1) // 2,
    )
    return exclude_documents(
        docs, occurrences_df.dropna(subset="window").select(*_DOCUMENT_KEYS).distinct()
    )


def _build_benchmark_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Return each item's sliding windows as space-joined words, with their `length` in words."""

    def sliding_windows(words: Column) -> Column:
        length = least(size(words), lit(window_size))
        return transform(
            indices(when(length > 0, size(words) - length + 1)),
            lambda start: struct(
                _extract_passage(words, start, length).alias("window"),
                length.alias("length"),
            ),
        )

    return benchmark.select(
        "item_id", inline(bind_once(plain_words(text_or_empty()), sliding_windows))
    )


def _find_occurrences(
    docs: DataFrame, windows_df: DataFrame, window_size: int, gram: int
) -> DataFrame:
    """Return the `span` of each `window` occurrence, and at least one `is_first` row per document.

    If the benchmark is small enough to broadcast, this is one pass over the texts with no shuffle.
    """
    if not 1 <= gram <= window_size:
        raise ValueError("a hash must cover at least one word and at most a window")
    lengths = [
        row.length for row in windows_df.select("length").distinct().collect()
    ] or [window_size]
    # Map each k-gram size to the number of hashes in the shortest window that uses it.
    schemes = {
        min(n, gram): n - min(n, gram) + 1 for n in sorted(lengths, reverse=True)
    }

    def all_fingerprints(hashes: Column) -> Column:
        return concat(
            *[_winnow_fingerprints(hashes, *scheme) for scheme in schemes.items()]
        )

    # Carry the surrounding words with each fingerprint so extending it needs no second scan.
    context_start = greatest(col("print.at") - (max(schemes.values()) - 1), lit(0))
    fingerprints_df = (
        select_id_and_text(docs)
        .withColumns({"text_hash": xxhash64("text"), "words": plain_words(col("text"))})
        .withColumn("prints", bind_once(_hash_words(col("words")), all_fingerprints))
        .select(
            *_DOCUMENT_KEYS,
            "words",
            posexplode_outer("prints").alias("number", "print"),
        )
        .select(
            *_DOCUMENT_KEYS,
            size("words").cast("long").alias("n_words"),
            (coalesce("number", lit(0)) == 0).alias("is_first"),
            "print.*",
            context_start.alias("origin"),
            F.slice(
                "words", context_start + 1, window_size + max(schemes.values())
            ).alias("around"),
        )
    )
    start = col("at") - col("reach.offset")
    length = col("reach.length")
    passage = _extract_passage(col("around"), start - col("origin"), length)
    candidates_df = (
        _join_lookup_table(
            fingerprints_df,
            _build_seed_index(windows_df, schemes, gram),
            "fingerprint",
            "reaches",
        )
        .select("*", explode_outer("reaches").alias("reach"))
        .select(
            *_DOCUMENT_KEYS,
            "n_words",
            "is_first",
            struct(start.alias("start"), (start + length).alias("end")).alias("span"),
            when((start >= 0) & (start + length <= col("n_words")), passage).alias(
                "passage"
            ),
        )
    )
    passages_df = windows_df.select("window", col("window").alias("passage")).distinct()
    return _join_lookup_table(candidates_df, passages_df, "passage", "window").drop(
        "passage"
    )


def _join_lookup_table(
    df: DataFrame, lookup_df: DataFrame, join_key: str, value_col: str
) -> DataFrame:
    """Look up `value_col` by `join_key`, dropping unmatched rows except each document's first.

    A lookup table too large to broadcast is shuffle-joined after a fixed-size Bloom filter.
    """
    lookup_df = stage(lookup_df)
    if can_broadcast(lookup_df):
        joined_df = df.join(broadcast(lookup_df), join_key, "left")
    else:
        # Most documents have a null join key at this point, so salt them to avoid skew.
        salt = when(isnull(join_key), xxhash64(*_DOCUMENT_KEYS)).otherwise(
            xxhash64(join_key)
        )
        probe_df = _apply_bloom_filter(df, lookup_df, join_key).withColumn("lane", salt)
        joined_df = probe_df.join(
            lookup_df.withColumn("lane", xxhash64(join_key)), [join_key, "lane"], "left"
        )
    return joined_df.filter(col(value_col).isNotNull() | col("is_first")).drop("lane")


def _apply_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, join_key: str
) -> DataFrame:
    """Keep `is_first` rows and rows that pass a Bloom filter with two bits per key in one slot."""
    slot = shiftrightunsigned(xxhash64(join_key), 64 - _BLOOM_SLOT_BITS).alias("slot")
    first_bit, second_bit = (
        expr(f"shiftleft(1L, int(xxhash64({join_key}) >> {n} & 63))") for n in (0, 6)
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom_df = lookup_df.groupBy(slot).agg(bit_or(mask).alias("bits"))
    probed_df = df.select("*", slot).join(broadcast(bloom_df), "slot", "left")
    might_match = col("bits").bitwiseAND(mask) == mask
    return probed_df.filter(might_match | col("is_first")).select(*df.columns)


def _build_seed_index(
    windows_df: DataFrame, schemes: dict[int, int], gram: int
) -> DataFrame:
    """Index windows by first fingerprint, collecting the few distinct (offset, length) pairs."""

    def first_fingerprint(hashes: Column) -> Column:
        effective_gram = least("length", lit(gram))
        return coalesce(
            *[
                when(effective_gram == k, _winnow_fingerprints(hashes, k, n)[0])
                for k, n in schemes.items()
            ]
        )

    seed = bind_once(_hash_words(split("window", " ")), first_fingerprint)
    extent = struct(col("print.at").alias("offset"), "length")
    return (
        windows_df.select("length", seed.alias("print"))
        .groupBy("print.fingerprint")
        .agg(collect_set(extent).alias("reaches"))
    )


def _hash_words(words: Column) -> Column:
    return transform(words, lambda word: xxhash64(word))


def _winnow_fingerprints(
    word_hashes: Column, gram: int, hashes_per_window: int
) -> Column:
    """Select each sliding window's minimum hash as a `fingerprint`, with its word position `at`.

    Each entry packs 32 bits of the hash into the high half of a long and its position into the low
    half, so one `least` finds both the minimum and its position, with ties going to the leftmost.
    """

    def hash_at(pos: Column) -> Column:
        return xxhash64(*[word_hashes[pos + offset] for offset in range(gram)])

    def window_minima(packed_hashes: Column) -> Column:
        def window_min(start: Column) -> Column:
            return least(
                *[packed_hashes[start + offset] for offset in range(hashes_per_window)]
            )

        return array_distinct(
            transform(indices(size(packed_hashes) - hashes_per_window + 1), window_min)
        )

    def to_fingerprint(packed_hash: Column) -> Column:
        pos = packed_hash.bitwiseAND(2**32 - 1).cast("int")
        return struct(hash_at(pos).alias("fingerprint"), pos.alias("at"))

    positions = indices(size(word_hashes) - gram + 1)
    packed_hashes = transform(positions, lambda pos: shiftleft(hash_at(pos), 32) + pos)
    return transform(
        (
            bind_once(packed_hashes, window_minima)
            if hashes_per_window > 1
            else packed_hashes
        ),
        to_fingerprint,
    )


def _extract_passage(words: Column, start: Column, length: Column) -> Column:
    return array_join(F.slice(words, start + 1, length), " ")


def _consecutive_runs(places: Column) -> Column:
    """Return the `start` and exclusive `end` of each consecutive run in a sorted integer array."""
    run_starts = F.filter(
        places, lambda x, i: ~element_or_null(places, i - 1).eqNullSafe(x - 1)
    )
    run_ends = F.filter(
        places, lambda x, i: ~element_or_null(places, i + 1).eqNullSafe(x + 1)
    )
    return zip_with(
        run_starts,
        run_ends,
        lambda a, b: struct(a.alias("start"), (b + 1).alias("end")),
    )
