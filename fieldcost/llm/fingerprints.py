"""Fingerprint documents as Merkle trees of sections and paragraphs, using built-in Spark functions.

A text is split losslessly into sections, then paragraphs, then sentences. A sentence's digest is
the hash of its text, and any other node's digest is the hash of its children's digests in order.
Two roots are therefore equal if and only if the texts are, and descending into the branches that
differ locates the edits. Trees store no text, so they can be compared after the texts are deleted.
See Merkle, "A digital signature based on a conventional encryption function" (1987).

Boundaries are content-defined and depend only on nearby text, so an edit leaves other nodes intact:

* A paragraph is a line plus its trailing line breaks.
* A section ends at an empty line, before a line that starts with '#', and after one paragraph in
  eight, chosen by digest. This keeps sections small even in a text without headings.
* A sentence ends at the first terminator after its first 16 characters, or where its paragraph ends.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    call_function,
    coalesce,
    col,
    concat_ws,
    create_map,
    flatten,
    inline,
    isnull,
    length,
    lit,
    log2,
    map_from_arrays,
    map_values,
    map_zip_with,
    regexp_extract_all,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    try_divide,
    when,
    zip_with,
)

from fieldcost.llm.corpus import select_id_and_text
from fieldcost.llm.expressions import (
    indices,
    element_or_null,
    bind_once,
    cumulative_sum,
    text_or_empty,
)
from fieldcost.scale.joins import first_per_key, semi_join
from fieldcost.scale.staging import stage

_PARAGRAPH_PATTERN = r"[^\n]+[\r\n]*|[\r\n]+"
_SENTENCE_PATTERN = r"(?s).{1,16}[^.!?。]*[.!?。 \t\r\n]*"
# Digests are the first 128 bits of SHA-256, in hexadecimal.
_DIGEST_LENGTH = 32
# Two of the 16 possible leading hex digits sort below this, so one paragraph in 8 ends a section.
_SECTION_BOUNDARY_THRESHOLD = "2"
_LEVELS_BELOW_ROOT = 3


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `n_chars`, the root `fingerprint` and the full `tree` for each row.

    Each node has a `digest`, a `size` in code points and, except for sentences, its children in
    `parts`. A null text is treated as empty and has no sections. Duplicate rows and null ids are
    kept, other columns are ignored, and empty input yields no rows. No shuffle is needed. Texts are
    never truncated; each line and sentence uses a few hundred bytes of memory.
    """
    trees_df = select_id_and_text(docs).select(
        "doc_id", merkle_tree(col("text")).alias("tree")
    )
    return trees_df.select("doc_id", *_root_summary_columns("tree"), "tree")


def compare_texts(docs: DataFrame, versions: Sequence[str]) -> DataFrame:
    """Fingerprint each row's `text` and diff it against the text columns named in `versions`.

    Returns `doc_id`, `n_chars` and `fingerprint` as in `fingerprint_documents`, with the same null
    and duplicate handling, plus a `versions` struct with one field per version. Each field holds
    the version's `text` and `fingerprint`, and its `removed` and `added` sentences as spans with a
    `start` and an exclusive `end` in code points. Its `likeness` is the fraction of both texts
    outside those spans: 1 for identical texts and 0 for texts with no sentence in common. Moved
    content changes the fingerprint but does not count as an edit.
    """
    texts = array(*map(text_or_empty, ["text", *versions]))
    trees_df = docs.select(col("doc_id").cast("long"), texts.alias("texts")).withColumn(
        "trees", transform("texts", merkle_tree)
    )
    tree_pairs = transform(
        F.slice("trees", 2, len(versions)), lambda tree: array("tree", tree)
    )
    edits_df = _with_edits(trees_df.withColumn("tree", col("trees")[0]), tree_pairs)
    version_fields = [
        col("edits")[i]
        .withField("text", col("texts")[i + 1])
        .withField("fingerprint", col("trees")[i + 1].digest)
        .alias(name)
        for i, name in enumerate(versions)
    ]
    return edits_df.select(
        "doc_id",
        *_root_summary_columns("tree"),
        struct(*version_fields).alias("versions")
    )


def compare_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Detect document changes between two stored outputs of `fingerprint_documents`.

    Returns `doc_id` and its `change`: 'unchanged', 'edited', 'added' or 'removed'. Edited documents
    also have `likeness`, `removed` and `added`, as in `compare_texts`. Root fingerprints are joined
    first, so only the trees of edited documents are compared. Rows with a null id are dropped, and
    duplicate ids are resolved by keeping the row with the smallest fingerprint.
    """

    def get_root_fingerprints(snapshot: DataFrame, alias: str) -> DataFrame:
        non_null_df = snapshot.dropna(subset="doc_id")
        return non_null_df.groupBy("doc_id").agg(F.min("fingerprint").alias(alias))

    def get_edited_trees(snapshot: DataFrame, alias: str) -> DataFrame:
        keys_df = edited_df.select("doc_id", col(alias).alias("fingerprint"))
        matched_df = semi_join(
            snapshot.select(*keys_df.columns, col("tree").alias(alias)), keys_df
        )
        return first_per_key(matched_df, ["doc_id"], ["fingerprint"]).drop(
            "fingerprint"
        )

    change_type = (
        when(isnull("old"), "added")
        .when(isnull("new"), "removed")
        .when(col("old") == col("new"), "unchanged")
        .otherwise("edited")
    )
    roots_df = get_root_fingerprints(old, "old").join(
        get_root_fingerprints(new, "new"), "doc_id", "full"
    )
    changes_df = stage(roots_df.withColumn("change", change_type))
    edited_df = changes_df.filter(col("change") == "edited")
    tree_pairs_df = get_edited_trees(old, "old").join(
        get_edited_trees(new, "new"), "doc_id"
    )
    diffs_df = _with_edits(tree_pairs_df, array(array("old", "new"))).select(
        "doc_id", lit("edited").alias("change"), inline("edits")
    )
    non_edited_df = changes_df.filter(col("change") != "edited").select(
        "doc_id", "change"
    )
    return diffs_df.unionByName(non_edited_df, allowMissingColumns=True)


def merkle_tree(text: Column) -> Column:
    """Build the Merkle tree of a non-null text."""

    def build_paragraph(line: Column) -> Column:
        return _build_branch_node(
            transform(
                regexp_extract_all(line, lit(_SENTENCE_PATTERN), 0), _build_leaf_node
            )
        )

    def build_sections(lines: Column) -> Column:
        return bind_once(
            transform(lines, build_paragraph),
            lambda nodes: _split_into_sections(lines, nodes),
        )

    return _build_branch_node(
        bind_once(regexp_extract_all(text, lit(_PARAGRAPH_PATTERN), 0), build_sections)
    )


def _with_edits(df: DataFrame, tree_pairs: Column) -> DataFrame:
    """Add an `edits` array with the `likeness`, `removed` and `added` of each pair of trees.

    At each level, nodes with equal digests are matched and dropped, and only the rest are expanded.
    """

    def init_diff_state(pair: Column) -> Column:
        sides = transform(
            pair,
            lambda tree: create_map(tree.digest, _with_end_offset(tree, tree.size)),
        )
        total_size = pair[0].size.cast("long") + pair[1].size
        return struct(total_size.alias("whole"), sides.alias("sides"))

    def update_sides(func: Callable[[Column], Column]) -> Column:
        return transform(
            "edits", lambda state: state.withField("sides", func(state.sides))
        )

    def expand_sides(sides: Column) -> Column:
        return transform(transform(sides, _expand_children), _index_by_digest)

    def summarize_diff(state: Column) -> Column:
        old, new = state.sides[0], state.sides[1]
        unchanged_size = (
            state.whole - _sum_sizes(old.node.size) - _sum_sizes(new.node.size)
        )
        similarity = coalesce(try_divide(unchanged_size, state.whole), lit(1.0)).alias(
            "likeness"
        )
        return struct(
            similarity,
            _merge_adjacent_spans(old).alias("removed"),
            _merge_adjacent_spans(new).alias("added"),
        )

    drop_matched = update_sides(_unmatched_nodes)
    descend = update_sides(expand_sides)
    steps = [
        transform(tree_pairs, init_diff_state),
        drop_matched,
        *[descend, drop_matched] * _LEVELS_BELOW_ROOT,
    ]
    for edits in [*steps, transform("edits", summarize_diff)]:
        df = df.withColumn("edits", edits)
    return df


def _root_summary_columns(tree_col: str) -> list[Column]:
    root = col(tree_col)
    return [root.size.cast("long").alias("n_chars"), root.digest.alias("fingerprint")]


def _digest(text: Column) -> Column:
    return substring(sha2(text, 256), 1, _DIGEST_LENGTH).alias("digest")


def _build_leaf_node(sentence: Column) -> Column:
    return struct(_digest(sentence), length(sentence).alias("size"))


def _build_branch_node(children: Column) -> Column:
    def build_node(bound_children: Column) -> Column:
        digest = _digest(array_join(bound_children.digest, ""))
        return struct(
            digest,
            _sum_sizes(bound_children.size).alias("size"),
            bound_children.alias("parts"),
        )

    return bind_once(children, build_node)


def _split_into_sections(lines: Column, paragraphs: Column) -> Column:
    def is_section_end(i: Column) -> Column:
        before_blank_line = lines[i].endswith("\n\n") | lines[i].endswith("\n\r\n")
        before_heading_or_end = coalesce(
            element_or_null(lines, i + 1).startswith("#"), lit(True)
        )
        return (
            (paragraphs[i].digest < _SECTION_BOUNDARY_THRESHOLD)
            | before_blank_line
            | before_heading_or_end
        )

    def split_at(end_indices: Column) -> Column:
        def build_section(end_idx: Column, section_idx: Column) -> Column:
            start_idx = coalesce(
                element_or_null(end_indices, section_idx - 1) + 1, lit(0)
            )
            return _build_branch_node(
                F.slice(paragraphs, start_idx + 1, end_idx + 1 - start_idx)
            )

        return transform(end_indices, build_section)

    return bind_once(F.filter(indices(F.size(lines)), is_section_end), split_at)


def _with_end_offset(node: Column, end: Column) -> Column:
    return struct(node.digest.alias("digest"), end.alias("end"), node.alias("node"))


def _expand_children(nodes: Column) -> Column:
    """Expand nodes that carry end offsets into their children, each with its own end offset."""

    def children_with_offsets(parent: Column) -> Column:
        children = parent.node.parts
        start = parent.end - parent.node.size
        return zip_with(
            children,
            cumulative_sum(children.size),
            lambda child, end: _with_end_offset(child, start + end),
        )

    return flatten(transform(nodes, children_with_offsets))


def _index_by_digest(nodes: Column) -> Column:
    """Build a map of nodes keyed by digest. Duplicates after the first get a numeric key suffix."""

    def index_with_suffixes(sorted_nodes: Column) -> Column:
        def make_key(node: Column, i: Column) -> Column:
            is_duplicate = element_or_null(sorted_nodes, i - 1).digest == node.digest
            suffix = when(is_duplicate, i - _bisect_left(sorted_nodes, node.digest))
            return concat_ws("-", node.digest, suffix)

        return map_from_arrays(transform(sorted_nodes, make_key), sorted_nodes)

    has_duplicates = F.size(array_distinct(nodes.digest)) < F.size(nodes)
    nodes_by_digest = map_from_arrays(nodes.digest, nodes)
    return when(
        has_duplicates, bind_once(sort_array(nodes), index_with_suffixes)
    ).otherwise(nodes_by_digest)


def _unmatched_nodes(sides: Column) -> Column:
    """For each of two maps, return the nodes whose keys are missing from the other."""

    def subtract_other_side(node_map: Column, side_idx: Column) -> Column:
        unmatched = map_zip_with(
            node_map,
            sides[1 - side_idx],
            lambda _, node, other: when(other.isNull(), node),
        )
        return array_compact(map_values(unmatched))

    return transform(sides, subtract_other_side)


def _bisect_left(nodes: Column, digest: Column) -> Column:
    """Count the sorted nodes whose digest is less than `digest`, using binary search."""

    def advance(pos: Column, bit: Column) -> Column:
        next_pos = pos + call_function("shiftleft", lit(1), bit)
        return when(
            element_or_null(nodes, next_pos - 1).digest < digest, next_pos
        ).otherwise(pos)

    highest_bit = log2(F.size(nodes) + 1).cast("int")
    return aggregate(sequence(highest_bit, lit(0)), lit(0), advance)


def _merge_adjacent_spans(nodes: Column) -> Column:
    """Return the text spans covered by nodes that carry end offsets, merging adjacent spans."""
    starts = transform(nodes, lambda x: x.end - x.node.size)
    ends = nodes.end
    return zip_with(
        sort_array(array_except(starts, ends)),
        sort_array(array_except(ends, starts)),
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )


def _sum_sizes(sizes: Column) -> Column:
    return aggregate(sizes, lit(0), lambda acc, size: acc + size)
