"""A Merkle manifest for a corpus: one root hash over all rows, and an inclusion proof per row.

Tree nodes are partitioned into aligned blocks, each a complete subtree. A block is stored as one
row, with each level of its subtree held as a string of concatenated hex digests. A parent is then
the hash of a fixed-width substring, and a node's siblings are the adjacent substrings. The block
roots become the input nodes of the next tier of blocks.

This distributes even the largest language across tasks. Only blocks are joined, and texts are read
once and never shuffled. The implementation uses only built-in Spark functions.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorlink.llm.tasks import checkpoint
from sectorlink.operators.joins import equi_join
from sectorlink.operators.ordering import add_row_numbers

# The fields hashed into each leaf, in order.
LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_DIGEST_WIDTH = 64
_PROOF_TYPE = "array<struct<before: string, after: string>>"

# Takes the root node of each tree and adds its proof and the roots that the proof resolves to.
_RootProver = Callable[[DataFrame], DataFrame]


class TreeShape(NamedTuple):
    """A parent has up to ``arity`` children. ``block_levels`` affects only the partitioning."""

    arity: int = 2
    block_levels: int = 8

    @property
    def block_nodes(self) -> int:
        """The number of input nodes in a full block."""
        return self.arity**self.block_levels


def leaf_hash(fields: Sequence[Column]) -> Column:
    """Hash the fields, encoding each as ``<UTF-8 byte length>:<text>``, or ``-`` if null."""
    texts = [field.cast("string") for field in fields]
    length_prefixed = [
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        for text in texts
    ]
    return F.sha2(
        F.concat(*(F.coalesce(field, F.lit("-")) for field in length_prefixed)), 256
    )


def compute_root_from_proof(leaf: Column, proof: Column | str) -> Column:
    """Recompute the root from a leaf and its proof."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256),
    )


def build_manifest(
    docs: DataFrame,
    shape: TreeShape = TreeShape(),
    passthrough_cols: Sequence[Column] = (),
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``leaf``, ``subroot``, ``root`` and ``proof`` for each row.

    Within a language, leaves are sorted by id. Each group of ``arity`` consecutive nodes, including
    a partial last group, is replaced by the SHA-256 of its hex digests until one node remains: the
    language's subroot. The subroots, sorted by language in byte order, are combined into the root
    in the same way. A proof has one step per level, with the siblings ``before`` and ``after`` the
    node.

    Null is treated as a separate language and sorts first. Null ids also sort first, and ties on id
    are broken by leaf hash. Duplicate rows each get a leaf. Empty input produces no rows and no
    root. The aliased expressions in ``passthrough_cols`` are evaluated on each row and included in
    the output.
    """
    if shape.arity < 2 or shape.block_levels < 1:
        raise ValueError(
            "A parent needs room for two children, and a block at least one level"
        )

    def prove_root(root: DataFrame) -> DataFrame:
        return root.withColumns(
            {"root": F.col("node"), "proof": F.array().cast(_PROOF_TYPE)}
        )

    def prove_subroots(lang_roots: DataFrame) -> DataFrame:
        subroots = lang_roots.select("lang", "node", F.col("node").alias("subroot"))
        return _build_trees(subroots, [], ["lang"], shape, prove_root).withColumn(
            "position", F.lit(0)
        )

    leaf = leaf_hash([F.col(name) for name in LEAF_FIELDS]).alias("node")
    leaves = checkpoint(docs.select("doc_id", "lang", leaf, *passthrough_cols))
    proofs = _build_trees(leaves, ["lang"], ["doc_id", "node"], shape, prove_subroots)
    tree_cols = [F.col("node").alias("leaf"), "subroot", "root", "proof"]
    return proofs.select(
        "doc_id", "lang", *tree_cols, *docs.select(*passthrough_cols).columns
    )


def audit_copies(
    docs: DataFrame, copy_col: str, shape: TreeShape = TreeShape()
) -> DataFrame:
    """Build the manifest of ``docs`` and verify each row's ``copy_col`` struct against it.

    ``folded_root`` is the root recomputed from the copy's leaf and the original's proof, and
    ``verified`` is true if it matches ``root``. ``proof_sha256`` hashes the proof's siblings.
    """
    copied_leaf = leaf_hash([F.col(copy_col)[name] for name in LEAF_FIELDS]).alias(
        "copied_leaf"
    )
    siblings = F.transform(
        "proof", lambda step: F.concat(step["before"], step["after"])
    )
    recomputed = build_manifest(docs, shape, [copied_leaf]).select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
        compute_root_from_proof(F.col("copied_leaf"), "proof").alias("folded_root"),
    )
    return recomputed.withColumn("verified", F.col("folded_root") == F.col("root"))


def verify_documents(docs: DataFrame, manifest: DataFrame, root: str) -> DataFrame:
    """Verify each row's inclusion under ``root``, returning ``doc_id``, ``leaf`` and ``verified``.

    Only the root needs to be trusted: a row is ``verified`` if the manifest contains a valid proof
    from its leaf to that root. Modified or added rows have no such proof.
    """
    leaves = docs.select(
        "doc_id", leaf_hash([F.col(name) for name in LEAF_FIELDS]).alias("leaf")
    )
    valid_leaves = (
        manifest.filter(compute_root_from_proof(F.col("leaf"), "proof") == root)
        .select("leaf")
        .distinct()
    )
    joined = equi_join(
        leaves, valid_leaves.withColumn("verified", F.lit(True)), ["leaf"], "left"
    )
    return joined.fillna({"verified": False})


def _build_trees(
    nodes: DataFrame,
    keys: list[str],
    order: list[str],
    shape: TreeShape,
    root_prover: _RootProver,
) -> DataFrame:
    """Build one tree per key from the sorted ``node`` hashes and add a proof to each node."""
    numbered = add_row_numbers(nodes, order, "position", keys)
    tier = numbered.withColumn("position", F.col("position") - 1)
    tiers = [checkpoint(_hash_blocks(tier, keys, shape))]
    last_block = tiers[0].select(F.max("block")).first()[0]
    while last_block:
        tiers.append(
            checkpoint(_hash_blocks(_get_block_roots(tiers[-1], keys), keys, shape))
        )
        last_block //= shape.block_nodes
    proofs = root_prover(_get_block_roots(tiers[-1], keys))
    for blocks in reversed(tiers):
        proofs = _build_member_proofs(blocks, proofs, keys, shape)
    return proofs


def _get_block_roots(blocks: DataFrame, keys: list[str]) -> DataFrame:
    return blocks.select(
        *keys, F.col("block").alias("position"), F.col("top").alias("node")
    )


def _hash_blocks(nodes: DataFrame, keys: list[str], shape: TreeShape) -> DataFrame:
    """Collect each block's ``members`` and hash its ``levels`` up to the block root (``top``).

    Levels are stored as binary so that substring lookups do not have to scan characters.
    """
    member = F.struct("position", *nodes.drop("position", *keys).columns)
    block_id = F.expr(f"position div {shape.block_nodes}").alias("block")
    blocks = nodes.groupBy(*keys, block_id).agg(
        F.sort_array(F.collect_list(member)).alias("members")
    )
    blocks = blocks.withColumn(
        "level_0", F.array_join("members.node", "").cast("binary")
    )
    level_cols = [f"level_{height}" for height in range(shape.block_levels + 1)]
    for child_col, parent_col in zip(level_cols, level_cols[1:]):
        blocks = blocks.withColumn(
            parent_col, _hash_parent_level(F.col(child_col), shape.arity)
        )
    return blocks.select(
        *keys,
        "block",
        F.transform("members", lambda m: m.dropFields("node")).alias("members"),
        F.array(*level_cols[:-1]).alias("levels"),
        F.col(level_cols[-1]).cast("string").alias("top"),
    )


def _hash_parent_level(level: Column, arity: int) -> Column:
    width = F.lit(arity * _DIGEST_WIDTH)
    starts = F.sequence(F.lit(1), F.length(level), width)
    parent_hashes = F.transform(
        starts, lambda start: F.sha2(F.substr(level, start, width), 256)
    )
    return F.when(_is_root_level(level), level).otherwise(
        F.array_join(parent_hashes, "").cast("binary")
    )


def _is_root_level(level: Column) -> Column:
    """Check whether a level is the tree's root. Block 0 is full unless it is the only block."""
    return (F.col("block") == 0) & (F.length(level) == _DIGEST_WIDTH)


def _build_member_proofs(
    blocks: DataFrame, block_roots: DataFrame, keys: list[str], shape: TreeShape
) -> DataFrame:
    """Explode blocks into members, prepending their in-block steps to the block root's proof."""
    block_proofs = block_roots.drop("node").withColumnRenamed("position", "block")
    subtree_sizes = F.lit([shape.arity**height for height in range(shape.block_levels)])

    def add_proof(member: Column, member_idx: Column) -> Column:
        def build_step(level: Column, height: Column) -> Column:
            node_idx = (member_idx / subtree_sizes[height]).cast("int")
            group_start = node_idx - node_idx % shape.arity
            before = _slice_digests(level, group_start, node_idx).alias("before")
            after = _slice_digests(
                level, node_idx + 1, group_start + shape.arity
            ).alias("after")
            return F.when(~_is_root_level(level), F.struct(before, after))

        proof = F.concat(F.array_compact(F.transform("levels", build_step)), "proof")
        node = _slice_digests(F.col("levels")[0], member_idx, member_idx + 1)
        return member.withField("node", node).withField("proof", proof)

    inherited_cols = block_proofs.drop("block", "proof").columns
    joined = equi_join(blocks, block_proofs, [*keys, "block"])
    return joined.select(*inherited_cols, F.inline(F.transform("members", add_proof)))


def _slice_digests(level: Column, start: Column, end: Column) -> Column:
    return F.substr(
        level, start * _DIGEST_WIDTH + 1, (end - start) * _DIGEST_WIDTH
    ).cast("string")
