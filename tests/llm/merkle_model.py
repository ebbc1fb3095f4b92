"""A pure-Python reference implementation of the Merkle manifest, built level by level."""

import hashlib
from itertools import groupby


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    """Return the leaf hash of a (doc_id, source, lang, n_chars, text) row."""
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def fold(node, proof):
    for left_siblings, right_siblings in proof:
        node = digest(left_siblings, node, right_siblings)
    return node


def tree(nodes, arity):
    """Build a Merkle tree and return its root and the inclusion proof of each leaf."""
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = [nodes[start : start + arity] for start in range(0, len(nodes), arity)]
        for leaf_idx, proof in enumerate(proofs):
            group_idx, offset = divmod(leaf_idx // leaves_per_node, arity)
            proof.append(
                (
                    "".join(groups[group_idx][:offset]),
                    "".join(groups[group_idx][offset + 1 :]),
                )
            )
        nodes, leaves_per_node = [
            digest(*group) for group in groups
        ], leaves_per_node * arity
    return nodes[0], proofs


def build_expected_manifest(rows, arity=2):
    """Return each row with its leaf hash, subtree root, root and inclusion proof."""

    def sort_key(row):
        doc_id, _, lang, *_ = row
        return (
            lang is not None,
            (lang or "").encode(),
            doc_id is not None,
            doc_id,
            leaf_of(row),
        )

    lang_groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[2])
    ]
    subtrees = [tree([leaf_of(row) for row in group], arity) for group in lang_groups]
    root, subroot_proofs = tree([subroot for subroot, _ in subtrees], arity)
    return [
        (row, leaf_of(row), subroot, root, tuple(proof + subroot_proof))
        for group, (subroot, proofs), subroot_proof in zip(
            lang_groups, subtrees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    ]


def build_expected_audit(rows, get_copy):
    """Return the expected result of verifying each row's copy against the manifest."""
    results = []
    for row, leaf, subroot, root, proof in build_expected_manifest(rows):
        computed_root = fold(leaf_of(get_copy(row)), proof)
        proof_digest = digest(*map("".join, proof))
        results.append(
            (
                row[0],
                leaf,
                subroot,
                root,
                proof_digest,
                computed_root,
                computed_root == root,
            )
        )
    return results
