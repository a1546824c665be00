"""Pure-Python reference implementation of the Merkle manifest."""

from __future__ import annotations

import hashlib
from collections import defaultdict

Proof = list[tuple[int, list[str]]]


def digest(*parts: str) -> str:
    """Return the SHA-256 hex digest of the concatenated ``parts``."""
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def reference_leaf_hash(row: tuple) -> str:
    """Return the leaf hash of a ``doc_id, source, lang, n_chars, text`` row."""
    return digest(
        *[
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        ]
    )


def folded(node: str, proof: Proof) -> str:
    """Recompute the root hash from a leaf hash and its inclusion proof."""
    for index, siblings in proof:
        node = digest(*siblings[:index], node, *siblings[index:])
    return node


def tree(nodes: list[str], fanout: int) -> tuple[str, list[Proof]]:
    """Build a Merkle tree over ``nodes`` and return its root hash and each node's inclusion proof."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    groups = [nodes[start : start + fanout] for start in range(0, len(nodes), fanout)]
    root, parent_proofs = tree([digest(*group) for group in groups], fanout)
    steps = [
        (proof, i, group)
        for group, proof in zip(groups, parent_proofs, strict=True)
        for i in range(len(group))
    ]
    return root, [
        [(i, group[:i] + group[i + 1 :]), *proof] for proof, i, group in steps
    ]


def reference_entries(rows: list[tuple], fanout: int = 3) -> list[tuple]:
    """Return ``doc_id, source, position, leaf, subroot, root, proof`` for each row, in leaf order."""
    by_source = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], reference_leaf_hash(row))
    ):
        by_source[row[1]].append(row)
    sources = sorted(
        by_source, key=lambda source: (source is not None, (source or "").encode())
    )
    subtrees = [
        tree([reference_leaf_hash(row) for row in by_source[source]], fanout)
        for source in sources
    ]
    root, subroot_proofs = tree([subroot for subroot, _ in subtrees], fanout)
    return [
        (
            row[0],
            source,
            position,
            reference_leaf_hash(row),
            subroot,
            root,
            proofs[position] + subroot_proof,
        )
        for source, (subroot, proofs), subroot_proof in zip(
            sources, subtrees, subroot_proofs, strict=True
        )
        for position, row in enumerate(by_source[source])
    ]
