"""Reading the decision trees that Spark ML has fitted."""

from __future__ import annotations

from collections.abc import Iterator

#: A tree as nested tuples (feature, threshold, left, right); a leaf is its prediction.
Tree = tuple | float


def read_tree(model) -> Tree:
    """The nodes of a fitted tree; a row goes left if its feature is at most the threshold."""

    def read(node) -> Tree:
        if "Leaf" in node.getClass().getSimpleName():
            return float(node.prediction())
        split = node.split()
        return int(split.featureIndex()), float(split.threshold()), read(node.leftChild()), read(node.rightChild())

    return read(model._java_obj.rootNode())


def paths(tree: Tree, above: tuple = ()) -> Iterator[tuple]:
    """Every path from the root to another node, as conditions ``(feature, is_above, threshold)``."""
    if isinstance(tree, tuple):
        feature, threshold, left, right = tree
        for is_above, child in ((False, left), (True, right)):
            path = (*above, (feature, is_above, threshold))
            yield path
            yield from paths(child, path)
