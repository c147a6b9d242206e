"""Converting decision trees to SQL expressions that route rows to leaves, and to human-readable rules."""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_if, explode_outer, expr

from nextpick.functions.vectors import total
from nextpick.operators.blocks import collect_model_part
from nextpick.sources.tables import create_local_df

_NODE_BYTES = 1024
_SPLIT_OR_LEAF = re.compile(
    r"If \(feature (\d+) (?:<= (\S+)|in \{(.*)\})\)|Predict: (\S+)"
)


@dataclass(frozen=True)
class Split:
    """Sends a row left if a numeric feature is at most ``threshold``, or a categorical one is in ``values``.

    With ``negated``, categories not in ``values`` go left instead. Nulls always go right.
    """

    feature: str
    threshold: float = 0.0
    values: Sequence[str] | None = None
    negated: bool = False

    def sql(self, goes_left: bool = True) -> str:
        name = (
            self.feature
            if self.feature.isidentifier()
            else f"`{self.feature.replace('`', '``')}`"
        )
        if self.values is None:
            return f"{name} {'<=' if goes_left else '>'} {self.threshold!r}"
        literals = ", ".join(map(_to_sql_literal, self.values)) or "NULL"
        return f"{name} {'IN' if goes_left != self.negated else 'NOT IN'} ({literals})"

    def words(self, goes_left: bool) -> str:
        if self.values is None:
            return f"{self.feature} {'<=' if goes_left else '>'} {self.threshold:.1f}"
        return f"{self.feature} {'in' if goes_left != self.negated else 'not in'} [{','.join(self.values)}]"


@dataclass(frozen=True)
class Leaf:
    """A leaf node. ``leaf_no`` is its left-to-right index within the tree, and ``slot`` its forest-wide index."""

    tree_no: int
    leaf_no: int
    slot: int
    node_no: int
    weight: float
    path: Sequence[tuple[Split, bool]]

    def sql(self) -> str:
        return (
            " AND ".join(split.sql(goes_left) for split, goes_left in self.path)
            or "true"
        )

    def words(self) -> str:
        return " and ".join(split.words(goes_left) for split, goes_left in self.path)


# A tree maps node numbers to a split or a leaf's weight. The root is 1, and n has children 2n and 2n + 1.
Tree = Mapping[int, Split | float]


@dataclass(frozen=True)
class Forest:
    trees: Mapping[int, Tree]

    @classmethod
    def from_table(cls, nodes: DataFrame) -> "Forest":
        trees = {}
        for node in (
            collect_model_part(nodes, _NODE_BYTES, "tree nodes")
            .sort_by("tree_no")
            .to_pylist()
        ):
            values = node["left_values"] if node["kind"] == "category" else None
            tree = trees.setdefault(node["tree_no"], {})
            split = Split(node["feature"], node["threshold"], values)
            tree[node["node_no"]] = (
                node["leaf_weight"] if node["kind"] == "leaf" else split
            )
        return cls(trees)

    @classmethod
    def from_model(
        cls,
        model: GBTClassificationModel,
        features: Sequence[str],
        labels: Mapping[str, Sequence[str]],
    ) -> "Forest":
        """Parse a fitted model, mapping feature indices to ``features`` and category indices to ``labels``."""

        def parse_split(feature: str, threshold: str, categories: str) -> Split:
            name = features[int(feature)]
            if threshold:
                return Split(name, float(threshold))
            left_indices = sorted(
                int(float(index)) for index in categories.split(",") if index
            )
            if name not in labels:
                return Split(name, values=[str(index) for index in left_indices])
            # The index after the last label represents all unseen categories, which only NOT IN can express.
            negated = len(labels[name]) in left_indices
            values = [
                label
                for index, label in enumerate(labels[name])
                if (index in left_indices) != negated
            ]
            return Split(name, values=values, negated=negated)

        trees = {}
        for tree_no, tree in enumerate(model.trees):
            trees[tree_no], stack = {}, [1]
            for feature, threshold, categories, prediction in _SPLIT_OR_LEAF.findall(
                tree.toDebugString
            ):
                node_no = stack.pop()
                trees[tree_no][node_no] = (
                    float(prediction)
                    if prediction
                    else parse_split(feature, threshold, categories)
                )
                stack += [] if prediction else [2 * node_no + 1, 2 * node_no]
        return cls(trees)

    @cached_property
    def leaves(self) -> list[Leaf]:
        leaves = []
        for tree_no, tree in self.trees.items():
            for leaf_no, (node_no, path) in enumerate(_traverse_leaves(tree, 1, ())):
                leaves.append(
                    Leaf(tree_no, leaf_no, len(leaves), node_no, tree[node_no], path)
                )
        return leaves

    def slots(self) -> Column:
        """Return an array with the ``slot`` of the leaf that a row reaches in each tree."""
        return self._route(lambda leaf: str(leaf.slot), "int")

    def total_weight(self) -> Column:
        """Return the total weight of the leaves that a row reaches."""
        return total(self._route(lambda leaf: f"{leaf.weight!r}D", "double"))

    def explain(
        self, df: DataFrame, is_positive: Column, rules: Sequence[tuple[float, str]]
    ) -> DataFrame:
        """Return one row per leaf with its weight and rule from ``rules``, plus ``n_rows`` and ``n_positive``."""
        leaf_rows = [
            (leaf.tree_no, leaf.leaf_no, leaf.slot, *rule)
            for leaf, rule in zip(self.leaves, rules, strict=True)
        ]
        leaves = create_local_df(
            df.sparkSession,
            leaf_rows,
            "tree_no int, leaf_no int, slot int, weight double, rule string",
        )
        # Compute the slots in a separate select: inside the explode, the trees would be interpreted, not compiled.
        routed = df.select(
            self.slots().alias("slots"), is_positive.alias("is_positive")
        )
        exploded = routed.select(explode_outer("slots").alias("slot"), "is_positive")
        counts = exploded.groupBy("slot").agg(
            count("*").alias("n_rows"), count_if("is_positive").alias("n_positive")
        )
        return leaves.join(counts, "slot", "left").fillna(0, ["n_rows", "n_positive"])

    def _route(self, leaf_to_sql: Callable[[Leaf], str], sql_type: str) -> Column:
        """Return an array with the ``leaf_to_sql`` value of the leaf reached in each tree."""
        leaf_exprs = {
            (leaf.tree_no, leaf.node_no): leaf_to_sql(leaf) for leaf in self.leaves
        }

        def node_to_sql(tree_no: int, node_no: int) -> str:
            node = self.trees[tree_no][node_no]
            if not isinstance(node, Split):
                return leaf_exprs[tree_no, node_no]
            return f"if({node.sql()}, {node_to_sql(tree_no, 2 * node_no)}, {node_to_sql(tree_no, 2 * node_no + 1)})"

        # Whole-stage code generation would put all trees into one method, too large for the JIT. The
        # no-op transform() opts out of it, so each tree is compiled into its own method.
        tree_exprs = ", ".join(
            f"{sql_type}({node_to_sql(tree_no, 1)})" for tree_no in self.trees
        )
        return expr(
            f"concat(array({tree_exprs}), transform(array(), nothing -> {sql_type}(0)))"
        )


def _traverse_leaves(
    tree: Tree, node_no: int, path: tuple
) -> Iterator[tuple[int, tuple]]:
    node = tree[node_no]
    if isinstance(node, Split):
        yield from _traverse_leaves(tree, 2 * node_no, (*path, (node, True)))
        yield from _traverse_leaves(tree, 2 * node_no + 1, (*path, (node, False)))
    else:
        yield node_no, path


def _to_sql_literal(text: str) -> str:
    """Quote ``text`` as a SQL string literal, using ``chr()`` for characters that dialects treat differently."""
    return (
        "'"
        + re.sub(
            r"[\\$]",
            lambda match: f"' || chr({ord(match[0])}) || '",
            text.replace("'", "''"),
        )
        + "'"
    )
